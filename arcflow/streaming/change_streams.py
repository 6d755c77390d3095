"""Streaming jobs over the arc-change stream.

``arc_change_dedup`` turns the raw change stream into a deduplicated change table
(a file sink, exactly once).  The other jobs read that table as their own stream:

* ``streaming_degree_counts``: running per-vertex add/remove counts by role.
* ``windowed_arc_activity``: hourly add/remove counts by event time, windows closed
  by a two-hour watermark; changes ingested more than two hours after their event
  go to a side table instead of the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType
from pyspark.sql.utils import AnalysisException

from arcflow.functions.formatting import utc_instant, utc_wall
from arcflow.operators import changes as ops
from arcflow.sources.catalog import table_path
from arcflow.streaming.runner import output_root, run_to_end, stream_table
from arcflow.streaming.tables import VersionedTable

WATERMARK = "2 hours"
WINDOW = "1 hour"


def dedup_changes_stream(spark: SparkSession, source: str, out_dir: str | None = None) -> str:
    """Run the deduplication stream; returns the folder of the deduplicated changes.

    State holds every change id seen (late changes are kept however late), so a
    restart never emits a change twice.
    """
    root = output_root(spark, "arc_change_dedup", source, out_dir)
    deduped = ops.normalise(stream_table(spark, source)).dropDuplicates(["change_id"])
    writer = deduped.writeStream.format("parquet").option("path", f"{root}/data").outputMode("append")
    run_to_end(writer, f"{root}/_checkpoint")
    return f"{root}/data"


def arc_change_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated changes: one row per change_id, op trimmed and lower-cased."""
    data = dedup_changes_stream(spark, table_path(base_dir, "arc_changes"), out_dir)
    return spark.read.parquet(data).select("change_id", "graph_id", "src", "dst", "op", "event_time", "ingest_time")


def streaming_degree_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running counts of arcs added and removed per vertex, as source and as target."""
    data = dedup_changes_stream(spark, table_path(base_dir, "arc_changes"), out_dir)
    root = output_root(spark, "streaming_degree_counts", data, out_dir, version=2)
    ch = stream_table(spark, data)
    ends = ch.select("graph_id", F.col("src").alias("id"), F.lit("out").alias("role"), "op").unionByName(
        ch.select("graph_id", F.col("dst").alias("id"), F.lit("in").alias("role"), "op"))
    counts = ops.count_roles(ends)
    table = VersionedTable(spark, f"{root}/table", ["graph_id", "id"])
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, b: table.upsert(df, b))
    run_to_end(writer, f"{root}/_checkpoint")
    out = table.read()
    if out is None:
        return spark.createDataFrame([], "graph_id long, id long, adds_out long, removes_out long, "
                                         "adds_in long, removes_in long")
    return out


def _rows_of(spark: SparkSession, path: str) -> int:
    """Number of rows of a table that may not exist yet."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        return 0


def windowed_arc_activity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly on-time adds and removes per graph, plus the late changes of each hour."""
    data = dedup_changes_stream(spark, table_path(base_dir, "arc_changes"), out_dir)
    root = output_root(spark, "windowed_arc_activity", data, out_dir, version=2)
    ch = stream_table(spark, data).withColumn("late", ops.is_late())
    # Late changes are written to a side table, not counted in the windows.
    late_writer = (ch.where("late").writeStream.format("parquet").option("path", f"{root}/late")
                   .outputMode("append"))
    run_to_end(late_writer, f"{root}/_checkpoint_late")
    # All files that are there go into one micro-batch: the watermark of an earlier one would
    # drop on-time changes, since files of deduplicated changes aren't in time order.
    backlog = stream_table(spark, data, max_files=None).where(~ops.is_late())
    wall = isinstance(backlog.schema["event_time"].dataType, TimestampNTZType)
    on_time = backlog.withColumn("event_at", utc_instant(F.col("event_time")) if wall else F.col("event_time"))
    windows = on_time.withWatermark("event_at", WATERMARK).groupBy(
        "graph_id", F.window("event_at", WINDOW).alias("w")).agg(
        F.count_if(F.col("op") == "add").alias("adds"),
        F.count_if(F.col("op") == "remove").alias("removes"),
    ).select("graph_id", (utc_wall(F.col("w.start")) if wall else F.col("w.start")).alias("window_start"),
             "adds", "removes")
    # Every on-time change must be in a window.  This is checked on the results themselves, not
    # on what a run reports, so that a run stopped at any point can't hide a loss.
    counted = F.expr("count_if(op IN ('add', 'remove'))")
    expected = spark.read.schema(ch.drop("late").schema).parquet(data).where(~ops.is_late()).agg(counted).first()[0]
    recounts, anew = _rows_of(spark, f"{root}/recounts"), False
    while True:
        count = f"{root}/count-{recounts}"
        table = VersionedTable(spark, f"{count}/windows", ["graph_id", "window_start"])
        writer = windows.writeStream.outputMode("update").foreachBatch(table.upsert)
        run_to_end(writer, f"{count}/_checkpoint")
        win = table.read()
        if (0 if win is None else win.agg(F.sum(F.col("adds") + F.col("removes"))).first()[0] or 0) == expected or anew:
            break
        # A file delivered long after its changes were ingested met closed windows: count
        # everything anew, in one micro-batch, so that no on-time change is lost.
        spark.createDataFrame([(recounts,)], "count int").write.mode("append").parquet(f"{root}/recounts")
        recounts, anew = recounts + 1, True
    if win is None:
        win = spark.createDataFrame([], "graph_id long, window_start timestamp, adds long, removes long")
    hour = F.expr("3600000000L")
    late_rows = spark.read.schema(ch.schema).parquet(f"{root}/late")
    if wall:
        start = F.timestamp_add("MICROSECOND", F.floor(F.timestamp_diff("MICROSECOND", utc_wall(F.timestamp_micros(
            F.lit(0))), F.col("event_time")) / hour) * hour, utc_wall(F.timestamp_micros(F.lit(0))))
    else:
        start = F.date_trunc("hour", "event_time")
    late = late_rows.groupBy("graph_id", start.alias("window_start")).agg(F.count("*").alias("late"))
    z = F.lit(0).cast("long")
    return win.join(late, ["graph_id", "window_start"], "full").select(
        "graph_id", "window_start", F.coalesce("adds", z).alias("adds"), F.coalesce("removes", z).alias("removes"),
        F.coalesce("late", z).alias("late"))
