"""Streaming peak memory: each run's peak process-tree memory kept up to date.

Readings arrive in any order and may be redelivered.  The stream aggregates them per
(run, tick) into the set of (pid, rss_bytes) readings, so a copy of a reading adds
nothing however late it comes.  Each micro-batch upserts the changed ticks' sums into
a tick table and then recomputes the changed runs' peak and tick count into the
results table, keyed by run_id.  State and both tables survive restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.sources.catalog import table_path
from arcflow.streaming.runner import output_root, run_to_end, stream_table
from arcflow.streaming.tables import VersionedTable


def streaming_peak_memory(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    source = table_path(base_dir, "rss_samples")
    root = output_root(spark, "streaming_peak_memory", source, out_dir, version=2)
    s = stream_table(spark, source)
    per_tick = s.groupBy("run_id", "tick").agg(F.collect_set(F.struct("pid", "rss_bytes")).alias("readings"))
    ticks = VersionedTable(spark, f"{root}/ticks", ["run_id", "tick"])
    results = VersionedTable(spark, f"{root}/results", ["run_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        total = F.aggregate("readings", F.lit(0).cast("long"),
                            lambda acc, r: acc + F.coalesce(r["rss_bytes"], F.lit(0).cast("long")))
        updated = batch.select("run_id", "tick", total.alias("tick_sum")).persist()
        ticks.upsert(updated, batch_id)
        runs = updated.select("run_id").distinct()
        current = ticks.read(batch_id).join(runs, "run_id", "left_semi")
        per_run = current.groupBy("run_id").agg(
            F.max("tick_sum").alias("peak_rss_bytes"), F.count("*").alias("samples"))
        results.upsert(per_run, batch_id)
        updated.unpersist()

    writer = per_tick.writeStream.outputMode("update").foreachBatch(apply)
    run_to_end(writer, f"{root}/_checkpoint")
    out = results.read()
    if out is None:
        return spark.createDataFrame([], "run_id long, peak_rss_bytes long, samples long")
    return out.select("run_id", "peak_rss_bytes", "samples")
