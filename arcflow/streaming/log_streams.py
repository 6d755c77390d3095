"""Streaming last result: each run's latest printed result record kept up to date.

Console lines stream in, possibly out of order and redelivered.  Per run the state
keeps only the result line with the largest line number seen (and that number), so
a result line arriving late with a smaller number never replaces a later one and a
redelivered line changes nothing.  Each micro-batch parses the changed runs'
payloads and upserts them into the results table keyed by run_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions.formatting import RESULT_MARKER, json_object_or_null, strip_space
from arcflow.sources.catalog import table_path
from arcflow.streaming.runner import output_root, run_to_end, stream_table
from arcflow.streaming.tables import VersionedTable


def streaming_last_result(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    source = table_path(base_dir, "run_logs")
    root = output_root(spark, "streaming_last_result", source, out_dir, version=2)
    logs = stream_table(spark, source)
    is_result = F.col("line").startswith(RESULT_MARKER)
    latest = logs.groupBy("run_id").agg(
        F.max(F.when(is_result, F.col("line_no"))).alias("result_line_no"),
        F.max_by(F.when(is_result, F.col("line")), F.when(is_result, F.col("line_no"))).alias("line"),
    )
    results = VersionedTable(spark, f"{root}/results", ["run_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        text = strip_space(F.substring(F.col("line"), len(RESULT_MARKER) + 1, 1 << 30))
        results.upsert(batch.select("run_id", "result_line_no", json_object_or_null(text).alias("payload")), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(apply)
    run_to_end(writer, f"{root}/_checkpoint")
    out = results.read()
    if out is None:
        return spark.createDataFrame([], "run_id long, result_line_no long, payload string")
    return out
