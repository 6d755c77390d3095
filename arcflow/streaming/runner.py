"""Running a Structured Streaming query to the end of its available input.

Jobs here read a table folder as a file stream, keep their state in a checkpoint
folder under the job's output folder, and run with ``availableNow``: every file
present at the start is processed (in as many micro-batches as needed) and the query
stops.  Started again later with the same output folder, a job resumes from its
checkpoint and processes only files it has not seen, without losing or repeating
rows.  For large state (one entry per change id, per run and tick), configure the
RocksDB state store provider for the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from arcflow.plans.graph_jobs import job_home
from arcflow.session import fingerprint, input_fingerprint

# Files taken per micro-batch from a source folder.
MAX_FILES_PER_TRIGGER = 64


def _is_single_file(path: str, files: list[str]) -> bool:
    return len(files) == 1 and files[0].rsplit("/", 1)[-1] == path.rstrip("/").rsplit("/", 1)[-1]


def stream_table(spark: SparkSession, path: str, max_files: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet table read as a stream with its stored schema, ``max_files`` at a time
    (None: all files that are there in one micro-batch).

    A table stored as a folder is streamed as it is; a table stored as a single file
    is streamed from its folder with a file-name filter (a stream source needs a
    folder), so files added next to it under the same name pattern are not picked up.
    """
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = path.rstrip("/")
    folder, name = path.rsplit("/", 1)
    if _is_single_file(path, files):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def output_root(spark: SparkSession, job: str, source_path: str, out_dir: str | None, version: int = 1) -> str:
    """Output folder of a streaming job, one per source and ``version`` of the job, so a
    rerun, also in another process, resumes its own checkpoint.

    A folder gains files and stays the same source.  A table stored as a single file can
    only change by being replaced, and is then another source.
    """
    table = spark.read.parquet(source_path)
    single = _is_single_file(source_path, table.inputFiles())
    source = input_fingerprint(table) if single else source_path
    return f"{job_home(spark, job, out_dir)}/{fingerprint(source, version)}"


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with ``availableNow`` and wait for it to finish."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
