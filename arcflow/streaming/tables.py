"""Keyed result tables that streaming jobs update from ``foreachBatch``.

A table is a short list of runs: folders of rows, where a row of a newer run replaces the rows of
the same key in older ones.  A micro-batch writes its changed rows as a new run.  Older runs of at
most twice its size are then merged with it, so that a table of n rows has about log(n) runs, and a row is
rewritten about log(n) times however many batches follow.  A small batch never rewrites a large table.

Appending the new list of runs to ``_runs`` is the commit.  A batch run again after a failure starts
from the list of the batch before it and writes other folders, so each batch is applied exactly
once; nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RUNS = "version long, runs array<struct<folder: string, rows: long>>"


class VersionedTable:
    """The table with the given key columns in the folder ``root``; it need not exist yet.

    Null is a key like others.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys

    def runs(self, version: int | None = None) -> list[tuple[str, int]]:
        """(folder, rows) of each run as of a version (None: the latest), oldest first."""
        try:
            log = self.spark.read.schema(RUNS).parquet(f"{self.root}/_runs")
        except AnalysisException:
            return []
        if version is not None:
            log = log.where(F.col("version") <= version)
        found = log.agg(F.max(F.struct("version", "runs")).alias("last")).first()["last"]
        return [] if found is None else [(run["folder"], run["rows"]) for run in found["runs"]]

    def _merged(self, folders: list[str]) -> DataFrame:
        """The newest row of each key in these runs, given from the oldest."""
        newest = self.spark.read.parquet(folders[-1])
        if len(folders) == 1:
            return newest
        rows = newest.withColumn("_run", F.lit(len(folders) - 1))
        for place, folder in enumerate(folders[:-1]):
            rows = rows.unionByName(self.spark.read.parquet(folder).withColumn("_run", F.lit(place)))
        values = [name for name in newest.columns if name not in self.keys]
        last = F.max_by(F.struct(*values), "_run").alias("_last")
        return rows.groupBy(*self.keys).agg(last).select(*self.keys, "_last.*").select(*newest.columns)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows as of a version (None: the latest); None if nothing was committed by then."""
        runs = self.runs(version)
        return self._merged([folder for folder, _ in runs]) if runs else None

    def _write(self, rows: DataFrame, batch_id: int) -> tuple[str, int]:
        folder = f"{self.root}/v={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        return folder, self.spark.read.parquet(folder).count()

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the rows whose keys appear in ``updates`` and add the new ones.

        ``updates`` has one row per key.
        """
        runs = [*self.runs(batch_id - 1), self._write(updates, batch_id)]
        first, size = len(runs) - 1, runs[-1][1]
        while first and runs[first - 1][1] <= 2 * size:
            first -= 1
            size += runs[first][1]
        if first < len(runs) - 1:
            runs[first:] = [self._write(self._merged([folder for folder, _ in runs[first:]]), batch_id)]
        self.spark.createDataFrame([(batch_id, runs)], RUNS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_runs")
