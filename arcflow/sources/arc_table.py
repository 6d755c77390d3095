"""A stored table of current arcs that changes are merged into, a few buckets at a time.

A row says of one pair of a graph's vertices whether there is an arc, and which change decided it;
pairs removed by a change stay as such rows, so that an older change that comes later loses to
them.  Rows are dealt to buckets by a hash of the pair.  A merge rewrites only the buckets that its
rows fall into, to a new folder, and then appends to the log which folder holds each of them, and
what was merged.  That append is the commit: a merge stopped before it leaves the table as it was.
Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from arcflow.session import TASK_ROWS

PAIR = ["graph_id", "src", "dst"]
# Rows that a bucket holds at first, and the fewest buckets of a table.
BUCKET_ROWS = 20_000_000
FEWEST_BUCKETS = 64
LOG = "commit long, kind string, name string, folder string"


class ArcTable:
    """The table in the folder ``root``; it need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        try:
            rows = spark.read.schema(LOG).parquet(f"{self.root}/log").orderBy("commit").collect()
        except AnalysisException:
            rows = []
        self.commits = 1 + max((row["commit"] for row in rows), default=-1)
        self._log = {(row["kind"], row["name"]): row["folder"] for row in rows}

    def names(self, kind: str) -> set[str]:
        """What the log records of this kind, such as the files merged so far."""
        return {name for found, name in self._log if found == kind}

    def _rows(self, buckets: Iterable[str]) -> DataFrame | None:
        paths = [f"{self._log['bucket', b]}/bucket={b}" for b in sorted(buckets) if ("bucket", b) in self._log]
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, rows: DataFrame, merged: dict[str, Iterable[str]], expected_rows: int = 0) -> None:
        """Merge (graph_id, src, dst, present, event_time, change_id) rows and record ``merged``.

        Per pair the latest event decides, then the larger change id; rows without an event give way
        to any change.  Merging rows again changes nothing.
        """
        buckets = int(next(iter(self.names("buckets")), max(FEWEST_BUCKETS, expected_rows // BUCKET_ROWS)))
        bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets))
        touched = {str(row[0]) for row in rows.select(bucket).distinct().collect()}
        stored = self._rows(touched)
        if stored is not None:
            rows = rows.unionByName(stored)
            expected_rows += stored.count()
        last = F.max_by(F.struct("present", "event_time", "change_id"), F.struct("event_time", "change_id"))
        # The one shuffle deals rows to buckets, and a large bucket to several tasks.
        parts = -(-expected_rows // (buckets * TASK_ROWS)) or 1
        part = F.pmod(F.shiftright(F.xxhash64(*PAIR), 32), F.lit(parts))
        folder = f"{self.root}/merge-{self.commits:06d}-{uuid.uuid4().hex[:8]}"
        if touched:
            (rows.withColumns({"bucket": bucket, "part": part}).repartition(buckets * parts, "bucket", "part")
             .groupBy("bucket", "part", *PAIR).agg(last.alias("last")).select(*PAIR, "last.*", "bucket")
             .write.partitionBy("bucket").parquet(folder))
        entries = [("buckets", str(buckets), None), *(("bucket", b, folder) for b in sorted(touched))]
        entries += [(kind, name, None) for kind, names in merged.items() for name in sorted(names)]
        self.spark.createDataFrame([(self.commits, *entry) for entry in entries], LOG).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/log")
        self._log |= {(kind, name): folder for kind, name, folder in entries}
        self.commits += 1

    def arcs(self) -> DataFrame:
        """(graph_id, src, dst) of the current arcs."""
        rows = self._rows(self.names("bucket"))
        if rows is None:
            return self.spark.createDataFrame([], "graph_id long, src long, dst long")
        return rows.where("present").select(*PAIR)
