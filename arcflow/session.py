"""Session-level helpers: the shared folder for durable state, and size checks.

Iterative and streaming jobs keep their state in the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be visible to every executor (HDFS, S3,
a shared mount).  Only in local mode, and only when the setting is missing, does the
library create a private folder of its own.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOT: dict[int, str] = {}
# Rows that one task of a large sort or aggregation gets, about.
TASK_ROWS = 1 << 20


def durable_root(spark: SparkSession) -> str:
    """Return the shared folder for durable job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        key = id(sc)
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="arcflow-state-")
        root = _LOCAL_ROOT[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fingerprint(*parts: object) -> str:
    """Stable short hash of job parameters and input file lists."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def input_fingerprint(*frames: DataFrame) -> list[str]:
    """Key durable state to its inputs: path, size and modification time of their files.

    A table replaced in place therefore gets new state.  A DataFrame built in memory has
    no files; it gets a fresh random key, so its state is never reused by another run.
    """
    files: set[str] = set()
    for df in frames:
        found = df.inputFiles()
        if not found:
            return [f"in-memory:{uuid.uuid4()}"]
        files.update(unquote(f) for f in found)
    # Without its content column, this source only lists the files.
    listed = frames[0].sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(sorted(files))
    stamps = listed.select("path", "length", F.unix_micros("modificationTime").alias("changed")).collect()
    return sorted(f"{r.path}:{r.length}:{r.changed}" for r in stamps)


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``keys`` to tasks of about ``TASK_ROWS`` rows each.

    The number of shuffle partitions is a setting, so with a growing table each task would need
    more and more memory.  It is used where it gives enough partitions.  Dealing rows out before they
    are grouped also spares each task that reads a table a map of nearly all its rows.
    """
    tasks = -(-rows // TASK_ROWS)
    enough = tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if enough else df.repartition(tasks, *keys)


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = 100_000,
) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting ``small`` only after checking its row count.

    Graph-level and run-level lookup tables (one row per graph or per engine) are
    normally tiny, but their size is not promised; beyond ``max_rows`` the join falls
    back to an ordinary shuffle join.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
