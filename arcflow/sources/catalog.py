"""Readers for the graph catalog, CSR arrays, vertex mapping, run records and changes.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``.  The readers select
only the columns a table is defined by, so Catalyst prunes the scan, and they remove
identical repeated rows where the table may hold copies.  Removing copies is a
shuffle; readers that feed a later shuffle on a compatible key take the key so the
two share one exchange (see :func:`csr_targets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names of each input table, in stored order.
TABLE_COLUMNS = {
    "graph_meta": ["graph_id", "name", "n_nodes", "n_edges", "directed", "registered_at", "storage_uri"],
    "csr_indptr": ["graph_id", "pos", "ptr"],
    "csr_indices": ["graph_id", "pos", "target"],
    "node_map": ["graph_id", "node_id", "user_id"],
    "user_profiles": ["user_id", "handle", "display_name", "country", "joined_at", "bio"],
    "bench_runs": [
        "run_id", "engine", "graph_id", "host", "driver_memory", "shuffle_partitions",
        "reset_probability", "tol", "max_iter", "sample_interval", "started_at", "returncode",
    ],
    "rss_samples": ["run_id", "tick", "pid", "rss_bytes", "sampled_at"],
    "run_logs": ["run_id", "line_no", "line"],
    "phase_marks": ["run_id", "seq", "phase", "ts"],
    "arc_changes": ["change_id", "graph_id", "src", "dst", "op", "event_time", "ingest_time"],
    "graph_versions": ["graph_id", "version", "exported_at", "n_nodes", "n_edges", "directed"],
    "version_indptr": ["graph_id", "version", "pos", "ptr"],
    "version_indices": ["graph_id", "version", "pos", "target"],
    "rank_seeds": ["graph_id", "node_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Raw table as stored."""
    return spark.read.parquet(table_path(base_dir, name))


def graph_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows, copies removed: graph_id, name, n_nodes, n_edges, directed, ..."""
    return read_table(spark, base_dir, "graph_meta").select(*TABLE_COLUMNS["graph_meta"]).dropDuplicates(["graph_id"])


def graph_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per catalogued graph: graph_id, n_nodes, n_edges, directed (null read as false)."""
    return (
        read_table(spark, base_dir, "graph_meta")
        .select(
            "graph_id",
            F.col("n_nodes").cast("long").alias("n_nodes"),
            F.col("n_edges").cast("long").alias("n_edges"),
            F.coalesce(F.col("directed").cast("boolean"), F.lit(False)).alias("directed"),
        )
        .dropDuplicates(["graph_id"])
    )


def csr_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset rows (graph_id, pos, ptr) as stored; copies are removed by the consumers."""
    return read_table(spark, base_dir, "csr_indptr").select(
        F.col("graph_id").cast("long"), F.col("pos").cast("long"), F.col("ptr").cast("long")
    )


def csr_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target rows (graph_id, pos, target) as stored; copies are removed by the consumers."""
    return read_table(spark, base_dir, "csr_indices").select(
        F.col("graph_id").cast("long"), F.col("pos").cast("long"), F.col("target").cast("long")
    )


def node_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex to person mapping, copies removed: graph_id, node_id, user_id."""
    return read_table(spark, base_dir, "node_map").select(*TABLE_COLUMNS["node_map"]).dropDuplicates()


def user_profiles(spark: SparkSession, base_dir: str, columns=("user_id", "handle", "country")) -> DataFrame:
    """Profiles keyed by the unique user_id; only the requested columns are scanned."""
    return read_table(spark, base_dir, "user_profiles").select(*columns)


def bench_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bench_runs").select(*TABLE_COLUMNS["bench_runs"])


def rss_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory readings as stored.  A copy shares run_id, tick and pid; the consumers
    remove copies inside their own per-tick aggregation, saving a shuffle."""
    return read_table(spark, base_dir, "rss_samples").select(*TABLE_COLUMNS["rss_samples"])


def run_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Console lines, copies removed (a copy shares run_id and line_no)."""
    return (
        read_table(spark, base_dir, "run_logs")
        .select(*TABLE_COLUMNS["run_logs"])
        .dropDuplicates(["run_id", "line_no"])
    )


def phase_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase marks, copies removed (a copy shares run_id and seq)."""
    return (
        read_table(spark, base_dir, "phase_marks")
        .select(*TABLE_COLUMNS["phase_marks"])
        .dropDuplicates(["run_id", "seq"])
    )


def arc_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arc changes as stored, redelivered copies included."""
    return read_table(spark, base_dir, "arc_changes").select(*TABLE_COLUMNS["arc_changes"])


def rank_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices to centre a ranking on, copies removed; some may be outside their graph."""
    return read_table(spark, base_dir, "rank_seeds").select(*TABLE_COLUMNS["rank_seeds"]).dropDuplicates()
