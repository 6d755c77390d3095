"""Arc-change jobs in batch: merge changes into the stored arcs, re-rank, daily summary.

The streaming counterparts (deduplication, running degree counts, hourly windows)
are in :mod:`arcflow.streaming.change_streams`.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import changes as ops
from arcflow.operators.graph import CsrCatalog, restrict_to_graphs
from arcflow.plans.graph_jobs import job_home
from arcflow.plans.rank_jobs import norm_ranks_of_arcs
from arcflow.session import fingerprint, input_fingerprint, join_small
from arcflow.sources import catalog
from arcflow.sources.arc_table import ArcTable

# Raise this when the merge rules change: stored arcs are then merged anew.
MERGE_VERSION = 2


def stored_current_arcs(spark: SparkSession, base_dir: str, out_dir: str | None = None
                        ) -> tuple[list[int], DataFrame, DataFrame]:
    """Merge the changes that came since the last call into the stored arcs.

    Returns the ids of the sound graphs with changes, their sizes and their current arcs.  Only
    change files not merged before are read, and only the buckets of the pairs that they name are
    written.  A graph's own arcs enter the table with its first change.
    """
    sg = CsrCatalog.read(spark, base_dir).sound()
    changes = catalog.arc_changes(spark, base_dir)
    stamps = input_fingerprint(changes)
    root = f"{job_home(spark, 'arc_changes_apply', out_dir)}/{fingerprint(sg.key_parts(), MERGE_VERSION)}"
    # A table that holds changes of a file since replaced or removed is left, and another begun.
    table = next(t for t in (ArcTable(spark, f"{root}/{i}") for i in count()) if t.names("file") <= set(stamps))
    new = sorted(set(stamps) - table.names("file"))
    if new:
        fresh = spark.read.schema(changes.schema).parquet(*[stamp.rsplit(":", 2)[0] for stamp in new])
        fresh = ops.normalise(restrict_to_graphs(fresh, sg.ids))
        named = {row.graph_id for row in fresh.select("graph_id").distinct().collect()}
        added = sorted(named - {int(g) for g in table.names("graph")})
        events = join_small(fresh, sg.sizes.select("graph_id", "n_nodes"), "graph_id").where(
            "least(src, dst) >= 0 AND greatest(src, dst) < n_nodes")
        rows = events.select("graph_id", "src", "dst", (F.col("op") == "add").alias("present"), "event_time", "change_id")
        expected = 0
        if added:
            own = restrict_to_graphs(sg.arc_pairs(), added).select(
                "graph_id", "src", "dst", F.lit(True).alias("present"),
                F.lit(None).cast(rows.schema["event_time"].dataType).alias("event_time"),
                F.lit(None).cast("long").alias("change_id"))
            rows = rows.unionByName(own)
            expected = restrict_to_graphs(sg.sizes, added).agg(F.sum("n_edges")).first()[0] or 0
        table.merge(rows, {"file": new, "graph": map(str, added)}, expected)
    ids = sorted(int(g) for g in table.names("graph"))
    return ids, restrict_to_graphs(sg.sizes, ids), table.arcs()


def arc_changes_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the changes into each changed graph's arcs (latest event wins) and store the result
    as the graph's current edge table: (graph_id, src, dst).

    The merge is a function of the set of changes, so rerunning after a stop applies
    every change exactly once.
    """
    return stored_current_arcs(spark, base_dir, out_dir)[2]


def changed_graph_rank(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Norm-stopped, renormalised ranks of every changed sound graph on its current arcs.

    The merged arcs are stored first (as :func:`arc_changes_apply` does) and ranked
    from the stored table."""
    ids, sizes, arcs = stored_current_arcs(spark, base_dir, out_dir)
    return norm_ranks_of_arcs(spark, ids, sizes, arcs)


def daily_arc_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per graph and day: additions, removals and distinct active sources."""
    return ops.daily(ops.dedup(catalog.arc_changes(spark, base_dir)))
