"""Jobs over graphs that were exported more than once, and over the people behind all graphs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.operators import versions
from arcflow.operators.checked_graph import CheckedGraph
from arcflow.plans.graph_jobs import job_output, user_edges
from arcflow.sources import catalog


def graph_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arcs added and removed between successive sound exports of each graph, with their copies."""
    return versions.snapshot_diff(versions.Exports.read(spark, base_dir))


def change_stream_audit_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arcs on which a later export disagrees with the stored graph and its changes up to then.

    Returns (graph_id, version, src, dst, fault), fault being ``missing`` from the export or
    ``unexpected`` in it.  Writes them as ``faults``, and as ``exports`` one row per later export:
    why it wasn't audited, or its numbers of expected, found, missing and unexpected pairs.
    """
    out = job_output(spark, "change_stream_audit_job", out_dir)
    exports = versions.Exports.read(spark, base_dir)
    pairs = versions.replay(exports, catalog.arc_changes(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = pairs.groupBy(*versions.EXPORT).agg(
        F.count_if("expected").alias("expected"), F.count_if("found").alias("found"),
        F.expr("count_if(expected AND NOT found)").alias("missing"),
        F.expr("count_if(found AND NOT expected)").alias("unexpected"))
    stored = exports.checks.where("version = 1").select("graph_id", F.col("reason").alias("stored_reason"),
                                                        F.col("sound").alias("stored_sound"))
    later = exports.checks.where("version > 1").join(stored, "graph_id", "left")
    is_audited = F.col("sound") & F.coalesce("stored_sound", F.lit(False))
    # An export without any pair, expected or found, agrees: its counts are 0.
    numbers = [F.when(is_audited, F.coalesce(c, F.lit(0))).alias(c)
               for c in ("expected", "found", "missing", "unexpected")]
    later.join(counts, versions.EXPORT, "left").select(
        *versions.EXPORT, "reason", "stored_reason", *numbers).write.parquet(f"{out}/exports")
    pairs.where("expected != found").select(
        *versions.PAIR, F.expr("if(expected, 'missing', 'unexpected')").alias("fault")).write.parquet(f"{out}/faults")
    pairs.unpersist()
    return spark.read.parquet(f"{out}/faults")


def people_graph_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One graph of people from the arcs of all mapped graphs: (src, dst, arcs, graphs) per pair.

    Writes the vertex table (people without arcs included), the pairs, and the dangling arcs, whose
    ends have no profile, with the number of their copies.
    """
    out = job_output(spark, "people_graph_job", out_dir)
    people = catalog.user_profiles(spark, base_dir).withColumnRenamed("user_id", "id")
    arcs = user_edges(spark, base_dir).groupBy(
        "graph_id", F.col("src_user").alias("src"), F.col("dst_user").alias("dst")).agg(F.count("*").alias("copies"))
    arcs.write.parquet(f"{out}/arcs_by_graph")
    graph = CheckedGraph.from_tables(people, spark.read.parquet(f"{out}/arcs_by_graph"))
    graph.vertices.write.parquet(f"{out}/vertices")
    graph.dangling.write.parquet(f"{out}/dangling")
    graph.arcs.groupBy("src", "dst").agg(
        F.sum("copies").alias("arcs"), F.count("*").alias("graphs")).write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")
