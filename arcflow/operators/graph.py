"""Graphs as DataFrames: the catalog, CSR tables and the decoded arcs of sound graphs.

A :class:`CsrCatalog` holds the three stored tables.  :meth:`CsrCatalog.sound` checks
them (see :func:`arcflow.operators.csr.validate`) and returns :class:`SoundGraphs`:
the declared sizes, vertex slices and decoded arcs of every graph that passed.  All
tables carry ``graph_id``, so every operator runs over all graphs at once and Spark
partitions the work by graph and vertex, never by graph alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from arcflow.operators import csr
from arcflow.session import durable_root, fingerprint, input_fingerprint, join_small, spread
from arcflow.sources import catalog

# Above this many graphs, restricting tables to a graph list uses a semi-join instead
# of an IN-list literal (which Parquet pushdown prefers).
MAX_INLINE_GRAPH_IDS = 10_000


def restrict_to_graphs(df: DataFrame, ids: list[int] | DataFrame) -> DataFrame:
    """Keep rows of the listed graphs.

    A short list becomes an ``IN`` predicate that reaches the Parquet scan; a long
    one, or a DataFrame of ids, a left-semi join.
    """
    if isinstance(ids, DataFrame):
        return df.join(ids.select("graph_id").distinct(), "graph_id", "left_semi")
    if len(ids) <= MAX_INLINE_GRAPH_IDS:
        return df.where(F.col("graph_id").isin(list(ids)))
    spark = df.sparkSession
    return df.join(spark.createDataFrame([(i,) for i in ids], "graph_id long"), "graph_id", "left_semi")


@dataclass(frozen=True)
class CsrCatalog:
    """The stored tables: one catalog row per graph, offsets and targets as stored."""

    sizes: DataFrame
    offsets: DataFrame
    targets: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "CsrCatalog":
        return cls(
            catalog.graph_sizes(spark, base_dir),
            catalog.csr_offsets(spark, base_dir),
            catalog.csr_targets(spark, base_dir),
        )

    def validation(self) -> DataFrame:
        return csr.validate(self.sizes, self.offsets, self.targets)

    def sound_ids(self, validation: DataFrame | None = None) -> list[int]:
        """Ids of the graphs that pass validation.

        For stored inputs the list is kept under ``spark.checkpoint.dir``, keyed by the
        input files and the version of the rules, so jobs over the same tables validate once.
        """
        if validation is not None:
            return sorted(r.graph_id for r in validation.where(F.col(csr.SOUND)).select("graph_id").collect())
        spark = self.sizes.sparkSession
        files = input_fingerprint(self.sizes, self.offsets, self.targets)
        stored = not files[0].startswith("in-memory:")
        path = (f"{durable_root(spark)}/arcflow/sound_graphs/"
                f"{fingerprint(files, csr.VALIDATION_VERSION)}")
        if stored:
            try:
                return sorted(r.graph_id for r in spark.read.parquet(path).collect())
            except AnalysisException:
                pass
        ids = sorted(r.graph_id for r in self.validation().where(F.col(csr.SOUND)).select("graph_id").collect())
        if stored:
            try:
                spark.createDataFrame([(i,) for i in ids], "graph_id long").coalesce(1).write.parquet(path)
            except AnalysisException:
                pass  # written meanwhile by another job over the same inputs: same list
        return ids

    def sound(self, validation: DataFrame | None = None) -> "SoundGraphs":
        """Restrict everything to the graphs that pass validation.

        The list of sound graphs is one row per graph, so it is collected and pushed
        into the scans as a predicate.
        """
        ids = self.sound_ids(validation)
        return SoundGraphs(
            ids=ids,
            sizes=restrict_to_graphs(self.sizes, ids),
            offsets=restrict_to_graphs(self.offsets, ids),
            targets=restrict_to_graphs(self.targets, ids),
        )


@dataclass(frozen=True)
class SoundGraphs:
    """Sound graphs: sizes, offsets and targets restricted to them, plus derived tables."""

    ids: list[int]
    sizes: DataFrame
    offsets: DataFrame
    targets: DataFrame

    @cached_property
    def slices(self) -> DataFrame:
        """(graph_id, src, start_idx, stop_idx, arcs), one row per vertex."""
        return csr.vertex_slices(self.offsets)

    @cached_property
    def n_arcs(self) -> int:
        """Declared number of arcs of all graphs."""
        return self.sizes.agg(F.sum("n_edges")).first()[0] or 0

    @cached_property
    def distinct_targets(self) -> DataFrame:
        """Targets without copies, one row per arc position.

        Only graphs with more rows than declared arcs hold copies, so only theirs are removed.
        """
        rows = self.targets.groupBy("graph_id").agg(F.count("*").alias("rows"))
        copied = [r.graph_id for r in join_small(rows, self.sizes, "graph_id").where("rows > n_edges").collect()]
        # Copies share their range of positions.
        ranged = self.targets.withColumn("range", F.expr(f"pos div {csr.COARSE_WIDTH}"))
        targets = spread(ranged, self.n_arcs, "graph_id", "range")
        if copied:
            single = restrict_to_graphs(targets, sorted(set(self.ids) - set(copied)))
            targets = single.unionByName(
                restrict_to_graphs(targets, copied).dropDuplicates(["graph_id", "range", "pos"]))
        return targets.drop("range")

    @cached_property
    def arrivals(self) -> DataFrame:
        """(graph_id, dst), one row per stored arc; read off the targets, without decoding arcs."""
        return self.distinct_targets.select("graph_id", F.col("target").alias("dst"))

    @cached_property
    def arcs(self) -> DataFrame:
        """(graph_id, src, dst, pos, slot, out_degree), one row per stored arc."""
        return csr.sweep_arcs(self.slices, self.targets, self.n_arcs)

    @cached_property
    def vertices(self) -> DataFrame:
        """(graph_id, id) for id in 0..n_nodes-1."""
        return csr.vertex_range(self.sizes)

    @cached_property
    def out_degrees(self) -> DataFrame:
        """(graph_id, id, out_degree) for vertices with at least one out-arc.

        Read off the offsets (slice lengths), so no aggregation over arcs is needed.
        """
        return self.slices.where(F.col("arcs") > 0).select(
            "graph_id", F.col("src").alias("id"), F.col("arcs").alias("out_degree")
        )

    def key_parts(self) -> list:
        """Identity of these graphs for durable iteration state."""
        return [self.ids, input_fingerprint(self.offsets, self.targets, self.sizes)]

    def arc_pairs(self) -> DataFrame:
        """(graph_id, src, dst) only."""
        return self.arcs.select("graph_id", "src", "dst")


def load_sound_graphs(spark: SparkSession, base_dir: str) -> SoundGraphs:
    return CsrCatalog.read(spark, base_dir).sound()
