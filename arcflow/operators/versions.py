"""Successive exports of the same graph: their checks, their differences, and an audit of changes.

The stored graph is version 1; later exports have their own offsets and targets.  Every table here
carries ``graph_id`` and ``version``.  Comparisons are aggregations over (graph, version, src, dst)
in which both sides meet, so that no join sees a hub's arcs at one key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcflow.operators import csr
from arcflow.operators.changes import normalise
from arcflow.session import durable_root, join_small, spread
from arcflow.sources import catalog

EXPORT = ["graph_id", "version"]
PAIR = [*EXPORT, "src", "dst"]


def _keyed(df: DataFrame) -> DataFrame:
    """Graph and version in one column named ``graph_id``, as the CSR operators expect it."""
    return df.withColumn("graph_id", F.struct(*EXPORT)).drop("version")


def _unkeyed(df: DataFrame) -> DataFrame:
    return df.withColumn("version", F.col("graph_id.version")).withColumn("graph_id", F.col("graph_id.graph_id"))


@dataclass(frozen=True)
class Exports:
    """All exports of all graphs: ``sizes`` as declared, with ``exported_at``, offsets and targets."""

    sizes: DataFrame
    offsets: DataFrame
    targets: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> Exports:
        def both(first: DataFrame, table: str) -> DataFrame:
            later = catalog.read_table(spark, base_dir, table).where("version >= 2")
            return first.withColumn("version", F.lit(1).cast("long")).unionByName(
                later.select([F.col(c).cast(first.schema[c].dataType) if c in first.columns else F.col(c).cast("long")
                              for c in ("version", *first.columns)]))

        times = catalog.read_table(spark, base_dir, "graph_versions").groupBy(*EXPORT).agg(
            F.min("exported_at").alias("exported_at"))
        sizes = catalog.graph_sizes(spark, base_dir).drop("directed")
        return cls(
            both(sizes, "graph_versions").dropDuplicates(EXPORT).join(times, EXPORT, "left"),
            both(catalog.csr_offsets(spark, base_dir), "version_indptr"),
            both(catalog.csr_targets(spark, base_dir), "version_indices"),
        )

    @cached_property
    def checks(self) -> DataFrame:
        """One row per export: whether it is sound, else the first rule it breaks; stored once."""
        durable_root(self.sizes.sparkSession)
        sizes = self.sizes.select(*EXPORT, "exported_at")
        found = csr.validate(_keyed(self.sizes.drop("exported_at")), _keyed(self.offsets), _keyed(self.targets))
        return _unkeyed(found).join(sizes, EXPORT, "left").checkpoint()

    @property
    def sound(self) -> DataFrame:
        return self.checks.where(csr.SOUND)

    def pairs(self, exports: DataFrame) -> DataFrame:
        """(graph_id, version, src, dst, copies) of the given exports, with their other columns.

        ``exports`` has one or more rows per export, which must be sound; each gives its own pairs.
        """
        rows = self.sound.agg(F.sum("n_edges")).first()[0] or 0
        wanted = exports.select(*EXPORT).distinct()
        offsets, targets = (_keyed(join_small(t, wanted, EXPORT)) for t in (self.offsets, self.targets))
        arcs = _unkeyed(csr.sweep_arcs(csr.vertex_slices(offsets), targets, rows)).select(*PAIR)
        # Pairs of all versions meet in one task, so that comparing them needs no further shuffle.
        arcs = spread(arcs, rows, "graph_id", "src", "dst")
        return join_small(arcs.groupBy(*PAIR).agg(F.count("*").alias("copies")), exports, EXPORT)


def snapshot_diff(exports: Exports) -> DataFrame:
    """Pairs whose number of copies differs between a sound export and the sound one before it.

    (graph_id, version, base_version, src, dst, op, copies_before, copies_after).
    """
    order = Window.partitionBy("graph_id").orderBy("version")
    steps = exports.sound.select(
        *EXPORT, F.lag("version").over(order).alias("before"), F.lead("version").over(order).alias("next"))
    # An export is compared with the one before it, and serves the next one as its base.
    sides = steps.select(*EXPORT, F.explode(F.array(
        F.struct(F.col("version").alias("compared"), F.col("before").alias("base_version"), F.lit(1).alias("after")),
        F.struct(F.col("next").alias("compared"), F.col("version").alias("base_version"), F.lit(0).alias("after")),
    )).alias("side")).select(*EXPORT, "side.*").where("compared IS NOT NULL AND base_version IS NOT NULL")
    counts = exports.pairs(sides).groupBy("graph_id", "compared", "base_version", "src", "dst").agg(
        F.sum(F.expr("if(after = 0, copies, 0L)")).alias("copies_before"),
        F.sum(F.expr("if(after = 1, copies, 0L)")).alias("copies_after"))
    return counts.where("copies_before != copies_after").select(
        "graph_id", F.col("compared").alias("version"), "base_version", "src", "dst",
        F.expr("if(copies_after > copies_before, 'add', 'remove')").alias("op"), "copies_before", "copies_after")


def audited(exports: Exports) -> DataFrame:
    """Sound later exports of graphs whose stored form is sound, with size and time."""
    first = exports.sound.where("version = 1").select("graph_id")
    return join_small(exports.sound.where("version > 1"), first, "graph_id").select(
        *EXPORT, "n_nodes", "exported_at")


def replay(exports: Exports, changes: DataFrame) -> DataFrame:
    """(graph_id, version, src, dst, expected, found) for every pair expected or found.

    Expected in an export are the stored graph's pairs after all changes up to its time: per pair
    the latest event decides.  Changes that name vertices outside the export are ignored.  As only
    the latest event counts, redelivered and late changes need no care.
    """
    later = audited(exports)
    # The stored graph takes part once per later export, each export as itself.
    parts = later.select("graph_id", F.lit(1).cast("long").alias("version"), F.col("version").alias("compared"))
    parts = parts.unionByName(later.select(*EXPORT, F.col("version").alias("compared")))
    pairs = exports.pairs(parts).select(
        "graph_id", F.col("compared").alias("version"), "src", "dst",
        (F.col("version") == 1).alias("stored"), (F.col("version") > 1).alias("found"),
        F.lit(None).cast("string").alias("op"), F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast(changes.schema["event_time"].dataType).alias("event_time"))
    events = join_small(normalise(changes), later, "graph_id").where(
        "event_time <= exported_at AND least(src, dst) >= 0 AND greatest(src, dst) < n_nodes")
    events = events.select(*PAIR, F.lit(False).alias("stored"), F.lit(False).alias("found"),
                           "op", "change_id", "event_time")
    last = F.max_by("op", F.when(F.col("op").isNotNull(), F.struct("event_time", "change_id")))
    return pairs.unionByName(events).groupBy(*PAIR).agg(
        F.max("stored").alias("stored"), F.max("found").alias("found"), last.alias("op")
    ).select(*PAIR, F.coalesce(F.col("op") == "add", "stored").alias("expected"), "found").where("expected OR found")
