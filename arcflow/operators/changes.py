"""Arc changes: deduplication, merge into stored arcs, and activity counts.

A change adds or removes one arc (src, dst) of a graph at an event time; changes may
be redelivered (identical rows sharing ``change_id``), arrive late, or name arcs
that do not exist.  Merging is "latest event wins" per arc, so applying a change
twice, or in any arrival order, gives the same arc set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions.formatting import micros_between

LATE_AFTER_SECONDS = 2 * 3600


def normalise(changes: DataFrame) -> DataFrame:
    """Columns as stored, ``op`` trimmed and lower-cased (``ADD`` is ``add``)."""
    return changes.withColumn("op", F.lower(F.trim("op")))


def dedup(changes: DataFrame) -> DataFrame:
    """One row per change_id (copies are identical, so any copy will do)."""
    return normalise(changes).dropDuplicates(["change_id"])


def degree_counts(changes: DataFrame) -> DataFrame:
    """Per (graph_id, id): adds and removes as source and as target."""
    ends = changes.select("graph_id", F.col("src").alias("id"), F.lit("out").alias("role"), "op").unionByName(
        changes.select("graph_id", F.col("dst").alias("id"), F.lit("in").alias("role"), "op"))
    return count_roles(ends)


def count_roles(ends: DataFrame) -> DataFrame:
    def c(role: str, op: str) -> F.Column:
        return F.count_if((F.col("role") == role) & (F.col("op") == op))

    return ends.groupBy("graph_id", "id").agg(
        c("out", "add").alias("adds_out"), c("out", "remove").alias("removes_out"),
        c("in", "add").alias("adds_in"), c("in", "remove").alias("removes_in"))


def is_late() -> F.Column:
    """True for a change ingested more than two hours after its event."""
    return micros_between(F.col("event_time"), F.col("ingest_time")) > LATE_AFTER_SECONDS * 1_000_000


def daily(changes: DataFrame) -> DataFrame:
    """Per graph and UTC day of event time: adds, removes and distinct active sources."""
    day = F.to_date(F.col("event_time"))
    return changes.groupBy("graph_id", day.alias("day")).agg(
        F.count_if(F.col("op") == "add").alias("adds"),
        F.count_if(F.col("op") == "remove").alias("removes"),
        F.count_distinct("src").alias("active_sources"),
    )
