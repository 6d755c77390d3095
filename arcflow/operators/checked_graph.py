"""A graph made of a vertex table and an arc table, checked before any work starts.

The vertex table needs a column ``id``, the arc table ``src`` and ``dst``, all of one type; other
columns stay.  Arcs with an end that isn't a vertex are dangling: they are kept apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.session import durable_root, join_small

# Up to so many ids without a vertex are sent to every task, which spares a shuffle of all arcs.
MAX_SENT_IDS = 1_000_000


@dataclass(frozen=True)
class CheckedGraph:
    """``vertices`` and ``all_arcs`` as given; build it with :meth:`from_tables`."""

    vertices: DataFrame
    all_arcs: DataFrame

    @classmethod
    def from_tables(cls, vertices: DataFrame, arcs: DataFrame) -> CheckedGraph:
        """Raise a ValueError, without starting a job, if a table lacks a column or types differ."""
        for table, df, needed in (("vertex", vertices, ["id"]), ("arc", arcs, ["src", "dst"])):
            if missing := [c for c in needed if c not in df.columns]:
                raise ValueError(f"the {table} table lacks {', '.join(missing)}; it has {', '.join(df.columns)}")
        kinds = {"id": vertices.schema["id"].dataType} | {c: arcs.schema[c].dataType for c in ("src", "dst")}
        if len(set(kinds.values())) > 1:
            raise ValueError("ids differ in type: " + ", ".join(f"{c} {t.simpleString()}" for c, t in kinds.items()))
        return cls(vertices, arcs)

    @cached_property
    def _strangers(self) -> DataFrame:
        """Ids at the ends of arcs that are no vertices; stored once."""
        durable_root(self.all_arcs.sparkSession)
        ends = self.all_arcs.select(F.explode(F.array("src", "dst")).alias("id")).where("id IS NOT NULL").distinct()
        return ends.join(self.vertices.select("id"), "id", "left_anti").checkpoint()

    @cached_property
    def _ends_checked(self) -> DataFrame:
        """All arcs with ``dangling``."""
        arcs, dangling = self.all_arcs, F.col("src").isNull() | F.col("dst").isNull()
        for end in ("src", "dst"):
            unknown = self._strangers.select(F.col("id").alias(end), F.lit(True).alias(f"_{end}_unknown"))
            arcs = join_small(arcs, unknown, end, "left", MAX_SENT_IDS)
            dangling |= F.col(f"_{end}_unknown").isNotNull()
        return arcs.select(*self.all_arcs.columns, dangling.alias("dangling"))

    @property
    def arcs(self) -> DataFrame:
        """Arcs between two vertices of the graph."""
        return self._ends_checked.where("NOT dangling").drop("dangling")

    @property
    def dangling(self) -> DataFrame:
        """Arcs with an end that is null or no vertex."""
        return self._ends_checked.where("dangling").drop("dangling")
