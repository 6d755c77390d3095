"""Connected components of many graphs at once, by alternating star contractions.

Links are kept from the larger vertex to a smaller one.  A large-star step links each
vertex's larger neighbours to the smallest vertex that it knows; a small-star step does so
for its smaller neighbours.  Alternated, they shrink every component to a star around its
smallest vertex within a number of rounds that grows with the logarithm of the size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.session import durable_root


def _to_smallest(links: DataFrame, by: list[str]) -> DataFrame:
    """Join each link (u, v) with the smallest v of its u; rows with null columns are absent."""
    smallest = links.groupBy(*by, "u").agg(F.min("v").alias("m"))
    return links.join(smallest, [*by, "u"])


def connected_components(
    edges: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()
) -> DataFrame:
    """(by..., vertex, component) for each vertex of an edge; component is its smallest vertex.

    Direction, repeats and self-loops don't matter.  Edges with a null end are left out.
    ``by`` names columns that hold apart several graphs.  Each round's links are cut from
    their lineage with a reliable checkpoint.
    """
    spark, by = edges.sparkSession, list(by)
    durable_root(spark)
    ends = edges.select(*by, F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    links = (
        ends.select(*by, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        mirrored = links.unionByName(
            links.where("u != v").select(*by, F.col("v").alias("u"), F.col("u").alias("v"))
        )
        large = (
            _to_smallest(mirrored, by)
            .where("v >= u")
            .select(*by, F.col("v").alias("u"), F.least("m", "u").alias("v"))
            .unionByName(links.select(*by, F.col("v").alias("u"), "v"))
            .distinct()
        )
        links = (
            _to_smallest(large, by)
            .select(*by, F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
            .distinct()
            .checkpoint()
        )
        now = links.agg(
            F.count("*"), F.expr(f"bit_xor(xxhash64({', '.join([*by, 'u', 'v'])}))")
        ).first()
        if now == before:
            return links.groupBy(*by, F.col("u").alias("vertex")).agg(
                F.min("v").alias("component")
            )
        before = now
