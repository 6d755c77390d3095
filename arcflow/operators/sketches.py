"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``); with
  accuracy ``A`` the rank error is at most ``n / A``.
* Heavy hitters use the Misra-Gries summary (Misra and Gries, 1982), kept per graph
  within each partition by :func:`heavy_hitters` and merged by summing counters,
  which keeps the error bound of mergeable summaries (Agarwal et al., 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (2 % error is > 4 sigma).
DISTINCT_RSD = 0.004
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_pairs(df: DataFrame, group: list[str], a: str, b: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct (a, b) pairs per group, as a double."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(F.xxhash64(a, b), rsd).cast("double").alias("distinct_estimate"))


def quantiles(df: DataFrame, group: list[str], col: str, qs: dict[str, float],
              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``col`` per group; each result is a value of the data."""
    probs = list(qs.values())
    agg = df.groupBy(*group).agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    return agg.select(*group, *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])


def _misra_gries(acc: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters per group (level 0 of the index): in a group with
    more, subtract its (k+1)-th largest counter from all and drop those left at 0."""
    sizes = acc.groupby(level=0).size()
    big = sizes.index[sizes > k]
    if len(big) == 0:
        return acc
    in_big = acc.index.get_level_values(0).isin(big)
    sub = acc[in_big]
    rank = sub.groupby(level=0).rank(method="first", ascending=False)
    cut = sub[rank == k + 1].groupby(level=0).max()
    reduced = sub - cut.reindex(sub.index.get_level_values(0)).to_numpy()
    return pd.concat([acc[~in_big], reduced[reduced > 0]])


def heavy_hitters(df: DataFrame, group: str, item: str, k: int) -> DataFrame:
    """Misra-Gries estimates (group, item, est) from one pass over ``df``.

    Each partition keeps at most ``k`` counters per group while it streams its Arrow
    batches; the partition summaries are then added up per (group, item).  For every
    item, ``true - m/(k+1) <= est <= true`` where ``m`` is the group's row count.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = None
        for b in batches:
            counts = b.groupby([group, item]).size()
            acc = counts if acc is None else acc.add(counts, fill_value=0)
            acc = _misra_gries(acc, k)
        if acc is None or acc.empty:
            yield pd.DataFrame({group: pd.Series([], dtype="int64"), item: pd.Series([], dtype="int64"),
                                "est": pd.Series([], dtype="int64")})
            return
        out = acc.rename("est").reset_index()
        out.columns = [group, item, "est"]
        yield out.astype({group: "int64", item: "int64", "est": "int64"})

    schema = f"{group} long, {item} long, est long"
    parts = df.select(group, item).where(F.col(item).isNotNull()).mapInPandas(summarise, schema)
    return parts.groupBy(group, item).agg(F.sum("est").alias("est"))
