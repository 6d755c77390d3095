"""Bounded, repeatable samples of labelled texts for training small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def balanced_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int
) -> list[tuple[str, object]]:
    """About ``per_label`` (text, label) pairs of each label, at most twice as many.

    Ids are chosen from ``labels`` by hash, so reruns agree; only the chosen ones, whose number
    is bounded, are sent to the texts.  Rows with a null id, label or text are left out.
    """
    rows = labels.select(F.col(id_col).alias("chosen_id"), F.col(label_col).alias("label")).where(
        "chosen_id IS NOT NULL AND label IS NOT NULL"
    )
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return []
    share = F.create_map(
        *[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, per_label / n))]
    )
    chosen = (
        rows.withColumn("hash", F.xxhash64("chosen_id"))
        .where((F.pmod("hash", F.lit(HASH_RANGE)) / HASH_RANGE) < share[F.col("label")])
        .orderBy("hash", "label")
        .limit(2 * per_label * len(counts))
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    found = texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen_id")).select("hash", "label", "text")
    return [(r["text"], r["label"]) for r in sorted(found.collect(), key=lambda r: (r["hash"], str(r["label"]), r["text"]))]
