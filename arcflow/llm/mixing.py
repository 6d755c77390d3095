"""Mixing sources to target weights, cut at each source's exact word budget.

Every document gets a random key by hash.  Within its source, documents are taken in the order of
their keys until the source's budget is spent; the document on the line gives only as many
words as are left.  A budget above the source's size repeats it: whole epochs first, the rest in
key order.

Sizes are summed in two steps, so that no task sees a whole source: keys are cut into ranges, the
range totals give each range its start, and running sums are made within a range.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.llm.columns import free_name
from arcflow.session import durable_root

MOST_EPOCHS = 3
#: Documents in one range of keys, about.
RANGE_ROWS = 10_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: the given ones in turn, over sources by code point with null last.

    ``sources`` has one row per source, so ordering them takes one small task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[place % len(weights)])


def budgets(sources: DataFrame, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): shares of the sum of all sizes.

    Targets are in proportion to the weights but at most ``most_epochs`` times a source's
    size.  What a capped source can't take is shared among the others by weight, until none is
    above.  Each round needs one row of sums; targets of the sources left open only grow.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * most_epochs
    level = 0.0
    while True:
        capped = limit <= F.lit(level) * F.col("weight")
        spent, weight = sources.agg(
            F.sum(F.when(capped, limit).otherwise(0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not weight:
            break
        raised = (total - spent) / weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn(
        "target", F.least(limit.cast("double"), F.lit(level) * F.col("weight"))
    )


def mix(
    docs: DataFrame,
    weigh=cyclic_weights,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most_epochs: int = MOST_EPOCHS,
    row_col: str | None = None,
) -> DataFrame:
    """(id, source, size, source_size, target, epochs, part, taken) of each row.

    ``epochs`` counts whole copies in the mix, ``part`` the words of one more copy that is cut,
    ``taken`` all words.  ``weigh`` adds ``weight`` to rows of (source, source_size).  Null is a
    source like others.  Rows with equal ids and texts share a key and are cut one after another.
    ``row_col`` names a column of unique numbers, which is then returned as well; rows with a null id
    get their key from it.
    """
    durable_root(docs.sparkSession)
    own = [row_col] if row_col else []
    named = F.xxhash64(F.col(id_col))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(text_col).alias("size"),
        (F.when(F.col(id_col).isNull(), F.xxhash64(row_col)).otherwise(named) if row_col else named).alias("key"),
        *own,
    ).checkpoint()
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    planned = (
        budgets(weigh(totals).checkpoint(), most_epochs)
        .withColumn("ranges", F.ceil(F.col("rows") / RANGE_ROWS))
        .withColumn(
            "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
        )
        .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size"))
        .withColumnRenamed("source", "own_source")
    )
    ranged = sized.join(planned, F.col("source").eqNullSafe(F.col("own_source"))).withColumn(
        "range", F.floor((F.col("key") / 2.0**64 + 0.5) * F.col("ranges"))
    )
    starts = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn(
            "start",
            F.sum("range_size").over(Window.partitionBy("source").orderBy("range"))
            - F.col("range_size"),
        )
        .select(F.col("source").alias("range_source"), F.col("range").alias("range_id"), "start")
    )
    running = Window.partitionBy("source", "range").orderBy("key", "id", "size", *own).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        ranged.join(
            starts,
            F.col("source").eqNullSafe(F.col("range_source")) & (F.col("range") == F.col("range_id")),
        )
        .withColumn("before", F.col("start") + F.sum("size").over(running) - F.col("size"))
        .withColumn("part", F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before"))))
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source_col),
            "size",
            "source_size",
            "target",
            "epochs",
            "part",
            (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
            *own,
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as their mixture takes them.

    Documents stay whole: a cut copy counts as one if at least half of it is taken.  Documents
    without words are taken once per epoch.  Ids may be null or repeated: rows are numbered, and
    written with their numbers to the checkpoint folder, so that each finds its own share.  Other
    columns may have any names.
    """
    spark = docs.sparkSession
    written = f"{durable_root(spark)}/numbered-{uuid.uuid4()}"
    row, copies, copy = (free_name(docs, name) for name in ("mixed_row", "mixed_copies", "mixed_copy"))
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(written)
    numbered = spark.read.parquet(written)
    taken = mix(numbered, id_col=id_col, row_col=row).select(
        row,
        (F.col("epochs") + (F.col("part") * 2 >= F.greatest("size", F.lit(1))).cast("long")).alias(copies),
    ).where(F.col(copies) > 0)
    return (
        numbered.join(taken, row)
        .select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias(copy))
        .drop(copy)
    )
