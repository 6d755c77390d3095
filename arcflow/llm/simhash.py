"""SimHash near-duplicate detection with deletion-variant signatures.

Fingerprints of 64 bits within ``MAX_BITS`` (two) bits of each other are linked.  Cut in two
halves, one half of such a pair differs in one bit at most.  Each half is therefore indexed 32
times, each time with another bit as a wildcard; linked fingerprints meet under at least one
key, and each meeting is verified on the full fingerprints.

A key that many different fingerprints share would yield all their pairs.  The fingerprints
under such keys are indexed with two wildcards over all 64 bits instead: at most four can then
share a key, and each two that do are linked.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.operators.components import connected_components
from arcflow.session import durable_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Fingerprints under one key that are still compared pair by pair.
PAIRWISE = 256
#: Hashes of a long text that are counted at once.
HASH_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes have it.

    Words are separated by ASCII white space, A-Z count as a-z.  A text with fewer words than
    a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASH_BLOCK):
        block = np.fromiter(hashes, "<u8", min(HASH_BLOCK, count - start))
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count, bitorder="little").tobytes(), "little")


def fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """(id, fingerprint long) of each row; the long holds the 64 bits."""

    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        found = np.array([fingerprint(x, shingle_words) for x in text], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select(F.col(id_col), simhash(F.col(text_col)).alias("fingerprint"))


def _one_wildcard_keys(fingerprint: str) -> Column:
    """64 keys: each half with each of its bits cleared, tagged with that bit's place."""
    return F.expr(
        f"""transform(sequence(0, 63), bit ->
              (shiftrightunsigned({fingerprint}, bit div 32 * 32) & 4294967295L
                & ~shiftleft(1L, bit % 32))
              | shiftleft(bigint(bit), 32))"""
    )


def _two_wildcard_keys(fingerprint: str) -> Column:
    """2016 keys: the fingerprint with each pair of its bits cleared, and the pair."""
    return F.expr(
        f"""flatten(transform(sequence(1, 63), high -> transform(sequence(0, high - 1), low ->
              struct(high * 64 + low AS places,
                     {fingerprint} & ~(shiftleft(1L, high) | shiftleft(1L, low)) AS rest))))"""
    )


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join the different values of ``fingerprint`` within two bits.

    Two such values are linked directly, or through others that are within two bits as well.
    """
    prints = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    keys = prints.select("fingerprint", F.explode(_one_wildcard_keys("fingerprint")).alias("key"))
    shared = keys.groupBy("key").count().where("count > 1")
    # Spark takes the keys for as few as the fingerprints that they are generated from.  Without the
    # hint it would broadcast them, through the driver's memory.
    met = keys.join(shared.hint("merge"), "key").checkpoint()

    few = (
        met.where(F.col("count") <= PAIRWISE)
        .groupBy("key")
        .agg(F.collect_set("fingerprint").alias("all"))
        .select(F.explode("all").alias("a"), "all")
        .select("a", F.expr(f"explode(filter(all, b -> a < b AND bit_count(a ^ b) <= {MAX_BITS})) AS b"))
    )
    many = (
        met.where(F.col("count") > PAIRWISE)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(_two_wildcard_keys("fingerprint")).alias("key"))
        .groupBy("key")
        .agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
        .where("size(all) > 1")
        .select("a", F.explode("all").alias("b"))
        .where("a < b")
    )
    return few.unionByName(many).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """(id, fingerprint long, component_id) of each row; component_id is the smallest linked id.

    Null and empty texts have fingerprint 0 and are linked like any others.  Rows with a null
    id are returned with the component of their text.  Repeated rows stay repeated.
    """
    durable_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    joined = connected_components(links(first), "a", "b").select(
        F.col("vertex").alias("fingerprint"), F.col("component")
    )
    classes = first.join(joined, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate component: the one of smallest id, null last.

    Rows are told apart by id and text, so different texts may share an id.  Of repeated rows
    with the same id and text, any one is kept.  Other columns may have any names.
    """
    digest = F.xxhash64(text_col)
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest.alias("digest"))
    marked = (
        near_duplicates(docs.select(row.alias("row"), text_col), "row", text_col)
        .groupBy("row")
        .agg(F.count("*").alias("rows"), F.first(F.col("row").eqNullSafe(F.col("component_id"))).alias("kept"))
        .where("rows > 1 OR NOT kept")
        .select(F.col("row.id").alias("marked_id"), F.col("row.digest").alias("marked_digest"), "kept")
        .checkpoint()
    )
    same = docs[id_col].eqNullSafe(marked["marked_id"]) & (F.xxhash64(docs[text_col]) == marked["marked_digest"])
    repeated = docs.join(marked.where(marked["kept"]), same, "left_semi").dropDuplicates([id_col, text_col])
    return docs.join(marked, same, "left_anti").unionByName(repeated)
