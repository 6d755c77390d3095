"""How the word use of a language's sources differs, from run-length encoded count columns.

Every source of a language has a column: its count of each term of the language's vocabulary.
Terms that all sources use equally often are put next to each other and stored once with their
number, and each column is cut into runs of equal counts; most columns are long runs of zeros.
Two sources are then compared run by run: their run ends are merged, and the difference of the two
shares in each piece is multiplied by the piece's length.

Shares are smoothed, whole numbers of a billionth, so all results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import durable_root, join_small

#: A share is 1 + floor(ONE * (count + SMOOTHING) / (total + SMOOTHING * terms)).
ONE, SMOOTHING = 1_000_000_000, 5
#: A term belongs to a language's vocabulary if at least so many of its documents have it.
LEAST_DOCUMENTS = 30
#: Terms held by one task before it passes on their counts.
HELD_TERMS = 500_000
#: Terms times sources that one group compares at most, but for a single term.
BLOCK_CELLS = 1 << 18

#: A-Z become a-z, other letters and all bytes beyond ASCII stay, everything else parts terms.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents): occurrences, and documents with the term.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.  Null columns are
    read as ''.  Counts are summed in each task before they are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0

        def summed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, documents) in seen.items():
                terms = list(counts)
                yield pa.record_batch(
                    [
                        pa.array([lang] * len(terms), pa.string()),
                        pa.array([source] * len(terms), pa.string()),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array(counts.values(), pa.int64()),
                        pa.array([documents[term] for term in terms], pa.int64()),
                    ],
                    ["lang", "source", "term", "count", "documents"],
                )

        for batch in batches:
            for lang, source, text in zip(*(batch[i].to_pylist() for i in range(2)), batch[2]):
                words = Counter(text.as_buffer().to_pybytes().translate(_LETTERS).split())
                counts, documents = seen[lang, source]
                held -= len(counts)
                counts.update(words)
                documents.update(words.keys())
                held += len(counts)
                if held > HELD_TERMS:
                    yield from summed()
                    seen.clear()
                    held = 0
        yield from summed()

    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return (
        docs.select(*columns)
        .mapInArrow(count, "lang string, source string, term string, count long, documents long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    )


def share(count: str, total: str, terms: str) -> F.Column:
    """Smoothed share of a count, in billionths, in whole-number arithmetic; 0 without terms."""
    whole = f"nullif({total} + {SMOOTHING} * {terms}, 0)"
    return F.expr(
        f"coalesce(1 + (CAST({ONE} AS DECIMAL(10, 0)) * ({count} + {SMOOTHING})) div {whole}, 0)"
    )


def runs(rows: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(end of each run, its value) of every column, each row standing for ``lengths`` terms."""
    ends = np.cumsum(lengths)
    out = []
    for column in rows.T:
        last = np.append(column[1:] != column[:-1], True)
        out.append((ends[last], column[last]))
    return out


def distance(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum over all terms of the difference between two run-length encoded columns."""
    ends = np.union1d(a[0], b[0])
    apart = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int((apart * np.diff(ends, prepend=0)).sum())


def _compare(key: tuple, patterns: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances of all sources of a language over one block of its vocabulary."""
    sources = sources.sort_values("number")
    names = sources.source.tolist()
    columns = [(np.zeros(0, int), np.zeros(0, int))] * len(names)
    if len(patterns):
        place = pd.Series(range(len(names)), index=sources.number)
        rows = np.tile(sources.unseen.to_numpy(), (len(patterns), 1))
        at = np.repeat(np.arange(len(patterns)), patterns.numbers.str.len())
        rows[at, place[np.concatenate(patterns.numbers.tolist())]] = np.concatenate(patterns.shares.tolist())
        # Sort by the most telling columns first, so that the longest runs stay whole.
        order = np.lexsort(rows.T[np.argsort((rows != rows[0]).sum(axis=0))])
        columns = runs(rows[order], patterns.terms.to_numpy()[order])
    found = [
        (key[0], *pair, distance(a, b) if len(patterns) else 0)
        for (one, a), (other, b) in combinations(zip(names, columns), 2)
        for pair in ((one, other), (other, one))
    ]
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` gives the distance to every other source of the language: the sum, over the
    language's vocabulary, of the difference between the two sources' shares.  Part ``term`` gives
    the ``top_terms`` terms whose share in the source exceeds that in the whole language most.
    Both are ranked by falling value, then by item.  A language without vocabulary has distances
    of 0 and no terms; repeated rows count as often as they occur.

    Documents need the columns lang, source and text; others are ignored.
    """
    durable_root(docs.sparkSession)
    term = Window.partitionBy("lang", "term")
    used = (
        term_counts(docs)
        .withColumn("documents", F.sum("documents").over(term))
        .withColumn("in_lang", F.sum("count").over(term))
        .withColumn("first", F.min("source").over(term) == F.col("source"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
        .checkpoint()
    )
    langs = used.groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum(F.expr("if(first, in_lang, 0)")).alias("lang_total")
    )
    sources = (
        docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
        .distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("unseen", share("0", "total", "terms"))
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
        .withColumn("blocks", F.expr(f"1 + terms * count(*) OVER (PARTITION BY lang) div {BLOCK_CELLS}"))
        .checkpoint()
    )
    shares = join_small(used, sources, ["lang", "source"]).select(
        "lang", "source", "term", "number", "blocks",
        share("count", "total", "terms").alias("share"),
        share("in_lang", "lang_total", "terms").alias("lang_share"),
    )

    patterns = (
        shares.groupBy("lang", "term", "blocks")
        .agg(F.array_sort(F.collect_list(F.struct("number", "share"))).alias("uses"))
        .groupBy("lang", "blocks", "uses")
        .agg(F.count("*").alias("terms"))
        .select(
            "lang",
            F.expr("pmod(xxhash64(uses), blocks)").alias("block"),
            F.col("uses.number").alias("numbers"),
            F.col("uses.share").alias("shares"),
            "terms",
        )
    )
    columns = sources.select(
        "lang", "source", "number", "unseen", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")
    )
    pairs = (
        patterns.groupBy("lang", "block")
        .cogroup(columns.groupBy("lang", "block"))
        .applyInPandas(_compare, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    terms = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    order = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).withColumn("rank", place).select(order)
        .unionByName(
            terms.withColumn("part", F.lit("term")).withColumn("rank", place)
            .where(F.col("rank") <= top_terms).select(order)
        )
    )
