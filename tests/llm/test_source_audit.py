"""The audit of sources equals a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from arcflow.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, share int"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_audit(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = Counter(w.translate(LOWER) for w in TERM.findall(text or ""))
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(words.keys())
    out = set()
    for lang, seen in documents.items():
        kept = [w for w, n in seen.items() if n >= least]
        sources = [s for where, s in counts if where == lang]

        def shares(count):
            total = sum(map(count, kept)) + 5 * len(kept)
            return {w: 1 + 10**9 * (count(w) + 5) // total for w in kept}

        own = {s: shares(lambda w: counts[lang, s][w]) for s in sources}
        all_ = shares(lambda w: sum(counts[lang, s][w] for s in sources))
        for s in sources:
            pairs = [(sum(abs(own[s][w] - own[o][w]) for w in kept), o) for o in sources if o != s]
            terms = [(own[s][w] - all_[w], w) for w in kept if counts[lang, s][w] and own[s][w] > all_[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


def audit(spark, rows, **options):
    table = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA)
    found = [tuple(row) for row in source_audit.audit(table, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", 50)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 20)
    rng = random.Random(1)
    words = ["Der", "der", "ÄPFEL", "äpfel", "l'eau", "x1y", "日本語", "a b", "Z", "end.", "😀", *map(chr, range(97, 123))]
    rows = [
        (" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(("de", "fr", None)), rng.choice("abcde"))
        for _ in range(400)
    ]
    rows += [("der " * 5000, "de", "a"), (None, "de", None), ("", "fr", ""), ("rare", "xx", "a"), ("", "xx", "b")]
    rows += [("same text", "de", "copies")] * 50
    assert audit(spark, rows, least_documents=10, top_terms=4) == plain_audit(rows, 10, 4)


def test_empty_table(spark):
    assert audit(spark, []) == set()


def test_distance_of_runs_is_the_sum_over_rows():
    rng = np.random.default_rng(0)
    rows, lengths = rng.integers(0, 3, (60, 4)), rng.integers(1, 9, 60)
    encoded = source_audit.runs(rows, lengths)
    for i in range(4):
        for j in range(4):
            want = (np.abs(rows[:, i] - rows[:, j]) * lengths).sum()
            assert source_audit.distance(encoded[i], encoded[j]) == want
