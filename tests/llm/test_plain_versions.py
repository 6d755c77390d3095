"""Corpus operators against plain Python versions of what they promise, and models on held-out texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from arcflow.llm import chat_format, hnsw, jobs, mixing, pii, prefix_hash
from compare import data_dir


def test_fingerprint_keeps_the_smallest_hash_of_each_slot():
    def plain(text):
        width, least = min(prefix_hash.WINDOW, len(text)), {}
        for start in range(len(text) - width + 1 if width else 0):
            span = sum((ord(c) + 1) * pow(prefix_hash.BASE, i, prefix_hash.PRIME) for i, c in enumerate(text[start : start + width]))
            mixed = span % prefix_hash.PRIME * 0x9E3779B97F4A7C15 % 2**64
            slot, value = mixed >> 58, mixed >> 20 & prefix_hash.PRIME
            least[slot] = min(value, least.get(slot, prefix_hash.PRIME))
        slots = (least.get(slot, prefix_hash.PRIME) for slot in range(prefix_hash.SLOTS))
        return "".join(f"{0 if v == prefix_hash.PRIME else v % 65_535 + 1:04x}" for v in slots)

    rng = random.Random(2)
    for size in (0, 1, 5, 15, 16, 17, 100, 1_000):
        text = "".join(rng.choices("ab é日\U0001f600\n", k=size))
        assert prefix_hash.fingerprint(text) == plain(text)


def test_mix_equals_filling_and_cutting_by_hand(spark):
    rng = random.Random(8)
    sources = ["a"] * 150 + ["b"] * 10 + ["c"] * 40 + ["É"] * 3 + [None] * 30
    rows = [(i, rng.choice([None, "", "w x ", "one two\tthree "]), s) for i, s in enumerate(sources)]
    rows = [(i, t and t * rng.randrange(9), s) for i, t, s in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    keys = dict(docs.select("doc_id", F.xxhash64("doc_id")).collect())
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    members = defaultdict(list)
    for i, _, source in rows:
        members[source].append(i)
    order = sorted(members, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + place % 3 for place, s in enumerate(order)}
    total = {s: sum(size[i] for i in ids) for s, ids in members.items()}
    target, open_, left = {}, set(order), float(sum(total.values()))
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share >= 3 * total[s]}
        for s in full or open_:
            target[s] = 3.0 * total[s] if full else weight[s] * share
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    taken = {}
    for s, ids in members.items():
        epochs = int(target[s] // total[s]) if total[s] else 0
        rest = int(target[s] + 0.5) - epochs * total[s]
        for i in sorted(ids, key=lambda i: (keys[i], i)):
            part = max(0, min(size[i], rest))
            taken[i], rest = epochs * size[i] + part, rest - part
    got = mixing.mix(docs).collect()
    assert {r["doc_id"]: r["taken"] for r in got} == taken
    assert all(r["target"] == pytest.approx(target[r["source"]]) and r["size"] == size[r["doc_id"]] for r in got)


def test_chats_of_marks_and_backslashes_equal_plain_formatting(spark):
    # Made-up turns that consist mostly of pieces of the template's marks.
    rng = random.Random(6)
    pieces = ["<", "|", "\\", "im_end|>", "<|im_start|>", "\n", "ok", "$1", "é"]
    text = lambda: "".join(rng.choices(pieces, k=rng.randrange(12)))
    turns = [(c, t, ("user", "assistant")[t % 2], text()) for c in range(80) for t in range(rng.randrange(1, 6))]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    escape = lambda s: re.sub(r"<(\\*)\|", lambda m: "<\\" + m[1] + "|", s)
    want = defaultdict(lambda: ["", "", []])
    for conv, _, role, said in turns:
        want[conv][0] += f"<|im_start|>{role}\n{escape(said)}<|im_end|>\n"
        want[conv][1] += said if role == "assistant" else ""
        want[conv][2].append((role, said))
    got = chat_format.format_conversations(table).select(
        "conv_id", "formatted", chat_format.loss_text("segments").alias("loss"), chat_format.read_turns("formatted").alias("read")
    )
    assert {r[0]: [r[1], r[2], [tuple(t) for t in r[3]]] for r in got.collect()} == dict(want)


def luhn(digits):
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


#: Personal data that is always found: its pattern and the check that a match must pass.
ALWAYS_FOUND = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data_equals_plain_search(spark):
    # Invented addresses and numbers, cut and joined at random.
    rng = random.Random(9)
    pieces = ["a.b@c.de", "@", ".", "x-1@y", "10.0.0.255", "300.1.2.3", "4111 1111 1111 1111", "4111-1111", "+1 (212) 555-0100",
              "+", "5", " ", "-", "é", "\U0001f600", "word ", "\n", "212-555-0100", "0000000000000000"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(1_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {
        (i, kind, m.start(), m.end())
        for i, text in enumerate(texts)
        for kind, (pattern, check) in ALWAYS_FOUND.items()
        for m in re.finditer(pattern, text)
        if check(m[0])
    }
    got = [tuple(r) for r in pii.find(docs).where("base").select("doc_id", "kind", "start", "end").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_vectors_that_share_an_id_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)]
    table = spark.createDataFrame(rows + [(3, [-5.0, 1.0]), (3, [3.0, 1.0]), (4, [0.0, 1.0, 2.0])], "vec_id long, embedding array<double>")
    found = hnsw.search(hnsw.build_index(table), table.where("vec_id = 3"), count=20).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [
        (place, i, 3.0 * i + 1) for place, i in enumerate((8, 7, 6, 5, 4, 2, 1), 1)
    ]


def test_languages_of_held_out_documents(spark):
    base = data_dir("sf0.01")
    truth = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, base).where("held_out AND lang_pred != 'und'").join(truth, "doc_id")
    right, all_ = found.where("lang IS NOT NULL").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert all_ > 100 and right >= 0.95 * all_


def test_toxicity_of_held_out_documents(spark):
    base = data_dir("sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("toxic IN (0, 1)").select("doc_id", "toxic")
    found = jobs.toxic_documents(spark, base).where("held_out").join(labels, "doc_id").toPandas()
    ranks, toxic = found.score.rank(), found.toxic == 1
    wins = ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2
    assert wins / (toxic.sum() * np.sum(~toxic)) >= 0.9
