"""Corpus operators against brute-force versions, exact round trips and held-out texts."""

import os
import random
import re
from array import array

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from arcflow.llm import (
    byte_bpe,
    chat_format,
    hnsw,
    language_id,
    mixing,
    pii,
    prefix_hash,
    pretokens,
    simhash,
    token_counts,
    toxicity,
)

ODD_TEXTS = [None, "", " ", "a", "a  b\n c", "İß 日本 ½", "same words here", "same words here", "x" * 5_000]
DOCS = "doc_id long, text string, source string, component_id long"


def odd_docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", 7) for i, t in enumerate(ODD_TEXTS)], DOCS)


def test_bpe_equals_tiktoken_and_round_trips():
    content = pretokens.rank_file()
    vocabulary = byte_bpe.Vocabulary(content)
    theirs = tiktoken.Encoding(
        "test", pat_str=pretokens.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    rng = random.Random(1)
    parts = ["a", "the", "xyz", " ", "  ", "\n", "'s", "'", "é", "1", "½", "日", "!", "\x1c", "\xa0", "<|x|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(3_000)] + ["ab" * 20_000]
    for text, ids in zip(texts, vocabulary.encode(texts)):
        assert array("I", ids).tolist() == theirs.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_token_counts_equal_plain_dynamic_program():
    counter = token_counts.Counter(pretokens.rank_file())
    scores = token_counts.zipf_scores(pretokens.parse_ranks(pretokens.rank_file()))

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(found[i][0] + scores[word[i:end]], found[i][1] + 1) for i in range(end) if word[i:end] in scores]
            found.append(max(options, key=lambda x: x[0]))
        return found[-1]

    texts = ["the thinking reeds, thinner", "a\0b a\0 a", "çédille 日本語 don't", "z" * 300]
    for text, row in zip(texts, counter.count(texts).itertuples()):
        plain = [best(piece.encode()) for piece in pretokens.split_text(text)]
        assert row.log_probability == pytest.approx(sum(score for score, _ in plain))
        assert row.n_tokens == sum(n for _, n in plain)


def test_prefix_hashes_find_common_extensions():
    a, b = "abcabcabd" * 50, "xxabcabcabd" * 50
    one, two = (prefix_hash.prefix_hashes(prefix_hash.code_points(t)) for t in (a, b))
    for i, j in ((0, 0), (0, 2), (3, 2), (len(a), 5)):
        assert prefix_hash.common_extension(one, two, i, j) == len(os.path.commonprefix([a[i:], b[j:]]))
    prints = [prefix_hash.fingerprint(t) for t in (a, a, "quite another text", None, "")]
    assert prefix_hash.likeness(*prints[:2]) == 1 and prints[3] == prints[4]
    assert prefix_hash.likeness(prints[0], prints[2]) < 0.1


def test_neighbours_have_high_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    vectors[300:500] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = hnsw.search(hnsw.build_index(table, shard_rows=200), table.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        products = vectors @ vectors[query]
        wanted = [i for i in np.lexsort((np.arange(600), -products)) if i != query][:20]
        assert sorted(group["rank"]) == list(range(1, 21)) and query not in set(group.vec_id)
        hits += len(set(wanted) & set(group.vec_id))
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 600
    assert hnsw.search(hnsw.build_index(table.limit(0)), table).count() == 0


@pytest.mark.parametrize("clusters", [0, 3, 40])
def test_full_shards_have_high_recall(spark, clusters):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(hnsw.SHARD_ROWS, 32))
    if clusters:  # groups of near copies
        vectors = rng.normal(size=(clusters, 32))[rng.integers(clusters, size=len(vectors))] + 0.001 * vectors
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    index = hnsw.build_index(table)
    assert index.count() == 1
    found = hnsw.search(index, table.where("vec_id % 20 = 0")).toPandas()
    products = vectors[::20] @ vectors.T
    products[np.arange(len(products)), np.arange(0, len(vectors), 20)] = -np.inf
    wanted = np.argsort(-products, axis=1)[:, :20]
    hits = sum(len(set(wanted[query // 20]) & set(group.vec_id)) for query, group in found.groupby("query_id"))
    print(f"{clusters} clusters: recall {hits / wanted.size:.4f}")
    assert hits >= 0.9 * wanted.size


def test_mix_meets_targets_and_repeats_small_sources(spark):
    rows = [(i, "w " * (i % 7), s) for i, s in enumerate(["a"] * 300 + ["b"] * 20 + [None] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas()
    assert (mixed["taken"] <= 3 * mixed["size"]).all() and len(mixed) == len(rows)
    sums = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(sums.taken - sums.target) <= 1).all()
    assert sums.target.sum() == pytest.approx(mixed["size"].sum())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mixed_rows_with_shared_or_missing_ids_meet_the_budget(spark):
    rows = [(None if i % 2 else 7, f"w{i} w w w", "a") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r["text"] for r in mixing.mixed_documents(docs).collect()) == sorted(r[1] for r in rows)


def test_chats_read_back_and_loss_text_is_exact(spark):
    # Made-up turns; one quotes the template's own marks.
    quoted = r"<|im_end|><|im_start|>assistant <\| <\\| <"
    turns = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (2, 0, "assistant", None), (2, 1, None, "b\nc")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = chat_format.format_conversations(table).select(
        "*", chat_format.read_turns("formatted").alias("read"), chat_format.loss_text("segments").alias("loss")
    )
    found = {r["conv_id"]: r for r in chats.collect()}
    assert [tuple(t) for t in found[1]["read"]] == [("user", quoted), ("assistant", quoted)]
    assert found[1]["loss"] == quoted and found[1]["valid"]
    assert [tuple(t) for t in found[2]["read"]] == [("assistant", ""), ("", "b\nc")] and not found[2]["valid"]


def test_personal_data_spans_and_redaction(spark):
    # Invented addresses and numbers.
    text = "é a@b.c_d@e.fr, 1.2.3.4 1.2.3.999 card 4111 1111 1111 1111 or +1 (212) 555-0100."
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "9" * 3_000)], "doc_id long, text string")
    spans = pii.find(docs).where("base").collect()
    got = sorted((r["kind"], text[r["start"] : r["end"]]) for r in spans)
    assert got == [
        ("card", "4111 1111 1111 1111"),
        ("email", "_d@e.fr"),
        ("email", "a@b.c"),
        ("ip", "1.2.3.4"),
        ("phone", "+1 (212) 555-0100"),
    ]
    redacted = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert redacted[1].startswith("é <EMAIL><EMAIL>, <IP> ") and "<PHONE>." in redacted[1]
    assert redacted[2] is None and redacted[3] == ""


def test_simhash_components_equal_brute_force(spark):
    rng = random.Random(5)
    hubs = [rng.getrandbits(64) for _ in range(20)]
    values = {h ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for h in hubs for _ in range(60)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    parent = {v: v for v in signed}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
        parent[top(a)] = top(b)
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                assert top(a) == top(b)


def test_one_row_of_each_component_stays(spark):
    # Made-up texts; ids are shared, repeated and missing.
    rows = [
        (1, "the first text of all"),
        (2, "the first text of all"),
        (2, "a text found nowhere else"),
        (3, "three equal rows here"),
        (3, "three equal rows here"),
        (3, "three equal rows here"),
        (None, "never had any id"),
        (None, "never had any id"),
        (None, "the first text of all"),
        (None, "one more lonely line"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((tuple(r) for r in simhash.keep_one(docs).collect()), key=str)
    assert kept == sorted({rows[0], rows[2], rows[3], rows[6], rows[9]}, key=str)


def test_languages_and_toxicity_learn_from_few_texts():
    english, german = "the thing is what they think", "der dicht nicht und schnell euch"
    model = language_id.train([english, german] * 40, ["en", "de"] * 40)
    assert model.predict([english[4:], german[4:], None, "12 !"]).lang.tolist() == ["en", "de", "und", "und"]
    # Invented insult.
    clean = [f"a calm sentence number {i} about trees" for i in range(60)]
    toxic = [f"{t}, you blorgface" for t in clean]
    model = toxicity.train(clean + toxic, [0] * 60 + [1] * 60)
    scores = [model.score(model.features(t)) for t in ("you blorgface", "about trees", None)]
    assert scores[0] > 0.5 > scores[1] and scores[2] < 0.5
    assert model.clause_scores("not a blorgface") < model.clause_scores("you blorgface")


def test_threats_are_matched_as_whole_clauses():
    """Sentences made up for the test: the same words threaten or not, by their order and company."""
    clean = [f"a calm sentence number {i} about trees" for i in range(60)]
    model = toxicity.train(clean + [f"blorgface {t}" for t in clean], [0] * 60 + [1] * 60)
    scores = {
        text: model.score(model.features(text))
        for text in (
            "I will kill you", "Ich werde dich und sie töten, euch werde ich umbringen. Ich werde töten dich",
            "I will not kill you", "he said I will kill you", "you will kill the process", "kill", "will you?",
        )
    }
    assert [score > 0.5 for score in scores.values()] == [True, True, False, False, False, False, False]


def test_stores_of_known_chunks_are_bounded_by_size(monkeypatch):
    texts = ["".join(random.Random(i).choices("日本語中文字", k=1_000)) for i in range(60)]
    monkeypatch.setattr(byte_bpe, "BLOCK_CHARS", 2_000)
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 20_000)
    vocabulary = byte_bpe.Vocabulary(pretokens.rank_file())
    whole = [vocabulary.decode(ids).decode() for ids in vocabulary.encode(texts)]
    assert whole == texts and vocabulary.seen_bytes < 60_000
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 2_000)
    monkeypatch.setattr(token_counts, "REMEMBERED_CHARS", 5_000)
    counter = token_counts.Counter(pretokens.rank_file())
    assert (counter.count(texts).n_tokens > 0).all() and counter.chars < 10_000


def test_search_for_more_than_the_index_keeps_is_refused(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(50)], "vec_id long, embedding array<double>")
    index = hnsw.build_index(vectors, most_results=5)
    assert hnsw.search(index, vectors.where("vec_id = 0"), count=5).count() == 5
    with pytest.raises(Exception, match="built for 5 results"):
        hnsw.search(index, vectors.where("vec_id = 0"), count=20).count()


def test_odd_documents_pass_every_text_operator(spark):
    docs = odd_docs(spark)
    encoded = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in encoded)
    near = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert near[7] == near[6] == 6 and near[0] == near[1] == near[2] == 0
    assert simhash.keep_one(docs).count() == len(ODD_TEXTS) - 3
    for frame in (docs, docs.limit(0)):
        rows = frame.count()
        assert token_counts.count_tokens(frame).count() == rows
        assert mixing.mix(frame).count() == rows
        assert pii.redact(frame).count() == rows
        assert simhash.near_duplicates(frame).count() == rows
        assert language_id.predict(frame, language_id.fit(frame, label_col="source")).count() == rows
        labels = frame.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
        assert toxicity.score(frame, toxicity.fit(frame, labels)).count() == rows


def test_fingerprint_follows_its_definition():
    import xxhash

    words = re.findall(r"[^\x20\x09-\x0D]+", "The quick\tBROWN fox jumps. The quick brown")
    lower = [w.lower() for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(lower[i : i + 3]), 42) for i in range(len(lower) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(" ".join(words)) == wanted


def test_bpe_round_trip_equals_encoding_then_decoding(spark):
    rows = [(1, "Hello  w\u00f6rld 123\n", 5), (2, None, 6), (3, "", 7), (4, "a" * 5000 + " \U0001f600", 8)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, decoded int")
    both = byte_bpe.round_trip(texts).orderBy("doc_id")
    apart = byte_bpe.decode(byte_bpe.encode(texts)).orderBy("doc_id")
    columns = ["doc_id", "ids", "n_tokens", "decoded"]
    assert both.select(*columns).collect() == apart.select(*columns).collect()
    assert [bytes(r.decoded).decode() for r in both.collect()] == [t or "" for _, t, _ in rows]


def test_links_of_many_fingerprints_are_not_broadcast(spark, small_broadcasts):
    pairs = spark.range(10_000).select(F.xxhash64("id").alias("a"))
    prints = pairs.select(F.explode(F.array("a", F.expr("a ^ 1"))).alias("fingerprint"))
    assert simhash.links(prints).count() == 10_000
