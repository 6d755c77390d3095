"""The corpus pipeline, on stored documents with columns named like those that its operators add."""

import corpus_pipeline
from pyspark.sql import functions as F

from arcflow.llm import mixing, simhash
from compare import data_dir

CLASHING = ("cuts", "cut_id", "marked_id", "kept", "mixed_row", "mixed_copies", "toxicity", "size", "key", "id")


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    base, folder = data_dir("sf0.001"), str(tmp_path)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    # Made up for the test: copies of some documents, rows without text, and an address in each text.
    copies = docs.limit(15).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    empty = docs.limit(2).withColumn("doc_id", F.col("doc_id") + 2_000_000).withColumn("text", F.lit(None).cast("string"))
    docs = docs.withColumn("text", F.concat("text", F.lit(" mail a.person@example.org"))).unionByName(
        copies.withColumn("text", F.concat("text", F.lit(" mail a.person@example.org")))).unionByName(empty)
    docs.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING]).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{base}/labels.parquet").write.parquet(f"{folder}/labels.parquet")

    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = kept[name] = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        assert docs.where(" OR ".join(f"{c} != 'own {c}'" for c in CLASHING)).count() == 0

    clean = kept["toxicity"]
    assert 0.5 * before.count() < clean.count() <= before.count()
    components = {r["component_id"] for r in simhash.near_duplicates(clean).collect()}
    assert {r["doc_id"] for r in kept["near-duplicates"].select("doc_id").collect()} == components
    redacted = kept["personal data"]
    assert redacted.count() == len(components) < clean.count()
    assert redacted.where("text LIKE '%@example.org%' OR n_chars != length(text)").count() == 0
    assert redacted.where("text LIKE '% mail <EMAIL>'").count() == redacted.where("text IS NOT NULL").count()
    words, wanted = (df.agg(F.sum(mixing.word_count())).first()[0] for df in (kept["mixing"], redacted))
    assert 0.8 * wanted < words < 1.2 * wanted
    encoded = corpus_pipeline.encode_texts(spark, kept["mixing"], folder)
    sizes = lambda df, size: sorted(tuple(r) for r in df.select("doc_id", size).collect())
    assert sizes(encoded, "n_bytes") == sizes(kept["mixing"], F.coalesce(F.octet_length("text"), F.lit(0)))
