"""From raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes each result as
Parquet and reads it again as the next stage's documents, so that a lost executor costs one
stage at most and no plan grows over the stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.llm import byte_bpe, mixing, pii, simhash, toxicity
from arcflow.llm.columns import free_name
from arcflow.session import durable_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model, trained on the labelled ones, doesn't call toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model, into=score).where(F.col(score) < 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one of smallest id, of each group of near-duplicates."""
    return simhash.keep_one(docs).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's budget takes them."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with the size in bytes that they decode to."""
    encoded = byte_bpe.round_trip(docs.select("doc_id", "source", "text"))
    return encoded.select(
        "doc_id", "source", "n_tokens", "ids", F.octet_length("decoded").alias("n_bytes")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; results go to a new folder per run."""
    folder = f"{durable_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES, 1):
        written = f"{folder}/stage-{place}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
