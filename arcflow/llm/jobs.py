"""The operators applied to the whole tables of a folder: functions (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.llm import (
    byte_bpe,
    centroids,
    hnsw,
    language_id,
    main_text,
    mixing,
    pii,
    simhash,
    source_audit,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """Fold of a document, by checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return hnsw.search(hnsw.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources, weighted 1, 2, 3 in turn."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, tables_dir, "documents")
    number = F.coalesce(F.array_position(F.lit(list(pii.BASE_KINDS)), F.col("kind")), F.lit(0))
    place = F.concat_ws(":", "kind", "start", "end")
    spans = F.array_sort(
        F.collect_list(
            F.struct(
                F.when(F.col("base"), number).otherwise(len(pii.BASE_KINDS) + 1).alias("number"),
                F.when(F.col("base"), "").otherwise(F.col("kind")).alias("added"),
                "start",
                "base",
                place.alias("place"),
            )
        )
    )
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in pii.BASE_KINDS]
    found = pii.find(docs).groupBy("doc_id").agg(*counts, spans.alias("all"))
    base = F.transform(F.filter("all", lambda s: s["base"]), lambda s: s["place"])
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS],
        F.sha2(F.coalesce(F.array_join(base, ","), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join(F.col("all.place"), ","), F.lit("")).alias("spans"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    both = byte_bpe.round_trip(docs)
    return both.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected"
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model, into="score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of 16 centroids of each 64-wide vector, and how tight its cluster and all are."""
    whole = centroids.whole_numbers(_table(spark, tables_dir, "embeddings"), dimensions=64, scale=64)
    found = centroids.k_means(whole, dimensions=64)
    names = [(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(found.centroids)]
    digests = spark.createDataFrame(names, "cluster int, components string").select(
        "cluster", F.sha2("components", 256).alias("centroid_sha256")
    )
    # One row per centroid.
    spread = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.select(F.collect_list("cluster_inertia").alias("all")).first()["all"]
    return found.members.join(F.broadcast(spread), "cluster").join(F.broadcast(digests), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        F.lit(sum(total)).cast("long").alias("inertia"), "centroid_sha256",
    )


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each stored web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.add_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source is from its language's other sources, and its own words."""
    return source_audit.audit(_table(spark, tables_dir, "documents"))
