"""The operators applied to whole tables with production parameters.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds ``documents``,
``embeddings`` and ``labels`` as ``<name>.parquet``, and returns one row per
document, vector, piece or query result. Vocabulary files are read from the
folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe,
    centroids,
    language_id,
    language_model,
    lines,
    near_documents,
    near_vectors,
    packing,
    pii,
    token_counts,
    top_k,
    toxicity,
)

CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counted = token_counts.token_counts(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048, one row per piece."""
    return packing.pack_documents(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def encoding_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(table(spark, source_dir, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(table(spark, source_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("pii", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("pii")).alias("spans"),
    )


def near_document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word runs, Jaccard similarity of 0.8 or more."""
    classes = near_documents.near_duplicate_documents(table(spark, source_dir, "documents"))
    return classes.select("doc_id", "class_id", "n_links")


def near_vector_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings with equal labels: cosine of 0.98 or more."""
    return near_vectors.near_duplicate_vectors(table(spark, source_dir, "embeddings"))


def repeated_line_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, its number of lines and which of them repeat an earlier line of the corpus."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    repeated = lines.repeated_lines(documents).select(F.col("doc_id").alias("id"), "text_hash", "positions")
    own = documents.select("doc_id", F.xxhash64("text").alias("hash"), F.size(F.split("text", "\n")).alias("n_lines"))
    none = F.array().cast("array<int>")
    return own.join(
        repeated, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left"
    ).select("doc_id", F.greatest("n_lines", F.lit(0)).cast("long").alias("n_lines"),
             F.coalesce(F.size(F.coalesce("positions", none)), F.lit(0)).cast("long").alias("n_repeated"),
             F.coalesce("positions", none).alias("repeated_lines"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector, over components in 64ths."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = vectors.where(usable).select("vec_id", F.transform("v", lambda x: F.floor(x * 64)).alias("vector"))
    return top_k.search_top_k(scaled, scaled.where("vec_id % 20 = 0"), 20)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 components after ten rounds, with their spread and final centroid."""
    found = centroids.cluster_vectors(table(spark, source_dir, "embeddings"), size=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")


def _held_out() -> Column:
    """A fifth of the documents, by checksum of the id, that no model learns labels from (null without an id)."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = table(spark, source_dir, "documents")
    model = language_id.train_language_model(documents.where(~_held_out()))
    return language_id.identify_language(documents, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    model = toxicity.train_toxicity_model(documents.where(~_held_out()), labels.where(~_held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_log_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of nine tenths of them, chosen by checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(table(spark, source_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
