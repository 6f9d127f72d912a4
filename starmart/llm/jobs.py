"""The operators with production settings, over the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, html_text, language, neighbours, ngram_model, packing, quality, repeats, secrets, similarity, whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def part(n: int):
    """The part of ``n`` that a document falls in by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, as digests."""
    return bpe.encode_documents(table(spark, folder, "documents"), bpe.rank_file(), keep=["doc_id"])


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word passages."""
    return similarity.similar_groups(table(spark, folder, "documents"), size=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", part(3) == 1)
    return language.identify_language(docs, docs.filter("not held_out"), keep=["doc_id", "held_out"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"), keep=["doc_id"])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"), keep=["page_id", "url"])


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a language model learnt from six sevenths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", part(7) == 2)
    return ngram_model.score_documents(docs, held_out="held_out")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict on every document."""
    return quality.judge_quality(table(spark, folder, "documents"), keep=["doc_id"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2,048 tokens."""
    return packing.pack(table(spark, folder, "documents"), packing.tokenizer_file())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 200 bytes that occur elsewhere, as sizes and a digest."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors on their 32 leading principal components, with variance 1 on each."""
    return whitening.whiten(table(spark, folder, "embeddings"), keep=["vec_id"])
