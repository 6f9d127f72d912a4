"""From raw documents to packed training sequences.

``run`` applies the stages in turn. Each takes the documents that the stage
before it kept; its result is written to the shared work folder and read again,
so a stage that fails is repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language, packing, quality, secrets, similarity
from starmart.session import new_run_dir


def aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with columns that no stage reads renamed, so what a stage adds can't take their names; and the way back."""
    names = {c: c if c in ("doc_id", "text", "lang") else f"_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(name).alias(c) for c, name in names.items()]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    docs, columns = aside(docs)
    return quality.judge_quality(docs, keep=docs.columns).filter("kept").select(*columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised, with that language.

    If no document with letters has a language, there is none to learn, and all documents with letters stay as they are.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if lettered.filter("lang IS NOT NULL").isEmpty():
        return lettered
    docs, columns = aside(docs)
    found = language.identify_language(docs, docs, keep=docs.columns).filter("accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(*columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of each group of near duplicates."""
    groups = similarity.similar_groups(docs, size=5, percent=80)
    return docs.join(groups.filter("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2,048."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", good_documents),
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
