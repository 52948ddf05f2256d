"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps; the last returns their token pieces. The result of a stage is stored
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.llm import decontaminate, language, neardup, pieces, pii
from saaslens.llm.textops import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no known language; a missing label gets the identified language."""
    judged = language.identify_languages(docs, language.fit_language_model(docs)).where("not rejected")
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = neardup.near_duplicates(docs, words=5, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(decontaminate.find_leaks(docs, benchmark), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into pieces, with merge dropout, and check that they decode."""
    return pieces.encode_documents(docs.select("doc_id", "text")).drop("text")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
