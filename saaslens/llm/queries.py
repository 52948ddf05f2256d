"""The text and embedding operators applied to the tables of a dataset folder.

Each function takes ``(spark, data_dir)``, works on the whole table and
returns its full result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.llm import chat, codes, decontaminate, language, neardup, phrases, pieces, pii, records, toxicity, urls, vptree
from saaslens.llm.textops import stored
from saaslens.sources.store import shared_root

#: Allowed and blocked sites: (verdict, host, path).
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold for held-out tests, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles agree to 85 percent."""
    return neardup.near_duplicates(table(spark, data_dir, "documents"), words=3, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return vptree.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, factor=1.5)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of each document with merge dropout, and whether they decode to its text."""
    return pieces.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; every fifth is held out of the training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(documents.where(fold(5) != 0))
    return language.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document; a quarter of the labels is held out of the training."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold(4) != 2).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(documents, documents.join(labels, "doc_id"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return urls.judge_urls(table(spark, data_dir, "pages"), SITE_RULES)


def document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, and list what the files hold."""
    folder = f"{shared_root(spark)}/token-records/{uuid.uuid4().hex}"
    manifest = records.write_records(table(spark, data_dir, "documents"), folder)
    return records.read_summary(spark, folder, manifest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each contaminated document contains."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = pii.find_personal_data(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations in windows, and describe what a reader of the windows gets back.

    One row per conversation: its turns and the texts to learn, as digests.
    The turns of one conversation come together in one task for these.
    """
    windows = chat.format_conversations(conversations)
    turns = chat.read_turns(F.col("formatted"))
    new = F.slice(turns, F.col("repeated") + 1, F.size(turns))
    spelled = F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(chat.read_targets(F.col("formatted"), F.col("targets")), "")
    read = windows.select(
        "conv_id", "stretch", "window", F.size(new).alias("n"), spelled.alias("spelled"), learned.alias("learned"), F.length("formatted").alias("chars")
    )
    ordered = F.sort_array(F.collect_list(F.struct("stretch", "window", "spelled", "learned")))
    whole = read.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), ordered.alias("w"))
    learned = F.array_join(F.col("w.learned"), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join(F.col("w.spelled"), ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector, its error, and the error of all vectors with its label."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = codes.learn_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(codes.compress_vectors(vectors, books))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = phrases.mine_phrases(table(spark, data_dir, "documents"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= 2000)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
