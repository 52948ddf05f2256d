"""Find the licence of each file from its header or licence text, or from its folder.

Lines, paragraphs, comment blocks and whole licence files are compared with the
standard wording of known licences: both become sparse vectors of word counts,
weighted by how rare a word is among all files, and the cosine decides. Files
without a notice inherit from the nearest folder above that has a licence file.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaslens.llm.license_texts import templates
from saaslens.llm.textops import stored

#: Every standard wording has one of these, so a passage without any says nothing about a licence.
SPEAKS = r"(?i)licen[cs]|permission|redistribut|public domain|creative commons|mozilla public|cc0|spdx"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
#: From this cosine on, a longer passage says more than a shorter one.
SURE = 0.85


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _passages(files: DataFrame) -> DataFrame:
    """``(path, said)``: the words of every passage that may speak of a licence.

    Passages are lines, paragraphs (up to a line without letters and digits, such
    as an empty comment line), blocks (up to an empty line) and whole licence files.
    """
    whole = F.when(F.col("path").rlike(LICENCE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = F.concat(F.split("text", r"\R"), F.split("text", r"\R[^\p{L}\p{N}\r\n]*\R"), F.split("text", r"\R[ \t]*\R"), whole)
    speaking = F.filter(passages, lambda p: p.rlike(SPEAKS))
    said = F.array_distinct(F.transform(speaking, lambda p: F.array_join(_words(p), " ")))
    return files.where(F.col("text").rlike(SPEAKS)).select("path", F.explode(said).alias("said"))


def licence_notices(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``(path, licence, cosine)``: the best notice of each file that has one.

    The longest passage with a cosine of ``SURE`` or more counts, so that a whole
    licence outweighs an opening that it shares with others; without one, the
    passage of highest cosine.
    """
    spark = files.sparkSession
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates())], "notice int, licence string, wording string, names string")
    terms = (
        known.select("notice", F.explode(_words(F.col("wording"))).alias("word"), F.split("names", " ").alias("names"))
        .groupBy("notice", "word").agg(F.count("*").alias("times"), F.first(F.array_contains("names", F.col("word"))).cast("int").alias("named"))
    )
    total = files.count()
    rarity = F.log(F.lit(total + 1.0) / (F.coalesce("holders", F.lit(0)) + 1)) + 1

    passages = _passages(files).withColumn("key", F.md5("said"))
    # Equal passages are compared once, under a short key.
    distinct = passages.select("key", "said").distinct()
    counts = stored(distinct.select("key", F.explode(F.split("said", " ")).alias("word")).groupBy("key", "word").agg(F.count("*").alias("n")))
    # Ordinary words of a passage need their true frequency too, or they would outweigh the notice.
    vocabulary = counts.select("word").union(terms.select("word")).distinct()
    common = stored(
        files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("holders"))
        .join(vocabulary, "word", "left_semi")
    )
    weighed = counts.join(common, "word", "left").select("key", "word", (F.col("n") * rarity).alias("w"))
    wording = terms.join(common, "word", "left").select("notice", "word", "named", (F.col("times") * rarity).alias("v"))
    passage_length = weighed.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("passage_length"))
    notice_length = wording.groupBy("notice").agg(F.sqrt(F.sum(F.col("v") ** 2)).alias("notice_length"), F.sum("named").alias("names"))
    cosines = (
        weighed.join(F.broadcast(wording), "word").groupBy("key", "notice").agg(F.sum(F.col("w") * F.col("v")).alias("dot"), F.sum("named").alias("found"))
        .join(F.broadcast(notice_length), "notice").where("found = names").join(passage_length, "key").join(F.broadcast(known.select("notice", "licence")), "notice")
        .select("key", "licence", "passage_length", F.round(F.col("dot") / F.col("passage_length") / F.col("notice_length"), 9).alias("cosine"))
        .where(F.col("cosine") >= least)
    )
    judged = cosines.groupBy("key").agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence", "passage_length")).alias("b")).select("key", "b.*")
    sure = F.when(F.col("c") <= -SURE, F.round(-F.col("passage_length"), 6)).otherwise(0.0)
    found = passages.select("path", "key").join(judged, "key").groupBy("path").agg(F.min(F.struct(sure.alias("s"), "c", "licence")).alias("b"))
    return found.select("path", "b.licence", (-F.col("b.c")).alias("cosine"))


def scan_licences(files: DataFrame, least: float = 0.6) -> DataFrame:
    """``files`` with ``licence``, ``cosine`` and ``licence_from``: ``header``, ``folder`` or null.

    ``files`` needs ``path``, with slashes, and ``text``. A file takes its
    best notice (see :func:`licence_notices`), of cosine ``least`` or more; otherwise that of the
    nearest folder above it, its own included, that holds a licence file with
    such a notice. Of several licence files in a folder the clearest counts,
    then the first by name of licence. A null path inherits nothing and null
    text has no notice. Rows that share a path share the best notice found
    under it. Existing columns of these names are replaced.
    """
    files = files.drop("licence", "cosine", "licence_from")
    own = licence_notices(files.select("path", "text"), least)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    holders = (
        own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
        .agg(F.min(F.struct((-F.col("cosine")).alias("c"), "licence")).alias("held"))
    )
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    upward = folders.select(
        "folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))).alias("a")
    ).select("folder", "a.*")
    inherited = (
        upward.join(holders, "above").groupBy("folder").agg(F.max(F.struct("depth", "held")).alias("nearest"))
        .select(F.col("folder").alias("_folder"), F.col("nearest.held.licence").alias("_licence"), (-F.col("nearest.held.c")).alias("_cosine"))
    )
    joined = files.join(own.withColumnRenamed("path", "_path"), F.col("path") == F.col("_path"), "left").join(
        inherited, folder == F.col("_folder"), "left"
    )
    return joined.select(
        *(files[c] for c in files.columns),
        F.coalesce("licence", "_licence").alias("licence"),
        F.coalesce("cosine", "_cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), "header").when(F.col("_licence").isNotNull(), "folder").alias("licence_from"),
    )
