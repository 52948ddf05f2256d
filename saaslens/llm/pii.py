"""Find personal data, and words of the corpus that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
A name or nickname that keeps appearing in documents with one such value
reveals it even where the value itself is masked. The corpus shows how
strongly: for each word, the share of the documents with the word that also
hold the value, and the information in bits that the word gives about it.
Near copies count as one document, and of the share only its lower confidence
bound counts, so that a few documents suffice for a rare name but a single one
never does. Words above both thresholds are masked too, wherever they appear.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from statistics import NormalDist

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaslens.llm.neardup import near_duplicates
from saaslens.llm.textops import rows_with, stored

KINDS = ("email", "ip", "card", "phone", "term")

# Each pattern tries a run of characters only from its start and never gives part of it back,
# so its time grows with the length of the text. A match that begins where the last one ended
# needs no such start, hence the second form of the email pattern.
_ADDRESS = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_EMAIL_NEXT = re.compile(_ADDRESS)
_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _ADDRESS)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    found = _EMAIL.search(text)
    while found:
        yield found.span()
        found = _EMAIL_NEXT.match(text, found.end()) or _EMAIL.search(text, found.end())


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a payment card."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind found by pattern, in code points, the end exclusive."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS[:4]}
    if "@" in text:
        spans["email"] = list(_emails(text))
    if re.search("[0-9]", text):
        spans["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans["card"].append(m.span())
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def spelled(spans: dict[str, list[tuple[int, int]]]) -> str:
    """``kind:start:end`` of all spans by kind, then start, joined by commas."""
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans.get(kind, ()))


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, stamp, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py() or ""
            spans = base_spans(text)
            held = {
                _hash(text[a:b].lower() if kind == "email" else re.sub("[^0-9.]", "", text[a:b]))
                for kind, found in spans.items()
                for a, b in found
            }
            rows.append((key, stamp, *(len(spans[k]) for k in KINDS[:4]), spelled(spans), sorted(held)))
        kinds = [*[pa.int64()] * 6, pa.string(), pa.list_(pa.int64())]
        names = ["doc_id", "stamp", "n_email", "n_ip", "n_card", "n_phone", "base", "held"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 8, kinds)], names=names)


def _words() -> Column:
    """The distinct lower-cased words of a text, of three letters or more."""
    return F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 3)


def least_share(part: Column, whole: Column, confidence: float) -> Column:
    """The lower bound of Wilson's interval for the share that ``part`` of ``whole`` cases suggest."""
    z = NormalDist().inv_cdf(confidence)
    p = part / whole
    return (p + z * z / 2 / whole - z * F.sqrt(p * (1 - p) / whole + z * z / 4 / whole**2)) / (1 + z * z / whole)


def _texts_of(texts: DataFrame, stamps: DataFrame) -> DataFrame:
    """``(stamp, text)``: the texts with these stamps, each once, and perhaps a few others."""
    return stored(rows_with(texts.select("stamp", "text"), "stamp", stamps).dropDuplicates(["stamp"]))


def _families(texts: DataFrame) -> DataFrame:
    """``(stamp, family)`` for distinct texts; near copies share a family."""
    return stored(near_duplicates(texts, id_column="stamp").select("stamp", F.col("component_id").alias("family")))


def revealing_words(texts: DataFrame, scanned: DataFrame, share: float, bits: float, confidence: float) -> DataFrame:
    """``(doc_id, stamp, words)``: the documents that hold words revealing a value, with these words.

    The texts with values are counted first. A word's share can only fall
    once the other texts count too, so words that fail already, as ordinary
    ones do, are not looked up in the whole corpus.
    """
    held = scanned.where(F.size("held") > 0).select("stamp", F.explode("held").alias("value")).distinct()
    holding = _texts_of(texts, held)
    families = _families(holding)
    values = stored(held.join(families, "stamp"))
    holders = values.groupBy("value").agg(F.countDistinct("family").alias("holders"))
    # A value in too few families can't be revealed by any word.
    holders = stored(holders.where(least_share(F.col("holders"), F.col("holders"), confidence) >= share))
    values = values.join(holders, "value")
    words = holding.select("stamp", F.explode(_words()).alias("word"))
    seen = words.join(families, "stamp").groupBy("word").agg(F.countDistinct("family").alias("seen"))
    # Words in far more families than any value, as ordinary ones are, need no comparison with values.
    seen = seen.where(least_share(F.least(F.lit(holders.agg(F.max("holders")).first()[0] or 0), "seen"), F.col("seen"), confidence) >= share)
    most = F.least("holders", "seen")
    near = (
        words.join(values.select("stamp").distinct(), "stamp", "left_semi").join(seen, "word").join(values, "stamp")
        .where(least_share(most, F.col("seen"), confidence) >= share)
    )
    pairs = stored(
        near.groupBy("value", "word", "holders", "seen").agg(F.countDistinct("family").alias("together"))
        .where(least_share(F.col("together"), F.col("seen"), confidence) >= share)
        .select("value", "word", "holders")
    )
    if pairs.isEmpty():
        return texts.sparkSession.createDataFrame([], "doc_id long, stamp long, words array<string>")
    hits = stored(
        texts.select("doc_id", "stamp", F.explode(_words()).alias("word")).join(pairs.select("word").distinct(), "word", "left_semi")
    )
    places = hits.select("stamp", "word").distinct()
    places = stored(places.join(_families(_texts_of(texts, places)), "stamp"))
    together = (
        places.join(pairs, "word").join(values.select("stamp", "value"), ["stamp", "value"], "left_semi")
        .groupBy("value", "word", "holders").agg(F.countDistinct("family").alias("together"))
    )
    total = scanned.select("stamp").distinct().count()
    sure = least_share(F.col("together"), F.col("count"), confidence)
    strong = (
        together.join(places.groupBy("word").agg(F.countDistinct("family").alias("count")), "word")
        .where(sure >= share)
        .where(F.log2(sure * total / F.col("holders")) >= bits)
    )
    found = hits.join(strong.select("word").distinct(), "word", "left_semi")
    return found.groupBy("doc_id", "stamp").agg(F.collect_set("word").alias("words"))


def term_spans(text: str, words: set[str], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where ``words`` appear in ``text`` outside the spans already taken."""
    found = (m for m in re.finditer(r"[^\W\d_]+", text) if m[0].lower() in words)
    return [m.span() for m in found if not any(a < m.end() and m.start() < b for a, b in taken)]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [
            spelled({"term": term_spans(text, set(words), sum(base_spans(text).values(), []))})
            for text, words in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string())], names=["doc_id", "stamp", "terms"])


def _scanned(documents: DataFrame, share: float, bits: float, confidence: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The texts, what the patterns found in them, and the documents with revealing words."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("stamp"), F.coalesce("text", F.lit("")).alias("text"))
    schema = (
        "doc_id long, stamp long, n_email long, n_ip long, n_card long, n_phone long, base string, "
        "held array<long>"
    )
    scanned = stored(texts.mapInArrow(_scan, schema))
    # Stored, so that its true size decides how it is joined to the texts.
    return texts, scanned, stored(revealing_words(texts, scanned, share, bits, confidence))


def find_personal_data(documents: DataFrame, share: float = 0.5, bits: float = 5.0, confidence: float = 0.9) -> DataFrame:
    """``(doc_id, stamp, n_email, n_ip, n_card, n_phone, base, spans)`` for each document.

    ``base`` lists the spans found by pattern and ``spans`` also those of
    revealing words: at least ``share`` of the word's documents hold one
    value, as far as their number tells with ``confidence``, and the word gives
    ``bits`` bits of information about it. Both are strings of
    ``kind:start:end``. ``stamp`` is a hash of the text. Null texts count as
    empty and give no spans; repeated rows are judged alike.
    """
    texts, scanned, words = _scanned(documents, share, bits, confidence)
    terms = (
        texts.join(words, ["doc_id", "stamp"])
        .select("doc_id", "stamp", "text", "words")
        .mapInArrow(_place, "doc_id long, stamp long, terms string")
        .dropDuplicates(["doc_id", "stamp"])
    )
    both = F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("terms", F.lit("")))
    return scanned.drop("held").join(terms, ["doc_id", "stamp"], "left").withColumn("spans", both).drop("terms")


def mask(text: str, words: set[str] = frozenset()) -> str:
    """``text`` with personal data and ``words`` replaced; of overlapping spans the first, then the longest, names the kind."""
    spans = base_spans(text)
    if words:
        spans["term"] = term_spans(text, words, sum(spans.values(), []))
    parts, done = [], 0
    for a, b, kind in sorted((a, -b, kind) for kind, found in spans.items() for a, b in found):
        if a >= done:
            parts += [text[done:a], f"[{kind.upper()}]"]
        done = max(done, -b)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame, share: float = 0.5, bits: float = 5.0, confidence: float = 0.9) -> DataFrame:
    """``documents`` with each found span replaced by its kind in brackets, such as ``[EMAIL]``.

    Takes the thresholds of :func:`find_personal_data`. Other columns stay as
    they are, and so does a null text.
    """
    words = _scanned(documents, share, bits, confidence)[2]
    listed = words.select(F.col("doc_id").alias("_id"), F.col("stamp").alias("_stamp"), F.col("words").alias("_words"))
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_stamp"))

    def masked(texts: pd.Series, listed: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else mask(t, set(w) if w is not None else set()) for t, w in zip(texts, listed)], dtype=object)

    text = F.pandas_udf(masked, "string")("text", "_words")
    return documents.join(listed, same, "left").withColumn("text", text).select(documents.columns)
