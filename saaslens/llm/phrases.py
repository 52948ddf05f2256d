"""Find phrases whose words stand together more often than chance would have it.

1. Rabin-Karp fingerprints: with running polynomials over the bytes of many
   texts, a few array operations hash all their phrases of one length.
   Equal fingerprints are counted within a task and then by a shuffle that
   carries only numbers: fingerprint, count, and the text of one occurrence.
2. A phrase can be frequent only if the phrases without its first and without
   its last word are. Lengths are therefore counted one after the other, and a
   bitmap of fixed size tells the next pass which phrases to leave out. Chance
   hits in the bitmap cost some work and change no count.
3. Frequent phrases alone are read, each in its noted text, where the same
   fingerprint has to come up again. A second hash keeps phrases apart that
   share a fingerprint.
4. Joins between the frequent phrases and their parts give the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saaslens.llm.textops import chunks, is_marked, keys, marks, mix, rows_with, stored, text_bytes

#: What each byte does: 0 is part of a word, 1 ends a word, 2 ends a piece of text.
_KIND = np.zeros(256, np.uint8)
_KIND[[32, 9]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = keys(256, 12)
_BASES = [int(k) | 1 for k in keys(3, 11)]


@dataclass
class Words:
    """The words of some texts: their letters one after the other, and where each word begins and the last one ends.

    ``piece`` holds the number of each word's piece of text, ``bounds`` the first word of each text.
    """

    letters: np.ndarray
    at: np.ndarray
    piece: np.ndarray
    bounds: np.ndarray

    def runs(self, size: int) -> np.ndarray:
        """Whether a phrase of ``size`` words begins at each word."""
        out = np.zeros(len(self.piece), bool)
        if size <= len(out):
            out[: len(out) - size + 1] = self.piece[: len(out) - size + 1] == self.piece[size - 1 :]
        return out

    def phrase(self, word: int, size: int) -> str:
        return b" ".join(self.letters[self.at[i] : self.at[i + 1]].tobytes() for i in range(word, word + size)).decode()


def split_words(column: pa.Array) -> Words:
    """Cut texts into pieces at punctuation and line breaks, and those into words at spaces and tabs; A-Z count as a-z."""
    raw, offsets = text_bytes(column)
    kind = _KIND[raw]
    solid = kind == 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = solid[heads]
    begins = np.flatnonzero(first)
    breaks = np.sort(np.append(np.flatnonzero(kind == 2), heads))
    letters = _LOWER[raw[solid]]
    at = np.append(np.flatnonzero(first[solid]), len(letters))
    return Words(letters, at, np.searchsorted(breaks, begins, side="right"), np.searchsorted(begins, offsets))


@lru_cache(maxsize=6)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


def _slices(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of ``values`` times powers of ``base``, and what turns a difference of two into a hash of the slice."""
    size = 1 << len(values).bit_length()
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, size)[: len(values)]))
    return sums, _powers(pow(base, -1, 2**64), size)[: len(sums)]


class Fingerprints:
    """Two independent hashes of any run of words."""

    def __init__(self, words: Words, langs: np.ndarray):
        sums, shifts = _slices(_LETTERS[words.letters], _BASES[0])
        values = mix((sums[words.at[1:]] - sums[words.at[:-1]]) * shifts[words.at[:-1]])
        # The second hash also looks at the length and the last letter of each word.
        extra = _LETTERS[words.letters[words.at[1:] - 1]] * np.diff(words.at).astype(np.uint64)
        self.tables = _slices(values, _BASES[1]), _slices(values ^ extra, _BASES[2])
        self.langs = langs

    def of(self, begins: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Hashes of the phrases of ``size`` words that begin at these words, for their language."""
        sums, shifts = self.tables[which]
        return mix((sums[begins + size] - sums[begins]) * shifts[begins] + self.langs[begins])


def _tally(hashes: np.ndarray, checks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct fingerprint, and the weight of all its places. A fingerprint may come up more than once."""
    order = np.argsort(hashes)
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0))[: len(order)]
    return order[new], np.add.reduceat(weights[order], np.flatnonzero(new)) if len(order) else weights


def _count(sizes: range, shorter):
    """Fingerprint counts of all phrases of these sizes; with words also those of each language, as phrase of no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shorter.value, np.uint8) if shorter else None
        for batch in chunks(batches, "text"):
            words = split_words(batch.column("text"))
            many = np.diff(words.bounds)
            langs = np.repeat(batch.column("tongue").to_numpy().view(np.uint64), many)
            prints = Fingerprints(words, langs)
            known = np.ones(len(langs) + 1, bool)
            if bitmap is not None:
                inner = np.arange(max(0, len(langs) - sizes[0] + 2))
                known[inner] = is_marked(bitmap, prints.of(inner, sizes[0] - 1))
            for size in [0, *sizes] if 1 in sizes else sizes:
                if size:
                    known = known[:-1] & known[1:]  # both the phrase without its last and without its first word
                    begins = np.flatnonzero(words.runs(size)[: len(known)] & known)
                    weights = np.ones(len(begins), np.int64)
                else:
                    begins, weights = words.bounds[:-1][many > 0], many[many > 0]
                hashes, checks = prints.of(begins, size), prints.of(begins, size, 1) >> np.uint64(32)
                one, times = _tally(hashes, checks, weights)
                text = np.searchsorted(words.bounds, begins[one], side="right") - 1
                columns = (hashes[one].view(np.int64), checks[one].view(np.int64), times, batch.column("stamp").to_numpy()[text])
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["hash", "check", "times", "stamp"])

    return run


def _read(longest: int):
    """Find the noted fingerprints in their texts, and read the phrases there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, noted in enumerate(batch.column("noted").to_pylist()):
                words = split_words(batch.column("text")[i : i + 1])
                prints = Fingerprints(words, np.repeat(batch.column("tongue")[i : i + 1].to_numpy().view(np.uint64), len(words.piece)))
                lang, times = batch.column("lang")[i].as_py(), {(n["hash"], n["check"]): n["times"] for n in noted}
                sought = np.array([n["hash"] for n in noted], np.int64).view(np.uint64)
                for size in range(longest + 1):
                    begins = np.flatnonzero(words.runs(size)) if size else np.zeros(1, np.int64)
                    begins = begins[np.isin(prints.of(begins, size), sought)]
                    pairs = zip(prints.of(begins, size).view(np.int64).tolist(), (prints.of(begins, size, 1) >> np.uint64(32)).tolist(), begins)
                    for known in ((times.pop((h, c), None), at) for h, c, at in pairs):
                        if known[0]:
                            rows.append((lang, words.phrase(known[1], size), size, known[0]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["lang", "phrase", "size", "times"])

    return run


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """``(lang, phrase, size, times)``: all phrases of up to ``longest`` words that a language holds ``least`` times or more.

    The phrase of size 0 counts all words of a language. See
    :func:`mine_phrases` for what a phrase is and for odd rows.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.where("text is not null").select(
        lang.alias("lang"), F.xxhash64(lang).alias("tongue"), F.xxhash64(lang, "text").alias("stamp"), "text"
    )
    levels, shorter = [], None
    # From four words on, so few phrases are left that one pass counts all lengths.
    for sizes in [range(n, n + 1) for n in range(1, min(longest, 3) + 1)] + [range(4, longest + 1)] * (longest > 3):
        counted = (
            texts.select("tongue", "stamp", "text")
            .mapInArrow(_count(sizes, shorter), "hash long, check long, times long, stamp long")
            .groupBy("hash", "check").agg(F.sum("times").alias("times"), F.min("stamp").alias("stamp"))
        )
        levels.append(stored(counted.where(F.col("times") >= least)))
        if sizes[-1] < longest:
            shorter = documents.sparkSession.sparkContext.broadcast(marks(levels[-1], "hash"))
    noted = reduce(DataFrame.union, levels)
    places = stored(noted.groupBy("stamp").agg(F.collect_list(F.struct("hash", "check", "times")).alias("noted")))
    holders = rows_with(texts, "stamp", places).dropDuplicates(["stamp"])
    return holders.join(places, "stamp").mapInArrow(_read(longest), "lang string, phrase string, size int, times long")


def mine_phrases(documents: DataFrame, least: int = 100, longest: int = 5, covered: int = 100) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` for phrases of two to ``longest`` words.

    A phrase is a run of lower-cased words without punctuation or a line break
    between them. ``a`` counts all its occurrences in its language, overlapping
    ones included, and is at least ``least``; ``n`` counts all words of the
    language. Cut in two, its parts occur ``l`` and ``r`` times, and ``score`` is
    1000 * a * n / (l * r), rounded down, for the cut where that is lowest; of
    equal ones the first cut counts. A phrase inside a longer frequent one is
    left out if that occurs at least ``covered`` times as often in a hundred.

    Documents without a ``lang`` form the language ``und``. Null and empty texts
    hold no phrase; repeated rows count each time. Other columns are ignored.
    """
    known = stored(frequent_phrases(documents, least, longest))
    words = F.split("phrase", " ")
    total = known.where("size = 0").select("lang", F.col("times").alias("n"))
    candidates = known.where("size > 1")

    def joined(begin: Column | int, size: Column) -> Column:
        return F.array_join(F.slice(words, begin, size), " ")

    cuts = candidates.select("lang", "phrase", F.col("times").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), "size")
    cuts = cuts.select("lang", "phrase", "a", "cut", joined(1, F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    part = known.where("size > 0")
    scored = (
        cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
        .join(total, "lang")
        .withColumn("score", F.expr("(1000 * cast(a as decimal(19, 0)) * n) div (cast(l as decimal(19, 0)) * r)"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    )
    inner = candidates.where("size > 2").select(
        "lang", F.col("times").alias("around"),
        F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: joined(i, k))))).alias("phrase"),
    )
    most = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = scored.join(most, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {int(covered)} * a"))
    return free.select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")
