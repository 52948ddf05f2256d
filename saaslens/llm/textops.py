"""Helpers shared by the text operators: stored intermediate tables and
array-at-a-time hashing of Arrow text columns.

The hashing works on the UTF-8 bytes of many texts at once, so that a task
needs a few numpy calls per chunk of texts instead of a Python step per word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.sources.store import shared_root

CHUNK_BYTES = 4_000_000
#: Bits of the map by which tasks recognise hashes (8 MB).
MARK_BITS = 26


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    Later steps then read the stored rows, also when an executor is lost.
    """
    path = f"{shared_root(df.sparkSession)}/text-operators/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marks(hashes: DataFrame, column: str) -> bytes:
    """A map of fixed size in which the leading bits of all 64-bit hashes in ``column`` are marked."""
    bit = F.shiftrightunsigned(column, 64 - MARK_BITS) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = bytearray(2**MARK_BITS // 8)
    for part, bits in parts.toLocalIterator():
        out[(part - 1) * 4096 : part * 4096] = bits
    return bytes(out)


def is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that :func:`marks` has seen; never false for one that is."""
    at = hashes >> np.uint64(64 - MARK_BITS)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def rows_with(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose hash in ``column`` occurs in ``wanted``, and few others, without shuffling ``df``."""
    bitmap = df.sparkSession.sparkContext.broadcast(marks(wanted, column))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            yield batch.filter(pa.array(is_marked(known, batch.column(column).to_numpy().view(np.uint64))))

    return df.mapInArrow(run, df.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit influences every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keys(n: int, seed: int) -> np.ndarray:
    """``n`` fixed 64-bit random numbers for ``seed``."""
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) * np.uint64(0x9E3779B97F4A7C15))


_BYTE_KEYS = keys(256, 1)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES, rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a piece has at most ``rows`` texts of about ``limit`` bytes together.

    A single longer text is a piece of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def string_hashes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-empty strings that begin at ``starts`` and fill ``raw``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(raw)))
    place = np.arange(len(raw)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _PLACE))
    return mix(np.add.reduceat(_BYTE_KEYS[raw] * powers[place], starts))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, and the offsets of its texts.

    A word is a run of bytes other than space and the control characters
    tab to carriage return; A-Z count as a-z.
    """
    raw, offsets = text_bytes(column)
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[heads] = solid[heads]
    at = np.flatnonzero(first)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return np.zeros(0, np.uint64), bounds
    letters = raw[solid]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters)
    return string_hashes(letters, np.cumsum(solid)[at] - 1), bounds


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A shorter text gives one hash for its whole word sequence, and a text
    without words gives none.
    """
    hashes, bounds = word_hashes(column)
    places = keys(words, 2)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for j in range(words):
        runs += hashes[j : j + len(runs)] * places[j]
    runs = mix(runs)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        if stop - start >= words:
            yield np.unique(runs[start : stop - words + 1])
        elif stop > start:
            yield mix(np.array([np.sum(hashes[start:stop] * places[: stop - start])]) + np.uint64(stop - start))
        else:
            yield np.zeros(0, np.uint64)
