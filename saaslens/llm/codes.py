"""Compress vectors to short codes, finding codebook entries by Orchard's search.

Vectors are cut into equal parts, and each part is replaced by the number of the
nearest entry in its position's codebook. The codebooks are learned by
k-means on integers, so that every cluster computes the same codes.

The search keeps, for each entry, all others sorted by their distance to it.
It walks the list of the best entry so far, jumps to the list of any better
one, never measures an entry twice, and stops once the list is beyond twice the
current distance, where by the triangle inequality no entry can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps of a vector's component: x becomes floor(STEPS * x).
STEPS = 256
#: Largest size of a component that squares and sums of 64 bits allow.
LARGEST = 2**20


@dataclass
class Codebooks:
    """``entries[part, entry]`` is an integer vector; ``order`` and ``gaps`` are Orchard's sorted lists."""

    entries: np.ndarray
    size: int

    def __post_init__(self):
        between = ((self.entries[:, :, None] - self.entries[:, None]) ** 2).sum(axis=3)
        self.order = between.argsort(axis=2, kind="stable")
        self.gaps = np.take_along_axis(between, self.order, axis=2)

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def orchard(points: np.ndarray, entries: np.ndarray, order: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; of equally near ones the first."""
    n, count = len(points), len(entries)
    best, place, walking = np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n)
    near = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((n, count), bool)
    seen[:, 0] = True
    while len(walking):
        walking = walking[place[walking] < count]
        # Distances are squared, so twice the distance is four times the value.
        walking = walking[gaps[best[walking], place[walking]] <= 4 * near[walking]]
        entry = order[best[walking], place[walking]]
        place[walking] += 1
        new = ~seen[walking, entry]
        asked, entry = walking[new], entry[new]
        seen[asked, entry] = True
        far = ((points[asked] - entries[entry]) ** 2).sum(axis=1)
        better = (far < near[asked]) | (far == near[asked]) & (entry < best[asked])
        asked, entry = asked[better], entry[better]
        best[asked], near[asked], place[asked] = entry, far[better], 0
    return best, near


def _parts(column: pa.Array, books: Codebooks) -> np.ndarray:
    """The vectors as ``[row, part, place]``, filled up with zeros."""
    rows = column.flatten().to_numpy().reshape(len(column), books.size)
    parts, _, width = books.entries.shape
    return np.pad(rows, ((0, 0), (0, parts * width - books.size))).reshape(len(rows), parts, width)


def _sums(books: Codebooks):
    parts, count, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            cut = _parts(batch.column("v"), books)
            for part in range(parts):
                at = part * count + orchard(cut[:, part], books.entries[part], books.order[part], books.gaps[part])[0]
                np.add.at(total, at, cut[:, part])
                members += np.bincount(at, minlength=parts * count)
        used = np.flatnonzero(members)
        at = np.repeat(used, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(np.tile(np.arange(width), len(used))), pa.array(total[used].ravel()), pa.array(members[at])],
            names=["entry", "place", "total", "members"],
        )

    return run


def _codes(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(batch.column("v"), books)
            found = [orchard(cut[:, p], books.entries[p], books.order[p], books.gaps[p]) for p in range(cut.shape[1])]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            error = np.sum([near for _, near in found], axis=0, dtype=np.int64)
            rest = batch.drop_columns(["v"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=[*rest.schema.names, "code", "error"]
            )

    return run


def _integers(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``v``, the components as integers; without those that hold none or an unusable one."""
    bounded = F.transform("embedding", lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double"))))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    return vectors.where("vec_id is not null").where(usable).withColumn("v", F.transform(bounded, lambda x: F.floor(x * STEPS)))


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for ``vectors(vec_id, embedding)``, or None without a usable vector.

    The vectors of the ``entries`` smallest ids (at most 256) are the first
    entries. In each round all vectors move the entries to the mean of their
    members, rounded down; an entry without members stays. See
    :func:`compress_vectors` for the vectors that count.
    """
    rows = _integers(vectors)
    start = rows.select("vec_id", "v").orderBy("vec_id", "v").limit(entries).collect()
    if not start:
        return None
    size = len(start[0].v)
    first = [r.v for r in start if len(r.v) == size]
    if len(first) < len(start):
        first = [r.v for r in rows.where(F.size("v") == size).select("vec_id", "v").orderBy("vec_id", "v").limit(entries).collect()]
    width = -(-size // parts)
    books = Codebooks(np.pad(np.array(first, np.int64), ((0, 0), (0, parts * width - size))).reshape(-1, parts, width).transpose(1, 0, 2).copy(), size)
    rows = rows.where(F.size("v") == size).select("v")
    for _ in range(rounds):
        moved = (
            rows.mapInArrow(_sums(books), "entry long, place long, total long, members long")
            .groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).toPandas()
        )
        new = books.entries.reshape(-1, width).copy()
        new[moved.entry, moved.place] = moved.total // moved.members
        books = Codebooks(new.reshape(books.entries.shape), size)
    return books


def compress_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code``, a byte for each part, and ``error``, the squared distance to what it stands for.

    ``vectors`` holds ``vec_id`` and ``embedding``; the latter is left out of
    the result, and columns named ``code`` or ``error`` are replaced. Vectors that
    are null or empty, hold a null or non-finite component, have a null id or
    not the length of the learned ones take no part. Components beyond 2**20
    count as 2**20. Repeated rows are coded alike.
    """
    rows = _integers(vectors.drop("code", "error", "v")).where(F.size("v") == books.size).drop("embedding")
    kinds = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes if c != "v")
    return rows.mapInArrow(_codes(books), f"{kinds}, code binary, error long")
