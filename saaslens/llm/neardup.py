"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes a set of word shingles, its MinHash minima, band keys
   over groups of minima, and a packed signature of two bits per minimum.
   Texts with equal sets form one class, represented by its smallest id.
2. Representatives that share a band key are candidates. Each is paired
   with one pivot per key, so a key with many members gives as many pairs,
   not their square. Bit counts of the packed signatures, corrected for
   chance collisions, estimate the similarity; clearly different pairs go.
3. What remains connects into loose clusters. Inside them the full sets are
   compared, in blocks of bounded size, and links at or above the threshold
   are confirmed. Documents connected by confirmed links form one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.components import components
from saaslens.llm.textops import chunks, keys, mix, shingle_sets, stored

MINIMA = 128
BAND_ROWS = 5
BANDS = MINIMA // BAND_ROWS
#: Orders of ids by which bands choose their pivots.
PIVOT_ORDERS = 5
#: How far below the threshold an estimate may lie for a pair to stay in a loose cluster.
SLACK = 0.3
#: Shingles and documents of one block of a loose cluster; a task holds two blocks.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCS = 1_000

_FACTORS = (keys(MINIMA, 3) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (keys(MINIMA, 4) >> np.uint64(32)).astype(np.uint32)
_BAND_KEYS = keys(BAND_ROWS, 5)
_BAND_SEEDS = keys(BANDS, 6)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    low = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        values = short[start : start + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
    return low


def _signature(low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the two lowest bits of every mixed minimum as four 64-bit words."""
    bands = low[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    mixed = (low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(16)
    planes = np.concatenate([mixed & 1, (mixed >> np.uint32(1)) & 1]).astype(np.uint8)
    return mix((bands * _BAND_KEYS).sum(axis=1) + _BAND_SEEDS), np.packbits(planes).view(np.uint64)


def _features(words: int):
    schema = pa.schema(
        [("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
         ("bands", pa.list_(pa.int64())), ("s0", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64()), ("s3", pa.int64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            n = batch.num_rows
            sizes, sets = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            bands, packed = np.zeros((n, BANDS), np.uint64), np.zeros((n, 4), np.uint64)
            for i, shingles in enumerate(shingle_sets(batch.column("text"), words)):
                sizes[i] = len(shingles)
                if len(shingles):
                    sets[i] = shingles.sum(), mix(shingles).sum()
                    bands[i], packed[i] = _signature(minima(shingles))
            keyed = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes, *(pa.array(c) for c in sets.view(np.int64).T.copy()), keyed,
                 *(pa.array(c) for c in packed.view(np.int64).T.copy())],
                schema=schema,
            )

    return run


def _similarity() -> F.Column:
    """Estimated Jaccard similarity: two unrelated minima agree in both bits a quarter of the time."""
    differing = sum(
        F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"t{i}")).bitwiseOR(F.col(f"s{i + 2}").bitwiseXOR(F.col(f"t{i + 2}"))))
        for i in range(2)
    )
    return ((1 - differing / MINIMA) - 0.25) / 0.75


def _candidates(classes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b)``: representatives that share a band with a pivot and seem similar to it.

    The pivot of a key is the member whose id comes first in one of a few
    orders, which the bands take in turn. So a member has several pivots, but
    the bands that a large group shares mostly pick the same ones.
    """
    members = classes.select("id", F.posexplode("bands").alias("i", "band")).select(
        "id", "band", F.xxhash64(F.col("i") % PIVOT_ORDERS).alias("order")
    )
    pivots = (
        members.groupBy("band", "order")
        .agg(F.min(F.col("id").bitwiseXOR(F.col("order"))).alias("low"), F.count("*").alias("n"))
        .where("n > 1")
        .select("band", F.col("low").bitwiseXOR(F.col("order")).alias("b"))
    )
    pairs = members.join(pivots, "band").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    signed = [f"s{i}" for i in range(4)]
    left = classes.select(F.col("id").alias("a"), *signed)
    right = classes.select(F.col("id").alias("b"), *(F.col(s).alias(s.replace("s", "t")) for s in signed))
    return pairs.join(left, "a").join(right, "b").where(_similarity() >= threshold - SLACK).select("a", "b")


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("root", "blocks", "block", "id")), sets],
                names=["root", "blocks", "block", "id", "shingles"],
            )

    return run


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """``(smallest id, id)`` for the ids of each group connected by links.

    A pair is linked if 100 * shared >= percent * united. Whatever joins a
    group is not compared again, so a tight group costs little.
    """
    order = np.argsort(ids, kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(values), bool)
    ends = np.cumsum(sizes)
    own = [codes[e - n : e] for e, n in zip(ends, sizes)]
    rest, out = np.arange(len(ids)), []
    while len(rest):
        root, waiting, rest = rest[0], [rest[0]], rest[1:]
        codes = np.concatenate([own[i] for i in rest]) if len(rest) else codes[:0]
        while waiting and len(rest):
            at = waiting.pop()
            mark[own[at]] = True
            shared = np.add.reduceat(mark[codes], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
            mark[own[at]] = False
            near = 100 * shared >= percent * (sizes[at] + sizes[rest] - shared)
            if near.any():
                waiting += list(rest[near])
                out += [(int(ids[root]), int(ids[i])) for i in rest[near]]
                codes = codes[np.repeat(~near, sizes[rest])]
                rest = rest[~near]
    return out


def _confirm(percent: int):
    def run(unit: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in unit.column("shingles")]
        pairs = linked(unit.column("id").to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return run


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Documents link when their sets of ``words``-word shingles share at least
    ``percent`` in a hundred of their union. ``component_id`` is the smallest
    id reachable by links, and ``kept`` marks that document. A text shorter
    than ``words`` words counts as one shingle. Null, empty and blank texts
    link with nothing. Rows with a null id are left out; repeated ids count
    as one document with several texts and stay separate rows. Other columns
    are ignored, and an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    features = stored(
        texts.mapInArrow(
            _features(words),
            "id long, n_shingles long, set_a long, set_b long, bands array<long>, s0 long, s1 long, s2 long, s3 long",
        )
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = features.where("n_shingles > 0").groupBy(same).agg(F.min("id").alias("id"))
    classes = stored(features.join(classes, [*same, "id"], "left_semi").dropDuplicates(["id"]))
    loose = components(_candidates(classes, percent / 100))
    sized = loose.join(classes.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int").alias("blocks")
    )
    placed = loose.join(blocks, "root").select("root", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id")
    sets = texts.join(placed, "id").mapInArrow(_sets(words), "root long, blocks int, block int, id long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    units = sets.select("*", other).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "shingles"
    )
    confirmed = components(units.groupBy("root", "low", "high").applyInArrow(_confirm(percent), "a long, b long"))
    groups = classes.select(*same, "id").join(confirmed, "id", "left").select(*same, F.coalesce("root", "id").alias("group"))
    component = F.coalesce("group", "id")
    return features.join(groups, same, "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
