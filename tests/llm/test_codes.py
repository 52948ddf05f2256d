"""Vector codes against plain Python k-means with every distance measured. All vectors are made up for the tests."""

import hashlib
import math
import random

import pytest

from saaslens.llm import codes, queries

SCHEMA = "vec_id long, label int, embedding array<float>, error string"


def vectors(n: int, width: int) -> list[tuple]:
    """Clustered vectors with many equal components, so that distances tie, and odd rows."""
    rng = random.Random(5)
    rows = [(3 * i, rng.choice([0, 1, None]), [round(rng.choice([-1, 0, 0.5]) + rng.gauss(0, 0.02), 2) for _ in range(width)], "clash") for i in range(n)]
    odd = [None, [], [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [None] + [0.0] * (width - 1), [1.0]]
    return rows + [rows[5], (10**9, 2, [5e5] + [0.0] * (width - 1), "")] + [(10**9 + 1 + i, 0, v, "") for i, v in enumerate(odd)]


def plain(rows, parts, entries, rounds):
    """Codes, errors and entries by measuring each distance."""
    width = len(rows[0][2])
    kept = sorted((r[0], [math.floor(256 * x) for x in r[2]], r[1]) for r in rows if r[2] and len(r[2]) == width and all(x is not None and math.isfinite(x) for x in r[2]))
    step = width // parts
    out = [[k, "", 0, label] for k, _, label in kept]
    books = []
    for p in range(parts):
        cut = [v[p * step : (p + 1) * step] for _, v, _ in kept]
        book = cut[:entries]
        for turn in range(rounds + 1):
            found = [min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book)) for x in cut]
            if turn < rounds:
                groups = [[x for x, f in zip(cut, found) if f[1] == i] for i in range(len(book))]
                book = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
        for row, (far, i) in zip(out, found):
            row[1] += f"{i:02x}"
            row[2] += far
        books += [str(c) for e in book for c in e]
    return out, hashlib.sha256(",".join(books).encode()).hexdigest()


@pytest.mark.parametrize("parts,entries", [(4, 64), (2, 200)])
def test_codes_equal_plain_k_means(spark, parts, entries):
    rows = vectors(400, 8)
    rows = [(k, label, v and [None if x is None else float(x) for x in v], c) for k, label, v, c in rows]
    table = spark.createDataFrame(rows, SCHEMA)
    stored = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    want, digest = plain(stored, parts, entries, 2)
    books = codes.learn_codebooks(table, parts, entries)
    got = codes.compress_vectors(table.repartition(3), books).collect()
    key = lambda r: (r[0], r[1], r[2], str(r[3]))
    assert sorted(((r.vec_id, r.code.hex(), r.error, r.label) for r in got), key=key) == sorted(map(tuple, want), key=key)
    assert books.digest() == digest


def test_no_usable_vector(spark, scratch):
    spark.createDataFrame([(1, 0, None, ""), (2, 0, [float("nan")], "")], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert queries.vector_codes(spark, scratch).collect() == []


def test_label_errors_add_up(spark, scratch):
    spark.createDataFrame(vectors(100, 16), SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    rows = {r.vec_id: r for r in queries.vector_codes(spark, scratch).collect()}
    labels = {r[0]: r[1] for r in vectors(100, 16)}
    repeated = vectors(100, 16)[5][0]
    for key, row in rows.items():
        same = [r.error * (1 + (k == repeated)) for k, r in rows.items() if labels[k] == labels[key]]
        assert row.label_error == sum(same)
