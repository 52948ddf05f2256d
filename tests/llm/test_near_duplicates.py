"""Near duplicates and components against brute force over small, made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saaslens.llm import components as links_to_groups
from saaslens.llm import neardup
from saaslens.llm.components import components
from saaslens.llm.textops import stored

SCHEMA = "doc_id long, text string, band string, id long"


def families(seed: int) -> list[tuple]:
    """Invented texts: families of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 30, 120, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            rows.append(" ".join(rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03]) else w for w in base))
    rows += ["", None, " \n\t", "one", "ONE", "one two", "x" * 50_000, "a b " * 20_000, rows[0].upper(), rows[0]]
    return [(i * 7, t, "clash", -i) for i, t in enumerate(rows)]


def brute(rows, size, percent):
    sets = {}
    for key, text, *_ in rows:
        w = (text or "").lower().split()
        sets[key] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if union and sets[a] and sets[b] and 100 * shared >= percent * union:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(k, len(sets[k]), find(k), find(k) == k) for k in keys}


def test_groups_equal_brute_force(spark):
    rows = families(1)
    documents = spark.createDataFrame(rows, SCHEMA)
    for size, percent in ((3, 85), (5, 80)):
        got = {tuple(r) for r in neardup.near_duplicates(documents, size, percent).collect()}
        assert got == brute(rows, size, percent)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neardup.near_duplicates(empty).collect() == []
    rows = [(1, "a b c d e f", "", 0)] * 3 + [(None, "a b c d e f", "", 0)]
    assert [tuple(r) for r in neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 2, 1, True)] * 3


def test_blocks_find_every_link_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 4)
    rows = families(2)
    got = {tuple(r) for r in neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()}
    assert got == brute(rows, 3, 85)


def test_signature_estimates_similarity(spark):
    rng = np.random.default_rng(5)
    for share in (0.3, 0.6, 0.9):
        estimates = []
        for _ in range(40):
            values = rng.integers(0, 2**64, 2000, dtype=np.uint64)
            cut = int(2000 * (1 - share) / 2)
            rows = [neardup._signature(neardup.minima(s))[1].view(np.int64).tolist() for s in (values[cut:], values[: 2000 - cut])]
            estimates.append((*rows[0], *rows[1]))
        names = [f"s{i}" for i in range(4)] + [f"t{i}" for i in range(4)]
        mean = spark.createDataFrame(estimates, names).agg(F.avg(neardup._similarity())).first()[0]
        assert abs(mean - share) < 0.04


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(100, 160)] + [(5, i) for i in range(200, 400)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, 5: 5, **{i: 5 for i in range(200, 400)}, 7: 7}


@pytest.mark.parametrize("end", [100, 900])
def test_long_chains_need_few_passes(spark, monkeypatch, end):
    """A chain of 800 links, with the smallest id at either end."""
    writes = []
    monkeypatch.setattr(links_to_groups, "stored", lambda df: writes.append(1) or stored(df))
    links = [(i, i + 1) for i in range(100, 900)] + [(end, 5)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == 802 and {r.root for r in got} == {5}
    assert len(writes) - 2 <= 15


def test_a_large_group_of_near_copies_gives_few_pairs(spark):
    """Made-up representatives, nine tenths of which share each band."""
    n = 200
    keys = [(i + 1) * 0x1E3779B97F4A7C15 % 2**62 for i in range(neardup.BANDS)]
    rows = [(i, [k if (i * 31 + j * 17) % 10 else k ^ (i + 1) << 32 for j, k in enumerate(keys)], 0, 0, 0, 0) for i in range(n)]
    classes = spark.createDataFrame(rows, "id long, bands array<long>, s0 long, s1 long, s2 long, s3 long")
    pairs = neardup._candidates(classes, 0.85)
    assert {r.a for r in pairs.collect()} | {r.b for r in pairs.collect()} == set(range(n))
    assert pairs.count() < 10 * n
