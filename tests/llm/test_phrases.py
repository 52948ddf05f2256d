"""Phrases against plain counting of word tuples. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from saaslens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, score double"


def texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["new", "york", "The", "é", "日本", "a-b", "x\x01y", "of", "state", "red"]
    rows = []
    for i in range(300):
        parts = [rng.choice(["new york", "state of the", "x"]) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.choice([0, 1, 8, 60]))]
        rows.append((i, "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for p in parts), rng.choice(["en", "en", "fr", None]), 0.5))
    rows += [(1000 + i, "a a a a a a a", "aa", 0.0) for i in range(6)]
    return rows + [(400, None, "en", 0.0), (401, "", "en", 0.0), (402, " ,.\n", None, 0.0), (403, "zero " * 30_000, "zz", 0.0), rows[5], rows[5]]


def plain(rows, least, longest, covered):
    counts, total = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            cuts = [(1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p))]
            inside = any(len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in often.items())
            if not inside:
                score, _, left, right = min(cuts)
                out.add((lang, " ".join(p), a, left, right, total[lang], score))
    return out


@pytest.mark.parametrize("least,longest,covered", [(20, 5, 100), (5, 3, 60)])
def test_phrases_equal_plain_counting(spark, least, longest, covered):
    rows = texts(least)
    got = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), least, longest, covered).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert {tuple(r) for r in got} == plain(rows, least, longest, covered)


def test_shared_fingerprints_and_a_full_bitmap_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "is_marked", lambda bitmap, hashes: hashes == hashes)
    rows = texts(9)
    assert {tuple(r) for r in phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA), 20).collect()} == plain(rows, 20, 5, 100)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
