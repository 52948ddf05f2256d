"""Toxicity scores that see through disguised spelling.

Digits and signs for letters, separators inside words, repeated letters and
spaced-out words are treated as noise that a channel added. For each word
that may be disguised, a lattice holds what every character can stand for,
and in a spaced-out run also whether each gap ends a word. The Viterbi
algorithm finds the likeliest words under letter statistics of the whole corpus. The restored words are then scored by how much
more often toxic documents use them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.neardup import near_duplicates
from saaslens.llm.textops import chunks, stored, string_hashes, text_bytes

#: What a digit or sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Costs in nats: reading a digit or sign as a letter, dropping a sign, dropping a digit (which is
#: hardly ever punctuation), dropping a repeated character or a separator.
READ, DROP_SIGN, DROP_DIGIT, REPEAT = 0.5, 4.0, 12.0, 0.7
#: Symbols: 0 is the edge of a word, 1 to 26 are letters, 27 is any other letter.
SYMBOLS = 28
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27

_EDGES = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in "@$(")
_DISGUISED = re.compile(r"(.)\1\1|[^\W\d_].*[^a-zA-Z\u0080-￿]|[^a-zA-Z\u0080-￿].*[^\W\d_]", re.S)


@dataclass
class Letters:
    """Costs ``-log p`` of the next letter: ``pairs[b, c]`` after one letter, ``triples[a, b, c]`` after two."""

    pairs: np.ndarray
    triples: np.ndarray


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        code = np.append(_CODE[text_bytes(batch.column("text"))[0]], 0)
        code = code[np.append(True, (code[1:] > 0) | (code[:-1] > 0))]  # any gap is one edge
        counts = np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=SYMBOLS**3)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["triple", "n"])


def letter_costs(documents: DataFrame) -> Letters:
    """How letters follow each other in all texts."""
    rows = documents.select("text").mapInArrow(_count_triples, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect()
    counts = np.zeros(SYMBOLS**3)
    for triple, n in rows:
        counts[triple] += n
    triples = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = triples.sum(axis=0) + 0.5
    pairs /= pairs.sum(axis=1, keepdims=True)
    # A rare context leans on the shorter one.
    triples = (triples + 3 * pairs) / (triples.sum(axis=2, keepdims=True) + 3)
    return Letters(-np.log(pairs), -np.log(triples))


def readings(char: str, before: str) -> list[tuple[int, float, str]]:
    """What a character can stand for: (symbol, cost, letter), with symbol 0 for nothing."""
    repeat = [(0, REPEAT, "")] if char == before else []
    if char in LOOKALIKES:
        drop = REPEAT if char == before else DROP_DIGIT if char.isdigit() else DROP_SIGN
        return [(ord(c) - 96, READ, c) for c in LOOKALIKES[char]] + [(0, drop, "")]
    if char.isalpha():
        return [(ord(char) - 96 if "a" <= char <= "z" else 27, 0.0, char)] + repeat
    return [(0, REPEAT, "")]


def respace(spaced: str, letters: Letters) -> str:
    """The likeliest words behind characters set apart by spaces: each gap may or may not end a word.

    A lattice state is the last two letters, with the cheapest way there.
    """
    states = {(0, 0): (0.0, "")}
    before = ""
    for char in spaced:
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, text) in states.items():
            if char == " ":
                ways = [((a, b), cost, text)]
                if b:
                    ways.append(((0, 0), cost + letters.triples[a, b, 0], text + " "))
            else:
                ways = []
                for symbol, price, letter in readings(char, before):
                    step = (letters.triples[a, b, symbol] if b else letters.pairs[0, symbol]) if symbol else 0.0
                    ways.append(((b, symbol) if symbol else (a, b), cost + price + step, text + letter))
            for state, total, so_far in ways:
                if state not in new or (total, so_far) < new[state]:
                    new[state] = total, so_far
        states = new
        before = before if char == " " else char
    return min((cost + (letters.triples[a, b, 0] if b else 0), text) for (a, b), (cost, text) in states.items())[1].strip()


def restore(words: list[str], costs: np.ndarray) -> list[str]:
    """The likeliest plain spelling of each word, in lower case."""
    out = [""] * len(words)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    start = 0
    while start < len(order):
        # Words of similar length share a lattice of bounded size.
        widest = max(8, 2 * len(words[order[start]]))
        stop = start
        while stop < len(order) and len(words[order[stop]]) <= widest and (stop - start) * widest < 200_000:
            stop += 1
        stop = max(stop, start + 1)
        for i, word in zip(order[start:stop], _viterbi([words[i].lower() for i in order[start:stop]], costs)):
            out[i] = word
        start = stop
    return out


def _viterbi(words: list[str], costs: np.ndarray) -> list[str]:
    n, width = len(words), max(map(len, words))
    score = np.full((n, SYMBOLS), np.inf)
    score[:, 0] = 0
    everyone = np.arange(n)
    came, kept = np.zeros((width, n, SYMBOLS), np.int8), np.zeros((width, n, SYMBOLS), bool)
    for t in range(width):
        arcs = np.zeros((n, 2), np.int64)  # the letters that this character can be
        price, drop = np.zeros(n), np.full(n, np.inf)
        for i, word in enumerate(words):
            c = word[t : t + 1]
            if not c:
                drop[i] = 0
            elif c in LOOKALIKES:
                read = LOOKALIKES[c]
                arcs[i, : len(read)] = [ord(x) - 96 for x in read]
                price[i], drop[i] = READ, REPEAT if t and word[t - 1] == c else DROP_DIGIT if c.isdigit() else DROP_SIGN
            elif c.isalpha():
                arcs[i, 0] = ord(c) - 96 if "a" <= c <= "z" else 27
                drop[i] = REPEAT if t and word[t - 1] == c else np.inf
            else:
                drop[i] = REPEAT
        new = score + drop[:, None]
        came[t] = np.arange(SYMBOLS)
        for arc in arcs.T:
            rows = everyone[arc > 0]
            to = arc[rows]
            steps = score[rows] + costs[:, to].T
            best = steps.argmin(axis=1)
            total = steps[np.arange(len(rows)), best] + price[rows]
            better = total < new[rows, to]
            rows, to = rows[better], to[better]
            new[rows, to], came[t, rows, to], kept[t, rows, to] = total[better], best[better], True
        score = new
    state = (score + costs[:, 0]).argmin(axis=1)
    letters: list[list[str]] = [[] for _ in words]
    for t in reversed(range(width)):
        for i in np.flatnonzero(kept[t, everyone, state]):
            letters[i].append(chr(96 + state[i]) if state[i] < 27 else words[i][t])
        state = came[t, everyone, state].astype(np.int64)
    return ["".join(reversed(x)) for x in letters]


def _spaced_out(sizes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each word goes on with the run of characters set apart that the word before it belongs to.

    Such a run has three or more words of one or two characters, at least half of them single.
    """
    short = sizes <= 2
    follows = np.append(False, short[1:] & short[:-1])
    follows[bounds[bounds < len(sizes)]] = False
    run = np.cumsum(~follows) - 1
    many, single = np.bincount(run), np.bincount(run, sizes == 1)
    return follows & ((many >= 3) & (2 * single >= many))[run]


def restored_words(column: pa.Array, letters: Letters) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct restored words of some texts, the word at each place, and the offsets of each text."""
    raw, offsets = text_bytes(column)
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = solid[heads]
    at = np.flatnonzero(starts)
    bounds = np.searchsorted(at, offsets)
    if not len(at):
        return [], np.zeros(0, np.int64), bounds
    characters = np.append(0, np.cumsum(solid & ((raw & 0xC0) != 0x80)))
    sizes = np.diff(np.append(characters[at], characters[-1]))
    follows = _spaced_out(sizes, bounds)
    # Words of a run become one string that keeps a space for each gap.
    gaps = at[follows] - 1
    solid[gaps] = True
    data = np.where(raw == 9, 32, raw)
    data[gaps] = 32
    places = np.append((np.cumsum(solid) - 1)[at[~follows]], solid.sum())
    words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data[solid])).dictionary_encode()
    bounds = np.append(0, np.cumsum(~follows))[bounds]
    names = [w.strip(_EDGES) for w in pc.utf8_lower(words.dictionary).to_pylist()]
    disguised = [i for i, w in enumerate(names) if " " not in w and _DISGUISED.search(w)]
    for i, word in zip(disguised, restore([names[i] for i in disguised], letters.pairs)):
        names[i] = word
    codes = words.indices.to_numpy().astype(np.int64)
    spaced = [i for i, w in enumerate(names) if " " in w]
    if not spaced:
        return names, codes, bounds
    # A run may hold several words.
    parts = [[i] for i in range(len(names))]
    for i in spaced:
        found = respace(names[i], letters).split(" ")
        parts[i] = list(range(len(names), len(names) + len(found)))
        names += found
    many = np.array([len(p) for p in parts])
    first = np.array([p[0] for p in parts])
    ends = np.append(0, np.cumsum(many[codes]))
    inner = np.arange(ends[-1]) - np.repeat(ends[:-1], many[codes])
    return names, np.repeat(first[codes], many[codes]) + inner, ends[bounds]


def _hashes(names: list[str]) -> np.ndarray:
    """Word hashes that count a doubled letter once, since repetition is part of the noise."""
    raw, offsets = text_bytes(pa.array(names, pa.string()))
    new = np.append(True, raw[1:] != raw[:-1])[: len(raw)]
    new[offsets[:-1][offsets[:-1] < len(raw)]] = True
    raw, offsets = raw[new], np.append(0, np.cumsum(new))[offsets]
    out, filled = np.zeros(len(names), np.uint64), np.diff(offsets) > 0
    out[filled] = string_hashes(raw, offsets[:-1][filled])
    return out


@dataclass
class ToxicityModel:
    letters: Letters
    words: np.ndarray
    weights: np.ndarray
    slope: float
    base: float


def _sample_words(letters: Letters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            names, codes, bounds = restored_words(batch.column("text"), letters)
            hashed = _hashes(names).view(np.int64)
            sets = [np.unique(hashed[codes[a:b]]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(sets, pa.list_(pa.int64()))], names=["toxic", "words"])

    return run


def fit_toxicity_model(
    documents: DataFrame, labelled: DataFrame, sample_docs: int = 12_000, sample_chars: int = 20_000, chance: float = 1.0
) -> ToxicityModel:
    """Learn letter pairs from all ``documents`` and word weights from ``labelled(doc_id, text, toxic)``.

    About ``sample_docs`` labelled texts of at most ``sample_chars``
    characters are used, picked by a hash of their id, and one of each group of
    near copies. A word counts if toxic texts use it so much more that, among all
    words seen, chance would bring about fewer than ``chance`` such words. Without
    both toxic and other texts no word counts, and all texts score the share of
    toxic ones.
    """
    letters = letter_costs(documents)
    rows = labelled.where(F.col("toxic").isNotNull() & (F.length("text") <= sample_chars))
    share = min(1.0, sample_docs / max(1, rows.count()))
    picked = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(1_000_000)) < share * 1_000_000)
    picked = stored(picked.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")))
    # A family of copies shares its label and all its words, which says nothing about the single word.
    families = near_duplicates(picked, words=3, percent=60).where("kept").select("doc_id")
    distinct = picked.join(families, "doc_id", "left_semi").select("text", "toxic")
    sample = distinct.mapInArrow(_sample_words(letters), "toxic int, words array<long>").toArrow()
    toxic = np.array(sample.column("toxic").to_pylist()) == 1
    if toxic.all() or not toxic.any():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1) if len(toxic) else 0.0
        return ToxicityModel(letters, np.zeros(0, np.int64), np.zeros(0), 0.0, float(np.log(share / (1 - share))) if share else -50.0)
    sets = sample.column("words").to_pylist()
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    words, code = np.unique(np.concatenate([np.array(s, np.int64) for s in sets]), return_inverse=True)
    bad = np.bincount(code, toxic[owner], len(words))
    good = np.bincount(code, ~toxic[owner], len(words))
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
    # The likelihood ratio bounds the probability of so uneven a split by chance.
    rate = bad / (bad + good)
    uneven = bad * np.log(np.maximum(rate, 1e-12) / toxic.mean()) + good * np.log(np.maximum(1 - rate, 1e-12) / (1 - toxic.mean()))
    weights = np.where((rate > toxic.mean()) & (uneven > np.log(len(words) / chance)), odds, 0.0)
    evidence = np.log1p(np.bincount(owner, weights[code], len(sets)))
    slope, base = 0.0, float(np.log(toxic.mean() / (1 - toxic.mean())))
    for _ in range(50):  # Newton steps of a logistic regression with a slight pull towards zero
        p = 1 / (1 + np.exp(-(slope * evidence + base)))
        w = p * (1 - p)
        matrix = np.array([[(w * evidence**2).sum() + 1, (w * evidence).sum()], [(w * evidence).sum(), w.sum() + 1e-6]])
        step = np.linalg.solve(matrix, [((toxic - p) * evidence).sum() - slope, (toxic - p).sum()])
        slope, base = slope + step[0], base + step[1]
    kept = weights > 0
    return ToxicityModel(letters, words[kept], weights[kept], float(slope), float(base))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(model.words, np.iinfo(np.int64).max)
        weights = np.append(model.weights, 0.0)
        for batch in chunks(batches, "text"):
            names, codes, bounds = restored_words(batch.column("text"), model.letters)
            hashed = _hashes(names).view(np.int64)
            at = np.searchsorted(known[:-1], hashed)
            value = np.where(known[at] == hashed, weights[at], 0.0)
            telling = np.flatnonzero(value[codes] > 0) if len(codes) else np.zeros(0, np.int64)
            owner = np.searchsorted(bounds, telling, side="right") - 1
            pairs = np.unique(np.column_stack([owner, hashed[codes[telling]], codes[telling]]), axis=0) if len(telling) else np.zeros((0, 3), np.int64)
            new = np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1))[: len(pairs)]
            pairs = pairs[new]
            evidence = np.log1p(np.bincount(pairs[:, 0], value[pairs[:, 2]], batch.num_rows))
            found = [[names[i] for i in part] for part in np.split(pairs[:, 2], np.searchsorted(pairs[:, 0], np.arange(1, batch.num_rows)))]
            score = 1 / (1 + np.exp(-(model.slope * evidence + model.base)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score), pa.array(found, pa.list_(pa.string()))], names=["doc_id", "score", "evidence"]
            )

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, evidence)``: the probability of being toxic and the restored words behind it.

    Null and empty texts have no evidence and get the base rate of texts
    without any. Repeated rows are scored alike.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_score(model), "doc_id long, score double, evidence array<string>")
