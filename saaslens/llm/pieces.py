"""Encode text into the pieces of a SentencePiece BPE model, with merge dropout.

Encoding starts from single characters and keeps merging the best-ranked
neighbours. With dropout, a keyed hash of the merge and its place decides
whether it is skipped, so one word is cut in several ways over the corpus,
each of them repeatable from the seed. Any such cut decodes to the same text.

All distinct words of a chunk of texts are merged together, one merge per
word in each step.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from saaslens.llm.textops import chunks, keys, mix, text_bytes

SPACE = "▁"
_NONE = np.int32(2**31 - 1)
#: Words of more symbols are merged one by one.
LONG_WORD = 300
#: Words or pieces whose places are worked out at once.
STEP = 20_000
#: Text that a task encodes at once. Its words, merges and places take some seventy times that memory.
CHUNK_BYTES = 1_000_000
_ROUNDS = keys(4, 7)


@dataclass
class PieceTable:
    """The merges of a model in arrays: characters, pairs of pieces, and the bytes of each piece."""

    chars: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    rank: np.ndarray
    data: np.ndarray
    ends: np.ndarray
    first_byte: int


@lru_cache(maxsize=1)
def load_pieces(model: bytes) -> PieceTable:
    """Read a BPE model with byte fallback from the contents of its file."""
    processor = SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    names = [processor.id_to_piece(i) for i in range(size)]
    first_byte = processor.piece_to_id("<0x00>")
    special = {i for i in range(size) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
    ids = {name: i for i, name in enumerate(names) if i not in special}
    chars = np.full(0x110000, -1, np.int32)
    found = []
    for name, i in ids.items():
        if len(name) == 1:
            chars[ord(name)] = i
        found += [(ids[name[:k]] * size + ids[name[k:]], i) for k in range(1, len(name)) if name[:k] in ids and name[k:] in ids]
    found.sort()
    # In the text a space stands for the mark, so the mark itself has to be spelled in bytes.
    chars[ord(" ")], chars[ord(SPACE)] = chars[ord(SPACE)], -1
    spelled = [
        bytes([i - first_byte]) if processor.is_byte(i) else b"" if i in special else name.replace(SPACE, " ").encode()
        for i, name in enumerate(names)
    ]
    order = np.argsort([-processor.get_score(i) for i in range(size)], kind="stable")
    rank = np.empty(size, np.int32)
    rank[order] = np.arange(size)
    return PieceTable(
        chars, np.array([k for k, _ in found]), np.array([i for _, i in found], np.int32), rank,
        np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]), first_byte,
    )


def _symbols(table: PieceTable, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first symbols of all words, and how many each has: characters, or bytes where the model lacks one."""
    raw, offsets = text_bytes(words)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = np.flatnonzero((raw & 0xC0) != 0x80)
    known = table.chars[points]
    symbols = raw.astype(np.int32) + table.first_byte
    symbols[heads] = np.where(known >= 0, known, symbols[heads])
    spelled = np.repeat(known < 0, np.diff(np.append(heads, len(raw))))
    spelled[heads] = True
    sizes = np.diff(np.append(0, np.cumsum(spelled))[offsets])
    return symbols[spelled], sizes


def _candidates(table: PieceTable, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of neighbours as numbers, whether each can merge, and into what."""
    pair = left.astype(np.int64) * len(table.rank) + right
    found = np.minimum(np.searchsorted(table.pairs, pair), len(table.pairs) - 1)
    return pair, (table.pairs[found] == pair) & (right >= 0), table.merged[found]


def _skipped(salt, pair, column, dropout: float):
    """Whether dropout skips the merge of ``pair`` at ``column`` in the word with this salt."""
    draw = mix(salt ^ (pair.astype(np.uint64) * _ROUNDS[0] + column.astype(np.uint64) * _ROUNDS[1]))
    return draw < np.uint64(min(int(dropout * 2**64), 2**64 - 1))


def _merge(table: PieceTable, symbols: np.ndarray, sizes: np.ndarray, salt: np.ndarray | None, dropout: float):
    """Merge words of similar length until no candidate is left.

    A row of the grid holds one word. A merged pair stays in the column of its
    left part, and each column knows its living neighbours. The agenda is the
    rank of the merge that could start in each column. Returns the pieces, their
    number per word, and all candidates met, as (word, pair, column). Without
    ``salt`` no merge is skipped.
    """
    n, width = len(sizes), int(sizes.max())
    grid = np.full((n, width + 1), -1, np.int32)
    grid[np.arange(width + 1) < sizes[:, None]] = symbols
    after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
    before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
    met = []

    def candidates(rows, left, right, column):
        pair, hit, merged = _candidates(table, left, right)
        if salt is None:
            met.append((rows[hit], pair[hit], column[hit]))
        else:
            hit[hit] = ~_skipped(salt[rows[hit]], pair[hit], column[hit], dropout)
        return np.where(hit, table.rank[merged], _NONE), merged

    rank, merged = np.full((n, width), _NONE), np.zeros((n, width), np.int32)
    rows, columns = np.nonzero(grid[:, 1:] >= 0)
    rank[rows, columns], merged[rows, columns] = candidates(rows, grid[rows, columns], grid[rows, columns + 1], columns)
    active = np.arange(n)
    while len(active):
        at = rank[active].argmin(axis=1)
        going = rank[active, at] != _NONE
        active, at = active[going], at[going]
        right = after[active, at]
        beyond = after[active, right]
        grid[active, at], grid[active, right] = merged[active, at], -1
        rank[active, np.minimum(right, width - 1)] = _NONE
        after[active, at] = beyond
        inner = beyond <= width
        before[active[inner], beyond[inner]] = at[inner]
        for column, right in ((at, np.minimum(beyond, width)), (before[active, at], at)):
            ok = column >= 0
            rows, column, right = active[ok], column[ok], right[ok]
            rank[rows, column], merged[rows, column] = candidates(rows, grid[rows, column], grid[rows, right], column)
    kept = grid >= 0
    return grid[kept], kept.sum(axis=1), met


def merge_word(table: PieceTable, symbols: np.ndarray, salt: np.uint64 | None, dropout: float) -> list[int]:
    """The pieces of one word, merged one after the other from a heap, so that time grows little faster than its length."""
    ids, n = symbols.tolist(), len(symbols)
    after, before = [*range(1, n), -1], [*range(-1, n - 1)]
    agenda: list[tuple[int, int, int, int]] = []

    def propose(columns: np.ndarray) -> None:
        left, right = np.array([ids[c] for c in columns], np.int32), np.array([ids[after[c]] for c in columns], np.int32)
        pair, hit, merged = _candidates(table, left, right)
        if salt is not None:
            hit &= ~_skipped(salt, pair, columns, dropout)
        for i in np.flatnonzero(hit):
            heappush(agenda, (int(table.rank[merged[i]]), int(columns[i]), int(pair[i]), int(merged[i])))

    propose(np.arange(n - 1))
    while agenda:
        _, at, pair, merged = heappop(agenda)
        right = after[at]
        if right < 0 or ids[at] < 0 or ids[at] * len(table.rank) + ids[right] != pair:
            continue  # one of the two has merged otherwise since
        ids[at], ids[right], after[at] = merged, -1, after[right]
        if after[right] >= 0:
            before[after[right]] = at
        propose(np.array([c for c in (at, before[at]) if c >= 0 and after[c] >= 0], np.int64))
    return [i for i in ids if i >= 0]


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``data`` at ``starts`` with ``sizes``, one after the other.

    The places to read take far more memory than what is read, so they are worked out for some slices at a time.
    """
    ends = np.append(0, np.cumsum(sizes))
    out = np.empty(ends[-1], data.dtype)
    for first in range(0, len(sizes), STEP):
        own = slice(first, first + STEP)
        begin, end = ends[first], ends[min(first + STEP, len(sizes))]
        out[begin:end] = data[np.arange(begin, end) + np.repeat(starts[own] - ends[:-1][own], sizes[own])]
    return out


def _merge_all(table: PieceTable, symbols: np.ndarray, sizes: np.ndarray, words: np.ndarray, salt: np.ndarray | None, dropout: float):
    """Merge ``words``, numbers of rows of symbols. Returns all pieces, where each word's begin, how many there are, and the candidates met."""
    first = np.cumsum(sizes) - sizes
    pieces, starts, counts, met, done = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), [], 0
    by_size = np.argsort(sizes[words], kind="stable")
    ordered = sizes[words[by_size]]
    start = 0
    while start < len(by_size):
        longest = max(8, int(ordered[start] * 3 // 2))
        stop = min(int(np.searchsorted(ordered, longest, side="right")), start + max(1, 500_000 // longest))
        if ordered[start] > LONG_WORD:
            stop = start + 1
        part = by_size[start:stop]
        own = words[part]
        if ordered[start] > LONG_WORD:
            got = merge_word(table, symbols[first[own[0]] : first[own[0]] + sizes[own[0]]], None if salt is None else salt[part[0]], dropout)
            got, many = np.array(got, np.int32), np.array([len(got)])
        else:
            got, many, seen = _merge(table, _gather(symbols, first[own], sizes[own]), sizes[own], None if salt is None else salt[part], dropout)
            met += [(part[rows].astype(np.int32), pair, column.astype(np.int32)) for rows, pair, column in seen]
        pieces.append(got)
        starts[part], counts[part] = done + np.cumsum(many) - many, many
        done += len(got)
        start = stop
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int32), starts, counts, met


def _vary(word: np.ndarray, salt: np.ndarray, sizes: np.ndarray, met: list, dropout: float) -> np.ndarray:
    """The places whose word is cut otherwise than usual: those where dropout skips a candidate met on the usual way."""
    owner, pair, column = (np.concatenate(c) for c in zip(*met)) if met else (np.zeros(0, np.int64),) * 3
    order = np.argsort(owner, kind="stable")
    pair, column = pair[order], column[order]
    many = np.bincount(owner, minlength=len(sizes))
    base = np.cumsum(many) - many
    varied = sizes[word] > LONG_WORD
    for start in range(0, len(word), STEP):
        own = word[start : start + STEP]
        place = np.repeat(np.arange(len(own)), many[own])
        at = _gather(np.arange(len(pair)), base[own], many[own])
        skipped = _skipped(salt[start + place], pair[at], column[at], dropout)
        varied[start : start + len(own)] |= np.bincount(place, skipped, len(own)) > 0
    return np.flatnonzero(varied)


def encode(table: PieceTable, texts: pa.Array, salts: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts and the offsets of each text.

    Dropout is drawn anew at each place of a text, from the text's salt and the
    place. Most words come often, so each is merged once in the usual way, and
    again only for the places where dropout skips one of its merges. Each text
    starts with a space, as the model's training text did.
    """
    raw, offsets = text_bytes(pc.binary_join_element_wise(*(x.cast(pa.large_string()) for x in (pa.scalar(""), pc.fill_null(texts, ""), pa.scalar(" ")))))
    # No piece holds a space after another character or a line break, so words start there.
    space, line = raw == 32, raw == 10
    starts = np.append(True, (space[1:] & ~space[:-1]) | line[1:] | line[:-1]) if len(raw) else np.zeros(0, bool)
    starts[offsets[:-1]] = True
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(raw))), pa.py_buffer(raw)).dictionary_encode()
    bounds = np.searchsorted(at, offsets)
    word = words.indices.to_numpy().astype(np.int64)
    symbols, sizes = _symbols(table, words.dictionary)
    pieces, where, many, met = _merge_all(table, symbols, sizes, np.arange(len(sizes)), None, 0)
    where, many = where[word], many[word]
    if dropout:
        per_text = np.diff(bounds)
        place = np.arange(len(word)) - np.repeat(bounds[:-1], per_text)
        salt = mix(np.repeat(salts, per_text) + place.astype(np.uint64) * _ROUNDS[2])
        varied = _vary(word, salt, sizes, met, dropout)
        other, begins, counts, _ = _merge_all(table, symbols, sizes, word[varied], salt[varied], dropout)
        where[varied], many[varied] = len(pieces) + begins, counts
        pieces = np.append(pieces, other)
    return _gather(pieces, where, many), np.append(0, np.cumsum(many))[bounds]


def decode(table: PieceTable, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The texts that ``ids`` spell, without the space that encoding put first."""
    sizes = np.diff(table.ends)[ids]
    data = _gather(table.data, table.ends[ids], sizes)
    ends = np.append(0, np.cumsum(sizes))[offsets]
    filled = ends[1:] > ends[:-1]
    keep = np.ones(len(data), bool)
    keep[ends[:-1][filled]] = False
    return pa.LargeStringArray.from_buffers(len(filled), pa.py_buffer(ends - np.append(0, np.cumsum(filled))), pa.py_buffer(data[keep]))


def _encode_rows(model: bytes, seed: int, dropout: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_pieces(model)
        for batch in chunks(batches, "text", CHUNK_BYTES):
            texts = batch.column("text")
            salts = mix(batch.column("_salt").to_numpy().view(np.uint64) + np.uint64(seed) * _ROUNDS[3])
            ids, offsets = encode(table, texts, salts, dropout)
            same = pc.equal(decode(table, ids, offsets), pc.fill_null(texts.cast(pa.large_string()), ""))
            rest = batch.drop_columns(["_salt"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.ListArray.from_arrays(offsets.astype(np.int32), ids), same], names=[*rest.schema.names, "pieces", "lossless"]
            )

    return run


def encode_documents(
    documents: DataFrame, model_file: str | None = None, seed: int = 1, dropout: float = 0.1
) -> DataFrame:
    """``documents`` with ``pieces`` (piece ids) and ``lossless`` (whether they decode to the text).

    ``model_file`` is a SentencePiece BPE model with byte fallback, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Each
    candidate merge is skipped with probability ``dropout``; 0 gives the
    model's usual pieces. A hash of the seed, the text and the place in it
    decides, so a word is cut anew wherever it stands, and equal texts always
    get equal pieces. Null counts as
    empty text; an empty text gives the single leading space. Existing
    columns named ``pieces`` or ``lossless`` are replaced.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    rows = documents.drop("pieces", "lossless")
    kinds = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
    return rows.withColumn("_salt", F.xxhash64("text")).mapInArrow(
        _encode_rows(model, seed, dropout), f"{kinds}, pieces array<int>, lossless boolean"
    )
