"""Find benchmark items inside documents, also when they were lightly edited.

An item may appear with up to ``error_rate`` edits per character. Cut into
one piece more than that budget allows edits, at least one piece must appear
unchanged. An Aho-Corasick automaton finds the pieces of all items in one
pass over a document, and Myers' bit-parallel edit distance checks the text
around each hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.textops import stored

#: Characters of benchmark text that one pass over the documents searches for.
BLOCK_CHARS = 8_000_000
#: Shorter items have no room for edits that ordinary language wouldn't fill.
SHORT = 25


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` nearly equal pieces with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, window: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and a part of ``window``, and that part's end."""
    full = (1 << len(item)) - 1
    last = 1 << len(item) - 1
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, c in enumerate(window, 1):
        same = where.get(c, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        right_up = down | full & ~(diagonal | up)
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 & full
        right_down = right_down << 1 & full
        up = right_down | full & ~(diagonal | right_up)
        down = right_up & diagonal
        best = min(best, (score, end))
    return best


def edits_allowed(item: str, error_rate: float) -> int:
    return int(error_rate * len(item)) if len(item) >= SHORT else 0


def build_automaton(items: Sequence[tuple[int, str]], error_rate: float) -> ahocorasick.Automaton:
    """Finds the pieces of all items; each piece knows the items it belongs to and its place there."""
    found = defaultdict(list)
    for i, (_, item) in enumerate(items):
        for offset, piece in pieces(item, edits_allowed(item, error_rate)):
            found[piece].append((i, offset, len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, uses)
    automaton.make_automaton()
    return automaton


def leaks(text: str, items: Sequence[tuple[int, str]], automaton: ahocorasick.Automaton, error_rate: float) -> Iterator[tuple[int, int]]:
    """``(item id, edit distance)`` of each item that ``text`` contains."""
    text = plain(text)
    starts = defaultdict(set)
    for end, uses in automaton.iter(text):
        for i, offset, size in uses:
            starts[i].add(end + 1 - size - offset)
    for i, at in starts.items():
        key, item = items[i]
        budget = edits_allowed(item, error_rate)
        if len(item) < SHORT:
            if any(not text[max(0, a - 1) : a].isalnum() and not text[a + len(item) : a + len(item) + 1].isalnum() for a in at):
                yield key, 0
            continue
        best, checked = budget + 1, None
        for start in sorted(at):
            if checked is None or start > checked:
                checked = start + budget  # a window with some room serves the close starts after it
                window = text[max(0, start - budget) : max(0, checked + len(item) + budget)]
                best = min(best, 0 if item in window else closest(item, window)[0])
                if not best:
                    break
        if best <= budget:
            yield key, best


def _search(items: Sequence[tuple[int, str]], error_rate: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(items, error_rate)
        for batch in batches:
            rows = [
                (key, *hit)
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1))
                if text.is_valid
                for hit in leaks(text.as_py(), items, automaton, error_rate)
            ]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "edits"])

    return run


def find_leaks(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.04) -> DataFrame:
    """``(doc_id, item_id, edits)`` for each benchmark item that a document contains.

    Case and white space don't count. Items shorter than :data:`SHORT`
    characters have to appear unchanged and as whole words. Null and empty items
    and documents are left out. Repeated items with one id
    count once. A benchmark too large for one automaton is searched in
    blocks, each with its own pass over the documents, so the memory of tasks and driver stays bounded. Without items, or without
    documents, the result is empty.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null and item_id is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + 2 * total // BLOCK_CHARS if total > BLOCK_CHARS else 1
    schema = "doc_id long, item_id long, edits long"
    found = documents.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = sorted((r.item_id, t) for r in rows if (t := plain(r.text)))
        if part:
            hits = texts.mapInArrow(_search(part, error_rate), schema)
            found = found.union(stored(hits) if blocks > 1 else hits)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))
