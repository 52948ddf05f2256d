"""Judge URLs by allow and block rules for hosts and paths.

Rules sit in a trie over the host's labels from the right, followed by the
segments of the path. One walk along a URL meets every rule that fits it,
and the longest decides; of equally long ones, a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most rules that are sent to every task; longer lists raise an error.
TRIE_RULES = 500_000
_LOWER = {i: i + 32 for i in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path; both empty for null or a URL without ``://``. A-Z in the host become lower case."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.split("?", 1)[0].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def build_trie(rules: Sequence[tuple[str, str, str]]) -> dict:
    """A trie of ``(verdict, host, path)`` rules. A node maps host labels and path segments to nodes.

    Keys starting with a slash are path segments. Under the key None a node lists what
    the next segment has to start with, along with the rule; a start of None needs no segment at all.
    """
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        *whole, start = path[1:].split("/") if path else [None]
        for segment in whole:
            node = node.setdefault("/" + segment, {})
        node.setdefault(None, []).append((start, (len(host + path), verdict == "block", host + path, verdict)))
    return root


def judge(trie: dict, host: str, path: str) -> tuple[int, bool, str, str] | None:
    """The deciding rule as (length, whether it blocks, rule, verdict), or None."""
    segments = path.split("/")[1:]
    best, node = None, trie
    for label in reversed(host.split(".")) if host else ():
        node = node.get(label)
        if node is None:
            break
        below = node
        for segment in [*segments, None]:
            for start, rule in below.get(None, ()):
                if start is None or segment is not None and segment.startswith(start):
                    best = max(best, rule) if best else rule
            below = below.get(f"/{segment}") if segment is not None else None
            if below is None:
                break
    return best


def _judge_rows(rules: Sequence[tuple[str, str, str]], otherwise: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = build_trie(rules)
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = [judge(trie, *p) or (0, False, None, otherwise) for p in parts]
            columns = [[h for h, _ in parts], [p for _, p in parts], [f[2] for f in found], [f[3] for f in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.string()) for c in columns)], names=["page_id", "host", "path", "rule", "verdict"]
            )

    return run


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains if the
    URL's path starts with the rule's. Where none fits, ``rule`` is null and
    the verdict is ``otherwise``. A null or malformed URL has an empty host
    and path, and fits no rule.
    """
    if len(rules) > TRIE_RULES:
        raise ValueError(f"{len(rules)} rules; one trie takes {TRIE_RULES}, so judge in several runs and keep the longest rule")
    rows = pages.select(F.col("page_id").cast("long"), "url")
    return rows.mapInArrow(_judge_rows(list(rules), otherwise), "page_id long, host string, path string, rule string, verdict string")
