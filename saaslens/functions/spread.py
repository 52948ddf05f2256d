"""Dealing the rows of a large table to tasks of bounded size.

An aggregate over values that hardly repeat, such as event ids, keeps every
row of a task in memory and gains nothing from combining rows before the
shuffle. Dealt out by such a key first, rows need memory for one piece at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one piece: those worth a task of their own, and the most that a task should hold.
LEAST_ROWS, MOST_ROWS = 250_000, 4_000_000
#: Up to this many pieces, Spark writes a shuffle without holding its rows in memory.
PIECES = 200


def pieces(rows: int) -> int:
    """The number of pieces for a table of ``rows`` rows."""
    return max(1, min(PIECES, -(-rows // LEAST_ROWS)), -(-rows // MOST_ROWS))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``; grouping by these and any more columns needs no further shuffle.

    The rows are counted first, for which Parquet files need only their footers.
    """
    return df.repartition(pieces(df.count()), *keys)


def spread_in_order(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """As :func:`spread`, with a range of ``keys`` in each piece, so that a stored table keeps similar rows together.

    ``rows`` is their number, if it is known already.
    """
    return df.repartitionByRange(pieces(df.count() if rows is None else rows), *keys)
