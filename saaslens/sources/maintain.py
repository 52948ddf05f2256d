"""Keyed maintenance of stored tables: de-duplication and upserts.

A merge reads the current committed version, replaces rows whose key
occurs in the batch, adds the rest, and commits the result as a new
version.  Merging the same batch twice gives the same table, and a merge
that stops midway leaves the previous version current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.functions.spread import spread_in_order
from saaslens.sources.store import TableStore

ARRIVAL = "_arrival"


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Tag rows with their position in the input: by file name, then by row.

    Spark reads large files first, so its own row numbers don't follow the
    order of the files. They serve only for rows that come from no file.
    """
    try:
        return df.withColumn(ARRIVAL, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return df.withColumn(ARRIVAL, F.monotonically_increasing_id())


def last_per_key(batch: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the one latest in arrival order.

    ``max_by`` aggregates map-side, so no key's rows are gathered in one task.
    """
    cols = [c for c in batch.columns if c != ARRIVAL]
    ordered = batch if ARRIVAL in batch.columns else with_arrival_order(batch)
    picked = (
        ordered.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), F.col(ARRIVAL)).alias("_row"))
    )
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in cols if c != key])


def one_per_key(batch: DataFrame, key: str, within: Sequence[str] = (), known: DataFrame | None = None) -> DataFrame:
    """One row per non-NULL key of a batch whose rows with equal keys are copies.

    A task gets a range of keys, which it sorts once to find the copies. Rows
    are ordered by the columns ``within`` first, in which copies agree too.
    Keys in ``known``, which has the same columns, are left out. Rows are then
    dealt out by hash, so that one shuffle serves for the copies and the join.
    """
    order = [*within, key]
    filled = batch.where(F.col(key).isNotNull())
    if known is None:
        return spread_in_order(filled, *order).dropDuplicates(order)
    return filled.repartition(*order).dropDuplicates(order).join(known, order, "left_anti")


def upsert(spark: SparkSession, root: str, name: str, incoming: DataFrame, key: str, partition_by=None) -> DataFrame:
    """Merge ``incoming``, which has one row per ``key``, into table ``name`` and return the new table."""
    store = TableStore(spark, root)
    current = store.read(name)
    if current is None:
        merged = incoming
    else:
        current = current.select(*incoming.columns)
        kept = current.join(incoming.select(key), key, "left_anti")
        merged = kept.unionByName(incoming)
    store.write(merged, name, partition_by=partition_by)
    return store.read(name)


def dedupe_events(spark: SparkSession, product_events: DataFrame, root: str, name: str = "events_clean") -> DataFrame:
    """The clean event table: one row per event_id, columns as stored.

    Redelivered copies are identical, so which one survives does not
    matter.  Re-merging the same input adds and changes nothing.
    """
    cols = product_events.columns
    merged = upsert(spark, root, name, one_per_key(product_events, "event_id"), "event_id")
    return merged.select(*cols)


def merge_subscription_updates(spark: SparkSession, batch: DataFrame, root: str, name: str = "subscriptions") -> DataFrame:
    """Upsert subscription segments by subscription_id; later input rows win."""
    cols = batch.columns
    merged = upsert(spark, root, name, last_per_key(batch, "subscription_id"), "subscription_id")
    return merged.select(*cols)
