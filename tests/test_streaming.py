"""Streaming ingest: exactly-once under redelivery, replays and restarts,
checked against counts computed in Python from the distinct events."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from saaslens.sources.schemas import PRODUCT_EVENTS
from saaslens.sources.store import TableStore
from saaslens.sources.tables import read_table
from saaslens.streaming.ingest import EventIngest
from tests.conftest import data_root


def _expected(rows):
    """Distinct events by id, then hourly and daily counts computed in Python."""
    by_id = {}
    for r in rows:
        if r.event_id is not None:
            by_id.setdefault(r.event_id, r)
    hourly = Counter((r.event_timestamp.replace(minute=0, second=0, microsecond=0), r.event_type) for r in by_id.values())
    events_per_day = Counter(r.event_timestamp.date() for r in by_id.values())
    users_per_day = Counter(
        day for day, _ in {(r.event_timestamp.date(), r.user_id) for r in by_id.values() if r.user_id is not None}
    )
    daily = {d: (users_per_day[d], events_per_day[d]) for d in users_per_day}
    return by_id, hourly, daily


def _check(ingest, rows):
    by_id, hourly, daily = _expected(rows)
    events = ingest.events()
    assert events.count() == len(by_id)
    assert events.select("event_id").distinct().count() == len(by_id)
    got_hourly = {(r.event_hour, r.event_type): r.events for r in ingest.hourly_counts().collect()}
    assert got_hourly == dict(hourly)
    got_daily = {r.activity_date: (r.dau, r.events) for r in ingest.daily_active_users().collect()}
    assert got_daily == daily


def test_redelivered_copies_and_restart_count_once(spark, scratch):
    events = read_table(spark, "product_events", f"{data_root()}/odd/product_events.parquet")
    first_half = events.where(F.pmod(F.col("event_id"), F.lit(2)) == 0)
    # The second arrival repeats a slice of the first (late redelivery) and adds the rest.
    second = events.where(F.pmod(F.col("event_id"), F.lit(2)) == 1).unionByName(
        first_half.where(F.pmod(F.col("event_id"), F.lit(10)) == 0)
    )
    source = os.path.join(scratch, "incoming")
    checkpoint = os.path.join(scratch, "checkpoint")
    ingest = EventIngest(spark, os.path.join(scratch, "tables"))

    first_half.write.parquet(f"{source}/part=1")
    ingest.run(source, checkpoint)
    _check(ingest, first_half.collect())

    second.write.parquet(f"{source}/part=2")
    ingest.run(source, checkpoint)
    everything = first_half.unionByName(second).collect()
    _check(ingest, everything)

    ingest.run(source, checkpoint)  # nothing new: a restart adds nothing
    _check(ingest, everything)


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    events = read_table(spark, "product_events", f"{data_root()}/odd/product_events.parquet")
    ingest = EventIngest(spark, os.path.join(scratch, "tables"))
    ingest.process_batch(events, 0)
    ingest.process_batch(events, 0)  # the same batch again, as after a stop before the commit
    ingest.process_batch(events, 1)  # and the same rows delivered once more in a later batch
    _check(ingest, events.collect())


def test_copies_are_known_however_late_they_come(spark, scratch):
    # Made up for the test: ids don't follow time, and copies come in every later batch.
    rows = [(i * 37 % 100, i % 5 or None, dt.datetime(2026, 1 + i % 3, 1 + i % 28, i % 24), "login", "core") for i in range(100)]
    ingest = EventIngest(spark, os.path.join(scratch, "tables"))
    batches = [rows[:40], rows[30:70] + rows[:3], [], [(None, 1, dt.datetime(2026, 1, 1), "login", "core")], rows[60:] + rows[::9]]
    for k, batch in enumerate(batches):
        ingest.process_batch(spark.createDataFrame(batch, PRODUCT_EVENTS), k)
    _check(ingest, spark.createDataFrame(rows, PRODUCT_EVENTS).collect())


def test_daily_counts_are_made_without_reading_events_again(spark, scratch, monkeypatch):
    ingest, write, read = EventIngest(spark, os.path.join(scratch, "tables")), TableStore.write, {}

    def noted(store, df, name, **options):
        read[name.split("/")[0]] = {path.split("/tables/")[1].split("/")[0] for path in df.inputFiles()}
        return write(store, df, name, **options)

    monkeypatch.setattr(TableStore, "write", noted)
    # Made up for the test: an event without user and one without time.
    rows = [(1, 1, dt.datetime(2026, 1, 1, 5), "login", "core"), (2, None, dt.datetime(2026, 1, 1, 6), "login", "core"), (3, 1, None, "login", "core")]
    ingest.process_batch(spark.createDataFrame(rows, PRODUCT_EVENTS), 0)
    assert read["daily_increments"] == {"active_pairs", "hourly_increments"}
    assert sorted(map(tuple, ingest.daily_active_users().collect()), key=str) == [(None, 1, 1), (dt.date(2026, 1, 1), 1, 2)]


def test_hourly_counts_follow_stored_events_after_a_stop(spark, scratch, monkeypatch):
    events = read_table(spark, "product_events", f"{data_root()}/odd/product_events.parquet")
    ingest = EventIngest(spark, os.path.join(scratch, "tables"))
    write = ingest.store.write

    def stops(df, name, **options):
        if name.startswith("hourly"):
            raise InterruptedError
        return write(df, name, **options)

    monkeypatch.setattr(ingest.store, "write", stops)
    with pytest.raises(InterruptedError):
        ingest.process_batch(events, 0)
    assert ingest.events().count() == events.select("event_id").distinct().count()
    monkeypatch.setattr(ingest.store, "write", write)
    ingest.process_batch(events, 0)
    _check(ingest, events.collect())
