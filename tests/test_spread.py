"""Values that hardly repeat are dealt to bounded tasks before they are grouped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame

from saaslens.functions.spread import MOST_ROWS, PIECES, pieces
from saaslens.operators import engagement
from saaslens.sources import maintain
from saaslens.sources.schemas import SCHEMAS
from saaslens.sources.store import TableStore
from saaslens.streaming.ingest import EventIngest


@pytest.fixture
def events(spark):
    """Events made up for the test; each is there twice."""
    rows = [(i, i % 7, dt.datetime(2026, 1, 1 + i % 28, i % 24), "view_dashboard", "core") for i in range(50)]
    return spark.createDataFrame(rows * 2, SCHEMAS["product_events"])


def grouped_before_shuffle(df: DataFrame, capsys) -> list[str]:
    """Steps of the plan that group events by id on the tasks that read them."""
    capsys.readouterr()
    df.explain()
    found, waiting = [], []
    for line in capsys.readouterr().out.splitlines():
        if "Aggregate(keys=[" in line and "event_id" in line.split("functions=")[0]:
            waiting.append(line)
        elif "Exchange" in line:
            waiting = []
        elif "Scan" in line:
            found, waiting = found + waiting, []
    return found


def test_pieces_stay_bounded():
    assert [pieces(n) for n in (0, 1, 1_000_000, 100_000_000)] == [1, 1, 4, PIECES]
    assert pieces(10_000_000_000) * MOST_ROWS >= 10_000_000_000


def test_feature_adoption_deals_events_out_first(spark, events, capsys):
    users = spark.createDataFrame([(i, *[None] * 7, dt.date(2026, 1, 1)) for i in range(5)], SCHEMAS["users"])
    out = engagement.feature_adoption(users, events)
    assert not grouped_before_shuffle(out, capsys)
    assert [(r.adopters, r.events) for r in out.collect()] == [(5, sum(i % 7 < 5 for i in range(50)))]


def test_sessions_deal_events_out_first(events, capsys):
    out = engagement.event_sessions(events)
    assert not grouped_before_shuffle(out, capsys)
    assert sum(r.events for r in out.collect()) == 50


def test_events_are_shuffled_once_to_form_sessions(events, capsys):
    capsys.readouterr()
    engagement.event_sessions(events).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_clean_events_are_dealt_out_first(events, capsys):
    out = maintain.one_per_key(events, "event_id")
    assert not grouped_before_shuffle(out, capsys)
    assert out.count() == 50


def test_events_are_shuffled_once_to_find_copies_and_known_events(events, capsys):
    out = maintain.one_per_key(events, "event_id", known=events.where("event_id < 20").select("event_id"))
    capsys.readouterr()
    out.explain()
    assert capsys.readouterr().out.count("Exchange") == 2  # the events, and the known ids
    assert sorted(r.event_id for r in out.collect()) == [*range(20, 50)]


def test_a_batch_of_events_is_stored_and_not_held(events, scratch, monkeypatch):
    monkeypatch.setattr(type(events), "persist", None)
    ingest = EventIngest(events.sparkSession, scratch)
    ingest.process_batch(events, 0)
    assert ingest.events().count() == sum(r.events for r in ingest.hourly_counts().collect()) == 50


def test_stored_distinct_events_are_not_grouped_again(spark, events, scratch, capsys):
    store = TableStore(spark, scratch)
    engagement.store_distinct_events(store, events, "events")
    capsys.readouterr()
    out = engagement.distinct_events(store.read("events"), ["event_id", "user_id"])
    out.explain()
    assert "Aggregate" not in capsys.readouterr().out and out.count() == 50
