"""Analyses against answers worked out by hand, over rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from saaslens.operators import engagement, retention, revenue
from saaslens.sources import spellings
from saaslens.sources.schemas import SCHEMAS
from saaslens.sources.store import TableStore

D = dt.date


def _users(spark, *rows):
    """Users from (user_id, signup_date, channel, email); each row is there twice."""
    full = [(i, None, email, None, None, None, None, channel, day) for i, day, channel, email in rows]
    return spark.createDataFrame(full * 2, SCHEMAS["users"])


def _segments(spark, *rows):
    """Segments from (id, user_id, start, end, status, mrr), plan 1; each row is there twice."""
    full = [(i, user, 1, start, end, status, Decimal(mrr), None) for i, user, start, end, status, mrr in rows]
    return spark.createDataFrame(full * 2, SCHEMAS["subscriptions"])


def test_steps_count_from_the_first_paid_segment(spark):
    users = _users(spark, (1, D(2024, 1, 10), "Direct", None), (2, D(2024, 1, 1), "Direct", None))
    segments = _segments(
        spark,
        (1, 1, D(2024, 1, 1), None, "upgraded", "-5"),
        (2, 1, D(2024, 1, 2), None, "upgraded", "0"),  # a rise, but nothing is paid yet
        (3, 1, D(2024, 1, 9), None, "upgraded", "10"),
        (4, 1, D(2024, 1, 9), None, "canceled", "20"),
        (5, 1, D(2024, 3, 1), None, "active", "15"),
        (6, 1, D(2024, 3, 10), None, "active", "16"),
        (7, 2, D(2024, 1, 3), None, "active", "10"),
        (8, None, D(2024, 1, 3), None, "active", "10"),
    )
    out = revenue.plan_upgrade_paths(users, segments)
    assert out.dtypes == [
        ("acquisition_channel", "string"), ("step", "int"), ("users", "bigint"),
        ("avg_days", "decimal(12,1)"), ("median_days", "decimal(12,1)"),
    ]
    half, minus, sixty = Decimal("0.5"), Decimal("-1.0"), Decimal("60.0")
    assert sorted(map(tuple, out.collect())) == [
        ("Direct", 0, 2, half, half), ("Direct", 1, 1, minus, minus), ("Direct", 2, 1, sixty, sixty),
    ]


def test_lifetime_value_adds_up_month_ends(spark):
    users = _users(spark, (1, D(2024, 1, 31), None, None), (2, D(2024, 1, 1), None, None), (3, D(2024, 4, 1), None, None))
    segments = _segments(
        spark,
        (1, 1, D(2023, 12, 1), D(2024, 1, 31), "upgraded", "100"),  # over on the last day of January
        (2, 1, D(2024, 1, 31), D(2024, 3, 1), "canceled", "10.01"),
        (3, 2, D(2024, 3, 31), D(2024, 3, 31), "active", "50"),
    )
    out = revenue.cohort_ltv(users, segments, "2024-03-15")
    assert [(t, n) for n, t in out.dtypes][-2:] == [("decimal(22,2)", "cumulative_revenue"), ("decimal(22,2)", "ltv")]
    assert sorted(tuple(r)[2:] for r in out.collect()) == [
        (0, 2, Decimal("10.01"), Decimal("5.01")),
        (1, 2, Decimal("20.02"), Decimal("10.01")),
        (2, 2, Decimal("20.02"), Decimal("10.01")),
    ]


def test_survival_counts_who_is_still_there_for_the_time_seen(spark):
    plans = spark.createDataFrame([(1, "Team", Decimal(9), "monthly")], SCHEMAS["plans"])
    segments = _segments(
        spark,
        (1, 1, D(2024, 1, 1), D(2024, 1, 11), "canceled", "9"),
        (2, 1, D(2024, 2, 1), None, "active", "9"),  # the return is ignored
        (3, 2, D(2024, 1, 1), D(2024, 1, 6), "upgraded", "9"),
        (4, 3, D(2024, 1, 1), D(2023, 12, 1), "canceled", "9"),
        (5, 4, D(2024, 1, 1), D(2024, 3, 1), "canceled", "9"),  # later than observed
        (6, 5, D(2024, 1, 26), None, "active", "9"),
        (7, 6, D(2024, 2, 1), None, "active", "9"),  # starts later than observed
    )
    rows = sorted(map(tuple, retention.subscriber_survival(segments, plans, "2024-01-31").collect()))
    assert [r[:4] for r in rows] == [("Team", 0, 5, 1), ("Team", 10, 3, 1)]
    assert [r[4] for r in rows] == pytest.approx([4 / 5, 4 / 5 * 2 / 3])


def test_use_after_signup(spark):
    users = _users(spark, (1, D(2024, 1, 31), None, "a@example.com"), (2, D(2024, 1, 1), None, None), (3, D(2024, 3, 1), None, None))
    at = lambda month, day: dt.datetime(2024, month, day, 23, 59)
    events = spark.createDataFrame(
        [(1, 1, at(1, 1), "create_project", "core"), (2, 1, at(3, 31), "login", "core"), (2, 1, at(3, 31), "login", "core"),
         (3, 2, at(3, 1), "create_project", "core"), (4, 2, at(3, 2), "invite_teammate", "core"), (5, None, at(2, 1), "login", "core")],
        SCHEMAS["product_events"],
    )
    kept = engagement.usage_retention(users, events, "2024-03-01")
    assert sorted((r.cohort_month.month, r.month_number, r.active_users, float(r.retention_pct)) for r in kept.collect()) == [
        (1, 0, 1, 50.0), (1, 1, 0, 0.0), (1, 2, 2, 100.0), (3, 0, 0, 0.0),
    ]
    assert [tuple(r) for r in engagement.activation_gap_users(users, events).collect()] == [
        (1, D(2024, 1, 1), "a@example.com", True, False, 2, at(3, 31))
    ]


def test_spellings_merge_into_the_most_used(spark, scratch):
    names = ["Paid Ads", "Paid Ads", " paid_ads ", "PAID  ADS", "Événement", "Evénement", None]
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables["users"] = _users(spark, *[(i, D(2024, 1, 1), name, None) for i, name in enumerate(names)])
    mapping = spellings.standardize_text_values(spark, tables, scratch)
    assert {r.raw_value: (r.standard_value, r.rows) for r in mapping.collect()} == {
        "Paid Ads": ("Paid Ads", 2), " paid_ads ": ("Paid Ads", 1), "PAID  ADS": ("Paid Ads", 1),
        "Événement": ("Événement", 1), "Evénement": ("Evénement", 1),
    }
    store = TableStore(spark, scratch)
    cleaned = {name: store.read(name) for name in spellings.CATEGORY_COLUMNS}
    assert sorted((r.user_id, r.acquisition_channel) for r in cleaned["users"].collect()) == list(
        enumerate(["Paid Ads"] * 4 + names[4:])
    )
    again = spellings.spellings(cleaned)
    assert again.where("raw_value <> standard_value").isEmpty()


def test_sessions_join_across_hours(spark):
    at = lambda hour, minute: dt.datetime(2024, 1, 1, hour, minute)
    moments = [at(9, 50), at(10, 20), at(10, 51), at(11, 10), at(11, 41)]
    rows = [(i, 1, moment, "login" if i % 2 else "comment", "core") for i, moment in enumerate(moments)]
    out = engagement.event_sessions(spark.createDataFrame(rows * 2, SCHEMAS["product_events"]))
    assert sorted(map(tuple, out.collect())) == [
        (1, at(9, 50), at(10, 20), 2, 2), (1, at(10, 51), at(11, 10), 2, 2), (1, at(11, 41), at(11, 41), 1, 1),
    ]


@pytest.mark.parametrize("most", [0, 3, 100])
def test_sessions_of_busy_users_equal_those_of_others(spark, monkeypatch, most):
    monkeypatch.setattr(engagement, "BUSY_EVENTS", most)
    at = lambda hour, minute: dt.datetime(2024, 1, 1, hour, minute)
    # Made up for the test: copies, one id with two types, and events without user, type or time.
    rows = [
        (1, 1, at(9, 50), "login"), (2, 1, at(10, 20), None), (3, 1, at(10, 20), "login"), (3, 1, at(10, 20), "comment"),
        (4, 1, at(10, 51), None), (5, None, at(10, 52), "login"), (6, 2, None, "login"), (7, 2, at(23, 45), "login"),
    ]
    out = engagement.event_sessions(spark.createDataFrame([(*row, "core") for row in rows * 2], SCHEMAS["product_events"]))
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, at(10, 51), at(10, 51), 1, 0), (1, at(9, 50), at(10, 20), 4, 2), (2, None, None, 1, 1), (2, at(23, 45), at(23, 45), 1, 1),
    ]


def test_no_events_make_no_sessions(spark):
    assert engagement.event_sessions(spark.createDataFrame([], SCHEMAS["product_events"])).collect() == []
