"""Queries without an exact SQL statement: approximate counts and quantiles
against exact values, the churn model on held-out users, and clusters."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from saaslens.operators import models
from saaslens.plans import jobs, maintenance
from saaslens.sources.tables import read_tables
from tests.conftest import data_root

FOLDER = "sf0.01"


def test_approx_monthly_active_users_within_error(spark):
    folder = f"{data_root()}/{FOLDER}"
    events = read_tables(spark, folder).product_events.select("user_id", "event_timestamp").collect()
    exact = defaultdict(set)
    for r in events:
        if r.user_id is not None:
            exact[r.event_timestamp.date().replace(day=1)].add(r.user_id)
    got = {r.month: r.mau_estimate for r in jobs.approx_monthly_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, users in exact.items():
        # HyperLogLog++ with a 1% relative standard deviation: allow four deviations.
        assert abs(got[month] - len(users)) <= max(2, 0.04 * len(users)), month


def _nearest_rank(values, p):
    values = sorted(values)
    return values[max(0, math.ceil(p * len(values)) - 1)]


def test_approx_resolution_percentiles_match_exact_ranks(spark):
    folder = f"{data_root()}/{FOLDER}"
    tickets = read_tables(spark, folder).support_tickets.collect()
    seen, hours = set(), defaultdict(list)
    for t in tickets:
        if t.ticket_id in seen:
            continue
        seen.add(t.ticket_id)
        if t.resolved_at is not None:
            hours[t.priority].append((t.resolved_at - t.created_at).total_seconds() / 3600)
    got = {r.priority: r for r in jobs.approx_resolution_percentiles(spark, folder).collect()}
    assert set(got) == set(hours)
    for priority, values in hours.items():
        row = got[priority]
        assert row.tickets == len(values)
        # Fewer values than the sketch accuracy: the sketch keeps every value, so ranks are exact.
        assert math.isclose(row.p50_hours, _nearest_rank(values, 0.5), rel_tol=1e-9)
        assert math.isclose(row.p90_hours, _nearest_rank(values, 0.9), rel_tol=1e-9)


def test_churn_model_finds_a_signal_and_only_that(spark):
    """Made-up users: those without recent events cancel, in one set of them at random."""
    features = [F.rand(i).alias(name) for i, name in enumerate(models.FEATURES)]
    examples = spark.range(4000).select(F.col("id").alias("user_id"), *features)
    auc = {}
    for name, leaves in {"signal": F.col(models.FEATURES[0]) < 0.3, "chance": F.rand(99) < 0.3}.items():
        _, metrics = models.train_churn_model(examples.withColumn("label", leaves.cast("double")))
        auc[name] = metrics.first().holdout_auc
    assert auc["signal"] > 0.95 and 0.4 < auc["chance"] < 0.6


def test_engagement_clusters_cover_each_user_once(spark):
    folder = f"{data_root()}/odd"
    rows = maintenance.engagement_clusters(spark, folder).collect()
    users = {u.user_id for u in read_tables(spark, folder).users.collect() if u.user_id is not None}
    ids = [r.user_id for r in rows]
    assert len(ids) == len(set(ids)) and set(ids) == users
    assert {r.cluster for r in rows} <= set(range(6))
    assert all(r.events >= 0 for r in rows)
