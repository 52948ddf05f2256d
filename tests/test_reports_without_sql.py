"""Reports without a plain-SQL statement, and the hard cases of some that have one. Rows made up here are for the tests only."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from saaslens.operators import active_ranges
from saaslens.plans import jobs, maintenance
from tests.conftest import data_root, duck_for


def test_differences_agree_with_plain_means(spark):
    folder = f"{data_root()}/odd"
    rows = {r.segment: r for r in jobs.segment_differences(spark, folder).where("dimension = 'support_contact' and measure = 'churn_pct'").collect()}
    churn = dict(duck_for(folder).execute("""
        SELECT coalesce(user_id IN (SELECT user_id FROM support_tickets WHERE user_id IS NOT NULL), false), 100.0 * avg((status = 'canceled')::INT)
        FROM (SELECT user_id, arg_max(status, (start_date, subscription_id)) AS status FROM subscriptions
              WHERE user_id IN (SELECT user_id FROM users) GROUP BY 1) GROUP BY 1""").fetchall())
    assert abs(rows["Filed a ticket"].value - churn[True]) < 1e-9 and abs(rows["Filed a ticket"].rest - churn[False]) < 1e-9


def test_active_users_of_any_range(spark):
    folder = f"{data_root()}/sf0.01"
    exact = duck_for(folder).execute("""
        WITH e AS (SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS d FROM product_events)
        SELECT s.d, count(DISTINCT user_id) FILTER (WHERE e.d > s.d - 7), count(DISTINCT user_id) FILTER (WHERE e.d > s.d - 28), count(DISTINCT user_id)
        FROM (SELECT DISTINCT d FROM e) s JOIN e ON e.d BETWEEN s.d - 89 AND s.d GROUP BY 1""").fetchall()
    got = {r.activity_date: r[1:] for r in maintenance.rolling_active_users(spark, folder).collect()}
    assert len(exact) > 800 and len(got) == (max(got) - min(got)).days + 1
    for day, *counts in exact:
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(got[day], counts))
    events = jobs.table(spark, folder, "product_events")
    sketches = active_ranges.daily_sketches(events)
    year = events.where(F.to_date("event_timestamp").between("2025-01-01", "2025-12-31")).agg(F.count_distinct("user_id")).first()[0]
    assert abs(active_ranges.active_in_range(sketches, "2025-01-01", "2025-12-31").first()[0] - year) <= 0.05 * year
    assert active_ranges.rolling_active_users(sketches.limit(0)).collect() == []
