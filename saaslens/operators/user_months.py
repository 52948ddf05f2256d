"""What was known of every user at the end of each month, for models that must not see later data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.functions.dates import month_from_index, month_index
from saaslens.functions.history import distinct_segments, is_canceled
from saaslens.operators.engagement import distinct_events, distinct_users


def _segment_at_month_end(segments: DataFrame, last_month) -> DataFrame:
    """``(user_id, m, plan_id, mrr)``: the latest segment valid on the last day of each month."""
    until = F.least(month_index("end_date") - 1, last_month)
    valid = segments.withColumn("until", until).where(month_index("start_date") <= F.col("until"))
    months = valid.withColumn("m", F.explode(F.sequence(month_index("start_date"), "until")))
    latest = F.max(F.struct("start_date", "subscription_id", "plan_id", "mrr")).alias("held")
    return months.groupBy("user_id", "m").agg(latest).select("user_id", "m", "held.plan_id", "held.mrr")


def user_month_history(
    users: DataFrame, subscriptions: DataFrame, plans: DataFrame, product_events: DataFrame, support_tickets: DataFrame, observed_through
) -> DataFrame:
    """One row per user and month since signup: plan, revenue, cancellation, usage and tickets of that month.

    Plan and revenue are those of the month's last day, null without a valid
    segment; a plan that is not in ``plans`` has no name. A row depends on
    nothing dated after its month. Every fact is brought down to one row per user
    and month before it is joined, and all joins share that key.
    """
    last_month = month_index(F.lit(observed_through).cast("date"))
    people = distinct_users(users, ["user_id", "signup_date"]).where(month_index("signup_date") <= last_month)
    spine = people.select("user_id", F.explode(F.sequence(month_index("signup_date"), last_month)).alias("m"))

    segments = distinct_segments(subscriptions, ["user_id", "plan_id", "start_date", "end_date", "status", "mrr"]).where("user_id IS NOT NULL")
    held = _segment_at_month_end(segments, last_month)
    ended = segments.where(is_canceled()).select("user_id", month_index("end_date").alias("m")).distinct().withColumn("canceled", F.lit(True))

    daily = (
        distinct_events(product_events, ["event_id", "user_id", "event_timestamp"]).where("user_id IS NOT NULL")
        .groupBy("user_id", F.to_date("event_timestamp").alias("day")).agg(F.count("*").alias("n"))
    )
    usage = daily.groupBy("user_id", month_index("day").alias("m")).agg(F.sum("n").alias("events"), F.count("*").alias("active_days"))
    filed = (
        support_tickets.select("ticket_id", "user_id", "created_at").distinct().where("user_id IS NOT NULL")
        .groupBy("user_id", month_index("created_at").alias("m")).agg(F.count("*").alias("tickets"))
    )
    joined = spine
    for facts in (held, ended, usage, filed):
        joined = joined.join(facts, ["user_id", "m"], "left")
    names = plans.select("plan_id", "plan_name").distinct()
    return joined.join(names, "plan_id", "left").select(
        "user_id", month_from_index("m").alias("month"), "plan_name", "mrr", F.coalesce("canceled", F.lit(False)).alias("canceled"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("events", "active_days", "tickets")),
    )


# Observed through 2026-06-30.
USER_MONTH_HISTORY_SQL = """
WITH spine AS (
    SELECT user_id, CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT DISTINCT user_id, signup_date FROM users),
         unnest(generate_series(date_trunc('month', CAST(signup_date AS TIMESTAMP)), TIMESTAMP '2026-06-01', INTERVAL 1 MONTH)) g(m)
), held AS (
    SELECT user_id, month, plan_id, s.mrr FROM spine JOIN subscriptions s USING (user_id)
    WHERE start_date <= month_end AND (end_date IS NULL OR end_date > month_end)
    QUALIFY row_number() OVER (PARTITION BY user_id, month ORDER BY start_date DESC, subscription_id DESC) = 1
), ended AS (SELECT DISTINCT user_id, CAST(date_trunc('month', end_date) AS DATE) AS month, true AS canceled FROM subscriptions WHERE status = 'canceled'),
usage AS (
    SELECT user_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month,
           count(DISTINCT event_id) AS events, count(DISTINCT CAST(event_timestamp AS DATE)) AS active_days
    FROM product_events GROUP BY 1, 2
), filed AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(DISTINCT ticket_id) AS tickets FROM support_tickets GROUP BY 1, 2)
SELECT user_id, month, plan_name, mrr, coalesce(canceled, false) AS canceled,
       coalesce(events, 0) AS events, coalesce(active_days, 0) AS active_days, coalesce(tickets, 0) AS tickets
FROM spine LEFT JOIN held USING (user_id, month) LEFT JOIN ended USING (user_id, month) LEFT JOIN usage USING (user_id, month)
     LEFT JOIN filed USING (user_id, month) LEFT JOIN plans USING (plan_id)
"""
