"""Active users of any range of dates, from one stored sketch per date.

A HyperLogLog sketch of a date's users takes a few kilobytes however many they
are, and sketches of several dates merge into that of their users together. So
a range is answered without reading events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2**14 counters give a standard error of 0.8 percent.
SKETCH_BITS = 14


def daily_sketches(product_events: DataFrame) -> DataFrame:
    """``(activity_date, users)``: a sketch of the active users of each date with an event; null if they are unknown."""
    return product_events.groupBy(F.to_date("event_timestamp").alias("activity_date")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def active_in_range(sketches: DataFrame, first, last) -> DataFrame:
    """One row with ``active_users``, the estimated distinct users from ``first`` to ``last``, both included."""
    chosen = sketches.where(F.col("activity_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("active_users"))


def _merged(sketches: DataFrame, days_back: list[int], last) -> DataFrame:
    """For each date the merged sketches of the dates that lie these numbers of days before it."""
    return (
        sketches.select("activity_date", "users", F.explode(F.array(*map(F.lit, days_back))).alias("back"))
        .select(F.expr("date_add(activity_date, back)").alias("activity_date"), "users")
        .where(F.col("activity_date") <= F.lit(last)).groupBy("activity_date").agg(F.hll_union_agg("users").alias("users"))
    )


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """``(activity_date, active_7d, active_28d, active_90d)`` for every date from the first sketch to the last.

    Longer ranges merge shorter ones: 28 days are four times 7, and 90 days
    three times 28 and one more week, which may overlap since a user counts once.
    """
    first, last = sketches.agg(F.min("activity_date"), F.max("activity_date")).first()
    if first is None:
        return sketches.select("activity_date", *(F.lit(0).cast("long").alias(f"active_{n}d") for n in (7, 28, 90)))
    known = sketches.where("users is not null")
    week = _merged(known, list(range(7)), last)
    month = _merged(week, [0, 7, 14, 21], last)
    quarter = _merged(month, [0, 28, 56], last).union(_merged(week, [83], last)).groupBy("activity_date").agg(F.hll_union_agg("users").alias("users"))
    out = sketches.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("activity_date"))
    for days, merged in ((7, week), (28, month), (90, quarter)):
        out = out.join(merged.select("activity_date", F.hll_sketch_estimate("users").alias(f"active_{days}d")), "activity_date", "left")
    return out.fillna(0)
