"""Subscription-history primitives: latest, first and previous segment.

A user's segments are ordered by ``start_date`` then ``subscription_id``.
Segments whose ``user_id`` is NULL form one pseudo-user, as a SQL GROUP BY
or window PARTITION BY would treat them.

Latest and first segments are plain hash aggregates over a struct whose
leading fields are the ordering key (``max``/``min`` of a struct compares
field by field).  Unlike a window, this aggregates map-side, so a user (or
the NULL pseudo-user) owning a large share of the rows never lands whole in
one task, and exact repeated rows need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.sources.schemas import CANCELED

SEGMENT_FIELDS = (
    "subscription_id",
    "plan_id",
    "start_date",
    "end_date",
    "status",
    "mrr",
    "cancellation_reason",
)


def is_canceled(status="status"):
    """True exactly when the status equals 'canceled' as stored."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(c == F.lit(CANCELED), F.lit(False))


def _pick(subs: DataFrame, agg, fields) -> DataFrame:
    present = [f for f in fields if f in subs.columns]
    ordered = ["start_date", "subscription_id"] + [f for f in present if f not in ("start_date", "subscription_id")]
    picked = subs.groupBy("user_id").agg(agg(F.struct(*ordered)).alias("_seg"))
    return picked.select("user_id", *[F.col("_seg")[f].alias(f) for f in ordered])


def latest_segments(subs: DataFrame, fields=SEGMENT_FIELDS) -> DataFrame:
    """Each user's latest segment: greatest start_date, ties to the greater id.

    One row per distinct ``user_id`` (NULL included as one user), with
    ``is_canceled`` added when ``status`` is among the fields.
    """
    out = _pick(subs, F.max, fields)
    if "status" in out.columns:
        out = out.withColumn("is_canceled", is_canceled("status"))
    return out


def first_segments(subs: DataFrame, fields=SEGMENT_FIELDS) -> DataFrame:
    """Each user's first segment: least start_date, ties to the smaller id."""
    return _pick(subs, F.min, fields)


def distinct_segments(subs: DataFrame, columns=None) -> DataFrame:
    """One row per subscription_id (rows sharing an id are exact copies).

    ``columns`` (the id is always kept) narrows the rows before the
    ``distinct``, so the scan reads only the columns the caller uses.
    """
    cols = list(columns or subs.columns)
    if "subscription_id" not in cols:
        cols = ["subscription_id", *cols]
    return subs.select(*cols).distinct()


def with_previous_segment(subs: DataFrame, carry=("subscription_id", "mrr", "status", "end_date", "plan_id")) -> DataFrame:
    """Attach each segment's predecessor in its user's history.

    Adds ``prev_<field>`` for every field in ``carry`` (NULL on a user's first
    segment).  Input must already hold one row per subscription_id.

    A plain ``lag`` over ``PARTITION BY user_id`` would send a whole user to
    one task.  Instead the lag runs per (user, start day); the first segment of
    each day takes the last segment of the user's previous start day, found by
    a second window over one summary row per (user, start day).  That second
    window holds at most one row per calendar day for any user, so no task
    ever receives an unbounded group.
    """
    key = [
        F.col("user_id").isNull().alias("_null_user"),
        F.coalesce(F.col("user_id"), F.lit(0).cast("bigint")).alias("_user_key"),
    ]
    base = subs.select("*", *key)
    bucket = ["_null_user", "_user_key", "start_date"]
    payload = F.struct(*[F.col(c).alias(c) for c in carry])

    in_day = Window.partitionBy(*bucket).orderBy("subscription_id")
    step1 = base.withColumn("_prev_in_day", F.lag(payload).over(in_day))

    day_last = step1.groupBy(*bucket).agg(F.max(F.struct(F.col("subscription_id").alias("_k"), payload.alias("_v"))).alias("_last"))
    by_day = Window.partitionBy("_null_user", "_user_key").orderBy("start_date")
    day_prev = day_last.select(*bucket, F.lag(F.col("_last")["_v"]).over(by_day).alias("_prev_day_last"))

    joined = step1.join(day_prev, on=bucket, how="left")
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    out = joined.select(
        *[c for c in subs.columns],
        *[prev[c].alias(f"prev_{c}") for c in carry],
    )
    return out
