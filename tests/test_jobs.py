"""Jobs without a SQL statement: round trips, planted violations, idempotent
merges and exact brute-force counts on small tables built here."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from saaslens.sources import export, maintain
from saaslens.sources.schemas import SCHEMAS
from saaslens.sources.tables import read_table, read_tables
from tests.conftest import data_root


def _same(a, b) -> bool:
    """Equal as multisets of rows (the tables here are small)."""
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _small_tables(spark):
    """Made-up rows for the test, with one planted break per rule."""
    d, ts = dt.date, dt.datetime
    plans = spark.createDataFrame(
        [(1, "Free", Decimal("0.00"), "monthly"), (2, "Pro", Decimal("20.00"), "monthly"),
         (2, "Pro dup", Decimal("20.00"), "monthly"), (3, None, Decimal("5.00"), "x" * 21)],
        SCHEMAS["plans"],
    )
    users = spark.createDataFrame(
        [(10, "A", "a@x", "Co", "SaaS", "1-10", "US", "organic", d(2024, 1, 5)),
         (11, "B", "b@x", "Co", "SaaS", "1-10", "US", "paid", None),
         (None, "C", "c@x", "Co", "SaaS", "1-10", "US", "paid", d(2024, 2, 1))],
        SCHEMAS["users"],
    )
    subs = spark.createDataFrame(
        [(100, 10, 2, d(2024, 1, 5), None, "active", Decimal("20.00"), None),
         (101, 99, 2, d(2024, 1, 5), None, "active", Decimal("20.00"), None),
         (102, 10, 7, d(2024, 2, 5), d(2024, 1, 1), "Paused", Decimal("20.00"), None),
         (102, 10, 7, d(2024, 2, 5), d(2024, 1, 1), "Paused", Decimal("20.00"), None)],
        SCHEMAS["subscriptions"],
    )
    events = spark.createDataFrame(
        [(1000, 10, ts(2024, 1, 6, 9), "login", "core"),
         (1001, 12, ts(2024, 1, 6, 9), "login", "core"),
         (1002, None, None, "login", "core")],
        SCHEMAS["product_events"],
    )
    tickets = spark.createDataFrame(
        [(5000, 10, ts(2024, 1, 7), ts(2024, 1, 6), "High", "Billing", 9),
         (5001, 10, ts(2024, 1, 7), None, "Low", "Billing", None)],
        SCHEMAS["support_tickets"],
    )
    spend = spark.createDataFrame([], SCHEMAS["channel_spend"])
    return {"plans": plans, "users": users, "subscriptions": subs, "product_events": events,
            "support_tickets": tickets, "channel_spend": spend}


def test_dedupe_events_is_idempotent(spark, scratch):
    events = read_table(spark, "product_events", f"{data_root()}/odd/product_events.parquet")
    first = maintain.dedupe_events(spark, events, scratch)
    expected = events.where(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
    assert first.count() == first.select("event_id").distinct().count() == expected.count()
    assert _same(first, expected)
    again = maintain.dedupe_events(spark, events, scratch)
    assert _same(again, expected)


def test_merge_subscription_updates_later_rows_win(spark, scratch):
    subs = read_table(spark, "subscriptions", f"{data_root()}/odd/subscriptions.parquet")
    base = maintain.merge_subscription_updates(spark, subs, scratch)
    n = subs.where(F.col("subscription_id").isNotNull()).select("subscription_id").distinct().count()
    assert base.count() == n
    some_id = base.orderBy("subscription_id").first().subscription_id
    change = base.where(F.col("subscription_id") == some_id).withColumn("status", F.lit("canceled")).withColumn(
        "cancellation_reason", F.lit("made-up reason for the test")
    )
    fresh = change.withColumn("subscription_id", F.lit(-1).cast("bigint"))
    batch = change.unionByName(fresh)
    merged = maintain.merge_subscription_updates(spark, batch, scratch)
    merged_again = maintain.merge_subscription_updates(spark, batch, scratch)
    assert merged.count() == merged_again.count() == n + 1
    row = merged.where(F.col("subscription_id") == some_id).collect()
    assert len(row) == 1 and row[0].status == "canceled"
    assert _same(merged, merged_again)


def test_export_extracts_read_back(spark, scratch):
    t = read_tables(spark, f"{data_root()}/sf0.001")
    report = {r.extract_name: r.rows for r in
              export.export_dashboard_extracts(spark, t.users, t.subscriptions, scratch).collect()}
    from saaslens.operators.retention import cohort_retention

    expected = cohort_retention(t.users, t.subscriptions)
    assert report["cohort_retention"] == expected.count()
    back = spark.read.schema(expected.schema).csv(f"{scratch}/cohort_retention", header=True)
    assert _same(back, expected)
    rows = back.collect()
    assert [(r.cohort_month, r.month_number) for r in rows] == sorted((r.cohort_month, r.month_number) for r in rows)


def test_rows_of_later_files_win_whatever_their_size(spark, scratch):
    subs = read_table(spark, "subscriptions", f"{data_root()}/sf0.001/subscriptions.parquet")
    subs = subs.dropDuplicates(["subscription_id"]).coalesce(1)
    one = subs.orderBy("subscription_id").limit(1)
    for name, older, newer in (("small-first", one, subs), ("large-first", subs, one)):
        folder = os.path.join(scratch, name)
        older.withColumn("status", F.lit("older")).write.parquet(f"{folder}/in/a.parquet")
        newer.withColumn("status", F.lit("newer")).write.parquet(f"{folder}/in/b.parquet")
        batch = read_table(spark, "subscriptions", f"{folder}/in/*.parquet")
        merged = maintain.merge_subscription_updates(spark, batch, f"{folder}/out")
        assert merged.join(one.select("subscription_id"), "subscription_id").first().status == "newer"


def test_job_folder_follows_the_input(spark, scratch):
    from saaslens.sources.store import job_folder

    source = os.path.join(scratch, "in")
    spark.range(3).write.parquet(f"{source}/a.parquet")
    first = job_folder(spark, "job", source)
    assert job_folder(spark, "job", source) == first != job_folder(spark, "other", source)
    spark.range(3).write.parquet(f"{source}/b.parquet")
    assert job_folder(spark, "job", source) != first


def test_a_new_extract_takes_the_place_of_the_old_one(spark, scratch):
    assert export.export_report(spark, spark.range(5), scratch, "numbers") == 5
    assert export.export_report(spark, spark.range(2), scratch, "numbers") == 2
    assert [r.id for r in spark.read.csv(f"{scratch}/numbers", header=True).collect()] == ["0", "1"]
    assert export.export_report(spark, spark.range(0), scratch, "numbers") == 0
    with open(f"{scratch}/numbers/numbers.csv") as file:
        assert file.read() == "id\n"


def test_stored_work_goes_on_when_files_are_added(spark, scratch):
    from saaslens.sources.store import continued_folder

    source = os.path.join(scratch, "in")
    spark.range(3).write.parquet(f"{source}/a")
    first = continued_folder(spark, "job", source)
    assert continued_folder(spark, "job", source) == first
    spark.range(3).write.parquet(f"{source}/b")
    assert continued_folder(spark, "job", source) == first == continued_folder(spark, "job", source)
    spark.range(4).write.mode("overwrite").parquet(f"{source}/a")
    second = continued_folder(spark, "job", source)
    assert second != first and continued_folder(spark, "job", source) == second
