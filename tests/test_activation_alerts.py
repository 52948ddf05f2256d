"""Activation alerts under late events, restarts and replayed batches, over rows made up for the test."""

from __future__ import annotations

import datetime as dt

from saaslens.sources.schemas import SCHEMAS
from saaslens.streaming.alerts import ActivationAlerts


def test_late_events_correct_alerts_and_restarts_repeat_none(spark, scratch):
    at, due = dt.datetime, dt.datetime(2024, 1, 12)
    users = spark.createDataFrame([(i, *[None] * 7, dt.date(2024, 1, 1)) for i in (1, 2, 3, 3)] + [(4, *[None] * 7, dt.date(2024, 3, 1))], SCHEMAS["users"])

    def arrive(part, *events):
        rows = [(i, user, when, kind, "core") for i, (user, when, kind) in enumerate(events)]
        spark.createDataFrame(rows, SCHEMAS["product_events"]).coalesce(1).write.parquet(f"{scratch}/incoming/part={part}")

    def run():
        watch = ActivationAlerts(spark, users, f"{scratch}/tables")  # a new object, as after a restart
        watch.run(f"{scratch}/incoming", f"{scratch}/checkpoint")
        return sorted(map(tuple, watch.alerts().collect())), sorted((r.user_id, r.change) for r in watch.changes().collect())

    arrive(1, (1, at(2024, 1, 2), "create_project"), (None, at(2024, 1, 11, 23), "invite_teammate"))
    assert run() == ([], [])  # nothing is due yet
    arrive(2, (None, due, "login"))
    raised = [(i, "raised") for i in (1, 2, 3)]
    assert run() == ([(1, due, True, False), (2, due, False, False), (3, due, False, False)], raised)
    assert run()[1] == raised
    # One user had done both in time, one a single step, and one was a moment too late.
    arrive(3, (1, due, "invite_teammate"), (2, at(2023, 12, 1), "invite_teammate"), (3, at(2024, 1, 12, 0, 0, 1), "create_project"))
    changes = sorted([*raised, (1, "withdrawn"), (2, "corrected")])
    assert run() == ([(2, due, False, True), (3, due, False, False)], changes)
    watch = ActivationAlerts(spark, users, f"{scratch}/tables")
    watch.process_batch(spark.createDataFrame([], SCHEMAS["product_events"]), 2)  # the last batch again
    assert sorted((r.user_id, r.change) for r in watch.changes().collect()) == changes
