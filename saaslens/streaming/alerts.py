"""Alerts for users who are about to miss the activation limit, kept right however late an event arrives.

The event files are read as a stream. What has to be remembered is small: the first
time that each user did each activation step, and the latest time seen in the stream.
Each micro-batch stores a new version of that, and beside it the alerts that it raised,
corrected or withdrew. Both are committed under the batch's number, so a batch that
is run again after a stop changes nothing and repeats no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.functions.dates import cutoff_after
from saaslens.operators.engagement import ACTIVATION_DAYS, distinct_users
from saaslens.sources.store import TableStore
from saaslens.streaming.ingest import process_files

#: Days before the activation limit on which the onboarding team hears of a user.
DAYS_AHEAD = 3
STEPS = "user_id bigint, first_create timestamp_ntz, first_invite timestamp_ntz, latest timestamp_ntz"
CHANGES = "user_id bigint, alert_at timestamp_ntz, did_create boolean, did_invite boolean, change string"


def first_steps(events: DataFrame) -> DataFrame:
    """Each user's first project and first invitation; the row without a user holds the latest time of all other events."""
    def first(kind: str):
        return F.min(F.when(F.col("event_type") == kind, F.col("event_timestamp")))

    step = F.when(F.col("event_type").isin("create_project", "invite_teammate"), F.col("user_id"))
    return events.groupBy(step.alias("user_id")).agg(
        first("create_project").alias("first_create"), first("invite_teammate").alias("first_invite"), F.max("event_timestamp").alias("latest")
    )


def due_alerts(users: DataFrame, steps: DataFrame) -> DataFrame:
    """Users whose alert is due at the latest time in ``steps`` and who lacked a step by then.

    The alert is due three days before the limit. Users without any event are
    among them, so an alert waits for the stream's time and not for its user.
    """
    now = steps.agg(F.max("latest")).scalar()
    people = distinct_users(users, ["user_id", "signup_date"]).withColumn("alert_at", cutoff_after("signup_date", ACTIVATION_DAYS - DAYS_AHEAD))
    judged = people.where(F.col("alert_at") <= now).join(steps, "user_id", "left").select(
        "user_id", "alert_at",
        F.coalesce(F.col("first_create") <= F.col("alert_at"), F.lit(False)).alias("did_create"),
        F.coalesce(F.col("first_invite") <= F.col("alert_at"), F.lit(False)).alias("did_invite"),
    )
    return judged.where("NOT (did_create AND did_invite)")


def changed_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """The alerts of ``after`` that are new or differ, and those of ``before`` that no longer hold."""
    old = before.select("user_id", F.struct("alert_at", "did_create", "did_invite").alias("old"))
    new = after.select("user_id", F.struct("alert_at", "did_create", "did_invite").alias("new"))
    change = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
    both = old.join(new, "user_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("user_id", F.coalesce("new", "old").alias("alert"), change.alias("change")).select("user_id", "alert.*", "change")


class ActivationAlerts:
    """Alerts over an event stream for a fixed table of users, stored in ``root``."""

    def __init__(self, spark: SparkSession, users: DataFrame, root: str):
        self.spark = spark
        self.users = users
        self.store = TableStore(spark, root)

    def _steps(self, batch_id: int | None) -> DataFrame:
        """What was remembered after batch ``batch_id``; nothing before the first."""
        stored = None if batch_id is None or batch_id < 0 else self.store.read(f"steps/{batch_id:012d}")
        return self.spark.createDataFrame([], STEPS) if stored is None else stored

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        before = self._steps(batch_id - 1)
        if not self.store.exists(f"steps/{name}"):
            merged = before.unionByName(first_steps(batch)).groupBy("user_id").agg(
                *(F.min(c).alias(c) for c in ("first_create", "first_invite")), F.max("latest").alias("latest")
            )
            self.store.write(merged, f"steps/{name}")
        if not self.store.exists(f"changes/{name}"):
            self.store.write(changed_alerts(due_alerts(self.users, before), due_alerts(self.users, self._steps(batch_id))), f"changes/{name}")

    def run(self, source: str, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Take in every file now under ``source`` and stop; a later run goes on from there."""
        process_files(self.spark, source, checkpoint, self.process_batch, files_per_batch)

    def alerts(self) -> DataFrame:
        """The alerts that hold after everything read so far."""
        newest = self.store.committed_paths("steps")
        return due_alerts(self.users, self.spark.read.schema(STEPS).parquet(newest[-1]) if newest else self._steps(None))

    def changes(self) -> DataFrame:
        """Every alert raised, corrected or withdrawn, once each, for the service that sends them."""
        paths = self.store.committed_paths("changes")
        return self.spark.read.schema(CHANGES).parquet(*paths) if paths else self.spark.createDataFrame([], CHANGES)


ACTIVATION_ALERTS_SQL = """
WITH steps AS (
    SELECT user_id, min(event_timestamp) FILTER (WHERE event_type = 'create_project') AS first_create,
           min(event_timestamp) FILTER (WHERE event_type = 'invite_teammate') AS first_invite
    FROM product_events GROUP BY 1
), people AS (SELECT DISTINCT user_id, CAST(signup_date + 11 AS TIMESTAMP) AS alert_at FROM users)
SELECT user_id, alert_at, coalesce(first_create <= alert_at, false) AS did_create, coalesce(first_invite <= alert_at, false) AS did_invite
FROM people LEFT JOIN steps USING (user_id)
WHERE alert_at <= (SELECT max(event_timestamp) FROM product_events)
  AND NOT (coalesce(first_create <= alert_at, false) AND coalesce(first_invite <= alert_at, false))
"""
