"""Streaming event ingest with exact de-duplication, however late a copy.

The raw event files are read as a stream.  The new events of each
micro-batch are stored once, as a table of their own in the order of their
months: the batch is de-duplicated by ``event_id`` and anti-joined with the
events of earlier batches on (``event_month``, ``event_id``), so a copy
arriving weeks later is recognised while only the months present in the
batch are read (copies share their timestamp, hence their month).  The
stored events are the de-duplication state, so it grows with storage rather
than executor memory, and no watermark ever drops a late row.

The stored events of a batch then feed two small running tables: counts per
(hour, event type) and, through a table of distinct (day, user) pairs,
active users per day.  Events per day are summed from the hourly counts, so
the stored events aren't read again for them.  Every table is committed whole
under the batch id, and a batch that runs again only adds the tables that it
lacks.  So a stop at any point, followed by a restart from the stream
checkpoint, neither loses nor double-counts a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saaslens.functions.dates import hour_start, month_start
from saaslens.functions.spread import spread_in_order
from saaslens.sources.maintain import one_per_key
from saaslens.sources.schemas import PRODUCT_EVENTS
from saaslens.sources.store import TableStore

EVENTS = "events"
HOURLY = "hourly_increments"
ACTIVE_PAIRS = "active_pairs"
DAILY = "daily_increments"
#: Columns of the tables that later batches are compared with, and those that tell their rows apart, month first.
STORED = {
    EVENTS: StructType([*PRODUCT_EVENTS.fields]).add("event_month", "date"),
    ACTIVE_PAIRS: StructType().add("activity_date", "date").add("user_id", "long").add("activity_month", "date"),
}
KEYS = {EVENTS: ["event_month", "event_id"], ACTIVE_PAIRS: ["activity_month", "activity_date", "user_id"]}
HOURLY_COUNTS = "event_hour timestamp_ntz, event_type string, events bigint"


def process_files(
    spark: SparkSession, source: str, checkpoint: str, process_batch: Callable[[DataFrame, int], None], files_per_batch: int | None = None
) -> None:
    """Pass every event file under ``source`` that ``checkpoint`` does not know yet to ``process_batch``, and stop."""
    reader = spark.readStream.schema(PRODUCT_EVENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        stream = reader.parquet(source)
    else:
        # A single-file table: watch its folder for that one name.
        stream = reader.option("pathGlobFilter", str(path.getName())).parquet(str(path.getParent().toString()))
    query = stream.writeStream.foreachBatch(process_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class EventIngest:
    """Exactly-once ingest of an event stream into ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, self.root)

    def _stored(self, kind: str, before: str | None = None) -> DataFrame:
        """The rows of every batch, or of those before ``before``."""
        paths = [p for p in self.store.committed_paths(kind) if before is None or p.split("/")[-2] < before]
        return self.spark.read.schema(STORED[kind]).parquet(*paths) if paths else self.spark.createDataFrame([], STORED[kind])

    def _known(self, kind: str, version: str, rows: DataFrame) -> DataFrame | None:
        """Keys of earlier batches that ``rows`` can repeat; None if no earlier batch has rows.

        They lie in the same months, which are few, and in the same range of
        the next key. Stored rows are ordered by these, so the statistics of
        their files skip most others.
        """
        earlier = self._stored(kind, before=version)
        if earlier.isEmpty():
            return None
        month, key, *_ = KEYS[kind]
        months, first, last = rows.agg(F.collect_set(month), F.min(key), F.max(key)).first()
        return earlier.where(F.col(month).isin(months) & F.col(key).between(first, last)).select(KEYS[kind])

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        done = {kind: self.store.exists(f"{kind}/{version}") for kind in (EVENTS, HOURLY, ACTIVE_PAIRS, DAILY)}
        if not done[EVENTS]:
            dated = batch.withColumn("event_month", month_start("event_timestamp"))
            fresh = one_per_key(dated, "event_id", within=["event_month"], known=self._known(EVENTS, version, dated))
            self.store.write(fresh, f"{EVENTS}/{version}")
        events = self.store.read(f"{EVENTS}/{version}", schema=STORED[EVENTS])
        if not done[HOURLY]:
            hourly = events.groupBy(hour_start("event_timestamp").alias("event_hour"), "event_type")
            self.store.write(hourly.agg(F.count(F.lit(1)).alias("events")), f"{HOURLY}/{version}")
        counts = self.store.read(f"{HOURLY}/{version}", schema=HOURLY_COUNTS)
        if not done[ACTIVE_PAIRS]:
            day, month = F.to_date("event_timestamp").alias("activity_date"), F.col("event_month").alias("activity_month")
            active = events.where(F.col("user_id").isNotNull()).select(day, "user_id", month)
            total = counts.agg(F.sum("events")).first()[0] or 0
            pairs = spread_in_order(active, "activity_date", "user_id", rows=total).distinct()
            known = self._known(ACTIVE_PAIRS, version, active)
            if known is not None:
                pairs = pairs.join(known, KEYS[ACTIVE_PAIRS], "left_anti")
            self.store.write(pairs, f"{ACTIVE_PAIRS}/{version}")
        if not done[DAILY]:
            pairs = self.store.read(f"{ACTIVE_PAIRS}/{version}", schema=STORED[ACTIVE_PAIRS])
            per_day_users = pairs.groupBy("activity_date").agg(F.count(F.lit(1)).alias("new_users"))
            per_day_events = counts.groupBy(F.to_date("event_hour").alias("activity_date")).agg(F.sum("events").alias("events"))
            daily = per_day_events.join(per_day_users, "activity_date", "full").fillna(0, ["events", "new_users"])
            self.store.write(daily, f"{DAILY}/{version}")

    def _increments(self, kind: str, schema: str) -> DataFrame:
        paths = self.store.committed_paths(kind)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def run(self, source: str, checkpoint: str, files_per_batch: int | None = None) -> None:
        """Process every file now under ``source`` and stop (restartable)."""
        process_files(self.spark, source, checkpoint, self.process_batch, files_per_batch)

    def events(self) -> DataFrame:
        return self._stored(EVENTS).select(*PRODUCT_EVENTS.fieldNames())

    def hourly_counts(self) -> DataFrame:
        """Events per (event_hour, event_type) over everything ingested."""
        increments = self._increments(HOURLY, HOURLY_COUNTS)
        return increments.groupBy("event_hour", "event_type").agg(F.sum("events").cast("bigint").alias("events"))

    def daily_active_users(self) -> DataFrame:
        """Distinct active users and events per day over everything ingested."""
        increments = self._increments(DAILY, "activity_date date, events bigint, new_users bigint")
        out = increments.groupBy("activity_date").agg(
            F.sum("new_users").cast("bigint").alias("dau"), F.sum("events").cast("bigint").alias("events")
        )
        return out.where(F.col("dau") > 0)
