"""Load, quality, maintenance, export and streaming jobs over a dataset folder.

Each job takes ``(spark, data_dir)`` like the analysis jobs.  Jobs that
store tables write into a folder of the job and its input in the shared
checkpoint directory, so a rerun resumes, replaces or merges, also after
files were added. They return the
stored result read back: what a downstream reader would see.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from saaslens.functions.dates import last_observed_day, report_date
from saaslens.operators import acquisition, active_ranges, models, user_months
from saaslens.plans import suite
from saaslens.plans.jobs import table
from saaslens.sources import export, load, maintain, quality, spellings
from saaslens.sources.store import TableStore, continued_folder, fixed_folder, job_folder, new_version
from saaslens.sources.tables import read_tables
from saaslens.streaming.alerts import ActivationAlerts
from saaslens.streaming.ingest import EventIngest


#: Event files that the streaming jobs take in at once.
FILES_PER_BATCH = 1_000


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.load_raw_tables(spark, data_dir, fixed_folder(spark, "load_raw_tables", data_dir))


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_tables(read_tables(spark, data_dir).as_dict())


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_invalid_rows(
        spark, read_tables(spark, data_dir).as_dict(), job_folder(spark, "quarantine_invalid_rows", data_dir)
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintain.dedupe_events(spark, table(spark, data_dir, "product_events"), continued_folder(spark, "dedupe_events", f"{data_dir.rstrip('/')}/product_events.parquet"))


def merge_subscription_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintain.merge_subscription_updates(
        spark, table(spark, data_dir, "subscriptions"), continued_folder(spark, "merge_subscription_updates", f"{data_dir.rstrip('/')}/subscriptions.parquet")
    )


def standardize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned tables in which the spellings of one value are merged; return the mapping."""
    return spellings.standardize_text_values(
        spark, read_tables(spark, data_dir).as_dict(), job_folder(spark, "standardize_text_values", data_dir)
    )


def link_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the map from accounts that share an email address to the oldest of them."""
    store = TableStore(spark, job_folder(spark, "link_duplicate_accounts", data_dir))
    store.write(acquisition.duplicate_accounts(table(spark, data_dir, "users")), "account_map")
    return store.read("account_map")


def user_month_history(spark: SparkSession, data_dir: str, observed_through: str | None = None) -> DataFrame:
    """Store what was known of every user at the end of each month; a rerun replaces the table."""
    tables = read_tables(spark, data_dir)
    store = TableStore(spark, fixed_folder(spark, "user_month_history", data_dir))
    history = user_months.user_month_history(
        tables.users, tables.subscriptions, tables.plans, tables.product_events, tables.support_tickets, last_observed_day(observed_through)
    )
    store.write(history, "history")
    return store.read("history")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each date's active users, and read from them the last 7, 28 and 90 days of every date."""
    store = TableStore(spark, job_folder(spark, "active_users", data_dir))
    if not store.exists("daily"):
        store.write(active_ranges.daily_sketches(table(spark, data_dir, "product_events")), "daily")
    return active_ranges.rolling_active_users(store.read("daily"))


def export_dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_dashboard_extracts(
        spark,
        table(spark, data_dir, "users"),
        table(spark, data_dir, "subscriptions"),
        fixed_folder(spark, "export_dashboard_extracts", data_dir),
    )


def streaming_activation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the event files that have arrived since the last run, and return the alerts that now hold."""
    source = f"{data_dir.rstrip('/')}/product_events.parquet"
    root = continued_folder(spark, "activation_alerts", source)
    watch = ActivationAlerts(spark, table(spark, data_dir, "users"), f"{root}/tables")
    watch.run(source, f"{root}/checkpoint", files_per_batch=FILES_PER_BATCH)
    return watch.alerts()


def _ingest(spark: SparkSession, data_dir: str) -> EventIngest:
    """The stored events and counts, after taking in the files that have arrived since the last run."""
    source = f"{data_dir.rstrip('/')}/product_events.parquet"
    root = continued_folder(spark, "event_batches", source)
    ingest = EventIngest(spark, f"{root}/tables")
    ingest.run(source, f"{root}/checkpoint", files_per_batch=FILES_PER_BATCH)
    return ingest


def streaming_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).events()


def streaming_event_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).hourly_counts()


def streaming_active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir).daily_active_users()


def run_analysis_suite(spark: SparkSession, data_dir: str, as_of: str | None = None, observed_through: str | None = None) -> DataFrame:
    """Run every step that isn't stored yet for this input and these dates, in this session or an earlier one."""
    as_of, observed_through = report_date(as_of), last_observed_day(observed_through)
    root = f"{job_folder(spark, 'run_analysis_suite', data_dir)}/{as_of}_{observed_through}"
    return suite.run_analysis_suite(spark, data_dir, root, as_of=as_of, observed_through=observed_through)


# Models ----------------------------------------------------------------------

TRAIN_HORIZON_DAYS = 90


def _features(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return models.user_features(t.users, t.product_events, t.support_tickets, t.subscriptions, t.plans, as_of)


def _model_store(spark: SparkSession, data_dir: str, as_of: str) -> TableStore:
    return TableStore(spark, f"{job_folder(spark, 'churn_model', data_dir)}/{as_of}")


def churn_model_train(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Train on features before ``as_of`` - 90 days, labelled by cancellations
    in the following 90 days; store the model; return held-out metrics.

    The metrics are stored last, under the model's version, so a version with
    metrics has a whole model.
    """
    as_of = report_date(as_of)
    cutoff = (date.fromisoformat(as_of) - timedelta(days=TRAIN_HORIZON_DAYS)).isoformat()
    labels = models.churn_labels(table(spark, data_dir, "subscriptions"), cutoff, TRAIN_HORIZON_DAYS)
    model, metrics = models.train_churn_model(models.labelled_examples(_features(spark, data_dir, cutoff), labels))
    store, version = _model_store(spark, data_dir, as_of), new_version()
    model.write().save(store.version_path("model", version))
    store.write(metrics, "metrics", version=version)
    return metrics


def churn_model_score(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Score every subscriber active on ``as_of`` with the newest stored model.

    A model is trained first if this input has none yet.
    """
    as_of = report_date(as_of)
    store = _model_store(spark, data_dir, as_of)
    if not store.exists("metrics"):
        churn_model_train(spark, data_dir, as_of)
    model = PipelineModel.load(store.version_path("model", store.current_version("metrics")))
    return models.score_churn(model, _features(spark, data_dir, as_of))


def engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return models.engagement_clusters(t.users, t.product_events, t.subscriptions)
