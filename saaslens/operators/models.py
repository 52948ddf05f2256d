"""Churn model and behaviour clusters with Spark ML.

Features are computed per user with the same reduce-then-join pattern as
the analyses: each fact table collapses to one row per user before any
join, so model inputs grow with the number of users, not of events.
Training and scoring run as distributed Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.functions.history import is_canceled
from saaslens.operators.engagement import distinct_events, distinct_users
from saaslens.operators.support import distinct_tickets
from saaslens.sources.store import cut_lineage

# Event types of the product, as emitted by the clean client.
EVENT_TYPES = (
    "login",
    "view_dashboard",
    "create_task",
    "complete_task",
    "comment",
    "upload_file",
    "view_report",
    "create_project",
    "invite_teammate",
    "use_integration",
    "export_report",
    "update_settings",
)

FEATURES = (
    "tenure_days",
    "lifetime_events",
    "events_last_30d",
    "active_days_last_30d",
    "days_since_last_event",
    "tickets",
    "open_tickets",
    "avg_rating",
    "current_mrr",
    "is_annual",
    "segments",
)


def user_features(
    users: DataFrame,
    product_events: DataFrame,
    support_tickets: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of,
) -> DataFrame:
    """Per-user features using only data dated before midnight of ``as_of``.

    One row per user holding a segment valid on ``as_of``, i.e. the paying
    base that can still churn, with its current plan.
    """
    cut_date = F.lit(as_of).cast("date")
    cut = cut_date.cast("timestamp_ntz")
    recent = F.date_sub(cut_date, 30).cast("timestamp_ntz")
    ts = F.col("event_timestamp")
    ev = (
        distinct_events(product_events, ["event_id", "user_id", "event_timestamp"])
        .where(F.col("user_id").isNotNull() & (ts < cut))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("lifetime_events"),
            F.count_if(ts >= recent).alias("events_last_30d"),
            F.count_distinct(F.when(ts >= recent, F.to_date(ts))).alias("active_days_last_30d"),
            F.max(ts).alias("_last"),
        )
    )
    tk = (
        distinct_tickets(support_tickets, ["user_id", "created_at", "resolved_at", "satisfaction_rating"])
        .where(F.col("user_id").isNotNull() & (F.col("created_at") < cut))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(F.col("resolved_at").isNull() | (F.col("resolved_at") >= cut)).alias("open_tickets"),
            F.avg("satisfaction_rating").alias("avg_rating"),
        )
    )
    subs = subscriptions.where(F.col("user_id").isNotNull() & (F.col("start_date") < cut_date))
    valid = F.col("end_date").isNull() | (F.col("end_date") > cut_date)
    seg = subs.groupBy("user_id").agg(
        F.count_distinct("subscription_id").alias("segments"),
        F.max(F.when(valid, F.struct("start_date", "subscription_id", "plan_id", "mrr"))).alias("_cur"),
    )
    seg = seg.where(F.col("_cur").isNotNull()).select(
        "user_id", "segments", F.col("_cur.plan_id").alias("plan_id"), F.col("_cur.mrr").alias("current_mrr")
    )
    seg = seg.join(plans.select("plan_id", "plan_name", "billing_cycle"), "plan_id", "left")
    people = distinct_users(users, ["user_id", "signup_date"])
    out = people.join(seg, "user_id").join(ev, "user_id", "left").join(tk, "user_id", "left")
    return out.select(
        "user_id",
        "plan_name",
        F.datediff(cut_date, "signup_date").cast("double").alias("tenure_days"),
        F.coalesce("lifetime_events", F.lit(0)).cast("double").alias("lifetime_events"),
        F.coalesce("events_last_30d", F.lit(0)).cast("double").alias("events_last_30d"),
        F.coalesce("active_days_last_30d", F.lit(0)).cast("double").alias("active_days_last_30d"),
        F.coalesce(F.datediff(cut_date, F.to_date("_last")), F.lit(999)).cast("double").alias("days_since_last_event"),
        F.coalesce("tickets", F.lit(0)).cast("double").alias("tickets"),
        F.coalesce("open_tickets", F.lit(0)).cast("double").alias("open_tickets"),
        F.coalesce("avg_rating", F.lit(0.0)).cast("double").alias("avg_rating"),
        F.col("current_mrr").cast("double").alias("current_mrr"),
        (F.col("billing_cycle") == "annual").cast("double").alias("is_annual"),
        F.col("segments").cast("double").alias("segments"),
    ).fillna(0.0, ["is_annual"])


def churn_labels(subscriptions: DataFrame, as_of, horizon_days: int = 90) -> DataFrame:
    """1.0 for users with a canceled segment ending within ``horizon_days``
    after ``as_of`` (exclusive of ``as_of``), else 0.0."""
    start = F.lit(as_of).cast("date")
    end = F.date_add(start, horizon_days)
    churned = subscriptions.where(
        F.col("user_id").isNotNull() & is_canceled("status") & (F.col("end_date") > start) & (F.col("end_date") <= end)
    )
    return churned.select("user_id").distinct().withColumn("label", F.lit(1.0))


#: Tells Spark that there are two labels, also where all examples have the same one.
BOTH_LABELS = {"ml_attr": {"name": "label", "type": "nominal", "vals": ["0", "1"]}}


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def labelled_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    return features.join(labels, "user_id", "left").fillna(0.0, ["label"])


def holdout_split(df: DataFrame, test_share: float = 0.25) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of ``user_id`` (stable across reruns)."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(10_000))
    cut = int(test_share * 10_000)
    return df.where(bucket >= cut), df.where(bucket < cut)


def train_churn_model(examples: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training share, evaluate on the held-out share.

    Returns the model and a one-row metrics table.  The examples are stored
    once first (:func:`saaslens.sources.store.cut_lineage`), so the
    optimiser's passes read stored rows instead of recomputing the joins.
    """
    examples = cut_lineage(examples).withMetadata("label", BOTH_LABELS)
    train, test = holdout_split(examples)
    model = _pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    spark = examples.sparkSession
    counts = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    metrics = spark.createDataFrame(
        [("logistic_regression", int(counts["n"] or 0), int(counts["pos"] or 0), float(auc))],
        "model string, examples bigint, positives bigint, holdout_auc double",
    )
    return model, metrics


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of canceling per user, with a risk decile (10 = riskiest).

    Decile bounds come from one distributed quantile sketch over all scores
    (a scalar subquery), so no ranking window gathers users in one task. The
    scores are stored once before that, so features aren't computed twice.
    """
    from pyspark.ml.functions import vector_to_array

    scored = cut_lineage(
        model.transform(features).select(
            "user_id", "plan_name", vector_to_array("probability")[1].alias("churn_probability")
        )
    )
    bounds = scored.agg(
        F.percentile_approx("churn_probability", [i / 10 for i in range(1, 10)], 10_000)
    ).scalar()
    above = [(bounds[i] < F.col("churn_probability")).cast("int") for i in range(9)]
    decile = sum(above[1:], above[0]) + 1
    return scored.select("*", decile.cast("int").alias("risk_decile"))


def cluster_features(users: DataFrame, product_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per user: share of each event type, log activity and latest MRR."""
    ev = distinct_events(product_events, ["event_id", "user_id", "event_type", "event_timestamp"]).where(
        F.col("user_id").isNotNull()
    )
    per_user = ev.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct(F.to_date("event_timestamp")).alias("_days"),
        *[F.count_if(F.col("event_type") == t).alias(f"n_{t}") for t in EVENT_TYPES],
    )
    latest = subscriptions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max(F.struct("start_date", "subscription_id", "mrr")).alias("_s")
    )
    people = distinct_users(users, ["user_id"])
    joined = people.join(per_user, "user_id", "left").join(latest, "user_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    shares = [
        F.when(n > 0, F.col(f"n_{t}") / n).otherwise(F.lit(0.0)).alias(f"share_{t}") for t in EVENT_TYPES
    ]
    return joined.select(
        "user_id",
        *shares,
        F.log1p(n.cast("double")).alias("log_events"),
        F.log1p(F.coalesce(F.col("_days"), F.lit(0)).cast("double")).alias("log_active_days"),
        F.log1p(F.greatest(F.coalesce(F.col("_s.mrr"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_mrr"),
        n.cast("bigint").alias("events"),
        F.coalesce(F.col("_s.mrr"), F.lit(0)).cast("decimal(10,2)").alias("current_mrr"),
    )


def engagement_clusters(
    users: DataFrame, product_events: DataFrame, subscriptions: DataFrame, k: int = 6, seed: int = 7
) -> DataFrame:
    """K-means segments of users by event mix, activity and revenue.

    Returns one row per user: ``cluster`` plus the features that describe it.
    """
    feats = cut_lineage(cluster_features(users, product_events, subscriptions))
    inputs = [f"share_{t}" for t in EVENT_TYPES] + ["log_events", "log_active_days", "log_mrr"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return model.transform(feats).select(
        "user_id", F.col("cluster").cast("int").alias("cluster"), "events", "current_mrr", *inputs
    )
