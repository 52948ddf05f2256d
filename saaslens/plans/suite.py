"""The whole analysis suite: load, validate, run every analysis, store results.

Every step's output is a committed table under one run folder.  Rerunning
with the same folder skips steps whose output is already committed, so a
suite stopped midway resumes where it stopped; a step interrupted during
its write simply runs again (its partial output was never committed).

Redelivered events are removed once for all analyses, and a few steps run at
a time, since most of them are too small to keep a cluster busy.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from saaslens.functions.dates import last_observed_day, report_date
from saaslens.operators import acquisition, differences, engagement, expansion, forecast, health, plan_usage, retention, revenue, support, triage
from saaslens.sources import load, quality
from saaslens.sources.schemas import SCHEMAS
from saaslens.sources.store import TableStore
from saaslens.sources.tables import TABLE_NAMES, Tables

STEPS_AT_A_TIME = 4
DISTINCT_EVENTS = "distinct/product_events"


def analyses(as_of: str | None = None, observed_through: str | None = None) -> dict[str, Callable[[Tables], DataFrame]]:
    """Every analysis of the suite over loaded tables, by result name; dates default to today and yesterday."""
    as_of, observed_through = report_date(as_of), last_observed_day(observed_through)
    return {
        "signups_by_month": lambda t: acquisition.signups_by_month(t.users),
        "signups_by_channel": lambda t: acquisition.signups_by_channel(t.users),
        "channel_mix": lambda t: acquisition.channel_mix(t.users),
        "channel_mix_quarterly": lambda t: acquisition.channel_mix(t.users, grain="quarter"),
        "signups_by_country": lambda t: acquisition.signups_by_country(t.users),
        "signups_by_country_size": lambda t: acquisition.signups_by_country(t.users, by="company_size"),
        "industry_channel": lambda t: acquisition.industry_channel(t.users),
        "channel_share": lambda t: acquisition.channel_share(t.users),
        "channel_mix_by_segment": lambda t: acquisition.channel_mix_by_segment(t.users),
        "cac_vs_arpu": lambda t: acquisition.cac_vs_arpu(t.channel_spend, t.users, t.subscriptions),
        "signup_funnel": lambda t: acquisition.signup_funnel(t.users, t.product_events, t.subscriptions),
        "ghost_rate": lambda t: engagement.ghost_rate(t.users, t.product_events),
        "activation_rate": lambda t: engagement.activation_rate(t.users, t.product_events),
        "activation_summary": lambda t: engagement.activation_summary(t.users, t.product_events),
        "activation_by_cohort": lambda t: engagement.activation_by_cohort(t.users, t.product_events),
        "event_frequency": lambda t: engagement.event_frequency(t.product_events),
        "feature_usage_by_plan": lambda t: engagement.feature_usage_by_plan(t.product_events, t.subscriptions, t.plans),
        "monthly_active_users": lambda t: engagement.monthly_active_users(t.product_events),
        "weekly_active_users": lambda t: engagement.weekly_active_users(t.product_events),
        "daily_active_users": lambda t: engagement.daily_active_users(t.product_events),
        "top_users_by_events": lambda t: engagement.top_users_by_events(t.product_events),
        "feature_adoption": lambda t: engagement.feature_adoption(t.users, t.product_events),
        "churn_rate": lambda t: retention.churn_rate(t.subscriptions),
        "cancellation_reasons": lambda t: retention.cancellation_reasons(t.subscriptions, t.plans),
        "cancellation_reason_share": lambda t: retention.cancellation_reason_share(t.subscriptions),
        "cohort_retention": lambda t: retention.cohort_retention(t.users, t.subscriptions),
        "cohort_retention_observed": lambda t: retention.cohort_retention(
            t.users, t.subscriptions, observed_through=observed_through
        ),
        "churn_by_support_contact": lambda t: retention.churn_by_support_contact(t.subscriptions, t.support_tickets),
        "churn_by_early_engagement": lambda t: retention.churn_by_early_engagement(
            t.users, t.product_events, t.subscriptions
        ),
        "churn_by_early_engagement_all": lambda t: retention.churn_by_early_engagement(
            t.users, t.product_events, t.subscriptions, include_zero=True
        ),
        "engagement_tiers": lambda t: retention.engagement_tiers(t.users, t.product_events, t.subscriptions),
        "churn_features": lambda t: retention.churn_features(
            t.users, t.product_events, t.support_tickets, t.subscriptions, t.plans, as_of
        ),
        "current_mrr": lambda t: revenue.current_mrr(t.subscriptions),
        "mrr_trend": lambda t: revenue.mrr_trend(t.subscriptions),
        "new_mrr": lambda t: revenue.new_mrr(t.subscriptions),
        "expansion_contraction": lambda t: revenue.expansion_contraction(t.subscriptions),
        "churned_mrr": lambda t: revenue.churned_mrr(t.subscriptions),
        "churned_mrr_at_end": lambda t: revenue.churned_mrr(t.subscriptions, dated_by="end_date"),
        "arpu_by_plan": lambda t: revenue.arpu_by_plan(t.subscriptions, t.plans),
        "arpu_by_channel": lambda t: revenue.arpu_by_channel(t.subscriptions, t.users),
        "billing_cycle_mix": lambda t: revenue.billing_cycle_mix(t.subscriptions, t.plans),
        "growth_levers": lambda t: revenue.growth_levers(t.users, t.subscriptions, as_of),
        "mrr_waterfall": lambda t: revenue.mrr_waterfall(t.subscriptions),
        "plan_concentration": lambda t: revenue.plan_concentration(t.subscriptions, t.plans),
        "mrr_by_channel": lambda t: revenue.mrr_by_channel(t.subscriptions, t.users),
        "mrr_month_end": lambda t: revenue.mrr_month_end(t.subscriptions),
        "revenue_cohort_retention": lambda t: revenue.revenue_cohort_retention(t.users, t.subscriptions),
        "resolution_time": lambda t: support.resolution_time(t.support_tickets),
        "satisfaction_by_category": lambda t: support.satisfaction_by_category(t.support_tickets),
        "resolution_by_priority": lambda t: support.resolution_by_priority(t.support_tickets),
        "ticket_backlog_daily": lambda t: support.ticket_backlog_daily(t.support_tickets),
        "event_sessions": lambda t: engagement.event_sessions(t.product_events),
        "approx_monthly_active_users": lambda t: engagement.approx_monthly_active_users(t.product_events),
        "current_subscriptions": lambda t: retention.current_subscriptions(t.subscriptions),
        "win_back_users": lambda t: retention.win_back_users(t.subscriptions),
        "plan_transition_matrix": lambda t: retention.plan_transition_matrix(t.subscriptions),
        "subscription_history_check": lambda t: retention.subscription_history_check(t.subscriptions, t.plans),
        "approx_resolution_percentiles": lambda t: support.approx_resolution_percentiles(t.support_tickets),
        "activation_gap_users": lambda t: engagement.activation_gap_users(t.users, t.product_events),
        "usage_retention": lambda t: engagement.usage_retention(t.users, t.product_events, observed_through),
        "subscriber_survival": lambda t: retention.subscriber_survival(t.subscriptions, t.plans, observed_through),
        "cohort_ltv": lambda t: revenue.cohort_ltv(t.users, t.subscriptions, observed_through),
        "plan_upgrade_paths": lambda t: revenue.plan_upgrade_paths(t.users, t.subscriptions),
        "usage_by_plan_held": lambda t: plan_usage.usage_by_plan_held(t.subscriptions, t.plans, t.product_events, observed_through),
        "expansion_signals": lambda t: expansion.expansion_signals(t.users, t.subscriptions, t.product_events),
        "mrr_forecast": lambda t: forecast.mrr_forecast(t.subscriptions, observed_through),
        "overtaken_tickets": lambda t: triage.overtaken_tickets(t.support_tickets),
        "segment_differences": lambda t: differences.segment_differences(t.users, t.subscriptions, t.product_events, t.support_tickets),
        "customer_health_scorecard": lambda t: health.customer_health_scorecard(
            t.users, t.product_events, t.support_tickets, t.subscriptions, t.plans, as_of
        ),
    }


def _loaded(store: TableStore) -> Tables:
    frames = {}
    for name in TABLE_NAMES:
        df = store.read(f"raw/{name}")
        frames[name] = df.select(*SCHEMAS[name].fieldNames())
    return Tables(**frames)


def run_analysis_suite(spark: SparkSession, source_dir: str, root: str, **params) -> DataFrame:
    """Run (or resume) the suite in ``root``; returns (step, status, rows).

    ``status`` is ``ran`` for a step computed now and ``resumed`` for one
    whose committed output was found.
    """
    store = TableStore(spark, root)
    report = []

    if all(store.exists(f"raw/{name}") for name in TABLE_NAMES):
        report.append(("load_raw_tables", "resumed", len(TABLE_NAMES)))
    else:
        loaded = load.load_raw_tables(spark, source_dir, f"{root}/raw").collect()
        report.append(("load_raw_tables", "ran", len(loaded)))
    raw = _loaded(store)
    if not store.exists(DISTINCT_EVENTS):
        engagement.store_distinct_events(store, raw.product_events, DISTINCT_EVENTS)
    tables = replace(raw, product_events=store.read(DISTINCT_EVENTS))

    steps: dict[str, Callable[[Tables], DataFrame]] = {
        "validate_tables": lambda _: quality.validate_tables(raw.as_dict())
    }
    steps.update(analyses(**params))

    def run(name: str) -> tuple[str, str, int]:
        target = f"results/{name}"
        status = "resumed" if store.exists(target) else "ran"
        if status == "ran":
            store.write(steps[name](tables), target)
        return name, status, store.read(target).count()

    with ThreadPoolExecutor(STEPS_AT_A_TIME) as pool:
        report += pool.map(run, steps)
    return spark.createDataFrame(report, "step string, status string, rows bigint")
