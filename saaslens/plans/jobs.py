"""Every analysis as a job over a dataset folder.

Each job takes ``(spark, data_dir)``, reads only the tables it needs from
``<data_dir>/<table>.parquet`` with their declared schemas, and returns the
lazy result DataFrame.  Reports refer to today, or to the last whole day,
unless a date is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saaslens.functions.dates import last_observed_day, report_date
from saaslens.operators import acquisition, differences, engagement, expansion, forecast, health, plan_usage, retention, revenue, support, triage
from saaslens.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, name, f"{data_dir.rstrip('/')}/{name}.parquet")


def _users(spark, d):
    return table(spark, d, "users")


def _subs(spark, d):
    return table(spark, d, "subscriptions")


def _events(spark, d):
    return table(spark, d, "product_events")


def _tickets(spark, d):
    return table(spark, d, "support_tickets")


def _plans(spark, d):
    return table(spark, d, "plans")


# Acquisition -----------------------------------------------------------------

def signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.signups_by_month(_users(spark, data_dir))


def signups_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.signups_by_channel(_users(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.channel_mix(_users(spark, data_dir), grain="day")


def channel_mix_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.channel_mix(_users(spark, data_dir), grain="quarter")


def signups_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.signups_by_country(_users(spark, data_dir), by="company_name")


def signups_by_country_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.signups_by_country(_users(spark, data_dir), by="company_size")


def industry_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.industry_channel(_users(spark, data_dir))


def channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.channel_share(_users(spark, data_dir))


def channel_mix_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.channel_mix_by_segment(_users(spark, data_dir))


def cac_vs_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.cac_vs_arpu(table(spark, data_dir, "channel_spend"), _users(spark, data_dir), _subs(spark, data_dir))


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return acquisition.signup_funnel(_users(spark, data_dir), _events(spark, data_dir), _subs(spark, data_dir))


# Engagement ------------------------------------------------------------------

def ghost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.ghost_rate(_users(spark, data_dir), _events(spark, data_dir))


def activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activation_rate(_users(spark, data_dir), _events(spark, data_dir))


def activation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activation_summary(_users(spark, data_dir), _events(spark, data_dir))


def activation_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activation_by_cohort(_users(spark, data_dir), _events(spark, data_dir))


def event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.event_frequency(_events(spark, data_dir))


def feature_usage_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.feature_usage_by_plan(_events(spark, data_dir), _subs(spark, data_dir), _plans(spark, data_dir))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.monthly_active_users(_events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.weekly_active_users(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.daily_active_users(_events(spark, data_dir))


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.approx_monthly_active_users(_events(spark, data_dir))


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.top_users_by_events(_events(spark, data_dir))


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.feature_adoption(_users(spark, data_dir), _events(spark, data_dir))


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.event_sessions(_events(spark, data_dir))


def activation_gap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.activation_gap_users(_users(spark, data_dir), _events(spark, data_dir))


def usage_retention(spark: SparkSession, data_dir: str, observed_through: str | None = None) -> DataFrame:
    return engagement.usage_retention(_users(spark, data_dir), _events(spark, data_dir), last_observed_day(observed_through))


# Retention -------------------------------------------------------------------

def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_rate(_subs(spark, data_dir))


def current_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.current_subscriptions(_subs(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cancellation_reasons(_subs(spark, data_dir), _plans(spark, data_dir))


def cancellation_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cancellation_reason_share(_subs(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention(_users(spark, data_dir), _subs(spark, data_dir))


def cohort_retention_observed(spark: SparkSession, data_dir: str, observed_through: str | None = None) -> DataFrame:
    return retention.cohort_retention(_users(spark, data_dir), _subs(spark, data_dir), observed_through=last_observed_day(observed_through))


def churn_by_support_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_by_support_contact(_subs(spark, data_dir), _tickets(spark, data_dir))


def churn_by_early_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_by_early_engagement(_users(spark, data_dir), _events(spark, data_dir), _subs(spark, data_dir))


def churn_by_early_engagement_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_by_early_engagement(
        _users(spark, data_dir), _events(spark, data_dir), _subs(spark, data_dir), include_zero=True
    )


def engagement_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.engagement_tiers(_users(spark, data_dir), _events(spark, data_dir), _subs(spark, data_dir))


def churn_features(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return retention.churn_features(
        _users(spark, data_dir),
        _events(spark, data_dir),
        _tickets(spark, data_dir),
        _subs(spark, data_dir),
        _plans(spark, data_dir),
        report_date(as_of),
    )


def win_back_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.win_back_users(_subs(spark, data_dir))


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.plan_transition_matrix(_subs(spark, data_dir))


def subscription_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.subscription_history_check(_subs(spark, data_dir), _plans(spark, data_dir))


def subscriber_survival(spark: SparkSession, data_dir: str, observed_through: str | None = None) -> DataFrame:
    return retention.subscriber_survival(_subs(spark, data_dir), _plans(spark, data_dir), last_observed_day(observed_through))


# Revenue ---------------------------------------------------------------------

def current_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.current_mrr(_subs(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_trend(_subs(spark, data_dir))


def mrr_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_month_end(_subs(spark, data_dir))


def revenue_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_cohort_retention(_users(spark, data_dir), _subs(spark, data_dir))


def new_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.new_mrr(_subs(spark, data_dir))


def expansion_contraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.expansion_contraction(_subs(spark, data_dir))


def churned_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.churned_mrr(_subs(spark, data_dir), dated_by="start_date")


def churned_mrr_at_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.churned_mrr(_subs(spark, data_dir), dated_by="end_date")


def mrr_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_waterfall(_subs(spark, data_dir))


def arpu_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.arpu_by_plan(_subs(spark, data_dir), _plans(spark, data_dir))


def arpu_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.arpu_by_channel(_subs(spark, data_dir), _users(spark, data_dir))


def mrr_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.mrr_by_channel(_subs(spark, data_dir), _users(spark, data_dir))


def plan_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.plan_concentration(_subs(spark, data_dir), _plans(spark, data_dir))


def billing_cycle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.billing_cycle_mix(_subs(spark, data_dir), _plans(spark, data_dir))


def growth_levers(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return revenue.growth_levers(_users(spark, data_dir), _subs(spark, data_dir), report_date(as_of))


def cohort_ltv(spark: SparkSession, data_dir: str, observed_through: str | None = None) -> DataFrame:
    return revenue.cohort_ltv(_users(spark, data_dir), _subs(spark, data_dir), last_observed_day(observed_through))


def plan_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.plan_upgrade_paths(_users(spark, data_dir), _subs(spark, data_dir))


def usage_by_plan_held(spark: SparkSession, data_dir: str, observed_through: str | None = None) -> DataFrame:
    return plan_usage.usage_by_plan_held(
        _subs(spark, data_dir), _plans(spark, data_dir), _events(spark, data_dir), last_observed_day(observed_through)
    )


def expansion_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return expansion.expansion_signals(_users(spark, data_dir), _subs(spark, data_dir), _events(spark, data_dir))


def mrr_forecast(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    return forecast.mrr_forecast(_subs(spark, data_dir), last_observed_day(cutoff))


# Support ---------------------------------------------------------------------

def resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.resolution_time(_tickets(spark, data_dir))


def resolution_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.resolution_by_priority(_tickets(spark, data_dir))


def satisfaction_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.satisfaction_by_category(_tickets(spark, data_dir))


def ticket_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.ticket_backlog_daily(_tickets(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.approx_resolution_percentiles(_tickets(spark, data_dir))


def overtaken_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.overtaken_tickets(_tickets(spark, data_dir))


def segment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return differences.segment_differences(
        _users(spark, data_dir), _subs(spark, data_dir), _events(spark, data_dir), _tickets(spark, data_dir)
    )


# Health ----------------------------------------------------------------------

def customer_health_scorecard(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    return health.customer_health_scorecard(
        _users(spark, data_dir),
        _events(spark, data_dir),
        _tickets(spark, data_dir),
        _subs(spark, data_dir),
        _plans(spark, data_dir),
        report_date(as_of),
    )
