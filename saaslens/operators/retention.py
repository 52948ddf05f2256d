"""Retention and churn: churn rates, cancellations, cohorts, history checks.

"Churned" means the user's latest segment has status exactly 'canceled'
(other spellings are not canceled).  The NULL ``user_id`` segments count as
one subscriber wherever the whole subscriber base is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions.dates import midnight, month_index, month_start, whole_days_between
from saaslens.functions.history import (
    distinct_segments,
    is_canceled,
    latest_segments,
    with_previous_segment,
)
from saaslens.functions.rounding import cents, half_up_ratio, money_mean, pct
from saaslens.functions.sqltext import LATEST_CTE, half_up_sql, cents_sql, money_mean_sql, pct_sql
from saaslens.operators.engagement import distinct_events, distinct_users
from saaslens.sources.schemas import CANCELED, STATUSES

RETENTION_MONTHS = 18


def _churn_summary(latest: DataFrame, *keys) -> DataFrame:
    out = latest.groupBy(*keys).agg(
        F.count_if(F.col("is_canceled")).alias("churned_users"), F.count(F.lit(1)).alias("total_users")
    )
    return out.withColumn("churn_rate_pct", pct(F.col("churned_users"), F.col("total_users")))


def churn_rate(subscriptions: DataFrame) -> DataFrame:
    """Lifetime share of subscribers whose latest segment is canceled (one row)."""
    return _churn_summary(latest_segments(subscriptions, ("status",)))


def current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Each known user's latest segment, the basis of churn, MRR and ARPU."""
    latest = latest_segments(
        subscriptions.where(F.col("user_id").isNotNull()),
        ("subscription_id", "plan_id", "start_date", "end_date", "status", "mrr"),
    )
    return latest.select(
        "user_id", "subscription_id", "plan_id", "start_date", "end_date", "status", "mrr", "is_canceled"
    )


def cancellation_reasons(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Canceled segments (any, not only latest) per plan tier and reason."""
    canceled = subscriptions.where(is_canceled("status"))
    return (
        canceled.join(plans.select("plan_id", "plan_name"), "plan_id")
        .groupBy("plan_name", "cancellation_reason")
        .agg(F.count_distinct("subscription_id").alias("cnt"))
    )


def cancellation_reason_share(subscriptions: DataFrame) -> DataFrame:
    """Each cancellation reason's share of all canceled segments."""
    counts = (
        subscriptions.where(is_canceled("status"))
        .groupBy("cancellation_reason")
        .agg(F.count_distinct("subscription_id").alias("cnt"))
    )
    total = F.sum("cnt").over(Window.partitionBy())  # one row per reason
    return counts.select(
        "cancellation_reason", "cnt", pct(F.col("cnt"), total).alias("pct_of_cancellations")
    )


def cohort_retention(
    users: DataFrame,
    subscriptions: DataFrame,
    max_month: int = RETENTION_MONTHS,
    observed_through=None,
) -> DataFrame:
    """Share of each monthly signup cohort retained 0..``max_month`` months on.

    A user's churn date is the earliest end of a canceled segment; later
    returns are ignored, and users without one (or without any segment) stay
    retained.  Users are reduced to counts per (cohort, first lost offset)
    before the offsets are expanded, so the expanded grid depends only on the
    calendar.  ``observed_through`` (a date) drops cells dated after it.
    """
    people = distinct_users(users, ["user_id", "signup_date"]).select(
        "user_id", month_start("signup_date").alias("cohort_month")
    )
    churn = (
        subscriptions.where(is_canceled("status") & F.col("end_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("end_date").alias("churn_date"))
    )
    lost_at = (
        month_index("churn_date")
        - month_index("cohort_month")
        + F.when(F.dayofmonth("churn_date") > 1, 1).otherwise(0)
    )
    per_offset = (
        people.join(churn, "user_id", "left")
        .groupBy("cohort_month", lost_at.alias("lost_at"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = per_offset.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_month))).alias("month_number"))
    still = F.col("lost_at").isNull() | (F.col("lost_at") > F.col("month_number"))
    cells = grid.groupBy("cohort_month", "month_number").agg(
        F.sum("n").alias("cohort_size"), F.sum(F.when(still, F.col("n")).otherwise(0)).alias("retained_users")
    )
    if observed_through is not None:
        cells = cells.where(F.add_months("cohort_month", F.col("month_number")) <= F.lit(observed_through).cast("date"))
    return cells.select(
        "cohort_month",
        F.col("month_number").cast("int").alias("month_number"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("retained_users").cast("bigint").alias("retained_users"),
        pct(F.col("retained_users"), F.col("cohort_size")).alias("retention_pct"),
    )


def churn_by_support_contact(subscriptions: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Churn of subscribers who ever filed a ticket against those who never did."""
    latest = latest_segments(subscriptions, ("status",))
    filers = (
        support_tickets.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("_filed", F.lit(True))
    )
    labelled = latest.join(filers, "user_id", "left").select(
        F.when(F.col("_filed"), F.lit("Filed a ticket")).otherwise(F.lit("Never contacted support")).alias("segment"),
        "is_canceled",
    )
    out = labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("is_canceled")).alias("churned")
    )
    return out.withColumn("churn_rate_pct", pct(F.col("churned"), F.col("users")))


def tier_label(count_col, bounds, include_zero: bool):
    """'1-5 events' style labels for an event count."""
    lo, hi = bounds
    c = F.col(count_col) if isinstance(count_col, str) else count_col
    label = (
        F.when(c >= hi + 1, F.lit(f"{hi + 1}+ events"))
        .when(c >= lo + 1, F.lit(f"{lo + 1}-{hi} events"))
        .when(c >= 1, F.lit(f"1-{lo} events"))
    )
    if include_zero:
        label = label.when(c == 0, F.lit("0 events"))
    return label


def early_event_counts(users: DataFrame, product_events: DataFrame, days: int) -> DataFrame:
    """Distinct events per user at or before midnight starting signup + ``days``.

    Events are first reduced to (user, day) counts, keeping apart those at
    exactly midnight (the only ones on the cutoff day that count); the join
    with users then sees at most one row per user and day.
    """
    ev = distinct_events(product_events, ["event_id", "user_id", "event_timestamp"]).where(
        F.col("user_id").isNotNull()
    )
    daily = ev.groupBy("user_id", F.to_date("event_timestamp").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("event_timestamp") == midnight("event_timestamp")).alias("_n_midnight"),
    )
    people = distinct_users(users, ["user_id", "signup_date"])
    last_day = F.date_add("signup_date", days)
    counted = F.when(F.col("_day") < last_day, F.col("_n")).when(F.col("_day") == last_day, F.col("_n_midnight"))
    return (
        people.join(daily, "user_id", "left")
        .groupBy("user_id")
        .agg(F.coalesce(F.sum(counted), F.lit(0)).cast("bigint").alias("early_events"))
    )


def churn_by_early_engagement(
    users: DataFrame,
    product_events: DataFrame,
    subscriptions: DataFrame,
    days: int = 30,
    bounds=(5, 20),
    include_zero: bool = False,
) -> DataFrame:
    """Churn rate by number of events in the first ``days`` after signup.

    ``include_zero`` keeps users without any such event as '0 events'.
    """
    counts = early_event_counts(users, product_events, days)
    latest = latest_segments(subscriptions.where(F.col("user_id").isNotNull()), ("status",))
    tiered = counts.select("user_id", tier_label("early_events", bounds, include_zero).alias("engagement_tier")).where(
        F.col("engagement_tier").isNotNull()
    )
    out = tiered.join(latest, "user_id").groupBy("engagement_tier").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("is_canceled")).alias("_churned")
    )
    return out.select(
        "engagement_tier", "users", pct(F.col("_churned"), F.col("users")).alias("churn_rate_pct")
    )


def lifetime_event_counts(users: DataFrame, product_events: DataFrame) -> DataFrame:
    """Distinct lifetime events per distinct user (0 for users without any)."""
    per_user = (
        distinct_events(product_events, ["event_id", "user_id"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("event_id").alias("_events"))
    )
    people = distinct_users(users, ["user_id"])
    return people.join(per_user, "user_id", "left").select(
        "user_id", F.coalesce(F.col("_events"), F.lit(0)).cast("bigint").alias("lifetime_events")
    )


def engagement_tier(count_col, bounds=(20, 80)):
    lo, hi = bounds
    c = F.col(count_col) if isinstance(count_col, str) else count_col
    return (
        F.when(c == 0, F.lit("Ghost"))
        .when(c <= lo, F.lit("Light"))
        .when(c <= hi, F.lit("Medium"))
        .otherwise(F.lit("Power"))
    )


def engagement_tiers(
    users: DataFrame, product_events: DataFrame, subscriptions: DataFrame, bounds=(20, 80)
) -> DataFrame:
    """Subscribers by lifetime event tier, with mean latest MRR and churn."""
    counts = lifetime_event_counts(users, product_events)
    latest = latest_segments(subscriptions.where(F.col("user_id").isNotNull()), ("status", "mrr"))
    out = (
        counts.select("user_id", engagement_tier("lifetime_events", bounds).alias("engagement_tier"))
        .join(latest, "user_id")
        .groupBy("engagement_tier")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("mrr").alias("_mrr"),
            F.count("mrr").alias("_n"),
            F.count_if(F.col("is_canceled")).alias("_churned"),
        )
    )
    return out.select(
        "engagement_tier",
        "users",
        money_mean(F.col("_mrr"), F.col("_n"), 14).alias("avg_mrr"),
        pct(F.col("_churned"), F.col("users")).alias("churn_rate_pct"),
    )


def churn_features(
    users: DataFrame,
    product_events: DataFrame,
    support_tickets: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    as_of,
) -> DataFrame:
    """Per-user churn features: current plan and status, days since the last
    event (999 without events) and ticket count.  ``as_of`` is a date; nothing
    dated after it is filtered out."""
    last = (
        product_events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("event_timestamp").alias("_last"))
    )
    tickets = (
        support_tickets.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count_distinct("ticket_id").alias("_tickets"))
    )
    latest = latest_segments(subscriptions.where(F.col("user_id").isNotNull()), ("plan_id", "status"))
    current = latest.join(plans.select("plan_id", "plan_name"), "plan_id")
    people = distinct_users(users, ["user_id"])
    as_of_midnight = F.lit(as_of).cast("date").cast("timestamp_ntz")
    return (
        people.join(current, "user_id")
        .join(last, "user_id", "left")
        .join(tickets, "user_id", "left")
        .select(
            "user_id",
            "plan_name",
            "status",
            F.coalesce(whole_days_between("_last", as_of_midnight), F.lit(999)).cast("bigint").alias(
                "days_since_last_login"
            ),
            F.coalesce(F.col("_tickets"), F.lit(0)).cast("bigint").alias("ticket_count"),
        )
    )


def win_back_users(subscriptions: DataFrame) -> DataFrame:
    """Monthly count and MRR of segments that follow a canceled segment."""
    subs = distinct_segments(
        subscriptions.where(F.col("user_id").isNotNull()),
        ["user_id", "start_date", "end_date", "status", "mrr"],
    )
    hist = with_previous_segment(subs, ("status", "end_date"))
    wins = hist.where(is_canceled("prev_status"))
    gap = F.datediff("start_date", "prev_end_date")
    out = wins.groupBy(month_start("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("win_backs"),
        F.count_distinct("user_id").alias("users"),
        F.sum("mrr").cast("decimal(14,2)").alias("won_back_mrr"),
        F.sum(gap).alias("_gap"),
        F.count(gap).alias("_gaps"),
    )
    return out.select(
        "month", "win_backs", "users", "won_back_mrr", half_up_ratio(F.col("_gap"), F.col("_gaps"), 1, 8).alias("avg_gap_days")
    )


def plan_transition_matrix(subscriptions: DataFrame) -> DataFrame:
    """Moves between plans across consecutive segments, with mean MRR change."""
    subs = distinct_segments(
        subscriptions.where(F.col("user_id").isNotNull()), ["user_id", "start_date", "plan_id", "status", "mrr"]
    )
    hist = with_previous_segment(subs, ("subscription_id", "plan_id", "status", "mrr")).where(
        F.col("prev_subscription_id").isNotNull()
    )
    out = hist.groupBy(F.col("prev_plan_id").alias("from_plan_id"), F.col("plan_id").alias("to_plan_id")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(is_canceled("prev_status")).alias("after_cancel"),
        F.sum(F.col("mrr") - F.col("prev_mrr")).alias("_change"),
    )
    return out.select(
        "from_plan_id",
        "to_plan_id",
        "moves",
        "after_cancel",
        half_up_ratio(cents(F.col("_change")), F.col("moves") * 100, 2, 14).alias("avg_mrr_change"),
    )


def subscription_history_check(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per (segment, issue) for inconsistent subscription history.

    Row-level issues need only the segment; ``overlap`` and ``open_not_last``
    compare a segment with the next one of the same (non-NULL) user.
    """
    subs = distinct_segments(subscriptions)
    known = plans.select("plan_id").distinct().withColumn("_known_plan", F.lit(True))
    checked = subs.join(known, "plan_id", "left")
    status_ok = F.col("status").isin(*STATUSES)
    row_issues = F.array(
        F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
        F.when(is_canceled("status") & F.col("end_date").isNull(), F.lit("canceled_without_end")),
        F.when(~F.coalesce(status_ok, F.lit(False)), F.lit("unknown_status")),
        F.when(F.col("_known_plan").isNull(), F.lit("unknown_plan")),
        F.when(F.col("cancellation_reason").isNotNull() & ~is_canceled("status"), F.lit("reason_without_cancel")),
        F.when(F.col("mrr") < 0, F.lit("negative_mrr")),
    )
    per_row = checked.select("subscription_id", "user_id", F.explode(row_issues).alias("issue")).where(
        F.col("issue").isNotNull()
    )
    hist = with_previous_segment(subs.where(F.col("user_id").isNotNull()), ("subscription_id", "end_date")).where(
        F.col("prev_subscription_id").isNotNull()
    )
    neighbour_issues = F.array(
        F.when(
            F.col("prev_end_date").isNull() | (F.col("start_date") < F.col("prev_end_date")), F.lit("overlap")
        ),
        F.when(F.col("prev_end_date").isNull(), F.lit("open_not_last")),
    )
    per_pair = hist.select(
        F.col("prev_subscription_id").alias("subscription_id"), "user_id", F.explode(neighbour_issues).alias("issue")
    ).where(F.col("issue").isNotNull())
    return per_row.unionByName(per_pair)


def subscriber_survival(subscriptions: DataFrame, plans: DataFrame, observed_through) -> DataFrame:
    """Kaplan-Meier estimate of how long subscribers stay, by the plan they started on.

    A subscriber leaves at the earliest end of a canceled segment; later
    returns are ignored. Who hasn't left by ``observed_through`` counts as at
    risk for the days seen so far. There is one row for each plan name and
    tenure at which someone left.
    """
    until = F.lit(observed_through).cast("date")
    subscribers = (
        subscriptions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.struct("start_date", "subscription_id", "plan_id")).alias("first"),
            F.min(F.when(is_canceled("status"), F.col("end_date"))).alias("churn_date"),
        )
        .where(F.col("first.start_date") <= until)
    )
    left = F.coalesce(F.col("churn_date") <= until, F.lit(False))
    tenure = F.greatest(F.datediff(F.when(left, F.col("churn_date")).otherwise(until), "first.start_date"), F.lit(0))
    # One row per plan and day of tenure, before the names are joined.
    per_plan = subscribers.groupBy(F.col("first.plan_id").alias("plan_id"), tenure.alias("tenure_days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(left).alias("churned")
    )
    per_name = (
        per_plan.join(plans.select("plan_id", "plan_name"), "plan_id", "left")
        .groupBy("plan_name", "tenure_days")
        .agg(F.sum("n").alias("n"), F.sum("churned").alias("churned"))
    )
    longest_first = Window.partitionBy("plan_name").orderBy(F.desc("tenure_days"))
    at_risk = per_name.withColumn("at_risk", F.sum("n").over(longest_first)).where(F.col("churned") > 0)
    so_far = Window.partitionBy("plan_name").orderBy("tenure_days")
    return at_risk.select(
        "plan_name", "tenure_days", "at_risk", "churned",
        F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far).alias("survival"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL statements (tables as views of the same names).

CHURN_RATE_SQL = f"""
WITH {LATEST_CTE.strip()}
SELECT count(*) FILTER (WHERE status = 'canceled') AS churned_users, count(*) AS total_users,
       {pct_sql("count(*) FILTER (WHERE status = 'canceled')", "count(*)")} AS churn_rate_pct
FROM latest
"""

CURRENT_SUBSCRIPTIONS_SQL = f"""
WITH {LATEST_CTE.strip()}
SELECT user_id, subscription_id, plan_id, start_date, end_date, status, mrr,
       coalesce(status = 'canceled', false) AS is_canceled
FROM latest WHERE user_id IS NOT NULL
"""

CANCELLATION_REASONS_SQL = """
SELECT p.plan_name, s.cancellation_reason, count(DISTINCT s.subscription_id) AS cnt
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
WHERE s.status = 'canceled'
GROUP BY 1, 2
"""

CANCELLATION_REASON_SHARE_SQL = f"""
WITH c AS (SELECT DISTINCT subscription_id, cancellation_reason FROM subscriptions WHERE status = 'canceled')
SELECT cancellation_reason, count(*) AS cnt,
       {pct_sql("count(*)", "(SELECT count(*) FROM c)")} AS pct_of_cancellations
FROM c GROUP BY 1
"""

_COHORT_TEMPLATE = """
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM users),
ch AS (
    SELECT user_id, min(end_date) AS churn_date FROM subscriptions
    WHERE status = 'canceled' AND end_date IS NOT NULL GROUP BY 1
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM u GROUP BY 1),
offsets AS (SELECT CAST(k AS INTEGER) AS month_number FROM range(0, 19) t(k)),
cells AS (
    SELECT s.cohort_month, o.month_number, s.cohort_size,
           (SELECT count(*) FROM u LEFT JOIN ch ON u.user_id = ch.user_id
            WHERE u.cohort_month = s.cohort_month
              AND (ch.churn_date IS NULL
                   OR ch.churn_date > CAST(s.cohort_month + to_months(o.month_number) AS DATE))) AS retained_users
    FROM sizes s, offsets o
)
SELECT cohort_month, month_number, cohort_size, retained_users,
       {pct} AS retention_pct
FROM cells {where}
"""

COHORT_RETENTION_SQL = _COHORT_TEMPLATE.format(pct=pct_sql("retained_users", "cohort_size"), where="")
COHORT_RETENTION_OBSERVED_SQL = _COHORT_TEMPLATE.format(
    pct=pct_sql("retained_users", "cohort_size"),
    where="WHERE CAST(cohort_month + to_months(month_number) AS DATE) <= DATE '2026-06-30'",
)

CHURN_BY_SUPPORT_CONTACT_SQL = f"""
WITH {LATEST_CTE.strip()},
t AS (SELECT DISTINCT user_id FROM support_tickets WHERE user_id IS NOT NULL),
lab AS (
    SELECT CASE WHEN t.user_id IS NOT NULL THEN 'Filed a ticket' ELSE 'Never contacted support' END AS segment,
           l.status
    FROM latest l LEFT JOIN t ON l.user_id = t.user_id
)
SELECT segment, count(*) AS users, count(*) FILTER (WHERE status = 'canceled') AS churned,
       {pct_sql("count(*) FILTER (WHERE status = 'canceled')", "count(*)")} AS churn_rate_pct
FROM lab GROUP BY 1
"""

_EARLY_TEMPLATE = """
WITH {latest},
u AS (SELECT DISTINCT user_id, signup_date FROM users),
e AS (SELECT DISTINCT event_id, user_id, event_timestamp FROM product_events),
c AS (
    SELECT u.user_id, count(e.event_id) AS n
    FROM u LEFT JOIN e ON e.user_id = u.user_id
       AND e.event_timestamp <= CAST(u.signup_date + 30 AS TIMESTAMP)
    GROUP BY 1
), tiered AS (
    SELECT user_id, CASE WHEN n >= 21 THEN '21+ events' WHEN n >= 6 THEN '6-20 events'
                         WHEN n >= 1 THEN '1-5 events' {zero} END AS engagement_tier
    FROM c
)
SELECT engagement_tier, count(*) AS users,
       {pct} AS churn_rate_pct
FROM tiered JOIN latest l ON tiered.user_id = l.user_id
WHERE engagement_tier IS NOT NULL
GROUP BY 1
"""

CHURN_BY_EARLY_ENGAGEMENT_SQL = _EARLY_TEMPLATE.format(
    latest=LATEST_CTE.strip(),
    zero="",
    pct=pct_sql("count(*) FILTER (WHERE l.status = 'canceled')", "count(*)"),
)
CHURN_BY_EARLY_ENGAGEMENT_ALL_SQL = _EARLY_TEMPLATE.format(
    latest=LATEST_CTE.strip(),
    zero="WHEN n = 0 THEN '0 events'",
    pct=pct_sql("count(*) FILTER (WHERE l.status = 'canceled')", "count(*)"),
)

ENGAGEMENT_TIERS_SQL = f"""
WITH {LATEST_CTE.strip()},
u AS (SELECT DISTINCT user_id FROM users),
c AS (
    SELECT u.user_id, count(DISTINCT e.event_id) AS n
    FROM u LEFT JOIN product_events e ON e.user_id = u.user_id GROUP BY 1
), tiered AS (
    SELECT user_id, CASE WHEN n = 0 THEN 'Ghost' WHEN n <= 20 THEN 'Light'
                         WHEN n <= 80 THEN 'Medium' ELSE 'Power' END AS engagement_tier
    FROM c
)
SELECT engagement_tier, count(*) AS users,
       {money_mean_sql("sum(l.mrr)", "count(l.mrr)")} AS avg_mrr,
       {pct_sql("count(*) FILTER (WHERE l.status = 'canceled')", "count(*)")} AS churn_rate_pct
FROM tiered JOIN latest l ON tiered.user_id = l.user_id
GROUP BY 1
"""

CHURN_FEATURES_SQL = f"""
WITH {LATEST_CTE.strip()},
u AS (SELECT DISTINCT user_id FROM users),
le AS (SELECT user_id, max(event_timestamp) AS last_ts FROM product_events GROUP BY 1),
tk AS (SELECT user_id, count(DISTINCT ticket_id) AS n FROM support_tickets GROUP BY 1)
SELECT u.user_id, p.plan_name, l.status,
       CAST(coalesce(date_sub('day', le.last_ts, TIMESTAMP '2026-07-01 00:00:00'), 999) AS BIGINT) AS days_since_last_login,
       CAST(coalesce(tk.n, 0) AS BIGINT) AS ticket_count
FROM u JOIN latest l ON u.user_id = l.user_id
       JOIN plans p ON l.plan_id = p.plan_id
       LEFT JOIN le ON u.user_id = le.user_id
       LEFT JOIN tk ON u.user_id = tk.user_id
"""

WIN_BACK_USERS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE user_id IS NOT NULL),
h AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(end_date) OVER w AS prev_end
    FROM s WINDOW w AS (PARTITION BY user_id ORDER BY start_date, subscription_id)
), wb AS (SELECT * FROM h WHERE prev_status = 'canceled')
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, count(*) AS win_backs,
       count(DISTINCT user_id) AS users, CAST(sum(mrr) AS DECIMAL(14,2)) AS won_back_mrr,
       {half_up_sql("sum(date_diff('day', prev_end, start_date))", "count(prev_end)", 1, 8)} AS avg_gap_days
FROM wb GROUP BY 1
"""

PLAN_TRANSITION_MATRIX_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM subscriptions WHERE user_id IS NOT NULL),
h AS (
    SELECT plan_id, mrr, lag(plan_id) OVER w AS prev_plan, lag(status) OVER w AS prev_status,
           lag(mrr) OVER w AS prev_mrr, lag(subscription_id) OVER w AS prev_id
    FROM s WINDOW w AS (PARTITION BY user_id ORDER BY start_date, subscription_id)
)
SELECT prev_plan AS from_plan_id, plan_id AS to_plan_id, count(*) AS moves,
       count(*) FILTER (WHERE prev_status = 'canceled') AS after_cancel,
       {half_up_sql(cents_sql("sum(mrr - prev_mrr)"), "100 * count(*)", 2, 14)} AS avg_mrr_change
FROM h WHERE prev_id IS NOT NULL GROUP BY 1, 2
"""

SUBSCRIPTION_HISTORY_CHECK_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
n AS (
    SELECT *, lead(subscription_id) OVER w AS next_id, lead(start_date) OVER w AS next_start
    FROM s WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY start_date, subscription_id)
)
SELECT subscription_id, user_id, 'end_before_start' AS issue FROM s WHERE end_date < start_date
UNION ALL SELECT subscription_id, user_id, 'canceled_without_end' FROM s WHERE status = 'canceled' AND end_date IS NULL
UNION ALL SELECT subscription_id, user_id, 'unknown_status' FROM s
    WHERE status IS NULL OR status NOT IN ('active', 'upgraded', 'downgraded', 'canceled')
UNION ALL SELECT subscription_id, user_id, 'unknown_plan' FROM s
    WHERE plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM plans)
UNION ALL SELECT subscription_id, user_id, 'reason_without_cancel' FROM s
    WHERE cancellation_reason IS NOT NULL AND status IS DISTINCT FROM 'canceled'
UNION ALL SELECT subscription_id, user_id, 'negative_mrr' FROM s WHERE mrr < 0
UNION ALL SELECT subscription_id, user_id, 'overlap' FROM n
    WHERE next_id IS NOT NULL AND (end_date IS NULL OR next_start < end_date)
UNION ALL SELECT subscription_id, user_id, 'open_not_last' FROM n
    WHERE next_id IS NOT NULL AND end_date IS NULL
"""

# Observed through 2026-06-30.
SUBSCRIBER_SURVIVAL_SQL = f"""
WITH s AS (
    SELECT user_id, min(start_date) AS started, arg_min(coalesce(plan_id, -1), (start_date, subscription_id)) AS plan_id,
           min(end_date) FILTER (WHERE status = '{CANCELED}') AS churn_date
    FROM subscriptions WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(start_date) <= DATE '2026-06-30'
), t AS (
    SELECT plan_name, coalesce(churn_date <= DATE '2026-06-30', false) AS gone,
           greatest(least(coalesce(churn_date, DATE '2026-06-30'), DATE '2026-06-30') - started, 0) AS tenure_days
    FROM s LEFT JOIN plans USING (plan_id)
), d AS (
    SELECT plan_name, tenure_days,
           (SELECT count(*) FROM t r WHERE r.plan_name IS NOT DISTINCT FROM t.plan_name
                AND r.tenure_days >= t.tenure_days) AS at_risk,
           count(*) AS churned
    FROM t WHERE gone GROUP BY ALL
)
SELECT *, (SELECT product(1 - e.churned / e.at_risk) FROM d e WHERE e.plan_name IS NOT DISTINCT FROM d.plan_name
               AND e.tenure_days <= d.tenure_days) AS survival
FROM d
"""
