"""Recurring revenue: current MRR, trends, movements, ARPU and mix.

Revenue is read only from ``subscriptions.mrr`` (plan prices are list
prices, yearly on annual plans).  A segment is valid on a date ``d`` when
``start_date <= d`` and ``end_date`` is NULL or after ``d``.

Point-in-time sums over many dates are computed without a range join:
each segment becomes a +mrr change where it starts and a -mrr change where
it ends, the changes are summed per day or month (a table bounded by the
calendar), and running totals over that small table give the value at
every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions.dates import month_from_index, month_index, month_start
from saaslens.functions.history import (
    distinct_segments,
    first_segments,
    is_canceled,
    latest_segments,
    with_previous_segment,
)
from saaslens.functions.rounding import cents, half_up_ratio, money_mean, money_pct, pct
from saaslens.functions.spine import month_index_spine, probe_spine
from saaslens.functions.sqltext import LATEST_CTE, cents_sql, half_up_sql, money_mean_sql, money_pct_sql, pct_sql
from saaslens.operators.engagement import distinct_users
from saaslens.sources.schemas import CANCELED

AMOUNT = "decimal(20,2)"
RETENTION_MONTHS = 18


def current_mrr(subscriptions: DataFrame) -> DataFrame:
    """Total MRR of latest segments that are not canceled (one row).

    The latest segment is chosen first and only then filtered.
    """
    latest = latest_segments(subscriptions, ("status", "mrr"))
    return latest.agg(F.sum(F.when(~F.col("is_canceled"), F.col("mrr"))).cast(AMOUNT).alias("total_mrr"))


def mrr_trend(subscriptions: DataFrame) -> DataFrame:
    """MRR of segments valid on one probe date per month, whatever their status.

    Probes run from the earliest to the latest segment start, one month
    apart (see :func:`saaslens.functions.spine.probe_spine`); months whose
    probe has no valid segment are absent.  This is not month-end MRR.
    """
    subs = distinct_segments(subscriptions, ["start_date", "end_date", "mrr"]).select("start_date", "end_date", "mrr")
    bounds = subs.agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi"))
    probes = probe_spine(bounds, "lo", "hi")
    valid = subs.where(F.col("end_date").isNull() | (F.col("end_date") > F.col("start_date")))
    changes = valid.select(
        F.explode(
            F.array(
                F.struct(F.col("start_date").alias("d"), F.col("mrr").alias("v"), F.lit(1).alias("c")),
                F.when(
                    F.col("end_date").isNotNull(),
                    F.struct(F.col("end_date").alias("d"), (-F.col("mrr")).alias("v"), F.lit(-1).alias("c")),
                ),
            )
        ).alias("x")
    ).where(F.col("x").isNotNull())
    daily = changes.groupBy(F.col("x.d").alias("d")).agg(F.sum("x.v").alias("v"), F.sum("x.c").alias("c"))
    timeline = daily.select("d", "v", "c", F.lit(0).alias("is_probe")).unionByName(
        probes.select(F.col("probe").alias("d"), F.lit(None).cast("decimal(20,2)").alias("v"), F.lit(0).cast("bigint").alias("c"), F.lit(1).alias("is_probe"))
    )
    # One row per change day or probe: bounded by the calendar span.
    w = Window.orderBy("d", "is_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = timeline.select(
        "d",
        "is_probe",
        F.coalesce(F.sum("v").over(w), F.lit(0)).alias("mrr"),
        F.coalesce(F.sum("c").over(w), F.lit(0)).alias("segments"),
    )
    return running.where((F.col("is_probe") == 1) & (F.col("segments") > 0)).select(
        month_start("d").alias("month"), F.col("mrr").cast(AMOUNT).alias("mrr")
    )


def month_changes(subs: DataFrame, *keys) -> DataFrame:
    """+mrr at the first month-end a segment is valid, -mrr after its last.

    A segment is valid at the last day of months ``month(start)`` through
    ``month(end) - 1`` (through the end of time when ``end_date`` is NULL).
    """
    ms = month_index("start_date")
    me = month_index("end_date")
    valid = subs.where(F.col("end_date").isNull() | (me > ms))
    return valid.select(
        *keys,
        F.explode(
            F.array(
                F.struct(ms.alias("m"), F.col("mrr").alias("v"), F.lit(1).alias("c")),
                F.when(
                    F.col("end_date").isNotNull(),
                    F.struct(me.alias("m"), (-F.col("mrr")).alias("v"), F.lit(-1).alias("c")),
                ),
            )
        ).alias("x"),
    ).where(F.col("x").isNotNull()).select(*keys, "x.m", "x.v", "x.c")


def mrr_month_end(subscriptions: DataFrame) -> DataFrame:
    """True month-end MRR, valid segments and distinct users for every month
    from the earliest to the latest segment start month."""
    subs = distinct_segments(subscriptions, ["user_id", "start_date", "end_date", "mrr"]).drop("subscription_id")
    bounds = subs.agg(month_index(F.min("start_date")).alias("lo"), month_index(F.max("start_date")).alias("hi"))
    spine = month_index_spine(bounds, "lo", "hi")
    changes = month_changes(subs, "user_id")
    monthly = changes.groupBy("m").agg(F.sum("v").alias("v"), F.sum("c").alias("c"))
    # Distinct users: per (user, month) net change, then per-user running
    # count; a user adds one when the count turns positive and removes one
    # when it returns to zero.  Rows per user are bounded by months.
    per_user = changes.where(F.col("user_id").isNotNull()).groupBy("user_id", "m").agg(F.sum("c").alias("c"))
    wu = Window.partitionBy("user_id").orderBy("m")
    running_u = F.sum("c").over(wu.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    flagged = per_user.select("user_id", "m", (running_u > 0).cast("int").alias("on"))
    user_moves = flagged.select(
        "m", (F.col("on") - F.coalesce(F.lag("on").over(wu), F.lit(0))).alias("u")
    ).groupBy("m").agg(F.sum("u").alias("u"))
    joined = spine.join(monthly, "m", "left").join(user_moves, "m", "left")
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    return joined.select(
        month_from_index(F.col("m")).alias("month"),
        F.coalesce(F.sum("v").over(w), F.lit(0)).cast(AMOUNT).alias("mrr"),
        F.coalesce(F.sum("c").over(w), F.lit(0)).cast("bigint").alias("active_segments"),
        F.coalesce(F.sum("u").over(w), F.lit(0)).cast("bigint").alias("active_users"),
    )


def revenue_cohort_retention(users: DataFrame, subscriptions: DataFrame, max_month: int = RETENTION_MONTHS) -> DataFrame:
    """Net revenue retention of monthly signup cohorts, months 0..``max_month``.

    ``cohort_mrr`` sums the cohort's segments valid at the last day of
    cohort month + ``month_number``; ``nrr_pct`` compares it with month 0.
    """
    people = distinct_users(users, ["user_id", "signup_date"]).select(
        "user_id", month_index("signup_date").alias("cohort")
    )
    subs = distinct_segments(
        subscriptions.where(F.col("user_id").isNotNull()), ["user_id", "start_date", "end_date", "mrr"]
    ).drop("subscription_id")
    changes = month_changes(subs.join(people, "user_id"), "cohort").groupBy("cohort", "m").agg(
        F.sum("v").alias("v")
    )
    grid = people.select("cohort").distinct().select(
        "cohort", F.explode(F.sequence(F.lit(0), F.lit(max_month))).alias("k")
    ).select("cohort", (F.col("cohort") + F.col("k")).alias("m"), "k")
    timeline = changes.select("cohort", "m", "v", F.lit(None).cast("int").alias("k")).unionByName(
        grid.select("cohort", "m", F.lit(None).cast("decimal(20,2)").alias("v"), "k")
    ).groupBy("cohort", "m").agg(F.sum("v").alias("v"), F.max("k").alias("k"))
    # Rows per cohort are bounded by the months of the span.
    wc = Window.partitionBy("cohort").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = timeline.select(
        "cohort", "k", F.coalesce(F.sum("v").over(wc), F.lit(0)).cast(AMOUNT).alias("cohort_mrr")
    ).where(F.col("k").isNotNull())
    base = F.max(F.when(F.col("k") == 0, F.col("cohort_mrr"))).over(Window.partitionBy("cohort"))
    out = running.select("*", base.cast(AMOUNT).alias("base_mrr"))
    return out.select(
        month_from_index(F.col("cohort")).alias("cohort_month"),
        F.col("k").cast("int").alias("month_number"),
        "cohort_mrr",
        "base_mrr",
        half_up_ratio(cents(F.col("cohort_mrr")) * 100, cents(F.col("base_mrr")), 1, 12).alias("nrr_pct"),
    )


def cohort_ltv(users: DataFrame, subscriptions: DataFrame, observed_through) -> DataFrame:
    """Cumulative revenue per user of each channel's monthly signup cohorts.

    A month's revenue is that of the segments valid on its last day. Months
    run from the signup month to the month of ``observed_through``.
    """
    last = month_index(F.lit(observed_through))
    people = distinct_users(users, ["user_id", "signup_date", "acquisition_channel"]).select(
        "user_id", "acquisition_channel", month_index("signup_date").alias("cohort")
    )
    subs = distinct_segments(
        subscriptions.where(F.col("user_id").isNotNull()), ["user_id", "start_date", "end_date", "mrr"]
    ).drop("subscription_id")
    # What started before the signup month counts from that month on.
    changes = month_changes(subs.join(people, "user_id"), "acquisition_channel", "cohort").select(
        "acquisition_channel", "cohort", F.greatest("m", "cohort").alias("m"), "v", F.lit(0).cast("bigint").alias("n")
    )
    grid = (
        people.groupBy("acquisition_channel", "cohort")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("cohort") <= last)
        .select(
            "acquisition_channel", "cohort", F.explode(F.sequence("cohort", last)).alias("m"),
            F.lit(0).cast(AMOUNT).alias("v"), "n",
        )
    )
    monthly = (
        changes.where(F.col("m") <= last)
        .unionByName(grid)
        .groupBy("acquisition_channel", "cohort", "m")
        .agg(F.sum("v").alias("v"), F.max("n").alias("cohort_size"))
    )
    # Rows per channel and cohort are bounded by the months of the span.
    so_far = Window.partitionBy("acquisition_channel", "cohort").orderBy("m")
    revenue = monthly.withColumn("revenue", F.sum("v").over(so_far).cast("decimal(22,2)"))
    total = revenue.withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(22,2)"))
    return total.select(
        "acquisition_channel",
        month_from_index("cohort").alias("cohort_month"),
        (F.col("m") - F.col("cohort")).alias("month_number"),
        "cohort_size",
        "cumulative_revenue",
        money_mean(F.col("cumulative_revenue"), F.col("cohort_size"), 22).alias("ltv"),
    )


def plan_upgrade_paths(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Days from signup to the first paid segment (step 0) and to each later rise in MRR, per channel.

    Steps are counted per user and start day, so that a long history isn't
    numbered row by row in one task. The median is exact: Spark keeps a count
    for each number of days, which the calendar bounds.
    """
    people = distinct_users(users, ["user_id", "signup_date", "acquisition_channel"])
    segments = distinct_segments(
        subscriptions.where(F.col("user_id").isNotNull()), ["subscription_id", "user_id", "start_date", "mrr"]
    )
    place = F.struct("start_date", "subscription_id")
    first_paid = segments.where(F.col("mrr") > 0).groupBy("user_id").agg(F.min(place).alias("first_paid"))
    # The first paid segment follows nothing or unpaid ones, so it is a rise too.
    rises = (
        with_previous_segment(segments, ("mrr",))
        .where(F.col("prev_mrr").isNull() | (F.col("mrr") > F.col("prev_mrr")))
        .join(first_paid, "user_id")
        .where(place >= F.col("first_paid"))
        .groupBy("user_id", "start_date")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )
    reached = F.sum("n").over(Window.partitionBy("user_id").orderBy("start_date")).cast("int")  # at most one row per day
    steps = (
        rises.withColumn("reached", reached)
        .join(people, "user_id")
        .select(
            "acquisition_channel",
            F.datediff("start_date", "signup_date").alias("days"),
            F.explode(F.sequence(F.col("reached") - F.col("n"), F.col("reached") - 1)).alias("step"),
        )
    )
    out = steps.groupBy("acquisition_channel", "step").agg(
        F.count(F.lit(1)).alias("users"), F.sum("days").alias("_days"), F.median("days").alias("_median")
    )
    return out.select(
        "acquisition_channel", "step", "users",
        half_up_ratio(F.col("_days"), F.col("users"), 1, 12).alias("avg_days"),
        F.col("_median").cast("decimal(12,1)").alias("median_days"),
    )


def new_mrr(subscriptions: DataFrame) -> DataFrame:
    """MRR of each user's first segment, by the month it starts."""
    first = first_segments(subscriptions, ("mrr",))
    return (
        first.groupBy(month_start("start_date").alias("month"))
        .agg(F.sum("mrr").cast(AMOUNT).alias("new_mrr"))
    )


def _history(subscriptions: DataFrame) -> DataFrame:
    return with_previous_segment(
        distinct_segments(subscriptions, ["subscription_id", "user_id", "start_date", "end_date", "status", "mrr"]),
        ("subscription_id", "mrr"),
    )


def expansion_contraction(subscriptions: DataFrame) -> DataFrame:
    """Monthly sums of MRR rises and falls between consecutive segments.

    Status and gaps are ignored: a return after cancellation compares with
    the canceled segment.  A month with only equal pairs has both NULL.
    """
    later = _history(subscriptions).where(F.col("prev_subscription_id").isNotNull())
    diff = F.col("mrr") - F.col("prev_mrr")
    return (
        later.groupBy(month_start("start_date").alias("month"))
        .agg(
            F.sum(F.when(diff > 0, diff)).cast("decimal(21,2)").alias("expansion_mrr"),
            F.sum(F.when(diff < 0, diff)).cast("decimal(21,2)").alias("contraction_mrr"),
        )
    )


def churned_mrr(subscriptions: DataFrame, dated_by: str = "start_date") -> DataFrame:
    """MRR of every canceled segment, as a positive amount per month.

    ``dated_by='start_date'`` follows the historical report; ``'end_date'``
    dates the loss when it happens (NULL month for a missing end).
    """
    if dated_by not in ("start_date", "end_date"):
        raise ValueError("dated_by must be 'start_date' or 'end_date'")
    canceled = distinct_segments(subscriptions.where(is_canceled("status")), [dated_by, "mrr"])
    return (
        canceled.groupBy(month_start(dated_by).alias("month"))
        .agg(F.sum("mrr").cast(AMOUNT).alias("churned_mrr"))
    )


def mrr_waterfall(subscriptions: DataFrame) -> DataFrame:
    """Monthly MRR movements in long form: New, Expansion, Contraction, Churned.

    One window pass over the history yields up to two movements per segment:
    its start (New for a first segment, else the difference with the previous
    one) and, for a canceled segment, a negative Churned amount at its end.
    """
    hist = _history(subscriptions)
    diff = (F.col("mrr") - F.col("prev_mrr")).cast("decimal(21,2)")
    start_month = month_start("start_date")
    first = F.col("prev_subscription_id").isNull()

    def move(month, kind, amount):
        return F.struct(month.alias("month"), F.lit(kind).alias("mrr_type"), amount.cast("decimal(21,2)").alias("amount"))

    moves = F.array(
        F.when(first, move(start_month, "New", F.col("mrr"))),
        F.when(~first & (diff > 0), move(start_month, "Expansion", diff)),
        F.when(~first & (diff < 0), move(start_month, "Contraction", diff)),
        F.when(is_canceled("status"), move(month_start("end_date"), "Churned", -F.col("mrr"))),
    )
    return (
        hist.select(F.explode(moves).alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy(F.col("x.month").alias("month"), F.col("x.mrr_type").alias("mrr_type"))
        .agg(F.sum("x.amount").cast("decimal(21,2)").alias("amount"))
    )


def _current_paying(subscriptions: DataFrame, fields=("status", "mrr", "plan_id")) -> DataFrame:
    return latest_segments(subscriptions, fields).where(~F.col("is_canceled"))


def arpu_by_plan(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Mean MRR of current non-canceled users per plan tier (free included)."""
    kept = _current_paying(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id")
    out = kept.groupBy("plan_name").agg(F.sum("mrr").alias("_s"), F.count("mrr").alias("_n"))
    return out.select("plan_name", money_mean(F.col("_s"), F.col("_n"), 14).alias("arpu"))


def arpu_by_channel(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Mean MRR and count of current non-canceled users per channel."""
    people = distinct_users(users, ["user_id", "acquisition_channel"])
    kept = _current_paying(subscriptions, ("status", "mrr")).join(people, "user_id")
    out = kept.groupBy("acquisition_channel").agg(
        F.sum("mrr").alias("_s"), F.count("mrr").alias("_n"), F.count(F.lit(1)).alias("users")
    )
    return out.select(
        "acquisition_channel", money_mean(F.col("_s"), F.col("_n"), 14).alias("arpu"), "users"
    )


def mrr_by_channel(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Current MRR per acquisition channel."""
    people = distinct_users(users, ["user_id", "acquisition_channel"])
    kept = _current_paying(subscriptions, ("status", "mrr")).join(people, "user_id")
    return kept.groupBy("acquisition_channel").agg(F.sum("mrr").cast(AMOUNT).alias("active_mrr"))


def plan_concentration(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Current non-canceled users and MRR per tier, with shares of each."""
    kept = _current_paying(subscriptions).join(plans.select("plan_id", "plan_name"), "plan_id")
    out = kept.groupBy("plan_name").agg(F.count(F.lit(1)).alias("users"), F.sum("mrr").alias("active_mrr"))
    everything = Window.partitionBy()  # one row per plan name
    return out.select(
        "plan_name",
        "users",
        pct(F.col("users"), F.sum("users").over(everything)).alias("pct_of_users"),
        F.col("active_mrr").cast(AMOUNT).alias("active_mrr"),
        money_pct(F.col("active_mrr"), F.sum("active_mrr").over(everything)).alias("pct_of_revenue"),
    )


def billing_cycle_mix(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Active MRR, revenue share, users and churn per billing cycle.

    Segments on unknown plans are dropped *before* the latest segment is
    chosen.
    """
    on_plan = subscriptions.join(plans.select("plan_id", "billing_cycle"), "plan_id")
    latest = latest_segments(on_plan, ("status", "mrr", "billing_cycle"))
    out = latest.groupBy("billing_cycle").agg(
        F.sum(F.when(~F.col("is_canceled"), F.col("mrr"))).alias("active_mrr"),
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_canceled")).alias("_churned"),
    )
    everything = Window.partitionBy()  # one row per billing cycle
    return out.select(
        "billing_cycle",
        F.col("active_mrr").cast(AMOUNT).alias("active_mrr"),
        money_pct(F.col("active_mrr"), F.sum("active_mrr").over(everything)).alias("pct_of_revenue"),
        "users",
        pct(F.col("_churned"), F.col("users")).alias("churn_rate_pct"),
    )


def growth_levers(users: DataFrame, subscriptions: DataFrame, as_of, days: int = 90) -> DataFrame:
    """One-row scorecard: signups in the ``days`` before ``as_of`` (later
    signups included), overall churn and ARPU of non-canceled users."""
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    signups = users.where(F.col("signup_date") >= since).agg(F.count_distinct("user_id")).scalar()
    latest = latest_segments(subscriptions, ("status", "mrr"))
    agg = latest.agg(
        F.count_if(F.col("is_canceled")).alias("_churned"),
        F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(~F.col("is_canceled"), F.col("mrr"))).alias("_s"),
        F.count(F.when(~F.col("is_canceled"), F.col("mrr"))).alias("_n"),
    )
    return agg.select(
        signups.alias("signups_last_90d"),
        pct(F.col("_churned"), F.col("_all")).alias("overall_churn_pct"),
        money_mean(F.col("_s"), F.col("_n"), 14).alias("arpu"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL statements (tables as views of the same names).

_NOT_CANCELED = f"status IS DISTINCT FROM '{CANCELED}'"

CURRENT_MRR_SQL = f"""
WITH {LATEST_CTE.strip()}
SELECT CAST(sum(mrr) FILTER (WHERE {_NOT_CANCELED}) AS DECIMAL(20,2)) AS total_mrr FROM latest
"""

MRR_TREND_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
b AS (SELECT min(start_date) AS lo, max(start_date) AS hi FROM s),
probes AS (
    SELECT CAST(p AS DATE) AS probe
    FROM b, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) t(p)
)
SELECT CAST(date_trunc('month', probe) AS DATE) AS month, CAST(sum(s.mrr) AS DECIMAL(20,2)) AS mrr
FROM probes JOIN s ON s.start_date <= probe AND (s.end_date IS NULL OR s.end_date > probe)
GROUP BY 1
"""

MRR_MONTH_END_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
b AS (SELECT CAST(date_trunc('month', min(start_date)) AS DATE) AS lo,
             CAST(date_trunc('month', max(start_date)) AS DATE) AS hi FROM s),
months AS (
    SELECT CAST(m AS DATE) AS month, CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
    FROM b, unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) t(m)
)
SELECT month, CAST(coalesce(sum(s.mrr), 0) AS DECIMAL(20,2)) AS mrr,
       count(s.subscription_id) AS active_segments, count(DISTINCT s.user_id) AS active_users
FROM months LEFT JOIN s ON s.start_date <= months.d AND (s.end_date IS NULL OR s.end_date > months.d)
GROUP BY 1
"""

REVENUE_COHORT_RETENTION_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM users),
s AS (SELECT DISTINCT * FROM subscriptions WHERE user_id IS NOT NULL),
cells AS (
    SELECT c.cohort_month, CAST(k AS INTEGER) AS month_number,
           CAST(last_day(CAST(c.cohort_month + to_months(CAST(k AS INTEGER)) AS DATE)) AS DATE) AS d
    FROM (SELECT DISTINCT cohort_month FROM u) c, range(0, 19) t(k)
), v AS (
    SELECT cells.cohort_month, cells.month_number,
           CAST(coalesce(sum(s.mrr), 0) AS DECIMAL(20,2)) AS cohort_mrr
    FROM cells LEFT JOIN (u JOIN s ON u.user_id = s.user_id)
      ON u.cohort_month = cells.cohort_month AND s.start_date <= cells.d
     AND (s.end_date IS NULL OR s.end_date > cells.d)
    GROUP BY 1, 2
), b AS (SELECT cohort_month, cohort_mrr AS base_mrr FROM v WHERE month_number = 0)
SELECT v.cohort_month, v.month_number, v.cohort_mrr, b.base_mrr,
       {half_up_sql("100 * " + cents_sql("v.cohort_mrr"), cents_sql("b.base_mrr"), 1, 12)} AS nrr_pct
FROM v JOIN b USING (cohort_month)
"""

NEW_MRR_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions),
f AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date, subscription_id) AS rn FROM s
)
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, CAST(sum(mrr) AS DECIMAL(20,2)) AS new_mrr
FROM f WHERE rn = 1 GROUP BY 1
"""

_HISTORY_CTE = """
s AS (SELECT DISTINCT * FROM subscriptions),
h AS (
    SELECT *, lag(mrr) OVER w AS prev_mrr, lag(subscription_id) OVER w AS prev_id
    FROM s WINDOW w AS (PARTITION BY user_id ORDER BY start_date, subscription_id)
)"""

EXPANSION_CONTRACTION_SQL = f"""
WITH {_HISTORY_CTE.strip()}
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month,
       CAST(sum(mrr - prev_mrr) FILTER (WHERE mrr - prev_mrr > 0) AS DECIMAL(21,2)) AS expansion_mrr,
       CAST(sum(mrr - prev_mrr) FILTER (WHERE mrr - prev_mrr < 0) AS DECIMAL(21,2)) AS contraction_mrr
FROM h WHERE prev_id IS NOT NULL GROUP BY 1
"""

CHURNED_MRR_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, CAST(sum(mrr) AS DECIMAL(20,2)) AS churned_mrr
FROM (SELECT DISTINCT * FROM subscriptions WHERE status = 'canceled') GROUP BY 1
"""

CHURNED_MRR_AT_END_SQL = """
SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, CAST(sum(mrr) AS DECIMAL(20,2)) AS churned_mrr
FROM (SELECT DISTINCT * FROM subscriptions WHERE status = 'canceled') GROUP BY 1
"""

MRR_WATERFALL_SQL = f"""
WITH {_HISTORY_CTE.strip()},
moves AS (
    SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, 'New' AS mrr_type,
           CAST(mrr AS DECIMAL(21,2)) AS amount FROM h WHERE prev_id IS NULL
    UNION ALL
    SELECT CAST(date_trunc('month', start_date) AS DATE), 'Expansion', mrr - prev_mrr
    FROM h WHERE prev_id IS NOT NULL AND mrr - prev_mrr > 0
    UNION ALL
    SELECT CAST(date_trunc('month', start_date) AS DATE), 'Contraction', mrr - prev_mrr
    FROM h WHERE prev_id IS NOT NULL AND mrr - prev_mrr < 0
    UNION ALL
    SELECT CAST(date_trunc('month', end_date) AS DATE), 'Churned', -mrr FROM h WHERE status = 'canceled'
)
SELECT month, mrr_type, CAST(sum(amount) AS DECIMAL(21,2)) AS amount FROM moves GROUP BY 1, 2
"""

ARPU_BY_PLAN_SQL = f"""
WITH {LATEST_CTE.strip()}
SELECT p.plan_name, {money_mean_sql("sum(l.mrr)", "count(l.mrr)")} AS arpu
FROM latest l JOIN plans p ON l.plan_id = p.plan_id
WHERE l.{_NOT_CANCELED}
GROUP BY 1
"""

ARPU_BY_CHANNEL_SQL = f"""
WITH {LATEST_CTE.strip()},
u AS (SELECT DISTINCT user_id, acquisition_channel FROM users)
SELECT u.acquisition_channel, {money_mean_sql("sum(l.mrr)", "count(l.mrr)")} AS arpu, count(*) AS users
FROM latest l JOIN u ON l.user_id = u.user_id
WHERE l.{_NOT_CANCELED}
GROUP BY 1
"""

MRR_BY_CHANNEL_SQL = f"""
WITH {LATEST_CTE.strip()},
u AS (SELECT DISTINCT user_id, acquisition_channel FROM users)
SELECT u.acquisition_channel, CAST(sum(l.mrr) AS DECIMAL(20,2)) AS active_mrr
FROM latest l JOIN u ON l.user_id = u.user_id
WHERE l.{_NOT_CANCELED}
GROUP BY 1
"""

PLAN_CONCENTRATION_SQL = f"""
WITH {LATEST_CTE.strip()},
k AS (SELECT p.plan_name, l.mrr FROM latest l JOIN plans p ON l.plan_id = p.plan_id WHERE l.{_NOT_CANCELED}),
g AS (SELECT plan_name, count(*) AS users, sum(mrr) AS active_mrr FROM k GROUP BY 1)
SELECT plan_name, users,
       {pct_sql("users", "(SELECT count(*) FROM k)")} AS pct_of_users,
       CAST(active_mrr AS DECIMAL(20,2)) AS active_mrr,
       {money_pct_sql("active_mrr", "(SELECT sum(mrr) FROM k)")} AS pct_of_revenue
FROM g
"""

BILLING_CYCLE_MIX_SQL = f"""
WITH s AS (
    SELECT DISTINCT s.*, p.billing_cycle FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_date DESC, subscription_id DESC) AS rn
        FROM s) WHERE rn = 1
), g AS (
    SELECT billing_cycle, sum(mrr) FILTER (WHERE {_NOT_CANCELED}) AS active_mrr, count(*) AS users,
           count(*) FILTER (WHERE status = 'canceled') AS churned
    FROM latest GROUP BY 1
)
SELECT billing_cycle, CAST(active_mrr AS DECIMAL(20,2)) AS active_mrr,
       {money_pct_sql("active_mrr", "(SELECT sum(active_mrr) FROM g)")} AS pct_of_revenue,
       users, {pct_sql("churned", "users")} AS churn_rate_pct
FROM g
"""

GROWTH_LEVERS_SQL = f"""
WITH {LATEST_CTE.strip()}
SELECT (SELECT count(DISTINCT user_id) FROM users WHERE signup_date >= DATE '2026-07-01' - 90) AS signups_last_90d,
       {pct_sql("count(*) FILTER (WHERE status = 'canceled')", "count(*)")} AS overall_churn_pct,
       {money_mean_sql(f"sum(mrr) FILTER (WHERE {_NOT_CANCELED})", f"count(mrr) FILTER (WHERE {_NOT_CANCELED})")} AS arpu
FROM latest
"""

# Observed through 2026-06-30.
COHORT_LTV_SQL = f"""
WITH u AS (
    SELECT DISTINCT user_id, acquisition_channel, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM users
), cells AS (
    SELECT acquisition_channel, cohort_month, k AS month_number, count(*) AS cohort_size,
           last_day(cohort_month + to_months(CAST(k AS INTEGER))) AS month_end
    FROM u, range(0, 1200) r(k)
    WHERE cohort_month + to_months(CAST(k AS INTEGER)) <= DATE '2026-06-30' GROUP BY ALL
), s AS (
    SELECT DISTINCT subscription_id, acquisition_channel, cohort_month, start_date, end_date, mrr
    FROM subscriptions JOIN u USING (user_id)
), monthly AS (
    SELECT c.*, coalesce((SELECT sum(mrr) FROM s
        WHERE s.acquisition_channel IS NOT DISTINCT FROM c.acquisition_channel AND s.cohort_month = c.cohort_month
          AND start_date <= month_end AND (end_date IS NULL OR end_date > month_end)), 0) AS revenue
    FROM cells c
), total AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY acquisition_channel, cohort_month ORDER BY month_number)
                   AS DECIMAL(22,2)) AS cumulative_revenue
    FROM monthly
)
SELECT acquisition_channel, cohort_month, month_number, cohort_size, cumulative_revenue,
       {money_mean_sql("cumulative_revenue", "cohort_size", 22)} AS ltv
FROM total
"""

PLAN_UPGRADE_PATHS_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, acquisition_channel, signup_date FROM users),
s AS (
    SELECT *, lag(mrr) OVER w AS previous, row_number() OVER w AS i
    FROM (SELECT DISTINCT subscription_id, user_id, start_date, mrr FROM subscriptions WHERE user_id IS NOT NULL)
    WINDOW w AS (PARTITION BY user_id ORDER BY start_date, subscription_id)
), paid AS (SELECT user_id, min(i) AS first_i FROM s WHERE mrr > 0 GROUP BY 1),
steps AS (
    SELECT acquisition_channel, start_date - signup_date AS days,
           row_number() OVER (PARTITION BY user_id ORDER BY i) - 1 AS step
    FROM s JOIN paid USING (user_id) JOIN u USING (user_id)
    WHERE i = first_i OR (i > first_i AND mrr > previous)
)
SELECT acquisition_channel, step, count(*) AS users, {half_up_sql("sum(days)", "count(*)", 1, 12)} AS avg_days,
       CAST(median(days) AS DECIMAL(12,1)) AS median_days
FROM steps GROUP BY 1, 2
"""
