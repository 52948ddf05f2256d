"""Engagement: ghosts, activation, active users, feature use and sessions.

Events may be redelivered as exact copies, so counts are of distinct
``event_id``.  Per-user facts are reduced with hash aggregates (partial
aggregation map-side) *before* any join, so the heavy integration account
never concentrates its raw rows in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saaslens.functions.dates import (
    cutoff_after,
    hour_start,
    micros_between,
    month_from_index,
    month_index,
    month_start,
    week_start,
)
from saaslens.functions.history import latest_segments
from saaslens.functions.rounding import half_up_ratio, pct
from saaslens.functions.spread import LEAST_ROWS, pieces, spread, spread_in_order
from saaslens.functions.sqltext import LATEST_CTE, half_up_sql, pct_sql
from saaslens.sources.store import TableStore

ACTIVATION_EVENTS = ("create_project", "invite_teammate")
ACTIVATION_DAYS = 14
SESSION_GAP_MINUTES = 30
#: Most events of a user that go to one task: a fifth of the rows that are worth a task of their own.
BUSY_EVENTS = LEAST_ROWS // 5
USAGE_MONTHS = 18
#: Mark of the id column in a table without copies; Parquet files keep it.
ONCE = "once"


def distinct_events(product_events: DataFrame, columns=None) -> DataFrame:
    """One row per event_id.

    Redelivered copies are identical rows, so a plain ``distinct`` over any
    columns that include the id leaves one row per event.  It runs as a
    hash aggregate on the columns themselves, where a keyed
    ``dropDuplicates`` would need a sort-based ``first()`` for text.  Events
    are dealt out by id first, so a task's memory doesn't grow with the table.
    A table that :func:`store_distinct_events` made is taken as it is.
    """
    cols = columns or product_events.columns
    if "event_id" not in cols:
        cols = ["event_id", *cols]
    rows = product_events.select(*cols)
    return rows if rows.schema["event_id"].metadata.get(ONCE) else spread(rows, "event_id").distinct()


def store_distinct_events(store: TableStore, product_events: DataFrame, name: str) -> None:
    """Store one row per event, for many analyses that would each remove the copies again.

    A file holds a range of users, so counts per user combine before a shuffle.
    """
    rows = spread_in_order(product_events, "user_id", "event_timestamp", "event_id").distinct()
    store.write(rows.withMetadata("event_id", {ONCE: True}), name)


def distinct_users(users: DataFrame, columns=None) -> DataFrame:
    """One row per user_id (repeated rows are identical, see distinct_events)."""
    cols = columns or users.columns
    if "user_id" not in cols:
        cols = ["user_id", *cols]
    return users.select(*cols).distinct()


def activation_flags(
    users: DataFrame,
    product_events: DataFrame,
    required=ACTIVATION_EVENTS,
    days: int = ACTIVATION_DAYS,
) -> DataFrame:
    """Per distinct user: ``active`` (any event ever) and ``activated``.

    Activated means at least one event of every required type at or before
    midnight starting ``signup_date + days``; there is no lower bound.  The
    earliest timestamp per (user, required type) is reduced before the join:
    one row per user reaches the join however many events the user has.
    """
    firsts = [
        F.min(F.when(F.col("event_type") == F.lit(t), F.col("event_timestamp"))).alias(f"_first_{i}")
        for i, t in enumerate(required)
    ]
    per_user = (
        product_events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.lit(True).alias("_any"), *firsts)
    )
    people = distinct_users(users, ["user_id", "acquisition_channel", "company_size", "signup_date"])
    joined = people.join(per_user, "user_id", "left")
    cutoff = cutoff_after(F.col("signup_date"), days)
    activated = F.lit(True)
    for i in range(len(required)):
        activated = activated & F.coalesce(F.col(f"_first_{i}") <= cutoff, F.lit(False))
    return joined.select(
        "user_id",
        "acquisition_channel",
        "company_size",
        "signup_date",
        F.coalesce(F.col("_any"), F.lit(False)).alias("active"),
        activated.alias("activated"),
    )


def ghost_rate(users: DataFrame, product_events: DataFrame) -> DataFrame:
    """Share of users with no product event at all, per acquisition channel."""
    flags = activation_flags(users, product_events)
    out = flags.groupBy("acquisition_channel").agg(
        F.count_if(~F.col("active")).alias("ghost_users"), F.count("user_id").alias("total_users")
    )
    return out.withColumn("ghost_pct", pct(F.col("ghost_users"), F.col("total_users")))


def activation_rate(
    users: DataFrame,
    product_events: DataFrame,
    required=ACTIVATION_EVENTS,
    days: int = ACTIVATION_DAYS,
) -> DataFrame:
    """Share of all users activated within ``days`` of signup, per channel and size."""
    flags = activation_flags(users, product_events, required, days)
    out = flags.groupBy("acquisition_channel", "company_size").agg(
        F.count("user_id").alias("total_users"), F.count_if(F.col("activated")).alias("activated_users")
    )
    return out.withColumn(
        "activation_rate_pct", pct(F.col("activated_users"), F.col("total_users"))
    )


def activation_summary(users: DataFrame, product_events: DataFrame) -> DataFrame:
    """Ghost share and activation rate over the whole user base, one row."""
    flags = activation_flags(users, product_events)
    out = flags.agg(
        F.count("user_id").alias("total_users"),
        F.count_if(~F.col("active")).alias("_ghosts"),
        F.count_if(F.col("activated")).alias("_activated"),
    )
    return out.select(
        "total_users",
        pct(F.col("_ghosts"), F.col("total_users")).alias("ghost_pct"),
        pct(F.col("_activated"), F.col("total_users")).alias("activation_rate_pct"),
    )


def activation_by_cohort(users: DataFrame, product_events: DataFrame) -> DataFrame:
    """Activation and ghost counts per monthly signup cohort."""
    flags = activation_flags(users, product_events)
    out = flags.groupBy(month_start("signup_date").alias("cohort_month")).agg(
        F.count("user_id").alias("users"),
        F.count_if(F.col("activated")).alias("activated_users"),
        F.count_if(~F.col("active")).alias("ghost_users"),
    )
    return out.withColumn("activation_rate_pct", pct(F.col("activated_users"), F.col("users")))


def event_frequency(product_events: DataFrame) -> DataFrame:
    """Distinct events per event type, as stored."""
    return (
        distinct_events(product_events, ["event_id", "event_type"])
        .groupBy("event_type")
        .agg(F.count("event_id").alias("events"))
    )


def feature_usage_by_plan(
    product_events: DataFrame,
    subscriptions: DataFrame,
    plans: DataFrame,
    integration_type: str = "use_integration",
    export_type: str = "export_report",
) -> DataFrame:
    """Integration and export events credited to each user's current tier.

    All of a user's events count, at any time, toward the plan of the latest
    segment, canceled or not.  Plans is a fixed catalogue, so it is broadcast.
    """
    ev = distinct_events(product_events, ["event_id", "user_id", "event_type"]).where(
        F.col("user_id").isNotNull()
    )
    per_user = ev.groupBy("user_id").agg(
        F.count_if(F.col("event_type") == integration_type).alias("integration_events"),
        F.count_if(F.col("event_type") == export_type).alias("export_events"),
    )
    latest = latest_segments(subscriptions, ("plan_id",)).where(F.col("user_id").isNotNull())
    tiers = latest.join(plans.select("plan_id", "plan_name"), "plan_id")
    return (
        per_user.join(tiers, "user_id")
        .groupBy("plan_name")
        .agg(
            F.sum("integration_events").alias("integration_events"),
            F.sum("export_events").alias("export_events"),
        )
    )


def monthly_active_users(product_events: DataFrame) -> DataFrame:
    """Exact distinct users with any event per calendar month."""
    return (
        product_events.groupBy(month_start("event_timestamp").alias("month"))
        .agg(F.count_distinct("user_id").alias("mau"))
    )


def weekly_active_users(product_events: DataFrame) -> DataFrame:
    """Exact distinct users with any event per Monday-based week."""
    return (
        product_events.groupBy(week_start("event_timestamp").alias("week"))
        .agg(F.count_distinct("user_id").alias("wau"))
    )


def daily_active_users(product_events: DataFrame) -> DataFrame:
    """Distinct active users per day, with their share of the month's active users.

    Each user's days of a month are gathered as the bits of one number. The
    first of them also counts the user for the month. Days with unknown users
    only have none.
    """
    active = F.filter(F.sequence(F.lit(1), F.lit(31)), lambda day: F.getbit(F.col("_days"), day - 1) == 1)
    days = (
        product_events.select("user_id", F.to_date("event_timestamp").alias("activity_date"))
        .groupBy("user_id", month_start("activity_date").alias("_month"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth("activity_date") - 1)).alias("_days"))
        .select("user_id", "_month", F.posexplode(active).alias("_i", "_day"))
    )
    daily = days.groupBy("_month", F.date_add("_month", F.col("_day") - 1).alias("activity_date")).agg(
        F.count("user_id").alias("dau"), F.count(F.when(F.col("_i") == 0, F.col("user_id"))).alias("_first")
    )
    mau = F.sum("_first").over(Window.partitionBy("_month"))  # one row per day
    return daily.withColumn("mau", mau).select(
        "activity_date", "dau", "mau", pct(F.col("dau"), F.col("mau")).alias("stickiness_pct")
    )


def approx_monthly_active_users(product_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of monthly active users (relative std. error ``rsd``).

    Sketches merge map-side, so no per-user state is shuffled; repeated rows
    do not change a sketch.
    """
    return (
        product_events.where(F.col("user_id").isNotNull())
        .groupBy(month_start("event_timestamp").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("mau_estimate"))
    )


def top_users_by_events(product_events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most distinct events, with their share of all events.

    The ranking is a top-k (per-partition top ``n``, then a merge); the grand
    total is a scalar subquery over the per-user counts.
    """
    per_user = distinct_events(product_events, ["event_id", "user_id"]).groupBy("user_id").agg(F.count("event_id").alias("events"))
    total = per_user.agg(F.sum("events")).scalar()
    top = (
        per_user.where(F.col("user_id").isNotNull())
        .orderBy(F.desc("events"), F.asc("user_id"))
        .limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("user_id")))  # n rows
    # The total is bound to a column once: the rounding refers to it several times.
    return top.withColumn("_total", total).select(
        rank.cast("int").alias("user_rank"),
        "user_id",
        "events",
        half_up_ratio(F.col("events") * 100, F.col("_total"), 2, 5).alias("pct_of_events"),
    )


def feature_adoption(users: DataFrame, product_events: DataFrame) -> DataFrame:
    """Per event type: adopting users, events, events per adopter, adoption share.

    Events are first reduced to (user, type) counts, so the semi-join against
    known users sees at most one row per user and type.
    """
    per_pair = (
        distinct_events(product_events, ["event_id", "user_id", "event_type"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_type")
        .agg(F.count("event_id").alias("n"))
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    kept = per_pair.join(known, "user_id", "left_semi")
    total_users = users.agg(F.count_distinct("user_id")).scalar()
    out = kept.groupBy("event_type").agg(F.count("user_id").alias("adopters"), F.sum("n").alias("events"))
    out = out.withColumn("_total_users", total_users)  # bound once, referred to several times
    return out.select(
        "event_type",
        "adopters",
        "events",
        half_up_ratio(F.col("events"), F.col("adopters"), 2, 12).alias("events_per_adopter"),
        pct(F.col("adopters"), F.col("_total_users")).alias("adoption_pct"),
    )


def event_sessions(product_events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Split each user's events into sessions broken by more than ``gap_minutes``.

    Events are dealt out by user, where copies meet too, and leave that task
    as whole sessions. Only users with more than ``BUSY_EVENTS`` events, such
    as an integration account, are too much for one task: theirs are dealt
    out by user and hour, and the parts of sessions found there, whose number
    the calendar bounds, are joined across hours.
    """
    gap_us = gap_minutes * 60 * 1_000_000

    def starts(previous_end, start):
        return F.when(micros_between(previous_end, start) <= gap_us, 0).otherwise(1)

    def runs(events, *keys):
        in_order = Window.partitionBy(*keys).orderBy("event_timestamp", "event_id")
        event = F.struct("event_timestamp", "event_id", "event_type")
        previous = F.lag(event).over(in_order.orderBy("event_timestamp", "event_id", "event_type"))
        return (
            events.withColumn("_copy", previous.eqNullSafe(event))
            .where(~F.col("_copy"))
            .withColumn("_new", starts(F.lag("event_timestamp").over(in_order), F.col("event_timestamp")))
            .withColumn("_run", F.sum("_new").over(in_order))
            .groupBy(*keys, "_run")
            .agg(
                F.min("event_timestamp").alias("_start"),
                F.max("event_timestamp").alias("_end"),
                F.count(F.lit(1)).alias("_events"),
                F.collect_set("event_type").alias("_types"),
            )
        )

    known = product_events.where(F.col("user_id").isNotNull()).select("event_id", "user_id", "event_timestamp", "event_type")
    is_busy = F.col("count") > BUSY_EVENTS
    total, busy_total, busy = (
        known.groupBy("user_id").count()
        .agg(F.sum("count"), F.sum(F.when(is_busy, F.col("count"))), F.collect_list(F.when(is_busy, F.col("user_id"))))
        .first()
    )
    sessions = runs(known.where(~F.col("user_id").isin(busy)).repartition(pieces(total or 0), "user_id"), "user_id").select(
        "user_id",
        F.col("_start").alias("session_start"),
        F.col("_end").alias("session_end"),
        F.col("_events").alias("events"),
        F.size("_types").cast("bigint").alias("distinct_event_types"),
    )
    if not busy:
        return sessions
    n = pieces(busy_total)
    by_hour = known.where(F.col("user_id").isin(busy)).withColumn("_hour", hour_start("event_timestamp"))
    in_user = Window.partitionBy("user_id").orderBy("_start")
    return sessions.unionByName(
        runs(by_hour.repartition(n, "user_id", "_hour"), "user_id", "_hour")
        .repartition(n, "user_id")
        .withColumn("_new", starts(F.lag("_end").over(in_user), F.col("_start")))
        .withColumn("_session", F.sum("_new").over(in_user))
        .select("*", F.posexplode_outer("_types").alias("_i", "_type"))
        .groupBy("user_id", "_session")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum(F.when(F.coalesce("_i", F.lit(0)) == 0, F.col("_events"))).alias("events"),
            F.count_distinct("_type").alias("distinct_event_types"),
        )
        .drop("_session")
    )


def activation_gap_users(users: DataFrame, product_events: DataFrame) -> DataFrame:
    """Users with some event but never both activation events, for an onboarding email.

    Events count at any time; a user without any event is a ghost and not listed.
    """
    create, invite = ACTIVATION_EVENTS
    used = (
        distinct_events(product_events, ["event_id", "user_id", "event_type", "event_timestamp"])
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.max(F.col("event_type") == create), F.lit(False)).alias("did_create"),
            F.coalesce(F.max(F.col("event_type") == invite), F.lit(False)).alias("did_invite"),
            F.count(F.lit(1)).alias("events"),
            F.max("event_timestamp").alias("last_event_at"),
        )
        .where(~(F.col("did_create") & F.col("did_invite")))
    )
    return distinct_users(users, ["user_id", "signup_date", "email"]).join(used, "user_id").select(
        "user_id", month_start("signup_date").alias("cohort_month"), "email",
        "did_create", "did_invite", "events", "last_event_at",
    )


def usage_retention(users: DataFrame, product_events: DataFrame, observed_through, max_month: int = USAGE_MONTHS) -> DataFrame:
    """Share of each monthly signup cohort with an event 0..``max_month`` months after signup.

    Months that start after ``observed_through`` are left out. A user can be
    missing in one month and back in a later one, so the share may rise.
    """
    people = distinct_users(users, ["user_id", "signup_date"]).select("user_id", month_index("signup_date").alias("cohort"))
    months = (
        product_events.where(F.col("user_id").isNotNull())
        .select("user_id", month_index("event_timestamp").alias("m"))
        .distinct()
    )
    active = (
        months.join(people, "user_id")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    grid = (
        people.groupBy("cohort")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_month))).alias("month_number"))
        .where(F.col("cohort") + F.col("month_number") <= month_index(F.lit(observed_through)))
    )
    cells = grid.join(active, ["cohort", "month_number"], "left").fillna(0, ["active_users"])
    return cells.select(
        month_from_index("cohort").alias("cohort_month"), "month_number", "cohort_size", "active_users",
        pct(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"),
    )


# ---------------------------------------------------------------------------
# The same results as plain SQL statements (tables as views of the same names).

_FLAGS_CTE = """
u AS (SELECT DISTINCT user_id, acquisition_channel, company_size, signup_date FROM users),
pe AS (
    SELECT user_id,
           min(event_timestamp) FILTER (WHERE event_type = 'create_project') AS cp,
           min(event_timestamp) FILTER (WHERE event_type = 'invite_teammate') AS it
    FROM product_events WHERE user_id IS NOT NULL GROUP BY 1
),
flags AS (
    SELECT u.*, pe.user_id IS NOT NULL AS active,
           coalesce(pe.cp <= CAST(u.signup_date + 14 AS TIMESTAMP)
                AND pe.it <= CAST(u.signup_date + 14 AS TIMESTAMP), false) AS activated
    FROM u LEFT JOIN pe ON u.user_id = pe.user_id
)"""

GHOST_RATE_SQL = f"""
WITH {_FLAGS_CTE.strip()}
SELECT acquisition_channel, count(*) FILTER (WHERE NOT active) AS ghost_users, count(*) AS total_users,
       {pct_sql("count(*) FILTER (WHERE NOT active)", "count(*)")} AS ghost_pct
FROM flags GROUP BY 1
"""

ACTIVATION_RATE_SQL = f"""
WITH {_FLAGS_CTE.strip()}
SELECT acquisition_channel, company_size, count(*) AS total_users,
       count(*) FILTER (WHERE activated) AS activated_users,
       {pct_sql("count(*) FILTER (WHERE activated)", "count(*)")} AS activation_rate_pct
FROM flags GROUP BY 1, 2
"""

ACTIVATION_SUMMARY_SQL = f"""
WITH {_FLAGS_CTE.strip()}
SELECT count(*) AS total_users,
       {pct_sql("count(*) FILTER (WHERE NOT active)", "count(*)")} AS ghost_pct,
       {pct_sql("count(*) FILTER (WHERE activated)", "count(*)")} AS activation_rate_pct
FROM flags
"""

ACTIVATION_BY_COHORT_SQL = f"""
WITH {_FLAGS_CTE.strip()}
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month, count(*) AS users,
       count(*) FILTER (WHERE activated) AS activated_users,
       count(*) FILTER (WHERE NOT active) AS ghost_users,
       {pct_sql("count(*) FILTER (WHERE activated)", "count(*)")} AS activation_rate_pct
FROM flags GROUP BY 1
"""

EVENT_FREQUENCY_SQL = """
SELECT event_type, count(DISTINCT event_id) AS events FROM product_events GROUP BY 1
"""

FEATURE_USAGE_BY_PLAN_SQL = f"""
WITH {LATEST_CTE.strip()},
e AS (SELECT DISTINCT event_id, user_id, event_type FROM product_events WHERE user_id IS NOT NULL),
pu AS (
    SELECT user_id, count(*) FILTER (WHERE event_type = 'use_integration') AS i,
           count(*) FILTER (WHERE event_type = 'export_report') AS x
    FROM e GROUP BY 1
)
SELECT p.plan_name, CAST(sum(pu.i) AS BIGINT) AS integration_events, CAST(sum(pu.x) AS BIGINT) AS export_events
FROM pu JOIN latest l ON pu.user_id = l.user_id JOIN plans p ON l.plan_id = p.plan_id
GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, count(DISTINCT user_id) AS mau
FROM product_events GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', event_timestamp) AS DATE) AS week, count(DISTINCT user_id) AS wau
FROM product_events GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS (
    SELECT CAST(event_timestamp AS DATE) AS activity_date, count(DISTINCT user_id) AS dau
    FROM product_events GROUP BY 1
), m AS (
    SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS month, count(DISTINCT user_id) AS mau
    FROM product_events GROUP BY 1
)
SELECT d.activity_date, d.dau, m.mau, {pct_sql("d.dau", "m.mau")} AS stickiness_pct
FROM d JOIN m ON CAST(date_trunc('month', d.activity_date) AS DATE) = m.month
"""

TOP_USERS_BY_EVENTS_SQL = f"""
WITH pu AS (
    SELECT user_id, count(DISTINCT event_id) AS events FROM product_events
    WHERE user_id IS NOT NULL GROUP BY 1
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS user_rank, user_id, events
    FROM pu
)
SELECT user_rank, user_id, events,
       {half_up_sql("100 * events", "(SELECT count(DISTINCT event_id) FROM product_events)", 2, 5)} AS pct_of_events
FROM ranked WHERE user_rank <= 100
"""

FEATURE_ADOPTION_SQL = f"""
WITH e AS (
    SELECT DISTINCT event_id, user_id, event_type FROM product_events
    WHERE user_id IN (SELECT user_id FROM users)
), g AS (
    SELECT event_type, count(DISTINCT user_id) AS adopters, count(*) AS events FROM e GROUP BY 1
)
SELECT event_type, adopters, events,
       {half_up_sql("events", "adopters", 2, 12)} AS events_per_adopter,
       {pct_sql("adopters", "(SELECT count(DISTINCT user_id) FROM users)")} AS adoption_pct
FROM g
"""

EVENT_SESSIONS_SQL = """
WITH e AS (
    SELECT DISTINCT event_id, user_id, event_timestamp, event_type FROM product_events
    WHERE user_id IS NOT NULL
), f AS (
    SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                     OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS new_session
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp, event_id)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_timestamp, event_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
    FROM f
)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS events, count(DISTINCT event_type) AS distinct_event_types
FROM s GROUP BY user_id, session_no
"""

ACTIVATION_GAP_USERS_SQL = """
SELECT u.user_id, CAST(date_trunc('month', u.signup_date) AS DATE) AS cohort_month, u.email,
       bool_or(e.event_type = 'create_project') AS did_create,
       bool_or(e.event_type = 'invite_teammate') AS did_invite,
       count(DISTINCT e.event_id) AS events, max(e.event_timestamp) AS last_event_at
FROM (SELECT DISTINCT user_id, signup_date, email FROM users) u JOIN product_events e ON e.user_id = u.user_id
GROUP BY 1, 2, 3
HAVING NOT (bool_or(e.event_type = 'create_project') AND bool_or(e.event_type = 'invite_teammate'))
"""

# Observed through 2026-06-30.
USAGE_RETENTION_SQL = f"""
WITH u AS (SELECT DISTINCT user_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month FROM users),
cells AS (
    SELECT cohort_month, k AS month_number, CAST(cohort_month + to_months(CAST(k AS INTEGER)) AS DATE) AS m,
           count(*) AS cohort_size
    FROM u, range(0, {USAGE_MONTHS + 1}) r(k) GROUP BY ALL
), seen AS (
    SELECT DISTINCT u.user_id, cohort_month, CAST(date_trunc('month', event_timestamp) AS DATE) AS m
    FROM u JOIN product_events e ON e.user_id = u.user_id
), active AS (SELECT cohort_month, m, count(*) AS n FROM seen GROUP BY ALL)
SELECT cohort_month, month_number, cohort_size, coalesce(n, 0) AS active_users,
       {pct_sql("coalesce(n, 0)", "cohort_size")} AS retention_pct
FROM cells LEFT JOIN active USING (cohort_month, m) WHERE m <= DATE '2026-06-30'
"""
