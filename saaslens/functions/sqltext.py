"""SQL text for the plain-SQL statements of each analysis.

Each analysis module carries a statement of its result in standard SQL (run by
DuckDB in the tests over views named after the tables).  These builders
spell the exact half-up rounding the same way the Spark helpers compute it.
"""

from __future__ import annotations


def half_up_sql(num: str, den: str, scale: int, precision: int) -> str:
    """round_half_up(num / den, scale) for integral SQL expressions."""
    f = 10**scale
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"((2 * abs({n}) * {f} + abs({d})) // (2 * abs({d})))"
    sign = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"CAST(CAST({sign} * {q} AS DOUBLE) / {f} AS DECIMAL({precision},{scale})) END)"
    )


def pct_sql(part: str, whole: str, scale: int = 1, precision: int = 5) -> str:
    return half_up_sql(f"100 * CAST(({part}) AS HUGEINT)", whole, scale, precision)


def cents_sql(amount: str) -> str:
    return f"CAST(CAST(({amount}) AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def money_pct_sql(part: str, whole: str, scale: int = 1, precision: int = 5) -> str:
    return pct_sql(cents_sql(part), cents_sql(whole), scale, precision)


def money_mean_sql(total: str, count: str, precision: int = 14) -> str:
    return half_up_sql(cents_sql(total), f"100 * CAST(({count}) AS HUGEINT)", 2, precision)


# Every Unicode white space character, as a part of a character class.
_SPACE = r"\s\x0B\x{85}\p{Z}"


def trim_spaces_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')"


def spelling_key_sql(text: str) -> str:
    return f"lower(trim(regexp_replace({text}, '[{_SPACE}_]+', ' ', 'g')))"


# Latest segment per user: greatest start_date, ties to the greater id.
LATEST_CTE = """
latest AS (
    SELECT * FROM (
        SELECT s.*, row_number() OVER (
            PARTITION BY user_id ORDER BY start_date DESC, subscription_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM subscriptions) s
    ) WHERE rn = 1
)"""
