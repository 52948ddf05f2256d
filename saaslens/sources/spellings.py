"""Merging the spellings of one value in the category columns.

Exports hold values such as ``Login`` and `` login`` side by side. The
spelling that most rows use becomes the standard one. The mapping is stored
before the tables are cleaned: Spark then knows its size, and broadcasts it
if it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saaslens.functions.sqltext import spelling_key_sql
from saaslens.functions.text import spelling_key
from saaslens.sources.schemas import SCHEMAS
from saaslens.sources.store import TableStore

CATEGORY_COLUMNS = {
    "users": ("industry", "company_size", "country", "acquisition_channel"),
    "subscriptions": ("status", "cancellation_reason"),
    "product_events": ("event_type", "feature_category"),
    "support_tickets": ("priority", "category"),
}
MAPPING = "spellings"


def _value_counts(df: DataFrame, table: str) -> DataFrame:
    """Rows per value of each category column; repeated rows count once."""
    columns = CATEGORY_COLUMNS[table]
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    return (
        df.select(df.columns[0], *columns)
        .distinct()
        .select(F.lit(table).alias("table_name"), F.inline(F.array(*values)))
        .where(F.col("raw_value").isNotNull())
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """The standard spelling of every value, with the rows that hold the value.

    Ties go to the spelling that is first by code point.
    """
    counts = reduce(DataFrame.unionByName, [_value_counts(tables[name], name) for name in CATEGORY_COLUMNS])
    alike = Window.partitionBy("table_name", "column_name", spelling_key("raw_value"))
    best = F.min(F.struct(-F.col("rows"), F.col("raw_value"))).over(alike)
    return counts.select("table_name", "column_name", "raw_value", best["raw_value"].alias("standard_value"), "rows")


def with_standard_values(df: DataFrame, table: str, mapping: DataFrame) -> DataFrame:
    """``df`` without repeated rows and with standard values in its category columns."""
    out = df.distinct()
    for column in CATEGORY_COLUMNS[table]:
        standard = mapping.where((F.col("table_name") == table) & (F.col("column_name") == column)).select(
            F.col("raw_value").alias(column), "standard_value"
        )
        out = out.join(standard, column, "left").withColumn(column, F.col("standard_value")).drop("standard_value")
    return out.select(df.columns)


def standardize_text_values(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the mapping and the cleaned tables under ``root``; return the mapping.

    A rerun replaces them.
    """
    store = TableStore(spark, root)
    store.write(spellings(tables), MAPPING)
    mapping = store.read(MAPPING)
    for name in CATEGORY_COLUMNS:
        store.write(with_standard_values(tables[name], name, mapping), name)
    return mapping


_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, "
    f"count(DISTINCT {SCHEMAS[table].names[0]}) AS rows FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, columns in CATEGORY_COLUMNS.items()
    for column in columns
)

SPELLINGS_SQL = f"""
SELECT table_name, column_name, raw_value,
       first_value(raw_value) OVER (PARTITION BY table_name, column_name, {spelling_key_sql("raw_value")}
                                    ORDER BY rows DESC, raw_value) AS standard_value, rows
FROM ({_COUNTS_SQL})
"""
