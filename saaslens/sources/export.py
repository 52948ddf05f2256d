"""Headed CSV extracts of report tables for a dashboard tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saaslens.operators.retention import cohort_retention
from saaslens.operators.revenue import mrr_trend, mrr_waterfall
from saaslens.sources.store import TableStore, input_files, publish_file

# Values are written exactly as stored: Spark's CSV writer trims spaces and
# cuts timestamps to milliseconds unless told otherwise.
CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_report(spark: SparkSession, df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` to ``<root>/<name>/<name>.csv``; return data lines.

    Extracts are small report tables, so each is one file. It is written aside
    and takes the place of the earlier extract once complete, so readers of the
    folder always see one whole extract.
    """
    staged = TableStore(spark, f"{root.rstrip('/')}/_staged").write(df.coalesce(1), name, fmt="csv", **CSV_OPTIONS)
    lines = spark.read.options(**CSV_OPTIONS).schema(df.schema).csv(staged).count()
    (part,) = [r.path for r in input_files(spark, staged).select("path").collect()]
    publish_file(spark, part, f"{root.rstrip('/')}/{name}/{name}.csv")
    return lines


def export_dashboard_extracts(spark: SparkSession, users: DataFrame, subscriptions: DataFrame, root: str) -> DataFrame:
    """Write cohort retention, monthly MRR and the MRR waterfall as extracts,
    each sorted for reading (cohort and offset, month, month and type).

    Returns (extract_name, rows) with the data lines written per extract.
    """
    extracts = {
        "cohort_retention": cohort_retention(users, subscriptions).orderBy("cohort_month", "month_number"),
        "monthly_mrr": mrr_trend(subscriptions).orderBy("month"),
        "mrr_waterfall": mrr_waterfall(subscriptions).orderBy(F.asc_nulls_last("month"), "mrr_type"),
    }
    report = [(name, export_report(spark, df, root, name)) for name, df in extracts.items()]
    return spark.createDataFrame(report, "extract_name string, rows bigint")
