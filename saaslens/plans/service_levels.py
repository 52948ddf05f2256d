"""Jobs that compare support with its agreed targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saaslens.operators import support
from saaslens.plans.jobs import table


def ticket_resolution_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of tickets resolved within the target hours of their priority, per month."""
    return support.ticket_resolution_sla(
        table(spark, data_dir, "support_tickets"), spark.read.parquet(f"{data_dir.rstrip('/')}/sla_targets.parquet")
    )
