"""Loading the product tables as DataFrames with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from saaslens.sources.schemas import SCHEMAS

TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one table at ``path`` with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV files carry a header line, fields
    in declared order, ``"`` as quote and escape, and an empty field is NULL;
    malformed rows fail the read rather than silently becoming NULLs.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.options(header=True, escape='"', mode="FAILFAST").csv(path)
    raise ValueError(f"unsupported format: {fmt}")


@dataclass(frozen=True)
class Tables:
    """The six product tables of one dataset, as lazy DataFrames."""

    plans: DataFrame
    users: DataFrame
    subscriptions: DataFrame
    product_events: DataFrame
    support_tickets: DataFrame
    channel_spend: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def read_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    """Read the folder's ``<name>.parquet`` (or ``<name>.csv``) tables."""
    ext = "parquet" if fmt == "parquet" else "csv"
    return Tables(
        **{name: read_table(spark, name, f"{data_dir.rstrip('/')}/{name}.{ext}", fmt) for name in TABLE_NAMES}
    )
