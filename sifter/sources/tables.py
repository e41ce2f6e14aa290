"""Reading the landed tables of one data folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sifter.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
