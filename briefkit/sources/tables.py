"""Read one landed table with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from briefkit import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``folder/name.parquet`` read with the schema declared for ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))
