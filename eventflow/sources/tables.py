"""Reading the warehouse tables: one Parquet dataset per table under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.contract import table_schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table by name; filters and projections are pushed into the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, tables_dir: str, name: str = "web_events") -> DataFrame:
    """The event table with its declared schema (no footer-based inference)."""
    return spark.read.schema(table_schema()).parquet(table_path(tables_dir, name))
