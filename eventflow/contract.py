"""The event contract: the 22 columns of a daily export, in file order.

Contract types are the warehouse's names (INTEGER, FLOAT, STRING); in Spark
they are bigint, double and string. Every column is nullable. The event table
adds ``ingest_date`` (the day the file was loaded) as its partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# Column names and contract types of the daily export, in header order.
EVENT_CONTRACT: list[tuple[str, str]] = [
    ("event_date", "INTEGER"),
    ("event_timestamp", "INTEGER"),
    ("event_name", "STRING"),
    ("event_params", "STRING"),
    ("event_previous_timestamp", "STRING"),
    ("event_value_in_usd", "FLOAT"),
    ("event_bundle_sequence_id", "INTEGER"),
    ("event_server_timestamp_offset", "STRING"),
    ("user_id", "STRING"),
    ("user_pseudo_id", "FLOAT"),
    ("privacy_info", "STRING"),
    ("user_first_touch_timestamp", "INTEGER"),
    ("user_ltv", "STRING"),
    ("device", "STRING"),
    ("geo", "STRING"),
    ("app_info", "STRING"),
    ("traffic_source", "STRING"),
    ("stream_id", "INTEGER"),
    ("platform", "STRING"),
    ("event_dimensions", "STRING"),
    ("ecommerce", "STRING"),
    ("items", "STRING"),
]

EVENT_COLUMNS = [name for name, _ in EVENT_CONTRACT]
TABLE_COLUMNS = EVENT_COLUMNS + ["ingest_date"]

# Contract type -> Spark type, and back (used when saving a contract from a table).
SPARK_TYPES = {"INTEGER": T.LongType(), "FLOAT": T.DoubleType(), "STRING": T.StringType()}
CONTRACT_TYPES = {"bigint": "INTEGER", "double": "FLOAT", "string": "STRING"}

CONTRACT_ROW_SCHEMA = "ordinal int, name string, type string, mode string"


def struct_type(contract: list[tuple[str, str]] = EVENT_CONTRACT) -> T.StructType:
    """Spark schema for a contract given as (name, type) pairs."""
    return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in contract])


def table_schema(contract: list[tuple[str, str]] = EVENT_CONTRACT) -> T.StructType:
    return T.StructType(struct_type(contract).fields + [T.StructField("ingest_date", T.DateType(), True)])


def contract_pairs(contract_df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) pairs of a contract table, ordered by ordinal.

    A contract has one row per column (tens of rows); it is read once per run
    and shared by every check of that run.
    """
    rows = contract_df.select("ordinal", "name", "type").orderBy("ordinal").collect()
    return [(r["name"], r["type"]) for r in rows]


def contract_frame(spark: SparkSession, contract: list[tuple[str, str]] = EVENT_CONTRACT,
                   mode: str | None = None) -> DataFrame:
    rows = [(i + 1, n, t, mode) for i, (n, t) in enumerate(contract)]
    return spark.createDataFrame(rows, CONTRACT_ROW_SCHEMA)


def select_table_columns(df: DataFrame) -> DataFrame:
    """The 22 contract columns plus ingest_date, in table order."""
    return df.select(*[F.col(c) for c in TABLE_COLUMNS])
