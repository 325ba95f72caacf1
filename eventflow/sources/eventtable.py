"""The event table and the run log as Parquet datasets.

The event table is partitioned by ``ingest_date`` and ``source_file`` (the
landed path a row was loaded from). Loading a file again overwrites only its
own partition (dynamic partition overwrite), so a rerun or a replay never
doubles rows; ``mode='append'`` adds rows without replacing anything. A write
that fails leaves the previous partitions in place: files are committed when
the job succeeds.

Readers get the 22 contract columns plus ``ingest_date``; ``source_file`` is
the table's bookkeeping column.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventflow.contract import EVENT_CONTRACT, table_schema
from eventflow.operators.runlog import LOG_COLUMNS, LOG_SCHEMA, RUN_ENTRY

SOURCE_FILE = "source_file"


def stored_schema(contract: list[tuple[str, str]] = EVENT_CONTRACT) -> T.StructType:
    return T.StructType(table_schema(contract).fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def read_event_table(spark: SparkSession, path: str, with_source: bool = False,
                     contract: list[tuple[str, str]] = EVENT_CONTRACT) -> DataFrame:
    """The table's rows (empty with the right schema when the table does not exist)."""
    schema = stored_schema(contract)
    cols = schema.names if with_source else schema.names[:-1]
    if not _exists(spark, path):
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.schema(schema).parquet(path).select(*cols)


def write_event_rows(rows: DataFrame, path: str, mode: str = "replace_file", gather: bool = True) -> None:
    """Write rows (table columns plus ``source_file``) into the table.

    ``replace_file`` replaces each (ingest_date, source_file) partition present
    in ``rows``; ``append`` adds the rows. Rows of one partition are brought
    together first, so that it gets few files; adaptive execution splits large ones.
    With ``gather`` false they are written as they come, for rows that are together already.
    """
    data_cols = [c for c in rows.columns if c not in ("ingest_date", SOURCE_FILE)]
    out = rows.select(*data_cols, "ingest_date", SOURCE_FILE)
    out = out.hint("rebalance", F.col("ingest_date"), F.col(SOURCE_FILE)) if gather else out
    writer = out.write.partitionBy("ingest_date", SOURCE_FILE)
    if mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "replace_file":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        raise ValueError(f"mode must be 'replace_file' or 'append', not {mode!r}")


def clear_files(spark: SparkSession, path: str, files: DataFrame,
                contract: list[tuple[str, str]] = EVENT_CONTRACT) -> None:
    """Replace the rows of ``files (path)`` with none: files that passed, but hold no records any more.

    A dynamic overwrite leaves partitions without new rows as they are, so each
    of these is overwritten by itself. Only files that had rows before count.
    """
    if not _exists(spark, path) or files.isEmpty():
        return
    stored = spark.read.schema(stored_schema(contract)).parquet(path)
    old = stored.select(SOURCE_FILE, F.col("_metadata.file_path").alias("file")).join(
        files.withColumnRenamed("path", SOURCE_FILE), SOURCE_FILE, "left_semi")
    folders = old.select(F.regexp_replace("file", "/[^/]*$", "").alias("folder")).distinct().collect()
    nothing = spark.createDataFrame([], stored_schema(contract)).drop("ingest_date", SOURCE_FILE)
    for (folder,) in folders:
        nothing.write.mode("overwrite").parquet(unquote(folder))


def append_log(entries: DataFrame, path: str) -> None:
    """Append run-log entries, partitioned by ``day``."""
    entries.select(*LOG_COLUMNS).write.mode("append").partitionBy("day").parquet(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_COLUMNS)


def log_entries(rows: DataFrame, run_id: str, component: str) -> DataFrame:
    """Run-log rows from ``(day, step, severity, message)`` rows, stamped now."""
    return rows.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("ts"),
                       F.col("day").cast("date").alias("day"), F.lit(component).alias("component"),
                       "step", "severity", "message")


def append_run_entries(entries: DataFrame, path: str, run_id: str, component: str) -> None:
    """Append what a run logs as columns, with its id, time and component; ``day`` is the ingest date or else today."""
    entries.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("ts"), F.lit(component).alias("component"),
                   F.coalesce("ingest_date", F.current_date()).alias("day"), "*").write.mode("append").partitionBy("day").parquet(path)


def read_run_entries(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The entries of one run, in the columns they were given in."""
    columns = [field.split()[0] for field in RUN_ENTRY.split(", ")]
    return spark.read.parquet(path).where(F.col("run_id") == run_id).select(*columns)
