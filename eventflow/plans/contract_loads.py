"""Loads that begin without a stored contract: from nothing at all, or into a table that exists."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions import csvtext
from eventflow.plans.load_jobs import landed_files, saved_or_inferred_contract
from eventflow.plans.loads import Contract, Gates, day_sizes, gate_and_load, load_parsed, parsed_landed, with_size_grade
from eventflow.session import run_dir
from eventflow.sources.contractfile import contract_from_schema, read_contract, save_contract
from eventflow.sources.eventtable import append_log, log_entries, table_exists
from eventflow.contract import contract_pairs
from eventflow.sources.tables import read_table

LOGGER = logging.getLogger(__name__)


def first_loadable_day(parsed: DataFrame):
    """The first ingest date with a record to load, or None.

    On each date the header that most files share (tie: the least) stands for
    the table; files with a record of another number of cells don't count.
    """
    votes = parsed.groupBy("ingest_date", "header").agg(F.count(F.lit(1)).alias("n"))
    chosen = votes.groupBy("ingest_date").agg(F.min(F.struct(-F.col("n"), F.col("header"))).getField("header").alias("header"))
    names = F.size(F.split("header", ","))
    whole = F.forall("recs", lambda r: F.size(csvtext.cells(r)) == names)
    return parsed.join(chosen, ["ingest_date", "header"]).where((F.size("recs") > 0) & whole).agg(F.min("ingest_date")).first()[0]


def load_from_scratch(spark: SparkSession, files: DataFrame, objects: DataFrame, work: str) -> DataFrame:
    """Load landed files day by day into a table under ``work`` that need not exist yet.

    ``files`` is ``(path, content)``, ``objects`` the landing listing. The
    first day with a record to load gives the column names and types, which
    are saved as the contract; every later day, and every later run, loads
    with that contract. Days after the first no longer depend on each other,
    so all of them load in one pass. Per file: ``path``, ``ingest_date``,
    ``types_from`` (``data`` on the day that set the types, ``contract`` after
    it, null before), ``status`` and ``n_rows``; failed files are logged.
    """
    contract_path, table, log = f"{work}/contract.json", f"{work}/tables/web_events", f"{work}/run_log"
    landed = landed_files(files).where(F.col("ingest_date").isNotNull())
    sizes = day_sizes(objects, files.where(F.col("path").startswith("raw/")))
    parsed, day = parsed_landed(landed), None
    if table_exists(spark, contract_path):
        contract = contract_pairs(read_contract(spark, contract_path))
        begun = F.lit(True)
    else:
        passing = with_size_grade(parsed, sizes, Gates()).where(csvtext.header_ok(F.col("header")) & (F.col("size_delta") != "ERROR"))
        day = first_loadable_day(passing)
        contract = [] if day is None else saved_or_inferred_contract(spark, passing.where(F.col("ingest_date") == day), contract_path)
        begun = F.lit(False) if day is None else F.col("ingest_date") >= F.lit(day)
    early = parsed.where(~begun).select("path", "ingest_date", F.lit(None).cast("string").alias("types_from"),
                                        F.lit("ERROR").alias("status"), F.lit(0).cast("long").alias("n_rows"))
    skipped = early.select(F.col("ingest_date").alias("day"), F.lit("load").alias("step"), F.lit("ERROR").alias("severity"),
                           F.concat(F.lit("Skipped "), "path", F.lit(": no file of the day has records to take types from")).alias("message"))
    run_id = uuid.uuid4().hex
    append_log(log_entries(skipped, run_id, "ingest"), log)
    if not contract:
        return early
    loaded = load_parsed(spark, parsed.where(begun), contract, table, sizes=sizes, log_path=log, run_id=run_id).verdicts
    if not table_exists(spark, contract_path):
        save_contract(contract, contract_path)
    source = F.lit("contract") if day is None else F.when(F.col("ingest_date") == F.lit(day), "data").otherwise("contract")
    return early.unionByName(loaded.select("path", "ingest_date", source.alias("types_from"), "status", "n_rows"))


def stored_or_table_contract(spark: SparkSession, contract_path: str, table: str, log: str, run_id: str) -> tuple[Contract, bool]:
    """The contract saved at ``contract_path``, else a warning and the event table's own columns; whether it was saved."""
    if table_exists(spark, contract_path):
        return contract_pairs(read_contract(spark, contract_path)), True
    text = f"No contract at {contract_path}; the columns of the event table take its place"
    LOGGER.warning(text)
    entry = spark.range(1).select(F.current_date().alias("day"), F.lit("start").alias("step"), F.lit("WARNING").alias("severity"),
                                  F.lit(text).alias("message"))
    append_log(log_entries(entry, run_id, "ingest"), log)
    return contract_from_schema(spark.read.parquet(table).schema), False


def load_by_position(spark: SparkSession, files: DataFrame, work: str) -> DataFrame:
    """Load landed ``files (path, content)`` into the table under ``work`` with the saved contract or, without one, the table's columns.

    Header names are compared with a saved contract only; the table's columns
    take cells by position. A file loads whole or not at all. Per file:
    ``path, ingest_date, status, n_rows``.
    """
    run_id, table, log = uuid.uuid4().hex, f"{work}/tables/web_events", f"{work}/run_log"
    contract, saved = stored_or_table_contract(spark, f"{work}/contract.json", table, log, run_id)
    outcome = gate_and_load(spark, landed_files(files).where(F.col("ingest_date").isNotNull()), contract, table,
                            gates=Gates(names=saved, size=False), log_path=log, run_id=run_id)
    return outcome.verdicts.select("path", "ingest_date", "status", "n_rows")


def daily_load_from_scratch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed days into a new event table, with no contract to begin with."""
    return load_from_scratch(spark, read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "bucket_objects"),
                             run_dir(spark, "load_from_scratch"))
