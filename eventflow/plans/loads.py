"""Gate and load landed export files into the event table.

One core, ``gate_and_load``, serves every loader (daily ingest, archive
backfill, replay, the streaming loader): it parses each file once, computes
its verdicts, writes the records of passing files to the event table in one
job, and appends one run-log entry per file and step. A file that fails any
gate never touches the table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions import csvtext
from eventflow.functions.grades import grade_ratio, status_to_severity, worst_status
from eventflow.operators import filegates as fg
from eventflow.operators.landing import LANDED_FILE, landed_paths
from eventflow.sources.csvfiles import parsed_files, record_rows, unpacked
from eventflow.sources.csvsplit import landed_headers, landed_lines, records_from_lines
from eventflow.sources.eventtable import (SOURCE_FILE, append_log, clear_files, log_entries, read_event_table,
                                          write_event_rows)

Contract = list[tuple[str, str]]

RESULT_SCHEMA = "path string, stream_id bigint, ingest_date date, status string, n_rows bigint"


@dataclass
class Gates:
    """Which checks a loader applies (size bounds as in the size gate); ``names`` compares header names with the contract's."""

    headers: bool = True
    names: bool = True
    size: bool = True
    warn_pct: int = 5
    fail_pct: int = 20


@dataclass
class LoadOutcome:
    verdicts: DataFrame   # one row per file: verdict columns, status, n_rows
    loaded: DataFrame     # the typed rows written by this run (table columns)


def with_size_grade(files: DataFrame, sizes: DataFrame, gates: Gates) -> DataFrame:
    """Add ``prev_bytes``, the size of the stream's file of the day before if there is one, and the verdict ``size_delta``."""
    prev = (sizes.select("stream_id", F.date_add("ingest_date", 1).alias("ingest_date"),
                         F.col("size_bytes").alias("prev_bytes"))
            .groupBy("stream_id", "ingest_date").agg(F.max("prev_bytes").alias("prev_bytes")))
    return files.join(prev, ["stream_id", "ingest_date"], "left").withColumn(
        "size_delta", grade_ratio(F.col("size_bytes"), F.coalesce("prev_bytes", "size_bytes"), gates.warn_pct, gates.fail_pct))


def grade_files(checked: DataFrame, contract: Contract, sizes: DataFrame | None, gates: Gates) -> DataFrame:
    """Per file: header, size and record verdicts and the overall status.

    ``checked`` carries ``path, stream_id, ingest_date, size_bytes, header,
    n_records, n_misfits`` (one row per file); ``sizes`` is ``(stream_id,
    ingest_date, size_bytes)`` of landed files, used for the previous day's size.
    """
    fmt_ok = csvtext.header_ok(F.col("header"))
    names_ok = F.split(F.col("header"), ",") == F.array(*[F.lit(n) for n, _ in contract])
    out = checked.select(
        "path", "stream_id", "ingest_date", "size_bytes", "n_records", "n_misfits",
        (F.when(fmt_ok, F.lit("OK")).otherwise(F.lit("ERROR")) if gates.headers
         else F.lit(None).cast("string")).alias("header_format"),
        (F.when(fmt_ok, F.when(names_ok, F.lit("OK")).otherwise(F.lit("ERROR"))) if gates.headers and gates.names
         else F.lit(None).cast("string")).alias("header_contract"),
        F.when(F.col("n_misfits") == 0, F.lit("OK")).otherwise(F.lit("ERROR")).alias("records"))
    if gates.size and sizes is not None:
        out = with_size_grade(out, sizes, gates)
    else:
        out = out.withColumn("prev_bytes", F.lit(None).cast("long")).withColumn("size_delta", F.lit(None).cast("string"))
    out = out.withColumn("size_change_pct", F.round(F.try_divide((F.col("size_bytes") - F.col("prev_bytes")) * 100.0, "prev_bytes"), 1))
    worst = worst_status(F.col("header_format"), F.col("header_contract"), F.col("size_delta"), F.col("records"))
    passed = F.coalesce(worst, F.lit("OK")) != "ERROR"
    return out.withColumn("status", F.when(passed, F.lit("OK")).otherwise(F.lit("ERROR"))) \
        .withColumn("n_rows", F.when(passed, F.col("n_records")).otherwise(F.lit(0)).cast("long"))


def verdict_log_rows(verdicts: DataFrame) -> DataFrame:
    """(day, step, severity, message) entries: one per file and non-null verdict, plus the load."""
    steps = [("header", "header_format", "header format"), ("header", "header_contract", "header names"),
             ("size", "size_delta", "size change"), ("records", "records", "records against contract")]
    bytes_now = F.concat(F.lit(" ("), F.col("size_bytes").cast("string"), F.lit(" bytes, "), F.coalesce(
        F.concat(F.format_number("size_change_pct", 1), F.lit(" % against the day before)")), F.lit("no file the day before)")))
    detail = {"size": bytes_now}
    entries = [F.when(F.col(col).isNotNull(), F.struct(
        F.lit(step).alias("step"), status_to_severity(F.col(col)).alias("severity"),
        F.concat(F.lit(f"{label}: "), F.col(col), F.lit(" for "), F.col("path"), detail.get(step, F.lit(""))).alias("message")))
        for step, col, label in steps]
    load = F.struct(
        F.lit("load").alias("step"),
        F.when(F.col("status") == "OK", F.lit("INFO")).otherwise(F.lit("ERROR")).alias("severity"),
        F.when(F.col("status") == "OK",
               F.concat(F.lit("Loaded "), F.col("n_rows").cast("string"), F.lit(" rows from "), F.col("path"),
                        F.lit(" into the event table")))
        .otherwise(F.concat(F.lit("Skipped "), F.col("path"), F.lit(" after a failed check"))).alias("message"))
    return (verdicts.select(F.col("ingest_date").alias("day"),
                            F.explode(F.filter(F.array(*entries, load), lambda e: e.isNotNull())).alias("e"))
            .select("day", "e.step", "e.severity", "e.message"))


def _write_and_log(spark: SparkSession, verdicts: DataFrame, records: DataFrame, contract: Contract,
                   table_path: str, log_path: str | None, component: str, run_id: str, mode: str) -> LoadOutcome:
    """Write the records of passing files in one job, log every verdict, read back what was written."""
    ok_paths = verdicts.where(F.col("status") == "OK").select("path", "ingest_date")
    passing = records.join(F.broadcast(ok_paths), "path").withColumn(SOURCE_FILE, F.col("path"))
    write_event_rows(fg.typed_records(passing, contract, keep=("ingest_date", SOURCE_FILE)), table_path, mode=mode)
    if mode == "replace_file":
        clear_files(spark, table_path, verdicts.where("status = 'OK' AND n_rows = 0").select("path"), contract)
    if log_path:
        append_log(log_entries(verdict_log_rows(verdicts), run_id, component), log_path)
    written = read_event_table(spark, table_path, with_source=True, contract=contract).join(
        ok_paths.select(F.col("path").alias(SOURCE_FILE)), SOURCE_FILE, "left_semi")
    return LoadOutcome(verdicts=verdicts, loaded=written.drop(SOURCE_FILE))


CHECK_COLUMNS = ["path", "stream_id", "ingest_date", "size_bytes", "header", "n_records", "n_misfits"]


def gate_and_load(spark: SparkSession, files: DataFrame, contract: Contract, table_path: str,
                  sizes: DataFrame | None = None, gates: Gates = Gates(), log_path: str | None = None,
                  component: str = "ingest", run_id: str | None = None, mode: str = "replace_file") -> LoadOutcome:
    """Check each landed file given as bytes, and load the records of those that pass.

    ``files`` is ``(path, content, stream_id, ingest_date)``: one row per
    landed file, ``path`` being its landed path. Record texts are kept (memory,
    then disk) between the verdicts and the write, so each file is read and
    unpacked once; a lost executor recomputes its share.
    """
    return load_parsed(spark, parsed_landed(files), contract, table_path, sizes, gates, log_path, component, run_id, mode)


def parsed_landed(files: DataFrame) -> DataFrame:
    """Landed files ``(path, content, stream_id, ingest_date)`` cut into records, kept for several steps of a load."""
    return parsed_files(files, keep=("stream_id", "ingest_date")).persist(StorageLevel.MEMORY_AND_DISK)


def load_parsed(spark: SparkSession, parsed: DataFrame, contract: Contract, table_path: str, sizes: DataFrame | None = None,
                gates: Gates = Gates(), log_path: str | None = None, component: str = "ingest", run_id: str | None = None,
                mode: str = "replace_file") -> LoadOutcome:
    """``gate_and_load`` of files that ``parsed_landed`` has read already; lets go of them at the end."""
    run_id = run_id or uuid.uuid4().hex
    checked = fg.file_fits(parsed, contract).select(*CHECK_COLUMNS)
    verdicts = grade_files(checked, contract, sizes, gates).persist(StorageLevel.MEMORY_AND_DISK)
    outcome = _write_and_log(spark, verdicts, record_rows(parsed), contract, table_path, log_path,
                             component, run_id, mode)
    parsed.unpersist()
    return outcome


def gate_and_load_folder(spark: SparkSession, root: str, files: DataFrame, contract: Contract, table_path: str,
                         sizes: DataFrame | None = None, gates: Gates = Gates(), log_path: str | None = None,
                         component: str = "ingest", run_id: str | None = None,
                         mode: str = "replace_file") -> LoadOutcome:
    """Check and load landed files that sit under ``root``, reading them in splits.

    ``files`` is ``(path, stream_id, ingest_date)`` with paths relative to the
    root. Headers come from a bounded read of each file's start; records from
    the splittable reader, so a file of any size is spread over many tasks.
    Per-file record counts are a partial aggregation (one row per file).
    """
    run_id = run_id or uuid.uuid4().hex
    heads = landed_headers(files, root).persist(StorageLevel.MEMORY_AND_DISK)
    readable = heads.where("readable").groupBy("path").agg(F.max("size_bytes").alias("size")).collect()
    heads = heads.join(files, "path")
    lines = landed_lines(spark, root, [r["path"] for r in readable]).persist(StorageLevel.MEMORY_AND_DISK)  # several steps need them; files are read once
    records = records_from_lines(lines, sum(r["size"] for r in readable)).persist(StorageLevel.MEMORY_AND_DISK)
    counts = fg.record_counts(records, contract)
    checked = heads.join(counts, "path", "left").fillna(0, subset=["n_records", "n_misfits"])
    # A damaged file fails as a whole; none of its records is loaded.
    checked = checked.withColumn("n_misfits", F.when(F.col("readable"), F.col("n_misfits")).otherwise(1)).drop("readable")
    verdicts = grade_files(checked, contract, sizes, gates).persist(StorageLevel.MEMORY_AND_DISK)
    outcome = _write_and_log(spark, verdicts, records, contract, table_path, log_path, component, run_id, mode)
    records.unpersist()
    lines.unpersist()
    return outcome


def day_sizes(objects: DataFrame, files: DataFrame) -> DataFrame:
    """``(stream_id, ingest_date, size_bytes)``: the file landed for each stream and day, by its decompressed size.

    A gzipped file counts where no plain one landed. Files whose bytes are not
    in ``files (path, content)`` have the size that ``objects`` lists.
    """
    known = files.select("path", F.length(unpacked(files, files["content"])).cast("long").alias("known"))
    name = F.element_at(F.split("object_path", "/"), -1)
    landed = landed_paths(objects, file_name=None).where(name.isin(LANDED_FILE, f"{LANDED_FILE}.gz"))
    size = F.struct(F.col("object_path").endswith(".gz"), F.coalesce("known", "size_bytes").alias("size_bytes"))
    return (landed.join(known, F.col("object_path") == F.col("path"), "left").groupBy("stream_id", "ingest_date")
            .agg(F.min(size).alias("plain_first")).select("stream_id", "ingest_date", "plain_first.size_bytes"))


def landed_sizes(objects: DataFrame) -> DataFrame:
    """(stream_id, ingest_date, size_bytes) of landed files in a listing."""
    return landed_paths(objects).select("stream_id", "ingest_date", "size_bytes")
