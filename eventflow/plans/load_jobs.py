"""Loader jobs: daily ingest, archive backfill, replay, first load, views.

Each job of the shape ``(spark, tables_dir) -> DataFrame`` reads the input
tables under ``tables_dir`` and keeps what it writes (landed copies, the
event table, the run log, the saved contract) in a workspace under the
session's shared folder, one per input folder and job, so that running a
job again replaces rather than doubles what it loaded before.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.contract import contract_frame, contract_pairs
from eventflow.functions import csvtext
from eventflow.functions.grades import status_to_severity
from eventflow.operators import filegates as fg
from eventflow.operators import landing, runlog
from eventflow.plans.loads import Gates, day_sizes, gate_and_load, landed_sizes, load_parsed, parsed_landed
from eventflow.session import run_dir, workspace
from eventflow.sources.contractfile import contract_from_schema, read_contract, save_contract
from eventflow.sources.csvfiles import headers, record_rows
from eventflow.sources.eventtable import append_log, append_run_entries, log_entries, read_run_entries, table_exists
from eventflow.sources.objectstore import read_back, write_once
from eventflow.sources.tables import read_events, read_table, table_path

DROP_PATTERN = r"^drop/stream-[0-9]+/events_export\.csv$"


def _contract(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    return contract_pairs(read_table(spark, tables_dir, "schema_contract"))


def _export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files").select("path", "content", "modified")


def land_and_load(spark: SparkSession, requests: DataFrame, objects: DataFrame, files: DataFrame,
                  contract: list[tuple[str, str]] | None, work: str, component: str = "ingest",
                  load_listed: bool = True, gzipped_days: bool = False) -> tuple[DataFrame, DataFrame]:
    """Land requested files (write-once), gate them, load those that pass.

    ``requests`` is ``(source_path, ingest_date)``; ``objects`` the listing of
    the landing area; ``files`` the bytes ``(path, content)`` of sources and
    of already landed targets. A target that is listed already is loaded as
    it is when ``load_listed``, else left alone. One request per target is
    chosen before any bytes are read, and what is loaded is the landed copy,
    also when an earlier run wrote it. Without a ``contract`` the saved one is
    used; the first run infers it and saves it. Sizes are compared with the
    plain file of the day before or, with ``gzipped_days``, also with a gzipped
    one by what it unpacks to. Returns (per-request outcome, loaded rows).
    """
    run_id = uuid.uuid4().hex
    planned = landing.plan_landing(requests, objects).cache()
    chosen = landing.latest_request_per_target(planned.where(F.col("action").isin("copied", "skipped"))).cache()
    content = files.select(F.col("path").alias("_p"), "content")
    to_copy = chosen.where(F.col("action") == "copied")
    copies = write_once(to_copy.join(content, F.col("source_path") == F.col("_p")), f"{work}/landing").cache()
    copies.count()
    landed = read_back(copies, f"{work}/landing")
    if load_listed:
        listed = chosen.where(F.col("action") == "skipped").join(content, F.col("target_path") == F.col("_p"))
        landed = landed.unionByName(listed.select("target_path", "content"))
    to_load = chosen if load_listed else to_copy
    to_check = to_load.join(landed, "target_path", "left").select(
        F.col("target_path").alias("path"), F.coalesce("content", F.lit(b"").cast("binary")).alias("content"),
        "stream_id", "ingest_date")
    if gzipped_days:
        copied = copies.select(F.col("target_path").alias("object_path"), "size_bytes")
        contents = files.where(F.col("path").startswith("raw/")).select("path", "content")
        sizes = day_sizes(objects.select("object_path", "size_bytes").unionByName(copied),
                          contents.union(landed.select("target_path", "content")))
    else:
        sizes = landed_sizes(objects).unionByName(
            to_copy.join(copies, "target_path").select("stream_id", "ingest_date", "size_bytes"))
    parsed = parsed_landed(to_check)
    inferred = contract is None
    if inferred:
        contract = saved_or_inferred_contract(spark, parsed, f"{work}/contract.json")
    outcome = load_parsed(spark, parsed, contract, f"{work}/tables/web_events", sizes=sizes, gates=Gates(),
                          log_path=f"{work}/run_log", component=component, run_id=run_id)
    if inferred:
        save_contract(contract, f"{work}/contract.json")
    landing_log = planned.select(
        F.col("ingest_date").alias("day"),
        F.when(F.col("action") == "missing", F.lit("presence")).otherwise(F.lit("land")).alias("step"),
        F.when(F.col("action") == "missing", F.lit("ERROR")).otherwise(F.lit("INFO")).alias("severity"),
        F.concat_ws(" ", F.col("action"), F.col("source_path"), F.lit("->"),
                    F.coalesce("target_path", F.lit("(no target)"))).alias("message"))
    append_log(log_entries(landing_log, run_id, component), f"{work}/run_log")
    result = planned.join(outcome.verdicts.drop("stream_id", "ingest_date").withColumnRenamed("path", "target_path"),
                          "target_path", "left")
    return result, outcome.loaded


def load_requested_drops(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Land, check and load each requested drop newer than the table's latest ingest date; as ``land_and_load`` returns."""
    latest = read_events(spark, tables_dir).agg(F.max("ingest_date")).first()[0]
    manifest = read_table(spark, tables_dir, "load_manifest")
    requests = manifest.where(F.col("source_path").rlike(DROP_PATTERN))
    if latest is not None:
        requests = requests.where(F.col("ingest_date") > F.lit(latest))
    return land_and_load(spark, requests.select("source_path", "ingest_date"),
                         read_table(spark, tables_dir, "bucket_objects"), _export_files(spark, tables_dir),
                         _contract(spark, tables_dir) or None, work)


def ingest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the daily load of all requested drops adds.

    With an empty contract table, the first run infers the contract from the files it loads.
    """
    return load_requested_drops(spark, tables_dir, workspace(spark, tables_dir, "ingest_daily"))[1]


def ingest_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that one daily load logs, as columns: what was listed, then each request's steps up to its first error."""
    objects = read_table(spark, tables_dir, "bucket_objects")
    work = run_dir(spark, "ingest_run_log")
    requests, _ = load_requested_drops(spark, tables_dir, work)
    run_id = uuid.uuid4().hex
    entries = runlog.listing_entries(objects).unionByName(runlog.request_entries(requests))
    append_run_entries(entries, f"{work}/run_entries", run_id, "ingest")
    return read_run_entries(spark, f"{work}/run_entries", run_id)


def backfill_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land archives under their own dates, gate them and load them."""
    objects = read_table(spark, tables_dir, "bucket_objects")
    archives = landing.archive_manifest(objects)
    result, _ = land_and_load(spark, archives.select("source_path", "ingest_date"), objects,
                              _export_files(spark, tables_dir), _contract(spark, tables_dir),
                              workspace(spark, tables_dir, "backfill_archives"), component="backfill",
                              load_listed=False, gzipped_days=True)
    loaded = F.col("action") == "copied"
    return result.select(
        "source_path", "stream_id", "ingest_date", "target_path", "action",
        F.when(loaded & (F.col("status") == "OK"), F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
        F.when(loaded & (F.col("status") == "OK"), F.col("n_rows")).otherwise(F.lit(0)).cast("long").alias("n_rows"))


def landed_files(files: DataFrame) -> DataFrame:
    """Raw files under ``raw/stream-<id>/YYYY/MM/DD/`` with stream id and folder date."""
    stream, day = fg.landed_file_parts(F.col("path"))
    return files.where(F.col("path").startswith("raw/")).select(
        "path", "content", stream.alias("stream_id"), day.alias("ingest_date"))


def replay_files(spark: SparkSession, files: DataFrame, contract: list[tuple[str, str]], work: str) -> DataFrame:
    """Reload landed files with the contract locked; each replaces what it loaded before."""
    outcome = gate_and_load(spark, landed_files(files).where(F.col("ingest_date").isNotNull()), contract,
                            f"{work}/tables/web_events", gates=Gates(headers=False, size=False),
                            log_path=f"{work}/run_log", component="replay")
    return outcome.verdicts.select("path", "ingest_date", "status", "n_rows")


def replay_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_files(spark, _export_files(spark, tables_dir), _contract(spark, tables_dir),
                        workspace(spark, tables_dir, "replay_load"))


def append_files(spark: SparkSession, files: DataFrame, contract: list[tuple[str, str]], table: str,
                 log_path: str | None = None) -> int:
    """Append the records of every cleanly reading landed file; nothing is deduplicated.

    Creates the table if absent and returns the number of rows written (also
    logged per file when ``log_path`` is given).
    """
    outcome = gate_and_load(spark, landed_files(files).where(F.col("ingest_date").isNotNull()), contract, table,
                            gates=Gates(headers=False, size=False), mode="append", log_path=log_path,
                            component="append")
    return int(outcome.verdicts.agg(F.sum("n_rows")).first()[0] or 0)


def most_common_header(files_headers: DataFrame) -> DataFrame:
    """The well-formed header most files share (tie: least in code-point order)."""
    counts = files_headers.where(csvtext.header_ok(F.col("header"))).groupBy("header").count()
    return counts.orderBy(F.col("count").desc(), F.col("header").asc()).limit(1).select("header")


def saved_or_inferred_contract(spark: SparkSession, parsed: DataFrame, path: str) -> list[tuple[str, str]]:
    """The contract saved at ``path``; without one, the names and types that the files ``parsed`` show.

    Names are those of the most common header; types are inferred from its
    files, but for those with a record of another number of cells.
    """
    if table_exists(spark, path):
        return contract_pairs(read_contract(spark, path))
    chosen = most_common_header(parsed.select("header")).first()
    if chosen is None:
        raise ValueError("no landed file has a well-formed header")
    names = chosen["header"].split(",")
    whole = parsed.where((F.col("header") == chosen["header"])
                         & F.forall("recs", lambda r: F.size(csvtext.cells(r)) == len(names)))
    return contract_pairs(fg.votes_to_types(fg.column_type_votes(record_rows(whole), len(names)), names))


def first_load(spark: SparkSession, files: DataFrame, work: str) -> DataFrame:
    """Infer types, create the table, load the files and save the contract; later runs load with the saved one."""
    contract_path = f"{work}/contract.json"
    parsed = parsed_landed(landed_files(files).where(F.col("ingest_date").isNotNull()))
    pairs = saved_or_inferred_contract(spark, parsed, contract_path)
    load_parsed(spark, parsed, pairs, f"{work}/tables/web_events", gates=Gates(size=False),
                log_path=f"{work}/run_log", component="first_load")
    if not table_exists(spark, contract_path):
        save_contract(pairs, contract_path)
    return read_contract(spark, contract_path).select("ordinal", "name", "type")


def first_load_infer_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_load(spark, _export_files(spark, tables_dir), workspace(spark, tables_dir, "first_load"))


def contract_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table's columns (without ingest_date) as the ordered contract, also saved."""
    schema = spark.read.parquet(table_path(tables_dir, "web_events")).schema
    pairs = contract_from_schema(schema)
    save_contract(pairs, f"{workspace(spark, tables_dir, 'contract_snapshot')}/contract.json")
    return contract_frame(spark, pairs)


def run_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gate verdict of the dated raw files as run-log entries, appended."""
    report = fg.daily_gate_report(headers(_export_files(spark, tables_dir)),
                                  read_table(spark, tables_dir, "bucket_objects"), _contract(spark, tables_dir))
    steps = ["header_format", "header_contract", "size_delta"]
    rows = report.select(
        F.col("ingest_date").alias("day"), "path",
        F.explode(F.filter(F.array(*[F.when(F.col(s).isNotNull(), F.struct(F.lit(s).alias("step"),
                                                                          F.col(s).alias("verdict")))
                                     for s in steps]), lambda e: e.isNotNull())).alias("e"))
    entries = rows.select("day", F.col("e.step").alias("step"),
                          status_to_severity(F.col("e.verdict")).alias("severity"),
                          F.concat(F.col("e.step"), F.lit(" "), F.col("e.verdict"), F.lit(" for "),
                                   F.col("path")).alias("message"))
    run_id = uuid.uuid4().hex
    log_path = f"{workspace(spark, tables_dir, 'run_log_entries')}/run_log"
    append_log(log_entries(entries, run_id, "ingest"), log_path)
    from eventflow.sources.eventtable import read_log

    return read_log(spark, log_path).where(F.col("run_id") == run_id)


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three views over the event table and report their sizes."""
    from eventflow.plans.reports import publish_event_views

    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("view_name"), "n_rows")
              for n in publish_event_views(spark, tables_dir)]
    return reduce(DataFrame.unionByName, counts)
