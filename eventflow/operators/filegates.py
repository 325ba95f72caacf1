"""Checks and profiles of raw export files, one verdict per file or record.

Inputs are *parsed files* frames from ``eventflow.sources.csvfiles`` (one row
per file). A contract is a list of ``(name, type)`` pairs, read once per run
from the contract table (one row per column).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from eventflow.functions import csvtext
from eventflow.functions.dates import folder_date
from eventflow.functions.grades import grade_ratio, worst_status
from eventflow.operators.landing import LANDED_PATTERN

Contract = list[tuple[str, str]]


def _names(contract: Contract) -> F.Column:
    return F.array(*[F.lit(n) for n, _ in contract])


def names_match(header: F.Column, contract: Contract) -> F.Column:
    """A well-formed header with the contract's names, in order and case."""
    return csvtext.header_ok(header) & (F.split(header, ",") == _names(contract))


def header_format_check(parsed: DataFrame) -> DataFrame:
    """Every file: its first line and whether it has the header format."""
    ok = csvtext.header_ok(F.col("header"))
    return parsed.select("path", "header", F.when(ok, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"))


def header_contract_check(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Files with a well-formed header: names equal to the contract's, in order and case."""
    names = F.split(F.col("header"), ",")
    expected = _names(contract)
    return (parsed.where(csvtext.header_ok(F.col("header")))
            .select("path",
                    F.when(names == expected, F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"),
                    F.array_except(expected, names).alias("missing"),
                    F.filter(names, lambda n: ~F.array_contains(expected, n)).alias("extra")))


def record_fits(fields: F.Column, contract: Contract) -> F.Column:
    """Exactly as many cells as the contract, each fitting its column's type."""
    typed = [csvtext.fits_type(F.get(fields, i), t) for i, (_, t) in enumerate(contract)]
    return reduce(lambda a, b: a & b, typed, F.size(fields) == len(contract))


def misfit_reason(fields: F.Column, contract: Contract) -> F.Column:
    """``cell_count``, else ``type:<name>`` of the first column that does not fit; null if it fits."""
    reason = F.lit(None).cast("string")
    for i, (name, t) in reversed(list(enumerate(contract))):
        reason = F.when(~csvtext.fits_type(F.get(fields, i), t), F.lit(f"type:{name}")).otherwise(reason)
    return F.when(F.size(fields) != len(contract), F.lit("cell_count")).otherwise(reason)


def record_contract_check(records: DataFrame, contract: Contract) -> DataFrame:
    """Records (path, record_no, fields) that do not fit the contract, with the reason."""
    reasoned = records.select("path", "record_no", misfit_reason(F.col("fields"), contract).alias("reason"))
    return reasoned.where(F.col("reason").isNotNull())


def file_fits(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Add ``n_records``, ``n_misfits`` and ``fits`` per file (every record fits).

    Cells are cut record by record; the array of one element holds them while they are tested.
    """
    def misfit(record: F.Column) -> F.Column:
        return F.exists(F.array(csvtext.cells(record)), lambda fields: ~record_fits(fields, contract))

    misfits = F.size(F.filter("recs", misfit))
    return parsed.select("*", F.size("recs").cast("long").alias("n_records"),
                         misfits.cast("long").alias("n_misfits")) \
        .withColumn("fits", F.col("n_misfits") == 0)


def record_counts(records: DataFrame, contract: Contract) -> DataFrame:
    """Per file: records and records that do not fit (partial aggregation, one row per file)."""
    fits = record_fits(F.col("fields"), contract)
    return records.groupBy("path").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(~fits).alias("n_misfits"))


def typed_records(records: DataFrame, contract: Contract, keep: tuple[str, ...] = ("path",)) -> DataFrame:
    """Contract-typed columns from each record's cells, in contract order."""
    return records.select(*keep, *[csvtext.typed_cell(F.get(F.col("fields"), i), t).alias(n)
                                   for i, (n, t) in enumerate(contract)])


def column_type_votes(records: DataFrame, n_columns: int, by: tuple[str, ...] = ()) -> DataFrame:
    """Per column position: whether all non-null cells are integers / numbers, and any is non-null.

    One aggregation pass with partial (map-side) aggregates, no explode.
    Missing trailing cells count as null.
    """
    aggs = []
    for i in range(n_columns):
        cell = F.get(F.col("fields"), i)
        aggs += [F.bool_and(csvtext.fits_integer(cell)).alias(f"i{i}"),
                 F.bool_and(csvtext.fits_number(cell)).alias(f"f{i}"),
                 F.bool_or(cell.isNotNull()).alias(f"v{i}")]
    return records.groupBy(*by).agg(*aggs)


def votes_to_types(votes: DataFrame, names: list[str]) -> DataFrame:
    """(ordinal, name, type) rows from the votes of one group."""
    entries = [F.struct(F.lit(i + 1).alias("ordinal"), F.lit(n).alias("name"),
                        csvtext.inferred_type(F.coalesce(F.col(f"i{i}"), F.lit(True)),
                                              F.coalesce(F.col(f"f{i}"), F.lit(True)),
                                              F.coalesce(F.col(f"v{i}"), F.lit(False))).alias("type"))
               for i, n in enumerate(names)]
    return votes.select(F.inline(F.array(*entries))).select(F.col("ordinal").cast("int"), "name", "type")


def schema_drift_check(records: DataFrame, contract: Contract) -> DataFrame:
    """Per file with a well-formed header: each header or contract column, expected vs shown type.

    ``records`` is ``(path, header, fields)``; a file without records has one
    row with null ``fields``. Cells are voted on per file and position with
    partial aggregation; a file's votes, one per column, then meet its header
    and the contract inside one row.
    """
    cells = records.where(csvtext.header_ok(F.col("header"))).select(
        "path", "header", F.posexplode_outer("fields").alias("pos", "cell"))
    votes = cells.groupBy("path", "header", "pos").agg(F.struct(
        F.bool_and(csvtext.fits_integer(F.col("cell"))).alias("all_int"),
        F.bool_and(csvtext.fits_number(F.col("cell"))).alias("all_num"),
        F.bool_or(F.col("cell").isNotNull()).alias("any_value")).alias("vote"))
    files = votes.groupBy("path", "header").agg(F.map_from_entries(F.collect_list(
        F.struct(F.coalesce("pos", F.lit(-1)), "vote"))).alias("votes"))
    names = F.split("header", ",")
    shown = F.transform(names, lambda n, i: F.struct(n.alias("name"), i.alias("pos")))
    absent = F.transform(F.array_except(_names(contract), names),
                         lambda n: F.struct(n.alias("name"), F.lit(None).cast("int").alias("pos")))
    types = F.create_map(*[F.lit(v) for pair in contract for v in pair])
    columns = files.select("path", "votes", F.inline(F.concat(shown, absent))).select(
        "path", "name", "pos", F.try_element_at(types, F.col("name")).alias("expected_type"),
        F.try_element_at("votes", F.col("pos")).alias("vote"))
    all_int, all_num = (F.coalesce(F.col(f"vote.{v}"), F.lit(True)) for v in ("all_int", "all_num"))
    actual = F.when(F.col("pos").isNotNull(), csvtext.inferred_type(
        all_int, all_num, F.coalesce("vote.any_value", F.lit(False))))
    fits_expected = (F.when(F.col("expected_type") == "INTEGER", all_int)
                     .when(F.col("expected_type") == "FLOAT", all_num).otherwise(F.lit(True)))
    change = (F.when(F.col("pos").isNull(), F.lit("missing"))
              .when(F.col("expected_type").isNull(), F.lit("extra"))
              .when(~fits_expected, F.lit("retyped")))
    return columns.select("path", "name", "expected_type", actual.alias("actual_type"), change.alias("change"),
                          F.when(change.isNull(), F.lit("OK")).otherwise(F.lit("ERROR")).alias("status"))


def file_profile(files_text: DataFrame) -> DataFrame:
    """Bytes, lines, records, columns and dialect features of each file."""
    text = F.col("text")
    recs = csvtext.records(text)
    staged = files_text.select(
        "path", "content", "data", "text",
        F.inline(F.array(F.struct(recs.alias("_recs")))))
    header = csvtext.first_line(text)
    return staged.select(
        "path",
        F.length("content").cast("long").alias("n_bytes"),
        (F.hex(F.substring("content", 1, 2)) == "1F8B").alias("is_gzip"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long").alias("n_lines"),
        (F.size("_recs") - 1).cast("long").alias("n_records"),
        F.when(F.length(text) == 0, F.lit(0))
        .otherwise(F.length(header) - F.length(F.replace(header, F.lit(","), F.lit(""))) + 1)
        .cast("int").alias("n_columns"),
        (~F.col("data").cast("string").rlike(r"[^\x00-\x7F]")).alias("is_ascii"),
        (F.hex(F.substring("data", 1, 3)) == "EFBBBF").alias("has_bom"),
        text.contains("\r\n").alias("has_crlf"),
        text.contains('"').alias("has_quotes"),
        F.exists("_recs", lambda r: F.exists(F.regexp_extract_all(r, F.lit(r'"[^"]*+'), 0),
                                             lambda cell: cell.rlike(r"[\r\n]"))).alias("has_embedded_newlines"))


def quote_outlier_scan(files_text: DataFrame) -> DataFrame:
    """Physical lines (split at LF, numbered from 1) with ``{`` not preceded by a quote."""
    lines = files_text.select("path", F.posexplode(F.split("text", "\n", -1)).alias("_i", "line"))
    return (lines.where(F.col("line").contains("{") & ~F.col("line").contains('"{'))
            .select("path", (F.col("_i") + 1).cast("long").alias("line_no"), "line"))


def landed_file_parts(path: F.Column) -> tuple[F.Column, F.Column]:
    """(stream_id, folder date) of a path under ``raw/stream-<id>/YYYY/MM/DD/``."""
    pattern = r"^raw/stream-([0-9]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/"
    stream = F.regexp_extract(path, pattern, 1).cast("bigint")
    day = folder_date(F.regexp_extract(path, pattern, 2), F.regexp_extract(path, pattern, 3),
                      F.regexp_extract(path, pattern, 4))
    return stream, day


def daily_gate_report(parsed: DataFrame, objects: DataFrame, contract: Contract,
                      warn_pct: int = 5, fail_pct: int = 20) -> DataFrame:
    """All verdicts of each dated raw file in one row, with the worst as status.

    The size verdict compares the file's listed size with the same stream's
    landed file one day earlier (its own size when there is none).
    """
    stream, day = landed_file_parts(F.col("path"))
    files = (parsed.where(F.col("path").rlike(r"^raw/stream-[0-9]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/"))
             .select("path", "header", stream.alias("stream_id"), day.alias("ingest_date")))
    fmt_ok = csvtext.header_ok(F.col("header"))
    contract_ok = F.split(F.col("header"), ",") == _names(contract)
    verdicts = files.select(
        "path", "stream_id", "ingest_date",
        F.when(fmt_ok, F.lit("OK")).otherwise(F.lit("ERROR")).alias("header_format"),
        F.when(fmt_ok, F.when(contract_ok, F.lit("OK")).otherwise(F.lit("ERROR"))).alias("header_contract"))
    sizes = objects.select(F.col("object_path").alias("path"), "size_bytes")
    p = F.col("object_path")
    landed = objects.where(p.rlike(LANDED_PATTERN) & p.endswith("/events_export.csv"))
    l_stream, l_day = landed_file_parts(p)
    prev = landed.select(l_stream.alias("stream_id"), F.date_add(l_day, 1).alias("ingest_date"),
                         F.col("size_bytes").alias("prev_bytes")).where(F.col("ingest_date").isNotNull())
    graded = (verdicts.join(sizes, "path", "left").join(prev, ["stream_id", "ingest_date"], "left")
              .withColumn("size_delta",
                          F.when(F.col("size_bytes").isNull(), F.lit("OK")).otherwise(
                              grade_ratio(F.col("size_bytes"), F.coalesce("prev_bytes", "size_bytes"),
                                          warn_pct, fail_pct))))
    return graded.select("path", "stream_id", "ingest_date", "header_format", "header_contract", "size_delta",
                         worst_status(F.col("header_format"), F.col("header_contract"), F.col("size_delta"))
                         .alias("status"))
