"""Raw CSV exports: records, cells, header checks, contract scans, profiles."""

from __future__ import annotations

import csv
import gzip
import io

import duckdb
import pytest

from conftest import data_dir
from eventflow.contract import EVENT_CONTRACT
from eventflow.operators import filegates as fg
from eventflow.sources.csvfiles import headers, parsed_files, record_rows, with_text

FILE_SCHEMA = "path string, content binary"
SMALL = [("a", "INTEGER"), ("b", "STRING"), ("c", "FLOAT")]

# Invented files covering the dialect: quoted line breaks, doubled quotes, a
# quoted empty cell, CRLF endings, gzip, a BOM, and records that do not fit.
CASES = {
    "raw/s/multi.csv": 'a,b,c\n1,"x\n""y"", z",2.5\n3,,\n4,"",1e3\n',
    "raw/s/crlf.csv": 'a,b,c\r\n1,"p\r\nq",0.5\r\n2,r,\r\n',
    "raw/s/bom.csv": '﻿a,b,c\n5,"{""k"": ""v\\""w""}",7\n',
    "raw/s/header_only.csv": "a,b,c\n",
    "raw/s/empty.csv": "",
    "raw/s/bad_int.csv": "a,b,c\n1,x,2\nnope,y,3\n",
    "raw/s/short.csv": "a,b,c\n1,x\n",
    "raw/s/long.csv": "a,b,c\n1,x,2,9\n",
    "raw/s/no_final_newline.csv": "a,b,c\n1,x,2",
}


def make_files(spark, cases=CASES, gz=("raw/s/multi.csv",)):
    rows = [(p, t.encode("utf-8")) for p, t in cases.items()]
    rows += [(p + ".gz", gzip.compress(cases[p].encode("utf-8"))) for p in gz]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def python_records(text: str) -> list[list]:
    """Brute force: the standard library reader, empty unquoted cells as None."""
    reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
    return [r for r in reader][1:]


def test_records_match_python_reader_on_invented_files(spark):
    got = {}
    for r in record_rows(parsed_files(make_files(spark))).collect():
        got.setdefault(r.path, []).append((r.record_no, list(r.fields)))
    for path, text in CASES.items():
        want = python_records(text)
        rows = [f for _, f in sorted(got.get(path, []))]
        assert rows == want, path
    assert sorted(got["raw/s/multi.csv.gz"]) == sorted(got["raw/s/multi.csv"])
    assert got["raw/s/multi.csv"][0][1] == ["1", 'x\n"y", z', "2.5"]
    assert sorted(got["raw/s/multi.csv"])[2][1] == ["4", "", "1e3"]


def test_header_checks(spark):
    # Invented headers: good, swapped, upper case, missing, quoted, spaced, BOM, trailing comma.
    texts = {"ok": "a,b,c\n", "swap": "b,a,c\n", "upper": "A,b,c\n", "short": "a,b\n",
             "one": "a\n", "quoted": '"a",b,c\n', "space": "a, b,c\n", "bom": "﻿a,b,c\n",
             "trail": "a,b,c,\n", "blank": "\na,b,c\n", "cr": "a,b,c\rx"}
    files = spark.createDataFrame([(k, v.encode()) for k, v in texts.items()], FILE_SCHEMA)
    fmt = {r.path: r.status for r in fg.header_format_check(headers(files)).collect()}
    assert {k for k, v in fmt.items() if v == "OK"} == {"ok", "swap", "upper", "short", "cr"}
    con = {r.path: (r.status, r.missing, r.extra) for r in fg.header_contract_check(headers(files), SMALL).collect()}
    assert con == {"ok": ("OK", [], []), "swap": ("ERROR", [], []), "upper": ("ERROR", ["a"], ["A"]),
                   "short": ("ERROR", ["c"], []), "cr": ("OK", [], [])}


def test_record_contract_reasons_and_scan(spark):
    parsed = parsed_files(make_files(spark))
    reasons = {(r.path, r.record_no): r.reason
               for r in fg.record_contract_check(record_rows(parsed), SMALL).collect()}
    assert reasons == {("raw/s/bad_int.csv", 2): "type:a", ("raw/s/short.csv", 1): "cell_count",
                       ("raw/s/long.csv", 1): "cell_count"}
    checked = fg.file_fits(parsed, SMALL)
    good = fg.typed_records(record_rows(checked.where("fits")), SMALL).collect()
    paths = {r.path for r in good}
    assert "raw/s/bad_int.csv" not in paths and "raw/s/short.csv" not in paths
    assert "raw/s/header_only.csv" not in paths and "raw/s/empty.csv" not in paths
    multi = sorted((r.a, r.b, r.c) for r in good if r.path == "raw/s/multi.csv")
    assert multi == [(1, 'x\n"y", z', 2.5), (3, None, None), (4, "", 1000.0)]


def test_type_inference_votes(spark):
    parsed = parsed_files(make_files(spark, gz=()))
    recs = record_rows(parsed.where("path in ('raw/s/multi.csv', 'raw/s/crlf.csv')"))
    got = [tuple(r) for r in fg.votes_to_types(fg.column_type_votes(recs, 3), ["a", "b", "c"]).collect()]
    assert got == [(1, "a", "INTEGER"), (2, "b", "STRING"), (3, "c", "FLOAT")]


def test_file_profile_flags(spark):
    prof = {r.path: r for r in fg.file_profile(with_text(make_files(spark))).collect()}
    assert prof["raw/s/multi.csv.gz"].is_gzip and not prof["raw/s/multi.csv"].is_gzip
    assert prof["raw/s/multi.csv"].n_records == 3 and prof["raw/s/multi.csv"].n_lines == 5
    assert prof["raw/s/multi.csv"].has_embedded_newlines and not prof["raw/s/short.csv"].has_embedded_newlines
    assert prof["raw/s/crlf.csv"].has_crlf and prof["raw/s/bom.csv"].has_bom
    assert not prof["raw/s/bom.csv"].is_ascii and prof["raw/s/short.csv"].is_ascii
    assert (prof["raw/s/empty.csv"].n_columns, prof["raw/s/empty.csv"].n_records) == (0, 0)
    assert prof["raw/s/long.csv"].n_columns == 3


def test_quote_outliers(spark):
    text = 'a,b\n1,"{\n  ""k"": {\n}"\n2,{x}\n'
    files = spark.createDataFrame([("f", text.encode())], FILE_SCHEMA)
    got = [(r.line_no, r.line) for r in fg.quote_outlier_scan(with_text(files)).orderBy("line_no").collect()]
    assert got == [(3, '  ""k"": {'), (5, "2,{x}")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_files_match_python_reader(spark, folder):
    """Every record of every export file, against the brute-force reader."""
    d = data_dir(folder)
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{d}/export_files.parquet')").fetchall()
    want = {}
    for path, content in rows:
        data = gzip.decompress(content) if path.endswith(".gz") else content
        for i, rec in enumerate(python_records(data.decode("utf-8")), start=1):
            want[(path, i)] = rec
    files = spark.read.parquet(f"{d}/export_files.parquet").select("path", "content")
    got = {(r.path, r.record_no): list(r.fields) for r in record_rows(parsed_files(files)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_contract_scan_on_export_files(spark):
    d = data_dir("sf0.01")
    files = spark.read.parquet(f"{d}/export_files.parquet").select("path", "content")
    parsed = parsed_files(files)
    bad = {r.path for r in fg.record_contract_check(record_rows(parsed), EVENT_CONTRACT).collect()}
    checked = fg.file_fits(parsed, EVENT_CONTRACT)
    assert {r.path for r in checked.where("NOT fits").collect()} == bad
    loaded = fg.typed_records(record_rows(checked.where("fits")), EVENT_CONTRACT)
    assert loaded.columns == ["path"] + [n for n, _ in EVENT_CONTRACT]
    assert not ({r.path for r in loaded.select("path").distinct().collect()} & bad)


def test_header_of_damaged_and_split_files(spark):
    """Invented files: a cut-off archive has no header; line breaks of any kind end one."""
    packed = gzip.compress(b"a,b\r1,2\n" * 1000)
    rows = [("cut.gz", packed[:-20]), ("whole.gz", packed), ("cr.csv", b"a,b\rc"), ("bad.csv", b"a\xff,b\r\n"), ("no.csv", b"")]
    got = dict(headers(spark.createDataFrame(rows, "path string, content binary")).select("path", "header").collect())
    assert got == {"cut.gz": None, "whole.gz": "a,b", "cr.csv": "a,b", "bad.csv": "a\ufffd,b", "no.csv": ""}
