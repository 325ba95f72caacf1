"""Raw export files as DataFrames: bytes, text, records and cells.

A *raw files* frame has one row per file: ``path`` (relative to the landing
root), ``content`` (the stored bytes) and optionally ``modified``; it is the
shape of Spark's ``binaryFile`` source and of the ``export_files`` table.
Everything below is computed per file, inside the row that holds it, so no
record crosses a shuffle to be reassembled: files are the unit of
parallelism, as with Spark's own multi-line CSV reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventflow.functions import csvtext


def _unpack_udf(header_only: bool):
    """Arrow-batched gunzip; built here so it pickles without this package.

    A damaged file gives null. With ``header_only`` it is still unpacked to its
    end, piece by piece, but only its first line is kept.
    """

    @F.pandas_udf("binary")
    def unpack(content):
        import gzip
        import io
        import re
        import zlib

        def first_line(packed):
            line, ended = b"", False
            with gzip.open(io.BytesIO(packed)) as stream:
                while piece := stream.read(1 << 20):
                    if not ended:
                        part = re.match(rb"[^\r\n]*", piece)[0]
                        line, ended = line + part, len(part) < len(piece)
            return line

        def one(packed):
            if packed is None:
                return None
            try:
                return first_line(packed) if header_only else gzip.decompress(packed)
            except (OSError, EOFError, zlib.error):
                return None

        return content.map(one)

    return unpack


def read_binary_files(spark: SparkSession, root: str) -> DataFrame:
    """Files under ``root`` as a raw files frame (paths relative to the root)."""
    base = root.rstrip("/")
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base))
    start = F.instr(F.col("path"), base) + F.lit(len(base) + 1)
    rel = F.substring(F.col("path"), start, F.lit(1 << 30))
    return df.select(rel.alias("path"), "content", F.col("modificationTime").alias("modified"))


def unpacked(files: DataFrame, plain: Column, header_only: bool = False) -> Column:
    """``plain``, or for paths ending in ``.gz`` what their content unpacks to.

    One expression for both kinds, so files are read once; the bytes of plain
    ones are not sent to Python.
    """
    is_gz = files["path"].endswith(".gz")
    return F.when(is_gz, _unpack_udf(header_only)(F.when(is_gz, files["content"]))).otherwise(plain)


def with_text(files: DataFrame) -> DataFrame:
    """Add ``data`` (the content, unpacked if gzipped) and ``text`` (UTF-8; invalid bytes become U+FFFD).

    A table of file bytes is often a handful of large rows in one Parquet
    split, so files are dealt out by path before they are parsed.
    """
    files = files.repartition("path")
    return (files.withColumn("data", unpacked(files, files["content"]))
            .withColumn("text", F.make_valid_utf8(F.col("data").cast("string"))))


def parsed_files(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per file: ``header`` (first line), ``recs`` (record texts after the header) and ``size_bytes``, unpacked.

    The text is cut into records once, behind a Generate node, so the regex
    work is not repeated by later projections.
    """
    staged = with_text(files).select("path", *keep, F.length("data").cast("long").alias("size_bytes"), csvtext.first_line(F.col("text")).alias("header"),
                                     F.inline(F.array(F.struct(csvtext.records(F.col("text")).alias("_all")))))
    return staged.select("path", *keep, "size_bytes", "header",
                         F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(0))).alias("recs"))


def record_rows(parsed: DataFrame, keep: tuple[str, ...] = (), outer: bool = False) -> DataFrame:
    """One row per data record: ``record_no`` (1-based after the header) and ``fields``, its cells.

    Cells are cut after records have become rows of their own, so no row holds
    a file's cells. With ``outer`` a file without records gives one row with nulls.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return (parsed.select("path", *keep, explode("recs").alias("_i", "_rec"))
            .select("path", *keep, (F.col("_i") + 1).cast("long").alias("record_no"),
                    F.explode(F.array(csvtext.cells(F.col("_rec")))).alias("fields")))


def headers(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per file: only its first line as ``header``, cut while files are read."""
    text = files["content"].cast("string")
    line = F.substring_index(F.substring_index(text, "\n", 1), "\r", 1).cast("binary")
    return files.select("path", *keep, F.make_valid_utf8(
        unpacked(files, line, header_only=True).cast("string")).alias("header"))


def file_records(files: DataFrame) -> DataFrame:
    """``(path, record_no, fields)`` of raw files given as rows of bytes."""
    return record_rows(parsed_files(files))
