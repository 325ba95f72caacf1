"""The saved contract: a JSON array of ``{name, type[, mode]}`` objects in column order."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eventflow.contract import CONTRACT_TYPES

ENTRY_SCHEMA = "array<struct<name: string, type: string, mode: string>>"


def contract_from_schema(schema: T.StructType, exclude: tuple[str, ...] = ("ingest_date", "source_file")
                         ) -> list[tuple[str, str]]:
    """(name, contract type) of a table schema, in column order."""
    return [(f.name, CONTRACT_TYPES[f.dataType.simpleString()]) for f in schema.fields if f.name not in exclude]


def save_contract(pairs: list[tuple[str, str]], path: str) -> None:
    """Write the contract as a JSON array of {name, type} (one small file)."""
    from pyarrow import fs

    if "://" in path:
        filesystem, target = fs.FileSystem.from_uri(path)
    else:
        filesystem, target = fs.LocalFileSystem(), path
    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
    body = json.dumps([{"name": n, "type": t} for n, t in pairs], indent=2).encode("utf-8")
    with filesystem.open_output_stream(target) as out:
        out.write(body)


def read_contract(spark: SparkSession, path: str) -> DataFrame:
    """``(ordinal, name, type, mode)`` per array element; mode null where absent."""
    doc = spark.read.text(path, wholetext=True)
    entries = doc.select(F.posexplode(F.from_json("value", ENTRY_SCHEMA)).alias("_i", "e"))
    return entries.select((F.col("_i") + 1).cast("int").alias("ordinal"),
                          F.col("e.name").alias("name"), F.col("e.type").alias("type"),
                          F.col("e.mode").alias("mode"))
