"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before kept. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.llm import bpe, mixing, simhash, substrings, toxicity
from eventflow.llm.common import shared_folder
from eventflow.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model lets pass; it learns from three quarters of the labels."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.without_toxic(docs, labels)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the least ``doc_id``."""
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without passages of 50 words that an earlier document has; ``n_chars`` follows."""
    kept = substrings.remove_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The production mix of domains, languages and sources; a document can occur once per epoch.

    ``n_chars`` follows the text, of which the mix may take the first words only.
    """
    drawn = mixing.production_mix(docs)
    return drawn.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, text)``: token ids, and the text that they decode to."""
    coded = bpe.encode(docs, bpe.read_definition(), with_text=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", draw_mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the last one's rows."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
