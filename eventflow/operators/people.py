"""Browsers of one person, joined through the customer ids that they signed in with."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F


def person_ids(events: DataFrame, work: str) -> DataFrame:
    """``(user_pseudo_id, person_id, n_browsers, n_user_ids)`` of every browser.

    A chain of shared customer ids of any length joins browsers; ``person_id``
    is the least of them. In each round a browser takes the least person known
    to its customers, and then the person of that person, so long chains take
    few rounds. Rounds are written under ``work``, a folder that all executors share.
    """
    spark, folder = events.sparkSession, f"{work}/{uuid.uuid4().hex}"

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = events.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id", F.nullif("user_id", F.lit("")).alias("user_id"))
    pairs = kept(known.distinct(), "pairs")
    links = pairs.where(F.col("user_id").isNotNull())
    persons = links.select("user_pseudo_id", F.col("user_pseudo_id").alias("person_id")).distinct()
    changed, turn = True, 0
    while changed:
        customers = links.join(persons, "user_pseudo_id").groupBy("user_id").agg(F.min("person_id").alias("person_id"))
        least = links.join(customers, "user_id").groupBy("user_pseudo_id").agg(F.min("person_id").alias("person_id"))
        least = kept(least, f"least-{turn}")
        further = least.select(F.col("user_pseudo_id").alias("person_id"), F.col("person_id").alias("further"))
        jumped = kept(least.join(further, "person_id").select("user_pseudo_id", F.col("further").alias("person_id")), f"persons-{turn}")
        moved = jumped.join(persons.withColumnRenamed("person_id", "before"), "user_pseudo_id").where("person_id != before")
        changed, persons, turn = not moved.isEmpty(), jumped, turn + 1
    counts = links.join(persons, "user_pseudo_id").groupBy("person_id").agg(
        F.count_distinct("user_pseudo_id").alias("n_browsers"), F.count_distinct("user_id").alias("n_user_ids"))
    found = persons.join(counts, "person_id")
    return pairs.select("user_pseudo_id").distinct().join(found, "user_pseudo_id", "left").select(
        "user_pseudo_id", F.coalesce("person_id", "user_pseudo_id").alias("person_id"),
        F.coalesce("n_browsers", F.lit(1)).cast("long").alias("n_browsers"), F.coalesce("n_user_ids", F.lit(0)).cast("long").alias("n_user_ids"))
