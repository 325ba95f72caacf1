"""Incremental loader: gate and load each newly landed file exactly once.

The landing folder is read as a stream of file names (paths, sizes and
times, never contents); the checkpoint remembers which files were seen, so a
restarted query picks up only new ones. Each micro-batch checks headers with
a bounded read and reads records with the splittable reader, so one large
file is spread over many tasks, then runs the same grading and write as the
daily job. Its per-file outcome is written under the batch id, replacing
that batch's earlier attempt, and the table write replaces each file's own
partition, so a batch that is run again changes nothing. A failing file is
logged and skipped; later files still load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators import filegates as fg
from eventflow.plans.loads import Gates, gate_and_load_folder

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_BYTES = 1 << 30  # a batch has some cost of its own, so many small files share one
RESULT_COLUMNS = ["path", "stream_id", "ingest_date", "status", "n_rows"]


def landed_file_stream(spark: SparkSession, landing_root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Files under ``landing_root/raw`` as they appear, oldest first, paths relative to the root."""
    base = landing_root.rstrip("/")
    stream = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFileAge", "36500d")  # a file that lands late is loaded like any other
              .option("recursiveFileLookup", "true").option("maxBytesPerTrigger", batch_bytes)
              .load(f"{base}/raw"))
    start = F.instr(F.col("path"), base + "/raw/") + F.lit(len(base) + 1)
    # Only names, sizes and times are selected, so the source never reads file contents.
    return stream.select(F.substring(F.col("path"), start, F.lit(1 << 30)).alias("path"),
                         F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified"))


def start_incremental_load(spark: SparkSession, landing_root: str, work: str, contract: list[tuple[str, str]],
                           sizes: DataFrame, batch_bytes: int = BATCH_BYTES, available_now: bool = True) -> StreamingQuery:
    """Start the loader over ``landing_root``; the event table and log live under ``work``.

    ``sizes`` is ``(stream_id, ingest_date, size_bytes)`` of landed files (from
    the landing listing) for the size gate.
    """
    table, log, results = f"{work}/tables/web_events", f"{work}/run_log", f"{work}/results"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id, day = fg.landed_file_parts(F.col("path"))
        files = batch.select("path", stream_id.alias("stream_id"), day.alias("ingest_date"))
        day_before = files.select("stream_id", F.date_sub("ingest_date", 1).alias("ingest_date")).distinct()
        known = sizes.join(F.broadcast(day_before), ["stream_id", "ingest_date"], "left_semi")  # not all that ever landed
        outcome = gate_and_load_folder(spark, landing_root, files, contract, table, sizes=known, gates=Gates(),
                                       log_path=log, component="ingest", run_id=f"stream-{batch_id}")
        (outcome.verdicts.select(*RESULT_COLUMNS).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(results))
        outcome.verdicts.unpersist()

    files = landed_file_stream(spark, landing_root, batch_bytes)
    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_results(spark: SparkSession, work: str) -> DataFrame:
    """One row per landed file the loader has processed (its latest outcome)."""
    res = spark.read.parquet(f"{work}/results")
    latest = Window.partitionBy("path").orderBy(F.col("batch_id").desc())
    return res.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select(*RESULT_COLUMNS)
