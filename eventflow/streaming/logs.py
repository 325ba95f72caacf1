"""Alert entries selected from the run log as it arrives as a stream.

The filter is stateless and the Parquet file sink commits each micro-batch
exactly once through its log, so every arriving entry is emitted once, also
across a restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.runlog import LOG_COLUMNS, LOG_SCHEMA, log_alert_filter


def start_log_alerts(log_stream: DataFrame, work: str, component: str = "ingest", min_severity: str = "ERROR",
                     available_now: bool = True) -> StreamingQuery:
    alerts = log_alert_filter(log_stream, component, min_severity).select(*LOG_COLUMNS)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", f"{work}/alerts").option("checkpointLocation", f"{work}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def log_alerts(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{work}/alerts")
