"""eventflow: load and analyse daily web-analytics event exports with Spark.

The package lands raw CSV exports (cells hold multi-line JSON), checks them
against a column contract and volume thresholds, loads them into a Parquet
event table partitioned by ingest date, and publishes the analytic views
(daily KPIs, page views, ranked page titles) on top of that table.

Layout:

* ``functions``  -- column expressions (dates, JSON parameters, CSV text, grades)
* ``sources``    -- raw files, CSV records, the contract, the event table
* ``operators``  -- DataFrame -> DataFrame building blocks (views, gates, ...)
* ``plans``      -- jobs that bind tables to operators, one per named query
* ``streaming``  -- Structured Streaming versions of the views and the loader
"""

__all__ = ["session"]
