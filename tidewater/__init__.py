"""tidewater: click, transaction and payment event pipelines on Apache Spark.

The package turns message-log records (clicks as JSON, transactions as CSV,
payments as JSON) into typed tables, counts and sums them in tumbling time
windows, keeps keyed reports current with replay-safe upserts and answers the
dashboard queries that read those reports.  Every transform is a function from
DataFrame to DataFrame, so the same code runs on a bounded table and under
Structured Streaming.

Modules: ``schemas`` (fixed record schemas), ``session`` (UTC, scratch
folders), ``fs`` (file-system helpers), ``sources`` (tables, topics, JDBC),
``functions`` (column expressions), ``operators`` (ingest, windows, reports,
serving, publish, generate), ``streaming`` (jobs, runner, keyed sinks) and
``plans`` (one function per query, and the command line).
"""

__version__ = "0.1.0"

__all__ = ["session", "schemas", "__version__"]
