"""Runnable jobs and queries.  Each public function takes ``(spark, folder)``,
where ``folder`` holds the input tables as ``<name>.parquet``, and returns a
DataFrame; streaming jobs run to the end of their input and return what their
sink holds."""
