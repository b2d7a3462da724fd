"""Runnable jobs and reports, each a function of (spark, tables_dir).

``tables_dir`` holds one Parquet table per input name (``topic_messages``,
``meter_files``, ``meter_readings``, ``tariffs``, ``meter_users``,
``status_cells``).  Jobs that write keep their state and outputs in a fresh
folder under ``spark.checkpoint.dir`` and return what they stored, read back.
"""
