"""Jobs: entry points taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds the landing tables as Parquet (``feeds.parquet``,
``deliveries.parquet``, ``feed_lines.parquet``, ``load_manifest.parquet``).
Each job builds its plan from those tables and returns it lazily; jobs that
write tables do so under the session's ``spark.checkpoint.dir``.
"""
