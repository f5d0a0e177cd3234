"""Jobs and queries: each reads raw tables from a folder and returns a DataFrame.

Every public function here taking ``(spark, raw_dir)`` reads the raw tables
``<raw_dir>/<table>.parquet`` (the source extract) and derives its result with
Spark.  Jobs that write (snapshots, trusted tables, catalog tables) do so under
a fresh folder inside the session's shared ``spark.checkpoint.dir``.
"""
