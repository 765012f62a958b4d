"""monsoon: collect, clean, load and analyse weather observations on Spark.

The library turns the raw output of a weather fetch job (HTTP responses and
the regional topic log they are published to) into validated, typed rows in
per-region target tables, and runs the monitoring and analytics jobs a data
team needs on top of them.  Every job is a DataFrame / Structured Streaming
plan; nothing is collected to the Spark driver except small, size-checked
configuration tables.

Sub-packages:

* ``functions``  -- column expressions: document parsing, unit and time
  conversion, country names, text normalisation.
* ``operators``  -- DataFrame -> DataFrame building blocks: table contracts,
  deduplication, dense surrogate ids, bucketed series windows, sketches,
  clustering and models.
* ``sources``    -- readers and writers: Parquet tables, the topic log
  (Kafka or Parquet), Parquet target tables, JDBC profiles, HTTP fetch.
* ``plans``      -- one function per job, taking ``(spark, tables_dir)``.
* ``streaming``  -- the long-running stream jobs.
"""
