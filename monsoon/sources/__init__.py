"""Readers and writers: Parquet tables, topic log, target tables, JDBC, HTTP."""
