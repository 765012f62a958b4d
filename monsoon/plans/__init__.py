"""One function per job.  Each takes ``(spark, tables_dir)`` plus keyword
parameters with documented defaults, and returns a DataFrame."""
