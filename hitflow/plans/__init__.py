"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the stored tables,
writes what the job produces and returns the result as a DataFrame."""
