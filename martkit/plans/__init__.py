"""Runnable jobs.  Each public job takes ``(spark, source_dir)`` — the folder
holding the raw tables as ``<name>.parquet`` — reads whole tables and returns
a DataFrame; jobs whose contract includes publishing write their table first
and return it as read back."""
