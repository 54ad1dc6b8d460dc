"""Structured Streaming jobs.

Each job takes `(spark, data_dir, out_dir, pace)`. By default it processes all available data and
returns its output table; given a `TriggerConfig` with an interval, it keeps running. Progress is
checkpointed in `out_dir`, so a rerun with the same directory resumes without data loss or
duplicates.
"""
