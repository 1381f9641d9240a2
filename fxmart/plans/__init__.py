"""End-to-end jobs.

Each job function takes ``(spark, source_dir)``: it reads its input tables
from ``<source_dir>/<name>.parquet``, writes what it loads into a fresh
warehouse under the session's checkpoint folder, and returns the job's
result as a DataFrame read back from what was written (or, for read-only
reports, the lazy result itself).
"""
