"""Runnable jobs over a folder of input tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame.  Jobs that write tables put them in ``out_dir`` (by default a
fresh folder under the session's checkpoint folder) and return what they
wrote, read back.
"""

# Dashboard day and backfill range used when a caller gives none.
DEFAULT_DAY = "2024-03-01"
DEFAULT_FIRST_DAY = "2024-02-19"
DEFAULT_LAST_DAY = "2024-03-19"
