"""Shop app metrics on Spark.

Batch and streaming jobs that turn a shop's raw app logs, order messages,
database change entries and warehouse sales rows into the figures its
dashboard shows: daily active devices, first-launch hours, new devices,
order amounts per hour and day, and comparisons with the day before.

Layout:

* ``sources``   -- declared-schema readers for the input tables and streams,
                   and the sinks (topics as files, archives, serving tables).
* ``functions`` -- column expressions shared by the jobs (JSON, form bodies,
                   time labels, numerals).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms, one per step.
* ``plans``     -- runnable jobs over a folder of tables, one per report or
                   batch rebuild; each takes ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs with checkpoints.
"""

__all__ = ["schemas", "workspace"]
