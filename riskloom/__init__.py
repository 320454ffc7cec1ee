"""riskloom: transaction-risk analytics on Spark.

Profiles payment tables, derives per-user behavioural history features and
sequence windows, prepares leak-free training sets, trains and evaluates row
and sequence scorers, chooses thresholds, and blends scores into explained
review decisions, in batch and on streams.

Subpackages:

* ``sources``   -- declared-schema readers and ingest jobs for the raw tables.
* ``functions`` -- column-level helpers (encodings, calendar, hashing, formats).
* ``operators`` -- DataFrame -> DataFrame building blocks (history windows,
  sequences, sampling, metrics, decisions, profiling, models).
* ``plans``     -- end-to-end jobs, one function per named query, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming forms of ingest and live scoring.
"""

__version__ = "0.1.0"
