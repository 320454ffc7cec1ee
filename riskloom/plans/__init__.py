"""End-to-end jobs: one function per named query, each ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.
"""
