"""End-to-end jobs. Each job is a DataFrame function plus a ``*_job(spark, folder)``
wrapper that reads the named Parquet tables of ``folder`` and applies it."""
