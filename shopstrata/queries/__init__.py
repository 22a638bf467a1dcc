"""Entry points that run each job on a snapshot directory: ``query(spark, data_dir)`` returns a DataFrame.

A snapshot directory holds exported tables as ``<name>.parquet`` and is read-only. A job that writes
tables gets a new environment under ``spark.checkpoint.dir``, so it can be tested, benchmarked or audited on real
data without affecting a live environment. The ``sql`` directory defines the expected results in DuckDB SQL.
"""
