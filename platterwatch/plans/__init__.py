"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query runs operators and jobs on the tables in one data directory with the default settings.
Any writes go to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``<module>_sql`` with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
