"""Predefined analyses of a dataset folder. Each takes `(spark, folder)` and returns a DataFrame.

Plans that write files also take an `output` folder, which defaults to a new scratch folder.
Constants ending in `_SQL` hold the equivalent DuckDB queries, used as references in tests.
"""
