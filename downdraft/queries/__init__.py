"""Predefined queries over a data folder (see ``sources.tables``), each a function of ``(spark, data_dir)``.

Queries run the operators and jobs with default settings. Scalers, models and reports are saved to a
persistent folder (see ``sources.outputs``), and tables that a query returns in full to a scratch folder.
Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL, and
the tests compare the two results.
"""
