"""Predefined queries. Each takes a SparkSession and a landing directory and returns a DataFrame.

Queries that load tables or run streams write to a fresh workspace under ``spark.checkpoint.dir``,
then read back and return the output. Most queries have a companion ``.sql`` file with the
equivalent DuckDB statement; the tests compare the two results.
"""

import datetime as dt

# The as-of date for the queries, and the current and past seasons relative to it.
TODAY = dt.date(2026, 3, 10)
CURRENT_SEASON = "2025-26"
PAST_SEASONS = ("2023-24", "2024-25")
