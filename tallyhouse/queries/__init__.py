"""Ready-to-run queries that take a SparkSession and a directory of ``<table>.parquet`` extracts.

Each query calls an operator or job with its input tables and default parameters. Any output is
written to a new directory in the shared scratch space. The ``sql`` directory holds DuckDB SQL
equivalents of the exact queries, which the tests use as reference implementations.
"""

from datetime import date

# Default reporting date: the end of the first half of 2024.
AS_OF = date(2024, 6, 30)
