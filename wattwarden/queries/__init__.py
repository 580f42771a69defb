"""Built-in queries. Each takes a Spark session and a directory of input tables.

Queries that write tables use a new run directory under ``spark.checkpoint.dir``. Each module has
a ``_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""

from datetime import datetime, timezone

# The reporting date used by the built-in queries.
NOW = datetime(2025, 5, 3, tzinfo=timezone.utc)
