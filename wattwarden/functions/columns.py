"""Helpers for naming and selecting columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def prevent_filter_pushdown(df: DataFrame, *column_names: str) -> DataFrame:
    """Make downstream filters use the columns' computed values rather than inline their expressions.

    Spark pushes a filter through a projection by inlining the column's expression once per
    reference. For a large expression, this causes repeated evaluation and generated code too large
    for the JIT compiler. Filters on a generator's output cannot be pushed below it, so this passes
    the columns through a single-row generator.
    """
    column_list = ", ".join(map(quoted, column_names))
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )
