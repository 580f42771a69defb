"""Rolling mean and standard deviation in O(log window size) time per row.

Spark re-aggregates a sliding frame for every row: 72 updates for a 72-row window and 672 for a
week. This module instead merges a few sub-windows, fetched from earlier rows with ``lag``: 72 rows
are 4 windows of 18, each of which is 3 windows of 6. All levels share one sort.

Windows are merged by count, mean and M2, the sum of squared deviations (Chan, Golub and LeVeque,
1983). Unlike subtracting cumulative sums, this stays numerically stable near a 1000x spike, and
the standard deviation of constant values is exactly 0.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattwarden.functions.columns import prevent_filter_pushdown, quoted
from wattwarden.operators.segments import SegmentPlan

# Windows up to this size are aggregated row by row; larger ones are merged from sub-windows.
_MAX_PARTS = 8
_OUTPUT_COLUMNS = ("rolling_count", "rolling_mean", "rolling_std")


class _PartialMoments(NamedTuple):
    """SQL expressions for the moments of a row range. The mean is null if all values are null."""

    count: str
    mean: str
    squares: str


def with_rolling_moments(
    df: DataFrame,
    value_col: str,
    segments: SegmentPlan,
    window_size: int,
    skip: int = 0,
) -> DataFrame:
    """Add rolling statistics over the ``window_size`` rows ending ``skip`` rows before each row.

    ``df`` must come from :meth:`SegmentPlan.gather`. Nulls count towards the window size but are
    excluded from the statistics. ``rolling_count`` is the number of non-null values.
    ``rolling_mean`` is null if there are none, and ``rolling_std``, the sample standard deviation,
    is null if there are fewer than two.
    """
    if window_size < 1:
        raise ValueError(f"a window needs at least one row, not {window_size}")
    merged_df, (count, mean, m2) = _with_window_moments(
        df, quoted(value_col), segments.over, window_size, skip
    )
    moments_df = merged_df.selectExpr(
        *(quoted(name) for name in df.columns if name not in _OUTPUT_COLUMNS),
        f"{count} AS rolling_count",
        f"{mean} AS rolling_mean",
        f"if({count} > 1, sqrt({m2} / ({count} - 1)), NULL) AS rolling_std",
    )
    return prevent_filter_pushdown(moments_df, *_OUTPUT_COLUMNS)


def _with_window_moments(
    df: DataFrame, value_sql: str, over_clause: str, window_size: int, skip: int
) -> tuple[DataFrame, _PartialMoments]:
    """Return ``df`` with temporary columns, and the names of the window's three moment columns."""
    lag_exprs, partials, covered_rows = [], [], 0
    if window_size > _MAX_PARTS:
        subwindow_size = window_size // _choose_fan_out(window_size)
        df, subwindow = _with_window_moments(
            df, value_sql, over_clause, subwindow_size, skip
        )
        partials.append(subwindow)
        covered_rows = window_size // subwindow_size * subwindow_size
        for offset in range(subwindow_size, covered_rows, subwindow_size):
            lag_exprs += [
                f"lag({name}, {offset}) {over_clause} AS {name}_back_{offset}"
                for name in subwindow
            ]
            partials.append(
                _PartialMoments(*(f"{name}_back_{offset}" for name in subwindow))
            )
    for offset in range(covered_rows, window_size):
        lag_exprs.append(
            f"lag({value_sql}, {skip + offset}) {over_clause} AS _back_{offset}"
        )
        partials.append(
            _PartialMoments(f"int(_back_{offset} IS NOT NULL)", f"_back_{offset}", "0D")
        )
    merged = _PartialMoments(
        *(f"_{name}_of_{window_size}" for name in _PartialMoments._fields)
    )
    return (
        df.selectExpr("*", *lag_exprs).selectExpr(
            "*", *_merge_moments_sql(partials, merged)
        ),
        merged,
    )


def _choose_fan_out(window_size: int) -> int:
    """Choose a sub-window count that minimises the remainder, then balances work across levels."""
    ideal_fan_out = window_size ** (1 / math.ceil(math.log(window_size, _MAX_PARTS)))
    return min(
        range(2, _MAX_PARTS + 1),
        key=lambda n: (window_size % n, abs(n - ideal_fan_out)),
    )


def _merge_moments_sql(
    partials: list[_PartialMoments], merged: _PartialMoments
) -> list[str]:
    def null_safe_sum(terms) -> str:
        return " + ".join(f"coalesce({term}, 0)" for term in terms)

    # Averaging offsets from one of the partial means keeps the mean of constant values exact.
    origin = f"{merged.mean}_origin"
    offset_sum = null_safe_sum(
        f"{count} * ({mean} - {origin})" for count, mean, _ in partials
    )
    merged_m2 = null_safe_sum(
        f"{m2} + {count} * ({mean} - {merged.mean}) * ({mean} - {merged.mean})"
        for count, mean, m2 in partials
    )
    return [
        f"{null_safe_sum(partial.count for partial in partials)} AS {merged.count}",
        f"coalesce({', '.join(partial.mean for partial in partials)}) AS {origin}",
        f"{origin} + ({offset_sum}) / greatest({merged.count}, 1) AS {merged.mean}",
        f"{merged_m2} AS {merged.squares}",
    ]
