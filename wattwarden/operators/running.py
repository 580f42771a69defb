"""Running sums, minima, maxima, row positions and ranks over series of any length.

Each combines a window function within the segment with one summary row per other segment.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wattwarden.operators.segments import SEGMENT_COL, ensure_segmented
from wattwarden.session import materialize

_FRAME_ENDS = {
    "before": -1,
    "through": 0,
    "onward": 0,
    "all": Window.unboundedFollowing,
}


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over a window frame within a series.

    ``span`` selects the frame: ``before`` is the preceding rows, ``through`` also includes the
    current row, ``onward`` is the current and following rows, and ``all`` is the whole series.
    The sum of an empty frame is 0.
    """

    aggregate: Literal["sum", "min", "max"]
    value: Column
    span: Literal["before", "through", "onward", "all"] = "through"

    def over(self, partition_cols: Sequence[str], order: str) -> Column:
        """Return the aggregate as a window expression."""
        sort_order = desc(order) if self.span == "onward" else asc(order)
        window = Window.partitionBy(*partition_cols).orderBy(sort_order)
        frame = window.rowsBetween(Window.unboundedPreceding, _FRAME_ENDS[self.span])
        return call_function(self.aggregate, self.value).over(frame)

    def over_other_segments(self, key: str, summary: Column) -> Column:
        """Aggregate ``summary``, which has one row per segment, over the segments in the span."""
        sort_order = desc(SEGMENT_COL) if self.span == "onward" else asc(SEGMENT_COL)
        frame_end = _FRAME_ENDS["all" if self.span == "all" else "before"]
        window = Window.partitionBy(key).orderBy(sort_order)
        return call_function(self.aggregate, summary).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def combine(self, within_segment: Column, cross_segment: Column) -> Column:
        """Merge the partial aggregate of the current segment with that of the other segments."""
        if self.span == "all":
            within_segment = when(cross_segment.isNull(), within_segment)
        if self.aggregate == "sum":
            return coalesce(within_segment, lit(0)) + coalesce(cross_segment, lit(0))
        return (least if self.aggregate == "min" else greatest)(
            within_segment, cross_segment
        )


def with_running_aggregates(
    rows: DataFrame,
    key: str = "series_id",
    order: str = "ts",
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates. ``order`` must be unique within a series."""
    rows = ensure_segmented(rows, key, order)
    summary_df = (
        rows.filter(F.col(SEGMENT_COL) > 0)
        .groupBy(key, SEGMENT_COL)
        .agg(
            *(
                call_function(agg.aggregate, agg.value).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    carry_cols = {name: f"{name}_elsewhere" for name in aggregates}
    summary_df = summary_df.select(
        key,
        SEGMENT_COL,
        *(
            agg.over_other_segments(key, F.col(name)).alias(carry_cols[name])
            for name, agg in aggregates.items()
        ),
    )
    return (
        rows.withColumns(
            {
                name: agg.over([key, SEGMENT_COL], order)
                for name, agg in aggregates.items()
            }
        )
        .join(summary_df, [key, SEGMENT_COL], "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col(carry_cols[name]))
                for name, agg in aggregates.items()
            }
        )
        .drop(*carry_cols.values())
    )


def with_position(
    rows: DataFrame, key: str = "series_id", order: str = "ts"
) -> DataFrame:
    """Add each row's zero-based ``position`` in its series and the series' ``total_rows``."""
    one = lit(1)
    return with_running_aggregates(
        rows,
        key,
        order,
        position=RunningAggregate("sum", one, "before"),
        total_rows=RunningAggregate("sum", one, "all"),
    )


def with_rank(rows: DataFrame, *sort_cols: Column) -> DataFrame:
    """Add a one-based ``rank`` within the series, by ascending ``sort_cols``, and ``total_rows``.

    The sort key must be unique within a series. Rows are re-segmented by that key, so even the
    full ranking of a very large series is distributed across many tasks.
    """
    sort_key = struct(*(col.alias(f"part_{i}") for i, col in enumerate(sort_cols)))
    keyed_df = materialize(rows.drop(SEGMENT_COL).withColumn("sort_key", sort_key))
    ranked_df = with_position(keyed_df, order="sort_key").withColumn(
        "rank", F.col("position") + 1
    )
    return ranked_df.drop(SEGMENT_COL, "sort_key", "position")
