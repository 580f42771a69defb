"""Mitigate data skew by splitting long series into segments that separate tasks can process.

``Window.partitionBy("series_id")`` sends every row of a series to one task, and one densely metered
series can be a third of the table. Operators therefore partition by series *and* segment: a
contiguous range of the series. Short series are not split and use segment 0; long ones are split
into segments 1, 2, ... in order.

Split points come from a sample, as in range partitioning. They only affect load balancing: every
operator returns the same rows regardless of the split points.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    lead,
    lit,
    sequence,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from wattwarden.functions.columns import prevent_filter_pushdown, quoted
from wattwarden.session import estimate_shuffle_partitions

SEGMENT_COL = "_segment"
IS_CONTEXT_COL = "_is_context"

SEGMENT_ROWS_SETTING = "spark.wattwarden.segmentRows"
MIN_SEGMENT_ROWS = 50_000
MIN_TASK_ROWS = 15_000
SAMPLES_PER_SEGMENT = 32
# Splitting costs a few small jobs, so it is only worthwhile for tables and series this large.
MIN_SEGMENTS_IN_TABLE = 8
MIN_SEGMENTS_IN_SERIES = 2
# Split points are broadcast, so the segment size grows to keep their count within this limit.
MAX_SPLIT_POINTS = 500_000


@dataclass(frozen=True)
class SegmentPlan:
    """The split points for a table's long series.

    ``cuts`` has one row per long series with its ascending split points, or is ``None`` if all
    series are short. ``crowded`` is true if some series has a segment's worth of duplicate rows.
    ``tasks`` is the number of shuffle partitions, or ``None`` to let Spark decide.
    """

    key: str = "series_id"
    order: str = "ts"
    cuts: DataFrame | None = None
    most_cuts: int = 0
    crowded: bool = False
    tasks: int | None = None

    @classmethod
    def plan(
        cls, df: DataFrame, key: str = "series_id", order: str = "ts", lookback: int = 0
    ) -> SegmentPlan:
        """Choose split points by counting and sampling ``df``.

        This evaluates ``df`` twice, so plan on a stored table and reuse the plan for DataFrames
        derived from it. ``lookback`` is the size of the largest row window that will be used.
        """
        spark = df.sparkSession
        total_rows = df.count()
        segment_size = compute_rows_per_segment(spark, total_rows, lookback)
        num_tasks = min(
            max(total_rows // MIN_TASK_ROWS, 2),
            estimate_shuffle_partitions(spark, total_rows),
        )
        if total_rows <= MIN_SEGMENTS_IN_TABLE * segment_size:
            return cls(key, order, tasks=num_tasks)

        samples_per_segment = min(SAMPLES_PER_SEGMENT, segment_size)
        order_sql = quoted(order)
        over_clause = f"OVER (PARTITION BY {quoted(key)} ORDER BY {order_sql})"
        long_series_df = (
            df.select(key, order)
            .sample(samples_per_segment / segment_size, seed=0)
            .selectExpr(
                "*",
                f"if(row_number() {over_clause} % {samples_per_segment} = 0, {order_sql}, NULL) AS cut",
                f"lag({order_sql}) {over_clause} = {order_sql} AS is_copy",
            )
            .groupBy(key)
            .agg(
                expr("sort_array(collect_set(cut)) AS cuts"),
                expr(f"count_if(is_copy) >= {samples_per_segment} AS crowded"),
                expr("count(cut) AS segments"),
            )
            .where(f"segments >= {MIN_SEGMENTS_IN_SERIES}")
        )
        splits_table = long_series_df.limit(MAX_SPLIT_POINTS).toArrow()
        if splits_table.num_rows == 0:
            return cls(key, order, tasks=num_tasks)
        return cls(
            key,
            order,
            cuts=spark.createDataFrame(splits_table, long_series_df.schema).select(
                key, "cuts"
            ),
            most_cuts=pc.max(pc.list_value_length(splits_table["cuts"])).as_py(),
            crowded=pc.any(splits_table["crowded"]).as_py(),
            tasks=num_tasks,
        )

    @classmethod
    def plan_together(cls, dfs: Sequence[DataFrame], lookback: int = 0) -> SegmentPlan:
        """Choose shared split points for co-partitioned tables; a series may be long in any."""
        key_dfs = (df.select("series_id", "ts") for df in dfs)
        return cls.plan(reduce(DataFrame.union, key_dfs), lookback=lookback)

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by series and segment."""
        return segment_window(self.key, self.order)

    @property
    def over(self) -> str:
        """:attr:`window` as an SQL ``OVER`` clause."""
        return f"OVER (PARTITION BY {quoted(self.key)}, {SEGMENT_COL} ORDER BY {quoted(self.order)})"

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's segment ID by binary search over its series' split points. No shuffle."""
        # Rows with a null key belong to no series. If Spark inferred this filter, it would apply
        # only to the branches below a join, which could then not reuse the others' shuffle.
        df = df.where(f"{quoted(self.key)} IS NOT NULL")
        if self.cuts is None:
            return df.withColumn(SEGMENT_COL, lit(0))
        df = df.join(broadcast(self.cuts), self.key, "left")
        df = df.withColumn(SEGMENT_COL, expr("int(cuts IS NOT NULL)"))
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            is_past_split = (
                f"get(cuts, {SEGMENT_COL} + {step - 2}) <= {quoted(self.order)}"
            )
            df = df.withColumn(
                SEGMENT_COL, expr(f"{SEGMENT_COL} + if({is_past_split}, {step}, 0)")
            )
        return prevent_filter_pushdown(df.drop("cuts"), SEGMENT_COL)

    def attach(
        self, df: DataFrame, per_series_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with one row per series to ``df``, salted by segment.

        Spark broadcasts the table if it is small. Otherwise the join shuffles by series and
        segment, so a long series is still distributed across many tasks.
        """
        if SEGMENT_COL not in df.columns:
            df = self.label(df)
        if self.cuts is None:
            return df.join(per_series_df, self.key, how)
        return df.join(self._salted(per_series_df), [self.key, SEGMENT_COL], how)

    def cogroup(
        self, df: DataFrame, per_series_df: DataFrame, lookback: int
    ) -> PandasCogroupedOps:
        """Cogroup each segment's rows with its series' row of ``per_series_df``, in one shuffle.

        Groups include context rows as in :meth:`gather`, but are unsorted and may have duplicates.
        """
        sides = self._padded(df, lookback), self._salted(per_series_df)
        left, right = (self.spread(side).groupBy(self._group) for side in sides)
        return left.cogroup(right)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition labelled rows by series and segment into the planned number of partitions."""
        return df.repartition(self.tasks, *self._group) if self.tasks else df

    def gather(
        self,
        df: DataFrame,
        lookback: int = 0,
        beside: Sequence[DataFrame] = (),
        how: Literal["left", "full"] = "left",
    ) -> DataFrame:
        """Partition rows by segment and deduplicate on series and timestamp, in one shuffle.

        With ``lookback``, each segment also gets that many preceding rows, marked ``_is_context``,
        so row windows can span segment boundaries. The tables in ``beside`` are joined on series
        and timestamp within the same shuffle. A ``full`` join also keeps their unmatched rows and
        applies the lookback to each table separately.
        """
        combined_df = self._padded(df, lookback)
        for right_df in beside:
            labelled_df = (
                self._padded(right_df, lookback)
                if how == "full"
                else self._thinned(right_df)
            )
            combined_df = combined_df.unionByName(labelled_df, allowMissingColumns=True)
        if self.cuts is None:
            # Make the segment a literal again after the union so it drops out of the partitioning.
            combined_df = self.label(combined_df)
        combined_df = self.spread(combined_df)

        order_sql = quoted(self.order)
        window_exprs = {
            "is_copy": expr(f"lag({order_sql}) {self.over} <=> {order_sql}")
        }
        if beside:
            same_ts_window = self.window.rangeBetween(
                Window.currentRow, Window.currentRow
            )
            for name in combined_df.drop(self.key, self.order, SEGMENT_COL).columns:
                window_exprs[name] = first(name, ignorenulls=True).over(same_ts_window)
        deduped_df = combined_df.withColumns(window_exprs).where(
            f"NOT is_copy AND {IS_CONTEXT_COL} IS NOT NULL"
        )
        return (
            deduped_df.drop("is_copy")
            if lookback
            else deduped_df.drop("is_copy", IS_CONTEXT_COL)
        )

    def newest(self, df: DataFrame, n: int) -> DataFrame:
        """Return the latest ``n`` distinct timestamps' rows per series; ``age`` 1 is the latest."""
        latest_df = self._last(self._thinned(df), n, self.key, SEGMENT_COL).drop(
            SEGMENT_COL
        )
        return latest_df if self.cuts is None else self._last(latest_df, n, self.key)

    @property
    def _group(self) -> list[str]:
        return [self.key] if self.cuts is None else [self.key, SEGMENT_COL]

    def _salted(self, per_series_df: DataFrame) -> DataFrame:
        """Replicate each row once per segment of its series, if any series is split."""
        if self.cuts is None:
            return per_series_df
        segment_ids = "if(cuts IS NULL, array(0), sequence(1, array_size(cuts) + 1))"
        return (
            per_series_df.join(broadcast(self.cuts), self.key, "left")
            .withColumn(SEGMENT_COL, expr(f"explode({segment_ids})"))
            .drop("cuts")
        )

    def _thinned(self, df: DataFrame) -> DataFrame:
        """Add segment IDs, deduplicating first only if the plan found heavy duplication."""
        return self.label(
            df.dropDuplicates([self.key, self.order]) if self.crowded else df
        )

    def _last(self, df: DataFrame, n: int, *partition_cols: str) -> DataFrame:
        recency_rank = dense_rank().over(
            Window.partitionBy(*partition_cols).orderBy(desc(self.order))
        )
        latest_df = df.withColumn("age", recency_rank).where(col("age") <= n)
        return latest_df.dropDuplicates([*partition_cols, self.order])

    def _padded(self, df: DataFrame, lookback: int) -> DataFrame:
        """Add segment IDs and copy the ``lookback`` rows before each split into the next segment.

        A segment may be shorter than the lookback, so a row is copied to every later segment up
        to the one that contains its ``lookback``-th successor.
        """
        labelled_df = self._thinned(df).withColumn(IS_CONTEXT_COL, lit(False))
        if self.cuts is None or not lookback:
            return labelled_df
        segment = col(SEGMENT_COL)
        series_window = Window.partitionBy(self.key).orderBy(self.order)
        full_frame = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        end_segment = coalesce(
            lead(SEGMENT_COL, lookback).over(series_window),
            F.max(SEGMENT_COL).over(full_frame),
        )
        context_df = (
            self._last(labelled_df.where(segment > 0), lookback, self.key, SEGMENT_COL)
            .withColumns({"reach": end_segment, IS_CONTEXT_COL: lit(True)})
            .where(col("reach") > segment)
            .withColumn(SEGMENT_COL, explode(sequence(segment + 1, "reach")))
        )
        return labelled_df.unionByName(context_df.drop("age", "reach"))


def compute_rows_per_segment(
    spark: SparkSession, total_rows: int, lookback: int = 0
) -> int:
    """Return the target segment size for a table of ``total_rows`` rows.

    Building a series' context rows processes about ``lookback`` rows per segment in one task.
    Segments of ``sqrt(total_rows * lookback)`` rows keep that task no larger than a segment, at
    any scale.
    """
    configured_size = spark.conf.get(SEGMENT_ROWS_SETTING, None)
    default_size = max(
        MIN_SEGMENT_ROWS, math.isqrt(total_rows * max(lookback, SAMPLES_PER_SEGMENT))
    )
    return max(
        int(configured_size) if configured_size else default_size,
        math.ceil(total_rows / MAX_SPLIT_POINTS),
        1,
    )


def segment_window(key: str = "series_id", order: str = "ts") -> WindowSpec:
    """Return a window spec partitioned by ``key`` and segment, and sorted by ``order``."""
    return Window.partitionBy(key, SEGMENT_COL).orderBy(order)


def ensure_segmented(
    df: DataFrame, key: str = "series_id", order: str = "ts"
) -> DataFrame:
    """Return ``df`` with a segment column, planning new segments only if it is missing."""
    return (
        df if SEGMENT_COL in df.columns else SegmentPlan.plan(df, key, order).label(df)
    )


def with_series_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    population_df: DataFrame | None = None,
) -> DataFrame:
    """Add per-series aggregates to each row, without reshuffling the rows.

    They are computed over ``df``, or over ``population_df``, a superset of ``df``, if given.
    """
    df = ensure_segmented(df)
    salted_df = (
        (df if population_df is None else population_df)
        .groupBy("series_id")
        .agg(
            sequence(F.min(SEGMENT_COL), F.max(SEGMENT_COL)).alias(SEGMENT_COL),
            *(agg.alias(name) for name, agg in aggregates.items()),
        )
        .withColumn(SEGMENT_COL, explode(SEGMENT_COL))
    )
    return df.join(salted_df, ["series_id", SEGMENT_COL], "left")


def join_to_stored_segments(
    df: DataFrame, per_series_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join like :meth:`SegmentPlan.attach`, using stored segment IDs instead of a plan."""
    salted_df = (
        df.select("series_id", SEGMENT_COL).distinct().join(per_series_df, "series_id")
    )
    return df.join(salted_df, ["series_id", SEGMENT_COL], how)
