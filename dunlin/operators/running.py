"""Running totals and ranks over groups of any size.

A window function sorts each group in a single task. This module instead range-partitions the rows into slices
of similar size, applies the window within each slice, and merges in offsets from the group's other slices.
"""

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dunlin.functions.numbers import zero_if_null
from dunlin.operators.skew import route_hot_keys
from dunlin.sources.storage import pin

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a function to merge two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    frame: tuple[int, int]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(window.rowsBetween(*self.frame))

    def of_slices(self, slice_total: Column) -> Self:
        """Return the aggregate over slice totals that computes the offset to merge into each slice's result."""
        return replace(
            self,
            value=slice_total,
            frame=UNBOUNDED_FRAME if self.frame == UNBOUNDED_FRAME else PRECEDING_FRAME,
        )


class _LagAggregate(RunningAggregate):
    """Uses `lag` within a slice, which equals the maximum of the preceding rows but needs no comparisons."""

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum, including the current row."""
    return RunningAggregate(value, F.sum, _add, CUMULATIVE_FRAME)


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum of all preceding rows, or 0 for the first row."""
    return RunningAggregate(value, F.sum, _add, PRECEDING_FRAME)


def group_sum(value: Column) -> RunningAggregate:
    """Return the sum over the whole group."""
    return RunningAggregate(value, F.sum, F.coalesce, UNBOUNDED_FRAME)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_min(value: Column) -> RunningAggregate:
    """Return the cumulative minimum, including the current row and ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, CUMULATIVE_FRAME)


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum, including the current row and ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest, CUMULATIVE_FRAME)


def previous(value: Column) -> RunningAggregate:
    """Return the previous row's value. Values must be non-null and increase monotonically with the sort order."""
    return _LagAggregate(value, F.max, F.greatest, PRECEDING_FRAME)


def with_running_aggregates(
    rows: DataFrame, by: Sequence[str], order_by: Order, **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each group, sorted by `order_by`. Any group may be very large.

    Rows that tie on `order_by` stay in the same slice, so the sort key should be mostly unique.
    """
    if not by:
        return with_running_aggregates(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by, **aggs
        ).drop("_all")
    # Range boundaries are sampled. Materialize the result so both uses below see the same boundaries.
    sliced_df = pin(with_slices(rows, [*by, *order_by]))
    num_slices = sliced_df.rdd.getNumPartitions()
    if num_slices <= 1:
        return _apply_window_aggregates(
            sliced_df.drop(SLICE_COLUMN), by, order_by, aggs
        )
    partial_df = _apply_window_aggregates(
        sliced_df.repartitionById(num_slices, SLICE_COLUMN),
        [SLICE_COLUMN, *by],
        order_by,
        aggs,
    )
    join_condition = reduce(
        and_,
        (F.col(name).eqNullSafe(F.col(f"_of.{name}")) for name in (SLICE_COLUMN, *by)),
    )
    joined_df = partial_df.join(
        F.broadcast(_compute_slice_offsets(sliced_df, by, aggs)), join_condition, "left"
    )
    merged_cols = (
        agg.merge(F.col(f"_carried.{name}"), F.col(name)).alias(name)
        for name, agg in aggs.items()
    )
    return joined_df.select(*rows.columns, *merged_cols)


def with_running_aggregates_by_key(
    rows: DataFrame,
    key: str,
    order_by: Order,
    weigh: DataFrame | None = None,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, using `with_running_aggregates` for the few hot keys and a plain window for the rest.

    Rows that tie on `order_by` must be interchangeable. Even a heavily duplicated row is spread across partitions.
    `weigh` is passed to `route_hot_keys` as the DataFrame to sample for hot keys.
    """

    def aggregate_regular_keys(subset_df: DataFrame) -> DataFrame:
        return _apply_window_aggregates(subset_df, [key], order_by, aggs)

    def aggregate_hot_keys(subset_df: DataFrame) -> DataFrame:
        # Materialize the tiebreaker IDs before shuffling on them, so a retried task partitions rows the same way.
        with_ids_df = pin(
            subset_df.withColumn("_copy", F.monotonically_increasing_id())
        )
        return with_running_aggregates(
            with_ids_df, [key], [*order_by, "_copy"], **aggs
        ).drop("_copy")

    return route_hot_keys(rows, key, aggregate_regular_keys, aggregate_hot_keys, weigh)


def with_row_index(rows: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a 0-based row index, sorted by `order_by`. Unlike `with_running_aggregates`, this shuffles the rows only once."""
    # The low 33 bits of this ID hold the row's index within its partition.
    indexed_df = (
        with_slices(rows, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    sliced_df = pin(indexed_df)
    sizes = dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = itertools.accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))), initial=0
    )
    return sliced_df.withColumn(
        output_col,
        F.lit(list(offsets))[F.col(SLICE_COLUMN)] + F.col(output_col) % (1 << 33),
    ).drop(SLICE_COLUMN)


def with_slices(rows: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows into similar-sized slices, one per shuffle partition, with ascending IDs in `SLICE_COLUMN`.

    Use `repartitionById` before grouping by slice: hash partitioning would put several slices in one task.
    """
    return rows.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def _apply_window_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Order,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    null_offset = F.lit(None)
    return rows.withColumns(
        {name: agg.merge(null_offset, agg.over(window)) for name, agg in aggs.items()}
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], aggs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the offset that a group's other slices contribute to each of its slices.

    Only a slice's first and last groups can cross its boundaries, so there are at most two rows per slice.
    """
    totals_df = sliced_df.groupBy(SLICE_COLUMN, *by).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
    )
    slice_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    offset_cols = (
        agg.of_slices(F.col(name)).over(slice_window).alias(name)
        for name, agg in aggs.items()
    )
    return totals_df.select(
        F.struct(SLICE_COLUMN, *by).alias("_of"),
        F.struct(*offset_cols).alias("_carried"),
        F.count("*").over(slice_window.rowsBetween(*UNBOUNDED_FRAME)).alias("_slices"),
    ).filter(F.col("_slices") > 1)


def _add(first: Column, second: Column) -> Column:
    return zero_if_null(first) + zero_if_null(second)
