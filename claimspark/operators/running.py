"""Skew-tolerant ordered window functions for groups of any size.

A standard window sorts each group in a single task, which creates a straggler for a provider with
a third of all claims and for any global ranking. Here the rows are range-partitioned into evenly
sized slices, the window runs within each slice, and the results for a group that crosses slice
boundaries are merged using one partial aggregate per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimspark.operators.joins import null_safe_join
from claimspark.operators.skew import HotKeys
from claimspark.session import get_shuffle_partitions
from claimspark.sources.scratch import materialize

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into per-slice steps and a cross-slice merge."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    from_other_slices: Callable[[str, WindowSpec], Column]
    stitch: Callable[[Column, Column], Column] = F.coalesce


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the group's cumulative sum through the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_FIRST, 0)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_FIRST, -1)),
        lambda local_sum, offset: F.coalesce(local_sum + offset, local_sum),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum of ``value`` over the whole group."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(window.rowsBetween(_FIRST, _LAST)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(window.rowsBetween(_FIRST, _LAST)),
        lambda local_sum, total: F.coalesce(total, local_sum),
    )


def lag_value(value: Column | str) -> SlicedWindowFunction:
    """Return the previous row's value. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lag(value).over(window),
        F.max_by(value, "_position"),
        lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column | str) -> SlicedWindowFunction:
    """Return the next row's value. Wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        F.min_by(value, "_position"),
        lambda summary, window: F.lead(summary).over(window),
    )


def forward_fill(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value at or before the current row."""
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(
            window.rowsBetween(_FIRST, 0)
        ),
        F.max_by(value, F.when(F.isnotnull(value), F.col("_position"))),
        lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(_FIRST, -1)
        ),
    )


def with_window_columns(
    df: DataFrame,
    partition_by: Sequence[str] | HotKeys,
    order_by: Sequence[Column | str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add a column per window function, partitioned by ``partition_by`` and sorted by ``order_by``.

    The ordering must have no ties. If ``partition_by`` is empty, the whole table is one group. Null
    keys form a group of their own. When most groups are small, pass ``HotKeys``: only the hot keys
    are then sliced, and the rest use a standard window, which needs one shuffle instead of two.
    """
    if not isinstance(partition_by, HotKeys):
        return _compute_sliced_windows(df, partition_by, order_by, window_fns)
    group_window = Window.partitionBy(*partition_by.keys).orderBy(*order_by)
    non_skewed_df = df.filter(f"{partition_by.pieces} = 1").withColumns(
        {name: fn.within_slice(group_window) for name, fn in window_fns.items()}
    )
    if not partition_by:
        return non_skewed_df
    return non_skewed_df.union(
        _compute_sliced_windows(
            df.filter(f"{partition_by.pieces} > 1"),
            partition_by.keys,
            order_by,
            window_fns,
        )
    )


def _compute_sliced_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    window_fns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both branches below the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*partition_by, *order_by)
        .sortWithinPartitions(*partition_by, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
    )
    slice_keys = ["_slice", *partition_by]
    local_window = Window.partitionBy(*slice_keys).orderBy("_position")
    # Assign one task per slice; hash partitioning would overload some tasks and leave others empty.
    local_df = sliced_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(
        {name: fn.within_slice(local_window) for name, fn in window_fns.items()}
    )

    carry_fns = {f"_carried_{name}": fn for name, fn in window_fns.items()}
    cross_slice_window = Window.partitionBy(*partition_by).orderBy("_slice")
    carry_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(fn.slice_summary.alias(name) for name, fn in carry_fns.items()))
        .select(
            *slice_keys,
            *(
                fn.from_other_slices(name, cross_slice_window).alias(name)
                for name, fn in carry_fns.items()
            ),
            F.count("*")
            .over(cross_slice_window.rowsBetween(_FIRST, _LAST))
            .alias("_pieces"),
        )
        .filter("_pieces > 1")
    )
    # Only a slice's first and last groups can cross a boundary, so at most two rows per slice
    # are broadcast.
    merged_df = null_safe_join(
        local_df, F.broadcast(carry_df), slice_keys, "left"
    ).withColumns(
        {
            name: fn.stitch(F.col(name), F.col(f"_carried_{name}"))
            for name, fn in window_fns.items()
        }
    )
    return merged_df.selectExpr(*df.columns, *window_fns)
