"""Ordered window functions that scale to large or skewed groups.

A standard window sorts a whole group in one task. Here, rows are first range-partitioned by
group and sort key into slices of similar size, so a large group spans many slices. The window runs
per slice, with a few carryover rows supplying the state from earlier slices. Results are exact.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rostrum.operators.dedupe import Order, keep_last_n
from rostrum.session import get_shuffle_partitions
from rostrum.sources.scratch import materialize

SLICE_COLUMN = "_slice"
CARRYOVER_COLUMN = "_carried"

WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def slice_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition ``df`` and add a slice ID that is non-decreasing along ``order_by``.

    Spark samples the range boundaries, so the result is materialized to keep slices stable across reads.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<c>`` and ``total_<c>`` for each column ``c`` in ``count_cols``.

    These hold the group's cumulative sum through the current row and its overall total.
    ``order_by`` must have no ties within a group.
    """
    sliced = slice_by_range(df, [*group_cols, *order_by])
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *group_cols,
            SLICE_COLUMN,
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in count_cols
            ),
            *(F.sum(name).over(preceding_window).alias(name) for name in count_cols),
        )
    )

    def build_totals(window: WindowSpec) -> dict[str, Column]:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running = {
            f"running_{name}": F.sum(name).over(cumulative_window)
            for name in count_cols
        }
        return running | {
            f"total_{name}": F.first(f"total_{name}").over(cumulative_window)
            for name in count_cols
        }

    return _apply_window_per_slice(
        sliced, slice_offsets, group_cols, order_by, build_totals
    )


def add_rolling_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add ``build_columns(window)``, which may use at most ``lookback`` preceding rows per group.

    ``order_by`` must have no ties within a group.
    """
    sliced = slice_by_range(df, [*group_cols, *order_by])
    tails = keep_last_n(sliced, [SLICE_COLUMN, *group_cols], order_by, lookback)
    # A slice can be shorter than the lookback, so one row may be needed by several later slices.
    following_window = (
        Window.partitionBy(*group_cols).orderBy(*order_by).rowsBetween(1, lookback)
    )
    target_slices = F.array_remove(
        F.collect_set(SLICE_COLUMN).over(following_window), F.col(SLICE_COLUMN)
    )
    carryover = tails.withColumn("_readers", target_slices).withColumn(
        SLICE_COLUMN, F.explode("_readers")
    )
    return _apply_window_per_slice(
        sliced, carryover.select(*sliced.columns), group_cols, order_by, build_columns
    )


def _apply_window_per_slice(
    sliced: DataFrame,
    carryover: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    build_columns: WindowColumns,
) -> DataFrame:
    """Evaluate window columns per slice, sorting carryover rows first and dropping them afterwards."""
    window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(
        F.desc(CARRYOVER_COLUMN), *order_by
    )
    return (
        sliced.withColumn(CARRYOVER_COLUMN, F.lit(False))
        .unionByName(
            carryover.withColumn(CARRYOVER_COLUMN, F.lit(True)),
            allowMissingColumns=True,
        )
        .repartitionById(get_shuffle_partitions(sliced.sparkSession), SLICE_COLUMN)
        .withColumns(dict(build_columns(window)))
        .filter(~F.col(CARRYOVER_COLUMN))
        .drop(SLICE_COLUMN, CARRYOVER_COLUMN)
    )
