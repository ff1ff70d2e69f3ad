"""Row numbers, running totals and lag/lead values over windows too large for one task.

A regular window sends an entire group or table to a single task. These functions range-partition rows
into evenly sized slices, process each slice independently, and use at most two summary rows per slice to
propagate results across boundaries. Slices are materialized, so boundaries are stable on task retry.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dockledger.functions import ColumnOrName
from dockledger.functions.numbers import ADDABLE_TOTAL_TYPE
from dockledger.session import create_local_df
from dockledger.sources.workspace import materialize

TIE_BREAKER = "_tie_breaker"

_SLICE = "_slice"
_SLICE_POSITION = "_place"
_INHERITED = "_inherited"


def with_tie_breaker(rows: DataFrame) -> DataFrame:
    """Add TIE_BREAKER, a final sort key that lets the range partitioner split rows with equal keys.

    The hash includes the input partition ID, so even identical rows can be separated. It is a column because a
    sort expression would be re-evaluated on every comparison.
    """
    return rows.withColumn(TIE_BREAKER, xxhash64("*", spark_partition_id()))


def number_rows(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Assign unique, consecutive row numbers by `order`, starting at 1."""
    sliced = _sort_into_slices(with_tie_breaker(rows), [*order, TIE_BREAKER], slices)
    with_offsets = sliced.join(_compute_slice_offsets(sliced), _SLICE)
    return with_offsets.select(
        *rows.columns, (col(_SLICE_POSITION) + col("_shift")).alias(output_col)
    )


def with_running_total(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    value_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add each row's position by `order`, and the running_total and grand_total of an integer column."""
    sliced = _sort_into_slices(rows, order, slices)
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(_SLICE_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(_compute_slice_offsets(sliced, value_col), _SLICE).select(
        *rows.columns,
        (col(_SLICE_POSITION) + col("_shift")).alias("position"),
        (F.sum(value_col).over(running_window) + col("_total_before")).alias(
            "running_total"
        ),
        "grand_total",
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Sequence[str] = (),
    slices: int | None = None,
) -> DataFrame:
    """Add each row's position and the nearest non-null previous_<value> and following_<value> within its group."""
    sliced = _sort_into_slices(rows, [*keys, *order], slices)
    within_slice = _within_slice_window(keys)
    cross_slice = _cross_slice_window()
    local_cols = {"position": row_number().over(within_slice)}
    aggs = {"position": count("*")}
    inherited = {"position": F.sum("position").over(cross_slice) - col("position")}
    for value in values:
        non_null_pos = when(col(value).isNotNull(), col(_SLICE_POSITION))
        for name, offset_fn, agg in (
            (f"previous_{value}", "lag", max_by),
            (f"following_{value}", "lead", min_by),
        ):
            local_cols[name], aggs[name] = _nearest_non_null(
                offset_fn, value, within_slice
            ), agg(value, non_null_pos)
            inherited[name] = _nearest_non_null(offset_fn, name, cross_slice)
    position_col, *neighbour_cols = local_cols
    propagated = _propagate_across_slices(sliced, keys, aggs, inherited)
    return (
        sliced.withColumns(local_cols)
        .join(propagated, _is_boundary_group(keys), "left")
        .select(
            *rows.columns,
            (col(position_col) + zeroifnull(col(_INHERITED)[position_col])).alias(
                position_col
            ),
            *(
                coalesce(name, col(_INHERITED)[name]).alias(name)
                for name in neighbour_cols
            ),
        )
    )


def with_running_quantity(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    quantity: str,
    slices: int | None = None,
) -> DataFrame:
    """Add running_quantity, the exact cumulative sum of `quantity` per group, including the current row."""
    sliced = _sort_into_slices(rows, [*keys, *order], slices)
    preceding = _cross_slice_window().rowsBetween(Window.unboundedPreceding, -1)
    propagated = _propagate_across_slices(
        sliced, keys, {"sum": F.sum(quantity)}, {"sum": F.sum("sum").over(preceding)}
    )
    local_sum = F.sum(quantity).over(
        _within_slice_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = col("_so_far").cast(ADDABLE_TOTAL_TYPE) + zeroifnull(
        col(_INHERITED)["sum"]
    ).cast(ADDABLE_TOTAL_TYPE)
    joined = sliced.withColumn("_so_far", local_sum).join(
        propagated, _is_boundary_group(keys), "left"
    )
    return joined.select(*rows.columns, running_sum.alias("running_quantity"))


def _sort_into_slices(
    rows: DataFrame, order: Sequence[ColumnOrName], slices: int | None
) -> DataFrame:
    """Range-partition, sort and materialize the rows with a slice ID and consecutive positions per slice."""
    partitioned = (
        rows.repartitionByRange(slices, *order)
        if slices
        else rows.repartitionByRange(*order)
    )
    slice_cols = {
        _SLICE: spark_partition_id(),
        _SLICE_POSITION: monotonically_increasing_id(),
    }
    return materialize(partitioned.sortWithinPartitions(*order).withColumns(slice_cols))


def _compute_slice_offsets(
    sliced: DataFrame, value_col: str | None = None
) -> DataFrame:
    """Return one row per slice with its global position offset, the total of earlier slices and the grand total."""
    stats = (
        sliced.groupBy(_SLICE)
        .agg(F.min(_SLICE_POSITION), count("*"), F.sum(value_col or lit(0)))
        .collect()
    )
    offsets, rows_before, total_before = [], 0, 0
    for slice_id, first_position, row_count, slice_total in sorted(stats):
        offsets.append((slice_id, rows_before + 1 - first_position, total_before))
        rows_before = rows_before + row_count
        total_before = total_before + slice_total
    offsets_df = create_local_df(
        sliced.sparkSession,
        offsets,
        f"{_SLICE} int, _shift bigint, _total_before bigint",
    )
    return broadcast(
        offsets_df.withColumn("grand_total", lit(total_before).cast("bigint"))
    )


def _within_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_SLICE, *keys).orderBy(_SLICE_POSITION)


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_edge_group").orderBy("_edge_slice")


def _propagate_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, Column],
    inherited: Mapping[str, Column],
) -> DataFrame:
    """Compute the `inherited` values for each slice's first and last group from that group's per-slice `aggs`."""
    group_key = struct(*keys)
    boundaries = (
        sliced.groupBy(col(_SLICE).alias("_edge_slice"))
        .agg(array(F.min(group_key), F.max(group_key)).alias("ends"))
        .select("_edge_slice", explode(array_distinct("ends")).alias("_edge_group"))
    )
    partial_aggs = (
        sliced.join(broadcast(boundaries), _is_boundary_group(keys))
        .groupBy(boundaries.columns)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
    )
    inherited_struct = struct(*(value.alias(name) for name, value in inherited.items()))
    return broadcast(
        partial_aggs.select(*boundaries.columns, inherited_struct.alias(_INHERITED))
    )


def _is_boundary_group(keys: Sequence[str]) -> Column:
    key_conditions = (col(key).eqNullSafe(col("_edge_group")[key]) for key in keys)
    return reduce(and_, key_conditions, col(_SLICE) == col("_edge_slice"))


def _nearest_non_null(offset_fn: str, value_col: str, window: WindowSpec) -> Column:
    return expr(f"{offset_fn}(`{value_col}`) IGNORE NULLS").over(window)
