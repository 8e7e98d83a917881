"""Hilbert curve sharding, which enables file skipping for filters on any of several columns.

Each dimension is quantised by exact global rank, which spreads both skewed numeric and categorical
values across the grid. Rows are range-partitioned and sorted by their cell's Hilbert index, then
split into contiguous shards of equal weight. Hot cells are split like any other range.
"""

import bisect
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.hilbert import validate_grid, hilbert_index
from lexiloupe.operators.layout import with_row_number, with_prefix_sum
from lexiloupe.session import nested_literal
from lexiloupe.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_break: Sequence[str] = ("doc_id",),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot` (consecutive from 0 within each shard).

    Without `weight`, shard row counts differ by at most one. If `weight` names an integer column,
    each shard's total differs from the mean by at most the largest row weight. Weights that are
    null or less than 1 count as 1.

    `dimensions` are columns of any orderable scalar type, each quantised into 2^`bits` levels with
    nulls first. Rows in the same cell are ordered by `tie_break`, and duplicate rows get separate
    slots. With fewer rows than shards some shards are empty, and with empty input all are.
    Existing columns with the three output names are replaced; all others are preserved.
    """
    require_columns(df, *dimensions, *tie_break, *filter(None, [weight]))
    validate_grid(len(dimensions), bits)
    if n_shards < 1:
        raise InvalidSettings(f"there must be at least one shard, not {n_shards}")
    curve_index = hilbert_index(_quantize_dimensions(df, dimensions, bits), bits)
    indexed = df.withColumns(
        {"curve_index": curve_index, "shard": lit(0), "slot": lit(0)}
    )
    indexed = with_row_number(indexed, ["curve_index", *tie_break], "slot")
    return (
        _shard_by_weight(indexed, weight, n_shards)
        if weight
        else _shard_by_row_count(indexed, n_shards)
    )


def write_shards(
    sharded: DataFrame, location: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write `shard=N` partitions to `location`, which must not exist, and return their ranges.

    Rows are already in curve order, so no shuffle is needed and a large shard is written by many
    tasks. Readers can then skip files using Parquet min/max statistics.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(location)
    return shard_ranges(written, dimensions)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return `n_rows` and the `min_` and `max_` of each dimension, per `shard`."""
    agg_funcs = (("min", F.min), ("max", F.max))
    ranges = (
        agg_func(name).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in agg_funcs
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *ranges)


def _shard_by_row_count(indexed: DataFrame, n_shards: int) -> DataFrame:
    n_rows = max(indexed.count(), 1)
    shard = _multiply_divide_floor(col("slot"), n_shards, n_rows)
    first_slot = n_rows - _multiply_divide_floor(n_shards - shard, n_rows, n_shards)
    return indexed.withColumns(
        {"shard": shard.cast("int"), "slot": col("slot") - first_slot}
    )


def _shard_by_weight(indexed: DataFrame, weight: str, n_shards: int) -> DataFrame:
    """Assign each row to the shard containing the midpoint of its cumulative weight interval."""
    row_weight = greatest(col(weight).cast("long"), lit(1))
    total_weight = indexed.agg(F.sum(row_weight)).first()[0] or 1
    slot_weights = indexed.select("slot", row_weight.alias("own"))
    prefix_sums = with_prefix_sum(slot_weights, ["slot"], col("own"), "before")
    shard = _multiply_divide_floor(
        2 * col("before") + col("own"), n_shards, 2 * total_weight
    )
    # Collects only one offset per shard. An empty shard shares the next shard's start offset.
    first_slots = dict(prefix_sums.groupBy(shard).agg(F.min("slot")).collect())
    offsets = nested_literal(_starts(first_slots), "array<bigint>")
    shard = _search_sorted(offsets, col("slot"), n_shards.bit_length())
    return indexed.withColumns(
        {"shard": shard, "slot": col("slot") - get(offsets, shard)}
    )


def _multiply_divide_floor(value: Column, numerator: int, denominator: int) -> Column:
    """Compute floor(value * numerator / denominator) without overflow or rounding errors."""
    return call_function(
        "div", value.cast("decimal(20,0)") * numerator, lit(denominator)
    )


def _quantize_dimensions(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[Column]:
    """Quantise each dimension into 2^bits levels by the mid-rank percentile of its values."""
    axes = range(len(dimensions))
    value_cols = [f"value_{axis}" for axis in axes]

    def build_axis_struct(axis: int) -> Column:
        values = (when(lit(i == axis), col(dimensions[i])) for i in axes)
        return struct(
            lit(axis).alias("axis"), *(v.alias(n) for v, n in zip(values, value_cols))
        )

    # Unpivot to rank all dimensions in one table, with one row per input row and dimension.
    unpivoted = df.select(inline(array(*map(build_axis_struct, axes))))
    counts = materialize(unpivoted.groupBy("axis", *value_cols).count())
    n_rows = (counts.agg(F.sum("count")).first()[0] or len(axes)) // len(axes)
    ranked = with_prefix_sum(counts, ["axis", *value_cols], col("count"), "before")
    level = _multiply_divide_floor(
        2 * (col("before") % n_rows) + col("count"), 1 << bits, 2 * n_rows
    )
    min_values = (F.min(name).cast("string").alias(name) for name in value_cols)
    # Collects at most 2^bits rows per dimension.
    level_rows = ranked.groupBy("axis", level.alias("level")).agg(*min_values).collect()

    def quantize(value_col: str, dimension: str) -> Column:
        lower_bounds = _starts(
            {
                row.level: row[value_col]
                for row in level_rows
                if row[value_col] is not None
            }
        )
        data_type = df.schema[dimension].dataType.simpleString()
        bounds = nested_literal(lower_bounds, "array<string>").cast(
            f"array<{data_type}>"
        )
        return _search_sorted(bounds, col(dimension), bits)

    return list(map(quantize, value_cols, dimensions))


def _starts(first_values: dict) -> list:
    """List each bucket's first value from bucket 0, backfilling gaps from the next bucket."""
    non_empty = sorted(first_values)
    buckets = range(max(non_empty, default=-1) + 1)
    return [
        first_values[non_empty[bisect.bisect_left(non_empty, bucket)]]
        for bucket in buckets
    ]


def _search_sorted(bounds: Column, value: Column, bits: int) -> Column:
    """Binary search sorted `bounds` for the last index with an element <= `value`, or 0 if none."""
    strides = nested_literal([1 << bit for bit in reversed(range(bits))], "array<int>")
    return aggregate(
        strides,
        lit(0),
        lambda idx, stride: when(
            get(bounds, idx + stride) <= value, idx + stride
        ).otherwise(idx),
    )
