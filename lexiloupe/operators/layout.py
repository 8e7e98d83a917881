"""Partition, number and rank rows without moving a whole table into a single partition."""

import itertools
import math
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from lexiloupe.columns import columns_except
from lexiloupe.session import nested_literal, task_count
from lexiloupe.sources.files import Folder
from lexiloupe.sources.scratch import materialize

# monotonically_increasing_id stores the position within a partition in its lower 33 bits.
_POSITION_BITS = 33
# Typical Parquet row group size. Files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 << 20
# Number of narrow rows that a task can sort without spilling.
_CELLS_PER_TASK = 1 << 21


def repartition_by_size(df: DataFrame, *keys: str, n_cells: int = 0) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `n_cells`, the exploded row count.

    When done before exploding documents into terms, this one shuffle of compact rows is reused by
    every later per-document aggregation and window. Spark skips it if the partitioning already
    matches.
    """
    n_partitions = max(
        task_count(df.sparkSession), math.ceil(n_cells / _CELLS_PER_TASK)
    )
    return df.repartition(n_partitions, *keys)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` if its input files yield fewer splits than there are cores."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    # Leave the file list in the JVM. Python fetches paths only if there are fewer than n_cores.
    files = df._jdf.inputFiles()
    if len(files) >= n_cores:
        return df
    file_sizes = (Folder(spark, unquote(uri)).size("") for uri in files)
    n_splits = sum(1 + size // _ROW_GROUP_BYTES for size in file_sizes)
    return repartition_by_size(df, *keys) if n_splits < n_cores else df


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that Spark cannot inline into a lambda and re-evaluate for every element."""
    return df.withColumn(name, explode_outer(array(value)))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive, zero-based row number `name`. The `order_by` key must be unique.

    Rows are sorted and materialised with their position in each range partition. Only the
    partition sizes are collected, to convert those positions into global row numbers.
    """
    sorted_df = _materialize_sorted(df, order_by, name)
    position = col(name).bitwiseAND((1 << _POSITION_BITS) - 1)
    (offsets,) = _compute_partition_offsets(sorted_df, name, [lit(1)])
    return sorted_df.withColumn(name, _partition_offset(offsets, name) + position)


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, name: str
) -> DataFrame:
    """Add the column `name`: the exclusive prefix sum of the integer `weight`, by `order_by`.

    As in `with_row_number`, one total per partition is collected, and no window spans partitions.
    """
    return with_prefix_sums(df, order_by, {name: weight})[0]


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> tuple[DataFrame, list[int]]:
    """Like `with_prefix_sum` for several named weights in one sort. Also returns their totals."""
    id_col = next(iter(weights))
    sorted_df = _materialize_sorted(df, order_by, id_col)
    window = Window.partitionBy(_partition_id(id_col))
    offsets_by_weight = _compute_partition_offsets(
        sorted_df, id_col, [*weights.values()]
    )
    prefix_sums = {
        name: _partition_offset(offsets, id_col)
        + (F.sum(weight).over(window.orderBy(id_col)) - weight)
        for (name, weight), offsets in zip(weights.items(), offsets_by_weight)
    }
    return sorted_df.withColumns(prefix_sums), [
        offsets[-1] for offsets in offsets_by_weight
    ]


def _materialize_sorted(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    return materialize(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )


def _partition_id(id_col: str) -> Column:
    return shiftright(id_col, _POSITION_BITS).cast("int")


def _compute_partition_offsets(
    sorted_df: DataFrame, id_col: str, weights: Sequence[Column]
) -> list[list[int]]:
    """For each weight, return its cumulative sum before each partition, then its grand total."""
    partition_sums = (
        sorted_df.groupBy(_partition_id(id_col)).agg(*map(F.sum, weights)).collect()
    )
    totals = {row[0]: row[1:] for row in partition_sums}
    zeros = [0] * len(weights)
    ordered_totals = (
        totals.get(index, zeros) for index in range(max(totals, default=0) + 1)
    )
    return [
        list(itertools.accumulate(column, initial=0)) for column in zip(*ordered_totals)
    ]


def _partition_offset(offsets: list[int], id_col: str) -> Column:
    return get(nested_literal(offsets, "array<bigint>"), _partition_id(id_col))


def get_top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `order_by`, overall or per group, with a one-based `rank`.

    Spark applies the limit within each task before the shuffle, so a skewed group shuffles at most
    `k` rows per task.
    """
    candidates = df if by else df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_cols`. Nulls rank lowest.

    Using an aggregate allows map-side partial aggregation, which handles heavily skewed keys.
    """
    latest = max_by(struct(*columns_except(df, *keys)), struct(*version_cols))
    deduplicated = df.groupBy(*keys).agg(latest.alias("_newest"))
    return deduplicated.select(*keys, "_newest.*").select(*df.columns)
