"""Pairwise comparison of the rows in each bucket, with bounded task sizes.

An oversized bucket is hash-partitioned into tiles, and each pair of tiles forms its own group.
This spreads a skewed bucket across the cluster without missing any row pair. A small bucket is a
single tile paired with itself.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize_summary
from lexiloupe.sources.shipping import ship_package

_MIN_PASSIVE_TILE_ROWS = 128


@dataclass(frozen=True)
class TilePairBatch:
    """The rows of one or more complete tile pairs, each beginning at an offset in `starts`.

    Row i must be compared with the rows from `first_partner[i]` up to `end[i]`, exclusive. Across
    all tile pairs, this covers each pair of rows in a bucket exactly once.
    """

    rows: pa.Table
    starts: np.ndarray
    first_partner: np.ndarray
    end: np.ndarray


def compare_within_buckets(
    df: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[TilePairBatch], pa.RecordBatch],
    schema: str,
    tile_rows: int,
    is_passive: Column | None = None,
) -> DataFrame:
    """Apply `compare` to rows with equal `bucket_cols` and return its output with `schema`.

    The bucket columns must be non-null, and `node` must be unique within a bucket. Tiles hold at
    most about `tile_rows` rows. Rows where `is_passive` is true are compared with all active rows
    in their bucket, but not with each other.
    """
    ship_package(df.sparkSession)
    is_passive = lit(False) if is_passive is None else is_passive
    # Sizing passive tiles to the active row count spreads the load and at most doubles the shuffle.
    passive_tile_rows = greatest(count_if(~is_passive), lit(_MIN_PASSIVE_TILE_ROWS))
    tile_counts = df.groupBy(*bucket_cols).agg(
        ceil(count_if(~is_passive) / tile_rows).alias("n_active"),
        ceil(count_if(is_passive) / least(passive_tile_rows, lit(tile_rows))).alias(
            "n_passive"
        ),
    )
    tiled_buckets = materialize_summary(
        tile_counts.filter((col("n_active") > 1) | (col("n_passive") > 0))
    )
    n_active = coalesce("n_active", lit(1))
    n_passive = coalesce("n_passive", lit(0))
    node_hash = xxhash64("node")
    tile = when(is_passive, n_active + pmod(node_hash, n_passive)).otherwise(
        pmod(node_hash, n_active)
    )
    n_partners = when(is_passive, n_active).otherwise(n_active + n_passive)
    replicated = (
        LookupTable.measure(tiled_buckets, *bucket_cols)
        .join(df, "left")
        .filter(n_partners > 0)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            *df.columns,
            least(tile, "partner").alias("low_tile"),
            greatest(tile, "partner").alias("high_tile"),
            (tile > col("partner")).alias("in_high_tile"),
        )
    )
    pair_cols = [*bucket_cols, "low_tile", "high_tile"]
    # Sort in a total order so that a retried task produces identical output.
    ordered = repartition_by_size(replicated, *pair_cols).sortWithinPartitions(
        *pair_cols, "in_high_tile", "node"
    )
    return ordered.mapInArrow(
        lambda batches: map(compare, _rebatch_by_tile_pair(batches, pair_cols)), schema
    )


def _rebatch_by_tile_pair(
    batches: Iterable[pa.RecordBatch], pair_cols: Sequence[str]
) -> Iterator[TilePairBatch]:
    """Rebatch sorted rows at tile pair boundaries, buffering one batch and one tile pair at a time."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch]).combine_chunks()
        key_changes = [
            pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy()
            for name in pair_cols
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        if len(starts) > 1:
            yield _build_tile_pair_batch(rows.slice(0, starts[-1]), starts[:-1])
        pending = rows.slice(starts[-1]).to_batches()
    if pending:
        yield _build_tile_pair_batch(
            pa.Table.from_batches(pending), np.zeros(1, np.int64)
        )


def _build_tile_pair_batch(rows: pa.Table, starts: np.ndarray) -> TilePairBatch:
    sizes = np.diff(starts, append=len(rows))
    in_high_tile = rows["in_high_tile"].to_numpy()
    end = np.repeat(starts + sizes, sizes)
    n_high = np.repeat(np.add.reduceat(in_high_tile.astype(np.int64), starts), sizes)
    cross_tile_start = np.where(in_high_tile, end, end - n_high)
    is_same_tile = pc.equal(rows["low_tile"], rows["high_tile"]).to_numpy()
    return TilePairBatch(
        rows,
        starts,
        np.where(is_same_tile, np.arange(1, len(rows) + 1), cross_tile_start),
        end,
    )
