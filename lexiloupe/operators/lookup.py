"""Join skewed data, such as the tokens of a corpus, to a lookup table that may not fit in memory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lexiloupe.functions.weights import total
from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.session import (
    MAX_BROADCAST_BYTES,
    estimate_input_bytes,
    limit,
    task_count,
)
from lexiloupe.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 32
_PARTITIONS_PER_TASK = 4
_PROBE_FRACTION = 0.01
# Each Python worker holds its own copy, so it gets only this fraction of the broadcast limit.
_WORKER_SHARE = 1 / 4
# The most frequent keys of a large table are broadcast twice: for the join and for the anti join.
_MAX_USED_FRACTION = 1 / 2
# Prevents a small source from getting as many partitions as the table's original corpus needs.
_MAX_CELLS_PER_BYTE = 64


def _width(df: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate the per-row size in bytes of the given columns, including nested fields."""
    column_sizes = (
        _estimate_value_bytes(col(name), df.schema[name].dataType) for name in columns
    )
    return sum(column_sizes, lit(0).cast("long"))


def _total_bytes(table: DataFrame) -> Column:
    return total(_width(table, table.columns) + _ROW_OVERHEAD_BYTES)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in data_type),
            lit(8),
        )
    if isinstance(data_type, ArrayType):
        element_sizes = transform(
            value, lambda x: _estimate_value_bytes(x, data_type.elementType)
        )
        array_bytes = aggregate(element_sizes, lit(0), lambda acc, size: acc + size)
        return 8 + coalesce(array_bytes, lit(0))
    return lit(8)


@dataclass(frozen=True)
class LookupTable:
    """A keyed table with precomputed size statistics, used to choose a safe join strategy.

    Two instances created by `measure` are equal if their tables have the same content.
    """

    table: DataFrame = field(compare=False)
    keys: list[str] = field(compare=False)
    n_rows: int
    n_bytes: int
    digest: int | None
    n_uses: int = field(default=0, compare=False)
    uses: str | None = field(default=None, compare=False)

    @classmethod
    def measure(
        cls, table: DataFrame, *keys: str, uses: str | None = None
    ) -> LookupTable:
        """Create a lookup from `table`, computing its row count, estimated size and checksum.

        If the keys are unique, `uses` may name a column with the expected number of matches per
        key, such as a term's document frequency. It affects the join plan but never the result.
        """
        digest = bit_xor(xxhash64(*table.columns))
        n_uses = total(uses) if uses else lit(0)
        stats = table.agg(count("*"), _total_bytes(table), digest, n_uses).first()
        return cls(table, list(keys), *stats, uses)

    @property
    def fits_in_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return self.n_bytes <= limit(self.table.sparkSession, MAX_BROADCAST_BYTES)

    @property
    def fits_in_workers(self) -> bool:
        """Whether the table is small enough to broadcast to Python workers through `shared`."""
        return self.n_bytes <= _WORKER_SHARE * limit(
            self.table.sparkSession, MAX_BROADCAST_BYTES
        )

    @cached_property
    def shared(self) -> Broadcast:
        """The table broadcast as a single Arrow batch, for map-side lookups."""
        arrow_table = self.table.toArrow()
        batch = pa.record_batch(
            [column.combine_chunks() for column in arrow_table.columns],
            arrow_table.schema,
        )
        return self.table.sparkSession.sparkContext.broadcast(batch)

    def with_numbers(self, numeric_df: DataFrame, on: str) -> LookupTable:
        """Left join the numeric columns of `numeric_df`, which must be unique on the key `on`."""
        added_row_bytes = 8 * (len(numeric_df.columns) - 1)
        return replace(
            self,
            table=self.table.join(numeric_df, on, "left"),
            n_bytes=self.n_bytes + added_row_bytes * self.n_rows,
            digest=None,
        )

    def narrowed(self, subset_df: DataFrame, n_rows: int) -> LookupTable:
        """Return a lookup over a subset of rows and columns, keeping `n_bytes` as an upper bound."""
        return replace(self, table=subset_df, n_rows=n_rows, digest=None)

    def join(
        self,
        source: DataFrame,
        how: str = "inner",
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
        by: str | None = None,
        deal_by: Sequence[str] = (),
        sample_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join `expand(source)` to the table (`inner` or `left`), partitioned by the column `by`.

        A table within the broadcast limit is broadcast, and the source is repartitioned before
        expansion, so expanded rows are never shuffled. A larger table uses one shuffle join, with
        hot keys salted to spread their rows over several tasks. For rows too wide to hash in full,
        `deal_by` names the identifying columns to compute the salt from. If `uses` is set, the
        most frequent keys are still broadcast and only the remaining rows are shuffled. Hot keys
        are sampled from `source`, or from `sample_source`, a cheaper DataFrame with the same keys.
        """
        n_cells = self.expected_matches(source)

        def maybe_repartition(df: DataFrame) -> DataFrame:
            return repartition_by_size(df, by, n_cells=n_cells) if by else df

        if self.fits_in_broadcast:
            return expand(maybe_repartition(source)).join(
                broadcast(self.table), self.keys, how
            )

        df_to_sample = source if sample_source is None else sample_source
        expanded_df, sample_df = expand(source), expand(
            df_to_sample.sample(_PROBE_FRACTION, seed=0)
        )
        deal_by = deal_by or ([by] if by else expanded_df.columns)
        min_uses = self._least_uses_to_broadcast()
        if min_uses is None:
            return maybe_repartition(
                self._shuffle_join(expanded_df, sample_df, how, deal_by, n_cells)
            )

        frequent_df = materialize(self.table.filter(col(self.uses) >= min_uses))
        broadcast_joined_df = expand(maybe_repartition(source)).join(
            broadcast(frequent_df), self.keys
        )
        frequent_keys_df = broadcast(frequent_df.select(*self.keys))
        expanded_df, sample_df = (
            df.join(frequent_keys_df, self.keys, "left_anti")
            for df in (expanded_df, sample_df)
        )
        # Both sides have the same partitioning, which the union preserves.
        return broadcast_joined_df.unionByName(
            maybe_repartition(
                self._shuffle_join(expanded_df, sample_df, how, deal_by, n_cells)
            )
        )

    def expected_matches(self, source: DataFrame) -> int:
        """Estimate the maximum row count of a join with `source`, or return 0 if `uses` is unset."""
        return self.n_uses and min(
            self.n_uses, _MAX_CELLS_PER_BYTE * estimate_input_bytes(source)
        )

    def _least_uses_to_broadcast(self) -> int | None:
        """Return the lowest `uses` threshold whose rows fit in a broadcast, or None if none fit."""
        if self.uses is None:
            return None
        # Four buckets per doubling of `uses` leaves at most a few hundred rows to collect.
        by_bucket = self.table.filter(col(self.uses) > 0).groupBy(
            floor(4 * log2(self.uses))
        )
        buckets = by_bucket.agg(F.min(self.uses), _total_bytes(self.table)).collect()
        remaining_bytes = _MAX_USED_FRACTION * limit(
            self.table.sparkSession, MAX_BROADCAST_BYTES
        )
        min_uses = None
        for _, uses, n_bytes in sorted(buckets, reverse=True):
            if n_bytes > remaining_bytes:
                break
            remaining_bytes = remaining_bytes - n_bytes
            min_uses = uses
        return min_uses

    def _shuffle_join(
        self,
        source_df: DataFrame,
        sample_df: DataFrame,
        how: str,
        deal_by: Sequence[str],
        n_cells: int,
    ) -> DataFrame:
        hot_keys_df = broadcast(self._hot_keys(sample_df))
        n_salts = coalesce("_n_salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(hot_keys_df, self._key_hash() == col("_hash"), "left")
            salted_df = joined_df.withColumn("_salt", salt).drop(*hot_keys_df.columns)
            return (
                repartition_by_size(salted_df, *self.keys, "_salt", n_cells=n_cells)
                if n_cells
                else salted_df
            )

        salted_source_df = add_salt(source_df, pmod(xxhash64(*deal_by), n_salts))
        salted_lookup_df = add_salt(self.table, explode(sequence(lit(0), n_salts - 1)))
        return salted_source_df.join(
            salted_lookup_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _key_hash(self) -> Column:
        """Hash the join keys, cast to the table's types so that both sides hash identically."""
        return xxhash64(
            *(col(key).cast(self.table.schema[key].dataType) for key in self.keys)
        )

    def _hot_keys(self, sample_df: DataFrame) -> DataFrame:
        """Return the hash and number of salts for each hot key in the sample.

        Fewer than `n_partitions` keys can each exceed 1/`n_partitions` of the sample, which bounds
        the broadcast size. Sampling affects only partitioning, never the join result.
        """
        n_partitions = _PARTITIONS_PER_TASK * task_count(sample_df.sparkSession)
        counts_df = materialize(
            sample_df.groupBy(self._key_hash().alias("_hash")).count()
        )
        rows_per_partition = max(
            1, counts_df.agg(total("count")).first()[0] / n_partitions
        )
        hot_keys_df = counts_df.filter(col("count") > rows_per_partition)
        return hot_keys_df.select(
            "_hash", ceil(col("count") / rows_per_partition).alias("_n_salts")
        )
