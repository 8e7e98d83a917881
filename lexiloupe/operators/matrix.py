"""Iterate over a stored TF-IDF matrix without reshuffling it on each pass.

Term values within the model size limit are broadcast. For larger models, documents are hash
partitioned into blocks once, and each pass sends a block only the values of its distinct terms.
In both cases, only partial sums per term are returned.
"""

from __future__ import annotations

import itertools
import math
import threading
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, size, xxhash64
from pyspark.sql.types import StructType

from lexiloupe.columns import ID, columns_except
from lexiloupe.functions.sparse import SparseRows, to_lists, to_matrix
from lexiloupe.functions.weights import total
from lexiloupe.operators.term_values import (
    VALUES_SCHEMA,
    InMemoryTermValues,
    DistributedTermValues,
    TermValues,
    partition_and_sort_by_term,
    summed_by_term,
)
from lexiloupe.session import MAX_MODEL_VALUES, limit, task_count
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.shipping import ship_package

_BLOCK = "_block"
_ROWS_AT_ONCE = 10_000
# Small enough for a kernel's arrays to stay in the CPU cache.
_ROWS_PER_PACK = 2500
# Partial sums within this fraction of the model limit are collected directly to avoid a shuffle.
# The fraction is small because fitting pays the collection cost on every pass.
_UNSUMMED_SHARE = 1 / 32
# A task holds a whole block and its term values in memory. This many cells take 32 MiB.
_CELLS_PER_BLOCK = 1 << 21

# Runs inside a task on a batch of rows, its sparse cells, and the term values for each cell.
Kernel = Callable[[pa.RecordBatch, SparseRows, np.ndarray], object]


def select_matrix_columns(rows: DataFrame) -> DataFrame:
    """Select only the matrix columns needed for fitting."""
    return rows.select(ID, "term_ids", "weights")


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PACK):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.slice(start, _ROWS_PER_PACK))
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(
    serialized_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in serialized_batches:
        for payload in batch["rows"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def _with_totals(
    totals: np.ndarray, term_ids: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of per-term sums, with the totals stored under negative term ids."""
    ids = np.concatenate([np.arange(-totals.shape[1], 0), term_ids])
    return pa.record_batch(
        {"term_id": ids, "values": to_lists(np.hstack([totals, sums]))}
    )


class Matrix:
    """A stored sparse matrix whose rows hold a review id, `term_ids` and `weights`.

    Rows are cached across passes until the `with` block exits. Lost partitions are read again.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._spark = rows.sparkSession
        self._cached: dict[bool, list[DataFrame]] = {}
        self._caching = threading.Lock()
        ship_package(self._spark)

    def __enter__(self) -> Matrix:
        return self

    def __exit__(self, *_) -> None:
        for cached_df in itertools.chain(*self._cached.values()):
            cached_df.unpersist()

    def sum_by_term(
        self, values: TermValues, kernel: Kernel, width: int
    ) -> tuple[np.ndarray, TermValues]:
        """Aggregate the two arrays of `width` rows that `kernel` returns for each batch.

        The first has a few columns and is summed element-wise. The second has one column per cell
        and is summed by term into materialized values, which the caller must close.
        """

        def compute_partial_sums(
            batch: pa.RecordBatch, cells: SparseRows, cell_values: np.ndarray
        ):
            totals, per_cell = kernel(batch, cells, cell_values)
            return _with_totals(totals, *cells.sum_by_term(per_cell))

        in_memory = isinstance(values, InMemoryTermValues)
        with self._caching:
            if in_memory not in self._cached:
                self._cached[in_memory] = [
                    (self._packs if in_memory else self._blocks).persist()
                ]
                if not in_memory:
                    self._cached[in_memory].append(self._routes.persist())
        if in_memory:
            return self._sum_in_memory(values, kernel, width)
        partial_df = self._by_block(values, compute_partial_sums, VALUES_SCHEMA)
        sums = DistributedTermValues(summed_by_term(partial_df, width), width).stored()
        is_total = col("term_id") < 0
        totals = [row for _, row in sorted(sums.table.filter(is_total).collect())]
        return np.array(totals).T, replace(sums, table=sums.table.filter(~is_total))

    def with_results(self, values: TermValues, kernel: Kernel, name: str) -> DataFrame:
        """Replace `term_ids` and `weights` with the array column `name`.

        `kernel` must return an array with one column for each input row.
        """
        passthrough_columns = columns_except(self._rows, "term_ids", "weights")
        schema = self._rows.select(
            *passthrough_columns, lit(None).cast("array<double>").alias(name)
        ).schema

        def append_results(
            batch: pa.RecordBatch, cells: SparseRows, cell_values: np.ndarray
        ):
            return batch.select(passthrough_columns).append_column(
                name, to_lists(kernel(batch, cells, cell_values))
            )

        if isinstance(values, DistributedTermValues):
            return self._by_block(values, append_results, schema)
        return self._by_broadcast(
            self._spark.sparkContext.broadcast(values.array), append_results, schema
        )

    def _sum_in_memory(
        self, values: InMemoryTermValues, kernel: Kernel, width: int
    ) -> tuple[np.ndarray, InMemoryTermValues]:
        n_terms = values.array.shape[1]
        broadcast_values = self._spark.sparkContext.broadcast(values.array)

        def sum_partition(
            serialized_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals, sums = [], np.zeros((width, n_terms))
            for batch in _deserialize_batches(serialized_batches):
                cells = SparseRows.of(batch)
                batch_totals, per_cell = kernel(
                    batch, cells, broadcast_values.value.take(cells.term_ids, axis=1)
                )
                totals.append(batch_totals)
                for term_sums, row in zip(sums, per_cell):
                    # `add.at` is slow on the dtype that results inherit from unpickled values.
                    np.add.at(
                        term_sums,
                        cells.term_ids,
                        row.astype(float, copy=False).view(float),
                    )
            if totals:
                nonzero_ids = np.flatnonzero(sums.any(axis=0))
                yield _with_totals(sum(totals), nonzero_ids, sums[:, nonzero_ids])

        try:
            partial_df = self._packs.coalesce(self._n_tasks).mapInArrow(
                sum_partition, VALUES_SCHEMA
            )
            collect_limit = _UNSUMMED_SHARE * limit(self._spark, MAX_MODEL_VALUES)
            is_small = self._n_tasks * n_terms * width <= collect_limit
            table = (
                partial_df if is_small else summed_by_term(partial_df, width)
            ).toArrow()
        finally:
            broadcast_values.destroy()
        n_totals = -pc.min(table["term_id"]).as_py()
        sums = np.zeros((width, n_totals + n_terms))
        for batch in table.to_batches():
            indices = batch["term_id"].to_numpy() + n_totals
            for term_sums, row in zip(sums, to_matrix(batch["values"], width)):
                np.add.at(term_sums, indices, row)
        return sums[:, :n_totals], InMemoryTermValues(self._spark, [sums[:, n_totals:]])

    @cached_property
    def _packs(self) -> DataFrame:
        """The rows as serialized Arrow batches, which reach Python without per-cell conversion."""
        return self._rows.mapInArrow(_serialize_batches, "rows binary")

    @cached_property
    def _n_tasks(self) -> int:
        """The number of tasks per pass, at most one per core. Bounds the partial sums per term."""
        n_cores = self._spark.sparkContext.defaultParallelism
        return max(1, min(self._rows.rdd.getNumPartitions(), n_cores))

    def _by_broadcast(
        self, broadcast_values, kernel: Kernel, schema: StructType | str
    ) -> DataFrame:
        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = SparseRows.of(batch)
                yield kernel(
                    batch, cells, broadcast_values.value.take(cells.term_ids, axis=1)
                )

        return self._rows.mapInArrow(apply_kernel, schema)

    @cached_property
    def _n_blocks(self) -> int:
        """The number of blocks, enough to keep each small even if the session uses few partitions."""
        n_cells = self._rows.agg(total(size("term_ids"))).first()[0]
        return max(task_count(self._spark), math.ceil(n_cells / _CELLS_PER_BLOCK))

    @cached_property
    def _blocks(self) -> DataFrame:
        block_id = pmod(xxhash64(ID), self._n_blocks).cast("int")
        return self._placed(
            self._rows.withColumn(_BLOCK, block_id)
        ).sortWithinPartitions(_BLOCK)

    @cached_property
    def _routes(self) -> DataFrame:
        """The distinct (block, term) pairs. Even the most frequent term has only one row per block."""
        block_terms_df = self._blocks.select(
            _BLOCK, explode("term_ids").alias("term_id")
        )
        return partition_and_sort_by_term(materialize(block_terms_df.distinct()))

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, _BLOCK)

    def _by_block(
        self, values: DistributedTermValues, kernel: Kernel, schema: StructType | str
    ) -> DataFrame:
        width = values.width

        def apply_kernel(block: pa.Table, block_values: pa.Table) -> pa.Table:
            value_matrix = to_matrix(block_values["values"].combine_chunks(), width)
            results = []
            for batch in block.to_batches(_ROWS_AT_ONCE):
                cells = SparseRows.of(batch)
                indices = pc.index_in(
                    cells.term_ids, block_values["term_id"]
                ).to_numpy()
                results.append(kernel(batch, cells, value_matrix.take(indices, axis=1)))
            return pa.Table.from_batches(results)

        block_values_df = self._placed(
            self._routes.join(values.table.hint("merge"), "term_id")
        )
        cogrouped = self._blocks.groupBy(_BLOCK).cogroup(
            block_values_df.groupBy(_BLOCK)
        )
        return cogrouped.applyInArrow(apply_kernel, schema)
