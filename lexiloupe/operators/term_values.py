"""Fixed-width vectors per vocabulary term, such as coefficients, topic weights or centroids.

Values are held in a NumPy array up to the model size limit, and in a DataFrame above it. Training
code defines each step once, as a NumPy function over a batch of term ids and their values, so the
same code runs on either backend.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
)

from lexiloupe.functions.sparse import to_lists, to_matrix
from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.session import MAX_MODEL_VALUES, limit, task_count
from lexiloupe.sources.scratch import ScratchTable
from lexiloupe.sources.shipping import ship_package

VALUES_SCHEMA = "term_id bigint, values array<double>"

_VALUES_PER_CHUNK = 1 << 16

# Takes a batch of term ids (possibly empty) and an array with one column per term.
TermFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Same arguments, but returns (totals, values), where totals is a few columns summed over the batch.
TermFunctionWithTotals = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class InMemoryTermValues:
    """Term values held on the driver as `layers` of rows, each with one column per term id.

    Functions are applied in chunks, so their memory use does not grow with the vocabulary.
    """

    spark: SparkSession
    layers: Sequence[np.ndarray]

    @property
    def width(self) -> int:
        """The number of values per term."""
        return sum(map(len, self.layers))

    @property
    def array(self) -> np.ndarray:
        """All layers stacked into one array."""
        return self.layers[0] if len(self.layers) == 1 else np.vstack(self.layers)

    @cached_property
    def table(self) -> DataFrame:
        """A DataFrame with the `values` of each `term_id`."""
        # Use one row per chunk: a plan row per term would cost several driver JVM objects each.
        chunks = [
            (ids[0], to_lists(block)) for ids, block in self._slices() if len(ids)
        ]
        start_ids, value_lists = zip(*chunks) if chunks else ((), ())
        columns = {
            "first": pa.array(start_ids, pa.int64()),
            "lists": pa.chunked_array(
                [
                    pa.ListArray.from_arrays([0, len(chunk)], chunk)
                    for chunk in value_lists
                ],
                pa.list_(pa.list_(pa.float64())),
            ),
        }
        terms = self.spark.createDataFrame(pa.table(columns)).select(
            "first", posexplode("lists")
        )
        return terms.select(col("first") + col("pos"), "col").toDF("term_id", "values")

    def map(self, func: TermFunction) -> InMemoryTermValues:
        """Return new values computed by `func`, which must return one column per term."""
        return self.map_with_totals(lambda term_ids, block: (0, func(term_ids, block)))[
            1
        ]

    def total(self, func: TermFunction) -> np.ndarray:
        """Aggregate over all terms. `func` returns a small array of partial sums for each chunk."""
        return sum(itertools.starmap(func, self._slices()))

    def map_with_totals(
        self, func: TermFunctionWithTotals
    ) -> tuple[np.ndarray, InMemoryTermValues]:
        """Compute totals and new materialized values in one pass. The caller closes the values."""
        sums, mapped = 0, None
        for term_ids, block in self._slices():
            totals, values = func(term_ids, block)
            if mapped is None:
                mapped = np.empty((len(values), self.layers[0].shape[1]), values.dtype)
            sums, mapped[:, term_ids] = sums + totals, values
        return sums, InMemoryTermValues(self.spark, [mapped])

    def beside(self, other: InMemoryTermValues) -> InMemoryTermValues:
        """Concatenate each term's values with those in `other`, using zeros for missing terms."""
        return InMemoryTermValues(self.spark, [*self.layers, *other.layers])

    def pick(self, positions: Sequence[int]) -> InMemoryTermValues:
        """Select each term's values at `positions`. Closing the result also closes the source."""
        return InMemoryTermValues(self.spark, [self.array[positions]])

    def stored(self) -> InMemoryTermValues:
        """Materialize the values for reuse until they are closed."""
        return self

    def pinned(self) -> InMemoryTermValues:
        """Like `stored`, but also partition the values so that `beside` never reshuffles them."""
        return self

    def close(self) -> None:
        """Release materialized values. Call this once no later step depends on them."""

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_terms = self.layers[0].shape[1]
        chunk_size = 1 + _VALUES_PER_CHUNK // max(self.width, 1)
        for start in range(0, max(n_terms, 1), chunk_size):
            block = np.vstack(
                [layer[:, start : start + chunk_size] for layer in self.layers]
            )
            yield np.arange(start, start + block.shape[1]), block


@dataclass(frozen=True)
class DistributedTermValues:
    """DataFrame-backed term values of any size, with the same methods as `InMemoryTermValues`."""

    table: DataFrame
    width: int
    on_close: Sequence[Callable[[], object]] = ()

    def map(self, func: TermFunction) -> DistributedTermValues:
        width = self.width

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = func(
                    batch["term_id"].to_numpy(), to_matrix(batch["values"], width)
                )
                yield pa.record_batch(
                    {"term_id": batch["term_id"], "values": to_lists(values)}
                )

        return DistributedTermValues(
            self.table.mapInArrow(map_partition, VALUES_SCHEMA), len(self._probe(func))
        )

    def total(self, func: TermFunction) -> np.ndarray:
        width = self.width
        result = self._probe(func).astype(float)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(result)
            for batch in batches:
                sums += func(
                    batch["term_id"].to_numpy(), to_matrix(batch["values"], width)
                )
            yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

        partial_sums = self.table.mapInArrow(sum_partition, "slot bigint, value double")
        summed = (
            partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
        )
        result.flat[summed["slot"].to_numpy()] = summed["value"].to_numpy()
        return result

    def map_with_totals(
        self, func: TermFunctionWithTotals
    ) -> tuple[np.ndarray, DistributedTermValues]:
        width, (empty_totals, _) = self.width, self._probe(func)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(empty_totals.shape)
            for batch in batches:
                term_ids = batch["term_id"]
                totals, values = func(
                    term_ids.to_numpy(), to_matrix(batch["values"], width)
                )
                sums += totals
                yield pa.record_batch({"term_id": term_ids, "values": to_lists(values)})
            # Emit each task's partial totals as extra rows with negative sentinel ids.
            sentinel_ids = np.arange(-sums.shape[1], 0)
            yield pa.record_batch({"term_id": sentinel_ids, "values": to_lists(sums)})

        mapped = DistributedTermValues(
            self.table.mapInArrow(map_partition, VALUES_SCHEMA), len(empty_totals)
        ).stored()
        is_total = col("term_id") < 0
        summed = summed_by_term(mapped.table.filter(is_total), mapped.width)
        totals = [row for _, row in sorted(summed.collect())]
        return np.array(totals).T, replace(mapped, table=mapped.table.filter(~is_total))

    def beside(self, other: DistributedTermValues) -> DistributedTermValues:
        other_df = other.table.toDF("term_id", "more").hint("merge")
        joined = self.table.join(other_df, "term_id", "left")
        other_values = coalesce("more", array_repeat(lit(0.0), other.width))
        concatenated = joined.select(
            "term_id", concat("values", other_values).alias("values")
        )
        return DistributedTermValues(concatenated, self.width + other.width)

    def pick(self, positions: Sequence[int]) -> DistributedTermValues:
        selected = F.array(*(get("values", int(position)) for position in positions))
        return replace(
            self, table=self.table.withColumn("values", selected), width=len(positions)
        )

    def stored(self) -> DistributedTermValues:
        scratch = ScratchTable(self.table)
        return DistributedTermValues(scratch.rows, self.width, [scratch.free])

    def pinned(self) -> DistributedTermValues:
        materialized = self.stored()
        cached = partition_and_sort_by_term(materialized.table).persist()
        return DistributedTermValues(
            cached, self.width, [cached.unpersist, materialized.close]
        )

    def close(self) -> None:
        for callback in self.on_close:
            callback()

    def _probe(self, func: TermFunction | TermFunctionWithTotals):
        """Call `func` on an empty batch to infer its output shape."""
        ship_package(self.table.sparkSession)
        return func(np.zeros(0, np.int64), np.zeros((self.width, 0)))


TermValues = InMemoryTermValues | DistributedTermValues


def partition_and_sort_by_term(df: DataFrame) -> DataFrame:
    """Partition and sort by `term_id`, so that cached results join on it without a shuffle."""
    return repartition_by_size(df, "term_id").sortWithinPartitions("term_id")


def summed_by_term(partial_sums: DataFrame, width: int) -> DataFrame:
    """Sum the `values` arrays element-wise for each `term_id`."""
    sums = F.array(*(F.sum(get("values", index)) for index in range(width)))
    return partial_sums.groupBy("term_id").agg(sums.alias("values"))


def _fits_in_memory(spark: SparkSession, n_terms: int, width: int) -> bool:
    return n_terms * width <= limit(spark, MAX_MODEL_VALUES)


def zero_values(spark: SparkSession, n_terms: int, width: int) -> TermValues:
    """Create `width` zeros per term, in memory if they fit within the model size limit."""
    if _fits_in_memory(spark, n_terms, width):
        return InMemoryTermValues(spark, [np.zeros((width, n_terms))])
    term_ids = spark.range(n_terms, numPartitions=task_count(spark)).toDF("term_id")
    return DistributedTermValues(
        term_ids.withColumn("values", array_repeat(lit(0.0), width)), width
    )


def values_from_table(df: DataFrame, n_terms: int, width: int) -> TermValues:
    """Load the stored `values` of every `term_id`, in memory if within the model size limit."""
    if not _fits_in_memory(df.sparkSession, n_terms, width):
        return DistributedTermValues(df, width)
    value_lists = df.toArrow().sort_by("term_id")["values"].combine_chunks()
    return InMemoryTermValues(df.sparkSession, [to_matrix(value_lists, width)])
