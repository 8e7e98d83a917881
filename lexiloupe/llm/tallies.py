"""Count large numbers of 32-bit hashes, most of which occur only once.

A regular aggregation would need a hash table entry and a shuffled row for each hash. Instead,
hashes are sorted and counted in arrays, then shuffled as one packed row per page of the hash range.
"""

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.sources.shipping import ship_package

# A page covers 2^20 hash values, which bounds a task's memory use while it aggregates a page.
_PAGE_BITS = 20
_MAX_BUFFERED_HASHES = 1 << 21

HashCounts = tuple[np.ndarray, np.ndarray]


def find_frequent_hashes(hashes: DataFrame, min_count: int) -> DataFrame:
    """Return each `hash` that occurs at least `min_count` times across the int columns of `hashes`."""

    def aggregate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, page_group in itertools.groupby(
            _iter_page_counts(batches), operator.itemgetter(0)
        ):
            values, counts = _merged(partial for _, partial in page_group)
            if (is_frequent := counts >= min_count).any():
                yield pa.record_batch({"hash": values[is_frequent]})

    ship_package(hashes.sparkSession)
    pages = hashes.mapInArrow(
        _pack_partial_counts, "page int, hashes array<int>, counts array<int>"
    )
    return (
        repartition_by_size(pages, "page")
        .sortWithinPartitions("page")
        .mapInArrow(aggregate_pages, "hash int")
    )


def _pack_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = (
        column.drop_null().to_numpy() for batch in batches for column in batch.columns
    )
    for chunk in _chunk_by_hash_count(columns, len):
        values, counts = np.unique(np.concatenate(chunk), return_counts=True)
        pages, starts = np.unique(values >> _PAGE_BITS, return_index=True)
        offsets, counts = np.append(starts, len(values)), counts.astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, array) for array in (values, counts)
        )
        yield pa.record_batch([pages, *list_arrays], ["page", "hashes", "counts"])


def _iter_page_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, HashCounts]]:
    for batch in batches:
        pages, starts = np.unique(batch["page"].to_numpy(), return_index=True)
        for page, rows in zip(
            pages, map(batch.slice, starts, np.diff(starts, append=len(batch)))
        ):
            yield page, (
                rows["hashes"].flatten().to_numpy(),
                rows["counts"].flatten().to_numpy(),
            )


def _merged(partial_counts: Iterable[HashCounts]) -> HashCounts:
    merged = np.zeros(0, np.int32), np.zeros(0)
    for chunk in _chunk_by_hash_count(partial_counts, lambda partial: len(partial[0])):
        values, counts = map(np.concatenate, zip(merged, *chunk))
        distinct, inverse = np.unique(values, return_inverse=True)
        merged = distinct, np.bincount(inverse, counts)
    return merged


def _chunk_by_hash_count(
    items: Iterable, size_fn: Callable[..., int]
) -> Iterator[list]:
    """Group consecutive items into chunks of roughly `_MAX_BUFFERED_HASHES` hashes."""
    chunk, n_hashes = [], 0
    for item in items:
        chunk.append(item)
        if (n_hashes := n_hashes + size_fn(item)) >= _MAX_BUFFERED_HASHES:
            yield chunk
            chunk, n_hashes = [], 0
    if chunk:
        yield chunk
