"""Count and weight terms one block of documents at a time, without shuffling document-term cells.

A document's cells are computed and normalised in the task that holds its text. Only the texts and
each block's distinct terms are shuffled, so even the most frequent term has one row per block, and
the number of tasks scales with the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, octet_length, pmod, xxhash64
from pyspark.sql.types import StructField, StructType

from lexiloupe.columns import CLEANED, ID, columns_except
from lexiloupe.functions.sparse import SparseRows, to_record_batch
from lexiloupe.functions.term_counts import (
    count_ngrams,
    document_norms,
    filter_to_vocabulary,
    tfidf,
)
from lexiloupe.functions.text import normalize_word_separators
from lexiloupe.functions.weights import require_norm, total
from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.session import task_count
from lexiloupe.settings import Settings
from lexiloupe.sources.shipping import ship_package

_BLOCK = "_block"
_BYTES_PER_WORD = 6
# Counting this many cells uses up to about 250 MB in a Python worker.
_CELLS_PER_BLOCK = 1 << 20
_BLOCKS_PER_TASK = 3
_ROWS_PER_BATCH = 1 << 14

# Runs inside a task on a block's documents, its vocabulary entries and their term counts.
Kernel = Callable[[pa.RecordBatch, pa.RecordBatch, SparseRows], pa.RecordBatch]


class TermBlocks:
    """Counts and weights the n-grams of cleaned documents, using the n-gram range in `settings`."""

    def __init__(self, cleaned: DataFrame, settings: Settings):
        self._cleaned = cleaned
        self._others = columns_except(cleaned, CLEANED)
        self._docs = cleaned.withColumn(CLEANED, normalize_word_separators(CLEANED))
        self._span = settings.min_ngram, settings.ngram
        self._cells_per_byte = (
            settings.ngram - settings.min_ngram + 1
        ) / _BYTES_PER_WORD
        ship_package(cleaned.sparkSession)

    @cached_property
    def _sizes(self) -> Row:
        return self._cleaned.agg(count("*"), total(octet_length(CLEANED))).first()

    @property
    def n_docs(self) -> int:
        """The number of documents, including those with no terms."""
        return self._sizes[0]

    @property
    def _n_cells(self) -> int:
        """The cell count, estimated from the total text bytes plus one terminator per document."""
        return math.ceil(sum(self._sizes) * self._cells_per_byte)

    def frequencies(self) -> DataFrame:
        """Return each `term` with its document frequency `df`."""
        ngram_range = self._span
        block_bytes = _CELLS_PER_BLOCK / self._cells_per_byte

        def count_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch_by_bytes(batches, block_bytes):
                terms, counts = count_ngrams(block[CLEANED], *ngram_range)
                doc_freqs = np.bincount(counts.term_ids, minlength=len(terms))
                yield from _slice_batches(
                    pa.record_batch({"term": terms, "df": doc_freqs})
                )

        partial_counts = self._docs.select(CLEANED).mapInArrow(
            count_doc_freqs, "term string, df bigint"
        )
        by_term = repartition_by_size(
            partial_counts, "term", n_cells=self._n_cells
        ).groupBy("term")
        return by_term.agg(total("df").alias("df"))

    def cells(
        self,
        vocabulary: LookupTable,
        columns: Sequence[str],
        norm_specs: Mapping[str, tuple[Column, str]],
    ) -> DataFrame:
        """Return one row per document and known term, with vocabulary `columns`, `tf` and `tfidf`.

        `norm_specs` maps each output column name to a vocabulary predicate and a norm. The column
        holds that norm of the document's `tfidf` values over the terms that satisfy the predicate.
        """
        norms = {name: require_norm(norm) for name, (_, norm) in norm_specs.items()}
        membership_cols = (
            is_member.alias(name) for name, (is_member, _) in norm_specs.items()
        )
        table = vocabulary.table.select(
            *dict.fromkeys(["term", "idf", *columns]), *membership_cols
        )
        measures_ddl = ", ".join(f"{name} double" for name in ("tfidf", *norms))
        added_fields = *table.select(*columns).schema, *StructType.fromDDL(
            f"tf bigint, {measures_ddl}"
        )
        schema = self._schema(added_fields)
        passthrough_cols = self._others

        def build_cells(
            docs: pa.RecordBatch, entries: pa.RecordBatch, counts: SparseRows
        ):
            values = tfidf(entries, counts)
            doc_indices = counts.owners()
            arrays = [docs[name].take(doc_indices) for name in passthrough_cols]
            arrays += [entries[name].take(counts.term_ids) for name in columns]
            arrays += [counts.weights, values]
            for name, norm in norms.items():
                is_member = entries[name].to_numpy(zero_copy_only=False)[
                    counts.term_ids
                ]
                arrays.append(document_norms(counts, values * is_member, norm))
            return pa.record_batch(arrays, schema.names)

        return self._apply(
            vocabulary.narrowed(table, vocabulary.n_rows), build_cells, schema
        )

    def rows(self, vocabulary: LookupTable, norm: str) -> DataFrame:
        """Return every document with its ascending `term_ids` and `weights` normalised by `norm`."""
        require_norm(norm)
        added_fields = StructType.fromDDL(
            "term_ids array<bigint>, weights array<double>"
        )
        schema = self._schema(added_fields)
        passthrough_cols = self._others

        def build_sparse_rows(
            docs: pa.RecordBatch, entries: pa.RecordBatch, counts: SparseRows
        ):
            term_ids = entries["term_id"].to_numpy()[counts.term_ids]
            order = np.argsort(
                counts.owners() * (term_ids.max(initial=0) + 1) + term_ids
            )
            values = tfidf(entries, counts)[order]
            cells = term_ids[order], values / document_norms(counts, values, norm)
            offsets = np.append(0, np.cumsum(counts.lengths)).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, column) for column in cells
            )
            return pa.record_batch(
                [*docs.select(passthrough_cols).columns, *list_arrays], schema.names
            )

        return self._apply(vocabulary, build_sparse_rows, schema)

    def _schema(self, added_fields: Iterable[StructField]) -> StructType:
        return StructType([*self._docs.drop(CLEANED).schema, *added_fields])

    def _apply(
        self, vocabulary: LookupTable, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        """Run `kernel` on every block, avoiding a shuffle if the vocabulary fits in worker memory."""
        ngram_range = self._span
        block_bytes = _CELLS_PER_BLOCK / self._cells_per_byte

        def process_block(
            block: pa.RecordBatch, entries: pa.RecordBatch
        ) -> Iterator[pa.RecordBatch]:
            in_vocabulary = filter_to_vocabulary(
                *count_ngrams(block[CLEANED], *ngram_range), entries
            )
            return _slice_batches(kernel(block, *in_vocabulary))

        if not vocabulary.fits_in_workers:
            return self._apply_routed(vocabulary.table, process_block, schema)
        broadcast_vocabulary = vocabulary.shared

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch_by_bytes(batches, block_bytes):
                yield from process_block(block, broadcast_vocabulary.value)

        return self._docs.mapInArrow(process_partition, schema)

    def _apply_routed(
        self, vocabulary: DataFrame, process_block: Callable, schema: StructType
    ) -> DataFrame:
        """Hash-partition documents into blocks and cogroup each with the entries for its terms.

        Entries are joined on the term hash but matched on the term itself, so a hash collision
        only shuffles an unused entry.
        """
        ngram_range, n_tasks = self._span, task_count(vocabulary.sparkSession)
        min_blocks = max(1, math.ceil(self._n_cells / _CELLS_PER_BLOCK))
        n_tasks = max(n_tasks, math.ceil(min_blocks / _BLOCKS_PER_TASK))
        block_id = pmod(
            xxhash64(ID, CLEANED), n_tasks * math.ceil(min_blocks / n_tasks)
        ).cast("int")
        blocks = self._docs.withColumn(_BLOCK, block_id).repartitionById(
            n_tasks, _BLOCK
        )
        blocks = blocks.sortWithinPartitions(_BLOCK, ID)

        def list_terms(docs: pa.Table) -> pa.Table:
            terms, _ = count_ngrams(docs[CLEANED].combine_chunks(), *ngram_range)
            return pa.table(
                {"_asker": pa.repeat(docs[_BLOCK][0], len(terms)), "term": terms}
            )

        def process_cogroup(docs: pa.Table, entries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                process_block(to_record_batch(docs), to_record_batch(entries))
            )

        def partition_by_term_hash(df: DataFrame, *columns: str) -> DataFrame:
            hashed = df.select(*columns, xxhash64("term").alias("_hash"))
            return hashed.repartition(n_tasks, "_hash")

        block_terms = blocks.groupBy(_BLOCK).applyInArrow(
            list_terms, "_asker int, term string"
        )
        matched = partition_by_term_hash(block_terms, "_asker").join(
            partition_by_term_hash(vocabulary, "*").hint("merge"), "_hash"
        )
        entries_by_block = (
            matched.drop("_hash").repartitionById(n_tasks, "_asker").groupBy("_asker")
        )
        return (
            blocks.groupBy(_BLOCK)
            .cogroup(entries_by_block)
            .applyInArrow(process_cogroup, schema)
        )


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], block_bytes: float
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into blocks, ending each block once its text size reaches `block_bytes`."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[CLEANED]).to_numpy() + 1
            )
            n_docs = min(
                int(cumulative_bytes.searchsorted(remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch.slice(0, n_docs))
            batch = batch.slice(n_docs)
            remaining_bytes = remaining_bytes - cumulative_bytes[n_docs - 1]
            if remaining_bytes <= 0:
                yield to_record_batch(pa.Table.from_batches(pending))
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield to_record_batch(pa.Table.from_batches(pending))


def _slice_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one or more small slices, since the JVM holds each whole batch in off-heap memory."""
    for start in range(0, max(len(batch), 1), _ROWS_PER_BATCH):
        yield batch.slice(start, _ROWS_PER_BATCH)
