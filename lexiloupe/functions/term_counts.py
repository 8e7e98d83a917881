"""Counting and weighting the terms of one block of documents, inside a task.

The `term_ids` of the cells here are positions in the block's own list of terms.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexiloupe.functions.sparse import SparseRows


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order of appearance, and each key's position among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def count_ngrams(
    texts: pa.Array, shortest: int, longest: int
) -> tuple[pa.Array, SparseRows]:
    """The distinct terms of texts of space-separated words, and how often each text holds them.

    A run of words is numbered by its shorter start and its last word, so only distinct terms are
    ever spelt out. Cells keep the order of the text, in which recurring phrases compress well.
    """
    pieces = pc.split_pattern(texts, " ")
    is_word = pc.not_equal(pieces.flatten(), "")
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy().astype(np.int64)
    encoded = pieces.flatten().filter(is_word).dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()

    starts = np.arange(len(owners))
    run_ids = word_ids
    runs = words
    slots = np.full((len(owners), longest - shortest + 1), -1, np.int32)
    terms = []
    for n in range(1, longest + 1):
        if n > 1:
            goes_on = np.append(owners, -1)[starts + n - 1] == owners[starts]
            starts = starts[goes_on]
            heads = run_ids[goes_on].astype(np.int64)
            keys, run_ids = _factorize(heads << 32 | word_ids[starts + n - 1])
            parts = runs.take(keys >> 32), words.take(keys & 0xFFFFFFFF)
            runs = pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type))
        if n >= shortest:
            slots[starts, n - shortest] = run_ids + sum(map(len, terms))
            terms.append(runs)

    cells, cell_ids = _factorize((owners[:, None] << 32 | slots)[slots >= 0])
    lengths = np.bincount(cells >> 32, minlength=len(texts))
    return pa.concat_arrays(terms), SparseRows(
        lengths, cells & 0xFFFFFFFF, np.bincount(cell_ids)
    )


def filter_to_vocabulary(
    terms: pa.Array, counts: SparseRows, vocabulary: pa.RecordBatch
) -> tuple[pa.RecordBatch, SparseRows]:
    """The vocabulary's entries for `terms`, and the counts of those that have one."""
    slots = pc.index_in(vocabulary["term"], terms)
    entries = vocabulary.filter(slots.is_valid())
    positions = np.full(len(terms), -1)
    positions[slots.drop_null().to_numpy()] = np.arange(len(entries))
    at_cells = positions[counts.term_ids]
    is_known = at_cells >= 0
    lengths = np.bincount(counts.owners()[is_known], minlength=len(counts.lengths))
    return entries, SparseRows(lengths, at_cells[is_known], counts.weights[is_known])


def tfidf(entries: pa.RecordBatch, counts: SparseRows) -> np.ndarray:
    """The unscaled weight of each cell."""
    return (1 + np.log(counts.weights)) * entries["idf"].to_numpy()[counts.term_ids]


def document_norms(cells: SparseRows, values: np.ndarray, norm: str) -> np.ndarray:
    """At each cell, the `l2`, `l1` or `max` norm of its document's non-negative `values`."""
    owners = cells.owners()
    if norm == "max":
        lengths = np.zeros(len(cells.lengths))
        np.maximum.at(lengths, owners, values)
    elif norm == "l1":
        lengths = np.bincount(owners, values, len(cells.lengths)).astype(float)
    else:
        lengths = np.sqrt(np.bincount(owners, values * values, len(cells.lengths)))
    return cells.per_cell(lengths)
