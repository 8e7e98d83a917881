"""Viterbi decoding, vectorised across all documents in an Arrow batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexiloupe.functions.lemmas import join_words, lookup_lemmas

TAGGED_TYPE = "struct<text: string, n_tokens: int, n_found: int, n_in_context: int>"
COUNT_FIELDS = ("n_tokens", "n_found", "n_in_context")

_IMPOSSIBLE_SCORE = -(1 << 61)


def tag_documents(
    documents: pa.ListArray,
    readings_by_form: pa.RecordBatch,
    lexicon: pa.RecordBatch,
    transition_scores: np.ndarray,
) -> pa.StructArray:
    """Lemmatise each document in context and return its text and `COUNT_FIELDS`.

    A document is a list of token structs with the fields `form`, `lowered` (the lowercase form)
    and `is_word`.
    """
    forms, lowered, is_word = documents.flatten().flatten()
    doc_offsets = np.append(0, np.cumsum(documents.value_lengths().to_numpy())).astype(
        np.int32
    )
    form_indices = pc.index_in(lowered, readings_by_form["lowered"])
    lexicon_lemmas = lookup_lemmas(forms, lexicon)
    fallback = pa.array(
        [[{"tag": 1, "score": 0, "lemma": ""}]], readings_by_form["readings"].type
    )
    readings = pa.concat_arrays([readings_by_form["readings"], fallback]).take(
        form_indices.fill_null(len(readings_by_form))
    )
    best_indices = decode_best_readings(
        pa.ListArray.from_arrays(doc_offsets, readings), transition_scores
    ).flatten()
    best_lemmas = (
        readings.flatten()
        .field("lemma")
        .take(pc.add(readings.offsets[:-1], best_indices))
    )
    lemmas = pc.if_else(
        form_indices.is_valid(), best_lemmas, pc.coalesce(lexicon_lemmas, forms)
    )

    def count_words_where(condition: pa.Array) -> np.ndarray:
        matches = (
            pc.and_(is_word, condition).fill_null(False).to_numpy(zero_copy_only=False)
        )
        return np.diff(np.append(0, np.cumsum(matches))[doc_offsets]).astype(np.int32)

    is_found = pc.or_(form_indices.is_valid(), lexicon_lemmas.is_valid())
    counts = [
        count_words_where(mask)
        for mask in (
            is_word,
            is_found,
            readings_by_form["is_ambiguous"].take(form_indices),
        )
    ]
    texts = join_words(lemmas.filter(is_word), counts[0])
    return pa.StructArray.from_arrays(
        [texts, *map(pa.array, counts)], ["text", *COUNT_FIELDS]
    )


def decode_best_readings(
    documents: pa.ListArray, transition_scores: np.ndarray
) -> pa.ListArray:
    """Return the index of each token's reading in its document's highest-scoring sequence.

    A document is a list of tokens, each a list of one or more readings with a `tag` and a `score`.
    A sequence's score is the sum of its reading scores and the `transition_scores` of adjacent
    tags. Ties are broken in favour of the earlier reading at the first token that differs.
    """
    tokens = documents.flatten()
    doc_lengths = documents.value_lengths().to_numpy()
    n_readings = tokens.value_lengths().to_numpy()
    is_valid = np.arange(n_readings.max(initial=1)) < n_readings[:, None]
    tags = np.zeros(is_valid.shape, np.int64)
    scores = np.full(is_valid.shape, _IMPOSSIBLE_SCORE)
    tags[is_valid], scores[is_valid] = (
        tokens.flatten().field(name) for name in ("tag", "score")
    )
    doc_offsets = np.append(0, np.cumsum(doc_lengths))
    has_previous = np.ones(len(tokens) + 1, bool)
    has_previous[doc_offsets] = False

    # Unambiguous tokens split the sequence into independent subproblems, so only runs of ambiguous
    # tokens need decoding.
    steps = _group_by_run_offset(np.flatnonzero(n_readings > 1))
    for idx in reversed(steps):
        idx = idx[has_previous[idx + 1]]
        next_scores = (
            transition_scores[tags[idx, :, None], tags[idx + 1, None, :]]
            + scores[idx + 1, None, :]
        )
        scores[idx] += next_scores.max(axis=2)
    best_indices = np.zeros(len(tokens), np.int32)
    for idx in steps:
        incoming_scores = transition_scores[
            tags[idx - 1, best_indices[idx - 1], None], tags[idx]
        ]
        best_indices[idx] = (
            scores[idx] + incoming_scores * has_previous[idx, None]
        ).argmax(axis=1)
    return pa.ListArray.from_arrays(doc_offsets.astype(np.int32), best_indices)


def _group_by_run_offset(positions: np.ndarray) -> list[np.ndarray]:
    """Group positions by their offset within a run of consecutive positions, in offset order."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_offsets = positions - np.maximum.accumulate(positions * is_run_start)
    return np.split(
        positions[np.argsort(run_offsets)], np.cumsum(np.bincount(run_offsets))[:-1]
    )
