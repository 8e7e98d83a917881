"""Test that sketch estimates stay within their error bounds relative to exact counts."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from lexiloupe.operators.sketches import frequent_terms
from lexiloupe.queries.text import approx_length_quantiles
from lexiloupe.queries.vectors import hashed_tfidf
from lexiloupe.settings import LOWERCASE_ONLY, Settings
from tests import plain
from tests.comparing import collect_rows
from tests.made_up import documents

WITH_TRIGRAMS = replace(LOWERCASE_ONLY, ngram=3)


def exact_counts(folder: str, settings: Settings) -> Counter:
    counts = Counter()
    for doc in plain.documents(folder):
        counts.update(plain.terms(doc["text"], folder, settings))
    return counts


def assert_heavy_hitters(rows: list[tuple], counts: Counter, support: float) -> None:
    totals = Counter()
    for term, count in counts.items():
        totals[term.count(" ") + 1] += count
    actual_terms = {term for term, *_ in rows}
    assert len(actual_terms) == len(rows)
    assert actual_terms >= {
        t for t, count in counts.items() if count >= support * totals[t.count(" ") + 1]
    }
    for term, n, estimate, n_total in rows:
        assert (n, n_total) == (term.count(" ") + 1, totals[n])
        assert counts[term] >= 0.75 * support * n_total
        assert 0 <= counts[term] - estimate <= 0.25 * support * n_total


def test_frequent_terms_when_sketch_capacity_is_exceeded(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.2))}" for _ in range(30_000)]
    cleaned_df = documents(spark, *words).withColumnRenamed("text", "texte_lemmatized")
    rows = collect_rows(frequent_terms(cleaned_df, ngram=1, share=0.02))
    counts = Counter(words)
    assert any(estimate < counts[term] for term, _, estimate, _ in rows)
    assert_heavy_hitters(rows, counts, 0.02)


def test_length_quantiles_are_within_rank_error(spark, folder):
    texts = [doc["text"] for doc in plain.documents(folder)]
    cleaned_texts = [
        plain.clean(text, folder, Settings(lemmatization=False)) for text in texts
    ]
    lengths = {
        "before": sorted(len(t.split()) for t in texts),
        "after": sorted(len(t.split()) for t in cleaned_texts),
    }
    rows = collect_rows(approx_length_quantiles(spark, folder))
    assert len(rows) == 12
    for stage, permille, length, n_docs in rows:
        ranks = [
            rank for rank, value in enumerate(lengths[stage], 1) if value == length
        ]
        assert n_docs == len(texts)
        assert (
            min(abs(rank - permille * n_docs / 1000) for rank in ranks)
            <= 0.0005 * n_docs + 1
        )


def test_hashed_tfidf_matches_reference_formula(spark, folder):
    docs = plain.documents(folder)
    rows = collect_rows(hashed_tfidf(spark, folder))
    doc_freq = Counter(bucket for _, bucket, _, _ in rows)
    cells_by_doc = defaultdict(list)
    for review_id, *cell in rows:
        cells_by_doc[review_id].append(cell)
    assert 0 <= min(doc_freq) and max(doc_freq) < 2**20

    n_exact_cells, cells_by_text = 0, {}
    for doc in docs:
        cells, term_counts = sorted(cells_by_doc[doc["review_id"]]), plain.terms(
            doc["text"], folder, WITH_TRIGRAMS
        )
        n_exact_cells += len(term_counts)
        raw_weights = [
            (1 + math.log(tf)) * (1 + math.log((1 + len(docs)) / (1 + doc_freq[b])))
            for b, tf, _ in cells
        ]
        norm = math.hypot(*raw_weights)
        assert sum(tf for _, tf, _ in cells) == term_counts.total()
        assert [weight for *_, weight in cells] == pytest.approx(
            [value / norm for value in raw_weights]
        )
        assert cells_by_text.setdefault(doc["text"], cells) == cells
    assert len(rows) >= 0.99 * n_exact_cells
