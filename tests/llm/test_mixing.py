"""Test that token targets respect weights and caps and are met as closely as possible."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexiloupe.llm.knapsack import fit_budget
from lexiloupe.llm.mixing import MixBudget, Mixer
from lexiloupe.llm.queries import source_mix
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import add_conflicting_columns


def make_docs_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, source string, text string")


def make_weights_df(spark, rows):
    return create_small_df(spark, rows, "source string, weight double")


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def fit_histogram_to_budget(histogram: dict, budget: int):
    sizes, counts = np.array(sorted(histogram.items(), reverse=True)).T
    selected = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected) & (selected <= counts)).all()
    return sizes, counts, selected


@pytest.mark.parametrize(
    ("longest", "most_sizes", "most_copies"),
    [(90, 90, 6), (50_000, 12, 6), (50_000, 3, 150)],
)
@settings(deadline=None)
@given(data=st.data())
def test_knapsack_finds_nearest_subset_sum(data, longest, most_sizes, most_copies):
    entry_strategies = st.integers(1, longest), st.integers(1, most_copies)
    histogram = data.draw(
        st.dictionaries(*entry_strategies, min_size=1, max_size=most_sizes)
    )
    sums_bitset = 1
    for size in Counter(histogram).elements():
        sums_bitset |= sums_bitset << size
    budget = int(data.draw(st.floats(0, 1)) * (sums_bitset.bit_length() - 1))
    sum_below = (sums_bitset % (2 << budget)).bit_length() - 1
    upper_bits = sums_bitset >> budget
    sum_above = budget + (upper_bits & -upper_bits).bit_length() - 1
    sizes, _, selected = fit_histogram_to_budget(histogram, budget)
    assert sizes @ selected == (
        sum_below if budget - sum_below <= sum_above - budget else sum_above
    )


@pytest.mark.parametrize(
    ("histogram", "budget"),
    [({20_000: 4, 17_000: 5}, 85_000), ({5001: 10**6, 5000: 10**6}, 7_000_002_345)],
)
def test_long_documents_are_swapped_to_meet_budget(histogram, budget):
    sizes, _, selected = fit_histogram_to_budget(histogram, budget)
    assert sizes @ selected == budget


def test_unreachable_budget_with_many_sizes_yields_nearest_sum():
    sizes, _, selected = fit_histogram_to_budget(
        {1: 1} | dict.fromkeys(range(30, 9000, 3), 40), 300_000_002
    )
    assert sizes @ selected == 300_000_001


def test_large_budget_is_met_exactly_without_length_bias():
    budget = 1_234_567_890_123
    sizes, counts, selected = fit_histogram_to_budget(
        {size: 10**9 // size for size in range(5, 4000)}, budget
    )
    assert sizes @ selected == budget
    assert selected / counts == pytest.approx(budget / (sizes @ counts), rel=1e-3)


@pytest.mark.parametrize(
    ("budget", "nearest"),
    [(1_000_070, 1_000_070), (900_000, 1_000_000), (300_000, 700)],
)
def test_one_document_larger_than_all_others_combined(budget, nearest):
    sizes, _, selected = fit_histogram_to_budget({1_000_000: 1, 7: 100}, budget)
    assert sizes @ selected == nearest


def test_report_meets_source_targets(spark, corpus_folder):
    docs = spark.read.parquet(f"{corpus_folder}/documents.parquet").collect()
    sizes = {doc.doc_id: len((doc.text or "").encode().split()) for doc in docs}
    total_tokens = Counter()
    selected_tokens = Counter()
    for doc in docs:
        total_tokens[doc.source] += sizes[doc.doc_id]
    sorted_sources = sorted(total_tokens, key=lambda name: (name is None, name))
    targets = reference_targets(
        total_tokens, {name: n % 3 + 1 for n, name in enumerate(sorted_sources)}
    )

    rows = source_mix(spark, corpus_folder).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.size, row.source_size) == (
            sizes[row.doc_id],
            total_tokens[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        selected_tokens[row.source] += row.taken
    assert dict(selected_tokens) == pytest.approx(targets, rel=0.02)


def test_handles_edge_case_rows_caps_and_conflicting_columns(spark):
    rows = [(None, None, "a b"), (1, None, None), (2, "tiny", "a"), (2, "tiny", "a")]
    rows += [(3, "unweighted", "a " * 100_000), (4, "hollow", "")]
    rows += [(n, "large", "a b c d") for n in range(10, 20)]
    docs_df = add_conflicting_columns(make_docs_df(spark, rows))
    weights = [
        (None, 1),
        (None, 1),
        ("tiny", 9),
        ("large", 6),
        ("hollow", 5),
        ("x", None),
    ]
    mixer = Mixer(docs_df)
    weights = make_weights_df(spark, weights)
    # Of 22 tokens, `tiny` is capped at 6. The other 16 split 2:6 between null and `large`.
    budget = MixBudget(share=22 / 100_044)
    targets_df = mixer.plan(weights, budget).select("source", "target").distinct()
    expected = {None: 4.0, "tiny": 6.0, "large": 12.0, "hollow": 0.0, "unweighted": 0.0}
    assert_rows_equal(targets_df, expected.items())

    mixed_df = mixer.mix(weights, budget)
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.groupBy("source").count(), [(None, 2), ("tiny", 6), ("large", 3)]
    )
    assert Mixer(make_docs_df(spark, [])).mix(weights).count() == 0


def test_sampling_depends_only_on_seed(spark, configure):
    rng = random.Random(6)
    rows = [(n, "hot" if n % 3 else "b", "a " * rng.randint(1, 3)) for n in range(600)]
    docs_df = make_docs_df(spark, rows)
    weights_df = make_weights_df(spark, [("hot", 1.0), ("b", 1.0)])
    baseline = sorted(collect_rows(Mixer(docs_df).plan(weights_df)))
    assert sorted(collect_rows(Mixer(docs_df, seed=1).plan(weights_df))) != baseline
    configure(MAX_BROADCAST_BYTES, 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows_equal(Mixer(docs_df.repartition(7)).plan(weights_df), baseline)


def test_preserves_rows_that_differ_only_in_extra_column(spark):
    rows = [(1, "a", "same text", note) for note in ("x", "y", None)]
    docs_df = create_small_df(
        spark, rows, "doc_id bigint, source string, text string, note string"
    )
    assert_rows_equal(Mixer(docs_df).mix(make_weights_df(spark, [("a", 1.0)])), rows)
