"""Tests that the prefix-filtered join exactly matches a brute-force sliding-window search."""

import itertools
import math
import random

import pytest

from lexiloupe.errors import InvalidSettings
from lexiloupe.llm import decontamination
from lexiloupe.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    reference_tokenize,
    has_python_operator,
    make_texts_df,
    add_conflicting_columns,
)

TWELVE_WORDS = "a b c d e f g h i j k l"
BENCHMARK_ITEMS = [
    (2, TWELVE_WORDS),
    (10, TWELVE_WORDS.upper()),
    (10, TWELVE_WORDS),
    (3, "Été x"),
    (None, "solo"),
    (4, None),
]
DOCS = [
    (1, "zero A-b, c d e f g h i j k!"),
    (2, "a b c d e f g h i"),
    (3, "été x Été x Été x"),
    (4, None),
    (5, ""),
    (6, "solo"),
    (6, "solo"),
    (6, "clean under a repeated id"),
    (None, f"{TWELVE_WORDS} gap {TWELVE_WORDS}"),
    (None, "clean without an id"),
]


def make_items_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def brute_force_contamination(docs, items, config):
    def is_match(item_window, doc_window):
        shingle_size = min(config.shingle_words, len(item_window))
        shingle_matches = [
            item_window[i : i + shingle_size] == doc_window[i : i + shingle_size]
            for i in range(len(item_window) - shingle_size + 1)
        ]
        return sum(shingle_matches) >= math.ceil(
            config.containment * len(shingle_matches) - 1e-9
        )

    for doc_id, text in docs:
        doc_words, hit_positions, matched_item_ids = (
            reference_tokenize(text),
            set(),
            set(),
        )
        for item_id, item_words in (
            (item_id, reference_tokenize(item_text)) for item_id, item_text in items
        ):
            window_size = min(len(item_words), config.window_words)
            offsets = itertools.product(
                range(len(item_words) - window_size + 1),
                range(len(doc_words) - window_size + 1),
            )
            for item_start, doc_start in offsets if item_words else ():
                if is_match(
                    item_words[item_start : item_start + window_size],
                    doc_words[doc_start : doc_start + window_size],
                ):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_item_ids.add(item_id)
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        yield doc_id, len(doc_words), len(hit_positions), spans, sorted(
            map(str, matched_item_ids - {None})
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = add_conflicting_columns(make_texts_df(spark, DOCS))
    items_df = add_conflicting_columns(make_items_df(spark, BENCHMARK_ITEMS))
    result_df = find_contamination(docs_df, items_df)
    assert_rows_equal(
        result_df, brute_force_contamination(DOCS, BENCHMARK_ITEMS, OverlapConfig())
    )
    assert_rows_equal(
        result_df.filter("doc_id = 1"),
        [(1, 12, 11, [{"start": 1, "end": 12}], ["10", "2"])],
    )
    assert not has_python_operator(result_df)

    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [DOCS[n] for n in (1, 3, 4, 7, 9)]
    )


@pytest.mark.parametrize(
    ("overlap", "broadcast_bytes"),
    [
        (OverlapConfig(), 1 << 20),
        (OverlapConfig(7, 2), 1),
        (OverlapConfig(9, 2, containment=0.7), 1 << 20),
    ],
)
def test_repetitive_texts_match_brute_force(spark, configure, overlap, broadcast_bytes):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(1)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 40)))) for n in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(7, 15)))) for n in range(8)]
    result_df = find_contamination(
        make_texts_df(spark, docs), make_items_df(spark, items), overlap
    )
    assert_rows_equal(result_df, brute_force_contamination(docs, items, overlap))


def test_finds_match_at_end_of_long_document(spark):
    docs_df = make_texts_df(spark, [(1, "a b c d e x " * 100_000 + TWELVE_WORDS)])
    result_df = find_contamination(docs_df, make_items_df(spark, BENCHMARK_ITEMS[:1]))
    assert_rows_equal(
        result_df, [(1, 600_012, 12, [{"start": 600_000, "end": 600_012}], ["2"])]
    )


def test_handles_prompt_shared_by_all_items(spark):
    items_df = make_items_df(
        spark, [(n, f"{TWELVE_WORDS} answer {n}") for n in range(3000)]
    )
    docs_df = make_texts_df(
        spark, [(1, TWELVE_WORDS), (2, "e f g h i j k l answer 7"), (3, "answer 7")]
    )
    result_df = find_contamination(docs_df, items_df).select(
        "doc_id", "n_hit", "item_ids"
    )
    assert_rows_equal(
        result_df, [(1, 12, sorted(map(str, range(3000)))), (2, 10, ["7"]), (3, 0, [])]
    )


@pytest.mark.parametrize("n_words", [12, 60])
def test_shared_prompt_joins_once_per_document_regardless_of_length(spark, n_words):
    prompt = " ".join(f"w{n}" for n in range(n_words))
    items = [(n, f"{prompt} q{n}") for n in range(20)]
    docs = [(n, f"page {n} {prompt} {'q3' if n < 5 else 'end'}") for n in range(15)]
    input_dfs = make_texts_df(spark, docs), make_items_df(spark, items)
    assert (
        decontamination._PrefixJoin(*input_dfs, OverlapConfig()).hits_by_class().count()
        == 15 + 5
    )
    assert_rows_equal(
        find_contamination(*input_dfs),
        brute_force_contamination(docs, items, OverlapConfig()),
    )


def test_candidate_texts_are_shuffled_once_before_tokenization(spark, capsys):
    find_contamination(
        make_texts_df(spark, DOCS), make_items_df(spark, BENCHMARK_ITEMS)
    ).explain()
    hits_subplan = capsys.readouterr().out.partition("partial_collect_set")[2]
    plan_above_dedup, dedup_marker, _ = hits_subplan.partition("partial_first(text")
    assert dedup_marker and plan_above_dedup.count("Exchange") == 1


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_texts_df(spark, []), make_items_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    docs_df = make_texts_df(spark, DOCS)
    assert_rows_equal(drop_contaminated(docs_df, make_items_df(spark, [])), DOCS)


def test_rejects_invalid_settings():
    with pytest.raises(InvalidSettings):
        OverlapConfig(containment=0)
