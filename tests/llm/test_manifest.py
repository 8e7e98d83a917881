"""Test the two-pass Merkle tree and proof construction against an in-memory reference."""

import hashlib
import random

import pytest
from pyspark.sql.functions import isnull

from lexiloupe.errors import InvalidSettings, NotPublished
from lexiloupe.llm.manifest import MANIFEST, Manifest, TreeLayout, proof_digest
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.made_up import add_conflicting_columns


def make_docs_df(spark, rows):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    return create_small_df(spark, rows, schema).repartition(3)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(level: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Return the root hash and each leaf's sibling hashes, ordered from leaf to root."""
    positions, siblings = range(len(level)), [[] for _ in level]
    while len(level) > 1:
        chunks = [level[start : start + arity] for start in range(0, len(level), arity)]
        for pos, proof in zip(positions, siblings):
            proof += [
                node for n, node in enumerate(chunks[pos // arity]) if n != pos % arity
            ]
        level, positions = [sha256_hex(*chunk) for chunk in chunks], [
            pos // arity for pos in positions
        ]
    return level[0], siblings


def reference_manifest(rows, arity: int = 8):
    """Yield each row's ID, leaf hash, subtree root, root hash and proof digest."""
    groups = [
        sorted(
            (row[0] is not None, row[0], reference_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for _, lang in sorted({(row[2] is not None, row[2]) for row in rows})
    ]
    trees = [
        reference_merkle_tree([leaf for *_, leaf in group], arity) for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, trees, subroot_proofs
    ):
        for (_, doc_id, leaf), leaf_proof in zip(group, leaf_proofs):
            yield doc_id, leaf, subroot, root, sha256_hex(*leaf_proof, *subroot_proof)


def get_verified_proofs(manifest, docs_df):
    verified_df = manifest.verify(docs_df).filter("verified")
    return verified_df.select(
        "id", "leaf", "subroot", "folded_root", proof_digest("proof")
    )


@pytest.mark.parametrize(
    ("layout", "broadcast_bytes"),
    [
        (TreeLayout(), 1),
        (TreeLayout(tier_levels=1), 1 << 20),
        (TreeLayout(arity=2), 1 << 20),
    ],
)
def test_boundary_group_sizes_match_reference(
    spark, configure, layout, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sizes = {
        None: 9,
        "": 1,
        "Z": 2,
        "a": 8,
        "b": 16,
        "c": 17,
        "é": 64,
        "ｚ": 65,
        "𝒜": 513,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    random.Random(0).shuffle(langs)
    rows = [(7 * n - 100, "web", lang, n, f"téxt {n}") for n, lang in enumerate(langs)]
    docs_df = make_docs_df(spark, rows)
    manifest = Manifest.build(docs_df, layout)
    assert_rows_equal(
        get_verified_proofs(manifest, docs_df), reference_manifest(rows, layout.arity)
    )
    assert_rows_equal(manifest.subroots().drop("subroot"), sizes.items())


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "a", "en", 1, "a lone leaf is its own root")],
        [(None,) * 5, (None,) * 5, (1, None, None, 0, ""), (1, "", None, 0, None)]
        + [(2, "-", None, None, "long " * 400_000), *[(3, "a", None, 1, "copy")] * 20],
    ],
)
def test_handles_edge_case_tables_and_conflicting_columns(spark, rows):
    docs_df = add_conflicting_columns(make_docs_df(spark, rows))
    manifest = Manifest.build(docs_df)
    assert_rows_equal(
        get_verified_proofs(manifest, docs_df), reference_manifest(rows) if rows else []
    )
    assert (manifest.root is None) == (not rows)


def test_saved_manifest_detects_changed_missing_and_new_rows(spark, output):
    rows = [(n, "web", "en" if n % 3 else "fr", 4, "Text") for n in range(30)]
    record = Manifest.build(make_docs_df(spark, rows)).save(output)
    manifest = Manifest.load(spark, output)
    # Corrupt the data: change one text and one language, delete one row and add another.
    changed_rows = [
        (0, "web", "fr", 4, "text"),
        (1, "web", "de", 4, "Text"),
        (99, "web", "en", 0, ""),
    ]
    modified_df = make_docs_df(spark, changed_rows + rows[3:])
    failed_df = manifest.verify(modified_df).filter("NOT verified")
    assert_rows_equal(
        failed_df.select("id", isnull("folded_root")),
        [(0, False), (1, False), (2, True)],
    )
    assert_rows_equal(manifest.unlisted(modified_df).select("id"), [(0,), (1,), (99,)])

    record.store.commit(
        MANIFEST, {"leaves": record.read("leaves").limit(29)}, **record.facts
    )
    with pytest.raises(NotPublished, match="root"):
        Manifest.load(spark, output)


def test_differences_count_duplicate_rows(spark):
    def make_row(doc_id, text="Text"):
        return doc_id, "web", None, 4, text

    rows = [
        make_row(1),
        make_row(2),
        make_row(2),
        make_row(3),
        make_row(4),
        make_row(None),
        make_row(None, None),
    ]
    manifest = Manifest.build(make_docs_df(spark, rows))
    assert (
        manifest.differences(
            add_conflicting_columns(make_docs_df(spark, rows[::-1]))
        ).count()
        == 0
    )
    # Corrupt the data: triple a row, drop a duplicate, change two texts and replace an ID.
    modified_rows = [
        *[make_row(1)] * 3,
        make_row(2),
        make_row(3, "text"),
        make_row(5),
        make_row(None),
        make_row(None, ""),
    ]
    expected = [(1, 0, 2, "new"), (2, 1, 0, "missing"), (3, 1, 1, "changed")]
    expected += [(4, 1, 0, "missing"), (5, 0, 1, "new"), (None, 1, 1, "changed")]
    assert_rows_equal(
        manifest.differences(make_docs_df(spark, modified_rows)), expected
    )
    all_missing_df = manifest.differences(make_docs_df(spark, []))
    assert_rows_equal(
        all_missing_df.groupBy("change").sum("n_gone"), [("missing", len(rows))]
    )


def test_proofs_are_never_shuffled(spark, capsys):
    Manifest.build(
        make_docs_df(spark, [(n, "a", "en", 0, "") for n in range(9)])
    ).proofs().explain()
    assert (
        "Exchange" not in capsys.readouterr().out.partition("FlatMapCoGroupsInArrow")[0]
    )


def test_invalid_layouts_are_rejected():
    for options in ({"arity": 1}, {"tier_levels": 0}, {"tier_levels": 9}):
        with pytest.raises(InvalidSettings):
            TreeLayout(**options)
