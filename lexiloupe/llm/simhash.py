"""Exact SimHash near-duplicate detection (Charikar, 2002) using bit-sliced comparison.

Identical fingerprints are deduplicated before comparison. The 64 bits are split into
`max_distance` + 2 blocks. Two fingerprints within the distance must agree on at least two blocks
(Manku, Jain and Das Sarma, 2007), so bucketing by every pair of blocks finds all edges. Each task
emits only a spanning forest of the edges it finds, rather than every matching pair.
"""

import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    posexplode,
    struct,
)
from xxhash import xxh64_intdigest

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.bit_slices import find_hamming_pairs
from lexiloupe.llm.characters import iter_utf8_bytes
from lexiloupe.llm.components import (
    EDGES_SCHEMA,
    make_node,
    connected_components,
    merge_labels,
)
from lexiloupe.llm.rows import document_key, deduplicate_by_key
from lexiloupe.llm.tiles import TilePairBatch, compare_within_buckets
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.shipping import ship_package

_HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match if their fingerprints differ in at most `max_distance` bits.

    A shingle is `shingle_words` consecutive words, or all words of a shorter text. `tile_rows`
    limits how many of a bucket's fingerprints a task holds in memory and does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_rows: int = 8192

    def __post_init__(self):
        if (
            min(self.shingle_words, self.tile_rows) < 1
            or not 0 <= self.max_distance <= 62
        ):
            raise InvalidSettings(
                f"sizes must be positive and the distance 0 to 62: {self}"
            )


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (signed), `component_id` and `kept` for each input row.

    The component id is the smallest doc_id in the connected component, and `kept` flags that
    document. Texts without words have fingerprint 0 and are matched like any other. A component id
    is null only if all of its doc_ids are null. Duplicate rows get identical results. No other
    columns are read or returned, and empty input produces no rows.
    """
    fingerprints, _, roots = _find_groups(documents, config)
    root = coalesce("root", make_node(col("key.doc_id"), col("serial")))
    return (
        LookupTable.measure(roots, "serial")
        .join(fingerprints, "left")
        .select(
            "key.doc_id",
            col("serial").alias("fingerprint"),
            root["first"].alias("component_id"),
            root["first"].eqNullSafe(col("key.doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, even if duplicated.

    Ties between rows with that id and the same text are broken by sorting the other columns as JSON.
    """
    fingerprints, distinct_fingerprints, roots = _find_groups(documents, config)
    non_roots = roots.filter(col("serial") != col("root.serial")).hint("merge")
    keys_to_keep = materialize(
        distinct_fingerprints.join(non_roots, "serial", "left_anti").select("key")
    )
    keys_to_drop = fingerprints.select("key").exceptAll(keys_to_keep)
    return deduplicate_by_key(documents, document_key(), keys_to_keep, keys_to_drop)


def _find_groups(documents: DataFrame, config: SimHashConfig) -> tuple[DataFrame, ...]:
    """Return each row's `key` and fingerprint, each fingerprint's first `key`, and component roots.

    Only fingerprints with an edge have a root. All three DataFrames name the fingerprint `serial`.
    """
    require_columns(documents, "doc_id", "text")
    ship_package(documents.sparkSession)
    fingerprint = _fingerprint_column(config.shingle_words).alias("serial")
    fingerprints = materialize(documents.select(document_key(), fingerprint))
    first_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    by_fingerprint = fingerprints.groupBy("serial")
    distinct_fingerprints = materialize(
        by_fingerprint.agg(first_key.alias("key"), count("*").alias("n_rows"))
    )
    node = make_node(col("key.doc_id"), col("serial"))
    # Add a self-loop for each fingerprint shared by several rows so that it gets a root.
    self_loops = distinct_fingerprints.filter(col("n_rows") > 1).select(node, node)
    edges = build_fingerprint_edges(distinct_fingerprints.select(node), config).union(
        self_loops
    )
    roots = connected_components(edges, distinct_fingerprints.count())
    return fingerprints, distinct_fingerprints, roots


def _fingerprint_column(shingle_words: int) -> Column:
    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts)
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(col("text").cast("string"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingle hashes, using ASCII case and whitespace rules."""
    words = text.lower().split()
    if not words:
        return 0
    shifted_words = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def build_fingerprint_edges(nodes: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return enough edges to connect each group. Each node's `serial` must be its fingerprint."""
    n_blocks = config.max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = np.array(
        [a | b for a, b in itertools.combinations(block_masks, 2)], np.uint64
    )
    masked_bits = (
        col("node.serial").bitwiseAND(mask) for mask in masks.view(np.int64).tolist()
    )
    bucketed = nodes.select(
        "node", posexplode(array(*masked_bits)).alias("mask", "bits")
    )
    compare = functools.partial(_find_spanning_edges, radius=config.max_distance)
    return compare_within_buckets(
        bucketed, ["mask", "bits"], compare, EDGES_SCHEMA, config.tile_rows
    )


def _find_spanning_edges(meetings: TilePairBatch, radius: int) -> pa.RecordBatch:
    nodes = meetings.rows["node"].combine_chunks()
    fingerprints = nodes.field("serial").to_numpy()
    labels = np.arange(len(nodes))
    for left, right in find_hamming_pairs(
        fingerprints, meetings.first_partner, meetings.end, radius
    ):
        labels = merge_labels(labels, left, right)
    non_root_indices = np.flatnonzero(fingerprints != fingerprints[labels])
    return pa.record_batch(
        {
            "node": nodes.take(non_root_indices),
            "other": nodes.take(labels[non_root_indices]),
        }
    )
