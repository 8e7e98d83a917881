"""Near-duplicate embedding detection within spherical k-means cells (Abbas et al., 2023).

Identical vectors are deduplicated first. Each distinct vector is assigned to as many of its nearest
cells as a validation sample needs to reach the target recall, and a pair is counted only in the
first cell it shares. Within a cell, blocks of vectors are multiplied in double precision. Tasks
emit per-vector link counts and a spanning forest, never the full list of pairs. Vectors in the
dense core around a centroid, such as a huge group of near-duplicates, are linked by the triangle
inequality without computing their pairwise dot products.
"""

import functools
import itertools
import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.cells import MAX_CENTROIDS, Cells, normalize_rows
from lexiloupe.llm.components import (
    EDGES_SCHEMA,
    make_node,
    connected_components,
    merge_labels,
)
from lexiloupe.llm.tiles import TilePairBatch, compare_within_buckets
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.session import create_small_df
from lexiloupe.sources.scratch import materialize, materialize_summary
from lexiloupe.sources.shipping import ship_package

logger = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_CENTROID = 32
_VALIDATION_ROWS = 1000
_BLOCK_ROWS = 128
_MATCHES_SCHEMA = f"{EDGES_SCHEMA}, n_links bigint"


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for the approximate cosine similarity search.

    Two vectors are linked if their similarity is at least `min_cosine` and they share a cell. Each
    vector is assigned to at least `probes` nearest cells, and to more if needed to reach `recall`
    on validation pairs exactly at the threshold. There are about `n_cells` cells, by default the
    square root of the number of distinct vectors. Set `n_cells=1` for an exact search that compares
    all pairs in tiles.

    Cells are fitted on a sample of at most `sample_values` vector elements and validated on another
    1,000 vectors. `tile_rows` limits how many vectors of a cell a task holds, and never affects the
    result.
    """

    min_cosine: float = 0.93
    recall: float = 0.97
    probes: int = 3
    n_cells: int | None = None
    sample_values: int = 1 << 24
    tile_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        sizes = (self.probes, self.n_cells, self.sample_values, self.tile_rows)
        if any(size < 1 for size in sizes if size is not None):
            raise InvalidSettings(f"sizes must be positive: {self}")
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise InvalidSettings(
                f"the cosine and the recall must be in (0, 1]: {self}"
            )


def group_similar_vectors(
    embeddings: DataFrame,
    within: str | None = None,
    config: CosineSearchConfig = CosineSearchConfig(),
) -> DataFrame:
    """Group near-duplicate `embeddings` (vec_id, embedding) into connected components.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. `n_links` is the
    number of other rows it is directly linked to, `component_id` is the smallest vec_id in its
    component, and `kept` flags the rows with that id. Pairs below the cosine threshold are never
    linked; a few above it may be missed (see `CosineSearchConfig`).

    Rows are compared only if they have the same value in the `within` column and the same vector
    length. A row has no links if that value is null, or if its vector is null, empty, zero, or
    contains a null or non-finite element. Duplicate rows are linked to each other. A component id
    is null only if all ids in the component are null. No other column is read or returned, and
    empty input gives empty output.
    """
    require_columns(embeddings, "vec_id", "embedding", *filter(None, [within]))
    scope = col(within) if within else lit(True)
    rows = embeddings.select("vec_id", scope.alias("scope"), "embedding")
    rows = rows.withColumn("digest", when(_is_valid_vector(), _vector_hash()))
    vectors = materialize(
        rows.filter(_is_valid_vector())
        .groupBy("digest", "scope", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", make_node(col("first"), monotonically_increasing_id()))
    )
    matches = materialize(_find_neighbours(vectors, config))
    serial = col("node.serial").alias("serial")
    n_links = coalesce("n_links", lit(0))
    degrees = matches.groupBy(serial).agg(F.sum("n_links").alias("n_links"))
    results = materialize(
        vectors.select("digest", "node", serial, "copies")
        .join(
            connected_components(matches, matches.count()).hint("merge"),
            "serial",
            "left",
        )
        .join(degrees.hint("merge"), "serial", "left")
        .withColumn("n_links", n_links + col("copies") - 1)
        .select(
            "digest", "n_links", coalesce("root.first", "node.first").alias("first")
        )
    )
    component_id = coalesce("first", "vec_id")
    # Duplicates share a digest and invalid rows all have a null one, so the join key can be skewed.
    return (
        LookupTable.measure(results, "digest")
        .join(rows.select("vec_id", "digest"), "left")
        .select(
            "vec_id",
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            col("vec_id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _is_valid_vector() -> Column:
    magnitudes = transform("embedding", lambda x: coalesce(F.abs(x), lit(math.inf)))
    # Spark sorts NaN above infinity, so checking the maximum magnitude catches every invalid case.
    is_finite_nonzero = array_max(magnitudes).between(
        math.ulp(0), np.finfo(float).max.item()
    )
    return col("scope").isNotNull() & is_finite_nonzero


def _vector_hash() -> Column:
    """Hash the scope and vector into a 128-bit key, so results join back without the vectors."""
    halves = (
        xxhash64(lit(half), "scope", "embedding").alias(half)
        for half in ("high", "low")
    )
    return struct(*halves)


def _find_neighbours(vectors: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Return edges from `node` to `other`, each adding `n_links` to the degree of `node`."""
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    if not (most_common := length_counts.orderBy(desc("count"), "length").first()):
        return create_small_df(vectors.sparkSession, [], _MATCHES_SCHEMA)
    length, n_vectors = most_common
    assigned = materialize(
        _assign_cells(vectors, *_fit_cells(vectors, length, n_vectors, config))
    )
    members = assigned.withColumns(
        {"length": F.size("embedding"), "cell": explode(array_distinct("cells"))}
    )
    compare = functools.partial(_compare_vectors, min_cosine=config.min_cosine)
    matches = compare_within_buckets(
        members,
        ["scope", "length", "cell"],
        compare,
        _MATCHES_SCHEMA,
        config.tile_rows,
        col("in_core"),
    )
    return matches.unionByName(_build_core_edges(members.filter("in_core")))


def _fit_cells(
    vectors: DataFrame, length: int, n_vectors: int, config: CosineSearchConfig
) -> tuple[Cells, int]:
    """Fit cells on a hash-ordered sample of the vectors with the most common length."""
    n_cells = config.n_cells or math.isqrt(n_vectors)
    n_centroids = max(min(n_cells, MAX_CENTROIDS), n_cells // MAX_CENTROIDS)
    n_train = max(
        1, min(n_centroids * _SAMPLE_ROWS_PER_CENTROID, config.sample_values // length)
    )
    n_rows = n_train + _VALIDATION_ROWS
    sample_key = shiftrightunsigned(xxhash64(lit(config.seed), "digest"), 11) / 2.0**53
    # Filter out most rows before the limit, oversampling slightly so that enough remain.
    candidates = vectors.filter(
        (F.size("embedding") == length) & (sample_key * n_vectors < 1.1 * n_rows + 64)
    )
    table = candidates.orderBy(sample_key).limit(n_rows).select("embedding").toArrow()
    sample = _to_unit_matrix(table["embedding"]).astype(np.float32)
    return tune_cells_and_probes(
        sample[:n_train], sample[-_VALIDATION_ROWS:], n_cells, config
    )


def tune_cells_and_probes(
    train_vectors: np.ndarray,
    validation_vectors: np.ndarray,
    n_cells: int,
    config: CosineSearchConfig,
) -> tuple[Cells, int]:
    """Return fitted cells and the probe count that meets the target recall on the validation set.

    The number of cells is halved until the target can be met.
    """
    while True:
        cells = Cells.fit(train_vectors, n_cells, config.min_cosine)
        recalls = cells.recall_by_probes(validation_vectors, config.min_cosine)
        if recalls[-1] >= config.recall:
            probes = max(config.probes, 1 + int(np.argmax(recalls >= config.recall)))
            logger.info("each vector joins %d of %d cells", probes, len(cells))
            return cells, probes
        n_cells //= 2


def _to_unit_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with L2-normalised rows."""
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return normalize_rows(values.reshape(len(embeddings), -1))


def _assign_cells(vectors: DataFrame, cells: Cells, probes: int) -> DataFrame:
    """Add each vector's nearest `cells` and its `in_core` flag."""
    ship_package(vectors.sparkSession)
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(cells)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                rows = batch.filter(pc.equal(lengths, length))
                cell_ids, in_core = broadcast_cells.value.assign(
                    _to_unit_matrix(rows["embedding"]), probes
                )
                cell_lists = pa.FixedSizeListArray.from_arrays(
                    cell_ids.ravel(), cell_ids.shape[1]
                )
                rows = rows.append_column(
                    "cells", cell_lists.cast(pa.list_(pa.int32()))
                )
                yield rows.append_column("in_core", pa.array(in_core))

    input_df = vectors.select("node", "scope", "embedding", "copies")
    new_columns = {
        "cells": lit(None).cast("array<int>"),
        "in_core": lit(None).cast("boolean"),
    }
    return input_df.mapInArrow(assign_batches, input_df.withColumns(new_columns).schema)


def _build_core_edges(members: DataFrame) -> DataFrame:
    """Connect each core vector to its core's smallest node, counting all other rows as links."""
    cores = members.groupBy("scope", "cell").agg(
        F.min("node").alias("other"), F.sum("copies").alias("n_rows")
    )
    joined = LookupTable.measure(materialize_summary(cores), "scope", "cell").join(
        members
    )
    return joined.select(
        "node", "other", (col("n_rows") - col("copies")).alias("n_links")
    )


def _compare_vectors(meetings: TilePairBatch, min_cosine: float) -> pa.RecordBatch:
    nodes = meetings.rows["node"].combine_chunks()
    copies = meetings.rows["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for left, right in _iter_similar_pairs(meetings, min_cosine):
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        labels = merge_labels(labels, left, right)
    matches = pa.record_batch(
        {"node": nodes, "other": nodes.take(labels), "n_links": n_links}
    )
    return matches.filter(n_links > 0)


def _iter_similar_pairs(
    meetings: TilePairBatch, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of similar pairs by block, skipping pairs that share an earlier cell."""
    rows = meetings.rows
    first_partner = meetings.first_partner
    cells = pc.list_flatten(rows["cells"]).to_numpy().reshape(len(rows), -1)
    earlier_cells = np.where(cells < rows["cell"].to_numpy()[:, None], cells, -1)
    for start, end in itertools.pairwise([*meetings.starts, len(rows)]):
        if first_partner[start] >= end:
            continue
        vectors = _to_unit_matrix(rows["embedding"][start:end])
        query_rows = start + np.flatnonzero(first_partner[start:end] < end)
        for block in np.split(
            query_rows, range(_BLOCK_ROWS, len(query_rows), _BLOCK_ROWS)
        ):
            right_start = first_partner[block[0]]
            i, j = np.nonzero(
                vectors[block - start] @ vectors[right_start - start :].T >= min_cosine
            )
            left, right = block[i], right_start + j
            right_cells = cells[right]
            overlaps = [
                (right_cells == cell[:, None]).any(axis=1)
                for cell in earlier_cells[left].T
            ]
            shares_earlier_cell = np.any(overlaps, axis=0)
            if (is_new := (right >= first_partner[left]) & ~shares_earlier_cell).any():
                yield left[is_new], right[is_new]
