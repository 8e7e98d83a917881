"""Merkle manifest with a root digest for a dataset and an inclusion proof for every row.

Each row is a leaf. The leaves of each group (e.g. a language) form a tree with its own subroot, and
the subroots form a second tree that yields the dataset root. Text is read once and never shuffled.
Leaves are numbered with a range-partitioned sort, so large groups do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings, NotPublished
from lexiloupe.llm.time_forward import PROOF_TYPE, Forest, SubtreeSweeps
from lexiloupe.operators.layout import with_row_number
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.store import Record, Store

MANIFEST = "manifest"

_MAX_NODES_PER_TASK = 1 << 16


@dataclass(frozen=True)
class TreeLayout:
    """Tree settings: leaves hash `fields`, sort by `id` within `group`, and have fan-out `arity`.

    Each task processes `tier_levels` tree levels at a time. This setting does not affect results.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id: str = "doc_id"
    group: str = "lang"
    arity: int = 8
    tier_levels: int = 4

    def __post_init__(self):
        if (
            self.arity < 2
            or not 1 < self.arity**self.tier_levels <= _MAX_NODES_PER_TASK
        ):
            raise InvalidSettings(
                f"a tier must span 2 to {_MAX_NODES_PER_TASK} nodes: {self}"
            )

    def leaves(self, df: DataFrame) -> DataFrame:
        """Return each row's `group`, `id` and `digest` (hex SHA-256 of its concatenated fields).

        Nulls are encoded as `-`, and other values as `<UTF-8 byte length>:<value>`.
        """
        require_columns(df, *self.fields, self.id, self.group)
        values = (col(name).cast("string") for name in self.fields)
        encoded = (
            concat(octet_length(val).cast("string"), lit(":"), val) for val in values
        )
        digest = sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)
        return df.select(self.group, self.id, digest).toDF("group", "id", "digest")


class Manifest:
    """Merkle trees over a dataset's leaves. `root` is the root digest, or None for an empty table.

    Each parent is the SHA-256 of `arity` consecutive hex digests (the last may have fewer), level
    by level until one node remains. Null groups and ids sort first, and ties on id are broken by
    digest. Each duplicate row gets its own leaf. Columns not in the layout are ignored.
    """

    def __init__(self, leaves: DataFrame, layout: TreeLayout):
        self.layout = layout
        sweeps = SubtreeSweeps(layout.arity, layout.tier_levels)
        # Wrap the group in a struct to make the join key null-safe.
        keyed = leaves.withColumn("key", struct("group")).drop("group")
        numbered = with_row_number(keyed, ["key.group", "id", "digest"], "position")
        group_aggs = F.min("position").alias("tree"), count("*").alias("width")
        self._groups = materialize(numbered.groupBy("key").agg(*group_aggs))
        n_groups, max_width = self._groups.agg(count("*"), F.max("width")).first()
        index = (col("position") - col("tree")).alias("index")
        joined = LookupTable.measure(self._groups, "key").join(numbered)
        self._leaves = joined.select(
            "tree", "width", index, "digest", "key.group", "id"
        )
        self._lower = Forest.grow(self._leaves, max_width or 0, sweeps)
        subroots = with_row_number(
            self._lower.tops.toDF("below", "digest"), ["below"], "index"
        )
        upper_tree_cols = {
            "tree": lit(0).cast("long"),
            "width": lit(n_groups).cast("long"),
        }
        self._subroots = subroots.withColumns(upper_tree_cols)
        self._upper = Forest.grow(self._subroots, n_groups, sweeps)
        self.root: str | None = self._upper.tops.first().digest if n_groups else None

    @classmethod
    def build(cls, df: DataFrame, layout: TreeLayout = TreeLayout()) -> Manifest:
        """Build a manifest from a DataFrame."""
        return cls(materialize(layout.leaves(df)), layout)

    def subroots(self) -> DataFrame:
        """Return `n_rows` and `subroot` per `group`, to locate differences between versions."""
        joined = self._groups.join(self._lower.tops, "tree")
        return joined.select("key.group", "width", "digest").toDF(
            "group", "n_rows", "subroot"
        )

    def proofs(self) -> DataFrame:
        """Return `id`, `group`, `leaf`, `subroot` and `proof` per row for `compute_root_from_proof`."""
        return self._proved(self._leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Return `proofs` with a `folded_root` recomputed from each leaf's current row in `df`.

        Leaves are matched to rows by digest, falling back to the smallest digest with the same id.
        `verified` is true if `folded_root` equals the root. Missing rows get a null `folded_root`.
        """
        current = materialize(self.layout.leaves(df).select("id", "digest").distinct())
        by_digest = current.select("digest", col("digest").alias("same"))
        by_id = current.groupBy(struct("id").alias("key")).agg(
            F.min("digest").alias("changed")
        )
        matched = (
            self._leaves.join(by_digest.hint("merge"), "digest", "left")
            .withColumn("key", struct("id"))
            .join(by_id.hint("merge"), "key", "left")
            .select(*self._leaves.columns, coalesce("same", "changed").alias("found"))
        )
        recomputed = self._proved(matched).withColumn(
            "folded_root", compute_root_from_proof("found", "proof")
        )
        verified = col("folded_root").eqNullSafe(self.root)
        return recomputed.withColumn("verified", verified).drop("found")

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the `group`, `id` and `digest` of new or changed rows, which match no leaf."""
        known_digests = self._leaves.select("digest").distinct().hint("merge")
        current = self.layout.leaves(df)
        return current.join(known_digests, "digest", "left_anti").select(
            *current.columns
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Return `n_gone`, `n_added` and `change` for each `id` that differs from the manifest.

        `change` is `missing`, `new`, or `changed` if rows were both removed and added. Duplicates
        count individually, and moving to another group is a change. Null ids are treated as one id.
        No proofs are computed, and partial aggregation combines any number of duplicates per task.
        """
        current = self.layout.leaves(df)
        expected = self._leaves.select(*current.columns, lit(-1).alias("net"))
        deltas = expected.unionByName(current.withColumn("net", lit(1)))
        net, zero = col("net"), lit(0)
        unmatched = (
            deltas.groupBy(*current.columns)
            .agg(F.sum(net).alias("net"))
            .filter(net != 0)
        )
        by_id = unmatched.groupBy("id").agg(
            F.sum(greatest(-net, zero)).alias("n_gone"),
            F.sum(greatest(net, zero)).alias("n_added"),
        )
        change = when(col("n_gone") == 0, "new").when(col("n_added") == 0, "missing")
        return by_id.withColumn("change", change.otherwise("changed"))

    def save(self, location: str) -> Record:
        """Commit the leaves, subroots and root to the store at `location`."""
        leaves = self._leaves.select("group", "id", "digest")
        tables = {"leaves": leaves, "subroots": self.subroots()}
        store = Store(leaves.sparkSession, location)
        return store.commit(
            MANIFEST, tables, root=self.root, layout=asdict(self.layout)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Manifest:
        """Load the manifest at `location` and check that its leaves reproduce the saved root."""
        record = Store(spark, location).get(MANIFEST)
        manifest = cls(record.read("leaves"), TreeLayout(**record.facts["layout"]))
        if manifest.root != record.facts["root"]:
            raise NotPublished(
                f"the leaves saved at {location} do not give the saved root"
            )
        return manifest

    def _proved(self, leaves: DataFrame) -> DataFrame:
        root_proof = self._upper.tops.withColumn("proof", array().cast(PROOF_TYPE))
        subroot_proofs = self._upper.prove(root_proof, self._subroots).select(
            "below", "proof"
        )
        subroots = LookupTable.measure(self._lower.tops.toDF("tree", "subroot"), "tree")
        leaf_proofs = self._lower.prove(
            subroot_proofs.toDF("tree", "proof"), subroots.join(leaves)
        )
        return leaf_proofs.drop("tree", "width", "index").withColumnRenamed(
            "digest", "leaf"
        )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root using only a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the hex SHA-256 of a proof's sibling digests, ordered by level, then left to right."""
    levels = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(levels, ""), 256)
