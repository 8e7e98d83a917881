"""Build Merkle trees using time-forward processing (Chiang et al., 1995).

Nodes are visited in order of their (level, index) labels. A node never looks up its children:
each child pushes its digest onto a priority queue keyed by the parent's label. A second sweep, in
reverse order, sends each child the proof suffix that starts at that child.

The queue is external: its messages are materialised in one table per tier, and each tier spans a
few levels. The shuffle gives a task the messages for one subtree of the tier, which it processes
with a heap. The subtree's root digest is written to the next tier's table. No task holds more than
one such subtree at a time.
"""

import hashlib
import heapq
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit

from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.shipping import ship_package

# One entry per level, bottom up: the concatenated digests of the siblings before and after the node.
PROOF_TYPE = "array<struct<before: string, after: string>>"

_PROOF_ARROW_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
# A node's tree id, the number of nodes on its level, its index within that level, and its digest.
_MESSAGES_SCHEMA = "tree bigint, width bigint, index bigint, digest string"

Label = tuple[int, int]
MerkleProof = list[tuple[str, str]]


@dataclass(frozen=True)
class SubtreeSweeps:
    """Forward and backward sweeps over a subtree of up to `height` levels and fan-out `arity`."""

    arity: int
    height: int

    def forward(
        self, digests: Iterable[str], width: int
    ) -> tuple[str, dict[Label, list[str]]]:
        """Return the subtree's root digest and the child digests of each internal node.

        `width` is the node count of the subtree's lowest level across the whole tree. It is used
        to stop early at the level where the tree has a single node.
        """
        root_level = next(
            (n for n in range(self.height) if self.arity**n >= width), self.height
        )
        queue = [
            ((1, index // self.arity), index, digest)
            for index, digest in enumerate(digests)
        ]
        child_digests = {}
        while (label := queue[0][0])[0] <= root_level:
            children = child_digests[label] = []
            while queue and queue[0][0] == label:
                children.append(heapq.heappop(queue)[2])
            digest, (level, index) = (
                hashlib.sha256("".join(children).encode()).hexdigest(),
                label,
            )
            heapq.heappush(queue, ((level + 1, index // self.arity), index, digest))
        return queue[0][2], child_digests

    def backward(
        self, child_digests: dict[Label, list[str]], suffix: MerkleProof
    ) -> list[MerkleProof]:
        """Return the proofs of the subtree's leaves in order, given the proof `suffix` of its root."""
        root_level, _ = max(child_digests, default=(0, 0))
        queue, proofs = [(-root_level, 0, suffix)], []
        while queue:
            level, index, suffix = heapq.heappop(queue)
            children = child_digests.get((-level, -index), ())
            for position in range(len(children)):
                step = "".join(children[:position]), "".join(children[position + 1 :])
                heapq.heappush(
                    queue, (level + 1, index * self.arity - position, [step, *suffix])
                )
            if not level:
                proofs.append(suffix)
        return proofs[::-1]


@dataclass(frozen=True)
class Forest:
    """The external queue for a set of Merkle trees, from leaves (first tier) to roots (last tier)."""

    tiers: Sequence[DataFrame]
    sweeps: SubtreeSweeps

    @classmethod
    def grow(cls, leaves: DataFrame, max_width: int, sweeps: SubtreeSweeps) -> "Forest":
        """Build the trees from `leaves` (tree, width, index, digest), at most `max_width` per tree."""
        ship_package(leaves.sparkSession)
        tiers = [leaves]
        subtree_width = sweeps.arity**sweeps.height

        def compute_subtree_root(key: tuple, nodes: pa.Table) -> pa.Table:
            tree, subtree, width = (
                value.as_py() for value in (*key, nodes["width"][0])
            )
            digest, _ = sweeps.forward(
                nodes.sort_by("index")["digest"].to_pylist(), width
            )
            root = {
                "tree": tree,
                "width": -(-width // subtree_width),
                "index": subtree,
                "digest": digest,
            }
            return pa.Table.from_pylist([root])

        while subtree_width ** (len(tiers) - 1) < max_width:
            nodes = _group_by_subtree(
                tiers[-1].select("tree", "width", "index", "digest"), subtree_width
            )
            tiers.append(
                materialize(nodes.applyInArrow(compute_subtree_root, _MESSAGES_SCHEMA))
            )
        return cls(tiers, sweeps)

    @property
    def tops(self) -> DataFrame:
        """The root `digest` of each `tree`."""
        return self.tiers[-1].select("tree", "digest")

    def prove(self, suffixes: DataFrame, leaves: DataFrame) -> DataFrame:
        """Add a `proof` to every leaf, sweeping backward from each `tree`'s `proof` in `suffixes`.

        `leaves` must be the rows the forest was built from and may have extra columns. Leaf proofs
        are much larger than the leaves, so they are computed last to avoid shuffling them.
        """
        proofs = suffixes.withColumn("index", lit(0).cast("long"))
        for nodes in (*reversed(self.tiers[1:-1]), leaves):
            proofs = _propagate_down(
                proofs.select("tree", "index", "proof"), nodes, self.sweeps
            )
        return proofs


def _propagate_down(
    root_proofs: DataFrame, nodes: DataFrame, sweeps: SubtreeSweeps
) -> DataFrame:
    def add_proofs(subtree: pa.Table, root: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("index").drop_columns("subtree")
        _, child_digests = sweeps.forward(
            subtree["digest"].to_pylist(), subtree["width"][0].as_py()
        )
        suffix = [tuple(step.values()) for step in root["proof"][0].as_py()]
        return subtree.append_column(
            "proof", pa.array(sweeps.backward(child_digests, suffix), _PROOF_ARROW_TYPE)
        )

    schema = nodes.withColumn("proof", lit(None).cast(PROOF_TYPE)).schema
    cogrouped = _group_by_subtree(nodes, sweeps.arity**sweeps.height).cogroup(
        _group_by_subtree(root_proofs, 1)
    )
    return cogrouped.applyInArrow(add_proofs, schema)


def _group_by_subtree(nodes: DataFrame, subtree_width: int):
    keyed = nodes.withColumn(
        "subtree", call_function("div", col("index"), lit(subtree_width))
    )
    return repartition_by_size(keyed.toDF(*keyed.columns), "tree", "subtree").groupBy(
        "tree", "subtree"
    )
