"""Mix sources to target weights by solving each source's token budget as a subset-sum problem.

Each source is first repeated in full as many times as its target allows. Filling the remaining
budget depends only on the document count per length. A bounded knapsack solver, initialized with
each length's proportional share, fits the remainder as closely as possible without splitting
documents. Documents of each length are then selected by seeded sampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.knapsack import fit_budget
from lexiloupe.llm.rows import (
    document_key,
    other_fields,
    replicate_rows_by_key,
    explode_copies,
)
from lexiloupe.llm.text import token_count
from lexiloupe.operators.layout import with_row_number
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize, materialize_summary
from lexiloupe.sources.shipping import ship_package


@dataclass(frozen=True)
class MixBudget:
    """A budget of `share` times the corpus token count, with up to `max_repeats` per document."""

    share: float = 1.0
    max_repeats: int = 3

    def __post_init__(self):
        if not self.share >= 0 or self.max_repeats < 1:
            raise InvalidSettings(
                f"the share must be at least 0 and the repeats 1: {self}"
            )


class Mixer:
    """Indexes `documents` (doc_id, source, text) once for reuse across multiple mixes.

    `size` is the token count expression (whitespace tokens by default) and must depend only on the
    current row. Null is treated as a regular source, and duplicate rows as separate documents.
    Documents with no tokens are never sampled. Results are deterministic for a given `seed` and
    input, regardless of row order or partitioning. Empty input produces empty plans and mixes.
    """

    def __init__(self, documents: DataFrame, size: Column | None = None, seed: int = 0):
        require_columns(documents, "doc_id", "source", "text")
        size = (
            token_count("text") if size is None else greatest(size.cast("long"), lit(0))
        )
        self._documents, self._seed = documents, seed
        # Hash the remaining columns so that only exact duplicate rows are interchangeable.
        self._rest = xxhash64(other_fields(documents)).alias("rest")
        self._sized = documents.select(
            _source_join_key(),
            document_key(),
            self._rest,
            size.alias("size"),
            struct("*").alias("row"),
        )
        self._draw = [xxhash64(lit(seed), "key").alias("lot"), "key", "rest"]
        # A range sort puts each (source, length) group in seeded order and splits skewed groups.
        sort_cols = ["origin", "size", *self._draw]
        self._lined_up = with_row_number(
            materialize(self._sized.drop("row")), sort_cols, "place"
        )
        self._lengths = materialize(
            self._lined_up.groupBy("origin", "size").agg(
                count("*").alias("count"), F.min("place").alias("first_place")
            )
        )
        source_size = F.sum(col("size") * col("count")).alias("source_size")
        self._sources = materialize_summary(
            self._lengths.groupBy("origin").agg(source_size)
        )

    def sources(self) -> DataFrame:
        """Return each `source` with its total token count, `source_size`."""
        return self._sources.select("origin.source", "source_size")

    def plan(self, weights: DataFrame, budget: MixBudget = MixBudget()) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each row.

        The budget is split proportionally using `weights` (source, weight). Each target is capped
        at `max_repeats` times the source size, and the excess is redistributed until none exceeds
        its cap. Weights for the same source are summed; sources with no positive weight get no copies.
        """
        metric_cols = ("size", "source_size", "target", "copies")
        return self._planned(weights, budget).select(
            "key.doc_id", "origin.source", *metric_cols
        )

    def mix(self, weights: DataFrame, budget: MixBudget = MixBudget()) -> DataFrame:
        """Replicate documents according to `plan`, preserving all columns regardless of name.

        Each (source, length) group has a cutoff in the seeded order; rows before it get an extra
        copy. Token counts are recomputed to join documents to their cutoffs, so text is shuffled
        only if the cutoff table is too large to broadcast.
        """
        sample_key = struct(*self._draw)
        min_copies = col("least")
        planned = self._planned(weights, budget)
        is_cutoff = col("place") - col("first_place") == col("extra") % col("count")
        cutoff_rows = planned.filter(is_cutoff).select(
            "origin", "size", sample_key.alias("cut"), col("copies").alias("least")
        )
        cutoffs = LookupTable.measure(materialize(cutoff_rows), "origin", "size")
        # An inner join would make Spark recompute every token count to filter out null sizes.
        joined = cutoffs.join(self._sized, "left", deal_by=["key", "rest"])
        mixed = explode_copies(
            joined, min_copies + (sample_key < col("cut")).cast("long")
        )

        # Duplicates share a sample key, so if a cutoff splits them, add their extra copies separately.
        ties = cutoffs.join(planned).filter(
            (sample_key == col("cut")) & (col("copies") > min_copies)
        )
        ties_by_key = ties.groupBy(struct("origin", "key", "rest").alias("key"))
        missing_copies = materialize(ties_by_key.agg(count("*").alias("copies")))
        if missing_copies.isEmpty():
            return mixed
        row_key = struct(_source_join_key(), document_key(), self._rest)
        return mixed.union(
            replicate_rows_by_key(self._documents, row_key, missing_copies)
        )

    def _planned(self, weights: DataFrame, budget: MixBudget) -> DataFrame:
        ship_package(self._documents.sparkSession)
        lengths = self._lengths.join(self._targets(weights, budget), "origin")
        lengths = lengths.withColumns(
            {name: lit(0).cast("long") for name in ("passes", "extra")}
        )
        # A source of n tokens has at most 1 + sqrt(2n) distinct lengths, which bounds group size.
        seed = self._seed
        by_source = lengths.groupBy("origin")
        quotas = by_source.applyInArrow(
            lambda table: _allocate_source_budget(table, seed), lengths.schema
        )
        joined = LookupTable.measure(materialize(quotas), "origin", "size").join(
            self._lined_up
        )
        is_extra = col("place") - col("first_place") < col("extra")
        return joined.withColumn("copies", col("passes") + is_extra.cast("long"))

    def _targets(self, weights: DataFrame, budget: MixBudget) -> DataFrame:
        """Compute per-source token targets, iteratively redistributing any excess over the caps."""
        require_columns(weights, "source", "weight")
        weight = col("weight").cast("double")
        valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
        source_weights = valid_weights.groupBy(_source_join_key()).agg(
            F.sum(weight).alias("weight")
        )
        weighted = self._sources.join(source_weights, "origin", "left").fillna(
            {"weight": 0.0}
        )
        sources = materialize_summary(weighted)
        cap = col("source_size") * budget.max_repeats
        scale = 0.0
        while True:
            is_capped = weight * scale > cap
            n_tokens, capped_tokens, uncapped_weight = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            next_scale = (
                (n_tokens * budget.share - capped_tokens) / uncapped_weight
                if uncapped_weight
                else 0
            )
            if next_scale <= scale:
                target = least(weight * scale, cap.cast("double"))
                return sources.select("origin", "source_size", target.alias("target"))
            scale = next_scale


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _allocate_source_budget(lengths: pa.Table, seed: int) -> pa.Table:
    """Compute the number of full `passes` over a source and the `extra` documents per length."""
    lengths = lengths.sort_by([("size", "descending")])
    sizes = lengths["size"].to_numpy()
    counts = lengths["count"].to_numpy()
    target = round(lengths["target"][0].as_py())
    source_size = lengths["source_size"][0].as_py()
    passes, remainder = divmod(target, max(source_size, 1))
    extra = np.zeros_like(counts)
    has_tokens = sizes > 0
    rng = np.random.default_rng([seed % 2**64, source_size])
    extra[has_tokens] = fit_budget(
        sizes[has_tokens], counts[has_tokens], remainder, rng
    )
    allocation = {"passes": has_tokens * passes, "extra": extra}
    return pa.table(
        {name: allocation.get(name, lengths[name]) for name in lengths.column_names}
    )
