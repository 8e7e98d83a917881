"""Bounded, deterministic stratified sampling of labelled texts for classifier training.

The distinct texts with the smallest hashes are selected from each class. Duplicate texts count
once, and each class fills its quota as long as it has enough distinct texts.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, map_from_entries, xxhash64

from lexiloupe.errors import InvalidSettings
from lexiloupe.session import nested_literal, create_small_df
from lexiloupe.sources.scratch import materialize


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def text_sampling_hash(seed: int) -> Column:
    """Return the `draw` column, a seeded hash that identifies a `text` during sampling."""
    return xxhash64(lit(seed), "text").alias("draw")


@dataclass(frozen=True)
class Sample:
    """Sampled (`label`, `draw`) rows in `chosen`, and the number of distinct texts per label."""

    chosen: DataFrame
    n_distinct: dict

    @classmethod
    def of(cls, candidates: DataFrame, max_rows: int) -> "Sample":
        """Sample (label, draw) rows from `candidates`, splitting `max_rows` evenly by label."""
        distinct = materialize(candidates.select("label", "draw").distinct())
        counts = dict(sorted(distinct.groupBy("label").count().take(max_rows + 1)))
        if len(counts) > max_rows:
            raise InvalidSettings(
                f"a sample of {max_rows} rows cannot hold every label"
            )
        quota = max_rows // max(len(counts), 1)
        label_type = dict(distinct.dtypes)["label"]
        entries = [{"label": label, "n": n} for label, n in counts.items()]
        class_sizes = map_from_entries(
            nested_literal(entries, f"array<struct<label: {label_type}, n: bigint>>")
        )
        # Oversample by about 2x, so the probability of missing the quota is below 10^-20.
        expected_rank = (col("draw") / 2.0**64 + 0.5) * class_sizes[col("label")]
        oversampled = sorted(distinct.filter(expected_rank <= 2 * quota + 64).collect())
        by_label = itertools.groupby(oversampled, lambda row: row.label)
        sampled = [row for _, rows in by_label for row in itertools.islice(rows, quota)]
        return cls(
            create_small_df(
                candidates.sparkSession, sampled, f"label {label_type}, draw bigint"
            ),
            counts,
        )

    def texts(self, documents: DataFrame, seed: int) -> DataFrame:
        """Return each sampled row once, with its `text`. Only the bounded sample is broadcast."""
        hashed_texts = documents.select(text_sampling_hash(seed), "text")
        return hashed_texts.join(broadcast(self.chosen), "draw").distinct()
