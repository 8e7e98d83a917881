"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the directory of standard tables
that contains `labels` and `benchmark`. Every stage returns an empty DataFrame for empty input.
Extra columns are preserved regardless of name, except the three that sharding sets.

    spark-submit corpus_pipeline.py <tables> <shards>
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lexiloupe.llm import recipe
from lexiloupe.llm.decontamination import drop_contaminated
from lexiloupe.llm.mixing import Mixer
from lexiloupe.llm.sharding import write_shards
from lexiloupe.llm.simhash import drop_near_duplicates
from lexiloupe.session import build_session
from lexiloupe.sources.scratch import new_scratch_location, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null text or no words."""
    return recipe.fit_standard_quality_model(spark, sf_dir).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per SimHash cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. Copies keep their id."""
    mixer = Mixer(docs)
    return mixer.mix(recipe.source_weights(mixer))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `curve_index`, `shard` and `slot` on every row, including duplicates and nulls."""
    return recipe.shard_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back.
    The stage's intermediate tables are released as soon as the write completes.
    """
    docs = recipe.read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        checkpoint_path = new_scratch_location(spark)
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(checkpoint_path)
        docs = spark.read.schema(stage_df.schema).parquet(checkpoint_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write one directory per shard and show each shard's value ranges."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("shards", help="where to write; it must not exist yet")
    args = parser.parse_args(argv)
    sharded_df = run(build_session(), args.tables)
    write_shards(sharded_df, args.shards, ("lang", "source", "n_chars")).orderBy(
        "shard"
    ).show()


if __name__ == "__main__":
    main()
