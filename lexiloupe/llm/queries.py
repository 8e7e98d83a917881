"""Predefined reports that run each operator on a full standard table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from lexiloupe.llm import recipe
from lexiloupe.llm.collocations import mine_collocations
from lexiloupe.llm.decontamination import find_contamination
from lexiloupe.llm.embedding_dedup import group_similar_vectors
from lexiloupe.llm.language import train_language_model
from lexiloupe.llm.license_rules import BASE_RULES
from lexiloupe.llm.licenses import scan_licenses
from lexiloupe.llm.mixing import Mixer
from lexiloupe.llm.quality import MIN_SCORE
from lexiloupe.llm.recipe import read_corpus, read_table
from lexiloupe.llm.sampling import is_held_out
from lexiloupe.llm.secret_scan import PATTERN_KINDS, SecretScanner
from lexiloupe.llm.simhash import group_near_duplicates
from lexiloupe.llm.url_filter import classify_urls
from lexiloupe.sources.scratch import materialize


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    contamination = find_contamination(
        read_corpus(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the matching URL rule and the allow/block verdict for each page."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), recipe.build_url_rules(spark)
    ).drop("url")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 3."""
    groups = group_near_duplicates(read_corpus(spark, sf_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    model = train_language_model(
        read_table(spark, sf_dir, "documents").filter(~is_held_out())
    )
    return model.identify(read_corpus(spark, sf_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document in a mix with source weights cycling 1, 2, 3."""
    mixer = Mixer(read_corpus(spark, sf_dir))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix_plan = mixer.plan(recipe.source_weights(mixer))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot by Hilbert curve order over its metadata."""
    with_metrics = read_table(spark, sf_dir, "documents").withColumns(
        recipe.shard_measures()
    )
    metadata = materialize(
        with_metrics.select("doc_id", "text_crc32", *recipe.SHARD_DIMENSIONS)
    )
    return recipe.shard_evenly(metadata).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings within each label, linking them at a cosine similarity threshold of 0.93."""
    return group_similar_vectors(
        read_table(spark, sf_dir, "embeddings"), within="label"
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, with a digest of those matched by regex alone."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    scanned = SecretScanner(whole_assignments=True).find(read_corpus(spark, sf_dir))
    return scanned.select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    scored = recipe.fit_standard_quality_model(spark, sf_dir).score(
        read_corpus(spark, sf_dir)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three most common notices."""
    signatures = [rule.signature for rule in BASE_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection["signature"].isin(signatures)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        _count(base_detections).alias("n_base"),
        array_min(base_detections["start"]).cast("long").alias("first_word"),
        array_max(base_detections["start"]).cast("long").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        coalesce(array_max("detections.priority"), lit(0.0)).alias("score"),
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the counts used to score them.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its
    lowest-scoring split, and `n` is the total word count.
    """
    ranked = mine_collocations(read_corpus(spark, sf_dir))
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "n_words": "n",
    }
    top_phrases = ranked.filter(col("rank") <= recipe.TOP_PHRASES).withColumnsRenamed(
        count_aliases
    )
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases.values(), "score"
    )


def _count(items: Column) -> Column:
    return size(items).cast("long")
