"""Queries that load and clean review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, size

from lexiloupe.columns import ID, LABEL, TEXT
from lexiloupe.functions.text import content_tokens, lowercase, split_on_whitespace
from lexiloupe.operators.cleaning import lemmatize, find_missing_forms, preview_stages
from lexiloupe.operators.corpus import count_labels, count_reviews, with_ordinal
from lexiloupe.operators.entities import find_entities
from lexiloupe.operators.layout import ensure_parallelism
from lexiloupe.operators.sketches import estimate_length_quantiles
from lexiloupe.operators.statistics import list_tokens, mean_lengths
from lexiloupe.plans.loading import export_corpus, export_lexicon
from lexiloupe.plans.upserts import StoredCorpus
from lexiloupe.settings import RECOMMENDED
from lexiloupe.sources.csv_files import audit_files, parse_files
from lexiloupe.sources.dataset import Dataset
from lexiloupe.sources.scratch import new_scratch_location


def csv_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each input CSV file can be loaded and what it would add to the corpus."""
    files = Dataset(spark, sf_dir).table("review_files").select("file_id", "content")
    return audit_files(parse_files(ensure_parallelism(files, "file_id")), "file_id")


def load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reviews that are read, dropped for empty text, and kept."""
    return count_reviews(Dataset(spark, sf_dir).table("reviews"))


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by raw label value, without normalising its spelling."""
    return count_labels(Dataset(spark, sf_dir).documents(LABEL))


def merge_review_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Concatenate and trim title and body, drop empty reviews, and number the rest in ID order."""
    docs = Dataset(spark, sf_dir).documents(LABEL)
    return with_ordinal(docs).select(ID, "ordinal", TEXT, LABEL)


def lowercase_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase each document and flag whether its text changed."""
    lowered = lowercase(TEXT)
    docs = Dataset(spark, sf_dir).documents()
    return docs.select(
        ID, lowered.alias(TEXT), (lowered != docs[TEXT]).alias("changed")
    )


def stopword_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove French stop words and single-character tokens from each document, preserving case."""
    data = Dataset(spark, sf_dir)
    filtered_tokens = content_tokens(TEXT, data.lists.stop_list("french"))
    tokens_df = data.documents().select(
        ID,
        filtered_tokens.alias("kept"),
        size(split_on_whitespace(TEXT)).alias("n_before"),
    )
    return tokens_df.select(
        ID,
        concat_ws(" ", "kept").alias(TEXT),
        "n_before",
        size("kept").alias("n_after"),
    )


def lemmatize_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each token with its lemma and drop punctuation, without lowercasing."""
    data = Dataset(spark, sf_dir)
    return lemmatize(data.documents(), TEXT, data.lists.lexicon)


def contextual_lemmatization(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lemmatise the general and delivery reviews, using context to disambiguate each word."""
    data = Dataset(spark, sf_dir)
    lemmatized = data.lists.tagger.lemmatize(
        data.all_documents(), TEXT, data.lists.lexicon
    )
    return lemmatized.select(f"{ID}.*", TEXT, "n_tokens", "n_found", "n_in_context")


def tokenize_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's whitespace-delimited tokens and word tokens, with their positions."""
    return list_tokens(Dataset(spark, sf_dir).documents())


def stage_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first document before and after each cleaning stage."""
    data = Dataset(spark, sf_dir)
    return preview_stages(data.documents(), data.lists.cleaner(RECOMMENDED))


def word_count_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean review length before and after stop-word removal."""
    data = Dataset(spark, sf_dir)
    return mean_lengths(data.documents(), data.lists.stop_list("french"))


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate review length quartiles and tail quantiles before and after stop-word removal."""
    data = Dataset(spark, sf_dir)
    permilles = (250, 500, 750, 900, 990, 999)
    return estimate_length_quantiles(
        data.documents(), data.lists.stop_list("french"), permilles
    )


def lexicon_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word forms missing from the lexicon, with their frequencies."""
    data = Dataset(spark, sf_dir)
    return find_missing_forms(data.documents(), data.lists.cleaner(RECOMMENDED))


def lemmas_without_lexicon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn a lemma for each word form in the reviews and join the lexicon's for comparison."""
    data = Dataset(spark, sf_dir)
    learned_df = export_lexicon(spark, data.reviews, new_scratch_location(spark)).read(
        "lexicon"
    )
    reference_df = data.table("lemma_lexicon").select(
        "form", col("lemma").alias("listed_lemma")
    )
    return learned_df.filter(col("n_occurrences") > 0).join(
        reference_df, "form", "left"
    )


def named_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract carriers, locations, product models, order numbers and amounts from each review."""
    data = Dataset(spark, sf_dir)
    entities_df = find_entities(data.all_documents(), data.table("entity_names"))
    return entities_df.select(f"{ID}.*", "kind", "entity", "n_mentions")


def export_clean_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each document's text at every cleaning stage to CSV and read it back."""
    data = Dataset(spark, sf_dir)
    return export_corpus(
        spark, data.reviews, new_scratch_location(spark), data.lists
    ).read("documents")


def corpus_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the review feed's inserts, updates and deletes into the stored corpus and return it."""
    data = Dataset(spark, sf_dir)
    corpus = StoredCorpus(spark, new_scratch_location(spark))
    corpus.create(data.reviews)
    corpus.merge(data.new_reviews)
    return corpus.documents().select(ID, "product_id", TEXT, LABEL, "origin")
