"""Queries that return vocabularies and document-term matrices."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lexiloupe.columns import ID, TEXT
from lexiloupe.functions.text import word_count
from lexiloupe.functions.weights import raw_tfidf, sublinear_tf
from lexiloupe.operators.pruning import judge_terms
from lexiloupe.operators.terms import count_terms, with_terms
from lexiloupe.operators.variants import hashed_weights, weights_by_group
from lexiloupe.operators.vectorizer import Vectorizer, fit_corpus, normalized
from lexiloupe.plans.upserts import CountedCorpus, diff_vocabularies
from lexiloupe.settings import LOWERCASE_ONLY, Settings
from lexiloupe.sources.dataset import Dataset
from lexiloupe.sources.inputs import read_documents
from lexiloupe.sources.scratch import new_scratch_location

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 100


def ngram_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in each review, without preprocessing."""
    settings = Settings.named("config_L0_S0_LEM0_NG3")
    counts_df = count_terms(
        with_terms(Dataset(spark, sf_dir).cleaned(settings), settings)
    )
    return counts_df.select(ID, "term", word_count("term").alias("n"), "tf")


def document_frequency_pruning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify lowercased unigrams and bigrams as rare, common or kept by document frequency."""
    settings = replace(LOWERCASE_ONLY, ngram=2)
    return judge_terms(Dataset(spark, sf_dir).cleaned(settings), settings)


def vocabulary_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 1- to 3-gram vocabulary after stop-word removal, with term IDs and IDF."""
    dataset = Dataset(spark, sf_dir)
    settings = Settings.named("config_L1_S1_LEM0_NG3")
    return fit_corpus(
        dataset.documents(), dataset.lists, settings
    ).vectorizer.vocabulary


def bag_of_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pruned unigram and bigram count matrix, and save its vectorizer for reuse."""
    dataset = Dataset(spark, sf_dir)
    settings = Settings.named("config_L1_S1_LEM0_NG2")
    corpus = fit_corpus(dataset.documents(), dataset.lists, settings)
    corpus.vectorizer.save(new_scratch_location(spark))
    return corpus.counts().select(ID, "term", "term_id", "tf")


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the TF, IDF and TF-IDF weight of each lowercased unigram in each review."""
    weights_df = Dataset(spark, sf_dir).fit(LOWERCASE_ONLY).weights()
    return weights_df.select(
        ID, "term", "tf", sublinear_tf("tf").alias("sublinear_tf"), "idf", "weight"
    )


def normalize_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each review's TF-IDF vector by its L2, L1 and max norms."""
    weight_cols = (
        normalized(raw_tfidf(), norm).alias(f"weight_{norm}")
        for norm in ("l2", "l1", "max")
    )
    return (
        Dataset(spark, sf_dir)
        .fit(LOWERCASE_ONLY)
        .counts()
        .select(ID, "term", *weight_cols)
    )


def head_sample_vectorize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectorize the first 100 documents with the recommended configuration, as a smoke test."""
    dataset = Dataset(spark, sf_dir)
    sample_df = dataset.documents().orderBy(ID).limit(SAMPLE_SIZE)
    corpus = fit_corpus(sample_df, dataset.lists, allow_empty=True)
    logger.info(
        "%d documents by %d terms", corpus.vectorizer.n_docs, corpus.vectorizer.n_terms
    )
    return corpus.weights().select(ID, "term", "term_id", "weight")


def transform_unseen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a vectorizer, then return counts and weights for the new reviews."""
    dataset = Dataset(spark, sf_dir)
    location = new_scratch_location(spark)
    fit_corpus(dataset.documents(), dataset.lists).vectorizer.save(location)
    weights_df = Vectorizer.load(spark, location).transform(dataset.new_documents())
    return weights_df.select(ID, "term", "term_id", "tf", "weight")


def tfidf_per_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute TF-IDF for the long multilingual documents, with one vocabulary per language."""
    dataset = Dataset(spark, sf_dir)
    language = coalesce("lang", lit("unknown")).alias("lang")
    texts_df = dataset.table("documents").select(
        col("doc_id").alias(ID), language, TEXT
    )
    cleaned_df = dataset.lists.cleaner(LOWERCASE_ONLY).clean(
        read_documents(spark, texts_df, "lang")
    )
    return weights_by_group(cleaned_df, "lang", LOWERCASE_ONLY).withColumnRenamed(
        ID, "doc_id"
    )


def hashed_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fixed-width TF-IDF vectors of lowercased 1- to 3-grams using feature hashing."""
    settings = replace(LOWERCASE_ONLY, ngram=3)
    return hashed_weights(Dataset(spark, sf_dir).cleaned(settings), settings)


def vocabulary_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Diff the unigram and bigram vocabulary before and after upserting the new reviews."""
    dataset = Dataset(spark, sf_dir)
    settings = replace(LOWERCASE_ONLY, ngram=2)
    corpus = CountedCorpus(spark, new_scratch_location(spark), dataset.lists, settings)
    corpus.create(dataset.reviews)
    old_frequencies = corpus.frequencies()
    corpus.merge(dataset.new_reviews)
    return diff_vocabularies(old_frequencies, corpus.frequencies())
