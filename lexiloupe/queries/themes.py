"""Queries that fit and apply theme (NMF topic) and clustering models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, posexplode

from lexiloupe.columns import ID
from lexiloupe.operators import theme_reports
from lexiloupe.operators.themes import ThemeModel, top_terms_from_values
from lexiloupe.operators.vectorizer import fit_corpus
from lexiloupe.plans.analysis import analyze_new_reviews
from lexiloupe.plans.sweep import publish_feature_set
from lexiloupe.plans.themes import (
    StoredThemes,
    annotate_feature_set,
    find_clusters,
    find_emerging_themes,
    find_themes,
    select_themes,
)
from lexiloupe.queries.sentiment import save_logistic_model
from lexiloupe.session import run_concurrently_if_small
from lexiloupe.sources.dataset import Dataset
from lexiloupe.sources.scratch import materialize, new_scratch_location, scratch_scope


def _fit_six_themes(data: Dataset, loss: str = "frobenius") -> StoredThemes:
    return find_themes(
        data.spark, data.reviews, new_scratch_location(data.spark), data.lists, 6, loss
    )


def save_theme_model(data: Dataset) -> str:
    """Fit and save a six-theme model with Frobenius loss, and return its location."""
    location = new_scratch_location(data.spark)
    with scratch_scope(data.spark):
        corpus = fit_corpus(data.documents(), data.lists)
        ThemeModel.fit(materialize(corpus.rows()), corpus.vectorizer).save(location)
    return location


def fit_and_save_models(data: Dataset) -> list[str]:
    """Fit and save the sentiment and theme models, and return their locations.

    The models are fitted sequentially if the corpus is large.
    """
    save_fns = (save_logistic_model, save_theme_model)
    return run_concurrently_if_small(
        data.documents(), lambda save_fn: save_fn(data), save_fns
    )


def nmf_frobenius(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both factors of a six-theme NMF of the TF-IDF matrix with Frobenius loss."""
    return _fit_six_themes(Dataset(spark, sf_dir)).factors()


def nmf_kl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both factors of a six-theme NMF with Kullback-Leibler loss."""
    return _fit_six_themes(Dataset(spark, sf_dir), "kl").factors()


def nmf_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the themes and coherence of six candidate models. The most coherent is saved."""
    data = Dataset(spark, sf_dir)
    best_themes = select_themes(
        spark, data.reviews, new_scratch_location(spark), data.lists
    )
    return best_themes.record.read("trials")


def extract_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published theme's top ten terms by weight and its share of the documents."""
    return _fit_six_themes(Dataset(spark, sf_dir)).top_terms()


def theme_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each review with its top two themes."""
    return _fit_six_themes(Dataset(spark, sf_dir)).tag_reviews()


def theme_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each theme's name, size, sentiment distribution and most representative review."""
    data = Dataset(spark, sf_dir)
    return _fit_six_themes(data).write_report(data.reviews)


def theme_prose_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a short prose summary for each theme, with a title extracted from its reviews."""
    data = Dataset(spark, sf_dir)
    return _fit_six_themes(data).write_summaries(data.reviews)


def theme_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the themes by their feature importance in a random forest sentiment classifier."""
    themes = _fit_six_themes(Dataset(spark, sf_dir))
    return theme_reports.sentiment_importance(themes.loadings(), themes.names)


def theme_sentiment_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each theme's prevalence and negative sentiment by month."""
    themes = _fit_six_themes(Dataset(spark, sf_dir))
    return theme_reports.monthly_trend(themes.loadings(), themes.names)


def product_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each product's theme distribution and its negative sentiment by theme."""
    themes = _fit_six_themes(Dataset(spark, sf_dir))
    return theme_reports.theme_mix(themes.loadings(), themes.names, "product_id")


def theme_project_unseen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the new reviews onto a saved theme model and return their loadings."""
    data = Dataset(spark, sf_dir)
    loadings = ThemeModel.load(spark, save_theme_model(data)).loadings(
        data.new_documents()
    )
    return loadings.select(ID, posexplode("loadings").alias("theme", "loading"))


def emerging_themes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match seven themes from the new reviews to the six saved ones. The last is unmatched."""
    data = Dataset(spark, sf_dir)
    output = new_scratch_location(spark)
    saved_themes = _fit_six_themes(data)
    location = saved_themes.record.store.folder.location
    new_themes = find_emerging_themes(
        spark, location, data.new_reviews, output, n_themes=7
    )
    saved_df, new_df = (
        themes.term_values().withColumn("version", lit(version))
        for version, themes in ((1, saved_themes), (2, new_themes))
    )
    paired_df = saved_df.union(new_df).join(
        broadcast(new_themes.record.read("pairs")), "theme"
    )
    return paired_df.select("version", "theme", "term", "value", "n_docs", "similarity")


def cluster_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each review to one of six content clusters."""
    data = Dataset(spark, sf_dir)
    return find_clusters(
        spark, data.reviews, new_scratch_location(spark), data.lists
    ).read("members")


def cluster_top_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten terms by centroid weight for each of the six content clusters."""
    data = Dataset(spark, sf_dir)
    clusters = find_clusters(
        spark, data.reviews, new_scratch_location(spark), data.lists
    )
    top_terms_df = top_terms_from_values(
        clusters.read("centres"), clusters.read("vocabulary"), "cluster"
    )
    return top_terms_df.drop("term_id")


def themes_from_feature_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the unlabelled new reviews to seven themes and six clusters using stored weights."""
    data = Dataset(spark, sf_dir)
    output = new_scratch_location(spark)
    features = publish_feature_set(
        spark, data.new_reviews, output, data.lists, labelled=False
    )
    return annotate_feature_set(spark, output, features.record.name, output, 7).read(
        "reviews"
    )


def analyze_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each new review's sentiment and top themes with the two saved models."""
    data = Dataset(spark, sf_dir)
    output = new_scratch_location(spark)
    analysis = analyze_new_reviews(
        spark, *fit_and_save_models(data), data.new_reviews, output
    )
    return analysis.read("reviews")
