"""Queries that train, compare and apply sentiment classifiers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from lexiloupe.columns import ID, LABEL, ColumnNames
from lexiloupe.operators.classifiers import Candidate
from lexiloupe.operators.corpus import split_labelled_docs
from lexiloupe.operators.metrics import alert_metrics, label_metrics
from lexiloupe.operators.sentiment import (
    PENALTY_STRENGTHS,
    Experiment,
    negative_shares,
    rank_configurations,
)
from lexiloupe.plans.labelling import audit_labels, train_label_model
from lexiloupe.plans.sentiment import predict_reviews, train_model, train_on_feature_set
from lexiloupe.plans.sweep import publish_feature_set
from lexiloupe.session import run_concurrently_if_small, create_small_df
from lexiloupe.settings import Settings
from lexiloupe.sources.dataset import Dataset
from lexiloupe.sources.scratch import new_scratch_location, scratch_scope


def build_experiment(data: Dataset) -> Experiment:
    """Split the labelled reviews and clean them with the recommended settings."""
    return Experiment.of(data.documents(LABEL), data.lists)


def save_logistic_model(data: Dataset) -> str:
    """Fit and save an L2-regularised logistic regression model, and return its location."""
    location = new_scratch_location(data.spark)
    with scratch_scope(data.spark):
        build_experiment(data).linear().save(location)
    return location


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each labelled review to the test set or a training fold."""
    docs = Dataset(spark, sf_dir).documents(LABEL)
    return split_labelled_docs(docs).select(ID, LABEL, "split", "fold")


def logistic_l2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set with L2-regularised logistic regression."""
    experiment = build_experiment(Dataset(spark, sf_dir))
    return experiment.linear().predict_cleaned(experiment.test).drop("margin")


def logistic_l1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's coefficient under an L1 penalty, which zeroes out uninformative terms."""
    return (
        build_experiment(Dataset(spark, sf_dir))
        .linear(Candidate("l1", 0.0001))
        .coefficients()
    )


def logistic_elastic_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each term's coefficient at three decreasing elastic-net penalty strengths."""
    candidates = [Candidate("elastic_net", strength) for strength in PENALTY_STRENGTHS]
    models = build_experiment(Dataset(spark, sf_dir)).linear_path(candidates)
    coefficient_dfs = (
        model.coefficients().select(
            lit(step).alias("step"), lit(strength).alias("strength"), "*"
        )
        for step, (strength, model) in enumerate(zip(PENALTY_STRENGTHS, models), 1)
    )
    return reduce(DataFrame.union, coefficient_dfs)


def naive_bayes_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set with multinomial naive Bayes."""
    experiment = build_experiment(Dataset(spark, sf_dir))
    return experiment.naive_bayes().predict_cleaned(experiment.test).drop("margin")


def linear_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set with a linear support vector classifier."""
    experiment = build_experiment(Dataset(spark, sf_dir))
    return (
        experiment.fit("linear_svm")
        .predict_cleaned(experiment.test)
        .drop("probability")
    )


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test-set confusion counts, precision, recall, F1 and accuracy for naive Bayes."""
    return label_metrics(naive_bayes_sentiment(spark, sf_dir))


def classifier_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the three classifiers and a majority-class baseline by macro F1 on the same test set."""
    experiment = build_experiment(Dataset(spark, sf_dir))
    metrics = experiment.compare_classifiers()
    n_test = experiment.test.count()
    ranked_names = sorted(metrics, key=lambda name: (-metrics[name].macro_f1, name))
    return create_small_df(
        spark,
        (
            (name, n_test, *metrics[name], rank)
            for rank, name in enumerate(ranked_names, 1)
        ),
        "model string, n_test bigint, accuracy double, macro_f1 double, rank int",
    )


def config_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the 24 preprocessing configurations by naive Bayes macro F1."""
    data = Dataset(spark, sf_dir)
    ranked = enumerate(rank_configurations(data.documents(LABEL), data.lists), 1)
    return create_small_df(
        spark,
        (
            (trial.settings.name, trial.n_features, *trial.quality, rank)
            for rank, trial in ranked
        ),
        "config string, n_features bigint, accuracy double, macro_f1 double, rank int",
    )


def model_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cross-validation metrics for nine candidates. The best is refitted and saved."""
    data = Dataset(spark, sf_dir)
    location = new_scratch_location(spark)
    trials = train_model(spark, data.reviews, location, data.lists).read("validation")
    return trials.select(
        "penalty",
        array_position(lit(list(PENALTY_STRENGTHS)), col("strength"))
        .cast("int")
        .alias("step"),
        "strength",
        col("macro_f1").alias("mean_f1"),
        col("accuracy").alias("mean_accuracy"),
        "best",
    )


def train_sentiment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full training job and return the test predictions saved with the tuned model."""
    data = Dataset(spark, sf_dir)
    return train_model(
        spark, data.reviews, new_scratch_location(spark), data.lists
    ).read("predictions")


def train_from_feature_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the test set with three classifiers trained on the same published feature set."""
    data = Dataset(spark, sf_dir)
    features = new_scratch_location(spark)
    settings = Settings(ngram=2)
    publish_feature_set(spark, data.reviews, features, data.lists, settings)
    model_types = {
        "logistic_l2": "logistic",
        "naive_bayes_sentiment": "naive_bayes",
        "linear_svm": "linear_svm",
    }

    def train_and_predict(model: str) -> DataFrame:
        location = new_scratch_location(spark)
        result = train_on_feature_set(
            spark, features, settings.name, model_types[model], location
        )
        return result.read("predictions").select(lit(model).alias("model"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently_if_small(
            data.table("reviews"), train_and_predict, model_types
        ),
    )


def train_any_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each delivery review's reason (`motif`) with a model trained on staff labels."""
    data = Dataset(spark, sf_dir)
    column_names = ColumnNames(label="motif")
    reviews = data.location("delivery_reviews")
    location = new_scratch_location(spark)
    return train_label_model(spark, reviews, location, data.lists, column_names).read(
        "predictions"
    )


def label_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each manual label for typos, conflicting duplicates and classifier disagreement."""
    data = Dataset(spark, sf_dir)
    return audit_labels(
        spark, data.reviews, new_scratch_location(spark), data.lists
    ).read("verdicts")


def predict_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the new reviews with a saved model and read the predictions back from CSV."""
    data = Dataset(spark, sf_dir)
    model_location = save_logistic_model(data)
    output = new_scratch_location(spark)
    return predict_reviews(spark, model_location, data.new_reviews, output).read(
        "predictions"
    )


def prediction_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three terms that contribute most to each new review's naive Bayes prediction."""
    data = Dataset(spark, sf_dir)
    return build_experiment(data).naive_bayes().reasons(data.new_documents())


def alert_thresholds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute negative-class test precision and recall at nine probability thresholds."""
    return alert_metrics(naive_bayes_sentiment(spark, sf_dir), range(10, 100, 10))


def product_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each product's share of negative reviews, imputing missing labels by naive Bayes."""
    data = Dataset(spark, sf_dir)
    model = build_experiment(data).naive_bayes()
    return negative_shares(data.documents("product_id", LABEL), "product_id", model)
