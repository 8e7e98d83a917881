"""Test ReviewVectorizer as a Spark ML Pipeline stage."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql.functions import col

from lexiloupe.ml import ReviewVectorizer
from tests import made_up


def test_pipeline_save_load_round_trip(data, output):
    docs_df = data.documents("avis").filter("avis in ('positif', 'négatif')")
    labelled_df = docs_df.withColumn("label", (col("avis") == "positif").cast("double"))
    pipeline_model = Pipeline(stages=[ReviewVectorizer(ngram=2), NaiveBayes()]).fit(
        labelled_df
    )
    pipeline_model.save(output)
    columns = "review_id", "label", "prediction", "features"
    before, after = (
        sorted(model.transform(labelled_df).select(*columns).collect())
        for model in (pipeline_model, PipelineModel.load(output))
    )
    assert before == after and len(before) == docs_df.count()
    assert sum(row.label == row.prediction for row in before) > 0.9 * len(before)


def test_vectorizer_returns_term_counts_when_tfidf_is_disabled(spark):
    docs_df = made_up.documents(spark, "b a b", "b", "a", None)
    vectorizer = ReviewVectorizer(stopwords=False, lemmatization=False, tfidf=False)
    rows = vectorizer.fit(docs_df).transform(docs_df).orderBy("review_id").collect()
    assert [row.features.toArray().tolist() for row in rows] == [
        [1, 2],
        [0, 1],
        [1, 0],
        [0, 0],
    ]


def test_vectorizer_supports_hyperparameter_tuning(spark):
    docs_df = made_up.documents(
        spark, *["bon mais cher", "cher mais bon"] * 8, "autre", "autre"
    )
    labelled_df = docs_df.withColumns(
        {
            "label": docs_df.review_id % 2 * 1.0,
            "fold": (docs_df.review_id / 2 % 2).cast("int"),
        }
    )
    vectorizer = ReviewVectorizer(stopwords=False, lemmatization=False, max_df=1.0)
    cv_model = CrossValidator(
        estimator=Pipeline(stages=[vectorizer, NaiveBayes()]),
        estimatorParamMaps=[{vectorizer.ngram: 1}, {vectorizer.ngram: 2}],
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        foldCol="fold",
    ).fit(labelled_df)
    assert cv_model.bestModel.stages[0].vectorizer.settings.ngram == 2
