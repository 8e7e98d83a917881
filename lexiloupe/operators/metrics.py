"""Classification metrics comparing `predicted` to the true labels. Undefined ratios are 0."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
)

from lexiloupe.columns import LABEL, NEGATIVE, SENTIMENTS
from lexiloupe.functions.weights import safe_divide


class ModelQuality(NamedTuple):
    """Accuracy and macro-averaged F1 over the two labels."""

    accuracy: float = 0.0
    macro_f1: float = 0.0


def label_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one-vs-rest confusion counts, precision, recall, F1 and accuracy per sentiment."""

    def confusion_counts(label: str) -> Column:
        actual = col(LABEL) == label
        predicted = col("predicted") == label
        return struct(
            lit(label).alias(LABEL),
            count_if(actual & predicted).alias("tp"),
            count_if(~actual & predicted).alias("fp"),
            count_if(actual & ~predicted).alias("fn"),
            count_if(~actual & ~predicted).alias("tn"),
        )

    counts_df = predictions.groupBy(*by).agg(
        inline(array(*map(confusion_counts, SENTIMENTS)))
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return counts_df.withColumns(
        {**_precision_recall_f1(), "accuracy": safe_divide(tp + tn, tp + fp + fn + tn)}
    )


def class_metrics(predictions: DataFrame) -> DataFrame:
    """Like `label_metrics`, but for every true or predicted `label`, and with overall accuracy."""
    is_correct = col("label") == col("predicted")
    accuracy = predictions.agg(safe_divide(count_if(is_correct), count("*"))).first()[0]
    exploded_df = predictions.select(
        posexplode(array("label", "predicted")), is_correct.alias("right")
    )
    correct = col("right")
    is_prediction = col("pos") == 1
    counts_df = exploded_df.groupBy(col("col").alias("label")).agg(
        count_if(correct & is_prediction).alias("tp"),
        count_if(~correct & is_prediction).alias("fp"),
        count_if(~correct & ~is_prediction).alias("fn"),
    )
    return counts_df.withColumns({**_precision_recall_f1(), "accuracy": lit(accuracy)})


def _precision_recall_f1() -> dict[str, Column]:
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def alert_metrics(predictions: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute precision and recall for negative reviews at each threshold in `percents`.

    A review is flagged when its `probability` is below the threshold.
    """
    is_negative = col(LABEL) == NEGATIVE

    def metrics_at_threshold(percent: int) -> Column:
        is_flagged = col("probability") < percent / 100
        tp = count_if(is_flagged & is_negative)
        return struct(
            lit(percent).alias("below_percent"),
            count_if(is_flagged).alias("n_flagged"),
            safe_divide(tp, count_if(is_flagged)).alias("precision"),
            safe_divide(tp, count_if(is_negative)).alias("recall"),
        )

    return predictions.agg(inline(array(*map(metrics_at_threshold, percents))))


def evaluate_models(predictions: DataFrame) -> dict[str, ModelQuality]:
    """Collect accuracy and macro F1 for a small set of models. Models with no predictions score 0."""
    summary_df = (
        label_metrics(predictions, ["model"]).groupBy("model").avg("accuracy", "f1")
    )
    return defaultdict(
        ModelQuality,
        {name: ModelQuality(*metrics) for name, *metrics in summary_df.collect()},
    )
