"""DuckDB reference SQL for the train/test split and naive Bayes queries."""

from lexiloupe.queries.common_sql import (
    DOCS,
    GRID,
    NEW_DOCS,
    SPLIT_DOCS,
    VARIANTS,
    naive_bayes,
    union_all,
)

_CONFUSION = union_all(f"""SELECT '{label}' AS avis,
           count(*) FILTER (p.avis = '{label}' AND predicted = '{label}') AS tp,
           count(*) FILTER (p.avis <> '{label}' AND predicted = '{label}') AS fp,
           count(*) FILTER (p.avis = '{label}' AND predicted <> '{label}') AS fn,
           count(*) FILTER (p.avis <> '{label}' AND predicted <> '{label}') AS tn
    FROM predictions p""" for label in ("positif", "négatif"))

_METRICS = f"""metrics AS (
    SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
           (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy
    FROM ({_CONFUSION}))"""

TRAIN_TEST_SPLIT = f"""WITH {DOCS}, {SPLIT_DOCS}
SELECT review_id, avis, if(quarter = 0, 'test', 'train') AS split, nullif(quarter, 0)::INT AS fold
FROM labelled"""

NAIVE_BAYES_SENTIMENT = f"""WITH {DOCS}, {SPLIT_DOCS}, {naive_bayes("test", 1, 1, 1)}
SELECT review_id, avis, probability, predicted FROM predictions"""

CLASSIFICATION_METRICS = f"""WITH {DOCS}, {SPLIT_DOCS}, {naive_bayes("test", 1, 1, 1)}, {_METRICS}
SELECT * FROM metrics"""

_SEPARATE_FITS = union_all(
    f"""WITH {naive_bayes("test", lower, stop, lemma, ngram)}, {_METRICS}
    SELECT 'config_L{lower}_S{stop}_LEM{lemma}_NG{ngram}' AS config,
           (SELECT count(*) FROM train_vocabulary) AS n_features,
           max(accuracy) AS accuracy, avg(f1) AS macro_f1
    FROM metrics""" for lower, stop, lemma in VARIANTS for ngram in (1, 2, 3)
)

CONFIG_SELECTION = f"""WITH {DOCS}, {SPLIT_DOCS}, {GRID}
SELECT config, n_features, accuracy, macro_f1,
       (row_number() OVER (ORDER BY round(macro_f1, 9) DESC, position))::INT AS rank
FROM grid JOIN ({_SEPARATE_FITS}) USING (config)"""

PREDICTION_REASONS = f"""WITH {DOCS}, {NEW_DOCS}, {SPLIT_DOCS}, {naive_bayes("new_docs", 1, 1, 1)}
SELECT review_id, (row_number() OVER strongest)::INT AS rank, term, contribution
FROM (SELECT review_id, term, weight * (good - bad) AS contribution
      FROM new_docs_weights JOIN likelihoods USING (term))
WINDOW strongest AS (PARTITION BY review_id ORDER BY round(abs(contribution), 9) DESC, term)
QUALIFY rank <= 3"""

ALERT_THRESHOLDS = f"""
SELECT below_percent::INT AS below_percent, count(*) FILTER (flagged) AS n_flagged,
       count(*) FILTER (flagged AND negative) / greatest(count(*) FILTER (flagged), 1) AS precision,
       count(*) FILTER (flagged AND negative) / greatest(count(*) FILTER (negative), 1) AS recall
FROM (SELECT *, probability < below_percent / 100 AS flagged, avis = 'négatif' AS negative
      FROM (SELECT *, unnest(range(10, 100, 10)) AS below_percent FROM ({NAIVE_BAYES_SENTIMENT})))
GROUP BY 1"""

PRODUCT_SENTIMENT = f"""WITH {DOCS}, {SPLIT_DOCS},
unlabelled AS (SELECT * FROM docs ANTI JOIN labelled USING (review_id)),
{naive_bayes("unlabelled", 1, 1, 1)}
SELECT product_id, count(*) AS n_docs, count(*) FILTER (guessed) AS n_predicted,
       count(*) FILTER (sentiment = 'négatif') AS n_negative,
       avg((sentiment = 'négatif')::INT) AS negative_share
FROM (SELECT product_id, avis AS sentiment, false AS guessed FROM labelled
      UNION ALL SELECT product_id, predicted, true FROM predictions)
WHERE product_id IS NOT NULL GROUP BY product_id"""
