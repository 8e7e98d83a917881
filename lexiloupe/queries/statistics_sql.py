"""DuckDB reference SQL for the TF-IDF matrix and term reports."""

from lexiloupe.queries.common_sql import (
    DOCS,
    NEW_DOCS,
    VARIANTS,
    counts,
    matrix,
    union_all,
)

_N_DOCS = "(SELECT count(*) FROM docs)"

MATRIX_PROFILE = union_all(f"""WITH {DOCS}, {matrix("docs", ngram=ngram)}
    SELECT {ngram} AS ngram, n_docs, n_features, n_cells, n_cells / size AS density,
           if(n_cells < size, 0, least_weight) AS min_weight, weight_sum / size AS mean_weight,
           max_weight
    FROM (SELECT *, nullif(n_docs * n_features, 0) AS size
          FROM (SELECT {_N_DOCS} AS n_docs, count(DISTINCT term) AS n_features, count(*) AS n_cells,
                       min(weight) AS least_weight, sum(weight) AS weight_sum,
                       max(weight) AS max_weight
                FROM docs_weights))""" for ngram in (1, 2, 3))

NORM_AUDIT = f"""WITH {DOCS}, {matrix("docs", 1, 1, 1)},
scaled AS (SELECT *, raw / sum(raw) OVER (PARTITION BY review_id) AS share FROM docs_weights),
lengths AS (
    SELECT unnest(['l2', 'l1']) AS norm,
           unnest([coalesce(sqrt(sum(weight * weight)), 0), coalesce(sum(share), 0)]) AS size
    FROM docs LEFT JOIN scaled USING (review_id) GROUP BY review_id)
SELECT norm, count(*) AS n_docs, count(*) FILTER (size = 0) AS n_zero, min(size) AS min_norm,
       max(size) AS max_norm, avg(size) AS mean_norm,
       bool_and(abs(size - 1) <= 1.001e-5) AS all_unit
FROM lengths GROUP BY norm"""

TERM_STATISTICS = f"""WITH {DOCS}, {matrix("docs", ngram=2)}
SELECT term, df, sum(tf)::BIGINT AS total, sum(weight) / {_N_DOCS} AS mean_tfidf
FROM docs_weights GROUP BY term, df"""

TOP_TERMS_COUNT = f"""WITH {DOCS}, {matrix("docs", stop=1, ngram=2)}
SELECT (row_number() OVER (ORDER BY sum(tf) DESC, term))::INT AS rank,
       term, sum(tf)::BIGINT AS total
FROM docs_weights GROUP BY term QUALIFY rank <= 10"""

TOP_TERMS_TFIDF = f"""WITH {DOCS}, {matrix("docs")}
SELECT (row_number() OVER (ORDER BY round(mean_tfidf, 9) DESC, term))::INT AS rank, *
FROM (SELECT term, sum(weight) / {_N_DOCS} AS mean_tfidf FROM docs_weights GROUP BY term)
QUALIFY rank <= 10"""

LABEL_TOP_TERMS = f"""WITH {DOCS}, {matrix("docs", 1, 1, 1)},
sized AS (SELECT review_id, avis, count(*) OVER (PARTITION BY avis) AS size FROM docs),
means AS (
    SELECT term, sum(if(avis = 'positif', weight / size, 0)) AS good,
           sum(if(avis = 'négatif', weight / size, 0)) AS bad
    FROM docs_weights JOIN sized USING (review_id) GROUP BY term)
SELECT avis,
       (row_number() OVER (PARTITION BY avis ORDER BY round(contrast, 9) DESC, term))::INT AS rank,
       term, mean_tfidf, contrast
FROM (SELECT 'positif' AS avis, term, good AS mean_tfidf, good - bad AS contrast FROM means
      UNION ALL SELECT 'négatif', term, bad, bad - good FROM means)
QUALIFY rank <= 20"""

PRODUCT_TOP_TERMS = f"""WITH {DOCS}, {matrix("docs", 1, 1, 1)},
sized AS (
    SELECT review_id, product_id, count(*) OVER (PARTITION BY product_id) AS n_docs
    FROM docs WHERE product_id IS NOT NULL)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY round(mean_tfidf, 9) DESC, term))::INT
           AS rank,
       term, mean_tfidf, n_docs
FROM (SELECT product_id, term, n_docs, sum(weight) / n_docs AS mean_tfidf
      FROM docs_weights JOIN sized USING (review_id) GROUP BY product_id, term, n_docs)
QUALIFY rank <= 5"""

UNSEEN_TERMS = f"""WITH {DOCS}, {NEW_DOCS}, {matrix("docs")}, {counts("new_docs")}
SELECT term, coalesce(t.df, 0) AS df,
       CASE WHEN t.df IS NULL THEN 'unseen' WHEN t.df = 1 THEN 'rare' ELSE 'common' END AS reason,
       count(*) AS n_new_docs, sum(tf)::BIGINT AS n_occurrences
FROM new_docs_counts LEFT JOIN docs_terms t USING (term)
WHERE kept IS NOT TRUE GROUP BY term, t.df"""

PRUNING_SENSITIVITY = f"""WITH {DOCS}, {matrix("docs", ngram=2)}\n""" + union_all(
    f"""SELECT {min_df} AS min_df, {max_df_percent} AS max_df_percent, count(DISTINCT term) AS n_features,
           count(*) AS n_cells, {_N_DOCS} - count(DISTINCT review_id) AS n_zero_docs
    FROM docs_counts JOIN docs_terms USING (term)
    WHERE df >= {min_df} AND 100 * df <= {max_df_percent} * {_N_DOCS}"""
    for min_df in (1, 2, 5, 10)
    for max_df_percent in (50, 80, 100)
)

FEATURE_COUNT_REPORT = union_all(
    f"""WITH {DOCS}, {matrix("docs", lower, stop, lemma, 3)}
    SELECT {lower} = 1 AS lowercase, {stop} = 1 AS stopwords, {lemma} = 1 AS lemmatization,
           count(*) FILTER (term NOT LIKE '% %') AS features_ng1,
           count(*) FILTER (term NOT LIKE '% % %') AS features_ng2, count(*) AS features_ng3
    FROM docs_vocabulary""" for lower, stop, lemma in VARIANTS
)
