"""DuckDB reference SQL for the feature-set jobs. Each feature set is computed independently."""

from lexiloupe.queries.common_sql import (
    DOCS,
    GRID,
    NEW_DOCS,
    UPSERTED_DOCS,
    VARIANTS,
    matrix,
    union_all,
)

_MATRIX_STATS = (
    "count(DISTINCT term) AS n_features, count(*) AS n_cells, sum(weight) AS weight_sum"
)

VECTORIZE_CONFIG = f"""WITH {DOCS}, {matrix("docs", 1, 1, 1)}
SELECT review_id, term, term_id, weight FROM docs_weights"""

_SEPARATE_RUNS = union_all(
    f"""WITH {matrix("docs", lower, stop, lemma, ngram)}
    SELECT 'config_L{lower}_S{stop}_LEM{lemma}_NG{ngram}' AS config,
           (SELECT count(*) FROM docs) AS n_docs, {_MATRIX_STATS}
    FROM docs_weights HAVING count(*) > 0"""
    for lower, stop, lemma in VARIANTS
    for ngram in (1, 2, 3)
)

CONFIG_SWEEP = f"WITH {DOCS}, {GRID} SELECT * FROM grid LEFT JOIN ({_SEPARATE_RUNS}) USING (config)"

FEATURE_SET_READ = f"""WITH {DOCS}, {matrix("docs", 1, 1, 1)}
SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS ordinal, avis,
       (SELECT count(*) FROM docs_vocabulary) AS n_features,
       coalesce(ids, []) AS term_ids, coalesce(cells, []) AS weights
FROM docs LEFT JOIN (
    SELECT review_id, list(term_id ORDER BY term_id) AS ids, list(weight ORDER BY term_id) AS cells
    FROM docs_weights GROUP BY review_id) USING (review_id)"""

FEATURE_SET_REFRESH = f"""WITH {DOCS}, {NEW_DOCS}, {UPSERTED_DOCS},
{matrix("docs")}, {matrix("upserted")},
differences AS (
    SELECT 1 FROM docs d FULL JOIN upserted u USING (review_id)
    WHERE d.text IS DISTINCT FROM u.text),
original AS (SELECT (SELECT count(*) FROM docs) AS n_docs, {_MATRIX_STATS} FROM docs_weights)
SELECT 1 AS run, 'built' AS action, * FROM original
UNION ALL SELECT 2, 'skipped', * FROM original
UNION ALL
SELECT 3, if(EXISTS (FROM differences), 'rebuilt', 'skipped'), (SELECT count(*) FROM upserted),
       {_MATRIX_STATS}
FROM upserted_weights"""
