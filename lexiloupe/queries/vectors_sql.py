"""DuckDB SQL equivalents of the vocabulary and document-term matrix queries."""

from lexiloupe.queries.common_sql import (
    DOCS,
    NEW_DOCS,
    SPACE,
    UPSERTED_DOCS,
    counts,
    matrix,
    weights,
)

NGRAM_COUNTS = (
    f"""WITH {DOCS}, {counts("docs", lower=0, ngram=3)} SELECT * FROM docs_counts"""
)

DOCUMENT_FREQUENCY_PRUNING = f"""WITH {DOCS}, {matrix("docs", ngram=2)}
SELECT term, df, CASE WHEN df < 2 THEN 'rare' WHEN kept THEN 'kept' ELSE 'common' END AS verdict
FROM docs_terms"""

VOCABULARY_IDF = (
    f"""WITH {DOCS}, {matrix("docs", stop=1, ngram=3)} SELECT * FROM docs_vocabulary"""
)

BAG_OF_WORDS = f"""WITH {DOCS}, {matrix("docs", stop=1, ngram=2)}
SELECT review_id, term, term_id, tf FROM docs_weights"""

TFIDF_WEIGHTS = f"""WITH {DOCS}, {matrix("docs")}
SELECT review_id, term, tf, 1 + ln(tf) AS sublinear_tf, idf, weight FROM docs_weights"""

NORMALIZE_VECTORS = f"""WITH {DOCS}, {matrix("docs")}
SELECT review_id, term, weight AS weight_l2,
       raw / sum(raw) OVER (PARTITION BY review_id) AS weight_l1,
       raw / max(raw) OVER (PARTITION BY review_id) AS weight_max
FROM docs_weights"""

HEAD_SAMPLE_VECTORIZE = f"""WITH {DOCS}, head AS (SELECT * FROM docs ORDER BY review_id LIMIT 100),
{matrix("head", 1, 1, 1)}
SELECT review_id, term, term_id, weight FROM head_weights"""

TRANSFORM_UNSEEN = f"""WITH {DOCS}, {NEW_DOCS}, {matrix("docs", 1, 1, 1)},
{counts("new_docs", 1, 1, 1)}, {weights("new_docs", "docs")}
SELECT review_id, term, term_id, tf, weight FROM new_docs_weights"""

TFIDF_PER_LANGUAGE = f"""WITH docs AS (
    SELECT doc_id AS review_id, coalesce(lang, 'unknown') AS language, text,
           count(*) OVER (PARTITION BY coalesce(lang, 'unknown')) AS n_docs
    FROM documents WHERE regexp_matches(text, '[^{SPACE}]')),
{counts("docs")},
cells AS (
    SELECT review_id, language, n_docs, term, tf, count(*) OVER (PARTITION BY language, term) AS df
    FROM docs_counts JOIN docs USING (review_id)),
kept AS (
    SELECT *, (1 + ln(tf)) * (1 + ln((1 + n_docs) / (1 + df))) AS raw
    FROM cells WHERE df BETWEEN 2 AND 0.8 * n_docs)
SELECT review_id AS doc_id, language AS lang, term,
       dense_rank() OVER (PARTITION BY language ORDER BY term) - 1 AS term_id,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM kept"""

VOCABULARY_MERGE = f"""WITH {DOCS}, {NEW_DOCS}, {UPSERTED_DOCS},
{matrix("docs", ngram=2)}, {matrix("upserted", ngram=2)}
SELECT term, coalesce(o.df, 0) AS old_df, coalesce(n.df, 0) AS new_df,
       CASE WHEN o.kept AND n.kept THEN 'stayed' WHEN n.kept THEN 'entered'
            ELSE 'left' END AS change,
       if(n.kept, n.idf, NULL) AS idf
FROM docs_terms o FULL JOIN upserted_terms n USING (term) WHERE o.kept OR n.kept"""
