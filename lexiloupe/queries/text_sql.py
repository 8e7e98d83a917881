"""DuckDB reference SQL for the text loading and cleaning queries."""

from lexiloupe.queries.common_sql import (
    DOCS,
    MERGED_TEXT,
    NEW_DOCS,
    UPSERTED_DOCS,
    non_stop_word_tokens,
    counts,
    lemmatized,
    whitespace_tokens,
    with_stop_list,
    words,
)

LOAD_COUNTS = f"""
SELECT count(*) AS n_read, count(*) FILTER (text = '') AS n_dropped,
       count(*) FILTER (text <> '') AS n_kept
FROM (SELECT {MERGED_TEXT} AS text FROM reviews)"""

LABEL_DISTRIBUTION = f"""WITH {DOCS}
SELECT avis, count(*) AS n_docs, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, avis))::INT AS rank
FROM docs WHERE avis IS NOT NULL GROUP BY avis"""

MERGE_REVIEW_TEXT = f"""WITH {DOCS}
SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS ordinal, text, avis FROM docs"""

LOWERCASE_TEXT = f"""WITH {DOCS}
SELECT review_id, lower(docs.text) AS text, lower(docs.text) <> docs.text AS changed FROM docs"""

STOPWORD_REMOVAL = f"""WITH {DOCS}
SELECT review_id, coalesce(array_to_string(kept, ' '), '') AS text,
       len(found)::INT AS n_before, len(kept)::INT AS n_after
FROM (SELECT review_id, {whitespace_tokens("text")} AS found, {non_stop_word_tokens("text")} AS kept
      FROM {with_stop_list("docs")})"""

LEMMATIZE_TEXT = f"""WITH {DOCS} SELECT * FROM {lemmatized("docs")}"""

TOKENIZE_REVIEWS = f"""WITH {DOCS}
SELECT review_id, kind, (generate_subscripts(tokens, 1) - 1)::INT AS position,
       unnest(tokens) AS token
FROM (SELECT review_id, 'piece' AS kind, {whitespace_tokens("text")} AS tokens FROM docs
      UNION ALL SELECT review_id, 'word', {words("text")} FROM docs)"""

EXPORT_CLEAN_CORPUS = f"""WITH {DOCS}, {counts("docs", 1, 1, 1)}
SELECT review_id, d.text AS texte_complet, lower(d.text) AS texte_lowercased,
       f.text AS texte_no_stopwords, c.text AS texte_lemmatized, nullif(avis, '') AS avis
FROM docs d JOIN docs_filtered f USING (review_id) JOIN docs_cleaned c USING (review_id)"""

STAGE_PREVIEW = f"""
SELECT unnest(['load', 'lowercase', 'stopwords', 'lemmatization']) AS stage, review_id,
       unnest([NULL, texte_complet[:80], texte_lowercased[:80], texte_no_stopwords[:80]])
           AS text_before,
       unnest([texte_complet[:200], texte_lowercased[:80], texte_no_stopwords[:80],
               texte_lemmatized[:80]]) AS text_after
FROM ({EXPORT_CLEAN_CORPUS} ORDER BY review_id LIMIT 1)"""

WORD_COUNT_STATS = f"""WITH {DOCS}
SELECT true AS lowercase, count(*) AS n_docs, avg(len({whitespace_tokens("lower(text)")})) AS mean_before,
       avg(len({non_stop_word_tokens("lower(text)")})) AS mean_after
FROM {with_stop_list("docs")}
UNION ALL
SELECT false, count(*), avg(len({whitespace_tokens("text")})), avg(len({non_stop_word_tokens("text")}))
FROM {with_stop_list("docs")}"""

LEXICON_GAPS = rf"""WITH {DOCS}, {counts("docs", 1, 1)}
SELECT form, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_docs
FROM (SELECT review_id, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]+[''’]?')) AS form
      FROM docs_filtered) ANTI JOIN lemma_lexicon USING (form)
WHERE regexp_matches(form, '\p{{L}}') GROUP BY form"""

CORPUS_UPSERT = f"""WITH {DOCS}, {NEW_DOCS}, {UPSERTED_DOCS} SELECT * FROM upserted"""
