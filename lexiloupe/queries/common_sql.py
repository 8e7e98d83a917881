"""DuckDB SQL fragments shared by the `*_sql` modules.

They reimplement the logic in a second engine, favouring clarity over performance, and share
no expressions with the Spark code.
"""

SPACE = r"\x09-\x0D\x1C-\x1F\x{85}\p{Z}"
MERGED_TEXT = (
    f"regexp_replace(concat(titre, ' ', corps), '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"
)

DOCS = f"""docs AS (
    SELECT * FROM (SELECT review_id, product_id, avis, {MERGED_TEXT} AS text FROM reviews)
    WHERE text <> '')"""

NEW_DOCS = f"""edits AS (
    SELECT review_id, revision, product_id, {MERGED_TEXT} AS text FROM new_reviews
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY revision DESC) = 1),
new_docs AS (SELECT * FROM edits WHERE text <> '')"""

UPSERTED_DOCS = """upserted AS (
    SELECT review_id, product_id, text, avis, 'kept' AS origin
    FROM docs ANTI JOIN edits USING (review_id)
    UNION ALL
    SELECT n.review_id, n.product_id, n.text, r.avis, if(r.review_id IS NULL, 'inserted', 'updated')
    FROM new_docs n LEFT JOIN reviews r ON n.review_id = r.review_id)"""

SPLIT_DOCS = """labelled AS (
    SELECT *, (strpos('0123456789abcdef', md5(text)[1]) - 1) // 4 AS quarter
    FROM docs WHERE avis IN ('positif', 'négatif')),
train AS (SELECT * FROM labelled WHERE quarter > 0),
test AS (SELECT * FROM labelled WHERE quarter = 0)"""

GRID = """grid AS (
    SELECT format('config_L{}_S{}_LEM{}_NG{}', l, s, lem, n) AS config, (i + 1)::INT AS position,
           l = 1 AS lowercase, s = 1 AS stopwords, lem = 1 AS lemmatization, n::INT AS ngram
    FROM (SELECT i, 1 - i // 12 AS l, 1 - i // 6 % 2 AS s, 1 - i // 3 % 2 AS lem, i % 3 + 1 AS n
          FROM range(24) AS t(i)))"""

# The eight cleaning variants as (lowercase, stop words, lemmatisation) flags, in grid order.
VARIANTS = [
    (lower, stop, lemma) for lower in (1, 0) for stop in (1, 0) for lemma in (1, 0)
]


def whitespace_tokens(text: str) -> str:
    """Return a SQL expression that splits `text` on whitespace."""
    return f"regexp_extract_all({text}, '[^{SPACE}]+')"


def words(text: str) -> str:
    """Return a SQL expression that extracts the word tokens from `text`."""
    return rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}_]+')"


def non_stop_word_tokens(text: str) -> str:
    """Return a SQL expression that tokenises `text`, dropping stop words and 1-character tokens.

    Requires the `stops` column added by `with_stop_list`.
    """
    return f"list_filter({whitespace_tokens(text)}, lambda p: length(p) > 1 AND NOT list_contains(stops, p))"


def with_stop_list(source: str) -> str:
    """Return a subquery that adds the French stop words to `source` as the `stops` column."""
    stop_words_sql = "SELECT list(word) FROM stop_words WHERE lang = 'french'"
    return f"(SELECT *, ({stop_words_sql}) AS stops FROM {source})"


def lemmatized(source: str) -> str:
    """Return a subquery that lemmatises the `text` column of `source`."""
    tokens = rf"""list_filter(regexp_extract_all(text, '[\p{{L}}\p{{N}}_]+[''’]?|[^{SPACE}]'),
                              lambda t: NOT regexp_full_match(t, '\p{{P}}+'))"""
    return f"""(
        SELECT review_id, coalesce(string_agg(coalesce(lemma, token), ' ' ORDER BY i), '') AS text,
               count(token)::INT AS n_tokens, count(lemma)::INT AS n_found
        FROM {source}
        LEFT JOIN (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i
                   FROM (SELECT review_id, {tokens} AS tokens FROM {source})) USING (review_id)
        LEFT JOIN lemma_lexicon ON token = form
        GROUP BY review_id)"""


def counts(
    source: str, lower: int = 1, stop: int = 0, lemma: int = 0, ngram: int = 1
) -> str:
    """Return the `<source>_filtered`, `<source>_cleaned` and `<source>_counts` CTEs."""
    text = "lower(text)" if lower else "text"
    filtered = f"{source}_filtered"
    if stop:
        text = f"coalesce(array_to_string({non_stop_word_tokens(text)}, ' '), '')"
    ngrams = "list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i+n-1], ' '))"
    return f"""{filtered} AS (
        SELECT review_id, {text} AS text FROM {with_stop_list(source) if stop else source}),
    {source}_cleaned AS (SELECT * FROM {lemmatized(filtered) if lemma else filtered}),
    {source}_counts AS (
        SELECT review_id, term, n::INT AS n, count(*) AS tf
        FROM (SELECT review_id, n, unnest({ngrams}) AS term
              FROM (SELECT review_id, {words("text")} AS w, unnest(range(1, {ngram + 1})) AS n
                    FROM {source}_cleaned))
        GROUP BY ALL)"""


def weights(source: str, vocab_source: str) -> str:
    """Return the `<source>_weights` TF-IDF CTE, using the vocabulary fitted on `vocab_source`."""
    return f"""{source}_weights AS (
        SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
        FROM (SELECT *, (1 + ln(tf)) * idf AS raw
              FROM {source}_counts JOIN {vocab_source}_vocabulary USING (term)))"""


def matrix(
    source: str, lower: int = 1, stop: int = 0, lemma: int = 0, ngram: int = 1
) -> str:
    """Return the `_counts`, unpruned `_terms`, `_vocabulary` and `_weights` CTEs for `source`."""
    n_docs = f"(SELECT count(*) FROM {source})"
    return f"""{counts(source, lower, stop, lemma, ngram)},
    {source}_terms AS (
        SELECT term, count(*) AS df, 1 + ln((1 + {n_docs}) / (1 + count(*))) AS idf,
               count(*) BETWEEN 2 AND 0.8 * {n_docs} AS kept
        FROM {source}_counts GROUP BY term),
    {source}_vocabulary AS (
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, df, idf
        FROM {source}_terms WHERE kept),
    {weights(source, source)}"""


def naive_bayes(source: str, *options) -> str:
    """Return CTEs that fit naive Bayes on `train` and score `source` as `predictions`."""
    return f"""{matrix("train", *options)}, {counts(source, *options)}, {weights(source, "train")},
    likelihoods AS (
        SELECT term, ln(good / sum(good) OVER ()) AS good, ln(bad / sum(bad) OVER ()) AS bad
        FROM (SELECT term, 1 + sum(if(avis = 'positif', weight, 0)) AS good,
                     1 + sum(if(avis = 'négatif', weight, 0)) AS bad
              FROM train_weights JOIN train USING (review_id) GROUP BY term)),
    scores AS (
        SELECT review_id,
               (SELECT ln(avg((avis = 'positif')::INT)) FROM train)
                   + coalesce(sum(weight * good), 0) AS for_good,
               (SELECT ln(avg((avis = 'négatif')::INT)) FROM train)
                   + coalesce(sum(weight * bad), 0) AS for_bad
        FROM {source} LEFT JOIN {source}_weights USING (review_id)
        LEFT JOIN likelihoods USING (term)
        GROUP BY review_id),
    predictions AS (
        SELECT *, 1 / (1 + exp(for_bad - for_good)) AS probability,
               if(for_good > for_bad, 'positif', 'négatif') AS predicted
        FROM {source} JOIN scores USING (review_id))"""


def union_all(selects) -> str:
    """Combine the SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
