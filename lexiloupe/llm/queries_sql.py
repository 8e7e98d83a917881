"""Simple DuckDB reference queries for the parts of the predefined reports expressible in SQL."""

import string

from lexiloupe.llm.recipe import TOP_PHRASES, URL_RULES


def _lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_TEXT = "coalesce(text, '')"
_WORDS = rf"regexp_extract_all({_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_DOCUMENT_WORDS = f"docs AS (SELECT doc_id, {_WORDS} AS w FROM documents)"

BENCHMARK_CONTAMINATION = f"""
WITH {_DOCUMENT_WORDS},
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS n,
           unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))])
               AS phrase
    FROM items WHERE len(w) > 0),
stretches AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)])
               AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
    FROM stretches JOIN windows USING (n, phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, {_lower("parts.host")} AS host, parts.path AS path
    FROM (SELECT page_id,
                 regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path'])
                     AS parts
          FROM pages))
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""

# Covers only the license report columns that depend solely on the three literal phrases.
COMMON_LICENSE_NOTICES = f"""
WITH {_DOCUMENT_WORDS},
phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(w)) IF w[i + 1:i + len(phrase)] = phrase]) AS start
    FROM docs, phrases)
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(
               unnest(regexp_split_to_array({_lower(_TEXT)}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+')
               AS w
    FROM documents),
occurrences AS (
    SELECT lang, k,
           unnest([array_to_string(w[i:i + k - 1], ' ') FOR i IN range(1, len(w) - k + 2)])
               AS phrase
    FROM pieces, range(1, 6) lengths(k)),
f AS (SELECT lang, k, phrase, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
cuts AS (
    SELECT lang, phrase, a, string_split(phrase, ' ') AS w, unnest(range(1, k)) AS cut
    FROM f
    WHERE NOT EXISTS (
        FROM f longer
        WHERE longer.lang = f.lang AND longer.k > f.k AND longer.a >= f.a
          AND contains(' ' || longer.phrase || ' ', ' ' || f.phrase || ' '))),
scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, tail.a AS r, n,
           (1000::HUGEINT * c.a * n // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN f head ON head.lang = c.lang AND head.phrase = array_to_string(w[:cut], ' ')
    JOIN f tail ON tail.lang = c.lang AND tail.phrase = array_to_string(w[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= {TOP_PHRASES}"""
