"""Allow or block pages by URL, using rule tables of any size.

Each URL is expanded into the lookup expressions a rule could match: every host suffix combined
with every path prefix. These are first joined to the rules on a four-byte SHA-256 prefix, which
keeps the table small enough to broadcast even with millions of rules. Only the remaining
candidates are joined on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.rows import drop_rows_by_key
from lexiloupe.llm.text import ascii_lower, null_to_empty
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.session import nested_literal
from lexiloupe.sources.scratch import materialize_summary

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_STRIP_PATTERN = r"(?s)\A.*@|\.?(?::[0-9]*)?\z"
_PREFIX_HEX_DIGITS = 8


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) using `rules` (host, path, verdict).

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The
    longest rule takes precedence; ties go to the longer host, then to the blocking rule. With
    `canonical`, the user info, port and trailing dot are stripped from the host, and an empty path
    becomes `/`.

    Returns `page_id`, `url`, `host`, `path`, `rule` (null if none matches) and `verdict` (the
    rule's, else `default`). A URL that is null or lacks `://` has an empty host and path and
    matches no rule. Duplicate pages each get a row. Rules without a host are ignored, a null rule
    path matches every path, and a verdict other than allow or block raises `InvalidSettings`. No
    other columns are read or returned, and empty input produces no rows.
    """
    require_columns(pages, "page_id", "url")
    if default not in (ALLOW, BLOCK):
        raise InvalidSettings(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    host = ascii_lower(regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, 2)
    if canonical:
        host = regexp_replace(host, _HOST_STRIP_PATTERN, "")
        path = when((path == "") & (host != ""), "/").otherwise(path)
    parsed_urls = pages.select(_page_key(), host.alias("host"), path.alias("path"))
    return parsed_urls.join(
        _best_matching_rules(parsed_urls, _build_rule_index(rules)).hint("merge"),
        "key",
        "left",
    ).select(
        "key.*",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, unchanged."""
    blocked = classify_urls(pages, rules, default, canonical).filter(
        col("verdict") == BLOCK
    )
    return drop_rows_by_key(pages, _page_key(), blocked.select(_page_key()))


def _page_key() -> Column:
    return struct("page_id", "url").alias("key")


def _with_digest(df: DataFrame) -> DataFrame:
    """Add the `digest` of host and path, joined by a separator neither contains, and its `prefix`."""
    hashed = df.withColumn("digest", sha2(concat_ws("?", "host", "path"), 256))
    prefix = conv(substring("digest", 1, _PREFIX_HEX_DIGITS), 16, 10).cast("long")
    return hashed.withColumns({"prefix": prefix, "digest": unhex("digest")})


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return one row per distinct host and path, with its digest and its strictest verdict."""
    require_columns(rules, "host", "path", "verdict")
    rules_with_host = rules.filter(col("host") != "")
    if invalid_rule := rules_with_host.filter(
        ~null_to_empty("verdict").isin(ALLOW, BLOCK)
    ).first():
        raise InvalidSettings(
            f"a rule's verdict must be {ALLOW} or {BLOCK}: {invalid_rule}"
        )
    grouped = rules_with_host.groupBy(
        ascii_lower("host").alias("host"), null_to_empty("path").alias("path")
    )
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return materialize_summary(_with_digest(grouped.agg(verdict.alias("verdict"))))


def _lookup_expressions(parsed_urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Explode each URL into host suffix and path prefix pairs, only at lengths some rule could match."""
    n_labels = size(split("host", r"\."))
    path_length = F.length("path")
    is_directory = col("path").endswith("/")
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    rule_lengths = rule_index.agg(
        collect_set(n_labels),
        collect_set(when(is_directory, path_length)),
        collect_set(when(~is_directory, path_length)),
    ).first()
    label_counts, directory_lengths, other_lengths = (
        nested_literal(values, "array<int>") for values in rule_lengths
    )
    prefix_lengths = array_union(
        F.filter(directory_lengths, lambda length: substring("path", length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= path_length),
    )
    host_suffixes = transform(
        F.filter(label_counts, lambda count: count <= n_labels),
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    path_prefixes = transform(
        prefix_lengths, lambda length: substring("path", 1, length)
    )
    return parsed_urls.withColumn("host", explode(host_suffixes)).withColumn(
        "path", explode(path_prefixes)
    )


def _best_matching_rules(parsed_urls: DataFrame, rule_index: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each page `key` with a match."""
    expressions = _with_digest(_lookup_expressions(parsed_urls, rule_index)).select(
        "key", "prefix", "digest"
    )
    candidates = LookupTable.measure(
        rule_index.select("prefix").distinct(), "prefix"
    ).join(expressions)
    matches = LookupTable.measure(rule_index.drop("prefix"), "digest").join(candidates)
    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"))
    best_match = max_by(struct(rule.alias("rule"), "verdict"), precedence)
    return (
        matches.groupBy("key").agg(best_match.alias("winner")).select("key", "winner.*")
    )
