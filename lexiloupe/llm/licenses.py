"""Rule-based license detection, implemented as a single Column expression.

Each word needs one lookup in the keyword set. On a hit, only the rules for that keyword are
evaluated, over a small context window. The cost is therefore linear in text length and nearly
independent of the number of rules, and no shuffle is required.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.license_rules import RULES, LicenseRule
from lexiloupe.llm.text import let, words
from lexiloupe.session import nested_literal

_RULES_BY_KEYWORD_TYPE = (
    "map<string, array<struct<rank: int, label: string, priority: double, signature: string,"
    " before: string, after: string>>>"
)


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add `n_words`, `detections` and `licenses` (the sorted labels of unsuppressed detections).

    Each detection has its rule's `label`, `priority` and `signature`, zero-based `start` and `end`
    word offsets (end exclusive), and a `suppressed` flag. A detection is suppressed if it overlaps
    one with higher priority, is contained in a longer one with equal priority, or has the same span
    and priority as one from an earlier rule. Rules can be any length, but rules with unbounded word
    repetition are rejected.

    Null and empty texts yield no words or detections. Existing columns with the three output names
    are overwritten. All rows and other columns are preserved, including for an empty DataFrame.
    """
    require_columns(documents, "text")
    if not rules:
        raise InvalidSettings("a license scan needs at least one rule")
    context_size = max(rule.reach for rule in rules)

    def scan(tokens: Column) -> Column:
        candidates = _detections_by_keyword(tokens, rules, context_size)
        detections = let(
            candidates, lambda groups: _resolve_overlaps(groups, context_size)
        )
        return struct(
            size(tokens).cast("long").alias("n_words"), detections.alias("found")
        )

    scanned = documents.withColumn("detections", let(words("text"), scan))
    unsuppressed = F.filter(
        "detections.found", lambda detection: ~detection["suppressed"]
    )
    return scanned.withColumns(
        {
            "n_words": col("detections.n_words"),
            "licenses": sort_array(array_distinct(unsuppressed["label"])),
            "detections": col("detections.found"),
        }
    )


def _detections_by_keyword(
    tokens: Column, rules: Sequence[LicenseRule], context_size: int
) -> Column:
    """Return an array of detections for each keyword occurrence with a match, in text order."""
    rules_by_keyword = {}
    for rank, rule in enumerate(rules):
        anchored = rule._replace(
            before=rf"(?<![^ ])(?:{rule.before})\z", after=rf"\A(?:{rule.after})(?= )"
        )
        for keyword in rule.keywords:
            rules_by_keyword.setdefault(keyword, []).append(
                anchored._asdict() | {"rank": rank}
            )
    rule_map = nested_literal(rules_by_keyword, _RULES_BY_KEYWORD_TYPE)

    def detect(pos: Column) -> Column:
        start = greatest(pos - context_size, lit(0))
        before = concat_ws(" ", F.slice(tokens, start + 1, pos - start), lit(""))
        after = concat_ws(" ", lit(""), F.slice(tokens, pos + 2, context_size), lit(""))
        candidates = let(
            struct(before.alias("before"), after.alias("after")),
            lambda ctx: transform(
                rule_map[get(tokens, pos)], lambda r: _match_rule(r, ctx, pos)
            ),
        )
        return F.filter(
            candidates, lambda x: x["start"].isNotNull() & x["end"].isNotNull()
        )

    positions = transform(
        tokens, lambda word, pos: when(word.isin(*rules_by_keyword), pos)
    )
    return F.filter(transform(array_compact(positions), detect), lambda x: size(x) > 0)


def _match_rule(rule: Column, context: Column, pos: Column) -> Column:
    """Match `rule` around the keyword at `pos`; `start` or `end` is null if that side fails."""

    def count_matched_words(side: str) -> Column:
        matched = get(regexp_extract_all(context[side], rule[side], 0), 0)
        return size(split(matched, " ")) - 1

    return struct(
        *(
            rule[name].alias(name)
            for name in ("label", "priority", "signature", "rank")
        ),
        (pos - count_matched_words("before")).alias("start"),
        (pos + 1 + count_matched_words("after")).alias("end"),
    )


def _resolve_overlaps(detection_groups: Column, context_size: int) -> Column:
    """Flatten the detections, setting `suppressed` by comparison with those at nearby keywords."""

    def resolve_group(detections: Column, index: Column) -> Column:
        start = greatest(index - 2 * context_size, lit(0))
        neighbors = flatten(F.slice(detection_groups, start + 1, 4 * context_size + 1))

        def flag_suppressed(detection: Column) -> Column:
            suppressed = exists(neighbors, lambda other: _suppresses(other, detection))
            return detection.withField("suppressed", suppressed).dropFields("rank")

        return transform(detections, flag_suppressed)

    return flatten(transform(detection_groups, resolve_group))


def _suppresses(other: Column, detection: Column) -> Column:
    overlaps = (other["start"] < detection["end"]) & (detection["start"] < other["end"])
    contains = (other["start"] <= detection["start"]) & (
        detection["end"] <= other["end"]
    )
    is_longer = other["end"] - other["start"] > detection["end"] - detection["start"]
    wins_tie = contains & (is_longer | (other["rank"] < detection["rank"]))
    priority_diff = other["priority"] - detection["priority"]
    return overlaps & ((priority_diff > 0) | (priority_diff == 0) & wins_tie)
