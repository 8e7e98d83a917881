"""Entity extraction from reviews: carriers, places, product models, order numbers and amounts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rpad,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from lexiloupe.columns import ID, TEXT, require_columns
from lexiloupe.functions.text import SPACE, WORD, lowercase, words
from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.session import create_small_df
from lexiloupe.sources.scratch import materialize

NAME_COLUMNS = ("name", "kind", "entity", "ambiguous")
MODEL_KEYWORD = "modèle"
MIN_MODEL_PERCENT = 10

# Default entity names by kind, used when a shop does not provide its own table.
_DEFAULT_NAMES = {
    "carrier": (
        "Chronopost",
        "Colis Privé",
        "Colissimo",
        "DHL",
        "DPD",
        "FedEx",
        "GLS",
        "La Poste",
        "Mondial Relay",
        "UPS",
    ),
    "occasion": (
        "Fête des mères",
        "Fête des pères",
        "Noël",
        "Pâques",
        "Saint-Valentin",
    ),
    "place": (
        "Belgique",
        "Bordeaux",
        "Bruxelles",
        "Chine",
        "France",
        "Genève",
        "Italie",
        "Lille",
        "Lyon",
        "Marseille",
        "Nantes",
        "Paris",
        "Strasbourg",
        "Suisse",
        "Toulouse",
    ),
}
_AMBIGUOUS_NAMES = ("Colis Privé", "La Poste", "Bordeaux", "Chine", "Paris", "Suisse")

# A token is a word, a run of separators or any other single character. Tokens cover the whole
# text, and mentions always align with token boundaries.
_SEPARATOR = rf"[{SPACE}\-]+"
_TOKEN = f"{WORD}|{_SEPARATOR}|(?s:.)"

_WORD_END = f"(?!{WORD})"
_MAX_DIGIT_GROUPS = 20
_GROUPED_DIGITS = f"[0-9]{{1,3}}(?:[{SPACE}.][0-9]{{3}}){{1,{_MAX_DIGIT_GROUPS}}}"
_NUMBER = f"(?:{_GROUPED_DIGITS}|[0-9]+)(?:[.,][0-9]{{1,2}})?"
_ORDER_NUMBER = f"(?:CMD_?|#|W-)[0-9]{{6,}}{_WORD_END}"
_AMOUNT = f"€{_NUMBER}{_WORD_END}|{_NUMBER}[{SPACE}]*(?:€|euros?{_WORD_END})"
_PATTERN_START = r"(?i)\A(?:[0-9€#]|CMD|W\z)"
_MAX_PATTERN_TOKENS = 2 * _MAX_DIGIT_GROUPS + 5


def default_entity_names(spark: SparkSession) -> DataFrame:
    """Return a small `names` table of French carriers, places and occasions for `find_entities`."""
    rows = (
        (name, kind, name, name in _AMBIGUOUS_NAMES)
        for kind, names in _DEFAULT_NAMES.items()
        for name in names
    )
    return create_small_df(
        spark, rows, "name string, kind string, entity string, ambiguous boolean"
    )


def find_entities(docs: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Return each `entity` mentioned in each review, with its `kind` and `n_mentions`.

    `names` lists aliases as `name`, with their `kind`, the canonical name `entity`, and whether
    they are `ambiguous` with ordinary words. Only ambiguous names are case-sensitive. All runs of
    whitespace and hyphens are equivalent, but accents must match. Names of kind `model` are
    learned from the corpus. An `order` is six or more digits after CMD, CMD_, # or W-, and an
    `amount` is a value in euros, normalised to the format 1299.00.

    Mentions never split a word or overlap: the leftmost match is chosen, then the longest. A
    mention counts once for each kind and entity that it matches.
    """
    names = default_entity_names(docs.sparkSession) if names is None else names
    require_columns(names, *NAME_COLUMNS)
    aliases = materialize(
        _normalize_names(names.select(*NAME_COLUMNS).union(learn_model_names(docs)))
    )
    mentions = _remove_overlaps(
        _match_by_name(docs, aliases).unionByName(_match_by_pattern(docs))
    )
    return mentions.groupBy(ID, "kind", "entity").agg(count("*").alias("n_mentions"))


def learn_model_names(docs: DataFrame) -> DataFrame:
    """Infer product model names from a corpus and return them as a `names` table.

    A word qualifies if at least 10% of its occurrences follow "modèle" and have only an initial
    capital. An ordinary word that happens to start the next sentence stays far below that.
    """
    tokenized = docs.select(words(TEXT).alias("words"))
    word = col("word")
    exploded = tokenized.select("words", posexplode_outer("words").alias("at", "word"))
    follows_keyword = lowercase(get("words", col("at") - 1)) == MODEL_KEYWORD
    candidate_name = when(word.rlike(r"\A\p{Lu}\P{Lu}*\z") & follows_keyword, word)
    variant_counts = exploded.groupBy(word, candidate_name.alias("name")).count()
    word_stats = variant_counts.groupBy(lowercase(word)).agg(
        F.min("name").alias("name"),
        F.sum("count").alias("n_uses"),
        F.sum(when(col("name").isNotNull(), col("count"))).alias("n_announced"),
    )
    models = word_stats.filter(
        100 * col("n_announced") >= MIN_MODEL_PERCENT * col("n_uses")
    )
    return models.select("name", lit("model"), "name", lit(False)).toDF(*NAME_COLUMNS)


def _tokens(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _normalize_separators(text: Column | str) -> Column:
    return trim(regexp_replace(text, _SEPARATOR, " "))


def _tokens_with_lookahead(docs: DataFrame, window_size: int) -> DataFrame:
    """Explode documents into one row per `token`, skipping single spaces.

    `at` is the token's position, and `onward` holds up to `window_size` tokens starting there.
    """
    tokenized = docs.select(ID, _tokens(TEXT).alias("tokens"))
    exploded = tokenized.select("*", posexplode_outer("tokens").alias("at", "token"))
    lookahead = F.slice("tokens", col("at") + 1, window_size).alias("onward")
    return exploded.filter(col("token") != " ").select(ID, "at", "token", lookahead)


def _normalize_names(names: DataFrame) -> DataFrame:
    """Normalise separators, deduplicate, and add the join keys `folded`, `first` and `length`."""
    normalized = names.withColumn("name", _normalize_separators("name")).filter(
        col("name") != ""
    )
    tokens = _tokens("name")
    join_keys = {
        "folded": lowercase("name"),
        "first": lowercase(tokens[0]),
        "length": size(tokens),
    }
    return normalized.distinct().withColumns(join_keys)


def _match_by_name(docs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join tokens to aliases on the first token, then on the full phrase of each matched length."""
    first_tokens = aliases.select("first", "length").distinct()
    max_length = first_tokens.agg(F.max("length")).first()[0] or 1
    first_token_lookup = LookupTable.measure(first_tokens, "first")

    def extract_phrases(df: DataFrame) -> DataFrame:
        candidates = first_token_lookup.join(
            _tokens_with_lookahead(df, max_length).withColumn(
                "first", lowercase("token")
            )
        )
        phrase = _normalize_separators(concat_ws("", F.slice("onward", 1, "length")))
        phrases = candidates.select(ID, "at", "length", phrase.alias("written"))
        return phrases.withColumn("folded", lowercase("written"))

    matches = LookupTable.measure(aliases, "folded", "length").join(
        docs, expand=extract_phrases
    )
    is_valid_match = ~col("ambiguous") | (col("written") == col("name"))
    return matches.filter(is_valid_match).select(ID, "at", "length", "kind", "entity")


def _match_by_pattern(docs: DataFrame) -> DataFrame:
    candidates = _tokens_with_lookahead(docs, _MAX_PATTERN_TOKENS).filter(
        col("token").rlike(_PATTERN_START)
    )
    matched_text = regexp_extract(
        concat_ws("", "onward"), rf"(?i)\A(?:{_ORDER_NUMBER}|{_AMOUNT})", 0
    )
    matches = candidates.withColumn("written", matched_text).filter(
        col("written") != ""
    )
    is_order = col("written").rlike(rf"(?i)\A{_ORDER_NUMBER}")
    number = regexp_extract("written", r"(?s)[0-9](?:.*[0-9])?", 0)
    return matches.select(
        ID,
        "at",
        size(_tokens("written")).alias("length"),
        when(is_order, "order").otherwise("amount").alias("kind"),
        when(is_order, number).otherwise(_normalize_amount(number)).alias("entity"),
    )


def _normalize_amount(number: Column) -> Column:
    decimals_pattern = r"[.,]([0-9]{1,2})\z"
    integer_part = regexp_replace(number, f"{decimals_pattern}|[^0-9]", "")
    cents = rpad(regexp_extract(number, decimals_pattern, 1), 2, "0")
    return concat_ws(".", regexp_replace(integer_part, r"\A0+(?=[0-9])", ""), cents)


def _remove_overlaps(candidates: DataFrame) -> DataFrame:
    """Greedily keep the leftmost-longest matches within each small group of overlapping spans."""
    start = col("at")
    end = col("at") + col("length")
    window = Window.partitionBy(ID).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = repartition_by_size(candidates, ID).withColumn(
        "opens", start >= coalesce(max_previous_end, lit(0))
    )
    with_group_id = flagged.withColumn(
        "chain", F.max(when(col("opens"), start)).over(window)
    )
    span = struct(start, (-end).alias("longer_first"), end.alias("end")).alias("span")
    sorted_matches = sort_array(collect_set(struct(span, "kind", "entity"))).alias(
        "listed"
    )

    def append_if_compatible(acc: Column, candidate: Column) -> Column:
        last_span = element_at(acc, -1).span
        is_compatible = (candidate.span == last_span) | (
            candidate.span.at >= last_span.end
        )
        return when(is_compatible, concat(acc, array(candidate))).otherwise(acc)

    first = F.slice("listed", 1, 1)
    rest = F.slice("listed", 2, size("listed"))
    overlap_groups = with_group_id.groupBy(ID, "chain").agg(sorted_matches)
    return overlap_groups.select(
        ID, inline_outer(aggregate(rest, first, append_if_compatible))
    )
