"""Learn a French lemmatization lexicon from the corpus.

A form's suffix yields a few candidate lemmas, which are ranked by corpus evidence. `casse` maps to
`casser` because `cassé` and `cassent` also occur, while `bague` has no such related forms, and
`montre` has them but mostly follows a determiner. A form that follows `je` or `il` can be classed
as a verb without related forms. After one counting pass, all processing is on distinct forms.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    least,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from lexiloupe.columns import TEXT
from lexiloupe.functions import french
from lexiloupe.functions.text import lowercase, tokens_with_punctuation
from lexiloupe.session import create_small_df

_DETERMINERS = """
    au aux ce ces cet cette chaque des du l' l’ la le les leurs ma mes mon nos notre sa ses son ta
    tes ton un une vos votre
""".split()
# Words that precede a verb, possibly with an object pronoun such as "le" or "la" in between.
_PRE_VERB_WORDS = (
    "elle elles il ils j' j’ je me n' n’ ne nous on qui s' s’ se te tu vous".split()
)

# Related forms more than this many times rarer than the form, such as typos, are down-weighted.
_RARITY_FACTOR = 20
_MAX_EVIDENCE_SCORE = 3.0
# A noun or verb context gets full weight once it covers this fraction of a form's occurrences.
_CONTEXT_SHARE_THRESHOLD = 1 / 3


def built_in_lexicon(spark: SparkSession) -> DataFrame:
    """Return the `form` and `lemma` of a few hundred irregular and invariable French words."""
    return create_small_df(
        spark, french.get_lemma_exceptions().items(), "form string, lemma string"
    )


def learn_lexicon(docs: DataFrame) -> DataFrame:
    """Return `n_occurrences` and `lemma` for each lowercased corpus `form` that contains a letter.

    Built-in forms absent from the corpus are included with a count of 0. Forms that differ in
    accents or apostrophe style are distinct. The result is independent of row order and partitioning.
    """
    candidates_df = _count_forms(docs).select(
        "*", posexplode_outer(french.readings(col("form")))
    )
    flattened_df = candidates_df.select(
        "form", "n_occurrences", "n_as_noun", "n_as_verb", "pos", "col.*"
    )
    scored_df = flattened_df.withColumn(
        "score", F.round(col("prior") + _evidence_score(), 6)
    )
    best_lemma = max_by("lemma", struct("score", -col("pos"))).alias("guess")
    inferred_df = scored_df.groupBy("form").agg(
        F.max("n_occurrences").alias("n_occurrences"), best_lemma
    )
    return inferred_df.join(built_in_lexicon(docs.sparkSession), "form", "full").select(
        "form",
        coalesce("n_occurrences", lit(0)).alias("n_occurrences"),
        coalesce("lemma", "guess").alias("lemma"),
    )


def _count_forms(docs: DataFrame) -> DataFrame:
    tokenized_df = docs.select(tokens_with_punctuation(lowercase(TEXT)).alias("tokens"))
    exploded_df = tokenized_df.select(
        "tokens", posexplode_outer("tokens").alias("at", "form")
    )
    prev_token, second_prev_token = (
        get("tokens", col("at") - offset) for offset in (1, 2)
    )
    follows_object = prev_token.isin(_DETERMINERS) & second_prev_token.isin(
        _PRE_VERB_WORDS
    ).eqNullSafe(True)
    return (
        exploded_df.filter(col("form").rlike(r"\p{L}"))
        .groupBy("form")
        .agg(
            count("*").alias("n_occurrences"),
            count_if(prev_token.isin(_DETERMINERS) & ~follows_object).alias(
                "n_as_noun"
            ),
            count_if(prev_token.isin(_PRE_VERB_WORDS) | follows_object).alias(
                "n_as_verb"
            ),
        )
    )


def _evidence_score() -> Column:
    """Score the corpus evidence for a candidate lemma and word class of a form.

    A lemma has at most a few dozen forms, so the window partitions stay small.
    """
    n_occurrences = col("n_occurrences")
    word_class = col("word_class")
    lemma_window = Window.partitionBy("lemma", word_class)
    related_forms_score = aggregate(
        collect_set(struct("form", n_occurrences)).over(lemma_window),
        lit(-1.0),
        lambda acc, x: acc
        + least(_RARITY_FACTOR * x.n_occurrences / n_occurrences, lit(1.0)),
    )
    lemma_occurs = bool_or(col("form") == col("lemma")).over(lemma_window)
    noun_score, verb_score = (
        least(col(count_column) / n_occurrences / _CONTEXT_SHARE_THRESHOLD, lit(1.0))
        for count_column in ("n_as_noun", "n_as_verb")
    )
    context_score = (
        when(word_class == french.VERB, verb_score - noun_score)
        .when((word_class == french.ADJECTIVE) & ~lemma_occurs, -noun_score)
        .otherwise(0.0)
    )
    return (
        least(related_forms_score, lit(_MAX_EVIDENCE_SCORE))
        + _MAX_EVIDENCE_SCORE * context_score
    )
