"""Apply filtering, deduplication and replication results from narrow key tables to full rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from lexiloupe.llm.sieve import SIEVE_CAPACITY, BloomFilter
from lexiloupe.sources.scratch import materialize


def document_key() -> Column:
    """Build a null-safe join key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("digest")).alias("key")


def other_fields(df: DataFrame, prefix: str = "") -> Column:
    """Serialize all columns except `text` as JSON. Use `prefix` to read them from a struct."""
    names = (
        f"{prefix}`{name.replace('`', '``')}`" for name in df.columns if name != "text"
    )
    return to_json(struct(*names))


def with_nullable_key(df: DataFrame) -> DataFrame:
    """Make every field of the `key` struct nullable to match the schema of a stored table.

    Otherwise a join with stored keys adds a cast and reshuffles rows already partitioned by key.
    """
    return df.withColumn(
        "key", col("key").cast(df.schema["key"].dataType.simpleString())
    )


def drop_rows_by_key(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Drop the rows of `df` whose `key` appears in the `key` column of `excluded_keys`.

    Intended for dropping few rows: `df` is scanned twice, but only rows that match the Bloom
    filter are shuffled.
    """
    excluded_keys = materialize(excluded_keys.select("key"))
    flagged = BloomFilter(excluded_keys, "key").mark(_pack_rows(df, key), "suspect")
    false_positives = flagged.filter("suspect").join(
        excluded_keys.hint("merge"), "key", "left_anti"
    )
    return flagged.filter(~col("suspect")).unionByName(false_positives).select("row.*")


def deduplicate_by_key(
    df: DataFrame, key: Column, wanted: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Keep one row of `df` per `key` in `wanted`. `duplicates` holds the `key` of every other row.

    `df` is scanned twice so that only rows matching a Bloom filter of `duplicates` are shuffled.
    If the duplicates exceed the filter's capacity, `df` is scanned once and fully shuffled.
    """
    rows = _pack_rows(df, key)
    wanted = wanted.select("key")
    duplicates = materialize(duplicates.select("key"))
    if duplicates.count() > SIEVE_CAPACITY:
        return _one_of_each(rows, wanted).select("row.*")
    bloom_filter = BloomFilter(duplicates, "key")
    flagged = bloom_filter.mark(rows, "suspect")
    deduplicated = _one_of_each(flagged.filter("suspect"), bloom_filter.keep(wanted))
    return flagged.filter(~col("suspect")).unionByName(deduplicated).select("row.*")


def replicate_rows_by_key(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Select one row of `df` per `key` in `wanted` and repeat it `wanted.copies` times.

    Only rows that match a Bloom filter of the keys in `wanted` are shuffled.
    """
    candidates = BloomFilter(wanted, "key").keep(_pack_rows(df, key))
    return explode_copies(
        _one_of_each(candidates, wanted.select("key", "copies")), col("copies")
    )


def explode_copies(rows: DataFrame, copies: Column) -> DataFrame:
    """Repeat each `row` struct `copies` times and expand its fields into columns."""
    exploded_copies = explode(array_repeat(lit(True), copies.cast("int")))
    return rows.select("row", exploded_copies).select("row.*")


def _one_of_each(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join `wanted` to the first row per `key`, ordered by the JSON of the non-text columns.

    Spark applies the rank limit within each task first, so duplicates are not shuffled in bulk.
    """
    window = Window.partitionBy("key").orderBy(
        other_fields(rows.select("row.*"), "row.")
    )
    first_rows = rows.withColumn("rank", row_number().over(window)).filter(
        col("rank") == 1
    )
    return first_rows.drop("rank").join(wanted.hint("merge"), "key")


def _pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a struct so its column names cannot collide with temporary columns."""
    return with_nullable_key(df.select(key.alias("key"), struct("*").alias("row")))
