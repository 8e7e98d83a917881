"""Explode documents into token rows for joins with word tables, and aggregate them back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from lexiloupe.columns import ID, columns_except


def explode_tokens(docs: DataFrame, column: str, tokens: Column) -> DataFrame:
    """Explode `tokens` into one row per token, replacing `column` with `pos` and `form`.

    The other columns are stored in the `others` struct on each document's first row only. A
    document without tokens yields a single row with a null `form`.
    """
    passthrough = array(struct(*columns_except(docs, column)))
    zipped = arrays_zip(tokens.alias("form"), passthrough.alias("others"))
    return docs.select(ID, posexplode(zipped)).select(ID, "pos", "col.*")


def aggregate_by_document(tokens: DataFrame, **aggregates: Column) -> DataFrame:
    """Group token rows into one row per document, with its other columns and the `aggregates`."""
    # `first` would copy its value again for every token, which is quadratic in a long text.
    passthrough = collect_list("others")[0].alias("others")
    agg_cols = (aggregate.alias(name) for name, aggregate in aggregates.items())
    field_names = tokens.schema["others"].dataType.names
    passthrough_cols = (
        col("others")[name].alias(name) for name in field_names if name != ID
    )
    return (
        tokens.groupBy(ID)
        .agg(passthrough, *agg_cols)
        .select(ID, *passthrough_cols, *aggregates)
    )


def collect_in_order(value: Column) -> Column:
    """Collect `value` over a document's tokens into an array ordered by token position."""
    indexed_value = when(col("form").isNotNull(), struct("pos", value.alias("value")))
    return sort_array(collect_list(indexed_value))["value"]
