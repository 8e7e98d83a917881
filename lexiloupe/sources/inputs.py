"""Readers for job inputs, each passed as a DataFrame or a table path."""

from pyspark.sql import DataFrame, SparkSession

from lexiloupe.columns import BODY, ID, REVISION, TEXT, TITLE, require_columns
from lexiloupe.operators.corpus import to_documents, get_latest_revisions
from lexiloupe.operators.layout import with_row_number, ensure_parallelism
from lexiloupe.sources.csv_files import RECORD_ORDER
from lexiloupe.sources.ledger import BY_REVISION, MergeOnReadStore
from lexiloupe.sources.store import Store

TableSource = DataFrame | str

# Names under which a corpus is committed by the batch load, upsert and streaming jobs.
LOADED_CORPUS = "loaded_corpus"
MERGED_CORPUS = "corpus"
INBOX_CORPUS = "inbox"


def read_table(
    spark: SparkSession, source: TableSource, *required_cols: str
) -> DataFrame:
    """Read a DataFrame, Parquet table or stored corpus and check that it has `required_cols`."""
    df = source if isinstance(source, DataFrame) else _read_location(spark, source)
    require_columns(df, *required_cols)
    return df


def _read_location(spark: SparkSession, location: str) -> DataFrame:
    store = Store(spark, location)
    if store.latest(MERGED_CORPUS):
        return (
            MergeOnReadStore(store, MERGED_CORPUS, reviews=BY_REVISION)
            .read("reviews")
            .drop(REVISION)
        )
    if store.latest(LOADED_CORPUS):
        return (
            store.get(LOADED_CORPUS).read("documents").withColumnRenamed("ordinal", ID)
        )
    if store.latest(INBOX_CORPUS):
        return with_row_number(
            store.get(INBOX_CORPUS).read("documents"), RECORD_ORDER, ID
        )
    return spark.read.parquet(location)


def read_documents(
    spark: SparkSession, source: TableSource, *columns: str
) -> DataFrame:
    """Return the ID, `columns` and `text` of each review that has text.

    If the table has a `revision` column, reviews are first deduplicated to their latest revision.
    """
    reviews_df = read_table(spark, source, ID, *columns)
    selected_cols = {ID, REVISION, TITLE, BODY, TEXT, *columns}
    reviews_df = reviews_df.select(
        *(name for name in reviews_df.columns if name in selected_cols)
    )
    reviews_df = (
        get_latest_revisions(reviews_df)
        if REVISION in reviews_df.columns
        else ensure_parallelism(reviews_df, ID)
    )
    return to_documents(reviews_df).select(ID, *columns, TEXT)


def read_new_documents(spark: SparkSession, source: TableSource) -> DataFrame:
    """Like `read_documents`, but keep the `revision` column if present."""
    reviews_df = read_table(spark, source)
    return read_documents(
        spark, reviews_df, *{REVISION}.intersection(reviews_df.columns)
    )


def read_documents_with_metadata(
    spark: SparkSession, source: TableSource, *required_cols: str
) -> DataFrame:
    """Like `read_documents`, but keep all columns except the title and body."""
    reviews_df = read_table(spark, source, *required_cols)
    metadata_cols = [
        name for name in reviews_df.columns if name not in (ID, TITLE, BODY, TEXT)
    ]
    return read_documents(spark, reviews_df, *metadata_cols)
