"""Convert raw reviews to documents and split them into training and test sets."""

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    desc,
    floor,
    isnull,
    md5,
    substring,
    to_json,
    when,
    xxhash64,
)

from lexiloupe.columns import (
    BODY,
    ID,
    LABEL,
    REVISION,
    SENTIMENTS,
    TEXT,
    TITLE,
    require_columns,
)
from lexiloupe.functions.text import has_text, concat_texts
from lexiloupe.functions.weights import total
from lexiloupe.operators.layout import get_latest_rows, with_row_number

QUARTERS = (0, 1, 2, 3)
FOLDS = QUARTERS[1:]


def _text_columns(reviews: DataFrame) -> tuple[str, ...]:
    """Return the title and body column names, or just `text` if they are already merged."""
    if TEXT in reviews.columns and TITLE not in reviews.columns:
        return (TEXT,)
    require_columns(reviews, TITLE, BODY)
    return TITLE, BODY


def with_merged_text(reviews: DataFrame) -> DataFrame:
    """Replace title and body with one trimmed `text` column, which may be empty."""
    return reviews.withColumn(TEXT, concat_texts(*_text_columns(reviews))).drop(
        TITLE, BODY
    )


def to_documents(reviews: DataFrame) -> DataFrame:
    """Drop reviews without text and merge the title and body of the rest."""
    return with_merged_text(reviews.filter(has_text(*_text_columns(reviews))))


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed to the latest revision of each review, regardless of row order."""
    require_columns(feed, ID, REVISION)
    return get_latest_rows(feed, [ID], [REVISION])


def with_ordinal(docs: DataFrame) -> DataFrame:
    """Add `ordinal`, the document's matrix row index: consecutive from 0, by ascending id."""
    return with_row_number(docs, [ID], "ordinal")


def text_hash_bucket() -> Column:
    """Return a hash bucket from 0 to 3 that depends only on the raw text."""
    return floor(conv(substring(md5(TEXT), 1, 1), 16, 10).cast("int") / 4).cast("int")


def with_split(docs: DataFrame, is_labelled: Column | None = None) -> DataFrame:
    """Add `split` (test, train or unlabelled) and, for training documents, `fold`.

    The MD5 of the raw text assigns documents to four buckets: the test set and three folds.
    Duplicate texts therefore share a bucket, and adding documents never reassigns existing ones.
    By default, a document counts as labelled if its label is exactly positive or negative.
    """
    is_labelled = col(LABEL).isin(*SENTIMENTS) if is_labelled is None else is_labelled
    bucketed = docs.withColumn("fold", when(is_labelled, text_hash_bucket()))
    fold = col("fold")
    split = when(fold == 0, "test").when(fold > 0, "train").otherwise("unlabelled")
    return bucketed.withColumns({"split": split, "fold": when(fold > 0, fold)})


def split_labelled_docs(docs: DataFrame) -> DataFrame:
    """Keep documents labelled exactly positive or negative, and add `split` and `fold`."""
    return with_split(docs.filter(col(LABEL).isin(*SENTIMENTS)))


def count_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row with the number of reviews read, dropped for having no text, and kept."""
    is_non_empty = has_text(*_text_columns(reviews))
    counts = reviews.agg(
        count("*").alias("n_read"), count_if(is_non_empty).alias("n_kept")
    )
    return counts.select(
        "n_read", (counts.n_read - counts.n_kept).alias("n_dropped"), "n_kept"
    )


def count_labels(docs: DataFrame) -> DataFrame:
    """Return `n_docs`, `share` and `rank` per distinct label, which helps spot misspellings."""
    counts = (
        docs.filter(col(LABEL).isNotNull())
        .groupBy(LABEL)
        .agg(count("*").alias("n_docs"))
    )
    ranked = with_row_number(counts, [desc("n_docs"), LABEL], "rank")
    n_labelled = ranked.agg(total("n_docs")).first()[0]
    return ranked.select(
        LABEL,
        "n_docs",
        (col("n_docs") / n_labelled).alias("share"),
        (col("rank") + 1).cast("int").alias("rank"),
    )


def fingerprint(df: DataFrame) -> str:
    """Return a content hash of a DataFrame that is independent of row and column order."""
    dtypes = dict(sorted(df.dtypes))
    # Spark cannot hash maps, so serialise them to JSON. Its hash skips nulls, so add null flags.
    values = (
        to_json(name) if "map<" in dtype else col(name)
        for name, dtype in dtypes.items()
    )
    row_hash = xxhash64(*values, *map(isnull, dtypes)).cast("decimal(38,0)")
    return signature(dtypes, *df.agg(count("*"), F.sum(row_hash)).first())


def signature(*inputs) -> str:
    """Hash all the inputs an output depends on, so that stale outputs can be detected later."""
    return hashlib.sha256(
        json.dumps(inputs, sort_keys=True, default=str).encode()
    ).hexdigest()
