"""Parse review CSV files, using each file's own header and accepting or rejecting it as a whole.

An accepted file has `status` ok and yields one row per record, with a 1-based `record_no`, title,
body, label and a map of `other_fields`. A rejected or header-only file yields a single row with a
null `record_no`. A rejected file's status is the first that applies of `empty`, `missing_column`,
`open_quote` and `extra_fields`.

The header must contain the text and label columns configured in `ColumnNames`. Text columns other
than the title and body pair are concatenated into a single `text` column. If no label column is
configured, the label is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    array_size,
    col,
    count_if,
    get,
    greatest,
    lit,
    map_from_arrays,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from lexiloupe.columns import (
    BODY,
    LABEL,
    SENTIMENTS,
    TEXT,
    TITLE,
    ColumnNames,
    columns_except,
)
from lexiloupe.functions import csv
from lexiloupe.functions.text import has_text
from lexiloupe.session import MAX_WHOLE_FILE_BYTES, limit
from lexiloupe.sources.large_csv import CutFiles, gather_lines
from lexiloupe.sources.scratch import materialize

FILE_COLUMNS = ["file_id", "file"]
RECORD_ORDER = [*FILE_COLUMNS, "record_no"]
CSV_GLOB = "*.[cC][sS][vV]"
STATUS_OK = "ok"
# Status of a file that is too large for a single task and is pending distributed parsing.
DEFERRED = "deferred"

_FILE_PATH_COLUMN = "_metadata.file_path"


def _file_identity_columns(path: Column | str) -> list[Column]:
    """Build `file_id` (numeric suffix of a name like `lot_17.csv`) and `file` (normalized path)."""
    file_id = regexp_extract(path, r"[/_](-?[0-9]+)\.[^./]+\z", 1).try_cast("long")
    return [
        file_id.alias("file_id"),
        regexp_replace(path, r"\A(\w+):///", "$1:/").alias("file"),
    ]


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", pathGlobFilter=CSV_GLOB)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's non-empty CSV files with size and modification time, without opening them."""
    return _read_binary_files(spark, folder).drop("content")


def parse_csv_folder(
    spark: SparkSession, folder: str, names: ColumnNames = ColumnNames()
) -> DataFrame:
    """Parse all CSV files in a folder, of any size. `file_id` and `file` identify each file."""
    files_df = _read_binary_files(spark, folder)
    max_bytes = limit(spark, MAX_WHOLE_FILE_BYTES)
    parsed_df = parse_files(
        _read_small_file_contents(files_df).unionByName(
            _list_zero_byte_files(files_df)
        ),
        names,
    )
    if not files_df.filter(col("length") > max_bytes).count():
        return parsed_df
    is_large = col("_metadata.file_size") > max_bytes
    return parsed_df.unionByName(_parse_large_files(spark, folder, is_large, names))


def _read_small_file_contents(files_df: DataFrame) -> DataFrame:
    small_df = files_df.filter(
        col("length") <= limit(files_df.sparkSession, MAX_WHOLE_FILE_BYTES)
    )
    return small_df.select(
        *_file_identity_columns(_FILE_PATH_COLUMN), col("content").cast("string")
    )


def _list_zero_byte_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but never scans.

    The listing is parallelized in the JVM, so no paths pass through Python or the query plan.
    """
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, spark._jsc.defaultParallelism(), encoder.clsTag()
    )
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    )
    zero_byte_df = paths_df.select(*_file_identity_columns("value")).subtract(
        files_df.select(*_file_identity_columns(_FILE_PATH_COLUMN))
    )
    return zero_byte_df.withColumn("content", lit(""))


def parse_zero_byte_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return parse results for a folder's zero-byte files, which a streaming read skips."""
    return parse_files(_list_zero_byte_files(_read_binary_files(spark, folder)))


def parse_file_stream(files_df: DataFrame, names: ColumnNames) -> DataFrame:
    """Parse a stream of binary files, deferring large files to `parse_deferred_files`."""
    large_df = files_df.filter(
        col("length") > limit(files_df.sparkSession, MAX_WHOLE_FILE_BYTES)
    )
    deferred_df = large_df.select(
        *_file_identity_columns(_FILE_PATH_COLUMN), lit(DEFERRED).alias("status")
    )
    parsed_df = parse_files(_read_small_file_contents(files_df), names)
    return parsed_df.unionByName(deferred_df, allowMissingColumns=True)


def parse_deferred_files(
    batch_df: DataFrame, folder: str, names: ColumnNames
) -> DataFrame:
    """Parse a micro-batch's deferred files. The batch size limit bounds the paths collected."""
    is_deferred = col("status") == DEFERRED
    deferred_paths = [
        row.file for row in batch_df.filter(is_deferred).select("file").collect()
    ]
    if not deferred_paths:
        return batch_df
    parsed_df = _parse_large_files(
        batch_df.sparkSession, folder, col("file").isin(deferred_paths), names
    )
    return batch_df.filter(~is_deferred).unionByName(parsed_df)


def parse_files(files_df: DataFrame, names: ColumnNames = ColumnNames()) -> DataFrame:
    """Parse the whole-file `content` of each row into records, preserving the other columns."""
    passthrough_cols = columns_except(files_df, "content")
    records = col("records")
    split_df = files_df.select(
        *passthrough_cols, csv.records("content").alias("records")
    ).select(
        *passthrough_cols,
        transform(csv.raw_fields(get(records, 0)), csv.unquote).alias("header"),
        csv.is_closed(try_element_at(records, lit(-1))).alias("is_closed"),
        transform(F.slice(records, 2, array_size(records)), csv.raw_fields).alias(
            "rows"
        ),
    )
    status_df = split_df.withColumn(
        "status", _file_status(array_max(transform("rows", size)), names)
    )
    accepted_rows = when(col("status") == STATUS_OK, col("rows"))
    exploded_df = status_df.select(
        *passthrough_cols, "status", "header", posexplode_outer(accepted_rows)
    )
    numbered_df = exploded_df.withColumn("record_no", col("pos").cast("long") + 1).drop(
        "pos"
    )
    return _map_fields_to_columns(numbered_df.withColumnRenamed("col", "fields"), names)


def _parse_large_files(
    spark: SparkSession, folder: str, file_filter: Column, names: ColumnNames
) -> DataFrame:
    """Parse the files in a folder that match `file_filter`, using one task per file block."""

    def filter_files(scan_df: DataFrame) -> DataFrame:
        return scan_df.select(
            "*", "_metadata", *_file_identity_columns(_FILE_PATH_COLUMN)
        ).filter(file_filter)

    chunks_df = gather_lines(
        filter_files(spark.read.text(folder, lineSep="\n", pathGlobFilter=CSV_GLOB))
    )
    chunked_files = CutFiles(
        chunks_df.select("*", *_file_identity_columns("path")).drop("path", "file_id")
    )
    files_df = filter_files(_read_binary_files(spark, folder)).select(*FILE_COLUMNS)
    status_df = materialize(_validate_files(files_df, chunked_files.edges, names))

    has_rows = (col("status") == STATUS_OK) & (col("n_records") > 0)
    records_df = _map_fields_to_columns(
        chunked_files.rows(status_df.filter(has_rows).drop("n_records")), names
    )
    status_only_df = status_df.filter(~has_rows).select(*FILE_COLUMNS, "status")
    return status_only_df.unionByName(records_df, allowMissingColumns=True)


def _validate_files(
    files_df: DataFrame, boundaries_df: DataFrame, names: ColumnNames
) -> DataFrame:
    """Add each file's `status`, `header` and `n_records`, derived from its chunk boundaries."""
    stats_df = boundaries_df.groupBy("file", "is_closed").agg(
        F.max(greatest(size("fields"), "most_fields")).alias("widest"),
        F.max("record_no").alias("n_records"),
        transform(min_by("fields", "record_no"), csv.unquote).alias("header"),
    )
    status = _file_status(col("widest"), names).alias("status")
    return files_df.join(stats_df, "file", "left").select(
        *files_df.columns, status, "header", "n_records"
    )


def _file_status(max_fields: Column, names: ColumnNames) -> Column:
    """Derive a file's status from `header`, `is_closed` and the maximum fields per record."""
    header = col("header")
    return (
        when(header.isNull(), "empty")
        .when(size(array_except(lit(names.contents), header)) > 0, "missing_column")
        .when(~col("is_closed"), "open_quote")
        .when(max_fields > size(header), "extra_fields")
        .otherwise(STATUS_OK)
    )


def _map_fields_to_columns(df: DataFrame, names: ColumnNames) -> DataFrame:
    """Map `header` and raw `fields` to named columns, using the first of any duplicate names."""

    def get_field(name: Column) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    text_values = [get_field(lit(name)) for name in names.texts]
    if tuple(names.texts) == (TITLE, BODY):
        text_cols = dict(zip(names.texts, text_values))
    else:
        text_cols = {TEXT: array_join(array(*text_values), " ", "")}
    other_names = array_except("header", lit(names.contents))
    other_fields = map_from_arrays(other_names, transform(other_names, get_field))
    return df.withColumn("fields", csv.field_values(col("fields"))).select(
        *columns_except(df, "header", "fields"),
        *(text.alias(name) for name, text in text_cols.items()),
        get_field(lit(names.label).cast("string")).alias(LABEL),
        when(col("record_no").isNotNull(), other_fields).alias("other_fields"),
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records from accepted files."""
    return parsed_df.filter(col("record_no").isNotNull()).drop("status")


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return one row per rejected file, with the rejection `reason`."""
    rejected_df = parsed_df.filter(col("status") != STATUS_OK)
    return rejected_df.select(*FILE_COLUMNS, col("status").alias("reason"))


def audit_files(parsed_df: DataFrame, *keys: str) -> DataFrame:
    """Return each file's status and, if accepted, its read, dropped, kept and unlabelled counts."""
    is_record = col("record_no").isNotNull()
    is_kept = has_text(TITLE, BODY)
    conditions = {
        "n_read": is_record,
        "n_dropped": is_record & ~is_kept,
        "n_kept": is_kept,
        "n_unlabelled": is_kept & ~col(LABEL).isin(*SENTIMENTS).eqNullSafe(True),
    }
    counts = (
        when(col("status") == STATUS_OK, count_if(condition)).alias(name)
        for name, condition in conditions.items()
    )
    return parsed_df.groupBy(*keys, "status").agg(*counts)
