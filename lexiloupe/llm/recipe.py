"""Production settings and helpers shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    crc32,
    lit,
    octet_length,
    struct,
)

from lexiloupe.llm.mixing import Mixer
from lexiloupe.llm.quality import QualityModel, train_quality_model
from lexiloupe.llm.sampling import is_held_out
from lexiloupe.llm.sharding import assign_shards
from lexiloupe.llm.text import null_to_empty
from lexiloupe.operators.layout import with_row_number, ensure_parallelism

TOP_PHRASES = 2000
N_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "size")

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table from `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return the standard URL rules as a DataFrame."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    return spark.tvf.inline(rules).toDF("host", "path", "verdict")


def fit_standard_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def source_weights(mixer: Mixer) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code-point order, nulls last."""
    numbered = with_row_number(mixer.sources(), [asc_nulls_last("source")], "number")
    return numbered.select("source", (col("number") % 3 + 1).alias("weight"))


def shard_measures() -> dict[str, Column]:
    """Return expressions for `size` (UTF-8 bytes plus a newline) and the `text_crc32` checksum."""
    encoded = null_to_empty("text").cast("binary")
    return {
        "size": octet_length(encoded).cast("long") + 1,
        "text_crc32": crc32(encoded),
    }


def shard_evenly(df: DataFrame) -> DataFrame:
    """Split rows into 16 shards of equal row count, clustered by language, source and size.

    `law` names the balancing strategy. `grown_shard`, the row's shard if one more were added, is
    always null because it is only defined when shards are assigned by id alone.
    """
    sharded = assign_shards(df, SHARD_DIMENSIONS, N_SHARDS, ("text_crc32", "doc_id"))
    return sharded.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    )


def shard_documents(documents: DataFrame) -> DataFrame:
    """Shard full rows like `shard_evenly`, prefixing temporary columns to avoid name collisions."""
    prefix = "_" * max(map(len, documents.columns))
    metrics = {prefix + name: expr for name, expr in shard_measures().items()}
    dimensions = [
        prefix + name if prefix + name in metrics else name for name in SHARD_DIMENSIONS
    ]
    with_metrics = documents.withColumns(metrics)
    tie_break = (f"{prefix}text_crc32", "doc_id")
    return assign_shards(with_metrics, dimensions, N_SHARDS, tie_break).drop(*metrics)
