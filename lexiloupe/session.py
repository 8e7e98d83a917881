"""Spark session setup, configurable limits and helpers for running jobs concurrently."""

from __future__ import annotations

import contextvars
import json
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = "spark.lexiloupe.maxBroadcastBytes"
MAX_MODEL_VALUES = "spark.lexiloupe.maxModelValues"
MAX_WHOLE_FILE_BYTES = "spark.lexiloupe.maxWholeFileBytes"
CONCURRENT_JOBS = "spark.lexiloupe.concurrentJobs"
MAX_CONCURRENT_INPUT_BYTES = "spark.lexiloupe.maxConcurrentInputBytes"

_DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES: 128 << 20,
    MAX_MODEL_VALUES: 1 << 24,
    MAX_WHOLE_FILE_BYTES: 32 << 20,
    CONCURRENT_JOBS: 4,
    MAX_CONCURRENT_INPUT_BYTES: 32 << 20,
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with the web UI disabled. `master` defaults to spark-submit's."""
    options = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # A sweep reuses the same few hundred generated stages, so keep them in the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Cap file listing parallelism. By default, a stream launches one task per new file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
        **(conf or {}),
    }
    builder = SparkSession.builder.appName("lexiloupe").config(map=options)
    return (builder.master(master) if master else builder).getOrCreate()


def limit(spark: SparkSession, name: str) -> int:
    """Read a library limit from the session config, falling back to its default."""
    return int(spark.conf.get(name, None) or _DEFAULT_LIMITS[name])


def task_count(spark: SparkSession) -> int:
    """Return the number of partitions for per-document work, at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item in a thread pool, so short stages do not leave cores idle."""
    with ThreadPoolExecutor(limit(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently_if_small(
    source_df: DataFrame, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run jobs concurrently if `source_df` is small, and sequentially otherwise.

    For jobs whose disk and memory usage scale with the input, where a single job over a large
    source already saturates the cluster.
    """
    spark = source_df.sparkSession
    if estimate_input_bytes(source_df) <= limit(spark, MAX_CONCURRENT_INPUT_BYTES):
        return run_concurrently(spark, job, items)
    results = []
    for item in items:
        results.append(job(item))
        # Spark keeps a job's shuffle files and broadcasts until its plans are garbage collected.
        spark._jvm.System.gc()
    return results


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the tables `df` reads. Unknown sizes count as very large."""
    if df.isStreaming:
        return sys.maxsize
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of `data_type`, sent to the JVM in one call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)
