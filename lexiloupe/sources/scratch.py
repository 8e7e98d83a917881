"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexiloupe.errors import InvalidSettings
from lexiloupe.sources.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_SUMMARY_ROWS = 2000

_current_scratch_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InvalidSettings(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexiloupe-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing scope (or else the application) exits."""
    folder = _current_scratch_folder.get() or TemporaryFolder(
        spark, get_checkpoint_dir(spark)
    )
    return folder.locate(uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scratch_folder.set(folder)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write `frame` to a scratch table and read it back, using `schema` if given."""
    return _write_and_reload(new_scratch_location(frame.sparkSession), frame, schema)


class ScratchTable:
    """The materialized `rows` of one loop iteration, which a later iteration can delete."""

    def __init__(self, frame: DataFrame):
        spark = frame.sparkSession
        scope = _current_scratch_folder.get()
        self._folder = TemporaryFolder(
            spark, scope.location if scope else get_checkpoint_dir(spark)
        )
        self.rows = _write_and_reload(self._folder.locate("rows"), frame)

    def free(self) -> None:
        """Delete the table immediately instead of when its scope exits."""
        self._folder.remove()


def _write_and_reload(
    location: str, frame: DataFrame, schema: StructType | None = None
) -> DataFrame:
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(schema or frame.schema).parquet(location)


def materialize_summary(frame: DataFrame) -> DataFrame:
    """Materialize a typically small aggregate on the driver, or in a scratch table if large."""
    # Keep the rows in the JVM to avoid type conversion and Python worker startup.
    # The RDD reuses its shuffle output, so a large result is not aggregated a second time.
    spark = frame.sparkSession
    java_rdd = frame._jdf.toDF().toJavaRDD()
    rows = java_rdd.take(MAX_SUMMARY_ROWS + 1)

    def to_df(source) -> DataFrame:
        return DataFrame(
            spark._jsparkSession.createDataFrame(source, frame._jdf.schema()), spark
        )

    return (
        to_df(rows) if len(rows) <= MAX_SUMMARY_ROWS else materialize(to_df(java_rdd))
    )
