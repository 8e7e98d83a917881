"""Stream each partition's rows through a Python generator in bounded batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexiloupe.sources.shipping import ship_package

_RECORDS_PER_BATCH = 256


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's rows, in order. Missing output fields are null."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _RECORDS_PER_BATCH)
            for record in batch.slice(start, _RECORDS_PER_BATCH).to_pylist()
        )
        for results in iter_chunks(func(records), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    """Yield lists of `size` items. The last list may be shorter."""
    iterator = iter(items)
    while chunk := list(itertools.islice(iterator, size)):
        yield chunk
