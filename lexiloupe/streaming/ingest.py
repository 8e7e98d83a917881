"""Exactly-once ingestion of incoming CSV files into a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexiloupe.columns import ColumnNames
from lexiloupe.operators.corpus import to_documents
from lexiloupe.sources import csv_files
from lexiloupe.sources.inputs import INBOX_CORPUS
from lexiloupe.sources.ledger import MergeOnReadStore, appended
from lexiloupe.sources.store import Store
from lexiloupe.streaming.feed import BATCH_BYTES, start_stream, watch_files

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class CsvInbox:
    """A landing directory for review CSV files. Files must be added atomically, e.g. by a move."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        location: str,
        names: ColumnNames = ColumnNames(),
    ):
        self._spark = spark
        self._folder = input_dir
        self._names = names
        self._ledger = MergeOnReadStore(
            Store(spark, location), INBOX_CORPUS, documents=appended, rejected=appended
        )

    def follow(
        self, interval: str | None = None, batch_bytes: int = BATCH_BYTES
    ) -> StreamingQuery:
        """Start or resume the streaming query that ingests unprocessed files."""
        reader = watch_files(self._spark, _FILE_SCHEMA, batch_bytes).format(
            "binaryFile"
        )
        files_df = reader.load(self._folder, pathGlobFilter=csv_files.CSV_GLOB)
        parsed_df = csv_files.parse_file_stream(files_df, self._names)
        return start_stream(parsed_df, self._ledger, self._append, interval)

    def documents(self) -> DataFrame:
        """Return the records that have text, from all files accepted so far."""
        return self._ledger.read("documents")

    def rejected(self) -> DataFrame:
        """Return rejected files with reasons, including zero-byte files now in the directory."""
        zero_byte_files_df = csv_files.parse_zero_byte_files(self._spark, self._folder)
        return self._ledger.read("rejected").unionByName(
            csv_files.get_rejected_files(zero_byte_files_df)
        )

    def _append(self, batch_df: DataFrame, **facts) -> None:
        parsed_df = csv_files.parse_deferred_files(batch_df, self._folder, self._names)
        changes = {
            "documents": to_documents(csv_files.get_accepted_records(parsed_df)),
            "rejected": csv_files.get_rejected_files(parsed_df),
        }
        self._ledger.append(changes, **facts)
