"""Versioned storage for named outputs, with atomic multi-table commits.

A feature set or model consists of several tables, and separate writes are not transactional. Each
table is therefore written to a new directory, and a small JSON commit record listing those
directories is written last. Readers use only the latest record. As a result, a new commit replaces
an output without deleting anything, a crash leaves the previous version intact, and partially
written directories are never read.

    <root>/<name>/_commits/00000001.json
    <root>/<name>/<table>-<time>-<token>/part-*
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lexiloupe.errors import NotPublished
from lexiloupe.session import run_concurrently
from lexiloupe.sources.files import Folder

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
}
# With a `nullValue` that never occurs in the data, an unquoted empty CSV field is read as null and
# a quoted one as an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
}


def _commit_record_path(name: str, version: int) -> str:
    return f"{name}/_commits/{version:08d}.json"


def _new_part_path(name: str, table: str) -> str:
    return f"{name}/{table}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class TablePart:
    """One data directory of a table. The path is relative so that the store can be relocated.

    When tables share a directory, `columns` maps each table's column names to the stored columns.
    If `present_in` is set, the table is filtered to rows where that stored column is not null.
    `divisors` maps a column name to the stored column that its values are divided by on read.
    """

    path: str
    format: str
    schema: str
    n_bytes: int
    columns: Mapping[str, str] | None = None
    present_in: str | None = None
    divisors: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Record:
    """One committed version of an output, with its table locations and metadata."""

    store: Store
    name: str
    version: int
    created_at: str
    tables: Mapping[str, Sequence[TablePart]]
    facts: Mapping

    @property
    def parts(self) -> list[TablePart]:
        """The parts of all tables in this commit."""
        return [part for table_parts in self.tables.values() for part in table_parts]

    def read(self, table: str) -> DataFrame:
        """Read one of the output's tables."""
        return self.store.read(self.tables[table])

    def locations(self, table: str) -> list[str]:
        """Return the data directories of a table, for use by external tools."""
        return [self.store.folder.locate(part.path) for part in self.tables[table]]

    def is_intact(self) -> bool:
        """Return whether the size of every data directory still matches its recorded size."""
        return all(
            self.store.folder.size(part.path) == part.n_bytes for part in self.parts
        )


class Store:
    """Versioned outputs under one root path. Assumes a single writer per output at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._seen_versions: dict[str, int] = {}

    def write(
        self, name: str, table: str, df: DataFrame, format: str = "parquet"
    ) -> list[TablePart]:
        """Write a table for the output `name`. It is not visible to readers until committed."""
        path = _new_part_path(name, table)
        df.write.format(format).options(**_WRITE_OPTIONS[format]).save(
            self.folder.locate(path)
        )
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        return [TablePart(path, format, schema, self.folder.size(path))]

    def read(self, parts: Sequence[TablePart]) -> DataFrame:
        """Read table parts using the schema recorded at write time."""
        first_part = parts[0]
        reader = self.spark.read.format(first_part.format).options(
            **_READ_OPTIONS[first_part.format]
        )
        df = reader.schema(first_part.schema).load(
            [self.folder.locate(part.path) for part in parts]
        )
        if first_part.present_in:
            df = df.filter(df[first_part.present_in].isNotNull())
        if not first_part.columns:
            return df
        ratio_columns = {
            name: df[first_part.columns[name]] / df[divisor]
            for name, divisor in (first_part.divisors or {}).items()
        }
        return df.select(*{**first_part.columns, **ratio_columns}.values()).toDF(
            *first_part.columns
        )

    def commit(
        self, name: str, tables: Mapping[str, DataFrame | Sequence[TablePart]], **facts
    ) -> Record:
        """Commit `tables` as the next version of `name`, first writing any DataFrames as Parquet."""

        def prepare_parts(table: str) -> list[dict]:
            parts = tables[table]
            if isinstance(parts, DataFrame):
                parts = self.write(name, table, parts)
            return [asdict(part) for part in parts]

        parts_by_table = dict(
            zip(tables, run_concurrently(self.spark, prepare_parts, tables))
        )
        payload = {
            "version": self._newest_version(name) + 1,
            "created_at": datetime.now(UTC).isoformat(),
            "tables": parts_by_table,
            "facts": facts,
        }
        record_json = json.dumps(payload, ensure_ascii=False, indent=1)
        self.folder.create_text(
            _commit_record_path(name, payload["version"]), record_json
        )
        self._seen_versions[name] = payload["version"]
        return self._parse(name, record_json)

    def export(
        self, name: str, table: str, df: DataFrame, format: str = "parquet", **facts
    ) -> Record:
        """Write and commit a single-table output as `parquet`, `csv` or `json`."""
        return self.commit(name, {table: self.write(name, table, df, format)}, **facts)

    def latest(self, name: str) -> Record | None:
        """Return the latest commit of `name`, if any, without validating its data files."""
        version = self._newest_version(name)
        if not version:
            return None
        return self._parse(
            name, self.folder.read_text(_commit_record_path(name, version))
        )

    def _newest_version(self, name: str) -> int:
        """Return the latest version number, or 0 if there are no commits.

        Versions are consecutive from 1, so an exponential search avoids listing the directory.
        """
        version = self._seen_versions.get(name, 0)
        step = 1
        while step:
            if self.folder.exists(_commit_record_path(name, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_versions[name] = version
        return version

    def find(self, name: str) -> Record | None:
        """Return the latest commit of `name`, or None if it is missing or not intact."""
        record = self.latest(name)
        return record if record and record.is_intact() else None

    def current(self, name: str, signature: str) -> Record | None:
        """Like `find`, but also require the commit's input signature to match `signature`."""
        record = self.find(name)
        return record if record and record.facts.get("signature") == signature else None

    def get(self, name: str) -> Record:
        """Return the latest commit of `name`. Raise `NotPublished` if missing or not intact."""
        record = self.latest(name)
        if record is None:
            raise NotPublished(
                f"{name!r} is unknown or unfinished in {self.folder.location}"
            )
        if not record.is_intact():
            raise NotPublished(
                f"files of {name!r} are missing from {self.folder.location}"
            )
        return record

    def unused_folders(self) -> list[str]:
        """List unreferenced table directories, superseded by a commit or orphaned by a crash.

        The library never deletes them. They are safe to delete when no job is using this location.
        """
        names = (
            log_dir.removesuffix("/_commits")
            for log_dir in self.folder.matches("{*,*/*}/_commits")
        )
        # A record one level down may belong to a nested store, with paths relative to that store.
        referenced_paths = {
            posixpath.join(root, part.path)
            for record in filter(None, map(self.latest, names))
            for root in ("", posixpath.dirname(record.name))
            for part in record.parts
        }
        part_paths = self.folder.matches("{*,*/*}/*-????????T??????-????????")
        return sorted(
            self.folder.locate(path)
            for path in part_paths
            if path not in referenced_paths
        )

    def _parse(self, name: str, record_json: str) -> Record:
        payload = json.loads(record_json)
        tables = {
            table: [TablePart(**part) for part in parts]
            for table, parts in payload.pop("tables").items()
        }
        return Record(self, name, tables=tables, **payload)
