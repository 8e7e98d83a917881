"""Merge-on-read tables that ingest batches of changes without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit, struct

from lexiloupe.columns import ID, REVISION, columns_except
from lexiloupe.operators.layout import get_latest_rows
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.store import TablePart, Store

MAX_PARTS = 16
_MAX_LISTED_FILES = 5000
_RANGE_BITS = 6

# Merges a table's base (oldest) part with all later changes to produce its current snapshot.
MergeRule = Callable[[DataFrame, DataFrame], DataFrame]


def appended(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Union `base` with `changes`. This is the merge rule for append-only tables."""
    return base.unionByName(changes)


@dataclass(frozen=True)
class SumMergeRule:
    """Merge rule that sums counts by key and drops rows whose counts are all zero."""

    keys: Sequence[str] = ()

    def __call__(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        count_cols = columns_except(base, *self.keys)
        totals_df = (
            appended(base, changes)
            .groupBy(*self.keys)
            .agg(*(F.sum(c).alias(c) for c in count_cols))
        )
        return totals_df.filter(reduce(or_, (col(name) != 0 for name in count_cols)))


@dataclass(frozen=True)
class UpsertMergeRule:
    """Merge rule for upserts that keeps the row with the highest version for each key.

    Set `is_searched` for tables that serve key lookups. They are written sorted by key, so each
    Parquet row group covers a narrow key range.
    """

    keys: list[str]
    version: list[str]
    is_searched: bool = True

    def __call__(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        # Most changes are inserts. Find the few updated keys from the key columns alone and
        # broadcast them to avoid shuffling the wide rows of the base table.
        matched_keys_df = changes.select(*self.keys).join(
            base.select(*self.keys), self.keys, "left_semi"
        )
        can_broadcast = LookupTable.measure(
            matched_keys_df, *self.keys
        ).fits_in_broadcast
        join_keys_df = broadcast(matched_keys_df) if can_broadcast else matched_keys_df
        candidates_df = appended(
            base.join(join_keys_df, self.keys, "left_semi"), changes
        )
        unchanged_df = base.join(join_keys_df, self.keys, "left_anti")
        return appended(
            unchanged_df, get_latest_rows(candidates_df, self.keys, self.version)
        )


BY_REVISION = UpsertMergeRule([ID], [REVISION])


class MergeOnReadStore:
    """A group of tables whose changes are committed together and merged on read.

    Appending a batch writes only that batch. Small parts are compacted periodically to keep reads
    cheap, and a large part is rewritten only once the newer parts add up to its size.
    """

    def __init__(self, store: Store, name: str, **rules: MergeRule):
        self.store = store
        self.name = name
        self._rules = rules

    @property
    def facts(self) -> Mapping:
        """The metadata recorded with the latest commit."""
        commit = self.store.latest(self.name)
        return commit.facts if commit else {}

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of a table."""
        return self._merged(table, self.store.get(self.name).tables[table])

    def history(self, table: str) -> DataFrame | None:
        """Return all stored rows, including superseded ones, or None if the table has no commit."""
        commit = self.store.latest(self.name)
        return commit.read(table) if commit and table in commit.tables else None

    def replace(self, tables: Mapping[str, DataFrame], **facts) -> None:
        """Overwrite the current contents with `tables`."""
        prepared_tables = {
            table: self._arranged(table, df) for table, df in tables.items()
        }
        self.store.commit(self.name, prepared_tables, **facts)

    def append(self, changes: Mapping[str, DataFrame], **facts) -> None:
        """Commit changes to some or all tables. Each DataFrame must have unique keys."""
        commit = self.store.latest(self.name)
        tables = dict(commit.tables) if commit else {}
        for table, df in changes.items():
            parts = [*tables.get(table, ()), *self._write(table, df)]
            tables[table] = (
                self._compacted(table, parts) if len(parts) > MAX_PARTS else parts
            )
        self.store.commit(
            self.name, tables, **{**(commit.facts if commit else {}), **facts}
        )

    def _merged(self, table: str, parts: Sequence[TablePart]) -> DataFrame:
        base = self.store.read(parts[:1])
        return (
            self._rules[table](base, self.store.read(parts[1:])) if parts[1:] else base
        )

    def _compacted(self, table: str, parts: list[TablePart]) -> list[TablePart]:
        sizes = [part.n_bytes for part in parts]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = next(candidates, len(parts) - 2)
        return parts[:start] + self._write(table, self._merged(table, parts[start:]))

    def _write(self, table: str, rows: DataFrame) -> list[TablePart]:
        return self.store.write(self.name, table, self._arranged(table, rows))

    def _arranged(self, table: str, rows: DataFrame) -> DataFrame:
        rule = self._rules[table]
        return (
            rows.orderBy(*rule.keys)
            if isinstance(rule, UpsertMergeRule) and rule.is_searched
            else rows
        )


def filter_newer_changes(
    changes: DataFrame, history_df: DataFrame, rule: UpsertMergeRule
) -> DataFrame:
    """Keep changes with a new key or a higher version, adding the stored row as `previous`."""
    key_lookup = LookupTable.measure(changes.select(*rule.keys), *rule.keys)
    in_range_df = history_df.filter(build_key_range_filter(changes, rule.keys[0]))
    stored_df = get_latest_rows(
        key_lookup.join(_prune_files_by_keys(key_lookup, in_range_df)),
        rule.keys,
        rule.version,
    )
    joined_df = changes.join(
        stored_df.select(*rule.keys, struct(*stored_df.columns).alias("previous")),
        rule.keys,
        "left",
    )
    previous = col("previous")
    stored_version = struct(*(previous[name].alias(name) for name in rule.version))
    return joined_df.filter(
        previous.isNull() | (struct(*rule.version) > stored_version)
    )


def build_key_range_filter(changes: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown filter of at most 64 ranges covering each change's integer `key`.

    Keys are bucketed by increasingly long bit prefixes, and the finest bucketing within the range
    limit is used.
    """
    shifts = range(64 - _RANGE_BITS, 0, -_RANGE_BITS)
    max_ranges = 1 << _RANGE_BITS
    keys_df = changes.select(
        col(key).cast("long"), explode(lit([*shifts])).alias("shift")
    )
    buckets_df = keys_df.groupBy("shift", expr(f"shiftright({key}, shift)")).agg(
        F.min(key), F.max(key)
    )
    ranges = ["false"]
    coarsest_first = buckets_df.orderBy(desc("shift")).take(
        len(shifts) * max_ranges + 1
    )
    for _, buckets in groupby(coarsest_first, lambda bucket: bucket.shift):
        finer_ranges = [f"{key} BETWEEN {low} AND {high}" for *_, low, high in buckets]
        if len(finer_ranges) > max_ranges:
            break
        ranges = finer_ranges
    return expr(" OR ".join(ranges))


def _prune_files_by_keys(key_lookup: LookupTable, history_df: DataFrame) -> DataFrame:
    """Skip files that contain no key in `key_lookup`, found by scanning only the key columns.

    If the keys span more than `_MAX_LISTED_FILES` files, pruning gains little and all are read.
    """
    path = col("_metadata.file_path")
    matched_files_df = (
        key_lookup.join(history_df.select(*key_lookup.keys, path.alias("path")))
        .select("path")
        .distinct()
    )
    paths = [row.path for row in matched_files_df.take(_MAX_LISTED_FILES + 1)]
    return (
        history_df
        if len(paths) > _MAX_LISTED_FILES
        else history_df.filter(path.isin(paths))
    )
