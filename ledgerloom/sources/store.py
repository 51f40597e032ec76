"""Parquet tables that jobs update in atomic batches.

A batch writes only its new or changed rows to new directories, then creates a single commit marker
that lists every table's directories. Readers use the latest marker, so a job that fails at any
point leaves all tables in their last committed state. An optional batch label lets a job detect
work it has already committed. Nothing is ever overwritten or deleted. Concurrency control is
optimistic: if two batches start from the same state, the second to commit fails.

    <store>/<table>/000007-<token>    rows inserted or updated by batch 7
    <store>/_commits/000007           commit marker for batch 7
    <store>/_labels/<label>/000007    index entry: batch 7 may have this label
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit
from pyspark.sql.types import StructType

from ledgerloom.functions.logic import any_of
from ledgerloom.schemas import Keys
from ledgerloom.skew import join_lookup, top_k_per_key
from ledgerloom.sources.filesystem import (
    create_marker,
    iter_entry_names,
    exists,
    make_folder,
    read_marker,
)

# A keyed table's deltas are compacted once the table spans this many directories.
MAX_PARTS = 24
_MAX_KEY_RANGES = 64


@dataclass(frozen=True)
class Table:
    """A table definition. Writes are upserts if the table has a ``key``, and appends otherwise.

    Setting ``sorted_by`` to a numeric key column enables data skipping in lookups. If the table has
    an ``owner`` (parent table), its rows belong to the parent row with the same key and batch.
    Rewriting the parent row replaces all of its child rows, even if no new ones are written.
    """

    name: str
    ddl: str
    key: Keys = ()
    sorted_by: str | None = None
    owner: "Table | None" = None

    @property
    def schema(self) -> StructType:
        """The declared columns plus ``batch``, the number of the batch that wrote the row."""
        return StructType.fromDDL(f"{self.ddl}, batch bigint")


@dataclass(frozen=True)
class Store:
    """A directory of tables that are updated together atomically."""

    spark: SparkSession
    path: str

    def batch_of(self, label: str) -> int | None:
        """Return the number of the first committed batch with this label, or ``None``."""
        attempted = sorted(
            map(int, iter_entry_names(self.spark, self._label_folder(label)))
        )
        committed = filter(self._is_committed, attempted)
        return next((n for n in committed if self._commit(n)["label"] == label), None)

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been committed."""
        return self.batch_of(label) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._parts(table)
        if table.owner:
            return _filter_current_versions(
                self._scan(table, parts), self.read(table.owner), table
            )
        if not table.key or len(parts) < 2:
            return self._scan(table, parts)
        # The base usually holds most of the rows, so use an anti join to avoid sorting it.
        base = self._scan(table, parts[:1])
        deltas = self._scan(table, parts[1:])
        unchanged = base.join(deltas, list(table.key), "left_anti")
        return _get_latest_versions(deltas, table).unionByName(unchanged)

    def lookup(
        self, table: Table, lookup_df: DataFrame, keys: Keys | None = None
    ) -> DataFrame:
        """Return the current rows matching ``lookup_df`` on ``keys`` (all or part of the key)."""
        keys = keys or table.key
        parts = self._parts(table)
        versions = self._scan(table, parts)
        if not parts:
            return versions
        if table.sorted_by in keys:
            versions = versions.filter(_build_range_filter(lookup_df, table.sorted_by))
        if table.owner:
            return _filter_current_versions(
                versions, self.lookup(table.owner, lookup_df, keys), table
            )
        matched = join_lookup(
            versions, lookup_df.select(*keys).distinct(), keys, "left_semi"
        )
        return _get_latest_versions(matched, table) if table.key else matched

    @contextmanager
    def batch(self, label: str = "unlabelled") -> Iterator["Batch"]:
        """Atomically commit all writes in the block. Nothing is committed if the block raises."""
        number, parts = self._state()
        batch = Batch(self, label, number, f"{number:06d}-{uuid.uuid4().hex}", parts)
        yield batch
        make_folder(self.spark, f"{self._label_folder(label)}/{number:06d}")
        manifest = json.dumps({"label": label, "parts": parts})
        create_marker(self.spark, self._marker(number), manifest)
        for table in batch.keyed_tables:
            base, *deltas = parts[table.name]
            if len(deltas) + 1 >= MAX_PARTS:
                self._rewrite(
                    table,
                    _get_latest_versions(self._scan(table, deltas), table),
                    beside=[base],
                )

    def compact(self, table: Table) -> None:
        """Rewrite the table's current rows as a new base."""
        self._rewrite(table, self.read(table), beside=[])

    def _rewrite(self, table: Table, rows: DataFrame, beside: list[str]) -> None:
        with self.batch("compaction") as batch:
            _write_table(rows, table, f"{self.path}/{table.name}/{batch.token}")
            batch.parts[table.name] = [*beside, batch.token]

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        paths = (f"{self.path}/{table.name}/{part}" for part in parts)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _label_folder(self, label: str) -> str:
        return f"{self.path}/_labels/{quote(label, safe='')}"

    def _marker(self, number: int) -> str:
        return f"{self.path}/_commits/{number:06d}"

    def _is_committed(self, number: int) -> bool:
        return exists(self.spark, self._marker(number))

    def _commit(self, number: int) -> dict:
        return json.loads(read_marker(self.spark, self._marker(number)))

    def _state(self) -> tuple[int, dict[str, list[str]]]:
        """Return the commit count and each table's parts, using binary search to avoid listing."""
        upper_bound = 1
        while self._is_committed(upper_bound - 1):
            upper_bound *= 2
        count = bisect_left(
            range(upper_bound), True, key=lambda n: not self._is_committed(n)
        )
        return count, self._commit(count - 1)["parts"] if count else {}

    def _parts(self, table: Table) -> list[str]:
        """Return the table's committed directories: the base, then the deltas in commit order."""
        return self._state()[1].get(table.name, [])


@dataclass(frozen=True)
class Batch:
    """A set of writes that become visible atomically on commit."""

    store: Store
    label: str
    number: int
    token: str
    parts: dict[str, list[str]]
    keyed_tables: list[Table] = field(default_factory=list)

    def write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Write rows to a table and read them back.

        Call this at most once per table per batch, with at most one row per key.
        """
        path = f"{self.store.path}/{table.name}/{self.token}"
        _write_table(rows.withColumn("batch", lit(self.number)), table, path)
        self.parts.setdefault(table.name, []).append(self.token)
        if table.key:
            self.keyed_tables.append(table)
        return self.store.spark.read.schema(table.schema).parquet(path)


def _filter_current_versions(
    rows: DataFrame, owner_rows: DataFrame, table: Table
) -> DataFrame:
    join_keys = [*table.owner.key, "batch"]
    return join_lookup(rows, owner_rows.select(*join_keys), join_keys, "left_semi")


def _write_table(rows: DataFrame, table: Table, path: str) -> None:
    rows = rows.to(table.schema)
    (
        rows.sortWithinPartitions(table.sorted_by) if table.sorted_by else rows
    ).write.parquet(path)


def _get_latest_versions(versions: DataFrame, table: Table) -> DataFrame:
    return top_k_per_key(versions, table.key, [desc("batch")], k=1).drop("place")


def _build_range_filter(lookup_df: DataFrame, name: str) -> Column:
    """Build a few range predicates that cover the lookup values, for Parquet predicate pushdown."""
    value = col(name)
    min_max_aggs = (F.min(name), F.max(name))
    min_value, max_value = lookup_df.agg(*min_max_aggs).first()
    if min_value is None:
        return lit(False)
    bucket_width = (max_value - min_value) // _MAX_KEY_RANGES + 1
    ranges = lookup_df.groupBy(floor(value / bucket_width)).agg(*min_max_aggs).collect()
    return any_of(
        expr(f"{name} >= {low} AND {name} <= {high}") for _, low, high in ranges
    )
