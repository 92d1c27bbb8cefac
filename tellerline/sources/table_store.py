"""A directory of Parquet tables with atomic multi-table commits.

Spark writes each commit's rows to new directories, ``<table>/part=<name>``. A small manifest in ``_commits`` then lists
all live parts. Readers use the latest manifest, so they never see partial output from a failed write, and recovery
reads a single file no matter how long the job has run. A store supports only one writer at a time.

Size-tiered compaction limits each table to ``MAX_PARTS`` parts. The newest parts are merged, along with each preceding
part that is no larger than their combined size. This bounds write amplification: a row is rewritten only when its part
doubles in size, and a large table only once the accumulated changes match its size.
"""

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tellerline.session import prepare, run_concurrently
from tellerline.sources.files import HadoopFolder
from tellerline.sources.scratch import ScratchFolder

MAX_PARTS = 20
# How long superseded files remain available to readers of older snapshots.
RETENTION_SECONDS = 3600

_COMMIT_LOG_DIR = "_commits"

# An inclusive (min, max) range.
Span = tuple[int, int]


@dataclass(frozen=True)
class TableChange:
    """A write to one table: an append, an upsert by ``key``, or a full overwrite if ``replaces`` is set.

    ``keep`` is a retention predicate; stored rows that do not match it may be dropped during compaction.
    """

    table: str
    rows: DataFrame
    key: Sequence[str] = ()
    replaces: bool = False
    partition_by: Sequence[str] = ()
    keep: Column | None = None


class TablePart(NamedTuple):
    """A directory of data files, with its size in bytes and the time or ID range (``span``) its commits cover."""

    name: str
    size: int
    span: Span


class Table(NamedTuple):
    schema_json: str
    key: Sequence[str]
    parts: Sequence[TablePart]


@dataclass(frozen=True)
class Snapshot:
    """The store's state at version ``commits``. ``notes`` holds writer metadata that persists until overwritten."""

    commits: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> Self:
        manifest = json.loads(text)
        tables = {
            table: Table(
                schema,
                key,
                [TablePart(name, size, tuple(span)) for name, size, span in parts],
            )
            for table, (schema, key, parts) in manifest["tables"].items()
        }
        return cls(manifest["commits"], tables, manifest["notes"])

    def entries(self) -> set[str]:
        """Return the relative paths of this snapshot's parts and manifest."""
        part_paths = {
            _part_path(table, part.name)
            for table, metadata in self.tables.items()
            for part in metadata.parts
        }
        return part_paths | {_log_entry_path(self.commits)}


class TableStore:
    """Transactional tables under ``root``, which defaults to a temporary directory scoped to the application.

    An instance deletes only the files it wrote itself, ``RETENTION_SECONDS`` after they are superseded.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = prepare(spark)
        self.root = root or ScratchFolder(spark, "tables").path
        self._files = HadoopFolder(spark, self.root)
        self._snapshot = Snapshot()
        self._checked_at = float("-inf")
        # Maps each path this instance wrote to the time it became unreferenced (None until then).
        self._written: dict[str, float | None] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        now = time.monotonic()
        cached_version = self._snapshot.commits
        # After a long idle period, the manifest following the cached version may already have expired.
        if now - self._checked_at >= RETENTION_SECONDS / 2 or self._files.holds(
            _log_entry_path(cached_version + 1)
        ):
            for latest_manifest in self._files.names(_COMMIT_LOG_DIR)[-1:]:
                self._snapshot = Snapshot.from_json(
                    self._files.read_text(f"{_COMMIT_LOG_DIR}/{latest_manifest}")
                )
        self._checked_at = now
        return self._snapshot

    @contextmanager
    def transaction(self, span: Span = (0, 0), **notes) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically when the block exits without an error.

        ``span`` is the time or ID range the commit covers, which lets ``parts`` prune data in later reads.
        """
        current = self.snapshot()
        pending = Snapshot(
            current.commits + 1, dict(current.tables), current.notes | notes
        )
        yield Transaction(self, pending, span)
        HadoopFolder(self.spark, f"{self.root}/{_COMMIT_LOG_DIR}").publish_text(
            _log_file_name(pending.commits), json.dumps(vars(pending))
        )
        self._snapshot, self._written[_log_entry_path(pending.commits)] = pending, None
        self._remove_expired()

    def commit(self, *changes: TableChange, span: Span = (0, 0), **notes) -> None:
        with self.transaction(span, **notes) as transaction:
            transaction.write(*changes)

    def holds(self, table: str) -> bool:
        return table in self.snapshot().tables

    def parts(
        self, table: str, overlapping: Sequence[Span] | None = None
    ) -> list[TablePart]:
        """Return the table's parts, oldest first, optionally pruned to those that overlap any of the given ranges."""
        parts = self.snapshot().tables[table].parts if self.holds(table) else []
        return [
            part
            for part in parts
            if overlapping is None or _overlaps_any(part.span, overlapping)
        ]

    def read(self, table: str, opening: DataFrame | None = None) -> DataFrame:
        """Read the table at the latest commit, or return the initial state ``opening`` if it does not exist yet."""
        if self.holds(table):
            return self.read_parts(table, self.parts(table))
        if opening is None:
            raise LookupError(f"{self.root} has no table {table!r} yet")
        return opening

    def read_parts(
        self, table: str, parts: Sequence[TablePart], metadata: Table | None = None
    ) -> DataFrame:
        """Read ``parts``. Keyed tables are merged on read, with rows in later parts superseding earlier ones."""
        metadata = metadata or self.snapshot().tables[table]
        schema = StructType.fromJson(json.loads(metadata.schema_json)).add(
            "part", StringType()
        )

        def scan_parts(selected_parts: Sequence[TablePart]) -> DataFrame:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table}"
            )
            return reader.parquet(
                *(
                    f"{self.root}/{_part_path(table, part.name)}"
                    for part in selected_parts
                )
            ).select(*schema.names)

        if not metadata.key or len(parts) == 1:
            return scan_parts(parts).drop("part")
        base = scan_parts(parts[:1]).drop("part")
        latest_updates = (
            scan_parts(parts[1:])
            .groupBy(*metadata.key)
            .agg(F.max_by(F.struct(*base.columns), "part").alias("row"))
        )
        return _upsert_rows(base, latest_updates.select("row.*"), metadata.key)

    def merge(
        self,
        table: str,
        rows: DataFrame,
        *,
        key: Sequence[str] = (),
        opening: DataFrame | None = None,
        keep: Column | None = None,
    ) -> TableChange:
        """Build a ``TableChange`` that merges ``rows`` into a state table, seeded with ``opening`` on first write."""
        if not self.holds(table):
            rows = rows if opening is None else _upsert_rows(opening, rows, key)
            rows = rows if keep is None else rows.where(keep)
        return TableChange(table, rows, key, keep=keep)

    def write_part(self, change: TableChange, name: str, span: Span) -> TablePart:
        """Write the rows of ``change`` as a new part, which is invisible to readers until a commit references it."""
        part_path = _part_path(change.table, name)
        self._written[part_path] = None
        # Rebalance so that a small partition is written as one file while a large one is split across tasks.
        rows = (
            change.rows.hint("rebalance", *change.partition_by)
            if change.partition_by
            else change.rows
        )
        rows.write.partitionBy(*change.partition_by).parquet(f"{self.root}/{part_path}")
        return TablePart(name, self._files.size_of(part_path), span)

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or failed commits. Those from earlier runs need manual cleanup."""
        snapshot = self.snapshot()
        in_progress_prefix = f"part={snapshot.commits + 1:010d}"
        listing = (
            (table, name)
            for table in snapshot.tables
            for name in self._files.names(table)
        )
        candidate_paths = {
            f"{table}/{name}"
            for table, name in listing
            if "part=" < name < in_progress_prefix
        }
        return sorted(
            f"{self.root}/{path}" for path in candidate_paths - snapshot.entries()
        )

    def _remove_expired(self) -> None:
        now = time.monotonic()
        for path in self._written.keys() - self._snapshot.entries():
            self._written[path] = self._written[path] or now
            if now - self._written[path] >= RETENTION_SECONDS:
                self._files.remove(path)
                del self._written[path]


class Transaction:
    """The staged writes of a pending commit. Each table may be written at most once per transaction."""

    def __init__(self, store: TableStore, result: Snapshot, span: Span) -> None:
        self._store = store
        self._tables = result.tables
        self._name = f"{result.commits:010d}-{uuid4().hex[:12]}"
        self._span = span

    def write(self, *changes: TableChange) -> None:
        """Write ``changes`` concurrently."""
        run_concurrently(
            self._store.spark, (partial(self._write, change) for change in changes)
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and read them back from storage for reuse in subsequent changes."""
        self._write(TableChange(table, rows))
        return self._store.read_parts(
            table, self._tables[table].parts[-1:], self._tables[table]
        )

    def _write(self, change: TableChange) -> None:
        parts = (
            []
            if change.replaces or change.table not in self._tables
            else self._tables[change.table].parts
        )
        if len(parts) >= MAX_PARTS:
            parts = self._compacted(change, parts)
        new_part = self._store.write_part(change, f"{self._name}-new", self._span)
        self._tables[change.table] = Table(
            change.rows.schema.json(), change.key, [*parts, new_part]
        )

    def _compacted(
        self, change: TableChange, parts: Sequence[TablePart]
    ) -> list[TablePart]:
        start = len(parts) - 2
        while start and parts[start - 1].size <= sum(
            part.size for part in parts[start:]
        ):
            start -= 1
        rows = self._store.read_parts(
            change.table, parts[start:], self._tables[change.table]
        )
        # Skip retention when partially compacting a keyed table: dropping a row could resurrect its older version.
        if change.keep is not None and not (change.key and start):
            rows = rows.where(change.keep)
        compacted = TableChange(change.table, rows, partition_by=change.partition_by)
        return [
            *parts[:start],
            self._store.write_part(
                compacted, f"{self._name}-merged", covering_span(parts[start:])
            ),
        ]


def covering_span(parts: Sequence[TablePart]) -> Span:
    """Return the smallest range that covers the spans of all ``parts``."""
    return min(part.span[0] for part in parts), max(part.span[1] for part in parts)


def _overlaps_any(span: Span, others: Sequence[Span]) -> bool:
    return any(low <= span[1] and span[0] <= high for low, high in others)


def _log_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _log_entry_path(version: int) -> str:
    return f"{_COMMIT_LOG_DIR}/{_log_file_name(version)}"


def _part_path(table: str, part_name: str) -> str:
    return f"{table}/part={part_name}"


def _upsert_rows(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    if key:
        update_keys = rows.select(*(F.col(name).alias(f"new_{name}") for name in key))
        target = target.join(
            update_keys,
            [F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in key],
            "left_anti",
        )
    return target.unionByName(rows)
