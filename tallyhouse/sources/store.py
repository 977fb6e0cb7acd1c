"""A versioned store of Parquet tables with atomic multi-table commits.

A job writes its tables to new directories, then publishes them by creating a small, numbered version
manifest that lists those directories. Readers use the latest manifest, so they always see a consistent
snapshot, and partial writes from a failed job are never visible. Nothing is overwritten or deleted.
A store supports one writer at a time; a second, concurrent writer fails when it publishes.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.execution import run_concurrently
from tallyhouse.session import new_scratch_path
from tallyhouse.sources import files
from tallyhouse.sources.schemas import MissingEntityError

_log = logging.getLogger(__name__)


class TableStore:
    """A directory of versioned tables."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        self.spark = spark
        self.folder = root_dir.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> TableStore:
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, prefix))

    def current(self) -> StoreVersion:
        """Return the latest published version, or an empty version 0 if nothing has been published."""
        return self.edition(self._latest_number())

    def edition(self, number: int) -> StoreVersion:
        """Return the published version with the given number."""
        manifest = (
            files.read_json(self.spark, self.record_path(number))
            if number
            else {"tables": {}, "notes": {}}
        )
        return StoreVersion(self, number, manifest["tables"], manifest["notes"])

    def draft(self, name: str | None = None) -> DraftVersion:
        """Start a draft based on the current version, or resume the draft saved under ``name``."""
        return DraftVersion(self.current(), name or uuid.uuid4().hex[:12])

    def publish(self, tables: Mapping[str, DataFrame]) -> StoreVersion:
        """Atomically replace the given tables and return the new version."""
        draft = self.draft()
        draft.replace_all(tables)
        return draft.publish()

    def record_path(self, number: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.folder}/editions/{number:010d}.json"

    def _latest_number(self) -> int:
        """Find the latest version by binary search; numbers are contiguous, so no directory listing is needed."""
        low, high = 0, 1
        while files.exists(self.spark, self.record_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self.record_path(mid)):
                low = mid
            else:
                high = mid
        return low


class StoreVersion(Mapping[str, DataFrame]):
    """A consistent snapshot of the store's tables, keyed by name and unaffected by later versions."""

    def __init__(
        self,
        store: TableStore,
        number: int,
        tables: Mapping[str, Any],
        notes: Mapping[str, Any],
    ) -> None:
        self.store = store
        self.number = number
        self.notes = dict(notes)
        self._tables = dict(tables)
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def paths(self, name: str) -> list[str]:
        """Return a table's Parquet directories, oldest first. Non-Spark readers can also use these paths."""
        if name not in self:
            raise MissingEntityError([name], f"The store {self.store.folder}")
        return [f"{self.store.folder}/{part}" for part in self._tables[name]["parts"]]

    def read(self, name: str, parts: slice = slice(None)) -> DataFrame:
        """Read a table or a slice of its appended parts. The DataFrame is reused, so files are listed only once."""
        paths = tuple(self.paths(name)[parts])
        if paths not in self._opened:
            self._opened[paths] = self.store.spark.read.schema(
                self._tables[name]["schema"]
            ).parquet(*paths)
        return self._opened[paths]

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)


class DraftVersion(StoreVersion):
    """An unpublished version that the writer can read and validate before it becomes visible to readers."""

    def __init__(self, base: StoreVersion, name: str) -> None:
        super().__init__(base.store, base.number + 1, base._tables, base.notes)
        self._prefix = f"data/{name}"
        self.folder = f"{self.store.folder}/{self._prefix}"
        self._saved_path = f"{self.folder}/saved.json"
        is_saved = files.exists(self.store.spark, self._saved_path)
        self._written: dict[str, Any] = (
            files.read_json(self.store.spark, self._saved_path) if is_saved else {}
        )
        self._tables.update(self._written)

    def clear(self) -> None:
        """Remove the tables inherited from the base version from this draft."""
        self._tables = dict(self._written)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the full contents of a table."""
        self._write(name, df, [], partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.store.spark,
            {name: partial(self.replace, name, df) for name, df in tables.items()},
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting it."""
        self._write(name, df, self._tables[name]["parts"] if name in self else [], ())

    def has_written(self, name: str) -> bool:
        """Return whether this draft wrote the table, as opposed to inheriting it from the base version."""
        return name in self._written

    def save(self) -> None:
        """Save the draft's progress without publishing, so a later draft with the same name can resume it."""
        if not files.exists(self.store.spark, self._saved_path):
            files.create_json(self.store.spark, self._saved_path, self._written)

    def publish(self, **notes: Any) -> StoreVersion:
        """Publish the draft as the current version, storing ``notes`` as metadata in the same commit."""
        manifest = {"tables": self._tables, "notes": {**self.notes, **notes}}
        files.create_json(
            self.store.spark, self.store.record_path(self.number), manifest
        )
        _log.info(
            "Published edition %d of %s with new %s",
            self.number,
            self.store.folder,
            ", ".join(self._written),
        )
        return StoreVersion(
            self.store, self.number, manifest["tables"], manifest["notes"]
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        existing_parts: list[str],
        partition_by: Sequence[str],
    ) -> None:
        part = f"{self._prefix}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(
            f"{self.store.folder}/{part}",
            partitionBy=list(partition_by) or None,
            compression="zstd",
        )
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        self._tables[name] = self._written[name] = {
            "schema": schema,
            "parts": [*existing_parts, part],
        }
