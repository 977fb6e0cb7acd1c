"""A merge-on-read table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallyhouse.operators.relational import latest_by
from tallyhouse.sources.store import DraftVersion, StoreVersion, TableStore


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``; a row that fails the ``keep`` predicate deletes its key.

    An upsert writes only the changed rows as a delta, which is merged with the base snapshot on read.
    Once there are more than ``max_overlays`` deltas, they are compacted into a new base snapshot.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    keep: str = "true"
    max_overlays: int = 16

    def exists(self) -> bool:
        """Return whether the table exists in the current store version."""
        return self.name in self.store.current()

    def read(self, version: StoreVersion | None = None) -> DataFrame:
        """Read the table at ``version``, defaulting to the current version."""
        return self._current_rows(
            self.store.current() if version is None else version
        ).drop("_edition")

    def upsert(self, changes_df: DataFrame, **notes: Any) -> None:
        """Atomically upsert ``changes_df``, which must contain at most one row per key."""
        draft = self.store.draft()
        self.stage(draft, changes_df)
        draft.publish(**notes)

    def stage(self, draft: DraftVersion, changes_df: DataFrame) -> None:
        """Stage ``changes_df`` in a draft, to be published together with the draft's other tables."""
        versioned_df = changes_df.selectExpr("*", f"{draft.number}L AS _edition")
        draft.append(
            self.name,
            versioned_df if self.name in draft else versioned_df.where(self.keep),
        )
        if len(draft.paths(self.name)) > self.max_overlays + 1:
            draft.replace(self.name, self._current_rows(draft))

    def _current_rows(self, version: StoreVersion) -> DataFrame:
        base_df = version.read(self.name, slice(1))
        if len(version.paths(self.name)) == 1:
            return base_df
        delta_df = latest_by(
            version.read(self.name, slice(1, None)), self.key, ["_edition"]
        )
        join_condition = [
            base_df[column].eqNullSafe(delta_df[column]) for column in self.key
        ]
        return base_df.join(delta_df, join_condition, "left_anti").unionByName(
            delta_df.where(self.keep)
        )
