"""Deduplicate rows without shuffling those that have a unique key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import summarize

_WORDS = 1 << 18


@dataclass(frozen=True)
class DuplicateKeyBitmap:
    """A hash bitmap of a table's duplicate keys; ``marks`` is None if there are no duplicates.

    It has at most ``_WORDS`` rows of 64 bits, so it can always be broadcast. A unique key that collides
    with a duplicate key is shuffled unnecessarily, but this does not affect the result.
    """

    key: str
    marks: DataFrame | None

    @classmethod
    def of(cls, table: DataFrame, key: str) -> DuplicateKeyBitmap:
        """Build the bitmap eagerly, shuffling only the keys. Null is treated as a regular key value."""
        duplicate_keys_df = summarize(table, [key], _uses="count(*)").where("_uses > 1")
        bitmap_df = materialize_as_table(
            summarize(
                duplicate_keys_df,
                [f"{_word(key)} AS _word"],
                _bits=f"bit_or({_bit_mask(key)})",
            )
        )
        return cls(key, None if bitmap_df.isEmpty() else bitmap_df)

    def thin_out(
        self, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``deduplicate`` to the table's rows whose key may be duplicated; other rows are not shuffled."""
        if self.marks is None:
            return df
        joined_df = df.join(
            broadcast(self.marks), expr(f"_word = {_word(self.key)}"), "left"
        )
        is_candidate = expr(f"(coalesce(_bits, 0) & {_bit_mask(self.key)}) != 0")
        unique_df, candidates_df = (
            joined_df.where(condition).select(df.columns)
            for condition in (~is_candidate, is_candidate)
        )
        return unique_df.unionByName(deduplicate(candidates_df))


def _word(key: str) -> str:
    return f"pmod(shiftright(xxhash64({key}), 6), {_WORDS})"


def _bit_mask(key: str) -> str:
    return f"shiftleft(1L, int(xxhash64({key}) & 63))"
