"""Exact bigram counts, stored as adjacency lists of each unit's successors and predecessors.

A corpus has nearly as many distinct bigrams as tokens, so one row per bigram would be several times
larger than the text. Bigrams are shuffled and stored as packed integer arrays instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from tallyhouse.llm.words import RaggedArray
from tallyhouse.operators.execution import materialize_as_table

AFTER, BEFORE = "after", "before"
# Neighbour counts for the units in one partition (lane). Predecessor ids are offset by the number of units.
BLOCKS_SCHEMA = "lane int, units binary, others binary, counts binary"
_ADJACENCY_SCHEMA = f"unit int, {AFTER} binary, {AFTER}_counts binary, {BEFORE} binary, {BEFORE}_counts binary"


@dataclass(frozen=True)
class BigramLayout:
    """Packed bigram layout for a corpus of ``tokens`` tokens. ``units`` are partitioned into lanes, one per task."""

    units: int
    tokens: int
    tokens_per_lane: int = 1 << 20

    @property
    def lanes(self) -> int:
        return min(self.units, 1 + self.tokens // self.tokens_per_lane)

    @property
    def count_type(self) -> np.dtype:
        return np.min_scalar_type(self.tokens)

    def blocks(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        counts: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Pack bigrams as ``BLOCKS_SCHEMA``, indexed under both units. ``counts`` are signed and default to 1 each."""
        unit_ids = np.concatenate([left_ids, right_ids], dtype=np.int64)
        neighbour_ids = np.concatenate([right_ids, left_ids + self.units])
        n_cols = 2 * self.units
        rows_per_partition = self.units // self.lanes + 1
        local_rows, partition_ids = _fast_divmod(unit_ids, self.lanes)
        cells = (
            partition_ids * rows_per_partition + local_rows
        ) * n_cols + neighbour_ids
        cells, counts = (
            np.unique(cells, return_counts=True)
            if counts is None
            else _sum_by_cell([cells], [counts, counts])
        )
        rows, neighbour_ids = _fast_divmod(cells, n_cols)
        partition_ids, local_rows = _fast_divmod(rows, rows_per_partition)
        offsets = _run_boundaries(partition_ids)
        columns = {
            "units": local_rows * self.lanes + partition_ids,
            "others": neighbour_ids,
            "counts": counts,
        }
        packed = {
            name: _pack(values, offsets, np.int32) for name, values in columns.items()
        }
        return pa.record_batch(
            {"lane": partition_ids[offsets[:-1]].astype(np.int32), **packed}
        )

    def lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a partition's blocks into one row per unit. Memory scales with the number of distinct bigrams."""
        n_cols, cells, counts = (
            2 * self.units,
            [np.zeros(0, np.int64)],
            [np.zeros(0, np.int64)],
        )
        for batch in batches:
            unit_ids, neighbour_ids, batch_counts = (
                _unpack(batch[name], np.int32).values
                for name in ("units", "others", "counts")
            )
            cells.append(unit_ids.astype(np.int64) * n_cols + neighbour_ids)
            counts.append(batch_counts.copy())
            if sum(map(len, cells)) > 2 * max(len(cells[0]), self.tokens_per_lane):
                cells, counts = ([merged] for merged in _sum_by_cell(cells, counts))
        cells, counts = _sum_by_cell(cells, counts)
        (unit_ids, neighbour_ids), counts = (
            _fast_divmod(cells[counts > 0], n_cols),
            counts[counts > 0],
        )
        adjacency = RaggedArray(neighbour_ids, _run_boundaries(unit_ids))
        columns = {"unit": unit_ids[adjacency.bounds[:-1]].astype(np.int32)}
        for side, mask, id_offset in (
            (AFTER, neighbour_ids < self.units, 0),
            (BEFORE, neighbour_ids >= self.units, self.units),
        ):
            side_adjacency = adjacency.where(mask)
            columns[side] = _pack(
                side_adjacency.values - id_offset, side_adjacency.bounds, np.int32
            )
            columns[f"{side}_counts"] = _pack(
                counts[mask], side_adjacency.bounds, self.count_type
            )
        yield pa.record_batch(columns)

    def read(self, batch: pa.RecordBatch, side: str) -> tuple[RaggedArray, np.ndarray]:
        """Unpack each unit's neighbours on the given ``side``, along with their counts."""
        return (
            _unpack(batch[side], np.int32),
            _unpack(batch[f"{side}_counts"], self.count_type).values,
        )


@dataclass(frozen=True)
class Neighbours:
    """An adjacency ``table`` in shared storage with one row per observed ``unit``, and the ``layout`` to decode it."""

    table: DataFrame
    layout: BigramLayout

    @classmethod
    def of(cls, blocks: DataFrame, layout: BigramLayout) -> Neighbours:
        """Aggregate a corpus's :meth:`BigramLayout.blocks` output in a single shuffle."""
        return cls(
            materialize_as_table(
                blocks.repartitionById(layout.lanes, "lane").mapInArrow(
                    layout.lists, _ADJACENCY_SCHEMA
                )
            ),
            layout,
        )

    def side(self, side: str) -> DataFrame:
        """Select ``unit`` and the neighbour and count columns for one side."""
        return self.table.select("unit", side, f"{side}_counts")


def _sum_by_cell(
    cells: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells (flat count-matrix indices) and the total count for each."""
    all_cells = np.concatenate(cells)
    order = all_cells.argsort()
    all_cells = all_cells[order]
    starts = _run_boundaries(all_cells)[:-1]
    return all_cells[starts], np.add.reduceat(
        np.concatenate(counts)[order], starts, dtype=np.int64
    )


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Return quotients and remainders. NumPy vectorizes division by a constant, but not ``divmod``."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values. Values must be non-negative."""
    return np.append(np.flatnonzero(np.diff(values, prepend=-1) != 0), len(values))


def _pack(values: np.ndarray, offsets: np.ndarray, dtype: DTypeLike) -> pa.BinaryArray:
    values = values.astype(dtype)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack(packed: pa.Array, dtype: DTypeLike) -> RaggedArray:
    raw = RaggedArray.of_bytes(packed.cast(pa.binary()))
    return RaggedArray(raw.values.view(dtype), raw.bounds // np.dtype(dtype).itemsize)
