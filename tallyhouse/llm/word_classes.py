"""Exchange clustering: assign units to classes to maximize the likelihood of a class-bigram model.

Uses the objective of Brown et al. (1992) and the exchange step of Kneser and Ney (1993): move a unit
to the class with the largest likelihood gain. As in Uszkoreit and Brants (2008), executors evaluate
moves for a subset of the units in parallel, against the same class counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.neighbours import AFTER, BEFORE, BigramLayout, Neighbours
from tallyhouse.llm.words import RaggedArray
from tallyhouse.operators.relational import summarize

# ID of the text boundary unit. It is the only member of the class with the same ID.
BOUNDARY = 0
_UNITS_PER_BATCH = 256


def cluster_units(
    neighbours: Neighbours, num_classes: int, num_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units by their neighbour counts and return the class assignments and class-bigram counts.

    Unit IDs start at 0. Simultaneous moves can lower the likelihood; such a pass is discarded and later
    passes sample fewer units. The result does not depend on the partitioning.
    """
    num_units = neighbours.layout.units
    assignments = np.concatenate(
        [[BOUNDARY], 1 + np.arange(num_units - 1) % (num_classes - 1)]
    )
    assignments = assignments.astype(np.min_scalar_type(2 * num_classes))
    counts = _count_class_bigrams(neighbours, assignments, num_classes)
    rng = np.random.default_rng(0)
    sample_fraction = 0.7
    for _ in range(num_passes):
        is_sampled = rng.random(num_units) < sample_fraction
        is_sampled[BOUNDARY] = False
        proposal = _run_exchange_pass(neighbours, assignments, counts, is_sampled)
        proposed_counts = _count_class_bigrams(neighbours, proposal, num_classes)
        if log_likelihood(proposed_counts) >= log_likelihood(counts):
            assignments, counts = proposal, proposed_counts
        else:
            sample_fraction /= 2
    return assignments, counts


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return (
        _x_log_x(counts).sum()
        - _x_log_x(counts.sum(0)).sum()
        - _x_log_x(counts.sum(1)).sum()
    )


def best_class(
    counts: np.ndarray,
    current: int,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: float,
) -> int:
    """Return the best class for a unit, given its successor and predecessor class counts and self-loop count."""
    return int(
        best_classes(
            counts,
            np.array([current]),
            after[None],
            before[None],
            np.array([self_loops]),
        )[0]
    )


def best_classes(
    counts: np.ndarray,
    current: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Vectorized :func:`best_class` with one unit per row. Each move is scored with all other units held fixed."""
    current_idx = (np.arange(len(current)), current)
    unit_totals = after.sum(1) + self_loops
    row = counts[current] - after
    column = counts.T[current] - before
    diagonal, class_totals = (
        np.tile(values, (len(current), 1))
        for values in (counts.diagonal(), counts.sum(1))
    )
    row[current_idx] = column[current_idx] = diagonal[current_idx] = (
        diagonal[current_idx] - after[current_idx] - before[current_idx] - self_loops
    )
    class_totals[current_idx] -= unit_totals
    gains = _side_gains(counts, current_idx, after, row, column) + _side_gains(
        counts.T, current_idx, before, column, row
    )
    gains += _x_log_x_delta(
        diagonal + after, before + self_loops[:, None]
    ) - _x_log_x_delta(diagonal, before)
    gains -= 2 * _x_log_x_delta(class_totals, unit_totals[:, None])
    gains[:, BOUNDARY] = -np.inf
    return gains.argmax(1)


def _side_gains(
    counts: np.ndarray,
    current_idx: tuple[np.ndarray, np.ndarray],
    side_counts: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
) -> np.ndarray:
    """Compute the gain from adding each unit's ``side_counts`` to each row of ``counts``.

    ``row`` and ``column`` hold the counts of the unit's current class with the unit removed. All other cells
    are the same for every unit, so their gains are computed once per distinct (class, count) pair.
    """
    other_counts = side_counts.astype(np.int64)
    gains = np.zeros(side_counts.shape)
    other_counts[current_idx] = 0
    units, classes = np.nonzero(other_counts)
    pairs, pair_idx = np.unique(
        other_counts[units, classes] * len(counts) + classes, return_inverse=True
    )
    pair_gains = _x_log_x_delta(
        counts.T[pairs % len(counts)], (pairs // len(counts))[:, None]
    )
    unique_units, starts = np.unique(units, return_index=True)
    gains[unique_units] = np.add.reduceat(pair_gains[pair_idx], starts)
    gains += _x_log_x_delta(column, side_counts[current_idx][:, None])
    gains[current_idx] = _x_log_x_delta(row, side_counts).sum(1)
    return gains


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _UNITS_PER_BATCH):
            yield batch.slice(start, _UNITS_PER_BATCH)


def _sum_by_class(
    neighbour_ids: RaggedArray,
    counts: np.ndarray,
    assignments: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Sum neighbour counts by class, returning one row per neighbour list."""
    cells = neighbour_ids.owners * num_classes + assignments.take(neighbour_ids.values)
    return (
        np.bincount(cells, counts, len(neighbour_ids) * num_classes)
        .astype(float)
        .reshape(len(neighbour_ids), num_classes)
    )


def _iter_contexts(
    batches: Iterator[pa.RecordBatch],
    layout: BigramLayout,
    assignments: np.ndarray,
    num_classes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of unit IDs with the context counts that :func:`best_classes` needs."""
    for batch in _slice_batches(batches):
        units, (neighbour_ids, counts) = batch["unit"].to_numpy(), layout.read(
            batch, AFTER
        )
        after = _sum_by_class(neighbour_ids, counts, assignments, num_classes)
        before = _sum_by_class(*layout.read(batch, BEFORE), assignments, num_classes)
        is_self_loop = neighbour_ids.values == units[neighbour_ids.owners]
        self_loops = np.bincount(
            neighbour_ids.owners[is_self_loop], counts[is_self_loop], len(batch)
        )
        for side_counts in (after, before):
            side_counts[np.arange(len(batch)), assignments[units]] -= self_loops
        yield units, after, before, self_loops


def _count_class_bigrams(
    neighbours: Neighbours, assignments: np.ndarray, num_classes: int
) -> np.ndarray:
    layout = neighbours.layout

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_classes, num_classes))
        for batch in _slice_batches(batches):
            after = _sum_by_class(*layout.read(batch, AFTER), assignments, num_classes)
            np.add.at(counts, assignments[batch["unit"].to_numpy()], after)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    partial_counts_df = neighbours.side(AFTER).mapInArrow(
        count_partition, "cell long, count double"
    )
    cell_counts = summarize(partial_counts_df, ["cell"], count="sum(count)").toArrow()
    totals = np.zeros(num_classes * num_classes)
    totals[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals.reshape(num_classes, num_classes)


def _run_exchange_pass(
    neighbours: Neighbours,
    assignments: np.ndarray,
    counts: np.ndarray,
    is_sampled: np.ndarray,
) -> np.ndarray:
    layout = neighbours.layout

    def propose_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = assignments.copy()
        for context_batch in _iter_contexts(batches, layout, assignments, len(counts)):
            units, *context = (
                values[is_sampled[context_batch[0]]] for values in context_batch
            )
            targets[units] = best_classes(counts, assignments[units], *context)
        moved_units = np.flatnonzero(targets != assignments)
        yield pa.record_batch(
            {"unit": moved_units, "target": targets[moved_units].astype(np.int64)}
        )

    moves = neighbours.table.mapInArrow(
        propose_moves, "unit long, target long"
    ).toArrow()
    proposal = assignments.copy()
    proposal[moves["unit"].to_numpy()] = moves["target"].to_numpy()
    return proposal


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
