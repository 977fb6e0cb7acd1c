"""Signatures for an exact Jaccard join by partitioning the universe of shingles (Deng et al., 2015).

Two similar sets differ in at most ``distance`` shingles. The shingle hash range is partitioned into more
segments than that, so by the pigeonhole principle the sets agree on some segment. If each segment is assigned
a budget of 0, 1 or 2, summing to ``distance + 1``, the sets differ by less than the budget in at least one.
A difference of 0 gives equal keys, and a difference of 1 gives keys that are equal after one deletion.

The number of segments must grow with set size, so sizes are grouped into bands. A pair is compared
in the band of its smaller set, and a set has a *layout* of keys for each band where it can have matches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.words import RaggedArray, Words, concat_ranges, mix64, struct_array

PARITY_WORDS = 16
_LAYOUTS_FIELD = "layouts array<struct<band: long, distance: long, keys: array<long>>>"
PROFILE_SCHEMA = f"size long, digest long, checksum long, {_LAYOUTS_FIELD}"
CONTENT_SCHEMA = (
    f"size long, shingles array<long>, parity array<long>, {_LAYOUTS_FIELD}"
)
NEIGHBOURHOOD_SCHEMA = "array<struct<segment: int, key: long, deleted: boolean>>"

_BAND_GROWTH = Fraction(3, 2)
# Extra segments let a set skip high-frequency keys, such as those of empty segments.
_SEGMENTS_PER_DIFFERENCE = 1.2


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent``, applied to sets of ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.percent not in range(1, 101):
            raise ValueError(
                f"Need shingles of at least one word and a whole percentage from 1 to 100: {self}"
            )

    def distance_sql(self, size_sum: str) -> str:
        """Return SQL for the maximum symmetric difference of two similar sets, given the sum of their sizes."""
        return f"(({size_sum}) * {100 - self.percent} DIV {100 + self.percent})"

    def profiles(self, texts: pa.StringArray) -> pa.StructArray:
        """Return the size, 128-bit fingerprint and one or two layouts of each text's shingle set."""
        sets = self._sets(texts)
        return struct_array(
            size=sets.sizes,
            digest=sets.total(sets.values).view(np.int64),
            checksum=sets.total(mix64(sets.values)).view(np.int64),
            layouts=self._layouts(sets),
        )

    def contents(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's shingle set, layouts and parity bitmap (Sandes et al., 2020).

        Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
        number of shingles in which the sets differ.
        """
        sets = self._sets(texts)
        parity = RaggedArray.of_sizes(
            np.zeros(len(sets) * PARITY_WORDS, np.uint64),
            np.full(len(sets), PARITY_WORDS),
        )
        word_indices = parity.bounds[sets.owners] + (
            (sets.values >> 6) % PARITY_WORDS
        ).astype(np.int64)
        np.bitwise_xor.at(
            parity.values, word_indices, np.uint64(1) << (sets.values & 63)
        )
        return struct_array(
            size=sets.sizes,
            shingles=sets.to_hashes(),
            parity=parity.to_hashes(),
            layouts=self._layouts(sets),
        )

    def neighbourhoods(self, shingles: pa.Array, bands: pa.Array) -> pa.Array:
        """Return each set's segment keys in the given band, plus every key obtained by deleting one shingle."""
        sets = RaggedArray.of_hashes(shingles)
        keys, key_indices = self._segments(sets, bands.to_numpy())
        entry_key_indices = np.concatenate([np.arange(len(keys.values)), key_indices])
        order = np.argsort(entry_key_indices, kind="stable")
        entries = struct_array(
            segment=(entry_key_indices - keys.bounds[keys.owners[entry_key_indices]])[
                order
            ].astype(np.int32),
            key=np.concatenate([keys.values, keys.values[key_indices] - sets.values])[
                order
            ].view(np.int64),
            deleted=order >= len(keys.values),
        )
        return pa.ListArray.from_arrays(
            (keys.bounds + sets.bounds).astype(np.int32), entries
        )

    def _sets(self, texts: pa.StringArray) -> RaggedArray:
        return Words.of(pc.ascii_lower(texts)).shingle_sets(self.shingle_words)

    def _layouts(self, sets: RaggedArray) -> pa.ListArray:
        upper_bounds = self._band_tops()
        own_band = np.searchsorted(upper_bounds, sets.sizes)
        min_band = np.searchsorted(upper_bounds, -(-sets.sizes * self.percent // 100))
        n_bands = np.where(sets.sizes > 0, own_band - min_band + 1, 0)
        bands = RaggedArray.of_sizes(concat_ranges(min_band, n_bands), n_bands)
        layout_sets = sets.take(bands.owners)
        max_match_sizes = np.where(
            bands.values == own_band[bands.owners],
            self._reach(layout_sets.sizes),
            upper_bounds[bands.values],
        )
        keys, _ = self._segments(layout_sets, bands.values)
        distances = self._distance(layout_sets.sizes + max_match_sizes)
        layouts = struct_array(
            band=bands.values, distance=distances, keys=keys.to_hashes()
        )
        return pa.ListArray.from_arrays(bands.bounds.astype(np.int32), layouts)

    def _distance(self, size_sum: np.ndarray) -> np.ndarray:
        return size_sum * (100 - self.percent) // (100 + self.percent)

    def _reach(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can be similar to one of the given size."""
        return size * 100 // self.percent

    def _band_tops(self) -> np.ndarray:
        """Return each band's maximum set size. Bands are wide enough that a smaller match is at most one band lower."""
        growth_factor = max(_BAND_GROWTH, Fraction(100, self.percent))
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth_factor))
        return np.array(upper_bounds)

    def _segments(
        self, sets: RaggedArray, bands: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each set's segment keys in the given band, and the flat index of each shingle's key.

        A key is the sum of the segment's shingle hashes and a salt, so deleting a shingle subtracts its hash.
        """
        upper_bounds = self._band_tops()[bands]
        n_segments = np.ceil(
            (self._distance(upper_bounds + self._reach(upper_bounds)) + 1)
            * _SEGMENTS_PER_DIFFERENCE
        ).astype(np.int64)
        keys = RaggedArray.of_sizes(
            mix64(concat_ranges(bands << 40, n_segments)), n_segments
        )
        segment_ids = (sets.values >> 32) * n_segments[sets.owners].astype(
            np.uint64
        ) >> 32
        key_indices = keys.bounds[sets.owners] + segment_ids.astype(np.int64)
        np.add.at(keys.values, key_indices, sets.values)
        return keys, key_indices
