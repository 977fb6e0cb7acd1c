"""Vectorized NumPy helpers for extracting words, n-grams and shingle sets within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` to bound memory use. Nulls become empty strings."""
    for chunk_slice in chunk_slices(texts, chunk_bytes):
        yield texts[chunk_slice].fill_null("").cast(pa.string())


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return slices that split ``texts`` into chunks exceeding ``chunk_bytes`` by at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))

    @classmethod
    def of_bytes(cls, texts: pa.StringArray) -> RaggedArray:
        """Return the UTF-8 bytes of each text. ``texts`` must not contain nulls."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[
            texts.offset : texts.offset + len(texts) + 1
        ].astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_hashes(cls, hash_lists: pa.ListArray) -> RaggedArray:
        """Build a ragged array from the output of :meth:`to_hashes`."""
        return cls.of_sizes(
            hash_lists.flatten().to_numpy().view(np.uint64),
            hash_lists.value_lengths().to_numpy(),
        )

    def to_hashes(self) -> pa.ListArray:
        """Convert lists of unsigned hashes to an Arrow array compatible with Spark's ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given indices."""
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[indices], self.sizes[indices])],
            self.sizes[indices],
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each list by a boolean mask."""
        return RaggedArray.of_sizes(self.values[mask], self.total(mask))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each list."""
        is_nonempty = self.sizes > 0
        sums = np.add.reduceat(weights, self.bounds[:-1][is_nonempty])
        totals = np.zeros(len(self), sums.dtype)
        totals[is_nonempty] = sums
        return totals


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. ``ids`` holds one list of indices into ``distinct`` per text."""

    distinct: pa.StringArray
    ids: RaggedArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Words:
        """Split texts into words on ASCII whitespace."""
        return cls.of_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_parts(cls, token_lists: pa.ListArray) -> Words:
        """Dictionary-encode already tokenized texts, dropping empty strings."""
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        sizes = RaggedArray.of_sizes(
            is_nonempty, token_lists.value_lengths().to_numpy()
        ).total(is_nonempty)
        return cls(
            encoded.dictionary, RaggedArray.of_sizes(encoded.indices.to_numpy(), sizes)
        )

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self.ids.values, minlength=len(self.distinct))

    def lengths(self) -> np.ndarray:
        """Return the length in code points of each word occurrence."""
        return (
            pc.utf8_length(self.distinct).to_numpy().astype(np.int64)[self.ids.values]
        )

    def ngram_hashes(self, starts: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Compute the rolling hash of the ``n`` words at each start offset. Hashes are consistent across tasks."""
        prefix_sums, inverse_powers = self._rolling
        return mix64(
            (prefix_sums[starts + n] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def shingles(self, n: int) -> RaggedArray:
        """Return each text's n-gram hashes in order. A text with 1 to ``n - 1`` words produces a single shingle."""
        word_counts = self.ids.sizes
        shingle_counts = np.where(
            word_counts >= n, word_counts - n + 1, np.minimum(word_counts, 1)
        )
        lengths = np.repeat(np.minimum(word_counts, n), shingle_counts)
        return RaggedArray.of_sizes(
            self.ngram_hashes(
                concat_ranges(self.ids.bounds[:-1], shingle_counts), lengths
            ),
            shingle_counts,
        )

    def shingle_sets(self, n: int) -> RaggedArray:
        """Return the sorted, deduplicated :meth:`shingles` of each text."""
        shingles = self.shingles(n)
        for text_idx in range(len(shingles)):
            shingles[text_idx].sort()
        is_first = np.ones(len(shingles.values), bool)
        is_first[1:] = (np.diff(shingles.values) != 0) | (np.diff(shingles.owners) != 0)
        return shingles.where(is_first)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial prefix sums of the word hashes modulo 2**64, and inverse powers that shift a span to offset 0."""
        word_bytes = RaggedArray.of_bytes(self.distinct)
        byte_offsets = (
            np.arange(len(word_bytes.values)) - word_bytes.bounds[word_bytes.owners]
        )
        hashes = word_bytes.total(mix64(byte_offsets << 8 | word_bytes.values))[
            self.ids.values
        ]
        powers = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_GOLDEN_RATIO, -1, 1 << 64), np.uint64)
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes) * powers)]),
            inverse_powers,
        )
