"""Detect benchmark contamination in training documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if
the document contains the item. Containment can only be converted to Jaccard similarity when the set
sizes are known (Zhu et al., 2016). Items are therefore partitioned by size, in powers of two, and for
each partition a document is split into windows of that size ``w``. If a document contains a fraction
``t`` of an item's ``q > w / 2`` shingles, at any positions, one hash function gives the item and some
window the same MinHash value with probability at least ``t * q / (w + q) > t / 3``. This determines
the number of hash functions needed for a target false negative rate. Candidates are verified against
the whole document, so there are no false positives.

MinHash values for both sides are computed on the executors. A small benchmark is broadcast as a single
index; a larger one stays in a table and is joined to the documents' values, with the same result.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    inline,
    monotonically_increasing_id,
    size,
    split,
)

from tallyhouse.llm.bloom import BlockedBloomFilter, bloom_filtered_join
from tallyhouse.llm.columns import unpack_row, pack_row
from tallyhouse.llm.words import (
    CHUNK_BYTES,
    RaggedArray,
    Words,
    chunk_slices,
    concat_ranges,
    mix64,
    struct_array,
    make_text_udf,
)
from tallyhouse.operators.execution import materialize_as_table
from tallyhouse.operators.relational import lookup_join, summarize

# Lowercases ASCII letters and replaces ASCII punctuation with spaces.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


@dataclass(frozen=True)
class ContainmentSearch:
    """Search settings: a document matches if it has at least ``min_containment`` of an item's distinct shingles.

    ``miss_rate`` bounds the false negative rate for a match exactly at that threshold. At most
    ``index_bytes`` of item hashes are collected and broadcast; a larger benchmark falls back to joins.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6
    index_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.index_bytes) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                f"Need positive sizes and a containment above 0 and up to 1: {self}"
            )
        if not 0 < self.miss_rate < 1:
            raise ValueError(f"Need a miss rate between 0 and 1: {self}")

    def permutations(self) -> np.ndarray:
        """Return an odd multiplier for each hash function."""
        num_hashes = math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.min_containment / 3)
        )
        return mix64(np.arange(num_hashes)) | np.uint64(1)


class _PassageSearch(ContainmentSearch):
    """Exact passage search. Each passage is a single long shingle, so one hash function gives no false negatives."""

    def permutations(self) -> np.ndarray:
        return np.ones(1, np.uint64)


@dataclass(frozen=True)
class ExcerptConfig:
    """Length thresholds for treating an excerpt of a benchmark item as contamination.

    A line of at least ``line_words`` words is treated as a separate item. Any ``passage_words``
    consecutive words match if they also appear consecutively in a document, ignoring line breaks in both.
    """

    line_words: int = 8
    passage_words: int = 13

    def __post_init__(self) -> None:
        if min(self.line_words, self.passage_words) < 1:
            raise ValueError(f"Need positive sizes: {self}")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return one row per match between a row of ``docs(doc_id, text)`` and an item of ``benchmark(item_id, text)``.

    The output columns are ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``;
    other input columns are ignored. Matching ignores ASCII case and punctuation. Documents are searched
    in full, and are not shuffled if the benchmark fits in the broadcast index.

    Texts that are null or have no words never match, and an item shorter than a shingle only matches
    documents consisting of exactly its words. Duplicate items count once; duplicate documents are each
    reported. IDs may be null, and either input may be empty.
    """
    items = _build_minhash_signatures(
        _build_shingle_sets(benchmark, "item_id", search), search
    )
    docs_df = docs.select("doc_id", "text")
    if _fits_index(items, search):
        matches = docs_df.select(
            "doc_id", inline(_match_with_index(items, search, "text"))
        )
    else:
        docs_df = _with_row_ids(docs_df)
        matches = lookup_join(
            _match_with_join(docs_df, items, search),
            docs_df.select("row_id", "doc_id"),
            ["row_id"],
        )
        matches = matches.select(
            "doc_id", "item_id", "shared_shingles", "item_shingles"
        )
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
    excerpts: ExcerptConfig | None = None,
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination` or containing any ``excerpts``; return the rest unchanged."""
    docs_df = docs.select(pack_row())
    for search_idx, (shingle_sets, target_search) in enumerate(
        _build_search_targets(benchmark, search, excerpts)
    ):
        items = _build_minhash_signatures(shingle_sets, target_search)
        if _fits_index(items, target_search):
            # Materialize between searches so a task never holds more than one index in memory.
            docs_df = materialize_as_table(docs_df) if search_idx else docs_df
            docs_df = docs_df.where(
                size(_match_with_index(items, target_search, "row.text")) == 0
            )
        else:
            docs_df = _with_row_ids(docs_df)
            matches = _match_with_join(
                docs_df.select("row_id", "row.text"), items, target_search
            )
            docs_df = docs_df.join(
                matches.select("row_id").distinct(), "row_id", "left_anti"
            ).select("row")
    return unpack_row(docs_df)


def _build_search_targets(
    benchmark: DataFrame, search: ContainmentSearch, excerpts: ExcerptConfig | None
) -> list[tuple[DataFrame, ContainmentSearch]]:
    """Return the ``(item_id, shingles)`` tables to check documents against, each with its search settings."""
    if excerpts is None:
        return [(_build_shingle_sets(benchmark, "item_id", search), search)]
    word_count_udf = make_text_udf(
        lambda chunk: pa.array(_tokenize(chunk).ids.sizes), "long"
    )
    lines = benchmark.select("item_id", explode(split("text", "\n")).alias("text"))
    texts = benchmark.select("item_id", "text").union(
        lines.where(word_count_udf("text") >= excerpts.line_words)
    )
    passage_search = _PassageSearch(
        excerpts.passage_words, min_containment=1, index_bytes=search.index_bytes
    )
    passages = _build_shingle_sets(benchmark, "item_id", passage_search).selectExpr(
        "item_id", "explode(shingles) AS passage"
    )
    passages = summarize(passages, ["passage"], item_id="min(item_id)")
    return [
        (_build_shingle_sets(texts, "item_id", search), search),
        (passages.selectExpr("item_id", "array(passage) AS shingles"), passage_search),
    ]


def _build_shingle_sets(
    df: DataFrame, id_col: str, search: ContainmentSearch
) -> DataFrame:
    shingles_udf = make_text_udf(
        lambda chunk: _tokenize(chunk).shingle_sets(search.shingle_words).to_hashes(),
        "array<long>",
    )
    return df.select(id_col, shingles_udf("text").alias("shingles"))


def _build_minhash_signatures(
    shingle_sets: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Materialize distinct, non-empty ``(item_id, shingles)`` rows with a unique ID ``item`` and signature ``minima``."""

    def compute_signatures(shingle_lists: pa.Array) -> pa.Array:
        shingles = RaggedArray.of_hashes(shingle_lists)
        minhashes = [
            np.minimum.reduceat(shingles.values * multiplier, shingles.bounds[:-1])
            for multiplier in search.permutations()
        ]
        return RaggedArray.of_sizes(
            np.stack(minhashes, 1).ravel(), np.full(len(shingle_lists), len(minhashes))
        ).to_hashes()

    items = materialize_as_table(shingle_sets.distinct()).where("size(shingles) > 0")
    signature = arrow_udf(compute_signatures, "array<long>")("shingles")
    return materialize_as_table(
        items.withColumns({"item": monotonically_increasing_id(), "minima": signature})
    )


def _fits_index(items: DataFrame, search: ContainmentSearch) -> bool:
    num_hashes = (
        summarize(items, hashes="coalesce(sum(size(shingles) + size(minima)), 0)")
        .first()
        .hashes
    )
    return 8 * num_hashes <= search.index_bytes


def _match_with_index(
    items: DataFrame, search: ContainmentSearch, text_col: str
) -> Column:
    """Return an array column of the ``items`` contained in ``text_col``, using an in-memory index."""
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, shared_shingles: long, item_shingles: long>>"
    )
    return make_text_udf(_ItemIndex.of(items.toArrow(), search).matches, return_type)(
        text_col
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    return materialize_as_table(df.withColumn("row_id", monotonically_increasing_id()))


def _match_with_join(
    docs: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    """Find the ``items`` contained in materialized ``docs(row_id, text)``. Only size partition widths are collected."""
    width_expr = "shiftleft(1L, length(bin(2L * size(shingles) - 1)) - 1) AS width"
    widths = sorted(
        row.width for row in items.selectExpr(width_expr).distinct().collect()
    )
    item_hashes = items.selectExpr("item", width_expr, "explode(minima) AS value")

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], CHUNK_BYTES):
                texts = batch["text"][chunk].fill_null("").cast(pa.string())
                row_ids = batch["row_id"][chunk].to_numpy()
                shingles = _tokenize(texts).shingles(search.shingle_words)
                for width_idx, text_indices, minhashes in _window_minhashes(
                    shingles, widths, search
                ):
                    window_widths = np.full(len(minhashes), widths[width_idx])
                    yield pa.record_batch(
                        {
                            "row_id": row_ids[text_indices],
                            "width": window_widths,
                            "value": minhashes.view(np.int64),
                        }
                    )

    window_hashes = docs.select("row_id", "text").mapInArrow(
        hash_windows, "row_id long, width long, value long"
    )
    filtered_hashes = (
        BlockedBloomFilter.of(item_hashes, "value").possible(window_hashes).distinct()
    )
    candidates = materialize_as_table(
        lookup_join(filtered_hashes, item_hashes, ["width", "value"])
        .select("row_id", "item")
        .distinct()
    )
    candidate_docs = bloom_filtered_join(
        docs.select("row_id", "text"),
        candidates.select("row_id"),
        "row_id",
        "left_semi",
    )
    doc_shingles = _build_shingle_sets(candidate_docs, "row_id", search).selectExpr(
        "row_id", "explode_outer(shingles) AS shingle"
    )
    item_shingles = lookup_join(candidates, items, ["item"]).selectExpr(
        "row_id",
        "item",
        "item_id",
        "bigint(size(shingles)) AS item_shingles",
        "explode(shingles) AS shingle",
    )
    shared_shingles = lookup_join(item_shingles, doc_shingles, ["row_id", "shingle"])
    pairs = summarize(
        shared_shingles,
        ["row_id", "item", "item_id", "item_shingles"],
        shared_shingles="count(*)",
    )
    return pairs.where(
        col("shared_shingles") / col("item_shingles") >= search.min_containment
    )


def _window_minhashes(
    shingles: RaggedArray, widths: list[int], search: ContainmentSearch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the width index and each window's text index and MinHash, per hash function and ascending width."""
    # Each window is a union of windows of the previous width, so its MinHash can be computed from theirs.
    layouts, prev_level, prev_width = [], shingles, 1
    for width in widths:
        stride = width // prev_width
        window_counts = -(-prev_level.sizes // stride)
        starts = np.repeat(
            prev_level.bounds[:-1], window_counts
        ) + stride * concat_ranges(np.zeros_like(window_counts), window_counts)
        prev_level = RaggedArray.of_sizes(starts, window_counts)
        prev_width = width
        layouts.append(prev_level)

    for multiplier in search.permutations():
        minhashes = shingles.values * multiplier
        for width_idx, windows in enumerate(layouts):
            minhashes = np.minimum.reduceat(minhashes, windows.values)
            yield width_idx, windows.owners, minhashes


def _tokenize(texts: pa.StringArray) -> Words:
    text_bytes = RaggedArray.of_bytes(texts)
    normalized = pa.py_buffer(
        text_bytes.values.tobytes().translate(_NORMALIZATION_TABLE)
    )
    return Words.of(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(text_bytes.bounds.astype(np.int32)), normalized
        )
    )


@dataclass(frozen=True)
class _SizePartition:
    """An inverted index from sorted MinHash ``values`` to ``items`` with at most ``width`` shingles.

    ``occupied`` is a bitmap over the low bits of the values, which lets most lookups skip the binary search.
    """

    width: int
    values: np.ndarray
    items: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(
        cls, width: int, item_indices: np.ndarray, signatures: RaggedArray
    ) -> _SizePartition:
        values = signatures.values
        order = np.argsort(values)
        occupied = np.zeros(max(1 << 18, 4 << len(values).bit_length()), bool)
        occupied[values.view(np.int64) & (len(occupied) - 1)] = True
        return cls(
            width,
            values[order],
            item_indices.astype(np.int32)[signatures.owners[order]],
            occupied,
        )

    def hits(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``minhashes`` that appear in any item's signature."""
        candidates = np.flatnonzero(
            self.occupied[minhashes.view(np.int64) & (len(self.occupied) - 1)]
        )
        nearest = self.values.take(
            np.searchsorted(self.values, minhashes[candidates]), mode="clip"
        )
        return candidates[nearest == minhashes[candidates]]

    def items_with(self, minhashes: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self.values, minhashes, side) for side in ("left", "right")
        )
        return np.unique(self.items[concat_ranges(starts, ends - starts)])


@dataclass(frozen=True)
class _ItemIndex:
    """An in-memory index of a small benchmark, with size partitions in ascending order of width."""

    search: ContainmentSearch
    item_ids: pa.Array
    shingles: RaggedArray
    partitions: list[_SizePartition]

    @classmethod
    def of(cls, items: pa.Table, search: ContainmentSearch) -> _ItemIndex:
        shingles, signatures = (
            RaggedArray.of_hashes(items[col_name].combine_chunks())
            for col_name in ("shingles", "minima")
        )
        widths = 1 << np.ceil(np.log2(shingles.sizes)).astype(np.int64)
        partitions = []
        for width in np.unique(widths).tolist():
            item_indices = np.flatnonzero(widths == width)
            partitions.append(
                _SizePartition.of(width, item_indices, signatures.take(item_indices))
            )
        return cls(search, items["item_id"].combine_chunks(), shingles, partitions)

    def matches(self, texts: pa.StringArray) -> pa.ListArray:
        """Return, for each text, the candidate items verified to meet the containment threshold."""
        shingles = _tokenize(texts).shingles(self.search.shingle_words)
        match_counts = np.zeros(len(texts) + 1, np.int32)
        item_indices = [np.zeros(0, np.int32)]
        overlaps = [np.zeros(0, np.int64)]
        for (text_idx, partition_idx), minhashes in sorted(
            self._shared_minima(shingles).items()
        ):
            candidates = self.partitions[partition_idx].items_with(
                np.fromiter(minhashes, np.uint64)
            )
            item_shingles = self.shingles.take(candidates)
            doc_shingles = np.sort(shingles[text_idx])
            overlap = item_shingles.total(
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles.values), mode="clip"
                )
                == item_shingles.values
            )
            is_match = overlap / item_shingles.sizes >= self.search.min_containment
            match_counts[text_idx + 1] += is_match.sum()
            item_indices.append(candidates[is_match])
            overlaps.append(overlap[is_match])
        matched_indices = np.concatenate(item_indices)
        matches = struct_array(
            item_id=self.item_ids.take(matched_indices),
            shared_shingles=np.concatenate(overlaps),
            item_shingles=self.shingles.sizes[matched_indices],
        )
        return pa.ListArray.from_arrays(
            np.cumsum(match_counts, dtype=np.int32), matches
        )

    def _shared_minima(self, shingles: RaggedArray) -> dict[tuple[int, int], set[int]]:
        """Return the MinHash values shared by a text window and an item, keyed by text and partition index."""
        shared_hashes = defaultdict(set)
        widths = [partition.width for partition in self.partitions]
        for partition_idx, text_indices, minhashes in _window_minhashes(
            shingles, widths, self.search
        ):
            hits = self.partitions[partition_idx].hits(minhashes)
            for text_idx, minhash in zip(
                text_indices[hits].tolist(), minhashes[hits].tolist()
            ):
                shared_hashes[text_idx, partition_idx].add(minhash)
        return shared_hashes
