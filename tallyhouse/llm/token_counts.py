"""Count byte-level BPE tokens without materializing them.

Text is pre-tokenized into pieces, roughly words. Each piece starts as a sequence of bytes and each
merge shortens it by one symbol, so its token count is its byte length minus the number of merges.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.words import iter_chunks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pre-tokenization pattern used by byte-level tokenizers.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside the Latin, Greek, Cyrillic and punctuation blocks, letter classification varies by Unicode version.
_VERSION_DEPENDENT = regex.compile(r"[^\u0000-\u052f\u1e00-\u206f]")
# Bytes that tokenizer files store unescaped. All other bytes map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str | None = None, max_tokens: int = 1024
) -> DataFrame:
    """Add or replace ``n_bytes``, ``n_tokens`` and ``over_limit``, computed from the untruncated ``text``.

    ``tokenizer_path`` is a byte-level BPE file in the ``tokenizers`` format, and the counts match that
    library's. No BOS or EOS tokens are added; a special token that appears in the text counts as one token.
    Rows are processed independently, without a shuffle: null and empty texts have 0 bytes and tokens,
    duplicate rows get the same counts, and empty input produces empty output.
    """
    encoding = BytePairEncoding.read(
        tokenizer_path or tokenizer_file(DEFAULT_TOKENIZER)
    )

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = encoding.counter()
        for texts in batches:
            yield pa.array(
                [
                    count(text)
                    for chunk in iter_chunks(texts)
                    for text in chunk.to_pylist()
                ],
                pa.int64(),
            )

    size_cols = {
        "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
        "n_tokens": token_count("text"),
    }
    return docs_df.withColumns(size_cols).withColumn(
        "over_limit", col("n_tokens") > max_tokens
    )


@dataclass(frozen=True)
class BytePairEncoding:
    """BPE merge rules over symbol IDs, where IDs 0 to 255 are the raw bytes.

    ``ranks`` maps each mergeable pair to its rank, and ``products`` maps each rank to the merged symbol ID.
    """

    ranks: Mapping[tuple[int, int], int]
    products: list[int]
    special_tokens: list[str]

    @classmethod
    def read(cls, path: str) -> BytePairEncoding:
        """Read a tokenizer file; raise ``ValueError`` if it has options that would change the counts."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        escaped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        vocab = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        vocab |= {chr(256 + index): byte for index, byte in enumerate(escaped_bytes)}
        ranks, merged_ids = {}, []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            left_id, right_id, merged_id = (
                vocab.setdefault(part, len(vocab))
                for part in (left, right, left + right)
            )
            ranks[left_id, right_id] = rank
            merged_ids.append(merged_id)
        return cls(
            ranks, merged_ids, [token["content"] for token in config["added_tokens"]]
        )

    def counter(self, cache_size: int = 1 << 18) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, using an LRU cache of per-piece counts."""
        count_piece = lru_cache(cache_size)(self.count_piece)
        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        special_pattern = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )

        def count(text: str) -> int:
            segments = special_pattern.split(text)
            return (
                len(segments)
                - 1
                + sum(
                    sum(map(count_piece, _pretokenize(segment))) for segment in segments
                )
            )

        return count

    def count_piece(self, piece: str) -> int:
        """Count a piece's tokens by applying merges in rank order, leftmost first; O(n log n) for n bytes.

        Symbols form a doubly linked list with a sentinel at each end. The heap holds the rank and position
        of each pair. An entry is stale, and is skipped, if either symbol has been merged since it was pushed.
        """
        get_rank = self.ranks.get
        merged_ids = self.products
        symbols = [None, *piece.encode(), None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            num_merges += 1
            symbols[pos], symbols[second_pos] = merged_ids[rank], None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbols[pos]))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((symbols[pos], symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return len(symbols) - 2 - num_merges


def _pretokenize(text: str) -> list[str]:
    """Split text with the regex, falling back to the slower ``tokenizers`` pre-tokenizer if they could disagree."""
    if not _VERSION_DEPENDENT.search(text):
        return _PRETOKENIZE_PATTERN.findall(text)
    return [
        text[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    ]


def _is_plain_byte_level(config: Mapping) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
