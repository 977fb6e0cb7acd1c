"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse import crosscheck

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "two words",
    "No\N{NO-BREAK SPACE}break \0 \x1c ÉTÉ été 😀 日本語",
    "x" * 20_000,
]
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "identity",
    "place",
    "line",
    "lines",
    "kept",
    "node",
    "row_id",
    "size",
    "draw",
    "tokens",
    "blocks",
    "canonical",
    "measures",
    "guess",
    "word",
    "count",
    "_block",
    "_word0",
    "odd.name`",
]
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[Sequence], *columns: str) -> DataFrame:
    """Create a three-partition DataFrame with an ID column followed by string columns."""
    columns = columns or ("doc_id", "text")
    schema = pa.schema(
        [(columns[0], pa.int64()), *((name, pa.string()) for name in columns[1:])]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    ).repartition(3)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and append edge-case texts, a duplicate row, a duplicate ID and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, rows[2][1]),
        (None, "a text without an id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def preserves_conflicting_columns(rows: Sequence, but: Sequence[str] = ()) -> bool:
    return bool(rows) and all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in but
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_shingles(words: Sequence[str], length: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, items: Sequence[str], num_edits: int, choices: Sequence[str]
) -> list[str]:
    """Return a copy of ``items`` with random substitutions, insertions or deletions."""
    edited = list(items)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(len(edited) + 1), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[position : position + num_removed] = [rng.choice(choices)] * num_added
    return edited


def get_reference_rows(query_name: str, data_dir: str) -> list[tuple]:
    """Run the named reference query in DuckDB on the documents in ``data_dir`` and return its rows."""
    connection = duckdb.connect(config={"threads": 2})
    connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
    return connection.sql(crosscheck.load_duckdb_sql(query_name)).fetchall()
