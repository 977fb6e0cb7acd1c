"""Tests for the shuffle, storage and memory footprint of end-to-end jobs."""

from __future__ import annotations

import random

import pytest

from tallyhouse import ErpDataset
from tallyhouse.operators import copies
from tallyhouse.plans.refresh import Refresh
from tallyhouse.sources.csv_tables import write_csv
from tallyhouse.warehouse.facts import SALES
from tests.exports import make_valid_export
from tests.metrics import get_input_size_bytes
from tests.support import assert_same_rows

LEDGER = "inventory_ledger_entry"
WIDE_ROWS, WIDTH = 1000, 4000
SMALL_SHUFFLE_BYTES = WIDE_ROWS * WIDTH / 4


@pytest.fixture
def wide(erp_of) -> ErpDataset:
    """Build ledger entries and orphaned invoice lines with long random references, duplicating 1% of the rows."""
    export = make_valid_export()
    rng = random.Random(3)
    for table, column in (
        (LEDGER, "source_entity_id"),
        ("sales_invoice_line", "source_order_no"),
    ):
        rows = [
            export.add(table, **{column: rng.randbytes(WIDTH // 2).hex()})
            for _ in range(WIDE_ROWS)
        ]
        export.rows[table] += rows[::100]
    return erp_of(export)


@pytest.mark.parametrize("words", [1, 1 << 18], ids=["crowded bitmap", "roomy bitmap"])
@pytest.mark.parametrize(
    "repeats",
    [[], [(None, 1), (None, 2), ("7", 7), ("7", 7), ("8", 0)]],
    ids=["none", "some"],
)
def test_dedup_with_bitmap_prefilter_returns_distinct_rows(
    spark, monkeypatch, words, repeats
):
    monkeypatch.setattr(copies, "_WORDS", words)
    rows = [(None, 1), *((str(number), number) for number in range(300)), *repeats]
    input_df = spark.createDataFrame(rows, "id string, amount int")
    deduplicated_df = copies.DuplicateKeyBitmap.of(input_df, "id").thin_out(
        input_df, lambda candidates_df: candidates_df.distinct()
    )
    assert_same_rows(deduplicated_df.collect(), set(rows))


def test_parsed_csv_is_stored_compressed(spark, wide, tmp_path):
    write_csv(wide.table(LEDGER), f"{tmp_path}/{LEDGER}.csv")
    parsed_df = ErpDataset.from_csv(spark, str(tmp_path)).table(LEDGER)
    assert get_input_size_bytes(parsed_df) < 0.7 * WIDE_ROWS * WIDTH
    assert_same_rows(parsed_df.collect(), wide.table(LEDGER).collect())


def test_refresh_writes_compressed_tables(wide, tmp_path):
    refresh = Refresh(wide, str(tmp_path), run_id="tonight")
    refresh.run(stop_after="raw")
    stored_df = refresh.store("raw").current()[LEDGER]
    assert get_input_size_bytes(stored_df) < 0.7 * WIDE_ROWS * WIDTH
    assert_same_rows(stored_df.collect(), set(wide.table(LEDGER).collect()))
