"""Tests for streaming tables across restarts, late-arriving data and replayed batches."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.sources.store import DraftVersion
from tallyhouse.streaming.live_table import PENDING, StreamContext
from tallyhouse.streaming.tables import (
    LIVE_TABLES,
    MONTHLY_SALES,
    OPEN_TRANSFERS,
    ORDER_INTAKE,
    STOCK_ON_HAND,
    VALUED_MOVEMENTS,
)
from tests.exports import TODAY, write_table
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_expected_schema,
    assert_same_rows,
    get_physical_plan,
    settings,
    watching_stored_frames,
)

LEDGER = "inventory_ledger_entry"


@pytest.fixture
def feeds(spark, tmp_path) -> StreamContext:
    return StreamContext(spark, str(tmp_path), str(tmp_path / "target"))


@pytest.fixture
def deliver(tmp_path):
    """Return a function that atomically adds a Parquet file to a table's source directory."""

    def write_source_file(table: str, rows: list[dict]) -> None:
        source_dir = tmp_path / f"{table}.parquet"
        write_table(table, rows, source_dir / ".incomplete")
        (source_dir / ".incomplete").rename(
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
        )

    return write_source_file


def test_tables_have_expected_schema_before_first_batch(spark, empty, tmp_path):
    for name, table in LIVE_TABLES.items():
        assert_expected_schema(
            f"stream_{name}",
            table.read(StreamContext(spark, empty, str(tmp_path))).dtypes,
        )


@pytest.mark.parametrize(
    ("table", "kind"), [(MONTHLY_SALES, "invoice"), (ORDER_INTAKE, "order")]
)
def test_counts_documents_arriving_while_polling_or_across_batches(
    export, feeds, deliver, table, kind
):
    for net in (10, 100, 1000):
        export.sale(net=net)
        export.order(net_line_amount=net)
    lookup_table = table.partner.table
    [stream_table] = {f"sales_{kind}_header", f"sales_{kind}_line"} - {lookup_table}

    def assert_totals(count: int, net: int) -> None:
        weekly_rows = [
            (TODAY - timedelta(days), "S1", count, net, net / count)
            for days in range(7)
        ]
        monthly_rows = [("2024-06", "W1", net, 0, net, 0, count, count)]
        assert_same_rows(
            table.read(feeds).collect(),
            weekly_rows if table is ORDER_INTAKE else monthly_rows,
        )

    def deliver_row(index: int, *table_names: str) -> None:
        for name in table_names:
            deliver(name, export.rows[name][index : index + 1])

    deliver_row(0, lookup_table, stream_table)
    query = table.start(feeds, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_totals(1, 10)
        deliver_row(1, lookup_table, stream_table)
        deliver_row(2, stream_table)
        query.processAllAvailable()
        assert_totals(2, 110)
    finally:
        query.stop()
    deliver_row(2, lookup_table)
    table.catch_up(feeds)
    assert_totals(3, 1110)
    assert feeds.store.current()[PENDING].isEmpty()


def test_uses_skew_join_for_hot_key_after_empty_first_batch(
    spark, export, feeds, deliver
):
    entry = export.add(LEDGER, quantity=5, posting_date=TODAY - timedelta(2))
    plans = []
    entry_id = entry["inventory_ledger_entry_id"]
    with settings(spark, LARGE_TABLE_SETTINGS | {"spark.sql.shuffle.partitions": "8"}):
        for table in (LEDGER, "value_entry"):
            deliver(table, [])
        assert VALUED_MOVEMENTS.catch_up(feeds).isEmpty()

        rows = [
            export.add(
                "value_entry", inventory_ledger_entry_id=entry_id, cost_amount_actual=n
            )
            for n in range(6000)
        ]
        deliver("value_entry", rows + rows[:1] * 6000)
        deliver(LEDGER, [entry, entry])
        with watching_stored_frames(lambda df: plans.append(get_physical_plan(df))):
            valued_df = VALUED_MOVEMENTS.catch_up(feeds)
    assert re.search(r"Join\(skew=true\) .*LeftOuter", "".join(plans))
    movement = (entry_id, "P1", "W1", "x", 5, entry["posting_date"], TODAY)
    assert_same_rows(
        valued_df.collect(),
        [(row["value_entry_id"], *movement, n, 0, 2) for n, row in enumerate(rows)],
    )


def test_transfer_closes_when_inbound_entry_arrives_years_later(
    spark, export, tmp_path
):
    context = StreamContext(spark, str(tmp_path), str(tmp_path / "open"))
    source_dir = tmp_path / f"{LEDGER}.parquet"
    source_dir.mkdir()
    assert OPEN_TRANSFERS.catch_up(context).isEmpty()

    outbound = export.add(
        LEDGER, transfer_pair_id="T", quantity=-3, posting_date=date(2020, 1, 1)
    )
    write_table(LEDGER, [outbound], source_dir / "first.parquet")
    assert OPEN_TRANSFERS.catch_up(context).collect() == [
        ("T", "P1", 3, 0, 3, date(2020, 1, 1), "in_transit")
    ]

    write_table(
        LEDGER,
        [export.add(LEDGER, transfer_pair_id="T", quantity=3), outbound],
        source_dir / "second.parquet",
    )
    assert OPEN_TRANSFERS.catch_up(context).isEmpty()


@pytest.mark.parametrize("stored_before_the_crash", [False, True])
def test_failed_batch_is_applied_exactly_once(
    spark, export, tmp_path, monkeypatch, stored_before_the_crash
):
    entries = [export.add(LEDGER, quantity=quantity) for quantity in (1, 10, 100)]
    write_table(LEDGER, entries[:2], tmp_path / f"{LEDGER}.parquet" / "first.parquet")
    write_table(LEDGER, entries[1:], tmp_path / f"{LEDGER}.parquet" / "second.parquet")
    single_file_context = StreamContext(
        spark, str(tmp_path), str(tmp_path / "stock"), batch_size=1
    )
    original_publish = DraftVersion.publish

    def failing_publish(draft, **metadata):
        if stored_before_the_crash:
            original_publish(draft, **metadata)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(DraftVersion, "publish", failing_publish)
        STOCK_ON_HAND.catch_up(single_file_context)

    stock_df = STOCK_ON_HAND.catch_up(single_file_context)
    assert stock_df.select("on_hand_quantity", "entry_count").collect() == [(111, 3)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
