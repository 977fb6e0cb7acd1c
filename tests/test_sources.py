"""Test CSV tables, ingested records and the table stores that jobs publish to."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime

import pytest

from tallyhouse import ErpDataset
from tallyhouse.operators.relational import constant_rows
from tallyhouse.sources.csv_tables import read_csv, write_csv
from tallyhouse.sources.keyed_table import KeyedTable
from tallyhouse.sources.schemas import TYPED_TABLES
from tests.exports import ExportBuilder
from tests.support import assert_same_rows, collect_as_dict, settings

MASTER_HEADER = (
    "master_id,entity,master_code,master_name,region_code,parent_id,active_flag"
)


def test_csv_round_trip_preserves_arbitrary_text(spark, erp_of, tmp_path):
    rng, export = random.Random(4), ExportBuilder()
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é",
        "😀",
        "\ufeff",
        "\x00",
        "\x1a",
        "\u2028",
        "null",
        "\\N",
    ]
    for index in range(1500):
        order_id, text = (
            "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2)
        )
        created = datetime(2024, 3, 31, 2, 30, 0, index)
        export.add(
            "sales_order_header",
            sales_order_id=order_id,
            status=text,
            created_at=created,
            order_date=date.min,
        )
        export.add(
            "inventory_ledger_entry",
            transfer_pair_id=text,
            quantity="-99999999999999.9999",
        )
    export.add("sales_order_header", status="long " * 20_000, customer_id=None)
    erp = erp_of(export)

    for name in ("sales_order_header", "inventory_ledger_entry"):
        write_csv(erp.table(name), f"{tmp_path}/{name}.csv")
        assert_same_rows(
            ErpDataset.from_csv(spark, str(tmp_path)).table(name).collect(),
            erp.table(name).collect(),
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_file_is_parsed_across_multiple_partitions(
    spark, tmp_path, line_end
):
    names = ["plain"] * 900 + [
        "a\nb",
        '"\r\n\r\n"',
        f"{line_end}{MASTER_HEADER}{line_end}",
    ] * 50
    names += [f"spans several splits{line_end}" * 2000, "last"]
    rows = [
        (f"W{index}", "warehouse", "1", name, None, None, True)
        for index, name in enumerate(names)
    ]
    path = tmp_path / "master_record.csv"
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [MASTER_HEADER.split(","), *rows]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4001"}):
        df = read_csv(spark, str(path), TYPED_TABLES["master_record"], line_end)
        actual = df.selectExpr("*", "spark_partition_id()").collect()
    assert_same_rows([row[:-1] for row in actual], rows)
    assert len({row[-1] for row in actual}) > 5


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_empty_csv_fields_load_as_null(spark, tmp_path, line_end):
    text = f'{MASTER_HEADER}{line_end}W1,warehouse, 1,"a\nb","",,True{line_end}'
    (tmp_path / "master_record.csv").write_bytes(text.encode())
    df = ErpDataset.from_csv(spark, str(tmp_path), line_end).table("master_record")
    assert df.collect() == [("W1", "warehouse", " 1", "a\nb", None, None, True)]


# Synthetic malformed CSV files.
@pytest.mark.parametrize(
    "text",
    [
        f"{MASTER_HEADER}\nW1,warehouse,1,a,,,perhaps\n",
        MASTER_HEADER.replace("entity", "kind") + "\nW1,w,1,a,,,true\n",
        f"{MASTER_HEADER}\nW1,warehouse,1,a,,true\n",
        f'{MASTER_HEADER}\nW1,warehouse,1,"unclosed,,,true\n',
        f'{MASTER_HEADER}\nW1,warehouse,1,5" pipe,,,true\nW2,warehouse,2,6" pipe,,,true\n',
    ],
)
def test_csv_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "master_record.csv").write_text(text)
    with pytest.raises(Exception, match="does not fit its schema"):
        ErpDataset.from_csv(spark, str(tmp_path)).table("master_record").collect()


def test_staged_writes_are_invisible_until_published(spark, store):
    first_snapshot = store.publish({"a": spark.range(1), "b": spark.range(1)})
    draft = store.draft()
    draft.replace("a", spark.range(2))
    draft.append("b", spark.range(5, 6))
    assert [store.current()[name].count() for name in "ab"] == [1, 1]

    draft.publish()
    assert [store.current()[name].count() for name in "ab"] == [2, 2]
    assert [first_snapshot[name].count() for name in "ab"] == [1, 1]


def test_publish_is_atomic_on_write_failure(spark, store):
    store.publish({"a": spark.range(1)})
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            {
                "a": spark.range(2),
                "b": spark.range(1).selectExpr("int(raise_error('disk full')) AS x"),
            }
        )
    assert {name: df.count() for name, df in store.current().items()} == {"a": 1}


def test_write_conflict_rejects_second_writer(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish(by="one")
    with pytest.raises(FileExistsError):
        second_draft.publish(by="other")
    assert store.current().notes == {"by": "one"}


def test_current_returns_latest_snapshot(store):
    for version in range(1, 12):
        store.draft().publish(number=version)
        assert store.current().number == store.current().notes["number"] == version


def test_upserts_match_reference_dict_before_and_after_compaction(spark, store):
    rng, expected = random.Random(5), {}
    table = KeyedTable(store, "t", ["k"], keep="v != 0", max_overlays=2)
    for _ in range(7):
        changes = {key: rng.randint(0, 2) for key in rng.sample([None, *"abcd"], 3)}
        table.upsert(
            constant_rows(
                spark, ({"k": k, "v": v} for k, v in changes.items()), "k string, v int"
            )
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read().collect(), expected.items())
        assert len(store.current().paths("t")) <= 3
    assert collect_as_dict(table.read(), "k", "v") == expected
