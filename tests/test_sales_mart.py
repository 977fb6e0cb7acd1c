"""Test incremental loads of the sales fact table with late-arriving, replayed and failed batches."""

from __future__ import annotations

import pytest

from tallyhouse import ErpDataset, SemanticModel, evaluate
from tallyhouse.plans.sales_mart import SalesMart
from tallyhouse.sources.keyed_table import KeyedTable
from tests.exports import ExportBuilder


def test_load_defers_unmatched_lines_restates_costs_and_preserves_keys(
    spark, export, erp_of, store, monkeypatch
):
    mart = SalesMart(store)

    def apply_batch(batch: ExportBuilder) -> None:
        erp = erp_of(batch)
        mart.apply(
            ErpDataset(
                spark,
                {name: erp.table(name) for name, rows in batch.rows.items() if rows},
            )
        )

    def collect_fact_rows() -> list:
        return sorted(
            mart.tables()["fact_sales"]
            .select("sales_fact_key", "net_sales_signed", "cogs_signed")
            .collect()
        )

    first_invoice = export.sale(net=10, cost=4)
    export.credit(first_invoice, net=3)
    export.credit("LATE", net=5)
    export.sale(net=100, customer_id="NEW", cost=70)
    export.add("sales_invoice_line", sales_invoice_id="late", net_line_amount=1000)
    apply_batch(export)
    assert collect_fact_rows() == [(1, -3, 0), (2, 10, 4)]

    # A duplicate invoice number resolves to the lowest invoice ID, here "b", which has no known salesperson.
    late_batch = ExportBuilder()
    late_batch.add(
        "sales_invoice_header",
        sales_invoice_id="b",
        invoice_no=first_invoice,
        salesperson_id=None,
    )
    late_batch.add("sales_invoice_header", sales_invoice_id="late", invoice_no="LATE")
    late_batch.rows["value_entry"] = [
        *export.rows["value_entry"],
        export.rows["value_entry"][0] | {"value_entry_id": "more"},
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "stage", lambda *args: 1 / 0)
        apply_batch(late_batch)
    assert collect_fact_rows() == [(1, -3, 0), (2, 10, 4)]
    apply_batch(late_batch)
    assert collect_fact_rows() == [(2, 10, 8), (3, -5, 0), (4, 1000, 0)]

    late_batch.rows["sales_invoice_line"] = export.rows["sales_invoice_line"]
    late_batch.add(
        "sales_invoice_header", sales_invoice_id="a", invoice_no=first_invoice
    )
    late_batch.record(
        "customer", "NEW,N-1,Made-up Newcomer,,DK,,,NET10,False,2024-02-29"
    )
    apply_batch(late_batch)
    assert collect_fact_rows() == [
        (1, -3, 0),
        (2, 10, 8),
        (3, -5, 0),
        (4, 1000, 0),
        (5, 100, 70),
    ]
    profits_df = evaluate(
        SemanticModel.stored(mart.tables()), ["gross_profit"], ["customer_name"]
    )
    assert dict(profits_df.collect()) == {"C1": 994, "Made-up Newcomer": 30}
