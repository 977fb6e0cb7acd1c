"""Test data quality checks on rows with manually injected errors."""

from __future__ import annotations

from tallyhouse.operators.relational import with_columns
from tallyhouse.quality.views import reconcile_semantic_layer
from tallyhouse.semantic.inventory_views import inventory_position
from tests.support import assert_same_rows

LEDGER = "inventory_ledger_entry"


def test_semantic_layer_reconciliation_detects_each_injected_error(
    spark, export, model_of
):
    export.sale(net=100, cost=60)
    export.add("inventory_balance", on_hand_quantity=1)
    model = model_of(export)
    kpi_rows = [
        ("gross_profit", 41),
        ("net_sales", None),
        ("net_sales", 100),
        ("made_up", 1),
    ]
    kpis_df = spark.createDataFrame(kpi_rows, "kpi_id string, numeric_value long")
    positions_df = with_columns(
        inventory_position(model), positive_inventory_value="-1"
    )
    checks_df = reconcile_semantic_layer(
        model.star, kpis_df, positions_df.union(positions_df)
    )
    assert_same_rows(
        checks_df.collect(),
        [
            ("kpi_count", 4, 18, False),
            ("kpi_unique_ids", 1, 0, False),
            ("kpi_id_set", 17, 0, False),
            ("kpi_values_available", 1, 0, False),
            ("gross_profit", 41, 40, False),
            ("inventory_position_grain", 2, 1, False),
            ("screening_values_non_negative", 2, 0, False),
            ("patterns_present", 2, 0, False),
        ],
    )
