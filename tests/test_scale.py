"""Test the physical plan properties that jobs need to scale to large, skewed data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from tallyhouse import DateRange, ErpDataset, FilterContext, SemanticModel, evaluate
from tallyhouse.operators.execution import pin, materialize_as_table
from tallyhouse.operators.ranking import number_rows, top_rows
from tallyhouse.operators.relational import with_columns, lookup_join, summarize
from tallyhouse.session import apply_defaults, get_shared_folder
from tallyhouse.sources.schemas import TYPED_TABLES
from tallyhouse.staging.views import credit_lines
from tallyhouse.warehouse.facts import MOVEMENTS
from tests.exports import TODAY
from tests.support import (
    LARGE_TABLE_SETTINGS,
    discover_queries,
    get_final_plan,
    settings,
    watching_stored_frames,
)

FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "4000"}
SPRING = FilterContext(DateRange(date(2024, 3, 1), date(2024, 5, 31)))


def test_lookup_join_between_aggregations_uses_skew_join_unlike_plain_join(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    totals_df = summarize(skewed_df, ["key"], total="sum(x)")
    with settings(spark, LARGE_TABLE_SETTINGS):
        plain_join_plan, lookup_join_plan = (
            get_final_plan(
                summarize(joined_df, ["key"], gap="max(total - x)").selectExpr(
                    "sum(gap)"
                )
            )
            for joined_df in (
                skewed_df.join(totals_df, ["key"]),
                lookup_join(skewed_df, totals_df, ["key"]),
            )
        )
    assert "skew=true" in lookup_join_plan
    assert "skew=true" not in plain_join_plan


@pytest.mark.parametrize("hot_column", ["product_id", "sales_invoice_id"])
def test_hot_key_in_sales_lines_triggers_skew_join(spark, sample, hot_column):
    erp = ErpDataset.from_parquet(spark, sample)
    tables = {name: erp.table(name) for name in TYPED_TABLES}
    lines_df = tables["sales_invoice_line"]
    skewed_key_expr = f"IF(pmod(hash(sales_invoice_line_id), 3) = 0, '{lines_df.first()[hot_column]}', {hot_column})"
    tables["sales_invoice_line"] = pin(
        with_columns(lines_df, **{hot_column: skewed_key_expr}).repartition(8)
    )
    with settings(
        spark,
        LARGE_TABLE_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        plan = get_final_plan(
            evaluate(
                SemanticModel.live(ErpDataset(spark, tables)),
                ["net_sales"],
                ["product_id"],
            )
        )
    assert re.search(rf"Join\(skew=true\) \[[^\]]*{hot_column}#", plan)
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_top_rows_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id % 2 AS side", "id")
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(top_rows(df, 10, "id", [], ["side"])),
    )
    assert "TakeOrderedAndProject" in get_final_plan(top_rows(df, 10, "id", []))


def test_report_on_export_pushes_down_date_filters_and_prunes_unused_inputs(
    spark, awkward
):
    model = SemanticModel.from_parquet(spark, awkward)
    with settings(spark, FULL_PLAN_SETTINGS):
        plan = get_final_plan(evaluate(model, ["net_sales"], ["category_name"], SPRING))
    assert plan.count("GreaterThanOrEqual(posting_date,2024-03-01)") == 2
    assert not re.search("value_entry|discount_amount|customer_name", plan)


def test_date_filter_pushes_down_key_ranges_to_undated_lines_and_costs(spark, sample):
    with settings(spark, FULL_PLAN_SETTINGS):
        plan = get_final_plan(
            evaluate(
                SemanticModel.from_parquet(spark, sample),
                ["gross_profit"],
                context=SPRING,
            )
        )
    assert re.search(
        r"sales_invoice_line.parquet.*PushedFilters: .*GreaterThanOrEqual\(sales_invoice_id,",
        plan,
    )
    assert re.search(
        r"value_entry.parquet.*PushedFilters: .*GreaterThanOrEqual\(document_no,", plan
    )


def iter_unaggregated_plan_nodes(root) -> Iterator[tuple[str, set[str]]]:
    """Yield the name and output columns of each plan node that processes unaggregated invoice or order lines."""

    def walk(node) -> Iterator[tuple[str, set[str]]]:
        name = node.nodeName()
        children = node.children()
        is_line_grain = False
        for index in range(children.size()):
            is_line_grain |= yield from walk(children.apply(index))
        if name.startswith("Scan parquet"):
            return (
                re.search(r"sales_(invoice|order)_line\.parquet", node.toString())
                is not None
            )
        columns = (
            set(re.findall(r"(\w+)#", node.output().toString()))
            if is_line_grain
            else set()
        )
        is_line_grain &= (
            "Aggregate" not in name
            or "sales_invoice_line_id" in node.groupingExpressions().toString()
        )
        if is_line_grain:
            yield name, columns
        return is_line_grain

    return walk(root)


def collect_query_plans(spark, query_name: str, input_dir: str) -> list:
    """Return the physical plans of a query's materialized DataFrames and result, with auto-broadcast disabled."""
    plans = []

    def capture_plan(df) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        plans.append(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )

    with settings(
        spark, FULL_PLAN_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with watching_stored_frames(capture_plan):
            capture_plan(discover_queries()[query_name](spark, input_dir))
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "sales_margin_drivers",
        "sales_margin_exceptions",
        "customer_margin_attention",
        "sales_owner_matrix",
        "top_customers_by_sales",
        "top_products_by_profit",
        "cross_filter_selections",
        "category_product_matrix",
        "customer_group_matrix",
        "matrix_attention_format",
        "customer_margin_scatter",
        "product_margin_scatter",
        "customer_product_detail",
        "sales_kpi_cards",
        "margin_kpi_cards",
        "inventory_kpi_cards",
    ],
)
def test_lines_are_aggregated_before_name_lookup_or_expand(
    spark, flawless, monkeypatch, name
):
    monkeypatch.setattr(SemanticModel, "latest_sales_date", TODAY)
    nodes = [
        node
        for plan in collect_query_plans(spark, name, flawless)
        for node in iter_unaggregated_plan_nodes(plan)
    ]
    assert "Exchange" in dict(nodes) and "Expand" not in dict(nodes)
    assert not [
        node_name
        for node_name, columns in nodes
        if columns & {"customer_name", "product_name"}
    ]


@pytest.mark.parametrize("name", ["inventory_kpi_cards", "sales_margin_drivers"])
def test_invoice_lines_are_scanned_once(spark, flawless, name):
    plans = "".join(
        plan.toString() for plan in collect_query_plans(spark, name, flawless)
    )
    assert plans.count("sales_invoice_line.parquet") == 1


def test_credit_lines_semi_joins_referenced_invoices_before_aggregating(spark, sample):
    plan = get_final_plan(credit_lines(ErpDataset.from_parquet(spark, sample)))
    assert re.search(r"(?s)partial_min_by.*LeftSemi", plan)


def test_small_dimension_joins_do_not_shuffle_fact_table(spark, sample):
    plan = get_final_plan(
        evaluate(
            SemanticModel.from_parquet(spark, sample),
            ["ordered_net_value"],
            ["category_name"],
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["category_name"]


def test_ledger_cost_join_reuses_deduplication_shuffle(spark, sample):
    with settings(spark, LARGE_TABLE_SETTINGS):
        plan = get_final_plan(MOVEMENTS.source(ErpDataset.from_parquet(spark, sample)))
    assert plan.count("Exchange hashpartitioning") == 3


def test_inventory_risk_measures_scan_only_lookback_window(spark, sample):
    model = SemanticModel.from_parquet(spark, sample)
    with settings(spark, FULL_PLAN_SETTINGS):
        plan = get_final_plan(
            evaluate(model, ["slow_moving_inventory_value", "excess_inventory_value"])
        )
    assert (
        f"GreaterThanOrEqual(posting_date,{model.snapshot_dates.first - timedelta(days=89)})"
        in plan
    )
    assert not re.search("value_entry|sales_order_line|sales_credit_memo_line", plan)


def test_pin_writes_to_configured_checkpoint_dir(spark):
    checkpointed_rdd = pin(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in checkpointed_rdd.getCheckpointFile().get()
    )


def test_materialized_table_uses_checkpoint_dir_and_supports_partition_pruning(spark):
    df = materialize_as_table(
        spark.range(6).selectExpr("string(id % 2) AS side", "id"), partition_by=["side"]
    )
    assert df.dtypes == [("side", "string"), ("id", "bigint")]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*side#\d+ = 1",
        get_final_plan(df.where("side = '1'")),
    )


def test_number_rows_reads_partition_offsets_from_literal(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = get_final_plan(
            number_rows(spark.range(1000).selectExpr("hash(id) AS x"), "n", ["x"])
        )
    assert not re.search("split|Exchange|Window|Join", plan)


def test_apply_defaults_preserves_explicit_settings(spark):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {skew_factor_key: "9"}):
        assert apply_defaults(spark, {skew_factor_key: "2"}) == []
        assert spark.conf.get(skew_factor_key) == "9"


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
