"""Tests comparing estimates with exact counts, and models with simple baselines on held-out invoice lines."""

from __future__ import annotations
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tallyhouse import ErpDataset, SemanticModel, TableStore
from tallyhouse.analytics import line_models, queries
from tallyhouse.analytics.credibility import RateModel
from tests.support import assert_same_rows, collect_as_dict, run_reference_query


def get_reference_frame(query_name: str, export_dir: str) -> pd.DataFrame:
    columns, rows = run_reference_query(query_name, export_dir)
    return pd.DataFrame(rows, columns=columns)


def split_history_and_recent(
    lines_df: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    posting_dates = pd.to_datetime(lines_df.posting_date)
    is_recent = (posting_dates.max() - posting_dates).dt.days < 365
    return lines_df[~is_recent], lines_df[is_recent]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.fixture(scope="module")
def sales(large_sample) -> pd.DataFrame:
    return get_reference_frame("labelled_sales", large_sample)


def test_reloaded_model_gives_same_scores_without_label_leakage(
    spark, sample, store, tmp_path
):
    erp = ErpDataset.from_parquet(spark, sample)
    history_df, recent_df = line_models.split_by_date(
        line_models.build_return_features(erp, SemanticModel.live(erp))
    )
    fitted_model = line_models.fit_return_risk(history_df, store)
    loaded_model = RateModel.load(TableStore(spark, store.folder))

    scores = [
        line_models.score_return_risk(lines_df, model)
        .select("sales_invoice_line_id", "return_probability")
        .collect()
        for lines_df, model in [
            (recent_df, fitted_model),
            (recent_df.drop("returned"), loaded_model),
        ]
    ]
    assert_same_rows(*scores)
    assert (
        history_df.selectExpr("max(posting_date)").first()
        < recent_df.selectExpr("min(posting_date)").first()
    )


def test_rate_model_selects_only_predictive_factors(spark, store):
    training_df = spark.range(4000).selectExpr(
        "IF(id % 2 = 0, NULL, 'odd') AS real",
        "id div 2 AS pair",
        "0.1 + id % 2 * 0.2 AS rate",
    )
    model = RateModel.fit(
        training_df,
        "rate",
        {"pair": "pair", "real": "real"},
        relative=False,
        store=store,
    )
    assert [factor["name"] for factor in model.factors] == ["real"]
    levels_df = spark.sql("SELECT explode(array(NULL, 'odd', 'unseen')) AS real")
    predictions = collect_as_dict(model.predict(levels_df, "rate"), "real", "rate")
    assert predictions == pytest.approx(
        {None: 0.1, "odd": 0.3, "unseen": 0.2}, abs=1e-3
    )


def test_models_predict_zero_without_history(spark, export, tmp_path):
    export.credit(export.sale(net=90, discount=10, day=date(2024, 1, 1)))
    export_dir = export.write(tmp_path)
    assert [
        row[1:] for row in queries.return_risk_model(spark, export_dir).collect()
    ] == [(True, 0.0)]
    assert [
        row[1:] for row in queries.expected_discount_model(spark, export_dir).collect()
    ] == [(0.1, 0.0, 10.0)]


def test_surcharges_do_not_make_expected_discount_negative(spark, export, tmp_path):
    for year in (2022, 2024):
        export.sale(net=110, discount=-10, day=date(year, 1, 1))
    scored_df = queries.expected_discount_model(spark, export.write(tmp_path))
    assert scored_df.select("discount_rate", "expected_rate").collect() == [(-0.1, 0.0)]


@pytest.mark.parametrize("amounts", [[], [10], [10, 10], [10, 10, 500, 500]])
def test_segmentation_handles_too_few_distinct_customers(
    spark, export, tmp_path, amounts
):
    for index, net in enumerate(amounts):
        export.customer(f"K{index}")
        export.sale(net=net, customer_id=f"K{index}")
    segments = (
        queries.customer_margin_segments(spark, export.write(tmp_path))
        .select("net_sales", "segment")
        .collect()
    )
    assert sorted(segments) == [(net, int(net > 10)) for net in amounts]
