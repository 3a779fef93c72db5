import json
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hearthline.models.bidding import backtest_bidding
from hearthline.models.valuation import backtest_valuation
from hearthline.queries.inputs import Tables
from hearthline.queries.pricing import predict_above_asking, predict_close_price
from hearthline.sources.stages import read_stage
from tests.support import assert_same_rows, rates, collect_sorted_rows, sales

CUTOFF = date(2026, 1, 1)


def test_valuation_beats_baseline_without_target_leakage(spark, data_dir):
    clean_df = Tables(spark, data_dir).clean_sales()
    backtest = backtest_valuation(
        clean_df.drop("listprice", "originallistprice"), CUTOFF
    )
    predictions_pdf = backtest.predictions.toPandas()

    holdout_filter = f"closedate >= '{CUTOFF}'"
    assert (
        len(predictions_pdf)
        == clean_df.where(
            f"{holdout_filter} AND closeprice / livingarea IS NOT NULL"
        ).count()
    )
    assert backtest.scores["model_error"] == pytest.approx(
        (predictions_pdf.predicted_price / predictions_pdf.closeprice - 1)
        .abs()
        .median()
    )
    assert backtest.scores["model_error"] < 0.6 * backtest.scores["baseline_error"]

    repriced_df = clean_df.withColumn(
        "closeprice", expr(f"IF({holdout_filter}, closeprice * 3, closeprice)")
    )
    assert_same_rows(
        collect_sorted_rows(
            backtest_valuation(repriced_df, CUTOFF).predictions,
            "listingkey",
            "predicted_price",
        ),
        collect_sorted_rows(backtest.predictions, "listingkey", "predicted_price"),
    )


def test_bidding_model_uses_only_features_known_at_listing_time(spark, data_dir):
    tables = Tables(spark, str(Path(data_dir).with_name("sf0.1")))
    sales_df = tables.clean_sales().drop(
        "listprice",
        "daysonmarket",
        "purchasecontractdate",
        "contractstatuschangedate",
        "buyerofficename",
    )
    backtest = backtest_bidding(sales_df, tables.rates(), CUTOFF)
    predictions_pdf = backtest.predictions.toPandas()

    positive_scores, negative_scores = (
        predictions_pdf.probability[predictions_pdf.above_asking == label].to_numpy()
        for label in (True, False)
    )
    auc = np.mean(positive_scores[:, None] > negative_scores)
    assert predictions_pdf.probability.between(0, 1).all()
    assert auc > 0.65
    assert backtest.scores["area_under_roc"] == pytest.approx(auc, abs=0.002)


def test_single_training_row_handles_unseen_locations_and_null_features(spark):
    unseen_features = {
        "countyorparish": None,
        "latitude": 41,
        "bedroomstotal": None,
        "listingcontractdate": None,
    }
    sales_df = sales(
        spark, {"closedate": date(2025, 6, 1)}, unseen_features | {"livingarea": 3000}
    )
    predictions_df = backtest_valuation(sales_df, CUTOFF).predictions
    assert collect_sorted_rows(predictions_df, "predicted_price") == [
        (pytest.approx(1.5e6),)
    ]
    predictions_df = backtest_bidding(sales_df, rates(spark), CUTOFF).predictions
    assert collect_sorted_rows(predictions_df, "probability") == [(0,)]


def test_predictions_are_null_without_training_data(spark):
    sales_df = sales(spark, {})
    for backtest in (
        backtest_valuation(sales_df, CUTOFF),
        backtest_bidding(sales_df, rates(spark), CUTOFF),
    ):
        assert [row[-1] for row in collect_sorted_rows(backtest.predictions)] == [None]
        assert set(backtest.scores.values()) == {None}


@pytest.mark.parametrize("query", [predict_close_price, predict_above_asking])
def test_writes_predictions_with_score_report(spark, data_dir, tmp_path, query):
    predictions_df = query(spark, data_dir, str(tmp_path))
    [report_file] = tmp_path.glob("*/_REPORT.json")
    scores = json.loads(report_file.read_text())
    assert scores and all(np.isfinite(score) and score > 0 for score in scores.values())
    assert read_stage(spark, str(report_file.parent)).count() == predictions_df.count()
