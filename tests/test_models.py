"""Tests for model accuracy on holdout data and for approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.models import categories, forecast, lost_orders, segments
from tallyhouse.plans import estimates
from tallyhouse.queries import analytics, models
from tallyhouse.schemas import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS
from tallyhouse.sources.tables import read_table, read_stored_tables
from tests.support import (
    assert_same_rows,
    at,
    data_folder,
    make_df,
    collect_rows,
    run_duckdb,
    stored_customer,
    stored_item,
    stored_order,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_segments_explain_most_of_the_variance(spark):
    segments_df = models.segment_customers(spark, data_folder("sf0.01"))
    rfm_sql = """
        SELECT customer_id, (SELECT max(order_ts)::DATE FROM stored_orders) - max(order_ts)::DATE, count(*),
               sum(total_amount)
        FROM stored_orders SEMI JOIN stored_customers USING (customer_id) GROUP BY customer_id
    """
    assert_same_rows(
        segments_df.drop("segment"),
        collect_rows(run_duckdb(data_folder("sf0.01"), rfm_sql)),
    )
    segments_pdf = to_pandas(segments_df)
    log_rfm = np.log1p(
        segments_pdf[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0)
    )
    z_scores = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    assert (
        (z_scores - z_scores.groupby(segments_pdf.segment).transform("mean")) ** 2
    ).to_numpy().mean() <= 0.35
    assert set(segments_pdf.segment) == set(range(5))


def test_segments_do_not_depend_on_row_order(spark):
    tables = read_stored_tables(spark, data_folder("sf0.001"))
    baseline_df = segments.segment_customers(tables["customers"], tables["orders"])
    shuffled_df = segments.segment_customers(
        tables["customers"], tables["orders"].repartition(3, "total_amount")
    )
    assert_same_rows(shuffled_df, collect_rows(baseline_df))


@pytest.mark.parametrize(
    ("totals", "expected"),
    [([], []), (["5", "5"], [0, 0]), (["900", "-1", "900"], [1, 0, 1])],
)
def test_segmentation_handles_fewer_customers_than_segments(totals, expected):
    customers_df = make_df([stored_customer(n) for n in range(4)], CUSTOMERS.schema)
    orders_df = make_df(
        [stored_order(n, n, total=total) for n, total in enumerate(totals)],
        ORDERS.schema,
    )
    segments_df = segments.segment_customers(customers_df, orders_df)
    assert_same_rows(segments_df.select("customer_id", "segment"), enumerate(expected))


def test_lost_order_risk_meets_auc_and_calibration_thresholds(spark):
    scored_pdf = to_pandas(models.predict_lost_orders(spark, data_folder("sf0.1")))
    n_lost = scored_pdf.lost.sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.lost].sum() - n_lost * (n_lost + 1) / 2
    ) / (n_lost * (len(scored_pdf) - n_lost))
    assert auc >= 0.65
    assert abs(scored_pdf.risk.mean() - scored_pdf.lost.mean()) <= 0.04


def test_lost_order_risk_has_no_label_leakage(spark, awkward_folder):
    customers_df, orders_df, items_df = (
        read_stored_tables(spark, awkward_folder)[entity.name] for entity in ENTITIES
    )
    cutoff = at("2025-03-03")
    is_holdout = col("order_ts") >= cutoff
    relabeled_df = orders_df.withColumn(
        "status", when(is_holdout, "refunded").otherwise(col("status"))
    )
    risks, relabeled_risks = (
        dict(
            collect_rows(
                lost_orders.predict_lost_orders(
                    customers_df, df, items_df, cutoff
                ).drop("lost")
            )
        )
        for df in (orders_df, relabeled_df)
    )
    assert len(risks) == orders_df.where(is_holdout).count() and all(
        0 <= risk <= 1 for risk in risks.values()
    )
    assert risks == pytest.approx(relabeled_risks)
    untrained_df = lost_orders.predict_lost_orders(
        customers_df, orders_df, items_df, at("1900-01-01")
    )
    assert set(collect_rows(untrained_df.select("risk"))) == {(0.5,)}


def test_main_currency_forecast_error_is_within_tolerance(spark):
    forecast_pdf = to_pandas(models.forecast_daily_orders(spark, data_folder("sf0.1")))
    assert (
        set(forecast_pdf.groupby("currency").size()) == {28}
        and (forecast_pdf.forecast_orders >= 0).all()
    )
    zar_pdf = forecast_pdf[forecast_pdf.currency == "ZAR"]
    assert (
        zar_pdf.forecast_orders - zar_pdf.actual_orders
    ).abs().sum() <= 0.17 * zar_pdf.actual_orders.sum()


def test_backtest_excludes_holdout_days_from_training():
    history = [stored_order(n, ts=f"2025-03-0{n}T23:00") for n in range(1, 5)] + [
        stored_order(5, currency="")
    ]
    holdout = [
        stored_order(n, ts="2025-03-06T00:00", currency=("ZAR", "NEW")[n % 2])
        for n in range(10, 30)
    ]
    backtest_df = forecast.backtest_daily_orders(
        make_df(history + holdout, ORDERS.schema), horizon=2
    )
    march_5 = date(2025, 3, 5)
    march_6 = date(2025, 3, 6)
    expected = [
        ("", march_5, 0, 0.25),
        ("", march_6, 0, 0.25),
        ("ZAR", march_5, 0, 1),
        ("ZAR", march_6, 10, 1),
    ]
    assert_same_rows(
        backtest_df.withColumn("forecast_orders", F.round("forecast_orders", 2)),
        expected,
    )
    forecast_df = forecast.forecast_daily_orders(
        make_df(history, ORDERS.schema), horizon=2
    )
    assert_same_rows(forecast_df, collect_rows(backtest_df.drop("actual_orders")))


def test_category_imputation_meets_accuracy_threshold(spark):
    skus_pdf = to_pandas(models.impute_sku_categories(spark, data_folder("sf0.1")))
    labeled_pdf = skus_pdf.dropna(subset="known_category")
    assert (labeled_pdf.known_category == labeled_pdf.predicted_category).mean() >= 0.7
    assert skus_pdf.sku.is_unique and skus_pdf.predicted_category.notna().all()


def test_sku_category_prediction_excludes_own_label():
    def impute(*records):
        items = [
            stored_item(10, n, sku, price="0", category=category)
            for n, (sku, category) in enumerate(records)
        ]
        return categories.impute_sku_categories(make_df(items, ORDER_ITEMS.schema))

    assert_same_rows(
        impute((" a-1", "Toys "), ("A-1", "toys"), ("A-1", "Home")),
        [("A-1", "toys", None)],
    )
    expected = [("A-1", "toys", "home"), ("A-2", None, "toys"), ("B-1", "home", "toys")]
    assert_same_rows(impute(("A-1", "toys"), ("A-2", ""), ("B-1", "home")), expected)


def test_buyer_estimates_are_within_five_percent(spark):
    folder = data_folder("sf0.1")
    buyers_sql = "SELECT date_trunc('month', order_ts)::DATE, list(customer_id) FROM stored_orders GROUP BY 1 ORDER BY 1"
    exact = collect_rows(run_duckdb(folder, buyers_sql))
    seen_ids = set()
    estimated = sorted(collect_rows(analytics.approx_monthly_buyers(spark, folder)))
    for (month, ids), row in zip(exact, estimated, strict=True):
        seen_ids.update(ids)
        assert row == (
            month,
            len(ids),
            pytest.approx(len(set(ids)), rel=0.05),
            pytest.approx(len(seen_ids), rel=0.05),
        )

    sketches_df = estimates.monthly_buyer_sketches(
        read_table(spark, folder, "stored_orders")
    )
    range_estimate_df = estimates.buyers_between(sketches_df, exact[2][0], exact[3][0])
    assert collect_rows(range_estimate_df) == [
        (pytest.approx(len({*exact[2][1], *exact[3][1]}), rel=0.05),)
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, awkward_folder
):
    for folder in (data_folder("sf0.1"), awkward_folder):
        totals_sql = "SELECT currency, list(total_amount ORDER BY total_amount) FROM stored_orders GROUP BY currency"
        totals = dict(collect_rows(run_duckdb(folder, totals_sql)))
        quantiles = collect_rows(analytics.approx_order_value_quantiles(spark, folder))
        assert len(quantiles) == 3 * len(totals)
        for currency, percentile, count, amount in quantiles:
            min_rank = bisect_left(totals[currency], amount) + 1
            max_rank = bisect_right(totals[currency], amount)
            tolerance = count / 1000 + 1
            assert count == len(totals[currency]) and min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
            )
