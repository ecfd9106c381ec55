"""Reports, profiles, labels and lookups on small made-up rows with results worked out by hand."""

import math

import numpy as np
import pandas as pd
import pytest

from cellarlens.operators import insights as Q
from cellarlens.operators import labels as L
from cellarlens.operators import lookup
from cellarlens.operators import profile as P

DEFAULTS = {
    "VendorNumber": 1, "VendorName": "V", "Brand": 1, "Description": "D", "PurchasePrice": 1.0,
    "ActualPrice": 2.0, "Volume": 750.0, "TotalPurchaseQuantity": 10, "TotalPurchaseDollars": 10.0,
    "TotalSalesQuantity": 5, "TotalSalesDollars": 20.0, "GrossProfit": 10.0, "ProfitMargin": 50.0,
    "StockTurnover": 0.5, "SalestoPurchaseRatio": 2.0,
}


def summary_rows(spark, **columns):
    n = len(next(iter(columns.values())))
    return spark.createDataFrame(pd.DataFrame(
        {name: columns.get(name, [value] * n) for name, value in DEFAULTS.items()}))


def values(df):
    return [tuple(pytest.approx(x) if isinstance(x, float) else x for x in row) for row in df.collect()]


def test_promotion_candidates_sell_little_at_a_high_margin(spark):
    # "A" sells 4 + 6 at a mean margin of 90; the limits are 16 and 60.
    df = summary_rows(spark, Description=["A", "A", "B", "C", "D", "E"],
                      TotalSalesDollars=[4.0, 6.0, 20.0, 30.0, 40.0, 50.0],
                      ProfitMargin=[80.0, 100.0, 10.0, 20.0, 30.0, 40.0])
    assert values(Q.promotion_candidates(df)) == [("A", 10.0, 90.0)]


def test_unit_price_by_order_size(spark):
    df = summary_rows(spark, TotalPurchaseQuantity=[1, 2, 3, 4, 5],
                      TotalPurchaseDollars=[10.0, 16.0, 18.0, 20.0, 20.0])
    assert values(Q.bulk_price_effect(df)) == [
        ("Small", 2, 9.0), ("Medium", 1, 6.0), ("Large", 1, 5.0), ("X-Large", 1, 4.0)]


def test_slow_vendors_count_only_rows_below_one(spark):
    df = summary_rows(spark, VendorName=["A", "A", "A", "B", "C"], StockTurnover=[0.5, 0.9, 1.5, 0.2, 1.0])
    assert values(Q.slow_moving_vendors(df)) == [("B", 0.2), ("A", 0.7)]


def test_capital_locked_in_unsold_stock(spark):
    df = summary_rows(spark, VendorName=["A", "A", "B"], TotalPurchaseQuantity=[10, 5, 2],
                      TotalPurchaseDollars=[100.0, 10.0, 8.0], TotalSalesQuantity=[4, 10, 0])
    assert values(Q.locked_capital(df)) == [(1, "A", 50.0, 58.0), (2, "B", 8.0, 58.0)]


def test_cohort_statistics(spark):
    # The low cohort has margins 1, 2, 3 and the top one 4, 6, 8.
    sales = [float(i) for i in range(1, 10)]
    df = summary_rows(spark, TotalSalesDollars=sales, TotalPurchaseDollars=sales,
                      ProfitMargin=[1.0, 2.0, 3.0, 4.0, 5.0, 2.0, 4.0, 6.0, 8.0])
    top, low = Q.margin_confidence_intervals(df).collect()
    half = 4.3026527 / math.sqrt(3)
    assert (top.cohort, top.n, top.mean, top.lower, top.upper) == (
        "top", 3, pytest.approx(6), pytest.approx(6 - 2 * half), pytest.approx(6 + 2 * half))
    assert (low.cohort, low.n, low.lower, low.upper) == ("low", 3, pytest.approx(2 - half), pytest.approx(2 + half))
    test = Q.margin_welch_test(df).first()
    assert (test.t_stat, test.df) == (pytest.approx(4 / math.sqrt(5 / 3)), pytest.approx(50 / 17))
    assert 0.052 < test.p_value < 0.058 and not test.reject
    assert values(Q.cohorts_side_by_side(df)) == [(1, 8.0, 3.0), (2, 6.0, 2.0), (3, 4.0, 1.0)]


def test_tiers_of_scaled_scores_and_rule_flags(spark):
    df = summary_rows(spark, Brand=[1, 2, 3], ProfitMargin=[0.0, 5.0, 10.0], StockTurnover=[0.0, 0.5, 1.0])
    tiers = L.performance_tiers_minmax(df).select("Brand", "CompositeScore", "PerformanceCategory").orderBy("Brand")
    assert values(tiers) == [(1, 0.0, "Low"), (2, 1.0, "Medium"), (3, 2.0, "High")]
    # Both lower quartiles are 2; a row at a threshold is no risk.
    df = summary_rows(spark, Brand=[1, 2, 3, 4, 5], ProfitMargin=[1.0, 2.0, 3.0, 4.0, 5.0],
                      StockTurnover=[1.0, 2.0, 3.0, 4.0, 5.0])
    assert [r.Brand for r in L.rule_risk_flags(df).where("RiskFlag_Rule = 1").collect()] == [1]


def test_scorecard_scores_extremes_and_profile(spark):
    rising = [1.0, 2.0, 3.0, 4.0]
    df = summary_rows(spark, Brand=[1, 2, 3, 4], **{source: rising for _, source, _ in L.SCORECARD})
    card = L.vendor_scorecard(df)
    assert values(card.select("Brand", "VendorScore", "ScoreTier").orderBy("Brand")) == [
        (1, 25.0, "Low"), (2, 50.0, "Medium"), (3, 75.0, "High"), (4, 100.0, "High")]
    ends = L.scorecard_extremes(card, 1).select("list", "place", "VendorScore")
    assert values(ends) == [("top", 1, 100.0), ("bottom", 1, 25.0)]
    profile = {r.ScoreTier: (r.rows, r.mean_Score_Profitability) for r in L.score_tier_profile(card).collect()}
    assert profile == {"Low": (1, pytest.approx(25)), "Medium": (1, pytest.approx(50)), "High": (2, pytest.approx(87.5))}


def test_counts_of_values(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (2, None)], "a int, b string")
    assert values(P.distinct_counts({"t": df}, [("t", "a")])) == [("t", "a", 4, 2, False)]
    assert values(P.null_profile({"t": df})) == [("t", "a", 1, 4), ("t", "b", 1, 4)]
    assert values(P.table_census({"t": df})) == [("t", "a", 1, "int", 4), ("t", "b", 2, "string", 4)]
    assert sorted(P.value_counts(df, ["b"]).collect()) == [("b", 1, "x", 2, 0.5), ("b", 2, "y", 1, 0.25)]


def test_moments_quantiles_and_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0, 4.0), (2.0, 4.0, 3.0), (3.0, 6.0, 2.0), (4.0, 8.0, 1.0)],
                               "a double, b double, c double")
    assert values(P.describe_numeric(df, ["a"])) == [
        ("a", 4, 2.5, math.sqrt(5 / 3), 1.0, 1.75, 2.5, 3.25, 4.0)]
    assert values(P.correlation_matrix(df, ["a", "b", "c"]))[:3] == [("a", "a", 1.0), ("a", "b", 1.0), ("a", "c", -1.0)]


def test_correlations_use_the_rows_that_have_both_columns(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 5)) @ rng.normal(size=(5, 5)) + [0, 1e6, -50, 3, 0]
    x[rng.random(x.shape) < 0.2] = np.nan
    pdf = pd.DataFrame(x, columns=list("abcde")).assign(same=0.1, once=[1.0] + [np.nan] * 2999, never=np.nan)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), ", ".join(f"{c} double" for c in pdf))
    got = P.correlation_matrix(df.repartition(7), list(pdf)).toPandas().pivot(index="col_a", columns="col_b", values="r")
    want = pdf.drop(columns=["same", "once", "never"]).corr()
    assert got.shape == (8, 8) and np.allclose(got.loc[want.index, want.columns], want, atol=1e-9)
    assert got[["same", "once", "never"]].isna().all(axis=None)


def test_histogram_density_and_box(spark):
    df = spark.createDataFrame([(float(x), "g") for x in (0, 1, 2, 3, 10)], "v double, g string")
    assert [r["count"] for r in P.histogram(df, ["v"], 5).collect()] == [2, 2, 0, 0, 1]
    curve = P.density_curve(df, "v").collect()
    assert len(curve) == 200
    assert sum(r.density for r in curve) * (curve[1].x - curve[0].x) == pytest.approx(1, abs=0.01)
    assert values(P.box_stats(df, ["v"], "g").drop("std")) == [
        ("g", "v", 5, 1.0, 2.0, 3.0, 2.0, 0.0, 3.0, 1, 3.2)]


def test_lookups(spark):
    df = summary_rows(spark, Brand=[1, 2, 3], VendorName=["ÉTOILE", "Acme", None], Description=["Gin", "Rum 1L", "étoile gin"])
    assert {r.Brand for r in lookup.search_records(df, "étoile").collect()} == {1, 3}
    assert {r.Brand for r in lookup.search_records(df, r"rum \d").collect()} == {2}
    assert lookup.search_records(df, "").count() == 3
    lines = spark.createDataFrame([(7, 1, 2.0, 3, 6.0), (7, 1, 2.0, 1, 2.0), (7, 1, 0.0, 5, 0.0), (8, 1, 2.0, 9, 18.0)],
                                  "VendorNumber long, Brand long, PurchasePrice double, Quantity long, Dollars double")
    assert sorted(lookup.vendor_purchase_drilldown(lines, 7).collect()) == [(1, 0.0, 5, 0.0), (1, 2.0, 4, 8.0)]
    sample = lookup.sample_rows(lines, 2).collect()
    assert len(sample) == 2 and sample == lookup.sample_rows(lines.repartition(3), 2).collect()
    assert lookup.sample_rows(lines, 9).count() == 4
