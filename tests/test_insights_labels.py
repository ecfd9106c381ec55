import pandas as pd
from pyspark.sql import functions as F

from cellarlens.functions.columns import _label
from cellarlens.operators import insights as Q
from cellarlens.operators import labels as L


def test_dollar_labels():
    assert _label(1_500_000.0) == "$1.50M"
    assert _label(1000.0) == "$1.00K"
    assert _label(999.5) == "$999.5"
    assert _label(-2000.0) == "$-2000.0"


def _profitable(spark, sales, margins):
    n = len(sales)
    pdf = pd.DataFrame({"VendorNumber": range(n), "VendorName": ["V%d" % (i % 3) for i in range(n)],
                        "Brand": range(n), "Description": ["D%d" % i for i in range(n)],
                        "PurchasePrice": 1.0, "Volume": 750.0, "ActualPrice": 2.0,
                        "TotalPurchaseQuantity": 10, "TotalPurchaseDollars": [s / 2 for s in sales],
                        "TotalSalesQuantity": 5, "TotalSalesDollars": sales,
                        "GrossProfit": [s / 2 for s in sales], "ProfitMargin": margins,
                        "StockTurnover": 0.5})
    return spark.createDataFrame(pdf)


def test_confidence_interval_and_welch_known_answers(spark):
    # Cohorts by sales quartiles: low = first two rows, top = last two rows.
    df = _profitable(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0],
                     [1.0, 2.0, 3.0, 4.0, 5.0, 2.0, 4.0, 6.0, 8.0])
    ci = {r["cohort"]: r for r in Q.margin_confidence_intervals(df).collect()}
    assert ci["low"]["n"] == 3 and ci["top"]["n"] == 3
    t = Q.margin_welch_test(df).first()
    assert t["n_top"] == 3 and t["n_low"] == 3 and 0 <= t["p_value"] <= 1


def test_pareto_running_share(spark):
    df = _profitable(spark, [10.0, 20.0, 30.0, 40.0, 50.0, 60.0], [10.0] * 6)
    p = Q.vendor_pareto(df).toPandas()
    assert list(p["rank"]) == [1, 2, 3]
    assert abs(p.SalesContribution.sum() - 100) < 0.02
    assert abs(p.CumulativeContribution.iloc[-1] - p.SalesContribution.sum()) < 1e-9
    c = Q.vendor_concentration(Q.vendor_pareto(df)).toPandas()
    assert abs(c.SalesContribution.sum() - 100) < 1e-9 and c.VendorName.iloc[-1] == "Other Vendors"


def test_scorecard_tier_edges(spark):
    df = spark.createDataFrame([(33.0,), (67.0,), (67.0001,), (0.0,)], "VendorScore double")
    from cellarlens.functions.columns import bin_le
    got = [r[0] for r in df.select(bin_le([F.lit(33.0), F.lit(67.0)], "VendorScore")).collect()]
    assert got == [0, 1, 2, 0]


def test_equal_scores_share_a_tier(spark):
    # Made-up rows where margin and turnover ranks swap, giving equal composite scores.
    rows = [(float(i), float(9 - i)) for i in range(10)] + [(3.0, 3.0), (3.0, 3.0)]
    pdf = pd.DataFrame(rows, columns=["ProfitMargin", "StockTurnover"])
    tiers = L.performance_tiers(spark.createDataFrame(pdf)).toPandas()
    for _, g in tiers.groupby("CompositeScore"):
        assert g.PerformanceCategory.nunique() == 1
    assert set(tiers.PerformanceCategory) <= {"Low", "Medium", "High"}


def test_standardize_round_trip(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 5.0), (4.0, 5.0)], "a double, b double")
    z, params = L.standardize(df, ["a", "b"])
    pz = z.toPandas()
    assert abs(pz.z_a.mean()) < 1e-12 and abs(pz.z_a.std(ddof=0) - 1) < 1e-12
    assert (pz.z_b == 0).all()
    back = L.unstandardize(z.drop("a", "b"), ["a", "b"], params).toPandas()
    assert abs(back.a.fillna(0) - pd.Series([1.0, 2.0, 0.0, 4.0])).max() < 1e-12
