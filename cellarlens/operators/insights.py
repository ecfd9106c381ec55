"""Business questions answered from the profitable population.

"Brand" in these reports means the product Description and "vendor" the
cleaned VendorName.  Rows with a NULL grouping value are left out of the
groups.  Top-k steps use ``orderBy(...).limit(k)``, which Spark runs as a
distributed top-k (each task keeps k rows); ranks and running sums are then
taken over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.columns import (
    count_bins, dollar_label, round_half_even_2, safe_div)
from cellarlens.functions.ranking import (
    attach_row, ordered_positions, quantile_row)
from cellarlens.functions.stats import t_quantile, t_two_sided_p

ORDER_SIZE_LABELS = ["Small", "Medium", "Large", "X-Large"]
ROW_ORDER = ["VendorNumber", "Brand", "PurchasePrice", "ActualPrice", "Volume",
             "VendorName", "Description"]


def _rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank`` column."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def promotion_candidates(profitable: DataFrame, sales_q: float = 0.15,
                         margin_q: float = 0.85) -> DataFrame:
    """Descriptions with summed sales at or below the ``sales_q`` quantile and
    mean margin at or above the ``margin_q`` quantile of the per-description
    aggregates; ordered by sales ascending."""
    groups = (profitable.where(F.col("Description").isNotNull())
              .groupBy("Description")
              .agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
                   F.avg("ProfitMargin").alias("ProfitMargin")))
    thr = quantile_row(groups, {"_s": ("TotalSalesDollars", sales_q),
                                "_m": ("ProfitMargin", margin_q)})
    picked = attach_row(groups, thr).where(
        (F.col("TotalSalesDollars") <= F.col("_s"))
        & (F.col("ProfitMargin") >= F.col("_m")))
    return (picked.select("Description", "TotalSalesDollars", "ProfitMargin")
            .orderBy("TotalSalesDollars", "Description"))


def top_sellers(profitable: DataFrame, by: str, k: int = 10) -> DataFrame:
    """The k values of ``by`` with the highest summed sales, with a label."""
    groups = (profitable.where(F.col(by).isNotNull()).groupBy(by)
              .agg(F.sum("TotalSalesDollars").alias("TotalSalesDollars")))
    top = _rank_top(groups, [F.col("TotalSalesDollars").desc(), F.col(by).asc()], k)
    return top.select(F.col("rank").cast("int").alias("rank"), by,
                      "TotalSalesDollars",
                      dollar_label("TotalSalesDollars").alias("SalesLabel"))


def vendor_pareto(profitable: DataFrame, k: int = 10) -> DataFrame:
    """Top k vendor names by share of sales with purchase, sales and profit
    totals, all rounded to two places, and the running rounded share."""
    groups = (profitable.where(F.col("VendorName").isNotNull())
              .groupBy("VendorName")
              .agg(F.sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
                   F.sum("TotalSalesDollars").alias("TotalSalesDollars"),
                   F.sum("GrossProfit").alias("GrossProfit")))
    total = groups.agg(F.sum("TotalSalesDollars").alias("_all_sales"))
    shares = attach_row(groups, total).withColumn(
        "SalesContribution",
        safe_div("TotalSalesDollars", "_all_sales") * F.lit(100.0))
    order = [F.col("SalesContribution").desc(), F.col("VendorName").asc()]
    top = _rank_top(shares, order, k)
    rounded = top.select(
        F.col("rank").cast("int").alias("rank"), "VendorName",
        *[round_half_even_2(c).alias(c) for c in
          ("TotalPurchaseDollars", "TotalSalesDollars", "GrossProfit",
           "SalesContribution")])
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return rounded.withColumn("CumulativeContribution",
                              F.sum("SalesContribution").over(running))


def vendor_concentration(pareto: DataFrame) -> DataFrame:
    """The pareto rows' shares plus an 'Other Vendors' remainder row."""
    listed = pareto.select("rank", "VendorName", "SalesContribution")
    other = listed.agg(
        (F.count(F.lit(1)) + F.lit(1)).cast("int").alias("rank"),
        F.lit("Other Vendors").alias("VendorName"),
        (F.lit(100.0) - F.coalesce(F.sum("SalesContribution"), F.lit(0.0)))
        .alias("SalesContribution"))
    return listed.unionByName(other)


def bulk_price_effect(profitable: DataFrame) -> DataFrame:
    """Mean unit purchase price per purchase-quantity quartile (4 rows)."""
    thr = quantile_row(profitable, {
        "e1": ("TotalPurchaseQuantity", 0.25),
        "e2": ("TotalPurchaseQuantity", 0.5),
        "e3": ("TotalPurchaseQuantity", 0.75)})
    rows = attach_row(profitable, thr).select(
        count_bins(["e1", "e2", "e3"], "TotalPurchaseQuantity").alias("_bin"),
        safe_div("TotalPurchaseDollars", "TotalPurchaseQuantity").alias("_unit"))
    per_bin = rows.groupBy("_bin").agg(F.count(F.lit(1)).alias("rows"),
                                       F.avg("_unit").alias("mean_unit_price"))
    spark = profitable.sparkSession
    labels = spark.createDataFrame(list(enumerate(ORDER_SIZE_LABELS)),
                                   "_bin int, OrderSize string")
    out = F.broadcast(labels).join(per_bin, "_bin", "left")
    return out.select("OrderSize",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      "mean_unit_price").orderBy("_bin")


def slow_moving_vendors(profitable: DataFrame) -> DataFrame:
    """Vendor names whose rows turn over less than once, mean turnover asc."""
    return (profitable.where((F.col("StockTurnover") < 1)
                             & F.col("VendorName").isNotNull())
            .groupBy("VendorName")
            .agg(F.avg("StockTurnover").alias("mean_turnover"))
            .orderBy("mean_turnover", "VendorName"))


def unsold_inventory_value(df: DataFrame) -> DataFrame:
    """(bought - sold) units at the average unit cost; may be negative."""
    unit = safe_div("TotalPurchaseDollars", "TotalPurchaseQuantity")
    return df.withColumn(
        "UnsoldInventoryValue",
        (F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")).cast("double") * unit)


def locked_capital(profitable: DataFrame, k: int = 10) -> DataFrame:
    """Capital tied in unsold stock: total and the k largest vendor names."""
    valued = unsold_inventory_value(profitable)
    total = valued.agg(F.sum("UnsoldInventoryValue").alias("total_unsold"))
    per_vendor = (valued.where(F.col("VendorName").isNotNull())
                  .groupBy("VendorName")
                  .agg(F.sum("UnsoldInventoryValue").alias("UnsoldInventoryValue")))
    top = _rank_top(per_vendor, [F.col("UnsoldInventoryValue").desc(),
                                 F.col("VendorName").asc()], k)
    return attach_row(top, total).select(
        F.col("rank").cast("int").alias("rank"), "VendorName",
        "UnsoldInventoryValue", "total_unsold")


def sales_cohorts(profitable: DataFrame, lo: float = 0.25,
                  hi: float = 0.75) -> DataFrame:
    """Profitable rows tagged 'top' (sales >= hi quantile) and/or 'low'
    (sales <= lo quantile); a row is in both when the quantiles meet."""
    thr = quantile_row(profitable, {"_hi": ("TotalSalesDollars", hi),
                                    "_lo": ("TotalSalesDollars", lo)})
    tagged = attach_row(profitable, thr).withColumn(
        "cohort", F.explode(F.array_compact(F.array(
            F.when(F.col("TotalSalesDollars") >= F.col("_hi"), F.lit("top")),
            F.when(F.col("TotalSalesDollars") <= F.col("_lo"), F.lit("low"))))))
    return tagged.drop("_hi", "_lo")


def _cohort_moments(profitable: DataFrame) -> DataFrame:
    cohorts = sales_cohorts(profitable).where(F.col("ProfitMargin").isNotNull())
    moments = cohorts.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ProfitMargin").alias("mean"),
        F.var_samp("ProfitMargin").alias("var"))
    spark = profitable.sparkSession
    names = spark.createDataFrame([("top", 0), ("low", 1)], "cohort string, _o int")
    return (F.broadcast(names).join(moments, "cohort", "left")
            .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))


def margin_confidence_intervals(profitable: DataFrame,
                                confidence: float = 0.95) -> DataFrame:
    """Per cohort: n, mean margin and the Student-t confidence interval."""
    m = _cohort_moments(profitable)
    ok = F.col("n") >= 2
    se = F.when(ok, F.sqrt(F.col("var")) / F.sqrt(F.col("n").cast("double")))
    tcrit = F.when(ok, t_quantile(F.lit((1.0 + confidence) / 2.0),
                                  (F.col("n") - 1).cast("double")))
    out = m.select("cohort", "n", F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
                   se.alias("std_err"), tcrit.alias("t_critical"), "_o")
    return out.select(
        "cohort", "n", "mean", "std_err", "t_critical",
        F.when(ok, F.col("mean") - F.col("t_critical") * F.col("std_err")).alias("lower"),
        F.when(ok, F.col("mean") + F.col("t_critical") * F.col("std_err")).alias("upper"),
        "_o").orderBy("_o").drop("_o")


def margin_welch_test(profitable: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch t-test of top against low cohort margins."""
    m = _cohort_moments(profitable)
    wide = m.agg(*[F.max(F.when(F.col("cohort") == c, F.col(f))).alias(f"{f}_{c}")
                   for c in ("top", "low") for f in ("n", "mean", "var")])
    a = F.col("var_top") / F.col("n_top")
    b = F.col("var_low") / F.col("n_low")
    t = F.try_divide(F.col("mean_top") - F.col("mean_low"), F.sqrt(a + b))
    dof = F.try_divide((a + b) * (a + b), F.try_divide(a * a, F.col("n_top") - 1)
                       + F.try_divide(b * b, F.col("n_low") - 1))
    out = wide.select("n_top", "n_low", "mean_top", "mean_low",
                      t.alias("t_stat"), dof.alias("df"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("t_stat"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < F.lit(alpha))


def cohorts_side_by_side(profitable: DataFrame) -> DataFrame:
    """Top and low cohort margins paired by position in purchase-dollar
    order; the shorter cohort is padded with NULL."""
    tagged = sales_cohorts(profitable)
    order = [F.col("TotalPurchaseDollars").desc()] + [F.col(c).asc() for c in ROW_ORDER]
    placed = ordered_positions(tagged, order, by=["cohort"])
    return (placed.groupBy("position")
            .agg(F.max(F.when(F.col("cohort") == "top", F.col("ProfitMargin"))).alias("top_margin"),
                 F.max(F.when(F.col("cohort") == "low", F.col("ProfitMargin"))).alias("low_margin"))
            .orderBy("position"))
