"""Orders against invoices, monthly vendor results, and what the summary's totals cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def order_invoice_match(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Received orders next to their invoices, with the difference and a status.

    An invoice that was sent more than once counts once; purchase lines all
    count.  Status: ``unbilled`` (no invoice), ``no_order`` (nothing received),
    ``differs`` or ``matched``.
    """
    order = ["VendorNumber", "PONumber"]
    received = purchases.groupBy(*order).agg(
        F.sum("Quantity").alias("received_units"), F.sum("Dollars").cast(MONEY_SUM).alias("received_dollars"))
    billed = (invoices.groupBy("PONumber")
              .agg(F.max(F.struct("VendorNumber", "Quantity", "Dollars")).alias("_bill"))
              .select("_bill.VendorNumber", "PONumber", F.col("_bill.Quantity").alias("billed_units"),
                      F.col("_bill.Dollars").alias("billed_dollars")))
    amounts = ["received_units", "received_dollars", "billed_units", "billed_dollars"]
    both = received.unionByName(billed, allowMissingColumns=True).groupBy(*order).agg(
        *[F.max(c).alias(c) for c in amounts])
    same = (F.col("received_units") == F.col("billed_units")) & (
        F.col("received_dollars") == F.col("billed_dollars"))
    return both.select(
        *order, *amounts,
        (F.col("billed_dollars") - F.col("received_dollars")).cast(MONEY_SUM).alias("dollar_difference"),
        F.when(F.col("billed_units").isNull(), "unbilled").when(F.col("received_units").isNull(), "no_order")
        .when(same, "matched").otherwise("differs").alias("status"))


def vendor_monthly_trend(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Monthly sales, purchases and profit of each vendor.

    ``sales_growth`` is against the calendar month before and null if that had
    no sales; ``gross_profit_to_date`` starts anew each calendar year.  Free
    goods are not purchases.
    """
    def month(day: str) -> Column:
        return F.trunc(day, "month").alias("month")

    zero = F.lit(0)
    sold = sales.select(F.col("VendorNo").alias("VendorNumber"), month("SalesDate"),
                        F.col("SalesQuantity").alias("units"), F.col("SalesDollars").alias("sold"),
                        zero.cast("decimal(18,2)").alias("bought"))
    bought = purchases.where("PurchasePrice > 0").select(
        "VendorNumber", month("ReceivingDate"), zero.cast("long").alias("units"),
        zero.cast("decimal(18,2)").alias("sold"), F.col("Dollars").alias("bought"))
    monthly = sold.unionByName(bought).groupBy("VendorNumber", "month").agg(
        F.sum("units").alias("sales_units"), F.sum("sold").cast(MONEY_SUM).alias("sales_dollars"),
        F.sum("bought").cast(MONEY_SUM).alias("purchase_dollars")).withColumn(
        "gross_profit", (F.col("sales_dollars") - F.col("purchase_dollars")).cast(MONEY_SUM))

    by_month = Window.partitionBy("VendorNumber").orderBy("month")
    this_year = Window.partitionBy("VendorNumber", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = F.when(F.lag("month").over(by_month) == F.add_months("month", -1),
                    F.lag("sales_dollars").over(by_month))

    def percent(part: Column, whole: Column) -> Column:
        return F.try_divide(F.lit(100.0) * part.cast("double"), whole.cast("double"))

    return monthly.select(
        "*", percent(F.col("gross_profit"), F.col("sales_dollars")).alias("profit_margin"),
        percent(F.col("sales_dollars") - before, before).alias("sales_growth"),
        F.sum("gross_profit").over(this_year).cast(MONEY_SUM).alias("gross_profit_to_date"))


def summary_coverage_audit(summary: DataFrame, purchases: DataFrame, prices: DataFrame,
                           sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """How much money of each feed the summary's totals lose, count once or count repeatedly.

    Lines are summed per join key before they meet the number of times the
    summary uses that key, so hot vendors shrink to a few rows first.
    """
    pair = ["VendorNumber", "Brand"]

    def outcome(feed: str, lines: DataFrame, amount: str, uses: DataFrame, keys: list[str],
                counted: Column | None = None) -> DataFrame:
        counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
        sums = lines.groupBy(*keys, counted.alias("_counted")).agg(
            F.count(F.lit(1)).alias("_lines"), F.sum(F.coalesce(amount, F.lit(0))).alias("_amount"))
        times = F.when(F.col("_counted"), F.coalesce("_times", F.lit(0))).otherwise(0)
        return sums.join(uses.groupBy(*keys).agg(F.count(F.lit(1)).alias("_times")), keys, "left").select(
            F.lit(feed).alias("feed"), times.cast("decimal(12,0)").alias("_times"), "_lines", "_amount")

    parts = (outcome("purchases", purchases, "Dollars", prices, pair, F.col("PurchasePrice") > 0)
             .unionByName(outcome("store_sales", sales.withColumnRenamed("VendorNo", "VendorNumber"), "SalesDollars",
                                  summary, pair))
             .unionByName(outcome("vendor_invoice", invoices, "Freight", summary, ["VendorNumber"])))
    label = F.when(F.col("_times") == 0, "lost").when(F.col("_times") == 1, "once").otherwise("repeated")
    return parts.groupBy("feed", label.alias("outcome")).agg(
        F.sum("_lines").alias("line_count"), F.sum("_amount").cast("decimal(38,2)").alias("raw_amount"),
        F.sum((F.col("_amount") * F.col("_times")).cast("decimal(38,2)")).alias("summary_amount"))
