"""Stock per store and brand: change, reconciliation and first-in-first-out value.

The feeds are put below one another and summed once, instead of being joined:
a product that only one feed names stays, and each feed's units add up to its
own total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT = ["Store", "Brand"]


def units_by_product(**feeds: tuple[DataFrame, str]) -> DataFrame:
    """One row per (Store, Brand) in any feed, with a column of summed units for each.

    ``feeds`` maps each output column to a feed and its units column.  A feed
    without rows for a product counts as 0.
    """
    parts = [feed.select(*PRODUCT, *[(F.col(units) if other == name else F.lit(0)).cast("long").alias(other)
                                     for other in feeds])
             for name, (feed, units) in feeds.items()]
    return reduce(DataFrame.unionByName, parts).groupBy(*PRODUCT).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in feeds])


def stock_snapshot_change(opening: DataFrame, closing: DataFrame) -> DataFrame:
    """Units on hand in the opening and the closing stock feed, and their difference."""
    return units_by_product(
        opening_units=(opening, "onHand"), closing_units=(closing, "onHand")).withColumn(
        "unit_change", F.col("closing_units") - F.col("opening_units"))


def stock_reconciliation(opening: DataFrame, purchases: DataFrame, sales: DataFrame,
                         closing: DataFrame) -> DataFrame:
    """Counted closing stock against opening stock plus receipts minus sales.

    A negative ``unit_difference`` is stock that went missing.
    """
    units = units_by_product(
        opening_units=(opening, "onHand"), received_units=(purchases, "Quantity"),
        sold_units=(sales, "SalesQuantity"), counted_units=(closing, "onHand"))
    expected = F.col("opening_units") + F.col("received_units") - F.col("sold_units")
    return units.select(
        *PRODUCT, "opening_units", "received_units", "sold_units", expected.alias("expected_units"),
        "counted_units", (F.col("counted_units") - expected).alias("unit_difference"))


def closing_stock_valuation(closing: DataFrame, purchases: DataFrame) -> DataFrame:
    """Value closing stock at the cost of the units received last.

    The lines a product received on one day are a lot.  Lots are used up from
    the latest backwards until the stock is covered; what no lot covers has no
    cost.  At most one lot per product is used in part, so the value does not
    depend on the order of summing.
    """
    stock = closing.groupBy(*PRODUCT).agg(F.sum("onHand").alias("on_hand")).where("on_hand > 0")
    later = Window.partitionBy(*PRODUCT).orderBy(F.desc("ReceivingDate")).rowsBetween(
        Window.unboundedPreceding, -1)
    lots = (purchases.groupBy(*PRODUCT, "ReceivingDate")
            .agg(F.sum("Quantity").alias("_units"), F.sum("Dollars").alias("_dollars"))
            .where("_units > 0")
            .withColumn("_later", F.coalesce(F.sum("_units").over(later), F.lit(0)))
            .withColumnsRenamed({"Store": "_store", "Brand": "_brand"}))
    needed = F.col("on_hand") - F.col("_later")
    used = stock.join(
        lots, F.col("Store").eqNullSafe(F.col("_store")) & F.col("Brand").eqNullSafe(F.col("_brand"))
        & (needed > 0), "left")
    whole = F.col("_units") <= needed
    part = needed * F.col("_dollars").cast("double") / F.col("_units")
    return (used.groupBy(*PRODUCT, "on_hand")
            .agg(F.coalesce(F.sum(F.least("_units", needed)), F.lit(0)).alias("costed_units"),
                 F.coalesce(F.sum(F.when(whole, F.col("_dollars"))), F.lit(0)).cast("double").alias("_whole"),
                 F.coalesce(F.sum(F.when(~whole, part)), F.lit(0.0)).alias("_part"))
            .select(*PRODUCT, "on_hand", "costed_units",
                    (F.col("on_hand") - F.col("costed_units")).alias("uncosted_units"),
                    (F.col("_whole") + F.col("_part")).alias("stock_value")))
