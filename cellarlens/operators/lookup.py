"""Record lookups: vendor drill-downs, pattern search and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCH_COLUMNS = ["VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice",
                  "ActualPrice", "Volume", "TotalPurchaseQuantity", "TotalSalesQuantity",
                  "TotalSalesDollars", "GrossProfit", "ProfitMargin", "StockTurnover"]


def vendor_purchase_drilldown(purchases: DataFrame, vendor: int) -> DataFrame:
    """One vendor's purchase quantity and dollars per brand and unit cost,
    over every line (free goods and repeats included)."""
    return (purchases.where(F.col("VendorNumber") == F.lit(vendor).cast("long"))
            .groupBy("Brand", "PurchasePrice")
            .agg(F.sum("Quantity").alias("Quantity"), F.sum("Dollars").alias("Dollars")))


def vendor_sales_drilldown(sales: DataFrame, vendor: int) -> DataFrame:
    """One vendor's sales dollars, summed unit prices and quantity per brand."""
    return (sales.where(F.col("VendorNo") == F.lit(vendor).cast("long"))
            .groupBy("Brand")
            .agg(F.sum("SalesDollars").alias("SalesDollars"),
                 F.sum("SalesPrice").alias("SalesPrice"),
                 F.sum("SalesQuantity").alias("SalesQuantity")))


def search_records(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose VendorName or Description matches ``pattern`` anywhere,
    ignoring case for all Unicode letters; an empty pattern keeps all."""
    if pattern == "":
        return df.select(*SEARCH_COLUMNS)
    rx = "(?iu)" + pattern
    hit = (F.coalesce(F.col("VendorName").rlike(rx), F.lit(False))
           | F.coalesce(F.col("Description").rlike(rx), F.lit(False)))
    return df.where(hit).select(*SEARCH_COLUMNS)


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded
    hash of each row's values; the same seed gives the same rows however
    the input is partitioned.  A distributed top-n (each task keeps n)."""
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    order = [key.asc()] + [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)
