"""Feature sets (column order matters: models see features by position)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.columns import safe_div

CORE9 = ["PurchasePrice", "ActualPrice", "Volume", "TotalPurchaseQuantity",
         "TotalSalesQuantity", "TotalPurchaseDollars", "TotalSalesDollars",
         "PriceMarkup", "OrderSize"]
WIDE14 = ["PurchasePrice", "Volume", "ActualPrice", "TotalPurchaseQuantity",
          "TotalPurchaseDollars", "TotalSalesQuantity", "TotalSalesDollars",
          "TotalSalesPrice", "TotalExciseTax", "TotalFreightCost", "PriceMarkup",
          "FreightPerUnit", "TaxPerUnit", "OrderSize"]
WIDE15 = WIDE14[:10] + ["SalestoPurchaseRatio"] + WIDE14[10:]
PROFIT13 = ["PurchasePrice", "Volume", "ActualPrice", "TotalPurchaseQuantity",
            "TotalSalesQuantity", "TotalExciseTax", "TotalFreightCost",
            "SalestoPurchaseRatio", "StockTurnover", "PriceMarkup",
            "FreightPerUnit", "TaxPerUnit", "OrderSize"]
CLUSTER8 = ["ProfitMargin", "StockTurnover", "TotalSalesDollars",
            "TotalPurchaseDollars", "SalestoPurchaseRatio", "PriceMarkup",
            "FreightPerUnit", "GrossProfit"]
IDENTITY = ["VendorNumber", "VendorName", "Brand", "Description",
            "PurchasePrice", "Volume", "ActualPrice"]


def with_unit_costs(df: DataFrame) -> DataFrame:
    """FreightPerUnit = freight / max(purchase qty, 1); TaxPerUnit = excise /
    max(sales qty, 1)."""
    def at_least_one(c):
        x = F.col(c).cast("double")
        return F.when(x < 1, F.lit(1.0)).otherwise(x)
    return (df.withColumn("FreightPerUnit", safe_div("TotalFreightCost",
                                                     at_least_one("TotalPurchaseQuantity")))
            .withColumn("TaxPerUnit", safe_div("TotalExciseTax",
                                               at_least_one("TotalSalesQuantity"))))


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Features in the given order; a missing value is taken as 0."""
    return VectorAssembler(inputCols=[f"_f_{c}" for c in features],
                           outputCol=output, handleInvalid="keep")


def feature_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``_f_<name>`` double copies of the features (NULL or absent -> 0)."""
    out = df
    for c in features:
        src = F.col(c).cast("double") if c in df.columns else F.lit(0.0)
        out = out.withColumn(f"_f_{c}", F.coalesce(src, F.lit(0.0)))
    return out
