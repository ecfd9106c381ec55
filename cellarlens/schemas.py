"""Declared schemas of the six raw tables the retailer's loaders receive.

Column names keep the source spelling (``VendorNo`` in the sales lines).
Money is ``decimal(18,2)`` so that sums do not depend on row order.
``REQUIRED`` lists the columns each feed promises to fill.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PURCHASE_PRICES = T.StructType([
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Price", MONEY),
    T.StructField("Size", T.StringType()),
    T.StructField("Volume", T.StringType()),
    T.StructField("Classification", T.IntegerType()),
    T.StructField("PurchasePrice", MONEY),
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("InventoryId", T.StringType()),
    T.StructField("Store", T.IntegerType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Size", T.StringType()),
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("PONumber", T.LongType()),
    T.StructField("PODate", T.DateType()),
    T.StructField("ReceivingDate", T.DateType()),
    T.StructField("InvoiceDate", T.DateType()),
    T.StructField("PayDate", T.DateType()),
    T.StructField("PurchasePrice", MONEY),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Dollars", MONEY),
    T.StructField("Classification", T.IntegerType()),
])

VENDOR_INVOICE = T.StructType([
    T.StructField("VendorNumber", T.LongType()),
    T.StructField("VendorName", T.StringType()),
    T.StructField("InvoiceDate", T.DateType()),
    T.StructField("PONumber", T.LongType()),
    T.StructField("PODate", T.DateType()),
    T.StructField("PayDate", T.DateType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Dollars", MONEY),
    T.StructField("Freight", MONEY),
    T.StructField("Approval", T.StringType()),
])

STORE_SALES = T.StructType([
    T.StructField("InventoryId", T.StringType()),
    T.StructField("Store", T.IntegerType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Size", T.StringType()),
    T.StructField("SalesQuantity", T.LongType()),
    T.StructField("SalesDollars", MONEY),
    T.StructField("SalesPrice", MONEY),
    T.StructField("SalesDate", T.DateType()),
    T.StructField("Classification", T.IntegerType()),
    T.StructField("ExciseTax", MONEY),
    T.StructField("VendorNo", T.LongType()),
    T.StructField("VendorName", T.StringType()),
])

BEGIN_INVENTORY = T.StructType([
    T.StructField("InventoryId", T.StringType()),
    T.StructField("Store", T.IntegerType()),
    T.StructField("City", T.StringType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Size", T.StringType()),
    T.StructField("onHand", T.LongType()),
    T.StructField("Price", MONEY),
    T.StructField("startDate", T.DateType()),
])

END_INVENTORY = T.StructType([
    T.StructField("InventoryId", T.StringType()),
    T.StructField("Store", T.IntegerType()),
    T.StructField("City", T.StringType()),
    T.StructField("Brand", T.LongType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Size", T.StringType()),
    T.StructField("onHand", T.LongType()),
    T.StructField("Price", MONEY),
    T.StructField("endDate", T.DateType()),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "purchase_prices": PURCHASE_PRICES,
    "store_sales": STORE_SALES,
    "vendor_invoice": VENDOR_INVOICE,
    "begin_inventory": BEGIN_INVENTORY,
    "end_inventory": END_INVENTORY,
}

# Columns each feed promises never to leave empty.
REQUIRED: dict[str, tuple[str, ...]] = {
    "purchase_prices": ("Brand", "Price", "PurchasePrice", "VendorNumber"),
    "purchases": ("Brand", "Dollars", "InventoryId", "PODate", "PONumber",
                  "PurchasePrice", "Quantity", "ReceivingDate", "Store",
                  "VendorNumber"),
    "vendor_invoice": ("Dollars", "InvoiceDate", "PODate", "PONumber",
                       "PayDate", "Quantity", "VendorNumber"),
    "store_sales": ("Brand", "InventoryId", "SalesDate", "SalesDollars",
                    "SalesPrice", "SalesQuantity", "Store", "VendorNo"),
    "begin_inventory": ("Brand", "InventoryId", "Price", "Store", "onHand",
                        "startDate"),
    "end_inventory": ("Brand", "InventoryId", "Price", "Store", "endDate",
                      "onHand"),
}

# Column order of the vendor x brand profitability summary.
SUMMARY_COLUMNS = [
    "VendorNumber", "VendorName", "Brand", "Description", "PurchasePrice",
    "Volume", "ActualPrice", "TotalPurchaseQuantity", "TotalPurchaseDollars",
    "TotalSalesQuantity", "TotalSalesDollars", "TotalSalesPrice",
    "TotalExciseTax", "TotalFreightCost", "GrossProfit", "ProfitMargin",
    "StockTurnover", "SalestoPurchaseRatio",
]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("VendorNumber", T.LongType()),
     T.StructField("VendorName", T.StringType()),
     T.StructField("Brand", T.LongType()),
     T.StructField("Description", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ("PurchasePrice", "Volume", "ActualPrice")]
    + [T.StructField("TotalPurchaseQuantity", T.LongType()),
       T.StructField("TotalPurchaseDollars", T.DoubleType()),
       T.StructField("TotalSalesQuantity", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in SUMMARY_COLUMNS[10:]]
)

# The 16 numeric columns of the summary, in table order.
SUMMARY_NUMERIC = [c for c in SUMMARY_COLUMNS
                   if c not in ("VendorName", "Description")]
