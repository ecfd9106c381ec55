"""Jobs that check the feeds against each other: stock, orders, invoices and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import ledger, stock
from cellarlens.plans import common


def stock_snapshot_change(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.raw(spark, data_dir)
    return stock.stock_snapshot_change(t.begin_inventory, t.end_inventory)


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.raw(spark, data_dir)
    return stock.stock_reconciliation(t.begin_inventory, t.purchases, t.store_sales, t.end_inventory)


def closing_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.raw(spark, data_dir)
    return stock.closing_stock_valuation(t.end_inventory, t.purchases)


def order_invoice_match(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.raw(spark, data_dir)
    return ledger.order_invoice_match(t.purchases, t.vendor_invoice)


def vendor_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.raw(spark, data_dir)
    return ledger.vendor_monthly_trend(t.purchases, t.store_sales)


def summary_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = common.raw(spark, data_dir)
    return ledger.summary_coverage_audit(
        common.summary(spark, data_dir), t.purchases, t.purchase_prices, t.store_sales, t.vendor_invoice)
