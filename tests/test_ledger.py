"""Stock, order and coverage checks on small made-up feeds, and their totals on whole ones."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellarlens.operators import ledger, stock
from cellarlens.plans import common, ledger_jobs


def day(month, d=1, year=2026):
    return dt.date(year, month, d)


def units(spark, rows, column="onHand"):
    return spark.createDataFrame(rows, f"Store int, Brand long, {column} long")


def test_stock_change_keeps_products_of_either_feed(spark):
    got = stock.stock_snapshot_change(units(spark, [(1, 1, 5), (1, 1, 2), (1, 2, 4)]),
                                      units(spark, [(1, 1, 9), (2, 1, 0)]))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 7, 9, 2), (1, 2, 4, 0, -4), (2, 1, 0, 0, 0)]


def test_reconciliation_shows_missing_stock(spark):
    got = stock.stock_reconciliation(
        units(spark, [(1, 1, 10)]), units(spark, [(1, 1, 5), (1, 1, 5)], "Quantity"),
        units(spark, [(1, 1, 8), (1, 1, -1), (3, 3, 2)], "SalesQuantity"), units(spark, [(1, 1, 11)]))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 10, 10, 7, 13, 11, -2), (3, 3, 0, 0, 2, -2, 0, 2)]


def test_closing_stock_costs_what_came_last(spark):
    lots = spark.createDataFrame(
        [(1, 1, day(1), 10, Decimal(10)), (1, 1, day(2), 2, Decimal(4)), (1, 1, day(2), 2, Decimal(8)),
         (1, 1, day(3), 0, Decimal(0)), (1, 2, day(1), 3, Decimal(9))],
        "Store int, Brand long, ReceivingDate date, Quantity long, Dollars decimal(18,2)")
    # Six units: the four of February for 12, and two of January's at 1 each.
    closing = units(spark, [(1, 1, 4), (1, 1, 2), (1, 2, 5), (2, 1, 3), (2, 2, 0)])
    got = stock.closing_stock_valuation(closing, lots)
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 6, 6, 0, 14.0), (1, 2, 5, 3, 2, 9.0), (2, 1, 3, 0, 3, 0.0)]


def test_orders_meet_their_invoice_once(spark):
    schema = "VendorNumber long, PONumber long, Quantity long, Dollars decimal(18,2)"
    bought = spark.createDataFrame([(1, 1, 2, Decimal(4)), (1, 1, 2, Decimal(4)), (1, 2, 1, Decimal(3)),
                                    (1, 3, 1, Decimal(1))], schema)
    billed = spark.createDataFrame([(1, 1, 4, Decimal(8)), (1, 1, 4, Decimal(8)), (1, 2, 1, Decimal(5)),
                                    (2, 9, 1, Decimal(1))], schema)
    got = ledger.order_invoice_match(bought, billed).orderBy("PONumber").collect()
    assert [(r.PONumber, r.dollar_difference, r.status) for r in got] == [
        (1, 0, "matched"), (2, 2, "differs"), (3, None, "unbilled"), (9, None, "no_order")]


def test_monthly_growth_needs_the_month_before(spark):
    sales = spark.createDataFrame(
        [(1, day(11, 3, 2025), 1, Decimal(50)), (1, day(12, 3, 2025), 1, Decimal(100)), (1, day(1, 5), 2, Decimal(150)),
         (1, day(3, 5), 1, Decimal(10))], "VendorNo long, SalesDate date, SalesQuantity long, SalesDollars decimal(18,2)")
    bought = spark.createDataFrame(
        [(1, day(1, 9), Decimal(2), Decimal(60)), (1, day(1, 9), Decimal(0), Decimal(7)), (1, day(4), Decimal(1), Decimal(5))],
        "VendorNumber long, ReceivingDate date, PurchasePrice decimal(18,2), Dollars decimal(18,2)")
    got = ledger.vendor_monthly_trend(bought, sales).orderBy("month").collect()
    assert [(r.month, r.gross_profit, r.profit_margin, r.sales_growth, r.gross_profit_to_date) for r in got] == [
        (day(11, 1, 2025), 50, 100.0, None, 50), (day(12, 1, 2025), 100, 100.0, 100.0, 150),
        (day(1), 90, 60.0, 50.0, 90), (day(3), 10, 100.0, None, 100), (day(4), -5, None, -100.0, 95)]


def test_audit_accounts_for_every_line_and_the_whole_summary(spark, sf001):
    got = {}
    for r in ledger_jobs.summary_coverage_audit(spark, sf001).collect():
        lines, amount = got.get(r.feed, (0, Decimal(0)))
        got[r.feed] = lines + r.line_count, amount + r.summary_amount
    feeds, summary = common.raw(spark, sf001), common.summary(spark, sf001)
    for feed, total in [("purchases", "TotalPurchaseDollars"), ("store_sales", "TotalSalesDollars"),
                        ("vendor_invoice", "TotalFreightCost")]:
        lines, amount = got[feed]
        assert lines == feeds.table(feed).count()
        assert float(amount) == pytest.approx(summary.agg(F.sum(total)).first()[0], rel=1e-9)
