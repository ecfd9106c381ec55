"""Jobs answering the business questions on the profitable population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import insights as Q
from cellarlens.plans import common


def promotion_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.promotion_candidates(common.profitable(spark, data_dir))


def top_vendors_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_sellers(common.profitable(spark, data_dir), "VendorName")


def top_brands_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_sellers(common.profitable(spark, data_dir), "Description")


def vendor_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.vendor_pareto(common.profitable(spark, data_dir))


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.vendor_concentration(Q.vendor_pareto(common.profitable(spark, data_dir)))


def bulk_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.bulk_price_effect(common.profitable(spark, data_dir))


def slow_moving_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.slow_moving_vendors(common.profitable(spark, data_dir))


def locked_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.locked_capital(common.profitable(spark, data_dir))


def margin_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.margin_confidence_intervals(common.profitable(spark, data_dir))


def margin_welch_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.margin_welch_test(common.profitable(spark, data_dir))


def cohorts_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cohorts_side_by_side(common.profitable(spark, data_dir))
