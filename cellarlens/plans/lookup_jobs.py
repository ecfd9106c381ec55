"""Drill-down, search and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import lookup as LK
from cellarlens.plans import common

DEFAULT_VENDOR = 4466
DEFAULT_PATTERN = "reserve|SPIRITS"
DEFAULT_SAMPLE = 3000


def vendor_purchase_drilldown(spark: SparkSession, data_dir: str,
                              vendor: int = DEFAULT_VENDOR) -> DataFrame:
    return LK.vendor_purchase_drilldown(common.raw(spark, data_dir).purchases, vendor)


def vendor_sales_drilldown(spark: SparkSession, data_dir: str,
                           vendor: int = DEFAULT_VENDOR) -> DataFrame:
    return LK.vendor_sales_drilldown(common.raw(spark, data_dir).store_sales, vendor)


def search_records(spark: SparkSession, data_dir: str,
                   pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return LK.search_records(common.modelling(spark, data_dir), pattern)


def sample_rows(spark: SparkSession, data_dir: str, n: int = DEFAULT_SAMPLE,
                seed: int = 42) -> DataFrame:
    return LK.sample_rows(common.modelling(spark, data_dir), n, seed)
