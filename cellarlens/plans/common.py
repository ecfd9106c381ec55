"""Shared inputs of the jobs: raw feeds, the summary and its populations.

The summary and the tables derived from it (modelling rows, tiers, splits,
scorecard) are stored under the shared folder, keyed by the state of the feed
files.  However many steps of a job start from the summary, the feeds are
read once, and not again until a file changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellarlens.config import ensure_checkpoint_dir, ship_package
from cellarlens.ml.bundle import fingerprint, published
from cellarlens.operators import labels as L
from cellarlens.operators import summary as S
from cellarlens.sources.raw import RawTables

SUMMARY_FEEDS = ("purchases", "purchase_prices", "store_sales", "vendor_invoice")


def raw(spark: SparkSession, data_dir: str) -> RawTables:
    ship_package(spark)
    return RawTables(spark, data_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def feeds_key(spark: SparkSession, data_dir: str) -> str:
    """Identifies the summary's feeds by the paths, sizes and change times of their files.

    No file is opened for it.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(
        [f"{data_dir.rstrip('/')}/{name}.parquet" for name in SUMMARY_FEEDS])
    return fingerprint(files.select("path", "length", "modificationTime"))


def keyed(spark: SparkSession, data_dir: str, kind: str,
          build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``kind`` of the feeds in ``data_dir``, built if there is none."""
    folder = published(spark, kind, feeds_key(spark, data_dir), None,
                       lambda path: build().write.parquet(path))
    return spark.read.parquet(folder)


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw(spark, data_dir)
    return S.vendor_sales_summary(t.purchases, t.purchase_prices,
                                  t.store_sales, t.vendor_invoice)


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored vendor sales summary."""
    return keyed(spark, data_dir, "summary", lambda: build_summary(spark, data_dir))


def profitable(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.profitable_rows(summary(spark, data_dir))


def modelling_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(modelling rows, their thresholds row: turnover cap and quartile edges)."""
    thr = keyed(spark, data_dir, "modelling_thresholds",
                lambda: S.modelling_thresholds(summary(spark, data_dir)))
    rows = keyed(spark, data_dir, "modelling_rows",
                 lambda: S.modelling_rows(summary(spark, data_dir), thr))
    return rows, thr


def modelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling_parts(spark, data_dir)[0]


def tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows with CompositeScore and PerformanceCategory."""
    return keyed(spark, data_dir, "performance_tiers",
                 lambda: L.performance_tiers(modelling(spark, data_dir)))
