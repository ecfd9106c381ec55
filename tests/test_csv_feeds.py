"""Comma-separated feeds with quotes, line breaks, padding and missing values, made up for the test."""

from decimal import Decimal

import pytest
from cellarlens.sources.raw import read_raw

HEADER = "Brand,Description,Price,Size,Volume,Classification,PurchasePrice,VendorNumber,VendorName\n"


def test_other_columns_than_declared_are_refused(spark, tmp_path):
    (tmp_path / "purchase_prices.csv").write_text(HEADER.replace("Brand,Description", "Description,Brand") + "a,1,1,1,1,1,1,1,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw(spark, str(tmp_path), "purchase_prices", "csv").collect()


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "purchase_prices.csv").write_text(HEADER + "".join(f'{i},"two\nlines",1.00,NA,NA,1,1.00,7,ACME\n' for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        rows = read_raw(spark, str(tmp_path), "purchase_prices", "csv")
        assert rows.rdd.getNumPartitions() > 1
        assert sorted(r.Brand for r in rows.where("Description = 'two\nlines'").collect()) == list(range(3000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
