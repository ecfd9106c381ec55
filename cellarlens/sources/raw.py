"""Reading the raw feeds of a folder with their declared schemas.

A raw folder holds one file per feed, named after the feed
(``purchases.parquet``, ``store_sales.csv`` ...).  Files are read with the
declared schema rather than an inferred one, so a changed feed fails loudly
instead of silently changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.schemas import RAW_SCHEMAS
from cellarlens.sources.delimited import read_delimited

RAW_TABLES = tuple(RAW_SCHEMAS)

#: The comma-separated form of the feeds: a header that must name the declared columns, inner quotes
#: doubled, line breaks inside quotes, nothing trimmed.  With these options a task reads whole files, which
#: suits the small files of a stream; :func:`read_raw` cuts files of any size.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "multiLine": "true", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def text_schema(name: str) -> T.StructType:
    """The columns of a feed, all as text."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_SCHEMAS[name].fields])


def field_value(column: str) -> Column:
    """A text field's value; empty fields and ``NA`` are null."""
    return F.when(~F.col(column).isin("", "NA"), F.col(column))


def read_raw(spark: SparkSession, folder: str, name: str,
             fmt: str = "parquet", **options) -> DataFrame:
    """Read one raw feed ``<folder>/<name>.<fmt>`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
        # Select and cast by name so the declared order and types hold even
        # when a writer reorders or widens columns.
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schema.fields])
    if fmt == "csv":
        text = read_delimited(spark, path)
        if not text.columns:
            return spark.createDataFrame([], schema)
        if [c.lower() for c in text.columns] != [c.lower() for c in schema.names]:
            raise ValueError(f"the header of {path} has the columns {text.columns} instead of {schema.names}")
        return text.select([field_value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


@dataclass(frozen=True)
class RawTables:
    """The raw feeds of one folder, read lazily with declared schemas."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name, self.fmt)

    @property
    def purchases(self) -> DataFrame:
        return self.table("purchases")

    @property
    def purchase_prices(self) -> DataFrame:
        return self.table("purchase_prices")

    @property
    def store_sales(self) -> DataFrame:
        return self.table("store_sales")

    @property
    def vendor_invoice(self) -> DataFrame:
        return self.table("vendor_invoice")

    @property
    def begin_inventory(self) -> DataFrame:
        return self.table("begin_inventory")

    @property
    def end_inventory(self) -> DataFrame:
        return self.table("end_inventory")

    def all(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in RAW_TABLES}
