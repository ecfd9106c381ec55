"""Catalog tables backed by Parquet folders, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellarlens.config import fresh_dir


def write_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace table ``name`` with ``df``, stored as Parquet at ``location``.

    The table is external (its files live at ``location``), so it survives
    the session and can be shared between clusters pointing at the same
    storage.  The name moves to the new files only once they are complete, so
    a failed write leaves the old table.  Returns the stored table.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.catalog.createTable(name, location, "parquet", df.schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared directory and read it back.

    Cuts the lineage, so that steps used more than once run once and survive
    the loss of an executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
