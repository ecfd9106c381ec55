import pytest
from cellarlens.schemas import RAW_SCHEMAS


def _frame(spark, table, rows):
    schema = RAW_SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_unicode_names_are_stripped(spark):
    # Made-up vendor names padded with tab, no-break space and ideographic space.
    df = spark.createDataFrame([("\tACME ",), ("　BOLT ",), (None,)], "VendorName string")
    from cellarlens.functions.columns import strip_unicode
    got = [r[0] for r in df.select(strip_unicode("VendorName")).collect()]
    assert got == ["ACME", "BOLT", None]
