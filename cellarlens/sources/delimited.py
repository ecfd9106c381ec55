"""Comma-separated files of any size, with line breaks inside quotes, read by many tasks at once.

A quoted field may hold line breaks, so whether a line break ends a record depends on all quotes before it in the
file.  Spark reads the lines of a file in blocks, many tasks to a file.  Each task counts the quotes from its
block's start on and numbers the records for both cases, that the block starts outside or inside a quoted field.
A prefix scan over the blocks, one small row each, tells which case holds and how many records came before.
Spark's own parser then reads the records.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.config import ship_package
from cellarlens.functions.columns import quoted
from cellarlens.sources.tables import stored

#: Inner quotes are doubled and nothing is trimmed; a record with too many or too few fields is an error.
PARSER = {"escape": '"', "multiLine": "true", "mode": "FAILFAST",
          "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_NUMBERED = "file string, block long, line long, text string, inside boolean, if_outside long, if_inside long"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block, and the records that they belong to.

    Adds ``line``; ``inside``, whether an odd number of quotes lies between the block's start and the line's end;
    and the number of records that ended in the block before the line, if the block starts outside or inside quotes.
    """
    at, totals = None, np.zeros(4, np.int64)  # lines, quotes, and records for both cases so far
    for batch in batches:
        quotes = pc.count_substring(batch["text"].cast(pa.binary()), b'"').to_numpy().astype(np.int64)
        names = list(zip(batch["file"].to_pylist(), batch["block"].to_pylist()))
        starts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1])] if names else []
        for start, end in zip(starts, [*starts[1:], len(names)]):
            if names[start] != at:
                at, totals = names[start], np.zeros(4, np.int64)
            inside = (totals[1] + np.cumsum(quotes[start:end])) % 2 == 1
            steps = np.array([np.ones(end - start, np.int64), quotes[start:end], ~inside, inside])
            after = totals[:, None] + np.cumsum(steps, axis=1)
            before = after - steps
            totals = after[:, -1]
            part = batch.slice(start, end - start)
            yield pa.record_batch({"file": part["file"], "block": part["block"], "line": before[0], "text": part["text"],
                                   "inside": inside, "if_outside": before[2], "if_inside": before[3]})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the files at ``path``, unparsed: ``file``, ``number`` (from 0 in each file) and ``record``.

    Fields may be quoted with double quotes, and line breaks inside quotes belong to their field.  Records end with
    a line feed, with or without a carriage return before it.  Blank lines outside quotes are left out, but numbered.
    """
    ship_package(spark)
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.col("value").alias("text"))
    # Stored, because another plan could cut the files into other blocks.
    lines = stored(lines.mapInArrow(_number_lines, _NUMBERED), "lines")
    ends_outside = (~F.col("inside")).cast("long")
    blocks = lines.groupBy("file", "block").agg(
        F.max_by("inside", "line").cast("int").alias("odd"), F.sum(ends_outside).alias("ends_outside"),
        F.sum(1 - ends_outside).alias("ends_inside"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("starts_inside", F.coalesce(F.sum("odd").over(earlier) % 2 == 1, F.lit(False)))
              .withColumn("ends", F.when(F.col("starts_inside"), F.col("ends_inside")).otherwise(F.col("ends_outside")))
              .select("file", "block", "starts_inside", F.coalesce(F.sum("ends").over(earlier), F.lit(0)).alias("records")))
    own = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    # A row for each block is little, and joined like this the lines stay where they are.
    numbered = (lines.join(F.broadcast(blocks), ["file", "block"]).withColumn("number", F.col("records") + own)
                .withColumn("quotes", F.length(F.regexp_replace("text", '[^"]+', "")) % 2 == 1)
                .withColumn("open", F.col("inside") != F.col("starts_inside")))
    # Most records are one line: it starts and ends outside quotes.  Only the others are put together.
    whole = numbered.where("not open and not quotes").select("file", "number", F.col("text").alias("record"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "text")))
    joined = (numbered.where("open or quotes").groupBy("file", "number")
              .agg(F.array_join(F.transform(pieces, lambda piece: piece["text"]), "\n").alias("record")))
    return (whole.unionByName(joined).withColumn("record", F.regexp_replace("record", "\r$", ""))
            .where("record <> ''"))


def _column_names(header: str) -> list[str]:
    """The names in a header line; empty ones and repetitions get a number."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header.removeprefix("﻿")]))):
        name, taken = name or f"column_{i + 1}", {n.lower() for n in names}
        names.append(next(n for n in [name, *(f"{name}_{k}" for k in range(2, i + 3))] if n.lower() not in taken))
    return names


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated file or folder of files at ``path``, with all columns as text.

    Each file starts with the same header.  Raises ValueError if the headers differ; a record without a field for
    each column fails the job.  A path without any line gives no columns.
    """
    records = read_records(spark, path)
    headers = [r["record"] for r in records.where("number = 0").select("record").distinct().limit(2).collect()]
    if len(headers) > 1:
        raise ValueError(f"different headers in {path}: {headers[0]!r} and {headers[1]!r}")
    if not headers:
        return spark.createDataFrame([], T.StructType())
    names = _column_names(headers[0])
    fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(len(names))), PARSER)
    return records.where("number > 0").select(fields.alias("_r")).select("_r.*").toDF(*names)


def field_value(column: str) -> Column:
    """A text field's value; empty fields and ``NA`` are null."""
    value = F.col(quoted(column))
    return F.when(~value.isin("", "NA"), value)


#: How the text of each type looks, from the narrowest type to the widest.
_PATTERNS = {"bigint": r"^[+-]?[0-9]+\z", "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
             "boolean": r"(?i)^(true|false)\z"}


def with_found_types(text: DataFrame) -> DataFrame:
    """Give each column of ``text`` the narrowest type that holds all its values.

    Types are bigint, double, boolean and string.  Empty fields and ``NA`` are null; a column without values stays
    text.  One pass over the rows: every task checks its values, and the findings are merged.
    """
    def fits(column: str, kind: str) -> Column:
        value = field_value(column)
        return F.bool_and(F.when(value.isNotNull(), value.rlike(_PATTERNS[kind]) & value.try_cast(kind).isNotNull()))

    found = text.agg(*[fits(c, kind).alias(f"{i} {kind}") for i, c in enumerate(text.columns) for kind in _PATTERNS]).first()
    types = [next((kind for kind in _PATTERNS if found[f"{i} {kind}"]), "string") for i in range(len(text.columns))]
    return text.select([field_value(c).cast(kind).alias(c) for c, kind in zip(text.columns, types)])
