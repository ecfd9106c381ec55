"""Token counts of the documents in flat token files that have no index.

A file is nothing but token ids of a fixed width, with an end-of-document id after each document.  Files are
cut into blocks, which tasks read by their place in the file.  The end ids of each block are found with one
vectorised comparison, and a prefix scan over the blocks of a file, one small row each, tells where the document
at a block's start began.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes that a task reads, about.
_TASK_BYTES = 1 << 28


def _open(path: str) -> pa.NativeFile:
    """Open a file by the path that Spark lists it under."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    store, name = fs.FileSystem.from_uri(quote(path.replace("s3a:", "s3:", 1), safe=":/@"))
    return store.open_input_file(name)


def document_token_counts(spark: SparkSession, path: str, end_id: int, width: int = 2, block: int = 1 << 20) -> DataFrame:
    """Count the tokens of every document in the token files under ``path``.

    Ids are little-endian unsigned numbers of ``width`` bytes (2 or 4); ``block`` is the number of ids looked at
    at once.  Returns per document: ``file``, ``document`` (its number there, from 0), ``start`` (ids before it),
    ``n_tokens`` (without the end id) and ``complete`` (whether an end id follows; the last document of a file
    may lack it).  An empty file has no documents, a folder without files neither; bytes after the last whole id are
    ignored.  Files may be of any size, in any store that pyarrow's file systems reach from the executors.
    """
    # Without its content column, this only lists the files.
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), (F.col("length") / width).cast("long").alias("total"))
    files = files.where("total > 0")
    ids = files.agg(F.sum("total")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ids * width // _TASK_BYTES)
    last = F.floor((F.col("total") - 1) / block)
    blocks = files.select("file", "total", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")).repartition(tasks, "file", "block")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * block
                with _open(row["file"]) as file:
                    file.seek(first * width)
                    values = np.frombuffer(file.read(min(block, row["total"] - first) * width), f"<u{width}")
                row["ends"] = np.flatnonzero(values == end_id) + first
                yield pa.record_batch({name: pa.array([value]) for name, value in row.items()})

    found = blocks.mapInArrow(find, "file string, total long, block long, ends array<long>")
    # The scan sees one row for each block: its last end and its number of ends.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    is_last = F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()
    scanned = (found.withColumn("before", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)))
               .withColumn("documents", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
               .withColumn("is_last", is_last))
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("before"))
    all_ends = F.when(F.col("is_last") & (last_end < F.col("total") - 1), F.concat("ends", F.array("total"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("before"), "ends")
    return (scanned.select("file", "total", "documents", starts.alias("starts"), F.posexplode(all_ends).alias("at", "end"))
            .withColumn("start", F.element_at("starts", F.col("at") + 1) + 1)
            .select("file", (F.col("documents") + F.col("at")).cast("long").alias("document"), "start",
                    (F.col("end") - F.col("start")).alias("n_tokens"), (F.col("end") < F.col("total")).alias("complete")))
