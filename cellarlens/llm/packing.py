"""Packing tokenised documents into fixed-length sequences by hierarchical best fit.

Each task packs its own pieces by best fit and closes the sequences that are nearly full.  The others
travel up a tree: a few tasks' open sequences meet in one task and are packed again, each as one item.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.sources.tables import stored
from cellarlens.llm.tokens import encoder

#: Tasks whose open sequences meet in one task of the next round.
_FAN_IN = 8
_PIECES_AT_ONCE = 10_000
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 2,
                     with_ids: bool = False) -> DataFrame:
    """Encode every whole text, add ``end_id`` and cut what is longer than ``length``.

    Returns per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids_crc32`` of the ids as little-endian 32-bit numbers.  All pieces of a document but the first
    are full.  A null text is empty and gives one piece with the end id.  Rows that repeat an id, or have none, give
    pieces of their own.  ``with_ids`` adds the ``ids`` themselves.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())

    def written(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = memoryview(encode(text.as_py() or "") + end)
                n = len(ids) // 4
                at, after = 0, n % length or length
                for piece in range(-(-n // length)):
                    own = ids[4 * at:4 * after]
                    rows.append((doc_id, piece, at, after - at, zlib.crc32(own), *([np.frombuffer(own, "<i4")] if with_ids else [])))
                    at, after = after, after + length
                    if len(rows) == _PIECES_AT_ONCE:
                        yield written(rows)
                        rows = []
            if rows:
                yield written(rows)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, _PIECES + (", ids array<int>" if with_ids else ""))


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; the largest come first, each into the fullest bin that holds it."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    spaces: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_spaces, used = 0, 0  # bit s is set while some bin has s places left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = open_spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            target = spaces[space].pop()
            if not spaces[space]:
                open_spaces &= ~(1 << space)
        else:
            space, target, used = capacity, used, used + 1
        bins[item], offsets[item] = target, capacity - space
        if left := space - size:
            spaces[left].append(target)
            open_spaces |= 1 << left
    return bins, offsets


def pack_sequences(pieces: DataFrame, length: int = 1024, slack: int = 8, task_rows: int = 1_000_000) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a ``length`` of 1 to ``length`` per row; other columns are kept, but for those of the
    added names.  Sequences have no gaps and no more than ``length`` places.  One with at most ``slack``
    places left, or fewer than any piece needs, isn't packed further.  Rows are placed one by one, so repeated
    rows and null ids get places of their own.

    A round has a task for about ``task_rows`` pieces (more than ``length``).  Where so many sequences stay open that
    a further round would need as many tasks, only those at most half full travel on: best fit leaves a task one of
    them at most, and no two of the others fit together.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    smallest = pieces.agg(F.min("length")).first()[0] or 1
    full_from = length - max(slack, smallest - 1)
    columns = pieces.columns
    names = [*columns, "sequence_id", "offset", "is_open"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    schema += ", sequence_id long, offset long, is_open boolean"

    def packer(level: int, open_below: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            size = table["length"].to_numpy()
            if level:
                _, item = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
                inner = table["offset"].to_numpy()
            else:
                item, inner = np.arange(len(size)), np.zeros(len(size), np.int64)
            bins, offsets = best_fit(np.bincount(item, size).astype(np.int64), length)
            bins, offsets = bins[item], offsets[item] + inner
            is_open = np.bincount(bins, size) < open_below
            # Level, task and bin make the number unique.
            base = level << 56 | TaskContext.get().partitionId() << 32
            out = pa.table([*(table[c] for c in columns), pa.array(base + bins), pa.array(offsets),
                            pa.array(is_open[bins])], names=names)
            yield from out.combine_chunks().to_batches(max_chunksize=50_000)
        return pack

    full = pieces.where(F.col("length") == length)
    done = [full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))]
    ahead, level, open_below = pieces.where(F.col("length") < length), 0, full_from
    tasks = max(1, ahead.rdd.getNumPartitions())
    while True:
        packed = stored(ahead.mapInArrow(packer(level, open_below), schema), "packed")
        done.append(packed.where("not is_open").drop("is_open"))
        if not open_below:
            break
        ahead = packed.where("is_open").drop("is_open")
        needed = max(-(-tasks // _FAN_IN), -(-ahead.count() // task_rows))
        open_below = 0 if needed == 1 else full_from if needed < tasks else length // 2 + 1
        tasks, level = needed, level + 1
        ahead = ahead.coalesce(1) if tasks == 1 else ahead.repartition(tasks, "sequence_id")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
