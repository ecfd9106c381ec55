"""Document fingerprints from content-defined chunks.

A gear hash of the last bytes decides where a chunk ends, so an insertion or deletion only changes the
chunks around it.  Chunks shorter than normal must meet a harder condition than longer ones, which keeps
their sizes near the normal one.  A fingerprint is the set of a text's chunk digests with their lengths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.words import _power_tables, mix

SHORTEST, NORMAL, LONGEST = 16, 64, 255
_GEAR = np.random.default_rng(23).integers(0, 2**32, 256, dtype=np.uint32)
#: The top bits of the hash that are zero at the end of a chunk, below and above the normal size.
_HARD, _EASY = np.uint32(0x7F << 25), np.uint32(0x0F << 28)
#: Hexadecimal digits of a chunk's digest and of its length in a written fingerprint.
_DIGEST, _LENGTH = 10, 2


def chunk_ends(data: np.ndarray) -> list[int]:
    """Ends of the chunks of one text."""
    gear = _GEAR[data]
    for step in (1, 2, 4, 8, 16):  # sum of the last 32 gear values, each shifted by its distance
        gear[step:] += gear[:-step] << np.uint32(step)
    easy = np.flatnonzero(gear & _EASY == 0)
    is_hard = (gear[easy] & _HARD == 0).tolist()
    ends, start, n = [], 0, len(data)
    for at, hard in zip((easy + 1).tolist(), is_hard):
        while at - start > LONGEST:
            start += LONGEST
            ends.append(start)
        if at - start >= (SHORTEST if hard else NORMAL):
            ends.append(at)
            start = at
    while n - start > LONGEST:
        start += LONGEST
        ends.append(start)
    return ends if start == n else [*ends, n]


def fingerprint(text: bytes) -> dict[int, int]:
    """Length of each distinct chunk by its digest."""
    if not text:
        return {}
    data = np.frombuffer(text, np.uint8)
    ends = np.array(chunk_ends(data))
    starts = np.append(0, ends[:-1])
    up, down = _power_tables(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    digests = mix((sums[ends] - sums[starts]) * down[starts]) >> np.uint64(64 - 4 * _DIGEST)
    return dict(zip(digests.tolist(), (ends - starts).tolist()))


def written(chunks: dict[int, int]) -> str:
    """A fingerprint as text; equal sets give equal texts."""
    return "".join(f"{digest:0{_DIGEST}x}{length:0{_LENGTH}x}" for digest, length in sorted(chunks.items()))


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """Share of the smaller fingerprint's bytes that lie in chunks of the other; 1 for two empty texts."""
    if not a or not b:
        return float(not a and not b)
    return sum(a[digest] for digest in a.keys() & b.keys()) / min(sum(a.values()), sum(b.values()))


def _followed(documents: DataFrame, per_slice: int) -> DataFrame:
    """Deal documents to slices of falling ``doc_id``, each with the first document of the slice after it.

    That one has ``borrowed`` set; the last slice borrows from the first.  Every text moves once.
    """
    ids = documents.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    n = ids.count()
    steps = [k * per_slice / n for k in range(1, -(-n // per_slice))]
    cuts = np.unique(ids.approxQuantile("id", steps, 1 / (4 * len(steps))) if steps else [])

    def slices_of(values: np.ndarray) -> np.ndarray:
        return len(cuts) - np.searchsorted(cuts, values.astype(np.float64))

    slice_of = F.arrow_udf(lambda ids: pa.array(slices_of(ids.to_numpy()).astype(np.int32)), "int")
    # One row for each slice.
    first = ids.groupBy(slice_of("id").alias("slice")).agg(F.max("id").alias("id")).toArrow().sort_by("slice")
    used, heads = first["slice"].to_numpy(), first["id"].to_numpy()

    def places(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy()
        own = np.searchsorted(used, slices_of(ids))
        return pa.array([[at, (at - 1) % len(used)] if is_head else [at] for at, is_head in
                         zip(own.tolist(), (heads[own] == ids).tolist())], pa.list_(pa.int32()))

    place = F.arrow_udf(places, "array<int>")(F.coalesce("doc_id", F.lit(-(1 << 63))))
    return (documents.select("*", F.posexplode(place).alias("copy", "slice")).withColumn("borrowed", F.col("copy") > 0)
            .drop("copy").repartition(max(1, len(used)), "slice")
            .sortWithinPartitions("slice", "borrowed", F.desc_nulls_last("doc_id"), "text"))


def compare_edits(documents: DataFrame, per_slice: int = 5_000) -> DataFrame:
    """Fingerprint every whole text, and measure how far it is recognised after an edit.

    The edited text has the last half of the code points replaced by as many from the start of the next
    document (or all of it), in the order of falling ``doc_id``; the first follows the last.  Rows without an
    id come last, and rows with equal ids in the order of their texts.  Null texts are empty.

    Returns per row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and
    the likeness of the text's fingerprint to the edited text's (``near_edited``) and the next one's
    (``near_next``).
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, part, borrowed in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "slice", "borrowed"))):
                text = text or ""
                marks = fingerprint(text.encode())
                if before and before[2] == part and not before[4]:
                    own_id, own, _, own_marks, _ = before
                    half = len(own) // 2
                    edited = (own[:len(own) - half] + text[:half]).encode()
                    edited_marks = fingerprint(edited)
                    rows.append((own_id, len(own), hashlib.sha256(edited).hexdigest(), written(own_marks),
                                 written(edited_marks), likeness(own_marks, edited_marks), likeness(own_marks, marks)))
                before = doc_id, text, part, marks, borrowed
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return _followed(texts, per_slice).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
