"""Documents whose word shingles overlap: an exact Jaccard self-join with adaptive multi-match prefixes.

Order all shingles from rare to frequent.  Two sets with a Jaccard similarity of ``t`` or more share at
least ``ceil(t * n)`` elements, ``n`` being the size of either.  So when each keeps only its rarest
``n - ceil(t * n) + k`` elements (its *k-match prefix*), the two prefixes share at least ``k``.  A longer
prefix costs more to index but lets fewer wrong pairs through; each document picks its own ``k`` by an
estimate of that cost, and a pair must share as many prefix elements as the smaller ``k`` of the two.

Steps:

1. A count sketch of fixed size, filled from all documents, estimates how frequent each shingle is.
2. Every document writes its prefix.  Documents with equal sets go on as one.
3. The index of prefixes tells how many documents hold each element.  As a pair shares k elements, it still
   shares one when each document leaves out its k - 1 most frequent ones.  This frees documents that only
   have a common passage.
4. Documents that then share an element hang on the smallest of them, which costs one edge for each
   instead of all pairs; the components of these edges are the candidate groups.
5. Inside a group, blocks of documents meet each other.  A pair that shares enough prefix elements is
   verified on the whole sets.  A block hands on only a spanning forest of the links it found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.blocks import block_pairs, spanning_forest
from cellarlens.llm.components import connected_components
from cellarlens.llm.membership import possible_members
from cellarlens.sources.tables import stored
from cellarlens.llm.words import shingle_sets, text_slices

SKETCH_BITS = 22
#: The sketch travels in parts of this many counters.
_PART = 1 << 16
#: Verifying one candidate costs about as much as reading this many entries of the prefix index.
_VERIFY_COST = 8
#: A frequent shingle's documents are dealt to one more task for each this many of them.
_HOT = 50_000
#: Documents of a candidate group that are compared in one task.
BLOCK = 512


def _cells(values: np.ndarray) -> np.ndarray:
    return (values & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def _packed(part: int, counts: np.ndarray) -> pa.RecordBatch:
    """A part of a sketch, with its bytes in order of weight, as most counters are small."""
    planes = counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.record_batch({"part": pa.array([part], pa.int32()),
                            "counts": pa.array([pa.compress(planes, codec="zstd", asbytes=True)])})


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * _PART, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def shingle_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """Upper estimates of the number of documents that hold a shingle, by the low bits of its hash.

    16 MB whatever the corpus: tasks fill a sketch each, and the sketches are added up part by part.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                cells, counts = np.unique(_cells(np.concatenate(shingle_sets(data, offsets, size))), return_counts=True)
                sketch[cells] += counts.astype(np.uint32)
        for k, part in enumerate(sketch.reshape(-1, _PART)):
            if part.any():
                yield _packed(k, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, part in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[k] = sums.get(k, 0) + _unpacked(part)
        for k, counts in sums.items():
            yield _packed(k, counts)

    schema = "part int, counts binary"
    parts = (documents.select("text").mapInArrow(count, schema)
             .repartition(16, "part").mapInArrow(add, schema).toArrow())
    sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
    for k, part in zip(parts["part"].to_pylist(), parts["counts"].to_pylist()):
        sketch[k * _PART:(k + 1) * _PART] = _unpacked(part)
    return sketch


def least_match(n: int) -> int:
    """The smallest k that a set of ``n`` elements may choose; it doesn't fall as ``n`` grows."""
    return 1 + n // 12


def prefix(shingles: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A set's k-match prefix: its elements from rare to frequent, their estimated counts, and k.

    The documents that share k or more elements with a prefix are at most a k-th of its index entries.
    The k with the lowest cost of reading the entries and verifying so many candidates is taken.
    """
    n = len(shingles)
    if not n:
        return shingles, np.empty(0, np.uint32), 1
    counts = sketch[_cells(shingles)]
    order = np.argsort((counts.astype(np.uint64) << np.uint64(32)) | (shingles >> np.uint64(32)), kind="stable")
    needed = -(-percent * n // 100)
    least = least_match(n)
    ks = np.arange(least, min(least + least // 4, needed) + 1)
    entries = np.cumsum(counts[order].astype(np.float64) - 1)[n - needed + ks - 1]
    k = int(ks[np.argmin(entries * (1 + _VERIFY_COST / ks))])
    taken = order[:n - needed + k]
    return shingles[taken], counts[taken], k


def _profiles(documents: DataFrame, sketch, size: int, percent: int) -> DataFrame:
    """Per row: set size, digest of the set, and the prefix elements that other documents may hold.

    ``spare`` is the number of shared elements that can be left out without losing a partner.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, after, data, offsets in text_slices(batch["text"], 1 << 19):
                sizes, spare, digests, tokens, parts = [], [], [], [], []
                for s in shingle_sets(data, offsets, size):
                    kept, counts, _ = prefix(s, sketch.value, percent)
                    shared = counts > 1
                    sizes.append(len(s))
                    # No partner is smaller than this share of the set, so none chose a smaller k.
                    spare.append(least_match(-(-percent * len(s) // 100)) - 1)
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    tokens.append(kept[shared].view(np.int64))
                    parts.append((counts[shared] // _HOT).astype(np.int32))
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, after - first),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "spare": pa.array(spare, pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                    "tokens": pa.ListArray.from_arrays(ends, np.concatenate(tokens)),
                    "parts": pa.ListArray.from_arrays(ends, np.concatenate(parts))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, spare int, digest binary, tokens array<long>, parts array<int>")


def _hang(entries: DataFrame, *key: str) -> DataFrame:
    """Every document beside the smallest one with the same key."""
    return entries.withColumn("hub", F.min("doc_id").over(Window.partitionBy(*key)))


def _candidate_edges(prefixes: DataFrame) -> DataFrame:
    """(a, b) for documents that share a prefix element, each with one document of the element."""
    entries = (prefixes.select("doc_id", "spare", F.explode(F.arrays_zip("tokens", "parts")).alias("t"))
               .select("doc_id", "spare", F.col("t.tokens").alias("token"), F.col("t.parts").alias("parts")))
    # A frequent element is dealt by document, and in the end the smallest documents of its parts meet.
    entries = entries.withColumn(
        "part", F.when(F.col("parts") > 0, F.pmod(F.xxhash64("doc_id"), F.col("parts") + 1)).otherwise(0).cast("int"))
    entries = entries.withColumn("held", F.count("*").over(Window.partitionBy("token", "part")))
    # Alone in its part of a frequent element, a document may still have partners in the other parts.
    entries = entries.where("held > 1 or parts > 0")
    # The order of elements must not depend on the part.
    frequency = F.when(F.col("parts") == 0, F.col("held"))
    frequent_first = Window.partitionBy("doc_id").orderBy(F.desc("parts"), frequency.desc(), F.desc("token"))
    entries = entries.withColumn("rank", F.row_number().over(frequent_first)).where("rank > spare")
    dealt = _hang(entries.select("doc_id", "token", "parts", "part"), "token", "part")
    hubs = dealt.where("parts > 0").select("token", F.col("hub").alias("doc_id")).distinct()
    return (dealt.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
            .unionByName(_hang(hubs, "token").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
            .where("a <> b").distinct())


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets in ``left`` with all in ``right``."""
    owners = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    values, codes, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    order = order[counts[codes[order]] > 1]
    codes, owners = codes[order], owners[order]
    if len(codes):
        codes = np.cumsum(np.r_[0, codes[1:] != codes[:-1]])
    out = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, (low, low + width))
        held = np.zeros((len(left) + len(right), width), np.float32)
        held[owners[a:b], codes[a:b] - low] = 1
        out += held[:len(left)] @ held[len(left):].T
    return out


def _verified_edges(groups: DataFrame, documents: DataFrame, sketch, size: int, percent: int) -> DataFrame:
    """Links between documents of a candidate group, as a forest for each pair of blocks."""
    meetings = block_pairs(groups, ["component"], "doc_id", BLOCK)
    may_meet = possible_members(groups.select("doc_id"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(may_meet("doc_id"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = table["text"].chunk(0)
        sets = [s for _, _, data, offsets in text_slices(texts) for s in shingle_sets(data, offsets, size)]
        ids, block = table["doc_id"].to_numpy(), table["block"].to_numpy()
        low = np.flatnonzero(block == table["low"][0].as_py())
        high = np.flatnonzero(block == table["high"][0].as_py())
        kept = [prefix(s, sketch.value, percent) for s in sets]
        ks = np.array([k for *_, k in kept])
        near = (shared_counts([kept[i][0] for i in low], [kept[i][0] for i in high])
                >= np.minimum(ks[low][:, None], ks[high]))
        near &= ids[low][:, None] != ids[high]
        low, high = low[near.any(1)], high[near.any(0)]
        edges: list[tuple[int, int]] = []
        if len(low) and len(high):
            sizes = np.array([len(s) for s in sets], np.int64)
            both = np.rint(shared_counts([sets[i] for i in low], [sets[i] for i in high])).astype(np.int64)
            linked = 100 * both >= percent * (sizes[low][:, None] + sizes[high] - both)
            edges = [(ids[low[i]], ids[high[j]]) for i, j in spanning_forest(linked)]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return (meetings.join(texts.hint("merge"), "doc_id").select("component", "low", "high", "block", "doc_id", "text")
            .groupBy("component", "low", "high").applyInArrow(verify, "a long, b long"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by the Jaccard similarity of their word shingles.

    Returns per row of ``documents`` (``doc_id``, ``text``, others ignored): ``doc_id``, ``n_shingles``
    (distinct shingles of ``size`` words; all words as one if there are fewer) and ``component_id``, the
    smallest id reachable by links of ``percent`` or more.  Rows without words link with nothing.  Rows
    that repeat an id are versions of one document and share its component; rows without an id keep
    their count and have no component.

    All joined tables grow with the corpus, so they are merged and none is sent through the driver.
    """
    context = documents.sparkSession.sparkContext
    sketch = context.broadcast(shingle_frequencies(documents, size))
    profiles = stored(_profiles(documents, sketch, size, percent), "shingle-profiles")
    usable = profiles.where("doc_id is not null and n_shingles > 0")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = (usable.select("digest", "doc_id").join(classes.hint("merge"), "digest").where("doc_id <> first_id")
              .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    first = classes.select(F.col("first_id").alias("doc_id"))
    may_be_first = possible_members(first)
    groups = (connected_components(_candidate_edges(usable.where(may_be_first("doc_id"))))
              .withColumnRenamed("node", "doc_id").join(first.hint("merge"), "doc_id", "left_semi"))
    groups = stored(groups, "candidate-groups")
    links = connected_components(_verified_edges(groups, documents, sketch, size, percent).unionByName(copies))
    links = links.withColumnRenamed("node", "doc_id").hint("merge")
    return (profiles.select("doc_id", "n_shingles").join(links, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
