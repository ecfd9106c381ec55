"""Removing long byte strings that occur more than once in a corpus.

The corpus is divided by content, so that equal strings meet wherever they are:

1. Of the short grams inside each string of ``length`` bytes, the one with the smallest hash is its
   anchor.  Neighbouring strings mostly share an anchor; together they form a segment, keyed by the
   anchor's hash.  Equal strings always have equal anchors.
2. Segments that occur twice in full are repeated in full.
3. Different segments with the same anchor go into a run-length index.  It is the Burrows-Wheeler transform
   of the segments with, at each end of a run of equal symbols, the text position and the length of the
   match with the neighbouring suffix.  In between, match lengths follow from the text order: each
   position matches one byte less than the one before.  A pass over the text thus gives each position's
   longest match elsewhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.membership import possible_members
from cellarlens.sources.tables import stored
from cellarlens.llm.words import _BYTE_CODES, _power_tables, mix, text_slices

_GRAM = 32
#: Bytes of segments that share one index.
_INDEX_BYTES = 1 << 19
#: An anchor with more bytes than this in different segments is split by string.
_HOT_BYTES = 1 << 21


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    codes = _BYTE_CODES[data] * _power_tables(len(data) + 1)[0][:len(data)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])


def _string_hashes(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Hashes of ``data[start:end]``, equal for equal strings at any place."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][:len(sums)][starts])


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, start, size, anchor hash and content hash of all segments."""
    empty = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    if len(data) < length:
        return empty
    sums = _prefix_sums(data)
    grams = _string_hashes(sums, slice(0, len(data) - _GRAM + 1), slice(_GRAM, None))
    smallest, width, span = grams, 1, length - _GRAM + 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if span > width:
        smallest = np.minimum(smallest[:width - span], smallest[span - width:])
    # Strings that would reach into the next text don't count.
    inside = np.ones(len(smallest) + 1, bool)
    for end in offsets[1:].tolist():
        inside[max(0, end - length + 1):end] = False
    inside[-1] = False
    new = np.ones(len(smallest) + 1, bool)
    # A new anchor begins where the smallest hash changes or its first place drops out.
    new[1:-1] = (smallest[1:] != smallest[:-1]) | (grams[:len(smallest) - 1] == smallest[:-1])
    new[1:] |= inside[1:] != inside[:-1]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(smallest))
    keep = inside[starts] & (ends > starts)
    starts, ends = starts[keep], ends[keep] + length - 1
    text = np.searchsorted(offsets, starts, "right") - 1
    sizes = ends - starts
    return text, starts - offsets[text], sizes, smallest[starts], _string_hashes(sums, starts, ends) + sizes.astype(np.uint64)


class RunLengthIndex:
    """Run-length compressed Burrows-Wheeler transform of several texts, with samples at the run ends."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts], np.int64)
        #: A separator follows each text; separators differ from each other and precede all bytes.
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self._data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        n = len(self._data)
        self._left = np.repeat(self.starts + sizes, sizes + 1) - np.arange(n)
        padded = np.concatenate([self._data, np.zeros(8, np.uint8)]).astype(np.uint64)
        self._eight = np.zeros(n, np.uint64)
        for k in range(8):
            self._eight = self._eight << np.uint64(8) | np.where(self._left > k, padded[k:n + k], np.uint64(0))
        order = self._sorted_suffixes()
        first = np.isin(order, self.starts)
        symbols = self._data[order - 1]
        #: Places where a run of equal symbols ends and the next begins.
        ends = np.flatnonzero((symbols[1:] != symbols[:-1]) | first[1:] | first[:-1])
        matches = self._common_prefixes(order[ends], order[ends + 1])
        self._samples = [(np.append(order[ends + 1], order[0]), np.append(matches, 0)),
                         (np.append(order[ends], order[-1]), np.append(matches, 0))]

    def _sorted_suffixes(self) -> np.ndarray:
        """Suffixes in order: sorted by 8 bytes, then by twice as many until all differ."""
        n = len(self._data)
        short = self._left < 8
        # Among equal 8 bytes, filled up with zeros, those that end first come first.
        order = np.flatnonzero(short)
        order = np.concatenate([order[np.argsort(self._left[order], kind="stable")], np.flatnonzero(~short)])
        order = order[np.argsort(self._eight[order], kind="stable")]
        new = np.ones(n, bool)
        new[1:] = (self._eight[order[1:]] != self._eight[order[:-1]]) | short[order[1:]] | short[order[:-1]]
        places = np.arange(n)
        heads = np.maximum.accumulate(np.where(new, places, 0))
        rank = np.empty(n, np.int64)
        rank[order] = heads
        width = 8
        alone = new & np.append(new[1:], True)
        places = places[~alone]
        while len(places):
            tied = order[places]
            key = rank[tied] << 32 | rank[tied + width]
            by_key = np.argsort(key, kind="stable")
            tied, key = tied[by_key], key[by_key]
            order[places] = tied
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            rank[tied] = places[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
            places = places[~(new & np.append(new[1:], True))]
            width *= 2
        return order

    def _common_prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` have in common before a separator."""
        most = np.minimum(self._left[a], self._left[b])
        out = np.zeros(len(a), np.int64)
        open_pairs = np.flatnonzero(most > 0)
        while len(open_pairs):
            at = out[open_pairs]
            differ = self._eight[a[open_pairs] + at] ^ self._eight[b[open_pairs] + at]
            same = np.full(len(at), 8)
            for k in range(8):
                same[differ >> np.uint64(8 * k) != 0] = 7 - k
            out[open_pairs] = np.minimum(at + same, most[open_pairs])
            open_pairs = open_pairs[(same == 8) & (out[open_pairs] < most[open_pairs])]
        return out

    def matching_statistics(self) -> np.ndarray:
        """For every position, separators included, the length of its longest match elsewhere."""
        longest = np.zeros(len(self._data), np.int64)
        for positions, matches in self._samples:
            by_text = np.argsort(positions)
            positions, matches = positions[by_text], matches[by_text]
            gaps = np.diff(np.append(positions, len(self._data)))
            streamed = np.repeat(matches + positions, gaps) - np.arange(positions[0], len(self._data))
            longest[positions[0]:] = np.maximum(longest[positions[0]:], streamed)
        return longest


def _ranges(starts: np.ndarray, length: int) -> np.ndarray:
    """Union of the byte ranges of strings that begin at the sorted ``starts``, as rows (from, to)."""
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    return np.stack([starts[np.r_[0, cuts]], starts[np.r_[cuts - 1, len(starts) - 1]] + length], 1)


def _arrow_ranges(ranges: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.empty((0, 2), np.int64), *ranges]).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], names=["low", "high"])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ranges)]).astype(np.int32), pairs)


def _find_segments(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch["text"]):
                text, start, size, anchor, content = segments(data, offsets, length)
                rows = pa.array(text + first)
                yield pa.record_batch({
                    "id": batch["id"].take(rows), "body": batch["body"].take(rows),
                    "start": pa.array(start.astype(np.int32)), "size": pa.array(size.astype(np.int32)),
                    "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64))})

    return texts.mapInArrow(find, "id long, body long, start int, size int, anchor long, content long")


def _cut_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the segments in ``wanted``."""
    lists = wanted.groupBy("id", "body").agg(F.collect_list(F.struct("start", "size", "anchor", "content")).alias("parts"))
    may_hold = possible_members(lists.select("id", "body"))
    # Rows that repeat an id and its text would give the same segments again.
    return (texts.where(may_hold("id", "body")).join(lists, ["id", "body"])
            .select(F.explode("parts").alias("p"), "text")
            .select("p.anchor", "p.content", F.substring("text", F.col("p.start") + 1, F.col("p.size")).alias("bytes")))


def _indexed_ranges(parts: DataFrame, length: int) -> DataFrame:
    """Ranges of each segment that also occur in another place of its index."""
    total = parts.agg(F.sum(F.length("bytes"))).first()[0] or 0

    def mark(table: pa.Table) -> pa.Table:
        index = RunLengthIndex(table["bytes"].to_pylist())
        found = np.flatnonzero(index.matching_statistics() >= length)
        cuts = np.searchsorted(found, np.append(index.starts, np.iinfo(np.int64).max))
        marked = [i for i in range(table.num_rows) if cuts[i + 1] > cuts[i]]
        ranges = [_ranges(found[cuts[i]:cuts[i + 1]] - index.starts[i], length) for i in marked]
        rows = pa.array(marked, pa.int64())
        return pa.table({"anchor": table["anchor"].take(rows), "content": table["content"].take(rows),
                         "ranges": _arrow_ranges(ranges)})

    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // _INDEX_BYTES + 1))
    return parts.groupBy(shard).applyInArrow(mark, "anchor long, content long, ranges array<struct<low int, high int>>")


def _single_strings(parts: DataFrame, length: int) -> DataFrame:
    """Ranges of the segments of very frequent anchors: each string is counted by itself."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(*(batch[c].to_pylist() for c in ("anchor", "content", "bytes"))):
                starts = range(len(text) - length + 1)
                yield pa.record_batch({
                    "anchor": pa.array([anchor] * len(starts)), "content": pa.array([content] * len(starts)),
                    "at": pa.array(starts, pa.int32()),
                    "string": pa.array([hashlib.blake2b(text[s:s + length], digest_size=16).digest() for s in starts])})

    strings = stored(parts.mapInArrow(split, "anchor long, content long, at int, string binary"), "strings")
    repeated = strings.groupBy("string").count().where("count > 1").select("string")
    span = F.struct(F.col("at").alias("low"), (F.col("at") + length).alias("high"))
    return strings.join(repeated, "string").groupBy("anchor", "content").agg(F.collect_list(span).alias("ranges"))


def _without_ranges(texts: DataFrame) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, removed, spans = [], [], []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                text, kept, done, n_spans = text or b"", [], 0, 0
                for low, high in sorted((r["low"], r["high"]) for r in ranges or ()):
                    if low > done or not n_spans:
                        kept.append(text[done:low])
                        n_spans += 1
                    done = max(done, high)
                kept_texts.append(b"".join([*kept, text[done:]]))
                removed.append(len(text) - len(kept_texts[-1]))
                spans.append(n_spans)
            yield pa.record_batch({"doc_id": batch["doc_id"], "kept": pa.array(kept_texts, pa.binary()),
                                   "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    return texts.select("doc_id", "text", "ranges").mapInArrow(remove, "doc_id long, kept binary, n_removed long, n_spans long")


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns per row of ``documents`` (``doc_id``, ``text``, others ignored): ``doc_id``, ``kept`` (the
    remaining bytes), ``n_removed`` and ``n_spans``, the number of gaps.  Strings lie within one text, may
    overlap, and are judged on the input; all their occurrences go, the first one too.  A null text is
    empty.  Repeated rows are repeated texts.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
                             F.xxhash64("text").alias("body"), F.col("text").cast("binary").alias("text"))
    found = stored(_find_segments(texts.drop("doc_id"), length), "segments")
    may_repeat = possible_members(found.groupBy("anchor").count().where("count > 1").select("anchor"))
    found = found.where(may_repeat("anchor"))
    kinds = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "body", "start", "size")).alias("at")), "segment-kinds")
    mixed = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("at.size").alias("bytes"))
             .where("kinds > 1").select("anchor", (F.col("bytes") > _HOT_BYTES).alias("hot")))
    wanted = kinds.join(mixed, "anchor").select("at.*", "anchor", "content", "hot")
    parts = stored(_cut_texts(texts.drop("doc_id"), wanted.drop("hot")).dropDuplicates(["anchor", "content"])
                   .join(mixed, "anchor"), "segment-texts")
    whole = kinds.where("n > 1").select("anchor", "content", F.array(
        F.struct(F.lit(0).alias("low"), F.col("at.size").alias("high"))).alias("ranges"))
    ranges = (whole.unionByName(_indexed_ranges(parts.where("not hot").drop("hot"), length))
              .unionByName(_single_strings(parts.where("hot").drop("hot"), length)))
    marks = stored(found.join(ranges, ["anchor", "content"]).select("id", "body", F.explode("ranges").alias("r"), "start")
                   .groupBy("id", "body").agg(F.collect_set(F.struct(
                       (F.col("start") + F.col("r.low")).alias("low"), (F.col("start") + F.col("r.high")).alias("high")))
                       .alias("ranges")), "repeated-ranges")
    may_change = possible_members(marks.select("id", "body"))
    texts = texts.withColumn("changes", may_change("id", "body"))
    changed = texts.where("changes").join(marks, ["id", "body"], "left")
    same = texts.where("not changes").select(
        "doc_id", F.coalesce("text", F.lit(b"")).alias("kept"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"))
    return _without_ranges(changed).unionByName(same)
