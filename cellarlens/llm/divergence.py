"""How far the sources of a language differ in their use of words.

The first pass counts in how many documents of a language each term occurs and keeps the frequent ones.  They are
put into sharded perfect hashes, which are broadcast a bounded number at a time; the second pass looks the terms of
all documents up there and counts them in one dense array for each group of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.perfect_hash import PerfectHash, string_hashes
from cellarlens.sources.tables import stored

#: Shares are in parts of this number.
UNIT = 1_000_000_000
#: Terms of a shard, on average.
_SHARD = 1 << 16
#: Bytes of terms that are broadcast at once; more terms take more passes.
_BROADCAST = 1 << 26
#: Counters that a task holds before it hands them on: terms in the first pass, slots in the second.
_TERMS_HELD = 1 << 19
_SLOTS_HELD = 1 << 23
#: Terms whose counts are compared in one step.
_RANGE = 4096

#: ASCII letters in lower case and bytes of other characters stay, all else becomes a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: pa.Scalar) -> list[bytes]:
    """The terms of a text: runs of letters A-Z, in lower case, and of characters outside ASCII."""
    return text.as_py().encode().translate(_TERM_BYTES).split()


def _strings(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())


def document_frequencies(documents: DataFrame) -> DataFrame:
    """In how many documents of its language each term occurs: ``lang``, ``term``, ``documents``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for lang, counter in counts.items():
                yield pa.record_batch([pa.repeat(lang, len(counter)), _strings(list(counter)),
                                       pa.array(counter.values(), pa.int64())], names=["lang", "term", "documents"])
        counts = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts[lang].update(set(terms(text)))
                if len(counts[lang]) > _TERMS_HELD:
                    yield from rows()
                    counts.clear()
        yield from rows()

    return (documents.select("lang", "text").mapInArrow(counted, "lang string, term string, documents long")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents")))


def _shards(vocabulary: DataFrame) -> DataFrame:
    """The perfect hashes of a table of distinct ``lang`` and ``term``: ``lang``, ``part``, ``parts``, ``first``, ``keys``, ``hash``.

    ``keys`` are a shard's terms by slot, ``hash`` is what finds a slot, and ``first`` is the number of the shard's
    first slot in its language.
    """
    def build(group: pa.Table) -> pa.Table:
        made = PerfectHash(group["term"].to_pylist())
        keys = pa.ListArray.from_arrays(pa.array([0, len(made)], pa.int32()), made.keys)
        return pa.table([*(group[c].slice(0, 1) for c in ("lang", "part", "parts")), keys, pa.array([made.state()])],
                        names=["lang", "part", "parts", "keys", "hash"])

    parts = vocabulary.groupBy("lang").agg(F.ceil(F.count("*") / _SHARD).cast("long").alias("parts"))
    built = stored(vocabulary.join(parts, "lang").withColumn("part", F.pmod(F.shiftright(F.xxhash64("term"), 32), "parts"))
                   .repartition("lang", "part").groupBy("lang", "part").applyInArrow(build, "lang string, part long, parts long, keys array<string>, hash binary"), "shards")
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = built.select("lang", "part", F.size("keys").alias("size"))
    firsts = sizes.select("lang", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long").alias("first"))
    return stored(built.join(firsts, ["lang", "part"]), "shards")


class Vocabulary:
    """The slots of the terms of some shards, numbered from 0 within each language."""

    def __init__(self, shards: pa.Table):
        self._shards, self.sizes, self.parts, numbers = defaultdict(dict), defaultdict(int), {}, defaultdict(list)
        for lang, part, parts, first, keys, state in zip(*(shards[c] for c in ("lang", "part", "parts", "first", "keys", "hash"))):
            lang, size = lang.as_py(), len(keys.values)
            self._shards[lang][part.as_py()] = PerfectHash.restored(state.as_py(), keys.values), self.sizes[lang]
            self.sizes[lang] += size
            self.parts[lang] = parts.as_py()
            numbers[lang].append(np.arange(size) + first.as_py())
        #: Number of each slot among all terms of its language.
        self.numbers = {lang: np.concatenate(parts) for lang, parts in numbers.items()}

    def slots(self, lang: str, words: list[str]) -> np.ndarray:
        """Slot of each word, -1 for other words than the terms."""
        hashes = string_hashes(words)
        part = (hashes.view(np.int64) >> 32) % self.parts[lang]
        out = np.full(len(words), -1, np.int64)
        for number, (shard, start) in self._shards[lang].items():
            at = np.flatnonzero(part == number)
            found = shard.slots([words[i] for i in at], hashes[at])
            out[at] = np.where(found < 0, -1, found + start)
        return out


def _counts(documents: DataFrame, shards: DataFrame) -> DataFrame:
    """Occurrences of every kept term in every group: ``lang``, ``source``, ``slot``, ``n`` (above 0)."""
    # One small row for each shard; each round takes as many as may be broadcast together.
    weight = F.aggregate("keys", F.lit(0).cast("long"), lambda total, key: total + F.octet_length(key) + 8)
    rounds, used = [[]], 0
    for row in shards.select("lang", "part", weight.alias("bytes")).orderBy("lang", "part").collect():
        if used and used + row["bytes"] > _BROADCAST:
            rounds.append([])
            used = 0
        rounds[-1].append((row["lang"], row["part"]))
        used += row["bytes"]
    out = None
    for names in rounds:
        chosen = documents.sparkSession.createDataFrame(names, "lang string, part long")
        found = _count_terms(documents, Vocabulary(shards.join(F.broadcast(chosen), ["lang", "part"]).toArrow()))
        out = found if out is None else out.unionByName(found)
    return out.groupBy("lang", "source", "slot").agg(F.sum("n").alias("n"))


def _count_terms(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        dense: dict[tuple[str, str], np.ndarray] = {}

        def rows():
            for (lang, source), slots in dense.items():
                at = np.flatnonzero(slots)
                yield pa.record_batch([pa.repeat(lang, len(at)), pa.repeat(source, len(at)),
                                       pa.array(vocabulary.numbers[lang][at]), pa.array(slots[at])], names=["lang", "source", "slot", "n"])

        for batch in batches:
            # Every distinct term of a language is looked up once, and its slot then counted wherever it occurs.
            numbers = {lang: defaultdict(count().__next__) for lang in vocabulary.parts}
            found = defaultdict(list)
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                if lang in numbers:
                    words = terms(text)
                    found[lang, source].append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)))
            slot_of = {lang: vocabulary.slots(lang, _strings(list(words)).to_pylist()) for lang, words in numbers.items()}
            for group, words in found.items():
                size = vocabulary.sizes[group[0]]
                if group not in dense:
                    if dense and size + sum(map(len, dense.values())) > _SLOTS_HELD:
                        yield from rows()
                        dense.clear()
                    dense[group] = np.zeros(size, np.int64)
                slots = slot_of[group[0]][np.concatenate(words)]
                np.add.at(dense[group], slots[slots >= 0], 1)
        yield from rows()

    return documents.mapInArrow(counted, "lang string, source string, slot long, n long")


def shares(counts: np.ndarray, total: int, terms: int, smoothing: int) -> np.ndarray:
    """1 + floor(UNIT * (count + smoothing) / (total + smoothing * terms)), in exact 64-bit arithmetic."""
    whole, rest = np.zeros(len(counts), np.int64), counts + smoothing
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total + smoothing * terms)
        whole = whole * 1000 + step
    return whole + 1


def audit_sources(documents: DataFrame, min_documents: int = 30, top: int = 50, smoothing: int = 5) -> DataFrame:
    """Compare the word use of the sources of each language, and name the terms that set a source apart.

    ``documents`` needs ``text``, ``lang`` and ``source``; null counts as empty text, and other columns are left out.
    A language keeps the terms that occur in at least ``min_documents`` of its documents.  A term's share in a
    group is its smoothed part of the kept terms there, in billionths.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``: in part ``pair``, the summed difference of the shares to each other source of the
    language; in part ``term``, the ``top`` terms whose share exceeds that in the whole language the most.
    Groups without terms are compared like all others; an empty table gives no rows.
    """
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary = document_frequencies(documents).where(F.col("documents") >= min_documents).select("lang", "term")
    shards = _shards(vocabulary)
    counts = stored(_counts(documents, shards), "term-counts")
    sizes = shards.groupBy("lang").agg(F.sum(F.size("keys")).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
              .withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / _RANGE)))))

    def compare(group: pa.Table, counted: pa.Table) -> pa.Table:
        group = group.sort_by("source")
        source, total, size = group["source"].to_pylist(), group["total"].to_pylist(), group["terms"][0].as_py()
        first = group["range"][0].as_py() * _RANGE
        number = {name: i for i, name in enumerate(source)}
        dense = np.zeros((len(source), min(_RANGE, size - first)), np.int64)
        dense[[number[s] for s in counted["source"].to_pylist()], counted["slot"].to_numpy() - first] = counted["n"].to_numpy()
        share = np.array([shares(row, n, size, smoothing) for row, n in zip(dense, total)]).reshape(dense.shape)
        excess = np.where(dense > 0, share - shares(dense.sum(0), sum(total), size, smoothing), 0)
        rows = []
        for i, name in enumerate(source):
            apart = np.abs(share - share[i]).sum(1).tolist()
            rows += [(name, other, None, value) for other, value in zip(source, apart) if other != name]
            # With all terms that tie for the last place: their names decide, and they aren't known here.
            least = max(1, np.partition(excess[i], -top)[-top]) if top < excess.shape[1] else 1
            at = np.flatnonzero(excess[i] >= least)
            rows += [(name, None, slot + first, value) for slot, value in zip(at.tolist(), excess[i][at].tolist())]
        columns = list(zip(*rows)) or [()] * 4
        types = pa.string(), pa.string(), pa.int64(), pa.int64()
        return pa.table([pa.repeat(group["lang"][0].as_py(), len(rows)), *map(pa.array, columns, types)],
                        names=["lang", "source", "other", "slot", "value"])

    in_range = counts.withColumn("range", F.floor(F.col("slot") / _RANGE))
    compared = stored(groups.groupBy("lang", "range").cogroup(in_range.groupBy("lang", "range")).applyInArrow(
        compare, "lang string, source string, other string, slot long, value long"), "compared")
    names = shards.select("lang", "first", F.posexplode("keys").alias("at", "item")).withColumn("slot", F.col("first") + F.col("at"))
    pairs = (compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item"))
             .agg(F.sum("value").alias("value")))
    top_terms = compared.where("other is null").join(names.select("lang", "slot", "item"), ["lang", "slot"])
    return _ranked(pairs, "pair").unionByName(_ranked(top_terms, "term").where(F.col("rank") <= top))


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order: list[Column] = [F.desc("value"), F.asc("item")]
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                       F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)).alias("rank"))
