"""Mixing, packing, embeddings and components, against brute force or the laws they must keep."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarlens.llm import components
from cellarlens.llm.components import connected_components
from cellarlens.llm.mixture import mix_sources
from cellarlens.llm.neighbours import near_duplicates
from cellarlens.llm.packing import best_fit, pack_sequences, tokenized_pieces
from cellarlens.llm.similar import similar_documents
from cellarlens.sources.tables import stored


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sizes = {"a": 900, "b": 90, "c": 300, "ä": 500, None: 40}
    rows = [(k * 10_000 + i, "w " * rng.choice([0, 1, 5, 30, 200]), s, "clash") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    documents = spark.createDataFrame([*rows, (None, None, "a", "clash")], "doc_id long, text string, source string, size string")
    got = mix_sources(documents).collect()
    again = mix_sources(documents.repartition(7)).collect()
    assert len(got) == len(rows) + 1 and {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in again}
    own, targets, taken = {}, {}, defaultdict(int)
    for r in got:
        own[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2
    want, free = {}, dict(zip(["a", "b", "c", "ä", None], [5, 2, 1, 5, 2]))
    left = 1.5 * sum(own.values())
    while free:
        level = left / sum(free.values())
        full = [s for s in free if 2 * own[s] <= free[s] * level]
        for s in full or list(free):
            want[s] = 2 * own[s] if full else free[s] * level
            left -= want[s]
            del free[s]
    for s in own:
        assert abs(targets[s] - want[s]) < 1e-6 * want[s] and abs(taken[s] - targets[s]) <= 200
    assert mix_sources(documents.limit(0)).count() == 0


def test_mix_is_the_pareto_sample(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 40, 300])), rng.choice("abbb")) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    code = F.xxhash64("doc_id", "text", F.lit(17))
    chances = {r.doc_id: ((r.code % 2**64 >> 12) + 0.5) / 2**52 for r in documents.select("doc_id", code.alias("code")).collect()}
    by_source = defaultdict(list)
    for r in mix_sources(documents).collect():
        by_source[r.source].append(r)
    for own in by_source.values():
        rate = own[0].target / own[0].source_size
        odds = {r.doc_id: chances[r.doc_id] / (1 - chances[r.doc_id]) / np.log2(r.size + 2) for r in own}
        rest, taken = own[0].target - int(rate + 1e-12) * own[0].source_size, 0
        for r in sorted(own, key=lambda r: odds[r.doc_id]):
            extra = taken + r.size / 2 <= rest
            taken += r.size
            assert r.copies == int(rate + 1e-12) + extra


def test_best_fit_fills_bins():
    sizes = np.array([6, 5, 5, 4, 3, 3, 2, 2])
    bins, offsets = best_fit(sizes, 10)
    assert len(set(bins)) == 3
    for b in set(bins):
        at = sorted(zip(offsets[bins == b], sizes[bins == b]))
        assert [o for o, _ in at] == [0, *np.cumsum([s for _, s in at])[:-1]]


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {i: " ".join(rng.choices(["some", "words", "tokenised", "ünder"], k=rng.choice([0, 3, 90, 500, 700, 2600]))) for i in range(300)}
    texts[300] = None
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(20)
    rows = pack_sequences(tokenized_pieces(documents, path)).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in own]).tolist()
        assert [r.offset for r in own] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 1024 + 2
    assert pack_sequences(tokenized_pieces(documents.limit(0), path)).count() == 0


def test_packing_places_all_where_most_sequences_stay_open(spark):
    """Pieces of over half a sequence can't share one; the few small ones still find room beside them."""
    lengths = [33 + i % 8 for i in range(1500)] + [10] * 9
    columns = "doc_id long, piece int, length long, offset string"
    pieces = spark.createDataFrame([(None if i % 7 == 0 else i // 2, 0, n, "x") for i, n in enumerate(lengths)], columns)
    rows = pack_sequences(pieces.repartition(20), length=64, task_rows=100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(sequences) == 1500
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)]).tolist()
        assert [at for at, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_near_duplicates_find_brute_force_links(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 32))
    vectors = [centres[k % 60] + rng.normal(size=32) * rng.choice([0.02, 0.1, 0.2]) for k in range(400)]
    rows = [(i, i % 2, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(500, 0, rows[0][2]), (501, 0, None), (502, 0, [0.0] * 32), (503, 0, [float("nan")] * 32), (504, None, rows[0][2]),
             (505, 0, [None] * 32), (506, 0, []), (507, 0, [1.0, 2.0]), (508, 0, [float("inf")] + [1.0] * 31), (500, 0, rows[0][2])]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    good = [r for r in rows if r[1] is not None and r[2] and len(r[2]) == 32 and None not in r[2] and np.isfinite(r[2]).all() and any(r[2])]
    units = np.array([r[2] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[1] for r in good])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    links = defaultdict(list)
    for r in got:
        links[r.vec_id].append(r.n_links)
    found = sum(r.n_links for r in got)
    assert 0.9 * linked.sum() <= found <= linked.sum() and len(got) == len(rows)
    assert all(max(links[r[0]]) <= n for r, n in zip(good, linked.sum(1)))
    assert all(links[i] == [0] for i in range(501, 509))
    assert {r.component_id for r in got if r.vec_id == 500} == {r.component_id for r in got if r.vec_id == 0}
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in got)


def test_near_duplicates_with_a_common_direction_are_found(spark):
    rng = np.random.default_rng(9)
    common = rng.normal(size=64) * 2
    centres = common + rng.normal(size=(1500, 64))
    vectors = np.concatenate([centres, centres + rng.normal(size=centres.shape) * 0.8])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.93
    np.fill_diagonal(linked, False)
    assert linked.sum() > 300 and (units @ units.T).mean() > 0.7
    rows = [(i, 0, v.tolist()) for i, v in enumerate(vectors)]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert 0.9 * linked.sum() <= sum(r.n_links for r in got) <= linked.sum()


def test_components_of_a_long_path(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = [*zip(ids[:120], ids[1:121]), *zip(ids[121:], ids[122:]), (ids[0], ids[0])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: min(part) for part in (ids[:121], ids[121:]) for i in part}


def test_components_and_groups_send_no_growing_table_through_the_driver(spark, monkeypatch):
    plans = []

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(components, "stored", watched)
    links = connected_components(spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "a long, b long"))
    assert {r.node: r.component for r in links.collect()} == {1: 1, 2: 1, 3: 1, 4: 1}
    monkeypatch.undo()
    texts = [(1, "a b c d e f"), (2, "a b c d e f"), (3, "one two three four five six")]
    groups = similar_documents(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1, 3: 3}
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 2 and not [plan for plan in plans if "Broadcast" in plan]
