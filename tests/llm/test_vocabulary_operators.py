"""Piece ids, source divergence and whitening, against the library or brute force on rows made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cellarlens.llm import divergence, whitening
from cellarlens.llm.divergence import audit_sources, shares
from cellarlens.llm.perfect_hash import PerfectHash, string_hashes
from cellarlens.llm.pieces import decode_pieces, encode_pieces
from cellarlens.llm.whitening import whiten

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_pieces_equal_the_library(spark):
    rng = random.Random(8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    parts = ["the", "The", " ", "  ", "\n", "\t", "▁", "ünder", "李伟", "😀", "\x00", "é", "　", "﻿", "123,4", "<s>", "</s>", "<0x41>", "\r\n", "️", "x" * 50]
    texts = ["", None, " ", "▁", "\n", "a" * 5000, "word " * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(0, "an id that is used twice", None, None), (None, "no id", None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, words string").repartition(3)
    model = SentencePieceProcessor(model_file=path)
    want = sorted((str(i), model.encode(t or ""), model.decode(model.encode(t or ""))) for i, t, *_ in rows)
    for sizes in ((), (500, 20)):
        got = decode_pieces(encode_pieces(documents, path, *sizes), path).collect()
        assert sorted((str(r.doc_id), r.ids, r.text) for r in got) == want
    assert encode_pieces(documents.limit(0), path).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot(spark):
    rng = random.Random(2)
    for n in (0, 1, 2, 63, 5000):
        keys = list({"".join(rng.choices("abcdeü", k=8)) for _ in range(n)})
        made = PerfectHash(keys)
        made = PerfectHash.restored(made.state(), made.keys)
        slots = made.slots(keys)
        assert sorted(slots) == list(range(len(keys))) and [made.keys[int(s)].as_py() for s in slots] == keys
        assert set(made.slots([k + "x" for k in keys])) <= {-1}
    words = ["", "a", "größer", "x" * 100]
    rows = spark.createDataFrame([(w,) for w in words], "w string").selectExpr("xxhash64(w) h").collect()
    assert string_hashes(words).view(np.int64).tolist() == [r.h for r in rows]


def test_shares_are_exact():
    rng = random.Random(1)
    for _ in range(200):
        total = rng.randint(1, 10**rng.randint(1, 14))
        counts = np.array([0, 1, total, rng.randint(0, total)])
        assert shares(counts, total, 7, 5).tolist() == [1 + 10**9 * (int(c) + 5) // (total + 35) for c in counts]


def plain_audit(rows, min_documents, top):
    """The audit by its definition, without any index."""
    found = [(lang or "", source or "", [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")])
             for text, lang, source in rows]
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, words in found:
        holders[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = []
    for lang, source in counts:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        def share(other):
            own = counts[lang, other]
            n = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 5) // (n + 5 * len(kept)) for t in kept}
        if source is None:
            continue
        p, whole = share(source), share(None)
        parts = {"pair": [(sum(abs(p[t] - q[t]) for t in kept), other) for at, other in counts if at == lang and other not in (None, source)
                          for q in [share(other)]],
                 "term": [(p[t] - whole[t], t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]}
        for part, values in parts.items():
            values.sort(key=lambda v: (-v[0], v[1].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(values) if part == "pair" or i < top]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"_SHARD": 8, "_BROADCAST": 100, "_RANGE": 7, "_TERMS_HELD": 20, "_SLOTS_HELD": 30}])
def test_audit_equals_its_definition(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(divergence, name, value)
    rng = random.Random(12)
    words = [*("Wörter", "İx", "it's", "A-b", "Ünder", "x1y", "\x00nul", "李伟"), *("".join(rng.choices("abcDE", k=2)) for _ in range(30))]
    rows = [(" ".join(rng.choices(words[rng.randrange(9):], k=rng.choice([0, 3, 30, 200]))), rng.choice(["en", "en", "de", None]),
             rng.choice(["a", "a", "a", "b", "ä", None])) for _ in range(150)]
    rows += [("once", "fr", "a"), (None, "fr", "b"), ("", "it", "a"), rows[0], rows[0]]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, n int").repartition(4)
    got = sorted(tuple(r) for r in audit_sources(documents, min_documents=10, top=6).collect())
    want = plain_audit(rows, 10, 6)
    assert got == want and {r[2] for r in want} == {"pair", "term"}
    assert audit_sources(documents.limit(0)).count() == 0


def test_whitening_equals_plain_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_BLOCK", 16)
    monkeypatch.setattr(whitening, "_BLOCKS_A_TASK", 2)
    rng = np.random.default_rng(3)
    data = np.floor(rng.normal(size=(300, 20)) * np.linspace(9, 300, 20)).astype(int)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), None) for i in range(200)]
    odd = [(2000, None, None), (2001, [None] * 20, None), (2002, [], None), (2003, [1, 2], None), (1, data[1].tolist(), "an id used twice")]
    schema = "vec_id long, v array<long>, whitened string"
    got = whiten(spark.createDataFrame(rows + odd, schema).repartition(5), "v", 3).collect()
    assert sorted(r.vec_id for r in got) == sorted([r[0] for r in rows] + [1])
    centred = data - data.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(data))
    want = centred @ axes[:, :-4:-1] / np.sqrt(values[:-4:-1])
    signs = np.sign(want[0] * next(r.whitened for r in got if r.vec_id == 0))
    for r in got:
        assert np.allclose(r.whitened * signs, want[r.vec_id if r.vec_id < 1000 else 0], atol=1e-9)
        assert r.n_distinct == 300 and r.sums == data.sum(0).tolist() and r.identity_error < 1e-9
        assert np.allclose(r.explained, values[:-4:-1] / values.sum())
    one = whiten(spark.createDataFrame(rows[-3:] + odd[:1], schema), "v").collect()
    assert len(one) == 3 and all(r.whitened == [] and r.n_distinct == 1 and r.identity_error is None for r in one)
    assert whiten(spark.createDataFrame([], schema), "v").count() == 0
    floats = spark.createDataFrame([(i, [float(i), 2.0 * i, float("nan") if i == 4 else 0.5]) for i in range(9)], "vec_id long, v array<float>")
    assert {len(r.whitened) for r in whiten(floats, "v").collect()} == {1}
