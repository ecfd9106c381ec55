"""Operators on whole texts, against brute-force versions on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from importlib import resources
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cellarlens.llm import repeats, similar
from cellarlens.llm.fingerprints import compare_edits, fingerprint, likeness
from cellarlens.llm.licences import LicenceFinder, scan_licences
from cellarlens.llm.quality import score_quality, train_quality_model
from cellarlens.llm.repeats import RunLengthIndex, remove_repeats
from cellarlens.llm.similar import similar_documents
from cellarlens.llm.surrogates import Surrogates, replace_entities
from cellarlens.llm.token_scan import document_token_counts
from cellarlens.llm.tokens import Encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up rows: copies, near copies, shared passages, repeated ids, nulls, empty and long texts."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 70)
    out = [base, base, base.upper(), "", None, " \t\n", "one two", "one two", "One TWO", "x " * 400, prose(rng, 6000)]
    for edits in (1, 2, 3, 4, 9, 30):
        words = base.split(" ")
        for _ in range(edits):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [f"{prose(rng, 40)}\n{passage}\n{prose(rng, 30)}" for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(out)]
    return rows + [(3, "an id that is used twice"), (None, base), (None, None), rows[0], rows[-1]]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], DOCUMENTS).repartition(3)


def test_run_length_index_gives_longest_matches():
    rng = np.random.default_rng(0)
    for k in range(60):
        parts = [bytes(rng.integers(0, 3, rng.integers(0, 30)).astype(np.uint8)) for _ in range(rng.integers(1, 5))]
        parts += [parts[0] * 2] * (k % 2)
        index = RunLengthIndex(parts)
        longest = index.matching_statistics()
        for i, part in enumerate(parts):
            for at in range(len(part)):
                n = 0
                while at + n < len(part) and sum(p[s:s + n + 1] == part[at:at + n + 1]
                                                 for p in parts for s in range(len(p) - n)) > 1:
                    n += 1
                assert longest[index.starts[i] + at] == n


def without_repeats(rows, length):
    rows = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + length] for _, t in rows for s in range(len(t) - length + 1))
    out = []
    for i, text in rows:
        cut = np.zeros(len(text), bool)
        for s in range(len(text) - length + 1):
            if seen[text[s:s + length]] > 1:
                cut[s:s + length] = True
        spans = int((np.diff(np.append(0, cut.astype(int))) == 1).sum())
        out.append((str(i), bytes(np.frombuffer(text, np.uint8)[~cut]), int(cut.sum()), spans))
    return sorted(out)


@pytest.mark.parametrize("hot", [False, True])
def test_repeats_are_those_of_brute_force(spark, texts, monkeypatch, hot):
    if hot:
        monkeypatch.setattr(repeats, "_HOT_BYTES", 0)
    got = remove_repeats(frame(spark, texts)).collect()
    assert sorted((str(r.doc_id), bytes(r.kept), r.n_removed, r.n_spans) for r in got) == without_repeats(texts, 200)


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_are_those_of_brute_force(spark, texts):
    sets = [(i, shingles(t)) for i, t in texts]
    root = {i: i for i, _ in sets if i is not None}

    def find(i):
        return i if root[i] == i else find(root[i])

    for (i, a), (j, b) in combinations(sets, 2):
        if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    want = sorted((str(i), len(s), str(None if i is None else find(i))) for i, s in sets)
    got = similar_documents(frame(spark, texts)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == want
    assert len({r.component_id for r in got}) > 10


def test_similar_documents_meet_across_the_parts_of_a_frequent_shingle(spark, monkeypatch):
    monkeypatch.setattr(similar, "_HOT", 1)
    rng = random.Random(8)
    rows = []
    for i in range(0, 60, 2):
        text = prose(rng, 100)
        rows += [(i, text), (i + 1, text + " changed")]
    got = {r.doc_id: r.component_id for r in similar_documents(frame(spark, rows)).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_edits_follow_the_order_of_ids(spark, texts):
    rows = sorted(texts, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or ""))
    want = []
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        want.append((str(i), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    for per_slice in (4, 1000):
        got = compare_edits(frame(spark, texts), per_slice).collect()
        assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(want)
        assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_fingerprints_survive_shifts():
    rng = random.Random(1)
    text = prose(rng, 900).encode()
    moved = b"some words before " + text[:2000] + b"inserted" + text[2000:]
    assert likeness(fingerprint(text), fingerprint(moved)) > 0.9
    assert likeness(fingerprint(text), fingerprint(prose(rng, 900).encode())) < 0.05
    assert likeness({}, {}) == 1 and likeness({}, fingerprint(text)) == 0


def test_surrogates_keep_type_distinctness_and_references(spark):
    # Invented people and numbers.
    people = [f"user.{i}@mail.example.com" for i in range(300)]
    text = " and ".join([*people, people[0], "call +1 (333) 555-8558", "from 10.2.3.4", "card 4111 1111 1111 1111",
                         'token = "e5de84fc76ed6ce181ad7698714a9180bc7068e3"', "Mrs. Anna Petrova", "Frau Müller"])
    rows = frame(spark, [(1, text), (2, f"again {people[7]}"), (3, None), (4, "nothing here"), (5, "")])
    got = {r.doc_id: r for r in replace_entities(rows, "k").collect()}
    new = re.findall(r"\S+@\S+\.com", got[1].text)
    assert len(set(new)) == 300 and new[0] == new[300] and not set(new) & set(people)
    assert new[7] in got[2].text
    assert re.search(r"call \+\d \(\d{3}\) \d{3}-\d{4} and", got[1].text)
    for leaked in ("555-8558", "10.2.3.4", "4111 1111", "e5de84fc", "Anna", "Petrova", "Müller"):
        assert leaked not in got[1].text
    assert re.search(r"Mrs\. [A-Z][a-z]*a [A-Z][a-z]*a\b", got[1].text)
    assert got[1].entities[-6:] == ["phone", "ip", "card", "secret", "person", "person"]
    assert (got[3].text, got[4].text, got[5].text) == (None, "nothing here", "")


@pytest.mark.parametrize("text, hidden", [
    # Invented people and numbers.
    ("Mrs. Anna Petrova called. Petrova said that Anna's sister is well.", ["Anna", "Petrova"]),
    ("Dr Anna Petrova and Prof. Dr. J. R. Smith", ["Anna", "Petrova", "Smith"]),
    ("Mr O'Brien: O'Brien", ["O'Brien"]),
    ("Mr 李伟, 李伟", ["李", "伟"]), ("Mr. राम", ["राम"]),
    ("call +33 6 12 34 56 78 now", ["12 34 56 78"]), ("call +49 30 1234567 now", ["1234567"]),
    ("My name is Anna Petrova.", ["Anna", "Petrova"]), ("je m'appelle Jeanne", ["Jeanne"]),
    ("password: hunter2", ["hunter2"]), ("from 2001:db8:85a3::8a2e:370:7334 today", ["8a2e", "7334"]),
    ("ghp_abcdefghijklmnopqrstuvwxyz0123456789", ["abcdefgh", "456789"]),
    ("eyJhbGciOiJI.eyJzdWIiOiIx.SflKxwRJSM", ["hbGciOiJI", "zdWIiOiIx", "SflKxwRJSM"]),
    ("-----BEGIN RSA PRIVATE KEY-----\nMIIEpAIBAAKCAQEA\nx7Fq\n-----END RSA PRIVATE KEY-----", ["MIIEpAIBAAKCAQEA", "x7Fq"]),
    ("call 555-123-4567 now", ["123-4567"]), ("call 06 12 34 56 78 now", ["12 34 56 78"]), ("call 030 1234567 now", ["1234567"])])
def test_names_and_numbers_leave_no_trace(text, hidden):
    new, kinds = Surrogates("k").replace(text)
    assert kinds and not [part for part in hidden if part in new]
    words, replaced = re.findall(r"[^\W_]+", text), re.findall(r"[^\W_]+", new)
    assert len(words) == len(replaced) and len(set(zip(words, replaced))) == len(set(words))


@pytest.mark.parametrize("text", [
    "100 200 300", "2019 2020 2021", "ISBN 9783161484100", "at 1700000000000 ms", "order 4111111111111112",
    "version 1.2.3.4", "v1.2.3.4", "at 12:34:56", "std::vector", "password: required"])
def test_other_numbers_and_words_stay(text):
    assert Surrogates("k").replace(text) == (text, [])


def test_months_stay_beside_people_of_that_name():
    new, _ = Surrogates("k").replace("Mr. May came in May 2020. May left.")
    assert new.count("May") == 1 and "in May 2020" in new


def test_ordinary_words_after_a_title_stay():
    assert Surrogates("k").replace("Lord of the rings, Dr who") == ("Lord of the rings, Dr who", [])


def test_permutation_has_no_collisions():
    surrogates = Surrogates("k")
    assert len({surrogates.permute("x", f"{i:04d}") for i in range(10_000)}) == 10_000


def test_quality_model_tells_unseen_documents_apart(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) if i % 3 else prose(rng, 40).upper().replace(" ", "!! ")) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(None, 1), (5, None), (0, 0)],
                                   "doc_id long, quality int")
    documents = frame(spark, [*rows, (900, None), (901, "")])
    scored = score_quality(documents, train_quality_model(documents, labels)).collect()
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scored if 160 <= r.doc_id < 240)
    assert len(scored) == 242 and all(0 <= r.score <= 1 for r in scored)
    unlabelled = score_quality(documents, train_quality_model(documents, labels.limit(0))).collect()
    assert {r.score for r in unlabelled} == {0.5}


def test_encoder_gives_the_tokenizers_ids(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    odd = ["  two  spaces ", "a\n b", "tab\t x  y", "it's we'll 's", "½ ² 12 Ⅷ", "<|endoftext|> x", "a <|endoftext|><|endoftext|>\n b", "\n", " ", "é é 漢字 🙂"]
    encoder = Encoder(path)
    for text in [*odd, *(t or "" for _, t in texts)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode_plain(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("width", [2, 4])
def test_token_scan_counts_across_blocks(spark, tmp_path, width):
    rng, want = np.random.default_rng(3), []
    for k, (lengths, complete) in enumerate([([5, 0, 40, 1], True), ([0], True), ([33, 7], False), ([], True)]):
        ids, start = [], 0
        for n, size in enumerate(lengths):
            is_complete = complete or n < len(lengths) - 1
            ids += [*rng.integers(0, 9, size), *[9] * is_complete]
            want.append((f"f{k}", n, start, size, is_complete))
            start = len(ids)
        (tmp_path / f"odd name %20 #f{k}").write_bytes(np.array(ids, f"<u{width}").tobytes())
    got = document_token_counts(spark, str(tmp_path), 9, width, block=8).collect()
    assert sorted((r.file[-2:], r.document, r.start, r.n_tokens, r.complete) for r in got) == want
    (tmp_path / "none").mkdir()
    assert document_token_counts(spark, str(tmp_path / "none"), 9, width).count() == 0


def test_licences_come_from_notices_or_directories_above(spark):
    rows = [("a/LICENSE", "The MIT License (MIT)\n\nCopyright"), ("a/b/c/x.py", "code"), ("a/b/LICENSE.txt", "no notice"),
            ("a/y.py", "text\nLicensed under the Apache License, Version 2.0.\nmore"), ("ab/z.py", None), (None, "x"),
            ("COPYING", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"), ("a/w", "to licence or not to licence, we ask")]
    got = {r.path: (r.licence, r.inherited_from) for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/LICENSE"] == ("MIT", None) and got["a/y.py"] == ("Apache-2.0", None)
    assert got["a/b/c/x.py"] == got["a/b/LICENSE.txt"] == got["a/w"] == ("MIT", "a")
    assert got["COPYING"] == ("GPL-3.0", None) and got["ab/z.py"] == ("GPL-3.0", "")
    assert got[None] == (None, None) and len(got) == len(rows)


def test_licences_of_whole_texts_headers_and_notices_in_longer_lines():
    finder = LicenceFinder()
    for file in (resources.files("cellarlens.llm") / "licence_texts").iterdir():
        text = file.read_text("utf-8")
        assert finder.find(text, 0.7)[0] == file.name.removesuffix(".txt")
        assert finder.find("\n".join(f" * {line}" for line in text.split("\n")), 0.7)[0] == file.name.removesuffix(".txt")
    header = ("# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General\n"
              "# Public License as published by the Free Software Foundation, either\n# version {} of the License, or later.")
    for text, licence in [(header.format("", 2), "GPL-2.0"), (header.format("", 3), "GPL-3.0"), (header.format("Lesser ", 3), "LGPL-3.0"),
                          ("// SPDX-License-Identifier: MIT", "MIT"), ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
                          ("Copyright 2020 Example. This project is released under the MIT License, see the file LICENSE", "MIT")]:
        assert finder.find(text, 0.7)[0] == licence
    for text, licence in [
            ("This is previously licensed under the MIT License and is now licensed under the Apache License", "Apache-2.0"),
            ("Licensed under either of Apache License, Version 2.0 or MIT license at your option", "Apache-2.0 OR MIT"),
            ("License: GPL-3.0-or-later", "GPL-3.0-or-later"), ('  "license": "MIT",', "MIT"), ("Eclipse Public License - v 2.0", "EPL-2.0")]:
        assert finder.find(text, 0.7)[0] == licence
    for text in ["This is not released under the MIT License", "Licensed under the Apache License, Version 1.1", "License: see below"]:
        assert finder.find(text, 0.7) is None
    assert finder.find("Released under the Foo License, not under a licence of the domain", 0.7) is None


def test_empty_tables(spark):
    none = frame(spark, [(1, "x")]).limit(0)
    assert remove_repeats(none).count() == similar_documents(none).count() == compare_edits(none).count() == 0
    assert replace_entities(none, "k").count() == 0


def test_text_columns_may_be_sliced():
    from cellarlens.llm.words import shingle_sets, text_slices
    column = pa.array(["a b c d e", None, "", "f g h i j k"]).slice(1)
    sets = [s for _, _, data, offsets in text_slices(column, 1) for s in shingle_sets(data, offsets)]
    assert [len(s) for s in sets] == [0, 0, 2]
