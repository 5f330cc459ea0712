"""Document operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from millwright.llm import language, licences, lines, packing, quality, shingles, tokens
from millwright.llm.common import in_slices

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SCHEMA = "doc_id long, text string, score string, lang string"

# Made up for the tests: repeated ids and rows, NULLs, blanks, odd characters, a long text.
ODD = [(1, None, "x", "en"), (2, "", None, None), (None, "no id\nhere", "x", "en"), (3, " \n\n ", "x", None),
       (4, "same row", "x", "en"), (4, "same row", "x", "en"), (5, "don't DON'T  I'LL\t été,É 日本語 12a3!'s\r\n\n x", "", "fr"),
       (6, "word " * 30_000, "x", "en"), (7, "a<|endoftext|>b c d\n", "x", "en")]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(odd, name):
    path = os.path.join(TOKENIZERS, name)
    library = Tokenizer.from_file(path)
    encoded = tokens.encode_documents(odd, path)
    want = sorted(((i is None, i or 0), library.encode(t or "", add_special_tokens=False).ids) for i, t, _, _ in ODD)
    rows = encoded.collect()
    assert sorted(((r.doc_id is None, r.doc_id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    if name.startswith("byte"):
        texts = [r.text for r in tokens.decode_documents(encoded, path).collect()]
        assert sorted(texts) == sorted(t or "" for _, t, _, _ in ODD)


def test_packing(odd):
    packed = packing.pack(packing.token_pieces(odd, os.path.join(TOKENIZERS, "word_bpe_49k.json"), capacity=64), 64).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
    for _, group in itertools.groupby(sorted(packed, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for row in group:
            assert row.offset == at
            at += row.length
        assert at <= 64


def test_packing_exchanges_between_groups(spark):
    random.seed(4)
    lengths = [random.randint(1, 40) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack(pieces, 100, per_group=500).collect()
    assert sorted(r.doc_id for r in packed) == list(range(3000))
    assert len({r.sequence_id for r in packed}) <= -(-sum(lengths) // 100) + 1


def test_lower_bound_counts_large_pieces():
    assert packing.lower_bound(np.array([60] * 7), 100) == 7
    assert packing.lower_bound(np.array([50] * 7), 100) == 3.5


def test_shared_lines(spark, odd):
    rows = [(i, f"own {i}\n Shared LINE \nown {i}\n\n", None, None) for i in range(3)]
    docs = odd.unionByName(spark.createDataFrame(rows, SCHEMA)).withColumnRenamed("score", "n_lines")
    got = {(r.doc_id, r.text): (r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs, min_documents=3).collect()}
    assert got[0, "own 0\nown 0\n\n"] == (5, 1)
    assert got[1, ""] == (1, 0) and got[3, " \n\n "] == (3, 0) and got[4, "same row"] == (1, 0)
    assert got[None, "no id\nhere"] == (2, 0)


def linked_sets(texts):
    """Every text's set of five-word shingles and the smallest id it is linked with, by comparing all pairs."""
    def grams(text):
        found = text.lower().split()
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}

    sets = {i: grams(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low, before = {i: i for i in sets}, None
    while before != low:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return sets, low


def test_near_duplicates_equal_brute_force(spark, odd):
    random.seed(5)
    words = [f"w{i}" for i in range(400)]
    base = [random.choice(words) for _ in range(80)]
    texts = [" ".join(base)]
    for _ in range(30):  # edited copies, closer to the first text than to each other
        copy = list(base)
        copy[random.randrange(80)] = "changed"
        copy[random.randrange(80)] = f"edit{random.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(random.choice(words) for _ in range(random.randint(1, 60))) for _ in range(60)] + texts[:3]
    rows = [(100 + i, t, None, None) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in shingles.near_duplicates(odd.unionByName(spark.createDataFrame(rows, SCHEMA))).collect()}

    sets, low = linked_sets({i: t for i, t, _, _ in rows})
    assert {i: got[i].component_id for i in sets} == low
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert got[1].n_shingles == 0 and got[3].component_id == 3 and got[4].component_id == 4


def test_edited_copies_around_the_threshold(spark):
    """Copies of one text, many of them too different to link, some of which share their edits."""
    random.seed(8)
    texts = {}
    for group in range(3):
        base = [f"g{group}w{i}" for i in range(90 + 20 * group)]
        for _ in range(90):
            copy = list(base)
            for place in random.sample(range(len(base)), random.randint(1, 6)):
                copy[place] = f"edit{random.randrange(3)}"
            texts[len(texts)] = " ".join(copy[random.randint(0, 8):])
    sets, low = linked_sets(texts)
    assert 10 < len(set(low.values())) < len(texts) - 10
    got = shingles.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == low


def test_documents_of_common_passages(spark, monkeypatch):
    """Most share passages without being similar; their pairs are found in many small steps and blocks."""
    monkeypatch.setattr(shingles, "_PAIRS_AT_ONCE", 150)
    monkeypatch.setattr(shingles, "_BLOCK", 7)
    random.seed(9)
    passages = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(9)]
    texts = {i: " ".join([*random.sample(passages, 4), f"end{i}"]) for i in range(150)}
    sets, low = linked_sets(texts)
    assert 10 < len(set(low.values())) < len(texts) - 10
    got = shingles.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == low


def test_pairs_of_a_frequent_shingle_are_dealt_out():
    count = 2500
    sets = np.zeros(count, shingles._SET)
    sets["set"] = sets["group"] = np.arange(count)
    sets["size"], sets["rest"] = 100, 50
    bucket = shingles._dealt(np.full(count, 5, np.uint64), np.arange(count), np.zeros(count, np.uint32), sets, 1)
    found = list(shingles._candidates(75)(iter([shingles.record_batch(shingles._BUCKETS, *bucket)])))
    assert sum(batch.num_rows for batch in found) < 10
    blocks = [batch.select(["common", "one", "other"]) for batch in found if batch.column("one").null_count == 0]
    pairs = [pa.Table.from_batches([*shingles._between_blocks(75)([block])]) for block in blocks]
    assert max(p.num_rows for p in pairs) <= shingles._BLOCK ** 2
    assert sum(p.num_rows for p in pairs) == count * (count - 1) // 2
    assert {n for p in pairs for n in p.column("shared").unique().to_pylist()} == {1}


def test_language(spark, odd):
    rows = [(i, t, None, la) for i, (t, la) in enumerate([("the thing and that other thing", "en"), ("der die und das", "de")] * 5)]
    model = language.fit(spark.createDataFrame(rows, SCHEMA))
    got = {r.doc_id: r for r in language.identify(odd, model).collect()}
    assert got[1].lang_pred == got[2].lang_pred == got[3].lang_pred == "und" and got[1].score == 0
    assert model.predict(["this and that", "und die"])[0] == ["en", "de"]
    assert language.fit(odd.where("false")).predict(["text"])[0] == ["und"]


def test_quality(spark, odd):
    random.seed(6)
    good = [(i, " ".join(random.choices(["river", "stone", "light", "walk"], k=30)) + ".", None, "1") for i in range(60)]
    bad = [(i, "!!! ".join(random.choices(["BUY", "NOW", "###"], k=30)), None, "0") for i in range(60)]
    model = quality.fit(spark.createDataFrame(good + bad, SCHEMA), label_col="lang")
    scores = model.score(["stone river walk light stone.", "NOW!!! BUY!!! ###!!! NOW!!!"], np.zeros((2, 0)))
    assert scores[0] > 0.7 > 0.3 > scores[1]
    assert all(0 <= r.score <= 1 for r in quality.score_documents(odd, model).collect())
    numbers, values, starts = quality.features(["one two two"], np.zeros((1, 0)))
    pairs = sum(model.vectors[a] @ model.vectors[b] * x * y
                for (a, x), (b, y) in itertools.combinations(zip(numbers, values), 2))
    assert model.logits(numbers, values, starts)[0] == pytest.approx(model.bias + model.weights[numbers] @ values + pairs, abs=1e-4)


def test_quality_sample_of_many_copies(spark, monkeypatch):
    sizes, choose = [], quality.bounded_sample

    def counted(*args):
        sample = choose(*args)
        sizes.append(sample.count())
        return sample

    monkeypatch.setattr(quality, "bounded_sample", counted)
    copies = spark.range(3000).selectExpr("id AS doc_id", "'one text in many copies' AS text", "1 AS quality")
    quality.fit(copies, max_documents=300, epochs=1)
    assert 200 < sizes[0] < 400


def test_shared_lines_equal_a_plain_count(spark):
    random.seed(7)
    blanks = " \t\v\f\r"
    choices = ["Shared", "shared ", "\tSHARED", "É", "é", "\u00a0x", "x", "", " ", "a b", "a  b", *map(str, range(30))]
    texts = [None, "", "\n", *("\n".join(random.choices(choices, k=random.randint(1, 6))) for _ in range(60))]

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blanks))

    split = [(text or "").split("\n") for text in texts]
    found_in = collections.Counter(k for parts in split for k in {key(line) for line in parts})
    kept = [[line for line in parts if not key(line) or found_in[key(line)] < 5] for parts in split]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs, min_documents=5).collect()}
    assert got == {i: ("\n".join(k), len(p), len(p) - len(k)) for i, (p, k) in enumerate(zip(split, kept))}


def test_licences(spark, odd):
    notices = ["Text.\nReleased under the MIT License.", "x.\nLicensed under the Apache License, Version 2.0 (the\n\"License\").",
               "The above copyright notice and this permission notice shall be included.", None,
               "Licensed under CC BY-NC 4.0.\nThis work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(notices)], SCHEMA)
    got = {r.doc_id: r.licences for r in licences.find_licences(docs.withColumnRenamed("lang", "licences")).collect()}
    assert got == {0: ["MIT"], 1: ["Apache-2.0"], 2: [], 3: [], 4: ["CC-BY-NC-4.0", "GPL-3.0"]}
    assert all(any(cue in text for cue in licences.CUES) for text in licences.SENTENCES.values())


def stated(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in sorted(licences.find_licences(docs).collect(), key=lambda r: r.doc_id)]


def test_licences_of_spdx_lines(spark):
    lines_ = {"# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
              "// SPDX-License-Identifier: GPL-3.0-or-later\n#include <a.h>": ["GPL-3.0"],
              "Copyright A. Body SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0"],
              "/* SPDX-License-Identifier: MIT */\nint a;": ["MIT"],
              "<!-- SPDX-License-Identifier: BSD-3-Clause -->": ["BSD-3-Clause"],
              "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause\n": ["Apache-2.0", "BSD-3-Clause", "MIT"],
              "SPDX-License-Identifier: \nMIT": [],
              "// SPDX-License-Identifier: EPL-2.0 OR mit\n": ["EPL-2.0", "MIT"],
              "# SPDX-License-Identifier: Artistic-2.0 AND (GPL-2.0+ WITH Classpath-exception-2.0)\n": ["Artistic-2.0", "GPL-2.0"],
              "# SPDX-License-Identifier: NOASSERTION\n": []}
    assert stated(spark, lines_) == list(lines_.values())


GNU = """/* tool.c
 * This {0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2} Public License as published by
 * the Free Software Foundation{3} either version {4} of the License, or
 * (at your option) any later version.
 */"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
ISC = """Copyright (c) 2020 A. Body

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
{}
THIS SOFTWARE IS PROVIDED "AS IS"."""
BSD_NAME = """3. Neither the name of {} nor the names of {}
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in ["Copyright (c) 2020 A. Body", "", *text.split("\n"), ""])


def test_standard_notices(spark):
    notices = {
        GNU.format("program", ":", "General", ",", 3): ["GPL-3.0"],
        GNU.format("program", ";", "General", ";", 2): ["GPL-2.0"],
        GNU.format("library", ";", "Lesser General", ";", "2.1"): ["LGPL-2.1"],
        GNU.format("library", ":", "Lesser General", ",", 3): ["LGPL-3.0"],
        GNU.format("program", ":", "Affero General", ",", 3): ["AGPL-3.0"],
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public "
        "License version 2 as\npublished by the Free Software Foundation.": ["GPL-2.0"],
        "          GNU GENERAL PUBLIC LICENSE\n             Version 2, June 1991\n\n Copyright": ["GPL-2.0"],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was "
        "not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */": ["MPL-2.0"],
        commented(MIT, " *"): ["MIT"],
        commented(MIT, "#"): ["MIT"],
        commented(ISC, "//"): ["ISC"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0\nInternational License.": ["CC-BY-SA-4.0"],
        "To the extent possible under law, the author(s) have dedicated all copyright\nand related and neighboring rights to "
        "this software to the public domain\nworldwide. This software is distributed without any warranty.": ["CC0-1.0"],
        "// SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note\n": ["GPL-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later OR MPL-2.0\n": ["LGPL-2.1", "MPL-2.0"],
        "You can redistribute it. Version 2 of the License. Public domain.": [],
        BSD.format(""): ["BSD-2-Clause"],
        BSD.format(BSD_NAME.format("the copyright holder", "its")): ["BSD-3-Clause"],
        BSD.format(BSD_NAME.format("Google Inc.", "its")): ["BSD-3-Clause"],
        BSD.format(BSD_NAME.format("the University", "its")): ["BSD-3-Clause"],
        commented(BSD.format(BSD_NAME.format("A. Body", "their")), " *"): ["BSD-3-Clause"],
        "Licensed under the MIT license (see LICENSE).": ["MIT"],
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at https://www.eclipse.org/legal/epl-2.0/\n\nContributors:": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
        "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter "
        "it and redistribute it\nfreely, subject to the following restrictions:": ["Zlib"],
        "Distributed under the Boost Software License, Version 1.0.\n": ["BSL-1.0"],
    }
    assert stated(spark, notices) == list(notices.values())


def test_empty_tables(odd):
    none = odd.where("false")
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    assert not tokens.encode_documents(none, path).collect()
    assert not packing.pack(packing.token_pieces(none, path)).collect()
    assert not lines.drop_shared_lines(none).collect()
    assert not shingles.near_duplicates(none).collect()
    assert not licences.find_licences(none).collect()


def test_working_memory_is_cut_by_text_size():
    batch = pa.record_batch({"id": [1, 2, 3, 4, 5], "text": ["a" * 10, None, "b" * 500, "", "c" * 40]})
    parts = [part.column(0).to_pylist() for part in in_slices([batch], 3, size=50)]
    assert parts == [[1, 2], [3], [4, 5]]


def test_profiles_do_not_depend_on_how_many_runs_are_held(monkeypatch):
    texts = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz é", k=400)) for i in range(20)]
    whole = language.profiles(texts)[0]
    monkeypatch.setattr(language, "_RUNS_AT_ONCE", 100)
    assert np.allclose(language.profiles(texts)[0], whole, atol=1e-6)
