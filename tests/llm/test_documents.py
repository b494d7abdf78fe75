"""Corpus operators on small documents made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
import xxhash

import corpus_pipeline
from salesmart.llm import bpe, licenses, line_dedup, mixing, pii, quality, queries, simhash
from salesmart.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = " ".join(f"word{i}" for i in range(80))


def documents(spark, texts, **more):
    rows = [(i, text, "en", more.get("source", "a"), 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def repeated_window_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_measures_match_plain_counts(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", "  \n", "a b c a b c", "a a a a a", "x\nx\n\n x\nx"] + [
        " ".join(rng.choice(list("abcdefg#"), rng.integers(1, 400))) for _ in range(30)]
    rows = {r.doc_id: r for r in quality.quality_ledger(documents(spark, texts)).select(
        "doc_id", "ledger.measures.*").collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.split()]
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words, rows[i].n_dup_lines,
                rows[i].n_symbols) == (len(words), sum(map(len, words)), repeated_window_words(words),
                                       len(lines) - len(set(lines)), sum((text or "").count(c) for c in "#*$%&|<>"))
    base = quality.apply_policy(documents(spark, texts), quality.BASE_POLICY)
    assert {r.doc_id for r in base.collect()} == {
        i for i, r in rows.items() if r.n_words >= 50 and 100 * r.n_repeat_words <= 50 * r.n_words}


def test_quality_policy_and_ablation(spark):
    docs = documents(spark, [PROSE, "short", ("ab $$$ " * 60), None, PROSE])
    assert sorted(r.doc_id for r in quality.apply_policy(docs).collect()) == [0, 4]
    assert quality.apply_policy(docs).columns == docs.columns
    report = {r["rule"]: (r.n_failed, r.n_only_this) for r in quality.ablation(
        quality.quality_ledger(docs)).collect()}
    assert report["too_few_words"] == (2, 2)
    assert report["symbols"] == (1, 0)


def test_components_match_a_plain_search(spark):
    rng = np.random.default_rng(2)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 120, (90, 2))] + [(i, i + 1) for i in range(200, 240)]
    label = {node: node for edge in edges for node in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a long, b long")).collect()}
    linked = {node for a, b in edges if a != b for node in (a, b)}
    assert got == {node: label[node] for node in linked}


def test_covering_masks_hide_any_four_bits():
    masks = simhash.covering_masks(4)
    rng = np.random.default_rng(3)
    for _ in range(3000):
        difference = sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False))
        assert any(difference & mask == 0 for mask in masks)


@pytest.mark.parametrize("bucket_rows", [3, 16_384])
def test_fingerprint_groups_match_all_pairs(spark, bucket_rows):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2 ** 63, 6, dtype=np.uint64)
    fps = {int(b) for b in base}
    for value in base:
        for _ in range(12):
            for bit in rng.choice(64, rng.integers(1, 4), replace=False):
                value = value ^ np.uint64(1 << int(bit))
            fps.add(int(value))
    fps = sorted(fps)
    rows = [(fp - (1 << 64) if fp >> 63 else fp, i) for i, fp in enumerate(fps)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fp long, id long"), 4, bucket_rows)
    got = {r.node: r.component for r in connected_components(links).collect()}
    label = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j in range(i):
                if (a ^ fps[j]).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    assert [got.get(i, i) for i in range(len(fps))] == label


def test_fingerprints_match_plain_python(spark):
    rng = np.random.default_rng(6)
    texts = [None, "", " \n", "One", "a b C É", "a a a a a a"] + [
        " ".join(rng.choice(["a", "B", "é", "\u00a0x", "word"], rng.integers(1, 60))) for _ in range(40)]

    def fingerprint(text):
        found = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
        shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        bits = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1)
        return sum(1 << bit for bit, n in bits.items() if 2 * n > len(shingles))

    got = {r.doc_id: r.fp % (1 << 64) for r in simhash.simhash_groups(documents(spark, texts), 4, 4).collect()}
    assert got == {i: fingerprint(text) for i, text in enumerate(texts)}


def test_near_copies_keep_the_first(spark):
    near = PROSE.replace("word40 ", "")
    docs = documents(spark, [PROSE, near, PROSE, "other text entirely here", None, ""])
    groups = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs).collect()}
    assert groups[2] == 0 and groups[3] == 3 and groups[5] == 4
    assert {r.doc_id for r in simhash.drop_near_copies(docs).collect()} == {*groups.values()}


def test_repeated_ids_lose_no_unique_text(spark):
    copied, other = PROSE, "nothing like it at all but quite different words in here"
    rows = [(1, copied), (1, copied), (2, copied), (2, other), (None, copied), (None, "seven more words of no document"),
            (None, "seven more words of no document"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, fp string")
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    found = sorted((row.doc_id or 0, row.text or "") for row in kept.collect())
    # Null and empty texts are copies of each other.
    assert found == [(0, rows[5][1]), (1, copied), (2, other), (3, "")]


def test_line_removal_equals_plain_python(spark):
    pick = random.Random(4)
    lines = ["A line that is long enough", " a LINE that is long enough\t", "short", "", "É" * 20, "é" * 20, "é" * 19]
    texts = ["\n".join(pick.choice(lines) for _ in range(pick.randrange(5))) for _ in range(9)] + [None]
    rows = [(at, text, "clash", "clash") for at, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _gone string, digests string")

    def key(line):
        return re.sub("[A-Z]", lambda letter: letter[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = {}
    for at, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(at)
    want = {}
    for at, text in enumerate(texts):
        split = (text or "").split("\n")
        stay = [line for line in split if len(key(line)) < 20 or len(holders[key(line)]) < 3
                or at == max(holders[key(line)])]
        want[at] = (None if text is None else "\n".join(stay), "clash", "clash", len(split), len(split) - len(stay))
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {row.doc_id: tuple(row)[1:] for row in found.collect()} == want


def test_personal_data_spans(spark):
    # Made up: test numbers of the card and account checks, and a random token.
    text = ("é😀 me@x.example, +1 (017) 555-7713 card 4111 1111 1111 1111 from 10.0.0.1 and 999.1.1.1 "
            "IBAN DE89 3704 0044 0532 0130 00 token 04dbebab91ab85687d33eeaaf9ac699e1188f962")
    docs = documents(spark, [text, None, "1" * 20_000, "a@" + "b." * 5000 + "c", "4111 1111 1111 1112"])
    rows = {r.doc_id: r.spans for r in pii.find_personal_data(docs).collect()}
    assert [(s.kind, s.value) for s in rows[0]] == [
        ("email", "me@x.example"), ("phone", "+1 (017) 555-7713"), ("card", "4111 1111 1111 1111"),
        ("ip", "10.0.0.1"), ("iban", "DE89 3704 0044 0532 0130 00"),
        ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962")]
    assert all(text[s.start:s.end] == s.value for s in rows[0])
    assert [len(rows[i]) for i in (1, 2, 3, 4)] == [0, 0, 1, 0]


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers of the account format, not real accounts.
    texts = {"BE68 5390 0754 7034 2023": ["BE68 5390 0754 7034"],
             "AT61 1904 3002 3457 3201 12 days": ["AT61 1904 3002 3457 3201"],
             "to MT84 MALT 0110 0001 2345 MTLC AST0 01S.": ["MT84 MALT 0110 0001 2345 MTLC AST0 01S"],
             "NO93 8601 1117 947 BE68539007547034 2023": ["NO93 8601 1117 947", "BE68539007547034"],
             "BE68 5390 0754 7035 2023": []}
    rows = {r.text: r.spans for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert {text: [s.value for s in spans if s.kind == "iban"] for text, spans in rows.items()} == texts
    assert all(text[s.start:s.end] == s.value for text, spans in rows.items() for s in spans)


def test_licence_rules_prefer_whole_texts(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
           "The above copyright notice and this permission notice shall be included in all copies. "
           'The software is provided "as is", without warranty of any kind.')
    docs = documents(spark, [mit, "Some text. Licensed under CC BY-NC 4.0.\nAll rights reserved.", "no terms", None])
    rows = {r.doc_id: r.licences for r in licenses.scan_licences(docs).collect()}
    assert rows == {0: ["MIT"], 1: ["CC-BY-NC", "All-Rights-Reserved"], 2: [], 3: []}


# One made-up text for each known licence sentence, with few other words.
LICENCE_SENTENCES = {
    "apache-2-reference": "Apache License 2.0", "gpl-3-reference": "GPLv3", "gpl-2-reference": "GPL v2",
    "apache-2-obey": "You may not use this file except in compliance with the License",
    "apache-2-as-is": 'Distributed under the License is distributed on an "AS IS" BASIS',
    "lgpl-reference": "GNU Lesser General Public License", "agpl-reference": "GNU Affero General Public License",
    "gpl-no-warranty": "Distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mit-reference": "Released under the MIT licence", "isc-reference": "ISC License",
    "bsd-3-reference": "License: BSD-3-Clause", "bsd-2-reference": "Two-clause BSD license",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies",
    "as-is-provided": 'The software is provided "as is", without warranty of any kind',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "Neither the name of the club may be used to endorse or promote products",
    "bsd-as-is": 'This software is provided by us "as is" and any express or implied warranties',
    "lgpl-2-1-reference": "GNU Lesser General Public License, version 2.1", "lgpl-2-reference": "LGPLv2",
    "lgpl-3-reference": "LGPL-3.0", "agpl-3-reference": "GNU Affero General Public License v3",
    "epl-2-reference": "Eclipse Public License - v 2.0", "epl-1-reference": "EPL 1.0",
    "cddl-reference": "Common Development and Distribution License", "artistic-2-reference": "Artistic License 2.0",
    "boost-reference": "Boost Software License", "zlib-reference": "zlib License",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "By this licence, the origin of this software must not be misrepresented",
    "unlicense-reference": "See the Unlicense",
    "unlicense-grant": "This is free and unencumbered software released into the public domain",
    "mpl-2-reference": "Mozilla Public License 2.0", "cc0-reference": "Released under Creative Commons Zero.",
    "cc-by-nc-nd-reference": "Attribution-NonCommercial-NoDerivatives 4.0",
    "cc-by-nc-sa-reference": "Attribution-NonCommercial-ShareAlike 4.0",
    "cc-by-nc-reference": "Creative Commons Attribution-NonCommercial",
    "cc-by-sa-reference": "Available under Creative Commons Attribution-ShareAlike 4.0.",
    "cc-by-nd-reference": "Creative Commons Attribution-NoDerivatives",
    "cc-by-reference": "Creative\nCommons Attribution", "all-rights-reserved": "All rights\nreserved",
}


def test_every_licence_sentence_is_looked_at(spark):
    names = [name for name, *_ in licenses.SENTENCES]
    rows = licenses.scan_licences(documents(spark, [LICENCE_SENTENCES[name] for name in names])).collect()
    assert {names[r.doc_id]: r.licence_sentences for r in rows} == {name: [name] for name in names}


def test_every_licence_of_a_sentence_is_found(spark):
    # Made-up licence notes.
    want = {
        "Licensed under the Apache License, Version 2.0 or the MIT license": ["Apache-2.0", "MIT"],
        "Licensed under MIT or Apache-2.0, a licence of your choice.": ["MIT", "Apache-2.0"],
        "LGPLv3 license": ["LGPL-3.0"], "AGPL v3": ["AGPL-3.0"], "GPLv3 or LGPL-2.1": ["GPL-3.0", "LGPL-2.1"],
        "GNU LGPL or EPL-2.0": ["LGPL", "EPL-2.0"], "SPDX-License-Identifier: BSL-1.0": ["BSL-1.0"],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause OR MIT)": ["GPL-2.0", "BSD-3-Clause", "MIT"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"], "SPDX-License-Identifier: ISC": ["ISC"],
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.": ["MPL-2.0"],
        "Copyright by researchers at MIT, who run Apache 2.0 servers.": [],
    }
    rows = licenses.scan_licences(documents(spark, list(want))).collect()
    assert {r.text: r.licences for r in rows} == want


def test_licence_scan_of_repeated_openings_ends_soon(spark):
    # Made up: sentences that start like licence sentences again and again and never end like them.
    text = "neither the name of " * 20_000 + "this software is provided by " * 20_000
    started = time.monotonic()
    assert licenses.scan_licences(documents(spark, [text])).first().licences == []
    assert time.monotonic() - started < 20


@pytest.mark.parametrize("bits", [1 << 10, 1 << 20, None])
def test_repeated_lines_stay_in_the_last_document(spark, bits):
    shared, short = "This line is shared by documents", "short line"
    texts = [f"{shared}\nown {i}\n{short}" for i in range(4)] + [f"  {shared.upper()}\t\nend", None, "", "é" * 19]
    texts += [f"a line of document number {i:05}" for i in range(300)]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(spark, texts), bits=bits).collect()}
    assert [got[i].text for i in range(4)] == [f"own {i}\n{short}" for i in range(4)]
    assert got[4].text == texts[4] and got[5].text is None and got[7].text == texts[7]
    assert [(got[i].n_lines, got[i].n_dropped) for i in (0, 4, 5)] == [(3, 1), (2, 0), (1, 0)]
    assert all(got[i].text == texts[i] for i in range(8, len(texts)))


def test_source_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "en", [None, "a", "b", "c"][min(3, i % 9)], 0) for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.mix_sources(docs, keep=["doc_id", "source"]).collect()
    assert len(mix) == len(rows) and max(r.copies for r in mix) <= 3
    sizes, taken, target = {}, {}, {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
    want, free = {}, {"a": 1.0, "b": 2.0, "c": 3.0, None: 1.0}
    while True:  # share again until no source is above its limit
        rest = sum(sizes.values()) - sum(want.values())
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            break
        want |= {s: 3.0 * sizes[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
    assert target == pytest.approx(want | share)
    assert all(abs(taken[s] - target[s]) <= 7 for s in sizes)
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(7), keep=["doc_id"]).collect()}
    assert again == {r.doc_id: r.copies for r in mix}


def test_mix_closes_the_gap_of_long_documents(spark):
    # A very long document in each source, ids missing or repeated, and columns named like the mix's own.
    rng = np.random.default_rng(7)
    rows = [(None if i % 3 == 0 else i // 2, " ".join(f"w{i}x{k}" for k in range(size)), source, i)
            for source in ("a", "b", "c", None) for i, size in enumerate([3000, *rng.integers(0, 90, 60).tolist()])]
    names = "doc_id long, text string, source string, row long"
    docs = spark.createDataFrame([(*r, "clash", 1.0) for r in rows], f"{names}, ledger string, gap double")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows) and {r.ledger for r in mix} == {"clash"}
    for source in ("a", "b", "c", None):
        own = [r for r in mix if r.source == source]
        epochs = own[0].target // own[0].source_size
        assert {r.copies for r in own} <= {epochs, epochs + 1}
        smallest = min((r.size for r in own if r.copies == epochs and r.size), default=float("inf"))
        over = sum(r.size * r.copies for r in own) - own[0].target
        # Either no document left out fits the gap, or the smallest one was taken and ends nearer.
        assert -smallest < over <= 0 or any(2 * over < r.size <= smallest for r in own if r.copies > epochs)
    taken = [r.text for r in mixing.mixed_documents(docs).collect()]
    assert Counter(taken) == Counter(r.text for r in mix for _ in range(r.copies))


def test_tokens_equal_the_tokenizer_library():
    path = queries.tokenizer_file()
    library = Tokenizer.from_file(path)
    encoder = bpe.WordEncoder(open(path, encoding="utf-8").read())
    rng = np.random.default_rng(5)
    texts = ["", "Hello, World! it's<|endoftext|>é", "x" * 3000, "ΑΣ İ \x1c\x85 ½ 中文 😀"] + [
        "".join(map(chr, rng.integers(32, 0x3000, 30))) for _ in range(300)]
    for text, packed in zip(texts, encoder.encode([t.encode() for t in texts])):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_pipeline_on_documents_with_odd_rows(spark, tmp_path):
    many = [re.sub("word", f"doc{i}x", PROSE) for i in range(12)]
    docs = documents(spark, [*many, many[0], None, "", "short"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and {r.doc_id for r in rows} <= set(range(12))
    library = Tokenizer.from_file(queries.tokenizer_file())
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert ids == library.encode(many[row.doc_id], add_special_tokens=False).ids


def test_empty_tables(spark):
    none = documents(spark, []).where(F.lit(False))
    for result in (quality.apply_policy(none), simhash.simhash_groups(none), pii.find_personal_data(none),
                   licenses.scan_licences(none), line_dedup.drop_repeated_lines(none), mixing.mix_sources(none),
                   mixing.mixed_documents(none), bpe.encode(none, os.path.join(
                       os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))):
        assert result.count() == 0
