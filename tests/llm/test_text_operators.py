"""Corpus operators against brute force on small rows that each test makes up."""

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from gradeline.llm import jaccard_join, language_model, license_scan, mixing, page_text, pieces, quality_rules, toxicity, url_filter
from gradeline.session import shared_dir

ODD_TEXTS = [None, "", " ", "\n", "a", "a b", "A  b\tc", "x y z " * 400, "naïve “quoted” 漢字 🙂", "a b\n\na b\n", "▁ a"]


def documents(spark, texts, **more):
    rows = [(k, text, *(v[k] for v in more.values())) for k, text in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size):
    found = [w.lower() for w in words(text)]
    return {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} or ({tuple(found)} if found else set())


def test_components_equal_all_pairs(spark):
    chance = random.Random(5)
    texts = list(ODD_TEXTS)
    while len(texts) < 700:
        base = chance.choice(texts) if chance.random() < 0.7 else " ".join(str(chance.randrange(50)) for _ in range(chance.randrange(80)))
        parts = words(base)
        if parts and chance.random() < 0.6:
            parts[chance.randrange(len(parts))] = str(chance.randrange(50))
        texts.append(" ".join(parts))
    sets = [shingles(t, 3) for t in texts]
    low = list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    found = jaccard_join.near_duplicates(spark, documents(spark, texts).repartition(4), 3, jaccard_join.Threshold(80))
    assert sorted(map(tuple, found.collect())) == [(k, len(sets[k]), low[k]) for k in range(len(texts))]


def test_shared_keys_take_little_memory():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 400_000, dtype=np.uint64)
    keys[300_000:300_100] = keys[:100]
    parts = [slice(0, 200_000), slice(200_000, 400_000)]
    bucket = pa.Table.from_batches([jaccard_join.packed(np.arange(400_000)[p], keys[p], 1) for p in parts])
    tracemalloc.start()
    found = jaccard_join.shared_keys(bucket)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found["doc_id"].to_pylist()) == [*range(100), *range(300_000, 300_100)]
    assert peak < 2 * bucket.nbytes


def test_sketches_differ_no_more_than_their_sets():
    chance, threshold = np.random.default_rng(2), jaccard_join.Threshold(80)
    for n, m, common in [(1, 1, 0), (40, 44, 40), (500, 520, 480), (900, 300, 290), (2000, 2000, 1500), (2000, 2100, 0)]:
        shingles = chance.integers(0, 1 << 63, n + m - common, dtype=np.uint64)
        hashes = np.concatenate([shingles[:n], shingles[n - common :]])
        text, counts = np.repeat([0, 2], [n, m]), np.array([n, 0, m])
        a, empty, b = jaccard_join.sketches(text, hashes, counts, threshold).to_pylist()
        width = min(len(a), len(b))
        differ = np.bitwise_count(jaccard_join.folded(a, width) ^ jaccard_join.folded(b, width)).sum()
        assert differ <= n + m - 2 * common and not empty
        assert bool(jaccard_join.may_link(differ, n, m, threshold)) == (5 * common >= 4 * (n + m - common))


def test_join_stores_no_texts(spark):
    """Texts with much in common that do not link are told apart without a copy of them."""
    chance = random.Random(3)
    made = lambda n: [str(chance.randrange(10**6)) for _ in range(n)]
    texts = []
    for _ in range(60):
        shared = made(1200)
        texts += [" ".join(shared + made(500)), " ".join(shared + made(500))]
    taken = lambda: sum(p.stat().st_size for p in Path(shared_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = taken()
    found = jaccard_join.near_duplicates(spark, documents(spark, texts)).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == len(texts)
    assert taken() - before < sum(map(len, texts)) / 3


def test_no_documents(spark):
    empty = documents(spark, [])
    assert jaccard_join.near_duplicates(spark, empty).count() == 0
    assert language_model.score_texts(empty, language_model.fit_bigrams(spark, empty)).count() == 0
    assert pieces.token_digests(empty).count() == 0


def test_pieces_equal_the_library():
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    chance = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(chance.choices("abeinorst  ▁éñ\n漢<", k=chance.randrange(50))) for _ in range(3000)]
    codec = pieces.codec(pieces.default_model())
    ids, bounds = codec.encode(pa.array(texts))
    expected = model.encode(texts, add_bos=True, add_eos=True)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert [t.decode() for t in codec.decode(ids, bounds)] == model.decode(expected)


def test_new_stretches_join_the_known_in_little_memory():
    codec, n = pieces.PieceCodec(pieces.default_model()), 1_000_000
    codec.known = np.sort(np.random.default_rng(4).integers(0, 1 << 63, n, dtype=np.uint64))
    codec.id_starts, codec.id_counts = np.zeros(n, np.int64), np.zeros(n, np.int64)
    tracemalloc.start()
    ids, _ = codec.encode(pa.array(["a new text"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids.tolist() == pieces.codec(pieces.default_model()).encode(pa.array(["a new text"]))[0].tolist()
    assert peak < 32 * n


def test_model_probabilities_sum_to_one(spark):
    model = language_model.fit_bigrams(spark, documents(spark, [*ODD_TEXTS, "a b a c", "b a d"]))
    n = model.index.n_words
    every = np.append(np.arange(n), -1)
    for context in [*range(n + 1), -1]:
        assert model.chance(np.full(n + 1, context), every).sum() == pytest.approx(1)


def test_base_score_is_add_one(spark):
    docs = documents(spark, ["a b a", "B c", None])
    rows = language_model.score_texts(docs, language_model.fit_bigrams(spark, docs)).orderBy("doc_id").collect()
    counts = Counter(["a", "b", "a", "b", "c", None, None, None])
    expected = sum(math.log10((counts[w] + 1) / (8 + 5)) for w in ("a", "b", "a", None))
    assert rows[0].base_score == pytest.approx(expected)
    assert [r.n_tokens for r in rows] == [4, 3, 1]


def test_marginals_equal_enumeration():
    chance = np.random.default_rng(0)
    gain, first = chance.normal(size=6) * 2, np.array([1, 0, 0, 1, 0, 0], bool)
    moves, begin = chance.normal(size=(2, 2)), chance.normal(size=2)
    total, toxic = 0.0, np.zeros(6)
    for labels in itertools.product((0, 1), repeat=6):
        score = sum(gain[k] * y + (begin[y] if first[k] else moves[labels[k - 1], y]) for k, y in enumerate(labels))
        total += math.exp(score)
        toxic += math.exp(score) * np.array(labels)
    assert np.allclose(toxicity.marginals(gain, first, moves, begin)[0], toxic / total)


def test_toxic_stem_is_found_in_unseen_forms(spark):
    chance = random.Random(2)
    plain = lambda: " ".join("".join(chance.choices("abcdefgh", k=5)) for _ in range(30))
    # "grobian" is a made-up offensive stem for this test.
    texts = [plain() + (f" grobian{k} " if k % 4 == 0 else " ") + plain() for k in range(400)]
    field = toxicity.fit_field(pa.array(texts), np.array([k % 4 == 0 for k in range(400)]))
    found = field.tag(pa.array([plain() + " grobianisch x", plain(), ""]))
    assert found["score"][0] > 0.5 > found["score"][1] and found["score"][2] == 0
    assert len(found["spans"][0]) == 1


def test_measures_equal_brute_force(spark):
    got = quality_rules.with_measures(documents(spark, ODD_TEXTS, n_words=["old"] * len(ODD_TEXTS))).orderBy("doc_id").collect()
    for row, text in zip(got, ODD_TEXTS):
        found, places, seen, again = words(text), defaultdict(list), set(), 0
        for k in range(len(found) - 2):
            places[tuple(found[k : k + 3])].append(k)
        for line in (text or "").split("\n"):
            again += bool(words(line)) and line in seen
            seen.add(line)
        covered = {j for at in places.values() if len(at) > 1 for k in at for j in range(k, k + 3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(found), sum(map(len, found)), again, len(covered))


def test_learned_rules_keep_clean_rows():
    chance = np.random.default_rng(3)
    table = {name: chance.random(600) for name in quality_rules.FEATURES}
    junk = table["symbols per word"] > 0.9
    rules = quality_rules.learn_rules(table, junk)
    covered = np.any([quality_rules._covers(r, table, 600) for r in rules], axis=0)
    assert covered[junk].mean() > 0.9 and covered[~junk].mean() < 0.02


def test_mix_meets_capped_targets(spark):
    docs = spark.createDataFrame([(k, ("a", "b", None)[min(k % 10, 2)], 10) for k in range(1000)], "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 5), ("b", 1), (None, 1)], "source string, weight int")
    rows = mixing.mix_documents(spark, docs, weights).toPandas()
    by_source = rows.assign(taken=rows.copies * rows["size"]).groupby("source", dropna=False).agg({"target": "first", "taken": "sum"})
    assert by_source.target.round().tolist() == [3000, 3000, 4000]
    assert (by_source.taken - by_source.target).abs().max() <= 10 and rows.copies.max() <= 3


def test_toxic_words_are_found_in_parts(monkeypatch):
    chance = np.random.default_rng(2)
    features = chance.integers(0, toxicity.SLOTS, (toxicity.N_FEATURES, 400_000), dtype=np.int32)
    text = np.repeat(np.arange(4000), 100)
    toxic = np.arange(4000) % 2 == 0
    features[0, np.flatnonzero(toxic[text])[::100]] = 7
    whole = toxicity.toxic_words(features, text, toxic)
    monkeypatch.setattr(toxicity, "FIT_WORDS", 20_000)
    tracemalloc.start()
    found = toxicity.toxic_words(features, text, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.any() and (found == whole).all()
    assert peak < 2 * features.nbytes + features.shape[1] * 40


def test_url_verdicts(spark):
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("example.com/en/", "block"),
        "http://a.org/porn/1": (None, "block"),
        "http://a.org/sex-and-poker": (None, "block"),
        "http://a.org/sussex/poker": (None, "allow"),
        "a.com/en": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate([*urls, None])), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate([*urls.values(), (None, "allow")]))


def test_site_template_is_removed_and_copies_stay(spark):
    page = "<nav>menu</nav><article><h1>Title {0}</h1><p>Same line.</p><div>Follow our site</div><p>A&amp;B<br>{0}</article>"
    rows = [(k, f"http://a.org/{k}", page.format(k)) for k in range(12)] + [(99, None, None)]
    found = page_text.extract_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {99: ""} | {k: f"Title {k}\nSame line.\nA&B {k}" for k in range(12)}


def test_the_main_part_is_the_one_with_the_text():
    text = lambda html: "\n".join(page_text.read_page(html)[0])
    long = "The long text of the page goes on and on. " * 5
    teaser = f"<main><h1>Title</h1><p>{long}</p><article><p>Read next</p></article></main>"
    assert text(teaser) == f"Title\n{long.strip()}\nRead next"
    assert text(f"<p>Site</p><main><p>More</p><article><p>{long}</p></article></main>") == long.strip()
    assert text(f"<article><p>{long}</p></article><p>{long}</p><article><p>b</p></article>").endswith("b")
    assert text(f"<p>{long}</p><main></main>") == long.strip()


def test_one_word_of_a_class_name_drops_nothing():
    text = lambda name: "\n".join(page_text.read_page(f'<p>a</p><div class="{name}">b</div>')[0])
    for name in ("related-work", "share-friendly", "has-sidebar", "comment-on-the-law", "no-ads", "content with-banner"):
        assert text(name) == "a\nb", name
    for name in ("ad", "ad-slot", "related-posts", "x share-buttons", "cookie_banner", "site-footer", "comments"):
        assert text(name) == "a", name


def test_a_site_template_may_come_first(spark):
    sites = {
        "div": ("<title>{0} - Our site</title><div>Our site</div><h1>Title {0}</h1><p>Text {0}</p>", "Title {0}\nText {0}"),
        "kicker": ("<article><div>Our site</div><h1>Title {0}</h1><p>Text {0}</p></article>", "Title {0}\nText {0}"),
        "bare": ("<title>Our site</title><div>Our site has news</div><p>Text {0}</p>", "Text {0}"),
        "heading": ("<div><h2>Our site</h2></div><p>The text of page {0}</p>", "The text of page {0}"),
        # One article under many addresses: only its counter differs.
        "copies": ("<h1>Title</h1><div>The same long text</div><p>Read {0} times</p>", "Title\nThe same long text\nRead {0} times"),
    }
    rows = [(f"{site} {k}", f"http://{site}.org/{k}", page.format(k)) for site, (page, _) in sites.items() for k in range(12)]
    found = page_text.extract_text(spark, spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {f"{site} {k}": text.format(k) for site, (_, text) in sites.items() for k in range(12)}


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a/COPYING", "Licensed under the Apache License, Version 2.0."),
        ("a/b/x.py", "code"), ("c/y.py", None), ("a/z.py", "Text.\nAll rights reserved."), (None, "text"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: (r.license, r.found_in) for r in found} == {
        "LICENSE": ("MIT", "notice"), "a/COPYING": ("Apache-2.0", "notice"), "a/b/x.py": ("Apache-2.0", "folder"),
        "c/y.py": ("MIT", "folder"), "a/z.py": ("Proprietary", "notice"), None: (None, None),
    }


def test_wrapped_headers_and_licence_titles_are_known(spark):
    # The files and their holders are made up for the test; the notices are the licences' own.
    gnu = """/* Copyright (C) 2020 Jane Doe. All rights reserved.
 * {0} is free software{1} you can redistribute it and/or modify
 * it under the terms of the GNU {2} as published by
 * the Free Software Foundation{3} either version {4} of the License, or
 * (at your option) any later version.
 *
 * You should have received a copy of the GNU {2}
 * along with this program.  If not, see <https://www.gnu.org/licenses/>.
 */
int main() {{}}
"""
    apache = """# Licensed to the Apache Software Foundation (ASF) under one
# or more contributor license agreements.  See the NOTICE file
# distributed with this work for additional information
# regarding copyright ownership.  The ASF licenses this file
# to you under the Apache License, Version 2.0 (the
# "License"); you may not use this file except in compliance
# with the License.  You may obtain a copy of the License at
#
#   http://www.apache.org/licenses/LICENSE-2.0
"""
    mozilla = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
    title = "                    GNU {} PUBLIC LICENSE\n                       Version {}\n\n Copyright (C) 2007 Free Software Foundation, Inc.\n"
    lesser = """
  This version of the GNU Lesser General Public License incorporates
the terms and conditions of version 3 of the GNU General Public
License, supplemented by the additional permissions listed below.
"""
    texts = {
        "LICENSE": ("MIT", "MIT License\n\nCopyright (c) 2020 Jane Doe\n"),
        "gpl3.c": ("GPL-3.0", gnu.format("This program", ":", "General Public License", ",", "3")),
        "gpl2.c": ("GPL-2.0", gnu.format("Example", ";", "General Public License", ";", "2")),
        "lgpl3.c": ("LGPL-3.0", gnu.format("Example", ":", "Lesser General Public License", ",", "3")),
        "lgpl21.c": ("LGPL-2.1", gnu.format("This library", ";", "Lesser General Public License", ";", "2.1")),
        "agpl3.c": ("AGPL-3.0", gnu.format("This program", ":", "Affero General Public License", ",", "3")),
        "asf.py": ("Apache-2.0", apache),
        "mpl.js": ("MPL-2.0", mozilla),
        "a/COPYING": ("AGPL-3.0", title.format("AFFERO GENERAL", "3, 19 November 2007")),
        "l/COPYING": ("LGPL-3.0", title.format("LESSER GENERAL", "3, 29 June 2007") + lesser),
        "g/COPYING": ("GPL-3.0", title.format("GENERAL", "3, 29 June 2007")),
    }
    rows = [(path, text) for path, (_, text) in texts.items()] + [("german.txt", "Kommst du\nmit?")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    expected = {path: (name, "notice") for path, (name, _) in texts.items()} | {"german.txt": ("MIT", "folder")}
    assert {r.path: (r.license, r.found_in) for r in found} == expected


def test_licences_that_differ_little_are_told_apart(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
    bsd += "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n"
    cc = "This work is licensed under a Creative Commons {} International License."
    texts = {
        "LICENSE": ("MIT", "notice", "The MIT License"),
        "tag.c": ("GPL-2.0-only", "notice", "// SPDX-License-Identifier: GPL-2.0-only\nint x;"),
        "two.c": ("MIT OR Apache-2.0", "notice", "/* SPDX-License-Identifier: MIT OR Apache-2.0 */"),
        "isc.c": ("ISC", "notice", "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, "
                  "provided that the above\ncopyright notice and this permission notice appear in all copies."),
        "epl.java": ("EPL-2.0", "notice", "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
                     "which is available at https://www.eclipse.org/legal/epl-2.0/"),
        "un.py": ("Unlicense", "notice", "This is free and unencumbered software released into the public domain."),
        "bsd2.c": ("BSD-2-Clause", "notice", bsd),
        "bsd3.c": ("BSD-3-Clause", "notice", bsd + "3. Neither the name of the holder may be used to endorse or\n * promote products."),
        "sa.md": ("CC-BY-SA-4.0", "notice", cc.format("Attribution-ShareAlike 4.0")),
        "old.md": (None, "unknown", cc.format("Attribution 3.0")),
        "not.py": (None, "unknown", "This file is not licensed under the MIT License."),
        "own.py": (None, "unknown", "Licensed under the Example Corporation Source License. All rights reserved."),
        "u/LICENSE": (None, "unknown", "Provided under the Example Corporation Source License."),
        "u/x.py": (None, "unknown", "code"),
        "x.py": ("MIT", "folder", "code"),
    }
    rows = [(path, text, 1, "old") for path, (_, _, text) in texts.items()]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string, score int, License string"))
    assert found.columns == ["path", "license", "found_in", "score", "license_folder"]
    assert {r.path: (r.license, r.found_in) for r in found.collect()} == {path: row[:2] for path, row in texts.items()}


def test_text_inside_a_row_is_measured_like_a_column(spark):
    from gradeline.llm.quality_rules import with_measures

    docs = spark.createDataFrame([(1, "one two"), (2, None), (3, ""), (4, "long " * 300_000)], "n_words int, text string")
    found = with_measures(docs.selectExpr("struct(*) AS row"), text="row.text").selectExpr("row.n_words AS id", "length(row.text) AS size", "n_words")
    assert sorted(map(tuple, found.collect())) == [(1, 7, 2), (2, None, 0), (3, 0, 0), (4, 1_500_000, 300_000)]
