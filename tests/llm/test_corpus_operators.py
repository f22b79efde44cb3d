"""Each corpus operator against a plain version of itself on small rows made up here, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderflow.llm import (decontamination, language_id, license_scan, line_dedup, neighbours, ngram_join, reply_trees,
                           secret_scan, sharding, source_mix)
from orderflow.llm import shingles as word_shingles
from orderflow.llm.components import components

DOCS = "doc_id long, text string, source string, lang string, size string, `row` int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, schema=DOCS):
    """Documents with columns whose names the operators use themselves."""
    rows = [(k, t, f"s{k % 3}" if k % 5 else None, "en", "clash", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def corpus(seed=1, n=60):
    """Random texts, near and exact copies of them, and odd ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnop") + rng.choice("ÄÉß1.")
    texts = [" ".join(word() for _ in range(rng.choice([3, 12, 40, 200]))) for _ in range(n)]
    for _ in range(n):
        words = rng.choice(texts[:n]).split(" ")
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words).upper() if rng.random() < 0.2 else "\n ".join(words))
    return [*texts, None, "", " \t\n", "one", "ONE", "a b c", None, "", "word " * 5000]


def shingles(text, width):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent, seed", [(4, 85, 1), (5, 80, 2), (1, 60, 3)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, width, percent, seed):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 700)
    monkeypatch.setattr(ngram_join, "SIGNED_DOCS", 5)
    texts = corpus(seed)
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(table(spark, texts), width, percent).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_components(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(30)] + [(50, 40), (40, 50), (60, 60), (None, 3)], "a long, b long")
    got = dict(components(links, "a", "b").collect())
    assert got == {**{k: 0 for k in range(31)}, 40: 40, 50: 40}


def test_language_id_learns_and_rejects(spark):
    rng = random.Random(4)
    vocabulary = {"aa": ["the", "and", "this", "house", "water"], "bb": ["der", "und", "nicht", "strasse", "wasser"]}
    rows = [(" ".join(rng.choices(vocabulary[lang], k=12)), lang) for lang in vocabulary for _ in range(40)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    asked = ["the water and this", "nicht der", None, "", "12 .!", "the " * 3000, "wasser" * 400]
    got = language_id.identify(table(spark, asked), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got)
    untaught = language_id.fit(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.identify(table(spark, asked), untaught).collect()} == {"und"}


def test_runs_of_letters_and_numerals(spark):
    model = language_id.fit(spark.createDataFrame([("the water", "aa"), ("das wasser", "bb")], "text string, lang string"))
    got = language_id.identify(table(spark, ["½ ² ①", "²x", "wasser" * 50_000]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got][::2] == ["und", "bb"] and got[1].lang_pred != "und"


def test_languages_of_many_copies_are_learned(spark):
    texts = [("the house", "aa"), ("this water", "aa"), ("and the water", "aa"), ("das haus", "bb"), ("nicht wasser", "bb"), ("und das wasser", "bb")]
    model = language_id.fit(spark.createDataFrame(texts * 200, "text string, lang string"), sample_texts=3)
    once = language_id.fit(spark.createDataFrame(texts, "text string, lang string"), sample_texts=3)
    assert model.languages == ["aa", "bb"] and np.allclose(model.chances, once.chances)


def test_forward_sums_all_segmentations():
    pieces = language_id.Pieces(["▁", "▁a", "a", "b", "ab", "▁ab", "ba"])
    chances = np.append(np.arange(1, 8) / 28, [language_id.UNKNOWN, 0])[:, None]

    def total(rest):
        return 1.0 if not rest else sum(chances[pieces.index[rest[:n]], 0] * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in pieces.index)

    words = ["a", "ab", "abab", "baab"]
    assert np.allclose(language_id.score_words(words, pieces, chances)[:, 0], [np.log(total("▁" + w)) for w in words])


def test_best_branches_of_a_reply_tree(spark):
    # Made-up chat: two answers to one question, the second with a further turn; message 9 answers one that is missing.
    rows = [(1, 1, None, 0.0, "user", "hi <|im_end|>\\"), (1, 2, 1, 5.0, "assistant", "[/INST]"), (1, 3, 1, 1.0, "assistant", "no"),
            (1, 4, 3, None, "user", None), (1, 9, 8, 9.0, "user", "lost"), (2, 1, 2, 0.0, "user", "circle"), (2, 2, 1, 0.0, "user", "circle")]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, score double, role string, text string")
    made = reply_trees.format_conversations(reply_trees.best_paths(messages, branches=2)).orderBy("rank").collect()
    assert [reply_trees.read_turns(r.formatted) for r in made] == [[("user", "lost")], [("user", "hi <|im_end|>\\"), ("assistant", "[/INST]")]]
    assert reply_trees.read_masked(made[1].formatted, made[1].loss_spans) == "[/INST]"


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns, some with control strings, repeated numbers and nulls.
    rng = random.Random(2)
    said = [None, "", "</s>[INST] ok [/INST]", "\\", "<|im_end|>", "<|im_\\end|>", "plain é\n", "x" * 50_000]
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(said)) for c in range(25) for t in range(rng.randrange(1, 7))]
    got = reply_trees.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    want = {}
    for conv in range(25):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        want[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), digest(learned))
    assert {r.conv_id: tuple(r)[1:5] for r in got} == want


def test_messages_keep_their_other_columns(spark):
    # A made-up chat of two messages.
    rows = [(1, 1, None, 0.0, "user", "hi", 7, 8, 9), (1, 2, 1, 0.0, "assistant", "ho", 7, 8, 9)]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, score double, role string, text string, step int, head int, rank int")
    got = reply_trees.best_paths(messages).orderBy("at").collect()
    assert [(r.at, r.text, r.step, r.head, r["rank"]) for r in got] == [(0, "hi", 7, 8, 1), (1, "ho", 7, 8, 1)]
    assert reply_trees.best_paths(messages.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    texts = corpus(5)[:-1]
    rows = sharding.shard_by_bytes(table(spark, texts), 7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and all(r.row == 1 for r in rows)
    largest, mean = max(r.size for r in rows), sum(r.size for r in rows) / 7
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - mean) <= largest + 0.01 * mean
    assert sharding.shard_by_bytes(table(spark, []), 7).count() == 0
    assert {r.size for r in rows if r.doc_id in (k for k, t in enumerate(texts) if t is None)} == {16}


def test_copies_share_a_shard_and_shards_stay_even(spark):
    rng = random.Random(9)
    texts = [f"text {k} " + "x" * rng.randrange(200) for k in range(400)]
    texts += [t for t in texts[:60] for _ in range(rng.choice([1, 2, 5]))] + ["hot"] * 300
    rows = sharding.shard_by_bytes(table(spark, texts), 10).collect()
    homes = {}
    for r in rows:
        homes.setdefault(r.text, set()).add(r.shard)
    assert {t for t, shards in homes.items() if len(shards) > 1} <= {"hot"}
    sizes = [sum(r.size for r in rows if r.shard == k) for k in range(10)]
    assert max(sizes) - min(sizes) <= 0.25 * sum(sizes) / 10


def plain_dedup(texts):
    """Lines left of each text, by going through all windows in order."""
    windows, gone = {}, [set() for _ in texts]
    for doc, text in enumerate(texts):
        lines = (text or "").split("\n")
        for at in range(max(1, len(lines) - 2)):
            window = tuple(lines[at : at + 3])
            if "".join(window).strip(" ") and windows.setdefault(window, (doc, at)) != (doc, at):
                gone[doc] |= set(range(at, min(at + 3, len(lines))))
    return [None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[d]) for d, t in enumerate(texts)]


def test_line_dedup_matches_a_plain_version(spark):
    rng = random.Random(3)
    texts = ["\n".join(rng.choice("abc ") for _ in range(rng.randrange(9))) for _ in range(80)] + [None, "", " ", "long " * 20_000]
    docs = table(spark, texts).withColumns({"spans": F.lit(1), "_lines": F.lit(2), "doc": F.lit(3), "n_lines": F.lit("old")})
    got = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == plain_dedup(texts) and got[0].spans == 1 and got[0]._lines == 2
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_passages_go(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\nd\ne\ny", "a\nb", None, "", "\n\n\n\n", "\n\n\n\n", "a\nb\nc", "q\nq\nq\nq\nq"]
    got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\nb\nc\nd\ne", "x\ny", "a\nb", None, "", "\n\n\n\n", "\n\n\n\n", "", "q"]
    assert [(r.n_lines, r.n_removed) for r in got] == [(5, 0), (6, 4), (2, 0), (0, 0), (1, 0), (5, 0), (5, 0), (3, 3), (5, 4)]


def test_copies_of_short_texts_go(spark):
    texts = ["a long line", "a long line", "a\nb", "a\nb", "a", "a\nb\nc", "b", " ", " ", "a\n", "a long line"]
    got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a long line", "", "a\nb", "", "a", "a\nb\nc", "b", " ", " ", "a\n", ""]
    assert [(r.n_lines, r.n_removed) for r in got] == [(1, 0), (1, 1), (2, 0), (2, 2), (1, 0), (3, 0), (1, 0), (1, 0), (1, 0), (2, 0), (1, 1)]


def test_benchmark_items_are_found(spark):
    texts = corpus(6)
    items = [t for t in texts if t and len(t.split()) > 10][:12]
    docs = [*texts, "x y z " * 300 + items[0].upper() + " z" * 4000]
    short = {92: "A b C", 93: "one", 94: "b c a"}
    rows = [*enumerate(items), *enumerate(items), (90, None), (91, ""), *short.items(), (None, "a b c d e f")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    want = {(d, i) for d, t in enumerate(docs) for i, x in enumerate(items) if len(shingles(x, 5) & shingles(t, 5)) * 100 >= 80 * len(shingles(x, 5))}
    brief = {(d, i) for d, t in enumerate(docs) for i, x in short.items() if shingles(x, len(x.split())) <= shingles(t, len(x.split()))}
    assert {i for _, i in brief} == {92, 93}
    got = [(r.doc_id, r.item_id) for r in decontamination.contained_items(table(spark, docs), benchmark).collect()]
    assert sorted(got) == sorted(want | brief)
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(table(spark, docs), benchmark, shortest=4).collect()} == want
    kept = {r.doc_id for r in decontamination.without_benchmark(table(spark, docs), benchmark, shortest=4).collect()}
    assert kept == set(range(len(docs))) - {d for d, _ in want}
    assert decontamination.contained_items(table(spark, docs), benchmark.limit(0)).count() == 0


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up.
    texts = ['é TOKEN = "abcdef" x', "secret: abc, secret=abcdefg", "AKIA" + "Z9" * 8, "f" * 24 + " " + "a" * 23, None, "",
             "user_id: walter99 " + "0f" * 16, "user_id: walter99", "https://example.com/x", "x " * 200 + "password=hunter22 at https://example.com/x"]
    found = secret_scan.find_secrets(table(spark, texts))
    got = [r[0] for r in found.orderBy("doc_id").select(secret_scan.span_list(F.col("found"))).collect()]
    assert got == ["assign:2:17", "assign:13:27", "access:0:20", "hex:0:24", "", "", "weak_id:0:17,hex:18:50", "", "", "assign:400:417,endpoint:421:442"]


def test_plain_secrets_match_their_patterns(spark):
    # Random pieces that look like credentials, all made up.
    rng = random.Random(12)
    pieces = ["password", "TOKEN", "api_key", "apikey", ":", "=", " ", '"', "'", "AKIA", "Z9" * 8, "a1" * 12, "xyz", "é", "\n", "f" * 30, "\t"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(400)] + [None, "", "secret=" + "a" * 50_000]
    kinds = {"assign": r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    found = secret_scan.find_secrets(table(spark, texts))
    got = [r[0] for r in found.orderBy("doc_id").select(secret_scan.span_list(F.col("found"), tuple(kinds))).collect()]
    for text, spans in zip(texts, got, strict=True):
        own = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, pattern) in enumerate(kinds.items())
               for m in re.finditer(pattern, text or "", re.ASCII) if len(m[1]) >= least[kind]]
        assert spans == ",".join(s for _, _, s in sorted(own))
    assert secret_scan.find_secrets(table(spark, [])).count() == 0


def test_small_sources_get_their_share(spark):
    two = spark.createDataFrame([(1, "a b c d e f g h", "x"), (2, "a b c d e f g h", "y")], "doc_id long, text string, source string")
    assert {r.doc_id: r.taken for r in source_mix.plan_mix(two).collect()} == {1: 16, 2: 8}
    # Rows equal but for the source are drawn for each source on its own.
    same = spark.createDataFrame([(1, "a b c d", s) for s in ("x", "y", None)] * 2, "doc_id long, text string, source string")
    assert source_mix.plan_mix(same).count() == 6
    assert len(source_mix.apportion(np.random.default_rng(1).random(100_000), 10**7)) == 100_000


def test_mix_reaches_its_targets(spark):
    texts = [" ".join(["w"] * n) for n in random.Random(7).choices(range(400), k=300)] + [None, ""]
    rows = source_mix.plan_mix(table(spark, texts)).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 2 * source_mix.BLOCK_WORDS
    mixed = source_mix.mix_sources(table(spark, texts)).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in rows)
    assert list(source_mix.apportion(np.array([53, 24, 23]), 7)) == [3, 2, 2]
    assert source_mix.plan_mix(table(spark, [])).count() == 0


def test_licences_are_inherited(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print()"), ("a/b/y.py", "Licensed under the Apache License, Version 2.0"),
            ("z/x.py", None), ("z/COPYING", ""), (None, "MIT License"), ("a/w.py", "the license of a driver")]
    got = {r.path: (r.licence, r.how) for r in license_scan.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("MIT", "inherited"), "a/b/y.py": ("Apache-2.0", "notice"),
                   "z/x.py": (None, "none"), "z/COPYING": (None, "none"), "a/w.py": ("MIT", "inherited")}


def test_short_notices_and_identifiers(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n")
    texts = {"MIT": "# SPDX-License-Identifier: MIT\nx = 1", "GPL-2.0": "/* SPDX-License-Identifier: GPL-2.0-or-later */", "MIT OR Apache-2.0": "// SPDX-License-Identifier: MIT OR Apache-2.0",
             "GPL-3.0": "GPL v3", "BSD-2-Clause": bsd, "BSD-3-Clause": bsd + "3. Neither the name of the holder may be used to endorse products.",
             "Apache-2.0": "Released under the MIT License\nSPDX-License-Identifier: Apache-2.0"}
    rows = [(f"{k}/a.c", text) for k, text in enumerate(texts.values())]
    got = {r.path: r.licence for r in license_scan.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {f"{k}/a.c": name for k, name in enumerate(texts)}


@pytest.mark.parametrize("width", [40, 60, 76])
def test_wrapped_headers_are_named(spark, width):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} General Public License as published by the "
           "Free Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is distributed in the hope "
           "that it will be useful, but WITHOUT ANY WARRANTY.")
    headers = {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                   "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "GPL-2.0": gnu.format("program", "", "2"), "GPL-3.0": gnu.format("program", "", "3").replace("software;", "software:"),
        "LGPL-2.1": gnu.format("library", "Lesser", "2.1"), "LGPL-3.0": gnu.format("library", "Lesser", "3"),
        "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                        "conditions are met: 1. Redistributions of source code must retain the above copyright notice.",
    }
    rows = []
    for name, text in headers.items():
        wrapped = textwrap.wrap(text, width)
        rows += [(f"{name}/x.c", "/* Copyright (C) 2020 A. Writer\n * " + "\n * ".join(wrapped) + "\n */\nint x;"),
                 (f"{name}/lib/LICENSE", "\r\n".join(wrapped)), (f"{name}/lib/a/y.c", "int y;")]
    rows.append(("GPL-2.0/title/COPYING", "      GNU GENERAL PUBLIC LICENSE\n         Version 2, June 1991\n\n Everyone is permitted to copy this license document."))
    got = license_scan.file_licences(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in got} == {path: path.split("/")[0] for path, _ in rows}


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1500, 24))
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(2000 + k, points[3].tolist()) for k in range(30)] + [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None] * 24), (3004, [1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 3).collect()
    sound = {k: np.array(p) for k, p in rows if k < 3000}
    hits = []
    for query in {r.query_id for r in got}:
        best = sorted((float(np.linalg.norm(sound[query] - p)), k) for k, p in sound.items() if k != query)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert all(abs(np.linalg.norm(sound[query] - sound[k]) - s) < 1e-12 for _, k, s in own)
        hits.append(len({k for _, k in best} & {k for _, k, _ in own}) / 10)
        if query == 3:
            assert [k for _, k, _ in own] == list(range(2000, 2010))
    assert len(hits) == 16 and np.mean(hits) >= 0.9


def test_vectors_of_each_length_have_neighbours(spark):
    rows = [(k, [float(k)] * (1 + k % 3)) for k in range(1, 13)] + [(20, [1.0] * 9)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True), k=2).collect()
    assert {(r.query_id, r.vec_id) for r in got if r["rank"] == 1} >= {(1, 4), (2, 5), (3, 6)} and len(got) == 24


@pytest.mark.parametrize("n", [2, 5, 11, 40])
def test_few_vectors_are_all_compared(spark, n):
    points = np.random.default_rng(n).normal(size=(n, 24))
    rows = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): r.vec_id for r in neighbours.nearest(rows, F.lit(True)).collect()}
    near = {q: sorted((float(np.linalg.norm(points[q] - points[k])), k) for k in range(n) if k != q)[:10] for q in range(n)}
    assert got == {(q, rank): k for q in near for rank, (_, k) in enumerate(near[q], 1)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_vocabulary_has_pieces_of_letters_only():
    pieces = language_id.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert "▁the" in pieces and not any(re.search(r"[\d_]|[A-Z]", p) for p in pieces)


def test_only_groups_that_can_link_are_opened(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    # Group 1: near copies and a text with half of their words.  Group 3: two texts that share one passage.
    texts = {1: words("a", 60), 2: [*words("a", 58), "x"], 5: words("a", 30) + words("b", 40), 3: words("c", 20) + words("d", 50), 4: words("c", 20) + words("e", 50)}
    named = spark.createDataFrame([(k, " ".join(t)) for k, t in texts.items()], "doc long, words string")
    placed = spark.createDataFrame([(k, 3 if k in (3, 4) else 1, "0", True) for k in texts], "doc long, centre long, chunk string, asks boolean")
    opened = ngram_join.groups_to_open(named, placed, 5, 80).collect()
    assert sorted((r.centre, r.doc) for r in opened) == [(1, 1), (1, 2)]
    groups = {r.doc_id: r.component_id for r in ngram_join.similar_groups(named.withColumnsRenamed({"doc": "doc_id", "words": "text"})).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5}


@pytest.mark.parametrize("seed", range(20))
def test_the_union_bound_keeps_every_link(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = [np.unique(np.concatenate((rng.choice(base, rng.integers(5, 390), replace=False), rng.integers(0, 1 << 63, rng.integers(1, 60), dtype=np.uint64)))) for _ in range(9)]
    linked = [any(100 * len(np.intersect1d(a, b)) >= 60 * len(np.union1d(a, b)) for b in sets if b is not a) for a in sets]
    kept = ngram_join.qualifying([s.astype(np.uint16) for s in sets], 60)
    assert all(k or not one for k, one in zip(kept, linked, strict=True))


def peak_mb(work):
    """Megabytes that ``work`` allocates at most at one time."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_hashing_takes_little_memory():
    texts = pa.array([" ".join(f"w{k}x{n}" for n in range(400)) for k in range(1500)])
    assert texts.nbytes > 4e6
    assert peak_mb(lambda: [len(s) for s in word_shingles.shingle_sets(texts, 5)]) < 30


def test_repeated_ngrams_are_counted():
    texts = corpus(4) + ["common words in many texts"] * 3
    held = [h for own in word_shingles.shingle_sets(pa.array(texts), 2) for h in own.tolist()]
    seen, times = ngram_join.repeated_shingles(pa.array(texts), 2)
    assert dict(zip(seen.tolist(), times.tolist(), strict=True)) == {h: held.count(h) for h in set(held) if held.count(h) > 2}
    assert not len(ngram_join.repeated_shingles(pa.array([], pa.string()), 2)[0])
