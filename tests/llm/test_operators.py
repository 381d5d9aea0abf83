"""Corpus operators on small made-up texts, against brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import known_language, new_lines
from flightdeck.llm import minhash_dedup, sentencepiece_codec
from flightdeck.llm.decontamination import scan_for_benchmarks, without_spans
from flightdeck.llm.language_id import identify_language, learn_languages
from flightdeck.llm.licenses import scan_licenses
from flightdeck.llm.line_dedup import CANDIDATES, _meetings, remove_repeated_lines, repeated_lines
from flightdeck.llm.minhash_dedup import near_duplicates
from flightdeck.llm.passage_dedup import remove_repeated_passages
from flightdeck.llm.quality import learn_quality, score_quality
from flightdeck.llm.sentencepiece_codec import decode, encode
from flightdeck.llm.sharding import balanced_shards
from flightdeck.llm.vector_dedup import near_vectors

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DOCS = "doc_id bigint, text string, removed int, __text string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random prose, copies, near copies, very long, empty and missing ones."""
    random = np.random.default_rng(0)
    prose = [" ".join(random.choice(["alpha", "Beta", "gamma", "délta", "x1", "of", "the"], 1) [0] + str(random.integers(60)) for _ in range(40)) for _ in range(30)]
    changed = [" ".join([*t.split()[:-1], "changed"]) for t in prose[:8]]
    return [*prose, *prose[:5], *changed, prose[9] + "\n" + prose[10] + "\n\n" + changed[0], "long " * 60_000, "", None, "...", "one", "ONE", "　", "😀 é"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a repeated row, a row without id, and columns named like the operators' own."""
    rows = [(i, t, 7, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0], 7, "mine")], DOCS).repartition(3)


def test_benchmark_windows(spark, documents, texts):
    items = [(1, " ".join(texts[2].split()[5:17])), (2, "one"), (3, None), (4, ""), (None, texts[4]), (10, " ".join(texts[2].split()[5:17]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item) if item is not None else None)
    for block_bytes in (1 << 20, 100):
        for row in scan_for_benchmarks(documents, benchmark, block_bytes=block_bytes).where("doc_id is not null").collect():
            w, hit, found = words(texts[row.doc_id]), set(), set()
            for n in {len(k) for k in windows}:
                for i in range(len(w) - n + 1):
                    if named := windows.get(tuple(w[i : i + n])):
                        hit |= set(range(i, i + n))
                        found |= named - {None}
            assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
    cut = scan_for_benchmarks(documents, benchmark).where("doc_id = 2").select("n_hit", without_spans("text", "spans").alias("rest")).first()
    assert len(words(cut.rest)) == 40 - cut.n_hit
    assert scan_for_benchmarks(documents, benchmark.limit(0)).where("n_hit > 0").isEmpty()


def test_repeated_lines(documents, texts):
    lines = [((i, n), frozenset(words(line))) for i, t in enumerate(texts) for n, line in enumerate((t or "").split("\n")) if words(line)]
    expected = {place for k, (place, s) in enumerate(lines) if any(len(s & o) >= 0.8 * len(s | o) for _, o in lines[:k])}
    assert {(r.doc_id, r.line) for r in repeated_lines(documents).collect()} == expected
    cut = {r.doc_id: r.text for r in remove_repeated_lines(documents).collect()}
    for i, text in enumerate(texts):
        assert words(cut[i]) == [w for n, line in enumerate((text or "").split("\n")) if (i, n) not in expected for w in words(line)]


def test_a_line_meets_several_earlier_lines_at_once(spark):
    n = CANDIDATES + 2
    rows = [(i, 0, 100 + i, 10, 0, 0, 0, 7) for i in range(n)] + [(n, 0, 100, 10, 0, 0, 0, 7)]
    entries = spark.createDataFrame(rows, "id bigint, line int, set bigint, size int, sketch_a bigint, sketch_b bigint, position int, word int")
    found = {(r.a - 100, r.b - 100, r.more) for r in _meetings(entries, 0.8).collect()}
    assert found == {(a, b, b == CANDIDATES - 1 and a > CANDIDATES) for a in range(n) for b in range(min(a, CANDIDATES))}


def test_the_first_line_by_id_stays_in_any_row_order(spark):
    line = "one two three four five six seven eight nine ten"
    rows = [(5, line), (3, line), (4, line + " eleven"), (8, "\n" + line.upper() + " eleven twelve"), (8, "words of its own")]
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id bigint, text string").coalesce(1)
        assert {(r.doc_id, r.line) for r in repeated_lines(docs).collect()} == {(4, 0), (5, 0), (8, 1)}
    again = [(1, f"\n\n{line}"), (1, f"{line}\n{line} eleven")]
    found = repeated_lines(spark.createDataFrame(again, "doc_id bigint, text string").coalesce(1)).collect()
    assert {(r.doc_id, r.line) for r in found} == {(1, 1), (1, 2)}


def test_copies_leave_no_blank_documents(spark):
    text = "The first paragraph.\n\nAnother one follows.\n\n---\n\nHere is the third."
    rows = [(1, text, 0), (2, text, 0), (3, text + "\nNothing else has this line.", 0), (4, "\n", 0)]
    out = new_lines(spark, spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint"), "").collect()
    assert {r.doc_id for r in out} == {1, 3, 4}


def test_near_duplicates(documents, texts):
    sets = {i: Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) for i, t in enumerate(texts) if (w := words(t))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sum((sets[a] & sets[b]).values()) >= 0.8 * sum((sets[a] | sets[b]).values()):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.group_id for r in near_duplicates(documents).collect()} == group


def test_near_duplicates_in_a_large_group_of_similar_texts(spark, monkeypatch):
    """Edited versions of one made-up text, from barely to almost the same."""
    monkeypatch.setattr(minhash_dedup, "BLOCK_RUNS", 400)
    random = np.random.default_rng(5)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(220):
        text = list(base)
        for place in random.choice(120, random.integers(1, 9), replace=False):
            text[place] = f"x{random.integers(1000)}"
        rows.append((i, " ".join(text)))
    sets = [{tuple(w[k : k + 5]) for k in range(116)} for _, t in rows if (w := t.split())]
    group = np.arange(len(rows))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group[(group == group[a]) | (group == group[b])] = min(group[a], group[b])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group.tolist())) and 20 < len(set(group.tolist())) < 200


def test_repeated_passages(spark):
    passage = "This passage has four sentences here. It goes on for quite a few words more. Nobody wrote it twice by hand. It ends with these last few words now."
    rows = [(1, f"First text. {passage} The end."), (2, f"Second one.\n{passage}\nAnother end."), (3, "Short. Short. Short."), (4, None), (5, "")]
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert out[1].text == rows[0][1] and out[3].text == rows[2][1] and out[4].text is None and out[5].text == ""
    assert out[2].text == "Second one.\nAnother end." and out[2].removed == 4


def test_short_last_sentences_of_a_repeated_passage_go(spark):
    passage = " ".join(f"word{i}" for i in range(40)) + ". Then a short one. And the last."
    rows = [(1, f"Before it. {passage} One way on."), (2, f"Ahead of it.\n{passage}\nAnother way on."), (3, passage), (4, "And the last.")]
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert out[1].removed == out[4].removed == 0
    assert (out[2].text, out[2].removed, out[3].text, out[3].removed) == ("Ahead of it.\nAnother way on.", 3, "", 3)


def test_token_ids_match_the_library(documents, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    for row in decode(encode(documents, model), model).where("doc_id is not null").collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") and row.decoded == library.decode(row.ids)
    apart, at_once = decode(encode(documents, model), model), encode(documents, model, decoded=True)
    assert at_once.columns == apart.columns and at_once.exceptAll(apart).isEmpty() and at_once.count() == apart.count()


def test_token_ids_are_right_after_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_WORDS", 40)
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED_LETTERS", 400)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = sentencepiece_codec.Codec(file.read())
    random = np.random.default_rng(3)
    for _ in range(40):
        made_up = [" ".join(f"often {''.join(random.choice(list('abcdeé'), random.integers(1, 9)))}" for _ in range(9)), "", "z" * 500]
        ids, counts = codec.encode(made_up)
        assert ids.tolist() == [i for t in made_up for i in codec.library.encode(t)] and counts.tolist() == [len(codec.library.encode(t)) for t in made_up]
    assert len(codec.known) < 80 and "▁often" in codec.known


def test_language(spark):
    random = np.random.default_rng(1)
    letters = {"aa": "abcde", "zz": "vwxyzé"}
    rows = [(lang, " ".join("".join(random.choice(list(letters[lang]), 5)) for _ in range(12))) for lang in letters for _ in range(60)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    learned = learn_languages(frame.union(spark.createDataFrame([(None, "abc"), ("aa", None)], frame.schema)))
    assert identify_language(frame, learned).where("lang <> lang_pred").isEmpty()
    odd = identify_language(spark.createDataFrame([("x", None), ("x", ""), ("x", "12 !?")], frame.schema), learned).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}
    assert identify_language(frame, learn_languages(frame.limit(0))).where("lang_pred <> 'und'").isEmpty()


def test_texts_of_unlearned_languages_stay(spark):
    english = "The committee will publish the report after the meeting in the spring"
    others = ["Все люди рождаются свободными и равными", "人人生而自由在尊严和权利上一律平等", "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι"]
    texts = [english, *others, "12 !?", "", None, "xqzkj wvvbn qqxz jjkw zxcv"]  # the last one is made up as noise
    for labels, kept in (({0: "en"}, {0, 1, 2, 3}), ({}, {0, 1, 2, 3, 7})):
        docs = spark.createDataFrame([(i, t, labels.get(i)) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
        assert {r.doc_id for r in known_language(spark, docs, "").collect()} == kept


def test_quality(spark):
    random = np.random.default_rng(2)
    rows = [(int(good), " ".join(w + ("" if good else "!!") for w in random.choice(["a", "b", "c", "d"], 20))) for good in random.random(400) > 0.2]
    frame = spark.createDataFrame(rows, "quality int, text string")
    scored = score_quality(frame, learn_quality(frame.union(spark.createDataFrame([(None, "x")], frame.schema)))).collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert all(0 <= r.score <= 1 for r in score_quality(spark.createDataFrame([(1, None), (1, "")], frame.schema), learn_quality(frame.limit(0))).collect())


def test_shards(spark, documents):
    rows = balanced_shards(documents.where("doc_id <> 44 or doc_id is null"), 4).toPandas()
    assert len(rows) == documents.where("doc_id <> 44 or doc_id is null").count()
    size = rows.groupby("shard")["size"].sum().reindex(range(4), fill_value=0)
    assert size.max() - size.min() <= 2 * rows["size"].max()
    assert all(sorted(s) == list(range(len(s))) for _, s in rows.groupby("shard")["slot"])
    assert balanced_shards(documents.limit(0), 4).count() == 0
    copies = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('text ', id)) as text")
    size = balanced_shards(copies, 6, range_rows=100).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(size) == 6 and size.max() - size.min() <= 60


def test_near_vectors(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(300, 16))
    x[200:260] = x[5] + random.normal(size=(60, 16)) * 0.02
    x[260:270] = x[7]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    frame = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id bigint, embedding array<double>")
    found = near_vectors(frame, shard_rows=100).toPandas().set_index("vec_id").sort_index()
    expected = near.sum(1) - 1
    assert np.minimum(found["n_links"][:300], expected).sum() >= 0.99 * expected.sum() and (found["n_links"][:300] <= expected).all()
    assert (found.loc[200:259, "component_id"] == 5).all() and (found.loc[260:269, "component_id"] == 7).all()
    assert (found.loc[900:, "n_links"] == 0).all() and list(found.loc[900:, "component_id"]) == [900, 901, 902, 903, 904]


def test_licenses(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE", "GNU General Public License\nVersion 3, 29 June 2007"), ("a/b/x", "plain words"),
            ("c/y", "# Licensed under the Apache License, Version 2.0.\nimport x"), ("c/z", None), (None, ""), ("c/w", "")]
    found = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["c/y"] == ("Apache-2.0", None) and found["a/b/x"] == ("GPL-3.0", "a") and found["c/z"] == found["c/w"] == ("MIT", "") and found[None] == (None, None)


@pytest.mark.parametrize("license, text", [
    ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
    ("GPL-3.0", "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
                "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."),
    ("MIT", "Like most of our tools, this one is released under the MIT License and comes without any warranty at all."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nThis incorporates the terms of version 3 of the GNU General Public License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "This work is under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("BSD-2-Clause", "BSD 2-Clause License\nAll rights reserved."),
    ("BSD-3-Clause", "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted. Neither the name of Example nor the "
                     "names of others may be used to endorse or promote products derived from this software without specific prior written permission."),
    (None, "SPDX-License-Identifier: Zlib"),
    (None, "Licensed under CC BY 2.5"),
    (None, "The licence of a pilot is no licence of a text, and the public in general knew version 3 of the story."),
])
def test_license_notices(spark, license, text):
    """Made-up files with usual notices."""
    frame = spark.createDataFrame([("x", "word " * 50), ("y", f"{'before it ' * 30}{text} {'after it ' * 30}"), ("z", text)], "path string, text string")
    assert {r.path: r.license for r in scan_licenses(frame).collect()} == {"x": None, "y": license, "z": license}


def test_full_license_texts(spark):
    house = " ".join(f"clause{i} grants right{i}" for i in range(60))
    rows = [("a/COPYING", house.replace("clause7", "Clause 7")), ("a/x", None), ("b/x", house)]
    found = {r.path: (r.license, r.inherited_from) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string"), full_texts={"house": house}).collect()}
    assert found == {"a/COPYING": ("house", "a"), "a/x": ("house", "a"), "b/x": (None, None)}


@pytest.mark.parametrize("work", [repeated_lines, near_duplicates, remove_repeated_passages, remove_repeated_lines])
def test_empty_tables(documents, work):
    assert work(documents.limit(0)).count() == 0
