"""Quality rules, licences, pieces and tokens: counts against plain versions, exact round trips, held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from shoppulse.llm import licenses, pieces, quality, tokens
from shoppulse.llm.queries import PIECE_MODEL, TOKEN_RANKS, tokenizer_file

TEXTS = [None, "", " \t\n", "one", "a b c a b c d\n\na b c\na b c\n x|y <#>", "É ß ü wörter 東京 " * 3, "the same line\n" * 40 + "end ▁ here"]
tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no folder of vocabulary files")


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "extra", "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_words string, kept string")


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


@pytest.mark.parametrize("text", TEXTS)
def test_text_counts(text):
    assert quality.text_counts(text) == plain_counts(text)


def test_trees_learn_held_out_rows_and_keep_falling():
    rng = np.random.default_rng(4)
    x = rng.uniform(size=(3000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.uniform(size=3000) < 0.05)).astype(float)
    trees = quality.fit_trees(x[:2000], y[:2000], [True, False])
    assert ((trees.score(x[2000:]) > 0.5) == (x[2000:, 0] < 0.5)).mean() > 0.95
    for other in (0.1, 0.9):
        line = np.column_stack([np.linspace(0, 1, 200), np.full(200, other)])
        assert (np.diff(trees.score(line)) <= 1e-12).all()
    assert (quality.fit_trees(x[:0], y[:0], [True, False]).score(x) > 0.99).all()


def test_quality_verdicts(spark):
    good = [" ".join(f"word{(i * k) % 127}" for i in range(120)) for k in range(2, 42)]
    bad = [" ".join(f"w{(i * k) % 127}###|" for i in range(120)) for k in range(2, 42)]
    docs = docs_of(spark, good + bad + TEXTS)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)] + [(1, None), (None, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.judge_documents(docs, labels).collect()}
    assert len(got) == 80 + len(TEXTS)
    assert all(got[i]["kept"] == (i < 40) for i in range(1, 80, 2))
    assert all(got[i]["base_failed"] and not got[i]["kept"] for i in range(80, 80 + len(TEXTS)))
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(40))
    assert quality.judge_documents(docs, labels.limit(0)).where("kept").count() == 80
    assert quality.judge_documents(docs.limit(0), labels).count() == 0


def test_licence_places_match_a_plain_search(spark):
    texts = TEXTS + [
        "CC-BY cc by, All rights reserved. ALL Rights\nreserved",
        "Licensed under the Apache License, Version 2.0.",
        "x released under the MIT license and the GNU General Public License, version 3",
        "general license for public rights",
        "Licensed under CC BY-NC 4.0.",
    ]
    got = {r["doc_id"]: r for r in licenses.find_licences(docs_of(spark, texts)).collect()}
    for i, text in enumerate(texts):
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
        want = {(label, at) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()}
        assert got[i]["n_words"] == len(words)
        assert {(m["label"], m["start"]) for m in got[i]["matches"] if m["phrase"]} == want
    labels = {i: {m["label"] for m in got[i]["matches"]} for i in got}
    n = len(TEXTS)
    assert labels[n + 1] == {"apache-2.0"} and labels[n + 2] == {"mit", "gpl"} and not labels[n + 3] and labels[n + 4] == {"cc-by", "cc-by-nc"}
    assert licenses.find_licences(docs_of(spark, ["x"]).limit(0)).count() == 0


def found_labels(spark, texts):
    """Labels of each text among documents that lack most licence words, which are rare then."""
    got = licenses.find_licences(docs_of(spark, texts + ["the terms of this work"] * 50)).collect()
    return [{m["label"] for m in r["matches"]} for r in sorted(got, key=lambda r: r["doc_id"])][: len(texts)]


def test_a_licence_name_is_enough_for_its_label(spark):
    want = {
        "Distributed under the terms of the MIT License.": {"mit"},
        "Mozilla Public License Version 2.0": {"mpl-2.0"},
        "it uses the Apache License 2.0": {"apache-2.0"},
        "available under a CC BY-NC 3.0 licence": {"cc-by", "cc-by-nc"},
        "Mozilla Public License Version 1.1": set(),
        "redistribution and use of rain water": set(),
    }
    assert dict(zip(want, found_labels(spark, list(want)))) == want


def test_usual_licences_and_identifiers_are_known(spark):
    want = {
        "SPDX-License-Identifier: MIT": {"mit"},
        "// SPDX-License-Identifier: Apache-2.0": {"apache-2.0"},
        "under the ISC licence": {"isc"},
        "Eclipse Public License - v 2.0": {"epl"},
        "This is free and unencumbered software released into the public domain.": {"unlicense"},
        "a Creative Commons Attribution 4.0 International License": {"cc-by"},
        "GNU Affero General Public License": {"agpl", "gpl"},
        "eine Lizenz mit Auflagen, a talk at MIT": set(),
    }
    assert dict(zip(want, found_labels(spark, list(want)))) == want


def test_reworded_licence_texts_are_found(spark):
    mit = """We hereby give permission, free of charge, to every person obtaining a copy of this program and its associated
    documentation files, to deal in the program without restriction, including the rights to use, copy, modify, merge,
    publish, distribute, sublicense or sell copies of it, and to permit persons to whom it is furnished to do so, subject to
    these conditions: the copyright notice above and this permission notice shall be included in all substantial portions."""
    bsd = """Redistribution and usage in source and binary forms, modified or not, are permitted provided that these conditions are
    met: Redistributions of the source code must retain the copyright notice above, this list of conditions and this
    disclaimer. Redistributions in binary form must reproduce that notice, this list of conditions and the disclaimer in the
    documentation or other materials provided with the distribution."""
    story = "The distribution of copies free of charge to any person, without restriction, was the notice in the documentation of the town."
    want = {
        "intro words " * 30 + mit: {"mit"},
        mit + " and more " * 300 + bsd: {"mit", "bsd"},
        story: set(),
        "artistic license taken by the director": set(),
        "sublicense merge publish furnished obtaining persons " * 50: set(),
    }
    assert dict(zip(want, found_labels(spark, list(want)))) == want


@tokenizers
def test_sampled_pieces_restore_the_text(spark):
    import sentencepiece

    texts = TEXTS + ["  two  spaces ", "tab\tand\x00zero", "▁▁ marks ▁", "😀 unusual 𐍈 letters", "internationalisation " * 50, "z" * 3000]
    path = tokenizer_file(PIECE_MODEL)
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    first = {r["doc_id"]: r for r in pieces.sample_pieces(docs_of(spark, texts), path, sharpness=0.3).collect()}
    again = {r["doc_id"]: r for r in pieces.sample_pieces(docs_of(spark, texts).repartition(3), path, sharpness=0.3).collect()}
    assert first == again
    for i, text in enumerate(texts):
        assert first[i]["restored"] and plain.decode(first[i]["pieces"]) == (text or "")
    words = np.split(np.array(first[len(texts) - 2]["pieces"]), 1)[0]
    assert len(words) > 50 and len({tuple(x) for x in words[: len(words) // 5 * 5].reshape(-1, 5).tolist()}) > 1


@tokenizers
def test_sampling_follows_the_weights_of_the_ways():
    with open(tokenizer_file(PIECE_MODEL), "rb") as file:
        vocabulary = pieces.Vocabulary(file.read(), sharpness=0.2)
    word = "▁the"
    weight = {p: w for p, (_, w) in vocabulary.weight.items()}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in weight and (len(rest) == len(word) or rest[0] != "▁"):
                for tail, w in ways(rest[k:]):
                    yield (vocabulary.weight[rest[:k]][0], *tail), weight[rest[:k]] * w

    exact = dict(ways(word))
    drawn = Counter(tuple(p.tolist()) for p in vocabulary.encode(["the"] * 20_000, list(range(20_000))))
    total = sum(exact.values())
    assert set(drawn) <= set(exact)
    assert all(abs(drawn[way] / 20_000 - w / total) < 0.02 for way, w in exact.items())


@tokenizers
def test_section_counts_add_up(spark):
    path = tokenizer_file(TOKEN_RANKS)
    with open(path, "rb") as file:
        encoding, _ = tokens.load_encoding(file.read())
    for owner in ("first", "last"):
        for r in tokens.count_tokens(docs_of(spark, TEXTS), path, owner=owner).collect():
            text = TEXTS[r["doc_id"]] or ""
            ids = encoding.encode_ordinary(text)
            spans = np.cumsum([0] + [len(encoding.decode_single_token_bytes(t)) for t in ids])
            assert r["n_tokens"] == len(ids) == sum(s["n_tokens"] for s in r["sections"])
            assert "".join(text[s["start"] : s["start"] + s["length"]] for s in r["sections"]) == text
            for s in r["sections"]:
                low, high = len(text[: s["start"]].encode()), len(text[: s["start"] + s["length"]].encode())
                at = spans[:-1] if owner == "first" else spans[1:] - 1
                assert s["n_tokens"] == ((at >= low) & (at < high)).sum()
