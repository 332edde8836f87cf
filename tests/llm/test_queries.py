"""What the ready-made corpus queries return, column by column, on small stored tables."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoppulse.llm import queries
from tests.llm.test_duplicates import brute_fingerprint
from tests.llm.test_texts import plain_counts

TEXTS = {
    3: "One two three four five.",
    4: None,
    5: "Free under CC-BY, see cc by 4.0; released under the MIT License. All rights reserved",
    9: "one TWO three four five.",
    12: "ünï 😀 words " * 30,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))

    store("documents", [(i, t, "en", "web", 0) for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string, n_chars long")
    store("labels", [(3, 1, 0), (5, 0, 0)], "doc_id long, quality int, toxic int")
    store("pages", [(1, "https://a.example.com", "<nav>x</nav><p>a &#x1F600;\n b<p>c"), (2, None, None)], "page_id long, url string, html string")
    return root


def test_simhash_groups(spark, folder):
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_groups(spark, folder).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: f"{brute_fingerprint(t or ''):016x}" for i, t in TEXTS.items()}
    assert got[9] == got[3] and got[3][1] == 3 and got[4] == ("0" * 16, 4)


def test_licence_labels(spark, folder):
    got = {r["doc_id"]: r.asDict() for r in queries.licence_labels(spark, folder).collect()}
    assert got[5] | {"score": None} == {
        "doc_id": 5, "n_words": 17, "n_base": 3, "first_word": 2, "last_word": 14, "base_labels": "cc-by,reserved", "labels": "cc-by,mit,reserved", "score": None
    }
    assert 0 < got[5]["score"] <= 1
    assert got[4] == {"doc_id": 4, "n_words": 0, "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "", "score": 0.0}


def test_page_texts(spark, folder):
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in queries.page_texts(spark, folder).collect()}
    assert got == {1: ("https://a.example.com", "a 😀 b\nc", 7), 2: (None, "", 0)}


def test_quality_verdicts(spark, folder):
    got = {r["doc_id"]: r for r in queries.quality_verdicts(spark, folder).collect()}
    for i, text in TEXTS.items():
        counts = plain_counts(text)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert got[i]["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0]) and not (got[i]["base_failed"] and got[i]["kept"])


def test_source_mix(spark, folder):
    for r in queries.source_mix(spark, folder).collect():
        assert r["size"] == plain_counts(TEXTS[r["doc_id"]])[0] and r["source_size"] == r["target"] == sum(plain_counts(t)[0] for t in TEXTS.values())


def test_training_shards(spark, folder):
    for r in queries.training_shards(spark, folder).collect():
        data = (TEXTS[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "rows", None) and r["slot"] == 0


def test_packed_documents(spark, folder):
    plain = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    got = {r["doc_id"]: r.asDict() for r in queries.packed_documents(spark, folder).collect()}
    assert len({r["sequence_id"] for r in got.values()}) == 1
    for i, text in TEXTS.items():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = {"doc_id": i, "piece": 0, "start": 0, "length": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        assert {c: got[i][c] for c in want} == want


def test_pipeline_keeps_its_columns_and_the_order_of_the_mix(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables).checkpoint()
        assert set(columns) <= set(docs.columns)
    last = corpus_pipeline.run(spark, small_tables).collect()
    assert all(r["restored"] for r in last)
    # The stored result has every document where the mix put it.
    assert sorted((r["position"], r["doc_id"]) for r in last) == sorted((r["position"], r["doc_id"]) for r in docs.collect())
