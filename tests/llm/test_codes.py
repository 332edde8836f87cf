"""Codes of vectors against a plain version that keeps every vector and distance."""

from __future__ import annotations

import numpy as np
import pytest

from shoppulse.llm import codes, queries


def plain_codes(ids, vectors, parts, entries, rounds):
    """Codebooks and, for each vector, its codes and error."""
    order = np.argsort(ids, kind="stable")
    whole = np.floor(np.asarray(vectors, float) * codes.SCALE).astype(np.int64).reshape(len(ids), parts, -1)
    books = whole[order[:entries]].transpose(1, 0, 2).copy()

    def nearest():
        far = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = nearest()
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = whole[code[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = [int(total) // len(mine) for total in mine.sum(axis=0)]
    return books, *nearest()


@pytest.mark.parametrize("n", [400, 9, 1])
def test_codes_match_the_plain_version(spark, n):
    rng = np.random.default_rng(n)
    x = np.round(rng.normal(size=(n, 16)), 1).astype(np.float32)  # rounded, so that there are ties and equal vectors
    ids = rng.permutation(n) * 3 - 50
    rows = [(int(i), int(i) % 3 if i % 4 else None, v.tolist(), "clash") for i, v in zip(ids, x)]
    odd = [None, [float("nan")] + [0.0] * 15, [None] * 16, [float("inf")] * 16]
    rows += [(-1000 - i, 1, v, "clash") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, codes string").repartition(5)
    got = codes.compress_vectors(df, parts=4, entries=12, rounds=3)
    books, code, error = plain_codes(ids, x, 4, 12, 3)
    assert got.codebooks.tolist() == books.tolist()
    found = {r["vec_id"]: (list(r["codes"]), r["error"]) for r in got.rows.collect()}
    assert found == {int(i): (c.tolist(), int(e)) for i, c, e in zip(ids, code, error)}


def test_vectors_of_other_lengths_and_empty_tables(spark):
    schema = "vec_id long, label int, embedding array<double>"
    df = spark.createDataFrame([(1, 1, [1.0, 2.0, 3.0]), (2, 1, []), (3, None, [1e300, -1e300]), (None, 1, [1.0, 2.0, 3.0, 0.0])], schema)
    got = codes.compress_vectors(df, parts=2, entries=4, rounds=2)
    assert {r["error"] for r in got.rows.collect()} == {0} and got.codebooks.shape == (2, 4, 2)
    assert codes.compress_vectors(df.limit(0)).rows.count() == 0
    assert codes.compress_vectors(df.where("vec_id = 2")).rows.count() == 1


def test_stored_vectors_keep_their_codebooks_and_errors(spark, small_tables):
    import hashlib
    import os

    got = queries.vector_codes(spark, small_tables).collect()
    rows = spark.read.parquet(os.path.join(small_tables, "embeddings.parquet")).collect()
    books, code, error = plain_codes(np.array([r["vec_id"] for r in rows]), [r["embedding"] for r in rows], 8, 16, 6)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    per_label: dict = {}
    for r, e in zip(rows, error.tolist()):
        per_label[r["label"]] = per_label.get(r["label"], 0) + e
    want = {r["vec_id"]: ("".join(f"{c:02x}" for c in cs), e, per_label[r["label"]], digest) for r, cs, e in zip(rows, code.tolist(), error.tolist())}
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in got} == want
