"""SimHash groups, vector groups and the components below them, against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import xxhash

from shoppulse.llm import components, simhash, smallworld, vectors

DOCS = "doc_id long, text string, fingerprint string, component string"


def brute_components(ids, linked):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", "  \n", "One", "two Words", "a b c a b c a b c d", "Straße ÄÖ é word " * 9])
def test_fingerprint_is_the_majority_of_shingle_bits(text):
    assert simhash.fingerprint(text) % (1 << 64) == brute_fingerprint(text)


def test_fingerprint_of_a_long_text_is_counted_in_blocks(monkeypatch):
    text = " ".join(str(i * i % 997) for i in range(1000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 64)
    assert simhash.fingerprint(text) == whole


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 200), (7, 7)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for a, b in links for x in (a, b)}
    assert got == brute_components(nodes, links)
    a, b = components.local_stars(np.array([5, 9, 2]), np.array([9, 7, 3]))
    assert dict(zip(a.tolist(), b.tolist())) == {2: 2, 3: 2, 5: 5, 7: 5, 9: 5}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_index_finds_every_close_pair(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    made = [int(b) ^ sum(1 << int(i) for i in rng.choice(64, k, replace=False)) for b in base for k in (0, 1, 2, 3)]
    near = [a ^ (1 << i) ^ (1 << j) for a in made[:1] for i, j in combinations(range(16), 2)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in made + near})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    close = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 2]
    want = brute_components(values, close)
    assert {v: got.get(v, v) for v in values} == want


def test_documents_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text), (2, text.upper()), (2, text.upper()), (None, text), (5, None), (4, " \n"), (6, "x"), (None, "alone here"), (2, "other words of two")]
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)
    found = simhash.simhash_components(docs).collect()
    assert len(found) == len(rows)
    groups = sorted(((r["doc_id"], r["component_id"]) for r in found), key=str)
    assert groups == sorted([(3, 2), (2, 2), (2, 2), (None, 2), (5, 4), (4, 4), (6, 6), (None, None), (2, 2)], key=str)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] for r in kept.collect())) == sorted([text.upper(), " \n", "x", "alone here", "other words of two"])
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_graph_search_finds_the_nearest():
    x = np.random.default_rng(2).normal(size=(1500, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = smallworld.Graph.build(x).search(x, 48)[0]
    nearest = np.argsort(-(x @ x.T), axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(nearest.tolist(), found.tolist())]) > 0.9
    assert len(smallworld.Graph.build(x[:1]).search(x[:3], 4)[0]) == 3


@pytest.mark.parametrize("shard_vectors", [1_000_000, 60])
def test_vector_groups_match_brute_force(spark, shard_vectors):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    x = np.repeat(centres, 8, axis=0) + rng.normal(size=(320, 16)) * rng.choice([0.02, 0.12], 320)[:, None]
    x = np.vstack([x, x[:20]]).astype(np.float32)
    labels = [int(i) for i in rng.integers(0, 2, len(x))]
    rows = [(i, label, v.tolist()) for i, (label, v) in enumerate(zip(labels, x))]
    same = rows[0][2]
    odd = [None, [], [0.0] * 16, [float("nan")] + same[1:], [float("inf")] + same[1:], [None] + same[1:], same[:8]]
    rows += [(1000 + i, labels[0], v) for i, v in enumerate(odd)] + [(2000, None, same)]
    df = spark.createDataFrame([(*r, -1) for r in rows], "vec_id long, label int, embedding array<float>, node int")
    got = {r["vec_id"]: r for r in vectors.vector_components(df, shard_components=shard_vectors * 16).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= vectors.MIN_COSINE
    links = [(a, b) for a, b in combinations(range(len(x)), 2) if near[a, b] and labels[a] == labels[b]]
    found = sum(got[i]["n_links"] for i in range(len(x)))
    assert found == 2 * len(links)
    assert {i: got[i]["component_id"] for i in range(len(x))} == brute_components(range(len(x)), links)
    for i in [*range(1000, 1000 + len(odd)), 2000]:
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_no_search_passes_without_an_audit(monkeypatch):
    x = np.random.default_rng(8).normal(size=(3000, 8)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = smallworld.Graph.build(x)
    # A search that finds nothing but strangers must be found out, whichever queries it is asked.
    monkeypatch.setattr(graph, "search", lambda queries, beam: (np.zeros((len(queries), beam), int), np.full((len(queries), beam), -1.0, np.float32)))
    for first in (1, 5, 20):
        rows, hits = smallworld.all_within(graph, x[first : first + 15], 0.98, 0.99)
        assert set(range(15)) <= {int(r) for r, h in zip(rows, hits) if h == r + first}
