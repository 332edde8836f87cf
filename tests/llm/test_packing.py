"""Packed sequences: ids as the tokenizer gives them, every token once, and close to the fewest sequences."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoppulse.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "Hello, World! it's 12  o'clock\n\tnow", "", None, " ", "Straße é é ̈x", "<|endoftext|> a<|endoftext|>b", "a " * 30, "x" * 400, "HELLO world! " * 7
]


def best_fit_decreasing(sizes: list[int], capacity: int) -> int:
    """How many sequences the usual packing needs: the longest first, each where least room is left."""
    gaps: list[int] = []
    made = 0
    for size in sorted(sizes, reverse=True):
        at = bisect.bisect_left(gaps, size)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        made += gap == capacity
        if gap > size:
            bisect.insort(gaps, gap - size)
    return made


def test_words_encoded_once_give_the_ids_of_the_text():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    plain = Tokenizer.from_file(TOKENIZER)
    rng = np.random.default_rng(7)
    signs = ["A", "h", "H\u0331", "'S", "'", ".", "!?", ",", " ", " ", "\n", "\u0300", "é", "É", "7", "<|endoftext|>", "<|ENDOFTEXT|>", "|>", "İ", "Σ", "\u212a", "\x85", "\u3000", "가", "\x00"]
    mixed = ["".join(rng.choice(signs, 9)) for _ in range(20_000)]
    for texts in (TEXTS, TEXTS[::-1], [None], [], mixed):
        got = encoder.encode(pa.array(texts, pa.string()))
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(g, "<u4").tolist() for g in encoder.encode(pa.array(TEXTS, pa.string()).slice(3, 2))] == [plain.encode(t, add_special_tokens=False).ids for t in TEXTS[3:5]]


def test_known_words_are_not_encoded_again(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        content = file.read()
    plain = Tokenizer.from_str(content)
    encoded = []
    encode_words = packing.WordEncoder.encode_words
    monkeypatch.setattr(packing.WordEncoder, "encode_words", lambda self, words: encoded.append(sorted(words)) or encode_words(self, words))
    calls = [["über. Über%%% über", "it's über."], ["it's new: über%%%", None], ["new"]]
    for known_bytes, expected in ((1 << 20, [["%%%", ".", "it's", "Über", "über"], ["", ":", "new"], []]), (0, None)):
        encoder = packing.WordEncoder(content, known_bytes)
        for texts in calls:
            got = encoder.encode(pa.array(texts, pa.string()))
            assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert expected is None or encoded == expected


def test_punctuation_behind_any_letter_gives_the_ids_of_the_text():
    with open(TOKENIZER, encoding="utf-8") as file:
        content = file.read()
    plain = Tokenizer.from_str(content)
    signs = [chr(c) for c in range(33, 127) if not chr(c).isalnum()]
    texts = [" ".join(f"a{chr(c)}{sign} {chr(c)}'s{sign}{sign}" for sign in signs) for c in (*range(33, 127), *range(0xA0, 0x250))]
    got = packing.WordEncoder(content).encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("bucket_pieces", [10_000, 40])
def test_sequences_hold_every_token_once(spark, bucket_pieces, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["alpha", "beta,", "Gamma", "it's", "7"]
    texts = TEXTS + [" ".join(rng.choice(words, int(n))) for n in rng.integers(0, 90, 300) * rng.random(300)]
    rows = [(i if i % 50 else None, t, 7, "clash") for i, t in enumerate(texts)] + [(3, texts[20], 7, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, ids string")
    pieces = packing.encode_pieces(docs, TOKENIZER, capacity=64)
    got = packing.pack_pieces(pieces, 64, bucket_pieces).collect()
    plain = Tokenizer.from_file(TOKENIZER)

    whole = defaultdict(list)
    for r in got:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 64 * r["piece"]
        whole[r["doc_id"], r["piece"]].append(np.frombuffer(r["ids"], "<u4").tolist())
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        for k in range(0, len(ids), 64):
            assert ids[k : k + 64] in whole[i if i % 50 else None, k // 64]
    assert sum(r["length"] for r in got) == sum(len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)

    inside = defaultdict(list)
    for r in got:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in inside.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
    assert len(inside) <= 1.02 * best_fit_decreasing([r["length"] for r in got], 64) + 1
    joined = packing.training_sequences(packing.pack_pieces(pieces, 64, bucket_pieces))
    assert sum(len(r["ids"]) for r in joined.collect()) == 4 * sum(r["length"] for r in got)
    assert packing.pack_pieces(pieces.limit(0), 64).count() == 0


def test_each_item_goes_where_the_squares_are_smallest():
    rng = np.random.default_rng(6)
    sizes = rng.integers(1, 12, 300)
    bins, starts = packing.sum_of_squares(sizes, 12)
    fill = defaultdict(int)

    def squares(levels):
        return sum(v * v for v in np.bincount([12 - f for f in levels if f < 12], minlength=1).tolist())

    for size, b, start in zip(sizes.tolist(), bins.tolist(), starts.tolist()):
        assert fill[b] == start and start + size <= 12
        choices = [squares([*(f for k, f in fill.items() if k != c), fill[c] + size]) for c in fill if fill[c] + size <= 12]
        choices.append(squares([*fill.values(), size]))
        fill[b] += size
        assert squares(fill.values()) == min(choices)


def test_pieces_without_a_usable_length_stay(spark):
    rows = [(1, None), (2, 0), (3, 9), (4, 8), (5, 3), (6, 5)]
    got = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, length int"), 8).collect()
    places = {r["doc_id"]: (r["sequence_id"], r["offset"]) for r in got}
    assert len(places) == 6 and places[5][0] == places[6][0] and len({s for s, _ in places.values()}) == 5
