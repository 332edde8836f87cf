"""Quality rules: gradient-boosted trees over document statistics, with fixed minimum rules.

The trees are fitted on a bounded sample of labelled documents and flattened into node
arrays, so that a task scores whole batches with a few array look-ups per tree. The score
may only fall as a text gets more symbols, repeated lines, repeated phrases or capitals:
for these statistics, splits that would raise it are not allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrow import with_columns

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_SCORE = 0.5
# Labelled documents that the trees are fitted on, at most. Their statistics go to the driver.
TRAINING_DOCUMENTS = 20_000
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WINDOW_WORDS = 3
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Document statistics that the trees see, and whether the score may only fall as they rise.
FEATURES = {
    "log_words": False,
    "word_length": False,
    "symbols_per_word": True,
    "repeated_lines": True,
    "repeated_phrases": True,
    "capitals": True,
    "marks_per_word": True,
    "different_words": False,
    "function_words": False,
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """COUNTS of a whole text: words, their code points, symbols, repeated lines, words in repeated phrases.

    Words are runs of anything but ASCII white space. A line counts as repeated if it has a
    word and an earlier line is equal to it. A phrase is three words that stand together at
    two places or more; each of its words counts once, wherever phrases overlap.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    chars = len(text or "") - (len(data) - len(data.translate(None, WHITE_SPACE)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = 0
    if n > WINDOW_WORDS:
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
        _, first = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
        _, phrase, count = np.unique(first[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(count[phrase] > 1)
        inside = np.zeros(n, bool)
        for i in range(WINDOW_WORDS):
            inside[starts + i] = True
        repeated = int(inside.sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def text_features(text: str | None, counts: tuple[int, int, int, int, int]) -> list[float]:
    """FEATURES of a text, given its counts."""
    n, chars, symbols, dup_lines, repeated = counts
    data = (text or "").encode()
    letters = len(data) or 1
    capitals = letters - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(data) - len(data.translate(None, b"!?;:=_~^@/\\{}[]()0123456789"))
    words = data.lower().split()
    per_word = 1 / max(n, 1)
    return [
        float(np.log1p(n)),
        chars * per_word,
        symbols * per_word,
        dup_lines / (data.count(b"\n") + 1),
        repeated * per_word,
        capitals / letters,
        marks * per_word,
        len(set(words)) * per_word,
        sum(len(w) < 4 for w in words) * per_word,
    ]


@dataclass
class Trees:
    """Boosted trees as node arrays. Trees are complete; node i has the children 2i+1 and 2i+2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; at most this goes left
    value: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, good: np.ndarray, falling: list[bool], n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> Trees:
    """Fit boosted trees to 0/1 labels with Newton steps on binned features.

    Under a split on a ``falling`` feature, no value on the right may exceed one on the
    left: splits that break this are skipped, and the middle of both sides bounds all
    values below them. Labels of one kind only, or none, give a constant score.
    """
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3) if len(good) else 0.999
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    value = np.zeros((n_trees, inner + 1))
    if len(np.unique(good)) < 2:
        return Trees(base, feature[:0], threshold[:0], value[:0])
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T]
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)], axis=1)
    total = np.full(len(rows), base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = good - p, p * (1 - p)
        pending = [(0, np.arange(len(rows)), -np.inf, np.inf)]
        while pending:
            node, at, low, high = pending.pop()
            best = float(np.clip(slope[at].sum() / (curve[at].sum() + ridge), low, high))
            if node >= inner:
                value[t, node - inner] = rate * best
                total[at] += rate * best
                continue
            gain, f, cut, left, right = _best_split(binned[at], slope[at], curve[at], falling, ridge, low, high)
            if gain <= 1e-9:  # everything goes left, down to one leaf
                pending += [(2 * node + 1, at, low, high), (2 * node + 2, at[:0], low, high)]
                continue
            goes_left = binned[at, f] <= cut
            # Halfway between both sides, so that new rows a little beyond one side's values stay with it.
            feature[t, node], threshold[t, node] = f, (rows[at[goes_left], f].max() + rows[at[~goes_left], f].min()) / 2
            middle = (left + right) / 2
            bounds = ((middle, high), (low, middle)) if falling[f] else ((low, high), (low, high))
            pending += [(2 * node + 1, at[goes_left], *bounds[0]), (2 * node + 2, at[~goes_left], *bounds[1])]
    return Trees(base, feature, threshold, value)


def _best_split(binned, slope, curve, falling, ridge, low, high):
    best = (0.0, 0, 0, 0.0, 0.0)
    for f in range(binned.shape[1]):
        g, h = np.cumsum(np.bincount(binned[:, f], slope)), np.cumsum(np.bincount(binned[:, f], curve))
        if len(g) < 2:
            continue
        gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
        left, right = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
        middle = np.clip(g[-1] / (h[-1] + ridge), low, high)

        def gained(v, a, b):
            return 2 * v * a - v * v * (b + ridge)

        gain = gained(left, gl, hl) + gained(right, gr, hr) - gained(middle, g[-1], h[-1])
        gain[(hl < 1e-3) | (hr < 1e-3) | (falling[f] & (right > left))] = 0
        i = int(np.argmax(gain))
        if gain[i] > best[0]:
            best = (float(gain[i]), f, i, float(left[i]), float(right[i]))
    return best


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Trees:
    """Fit the trees on labelled documents: at most ``max_documents``, picked by a hash of their id.

    Labels that are null do not count. A document with differing labels counts as bad.
    Without labels of both kinds the score is constant, and only the fixed rules decide.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    measured = with_columns(
        texts, ["doc_id", "quality"], ["text"], lambda texts: [[text_features(t, text_counts(t)) for t in texts]], "features array<double>"
    )
    # One row a document, also where an id occurs several times.
    rows = measured.groupBy("doc_id").agg(F.min("features").alias("x"), F.min("quality").alias("y")).orderBy("doc_id").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, len(FEATURES))
    return fit_trees(x, np.array([r["y"] for r in rows], float), list(FEATURES.values()))


def _judge(trees: Trees):
    def judge(texts: list[str | None]) -> list:
        counts = [text_counts(t) for t in texts]
        features = np.array([text_features(t, c) for t, c in zip(texts, counts)]).reshape(-1, len(FEATURES))
        score = trees.score(features)
        table = np.array(counts, np.int64).reshape(-1, len(COUNTS))
        failed = (table[:, 0] < MIN_WORDS) | (100 * table[:, 4] > MAX_REPEATED_PERCENT * table[:, 0])
        return [*table.T, failed, score, ~failed & (score >= KEEP_SCORE)]

    return judge


JUDGED = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean"


def judge_documents(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, the COUNTS of its whole text, base_failed, score and kept.

    ``base_failed`` marks texts of fewer than MIN_WORDS words or with more than half of their
    words in repeated phrases. Others are kept if the trees' score is at least KEEP_SCORE. A
    null text has no words and fails. Repeated rows each give a row; columns other than
    doc_id and text are ignored; an empty table gives an empty result.
    """
    return with_columns(docs, ["doc_id"], ["text"], _judge(train(docs, labels, max_documents)), JUDGED)


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns, whatever their names."""
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), "text")
    judge = _judge(train(docs, labels, max_documents))
    return with_columns(whole, ["doc"], ["text"], lambda texts: judge(texts)[-1:], "kept boolean").where("kept").select("doc.*")
