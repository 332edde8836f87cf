"""Sampled SentencePiece segmentations that are reproducible and decode to the same text.

All ways to cut a word into vocabulary pieces form a lattice. Forward filtering sums the
weight of the ways to reach each place in it; backward sampling then draws one way from the
end, in proportion to its weight. The random numbers follow from the row's key and the
word's place, so a row has the same pieces in every run, on any cluster.

Pieces do not reach across words, so a word's lattice is filtered once and all occurrences
in a batch are sampled together, one piece of each at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrow import with_columns

SPACE = "▁"
SEED = 11
# Weight of a piece: its frequency rank to this power. Larger values keep closer to common, long pieces.
SHARPNESS = 1.0
# Different random numbers. Shares of the ways into a place are multiples of 1 / DRAWS, which stay exact
# when the number of the place is added.
DRAWS = 1 << 24
# Places in filtered word lattices that a task remembers.
REMEMBERED = 1_000_000
# Texts encoded at once.
CHARACTERS = 1_000_000
# Multiplier of the rolling hashes by which pieces are looked up.
ROLL = np.uint64(0x9E3779B97F4A7C15)
# Weight of a character that has to be spelled in bytes.
SPELLED = 1e-9


class Vocabulary:
    """Pieces of a SentencePiece model file with byte fallback; only its piece table is used."""

    def __init__(self, model: bytes, sharpness: float = SHARPNESS):
        import sentencepiece

        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = table.get_piece_size()
        self.text: list[bytes] = []
        self.byte_ids = [0] * 256
        self.weight: dict[str, tuple[int, float]] = {}
        for i in range(self.size):
            piece = table.id_to_piece(i)
            if table.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.text.append(bytes([int(piece[1:-1], 16)]))
                continue
            self.text.append(piece.replace(SPACE, " ").encode())
            usual = not (table.is_control(i) or table.is_unknown(i) or table.is_unused(i)) and piece[1:].count(SPACE) == 0
            if usual:
                # Scores of merge-based models are ranks; frequencies fall about as their inverse.
                self.weight[piece] = (i, (2 + abs(min(table.get_score(i), 0.0))) ** -sharpness)
        self.longest = max(map(len, self.weight))
        total = sum(w for _, w in self.weight.values())
        self.weight = {p: (i, w / total) for p, (i, w) in self.weight.items()}
        self.tables = [self._table(length) for length in range(1, self.longest + 1)]
        self._forget()

    def _table(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the pieces of one length, in order, with their ids and weights."""
        pieces = [(p, *found) for p, found in self.weight.items() if len(p) == length]
        codes = _codes("".join(p for p, _, _ in pieces)).reshape(-1, length)
        hashes = np.zeros(len(pieces), np.uint64)
        for column in codes.T:
            hashes = hashes * ROLL + column
        order = np.argsort(hashes)
        return hashes[order], np.array([i for _, i, _ in pieces], np.int64)[order], np.array([w for _, _, w in pieces], float)[order]

    def _forget(self) -> None:
        self.ends: dict[str, int] = {}
        self.n_places = 0
        self.share, self.back, self.piece = np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32)

    def _ways(self, codes: np.ndarray, stop: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """All ways between places of the words in ``codes``: from, to, piece and weight, by ``to``."""
        char = np.arange(len(codes))
        place, room = char + word, stop[word] - char
        # A space mark within a word was in the text and is not a space.
        marks = (codes == ord(SPACE)) & (np.append(-1, word[:-1]) == word)
        found, hashes = [], np.zeros(len(codes) + 1, np.uint64)
        for length, (known, ids, weights) in enumerate(self.tables, 1):
            hashes = hashes[:-1] * ROLL + codes[length - 1 :]
            if not len(hashes):
                break
            at = np.flatnonzero((room[: len(hashes)] >= length) & ~marks[: len(hashes)])
            entry = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
            hit = known[entry] == hashes[at] if len(known) else np.zeros(len(at), bool)
            at, entry = place[at[hit]], entry[hit]
            found.append((at, at + length, ids[entry], weights[entry]))
        reached = np.zeros(len(codes) + len(stop) + 1, bool)
        for way in found:
            reached[way[1]] = True
        spelled = np.flatnonzero(~reached[place + 1])
        found.append((place[spelled], place[spelled] + 1, self.size + codes[spelled].astype(np.int64), np.full(len(spelled), SPELLED)))
        ways = [np.concatenate(column) for column in zip(*found)]
        order = np.argsort(ways[1], kind="stable")
        return tuple(column[order] for column in ways)

    def _filter(self, words: list[str]) -> np.ndarray:
        """Filter the lattices of new words together; returns the number of each word's last place.

        A way into place p is stored as p plus the running share of the ways so far, with
        the place it comes from (-1: the start of the word) and its piece. A character that
        no piece ends with is spelled in bytes.
        """
        codes = _codes("".join([SPACE + w for w in words]))
        lengths = np.array([len(w) + 1 for w in words])
        stop = np.cumsum(lengths)
        first = stop - lengths + np.arange(len(words))
        start, to, piece, weight = self._ways(codes, stop, np.repeat(np.arange(len(words)), lengths))
        begin = np.repeat(first, lengths + 1)  # first place of the word that a place belongs to
        depth = to - begin[to]
        order = np.argsort(depth, kind="stable")
        bounds = np.searchsorted(depth[order], np.arange(1, lengths.max() + 2))
        reached, share = np.zeros(len(begin)), np.empty(len(to))
        reached[first] = 1
        for low, high in zip(bounds[:-1], bounds[1:]):  # places at the same depth of all words
            now = order[low:high]
            part, into = reached[start[now]] * weight[now], to[now]
            group = np.flatnonzero(np.append(True, into[1:] != into[:-1]))
            total, counts = np.add.reduceat(part, group), np.diff(np.append(group, len(now)))
            running = part / np.repeat(total, counts)
            for step in range(1, counts.max()):  # each group on its own, so other words in the batch change nothing
                at = group[counts > step] + step
                running[at] += running[at - 1]
            share[now] = np.floor(np.minimum(running, 1) * DRAWS) / DRAWS
            share[now[np.append(group[1:], len(now)) - 1]] = 1
            reached[into[group]] = total
            for at, factor in zip(into[group][total < 1e-200], total[total < 1e-200]):  # only ratios matter
                reached[max(begin[at], at - self.longest) : at + 1] /= factor
        self.share = np.concatenate([self.share, self.n_places + to + share])
        self.back = np.concatenate([self.back, np.where(start == begin[start], -1, self.n_places + start).astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        ends = self.n_places + first + lengths
        self.n_places += len(begin)
        return ends

    def encode(self, texts: list[str | None], keys: list[int]) -> list[np.ndarray]:
        """Sampled piece ids of each text; none for a null or empty text. Keys seed the samples."""
        if self.n_places > REMEMBERED:
            self._forget()
        split = [text.split(" ") if text else [] for text in texts]
        new = list({w for words in split for w in words}.difference(self.ends))
        if new:
            new.sort()
            self.ends.update(zip(new, self._filter(new).tolist()))
        ends = [self.ends[w] for words in split for w in words]
        counts = [len(words) for words in split]
        return self._sample(np.array(ends, np.int64), np.array(counts, np.int64), np.array(keys, np.int64))

    def _sample(self, place: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> list[np.ndarray]:
        """Draw a way back from the last place of every word, one piece of each word at a time."""
        n_words = len(place)
        number = np.arange(n_words) - np.repeat(np.cumsum(counts) - counts, counts)
        state = _mix(np.repeat(keys.view(np.uint64), counts) ^ _mix(number.astype(np.uint64)))
        word = np.argsort(place)  # neighbours in the lattices are looked up together
        place, state = place[word], state[word]
        words, drawn = [], []
        while len(word):
            state = _mix(state)
            draw = ((state % np.uint64(DRAWS)).astype(float) + 1) / DRAWS
            way = np.searchsorted(self.share, place + draw)
            words.append(word)
            drawn.append(self.piece[way])
            place = self.back[way]
            more = place >= 0
            word, place, state = word[more], place[more], state[more]
        if not n_words:
            return [np.empty(0, np.int32) for _ in counts]
        lengths = np.bincount(np.concatenate(words), minlength=n_words)
        last = np.cumsum(lengths) - 1
        pieces = np.empty(lengths.sum(), np.int64)
        for step, (w, p) in enumerate(zip(words, drawn)):
            pieces[last[w] - step] = p
        upto = np.concatenate([[0], last + 1])[np.cumsum(counts)]
        return self._spell(pieces, upto)

    def _spell(self, pieces: np.ndarray, upto: np.ndarray) -> list[np.ndarray]:
        """Replace characters without a piece by those of their bytes, and cut at the texts' ends."""
        unknown = {c: chr(c - self.size).encode() for c in np.unique(pieces[pieces >= self.size]).tolist()}
        sizes = np.ones(len(pieces), np.int64)
        for code, data in unknown.items():
            if len(data) > 1:
                sizes[pieces == code] = len(data)
        start = np.cumsum(sizes) - sizes
        spelled = np.repeat(pieces, sizes)
        for code, data in unknown.items():
            at = start[pieces == code]
            for i, byte in enumerate(data):
                spelled[at + i] = self.byte_ids[byte]
        ends = np.append(start, len(spelled))[upto]
        return np.split(spelled.astype(np.int32), ends[:-1])

    def decode(self, pieces: list[int] | np.ndarray) -> str:
        """The text that was encoded. The space before the first word is not part of it."""
        return b"".join(map(self.text.__getitem__, pieces))[1:].decode()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number (the finaliser of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _groups(texts: list[str | None]):
    """Stretches of texts of about CHARACTERS each; a longer text is a stretch of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHARACTERS:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    yield start, len(texts)


def sample_pieces(docs: DataFrame, model: str, seed: int = SEED, sharpness: float = SHARPNESS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the columns ``keep``, pieces (ids), n_pieces and restored.

    ``model`` is the path of a SentencePiece model file, read where this is called.
    ``restored`` tells whether decoding the pieces gave the text back. Null and empty texts
    have no pieces. Rows that are equal in ``keep``, nulls included, draw from the same random
    numbers, so repeated rows are cut alike. Columns other than these and text are ignored.
    """
    with open(model, "rb") as file:
        content = file.read()
    keyed = docs.select(*keep, "text", F.xxhash64(F.lit(seed), *keep).alias("row_key"))

    def encoder():
        vocabulary = Vocabulary(content, sharpness)

        def encode(texts, keys):
            pieces = [p for a, b in _groups(texts) for p in vocabulary.encode(texts[a:b], keys[a:b])]
            restored = [vocabulary.decode(p.tolist()) == (t or "") for p, t in zip(pieces, texts)]
            return [pieces, [len(p) for p in pieces], restored]

        return encode

    fields = "pieces array<int>, n_pieces long, restored boolean"
    return with_columns(keyed, list(keep), ["text", "row_key"], encoder, fields, prepared=True)
