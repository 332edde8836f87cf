"""Packing documents into training sequences of a fixed number of tokens.

Documents are encoded and cut into pieces that fit in a sequence. Pieces that fill one alone
are done. The others are packed by the sum of squares: each goes where the squared numbers of
open sequences, counted by the room they have left, add up to the least. That keeps few
sequences open, with different rooms, so that most pieces meet one that they fill exactly.

Pieces are dealt into buckets that tasks pack on their own. Sequences that stay open in any
bucket are then taken apart and packed again together.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.session import checkpoint_root

CAPACITY = 4096
END_ID = 1
# Pieces that a task packs at once. Each bucket costs about one sequence more than the fewest possible.
BUCKET_PIECES = 10_000
# Orders to try until one needs no more sequences than the tokens do: the share of the pieces, the
# smallest, that come last and fill up what the others leave, and whether the others come by size.
ORDERS = ((0.25, False), (0.15, True), (0.5, True))
# Text whose tokens are in memory at once, in bytes. A longer document is encoded on its own.
ENCODED_BYTES = 16 << 20
# Texts in which upper-case letters may count: special tokens, and marks that combine with letters.
CASED = "<\\||[\u0300-\u036f]"
# A letter or digit with punctuation behind it that ends a word. These letters stay single letters in lower case.
WORD_END = "([a-z0-9À-ÖØ-öø-įı-ɏ])([!-/:;?]+)( |$)"
# Words encoded in one call: few enough for the processor's cache.
WORDS = 128
# Words and their ids that a task remembers, in bytes. Beyond that, it starts over.
KNOWN_BYTES = 32 << 20

PIECES = "piece int, start long, length long, ids binary"
PLACES = "row long, sequence_id long, offset long, full boolean"


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space: each different word is encoded once.

    Words are remembered from one call to the next, up to ``known_bytes``.
    """

    def __init__(self, tokenizer: str, known_bytes: int = KNOWN_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known_bytes = known_bytes
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode_words(self, words: list[str]) -> pa.LargeBinaryArray:
        """Each word's ids, as bytes of little-endian unsigned 32-bit integers."""
        ids, bounds = [], [np.zeros(1, np.int64)]
        for first in range(0, len(words), WORDS):
            part = words[first : first + WORDS]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            starts = np.fromiter(map(itemgetter(0), found.offsets), np.int64, len(found.ids))
            ids.append(np.array(found.ids, "<u4").tobytes())
            bounds.append(np.searchsorted(starts, np.cumsum([len(word) + 1 for word in part])) * 4 + bounds[-1][-1])
        buffers = [None, pa.py_buffer(np.concatenate(bounds)), pa.py_buffer(b"".join(ids))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), buffers)

    def places(self, words: pa.LargeStringArray) -> pa.Int32Array:
        """Where the ids of these words, all different, are in ``ids``. New words are encoded."""
        if self.words.nbytes + self.ids.nbytes > self.known_bytes:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        added = pa.array(np.arange(len(self.words), len(self.words) + len(new), dtype=np.int32))
        self.ids = pa.concat_arrays([self.ids, self.encode_words(new.to_numpy(zero_copy_only=False).tolist())])
        self.words = pa.concat_arrays([self.words, new])
        return pc.replace_with_mask(found, found.is_null(), added)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of every text (null: none), as ``encode_words`` gives them."""
        spaced = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
        # The tokenizer lowers letters and parts marks from words in any case; done before, fewer words differ.
        parted = pc.replace_substring_regex(pc.ascii_lower(spaced), WORD_END, r"\1 \2\3")
        split = pc.split_pattern(pc.if_else(pc.match_substring_regex(spaced, CASED), spaced, parted), " ")
        words = split.flatten().dictionary_encode()
        places = self.places(words.dictionary).take(words.indices)
        _, ends, tokens = self.ids.take(places).buffers()
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return [tokens[a:b].to_pybytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _in_parts(column: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes of text, or a single row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(size):
        before = size[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(size, before + most, side="right")))
        yield first, last
        first = last


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Documents as token ids, each with ``end_id`` behind it, cut where they are longer than ``capacity``.

    One row per piece: the columns ``keep``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids``, which are little-endian unsigned 32-bit integers, as
    ``numpy.frombuffer`` reads them. ``tokenizer`` is the path of a tokenizer that drops white
    space, read where this is called. A null or empty text gives a piece with the end alone.
    Repeated rows each give their pieces; an empty table gives none.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    schema = T.StructType([docs.schema[c] for c in keep] + list(T.StructType.fromDDL(PIECES)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(content), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column(len(keep))
            for first, last in _in_parts(texts, ENCODED_BYTES):
                row, piece, start, length, ids = [], [], [], [], []
                for i, tokens in enumerate(encoder.encode(texts.slice(first, last - first)), first):
                    whole = tokens + end
                    for k in range(0, len(whole), 4 * capacity):
                        part = whole[k : k + 4 * capacity]
                        row.append(i)
                        piece.append(k // (4 * capacity))
                        start.append(k // 4)
                        length.append(len(part) // 4)
                        ids.append(part)
                made = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                kept = [batch.column(c).take(pa.array(row, pa.int64())) for c in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + made, names=schema.fieldNames())

    return docs.select(*(docs[f"`{c}`"] for c in (*keep, "text"))).mapInArrow(run, schema)


def sum_of_squares(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items (0 < size < capacity) in turn: each one's bin, and where in the bin it starts."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)  # open bins by gap; full ones don't count
    bins, starts, made = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # Moving a bin from gap g to g - size changes the sum by 2 (count[g - size] - count[g]) + 2, or by 1 - 2 count[g] if it is then full.
        here = count[size:]
        change = np.where(here > 0, 2 * (count[: capacity + 1 - size] - here) + 2, np.iinfo(np.int64).max)
        change[0] -= here[0] > 0
        best = int(change.argmin())  # of equal changes, the smallest gap
        if change[best] <= 2 * count[capacity - size] + 1:
            gap = best + size
            count[gap] -= 1
            bins[i] = open_bins[gap].pop()
        else:
            gap, bins[i], made = capacity, made, made + 1
        starts[i] = capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_bins[gap - size].append(int(bins[i]))
    return bins, starts


def _pack_bucket(capacity: int):
    def pack(bucket: pa.Table) -> pa.Table:
        """Places of a bucket's pieces. A sequence is named after the row of its first piece."""
        bucket = bucket.sort_by("row")
        row, size = bucket["row"].to_numpy(), bucket["length"].to_numpy()
        fewest = len(row) + 1
        for fillers, by_size in ORDERS:
            tried = np.random.default_rng(0).permutation(len(row))
            fills = size[tried] <= np.quantile(size, fillers)
            others = tried[~fills]
            tried = np.concatenate([others[np.argsort(-size[others], kind="stable")] if by_size else others, tried[fills]])
            found = sum_of_squares(size[tried], capacity)
            if found[0].max() + 1 < fewest:
                order, (bins, starts), fewest = tried, found, found[0].max() + 1
            if fewest * capacity < size.sum() + capacity:
                break
        first = np.empty(len(row), np.int64)
        first[bins[starts == 0]] = row[order][starts == 0]
        full = np.bincount(bins, size[order]) == capacity
        return pa.table({"row": row[order], "sequence_id": first[bins], "offset": starts, "full": full[bins]})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """All rows of ``pieces`` with their columns, plus ``sequence_id`` and ``offset`` (gapless from 0 in a sequence).

    ``length`` says how many tokens a piece has. One that fills a sequence, or has no length or
    one out of range, is alone in its own. Input columns named sequence_id or offset are
    replaced. An empty table gives an empty result.
    """
    checkpoint_root(pieces.sparkSession)
    columns = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    table = pieces.select(F.monotonically_increasing_id().alias("row"), F.struct(*(pieces[f"`{c}`"] for c in columns)).alias("columns")).checkpoint()
    length = F.col("columns.length").cast("long")
    parts = table.select("row", length.alias("length")).where(length.between(1, capacity - 1))

    def packed(rows: DataFrame) -> tuple[DataFrame, int]:
        buckets = max(1, -(-rows.count() // bucket_pieces))
        # One partition a bucket: dealing the number by hash would put several in one task and none in others.
        dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)).cast("int")).repartitionById(buckets, F.col("bucket"))
        return dealt.groupBy("bucket").applyInArrow(_pack_bucket(capacity), PLACES).checkpoint(), buckets

    places, buckets = packed(parts)
    if buckets > 1:
        again, _ = packed(parts.join(places.where("not full").select("row"), "row"))
        places = places.where("full").unionByName(again)

    def place(name: str, alone: Column) -> Column:
        return F.coalesce(F.col(name), alone).alias(name)

    return table.join(places, "row", "left").select("columns.*", place("sequence_id", F.col("row")), place("offset", F.lit(0).cast("long")))


def training_sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces put together: sequence_id and the ``ids`` of the whole sequence."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
