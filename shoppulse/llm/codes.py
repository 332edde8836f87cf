"""Compressing embeddings to a few bytes: each part of a vector becomes the number of a codebook entry.

Components are turned into integers, so distances, sums and codebooks are exact and the same
on every run. Vectors are stored in blocks with a dictionary per dimension: its different
integers, and for each vector the place of its own. To compare a block with a codebook,
the squared differences of every dictionary value to all entries are tabulated once; the
distance of a part is then read from these tables and added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shoppulse.session import checkpoint_root

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Largest integer of a component. Squared differences of 16,000 such components still fit in a long.
LIMIT = 1 << 23

BLOCK = "places binary, sizes binary, dictionary binary"


class Compressed(NamedTuple):
    """``rows`` (one per vector, with ``codes`` and ``error``) and ``codebooks`` (part x entry x position)."""

    rows: DataFrame
    codebooks: np.ndarray


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can be compressed: not null, and every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def integers(vectors: pa.Array, width: int, scale: int = SCALE) -> np.ndarray:
    """Components times ``scale``, rounded down; short vectors end in zeros."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).clip(-LIMIT, LIMIT)
    lengths = np.diff(vectors.offsets.to_numpy())
    whole = np.zeros((len(vectors), width), np.int64)
    whole[np.arange(width) < lengths[:, None]] = flat
    return whole


def _blocks(vectors: DataFrame, keep: tuple[str, ...], width: int, scale: int) -> DataFrame:
    """Vectors as blocks: the columns ``keep`` as lists, and the dictionaries with each vector's places in them."""
    kept = [T.StructField(c, T.ArrayType(vectors.schema[c].dataType)) for c in keep]
    schema = T.StructType(kept + list(T.StructType.fromDDL(BLOCK)))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = integers(batch.column(len(keep)), width, scale)
            found = [np.unique(column, return_inverse=True) for column in whole.T]
            places = np.stack([place for _, place in found]).astype("<u4")
            sizes = np.array([len(values) for values, _ in found], "<i8")
            parts = [places, sizes, np.concatenate([values for values, _ in found]).astype("<i8")]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column(c)).cast(arrow.field(c).type) for c in range(len(keep))]
            yield pa.RecordBatch.from_arrays(columns + [pa.array([part.tobytes()], pa.binary()) for part in parts], schema=arrow)

    return vectors.select(*(vectors[f"`{c}`"] for c in (*keep, "embedding"))).mapInArrow(run, schema)


class Block(NamedTuple):
    """Integer vectors as the values of each dimension and every vector's places among them."""

    places: np.ndarray
    dictionaries: list[np.ndarray]

    @classmethod
    def read(cls, places: bytes, sizes: bytes, dictionary: bytes) -> Block:
        ends = np.cumsum(np.frombuffer(sizes, "<i8"))
        values = np.split(np.frombuffer(dictionary, "<i8"), ends[:-1])
        return cls(np.frombuffer(places, "<u4").reshape(len(ends), -1), values)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part and vector the nearest entry, of equally near ones the first, and its squared distance."""
        parts, entries, width = codebooks.shape
        codes = np.empty((parts, self.places.shape[1]), np.int64)
        errors = np.empty_like(codes)
        for part in range(parts):
            distance = np.zeros((self.places.shape[1], entries), np.int64)
            for position in range(width):
                dimension = part * width + position
                table = (self.dictionaries[dimension][:, None] - codebooks[part, :, position]) ** 2
                distance += table[self.places[dimension]]
            codes[part] = distance.argmin(axis=1)
            errors[part] = distance.min(axis=1)
        return codes, errors


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    for i, row in enumerate(zip(*(batch.column(name).to_pylist() for name in ("places", "sizes", "dictionary")))):
        yield i, Block.read(*row)


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each entry counts its vectors.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, block in _read(batch):
                codes, _ = block.nearest(codebooks)
                for part in range(parts):
                    np.add.at(sums[part, :, width], codes[part], 1)
                    for position in range(width):
                        dimension = part * width + position
                        np.add.at(sums[part, :, position], codes[part], block.dictionaries[dimension][block.places[dimension]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    # One number per entry and position, however many vectors there are.
    rows = blocks.mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows:
        totals[row["place"]] = row["total"]
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, width:]
    return np.where(count > 0, totals[:, :, :width] // np.maximum(count, 1), codebooks)


def _coded(blocks: DataFrame, keep: tuple[str, ...], codebooks: np.ndarray) -> DataFrame:
    kept = [T.StructField(c, blocks.schema[c].dataType.elementType) for c in keep]
    schema = T.StructType(kept + list(T.StructType.fromDDL("codes binary, error long")))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in _read(batch):
                codes, errors = block.nearest(codebooks)
                named = [pa.array([code.tobytes() for code in codes.T.astype(np.uint8)], pa.binary()), pa.array(errors.sum(axis=0))]
                columns = [batch.column(c).slice(i, 1).flatten().cast(arrow.field(c).type) for c in range(len(keep))]
                yield pa.RecordBatch.from_arrays(columns + named, schema=arrow)

    return blocks.mapInArrow(run, schema)


def compress_vectors(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    keep: tuple[str, ...] = ("vec_id",),
) -> Compressed:
    """Codes of every usable vector, and the codebooks they refer to.

    Each part's codebook starts as that part of the vectors with the smallest vec_ids (of
    equal ones, those with the smallest components) and is moved to the means of the parts
    nearest to its entries ``rounds`` times. ``rows`` has the columns ``keep``, ``codes`` (a byte
    per part, at most 256 entries) and ``error``, the squared distance to what the codes stand
    for. Vectors that are null or have a null, infinite or NaN component are left out. Shorter
    vectors than the longest count as ending in zeros, and integers beyond ``LIMIT`` as that.
    With fewer vectors than entries, codebooks have as many entries as there are vectors.
    """
    checkpoint_root(vectors.sparkSession)
    kept = vectors.where(usable())
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    blocks = _blocks(kept, keep, parts * width, scale).checkpoint()
    first = kept.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries)
    start = integers(pa.array([row["embedding"] for row in first.collect()], pa.list_(pa.float64())), parts * width, scale)
    codebooks = start.reshape(len(start), parts, width).transpose(1, 0, 2)
    if len(start):
        for _ in range(rounds):
            codebooks = _moved(blocks, codebooks)
    return Compressed(_coded(blocks, keep, codebooks), codebooks)
