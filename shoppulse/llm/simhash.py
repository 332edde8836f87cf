"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of the
text's word shingles. Two fingerprints that differ in at most two bits differ in at most
two of their eight bytes, so they have at least six bytes in common at the same positions.

The index lists fingerprints under every choice of six positions with the bytes found
there. A list therefore never holds more than 65,536 different fingerprints, however many
documents are alike, and no pair is missed. In a list, the common bytes of each pair are
counted, pairs with fewer than the guaranteed six are left out, and the bit distance of
the rest is verified.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrow import with_columns
from shoppulse.llm.components import connected_components, local_stars
from shoppulse.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Hashes of a long text are counted in blocks of this many.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; zero for a text without words.

    A-Z are lower-cased; words are runs of anything but the ASCII white-space characters.
    Repeated shingles count each time. A text of fewer words than a shingle has one
    shingle, its whole word sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(digest, shingles), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > total, bitorder="little")
    return int(packed.view("<i8")[0])


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of ``docs`` plus ``fingerprint``, from the column ``text``."""
    return with_columns(
        docs, keep, ["text"], lambda texts: [[fingerprint(t, shingle_words) for t in texts]], "fingerprint long"
    )


def linked_in_lists(lists: list[np.ndarray], shared: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within the lists that have ``shared`` bytes in common and differ in at most ``max_distance`` bits.

    All lists are compared at once: each fingerprint with the one ``shift`` places further
    on, for every shift that stays inside a list.
    """
    lengths = np.array([len(x) for x in lists])
    order = np.argsort(-lengths, kind="stable")
    values = np.concatenate([lists[i] for i in order]).astype(np.int64).view(np.uint64)
    ends = np.repeat(np.cumsum(lengths[order]), lengths[order])
    found_a, found_b = [], []
    for shift in range(1, int(lengths.max())):
        # Longer lists come first, so those that are still long enough are a prefix.
        upto = int(lengths[lengths > shift].sum())
        here = np.flatnonzero(np.arange(upto) + shift < ends[:upto])
        differ = values[here] ^ values[here + shift]
        common = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        here, differ = here[common >= shared], differ[common >= shared]
        near = here[np.bitwise_count(differ) <= max_distance]
        found_a.append(values[near])
        found_b.append(values[near + shift])
    return np.concatenate(found_a).view(np.int64), np.concatenate(found_b).view(np.int64)


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints of ``distinct`` within ``max_distance`` bits of each other.

    Direct links of one batch are replaced by one per fingerprint, which leaves the
    components as they are.
    """
    shared = 8 - max_distance
    masks = [sum(0xFF << (8 * i) for i in chosen) for chosen in combinations(range(8), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    places = F.array(*(F.struct(F.lit(i).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)))
    lists = (
        distinct.select("fingerprint", F.explode(places).alias("key"))
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                members = batch.column(0)
                values, ends = members.flatten().to_numpy(zero_copy_only=False), np.cumsum(members.value_lengths().to_numpy())
                a, b = linked_in_lists(np.split(values, ends[:-1]), shared, max_distance)
                a, b = local_stars(a, b)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])

    return lists.select("members").mapInArrow(compare, "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint, component_id, component.

    ``component_id`` is the smallest doc_id that can be reached over links between
    fingerprints at most ``max_distance`` bits apart; equal fingerprints are linked.
    ``component`` is the same class named by its smallest fingerprint, and ``text_hash``
    tells rows of one doc_id apart. Documents with a null, empty or blank text have
    fingerprint zero and are linked with each other. A null doc_id is never the smallest;
    a component of nothing else has a null id. Repeated rows each give a row. Columns other
    than doc_id and text are ignored. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = fingerprints(keyed, ["doc_id", "text_hash"], shingle_words).checkpoint()
    # Copies, however many, become one row before anything is compared.
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_distance))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(classes, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", "component_id", "component"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest doc_id.

    All columns stay as they are, whatever their names. If several rows of a group share the
    smallest doc_id, the one with the smallest hash of its text stays.
    """
    row = [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("row_id"), F.xxhash64("text").alias("text_hash")]
    chosen = (
        simhash_components(docs, shingle_words, max_distance)
        .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("component")
        .agg(F.min(F.struct(row[0], "text_hash")).alias("row"))
        .select("row.*")
    )
    whole = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), *row)
    # The join leaves its rows grouped by the key that tells repeated rows, so no second shuffle follows.
    return whole.join(chosen, ["row_id", "text_hash"], "left_semi").dropDuplicates(["row_id", "text_hash"]).select("doc.*")
