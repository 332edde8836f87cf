"""The corpus operators over stored tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

import hashlib
import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import codes, licenses, mixing, packing, pages, pieces, prefixes, quality, sharding, simhash, tokens, vectors
from shoppulse.session import new_work_dir
from shoppulse.sources.tables import read_table

SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
# Labels have a row of some 50 bytes each; up to this many are broadcast.
BROADCAST_LABELS = 100_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return posixpath.join(folder or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint (16 hex digits), component_id."""
    found = simhash.simhash_components(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 40 shuffled shards whose row counts differ by one at most.

    The shards are written to the shared work folder with all columns, and the places read from there.
    """
    shards = sharding.shuffled_shards(read_table(spark, folder, "documents"), SHARDS)
    path = new_work_dir(spark, "shards")
    sharding.write_shards(shards, path)
    return spark.read.schema(shards.schema).parquet(path).select(
        "doc_id",
        sharding.row_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    amounts = mixing.mix_amounts(read_table(spark, folder, "documents"))
    return amounts.select("doc_id", "size", "source_size", "target", "taken", "source")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the fixed phrases and the best match's score."""

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])
    return licenses.find_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = pages.extract_pages(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_samples(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """A reproducible sampled segmentation of every document."""
    return pieces.sample_pieces(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL, tokenizers))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and kept rows of all embeddings."""
    return vectors.vector_components(read_table(spark, folder, "embeddings"))


def section_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document and of its lines."""
    return tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_file(TOKEN_RANKS, tokenizers))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by rules fitted on the labelled ones."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "score")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.encode_pieces(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER, tokenizers))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of every usable embedding with its error, that of all vectors of its label, and the codebooks' digest."""
    rows, codebooks = codes.compress_vectors(read_table(spark, folder, "embeddings"), keep=("vec_id", "label"))
    rows = rows.checkpoint()
    labels = rows.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error")).checkpoint()
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix trie, with a digest of the conversations that end there."""
    trie = prefixes.prefix_trie(turns, conversations)
    return trie.nodes.join(prefixes.end_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
