"""Preparing a training corpus: rules for quality, near-duplicates, the source mix, pieces.

Each stage takes (spark, docs, folder) and returns a DataFrame that the next one works on.
``folder`` holds the stored tables, of which the first stage reads the quality labels.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from shoppulse.llm import mixing, pieces, quality, simhash
from shoppulse.llm.queries import PIECE_MODEL, tokenizer_file
from shoppulse.session import new_work_dir
from shoppulse.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs, read_table(spark, folder, "labels"))


def different_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them, with their position in it."""
    return mixing.mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled SentencePiece ids of each document, cut anew at each position in the mix."""
    return pieces.sample_pieces(docs, tokenizer_file(PIECE_MODEL), keep=("doc_id", "position"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", different_documents),
    ("source mix", mixed_documents),
    ("pieces", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents. Results between stages are written to the shared work folder."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(work, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
