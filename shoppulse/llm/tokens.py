"""Token counts of the sections of a document, from one encoding of the whole document.

Tokens of a byte-level vocabulary spell the text exactly, so the running sum of their
lengths gives each token's span. The spans are joined to the sections' intervals, both in
order of position. A token that crosses a boundary counts for the section that holds its
first byte (or its last, if asked for), so section counts add up to the document's.
"""

from __future__ import annotations

import base64

import numpy as np
from pyspark.sql import DataFrame

from shoppulse.llm.arrow import with_columns

# How the vocabulary's tokenizer splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SECTION_END = "\n"
COUNTED = "n_tokens long, sections array<struct<start: long, length: long, n_tokens: long>>"


def load_encoding(ranks_file: bytes):
    """The tokenizer of a rank file, and the length in bytes of each of its tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if rank}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def section_counts(spans: np.ndarray, sections: np.ndarray, owner: str = "first") -> np.ndarray:
    """Tokens of each section. ``spans`` are token lengths in bytes, ``sections`` those of the sections."""
    ends = np.cumsum(spans)
    byte = ends - spans if owner == "first" else ends - 1
    return np.bincount(np.searchsorted(np.cumsum(sections), byte, side="right"), minlength=len(sections))


def count_tokens(docs: DataFrame, ranks: str, section_end: str = SECTION_END, owner: str = "first") -> DataFrame:
    """One row per document: doc_id, n_tokens and sections (start and length in characters, n_tokens).

    A section ends after each ``section_end``; by default, sections are lines. ``ranks`` is the
    path of a file of byte-level token ranks, read where this is called. ``owner`` says whose
    a boundary-crossing token is: that of its "first" or its "last" byte. A null or empty text
    has no tokens and no sections. Repeated rows each give a row; columns other than doc_id
    and text are ignored.
    """
    with open(ranks, "rb") as file:
        content = file.read()

    def counter():
        encoding, lengths = load_encoding(content)

        def count(texts):
            totals, found = [], []
            for text in texts:
                parts = (text or "").split(section_end)
                parts = [p + section_end for p in parts[:-1]] + [p for p in parts[-1:] if p]
                spans = lengths[encoding.encode_ordinary(text or "")]
                counts = section_counts(spans, np.array([len(p.encode()) for p in parts], np.int64), owner)
                totals.append(len(spans))
                starts = np.cumsum([0] + [len(p) for p in parts]).tolist()
                found.append([{"start": s, "length": len(p), "n_tokens": n} for s, p, n in zip(starts, parts, counts.tolist())])
            return [totals, found]

        return count

    return with_columns(docs, ["doc_id"], ["text"], counter, COUNTED, prepared=True)
