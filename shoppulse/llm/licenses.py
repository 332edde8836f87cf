"""Licence texts and names in documents, found by their rarest words.

How rare a licence word is comes from the whole corpus: its inverse document frequency
(IDF). Each licence text is indexed under its rarest words with their positions in it. Every
such word of a document says where a text would start, from its position relative to theirs.
Where several different words agree about the start, give or take a few words added or left
out, the text's mandatory phrases must stand there too, and enough of its IDF weight.
A licence's name, word for word, is enough by itself.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.arrow import with_columns
from shoppulse.llm.licence_texts import TEXTS

# Phrases that count wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual statements: label, text, and the phrase in it that names the licence.
STATEMENTS = (
    ("mit", "released under the MIT License", "mit license"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0", "apache license"),
    ("gpl", "licensed under the GNU General Public License, version", "general public license"),
    ("lgpl", "licensed under the GNU Lesser General Public License, version", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc0", "released under CC0 1.0", "cc0"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
# Other names by which texts give a licence.
NAMES = {
    "mit": ("MIT licensed", "Expat License", "MIT OR Apache-2.0", "Apache-2.0 OR MIT"),
    "apache-2.0": ("Apache Software License", "MIT OR Apache-2.0", "Apache-2.0 OR MIT"),
    "gpl": ("GNU GPL", "GPL license", "GPLv2", "GPLv3"),
    "lgpl": ("GNU Library General Public License", "GNU LGPL", "LGPL license", "LGPLv2", "LGPLv3"),
    "agpl": ("Affero General Public License", "GNU AGPL", "AGPL license", "AGPLv3"),
    "bsd": ("BSD License", "BSD licensed", "BSD style license", "2-clause BSD", "3-clause BSD", "BSD 2-clause", "BSD 3-clause"),
    "isc": ("ISC License", "ISC licensed"),
    "epl": ("Eclipse Public License",),
    "unlicense": ("the Unlicense",),
    "zlib": ("zlib License",),
    "boost": ("Boost Software License",),
    # Writers and directors take artistic license too.
    "artistic": ("under the Artistic License", "Perl Artistic License", "Artistic License 1.0", "Artistic License 2.0", "Artistic License version"),
    "ofl": ("Open Font License",),
    "gfdl": ("GNU Free Documentation License",),
    "eupl": ("European Union Public License",),
    "cddl": ("Common Development and Distribution License",),
    "cc0": ("Creative Commons Zero",),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non-Commercial"),
    "cc-by-sa": (
        "CC BY-NC-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-Share Alike",
        "Creative Commons Attribution-NonCommercial-ShareAlike", "Creative Commons Attribution-Noncommercial-Share Alike",
    ),
    "cc-by-nd": (
        "CC BY-ND", "CC BY-NC-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs",
        "Creative Commons Attribution-NonCommercial-NoDerivatives", "Creative Commons Attribution-NonCommercial-NoDerivs",
    ),
}
# SPDX identifiers. As "MIT" is also a university and a German word, they count only in the forms below.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2.0", "GPL-2.0": "gpl", "GPL-3.0": "gpl", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl", "AGPL-3.0": "agpl",
    "MPL-2.0": "mpl-2.0", "EPL-1.0": "epl", "EPL-2.0": "epl", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd", "0BSD": "bsd", "ISC": "isc",
    "Unlicense": "unlicense", "Zlib": "zlib", "BSL-1.0": "boost", "Artistic-2.0": "artistic", "OFL-1.1": "ofl", "GFDL-1.3": "gfdl",
    "EUPL-1.2": "eupl", "CDDL-1.0": "cddl", "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-SA-4.0": "cc-by-sa",
}
SPDX_FORMS = ("SPDX-License-Identifier: {}",)
VERSIONED_FORMS = ("License: {}", "{} license", "licensed under {}", "licensed under the {}", "released under {}")


def _named() -> tuple:
    """Statements that are just a licence's name, in both spellings."""
    found = [(label, name) for label, names in NAMES.items() for name in names]
    for spdx, label in SPDX.items():
        forms = SPDX_FORMS + (VERSIONED_FORMS if "-" in spdx else ())
        found += [(label, form.format(spdx)) for form in forms]
    found += [("mit", "MIT License"), ("apache-2.0", "Apache License"), ("mpl-2.0", "Mozilla Public License")]
    both = {(label, text.lower().replace("license", spelling)) for label, text in found for spelling in ("license", "licence")}
    return tuple((label, text, text) for label, text in sorted(both))


# Rarest words of a licence text that it is looked up by, how many different ones must agree about
# its start, and by how many words they may differ.
LOOKUP_WORDS = 12
AGREEING_WORDS = 4
SLACK = 8
# Share of the IDF weight of a licence text's different words that a copy must have.
MIN_SHARE = 0.6

# Words between a licence's name and its version.
VERSION_WORDS = frozenset((b"version", b"v", b"ver"))

# Letters and digits in lower case, everything else in ASCII as a space; other characters stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

MATCHES = "n_words long, matches array<struct<label string, start long, share double, phrase boolean>>"


def licence_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass(frozen=True)
class Template:
    """A statement with the licence's name, from ``key_start`` to ``key_end``."""

    label: str
    words: tuple[bytes, ...]
    key_start: int
    key_end: int
    phrase: bool

    def other_version(self, words: list[bytes], at: int) -> bool:
        """Whether the words from ``at``, behind the licence's name, give another version than the label."""
        _, dash, version = self.label.rpartition("-")
        if not dash or not version[0].isdigit() or self.words[self.key_end - 1].isdigit():
            return False
        after = [w for w in words[at : at + 2] if w not in VERSION_WORDS][:1]
        digit = after[0].removeprefix(b"v") if after else b""
        return len(digit) == 1 and digit.isdigit() and digit != version[:1].encode()


@dataclass(frozen=True)
class LicenceText:
    """A longer text, of which copies may be reworded around its mandatory phrases."""

    label: str
    words: tuple[bytes, ...]
    phrases: tuple[bytes, ...]

    def share(self, words: list[bytes], start: int, rarity: dict[bytes, float]) -> float:
        """Share of its different words' IDF weight that stands in ``words`` about where it starts; 0 without all phrases."""
        there = words[max(start - SLACK, 0) : start + len(self.words) + SLACK]
        spaced = b" " + b" ".join(there) + b" "
        if not all(b" " + phrase + b" " in spaced for phrase in self.phrases):
            return 0.0
        own = set(self.words)
        return sum(rarity[w] for w in own.intersection(there)) / sum(rarity[w] for w in own)


def licence_texts(texts: tuple = TEXTS) -> list[LicenceText]:
    return [LicenceText(label, tuple(licence_words(text)), tuple(b" ".join(licence_words(p)) for p in phrases)) for label, text, phrases in texts]


def agreed_starts(votes: list[tuple[int, int]]) -> list[int]:
    """Starts of a text on which enough of its words agree. A vote is the start that a word says, and the word's place in the text."""
    found, first = [], 0
    votes = sorted(votes)
    for i, (start, _) in enumerate(votes):
        if i + 1 == len(votes) or votes[i + 1][0] - start > SLACK:
            group = votes[first : i + 1]
            if len({place for _, place in group}) >= AGREEING_WORDS:
                found.append(Counter(start for start, _ in group).most_common(1)[0][0])
            first = i + 1
    return found


def templates(phrases: dict[str, str] = PHRASES, statements: tuple = STATEMENTS + _named()) -> list[Template]:
    made = [Template(label, (w := tuple(licence_words(p))), 0, len(w), True) for p, label in phrases.items()]
    for label, text, key in statements:
        words, key_words = tuple(licence_words(text)), tuple(licence_words(key))
        start = next(i for i in range(len(words)) if words[i : i + len(key_words)] == key_words)
        made.append(Template(label, words, start, start + len(key_words), False))
    return made


def word_rarity(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """IDF over all documents of each word in ``vocabulary``, the words of the templates; 0 if no document has it."""

    def count(batches):
        import pyarrow as pa

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[b""] += 1
                seen.update(vocabulary.intersection(licence_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    sums = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"].encode(): r["n"] for r in sums}
    return {w: math.log((found[b""] + 1) / (found[w] + 1)) + 1e-6 if w in found else 0.0 for w in vocabulary}


def find_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: tuple = STATEMENTS + _named(), texts: tuple = TEXTS) -> DataFrame:
    """One row per document: doc_id, n_words and matches.

    A match has the label, the number of its first word in the text, the share of the
    statement's or text's IDF weight found there (its score), and whether it is one of
    ``phrases`` (all places of these are found, word for word). A null text has no words and no
    matches. Repeated rows each give a row; columns other than doc_id and text are ignored.
    """
    names, long_texts = templates(phrases, statements), licence_texts(texts)
    rarity = word_rarity(docs, {w for t in (*names, *long_texts) for w in t.words})

    def rarest(words, places, most):
        return sorted(places, key=lambda i: -rarity[words[i]])[:most]

    # A name stands wherever its rarest word does, so one word finds all places.
    name_words: dict[bytes, list[tuple[int, int]]] = {}
    for number, t in enumerate(names):
        for i in rarest(t.words, range(t.key_start, t.key_end), 1):
            name_words.setdefault(t.words[i], []).append((number, i))
    text_words: dict[bytes, list[tuple[int, int]]] = {}
    for number, t in enumerate(long_texts):
        for i in rarest(t.words, range(len(t.words)), LOOKUP_WORDS):
            text_words.setdefault(t.words[i], []).append((number, i))
    weights = [sum(rarity[w] for w in t.words) for t in names]

    def named(words, starts):
        for number, start in starts:
            t = names[number]
            key = start + t.key_start
            if key < 0 or tuple(words[key : start + t.key_end]) != t.words[t.key_start : t.key_end] or t.other_version(words, start + t.key_end):
                continue
            here = words[max(start, 0) : start + len(t.words)]
            share = sum(rarity[w] for w, other in zip(t.words[max(-start, 0) :], here) if w == other) / weights[number]
            yield {"label": t.label, "start": max(start, 0), "share": min(share, 1.0), "phrase": t.phrase}

    def copied(words, votes):
        for number, said in votes.items():
            for start in agreed_starts(said):
                share = long_texts[number].share(words, start, rarity)
                if share >= MIN_SHARE:
                    yield {"label": long_texts[number].label, "start": max(start, 0), "share": min(share, 1.0), "phrase": False}

    def find(column):
        counts, found = [], []
        for text in column:
            words = licence_words(text)
            starts, votes = set(), {}
            for at, word in enumerate(words):
                if word in name_words:
                    starts.update((number, at - i) for number, i in name_words[word])
                if word in text_words:
                    for number, i in text_words[word]:
                        votes.setdefault(number, []).append((at - i, i))
            matches = [*named(words, starts), *copied(words, votes)]
            counts.append(len(words))
            found.append(sorted(matches, key=lambda m: (m["start"], m["label"], m["phrase"], m["share"])))
        return [counts, found]

    return with_columns(docs, ["doc_id"], ["text"], find, MATCHES)
