"""Find licence statements in texts by ordered signature rules.

Rules come in levels: machine-readable tags first, then links, names with a version and names of families. A
rule is only tried on a text that holds the longest word of its keyword. A match that lies within another one
of the same or a better level is suppressed, so 'GNU General Public License, version 3' is one finding, not
two. Matches of the caller's own phrases always stay. Texts are read as words: runs of ASCII digits, letters
and any non-ASCII characters, in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import pieces
from carelens.llm.license_rules import CC_ELEMENTS, CC_VERSIONS, FAMILIES, NAMES
from carelens.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Levels in order of priority, with the certainty that a match states the text's licence.
LEVELS = {"tag": 1.0, "link": 0.9, "name": 0.8, "family": 0.6}
PHRASE_CERTAINTY = 0.5

# Texts are searched as UTF-8 bytes, where every byte of a non-ASCII character is from 0x80 on.
_WORD = rb"0-9a-z\x80-\xff"
_IS_WORD = np.array([re.match(rb"[%s]" % _WORD, bytes([b])) is not None for b in range(256)])
_FOUND = pa.struct([("label", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certainty", pa.float64())])
_RESULT = "n_words long, found array<struct<label:string,kind:string,start:long,end:long,certainty:double>>"


class Rule(NamedTuple):
    label: str
    level: str
    keyword: bytes
    pattern: re.Pattern


def _pattern(name: str) -> bytes:
    """The byte pattern of a name as ``license_rules`` writes them."""

    def version(match: re.Match) -> str:
        major, minor = match[1].split(".")
        return rf"(?:(?:version|ver|v) )?v?{major}" + ("(?: 0)?" if minor == "0" else f" {minor}")

    spelled = re.sub(r"<([0-9.]+)>", version, name).replace(" ?", "\0").replace(" ", r"[^%s]+").replace("\0", r"[^%s]*")
    return rb"(?<![%s])(?:" % _WORD + spelled.encode().replace(b"%s", _WORD) + rb")(?![%s])" % _WORD


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order of priority: of equal matches the first one counts."""
    names = list(NAMES)
    for short, full in CC_ELEMENTS.items():
        for version in CC_VERSIONS:
            label = f"cc-{short}-{version}"
            names.append((label, "cc", f"cc {short.replace('-', ' ')} <{version}>"))
            names.append((label, "creative commons", f"creative commons {full} <{version}>"))
    identifiers = {label: re.sub("[-.]", " ", label) for label, _, _ in names}
    texts = [(label, "tag", "spdx", f"spdx licen[cs]e identifier {i}(?: only)?") for label, i in identifiers.items()]
    texts += [(label, "link", "license", f"(?:opensource|spdx|gnu|apache|mozilla|eclipse) org licenses? {i}(?: html| txt| php)?")
              for label, i in identifiers.items()]
    texts += [(f"cc-{short}-{version}", "link", "creativecommons", f"creativecommons org licenses {short.replace('-', ' ')} {version.replace('.', ' ')}")
              for short in CC_ELEMENTS for version in CC_VERSIONS]
    texts += [(label, "name", keyword, name) for label, keyword, name in names]
    texts += [(label, "family", keyword, name) for label, keyword, name in FAMILIES]
    return tuple(Rule(label, level, keyword.encode(), re.compile(_pattern(name), re.DOTALL)) for label, level, keyword, name in texts)


def unsuppressed(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of matches (start, end, level, rule), those not within another of the same or a lower level number."""
    reach, kept = [0] * len(LEVELS), []
    for match in sorted(found, key=lambda m: (m[0], -m[1], m[2:])):
        if max(reach[:match[2] + 1]) < match[1]:
            reach[match[2]] = match[1]
            kept.append(match)
    return kept


class Scanner:
    """Applies the signature rules and the caller's phrases to texts."""

    def __init__(self, phrases: dict[str, str]):
        self.rules = signature_rules()
        self.keywords: dict[bytes, list[int]] = {}
        for i, rule in enumerate(self.rules):
            self.keywords.setdefault(max(rule.keyword.split(), key=len), []).append(i)
        # A phrase is looked for from every position, as its places may overlap.
        self.phrases = [(label, max(phrase.encode().split(), key=len), re.compile(rb"(?=(%s))" % _pattern(re.escape(phrase).replace("\\ ", " "))))
                        for phrase, label in phrases.items()]

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """The number of words and all findings, in order; their start and end count words from 0."""
        text = text.lower()
        word = _IS_WORD[np.frombuffer(text, dtype=np.uint8)]
        starts = np.flatnonzero(word & ~np.r_[False, word[:-1]])
        levels = list(LEVELS)
        matches = unsuppressed([(*m.span(), levels.index(self.rules[i].level), i) for keyword, own in self.keywords.items() if keyword in text
                                for i in own for m in self.rules[i].pattern.finditer(text)])
        found = [(a, b, self.rules[i].label, self.rules[i].level, LEVELS[self.rules[i].level]) for a, b, _, i in matches]
        found += [(*m.span(1), label, "phrase", PHRASE_CERTAINTY) for label, keyword, pattern in self.phrases if keyword in text
                  for m in pattern.finditer(text)]
        place = lambda at: int(np.searchsorted(starts, at))
        return len(starts), [{"label": label, "kind": kind, "start": place(a), "end": place(b), "certainty": certainty}
                             for a, b, label, kind, certainty in sorted(found)]


def license_column(text: str, phrases: dict[str, str] | None = None) -> Column:
    """A struct of ``n_words`` and ``found``, the licence statements of a text column with label, kind, place and certainty.

    ``phrases`` gives labels to further sequences of words; places where they stand are always found. Null and
    empty texts have no words. Time grows in proportion to a text's length.
    """
    wanted = PHRASES if phrases is None else phrases

    @F.arrow_udf(_RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(wanted)
        for batch in batches:
            results = [scanner.scan(text) for piece in pieces(batch) for text in piece]
            yield pa.StructArray.from_arrays([pa.array([n for n, _ in results], pa.int64()), pa.array([f for _, f in results], pa.list_(_FOUND))],
                                             ["n_words", "found"])

    return scan(F.col(text).cast("binary"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``found`` (see ``license_column``) of every row of ``doc_id`` and ``text``.

    Repeated rows and null ids are kept; other columns are not read; an empty table gives an empty result.
    """
    return docs.select("doc_id", license_column("text", phrases).alias("scan")).select("doc_id", "scan.*")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its words, places of the three common phrases, licence labels and how certain they are."""
    base = F.filter("found", lambda f: f["kind"] == "phrase")
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    starts = F.transform("base", lambda f: f["start"])
    return scan_licenses(read_table(spark, source, "documents")).withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["certainty"])), F.lit(0.0)).alias("score"))
