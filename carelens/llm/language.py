"""Language of a text by cross-parsing: how few phrases of each language's reference text spell it out.

A suffix automaton of reference text per language knows every substring of it. A text is cut greedily into
the longest pieces that the automaton accepts; the language whose reference needs the fewest phrases per
letter wins. Texts are cut into short lanes that pass through all automata side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import learning_row, pieces
from carelens.sources.tables import read_table

# Reference text per language: texts of about SAMPLE_TEXTS documents, up to REFERENCE_CHARS in all. Whole texts of
# up to WHOLE_CHARS come first; where they do not suffice, the beginnings of longer ones follow.
SAMPLE_TEXTS = 300
REFERENCE_CHARS = 24_000
WHOLE_CHARS = 6_000
UNKNOWN = "und"
# Letters in one lane; a lane's last phrase counts as ended.
LANE = 192
# Codes of padding, of anything between words, and of letters that no reference holds.
_PAD, _GAP, _OTHER = 0, 1, 2
_NEW = 1 << 30


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes`` from state 0."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in step[at]:
            step[at][code] = new
            at = link[at]
        if at >= 0:
            target = step[at][code]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(step)
                step.append(dict(step[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and step[at].get(code) == target:
                    step[at][code] = copy
                    at = link[at]
        last = new
    return step


class CrossParser:
    """The automata of all languages in one transition table."""

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        texts = {k: references[k].lower() for k in self.languages}
        letters = sorted({c for t in texts.values() for c in t if c.isalpha()})[:250]
        self.codes = np.full(0x110000, _GAP, dtype=np.uint8)
        self.codes[[i for i in range(0x110000) if chr(i).isalpha()]] = _OTHER
        self.codes[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
        width = 3 + len(letters)
        tables, self.starts, base = [], [], 0
        for language in self.languages:
            step = suffix_automaton(self._encode([texts[language]])[0].tolist())
            # The last row stands between phrases. A code without a way on starts the next phrase from the
            # root, or is a phrase of its own when the reference does not hold it.
            between = base + len(step) * width
            table = np.full((len(step) + 1, width), _NEW | between, dtype=np.int32)
            for code, target in step[0].items():
                table[:, code] = _NEW | (base + target * width)
            for state, ways in enumerate(step):
                for code, target in ways.items():
                    table[state, code] = base + target * width
            table[:, _PAD] = base + np.arange(len(step) + 1) * width
            tables.append(table.reshape(-1))
            self.starts.append(between)
            base += table.size
        self.table = np.concatenate(tables) if tables else np.zeros(0, dtype=np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all lowered texts end to end, runs between words as one, and each text's share of them."""
        raw = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        codes = self.codes[raw]
        ends = np.cumsum([len(t) for t in texts])
        keep = np.r_[True, (codes[1:] != _GAP) | (codes[:-1] != _GAP)] if len(codes) else np.zeros(0, dtype=bool)
        kept = np.r_[0, np.cumsum(keep)]
        return codes[keep], np.diff(np.r_[0, kept[ends]])

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and the number of letters per text."""
        codes, sizes = self._encode([t.lower() for t in texts])
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(texts)), lanes)
        first = np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = np.repeat(np.cumsum(sizes) - sizes, lanes) + (np.arange(len(owner)) - first) * LANE
        left = np.repeat(np.cumsum(sizes), lanes) - begin
        order = np.argsort(-left, kind="stable")
        begin, left, owner = begin[order], np.minimum(left[order], LANE), owner[order]
        state = np.tile(np.array(self.starts, dtype=np.int32)[:, None], len(begin))
        ended = np.zeros(state.shape, dtype=np.int32)
        active = np.searchsorted(-left, -np.arange(LANE), side="left")
        for t in range(LANE):
            n = active[t]
            if not n:
                break
            way = self.table[state[:, :n] + codes[begin[:n] + t]]
            ended[:, :n] += way >> 30
            state[:, :n] = way & (_NEW - 1)
        counts = np.array([np.bincount(owner, row, minlength=len(texts)) for row in ended])
        letters = np.r_[0, np.cumsum(codes != _GAP)]
        return counts.T, np.diff(letters[np.r_[0, np.cumsum(sizes)]])

    def predict(self, texts: list[str]) -> Iterator[dict]:
        """The language of every text with a score: the runner-up's share of the two fewest phrase counts."""
        if not self.languages:
            yield from ({"lang": UNKNOWN, "score": 0.0} for _ in texts)
            return
        counts, letters = self.phrases(texts)
        for row, n in zip(counts, letters):
            if not n:
                yield {"lang": UNKNOWN, "score": 0.0}
                continue
            best = int(row.argmin())
            rest = np.delete(row, best)
            yield {"lang": self.languages[best],
                   "score": float(rest.min() / (rest.min() + row[best])) if len(rest) else 1.0}


def learn_languages(docs: DataFrame) -> CrossParser:
    """Automata of all languages named in the documents that models may learn from.

    Ids are chosen before any text is read: those whose hash falls below the share of a language's documents
    that gives about ``SAMPLE_TEXTS`` of them.
    """
    known = docs.where(F.col("lang").isNotNull() & learning_row()).select("doc_id", "lang")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row per language.
    sizes = F.broadcast(known.groupBy("lang").agg(F.count("*").alias("size")))
    chosen = known.join(sizes, "lang").withColumn("place", place).where(F.col("place") * F.col("size") < SAMPLE_TEXTS).drop("size")
    # About SAMPLE_TEXTS ids per language: safe to broadcast at any size of the table.
    rows = (docs.where("text <> ''")
            .select("doc_id", F.substring("text", 1, WHOLE_CHARS).alias("text"), (F.length("text") > WHOLE_CHARS).alias("cut"))
            .join(F.broadcast(chosen), "doc_id").collect())
    references: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.cut, r.place, r.text)):
        if len(references.setdefault(row.lang, "")) < REFERENCE_CHARS:
            references[row.lang] += row.text + " "
    return CrossParser(references)


def predict_languages(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """``docs`` with a column ``language`` holding ``lang`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0; letters that no reference holds count as
    a phrase each. Ties go to the first language in alphabetical order. An existing column ``language`` is
    replaced; other columns are kept and not looked at.
    """
    model = docs.sparkSession.sparkContext.broadcast(parser)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for piece in pieces(batch, 1 << 20) for row in model.value.predict(piece)], kind)

    return docs.withColumn("language", predict(F.col("text")))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language and score for every document, with a mark on those held out from learning."""
    docs = read_table(spark, source, "documents")
    found = predict_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", (~learning_row()).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
