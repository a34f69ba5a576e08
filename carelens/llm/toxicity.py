"""Toxic spans and document scores from a linear-chain conditional random field with two tags.

Token labels are derived from document labels: a word is toxic when it, or one of its beginnings, occurs
once, or several times, almost only in documents marked toxic. The field learns weights for words and word
beginnings and for neighbouring tags; forward-backward marginals give every token's probability of being
toxic. Tokens of at least one half are a document's offending spans, and their sum is its score: a word that
clean documents hold now and then counts for less, so that only its repetition makes a document toxic. Below one
half, the most toxic token adds a little, so that documents without offending spans are ordered too.
"""

from __future__ import annotations

import bisect
import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import learning_row, pieces
from carelens.sources.tables import read_table

# The model is fitted on at most this many documents of each label, those with the smallest hash of their
# id; of these, texts longer than SAMPLE_CHARS are left out of the fit (never out of the scoring).
SAMPLE = 1000
SAMPLE_CHARS = 5_000
# A word beginning is a feature only when it starts at least this many different words of the sample.
FAMILY = 5
# Occurrences per document that may be needed at most before a word or word beginning marks it as toxic.
REPEATS = 4
# Words whose scores a Python worker remembers; beyond it the memory starts afresh.
WORD_MEMORY = 400_000

_WORD = re.compile(r"[^\W\d_]+")
# Share of what a score lacks to one half that the most toxic token may add.
LEANING = 0.1
_FOUND = "score double, spans array<struct<start:int,end:int>>"


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings of three to six letters."""
    return [word, *[word[:n] + "*" for n in range(3, 7) if len(word) >= n]]


def _forward(weight: np.ndarray, start: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Ratio of tag 1 to tag 0 in the forward pass, for every token of chains laid end to end.

    The tokens are split into lanes of equal length that run side by side: once to get each lane's transfer
    matrix, then, with every lane's entry known, once more to get the ratios.
    """
    n = len(weight)
    width = int(np.ceil(np.sqrt(n)))
    lanes = -(-n // width)
    pad = lanes * width - n
    weight = np.r_[weight, np.ones(pad)].reshape(lanes, width).T
    start = np.r_[start, np.ones(pad, dtype=bool)].reshape(lanes, width).T
    a0, a1 = np.where(start, 1.0, factor[0, 0]), np.where(start, 1.0, factor[1, 0])
    b0, b1 = np.where(start, 1.0, factor[0, 1]) * weight, np.where(start, 1.0, factor[1, 1]) * weight
    # Both rows of the transfer matrix: what an entry in tag 0 and one in tag 1 become.
    p, q = np.array([np.ones(lanes), np.zeros(lanes)]), np.array([np.zeros(lanes), np.ones(lanes)])
    for t in range(width):
        p, q = p * a0[t] + q * a1[t], p * b0[t] + q * b1[t]
        if t % 8 == 7:
            total = p.sum(axis=0) + q.sum(axis=0)
            p, q = p / total, q / total
    entry = np.empty((lanes, 2))
    x, y = 0.5, 0.5
    for lane, (p0, p1, q0, q1) in enumerate(zip(*p.tolist(), *q.tolist())):
        entry[lane] = x, y
        x, y = x * p0 + y * p1, x * q0 + y * q1
        x, y = x / (x + y), y / (x + y)
    out = np.empty((width, lanes))
    p, q = entry.T
    for t in range(width):
        p, q = p * a0[t] + q * a1[t], p * b0[t] + q * b1[t]
        out[t] = ratio = q / np.maximum(p, 1e-300)
        p = 1 / (1 + ratio)
        q = 1 - p
    return out.T.reshape(-1)[:n]


def chain_ratios(score: np.ndarray, start: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward ratios of tag 1 to tag 0 and the marginal probability of tag 1.

    ``score`` is tag 1's score less tag 0's per token, ``start`` marks the first token of each chain and
    ``change`` holds the scores of neighbouring tags (from, to).
    """
    if not len(score):
        return score, score, score
    weight, factor = np.exp(np.clip(score, -25, 25)), np.exp(change)
    forward = _forward(weight, start, factor)
    backward = _forward(weight[::-1], np.r_[start[1:], True][::-1], factor.T)[::-1]
    odds = forward * backward / weight
    return forward, backward, odds / (1 + odds)


def original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of the lower-cased text as spans of the text itself; some letters grow when lowered."""
    if len(text.lower()) == len(text):
        return spans
    ends = list(itertools.accumulate(len(letter.lower()) for letter in text))
    return [(bisect.bisect_right(ends, start), bisect.bisect_left(ends, end) + 1) for start, end in spans]


class ToxicField:
    """A fitted field: feature weights, scores of neighbouring tags, a bias, and the occurrences that features need."""

    def __init__(self, weights: dict[str, float], change: np.ndarray, bias: float, needed: dict[str, int]):
        self.weights, self.change, self.bias, self.needed = weights, change, bias, needed
        self.words: dict[str, float] = {}

    def _word(self, word: str) -> float:
        find = self.weights.get
        score = self.words[word] = self.bias + sum(find(f, 0.0) for f in word_features(word))
        return score

    def _share(self, word: str) -> float:
        """What one occurrence adds to a document's score: the needed number of them exceeds one half, one fewer does not."""
        return 1 / (2 * min((self.needed[f] for f in word_features(word) if f in self.needed), default=1) - 1)

    def tag(self, texts: list[str]) -> Iterator[dict]:
        """Score and offending character spans of every text; a text without letters scores 0."""
        if len(self.words) > WORD_MEMORY:
            self.words.clear()
        lists = [_WORD.findall(t.lower()) for t in texts]
        for word in set().union(*lists).difference(self.words):
            self._word(word)
        score = np.array([self.words[w] for words in lists for w in words], dtype=float)
        ends = np.cumsum([len(words) for words in lists])
        start = np.zeros(len(score) + 1, dtype=bool)
        start[np.r_[0, ends]] = True
        toxic = chain_ratios(score, start[:-1], self.change)[2]
        for text, words, begin, end in zip(texts, lists, np.r_[0, ends], ends):
            own = toxic[begin:end]
            spans, total, most = [], 0.0, float(own.max()) if len(own) else 0.0
            if most >= 0.5:
                found = np.flatnonzero(own >= 0.5)
                where = [m.span() for m in _WORD.finditer(text.lower())]
                spans = [{"start": a, "end": b} for a, b in original_spans(text, [where[i] for i in found])]
                total = min(1.0, sum(float(own[i]) * self._share(words[i]) for i in found))
            # More of either never lowers the score, and the token alone never lifts it to one half.
            total += max(0.0, 0.5 - total) * LEANING * most
            yield {"score": total, "spans": spans}


def toxic_features(texts: list[list[str]], toxic: list[int], evidence: float = 40.0, purity: float = 0.98) -> dict[str, int]:
    """Words and word beginnings that toxic documents hold more often than clean ones, beyond chance.

    Each comes with the least number of occurrences, up to ``REPEATS``, that almost only toxic documents reach.
    ``evidence`` is the least likelihood-ratio statistic against equal frequency in both classes. Whole words
    come before beginnings and long beginnings before short ones, each judged without the words that those
    before it cover: "stu" is not toxic because "stupid" is.
    """
    share = sum(toxic) / max(len(toxic), 1)
    if share in (0.0, 1.0):
        return {}
    held = [Counter(words) for words in texts]
    features = {w: word_features(w) for w in set().union(*texts)}
    family = Counter(f for own in features.values() for f in own)
    out: dict[str, int] = {}
    for least, size in itertools.product(range(1, REPEATS + 1), (0, 6, 5, 4, 3)):
        # The one feature of this size that every word not yet covered has.
        name = {w: w[:size] + "*" if size else w for w, own in features.items() if len(w) >= size and out.keys().isdisjoint(own)}
        seen = {0: Counter(), 1: Counter()}
        for words, label in zip(held, toxic):
            count: dict[str, int] = {}
            for w, n in words.items():
                if w in name:
                    count[name[w]] = count.get(name[w], 0) + n
            seen[label].update([f for f, n in count.items() if n >= least])
        for feature, k in seen[1].items():
            if size and family[feature] < FAMILY:
                continue
            other = seen[0][feature]
            rate = k / share / (k / share + other / (1 - share))
            n = k + other
            part = k * np.log(k / (n * share)) + (other * np.log(other / (n * (1 - share))) if other else 0)
            if rate >= purity and 2 * part >= evidence:
                out[feature] = least
    return out


def fit_field(texts: list[str], toxic: list[int], rounds: int = 60, rate: float = 0.5, ridge: float = 1e-4) -> ToxicField:
    """Fit the field by gradient ascent on the likelihood of the derived token tags.

    Without documents of both labels nothing can be told apart: every token then gets a score near 0.
    """
    lists = [_WORD.findall(t.lower()) for t in texts]
    pairs = [(words, label) for words, label in zip(lists, toxic) if words]
    marked = toxic_features([w for w, _ in pairs], [y for _, y in pairs])
    if not marked:
        return ToxicField({}, np.zeros((2, 2)), -10.0, {})
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in pairs for w in words))}
    spread = Counter(f for w in vocabulary for f in word_features(w))
    columns: dict[str, int] = {}
    rows, cols = [], []
    tags = np.zeros(len(vocabulary), dtype=bool)
    for word, i in vocabulary.items():
        own = word_features(word)
        tags[i] = any(f in marked for f in own)
        for f in own:
            if f == word or spread[f] >= FAMILY:
                rows.append(i)
                cols.append(columns.setdefault(f, len(columns)))
    rows, cols = np.array(rows), np.array(cols)
    token = np.array([vocabulary[w] for words, _ in pairs for w in words])
    start = np.zeros(len(token) + 1, dtype=bool)
    start[np.r_[0, np.cumsum([len(words) for words, _ in pairs])]] = True
    start, label = start[:-1], tags[token].astype(float)
    inner = ~start[1:]
    wanted = np.bincount((2 * label[:-1] + label[1:])[inner].astype(int), minlength=4).reshape(2, 2)
    weight, change, bias = np.zeros(len(columns)), np.zeros((2, 2)), -2.0
    memory = [np.full(len(columns), 1e-8), np.full((2, 2), 1e-8), 1e-8]
    for _ in range(rounds):
        word_score = bias + np.bincount(rows, weight[cols], minlength=len(vocabulary))
        ahead, behind, p = chain_ratios(word_score[token], start, change)
        miss = np.bincount(token, label - p, minlength=len(vocabulary))
        joint = np.array([np.ones(len(inner)), behind[1:], ahead[:-1], ahead[:-1] * behind[1:]])[:, inner]
        joint *= np.exp(change).reshape(4, 1)
        steps = [np.bincount(cols, miss[rows], minlength=len(columns)) - ridge * len(token) * weight / len(columns),
                 wanted - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2), miss.sum()]
        for i, g in enumerate(steps):
            memory[i] = memory[i] + g * g
        weight = weight + rate * steps[0] / np.sqrt(memory[0])
        change = change + rate * steps[1] / np.sqrt(memory[1])
        bias = bias + rate * steps[2] / np.sqrt(memory[2])
    kept = {f: float(weight[i]) for f, i in columns.items() if abs(weight[i]) > 0.05}
    return ToxicField(kept, change, float(bias), marked)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicField:
    """Fit the field on a bounded sample of the labelled documents that models may learn from."""
    known = labels.where(F.col("toxic").isin(0, 1) & learning_row()).select("doc_id", "toxic").distinct()
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order, "doc_id").limit(sample)
              .unionByName(known.where("toxic = 0").orderBy(order, "doc_id").limit(sample)))
    # At most two samples of ids: safe to broadcast at any size of the tables.
    rows = (docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
            .join(F.broadcast(chosen), "doc_id").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    return fit_field([r.text for r in rows], [r.toxic for r in rows])


def toxicity_column(spark: SparkSession, field: ToxicField, text: str = "text") -> Column:
    """A struct column with ``score`` (0 to 1) and the offending ``spans`` of a text column."""
    model = spark.sparkContext.broadcast(field)
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf(_FOUND)
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for piece in pieces(batch) for row in model.value.tag(piece)], kind)

    return tag(F.col(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``toxicity``: the document's score and its offending spans.

    Null texts and texts without letters score 0 and have no spans. Repeated rows get the same score. An
    existing column ``toxicity`` is replaced; every other column is kept and none but the text is scored.
    """
    field = learn_toxicity(docs, labels)
    return docs.withColumn("toxicity", toxicity_column(docs.sparkSession, field))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score at or above ``threshold``; all columns keep their values."""
    return docs.where(toxicity_column(docs.sparkSession, learn_toxicity(docs, labels))["score"] < threshold)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity score and decision for every document, with a mark on those held out from learning."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, source, "labels"))
    return scored.select("doc_id", (~learning_row()).alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))
