"""Byte-pair encoding of whole texts by speculation: propose tokens greedily, check, merge only where needed.

The tokenizer file fixes the vocabulary and merges; nothing is trained. A word's longest-match tokens are
its true encoding exactly when every adjacent pair of them, encoded on its own, comes out as that pair.
Pairs are therefore checked for all new words of a batch at once, and only words with a failing pair go
through the merges one by one.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import pieces
from carelens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
# Bytes of encodings remembered per Python worker, for words, pieces of text between spaces and pairs of tokens
# together; beyond it the memory starts afresh, which changes speed only.
MEMORY = 128 << 20
# What an entry takes besides its own letters and ids.
_ENTRY = 200
END = "</w>"
# Words with more letters are merged with a heap, which takes longer for short ones.
LONG_WORD = 200


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte value: itself if printable, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def token_names(spec: dict) -> np.ndarray:
    """The text of every token id of a tokenizer definition, special tokens included."""
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = np.full(max(ids.values()) + 1, "", dtype=object)
    names[list(ids.values())] = list(ids)
    return names


def decode_ids(names: np.ndarray, ids: bytes) -> str:
    """The tokens' text joined by spaces, special tokens included; ids outside the vocabulary are an error."""
    return " ".join(names[np.frombuffer(ids, dtype="<u4")].tolist())


class WordEncoder:
    """Encodes with one tokenizer definition (word-end BPE over byte letters)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = token_names(spec)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.letters = dict(enumerate(_byte_letters()))
        self.reach: dict[str, int] = {}
        for token in self.vocabulary:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 0))
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.held = 0

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges to a word's symbols in order of rank, leftmost first."""
        if len(symbols) > LONG_WORD:
            return self._merge_long(symbols)
        symbols, rank, none = list(symbols), self.rank.get, len(self.rank)
        ranks = [rank(p, none) for p in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == none:
                break
            i = ranks.index(best)
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), none)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), none)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same merges in time that grows little faster than the word: a heap of pairs over linked symbols."""
        symbols, rank, end = list(symbols), self.rank.get, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        heap = [(r, i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            # A pair is out of date when one of its symbols has been merged since.
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = left + right, "", after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (r := rank((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (r, a, symbols[a], symbols[b]))
        return [s for s in symbols if s]

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(END) and token != END:
            return [*token[:-len(END) - 1], token[-len(END) - 1:]]
        return list(token)

    def _greedy(self, word: str) -> list[int] | None:
        """Ids of the longest tokens from left to right; None when a symbol is not in the vocabulary."""
        find, reach, ids, at, end = self.vocabulary.get, self.reach.get, [], 0, len(word)
        while at < end:
            furthest = at + reach(word[at:at + 2], 1)
            if end - at == 1 or furthest >= end + len(END):
                last = find(word[at:] + END)
                if last is not None:
                    return [*ids, last]
            for stop in range(min(end - 1, furthest), at, -1):
                token = find(word[at:stop])
                if token is not None:
                    break
            else:
                return None
            ids.append(token)
            at = stop
        return ids

    def _compatible(self, pair: int) -> bool:
        """True when the two tokens, joined and encoded anew, come out as the same two tokens."""
        known = self.pairs.get(pair)
        if known is None:
            a, b = self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]
            known = self.merge(self._symbols(a) + self._symbols(b)) == [a, b]
            self.pairs[pair] = known
            self.held += _ENTRY
        return known

    def learn(self, words: list[str]) -> None:
        """Add the encodings of new words to the memory."""
        if not words:
            return
        spelled = [w.encode("utf-8").decode("latin-1").translate(self.letters) for w in words]
        guesses = [self._greedy(s) for s in spelled]
        sure = np.array([g is not None for g in guesses], dtype=bool)
        ids = np.array([t for g in guesses if g for t in g], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), [len(g or ()) for g in guesses])
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique((ids[:-1] << 32 | ids[1:])[inside], return_inverse=True)
        fits = np.fromiter(map(self._compatible, pairs.tolist()), dtype=bool, count=len(pairs))
        sure[owner[1:][inside][~fits[which]]] = False
        for word, text, guess, ok in zip(words, spelled, guesses, sure):
            if not ok:
                guess = [self.vocabulary[t] for t in self.merge([*text[:-1], text[-1] + END])
                         if t in self.vocabulary]
            self.words[word] = np.array(guess, dtype="<u4").tobytes()
            self.held += _ENTRY + len(word) + 4 * len(guess)

    def _chunks(self, text: str) -> list[str]:
        """Normalised text cut at spaces and line ends, which no word crosses."""
        text = unicodedata.normalize("NFC", text)
        # Each letter is lowered on its own, so a final capital sigma becomes the ordinary small sigma.
        return text.replace("Σ", "σ").lower().replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers."""
        parts = []
        for text in texts:
            if "<|" in text:
                parts.append([p for s in self.split_special(text)
                              for p in (["\n" + s] if s in self.special else self._chunks(s))])
            else:
                parts.append(self._chunks(text))
        if self.held > MEMORY:
            for memory in (self.chunks, self.words, self.pairs):
                memory.clear()
            self.held = 0
        # A chunk never holds a line end, so this spelling is free for the special tokens.
        for token, i in self.special.items():
            self.chunks["\n" + token] = np.array([i], dtype="<u4").tobytes()
        new = {c: self.split(c) for c in set().union(*parts).difference(self.chunks)}
        self.learn(list({w for words in new.values() for w in words if w not in self.words}))
        for chunk, words in new.items():
            self.chunks[chunk] = b"".join(map(self.words.__getitem__, words))
            self.held += _ENTRY + 5 * len(chunk)
        return [b"".join(map(self.chunks.__getitem__, p)) for p in parts]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@lru_cache(maxsize=2)
def _names(definition: str) -> np.ndarray:
    return token_names(json.loads(definition))


def _definition(folder: str | None) -> str:
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def decode_column(spark: SparkSession, ids: str, folder: str | None = None):
    """The text of a column of token ids that were stored before; null ids give an empty text."""
    definition = spark.sparkContext.broadcast(_definition(folder))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = _names(definition.value)
        for batch in batches:
            yield pa.array([decode_ids(names, ids) for piece in pieces(batch) for ids in piece], pa.string())

    return decode(F.col(ids))


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (little-endian, 4 bytes each) and ``decoded`` text of every row.

    Null and empty texts have no tokens; repeated rows and null ids are kept as they are; other columns are
    not read; an empty table gives an empty result. The tokenizer file (under 2 MB) is read where the job is
    started and broadcast. Rows leave a task in small batches, so it never holds the output of many texts.
    """
    definition = docs.sparkSession.sparkContext.broadcast(_definition(folder))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            at = 0
            for piece in pieces(batch.column(1), 1 << 20):
                ids = encoder.encode(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(piece)), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([decode_ids(encoder.names, i) for i in ids], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])
                at += len(piece)
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string")


def token_digests(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    return encode_documents(read_table(spark, source, "documents"), folder).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
