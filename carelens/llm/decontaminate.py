"""Find benchmark passages in training text and remove them, by a broadcast set of word windows.

The benchmark's word windows are collected in blocks of bounded size, each broadcast once; a benchmark of
any size is handled by further passes over the documents. A hit by hash counts only when the words agree.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import pieces
from carelens.sources.tables import read_table

WINDOW = 13
# Bytes of benchmark text whose windows are broadcast at once.
BLOCK_BYTES = 8 << 20
# Share of a document's words inside benchmark windows from which it counts as contaminated.
SHARE = 0.05

# Byte table that lowers A-Z, keeps digits, letters and all non-ASCII bytes, and turns the rest into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


class WindowSet:
    """All windows of some benchmark items: word numbers, window hashes and the items of every window."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple, set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(_PLAIN).split()]
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if words else 0):
                owners[tuple(words[i:i + size])].add(item)
        self.items = {w: sorted(o) for w, o in owners.items()}
        self.hashes = {}
        for size in sorted({len(w) for w in self.items}):
            rows = np.array([w for w in self.items if len(w) == size], dtype=np.uint64)
            self.hashes[size] = np.unique(self._hash(rows.T))

    @staticmethod
    def _hash(columns) -> np.ndarray:
        total = np.zeros(len(columns[0]), dtype=np.uint64)
        for column in columns:
            total = total * np.uint64(0x9E3779B97F4A7C15) + column
            total ^= total >> np.uint64(29)
        return total

    def scan(self, texts: list[bytes]) -> Iterator[dict]:
        """Word count, merged spans of hit words and the items found, for every text."""
        lists = [t.translate(_PLAIN).split() for t in texts]
        sizes = [len(words) for words in lists]
        known = self.numbers.get
        # A zero after every text keeps windows from crossing into the next.
        numbers = np.array([n for words in lists for n in (*[known(w, 0) for w in words], 0)], dtype=np.uint64)
        unknown = np.r_[0, np.cumsum(numbers == 0)]
        starts = np.r_[0, np.cumsum(np.array(sizes) + 1)]
        hits: dict[int, list[tuple[int, int, tuple]]] = defaultdict(list)
        for size, hashes in self.hashes.items():
            if len(numbers) < size:
                continue
            at = np.flatnonzero(unknown[size:] == unknown[:-size])
            at = at[np.isin(self._hash([numbers[at + j] for j in range(size)]), hashes)] if len(at) else at
            for i in at.tolist():
                words = tuple(numbers[i:i + size].tolist())
                if words in self.items:
                    text = int(np.searchsorted(starts, i, side="right")) - 1
                    hits[text].append((i - int(starts[text]), size, words))
        for text, n in enumerate(sizes):
            spans, items = [], set()
            for start, size, words in sorted(hits.get(text, ())):
                items.update(self.items[words])
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], start + size)
                else:
                    spans.append({"start": start, "end": start + size})
            yield {"n_words": n, "spans": spans, "items": sorted(items)}


def _scan(windows, text: Column) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()),
                      ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([row for piece in pieces(batch) for row in windows.value.scan(piece)], kind)

    return scan(text.cast("binary"))


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 block_bytes: int = BLOCK_BYTES, column: str = "found") -> DataFrame:
    """``docs`` with a struct ``column``: ``n_words``, ``n_hit``, ``spans`` of hit words and ``items`` found.

    A window is ``window`` consecutive words of an item, or all its words when it has fewer. Null texts and
    texts without words have no hits; items without words or id never match; an empty benchmark gives no
    hits. An existing column of that name is replaced; every other column is kept.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    names = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(WindowSet([(r.item, bytes(r.text)) for r in part], window))
        names.append(f"__found_{block}")
        docs = docs.withColumn(names[-1], _scan(windows, F.col("text")))
    spans = F.array_sort(F.concat(*[F.col(f"{n}.spans") for n in names]))
    # Spans of different blocks may overlap: count only what lies beyond the furthest end so far.
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"])))
                                                .alias("n"), F.greatest(a["end"], s["end"]).alias("end")),
                          lambda a: a["n"])
    found = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), covered.alias("n_hit"), spans.alias("spans"),
                     F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.items") for n in names]))).alias("items"))
    return docs.withColumn(column, found).drop(*names)


def contaminated(found: str = "found", share: float = SHARE) -> Column:
    """True when at least ``share`` of a document's words, and at least one, lie in benchmark windows."""
    return (F.col(f"{found}.n_hit") > 0) & (F.col(f"{found}.n_hit") * round(1 / share) >= F.col(f"{found}.n_words"))


def cut_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the given word spans and what stands between them."""
    where = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for span in spans:
        start, end = where[span["start"]][0], where[span["end"] - 1][1]
        kept.append(text[at:max(at, start)])
        at = max(at, end)
    return b"".join([*kept, text[at:]])


def _without(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def cut(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if t is None else cut_spans(t, s or []).decode("utf-8", "replace")
                         for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())

    return cut(text.cast("binary"), spans)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, spans_only: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or with ``spans_only`` without the hit words of all documents.

    Columns stay the same. Documents that are not contaminated are returned unchanged by default.
    """
    columns = docs.columns
    # Under a name of its own, so that a column ``found`` of the documents keeps its values.
    found = find_windows(docs, benchmark, column="__found")
    if spans_only:
        cut = _without(F.col("text"), F.col("__found.spans"))
        return found.withColumn("text", F.when(F.size("__found.spans") > 0, cut).otherwise(F.col("text"))).select(columns)
    return found.where(~contaminated("__found")).select(columns)


def benchmark_hits(spark: SparkSession, source: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, items found and whether it is contaminated."""
    found = find_windows(read_table(spark, source, "documents").select("doc_id", "text"),
                         read_table(spark, source, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
