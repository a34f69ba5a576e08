"""Remove passages that repeat across documents, by content-defined chunks of whole lines.

A line ends at a line break or after a sentence. From every line on, the shortest stretch with enough words has a
rolling hash over the hashes of its lines. Where that is the least of all stretches that start within it, a
chunk begins: so boundaries depend on the nearby text alone, wherever a passage stands, and every passage of
twice as many words as a chunk holds a whole one. Chunks with the same hash in several documents are compared byte by byte
with the one in the document of smallest id, together with the lines around them, and removed as far as
these agree. All work is DataFrame operations: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import stored
from carelens.sources.tables import read_table

# A repeated passage is removed from this many words on; shorter ones are common phrases.
LEAST_WORDS = 25
_LINE_ENDS = ("\n", ". ")
# So many chunks share a stretch of fetched lines at most, which keeps its rows small in long texts.
_STRETCH_CHUNKS = 16
# Set after every line end to split there: plain replacement is far cheaper than a pattern on long texts.
_MARK = "\x01"
# Two small numbers share one long, the first in its upper half: far cheaper than structs in long arrays.
_HALF = 32
_LOWER = (1 << _HALF) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _lines(text: str) -> Column:
    """The lines of a text with their ends, which joined give the text again."""
    marked = F.col(text)
    for end in _LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + _MARK))
    return F.when(F.contains(F.col(text), F.lit(_MARK)), F.split(text, r"(?<=\n)|(?<=[.] )", -1)).otherwise(F.split(marked, _MARK, -1))


def _plain(lines: Column) -> Column:
    """Lines without surrounding white space, as they are compared."""
    return F.transform(lines, lambda x: F.btrim(x, F.lit(" \t\r\n")))


def _reach(words: Column, least_words: int) -> Column:
    """For every line, how many lines from it on hold ``least_words`` words; null where the text ends before."""
    # The lines taken so far and their words. Every line counts as a word at least, so that many lines are enough.
    add = lambda taken, n: F.when(taken.bitwiseAND(F.lit(_LOWER)) < least_words, taken + n + F.lit(1 << _HALF)).otherwise(taken)
    within = lambda i, most: F.aggregate(
        F.slice(words, i + 1, most), F.lit(0).cast("long"), add,
        lambda taken: F.when(taken.bitwiseAND(F.lit(_LOWER)) >= least_words, F.shiftright(taken, _HALF).cast("int")))
    # A few lines mostly are enough; all that could be needed are looked at only where they are not.
    return F.transform(words, lambda _, i: F.coalesce(within(i, 5), within(i, least_words)))


def _words(lines: Column) -> Column:
    """Words of every line, by its spaces."""
    return F.transform(lines, lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit(""))) + 1)


def _chunks(text: str, chunk_words: int) -> Column:
    """The chunks of a text: hash ``key``, first line ``start`` and number of ``lines``."""

    def keyed(hashes: Column, reach: Column) -> Column:
        return F.transform(reach, lambda k, i: F.when(k.isNotNull(), F.xxhash64(F.slice(hashes, i + 1, k))))

    def chosen(keys: Column, reach: Column) -> Column:
        # The least hash among the stretches that start within this one.
        least = F.transform(reach, lambda k, i: F.when(k.isNotNull(), _let(
            F.slice(keys, i + 1, k), lambda own: (i + F.array_position(own, F.array_min(own)) - 1).cast("int"))))
        return F.transform(F.array_distinct(F.array_compact(least)), lambda i: F.struct(
            F.get(keys, i).alias("key"), i.alias("start"), F.get(reach, i).alias("lines")))

    # Whatever a lambda uses for every line is computed once before, or its cost would be squared.
    return _let(_plain(_lines(text)), lambda lines: _let(
        _let(_words(lines), lambda words: _reach(words, chunk_words)), lambda reach: _let(
            _let(F.transform(lines, lambda x: F.xxhash64(x)), lambda hashes: keyed(hashes, reach)), lambda keys: chosen(keys, reach))))


def _surroundings(text: str, wanted: str, chunk_words: int) -> Column:
    """Stretches of the text that hold its ``wanted`` chunks and the lines around them, which may belong to the same passage.

    Chunks near each other share a stretch, so their lines are there once. Each stretch has its ``first`` line, its
    ``text`` as lines, and ``chunks``: how many ``lines`` they have, and how many ``before`` and ``after`` them belong to them.
    """
    chunk = "struct<key:bigint,at:int,lines:int,before:int,after:int>"
    kind = f"array<struct<first:int,end:int,chunks:array<{chunk}>>>"

    def placed(lines: Column, ahead: Column, behind: Column) -> Column:
        whole = F.size(lines)
        return F.transform(F.col(wanted), lambda c: F.struct(
            c["key"].alias("key"), c["start"].alias("at"), c["lines"].alias("lines"),
            F.coalesce(F.when(c["start"] > 0, F.get(behind, whole - c["start"])), c["start"]).alias("before"),
            F.coalesce(F.get(ahead, c["start"] + c["lines"]), F.greatest(F.lit(0), whole - c["start"] - c["lines"])).alias("after")).cast(chunk))

    def add(done: Column, c: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        near = (c["first"] <= last["end"]) & (F.size(last["chunks"]) < _STRETCH_CHUNKS)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], c["end"]).alias("end"),
                          F.concat(last["chunks"], F.array(c["chunk"])).alias("chunks"))
        own = F.struct(c["first"].alias("first"), c["end"].alias("end"), F.array(c["chunk"]).alias("chunks"))
        return F.when(near, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(own)))

    def stretches(lines: Column, chunks: Column) -> Column:
        spans = F.array_sort(F.transform(chunks, lambda c: F.struct(
            (c["at"] - c["before"]).alias("first"), (c["at"] + c["lines"] + c["after"]).alias("end"), c.alias("chunk"))))
        return F.transform(F.aggregate(spans, F.array().cast(kind), lambda done, c: add(done, c).cast(kind)), lambda s: F.struct(
            s["first"].alias("first"), F.slice(lines, s["first"] + 1, s["end"] - s["first"]).alias("text"), s["chunks"].alias("chunks")))

    # A passage goes on for fewer than twice a chunk's words before its first chunk and after its last one.
    far = lambda words: _reach(words, 2 * chunk_words)
    return _let(_plain(_lines(text)), lambda lines: _let(_words(lines), lambda words: _let(far(words), lambda ahead: _let(
        _let(F.reverse(words), far), lambda behind: _let(placed(lines, ahead, behind), lambda chunks: stretches(lines, chunks))))))


def _claimed(claims: str) -> Column:
    """Every claimed chunk: its first line ``start`` here, and the other document's lines: its ``own``, those ``before`` it and ``after`` it."""

    def cut_out(s: Column, c: Column) -> Column:
        at = c["at"] - s["first"] + 1
        return F.struct(c["start"].alias("start"), F.slice(s["text"], at, c["lines"]).alias("own"),
                        F.reverse(F.slice(s["text"], at - c["before"], c["before"])).alias("before"),
                        F.slice(s["text"], at + c["lines"], c["after"]).alias("after"))

    return F.flatten(F.transform(F.col(claims), lambda s: F.transform(s["chunks"], lambda c: cut_out(s, c))))


def _agreed(lines: Column, claims: str) -> Column:
    """Spans of lines that are the same, byte by byte, as those of a claimed chunk and around it."""

    def same(others: Column, at: Callable[[Column], Column]) -> Column:
        """How many of the other document's lines follow here one after another."""
        differs = F.transform(others, lambda x, i: ~F.coalesce(F.get(lines, at(i)) == x, F.lit(False)))
        return _let(F.array_position(differs, True).cast("int"), lambda first: F.when(first > 0, first - 1).otherwise(F.size(others)))

    equal = F.filter(_claimed(claims), lambda c: F.slice(lines, c["start"] + 1, F.size(c["own"])) == c["own"])
    return _merged(F.transform(equal, lambda c: _let(c["start"] + F.size(c["own"]), lambda end: F.struct(
        (c["start"] - same(c["before"], lambda i: c["start"] - 1 - i)).alias("start"),
        (end + same(c["after"], lambda i: end + i)).alias("end")))))


def _merged(spans: Column) -> Column:
    """Sorted spans with touching and overlapping ones joined."""
    kind = "array<struct<start:int,end:int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(span["start"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), lambda done, span: add(done, span).cast(kind))


def _cut(text: str, claims: str, least_words: int) -> Column:
    """The text without those spans of lines that agree with a claimed chunk and have enough words."""

    def without(lines: Column, spans: Column) -> Column:
        words = lambda s: F.size(F.regexp_extract_all(F.array_join(F.slice(lines, s["start"] + 1, s["end"] - s["start"]), " "),
                                                      F.lit(r"\S+"), 0))
        return _let(F.filter(spans, lambda s: words(s) >= least_words), lambda gone: F.array_join(F.transform(
            F.sequence(F.lit(0), F.size(gone)),
            lambda i: _let(F.coalesce(F.get(gone, i - 1)["end"], F.lit(0)), lambda start: F.array_join(F.slice(
                lines, start + 1, F.coalesce(F.get(gone, i)["start"], F.size(lines)) - start), ""))), ""))

    return _let(_lines(text), lambda lines: _let(_let(_plain(lines), lambda plain: _agreed(plain, claims)), lambda spans: without(lines, spans)))


def claimed_chunks(docs: DataFrame, chunk_words: int) -> DataFrame:
    """``doc_id`` and ``claims``: its chunks whose hash also occurs in a document of smaller id, with that one's lines.

    The lines are joined once per document and stretch of neighbouring chunks, not once per chunk.
    """
    named = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    found = stored(named.select("doc_id", F.inline(_chunks("text", chunk_words))), "lines")
    first = F.min(F.struct("doc_id", "start", "lines"))
    # Stored, so that the joins below can split a chunk that very many documents hold over several tasks.
    shared = stored(found.groupBy("key").agg(first.alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
                    .select("key", F.col("first.doc_id").alias("owner"), "first.start", "first.lines"), "lines")
    wanted = shared.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list(F.struct("key", "start", "lines")).alias("wanted"))
    # Texts are joined by sorting at every size: what is wanted of them grows with the corpus.
    found_in = named.dropDuplicates(["doc_id"]).join(wanted.hint("merge"), "doc_id")
    stretches = stored(found_in.select(F.col("doc_id").alias("owner"), F.posexplode(_surroundings("text", "wanted", chunk_words)).alias("stretch", "s"))
                       .select("owner", "stretch", "s.*"), "lines")
    held = (found.select("doc_id", "key", "start").join(stretches.select("owner", "stretch", F.inline("chunks")), "key").where("doc_id <> owner")
            .groupBy("doc_id", "owner", "stretch").agg(
                F.collect_set(F.struct("start", "at", "lines", "before", "after")).alias("chunks"),
                F.min(F.col("at") - F.col("before")).alias("low"), F.max(F.col("at") + F.col("lines") + F.col("after")).alias("high")))
    text = F.slice("text", F.col("low") - F.col("first") + 1, F.col("high") - F.col("low"))
    return (held.join(stretches.select("owner", "stretch", "first", "text"), ["owner", "stretch"])
            .groupBy("doc_id").agg(F.collect_list(F.struct(F.col("low").alias("first"), text.alias("text"), "chunks")).alias("claims")))


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without passages of whole lines and ``least_words`` words or more that a document of smaller id holds too.

    Chunks have half as many words, so that every such passage holds one. The document of smallest id keeps the
    passage, so no text is lost everywhere. All rows and columns stay; a text that is repeated as a whole becomes
    empty. Null and empty texts, and rows without an id, are unchanged; an empty table stays empty. Rows
    repeated with the same id count as one document, for which one of them is compared.
    """
    claims = claimed_chunks(docs, least_words // 2).select(F.col("doc_id").alias("__doc"), F.col("claims").alias("__claims"))
    text = F.when(F.col("__claims").isNull(), F.col("text")).otherwise(_cut("text", "__claims", least_words))
    return docs.join(claims.hint("merge"), F.col("doc_id") == F.col("__doc"), "left").withColumn("text", text).select(docs.columns)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """All documents without the passages that repeat across them."""
    return remove_repeated_lines(read_table(spark, source, "documents"))
