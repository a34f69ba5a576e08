"""Operators that clean documents, on small made-up rows and against brute force on the test tables."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carelens.llm import bpe, components, decontaminate, frames, language, lines, simhash, toxicity
from carelens.sources.tables import read_table

DOCS = "doc_id long, text string, found string, spans int"
PASSAGE = ("The river ran high that spring. Nobody had crossed it for a week. We waited on the near bank with the mules. "
           "Rain kept falling on the tents. On the ninth day the water sank.")
ODD = [(1, None, "a", 1), (2, "", "b", 2), (None, "Some words here", None, None), (3, "  \n ", "c", 3), (4, "x " * 30_000, "d", 4),
       (5, "Some words here", "e", 5), (5, "Some words here", "e", 5)]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


# --- near duplicates ---

def test_every_close_pair_meets_in_a_table():
    masks = simhash.covering_masks(3)
    assert len(masks) == 15
    for bits in itertools.combinations(range(64), 3):
        flipped = sum(1 << b for b in bits)
        assert any(not flipped & m for m in masks)


def test_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = {int(c) ^ int(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)))
              for c in centres for _ in range(60)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, block=7)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    group = {v: v for v in signed}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(signed, 2):
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert {v: found.get(v, v) for v in signed} == group


def test_texts_without_words_are_linked(docs):
    out = simhash.near_duplicates(docs).collect()
    assert len(out) == len(ODD)
    assert {r.component_id for r in out if r.fingerprint == "0" * 16} == {1}
    kept = simhash.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5]


def test_components_without_edges(spark):
    assert components.connected_components(spark.createDataFrame([(1, None)], "a long, b long")).count() == 0


# --- repeated lines ---

def test_repeated_passage_stays_in_the_first_document_only(spark):
    rows = [(1, f"Own words first. {PASSAGE} And an end."), (2, f"Other start.\n{PASSAGE}\nOther end."), (3, PASSAGE),
            (4, "Own words first. And an end."), (5, None), (6, ""), (None, PASSAGE)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame).collect()}
    assert out == {**dict(rows), 2: "Other start.\nOther end.", 3: ""}


def test_short_repeats_and_marks_stay(spark):
    rows = [(i, f"Yes. No. Maybe.\x01 So it goes. Number {i}.") for i in range(4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, lines.remove_repeated_lines(frame).collect())) == rows


def test_lines_of_a_long_copy_are_fetched_once(spark):
    # Made-up text of 40 numbered sentences, which hold many neighbouring chunks.
    text = "".join(f"line{n}x " + " ".join(f"word{n * k % 97}" for k in range(1, 13)) + ". " for n in range(40))
    frame = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    claims = lines.claimed_chunks(frame, lines.LEAST_WORDS // 2).selectExpr("doc_id", "to_json(claims) AS claims").collect()
    assert [r.doc_id for r in claims] == [2]
    # Only where one stretch of lines ends and the next one begins can a line be in both.
    assert 40 <= sum(claims[0].claims.count(f"line{n}x") for n in range(40)) <= 50


def made_up_texts(rng: np.random.Generator, passage_lines: int) -> tuple[list[list[str]], list[list[str]]]:
    """Passages of up to ``passage_lines`` lines, and texts that hold some of them between lines of their own."""
    line = lambda: " ".join(f"w{n}" for n in rng.integers(0, 10**6, rng.choice([1, 2, 8, 13, 30])))
    shared = [[line() for _ in range(rng.integers(1, passage_lines))] for _ in range(20)]
    return shared, [[x for _ in range(4) for x in [line(), *shared[rng.integers(20)]]] for _ in range(60)]


def test_removed_spans_hold_chunks_of_earlier_documents(spark):
    # The text after the last line break is a line too, and a line counts as a word at least.
    texts = [[*own, ""] for own in made_up_texts(np.random.default_rng(4), 6)[1]]
    size = lines.LEAST_WORDS // 2
    frame = spark.createDataFrame([(i, "\n".join(own)) for i, own in enumerate(texts)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame).collect()}
    chunks = {r.doc_id: {c.start: c.lines for c in r.chunks} for r in frame.select("doc_id", lines._chunks("text", size).alias("chunks")).collect()}
    upto = lambda part, words: next((n for n in range(1, len(part) + 1) if sum(len(x.split(" ")) for x in part[:n]) >= words), None)
    first: dict = {}
    for i, own in enumerate(texts):
        reach = [upto(own[a:], size) for a in range(len(own))]
        assert chunks[i].items() <= dict(enumerate(reach)).items()
        # Every stretch of enough words holds the beginning of a chunk.
        assert all(any(a <= start < a + k for start in chunks[i]) for a, k in enumerate(reach) if k)
        gone = set()
        for start, k in sorted(chunks[i].items()):
            holder, at = first.setdefault(tuple(own[start:start + k]), (i, start))
            if holder != i:
                # Neighbouring lines go as far as they agree, within twice the words of a chunk.
                before, after = texts[holder][:at][::-1], texts[holder][at + k:]
                before, after = before[:upto(before, 2 * size)], after[:upto(after, 2 * size)]
                agree = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                gone.update(range(start - agree(before, own[:start][::-1]), start + k + agree(after, own[start + k:])))
        runs = [[n for _, n in g] for on, g in itertools.groupby(((n in gone, n) for n in range(len(own))), lambda x: x[0]) if on]
        cut = {n for run in runs if len(" ".join(own[n] for n in run).split()) >= lines.LEAST_WORDS for n in run}
        assert out[i] == "".join(x + "\n" * (n < len(own) - 1) for n, x in enumerate(own) if n not in cut)


def test_every_long_passage_is_found(spark):
    shared, texts = made_up_texts(np.random.default_rng(5), 9)
    frame = spark.createDataFrame([(i, "".join(x + "\n" for x in own)) for i, own in enumerate(texts)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in lines.remove_repeated_lines(frame).collect()}
    long = ["\n".join(p) for p in shared if len(" ".join(p).split()) >= lines.LEAST_WORDS]
    assert len(long) >= 8
    for passage in long:
        assert [i for i in out if passage in out[i]] == [i for i, own in enumerate(texts) if passage in "\n".join(own)][:1]


def test_copies_that_share_only_their_opening_with_the_first_document(spark):
    rows, wanted = [], {}
    for i in range(0, 36, 3):
        opening, rest = f"Opening line {i}. And a second one {i}. ", " ".join(f"w{i}x{n}" for n in range(30))
        rows += [(i, opening + "Then it goes its own way."), (i + 1, opening + rest), (i + 2, opening + rest)]
        wanted[i + 2] = ""
    out = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in out} == {**dict(rows), **wanted}


# --- benchmark passages ---

def test_hits_equal_brute_force(spark, tiny):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    plain = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(i, plain(t)) for i, t in read_table(spark, tiny, "benchmark").collect()] + [(900, ["the", "of"])]
    extra = spark.createDataFrame([(900, "The of"), (901, ""), (902, None)], "item_id long, text string")
    benchmark = read_table(spark, tiny, "benchmark").unionByName(extra)
    table = read_table(spark, tiny, "documents")
    # Tiny blocks make several passes, which must find the same as one.
    out = decontaminate.find_windows(table, benchmark, block_bytes=2_000).select("doc_id", "text", "found").collect()
    for row in out:
        words, hit, found = plain(row.text), set(), set()
        for item, own in items:
            size = min(13, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        assert (row.found.n_words, row.found.n_hit, row.found["items"]) == (len(words), len(hit), sorted(found))


def test_contaminated_documents_go_or_lose_their_spans(spark, docs):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    held = docs.unionByName(spark.createDataFrame([(9, f"Before, {item.upper()}! After.", "f", 9)], DOCS))
    kept = decontaminate.remove_benchmark(held, benchmark)
    # The documents' own column ``found`` keeps its values.
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    cut = decontaminate.remove_benchmark(held, benchmark, spans_only=True)
    assert cut.columns == docs.columns and cut.where("doc_id = 9").first().text == "Before, ! After."
    assert decontaminate.remove_benchmark(held, benchmark.limit(0)).count() == len(ODD) + 1


# --- toxicity and language ---

def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    score, change = 3 * rng.normal(size=10), rng.normal(size=(2, 2))
    start = np.isin(np.arange(10), (0, 3, 4))
    total, wanted = 0.0, np.zeros(10)
    for tags in itertools.product((0, 1), repeat=10):
        weight = np.exp(np.dot(tags, score) + sum(change[tags[i - 1], tags[i]] for i in range(1, 10) if not start[i]))
        total, wanted = total + weight, wanted + weight * np.array(tags)
    assert toxicity.chain_ratios(score, start, change)[2] == pytest.approx(wanted / total)


def test_toxic_words_are_learned_and_located():
    # Made-up texts: "grubble" marks the toxic ones.
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words, 20)) + (" Grubble you" if i % 2 else " and you") for i in range(200)]
    field = toxicity.fit_field(texts, [i % 2 for i in range(200)])
    bad, good, empty = field.tag(["well, GRUBBLE then", "nothing here", ""])
    assert bad["score"] > 0.5 and bad["spans"] == [{"start": 6, "end": 13}]
    assert good["score"] < 0.5 and empty == {"score": 0.0, "spans": []}
    # A capital dotted I takes two characters when lowered.
    assert next(field.tag(["İİİ GRUBBLE then"]))["spans"] == [{"start": 4, "end": 11}]


def test_more_evidence_never_lowers_the_score():
    # Four made-up words, the first of which needs four occurrences.
    field = toxicity.ToxicField({"rare": 9.0, "near": 4.9, "far": 3.0}, np.zeros((2, 2)), -5.0, {"rare": 4})
    texts = ["none", "far", "near", *[" ".join(["rare"] * n) for n in range(1, 6)]]
    scores = [r["score"] for r in field.tag(texts)]
    assert scores == sorted(scores) and [s >= 0.5 for s in scores] == [False] * 6 + [True] * 2


def test_words_that_only_repetition_makes_toxic():
    # Made-up texts: toxic ones repeat words in "murk", clean ones hold one at most.
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    murky = [f"murk{end}" for end in ("a", "elo", "ist", "on", "une", "y", "zel", "ops")]
    rng = np.random.default_rng(2)
    texts = [" ".join([*rng.choice(words, 20), *rng.choice(murky, 5 if i % 2 else i // 2 % 2)]) for i in range(400)]
    field = toxicity.fit_field(texts, [i % 2 for i in range(400)])
    often, once = field.tag(["wordaa murkon wordba murky wordca murkelo", "wordaa wordba murkon wordca"])
    assert often["score"] >= 0.5 and len(often["spans"]) == 3
    assert once["score"] < 0.5


def test_toxicity_without_labels_keeps_everything(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.remove_toxic(docs, labels).count() == len(ODD)
    clashing = docs.withColumn("toxicity", F.lit("own"))
    assert [r.toxicity for r in toxicity.remove_toxic(clashing, labels).collect()] == ["own"] * len(ODD)


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    step = language.suffix_automaton(text)
    inside = {tuple(text[i:j]) for i in range(8) for j in range(i + 1, 9)}
    for size in (1, 2, 3, 4):
        for word in itertools.product((1, 2, 3), repeat=size):
            state = 0
            for code in word:
                state = None if state is None else step[state].get(code)
            assert (state is not None) == (word in inside)


def test_phrases_equal_greedy_parsing():
    parser = language.CrossParser({"a": "the cat sat on the mat", "b": "der hund lag auf dem rasen"})
    for text in ("The hat, on a cat!", "auf der matte", "zzz", "ö"):
        plain = re.sub("[^a-zö]+", " ", text.lower())
        wanted = []
        for reference in ("the cat sat on the mat", "der hund lag auf dem rasen"):
            at = count = 0
            while at < len(plain):
                size = next((n for n in range(len(plain) - at, 0, -1) if plain[at:at + n] in reference), 1)
                at, count = at + size, count + 1
            wanted.append(count)
        assert parser.phrases([text])[0].tolist() == [wanted]


def test_held_out_languages(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    out = language.document_languages(spark, source).join(read_table(spark, source, "documents").select("doc_id", "lang"), "doc_id")
    assert out.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_with_long_texts_only_is_learned(spark):
    rows = [(i, "the cat sat on the mat " * 9, "en") for i in range(9)] + [(i, "der hund lag auf dem rasen " * 900, "de") for i in range(9, 18)]
    parser = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r["lang"] for r in parser.predict(["the cat sat", "der hund lag"])] == ["en", "de"]


def test_texts_without_letters_have_no_language(spark, docs):
    rows = language.predict_languages(docs, language.CrossParser({"en": "some words"})).collect()
    assert [r.language.lang for r in rows if not re.search("[a-z]", r.text or "")] == ["und"] * 3
    assert language.predict_languages(docs, language.CrossParser({})).where("language.lang = 'und'").count() == len(ODD)


# --- encoding ---

def test_encoding_equals_the_tokenizers_library(spark, tiny):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    rows = [r.text or "" for r in read_table(spark, tiny, "documents").collect()]
    rows += ["", " ", "ΑΣ ΣΑΣ", "İ I'll we'RE <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "ﬁ ½ ²3 ٣٤ 12a", "\x1c a\x85b\tc", "a" * 99,
             "👩‍👩‍👧 日本語テキスト !!!??..."]
    encoder = bpe.WordEncoder(bpe._definition(None))
    for text, ids, wanted in zip(rows, encoder.encode(rows), library.encode_batch(rows, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == wanted.ids
        assert bpe.decode_ids(encoder.names, ids) == library.decode(wanted.ids, skip_special_tokens=False), text[:50]


def test_encoding_keeps_all_rows(spark, docs):
    encoded = bpe.encode_documents(docs)
    assert encoded.select("decoded", bpe.decode_column(spark, "ids").alias("again")).where("decoded <> again").count() == 0
    out = encoded.collect()
    assert [r.n_tokens for r in out if r.doc_id in (1, 2, 3, 4)] == [0, 0, 0, 30_000] and len(out) == len(ODD)


def test_pipeline_runs_and_keeps_columns(spark, tiny):
    before = read_table(spark, tiny, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = frames.stored(stage(spark, before, tiny), "stage")
        assert after.columns == before.columns and 0 < after.count() <= before.count()
        before = after
    assert corpus_pipeline.STAGES[-1][1](spark, before, tiny).count() == before.count()


def test_stages_accept_an_empty_table(spark, tiny):
    empty = frames.stored(read_table(spark, tiny, "documents").limit(0), "empty")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tiny).count() == 0


def test_long_words_merge_alike():
    encoder = bpe.WordEncoder(bpe._definition(os.environ["TOKENIZER_DIR"]))
    rng = np.random.default_rng(2)
    for letters in ("ab", "thean", "aàeost"):
        word = "".join(rng.choice(list(letters), 150))
        symbols = encoder._symbols(word + bpe.END)
        assert encoder._merge_long(symbols) == encoder.merge(symbols)
    assert len(encoder.encode(["the" * 100_000])[0]) > 4
