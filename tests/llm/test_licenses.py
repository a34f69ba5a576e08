"""Licence scan on small made-up texts."""

from __future__ import annotations

import re

from carelens.llm import licenses


def found(text: str) -> list[tuple]:
    return [(f["label"], f["kind"], f["start"], f["end"]) for f in licenses.Scanner(licenses.PHRASES).scan(text.encode())[1]]


def test_rules_are_many_and_gated():
    rules = licenses.signature_rules()
    assert len(rules) > 300 and all(r.keyword for r in rules)


def test_longer_findings_suppress_what_they_hold():
    assert found("Under the GNU Lesser General Public License, version 2.1.") == [("lgpl-2.1", "name", 2, 10), ("gpl", "phrase", 4, 7)]
    assert found("SPDX-License-Identifier: GPL-3.0-or-later") == [("gpl-3.0-or-later", "tag", 0, 8)]
    assert found("the Apache License") == [("apache", "family", 1, 3)]
    assert found("Apache License 2.0, or the MIT License") == [("apache-2.0", "name", 0, 4), ("mit", "name", 5, 8)]


def test_a_better_finding_inside_a_longer_one_stays():
    spans = [(0, 50, 3, 9), (10, 20, 0, 1), (12, 18, 2, 5), (10, 20, 0, 2), (60, 70, 1, 3)]
    assert licenses.unsuppressed(spans) == [(0, 50, 3, 9), (10, 20, 0, 1), (60, 70, 1, 3)]


def test_names_need_whole_words():
    assert found("Summit licenses, accc by night, cc bypass") == []
    assert found("©cc by") == []


def test_phrases_equal_a_search_word_by_word(spark):
    texts = ["CC-BY 4.0 cc\n\nby — all rights reserved", None, "", "All rights, reserved. ALL RIGHTS RESERVED" * 3, "general public licenseé",
             "cc " * 20_000 + "by", "x" * 300_000, "۱۲ cc by ", "cc by"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 2)], "doc_id long, text string, found int")
    rows = licenses.scan_licenses(frame).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        wanted = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words)
        assert sorted((f.start, f.label) for f in row.found if f.kind == "phrase") == wanted
    assert licenses.scan_licenses(frame.limit(0)).count() == 0


def test_report_per_document(spark, tmp_path):
    rows = [(1, "Licensed under CC BY-NC 4.0. All rights reserved."), (2, None), (3, "plain words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert got == {1: (10, 2, 2, 7, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 0.8), 2: (0, 0, None, None, "", "", 0.0),
                   3: (2, 0, None, None, "", "", 0.0)}
