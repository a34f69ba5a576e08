"""Archive, host filter, pseudonyms and neighbour search on small made-up rows."""

from __future__ import annotations

import gzip
import glob
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.llm import archive, hosts, neighbours, pseudonyms

PAGES = "page_id long, url string, html string, header string"


def test_archive_gives_back_every_record(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a.com/", long, "x"), (2, None, long, "x"), (3, "u\r\nv", "short", "x"), (4, "u", "short", "x"), (5, "u", None, "x"),
            (None, "u", "y" * 1000, "x"), (6, "u", "z" * 1000, "x"), (6, "u", "z" * 1000, "x")]
    path = f"{tmp_path}/archive"
    archive.write_archive(spark.createDataFrame(rows, PAGES), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 5
    records = archive.read_archive(spark, path).collect()
    got = sorted(((r.page_id or 0), r.payload_bytes, r.record_type, r.refers_to, r.payload_digest, bytes(r.payload)) for r in records)
    wanted = []
    for page, _, html, _ in rows:
        data = (html or "").encode()
        wanted.append((page or 0, len(data), "revisit" if page == 1 else "response", 2 if page == 1 else None,
                       hashlib.sha1(data).hexdigest(), data))
    assert got == sorted(wanted, key=lambda r: r[:2])


def test_damaged_payload_is_not_returned(spark, tmp_path):
    path = f"{tmp_path}/archive"
    archive.write_archive(spark.createDataFrame([(1, "u", "text", "x")], PAGES), path)
    other = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other"))
    other.write.parquet(f"{tmp_path}/bad/payloads")
    spark.read.parquet(f"{path}/headers").write.parquet(f"{tmp_path}/bad/headers")
    with pytest.raises(Exception, match="missing or damaged"):
        archive.read_archive(spark, f"{tmp_path}/bad").collect()
    with pytest.raises(Exception, match="missing or damaged"):
        archive.export_warc(archive.read_archive(spark, f"{tmp_path}/bad"), f"{tmp_path}/warc")


def test_exported_files_hold_warc_records(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([(1, "http://a.com/", "one\r\n\r\ntwo", "x")], PAGES), f"{tmp_path}/archive")
    archive.export_warc(archive.read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/warc")
    data = b"".join(gzip.open(p).read() for p in glob.glob(f"{tmp_path}/warc/*.gz"))
    head, _, rest = data.partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response") and b"Content-Length: 10" in head
    assert rest == b"one\r\n\r\ntwo\r\n\r\n"


def test_longest_rule_wins_and_links_spread_distrust(spark):
    link = '<a href="https://BAD.net/x">x</a>'
    rows = [(1, "http://Shop.COM/a?b#c", None, ""), (2, "https://m.example.com/en/1", None, ""), (3, "https://www.example.com/en/1", None, ""),
            (4, "http://bad.net/es/", "", ""), (5, "http://friend.org/x", link, ""), (6, "http://quiet.org/", "", ""), (7, "no url", None, ""),
            (8, None, None, ""), (9, "http://com", None, ""), (6, "http://quiet.org/", "", "")]
    out = {r.page_id: tuple(r)[1:] for r in hosts.judge_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert out == {
        1: ("shop.com", "/a", "com/", "allow"), 2: ("m.example.com", "/en/1", "example.com/en/", "block"),
        3: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 4: ("bad.net", "/es/", "net/es/", "block"),
        5: ("friend.org", "/x", None, "block"), 6: ("quiet.org", "/", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("com", "", None, "allow")}
    assert hosts.judge_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_distrust_follows_chains_but_not_shared_suffixes(spark):
    # Each host links to the next one and the last one is blocked.
    chain = [(i, f"http://h{i}.org/", f'<a href="//h{i + 1}.org/">x</a>', "") for i in range(20)]
    rows = [*chain, (20, "http://h20.org/", '<a href="//evil.uk.net/">x</a>', ""), (21, "http://evil.uk.net/es/", "", ""),
            (22, "http://good.uk.net/", "", ""), (23, "http://sub.evil.uk.net/", "", "")]
    out = {r.page_id: r.verdict for r in hosts.judge_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert out == {i: "allow" if i == 22 else "block" for i in range(24)}


def test_scores_equal_plain_iteration(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 1, ("d", "c"): 3}
    seeds = {"trust": {"a": 0.75, "d": 0.25}, "distrust": {"c": 1.0}}
    wanted = {}
    for kind, start in seeds.items():
        ways = {(s, t) if kind == "trust" else (t, s): w for (s, t), w in edges.items()}
        leaving = {h: sum(w for (s, _), w in ways.items() if s == h) for h in "abcd"}
        score = dict(start)
        for _ in range(200):
            score = {h: 0.15 * start.get(h, 0) + 0.85 * sum(score.get(s, 0) * w / leaving[s] for (s, t), w in ways.items() if t == h) for h in "abcd"}
        wanted[kind] = score
    got = hosts.spread_trust(spark.createDataFrame([(s, t, w) for (s, t), w in edges.items()], "source string, target string, weight long"),
                             spark.createDataFrame([(k, h, v) for k, own in seeds.items() for h, v in own.items()], "kind string, host string, share double"))
    for row in got.collect():
        assert row.trust == pytest.approx(wanted["trust"][row.host], abs=0.002)
        assert row.distrust == pytest.approx(wanted["distrust"][row.host], abs=0.002)


def test_permutation_is_one_to_one():
    permuter = pseudonyms.Permuter(b"key")
    assert sorted(permuter.number(i, 997, "x") for i in range(997)) == list(range(997))


def test_pseudonyms_keep_format_and_can_be_undone(spark):
    # All personal data here is made up for the test.
    text = ("Write to ana.lopez7@mail.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
            "DE89 3704 0044 0532 0130 00, 97.51.17.173, born 1984-02-29 or 31/12/1999, never 31/02/1999, 078-05-1120.")
    rows = [(1, text, 7), (2, None, 7), (3, "", 7), (4, "again 97.51.17.173", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, replaced int")
    changed = pseudonyms.replace_personal_data(frame, b"key")
    out = {r.doc_id: r for r in changed.collect()}
    assert out[1].replaced == ["email", "phone", "card", "account", "address", "date", "date", "security"]
    assert "4111 1111 1111 1112" in out[1].text and "31/02/1999" in out[1].text and "ana.lopez7" not in out[1].text
    assert out[4].text.split()[1] in out[1].text and out[2].text is None and out[3].text == ""
    back = pseudonyms.replace_personal_data(changed, b"key", back=True)
    assert {r.doc_id: r.text for r in back.collect()} == {r[0]: r[1] for r in rows}


def test_odd_numbers_and_names():
    # All personal data here is made up for the test.
    permuter = pseudonyms.Permuter(b"key")
    change = lambda text, back=False: pseudonyms.pseudonymise(text, permuter, back)
    assert change("call +1234-56-7 now") == ("call +1234-56-7 now", [])
    spaced, plain = change("+49 170 1234567")[0], change("+491701234567")[0]
    assert spaced != "+49 170 1234567" and spaced.replace(" ", "") == plain
    for text in ("пётр@example.com", "É@b.com", "+358 40 1234567", "+1 (017) 555-7713", "+1234-56-78"):
        new, kinds = change(text)
        assert new != text and len(kinds) == 1 and change(new, True)[0] == text
    assert change("山田@example.com") == ("山田@example.com", [])


def test_very_long_text_takes_linear_time():
    permuter = pseudonyms.Permuter(b"key")
    for run in ("a" * 1_000_000, "1" * 1_000_000, "a.b-" * 250_000, "".join(np.random.default_rng(1).choice(list("ab1 .-@+(/"), 1_000_000))):
        start = time.process_time()
        pseudonyms.pseudonymise(f"12-34-56 {run} x@y.com", permuter)
        assert time.process_time() - start < 20


def test_neighbours_of_few_vectors_are_exact(spark):
    nan = float("nan")
    rows = [(20, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, None), (7, [1.0]),
            (None, [1.0, 1.0]), (8, [None, 1.0]), (1, [1.0, 0.0]), (40, [0.0, 0.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    out = neighbours.nearest(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, out.collect())) == [(20, 1, 1, 1.0), (20, 2, 3, 1.0), (20, 3, 2, 0.5)]
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6000, 32)).astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found: dict[int, set[int]] = {}
    for row in neighbours.nearest(frame, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = []
    for query, own in found.items():
        score = points @ points[query]
        score[query] = -np.inf
        hits.append(len(own & set(np.argsort(-score)[:20].tolist())) / 20)
    assert len(found) == 300 and np.mean(hits) >= 0.9
