"""Competition ranks with ties, top-k concentration and reliable extremes."""

from __future__ import annotations

from carelens.operators.ranking import rank_indicators, reliable_extremes, top_k_concentration


def test_competition_ranks(spark):
    vals = [27.3, 24.7, 24.0, 23.1, 23.1, 23.1, 22.1, None]
    df = spark.createDataFrame([(f"d{i}", v) for i, v in enumerate(vals)], "k string, x double")
    got = {r.k: r for r in rank_indicators(df, "k", ["x"]).collect()}
    assert [got[f"d{i}"].rank for i in range(8)] == [1, 2, 3, 4, 4, 4, 7, None]
    assert got["d3"].tied == ["d4", "d5"] and got["d7"].tied == [] and got["d7"].extreme is False
    assert got["d0"].extreme and got["d6"].extreme and not got["d2"].extreme and got["d0"].n == 7


def test_top_k(spark):
    df = spark.createDataFrame([("a", 10, True), ("b", 30, True), ("c", 0, True), ("d", 0, False), ("e", 30, True)],
                               "k string, v long, appl boolean")
    rows = top_k_concentration(df, "k", "v", 3, "appl").collect()
    assert [(r.position, r.k) for r in rows] == [(1, "b"), (2, "e"), (3, "a")]
    assert round(rows[1].cum_share, 6) == round(60 * 100 / 70, 6)
    assert (rows[0].affected, rows[0].served, rows[0].not_applicable) == (3, 1, 1)


def test_reliable_extremes(spark):
    df = spark.createDataFrame([("d", "a", 10.0, 200), ("d", "b", 5.0, 150), ("d", "c", 12.0, 20), ("d", "e", 10.0, 300)],
                               "dim string, g string, m double, n long")
    r = reliable_extremes(df, "dim", "g", "m", "n").first()
    assert (r.high_group, r.low_group, r.ratio, r.noted) == ("a", "b", 2.0, ["c"])
