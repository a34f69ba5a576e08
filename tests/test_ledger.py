"""Ledger appraisal against DuckDB, the published capital and expected-value figures, and NPV at the IRR."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators.ledger import gather, irr_monthly, npv
from carelens.plans import programme
from helpers import assert_same, duck, rows_of


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_npv_payback_capital(spark, request, folder):
    src = request.getfixturevalue(folder)
    assert_same(rows_of(programme.ledger_npv(spark, src)), duck(src, programme.LEDGER_NPV_SQL), 3, 1e-9)
    assert_same(rows_of(programme.ledger_payback(spark, src)), duck(src, programme.LEDGER_PAYBACK_SQL), 2, 1e-9)
    assert_same(rows_of(programme.capital_requirement(spark, src)), duck(src, programme.CAPITAL_REQUIREMENT_SQL), 2, 1e-9)


def test_npv_at_irr_is_zero(spark, sf):
    g = programme.ledgers(spark, sf).select("programa", "escenario", "_flows", irr_monthly().alias("r"))
    rows = g.filter(F.col("r").isNotNull()).collect()
    assert rows
    for r in rows:
        scale = max(abs(x.f) for x in r._flows)
        v = sum(x.f / (1 + r.r) ** x.t for x in r._flows)
        assert abs(v) <= 1e-6 * scale


def test_irr_null_without_sign_change(spark):
    # Made-up ledger whose flows are all positive: no rate gives NPV 0 in the bracket.
    df = spark.createDataFrame([(1, 0, 10.0), (1, 1, 5.0)], "p int, mes int, flujo double")
    assert gather(df, ["p"]).select(irr_monthly()).first()[0] is None


def test_irr_of_long_ledgers(spark):
    # Made-up ledgers of 200 and 3,000 months: an investment and equal monthly returns.
    rows = [(n, t, -1000.0 if t == 0 else 15.0) for n in (200, 3000) for t in range(n)]
    got = gather(spark.createDataFrame(rows, "p int, mes int, flujo double"), ["p"]).select("p", irr_monthly().alias("r")).collect()
    for p, r in got:
        assert 0 < r < 0.02 and abs(-1000 + sum(15.0 / (1 + r) ** t for t in range(1, p))) < 1e-3
    assert len(got) == 2


def test_capital_fixture(spark, tmp_path):
    # Investment 226,000 plus three months' costs 335,220, plus 10%, gives 617,342; training does not count.
    spark.createDataFrame([(1, "b", 0.5, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 226000.0, -226000.0),
                           (1, "b", 0.5, 1, 4.0, 40.0, 100000.0, 11740.0, 100000.0, 5000.0, 0.0, -16740.0)],
                          "programa long, escenario string, probabilidad double, mes int, familias double, horas_mes double, ingresos double, "
                          "costo_variable double, costos_fijos double, capacitacion double, inversion double, flujo double"
                          ).write.parquet(f"{tmp_path}/project_ledger.parquet")
    assert programme.capital_requirement(spark, str(tmp_path)).first().capital == 617342.0


def test_capital_is_that_of_the_appraisal(spark, sf, tmp_path):
    appraised = {(r.programa, r.escenario): r.capital for r in programme.appraise_programme(spark, sf, str(tmp_path / "t")).collect()}
    assert appraised == {(r.programa, r.escenario): r.capital for r in programme.capital_requirement(spark, sf).collect()}


def test_expected_value_fixture(spark):
    npvs = [(-4031953.38, 0.3), (487908.00, 0.5), (5955041.76, 0.2)]
    df = spark.createDataFrame(npvs, "v double, p double")
    assert round(df.agg(F.sum(F.col("v") * F.col("p"))).first()[0], 2) == 225376.34


def test_npv_matches_plain_python(spark):
    flows = [(0, -1000.0), (1, 300.0), (2, 400.0), (3, 500.0)]
    df = spark.createDataFrame([(1, t, f) for t, f in flows], "p int, mes int, flujo double")
    m = (1.12) ** (1 / 12) - 1
    exp = sum(f / (1 + m) ** t for t, f in flows)
    assert abs(gather(df, ["p"]).select(npv(0.12)).first()[0] - exp) < 1e-9
