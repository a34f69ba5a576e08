"""Forecast baselines and empirical intervals on the published half-year series."""

from __future__ import annotations

from carelens.operators.timeseries import (backtest_fitted, baseline_forecasts, empirical_intervals, fill_regular, fit_ses,
                                           rolling_backtest)
from carelens.plans import supply

SERIES = [1337, 1339, 1337, 1346, 1346, 1346, 1343, 1150, 990, 992, 987, 987, 986, 986, None, 996, 994, 822, 813, None, 838]


def _series(spark):
    rows = [("s", t, y) for t, y in enumerate(SERIES) if y is not None]
    return fill_regular(spark.createDataFrame(rows, "s string, t int, y long"), ["s"], "t", "y")


def test_fill_and_baselines(spark):
    s = _series(spark)
    filled = {r.t: (r.y, r.filled) for r in s.collect()}
    assert filled[14] == (986, True) and filled[19] == (813, True) and len(filled) == 21
    f = {(r.method, r.horizon): r.forecast for r in baseline_forecasts(s, ["s"], "t", "y", 3).collect()}
    assert f[("naive", 1)] == f[("naive", 3)] == 838
    assert [round(f[("drift", h)], 2) for h in (1, 2, 3)] == [813.05, 788.1, 763.15]


def test_intervals(spark):
    iv = {r.horizon: r for r in empirical_intervals(_series(spark), ["s"], "t", "y", 3).collect()}
    assert (round(iv[1].q0, 1), round(iv[1].q1, 1)) == (676.8, 847.1)
    assert (round(iv[1].q2, 3), round(iv[1].q3, 3)) == (654.975, 855.875)
    assert (round(iv[3].q0, 1), round(iv[3].q1, 1)) == (595.5, 847.3)
    assert (round(iv[3].q2, 3), round(iv[3].q3, 2)) == (484.125, 851.45)


def test_backtest_mape(spark):
    b = {(r.method, r.horizon): r for r in rolling_backtest(_series(spark), ["s"], "t", "y", (1, 3), 12).collect()}
    assert (b[("naive", 1)].n_eval, b[("naive", 3)].n_eval) == (9, 7)
    assert round(b[("naive", 1)].mape, 3) == 2.925 and round(b[("naive", 3)].mape, 3) == 9.792
    assert round(b[("drift", 1)].mape, 3) == 5.025 and round(b[("drift", 3)].mape, 3) == 11.482


def test_ses_forecast_close_to_published():
    filled, last = [], None
    for y in SERIES:
        last = y if y is not None else last
        filled.append(float(last))
    import numpy as np

    _, _, level = fit_ses(np.array(filled))
    assert abs(level - 838.0) / 838.0 < 0.01


def test_fitted_backtest_never_sees_later_points(spark):
    # A level that jumps after the 13th point: the forecasts from the first two origins must still be 50.
    rows = [("s", t, 50 if t < 13 else 80) for t in range(16)]
    df = spark.createDataFrame(rows, "s string, t int, y long")
    b = {(r.method, r.horizon): r for r in backtest_fitted(df, ["s"], "t", "y", ("ses", "arima011"), (1, 3), 12).collect()}
    assert (b[("ses", 1)].n_eval, b[("ses", 3)].n_eval) == (4, 2)
    assert abs(b[("ses", 3)].mae - 30) < 1e-6 and abs(b[("arima011", 3)].mae - 30) < 1e-6


def test_simplest_of_nearly_equal_methods_is_chosen(spark):
    rows = [("arima011", 1, 2.90), ("drift", 1, 2.99), ("naive", 1, 3.01), ("naive", 3, None), ("drift", 3, None)]
    out = supply.choose_method(spark.createDataFrame(rows, "method string, horizon int, mape double")).collect()
    assert [(r.method, r.horizon) for r in out if r.chosen] == [("drift", 1)]


def test_compared_methods_include_the_baselines_unchanged(spark, sf):
    table = {(r.method, r.horizon): r for r in supply.compare_forecast_methods(spark, sf).collect()}
    base = supply.backtest_forecasts(spark, sf).collect()
    assert len(table) == 10 and base
    for r in base:
        assert abs(table[(r.method, r.horizon)].mape - r.mape) < 1e-9
    assert sum(r.chosen for r in table.values()) == 2
