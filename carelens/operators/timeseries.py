"""Many-series forecasting: regular calendars, baselines, empirical intervals, backtests and fitted models.

Series are long ``(series keys..., t, y)`` DataFrames with an integer period index ``t``. Baselines,
intervals and backtests are window and aggregate expressions; the fitted models (simple and damped
exponential smoothing, ARIMA(0,1,1)) run one small NumPy fit per series through ``applyInPandas``, so
any number of series is fitted in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_regular(df: DataFrame, by: list[str], t: str, y: str) -> DataFrame:
    """Every period from each series' first to last ``t``; a missing period carries the previous value.

    Adds ``filled`` (true for carried periods). The calendar is generated per series with ``sequence``.
    """
    span = df.groupBy(*by).agg(F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    grid = span.select(*by, F.explode(F.sequence("_lo", "_hi")).alias(t))
    j = grid.join(df.select(*by, t, y), [*by, t], "left")
    w = Window.partitionBy(*by).orderBy(t).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.withColumn("filled", F.col(y).isNull()).withColumn(y, F.last(y, ignorenulls=True).over(w))


def with_positions(df: DataFrame, by: list[str], t: str, y: str) -> DataFrame:
    """Adds the 1-based position ``i``, series length ``n`` and first value ``y1``."""
    w = Window.partitionBy(*by).orderBy(t)
    wa = Window.partitionBy(*by)
    return df.withColumn("i", F.row_number().over(w)).withColumn("n", F.count(F.lit(1)).over(wa)) \
        .withColumn("y1", F.first(y).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))


def baseline_forecasts(df: DataFrame, by: list[str], t: str, y: str, h: int = 3) -> DataFrame:
    """Naive (last value) and drift (last + k (last - first) / (n - 1)) forecasts for k = 1..h."""
    last = df.groupBy(*by).agg(F.max_by(y, t).alias("_yn"), F.min_by(y, t).alias("_y1"), F.max(t).alias("_tn"),
                               F.count(F.lit(1)).alias("_n"))
    k = F.explode(F.sequence(F.lit(1), F.lit(h))).alias("horizon")
    x = last.select(*by, "_yn", "_y1", "_tn", "_n", k)
    drift = F.col("_yn") + F.col("horizon") * F.try_divide(F.col("_yn") - F.col("_y1"), F.when(F.col("_n") > 1, F.col("_n") - 1))
    return x.select(*by, "horizon", (F.col("_tn") + F.col("horizon")).alias(t), F.inline(F.array(
        F.struct(F.lit("naive").alias("method"), F.col("_yn").cast("double").alias("forecast")),
        F.struct(F.lit("drift").alias("method"), drift.cast("double").alias("forecast")))))


def empirical_intervals(df: DataFrame, by: list[str], t: str, y: str, h: int = 3,
                        levels: tuple[tuple[float, float], ...] = ((0.1, 0.9), (0.025, 0.975))) -> DataFrame:
    """Per series and horizon k: last value plus interpolated quantiles of y[t] - y[t-k]; NULL with fewer
    than two differences."""
    w = Window.partitionBy(*by).orderBy(t)
    parts = []
    for k in range(1, h + 1):
        parts.append(df.select(*by, F.lit(k).alias("horizon"), (F.col(y) - F.lag(y, k).over(w)).alias("_d")))
    diffs = parts[0]
    for p in parts[1:]:
        diffs = diffs.unionByName(p)
    qs = [q for pair in levels for q in pair]
    g = diffs.filter(F.col("_d").isNotNull()).groupBy(*by, "horizon").agg(
        F.percentile("_d", F.array(*[F.lit(q) for q in qs])).alias("_q"), F.count(F.lit(1)).alias("_nd"))
    last = df.groupBy(*by).agg(F.max_by(y, t).alias("_yn"))
    j = g.join(last, by)
    cols = []
    for i, q in enumerate(qs):
        cols.append(F.when(F.col("_nd") >= 2, F.col("_yn") + F.col("_q")[i]).alias(f"q{i}"))
    return j.select(*by, "horizon", *cols)


def rolling_backtest(df: DataFrame, by: list[str], t: str, y: str, horizons: tuple[int, ...] = (1, 3),
                     min_train: int = 12) -> DataFrame:
    """Rolling-origin errors of the naive and drift methods: origins o = min_train..n-H, train on the first
    o points, score point o + H. Per (series, method, horizon): n_eval, MAPE (actual 0 excluded), RMSE, MAE."""
    p = with_positions(df, by, t, y)
    w = Window.partitionBy(*by).orderBy(t)
    parts = []
    for hz in horizons:
        x = p.select(*by, "i", "y1", F.col(y).cast("double").alias("_yo"), F.lead(y, hz).over(w).cast("double").alias("_act"),
                     F.lit(hz).alias("horizon"))
        x = x.filter((F.col("i") >= min_train) & F.col("_act").isNotNull())
        drift = F.col("_yo") + F.lit(hz) * (F.col("_yo") - F.col("y1")) / (F.col("i") - 1)
        parts.append(x.select(*by, "horizon", "_act", F.inline(F.array(
            F.struct(F.lit("naive").alias("method"), F.col("_yo").alias("_f")),
            F.struct(F.lit("drift").alias("method"), drift.alias("_f"))))))
    e = parts[0]
    for q in parts[1:]:
        e = e.unionByName(q)
    return _error_measures(e, by)


def _error_measures(e: DataFrame, by: list[str]) -> DataFrame:
    """Evaluations, MAPE (actual 0 excluded), RMSE and MAE of forecasts ``_f`` against actual values ``_act``."""
    err = F.col("_act") - F.col("_f")
    return e.groupBy(*by, "method", "horizon").agg(
        F.count(F.lit(1)).cast("int").alias("n_eval"),
        F.avg(F.when(F.col("_act") != 0, F.abs(err) * 100.0 / F.abs(F.col("_act")))).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"))


# ---- fitted models (run per series inside applyInPandas) -------------------------------------------------

def _ses_sse(y: np.ndarray, alpha: float) -> tuple[float, float, float]:
    """SSE-optimal initial level for a given alpha (the errors are linear in it), the SSE and final level."""
    n = len(y)
    # level_t = c_t * l0 + d_t ; error_t = y_t - level_{t-1}
    c, d = 1.0, 0.0
    cs, ds = np.empty(n), np.empty(n)
    for i in range(n):
        cs[i], ds[i] = c, d
        e_c, e_d = -c, y[i] - d
        c, d = c + alpha * e_c, d + alpha * e_d
    a = -cs
    b = y - ds
    l0 = float(np.dot(a, -b) / np.dot(a, a)) if np.dot(a, a) > 0 else float(y[0])
    err = b + a * l0
    return float(np.dot(err, err)), l0, c * l0 + d


def fit_ses(y: np.ndarray) -> tuple[float, float, float]:
    """Simple exponential smoothing by least squares: (alpha, initial level, final level)."""
    grid = np.linspace(0.0, 1.0, 201)
    best = min(grid, key=lambda a: _ses_sse(y, a)[0])
    lo, hi = max(0.0, best - 0.005), min(1.0, best + 0.005)
    for _ in range(40):
        m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if _ses_sse(y, m1)[0] <= _ses_sse(y, m2)[0]:
            hi = m2
        else:
            lo = m1
    alpha = (lo + hi) / 2
    _, l0, last = _ses_sse(y, alpha)
    return alpha, l0, last


def _holt(y: np.ndarray, alpha: float, beta: float, phi: float) -> tuple[float, float, float]:
    """Damped additive trend with least-squares initial level and trend: (SSE, final level, final trend)."""
    n = len(y)
    # state (l, b) is affine in (l0, b0): l = L @ [l0, b0, 1], b = B @ [l0, b0, 1]
    L, B = np.array([1.0, 0.0, 0.0]), np.array([0.0, 1.0, 0.0])
    rows, rhs = [], []
    for i in range(n):
        f = L + phi * B
        rows.append(-f[:2])
        rhs.append(y[i] - f[2])
        e = np.array([0.0, 0.0, y[i]]) - f
        L_new = f + alpha * e
        B = phi * B + beta * e
        L = L_new
    A, r = np.array(rows), np.array(rhs)
    sol, *_ = np.linalg.lstsq(A, -r, rcond=None)
    err = r + A @ sol
    v = np.array([sol[0], sol[1], 1.0])
    return float(err @ err), float(L @ v), float(B @ v)


def fit_damped_holt(y: np.ndarray) -> tuple[float, float, float, float, float]:
    """Damped Holt by least squares over a grid refined around the best point: (alpha, beta, phi, level, trend)."""
    best = None
    for a in np.linspace(0.05, 1.0, 20):
        for b in np.linspace(0.0, 1.0, 11):
            for p in (0.8, 0.85, 0.9, 0.95, 0.98):
                s = _holt(y, a, b * a, p)[0]
                if best is None or s < best[0]:
                    best = (s, a, b * a, p)
    _, a, b, p = best
    step = np.array([0.05, 0.05, 0.02])
    x = np.array([a, b, p])
    for _ in range(60):
        improved = False
        for k in range(3):
            for sgn in (1, -1):
                cand = x.copy()
                cand[k] += sgn * step[k]
                cand[0] = min(max(cand[0], 0.0001), 1.0)
                cand[1] = min(max(cand[1], 0.0), cand[0])
                cand[2] = min(max(cand[2], 0.8), 0.98)
                s = _holt(y, *cand)[0]
                if s < best[0] - 1e-12:
                    best, x, improved = (s, *cand), cand, True
        if not improved:
            step = step / 2
            if step.max() < 1e-5:
                break
    _, level, trend = _holt(y, *x)
    return float(x[0]), float(x[1]), float(x[2]), level, trend


def _css(d: np.ndarray, theta: float) -> tuple[float, float]:
    e_prev, s = 0.0, 0.0
    for v in d:
        e = v - theta * e_prev
        s += e * e
        e_prev = e
    return s, e_prev


def fit_arima011(y: np.ndarray) -> tuple[float, float]:
    """ARIMA(0,1,1) without drift by conditional sum of squares: (theta, one-step forecast)."""
    d = np.diff(y)
    if len(d) == 0:
        return 0.0, float(y[-1])
    grid = np.linspace(-0.99, 0.99, 199)
    best = min(grid, key=lambda th: _css(d, th)[0])
    lo, hi = max(-0.999, best - 0.01), min(0.999, best + 0.01)
    for _ in range(40):
        m1, m2 = lo + (hi - lo) / 3, hi - (hi - lo) / 3
        if _css(d, m1)[0] <= _css(d, m2)[0]:
            hi = m2
        else:
            lo = m1
    theta = (lo + hi) / 2
    _, e_last = _css(d, theta)
    return theta, float(y[-1] + theta * e_last)


FORECAST_SCHEMA = "method string, horizon int, t int, forecast double, param string"


def fitted_forecasts(df: DataFrame, by: list[str], t: str, y: str, method: str, h: int = 3) -> DataFrame:
    """Fit ``method`` ('ses', 'holt' or 'arima011') to each series and forecast k = 1..h."""
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields if f.name in by)
    schema = f"{key_schema}, {FORECAST_SCHEMA}"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t)
        vals = pdf[y].astype(float).to_numpy()
        tn = int(pdf[t].iloc[-1])
        out = []
        if method == "ses":
            a, l0, last = fit_ses(vals)
            out = [(k, last, f"alpha={a:.4f};l0={l0:.4f}") for k in range(1, h + 1)]
        elif method == "holt":
            a, b, p, lvl, tr = fit_damped_holt(vals)
            out = [(k, lvl + sum(p ** j for j in range(1, k + 1)) * tr, f"alpha={a:.4f};beta={b:.4f};phi={p:.4f}")
                   for k in range(1, h + 1)]
        elif method == "arima011":
            th, f1 = fit_arima011(vals)
            out = [(k, f1, f"theta={th:.4f}") for k in range(1, h + 1)]
        rows = []
        for k, f, prm in out:
            rows.append({**{c: pdf[c].iloc[0] for c in by}, "method": method, "horizon": k, "t": tn + k,
                         "forecast": float(f), "param": prm})
        return pd.DataFrame(rows, columns=[*by, "method", "horizon", "t", "forecast", "param"])

    return df.select(*by, t, y).groupBy(*by).applyInPandas(run, schema)


def backtest_fitted(df: DataFrame, by: list[str], t: str, y: str, methods: tuple[str, ...] = ("ses", "holt", "arima011"),
                    horizons: tuple[int, ...] = (1, 3), min_train: int = 12) -> DataFrame:
    """Rolling-origin errors of the fitted methods, with the measures and origins of ``rolling_backtest``.

    Every point is sent to each origin it comes before, so each (series, origin) is a small group of its own and
    the fits run in parallel; later points never reach a fit.
    """
    p = with_positions(df, by, t, y).withColumn("n", F.col("n").cast("int"))
    train = p.filter((F.col("i") < F.col("n")) & (F.col("n") > min_train)).select(
        *by, t, y, F.explode(F.sequence(F.greatest("i", F.lit(min_train)), F.col("n") - 1)).alias("_origin"))
    parts = [fitted_forecasts(train, [*by, "_origin"], t, y, m, max(horizons)) for m in methods]
    f = parts[0]
    for q in parts[1:]:
        f = f.unionByName(q)
    f = f.filter(F.col("horizon").isin(list(horizons))).select(*by, "method", "horizon", F.col("t").alias(t), F.col("forecast").alias("_f"))
    return _error_measures(f.join(df.select(*by, t, F.col(y).cast("double").alias("_act")), [*by, t]), by)
