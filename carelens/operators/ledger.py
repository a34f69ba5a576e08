"""Cash-flow ledger appraisal over a table of many ledgers.

A ledger is the set of ``(t, flow)`` rows of one project scenario, month 0 holding the investment. Every
measure here is computed from one aggregate per ledger: the ledger's flows are gathered into a sorted
array (its length is the number of months, independent of how many ledgers there are) and NPV, IRR,
payback and balances are evaluated with Spark's higher-order array functions on the JVM. The whole
appraisal therefore costs a single shuffle keyed by the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FLOWS = "_flows"
# Powers of ten that a discount factor may have, so that flows divided by it stay within a double.
_DIGITS = 280


def monthly_rate(annual: float) -> float:
    """Monthly rate equivalent to an annual rate: (1 + annual)^(1/12) - 1."""
    return (1.0 + annual) ** (1.0 / 12.0) - 1.0


def gather(df: DataFrame, by: list[str], t: str = "mes", flow: str = "flujo", extra: list[Column] | None = None) -> DataFrame:
    """One row per ledger with ``_flows`` = sorted array of (t, f) structs plus any ``extra`` aggregates.

    Repeated rows are kept, so they count each time in every measure.
    """
    arr = F.array_sort(F.collect_list(F.struct(F.col(t).alias("t"), F.col(flow).cast("double").alias("f"))))
    return df.groupBy(*by).agg(arr.alias(FLOWS), *(extra or []))


def npv_sql(rate_sql: str, flows: str = FLOWS, var: str = "x", acc: str = "acc") -> str:
    """SQL for sum(f / (1 + r)^t) over a flows array, with ``rate_sql`` a monthly rate expression."""
    return f"aggregate({flows}, 0D, ({acc}, {var}) -> {acc} + {var}.f / power(1D + ({rate_sql}), {var}.t))"


def npv(annual: float, flows: str = FLOWS) -> Column:
    """Net present value at an annual rate (discounted monthly)."""
    return F.expr(npv_sql(repr(monthly_rate(annual)), flows))


def irr_monthly(flows: str = FLOWS, lo: float = -0.99, hi: float = 1.0, steps: int = 200, tol: float = 1e-7) -> Column:
    """Monthly IRR by bisection on [lo, hi]; NULL when NPV has the same sign at both ends.

    Each step halves the bracket towards the sign change and stops once |NPV(mid)| < ``tol``;
    the result is the last midpoint evaluated. In ledgers of many months the bracket starts higher, at the rate
    whose last discount factor is still a number.
    """
    low = f"greatest({lo!r}D, power(10D, -{_DIGITS}D / greatest(1, element_at({flows}, -1).t)) - 1D)"
    f_lo = npv_sql(low, flows, "x0", "a0")
    f_hi = npv_sql(repr(hi), flows, "x1", "a1")
    f_mid = npv_sql("m", flows, "x2", "a2")
    step = (
        f"aggregate(transform(array((s.lo + s.hi) / 2D), m -> named_struct('m', m, 'fm', {f_mid})), s, "
        "(st, q) -> CASE WHEN abs(q.fm) < {tol} THEN named_struct('lo', st.lo, 'hi', st.hi, 'flo', st.flo, 'mid', q.m, 'done', true) "
        "WHEN st.flo * q.fm < 0 THEN named_struct('lo', st.lo, 'hi', q.m, 'flo', st.flo, 'mid', q.m, 'done', false) "
        "ELSE named_struct('lo', q.m, 'hi', st.hi, 'flo', q.fm, 'mid', q.m, 'done', false) END)"
    ).replace("{tol}", repr(tol))
    init = f"named_struct('lo', {low}, 'hi', {hi!r}D, 'flo', {f_lo}, 'mid', CAST(NULL AS DOUBLE), 'done', false)"
    loop = f"aggregate(sequence(1, {steps}), {init}, (s, i) -> CASE WHEN s.done THEN s ELSE {step} END)"
    return F.expr(f"CASE WHEN ({f_lo}) * ({f_hi}) > 0 THEN CAST(NULL AS DOUBLE) ELSE ({loop}).mid END")


def annualise(monthly: Column) -> Column:
    return F.pow(1 + monthly, 12) - 1


def running_balances(annual: float | None = None, flows: str = FLOWS) -> Column:
    """Array of (t, c): running sum of flows in order of t, discounted at ``annual`` when given."""
    term = "y.f" if annual is None else f"y.f / power(1D + {monthly_rate(annual)!r}, y.t)"
    return F.expr(f"transform({flows}, (x, i) -> named_struct('t', x.t, 'c', "
                  f"aggregate(slice({flows}, 1, i + 1), 0D, (a, y) -> a + {term})))")


def payback(balances: Column) -> Column:
    """First t > 0 whose running balance is >= 0, else NULL."""
    firsts = F.filter(balances, lambda z: (z["t"] > 0) & (z["c"] >= 0))
    return F.get(firsts, 0)["t"]


def min_balance(balances: Column) -> Column:
    return F.array_min(F.transform(balances, lambda z: z["c"]))


def net_profit(flows: str = FLOWS) -> Column:
    return F.aggregate(F.col(flows), F.lit(0.0), lambda a, x: a + x["f"])


def discounted_sum(values: str, annual: float) -> Column:
    """sum(v / (1 + m)^t) over an array of (t, v) structs named ``values`` (field ``f``)."""
    return F.expr(npv_sql(repr(monthly_rate(annual)), values, "x3", "a3"))
