"""Programme appraisal jobs over the scenario ledgers (one ledger per programme and scenario).

All measures of a ledger come from one aggregate keyed by (programa, escenario); see
:mod:`carelens.operators.ledger`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.ledger import (FLOWS, annualise, discounted_sum, gather, irr_monthly, min_balance, monthly_rate,
                                       net_profit, npv, payback, running_balances)
from carelens.session import state_path
from carelens.sources.tables import read_table, write_and_read

KEY = ["programa", "escenario"]
RATE = 0.12
DEFAULT_RATES = (0.08, 0.12, 0.16)
ROW_FIELDS = ("ingresos", "costo_variable", "costos_fijos", "horas_mes", "familias")


def ledgers(spark: SparkSession, source: str, review: int = 12) -> DataFrame:
    """One row per scenario ledger with its flows, hours, last and review rows and capital parts."""
    df = read_table(spark, source, "project_ledger")
    row = F.struct(*[F.col(c) for c in ROW_FIELDS])
    first_costs = F.col("costos_fijos") + F.col("costo_variable")
    extra = [
        F.max("probabilidad").alias("_p"),
        F.max_by(row, "mes").alias("_last"),
        F.max(F.when(F.col("mes") == review, row)).alias("_rev"),
        F.max(F.when(F.col("mes") == 0, F.col("inversion"))).alias("_inv0"),
        F.max(F.when(F.col("mes") == 1, first_costs)).alias("_c1"),
        F.array_sort(F.collect_list(F.struct(F.col("mes").alias("t"), F.col("horas_mes").alias("f")))).alias("_hours"),
    ]
    return gather(df, KEY, "mes", "flujo", extra)


def _break_even(row: str) -> tuple:
    """(be_hours, be_families) of a ledger row struct."""
    r = F.col(row)
    hours = F.when(r["horas_mes"] != 0, r["horas_mes"])
    margin = F.try_divide(r["ingresos"], hours) - F.try_divide(r["costo_variable"], hours)
    be_hours = F.when(margin > 0, r["costos_fijos"] / margin)
    per_family = F.try_divide(r["horas_mes"], F.when(r["familias"] != 0, r["familias"]))
    be_families = F.try_divide(be_hours, F.when(per_family != 0, per_family))
    return be_hours, be_families


def _gate(review: int, threshold: float, rate: float) -> tuple:
    """(closes, npv_gated): a scenario closes at the review when it has no break-even or its families are
    below ``threshold`` times break-even; then it keeps months <= review and pays two months' fixed cost."""
    _, be = _break_even("_rev")
    closes = be.isNull() | (F.col("_rev")["familias"] < F.lit(threshold) * be)
    kept = F.filter(F.col(FLOWS), lambda x: x["t"] <= review)
    m = monthly_rate(rate)
    charge = -2.0 * F.col("_rev")["costos_fijos"] / F.lit((1.0 + m) ** (review + 1))
    gated = F.aggregate(kept, F.lit(0.0), lambda a, x: a + x["f"] / F.pow(F.lit(1.0 + m), x["t"])) + charge
    return closes, F.when(closes, gated).otherwise(npv(rate))


def ledger_npv(spark: SparkSession, source: str, rates: tuple[float, ...] = DEFAULT_RATES) -> DataFrame:
    """NPV of each scenario ledger at each annual rate (the sensitivity table)."""
    g = ledgers(spark, source)
    arr = F.array(*[F.struct(F.lit(float(r)).alias("rate"), npv(r).alias("npv")) for r in rates])
    return g.select(*KEY, F.inline(arr))


def ledger_payback(spark: SparkSession, source: str, rate: float = RATE) -> DataFrame:
    """Plain and discounted payback month, net profit and deepest running balance of each ledger."""
    g = ledgers(spark, source)
    plain = running_balances()
    disc = running_balances(rate)
    return g.select(*KEY, payback(plain).cast("int").alias("payback"), payback(disc).cast("int").alias("discounted_payback"),
                    net_profit().alias("net_profit"), min_balance(plain).alias("min_balance"))


def ledger_irr(spark: SparkSession, source: str) -> DataFrame:
    """Monthly IRR of each ledger by bisection, and its annual equivalent."""
    g = ledgers(spark, source).select(*KEY, irr_monthly().alias("irr_monthly"))
    return g.select(*KEY, "irr_monthly", annualise(F.col("irr_monthly")).alias("irr_annual"))


def break_even(spark: SparkSession, source: str, rate: float = RATE) -> DataFrame:
    """Break-even hours and families from the last month, and the hourly subsidy giving NPV 0.

    NPV is linear in a per-hour subsidy, so the subsidy is -NPV / discounted hours, without a search.
    """
    g = ledgers(spark, source)
    be_hours, be_families = _break_even("_last")
    dh = discounted_sum("_hours", rate)
    subsidy = F.try_divide(-npv(rate), F.when(dh != 0, dh))
    return g.select(*KEY, be_hours.alias("be_hours"), be_families.alias("be_families"), subsidy.alias("subsidy"))


def stage_gate(spark: SparkSession, source: str, review: int = 12, threshold: float = 0.5, rate: float = RATE) -> DataFrame:
    """Apply the month-``review`` go/no-go review and the NPV of the gated ledger."""
    g = ledgers(spark, source, review)
    closes, gated = _gate(review, threshold, rate)
    return g.select(*KEY, closes.alias("closes"), gated.alias("npv_gated"))


def _capital() -> "F.Column":
    return F.round((F.col("_inv0") + 3 * F.col("_c1")) * 1.10, 2)


def capital_requirement(spark: SparkSession, source: str) -> DataFrame:
    """Investment plus three months of first-month costs (fixed and variable, without training), plus 10%."""
    g = ledgers(spark, source)
    return g.select(*KEY, _capital().alias("capital"))


def expected_value(spark: SparkSession, source: str, review: int = 12, threshold: float = 0.5,
                   rate: float = RATE) -> DataFrame:
    """Per programme: probability-weighted NPV over its scenarios, with and without the stage gate."""
    g = ledgers(spark, source, review)
    _, gated = _gate(review, threshold, rate)
    s = g.select("programa", F.col("_p").alias("p"), npv(rate).alias("v"), gated.alias("vg"))
    return s.groupBy("programa").agg(F.sum(F.col("p") * F.col("v")).alias("expected"),
                                     F.sum(F.col("p") * F.col("vg")).alias("expected_gated"),
                                     F.sum("p").alias("prob_sum"))


def appraise_programme(spark: SparkSession, source: str, target: str | None = None, rate: float = RATE) -> DataFrame:
    """Scenario table: NPV, payback, annual IRR, capital and the programme's expected NPV on each row.

    Capital is that of ``capital_requirement``.
    """
    from pyspark.sql import Window

    g = ledgers(spark, source)
    s = g.select(*KEY, "_p", npv(rate).alias("npv_12"), payback(running_balances()).cast("int").alias("payback_month"),
                 annualise(irr_monthly()).alias("irr_annual"), _capital().alias("capital"))
    exp = F.sum(F.col("_p") * F.col("npv_12")).over(Window.partitionBy("programa"))
    out = s.select(*KEY, F.round("npv_12", 2).alias("npv_12"), "payback_month", "irr_annual", "capital",
                   F.round(exp, 2).alias("expected_npv"))
    return write_and_read(spark, out, target or state_path(spark, "programme_appraisal", source))


# Reference SQL for DuckDB: NPV at 8, 12 and 16 percent a year.
LEDGER_NPV_SQL = """
SELECT programa, escenario, r.rate,
       sum(flujo / pow(1 + (pow(1 + r.rate, 1.0 / 12) - 1), mes)) AS npv
FROM project_ledger, (VALUES (0.08), (0.12), (0.16)) AS r(rate)
GROUP BY programa, escenario, r.rate
"""

# Reference SQL for DuckDB: plain and discounted payback, net profit and deepest balance.
LEDGER_PAYBACK_SQL = """
WITH c AS (
  SELECT programa, escenario, mes,
    sum(flujo) OVER w AS cum,
    sum(flujo / pow(pow(1.12, 1.0 / 12), mes)) OVER w AS dcum
  FROM project_ledger
  WINDOW w AS (PARTITION BY programa, escenario ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT programa, escenario,
  min(mes) FILTER (WHERE mes > 0 AND cum >= 0) AS payback,
  min(mes) FILTER (WHERE mes > 0 AND dcum >= 0) AS discounted_payback,
  (SELECT sum(flujo) FROM project_ledger l WHERE l.programa = c.programa AND l.escenario = c.escenario) AS net_profit,
  min(cum) AS min_balance
FROM c GROUP BY programa, escenario
"""

# Reference SQL for DuckDB: capital requirement of each scenario.
CAPITAL_REQUIREMENT_SQL = """
SELECT programa, escenario,
  round((max(inversion) FILTER (WHERE mes = 0)
         + 3 * max(costos_fijos + costo_variable) FILTER (WHERE mes = 1)) * 1.10, 2) AS capital
FROM project_ledger GROUP BY programa, escenario
"""

# Reference SQL for DuckDB: break-even hours and families from the last month, and the zero-NPV subsidy.
BREAK_EVEN_SQL = """
WITH m AS (SELECT pow(1.12, 1.0 / 12) - 1 AS r),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY programa, escenario ORDER BY mes DESC) AS rn FROM project_ledger) WHERE rn = 1),
be AS (SELECT programa, escenario,
         CASE WHEN horas_mes <> 0 AND ingresos / horas_mes - costo_variable / horas_mes > 0
              THEN costos_fijos / (ingresos / horas_mes - costo_variable / horas_mes) END AS be_hours,
         CASE WHEN familias <> 0 THEN horas_mes / familias END AS per_family FROM last),
d AS (SELECT programa, escenario, sum(flujo / pow(1 + m.r, mes)) AS npv, sum(horas_mes / pow(1 + m.r, mes)) AS dh
      FROM project_ledger, m GROUP BY ALL)
SELECT be.programa, be.escenario, be_hours, CASE WHEN per_family <> 0 THEN be_hours / per_family END AS be_families,
  CASE WHEN dh <> 0 THEN -npv / dh END AS subsidy
FROM be JOIN d USING (programa, escenario)
"""

# Reference SQL for DuckDB: the month-12 stage gate and the gated NPV.
STAGE_GATE_SQL = """
WITH m AS (SELECT pow(1.12, 1.0 / 12) - 1 AS r),
rev AS (SELECT programa, escenario, max(familias) AS fam, max(costos_fijos) AS cf,
          max(CASE WHEN horas_mes <> 0 AND ingresos / horas_mes - costo_variable / horas_mes > 0
                   THEN costos_fijos / (ingresos / horas_mes - costo_variable / horas_mes) END) AS be_hours,
          max(CASE WHEN familias <> 0 THEN horas_mes / familias END) AS per_family
        FROM project_ledger WHERE mes = 12 GROUP BY ALL),
keys AS (SELECT DISTINCT programa, escenario FROM project_ledger),
g AS (SELECT k.programa, k.escenario, rev.fam, rev.cf,
             CASE WHEN rev.per_family <> 0 THEN rev.be_hours / rev.per_family END AS be FROM keys k LEFT JOIN rev USING (programa, escenario)),
c AS (SELECT *, be IS NULL OR fam < 0.5 * be AS closes FROM g),
v AS (SELECT l.programa, l.escenario, sum(l.flujo / pow(1 + m.r, l.mes)) AS full_npv,
             sum(l.flujo / pow(1 + m.r, l.mes)) FILTER (WHERE l.mes <= 12) AS kept FROM project_ledger l, m GROUP BY ALL)
SELECT c.programa, c.escenario, c.closes,
  CASE WHEN c.closes THEN coalesce(v.kept, 0) - 2 * c.cf / pow(1 + (SELECT r FROM m), 13) ELSE v.full_npv END AS npv_gated
FROM c JOIN v USING (programa, escenario)
"""

# Reference SQL for DuckDB: probability-weighted NPV per programme, with and without the stage gate.
EXPECTED_VALUE_SQL = f"""
WITH g AS ({STAGE_GATE_SQL}),
v AS (SELECT programa, escenario, max(probabilidad) AS p, sum(flujo / pow(pow(1.12, 1.0 / 12), mes)) AS npv
      FROM project_ledger GROUP BY ALL)
SELECT v.programa, sum(v.p * v.npv) AS expected, sum(v.p * g.npv_gated) AS expected_gated, sum(v.p) AS prob_sum
FROM v JOIN g USING (programa, escenario) GROUP BY v.programa
"""

# Reference SQL for DuckDB: monthly IRR by bisection on [-0.99, 1] (recursive), and its annual equivalent.
LEDGER_IRR_SQL = """
WITH RECURSIVE l AS (
  SELECT programa, escenario, list({'t': mes, 'f': CAST(flujo AS DOUBLE)}) AS fl FROM project_ledger GROUP BY ALL),
e AS (SELECT *, list_sum(list_transform(fl, lambda x: x.f / pow(CAST(0.01 AS DOUBLE), x.t))) AS flo,
             list_sum(list_transform(fl, lambda x: x.f / pow(CAST(2.0 AS DOUBLE), x.t))) AS fhi FROM l),
b AS (
  SELECT programa, escenario, fl, 0 AS it, CAST(-0.99 AS DOUBLE) AS lo, CAST(1.0 AS DOUBLE) AS hi, flo,
         CAST(NULL AS DOUBLE) AS mid, false AS done
  FROM e WHERE NOT (flo * fhi > 0)
  UNION ALL
  SELECT programa, escenario, fl, it + 1,
    CASE WHEN abs(fm) < 1e-7 OR flo * fm < 0 THEN lo ELSE m END,
    CASE WHEN abs(fm) < 1e-7 THEN hi WHEN flo * fm < 0 THEN m ELSE hi END,
    CASE WHEN abs(fm) < 1e-7 OR flo * fm < 0 THEN flo ELSE fm END,
    m, abs(fm) < 1e-7
  FROM (SELECT *, (lo + hi) / 2 AS m,
               list_sum(list_transform(fl, lambda x: x.f / pow(1 + (lo + hi) / 2, x.t))) AS fm
        FROM b WHERE NOT done AND it < 200)
),
r AS (SELECT programa, escenario, max_by(mid, it) AS irr FROM b WHERE it > 0 GROUP BY ALL)
SELECT k.programa, k.escenario, r.irr AS irr_monthly, pow(1 + r.irr, 12) - 1 AS irr_annual
FROM (SELECT DISTINCT programa, escenario FROM project_ledger) k LEFT JOIN r USING (programa, escenario)
"""

# Reference SQL for DuckDB: the scenario appraisal table.
APPRAISE_PROGRAMME_SQL = f"""
WITH irr AS ({LEDGER_IRR_SQL}),
c AS (SELECT programa, escenario, mes, sum(flujo) OVER (PARTITION BY programa, escenario ORDER BY mes
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM project_ledger),
pb AS (SELECT programa, escenario, min(mes) FILTER (WHERE mes > 0 AND cum >= 0) AS payback_month FROM c GROUP BY ALL),
v AS (SELECT programa, escenario, max(probabilidad) AS p, sum(flujo / pow(pow(1.12, 1.0 / 12), mes)) AS npv,
             round((max(inversion) FILTER (WHERE mes = 0) + 3 * max(costos_fijos + costo_variable) FILTER (WHERE mes = 1)) * 1.10, 2) AS capital
      FROM project_ledger GROUP BY ALL)
SELECT v.programa, v.escenario, round(v.npv, 2) AS npv_12, CAST(pb.payback_month AS INTEGER) AS payback_month, irr.irr_annual,
  v.capital, round(sum(v.p * v.npv) OVER (PARTITION BY v.programa), 2) AS expected_npv
FROM v JOIN pb USING (programa, escenario) JOIN irr USING (programa, escenario)
"""
