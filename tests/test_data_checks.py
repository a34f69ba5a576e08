"""Data checks on made-up violations, the control report, approximations within bounds and rollup laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.plans import census, directory, districts, indicators, quality, zones
from carelens.plans.census import area_ratios

TS = dt.datetime(2025, 1, 1)


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_check_contracts_finds_violations(spark, tmp_path):
    # Made-up marketplace rows, each breaking one declared rule.
    src = str(tmp_path)
    _write(spark, src, "care_users", [(1, "a@x.invalid", "A", "puede_cuidar", None, True, TS), (1, "b@x.invalid", "B", "x", None, True, TS)],
           "id long, email string, nombre string, perfil string, ageb string, acepto_aviso_privacidad boolean, creado_en timestamp")
    _write(spark, src, "care_offers", [(10, 1, "comidas", 50, 40, None, TS), (11, 99, "otro", 10, 20, None, TS)],
           "id long, cuidadora_id long, tipo_cuidado string, tarifa_min int, tarifa_max int, disponibilidad string, creado_en timestamp")
    _write(spark, src, "care_requests", [(20, 1, "comidas", None, None, -1, 5, "abierta", TS)],
           "id long, solicitante_id long, tipo_cuidado string, horario string, ageb string, presupuesto_min int, "
           "presupuesto_max int, estado string, creado_en timestamp")
    _write(spark, src, "match_decisions", [(30, 20, 12, "tal_vez", TS)],
           "id long, solicitud_id long, servicio_id long, decision string, creado_en timestamp")
    _write(spark, src, "care_links", [(40, 20, 10, "aceptada", TS, TS)],
           "id long, solicitud_id long, servicio_id long, estado string, creado_en timestamp, respondida_en timestamp")
    _write(spark, src, "hour_logs", [(50, 40, dt.date(2025, 1, 2), 30, True, TS), (51, 41, dt.date(2025, 1, 2), 2, True, TS)],
           "id long, vinculacion_id long, fecha date, horas int, confirmada_contratante boolean, creado_en timestamp")
    _write(spark, src, "link_feedback", [(60, 40, 1, "rating", None, 9, None, TS), (61, 40, 1, "rating", None, 4, None, TS)],
           "id long, vinculacion_id long, usuario_id long, tipo_registro string, tipo string, puntuacion int, nota string, creado_en timestamp")
    v = {(r.table_name, r.rule, r.row_id) for r in quality.check_contracts(spark, src).collect()}
    expected = {("care_users", "duplicate_id", 1), ("care_offers", "range:tarifa", 10), ("care_offers", "domain:tipo_cuidado", 11),
                ("care_offers", "fk:cuidadora_id->care_users", 11), ("care_requests", "range:presupuesto", 20),
                ("match_decisions", "domain:decision", 30), ("match_decisions", "fk:servicio_id->care_offers", 30),
                ("hour_logs", "range:horas", 50), ("hour_logs", "fk:vinculacion_id->care_links", 51),
                ("link_feedback", "range:puntuacion", 60), ("link_feedback", "unique:rating_per_link_user", 60),
                ("link_feedback", "unique:rating_per_link_user", 61)}
    assert expected <= v
    assert ("care_users", "duplicate_id", 1) in v and sum(1 for x in v if x[1] == "duplicate_id") == 1


def test_control_report_flags_failures(spark, sf):
    rows = {r.control: r for r in quality.control_report(spark, sf, {"census_zones": 1}).collect()}
    assert rows["rows_establishments"].ok and rows["establishments_null_id"].ok
    assert rows["rows_census_zones"].ok is False and rows["rows_census_zones"].expected == 1
    assert rows["hours_in_range"].obtained >= 0


def test_control_report_exit_status(spark, tmp_path):
    assert quality.main([str(tmp_path / "missing")]) == 1


def test_approximations_within_bounds(spark, data_root):
    src = f"{data_root}/sf0.1"
    approx = {(r.edicion, r.cve_mun): r.approx_ids for r in directory.approx_distinct_by_district(spark, src).collect()}
    d = spark.read.parquet(f"{src}/establishments.parquet")
    exact = {(r.edicion, r.cve_mun): r.n for r in d.groupBy("edicion", F.lpad(F.trim("cve_mun"), 3, "0").alias("cve_mun"))
             .agg(F.countDistinct("id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 1 for k in exact)
    q = census.approx_burden_quantiles(spark, src).collect()
    z = area_ratios(spark.read.parquet(f"{src}/census_zones.parquet"), "ageb").select("cve_mun", "burden").collect()
    for r in q:
        vals = sorted(x.burden for x in z if x.cve_mun == r.cve_mun)
        assert r.n == len(vals)
        rank = sum(1 for v in vals if v <= r.value)
        assert abs(rank - r.q * r.n) <= 0.01 * r.n + 1


def test_histogram_and_funnel_laws(spark, sf):
    h = zones.burden_histogram(spark, sf).collect()
    z = zones.zone_burden_frame(spark, sf).collect()
    assert sum(r.n for r in h) == len(z)
    bins = sorted({r.bin for r in h})
    assert bins == list(range(bins[0], bins[-1] + 1))
    f = zones.need_funnel(spark, sf).collect()
    by = {}
    for r in f:
        by.setdefault(r.cve_mun, {})[r.stage_no] = (r.zones, r.women)
    for stages in by.values():
        for a, b in ((1, 2), (2, 3), (3, 4)):
            assert stages[b][0] <= stages[a][0] and stages[b][1] <= stages[a][1]


def test_district_summary_consistent_with_zones(spark, sf):
    s = districts.build_district_summary(spark, sf).collect()
    r = {x.cve_mun: x for x in zones.desert_rollup(spark, sf).collect()}
    assert sum(x.zones for x in s) == r["total"].zones
    assert sum(x.women_in_deserts for x in s) == r["total"].women_in_deserts


def test_slice_requires_theme(spark, sf):
    with pytest.raises(ValueError):
        indicators.slice_indicators(spark, sf, theme="")
    s = indicators.slice_indicators(spark, sf, theme="tiempo", only_nonnull=True).collect()
    assert s and all(r.value is not None and r.sources == ["personas"] for r in s)
