"""Jobs that maintain a table write it in full, and what they return is what was written."""

from __future__ import annotations

import pytest

from carelens.plans import census, directory, districts, programme, quality, supply, time_use, zones
from carelens.session import state_path

TABLES = [(census.curate_census_zones, "curated_census"), (districts.build_district_summary, "district_summary"),
          (programme.appraise_programme, "programme_appraisal"), (quality.check_contracts, "constraint_violations"),
          (time_use.build_time_use_indicators, "time_use_indicators"), (zones.build_zone_burden, "zone_burden")]


@pytest.mark.parametrize("job,name", TABLES, ids=[n for _, n in TABLES])
def test_written_table_is_the_result(spark, odd, job, name):
    out = job(spark, odd)
    written = spark.read.parquet(state_path(spark, name, odd))
    assert written.columns == out.columns and written.count() == out.count() > 0


def test_directory_rows_without_position_are_quarantined(spark, odd):
    curated = directory.curate_establishments(spark, odd)
    reasons = spark.read.parquet(f"{state_path(spark, 'curated_directory', odd)}/quarantine").groupBy("reason").count()
    counts = {r.reason: r["count"] for r in reasons.collect()}
    missing = curated.where("lat is null").count()
    # A row with an invalid date as well is listed under that reason.
    assert 0 < counts["sin_coordenadas"] <= missing <= sum(counts.values())


def test_forecast_table_marks_the_method_in_use(spark, sf):
    out = supply.forecast_supply(spark, sf, chosen="drift")
    written = spark.read.parquet(state_path(spark, "supply_forecast", sf))
    assert "chosen" not in out.columns
    assert {r.method for r in written.where("chosen").collect()} == {"drift"}


def test_directory_rows_are_dealt_out_before_they_are_sorted(spark):
    # Else a task sorts all rows that it has read from a file.
    rows = spark.range(100).selectExpr("id % 40 as id", "'2026_05' as edicion", "id as capturado_en", "cast(id as string) as nom_estab")
    latest = directory.latest_per_id(rows)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.rsplit("Exchange", 1)[1]
    assert {r.id: r.capturado_en for r in latest.collect()} == {i: i + 80 if i < 20 else i + 40 for i in range(40)}


def test_located_sites_are_dealt_out_before_they_are_sorted(spark, tmp_path):
    columns = "id long, edicion string, nom_estab string, codigo_act string, per_ocu string, cve_ent string, cve_mun string, cve_loc string, " \
              "ageb string, latitud double, longitud double, fecha_alta string, capturado_en timestamp"
    site = lambda name, lat: (1, "2026_05", name, "624411", "0 a 5 personas", "09", "7", "0001", "0012", lat, -99.1, "2020-01", None)
    spark.createDataFrame([site("a", 19.3), site("b", 19.4), site("c", None)], columns).write.parquet(f"{tmp_path}/establishments.parquet")
    sites = directory.located_sites(spark, str(tmp_path))
    plan = sites._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan.rsplit("Exchange", 1)[1]
    assert [(r.nom_estab, r.lat) for r in sites.collect()] == [("b", 19.4)]
