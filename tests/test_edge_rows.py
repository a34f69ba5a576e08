"""Jobs on small made-up tables with unknown codes, missing dates and ids that lose their position."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators.quantiles import exact_quantiles
from carelens.plans import directory, indicators, time_use
from carelens.sources.merge import read_partitions, upsert_partitions

PERSON = ("llavehog string, n_ren int, cve_ent string, sexo string, edad int, niv string, gra string, cond_aee string, "
          "tloc string, p3_6_6 string, fac_hog double")
SITE = ("id long, edicion string, nom_estab string, codigo_act string, per_ocu string, cve_ent string, cve_mun string, "
        "cve_loc string, ageb string, latitud double, longitud double, fecha_alta string, capturado_en timestamp")


@pytest.fixture
def table(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_unknown_schooling_has_no_years(spark, table):
    rows = [("a", i, "09", "2", 30, niv, gra, "1", "1", "2", 1.0)
            for i, (niv, gra) in enumerate([("99", "2"), ("03", "9"), ("11", "9"), ("00", None), ("04", None)])]
    out = time_use.schooling_features(spark, table("survey_persons", rows, PERSON)).orderBy("n_ren").collect()
    assert [r.years for r in out] == [None, 15, 22, 0, 9]


def test_state_without_anyone_in_need_keeps_its_row(spark, table):
    rows = [("a", 1, "09", "2", 3, "00", None, None, "1", "2", 2.0), ("a", 2, "09", "2", 4, "00", None, None, "1", "2", 2.0),
            ("b", 1, "09", "2", 70, "00", None, None, "1", "1", 4.0), ("c", 1, "10", "2", 40, "00", None, None, "1", "2", 5.0)]
    out = {r.cve_ent: r for r in time_use.households_in_need(spark, table("survey_persons", rows, PERSON)).collect()}
    assert out["09"].people_in_need == 8 and out["09"].mean_per_household == pytest.approx(8 / 6)
    assert out["10"].people_in_need == 0 and out["10"].households is None


def test_latest_row_without_position_does_not_lose_the_site(spark, table):
    site = lambda i, lat, lon, day: (i, "2026_05", "x", "624411", "0 a 5 personas", "09", "2", "0001", "0010", lat, lon, None,
                                     dt.datetime(2026, 5, day))
    source = table("establishments", [site(1, 19.0, -99.0, 1), site(1, None, None, 2), site(2, 21.0, -97.0, 1),
                                      site(3, 0.0, 0.0, 1)], SITE)
    row = directory.zone_centroids(spark, source).first()
    assert (row.lat, row.lon, row.n) == (20.0, -98.0, 2)


def test_partition_without_value_is_merged(spark, tmp_path):
    schema = "id long, hours int, month string"
    target = str(tmp_path / "months")
    upsert_partitions(spark, target, spark.createDataFrame([(1, 5, None), (2, 6, "2026-01")], schema), ["id"], "month")
    upsert_partitions(spark, target, spark.createDataFrame([(1, 7, None)], schema), ["id"], "month")
    rows = read_partitions(spark, target, "month", "id long, hours int").collect()
    assert sorted(map(tuple, rows)) == [(1, 7), (2, 6)]


@pytest.mark.parametrize("n", [1, 2, 3, 10, 5_001, 50_000])
def test_quantiles_equal_exact_ones_in_groups_of_any_size(spark, n):
    values = spark.range(n).select(F.lit("g").alias("g"), (F.pmod(F.xxhash64("id"), F.lit(n // 2 + 1)) / 7.0).alias("x"))
    row = exact_quantiles(values, "x", ["g"], [0.0, 0.02, 0.5, 0.98, 1.0]).first()
    wanted = np.quantile([r.x for r in values.collect()], [0.0, 0.02, 0.5, 0.98, 1.0])
    assert [row[f"q{i}"] for i in range(5)] == pytest.approx(wanted)


def test_preferences_keep_answers_nobody_gave(spark, table):
    rows = [("1", "2", 1.0, "1", "1", "1", None), ("2", "2", 3.0, "2", "9", "2", "1"), ("3", "1", 9.0, "1", "1", "1", "1")]
    source = table("carer_survey", rows, "folio string, sexo string, fac_cui double, p6_42 string, p6_46 string, p6_47 string, p6_48 string")
    out = {(r.tema, r.categoria): (r.women, float(r.pct), r.n) for r in time_use.carer_preferences(spark, source).collect()}
    assert out["Búsqueda de servicios", "No buscó"] == (3.0, 75.0, 1)
    assert out["Preferencia de cuidado", "9"] == (3.0, 75.0, 1)
    assert out["Preferencia de cuidado", "No contrataría"] == (0.0, 0.0, 0)
    assert out["Disposición a cuidar", "Se capacitaría"] == (3.0, 75.0, 1) and len(out) == 10


def test_key_figures_split_their_key(spark):
    rows = spark.createDataFrame([("time/Long week [hours]", "4.5"), ("need/Worst zone", "AGEB 1")], "key string, value string")
    assert [tuple(r)[1:] for r in indicators.split_key(rows).collect()] == [
        ("time", "Long week", "hours", 4.5, None), ("need", "Worst zone", None, None, "AGEB 1")]


def test_city_figures_are_complete(spark, sf):
    out = {r.label: r for r in indicators.build_city_kpis(spark, sf).collect()}
    assert len(out) == 10 and all(r.number is not None or r.text for r in out.values())
