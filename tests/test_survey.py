"""Weighted survey estimates against DuckDB, and the law that scaling all weights changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators.survey import activity_rates, activity_sums, weighted_median
from carelens.plans import time_use
from helpers import assert_same, duck, rows_of


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_time_use_indicators(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = rows_of(time_use.build_time_use_indicators(spark, src))
    exp = duck(src, time_use.TIME_USE_INDICATORS_SQL)
    assert_same([r[:3] + r[5:] for r in got], [r[:3] + r[5:] for r in exp], 3)
    e = {r[:3]: r for r in exp}
    for r in got:
        for i in (3, 4):
            if r[i] is None:
                assert e[r[:3]][i] is None
            else:
                assert abs(float(r[i]) - float(e[r[:3]][i])) <= 0.05 + 1e-9


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_weighted_participation(spark, request, folder):
    src = request.getfixturevalue(folder)
    assert_same(rows_of(time_use.weighted_participation(spark, src)), duck(src, time_use.WEIGHTED_PARTICIPATION_SQL), 3, 1e-9)


def test_weight_scaling_changes_nothing(spark, sf):
    p = spark.read.parquet(f"{sf}/survey_persons.parquet").filter("fac_per > 0")
    acts = list(time_use.ACTIVITIES)
    a = activity_rates(p.groupBy("sexo").agg(*activity_sums(acts, "fac_per")), acts, ["sexo"])
    b = activity_rates(p.withColumn("fac_per", F.col("fac_per") * 7.5).groupBy("sexo").agg(*activity_sums(acts, "fac_per")),
                       acts, ["sexo"])
    assert_same(rows_of(a.drop("_rows")), rows_of(b.drop("_rows")), 2, 1e-9)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_weighted_median(spark, request, folder):
    src = request.getfixturevalue(folder)
    assert_same(rows_of(time_use.weighted_median_care_hours(spark, src)), duck(src, time_use.WEIGHTED_MEDIAN_SQL), 2)


def test_weighted_median_small(spark):
    # value 1 holds 40% of the weight, 2 holds 10%: half is reached at 2; no interpolation.
    df = spark.createDataFrame([("g", 1.0, 4.0), ("g", 2.0, 1.0), ("g", 3.0, 5.0), ("h", None, 1.0), ("h", 5.0, 2.0)],
                               "g string, x double, w double")
    got = {r.g: r.median for r in weighted_median(df, "x", "w", ["g"]).collect()}
    assert got == {"g": 2.0, "h": 5.0}


def test_household_features(spark, tmp_path):
    # Made-up household: a female head, a child, a disabled member, one repeated row.
    rows = [("h1", 1, "09", "1", "2", 40, "2"), ("h1", 2, "09", "3", "1", 3, "2"), ("h1", 3, "09", "6", "1", 70, "1"),
            ("h1", 3, "09", "6", "1", 70, "1"), ("h2", 1, "09", "1", "1", None, "2")]
    df = spark.createDataFrame(rows, "llavehog string, n_ren int, cve_ent string, paren string, sexo string, edad int, p3_6_6 string")
    out = {(r.llavehog, r.n_ren): r for r in time_use.household_composition_frame(df).collect()}
    r = out[("h1", 1)]
    assert (r.n_0a5, r.n_6a14, r.n_60mas, r.n_disc, r.size, r.female_head) == (1, 0, 1, 1, 3, 1)
    r = out[("h2", 1)]
    assert (r.n_0a5, r.n_60mas, r.size, r.female_head) == (0, 0, 1, 0)
