"""Census typing and the zone burden chain, checked against DuckDB and a brute-force distance join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.functions.expr import decimal_from_text, int_from_text
from carelens.plans import census, zones
from helpers import assert_same, duck, rows_of


def test_casts_round_half_up_and_sentinels(spark):
    df = spark.createDataFrame([("16.25",), ("-0.05",), ("",), ("*",), ("N/D",), (" 7 ",)], "v string")
    got = [r[0] for r in df.select(decimal_from_text("v", 5, 1)).collect()]
    assert [None if g is None else float(g) for g in got] == [16.3, -0.1, None, None, None, 7.0]
    two = spark.createDataFrame([("2.675",)], "v string").select(decimal_from_text("v", 4, 2)).first()[0]
    assert float(two) == 2.68
    over = spark.createDataFrame([("13401.0",)], "v string")
    assert over.select(decimal_from_text("v", 5, 1)).first()[0] is None
    assert float(over.select(decimal_from_text("v", 10, 1)).first()[0]) == 13401.0
    ints = spark.createDataFrame([("1026.0",), ("1026.9",), ("*",)], "v string").select(int_from_text("v")).collect()
    assert [r[0] for r in ints] == [1026, 1026, None]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_zone_area_ratios_match_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    assert_same(rows_of(census.zone_area_ratios(spark, src)), duck(src, census.ZONE_AREA_RATIOS_SQL), 1, tol=1e-9)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_zone_burden_matches_brute_force(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = rows_of(zones.build_zone_burden(spark, src))
    exp = duck(src, zones.ZONE_BURDEN_SQL)
    def strip(rows):
        return [(r[0], r[1], r[2], r[6], r[7], r[8], r[9]) for r in rows]

    assert_same(strip(got), strip(exp), 1)
    by_key = {r[0]: r for r in exp}
    for r in got:
        e = by_key[r[0]]
        assert (r[3] is None) == (e[3] is None)
        if r[3] is not None:
            assert abs(float(r[3]) - float(e[3])) <= 0.05 + 1e-9


def test_unknown_level_marker_fails(spark, tmp_path):
    cols = "ENTIDAD string, NOM_ENT string, MUN string, NOM_MUN string, LOC string, NOM_LOC string, AGEB string"
    counts = ", ".join(f"{c} string" for c in census.COUNT_COLUMNS) + ", GRAPROES_F string, PROM_OCUP string"
    # Made-up census row with a level marker that does not exist.
    row = ("09", "X", "002", "Y", "0000", "Total inventado", "0000") + ("1",) * len(census.COUNT_COLUMNS) + ("9.5", "3.1")
    df = spark.createDataFrame([row], f"{cols}, {counts}")
    with pytest.raises(Exception):
        census.curate_census(df).collect()


def test_desert_share_fixture(spark):
    # 25 deserts among 167 high-need zones gives 15.0; no high-need zones gives NULL.
    rows = [("a", True, True)] * 25 + [("a", True, False)] * 142 + [("b", False, False)] * 3
    z = spark.createDataFrame(rows, "cve_mun string, high_need boolean, desert boolean").withColumn("women_15_59", F.lit(100))
    c = {r.cve_mun: r for r in zones.desert_counts(z).collect()}
    assert (c["a"].desert_zones, c["a"].high_need_zones) == (25, 167)
    pct = round(100.0 * c["a"].desert_zones / c["a"].high_need_zones, 1)
    assert pct == 15.0 and c["b"].high_need_zones == 0
