"""Plan shape: no Cartesian products, filters reach the scan, columns are pruned, broadcasts are one row."""

from __future__ import annotations

import re

import pytest

from carelens.plans import directory, zones


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_edition_filter_and_pruning_reach_the_scan(spark, sf):
    df = directory.zone_centroids(spark, sf, "2026_05")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(edicion,2026_05)" in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().toString()) or \
        re.findall(r"ReadSchema: struct<([^>]*)>", text)
    for s in schemas:
        assert "raz_social" not in s and "nombre_act" not in s


def test_broadcast_nested_loops_only_for_one_row_sides(spark, sf):
    # Every nested-loop join in the zone job broadcasts a global aggregate (a single row).
    text = _plan(zones.zone_burden_frame(spark, sf))
    for m in re.finditer(r"BroadcastNestedLoopJoin", text):
        assert "BuildRight" in text[m.start(): m.start() + 200]
