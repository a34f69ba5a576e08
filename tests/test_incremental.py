"""Incremental edition counts: a stop after any edition and a rerun give the same rows, none twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.functions.codes import SUPPORT_CODES
from carelens.plans import supply
from carelens.sources import state as state_mod


def _batch(spark, src):
    d = spark.read.parquet(f"{src}/establishments.parquet").select("edicion", F.trim("codigo_act").alias("codigo_act"), "id")
    return {tuple(r) for r in d.filter(F.col("codigo_act").isin(list(SUPPORT_CODES)))
            .groupBy("edicion", "codigo_act").agg(F.countDistinct("id")).collect()}


def test_resume_after_stop(spark, sf, tmp_path, monkeypatch):
    folder = str(tmp_path / "state")
    real = state_mod.append_missing_editions
    calls = {"n": 0}

    def stop_after_three(spark_, state, editions, compute, schema, on_saved=None):
        def saved(ed):
            calls["n"] += 1
            if calls["n"] == 3:
                raise RuntimeError("stopped")
        return real(spark_, state, editions, compute, schema, on_saved=saved)

    monkeypatch.setattr(supply, "append_missing_editions", stop_after_three)
    with pytest.raises(RuntimeError):
        supply.append_new_editions(spark, sf, state=folder)
    assert len(state_mod.saved_editions(spark, folder)) == 3
    monkeypatch.setattr(supply, "append_missing_editions", real)
    got = {tuple(r) for r in supply.append_new_editions(spark, sf, state=folder).collect()}
    assert got == _batch(spark, sf)
    again = supply.append_new_editions(spark, sf, state=folder)
    assert again.count() == len(got)


def test_supply_history_incremental_equals_batch(spark, sf, tmp_path):
    inc = supply.build_supply_history(spark, sf, state=str(tmp_path / "h"))
    full = supply.supply_history(spark, sf)
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
