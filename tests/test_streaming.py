"""Streaming counts equal the batch counts, also when the stream is stopped and resumed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelens.plans import directory
from carelens.streaming import counts


def _split_input(spark, sf, folder):
    d = spark.read.parquet(f"{sf}/hour_logs.parquet")
    early = d.filter(F.col("creado_en") < "2025-06-01")
    late = d.filter(F.col("creado_en") >= "2025-06-01")
    os.makedirs(folder, exist_ok=True)
    return early, late


def test_hour_settlement_resumes(spark, sf, tmp_path):
    src = str(tmp_path / "src")
    early, late = _split_input(spark, sf, src)
    early.write.parquet(f"{src}/hour_logs.parquet")
    state = str(tmp_path / "stream")
    counts.stream_hour_settlement(spark, src, folder=state).count()
    late.write.mode("append").parquet(f"{src}/hour_logs.parquet")
    got = counts.stream_hour_settlement(spark, src, folder=state)
    d = spark.read.parquet(f"{sf}/hour_logs.parquet").distinct()
    exp = d.groupBy("vinculacion_id", "fecha").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("horas").cast("bigint").alias("hours"),
        F.sum(F.when(F.col("confirmada_contratante"), F.col("horas")).otherwise(0)).cast("bigint").alias("confirmed_hours"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_edition_counts_equal_batch(spark, sf, tmp_path):
    got = counts.stream_edition_counts(spark, sf, folder=str(tmp_path / "s"))
    d = spark.read.parquet(f"{sf}/establishments.parquet")
    exp = d.groupBy("edicion", F.trim("codigo_act").alias("codigo_act")).agg(F.countDistinct("id").alias("establishments"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_merge_is_idempotent(spark, sf, tmp_path):
    target = str(tmp_path / "m")
    a = directory.merge_late_captures(spark, sf, batches=3, target=target)
    b = directory.merge_late_captures(spark, sf, batches=3, target=target)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    exp = directory.latest_per_id(directory.read_directory(spark, sf, columns=directory.MERGE_COLUMNS)) \
        .select("id", "edicion", "capturado_en", "codigo_act", "latitud", "longitud")
    assert a.exceptAll(exp).count() == 0 and exp.exceptAll(a).count() == 0
