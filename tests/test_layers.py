"""Layer helpers: CSV reading, editions with different headers, layer reads and writes, provenance and order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.operators.ranking import canonical_sort
from carelens.plans.supply import edition_file_counts
from carelens.sources.tables import list_files, read_editions, read_layer, read_text_csv, write_layer


def test_text_csv_keeps_keys_as_text(spark, tmp_path):
    # Made-up census extract with a byte-order mark and a key with a leading zero.
    p = tmp_path / "c.csv"
    p.write_bytes("﻿ENTIDAD,NOM,VALOR\n09,\"Ciudad, \"\"centro\"\"\",*\n".encode("utf-8"))
    row = read_text_csv(spark, str(p)).first()
    assert row.ENTIDAD == "09" and row.NOM == 'Ciudad, "centro"' and row.VALOR == "*"
    q = tmp_path / "l.csv"
    q.write_bytes("nombre\nAcción\n".encode("latin-1"))
    assert read_text_csv(spark, str(q), "latin-1").first()[0] == "Acción"


def test_read_editions_picks_column_by_name(spark, tmp_path):
    a, b = tmp_path / "2016_03.csv", tmp_path / "edicion=2019_04" / "part.csv"
    b.parent.mkdir()
    a.write_text("id,Codigo_Act,x\n1, 624411 ,a\n")
    b.write_text("ID,CODIGO_ACT_2019\n2,623311\n")
    files = list_files(spark, str(tmp_path), ".csv")
    assert len(files) == 2
    rows = sorted(tuple(r) for r in read_editions(spark, files, "codigo_act").collect())
    assert rows == [("2016_03", "624411"), ("2019_04", "623311")]
    with pytest.raises(ValueError, match="0 columns"):
        read_editions(spark, files, "nothing")
    with pytest.raises(ValueError, match="no edition"):
        read_editions(spark, [], "x")
    b.write_text("CODIGO_ACT,codigo_act_2\n1,2\n")
    with pytest.raises(ValueError, match="2 columns"):
        read_editions(spark, files, "codigo_act")


def test_many_edition_files_take_one_scan_per_layout(spark, tmp_path):
    # Made-up directory files in Latin-1 with quotes, commas and line breaks inside names.
    layouts = ["id,nombre,codigo_act\n1,\"Año \"\"uno\"\",\n624411,x\",624411 \n", "CODIGO_ACT,nombre\n623311,\"a\r\nb\"\n", "Clave Codigo_Act SCIAN,id,nombre\n461110,1,ñ\n"]
    for i in range(60):
        (tmp_path / f"{1960 + i}_05.csv").write_bytes(layouts[i % 3].encode("latin-1"))
    (tmp_path / "_SUCCESS.csv").write_text("")
    rows = read_editions(spark, list_files(spark, str(tmp_path), ".csv"), "codigo_act", encoding="ISO-8859-1")
    assert rows._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3
    got = {r.edicion: r.value for r in rows.collect()}
    assert got == {f"{1960 + i}_05": ("624411", "623311", "461110")[i % 3] for i in range(60)} and rows.count() == 60
    assert edition_file_counts(spark, str(tmp_path)).count() == 40


def test_layers_refill_and_read(spark, tmp_path):
    path = str(tmp_path / "layer")
    write_layer(spark, spark.createDataFrame([(1, "a")], "k int, v string"), path)
    back = write_layer(spark, spark.createDataFrame([(2.0, "b", "extra")], "k double, v string, w string"), path, "refill")
    assert back.dtypes == [("k", "int"), ("v", "string")] and back.first().k == 2
    assert read_layer(spark, path, ["v"]).first().v == "b"
    with pytest.raises(ValueError):
        read_layer(spark, str(tmp_path / "none"), ["v"])
    assert read_layer(spark, str(tmp_path / "none"), ["v"], lambda: spark.createDataFrame([("z",)], "v string")).first().v == "z"


def test_canonical_sort(spark):
    df = spark.createDataFrame([("b", "Álvaro Obregón", 1.0), ("a", "alcaldía", None), ("c", "Benito", 3.0), ("d", "zz", 2.0)],
                               "k string, name string, v double").withColumn("cat", F.lit("x"))
    got = [r.k for r in canonical_sort(df, name="name", key="k").collect()]
    assert got == ["a", "b", "c", "d"]
    got = [r.k for r in canonical_sort(df, value="v", key="k").collect()]
    assert got == ["c", "d", "b", "a"]
