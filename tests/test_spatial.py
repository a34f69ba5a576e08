"""The grid radius join equals a brute-force distance count, including awkward positions."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from carelens.operators.spatial import radius_count


def haversine(a, b, r=6371.0):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * r * math.asin(math.sqrt(min(1.0, h)))


def test_grid_equals_brute_force(spark):
    rnd = random.Random(7)
    centres = [(19.4, -99.1), (0.0, 179.995), (0.0, -179.995), (64.0, 10.0), (-45.0, 170.0)]
    origins = [(f"o{i}", c[0] + rnd.uniform(-0.01, 0.01), c[1] + rnd.uniform(-0.01, 0.01))
               for i, c in enumerate(centres * 8)]
    origins.append(("none", None, None))
    sites = []
    for c in centres:
        for _ in range(60):
            lon = c[1] + rnd.uniform(-0.03, 0.03)
            lon = (lon + 180) % 360 - 180
            sites.append((c[0] + rnd.uniform(-0.02, 0.02), lon, rnd.random() < 0.5))
    sites += [sites[0], sites[1], (None, 1.0, True)]  # repeated positions and a missing one
    o = spark.createDataFrame(origins, "key string, lat double, lon double")
    s = spark.createDataFrame(sites, "lat double, lon double, flag boolean")
    got = {r.key: (r.every, r.flagged) for r in radius_count(o, s, "key", {"every": F.lit(True), "flagged": F.col("flag")}).collect()}
    for key, la, lo in origins:
        if la is None:
            assert key not in got
            continue
        near = [x for x in sites if x[0] is not None and haversine((la, lo), (x[0], x[1])) <= 1.0]
        assert got[key] == (len(near), sum(1 for x in near if x[2])), key


def test_exact_quantiles_match_percentile(spark):
    import random

    from carelens.operators.quantiles import exact_quantiles

    rnd = random.Random(3)
    # one large group with many ties, one tiny group, one single-value group
    rows = [("big", float(rnd.randint(0, 500))) for _ in range(20000)] + [("small", 1.0), ("small", 4.0), ("one", 7.0)]
    rows += [("big", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.0, 0.02, 0.25, 0.5, 0.98, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "x", ["g"], qs, accuracy=1000).collect()}
    exp = {r.g: r for r in df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(q) for q in qs])).alias("p"),
                                                F.count("x").alias("n")).collect()}
    for g, e in exp.items():
        assert got[g].n == e.n
        for i in range(len(qs)):
            assert abs(got[g][f"q{i}"] - e.p[i]) < 1e-9, (g, qs[i])


def test_exact_quantiles_large_group_bracket(spark):
    import random

    from carelens.operators.quantiles import exact_quantiles

    rnd = random.Random(5)
    # 60,000 rows in one group exceed 4 * accuracy (accuracy 1,000), so the narrow bracket is used.
    rows = [("big", rnd.random() * 100) for _ in range(60000)] + [("big", 50.0)] * 300
    df = spark.createDataFrame(rows, "g string, x double")
    qs = [0.02, 0.5, 0.98]
    got = exact_quantiles(df, "x", ["g"], qs, accuracy=1000).first()
    exp = df.agg(F.percentile("x", F.array(*[F.lit(q) for q in qs]))).first()[0]
    assert [round(got[f"q{i}"], 9) for i in range(3)] == [round(e, 9) for e in exp]
