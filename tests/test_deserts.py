"""Placing support sites: the greedy cover against choosing one site after another, and the laws of the result."""

from __future__ import annotations

import random

from carelens.operators.cover import greedy_cover
from carelens.plans import deserts, zones


def one_by_one(serves, weight):
    """Choose the site of greatest unserved weight, again and again."""
    left, out, running = set(weight), [], 0
    while left:
        worth = {s: sum(weight[t] for t in ts & left) for s, ts in serves.items() if ts & left}
        site = min(worth, key=lambda s: (-worth[s], s))
        running += worth[site]
        out.append((len(out) + 1, site, len(serves[site] & left), worth[site], running))
        left -= serves[site]
    return out


def test_cover_equals_choosing_one_by_one(spark):
    rng = random.Random(5)
    for size in (1, 12, 60):
        # Few different weights, so that ties are common.
        weight = {f"t{i}": rng.choice([100, 100, 150, 220]) for i in range(size)}
        serves = {f"s{i:02d}": set(rng.sample(sorted(weight), min(size, rng.randint(1, 5)))) for i in range(size)}
        serves["s99"] = set(weight) - set().union(*serves.values()) or {"t0"}
        pairs = spark.createDataFrame([(s, t, weight[t]) for s, ts in serves.items() for t in ts], "site string, target string, weight long")
        assert [tuple(r) for r in greedy_cover(pairs).orderBy("position").collect()] == one_by_one(serves, weight)


def test_cover_of_nothing_is_empty(spark):
    assert greedy_cover(spark.createDataFrame([], "site string, target string, weight long")).collect() == []


def test_every_desert_is_served(spark, sf):
    # The small table has deserts only when support must be nearer than usual.
    rows = deserts.place_support_sites(spark, sf, km=0.3).orderBy("position").collect()
    need = zones.zone_burden_frame(spark, sf, km=0.3).where("desert").count()
    assert need > 0 and sum(r.deserts_served for r in rows) == need
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.women_served >= b.women_served for a, b in zip(rows, rows[1:]))
    assert abs(rows[-1].cum_pct - 100) < 1e-9


def test_history_adds_up(spark, sf):
    rows = {(r.edicion, r.cve_mun): r for r in deserts.desert_history(spark, sf, km=0.3).collect()}
    editions = sorted({e for e, _ in rows})
    assert any(r.new_deserts for r in rows.values()) and any(r.ended_deserts for r in rows.values())
    for (edition, district), r in rows.items():
        if edition == editions[0]:
            assert r.new_deserts is None and r.ended_deserts is None
        else:
            before = rows[editions[editions.index(edition) - 1], district]
            assert r.desert_zones == before.desert_zones + r.new_deserts - r.ended_deserts
