"""Radius counts between point sets without a nested-loop join.

A plain distance predicate forces Spark into a Cartesian product. Instead both sides get a grid cell
about ``km`` high and wide; only the origins are expanded to their 3x3 neighbourhood (in each
neighbouring band's own grid), so each (origin, site) pair meets in exactly one cell. The
equi-join on the cell is shuffled (AQE splits a hot cell), then the exact haversine distance filters the candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.expr import haversine_km

EARTH_RADIUS_KM = 6371.0


def _band_lon_cells(band: Column, dlat: float) -> Column:
    """Number of longitude cells of a latitude band.

    Band ``b`` covers latitudes [b, b+1) * dlat. Its cells are as wide as the widest longitude span of a
    circle of radius ``dlat`` (radians) centred anywhere in bands b-1..b+1, ``asin(sin(dlat) / cos(lat))``
    at the highest latitude there, and the globe is divided evenly so wrapping cells stay adjacent. Near
    the poles the whole circle of longitude is one cell.
    """
    lo = F.abs((band - 1) * F.lit(dlat))
    hi = F.abs((band + 2) * F.lit(dlat))
    ext = F.least(F.greatest(lo, hi), F.lit(math.pi / 2))
    s = F.lit(math.sin(dlat)) / F.cos(ext)
    n = F.floor(F.lit(2 * math.pi) / F.asin(F.least(s, F.lit(1.0))))
    return F.when((F.cos(ext) <= 1e-12) | (s >= 1.0), F.lit(1)).otherwise(F.greatest(n, F.lit(1))).cast("long")


def _lon_cell(lon: Column, n_lon: Column) -> Column:
    width = F.lit(2 * math.pi) / n_lon
    return F.pmod(F.floor((F.radians(lon) + F.lit(math.pi)) / width).cast("long"), n_lon)


def _own_cell(df: DataFrame, lat: str, lon: str, dlat: float) -> DataFrame:
    """``df`` with the grid cell ``_cy, _cx`` of each position."""
    band = F.floor(F.radians(F.col(lat)) / F.lit(dlat)).cast("long")
    return df.withColumn("_cy", band).withColumn("_cx", _lon_cell(F.col(lon), _band_lon_cells(F.col("_cy"), dlat)))


def _cells_around(df: DataFrame, lat: str, lon: str, dlat: float) -> DataFrame:
    """``df`` with one row for each of the nine cells ``_cy, _cx`` at and around each position."""
    near = df.withColumn("_b", F.floor(F.radians(F.col(lat)) / F.lit(dlat)).cast("long"))
    for i, dy in enumerate((-1, 0, 1)):
        near = near.withColumn(f"_n{i}", _band_lon_cells(F.col("_b") + dy, dlat))
        near = near.withColumn(f"_x{i}", _lon_cell(F.col(lon), F.col(f"_n{i}")))
    cells = [F.struct((F.col("_b") + dy).alias("_cy"), F.pmod(F.col(f"_x{i}") + dx, F.col(f"_n{i}")).alias("_cx"))
             for i, dy in enumerate((-1, 0, 1)) for dx in (-1, 0, 1)]
    return near.select(*df.columns, F.inline(F.array_distinct(F.array(*cells))))


def pairs_within(points: DataFrame, others: DataFrame, km: float = 1.0, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every row of ``points`` beside every row of ``others`` at most ``km`` away, by the same grid.

    Both have ``lat`` and ``lon``, which the result leaves out; their other columns must differ in name. Rows
    without a position take no part.
    """
    dlat = km / radius_km
    placed = [df.where("lat is not null and lon is not null").withColumnsRenamed({"lat": f"_lat{i}", "lon": f"_lon{i}"})
              for i, df in enumerate((points, others))]
    near = _cells_around(placed[0], "_lat0", "_lon0", dlat).join(_own_cell(placed[1], "_lat1", "_lon1", dlat), ["_cy", "_cx"])
    return near.where(haversine_km(F.col("_lat0"), F.col("_lon0"), F.col("_lat1"), F.col("_lon1"), radius_km) <= F.lit(km)).drop(
        "_cy", "_cx", "_lat0", "_lon0", "_lat1", "_lon1")


def radius_count(origins: DataFrame, sites: DataFrame, key: str, classes: dict[str, Column], km: float = 1.0,
                 radius_km: float = EARTH_RADIUS_KM, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Per origin ``key``: how many sites of each class lie within ``km`` (haversine), 0 when none.

    ``origins`` has ``key, lat, lon``; ``sites`` has ``lat, lon`` and whatever the boolean ``classes``
    expressions read. Rows with a NULL position take no part; every origin with a position is returned.
    Cells are ``km / radius_km`` radians high; each latitude band has its own longitude width, so the grid
    needs no global statistic and the whole operator is one lazy plan.
    """
    dlat = km / radius_km
    o = origins.select(F.col(key).alias("_key"), F.col(lat).alias("_olat"), F.col(lon).alias("_olon")) \
        .filter(F.col("_olat").isNotNull() & F.col("_olon").isNotNull())
    s = sites.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        F.col(lat).alias("_slat"), F.col(lon).alias("_slon"),
        *[F.when(expr, 1).otherwise(0).alias(f"_c_{name}") for name, expr in classes.items()])
    names = list(classes)
    # Sites of no class would only add zeros.
    s = s.filter(F.greatest(*[F.col(f"_c_{n}") for n in names], F.lit(0)) > 0)

    # Sites at the same position collapse to one weighted row before the shuffle.
    s = _own_cell(s, "_slat", "_slon", dlat).groupBy("_cy", "_cx", "_slat", "_slon").agg(*[F.sum(f"_c_{n}").alias(f"_c_{n}") for n in names])
    oe = _cells_around(o, "_olat", "_olon", dlat)

    near = oe.join(s, ["_cy", "_cx"]).filter(
        haversine_km(F.col("_olat"), F.col("_olon"), F.col("_slat"), F.col("_slon"), radius_km) <= F.lit(km))
    hits = near.select("_key", *[F.col(f"_c_{n}") for n in names])
    # Origins without any site still get a row: union zeros, then one aggregate (no join back).
    zeros = o.select("_key", *[F.lit(0).cast("long").alias(f"_c_{n}") for n in names])
    out = hits.unionByName(zeros).groupBy("_key").agg(*[F.sum(f"_c_{n}").alias(n) for n in names])
    return out.withColumnRenamed("_key", key)

