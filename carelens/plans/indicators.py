"""Indicator serving jobs: landing the raw layer, the long indicator table, slices, exports and key figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carelens.session import state_path
from carelens.sources.landing import export_table, land_tables
from carelens.sources.tables import read_table

RAW_SOURCES = ("establishments", "census_zones", "survey_persons", "carer_survey", "care_users", "care_offers",
               "care_requests", "match_decisions", "care_links", "hour_logs", "link_feedback", "project_ledger")


def land_raw_sources(spark: SparkSession, source: str, loaded_at: dt.datetime | None = None,
                     target: str | None = None) -> DataFrame:
    """Land every raw source as text with normalised names and lineage, replacing the previous layer."""
    target = target or state_path(spark, "raw_layer", source)
    tables = {n: read_table(spark, source, n) for n in RAW_SOURCES}
    return land_tables(spark, tables, target, loaded_at)


def long_block(df: DataFrame, theme: str, area, base: str) -> DataFrame:
    """Every numeric column of a block as (theme, area, indicator, value, base) rows, NULLs kept."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    x = df.select(area.alias("area"), *[F.col(c).cast("double").alias(c) for c in numeric])
    return x.unpivot("area", numeric, "indicator", "value").select(
        F.lit(theme).alias("theme"), "area", "indicator", "value", F.lit(base).alias("base"))


def stack_indicators(spark: SparkSession, source: str) -> DataFrame:
    """District summary, desert rollup and time-use indicators as one long table."""
    from carelens.plans.districts import district_summary_frame, rounded_summary
    from carelens.plans.time_use import time_use_indicators
    from carelens.plans.zones import rollup_frame, zone_burden_frame

    z = zone_burden_frame(spark, source)
    d = rounded_summary(district_summary_frame(spark, source, zones=z))
    r = rollup_frame(z)
    t = time_use_indicators(spark, source)
    return long_block(d, "oferta", F.col("cve_mun"), "distritos") \
        .unionByName(long_block(r, "desiertos", F.col("cve_mun"), "agebs")) \
        .unionByName(long_block(t, "tiempo", F.concat_ws("|", "scope", "sex", "activity"), "personas"))


def slice_indicators(spark: SparkSession, source: str, theme: str = "oferta", area: str | None = None,
                     indicator: str | None = None, only_nonnull: bool = False) -> DataFrame:
    """A filtered slice of the long indicator table (a theme is required) with its sorted distinct sources."""
    if not theme:
        raise ValueError("a theme is required")
    s = stack_indicators(spark, source).filter(F.col("theme") == theme)
    if area is not None:
        s = s.filter(F.col("area") == area)
    if indicator is not None:
        s = s.filter(F.col("indicator") == indicator)
    if only_nonnull:
        s = s.filter(F.col("value").isNotNull())
    from carelens.operators.scalars import with_global

    sources = s.agg(F.array_sort(F.collect_set("base")).alias("sources"))
    return with_global(s, sources).select("theme", "area", "indicator", "value", "sources")


def export_indicators(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Export the zone and district indicator tables as CSV and JSON with provenance, in key order;
    returns what was written (table, rows, path)."""
    from carelens.plans.districts import district_summary_frame, rounded_summary
    from carelens.plans.zones import zone_burden_frame, zone_table
    from carelens.session import shared_root

    target = target or state_path(spark, "exports", source)
    # Both tables come from one zone table, checkpointed to the shared folder.
    shared_root(spark)
    z = zone_burden_frame(spark, source).checkpoint()
    tables = [("zona_carga", zone_table(z), ["cvegeo_ageb"], "AGEB", "Censo + directorio"),
              ("resumen_distrito", rounded_summary(district_summary_frame(spark, source, zones=z)), ["cve_mun"], "Alcaldía",
               "Censo + directorio")]
    summary = None
    for name, df, key, level, src in tables:
        export_table(df, f"{target}/{name}", key, level, src)
        back = spark.read.json(f"{target}/{name}/json")
        s = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows",
                                                              F.lit(f"{target}/{name}").alias("path"))
        summary = s if summary is None else summary.unionByName(s)
    return summary


def split_key(figures: DataFrame) -> DataFrame:
    """Key figures with the parts of their key, written ``topic/label [unit]``, as columns of their own.

    A value that reads as a number goes to ``number``, any other to ``text``. A key without a unit has none.
    """
    part = lambda i: F.nullif(F.regexp_extract("key", r"^([^/]*)/(.*?)(?: \[(.*)\])?$", i), F.lit(""))
    number = F.col("value").try_cast("double")
    return figures.select("key", part(1).alias("topic"), part(2).alias("label"), part(3).alias("unit"),
                          number.alias("number"), F.when(number.isNull(), F.col("value")).alias("text"))


def build_city_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Key figures of the city: who cares and how long, where the burden falls, and where support is missing."""
    from carelens.plans.time_use import double_workday
    from carelens.plans.zones import desert_rollup, zone_burden_frame

    def figures(rows: DataFrame, values: dict) -> DataFrame:
        return rows.select(F.inline(F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value"))
                                              for k, v in values.items()])))

    week = double_workday(spark, source).groupBy().pivot("grupo", ["mujeres", "hombres"]).agg(F.first("total"))
    zones = zone_burden_frame(spark, source)
    burden = zones.agg(F.count("*").alias("zones"), F.sum(F.col("burden") * F.col("women_15_59")).alias("people"),
                       F.sum("women_15_59").alias("women"), F.max_by("cvegeo_ageb", F.struct("burden", "cvegeo_ageb")).alias("worst"))
    rollup = desert_rollup(spark, source)
    city = rollup.filter(F.col("cve_mun") == "total")
    hardest = rollup.filter(F.col("cve_mun") != "total").agg(
        F.max_by("cve_mun", F.struct("women_in_deserts", "cve_mun")).alias("district"))
    return split_key(
        figures(week, {"time/Weekly working time of women, paid and unpaid [hours]": F.col("mujeres"),
                       "time/Weekly working time of men, paid and unpaid [hours]": F.col("hombres"),
                       "time/Longer week of women than of men [hours]": F.col("mujeres") - F.col("hombres")})
        .unionByName(figures(burden, {
            "need/Census zones with a care burden [zones]": F.col("zones"),
            "need/People to care for per hundred women aged 15 to 59 [people]": F.round(F.col("people") / F.col("women"), 1),
            "need/Zone with the highest burden": F.concat(F.lit("AGEB "), F.col("worst"))}))
        .unionByName(figures(city, {
            "support/High-need zones without support in reach [zones]": F.col("desert_zones"),
            "support/Women living in them [women]": F.col("women_in_deserts"),
            "support/Share of high-need zones [%]": F.col("pct_of_high_need")}))
        .unionByName(figures(hardest, {"support/District with most women without support": F.concat(F.lit("district "), F.col("district"))})))


def build_layers(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The whole load: raw layer, curated directory and census, indicator tables, then the control report.

    Each layer is written under ``target`` (by default a folder of the shared root for this input); the
    returned DataFrame is the control report over the source.
    """
    from carelens.plans.census import curate_census_zones
    from carelens.plans.directory import curate_establishments
    from carelens.plans.districts import district_summary_frame, rounded_summary
    from carelens.plans.quality import control_report
    from carelens.plans.time_use import build_time_use_indicators
    from carelens.plans.zones import zone_burden_frame, zone_table

    target = target or state_path(spark, "layers", source)
    land_raw_sources(spark, source, target=f"{target}/raw")
    curate_establishments(spark, source, target=f"{target}/curated")
    curate_census_zones(spark, source, target=f"{target}/curated/census")
    # The district table is built from the written zone table, so the radius join runs once.
    zone_burden_frame(spark, source).write.mode("overwrite").parquet(f"{target}/indicators/zone_frame")
    z = spark.read.parquet(f"{target}/indicators/zone_frame")
    zone_table(z).write.mode("overwrite").parquet(f"{target}/indicators/zone_burden")
    rounded_summary(district_summary_frame(spark, source, zones=z)) \
        .write.mode("overwrite").parquet(f"{target}/indicators/district_summary")
    build_time_use_indicators(spark, source, target=f"{target}/indicators/time_use")
    return control_report(spark, source)


def _stack_sql() -> str:
    from carelens.plans.districts import DISTRICT_SUMMARY_SQL
    from carelens.plans.time_use import TIME_USE_INDICATORS_SQL
    from carelens.plans.zones import DESERT_ROLLUP_SQL

    def block(sql: str, theme: str, area: str, base: str, cols: list[str]) -> str:
        casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
        return (f"SELECT '{theme}' AS theme, area, indicator, value, '{base}' AS base FROM "
                f"(SELECT {area} AS area, {casts} FROM ({sql})) AS b "
                f"UNPIVOT INCLUDE NULLS (value FOR indicator IN ({', '.join(cols)}))")

    return " UNION ALL ".join([
        block(DISTRICT_SUMMARY_SQL, "oferta", "cve_mun", "distritos",
              ["zones", "high_need_zones", "desert_zones", "women_in_deserts", "pct_deserts", "burden", "nurseries",
               "public_nursery_pct", "children_per_nursery"]),
        block(DESERT_ROLLUP_SQL, "desiertos", "cve_mun", "agebs",
              ["zones", "high_need_zones", "desert_zones", "women_in_deserts", "pct_of_high_need", "pct_of_zones"]),
        block(TIME_USE_INDICATORS_SQL, "tiempo", "scope || '|' || sex || '|' || activity", "personas",
              ["pct_participa", "mean_hours", "n"]),
    ])


# Reference SQL for DuckDB: the long indicator table.
STACK_INDICATORS_SQL = _stack_sql()
