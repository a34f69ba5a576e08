"""Data-quality jobs: marketplace constraint violations and the loader's control report."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.codes import CARE_KINDS, DECISIONS, LINK_STATES, REQUEST_STATES
from carelens.operators.quality import control_report as run_controls
from carelens.operators.quality import domain, duplicate_keys, failing, foreign_key, not_null, union_all, unique_group
from carelens.session import state_path
from carelens.sources.tables import read_table, write_and_read

MARKETPLACE = ("care_users", "care_offers", "care_requests", "match_decisions", "care_links", "hour_logs", "link_feedback")


def check_contracts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Violations of the marketplace's declared constraints, one row per violating row and rule."""
    t = {n: read_table(spark, source, n) for n in MARKETPLACE}
    users, offers, reqs = t["care_users"], t["care_offers"], t["care_requests"]
    dec, links, hours, fb = t["match_decisions"], t["care_links"], t["hour_logs"], t["link_feedback"]
    parts = [duplicate_keys(df, name) for name, df in t.items()]
    parts += [
        not_null(offers, "care_offers", ["cuidadora_id"]),
        not_null(reqs, "care_requests", ["solicitante_id"]),
        not_null(dec, "match_decisions", ["solicitud_id", "servicio_id"]),
        not_null(links, "care_links", ["solicitud_id", "servicio_id"]),
        not_null(hours, "hour_logs", ["vinculacion_id"]),
        not_null(fb, "link_feedback", ["vinculacion_id", "usuario_id"]),
        domain(offers, "care_offers", "tipo_cuidado", CARE_KINDS),
        domain(reqs, "care_requests", "tipo_cuidado", CARE_KINDS),
        domain(reqs, "care_requests", "estado", REQUEST_STATES),
        domain(links, "care_links", "estado", LINK_STATES),
        domain(dec, "match_decisions", "decision", DECISIONS),
        failing(offers, "care_offers", "range:tarifa", (F.col("tarifa_min") >= 0) & (F.col("tarifa_max") >= F.col("tarifa_min"))),
        failing(reqs, "care_requests", "range:presupuesto",
                (F.col("presupuesto_min") >= 0) & (F.col("presupuesto_max") >= F.col("presupuesto_min"))),
        failing(hours, "hour_logs", "range:horas", F.col("horas").between(1, 24)),
        failing(fb.filter(F.col("tipo_registro") == "rating"), "link_feedback", "range:puntuacion",
                F.col("puntuacion").between(1, 5)),
        unique_group(fb, "link_feedback", "unique:rating_per_link_user", ["vinculacion_id", "usuario_id"],
                     F.col("tipo_registro") == "rating"),
        foreign_key(offers, "care_offers", "cuidadora_id", users, parent_name="care_users"),
        foreign_key(reqs, "care_requests", "solicitante_id", users, parent_name="care_users"),
        foreign_key(dec, "match_decisions", "solicitud_id", reqs, parent_name="care_requests"),
        foreign_key(dec, "match_decisions", "servicio_id", offers, parent_name="care_offers"),
        foreign_key(links, "care_links", "solicitud_id", reqs, parent_name="care_requests"),
        foreign_key(links, "care_links", "servicio_id", offers, parent_name="care_offers"),
        foreign_key(hours, "hour_logs", "vinculacion_id", links, parent_name="care_links"),
        foreign_key(fb, "link_feedback", "vinculacion_id", links, parent_name="care_links"),
        foreign_key(fb, "link_feedback", "usuario_id", users, parent_name="care_users"),
    ]
    out = union_all(parts, spark)
    return write_and_read(spark, out, target or state_path(spark, "constraint_violations", source))


COUNTED_TABLES = ("establishments", "census_zones", "survey_persons", "care_links", "hour_logs")


def control_report(spark: SparkSession, source: str, expected_rows: dict[str, int] | None = None) -> DataFrame:
    """Row count of each checked table (against an expected count, else > 0) and content controls."""
    exp = expected_rows or {}

    def count_of(name):
        return lambda: read_table(spark, source, name).agg(F.count(F.lit(1)))

    def zone_keys():
        from carelens.plans.census import typed_census

        z = typed_census(read_table(spark, source, "census_zones"), "ageb")
        return z.agg(F.count_if(F.coalesce(F.length("clave"), F.lit(0)) != 13))

    def orphan_hours():
        h = read_table(spark, source, "hour_logs")
        ids = read_table(spark, source, "care_links").select(F.col("id").alias("_lid")).distinct()
        return h.join(ids, h["vinculacion_id"] == ids["_lid"], "left_anti").agg(F.count(F.lit(1)))

    controls = [(f"rows_{n}", exp.get(n), count_of(n)) for n in COUNTED_TABLES]
    controls += [
        ("establishments_null_id", 0, lambda: read_table(spark, source, "establishments").agg(F.count_if(F.col("id").isNull()))),
        ("census_zone_keys_13_chars", 0, zone_keys),
        ("survey_weights_positive", 0, lambda: read_table(spark, source, "survey_persons").agg(F.count_if(F.col("fac_per") <= 0))),
        ("hours_in_range", 0, lambda: read_table(spark, source, "hour_logs").agg(F.count_if(~F.col("horas").between(1, 24)))),
        ("links_orphan_hours", 0, orphan_hours),
    ]
    return run_controls(spark, controls)


def main(argv: list[str] | None = None) -> int:
    """Run the control report on a source folder; exit status 1 when any control fails."""
    from carelens.session import build_session

    args = argv if argv is not None else sys.argv[1:]
    if not args:
        print("usage: python -m carelens.plans.quality SOURCE_DIR", file=sys.stderr)
        return 2
    spark = build_session()
    rows = control_report(spark, args[0]).collect()
    for r in rows:
        print(f"{r.control:32s} expected={r.expected} obtained={r.obtained} ok={r.ok}")
    return 0 if all(r.ok for r in rows) else 1


if __name__ == "__main__":
    sys.exit(main())


# Reference SQL for DuckDB: the control report without expected row counts.
CONTROL_REPORT_SQL = """
WITH c AS (
  SELECT 'rows_establishments' AS control, CAST(NULL AS BIGINT) AS expected, (SELECT count(*) FROM establishments) AS obtained
  UNION ALL SELECT 'rows_census_zones', NULL, (SELECT count(*) FROM census_zones)
  UNION ALL SELECT 'rows_survey_persons', NULL, (SELECT count(*) FROM survey_persons)
  UNION ALL SELECT 'rows_care_links', NULL, (SELECT count(*) FROM care_links)
  UNION ALL SELECT 'rows_hour_logs', NULL, (SELECT count(*) FROM hour_logs)
  UNION ALL SELECT 'establishments_null_id', 0, (SELECT count(*) FROM establishments WHERE id IS NULL)
  UNION ALL SELECT 'census_zone_keys_13_chars', 0, (SELECT count(*) FROM (SELECT DISTINCT ON (ENTIDAD, MUN, LOC, AGEB) * FROM census_zones)
      WHERE trim(NOM_LOC) = 'Total AGEB urbana'
        AND coalesce(length(trim(ENTIDAD) || lpad(trim(MUN), 3, '0') || trim(LOC) || trim(AGEB)), 0) <> 13)
  UNION ALL SELECT 'survey_weights_positive', 0, (SELECT count(*) FROM survey_persons WHERE fac_per <= 0)
  UNION ALL SELECT 'hours_in_range', 0, (SELECT count(*) FROM hour_logs WHERE NOT horas BETWEEN 1 AND 24)
  UNION ALL SELECT 'links_orphan_hours', 0, (SELECT count(*) FROM hour_logs h WHERE NOT EXISTS (SELECT 1 FROM care_links l WHERE l.id = h.vinculacion_id))
)
SELECT control, expected, obtained, CASE WHEN expected IS NULL THEN obtained > 0 ELSE obtained = expected END AS ok FROM c
"""
