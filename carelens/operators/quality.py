"""Data checks: declared table constraints as a violations table, and a control report.

Each rule is a filter, an aggregate or an anti join producing ``(table_name, rule, row_id)`` rows; the
rules are unioned into one plan, so every table is scanned by as few jobs as Spark needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VIOLATION_SCHEMA = "table_name string, rule string, row_id bigint"


def _tag(df: DataFrame, table: str, rule: str, id_col: str = "id") -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(id_col).cast("bigint").alias("row_id"))


def duplicate_keys(df: DataFrame, table: str, key: str = "id") -> DataFrame:
    """One row per row whose key appears more than once."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    rows = g.select(F.explode(F.array_repeat(F.col(key), F.col("_n").cast("int"))).alias(key))
    return _tag(rows, table, f"duplicate_{key}", key)


def failing(df: DataFrame, table: str, rule: str, ok: Column, id_col: str = "id") -> DataFrame:
    """Rows where ``ok`` is false or NULL."""
    return _tag(df.filter(~F.coalesce(ok, F.lit(False))), table, rule, id_col)


def not_null(df: DataFrame, table: str, cols: Iterable[str]) -> DataFrame:
    out = None
    for c in cols:
        v = failing(df, table, f"not_null:{c}", F.col(c).isNotNull())
        out = v if out is None else out.unionByName(v)
    return out


def domain(df: DataFrame, table: str, col: str, values: Iterable[str]) -> DataFrame:
    return failing(df, table, f"domain:{col}", F.col(col).isin(list(values)))


def foreign_key(child: DataFrame, table: str, col: str, parent: DataFrame, parent_key: str = "id",
                parent_name: str = "") -> DataFrame:
    """Rows whose non-null ``col`` has no matching parent key (anti join on the distinct parent keys)."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    orphans = child.filter(F.col(col).isNotNull()).join(keys, child[col] == keys["_pk"], "left_anti")
    return _tag(orphans, table, f"fk:{col}->{parent_name or 'parent'}")


def unique_group(df: DataFrame, table: str, rule: str, keys: list[str], where: Column | None = None) -> DataFrame:
    """Rows in a group of ``keys`` holding more than one row (optionally among rows matching ``where``)."""
    from pyspark.sql import Window

    d = df.filter(where) if where is not None else df
    w = Window.partitionBy(*keys)
    return _tag(d.withColumn("_n", F.count(F.lit(1)).over(w)).filter(F.col("_n") > 1), table, rule)


def union_all(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    out = spark.createDataFrame([], VIOLATION_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


CONTROL_SCHEMA = "control string, expected bigint, obtained bigint, ok boolean"


def control_report(spark: SparkSession, controls: list[tuple[str, int | None, Callable[[], DataFrame]]]) -> DataFrame:
    """Expected against obtained per control; ``expected`` None means obtained must be > 0.

    Each control is a callable returning a one-row, one-column DataFrame. All controls run as one
    union; if that fails, each control is run on its own and a control that errors is reported with
    obtained NULL and ok false.
    """
    def row(name: str, expected: int | None, frame: DataFrame) -> DataFrame:
        obtained = F.col(frame.columns[0]).cast("bigint")
        ok = (obtained > 0) if expected is None else (obtained == F.lit(expected))
        return frame.select(F.lit(name).alias("control"), F.lit(expected).cast("bigint").alias("expected"),
                            obtained.alias("obtained"), F.coalesce(ok, F.lit(False)).alias("ok"))

    def failed(name: str, expected: int | None) -> DataFrame:
        return spark.createDataFrame([(name, expected, None, False)], CONTROL_SCHEMA)

    built = []
    for name, expected, make in controls:
        try:
            built.append((name, expected, row(name, expected, make())))
        except Exception:
            built.append((name, expected, failed(name, expected)))
    combined = spark.createDataFrame([], CONTROL_SCHEMA)
    for _, _, df in built:
        combined = combined.unionByName(df)
    try:
        rows = combined.collect()
        return spark.createDataFrame(rows, CONTROL_SCHEMA)
    except Exception:
        rows = []
        for name, expected, df in built:
            try:
                rows += df.collect()
            except Exception:
                rows.append((name, expected, None, False))
        return spark.createDataFrame(rows, CONTROL_SCHEMA)
