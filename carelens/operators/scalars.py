"""Attaching whole-table figures (a quantile, a total) to every row without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_global(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a global ``agg`` with no grouping) to every row.

    The aggregate has exactly one row by construction, so it is broadcast; the result has as many rows
    as ``df``.
    """
    return df.join(F.broadcast(one_row), how="left_outer", on=F.lit(True))
