"""Row-level relational operators: sorting, limits, membership and keyed updates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: list[tuple[str | Column, bool]]) -> DataFrame:
    """Order by ``(column, ascending)`` pairs with NULLs last ascending and first descending."""
    order = []
    for c, asc in keys:
        col = F.col(c) if isinstance(c, str) else c
        order.append(col.asc_nulls_last() if asc else col.desc_nulls_first())
    return df.orderBy(*order)


def top_k(df: DataFrame, keys: list[tuple[str | Column, bool]], k: int) -> DataFrame:
    """The first ``k`` rows in that order; planned as a distributed take-ordered."""
    return sort_rows(df, keys).limit(k)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in that order, numbered from 1 in column ``rank``.

    Spark cuts each partition to ``k`` rows a group before it shuffles, so a group
    with most of all rows sends few of them.  ``order`` should tell all rows
    apart, or equal ones come in any order.
    """
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank, place).where(F.col(rank) <= k)


def semi_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``left`` whose key appears in ``right`` (SQL ``IN``), each kept once."""
    return left.join(right.select(*on), on, "left_semi")


def not_in(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """SQL ``NOT IN``: a NULL on the right empties the result; a NULL left key qualifies only if the right is empty."""
    r = right.select(F.col(right_col).alias("_r"))
    has_null = r.where(F.col("_r").isNull()).limit(1).select(F.lit(True).alias("_null"))
    kept = left.where(F.col(left_col).isNotNull()).join(
        r.where(F.col("_r").isNotNull()), F.col(left_col) == F.col("_r"), "left_anti"
    )
    unknown = left.where(F.col(left_col).isNull()).join(r.limit(1), how="left_anti")
    return kept.join(has_null, how="left_anti").unionByName(unknown)


def update_by_key(df: DataFrame, updates: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Set ``cols`` from ``updates`` on rows whose ``key`` matches; other rows keep their values.

    ``updates`` must hold at most one row per key.  A matched update carrying a
    NULL sets NULL, as an SQL ``UPDATE`` would.
    """
    u = updates.select(*[F.col(k).alias(f"_k_{k}") for k in key], *[F.col(c).alias(f"_u_{c}") for c in cols],
                       F.lit(True).alias("_matched"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key])
    joined = df.join(u, cond, "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
        for c in df.columns
    ]
    return joined.select(*out)
