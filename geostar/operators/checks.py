"""Declared row rules and key constraints, checked as aggregates.

Parquet tables cannot enforce constraints, so the warehouse load states them
here and counts violations.  Each table's row rules are one ``agg`` of
``count_if`` terms (one scan per table); key checks are a grouped count for
primary keys and an anti join for foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    rule: str  # "not_null", "range" or "length"
    lo: float | None = None
    hi: float | None = None
    max_len: int | None = None

    def violated(self) -> Column:
        c = F.col(self.column)
        if self.rule == "not_null":
            return c.isNull()
        if self.rule == "length":
            # A NULL passes, as in a SQL CHECK.
            return F.coalesce(F.length(c) > self.max_len, F.lit(False))
        bad = F.lit(False)
        if self.lo is not None:
            bad = bad | (c < self.lo)
        if self.hi is not None:
            bad = bad | (c > self.hi)
        return F.coalesce(bad, F.lit(False))


def check_rows(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: ``table_name, column_name, rule, violations``."""
    parts = []
    for name, df in tables.items():
        mine = [r for r in rules if r.table == name]
        if not mine:
            continue
        counts = df.agg(*[F.count_if(r.violated()).alias(f"v{i}") for i, r in enumerate(mine)])
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(r.table).alias("table_name"),
                        F.lit(r.column).alias("column_name"),
                        F.lit(r.rule).alias("rule"),
                        F.col(f"v{i}").cast("long").alias("violations"),
                    )
                    for i, r in enumerate(mine)
                ]
            )
        )
        parts.append(counts.select(stack.alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class PrimaryKey:
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    target: str
    target_column: str


def check_keys(tables: dict[str, DataFrame], keys: list) -> DataFrame:
    """One row per key: ``key_name, kind, violations``.

    A primary key violation is a row whose key is NULL or occurs more than
    once; a foreign key violation is a row with a non-NULL value missing
    from the target.
    """
    parts = []
    for k in keys:
        df = tables[k.table]
        if isinstance(k, PrimaryKey):
            c = F.col(k.column)
            dup = (
                df.groupBy(c.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
                .agg(
                    F.coalesce(
                        F.sum(F.when(F.col("_k").isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0)
                    ).cast("long").alias("violations")
                )
            )
            parts.append(dup.select(F.lit(f"{k.table}.{k.column}").alias("key_name"), F.lit("primary").alias("kind"), "violations"))
        else:
            target = tables[k.target].select(F.col(k.target_column).alias("_t")).distinct()
            miss = df.where(F.col(k.column).isNotNull()).join(
                target, F.col(k.column) == F.col("_t"), "left_anti"
            )
            parts.append(
                miss.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
                    F.lit(f"{k.table}.{k.column}").alias("key_name"), F.lit("foreign").alias("kind"), "violations"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
