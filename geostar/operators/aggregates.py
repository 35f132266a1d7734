"""Aggregates that stay distributed when one group holds a large share of the rows.

* :func:`exact_median` and :func:`mode_of` first count each distinct
  ``(group, value)`` with a combinable aggregate, so a hot group collapses
  map-side to its distinct values before anything is ordered.
* :func:`custom_aggregate` runs a user-defined fold as init/update/merge/
  finish: partial states are folded per partition and group in Arrow batches,
  then merged per group, so a group never has more rows to merge than there
  are partitions.

"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geostar.sources.tables import materialize, new_work_dir


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_counts(df: DataFrame, by: list[str], value) -> DataFrame:
    """``by..., _v, _n``: how often each non-NULL value occurs per group."""
    return (
        df.select(*by, _c(value).alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def exact_median(df: DataFrame, by: list[str], value, out: str = "median") -> DataFrame:
    """Exact median of the non-NULL values per group (mean of the middle two for an even count).

    The distinct values are put in order over all partitions and written once.
    The counts of each group's stretches, one for each partition that it
    reaches, tell where its middle lies, and only that stretch is ranked.  So no
    task orders more than one partition, even if all rows are one group.
    Groups whose values are all NULL are absent from the result.
    """
    spark = df.sparkSession
    in_order = value_counts(df, by, value).repartitionByRange(*by, "_v").withColumn("_part", F.spark_partition_id())
    counts = materialize(spark, in_order, new_work_dir(spark, "median"))

    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("_here").over(group)
    stretches = counts.groupBy(*by, "_part").agg(F.sum("_n").alias("_here")).select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col("_part").alias("_p"), "_here",
        F.coalesce(F.sum("_here").over(earlier), F.lit(0)).alias("_before"),
        F.floor((total + 1) / 2).alias("_low"), (F.floor(total / 2) + 1).alias("_high"),
    ).where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_here") >= F.col("_low")))

    same = F.col("_part") == F.col("_p")
    for i, c in enumerate(by):
        same &= F.col(c).eqNullSafe(F.col(f"_by{i}"))
    upto = Window.partitionBy(*by, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rank = F.col("_before") + F.sum("_n").over(upto)
    middle = counts.join(stretches, same).withColumn("_rank", rank).groupBy(*by).agg(
        F.min(F.when(F.col("_rank") >= F.col("_low"), F.col("_v"))).cast("double").alias("_lo"),
        F.min(F.when(F.col("_rank") >= F.col("_high"), F.col("_v"))).cast("double").alias("_hi"),
    )
    # Without groups, an empty aggregate still gives its one row.
    return middle.select(*by, ((F.col("_lo") + F.col("_hi")) / 2).alias(out))


def mode_of(df: DataFrame, by: list[str], value, order_by: str | None = None,
            out: str = "mode", out_count: str = "mode_count") -> DataFrame:
    """Most frequent non-NULL value per group and its count.

    Without ``order_by`` a tie goes to the lowest value.  With ``order_by``
    a tie goes to the value whose count reached the maximum first in that
    order: every tied value occurs exactly ``max`` times, so that is the value
    whose last occurrence comes first.
    """
    v = _c(value)
    base = df.select(*by, v.alias("_v"), *([F.col(order_by).alias("_o")] if order_by else [])).where(
        F.col("_v").isNotNull()
    )
    aggs = [F.count(F.lit(1)).alias("_n")]
    if order_by:
        aggs.append(F.max("_o").alias("_last"))
    per_value = base.groupBy(*by, "_v").agg(*aggs)
    tie = F.col("_last") if order_by else F.col("_v")
    best = per_value.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("_k"), tie.alias("_t"), F.col("_v"))).alias("_b"))
    return best.select(*by, F.col("_b")["_v"].alias(out), (-F.col("_b")["_k"]).cast("long").alias(out_count))


# --- user-defined folds --------------------------------------------------------------


def custom_aggregate(df: DataFrame, value: str, by: list[str], init: Callable[[], Any],
                     update: Callable[[Any, Any], Any], merge: Callable[[Any, Any], Any],
                     finish: Callable[[Any], Any], result_type: T.DataType) -> DataFrame:
    """Apply a user fold per group: ``init() -> S``, ``update(S, v) -> S``,
    ``merge(S, S) -> S``, ``finish(S) -> result``.

    Phase 1 folds every partition's rows into one partial state per group
    (``mapInPandas``, Arrow batches).  Phase 2 shuffles only those states and
    merges them per group (``applyInPandas``); a group has at most one state
    per input partition.  The result column is ``result`` of ``result_type``.
    """
    key_fields = [df.schema[c] for c in by]
    partial_schema = T.StructType([*key_fields, T.StructField("_state", T.BinaryType())])

    def fold_partition(batches):
        states: dict[tuple, Any] = {}
        for pdf in batches:
            keys = [pdf[c].tolist() for c in by]
            vals = pdf[value].tolist()
            for i, v in enumerate(vals):
                k = tuple(col[i] for col in keys)
                s = states.get(k)
                if s is None:
                    s = init()
                states[k] = update(s, None if pd.isna(v) else v)
        if states:
            rows = [dict(zip(by, k)) | {"_state": pickle.dumps(s)} for k, s in states.items()]
            yield pd.DataFrame(rows, columns=[*by, "_state"])

    partial = df.select(*by, value).mapInPandas(fold_partition, partial_schema)
    out_schema = T.StructType([*key_fields, T.StructField("result", result_type)])

    def merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
        s = None
        for blob in pdf["_state"]:
            part = pickle.loads(blob)
            s = part if s is None else merge(s, part)
        row = {c: pdf[c].iloc[0] for c in by}
        row["result"] = finish(s)
        return pd.DataFrame([row], columns=[*by, "result"])

    if by:
        return partial.groupBy(*by).applyInPandas(merge_group, out_schema)
    return partial.groupBy(F.lit(0).alias("_g")).applyInPandas(
        lambda pdf: merge_group(pdf), out_schema
    )
