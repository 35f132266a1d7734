"""Surrogate keys, key lookups and get-or-create dimension loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geostar.operators.spatial_join import layer_is_small
from geostar.sources.tables import materialize, new_work_dir


def _order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def surrogate_keys(df: DataFrame, order_cols: list[str], key: str, start: int = 1,
                   partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Number the rows of ``df`` densely from ``start`` in ascending ``order_cols`` (NULLs first).

    The rows are range-partitioned on the order and sorted within each
    partition, so a row's place in its partition is known without a window,
    and no single task ever holds the whole table.  The sorted rows are
    written once, which keeps the partition boundaries fixed while the sizes
    of the partitions before them are added.  ``order_cols`` must identify
    rows.  ``dtype`` is the key's type; take ``bigint`` for row counts that
    pass two thousand million.
    """
    spark: SparkSession = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_cols)
    # monotonically_increasing_id: the partition's number above 33 bits of the row's place in it.
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    numbered = materialize(spark, placed, new_work_dir(spark, "keys")).withColumn(
        "_pid", F.shiftright("_place", 33)
    )
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so a global window over it is cheap.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.join(F.broadcast(offsets), "_pid").withColumn(
        key, (F.col("_off") + place + F.lit(start)).cast(dtype)
    ).drop("_pid", "_place", "_off")


def maybe_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only if a bounded probe shows it is small."""
    return F.broadcast(df) if layer_is_small(df, max_rows=max_rows) else df


def null_safe_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def lookup_keys(df: DataFrame, dim: DataFrame, natural: list[str] | dict[str, str], key: str,
                out: str, what: str, bounded: bool = False) -> DataFrame:
    """Swap a natural key for its surrogate.  A row whose key has no member fails the job.

    ``natural`` maps columns of ``df`` to columns of ``dim`` (a list means the
    same names).  Keys compare NULL-safely.  ``bounded`` declares that the
    dimension's size has a fixed bound, so it is broadcast without a probe.
    """
    pairs = [(c, c) for c in natural] if isinstance(natural, list) else list(natural.items())
    d = dim.select(*[F.col(rc).alias(f"_k{i}") for i, (_, rc) in enumerate(pairs)], F.col(key).alias("_sk"))
    d = F.broadcast(d) if bounded else maybe_broadcast(d)
    cond = reduce(lambda a, b: a & b, [F.col(lc).eqNullSafe(F.col(f"_k{i}")) for i, (lc, _) in enumerate(pairs)])
    joined = df.join(d, cond, "left")
    missing = F.raise_error(F.concat(F.lit(f"no {what} member for key "), F.to_json(F.struct(*[F.col(lc) for lc, _ in pairs]))))
    return joined.withColumn(out, F.coalesce(F.col("_sk"), missing.cast("int"))).drop(
        "_sk", *[f"_k{i}" for i in range(len(pairs))]
    )


def new_members(existing: DataFrame, incoming: DataFrame, natural: list[str], key: str,
                order_cols: list[str]) -> DataFrame:
    """Members of ``incoming`` missing from ``existing``, numbered above its maximum id.

    Natural keys compare NULL-safely; the new members are numbered in
    ascending ``order_cols``.
    """
    cand = incoming.select(*natural).distinct()
    new = cand.join(existing.select(*natural), null_safe_on(cand, existing, [(c, c) for c in natural]), "left_anti")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("m")).first()["m"]
    return surrogate_keys(new, order_cols, key, start=int(top) + 1)


def upsert_dimension(existing: DataFrame, incoming: DataFrame, natural: list[str], key: str,
                     order_cols: list[str]) -> DataFrame:
    """Get-or-create: members already present keep their ids; new ones are appended.

    Loading the same members again changes nothing.
    """
    numbered = new_members(existing, incoming, natural, key, order_cols)
    return existing.unionByName(numbered.select(*existing.columns))
