"""Sharding by proportional stratified interleaving: every shard has the mixture of the whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geostar.operators.keys import surrogate_keys
from geostar.sources.tables import materialize, new_work_dir


def interleave(rows: DataFrame, shards: int, by: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps within a shard).

    The rows of each source are shuffled by a seeded hash of ``key`` and
    ranked; sorting all rows by rank over source size spreads each source
    evenly, and equal cuts of that order are the shards.  Row counts of two
    shards differ by one at most, those of a source in two shards by about
    one.  Nulls in ``by`` are a source of their own.  The same rows and seed
    give the same shards.  ``rows`` should be narrow; join wide columns by key.

    Both sorts are distributed, so a source may hold any share of the rows.
    """
    spark = rows.sparkSession
    shuffled = rows.withColumns({"_by": F.col(by), "_shuffle": F.xxhash64(F.lit(seed), F.col(key)), "_key": F.col(key)})
    ranked = surrogate_keys(shuffled, ["_by", "_shuffle", "_key"], "_rank", dtype="bigint")
    sources = ranked.groupBy(F.col("_by").alias("_of")).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    sources = materialize(spark, sources, new_work_dir(spark, "sources"))
    total = sources.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    spread = ranked.join(sources, F.col("_by").eqNullSafe(F.col("_of"))).withColumn(
        "_at", (F.col("_rank") - F.col("_first") + 0.5) / F.col("_n")
    )
    dealt = surrogate_keys(spread.select(*rows.columns, "_at", "_rank"), ["_at", "_rank"], "_p", start=0, dtype="bigint")
    shard = f"(_p * {shards} div {max(total, 1)})"
    return dealt.select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.expr(shard).cast("int").alias("shard"),
        F.expr(f"_p - ({shard} * {total} + {shards - 1}) div {shards}").alias("slot"),
    )
