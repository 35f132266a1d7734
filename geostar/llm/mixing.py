"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same number of expected copies, target over
source size.  The expected copies are summed along the source's documents, one
random offset is added, and a document is taken once for each whole number its
stretch of the sum crosses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostar.llm.rows import pack, unpack
from geostar.operators.keys import surrogate_keys
from geostar.sources.tables import materialize, new_work_dir


def source_targets(sources: DataFrame, total: float, most: float = 2.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, the size each gives to the mix.

    ``total`` is shared out by weight.  No source gives over ``most`` times its
    size; what it can't give is shared again by weight, until none is above.
    Sources without weight or size give nothing.
    """
    cap = F.col("source_size") * F.lit(float(most))
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    per_weight, full = 0.0, -1
    while True:
        is_full = cap <= weight * per_weight
        state = sources.where(weight > 0).agg(
            F.coalesce(F.sum(F.when(is_full, cap)), F.lit(0.0)).alias("given"),
            F.coalesce(F.sum(F.when(~is_full, weight)), F.lit(0.0)).alias("open"),
            F.count(F.when(is_full, 1)).alias("full"),
        ).first()
        if state.full == full or not state.open:
            break
        per_weight, full = (float(total) - state.given) / state.open, state.full
    share = weight * per_weight if state.open else F.when(weight > 0, cap).otherwise(0.0)
    return sources.withColumn("target", F.least(cap, share))


def _offset(seed: int) -> Column:
    """A number from 0 to below 1 for each source."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1_000_000)) / 1_000_000


def mix_copies(sizes: DataFrame, targets: DataFrame, seed: int = 0, more_keys: Sequence[str] = ()) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``targets`` has a row for
    each source, a null one included, with ``source_size`` and ``target``.
    Both reappear in the result, beside ``copies``.  Within a source documents
    stand in order of size, so the words taken differ from the target by about
    one document.  The same rows and seed give the same mix.

    Where ``doc_id`` does not identify rows, ``more_keys`` names columns of
    ``sizes`` that tell rows of one id apart; they reappear too.  Rows equal in
    all of these and in source and size are interchangeable.

    A source may hold most of all rows: its documents are numbered by a
    distributed sort, not by a window over the source.
    """
    spark = sizes.sparkSession
    order = sizes.select("doc_id", *more_keys, "source", "size", F.xxhash64(F.lit(seed), "doc_id").alias("tie"))
    ranked = surrogate_keys(order, ["source", "size", "tie", "doc_id", *more_keys], "rank", dtype="bigint").drop("tie")
    first = ranked.groupBy("source").agg(F.min("rank").alias("first"))
    known = targets.select(F.col("source").alias("_s"), "source_size", "target")
    sources = materialize(
        spark, first.join(known, F.col("source").eqNullSafe(F.col("_s"))).select("_s", "first", "source_size", "target"),
        new_work_dir(spark, "sources"),
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("rank") - F.col("first")
    crossed = F.floor((place + 1) * rate + _offset(seed)) - F.floor(place * rate + _offset(seed))
    return ranked.join(sources, F.col("source").eqNullSafe(F.col("_s")), "left").select(
        "doc_id", *more_keys, "source", "size", "source_size", "target", F.coalesce(crossed, F.lit(0)).alias("copies")
    )


def take_copies(docs: DataFrame, copies: DataFrame, **keys: Column) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``copies`` says for its key.

    ``keys`` names the columns of ``copies`` that make the key, with their values
    in ``docs``; it is ``doc_id`` if none is given.  Both tables hold a key equally
    often.  Rows that share one take its numbers of copies in turn, in an order
    that depends on their values only.
    """
    keys = keys or {"doc_id": F.col("doc_id")}
    # Nulls are equal within a struct.
    often = copies.groupBy(F.struct(*keys).alias("key")).agg(F.array_sort(F.collect_list("copies")).alias("copies"))
    packed = pack(docs, key=F.struct(*[value.alias(name) for name, value in keys.items()]))
    # The join finds the texts dealt and sorted by key already, so they are shuffled once.
    turn = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("doc")))
    taken = packed.withColumn("turn", turn).join(often.hint("merge"), "key")
    taken = taken.select("doc", F.get("copies", F.col("turn") - 1).alias("copies")).where("copies > 0")
    return unpack(taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)
