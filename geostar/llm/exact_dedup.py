"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of fixed size.  The distinct blocks are sorted
and numbered, then adjacent numbers are paired, and the distinct pairs are
sorted and numbered in turn, until one number stands for the whole text.  Two
texts get the same number exactly when they are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geostar.llm.text import ascii_lower, let
from geostar.operators.keys import surrogate_keys
from geostar.sources.tables import materialize, new_work_dir

BLOCK_BYTES = 8192


def _blocks(data: Column, size: int) -> Column:
    """Blocks of a binary value; an empty value is one empty block."""
    last = F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)))


def _sort_key(block: Column, seed: int) -> Column:
    """128 bits that stand for a block while blocks are sorted; :func:`name_texts` proves that no two share them."""
    return F.struct(F.xxhash64(block, F.lit(seed)).alias("a"), F.xxhash64(F.lit(seed), block).alias("b"))


def _named(table: DataFrame, by: list[str], start: int) -> DataFrame:
    """``table`` with ``name``: the place of its ``by`` values among the sorted distinct ones, from ``start``."""
    spark = table.sparkSession
    names = surrogate_keys(table.select(*by).distinct(), by, "name", start=start, dtype="bigint")
    # Written, so that a value that very many rows share can be split in the join.
    return table.join(materialize(spark, names, new_work_dir(spark, "names")), by)


def name_texts(docs: DataFrame, text: Column, carried: dict[str, Column], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``row`` (a number for the row), ``name`` (its text's identity) and ``carried``.

    ``carried`` maps output names to expressions over ``docs``.  A null text counts as empty.
    """
    spark = docs.sparkSession
    data = F.coalesce(text, F.lit("")).cast("binary")
    seed = 0
    while True:
        clash = (
            docs.select(F.explode(let(data, lambda d: _blocks(d, block_bytes))).alias("block"))
            .groupBy(_sort_key(F.col("block"), seed).alias("k"))
            .agg((F.min("block") != F.max("block")).alias("clash"))
            .where("clash")
        )
        if not clash.count():
            break
        seed += 1
    keys = let(data, lambda d: F.transform(_blocks(d, block_bytes), lambda b: _sort_key(b, seed)))
    rows = materialize(
        spark,
        docs.select(F.monotonically_increasing_id().alias("row"), keys.alias("keys"), *[c.alias(n) for n, c in carried.items()]),
        new_work_dir(spark, "texts"),
    )
    left = F.size("keys").alias("left")  # names that still make up the text
    blocks = rows.select("row", left, F.posexplode("keys").alias("place", "k")).select("row", "left", "place", "k.a", "k.b")
    named, whole = _named(blocks, ["a", "b"], 1), []
    while True:
        level = materialize(spark, named.select("row", "left", "place", "name"), new_work_dir(spark, "level"))
        whole.append(level.where("left = 1").select("row", "name"))
        top = level.agg(F.max("name").alias("name"), F.max("left").alias("left")).first()
        if (top.left or 1) == 1:
            break
        half = F.ceil(F.col("left") / 2).cast("int").alias("left")
        pairs = level.where("left > 1").groupBy("row", half, F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(0)).alias("b"),
        )
        # Numbers go on from one level to the next, so a name never means two different texts.
        named = _named(pairs, ["a", "b"], top.name + 1)
    return rows.drop("keys").join(reduce(DataFrame.union, whole), "row")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, equal when identical after lower-casing A-Z only; null counts as empty.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  Where several rows
    share the largest id, exactly one of them is kept.  A null id counts as
    the smallest.
    """
    spark = docs.sparkSession
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    named = materialize(
        spark,
        name_texts(docs, text, {"doc_id": F.col(id_col), "text_sha256": F.sha2(text, 256)}),
        new_work_dir(spark, "named"),
    )
    groups = named.groupBy("name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    groups = materialize(spark, groups, new_work_dir(spark, "groups"))
    return named.join(groups, "name").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256",
    )
