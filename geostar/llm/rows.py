"""Carrying whole rows through a job, so that its own columns can't clash with theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(docs: DataFrame, **own: Column) -> DataFrame:
    """Each row as one column ``doc``, beside some columns of the job's own."""
    return docs.select(F.struct("*").alias("doc"), *[value.alias(name) for name, value in own.items()])


def unpack(packed: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The rows again, with new values for some of their columns."""
    return packed.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in columns])
