"""From raw documents to token ids: the preparation of a training corpus in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the one before it
kept.  Between stages the documents are written as Parquet, so a lost executor
repeats only the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geostar.llm import language, pieces
from geostar.llm.line_dedup import drop_repeated_lines
from geostar.llm.mixing import mix_copies, source_targets, take_copies
from geostar.llm.near_dedup import near_groups
from geostar.llm.rows import pack, unpack
from geostar.llm.text import word_count
from geostar.sources.tables import materialize, new_work_dir, scan_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter, and fills in missing languages.

    Languages are learned from the documents that name theirs.  If none can be
    learned, missing languages stay null.
    """
    model = language.train(docs)
    if not model.family.names:
        return docs.where(language.has_letter(F.col("text")))
    known = pack(docs, found=language.predict(F.col("text"), model)["lang"]).where(F.col("found") != language.UNKNOWN)
    return unpack(known, docs.columns, lang=F.coalesce("doc.lang", "found"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of passages of 50 words or more; documents with nothing else go."""
    cleaned = drop_repeated_lines(docs)
    left = cleaned.where(F.col("text").rlike(r"\S") | F.col("text").isNull() | (F.col("n_chars") == 0))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest id, or with none if no other is left.

    Rows equal in id and text are one document and leave one row.  Rows that
    share only their id, or have none, are documents of their own.
    """
    single = docs.groupBy("doc_id", F.xxhash64("text").alias("hash")).agg(F.min(F.struct("*")).alias("doc"))
    single = single.select("doc", F.monotonically_increasing_id().alias("row"))
    single = materialize(spark, single, new_work_dir(spark, "single"))
    groups = near_groups(single.select("row", "doc.text"), id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    ids = single.select("row", F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row").alias("order"))
    kept = groups.join(ids.hint("merge"), "row").groupBy("component_id").agg(F.min("order")["row"].alias("row"))
    return unpack(single.join(kept.hint("merge"), "row", "left_semi"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources, up to twice, so that the largest source weighs less.

    Sources weigh as their size to the power 0.7.  The largest is taken once
    in full, so no document is lost.  Each row counts as a document, whatever
    its id.
    """
    text_hash = F.xxhash64("text")
    sizes = docs.select("doc_id", text_hash.alias("hash"), "source", word_count(F.col("text")).alias("size"))
    sizes = materialize(spark, sizes, new_work_dir(spark, "sizes"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    largest = sources.agg(F.max("source_size")).first()[0] or 0
    weighed = sources.withColumn("weight", F.pow(F.col("source_size"), 0.7))
    total = weighed.agg(F.sum(F.least(2 * F.col("source_size"), F.col("weight") * largest**0.3))).first()[0] or 0
    targets = source_targets(weighed, total).withColumn("target", F.greatest("target", "source_size"))
    copies = mix_copies(sizes, targets, more_keys=["hash"])
    return take_copies(docs, copies, doc_id=F.col("doc_id"), source=F.col("source"), hash=text_hash)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces each text by its piece ids, after the vocabulary in ``TOKENIZER_DIR``."""
    known = pieces.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", pieces.encode(F.col("text"), known).alias("ids"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("piece ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
