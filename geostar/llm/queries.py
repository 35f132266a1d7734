"""Queries over a data folder: each reads its whole table and applies one operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geostar.llm import language, pieces, quality
from geostar.llm.exact_dedup import exact_groups
from geostar.llm.line_dedup import drop_repeated_lines
from geostar.llm.mixing import mix_copies, source_targets
from geostar.llm.near_dedup import near_groups
from geostar.llm.phrases import count_phrases, rank_phrases
from geostar.llm.search import build_index, search
from geostar.llm.sharding import interleave
from geostar.llm.text import word_count
from geostar.llm.token_counts import token_count
from geostar.llm.url_filter import Rule, url_verdict
from geostar.operators.keys import surrogate_keys
from geostar.sources.tables import materialize, new_work_dir, scan_table

URL_RULES = [
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
]
SHARDS = 16


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that decides about it, and allow or block."""
    pages = scan_table(spark, data_dir, "pages")
    return pages.select("page_id", url_verdict(F.col("url"), URL_RULES).alias("v")).select("page_id", "v.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one document of it that stays."""
    return exact_groups(scan_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, by shingles of three words and a similarity of 0.85 or more."""
    return near_groups(scan_table(spark, data_dir, "documents"), size=3, percent=85)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of one and a half times the corpus' words, sources weighing 3, 1 and 2 in turn."""
    docs = scan_table(spark, data_dir, "documents")
    sizes = materialize(
        spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), new_work_dir(spark, "sizes")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("last", F.col("source").isNull())
    turn = surrogate_keys(sources, ["last", "source"], "turn", start=0, dtype="bigint")
    weighed = turn.withColumn("weight", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("turn") % 3 + 1).cast("int")))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    mixed = mix_copies(sizes, source_targets(weighed, 1.5 * total))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards differ by one row at most and mix the sources alike."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scan_table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with later copies of passages of 50 words or more deleted."""
    return drop_repeated_lines(scan_table(spark, data_dir, "documents"))


def _held_out() -> Column:
    """A quarter of all documents, by a checksum of their id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language as learned from the labelled ones, and how sure that is."""
    docs = scan_table(spark, data_dir, "documents")
    found = language.predict(F.col("text"), language.train(docs.where(~_held_out())))
    return docs.select("doc_id", _held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    stats = materialize(
        spark,
        scan_table(spark, data_dir, "documents").select(
            "doc_id", _held_out().alias("held_out"), quality.document_statistics(F.col("text")).alias("stats")
        ),
        new_work_dir(spark, "stats"),
    )
    labels = scan_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    calibrate = F.crc32(F.col("doc_id").cast("string")) % 4 == 3
    labelled = stats.where(~F.col("held_out")).join(labels, "doc_id").withColumn("calibrate", calibrate)
    model = quality.train(materialize(spark, labelled, new_work_dir(spark, "labelled")))
    return stats.select("doc_id", "held_out", quality.score(F.col("stats"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def encoded_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back the text.

    ``model`` is a SentencePiece model file, by default the one in ``TOKENIZER_DIR``.
    """
    known = pieces.Pieces.load(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = scan_table(spark, data_dir, "documents")
    ids = docs.select("doc_id", "text", pieces.encode(F.col("text"), known).alias("ids"))
    same = pieces.decode(F.col("ids"), known).eqNullSafe(F.col("text"))
    return ids.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("exact"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item the 20 documents that rank highest for its terms."""
    index = materialize(spark, build_index(scan_table(spark, data_dir, "documents")), new_work_dir(spark, "index"))
    return search(index, scan_table(spark, data_dir, "benchmark"), k=20)


#: The same ranking by scoring every pair of item and document, for checks on small data.
DOCUMENTS_LIKE_BENCHMARK_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents
), tf AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL
), sizes AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY doc_id
), whole AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM sizes
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY term
), wanted AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), scored AS (
  SELECT item_id, doc_id, sum(floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
    * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
  FROM wanted JOIN df USING (term) JOIN tf USING (term) JOIN sizes USING (doc_id), whole GROUP BY ALL
), ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score FROM scored WHERE score > 0
)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 20
"""


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest phrases of two or three words for each language."""
    counts = count_phrases(scan_table(spark, data_dir, "documents"))
    return rank_phrases(materialize(spark, counts, new_work_dir(spark, "phrases")))


#: The same phrases by listing every occurrence, for checks on small data.
PHRASES_BY_LANGUAGE_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w FROM documents
), phrases AS (
  SELECT lang, m, array_to_string(w[i:i + m - 1], ' ') AS phrase
  FROM (SELECT lang, w, m, unnest(range(1, len(w) - m + 2)) AS i FROM pieces, (VALUES (1), (2), (3)) AS sizes(m))
), f AS (SELECT lang, m, phrase, count(*) AS a FROM phrases GROUP BY ALL
), found AS (SELECT *, string_split(phrase, ' ') AS w FROM f WHERE m > 1 AND a >= 10
), longer AS (
  SELECT lang, array_to_string(w[i:i + 1], ' ') AS phrase, max(a) AS longest FROM found, (VALUES (1), (2)) AS places(i) WHERE m = 3 GROUP BY ALL
), halves AS MATERIALIZED (
  SELECT lang, phrase, a, k, array_to_string(w[1:k], ' ') AS first, array_to_string(w[k + 1:], ' ') AS rest
  FROM (SELECT *, unnest(range(1, m)) AS k FROM found)
), cuts AS (
  SELECT c.lang, c.phrase, c.a, c.k, x.a AS l, y.a AS r, ((1000000 * c.a::HUGEINT * c.a) // (x.a::HUGEINT * y.a))::BIGINT AS score
  FROM halves AS c JOIN f AS x ON x.lang = c.lang AND x.phrase = c.first JOIN f AS y ON y.lang = c.lang AND y.phrase = c.rest
), best AS (
  SELECT lang, phrase, a, l, r, score FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), kept AS (SELECT best.* FROM best LEFT JOIN longer USING (lang, phrase) WHERE longest IS NULL OR 100 * longest < 50 * a
), n AS (SELECT lang, sum(a)::BIGINT AS n FROM f WHERE m = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN n USING (lang) QUALIFY rank <= 2000
"""


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is a JSON file of the tokenizers library, by default the one in ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = file.read()
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    docs = scan_table(spark, data_dir, "documents").select("doc_id", size.alias("n_bytes"), token_count(F.col("text"), known).alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > limit)
