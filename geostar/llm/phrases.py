"""Phrase mining: word sequences that occur together more often than their parts would suggest.

Counting follows the stripes pattern.  A prefix holds a counter of the words
that come next: the empty prefix of a language counts its words, a word counts
its followers, and so on.  Each task counts its own texts and sends the entries
of its stripes to the buckets that add them up, entry by entry.  An entry's
bucket depends on the whole phrase, so the stripe of a very common prefix is
spread over all of them.  From the merged stripes come a phrase's extensions,
the totals of its parts, and the longer phrases that make it redundant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geostar.llm.batches import lists_of, split_terms, stretches
from geostar.llm.shingles import mix, word_hashes

#: A phrase ends at these characters; within a piece, words are separated by spaces and tabs.
PIECE_END = r"[.,;:!?\x0A-\x0D]+"
#: Bytes of text counted at once in a task.
STRETCH = 4 << 20


def _write(batch: pa.RecordBatch) -> bytes:
    """Compressed, as most of a corpus' phrases occur once and all of them are sent."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _stripes(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases of up to ``longest`` words, one row for each bucket.

    In its ``stripes``, column ``at0`` names a phrase's language and ``at1`` and so on its words, as
    places in ``words``; -1 stands after its last word.  The phrase without
    words has the number of all words.
    """
    for stretch in stretches(batches, STRETCH):
        text = pc.replace_substring_regex(pc.ascii_lower(stretch["text"].combine_chunks().cast(pa.large_string())), PIECE_END, " . ")
        stop, space = (pa.scalar(x, pa.large_string()) for x in ". ")
        words, row = split_terms(pc.binary_join_element_wise(text, stop, space), r"[ \t]+")
        words = words.dictionary_encode()
        langs = stretch["lang"].combine_chunks().dictionary_encode()
        names = pa.concat_arrays([words.dictionary, langs.dictionary.cast(pa.large_string())])
        word, many = words.indices.to_numpy(), len(names)
        lang = langs.indices.to_numpy()[row] + np.int32(len(words.dictionary))
        end = word == words.dictionary.index(stop).as_py()
        hashes = np.concatenate([word_hashes(" ".join(words.dictionary.to_pylist())), np.arange(len(langs.dictionary), dtype=np.uint64)])

        start, prefix = np.flatnonzero(~end), np.zeros(int((~end).sum()), np.int64)
        phrases, route = np.empty((1, 0), np.int32), np.zeros(1, np.uint64)
        parts = []
        for place in range(longest + 1):
            if place:
                inside = ~end[start + place - 1]
                start, prefix = start[inside], prefix[inside]
            entry, prefix, count = np.unique(prefix * many + (word[start + place - 1] if place else lang[start]), return_inverse=True, return_counts=True)
            before, last = np.divmod(entry, many)
            phrases = np.column_stack([phrases[before], last.astype(np.int32)])
            route = mix(route[before] * np.uint64(31) + (hashes[last] if place else np.uint64(1)))
            parts.append((np.pad(phrases, ((0, 0), (0, longest - place)), constant_values=-1), route, count))
        phrases, route, count = (np.concatenate(x) for x in zip(*parts))

        bucket = (route % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for i in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[i] : edges[i + 1]]
            used, code = np.unique(phrases[own], return_inverse=True)
            absent = int(used[0] < 0)
            code = code.reshape(-1, longest + 1) - absent
            columns = {"words": lists_of(names.take(pa.array(used[absent:])).cast(pa.string()), [len(used) - absent], pa.string())}
            columns["count"] = lists_of(count[own], [len(own)], pa.int64())
            columns |= {f"at{k}": lists_of(code[:, k], [len(own)], pa.int32()) for k in range(longest + 1)}
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([i]), "stripes": pa.array([_write(pa.RecordBatch.from_pydict(columns))])})


def _merged(rows: pa.Table, longest: int, least: int) -> pa.Table:
    """The phrases of a bucket that occur ``least`` times or more, and the number of words of each language."""
    rows = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in rows["stripes"])
    words = rows["words"].combine_chunks()
    names = words.flatten().dictionary_encode()
    count = rows["count"].combine_chunks()
    own = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
    own = np.repeat(own, pc.list_value_length(count).to_numpy())
    codes, phrase = [], np.zeros(len(own), np.int64)
    for k in range(longest + 1):
        at = rows[f"at{k}"].combine_chunks().flatten().to_numpy()
        code = np.where(at < 0, -1, names.indices.to_numpy()[own + np.maximum(at, 0)])
        codes.append(code)
        _, first, phrase = np.unique(phrase * (len(names.dictionary) + 1) + code + 1, return_index=True, return_inverse=True)
    total = np.zeros(len(first), np.int64)
    np.add.at(total, phrase, count.flatten().to_numpy())
    kept = (total >= least) | (codes[1][first] < 0)
    lang, *parts = (code[first[kept]] for code in codes)
    named = [names.dictionary.take(pa.array(part, mask=part < 0)) for part in parts]
    phrase = pc.ascii_rtrim(pc.binary_join_element_wise(*named, " ", null_handling="replace"), " ")
    size = sum((part >= 0).astype(np.int32) for part in parts)
    return pa.table({"lang": names.dictionary.take(pa.array(lang)), "phrase": phrase, "words": size, "n": total[kept]})


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Columns ``lang``, ``phrase`` (words joined by a space), ``words`` and ``n``;
    the phrase without words has the number of all words.  A-Z count as a-z.
    A null text is empty; a null language is ``und``.
    """
    # A bucket is merged in memory, so each is half of what a task reads at a time.
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    stripes = rows.mapInArrow(partial(_stripes, longest=longest, buckets=buckets), "bucket bigint, stripes binary")
    return stripes.groupBy("bucket").applyInArrow(lambda rows: _merged(rows, longest, least), "lang string, phrase string, words int, n bigint")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def rank_phrases(counts: DataFrame, best: int = 2000, percent: int = 50) -> DataFrame:
    """The ``best`` phrases of two words or more for each language, after :func:`count_phrases`; write ``counts`` down first.

    Cut in two, a phrase with ``a`` occurrences has parts with ``l`` and ``r``; its
    score is ``1000000 * a * a / (l * r)``, rounded down, at the cut where
    that is lowest.  A phrase is left out if a longer one with it has
    ``percent`` of its occurrences or more.
    """
    found = counts.where("words > 1").withColumnRenamed("n", "a")
    sizes = F.explode(F.expr("sequence(2, words - 1)"))
    inner = found.where("words > 2").select("*", sizes.alias("size")).select("*", F.explode(F.expr("sequence(1, words - size + 1)")).alias("first"))
    inside = inner.select("lang", _part(F.col("first"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(inside, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * percent))

    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("k")), "right": _part(F.col("k") + 1, F.col("words"))})
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * 1000000, exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    all_words = counts.where("words = 0").select("lang", "n")
    return ranked.join(all_words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
