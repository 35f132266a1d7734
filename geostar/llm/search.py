"""Ranked search for terms over an index of compressed posting lists.

The index is made of shards: neighbouring documents that fit a task's memory.
In a shard, a term's list holds the documents with the term, in blocks of
``BLOCK``.  Each block tells its last document and the most that one of its
documents can score, so a search can reject documents without unpacking the
block (Block-Max MaxScore).  The best documents of all shards are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geostar.llm.batches import lists_of, split_terms, stretches
from geostar.llm.text import ascii_lower

#: A term is a run of ASCII letters, digits and any characters beyond ASCII; A-Z count as a-z.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK = 128
#: Bytes of text in a shard.
SHARD = 8 << 20
#: Different terms of the queries that are searched for in one pass over the index.
PASS_TERMS = 50_000


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits a byte, the low ones first, the top bit set in a number's last byte; and where each number ends."""
    size = np.ones(len(numbers), np.int64)
    rest = numbers >> 7
    while rest.any():
        size += rest > 0
        rest = rest >> 7
    ends = np.cumsum(size)
    packed = np.empty(int(size.sum()), np.uint8)
    for k in range(int(size.max(initial=0))):
        more = size > k
        packed[(ends - size)[more] + k] = numbers[more] >> 7 * k & 127
    packed[ends - 1] |= 128
    return packed, ends


def unpack(packed: np.ndarray) -> np.ndarray:
    """The numbers of :func:`pack`."""
    last = np.flatnonzero(packed & 128)
    size = np.diff(last, prepend=-1)
    first = last - size + 1
    place = np.arange(len(packed)) - np.repeat(first, size)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, first)


def _impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    return 10**9 * times // (1000 * times + 12 * norm)


def _index(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """Each shard's posting lists, one row a term, and a row with its documents, which has the empty term."""
    first = TaskContext.get().partitionId() << 32
    for number, shard in enumerate(stretches(batches, SHARD)):
        shard = shard.take(pc.sort_indices(shard["id"], null_placement="at_start")).combine_chunks()
        words, doc = split_terms(pc.ascii_lower(shard["text"].combine_chunks()), _BETWEEN)
        words = words.dictionary_encode()
        size = np.bincount(doc, minlength=len(shard))
        norm = 75 + 25 * size * documents // max(terms, 1)
        key, times = np.unique(words.indices.to_numpy().astype(np.int64) * len(shard) + doc, return_counts=True)
        word, doc = np.divmod(key, len(shard))

        start = np.flatnonzero(np.diff(word, prepend=-1))
        end = np.append(start[1:], len(word)).astype(np.int64) if len(start) else start
        blocks = -(-(end - start) // BLOCK)
        until = np.cumsum(blocks)
        block = np.repeat(start - (until - blocks) * BLOCK, blocks) + np.arange(blocks.sum()) * BLOCK
        gap = np.diff(doc, prepend=0)
        gap[block] = doc[block]
        data, ends = pack(np.stack([gap, times], 1).ravel())
        block_end = np.minimum(block + BLOCK, np.repeat(end, blocks))
        byte_end = ends[2 * block_end - 1]
        before = np.append([0], byte_end[until - 1])
        most = np.maximum.reduceat(_impact(times, norm[doc]), block) if len(block) else block
        lists = {
            "term": words.dictionary.take(pa.array(word[start])).cast(pa.string()),
            "documents": pa.array(end - start),
            "lasts": lists_of(doc[block_end - 1], until, pa.int32()),
            "most": lists_of(most, until, pa.int64()),
            "ends": lists_of(byte_end - np.repeat(before[:-1], blocks), until, pa.int32()),
            "data": pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(before.astype(np.int32)), pa.py_buffer(data)]),
        }
        own = {
            "term": pa.array([""]),
            "documents": pa.array([np.count_nonzero(size)]),
            "ids": lists_of(shard["id"].combine_chunks(), [len(shard)], shard["id"].type),
            "norms": lists_of(norm, [len(shard)], pa.int64()),
        }
        kinds = {k: v.type for k, v in (lists | own).items()}
        for columns in (lists, own):
            many = len(columns["term"])
            columns = [columns[k] if k in columns else pa.nulls(many, kind) for k, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(many, first + number)), *columns], ["shard", *kinds])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of whole texts; write it down before searching it.

    A document without terms, or without a text, is never found.  Ids may
    repeat or be null: each row counts as a document.  Scores weigh a
    document's length against the mean of those that have terms.
    """
    count = F.coalesce(F.regexp_count(F.col(text_col), F.lit(TERM)), F.lit(0))
    size = docs.select(count.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_index, documents=size[0], terms=size[1]),
        "shard bigint, term string, documents bigint, lasts array<int>, most array<bigint>, ends array<int>, data binary, "
        f"ids array<{kind}>, norms array<bigint>",
    )


class _List:
    """A term's posting list in one shard, unpacked as far as asked for."""

    def __init__(self, row: dict):
        self.lasts, self.most, self.ends = (row[k].values.to_numpy() for k in ("lasts", "most", "ends"))
        self.data, self.size = np.frombuffer(row["data"].as_buffer(), np.uint8), row["documents"].as_py()

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks, or in all, and how often each holds the term."""
        if blocks is None or len(blocks) == len(self.ends):
            blocks, data = np.arange(len(self.ends)), self.data
        else:
            data = np.concatenate([self.data[self.ends[b - 1] if b else 0 : self.ends[b]] for b in blocks.tolist()])
        gap, times = unpack(data).reshape(-1, 2).T
        first = np.arange(len(blocks)) * BLOCK
        total = np.cumsum(gap)
        return total - np.repeat(total[first] - gap[first], np.diff(first, append=len(gap))), times


def _best(found: list[tuple[int, _List]], norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a shard, given the weight and the list of each term; equal scores by place."""
    found = sorted(found, key=lambda x: x[0] * int(x[1].most.max()))
    bound = np.cumsum([0, *(w * int(x.most.max()) for w, x in found)])
    scores = np.zeros(len(norms), np.int64)
    kth = lambda some: int(np.partition(some, -k)[-k]) if len(some) >= k else 0
    # A document that only stands in lists whose bounds together stay below the k-th best needs no look.
    least, left = 0, len(found)
    while left and bound[left] >= least:
        left -= 1
        weight, postings = found[left]
        docs, times = postings.read()
        scores[docs] += weight * _impact(times, norms[docs])
        least = kth(scores)
    docs = np.flatnonzero(scores)
    for i in range(left - 1, -1, -1):
        weight, postings = found[i]
        docs = docs[scores[docs] + bound[i + 1] >= least]
        block = np.searchsorted(postings.lasts, docs)
        most = np.append(postings.most, 0)[block] * weight
        stay = scores[docs] + most + bound[i] >= least
        docs, block = docs[stay], block[stay]
        wanted = np.unique(block[block < len(postings.lasts)])
        if len(wanted):
            there, times = postings.read(wanted)
            at = np.minimum(np.searchsorted(there, docs), len(there) - 1)
            hit = there[at] == docs
            scores[docs[hit]] += weight * _impact(times[at[hit]], norms[docs[hit]])
            least = max(least, kth(scores[docs]))
    best = docs[np.lexsort((docs, -scores[docs]))][:k]
    return best, scores[best]


def _search_shard(rows: pa.Table, queries: dict[int, dict[str, int]], k: int) -> pa.Table:
    lists, ids, norms = {}, None, None
    for i, term in enumerate(rows["term"].to_pylist()):
        if term:
            lists[term] = _List({c: rows[c][i] for c in ("lasts", "most", "ends", "data", "documents")})
        else:
            ids, norms = rows["ids"][i].values, rows["norms"][i].values.to_numpy()
    number, docs, scores = [], [], []
    for query, weights in queries.items():
        best, score = _best([(w, lists[t]) for t, w in weights.items() if w and t in lists], norms, k)
        number.append(np.full(len(best), query))
        docs.append(best)
        scores.append(score)
    join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    return pa.table({"query": join(number), "id": ids.take(pa.array(join(docs))), "score": join(scores)})


def _weights(index: DataFrame, wanted: DataFrame, documents: int) -> dict[str, int]:
    held = index.select("term", "documents").join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("documents").alias("n"))
    return {r.term: math.floor(1000 * math.log((2 * documents + 2) / (2 * r.n + 1))) for r in held.collect() if r.term}


def search(index: DataFrame, queries: DataFrame, k: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``queries``: ``<id_col>``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, and counts as often as the
    query repeats it.  Equal scores rank by ascending document id.  A query
    without a term that some document holds has no rows.  The queries are read
    in blocks of up to ``PASS_TERMS`` different terms, and each block is one
    pass over the lists of its terms.
    """
    spark = index.sparkSession
    id_kind, kind = index.schema["ids"].dataType.elementType.simpleString(), queries.schema[id_col].dataType.simpleString()
    documents = index.where("term = ''").agg(F.sum("documents")).first()[0] or 0
    window = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
    passes = []

    def search_for(block: list[tuple]) -> None:
        terms = {""}.union(*(x[1] for x in block))
        wanted = spark.createDataFrame([(t,) for t in terms], "term string")
        weight = _weights(index, wanted, documents)
        weighed = {i: {t: weight[t] * n for t, n in x[1].items() if t in weight} for i, x in enumerate(block)}
        lists = index.join(F.broadcast(wanted), "term", "left_semi")
        found = lists.groupBy("shard").applyInArrow(lambda rows: _search_shard(rows, weighed, k), f"query bigint, id {id_kind}, score bigint")
        best = found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, x[0]) for i, x in enumerate(block)], f"query bigint, name {kind}")
        passes.append(best.join(F.broadcast(names), "query").select(F.col("name").alias(id_col), "rank", F.col("id").alias("doc_id"), "score"))

    block, held = [], set()
    terms = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(TERM), F.lit(0))
    for name, words in queries.select(id_col, terms).toLocalIterator():
        block.append((name, Counter(words or [])))
        held.update(words or [])
        if len(held) >= PASS_TERMS:
            search_for(block)
            block, held = [], set()
    if block or not passes:
        search_for(block)
    return reduce(DataFrame.union, passes)
