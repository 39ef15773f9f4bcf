"""Ranked word search: the best documents for each of many queries, exactly.

The index holds documents in shards and, for every term of a shard, the list of
documents with it. A query is answered shard by shard. Its short lists are summed
term at a time into one list of partial scores. That list then joins the long ones
as one more bounded iterator: documents are visited in stretches, and a stretch is
skipped when the best scores that its lists could give together don't reach the
``top`` best found so far. Each shard passes on its best documents only.

Scores are integers, so they don't depend on the order of summing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from semtab.llm.flat import LOWER, WORD, hashes, lists, owners, pieces, spans, texts
from semtab.llm.stored import stored
from semtab.session import materialize, read_table

#: A shard is closed at so many bytes of text or documents.
SHARD_BYTES, SHARD_DOCS = 1 << 25, 1 << 16
#: Documents in a stretch that is visited or skipped as one, and the share of a shard's documents below which a list is short.
STRETCH, SHORT = 512, 1 / 32
#: Queries that are sent to all tasks at once; more are answered block by block.
BLOCK_QUERIES = 20_000
#: Weight of a document's length in its score, in hundredths.
_LENGTH = 75


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different terms of each text: their hashes, texts and counts, by term and then text; and terms with repeats by text."""
    data, at = texts(column)
    data = LOWER[data]
    start, end = spans(WORD[data], at)
    term, doc = hashes(data, start, end), owners(start, at)
    order = np.argsort(term, kind="stable")
    term, by = term[order], doc[order]
    first = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (by[1:] != by[:-1])]) if len(term) else np.empty(0, np.int64)
    return term[first], by[first], np.diff(np.r_[first, len(term)]), np.bincount(doc, minlength=len(column))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the index: a shard's documents in id order as one row, then a row for each of its terms."""
    held, ids, size, done = [], [], 0, 0

    def shard() -> Iterator[pa.RecordBatch]:
        number = (TaskContext.get().partitionId() << 32) + done
        names = pa.concat_arrays(ids)
        in_order = pc.sort_indices(names, null_placement="at_start")
        place = np.empty(len(names), np.int64)
        place[in_order.to_numpy()] = np.arange(len(names))
        base = np.cumsum([0, *[len(i) for i in ids]])
        term, doc, count = (np.concatenate(x) for x in zip(*[(t, place[d + b], c) for (t, d, c, _), b in zip(held, base[:-1], strict=True)], strict=True))
        length = np.concatenate([n for *_, n in held])[in_order.to_numpy()]
        order = np.lexsort((doc, term))
        term, doc, count = term[order], doc[order], count[order]
        first = np.flatnonzero(np.r_[True, term[1:] != term[:-1]]) if len(term) else np.empty(0, np.int64)
        gap = np.diff(doc, prepend=0)
        gap[first] = doc[first]
        some, each = len(first), np.diff(np.r_[first, len(term)])
        none = pa.nulls(1, pa.list_(names.type))
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([None], pa.int64()), pa.array([None], pa.list_(pa.int32())),
            lists(np.array([len(names)]), pa.array(length, pa.int32())), lists(np.array([len(names)]), names.take(in_order))],
            ["shard", "term", "gaps", "counts", "ids"])
        for a in range(0, some, 4096):
            b = min(some, a + 4096)
            part = slice(first[a], first[b] if b < some else len(term))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(b - a, number)), pa.array(term[first[a:b]].view(np.int64)),
                lists(each[a:b], pa.array(gap[part], pa.int32())), lists(each[a:b], pa.array(count[part], pa.int32())),
                pa.concat_arrays([none] * (b - a))], ["shard", "term", "gaps", "counts", "ids"])

    for batch in pieces(batches, "text"):
        held.append(_terms(batch.column("text")))
        ids.append(batch.column("id"))
        size += batch.column("text").nbytes
        if size >= SHARD_BYTES or sum(map(len, ids)) >= SHARD_DOCS:
            yield from shard()
            held, ids, size, done = [], [], 0, done + 1
    if held:
        yield from shard()


def build_index(docs: DataFrame, text: str = "text", ident: str = "doc_id") -> DataFrame:
    """Index of all whole texts, stored in the shared folder.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased, kept as 64-bit hashes. A row with a null ``term`` lists a
    shard's documents (``ids``, ascending) and their numbers of terms (``counts``);
    every other row lists the documents with a term by the gaps between their
    places (``gaps``) and how often each has it (``counts``). Null and empty texts
    have no terms; repeated rows and null ids count as documents of their own.
    """
    rows = docs.select(F.col(f"`{ident}`").alias("id"), F.col(f"`{text}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return stored(rows.mapInArrow(_index, f"shard bigint, term bigint, gaps array<int>, counts array<int>, ids array<{kind}>"), "search-index")


def _questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        term, by, count, _ = _terms(batch.column("text"))
        order = np.argsort(by, kind="stable")
        each = np.bincount(by, minlength=len(batch))
        yield pa.RecordBatch.from_arrays([batch.column("item"), lists(each, pa.array(term[order].view(np.int64))),
                                          lists(each, pa.array(count[order], pa.int32()))], ["item", "terms", "repeats"])


class _Shard:
    """The lists of a shard that some query needs, with each posting's share of a score."""

    def __init__(self, rows: pa.Table, docs: int, terms: int):
        of_docs = pc.is_null(rows.column("term"))
        listed = rows.filter(of_docs)
        self.ids = listed.column("ids").combine_chunks().flatten()
        length = listed.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        self.size = len(length)
        self.stretches = -(-self.size // STRETCH)
        norm = 100 - _LENGTH + (_LENGTH * length * docs) // max(1, terms)
        rows = rows.filter(pc.invert(of_docs))
        gaps, counts = rows.column("gaps").combine_chunks(), rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        each = pc.list_value_length(gaps).to_numpy()
        self.start = np.r_[0, np.cumsum(each)].astype(np.int64)
        gaps = np.cumsum(gaps.flatten().to_numpy(), dtype=np.int64)
        self.doc = gaps - np.repeat(np.r_[0, gaps[self.start[1:-1] - 1]] if len(each) else np.empty(0, np.int64), each)
        self.share = (10 ** 9 * counts) // (1000 * counts + 8 * norm[self.doc])
        self.row = {t: i for i, t in enumerate(rows.column("term").to_pylist())}
        self.long = np.flatnonzero(each >= self.size * SHORT)
        self.long_row = np.full(len(each), -1)
        self.long_row[self.long] = np.arange(len(self.long))
        # For each long list: where its stretches begin, and the most that any document of a stretch gets from it.
        edges = np.arange(self.stretches + 1) * STRETCH
        self.cut, self.most = np.empty((len(self.long), len(edges)), np.int64), np.zeros((len(self.long), self.stretches), np.int64)
        for i, t in enumerate(self.long):
            a, b = self.start[t], self.start[t + 1]
            self.cut[i] = a + np.searchsorted(self.doc[a:b], edges)
            np.maximum.at(self.most[i], self.doc[a:b] // STRETCH, self.share[a:b])

    def best(self, terms: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the best documents: highest first, then by place."""
        is_long = self.long_row[terms] >= 0
        partial = np.zeros(self.size, np.int64)
        for t, w in zip(terms[~is_long].tolist(), weights[~is_long].tolist(), strict=True):  # term at a time
            a, b = self.start[t], self.start[t + 1]
            partial[self.doc[a:b]] += w * self.share[a:b]
        lists_, weights = self.long_row[terms[is_long]], weights[is_long]
        edges = np.arange(self.stretches) * STRETCH
        bound = np.maximum.reduceat(partial, edges) + weights @ self.most[lists_] if len(lists_) else np.maximum.reduceat(partial, edges)
        # What the short lists give is a floor: a document's score can only grow from there.
        need = max(1, np.partition(partial, self.size - top)[self.size - top]) if self.size > top else 1
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for s in np.argsort(-bound, kind="stable").tolist():  # document at a time, the most promising stretch first
            if bound[s] < need:
                break
            low = s * STRETCH
            score = partial[low:low + STRETCH].copy()
            for i, w in zip(lists_.tolist(), weights.tolist(), strict=True):
                a, b = self.cut[i, s], self.cut[i, s + 1]
                score[self.doc[a:b] - low] += w * self.share[a:b]
            good = np.flatnonzero(score >= need)
            docs, scores = np.r_[docs, good + low], np.r_[scores, score[good]]
            if len(docs) > top:
                order = np.lexsort((docs, -scores))[:top]
                docs, scores = docs[order], scores[order]
                need = max(need, int(scores[-1]))
        order = np.lexsort((docs, -scores))[:top]
        return docs[order], scores[order]


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], docs: int, terms: int, top: int) -> Callable[[pa.Table], pa.Table]:
    """A function from the rows of a shard to its best documents for each query, given as terms and weights."""
    def search_shard(rows: pa.Table) -> pa.Table:
        shard = _Shard(rows, docs, terms)
        number, found, scores = [], [], []
        for q, (term, weight) in enumerate(queries):
            have = [(shard.row[t], w) for t, w in zip(term.tolist(), weight.tolist(), strict=True) if t in shard.row]
            if have:
                place, score = shard.best(*(np.array(x, np.int64) for x in zip(*have, strict=True)), top)
                number.append(np.full(len(place), q))
                found.append(place)
                scores.append(score)
        join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
        return pa.table({"query": pa.array(join(number), pa.int32()), "id": shard.ids.take(pa.array(join(found))), "score": pa.array(join(scores))})
    return search_shard


def search(index: DataFrame, queries: DataFrame, top: int = 10, text: str = "text", ident: str = "item_id") -> DataFrame:
    """The ``top`` best documents of each query: ``item``, ``rank`` from 1, ``id`` and ``score``.

    A term weighs 1000 ln((2 N + 2) / (2 df + 1)), rounded down, for each time that
    the query has it; N counts the documents with terms, df those with this one.
    In a document it counts more the more often it occurs and the shorter the
    document is. Documents that score 0 are left out; equal scores go by ascending
    id. Queries with equal or null ids are answered each for itself; a query
    without words has no rows.
    """
    spark = index.sparkSession
    sizes = index.where("term is null").select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    docs, terms = sizes[0], sizes[1] or 0
    asked = queries.select(F.col(f"`{ident}`").alias("item"), F.col(f"`{text}`").alias("text"))
    kind, id_kind = asked.schema["item"].dataType.simpleString(), index.schema["ids"].dataType.elementType.simpleString()
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    asked = materialize(asked.mapInArrow(_questions, f"item {kind}, terms array<bigint>, repeats array<int>")
                        .withColumn("block", F.floor(F.rand(7) * blocks)))
    found = []
    for block in range(blocks):
        mine = asked.where(F.col("block") == block)
        wanted = F.broadcast(mine.select(F.explode("terms").alias("term")).distinct())  # terms of one block of queries
        have = index.join(wanted, "term", "leftsemi")
        df = {r["term"]: r["df"] for r in have.groupBy("term").agg(F.sum(F.size("gaps")).alias("df")).collect()}
        weigh = {t: math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for t, n in df.items()}
        rows = mine.select("item", "terms", "repeats").collect()
        sent = []
        for r in rows:
            pairs = [(t, weigh[t] * n) for t, n in zip(r["terms"], r["repeats"], strict=True) if weigh.get(t, 0) > 0]
            sent.append((np.array([t for t, _ in pairs], np.int64), np.array([w for _, w in pairs], np.int64)))
        lists_ = have.unionByName(index.where("term is null"))
        best = lists_.groupBy("shard").applyInArrow(_searcher(sent, docs, terms, top), f"query int, id {id_kind}, score bigint")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        items = spark.createDataFrame([(q, r["item"]) for q, r in enumerate(rows)], f"query int, item {kind}")
        found.append(ranked.join(F.broadcast(items), "query").select("item", "rank", "id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaks that were reworded."""
    index = build_index(read_table(spark, folder, "documents"))
    found = search(index, read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
