"""Find and cut benchmark passages in training text with an FM-index per shard.

Each task indexes its documents shard by shard (some MB of whole texts) and
searches all phrases of the benchmark backwards in every index at once. Nothing
is shuffled: a document's occurrences are found where the document is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.flat import LOWER, WORD, hashes, lists, owners, pieces, spans, texts
from semtab.llm.fmindex import FMIndex
from semtab.session import read_table

#: Text of benchmark items that one search takes along, in bytes; more items mean more searches.
BLOCK = 16 << 20
#: Text that one index covers, in bytes.
SHARD = 3 << 20


class Phrases:
    """All runs of ``width`` words of the items, and whole items of fewer words."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.items = np.array([i for i, _ in items], object)
        data, at = texts(pa.array([t for _, t in items], pa.string()))
        lower = LOWER[data]
        start, end = spans(WORD[lower], at)
        item = owners(start, at)
        self.vocabulary, word = np.unique(hashes(lower, start, end), return_inverse=True)
        word = np.r_[word + 1, np.zeros(width, np.int64)]
        if not len(self.vocabulary):  # no item has words: an entry that no word matches keeps look-ups simple
            self.vocabulary = np.zeros(1, np.uint64)
        count = np.bincount(item, minlength=len(items))
        first = np.flatnonzero(np.arange(len(item)) <= (np.cumsum(count) - np.minimum(count, width))[item]) if len(item) else item
        self.length = np.minimum(count[item[first]], width)
        table = word[first[:, None] + np.arange(width)]
        table[np.arange(width) >= self.length[:, None]] = 0
        # Phrases that occur in several items are searched once.
        self.phrases, self.which = np.unique(table, axis=0, return_inverse=True)
        self.which, self.item = self.which.ravel(), item[first]
        self.length = np.count_nonzero(self.phrases, axis=1)


def _search(shard: np.ndarray, known: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every occurrence in the shard's words, and the phrase found."""
    index = FMIndex(shard, len(known.vocabulary))
    low, high = index.search(known.phrases, known.length)
    many = high - low
    phrase = np.repeat(np.arange(len(low)), many)
    rows = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
    return index.locate(rows), known.length[phrase], phrase


def _mark(batch: pa.RecordBatch, text: str, known: Phrases, cut: bool) -> pa.RecordBatch:
    data, at = texts(batch.column(text))
    lower = LOWER[data]
    start, end = spans(WORD[lower], at)
    doc = owners(start, at)
    hit = np.zeros(len(start) + 1, np.int64)
    # Spans found with earlier items stay hit.
    old, of = batch.column("spans").flatten(), np.repeat(np.arange(len(batch)), batch.column("spans").value_lengths().to_numpy())
    if len(old):
        hit += np.bincount(np.searchsorted(start, at[of] + old.field("start").to_numpy()), minlength=len(hit))
        hit -= np.bincount(np.searchsorted(start, at[of] + old.field("end").to_numpy()), minlength=len(hit))
    word = hashes(lower, start, end)
    place = np.minimum(np.searchsorted(known.vocabulary, word), len(known.vocabulary) - 1)
    number = np.where(known.vocabulary[place] == word, place + 1, 0)
    # One separator after each document.
    shard = np.zeros(len(number) + len(batch), np.int64)
    shard[np.arange(len(number)) + doc] = number
    where, length, phrase = _search(shard, known)
    gaps = np.flatnonzero(np.bincount(np.arange(len(number)) + doc, minlength=len(shard)) == 0)
    where -= np.searchsorted(gaps, where)
    hit += np.bincount(where, minlength=len(hit))
    hit -= np.bincount(where + length, minlength=len(hit))
    hit = np.cumsum(hit)[:-1] > 0

    # Which items: every item with a phrase that occurs, once per document.
    pairs = np.unique(np.stack([doc[where], phrase]), axis=1)
    by = np.argsort(known.which, kind="stable")
    many = np.bincount(known.which, minlength=len(known.phrases))
    begin = np.cumsum(many) - many
    each = many[pairs[1]]
    entry = by[np.repeat(begin[pairs[1]] - (np.cumsum(each) - each), each) + np.arange(each.sum())]
    found = np.unique(np.stack([np.repeat(pairs[0], each), known.item[entry]]), axis=1)
    items = [list(x) if x else [] for x in batch.column("items").to_pylist()]
    for d, i in found.T:
        items[d].append(known.items[i])

    edge = np.diff(np.r_[0, (hit * (doc + 1)), 0] if len(hit) else np.zeros(1, np.int64))
    value = np.r_[0, hit * (doc + 1), 0]
    first = np.flatnonzero((edge != 0) & (value[1:] > 0))
    last = np.flatnonzero((edge != 0) & (value[:-1] > 0)) - 1
    base = at[doc[first]]
    merged = pa.StructArray.from_arrays([pa.array(start[first] - base, pa.int32()), pa.array(end[last] - base, pa.int32())], ["start", "end"])
    new = {"n_words": pa.array(np.bincount(doc, minlength=len(batch)), pa.int64()),
           "n_hit": pa.array(np.bincount(doc[hit], minlength=len(batch)), pa.int64()),
           "items": pa.array(items, pa.list_(pa.string())),
           "spans": lists(np.bincount(doc[first], minlength=len(batch)), merged)}
    if cut and len(first):
        keep = np.ones(len(data) + 1, np.int64)
        keep[0] = 0
        keep = np.zeros(len(data) + 1, np.int64)
        keep[start[first]] += 1
        np.subtract.at(keep, end[last], 1)
        keep = np.cumsum(keep)[:-1] == 0
        sizes = np.concatenate([[0], np.cumsum(keep)])[at]
        left = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[keep]))
        new[text] = pa.compute.if_else(batch.column(text).is_valid(), left.cast(pa.string()), None)
    return pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, cut: bool = False,
                  text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans`` of the benchmark passages in ``text``.

    A passage is any run of ``width`` words of an item, or a whole item of fewer
    words; words are runs of letters and digits, with A-Z lower-cased. ``spans``
    are byte ranges from the first to the last word of touching occurrences, and
    ``items`` the ids (as text, unordered) of all items with a passage. With
    ``cut``, the spans are removed from ``text`` itself.

    Null or empty texts have no words, items without words match nothing, and
    columns already named like the new ones are replaced. The items are read in
    blocks of bounded size, each one searched over all documents.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK + 1
    marked = (docs.drop("n_words", "n_hit", "items", "spans")
              .withColumns({"n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"), "items": F.lit(None).cast("array<string>"),
                            "spans": F.array().cast("array<struct<start:int,end:int>>")}))
    schema = marked.withColumn("spans", F.when(F.lit(True), F.col("spans"))).schema
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) if blocks > 1 else items
        known = Phrases([(r["item"], r["text"]) for r in part.collect()], width)
        shared = docs.sparkSession.sparkContext.broadcast(known)  # at most about BLOCK bytes of text

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, text, SHARD):
                yield _mark(batch, text, shared.value, cut and last)

        marked = marked.mapInArrow(run, schema)
    return marked


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, those inside benchmark passages, and the items they come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark")).drop("text")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
