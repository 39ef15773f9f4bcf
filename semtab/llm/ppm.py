"""Scoring texts by prediction by partial matching over bytes.

The model is a trie of byte contexts. A byte is predicted from the longest
context of ``ORDER`` bytes; where that context never saw the byte, the model
escapes to the next shorter one, leaves out the bytes already ruled out, and so
on down to a uniform guess. The escape probability comes from the number of
different bytes that a context has seen.

The trie never sits in one place. Blocks of documents count their runs of bytes
and their words; Spark sums the counts, works out the cost of every run next to
its sibling contexts, and sends each block the costs of its own runs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.flat import LOWER, SPACE, hashes, owners, pieces, spans, texts
from semtab.llm.lookup import Lookup
from semtab.llm.rowplace import file_key, row_in_file
from semtab.llm.stored import stored
from semtab.session import read_table

#: Bytes of context; a run is a context and the byte after it.
ORDER = 5
#: Rows of a file that are scored together.
BLOCK_ROWS = 4096
#: The symbol after the last byte of a text: a capital letter, as texts are lower-cased and hold none.
END = ord("E")
#: Counted keys that may wait before they are summed with the others of their block.
_LOOSE = 1 << 19
#: Runs that are priced together, as long as a context of three bytes has no more.
_HELD_RUNS = 1 << 17


def _runs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The run that ends at each byte, as an integer; before a text stand zero bytes."""
    run = np.zeros(len(data), np.uint64)
    for back in range(ORDER, -1, -1):
        run <<= np.uint64(8)
        run[back:] |= data[:len(data) - back]
    begin = at[:-1][at[:-1] < at[1:]]
    size = np.diff(at)[at[:-1] < at[1:]]
    for k in range(ORDER):  # the first bytes of a text don't look into the text before
        run[begin[size > k] + k] &= np.uint64((1 << 8 * (k + 1)) - 1)
    return run


def _ended(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts with the end symbol after each."""
    return np.insert(data, at[1:], END), at + np.arange(len(at))


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end = spans(~SPACE[data], at)
    return hashes(data, start, end), owners(start, at)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[start], np.add.reduceat(counts, start) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and words of each block with their number in training texts (0: only in others)."""
    kept: dict[bool, list] = {True: [], False: []}
    block = None

    def flush() -> pa.RecordBatch:
        done = [(word, *_summed(*(np.concatenate(x) for x in zip(*kept[word], strict=True)))) for word in (True, False) if kept[word]]
        for held in kept.values():
            held.clear()
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(sum(len(k) for _, k, _ in done), block)), pa.array(np.concatenate([np.full(len(k), w) for w, k, _ in done])),
            pa.array(np.concatenate([k for _, k, _ in done]).view(np.int64)), pa.array(np.concatenate([c for *_, c in done]))],
            ["block", "word", "key", "n"])

    for batch in pieces(batches, "text"):
        blocks = batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if block is not None and blocks[low] != block:
                yield flush()
            part, block = batch.slice(low, high - low), blocks[low]
            data, at = texts(part.column("text"))
            data = LOWER[data]
            train = part.column("train").to_numpy(zero_copy_only=False).astype(np.int64)
            word, doc = _words(data, at)
            kept[True].append(_summed(word, train[doc]))
            data, at = _ended(data, at)
            kept[False].append(_summed(_runs(data, at), np.repeat(train, np.diff(at))))
            for held in kept.values():  # a block holds its different keys and no more than as many again
                if sum(len(k) for k, _ in held[1:]) > max(_LOOSE, len(held[0][0])):
                    held[:] = [_summed(*(np.concatenate(x) for x in zip(*held, strict=True)))]
    if block is not None:
        yield flush()


def _sums(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Different keys, the place of every key among them, and sums of the values by key."""
    some, place = np.unique(keys, return_inverse=True)
    return some, place, [np.bincount(place, v, len(some)) for v in values]


class Short:
    """Counts after contexts of up to two bytes, from those of all runs of three bytes in training texts.

    There are at most 2**24 such runs, whatever the size of the corpus.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.counts = runs[order], counts[order].astype(float)
        context, pair = self.runs >> 8, self.runs & 0xFFFF
        self.pairs = np.bincount(pair, self.counts, 1 << 16).reshape(256, 256)
        self.singles = self.pairs.sum(axis=0)
        self.total, self.kinds = np.bincount(context, self.counts, 1 << 16), np.bincount(context, minlength=1 << 16)
        #: What is ruled out after one byte or none: the bytes seen after the next longer context.
        self.gone_one = np.bincount(context, self.pairs.ravel()[pair], 1 << 16)
        self.gone_none = (self.pairs > 0) @ self.singles

    def triples(self, run: np.ndarray) -> np.ndarray:
        """Occurrences of the last three bytes of each run."""
        if not len(self.runs):
            return np.zeros(len(run))
        code = (run & np.uint64(0xFFFFFF)).astype(np.int64)
        place = np.minimum(np.searchsorted(self.runs, code), len(self.runs) - 1)
        return np.where(self.runs[place] == code, self.counts[place], 0)


def _costs(run: np.ndarray, count: np.ndarray, short: Short) -> np.ndarray:
    """log10 of the probability of the last byte of each run after the bytes before it.

    ``run`` holds every run that shares the last three bytes of context with any run in it.
    """
    byte, last = (run & np.uint64(255)).astype(np.int64), (run >> np.uint64(8) & np.uint64(255)).astype(np.int64)
    two = (run >> np.uint64(8) & np.uint64(0xFFFF)).astype(np.int64)
    cost, open_ = np.zeros(len(run)), np.ones(len(run), bool)

    def level(n: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> None:
        """Bytes that this context has seen find their probability; the others escape to the next shorter one."""
        nonlocal open_
        found = open_ & (n > 0)
        cost[found] += np.log10(n[found] / (total + kinds)[found])
        open_ &= n == 0
        escape = open_ & (kinds > 0)
        cost[escape] += np.log10(kinds[escape] / (total + kinds)[escape])

    longer = None
    for size in range(ORDER, 2, -1):
        node = run & np.uint64((1 << 8 * (size + 1)) - 1)
        _, at_node, (n,) = _sums(node, [count])
        context, of, _ = _sums(node >> np.uint64(8), [])
        first = np.unique(at_node, return_index=True)[1]  # one run for each node
        total, kinds = (np.bincount(of[first], x, len(context))[of] for x in (n, n > 0))
        n = n[at_node]
        gone, known = _ruled_out(longer, n)
        level(n, total - gone, kinds - known)
        longer = (first, of, n, kinds, len(context))
    n = short.triples(run)
    gone, known = _ruled_out(longer, n)
    level(n, short.total[two] - gone, short.kinds[two] - known)
    one = (short.pairs > 0).sum(axis=1)[last]
    level(short.pairs[last, byte], short.pairs.sum(axis=1)[last] - short.gone_one[two], one - short.kinds[two])
    seen = (short.singles > 0).sum()
    level(short.singles[byte], short.singles.sum() - short.gone_none[last], seen - one)
    cost[open_] -= np.log10(256 - seen) if open_.any() else 0
    return cost


def _ruled_out(longer: tuple | None, n: np.ndarray) -> tuple[np.ndarray | int, np.ndarray | int]:
    """Occurrences and number of the bytes that the longer context has seen, among those of this one."""
    if longer is None:
        return 0, 0
    first, of, seen, kinds, contexts = longer
    return np.bincount(of[first], np.where(seen[first] > 0, n[first], 0), contexts)[of], kinds


def _price(batches: Iterator[pa.RecordBatch], short: Short) -> Iterator[pa.RecordBatch]:
    """Costs of all runs, which come sorted by the last three bytes of context; a few contexts are held at a time."""
    held: list[pa.RecordBatch] = []

    def priced() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        cost = _costs(table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy().astype(float), short)
        yield from table.drop_columns(["n"]).append_column("value", pa.array(cost)).to_batches()

    for batch in batches:
        context = batch.column("key").to_numpy() >> 8 & 0xFFFFFF
        cuts = np.flatnonzero(np.diff(context, prepend=held[-1].column("key")[-1].as_py() >> 8 & 0xFFFFFF if held else context[:1]))
        if len(cuts) and sum(map(len, held)) + cuts[-1] >= _HELD_RUNS:  # all contexts but the last are complete
            held.append(batch.slice(0, cuts[-1]))
            yield from priced()
            held, batch = [], batch.slice(cuts[-1])
        if len(batch):
            held.append(batch)
    if held:
        yield from priced()


def _score(docs: pa.Table, known: pa.Table, tokens: int, different: int, train_docs: int) -> pa.Table:
    """Sum the costs of each document of a block; ``known`` has the block's words and runs."""
    word = known.column("word").to_numpy()
    key, value = known.column("key").to_numpy().view(np.uint64), known.column("value").to_numpy()
    count_of, cost_of = Lookup(key[word]), Lookup(key[~word])
    counts, costs = value[word], value[~word]
    out = []
    for batch in pieces(docs.combine_chunks().to_batches(), "text"):
        data, at = texts(batch.column("text"))
        data = LOWER[data]
        hash_, doc = _words(data, at)
        c = counts[count_of.find(hash_)] if len(hash_) else np.empty(0)
        size = len(batch)
        norm = np.log10(tokens + different + 1)
        words = np.bincount(doc, minlength=size)
        data, at = _ended(data, at)
        cost = costs[cost_of.find(_runs(data, at))] if len(data) else np.empty(0)
        sums = np.concatenate([[0.0], np.cumsum(cost)])[at]
        out.append(pa.table({
            "doc": batch.column("doc"), "n_tokens": pa.array(words + 1, pa.int64()),
            "n_known": pa.array(np.bincount(doc[c > 0], minlength=size) + (train_docs > 0), pa.int64()),
            "base_score": pa.array(np.bincount(doc, np.log10(c + 1), size) + np.log10(train_docs + 1) - (words + 1) * norm),
            "score": pa.array(np.diff(sums))}))
    return pa.concat_tables(out)


def score_texts(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without ``text``, with its log10 probabilities under models of the training rows.

    ``docs`` must read Parquet files directly; ``train`` is true for rows to learn
    from (null: false). A-Z are lower-cased. ``score`` is the sum over the text's
    bytes and its end under the byte model; ``base_score`` the sum over its words and one end
    mark under word counts with one added; ``n_tokens`` counts words and the end,
    ``n_known`` those seen in training, ``train_tokens`` all of training. A null or
    empty text has the end alone. Columns already named like the
    new ones are replaced.
    """
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score", text.lower())
    columns = [c for c in docs.columns if c.lower() not in new]
    block = F.xxhash64(file_key(), F.floor(row_in_file() / BLOCK_ROWS)).alias("block")
    rows = docs.select(block, F.coalesce(train, F.lit(False)).alias("train"), F.col(text).alias("text"))
    counted = rows.mapInArrow(_count, "block bigint, word boolean, key bigint, n bigint")
    # A key's blocks travel with its count, so that the answer finds its way back.
    keys = stored(counted.groupBy("word", "key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "text-counts")
    words = keys.where("word").agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
    train_docs = rows.where("train").count()
    triples = (keys.where("not word and n > 0").groupBy(F.col("key").bitwiseAND(0xFFFFFF).cast("bigint").alias("run"))
               .agg(F.sum("n").alias("n")).toArrow())  # at most 2**24 rows
    short = Short(triples.column("run").to_numpy(), triples.column("n").to_numpy())
    context = F.shiftright("key", 8).bitwiseAND(0xFFFFFF)
    priced = (keys.where("not word").select("word", "key", "n", "blocks").repartition(context).sortWithinPartitions(context)
              .mapInArrow(lambda b: _price(b, short), "word boolean, key bigint, blocks array<bigint>, value double"))
    answers = (keys.where("word").select("word", "key", "blocks", F.col("n").cast("double").alias("value")).union(
        priced.select("word", "key", "blocks", "value")).select("word", "key", "value", F.explode("blocks").alias("block")))
    tokens, different = (words[0] or 0) + train_docs, words[1] + (train_docs > 0)
    doc = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in columns])
    kind = docs.select(doc.alias("doc")).schema["doc"].dataType.simpleString()
    whole = docs.select(block, doc.cast(kind).alias("doc"), F.col(text).alias("text"))  # the cast lets every field be null
    scored = whole.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda d, k: _score(d.drop_columns(["block"]), k, tokens, different, train_docs),
        f"doc {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(*[F.col(f"doc.`{c}`").alias(c) for c in columns], "n_tokens", "n_known",
                         F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by models of six sevenths of the documents; the rest is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
