"""Near-duplicate documents: a similarity join on word runs with Bayesian pruning.

Documents are compared by their sets of five-word runs; two are linked when the
Jaccard similarity of the sets is at least the threshold.

1. Documents with equal sets form one class; only classes are compared.
2. Classes that share a band of MinHash values are candidates. Their values are
   compared a few at a time, and a pair is dropped as soon as the posterior
   probability that it reaches the threshold falls below the tolerance.
3. What is left joins classes into clusters. Inside a cluster every pair is
   verified exactly on the whole sets.

Pairs are compared in blocks of bounded size inside the tasks. A task returns
link counts and one edge per class, never the pairs, so a very large group of
near copies costs comparisons but no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.components import components
from semtab.llm.flat import LOWER, WORD, hashes, mix, owners, pieces, spans, texts
from semtab.llm.stored import discard, stored
from semtab.session import read_table

#: Bands of MinHash values and values in a band: of 10,000 pairs at similarity 0.8 all but one share a band.
BANDS, ROWS = 20, 4
#: Values that one look compares.
LOOK = 16
#: Members of a band or bytes of text in a block; two blocks are compared at a time.
BLOCK_MEMBERS, BLOCK_BYTES = 1024, 8 << 20
_PAIRS = 1 << 19
_MULTIPLY = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Least number of equal values, of ``compared``, at which a pair stays.

    With every similarity equally likely beforehand, the posterior after m
    matches in n is a Beta distribution, whose upper tail is a binomial sum.
    Values are compared by their last byte, which adds chance matches.
    """
    p, tail = threshold + (1 - threshold) / 256, 0.0
    for m in range(compared + 1):
        tail += comb(compared + 1, m) * p**m * (1 - p) ** (compared + 1 - m)
        if tail >= tolerance:
            return m
    return compared


def shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every different run of ``words`` words, sorted; a shorter text is one run."""
    data, at = texts(column)
    lower = LOWER[data]
    start, end = spans(WORD[lower], at)
    doc, word = owners(start, at), hashes(lower, start, end)
    count = np.bincount(doc, minlength=len(at) - 1)
    last = np.cumsum(count)
    whole = np.arange(len(doc)) + words <= last[doc]
    run = np.zeros(len(doc), np.uint64)
    padded = np.r_[word, np.zeros(words, np.uint64)]
    short = (count < words)[doc] & (np.arange(len(doc)) == (last - count)[doc])
    for k in range(words):
        inside = np.arange(len(doc)) + k < last[doc]
        run = np.where(inside, mix(run + padded[k:k + len(doc)] + np.uint64(k + 1)), run)
    keep = whole | short
    doc, run = doc[keep], run[keep]
    order = np.lexsort((run, doc))
    doc, run = doc[order], run[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (run[1:] != run[:-1])
    return doc[new], run[new]


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """128-bit identity of each text's set, and its MinHash values; no words: null."""
    for batch in pieces(batches, "text"):
        doc, run = shingles(batch.column("text"), words)
        some, start = np.unique(doc, return_index=True)
        one, two = np.zeros(len(batch), np.uint64), np.zeros(len(batch), np.uint64)
        values = np.zeros((len(batch), BANDS * ROWS), np.uint32)
        if len(some):
            one[some], two[some] = np.add.reduceat(run, start), np.add.reduceat(mix(run ^ np.uint64(0xA5A5A5A5)), start)
            low, high = run.astype(np.uint32), (run >> np.uint64(32)).astype(np.uint32)
            for k, by in enumerate(_MULTIPLY):
                x = (low ^ by) * by + high
                values[some, k] = np.minimum.reduceat((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D), start)
        empty = np.ones(len(batch), bool)
        empty[some] = False
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(one.view(np.int64), mask=empty), pa.array(two.view(np.int64), mask=empty),
             pa.array([v.tobytes() for v in values], pa.binary())], [*batch.schema.names, "set1", "set2", "values"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("values").to_pylist()), np.uint32).reshape(len(batch), BANDS, ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(batch), BANDS)).copy()
        for k in range(ROWS):
            key = mix(key * np.uint64(31) + values[:, :, k] + np.uint64(1))
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("node").to_numpy(), BANDS)), pa.array(key.ravel().view(np.int64))], ["node", "band"])


def _last_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("values").to_pylist()), np.uint32).reshape(len(batch), -1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([v.tobytes() for v in values], pa.binary())], ["node", "marks"])


def _blocked(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """``members`` once for every pair of blocks they belong to: ``one`` <= ``two``, and their own block ``mine``."""
    mine = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    return (members.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
            .withColumns({"one": F.least("mine", "other"), "two": F.greatest("mine", "other")}).drop("other", blocks)
            .repartition(group, "one", "two").sortWithinPartitions(group, "one", "two", "node"))


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Whole groups of sorted rows, several at a time."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = [batch.column(k).to_numpy() for k in keys]
        differs = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values]))
        new = not rest or any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
        if rest and new:
            yield pa.Table.from_batches(rest)
            rest = []
        if len(differs):
            cut = int(differs[-1]) + 1
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest, batch = [], batch.slice(cut)
        rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    values = [table.column(k).to_numpy() for k in keys]
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([v[1:] != v[:-1] for v in values])])


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member connected to each of ``size`` members by the pairs."""
    root = np.arange(size)
    while True:
        old = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == old).all():
            return root


def _pairs(start: np.ndarray, end: np.ndarray, mine: np.ndarray, cross: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs inside each group, some half million at a time; in groups of two blocks only pairs across them."""
    left = np.repeat(end, end - start) - np.arange(start[0], end[-1]) - 1  # later members of the same group
    before = np.cumsum(left) - left
    for members in np.split(np.arange(len(left)), np.flatnonzero(np.diff(before // _PAIRS)) + 1):
        a = np.repeat(members, left[members])
        b = a + 1 + np.arange(len(a)) - (before[a] - before[members[0]])
        keep = ~cross[a] | (mine[a] != mine[b])
        yield a[keep], b[keep]


def _prune(batches: Iterator[pa.RecordBatch], fewest: list[int]) -> Iterator[pa.RecordBatch]:
    """Compare the members of each band, look by look; return each one that has a partner left, with a common root."""
    for table in _groups(batches, ["band", "one", "two"]):
        node, mine = table.column("node").to_numpy(), table.column("mine").to_numpy()
        cross = table.column("one").to_numpy() != table.column("two").to_numpy()
        values = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(len(node), -1)
        start = _starts(table, ["band", "one", "two"])
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        for a, b in _pairs(start, np.append(start[1:], len(node)), mine, cross):
            same = np.zeros(len(a), np.int64)
            for look, least in enumerate(fewest):
                part = slice(look * LOOK, (look + 1) * LOOK)
                same += np.count_nonzero(values[a, part] == values[b, part], axis=1)
                stay = same >= least
                a, b, same = a[stay], b[stay], same[stay]
            root, linked = _roots(len(node), a, b), np.unique(np.concatenate([a, b]))
            found.append((linked, root[linked]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        root, linked = _roots(len(node), a, b), np.unique(np.concatenate([a, b]))
        # Members are in order of their number, so bands with the same members name the same root.
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])


def _verify(batches: Iterator[pa.RecordBatch], words: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact links inside each block of a cluster: their number for every class, and a common root."""
    for table in _groups(batches, ["cluster", "one", "two"]):
        start = _starts(table, ["cluster", "one", "two"])
        for low, high in zip(start, np.append(start[1:], len(table)), strict=True):
            part = table.slice(low, high - low)
            node, mine = part.column("node").to_numpy(), part.column("mine").to_numpy()
            doc, run = shingles(part.column("text"), words)
            size = np.bincount(doc, minlength=len(node))
            # Runs in one text only cannot be shared; the others become bits.
            _, number, often = np.unique(run, return_inverse=True, return_counts=True)
            shared = often[number] > 1
            column = (np.cumsum(often > 1) - 1)[number[shared]]
            bits = np.zeros((len(node), int((often > 1).sum()) // 64 + 1), np.uint64)
            np.bitwise_or.at(bits, (doc[shared], column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
            across = part.column("one")[0] != part.column("two")[0]
            links, ends = np.zeros(len(node), np.int64), ([], [])
            for i in range(len(node) - 1):
                both = np.bitwise_count(bits[i + 1:] & bits[i]).sum(axis=1, dtype=np.int64)
                near = both >= threshold * (size[i] + size[i + 1:] - both) - 1e-9
                if across:
                    near &= mine[i + 1:] != mine[i]
                other = np.flatnonzero(near) + i + 1
                links[i] += len(other)
                links[other] += 1
                if len(other):
                    ends[0].append(np.full(len(other), i))
                    ends[1].append(other)
            root = _roots(len(node), np.concatenate(ends[0]), np.concatenate(ends[1])) if ends[0] else np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[root]), pa.array(links)], ["a", "b", "links"])


def near_copies(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5, text: str = "text",
                ident: str = "doc_id") -> DataFrame:
    """``docs`` with ``class_id``, ``n_links``, ``set_id`` and ``kept``.

    ``class_id`` is the smallest id in the document's group of linked documents
    (its own if it has no near copy), ``set_id`` the smallest id of documents with
    the same word runs, and ``n_links`` the number of *other* sets of word runs at
    similarity ``threshold`` or more. One document of each group is ``kept``: the one
    with the smallest id, null ids last; of repeated rows exactly one.

    A text of fewer than ``words`` words is one run; texts without words (null,
    empty) have no links, no class but their own, and are all kept. Columns already
    named like the new ones are replaced.
    """
    new = ("class_id", "n_links", "set_id", "kept")
    columns = [c for c in docs.columns if c.lower() not in new]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"), F.col(ident).alias("id"),
                       F.struct(F.lit(0), *[F.col(f"`{c}`") for c in columns if c != text]).alias("doc"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    signed = stored(rows.mapInArrow(lambda b: _signatures(b, words), f"{kinds}, set1 bigint, set2 bigint, values binary"), "signatures")

    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    sets = stored(signed.where("set1 is not null").groupBy("set1", "set2").agg(first.alias("first"), F.min("row").alias("node")), "sets")
    values = signed.select(F.col("row").alias("node"), "values").join(sets.select("node"), "node")
    values = stored(values, "set-values")

    bands = values.mapInArrow(_bands, "node bigint, band bigint")
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marks = values.mapInArrow(_last_bytes, "node bigint, marks binary")
    members = (bands.join(shared, "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS)).drop("n").join(marks, "node"))
    fewest = [fewest_matches(n, threshold, tolerance) for n in range(LOOK, BANDS * ROWS + 1, LOOK)]
    edges = _blocked(members, "band", "blocks").mapInArrow(lambda b: _prune(b, fewest), "a bigint, b bigint")
    clusters = stored(components(edges).select("node", F.col("root").alias("cluster")), "clusters")

    whole = signed.select(F.col("row").alias("node"), "text").join(clusters, "node")
    whole = stored(whole, "cluster-texts")
    heavy = whole.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("text") + 1) / BLOCK_BYTES).alias("blocks"))
    links = stored(_blocked(whole.join(heavy, "cluster"), "cluster", "blocks")
                   .mapInArrow(lambda b: _verify(b, words, threshold), "a bigint, b bigint, links bigint"), "links")
    groups = components(links).join(links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links")), "node")

    known = stored(sets.join(groups, "node", "left").select("set1", "set2", "first", F.coalesce("root", "node").alias("root"),
                                                            F.coalesce("n_links", F.lit(0)).alias("n_links")), "known-sets")
    discard(sets, values, clusters, whole, links)
    best = known.groupBy("root").agg(F.min("first").alias("best"))
    known = known.join(best, "root").drop("root")
    out = signed.drop("values").join(known, ["set1", "set2"], "left")
    return out.select(*[(F.col("text") if c == text else F.col(f"doc.`{c}`")).alias(c) for c in columns],
                      F.when(F.col("set1").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("class_id"),
                      F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                      F.when(F.col("set1").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("set_id"),
                      (F.col("set1").isNull() | (F.col("row") == F.col("best.row"))).alias("kept"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and its number of links to different texts."""
    return near_copies(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
