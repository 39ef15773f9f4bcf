"""Document quality from weak labels: junk and toxic texts without a hand-made training set.

Several simple labellers vote on every document. Expectation-maximisation over
the counts of their vote patterns estimates how often each one is right for each
kind of document, with no true answers needed. The resulting posterior labels
train a linear scorer on hashed words, which then judges all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.flat import LOWER, SPACE, hashes, lists, mix, owners, pieces, spans, texts
from semtab.session import materialize, read_table

KINDS = ("clean", "junk", "toxic")
CLEAN, JUNK, TOXIC, NO_VOTE = 0, 1, 2, 3
#: Labellers on the text, in the order of their votes; people's labels, where there are any, vote last.
LABELLERS = ("symbols", "capitals", "repeated words", "word length", "toxic words")
#: A word marks toxic texts of its language if so many labelled ones hold it, and so large a share of all labelled texts with it is toxic.
MARK_TEXTS, MARK_SHARE = 3, 0.8
#: Different marks that make the labeller vote "toxic"; a single one is often chance.
MARKS = 2
#: Bits of a feature number.
BITS = 18
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*+<=>@\\^_`{|}~!"))
_UPPER, _LETTER = (np.isin(np.arange(256), [b for r in rs for b in r]) for rs in ((range(65, 91),), (range(65, 91), range(97, 123))))


def _share(mask: np.ndarray, of: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Share of ``of`` that is in ``mask``, for each text."""
    part, whole = (np.diff(np.concatenate([[0], np.cumsum(x)])[at]) for x in (mask, of))
    return part / np.maximum(whole, 1)


class _Read:
    """Words and measures of a batch of texts."""

    def __init__(self, column: pa.Array):
        data, self.at = texts(column)
        size = len(self.at) - 1
        self.start, self.end = spans(~SPACE[data], self.at)
        self.doc = owners(self.start, self.at)
        self.lower = LOWER[data]
        self.words = np.bincount(self.doc, minlength=size)
        letters = spans((_LETTER | (np.arange(256) >= 128))[data], self.at)
        self.core, self.core_doc = letters, owners(letters[0], self.at)
        self.hash = hashes(self.lower, *letters)
        again = np.r_[False, (self.hash[1:] == self.hash[:-1]) & (self.core_doc[1:] == self.core_doc[:-1])] if len(self.hash) else np.empty(0, bool)
        full = ~SPACE[data]
        self.measures = np.stack([
            _share(_SYMBOL[data], full, self.at), _share(_UPPER[data], _LETTER[data], self.at),
            np.bincount(self.core_doc[again], minlength=size) / np.maximum(self.words, 1),
            np.diff(np.concatenate([[0], np.cumsum(full)])[self.at]) / np.maximum(self.words, 1)])

    def votes(self) -> np.ndarray:
        """A row of votes for each labeller; short texts get none on style."""
        symbols, capitals, again, length = self.measures
        style = np.stack([np.where(symbols > 0.03, JUNK, CLEAN), np.where(capitals > 0.4, JUNK, CLEAN), np.where(again > 0.2, JUNK, CLEAN),
                          np.where(length > 15, JUNK, CLEAN)])
        return np.where(self.words >= 5, style, NO_VOTE)

    def in_language(self, language: np.ndarray) -> np.ndarray:
        """A key for every word and the language of its text."""
        return mix(self.hash ^ language.view(np.uint64)[self.core_doc])

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and number of every different feature: words, their first four bytes, and steps of the measures."""
        start, end = self.core
        short = hashes(self.lower, start, np.minimum(end, start + 4))
        # A measure has one feature for every step that it reaches, so that high values share what low ones teach.
        steps = np.sqrt(self.measures / np.array([[1], [1], [1], [40]])) * 12
        measure, step, text = np.nonzero(steps[:, None, :] >= np.arange(1, 13)[None, :, None])
        number = np.concatenate([self.hash, mix(short + np.uint64(1)), mix((measure * 100 + step + 1000).astype(np.uint64))]) >> np.uint64(64 - BITS)
        doc = np.concatenate([self.core_doc, self.core_doc, text])
        both = np.sort(doc << BITS | number.astype(np.int64))
        both = both[np.r_[True, both[1:] != both[:-1]]] if len(both) else both
        return both >> BITS, both & ((1 << BITS) - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many labelled texts, and how many toxic ones, hold each word of a language."""
    for batch in pieces(batches, "text"):
        read = _Read(batch.column("text"))
        key, doc = read.in_language(batch.column("language").to_numpy()), read.core_doc
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        once = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])] if len(key) else np.empty(0, bool)
        some, place = np.unique(key[once], return_inverse=True)
        toxic = batch.column("said").to_numpy()[doc[once]] == TOXIC
        yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64)), pa.array(np.bincount(place, minlength=len(some)), pa.int64()),
                                          pa.array(np.bincount(place, toxic, len(some)).astype(np.int64))], ["word", "n", "toxic"])


def _near_ids(docs: DataFrame, ids: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of ``docs`` whose ``id`` may be one of ``ids``, found without a shuffle of their texts.

    Hashes of the ids set bits in a map of a fixed size. Ids that share a bit with
    one of ``ids`` pass too, so a join on the id itself must follow.
    """
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << bits))
    cell, bit = F.floor(place / 64), (place % 64).cast("int")
    known = ids.groupBy(cell.alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    return docs.join(F.broadcast(known), cell == F.col("cell")).where(F.getbit("bits", bit) == 1).drop("cell", "bits")  # at most 2**(bits - 6) rows


def likely_words(docs: DataFrame, said: DataFrame) -> np.ndarray:
    """Sorted keys of all words that may mark toxic texts, and of few others.

    ``docs``: ``id``, ``text``, ``language``; ``said``: ``id``, ``said``. Counts words in the
    texts labelled as toxic and in twice as many others. A word that is too frequent
    in these others is no mark, whatever the rest holds, so no mark is lost, and
    most labelled texts need not be moved to their labels.
    """
    sizes = {r["said"]: r["count"] for r in said.groupBy("said").count().collect()}
    toxic = sizes.pop(TOXIC, 0)
    share = 2 * toxic / max(sum(sizes.values()), 1)
    some = said.where((F.col("said") == TOXIC) | (F.pmod(F.xxhash64(F.lit(7), "id"), F.lit(1_000_000)) < share * 1e6))
    counted = _near_ids(docs, some).join(some, "id").select("text", "language", "said").mapInArrow(_count_words, "word bigint, n bigint, toxic bigint")
    words = (counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("toxic") >= MARK_TEXTS) & (F.col("toxic") >= MARK_SHARE * (F.col("n") - 1))).select("word").toArrow())
    return np.sort(words.column("word").to_numpy().view(np.uint64))


def mark_uses(votes: DataFrame, size: int) -> np.ndarray:
    """For whom each of ``size`` likely words is a mark of toxic texts, learned from all labelled ones.

    ``votes``: ``said`` and ``found``, the numbers of the likely words in each text. A label must not
    vouch for itself, so a labelled text is judged by the labels of all others: bit 0
    is set if the word is a mark for texts without a label, bit 1 for those labelled
    as not toxic, bit 2 for those labelled as toxic.
    """
    counts = (votes.where("said is not null").select("said", F.explode("found").alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("said") == TOXIC).alias("toxic")).toArrow())
    word, n, toxic = (counts.column(c).to_numpy() for c in ("word", "n", "toxic"))
    use = np.zeros(size, np.int64)
    use[word] = sum(((t >= MARK_TEXTS) & (t >= MARK_SHARE * m)).astype(np.int64) << bit for bit, (t, m) in enumerate(((toxic, n), (toxic, n - 1), (toxic - 1, n - 1))))
    return use


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Posterior kind of each vote pattern, and each labeller's votes by kind.

    ``patterns``: a row for each pattern, a column for each labeller. At the start
    a vote for a problem weighs more than one for a clean text, as most labellers
    see only one kind of problem. A labeller that never votes for clean texts speaks up
    or stays silent; how often it is silent is estimated for each kind, like a vote.
    For the others a missing vote tells nothing.
    """
    votes, silent = (CLEAN, JUNK, TOXIC, NO_VOTE), ~(patterns == CLEAN).any(axis=0)
    weight = np.stack([(patterns == k).sum(axis=1) * (1.0 if k == CLEAN else 2.0 * patterns.shape[1]) for k in range(len(KINDS))], axis=1) + 0.1
    posterior = weight / weight.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        mass = posterior * counts[:, None]
        prior = (mass.sum(axis=0) + 1) / (counts.sum() + len(KINDS))
        right = np.stack([[mass[patterns[:, j] == v].sum(axis=0) for v in votes] for j in range(patterns.shape[1])]) + 0.5
        right[~silent, NO_VOTE] = 0
        right /= right.sum(axis=1, keepdims=True)  # labeller, vote, kind
        log = np.log(prior) + sum(np.log(np.where(right[j] > 0, right[j], 1))[patterns[:, j]]
                                  for j in range(patterns.shape[1]))
        posterior = np.exp(log - log.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
    return posterior, right


def _chances(weights: np.ndarray, doc: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    score = np.stack([np.bincount(doc, w[number], size) for w in weights], axis=1)
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def train(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.1) -> np.ndarray:
    """Weights by kind and feature: logistic regression on posterior labels, with a step size for each feature."""
    weights, seen = np.zeros((len(KINDS), 1 << BITS), np.float32), np.full((len(KINDS), 1 << BITS), 1e-2, np.float32)
    rng = np.random.default_rng(1)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            doc, number = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part]), np.concatenate([rows[i] for i in part])
            wrong = _chances(weights, doc, number, len(part)) - labels[part]
            some, place = np.unique(number, return_inverse=True)
            for k in range(len(KINDS)):
                slope = np.bincount(place, wrong[doc, k]) / len(part)
                seen[k, some] += slope**2
                weights[k, some] -= rate * slope / np.sqrt(seen[k, some])
    return weights


def judge(docs: DataFrame, labels: DataFrame | None = None, sample: int = 12_000, text: str = "text", ident: str = "doc_id",
          lang: str = "lang") -> DataFrame:
    """``docs`` with ``kind`` (``clean``, ``junk`` or ``toxic``) and the chances ``p_clean``, ``p_junk``, ``p_toxic``.

    ``labels`` (``doc_id``, ``quality`` 0/1, ``toxic`` 0/1) holds people's labels of some
    documents; they count as one more labeller, trusted as far as it agrees with the
    others. They also teach which words mark toxic texts, in each language by itself if
    ``docs`` has a column ``lang``. Votes and estimates cover all documents; the scorer is fitted on a random
    ``sample`` of about that many. A null or empty text has no words and is judged
    by its measures alone. Columns already named like the new ones are replaced.
    """
    spark = docs.sparkSession
    language = F.xxhash64(lang) if lang in docs.columns else F.lit(0).cast("bigint")
    read = docs.select(F.col(ident).alias("id"), F.col(text).alias("text"), language.alias("language"))
    said, words = read.select("id", F.lit(None).cast("int").alias("said")).limit(0), np.empty(0, np.uint64)
    if labels is not None:
        said = labels.groupBy(F.col("doc_id").alias("id")).agg(F.when(F.max("toxic") == 1, TOXIC).when(F.min("quality") == 0, JUNK).otherwise(CLEAN).alias("said"))
        words = likely_words(read, said)
    known = spark.sparkContext.broadcast(words)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value
        for batch in pieces(batches, "text"):
            seen = _Read(batch.column("text"))
            code = sum(v.astype(np.int64) * 4**i for i, v in enumerate(seen.votes()))
            doc, place = np.empty((2, 0), np.int64)
            if len(words):
                key = seen.in_language(batch.column("language").to_numpy())
                place = np.minimum(np.searchsorted(words, key), len(words) - 1)
                hit = words[place] == key
                doc, place = np.unique(np.stack([seen.core_doc[hit], place[hit]]), axis=1)
            found = lists(np.bincount(doc.astype(np.int64), minlength=len(batch)), pa.array(place, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(code, pa.int32()), found], ["id", "votes", "found"])

    votes = read.mapInArrow(vote, f"id {docs.schema[ident].dataType.simpleString()}, votes int, found array<int>")
    votes = materialize(votes.join(said, "id", "left").select("id", "votes", "found", "said"))
    uses = spark.sparkContext.broadcast(mark_uses(votes, len(words)))
    top = 4 ** len(LABELLERS)

    def add_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Votes of all labellers as one number: those on style, on toxic words and people's labels."""
        for batch in batches:
            found, said = batch.column("found"), batch.column("said").fill_null(NO_VOTE).to_numpy()
            doc = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())
            bit = np.where(said == NO_VOTE, 0, np.where(said == TOXIC, 2, 1))
            marks = np.bincount(doc, uses.value[found.flatten().to_numpy()] >> bit[doc] & 1, len(batch))
            code = batch.column("votes").to_numpy() + top // 4 * np.where(marks >= MARKS, TOXIC, NO_VOTE) + top * said
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(code, pa.int32())], ["id", "votes"])

    votes = votes.mapInArrow(add_words, votes.select("id", "votes").schema)
    found = votes.groupBy("votes").count().collect()  # at most 4 to the number of labellers
    code, counts = np.array([r["votes"] for r in found], np.int64), np.array([r["count"] for r in found], float)
    posterior, _ = estimate(code[:, None] // 4 ** np.arange(len(LABELLERS) + 1) % 4, counts) if len(found) else (np.zeros((0, 3)), None)
    by_code = dict(zip(code.tolist(), posterior, strict=True))

    # Labelled documents make up half of the sample where there are enough.
    labelled = F.col("votes") < NO_VOTE * top
    with_label = counts[code < NO_VOTE * top].sum()
    share = [min(1.0, sample / 2 / max(n, 1)) for n in (with_label, counts.sum() - with_label)]
    chance = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1_000_000)) / 1e6
    chosen = votes.where(chance < F.when(labelled, share[0]).otherwise(share[1])).groupBy("id").agg(F.min("votes").alias("votes"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            doc, number = _Read(batch.column("text")).features()
            yield pa.RecordBatch.from_arrays([batch.column("votes"), batch.column("place"), lists(np.bincount(doc, minlength=len(batch)), pa.array(number, pa.int32()))],
                                             ["votes", "place", "numbers"])

    picked = docs.select(F.col(ident).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").withColumn("place", F.xxhash64("id", "text"))  # about ``sample`` ids
    rows = picked.select("votes", "place", "text").mapInArrow(features, "votes int, place bigint, numbers array<int>").toArrow()
    order = np.argsort(rows.column("place").to_numpy())  # the same rows are always learned from in the same order
    numbers = [np.asarray(x.values) for x in (rows.column("numbers")[int(i)] for i in order)]
    weights = train(numbers, np.stack([by_code[rows.column("votes")[int(i)].as_py()] for i in order])) if len(rows) else np.zeros((len(KINDS), 1 << BITS), np.float32)
    shared = spark.sparkContext.broadcast(weights)  # a fixed size

    new = ["kind", *[f"p_{k}" for k in KINDS]]
    rest = docs.drop(*new)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            chances = _chances(shared.value, *_Read(batch.column(text)).features(), len(batch))
            kind = pa.array([KINDS[i] for i in chances.argmax(axis=1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, kind, *map(pa.array, chances.T.copy())], [*batch.schema.names, *new])

    return rest.mapInArrow(score, rest.withColumns({"kind": F.lit(None).cast("string")} | {n: F.lit(None).cast("double") for n in new[1:]}).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its kind, the chance of each kind, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return judge(docs, read_table(spark, folder, "labels")).drop("text", "lang").withColumn("kept", F.col("kind") == "clean")
