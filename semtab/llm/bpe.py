"""Byte-pair encoding of whole texts in batched merge rounds, and decoding.

The vocabulary is that of a tokenizer file with word ends: text is normalised
to NFC, lower-cased and split into words; a word's bytes are merged pair by
pair. All new words of a batch lie in one flat array of symbols. Each round
finds the lowest-ranked pair of every word, by binary search over the sorted
pair keys, and merges it everywhere at once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.flat import lists, pieces
from semtab.session import read_table

_NONE = np.int64(1 << 40)
#: Different words kept with their ids; beyond this the store starts afresh.
_KEPT = 300_000
#: Control characters that str.split() takes as white space and Unicode does not.
_ODD_SPACE = regex.compile("[\x1c-\x1f]")
_SPACE = r"\t-\r \x85\xa0  -     　"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def _stretches(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions begin[0], begin[0] + 1, ... of ``size[0]`` elements, then those from begin[1] on, and so forth."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


class WordPairs:
    """A tokenizer file with its vocabulary as arrays."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.specials.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.specials.items()]:
            self.tokens[i] = token
        characters = _byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.final = np.array([vocabulary[c + end] for c in characters], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 20 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", _SPACE)
        self.words = regex.compile(pattern)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self.breaks = regex.compile(f"[{_SPACE}]+")
        self._forget()

    def _forget(self) -> None:
        """Empty the store of known words: their ids lie end to end, word i from ``begin[i]`` on."""
        self.known: dict[str, int] = {s: i for i, s in enumerate(self.specials)}
        self.ids = np.array(list(self.specials.values()), np.int32)
        self.begin = np.arange(len(self.specials) + 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 20 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has; words are not empty."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), size)
        symbol = self.inner[data]
        symbol[np.cumsum(size) - 1] = self.final[data[np.cumsum(size) - 1]]
        done_word, done_symbol = [], []
        rank = np.full(len(symbol), _NONE)
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self._rank(symbol[inner], symbol[inner + 1])
        while len(symbol):
            start = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, start)
            best = np.repeat(best, np.diff(np.append(start, len(word))))
            ready = best == _NONE
            if ready.any():  # words without a pair to merge leave the array
                done_word.append(word[ready])
                done_symbol.append(symbol[ready])
                word, symbol, rank, best = word[~ready], symbol[~ready], rank[~ready], best[~ready]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == best)
            # Of overlapping pairs (a run of one symbol) every second one counts, from the left.
            run = np.r_[True, np.diff(hit) != 1]
            place = np.arange(len(hit)) - np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[place % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            stay = np.ones(len(symbol), bool)
            stay[hit + 1] = False
            moved = np.cumsum(stay) - 1
            word, symbol, rank = word[stay], symbol[stay], rank[stay]
            changed = np.zeros(len(word) + 1, bool)
            changed[moved[hit]] = changed[moved[hit] - 1] = True  # a merged symbol and the one before it
            near = np.flatnonzero(changed[:-1])
            rank[near] = _NONE
            near = near[near < len(word) - 1]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._rank(symbol[near], symbol[near + 1])
        word, symbol = np.concatenate(done_word), np.concatenate(done_symbol)
        order = np.argsort(word, kind="stable")
        return symbol[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks between white space that are not known yet."""
        clean = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower().split("\n")
        found = [[c] if c.isalpha() else self.words.findall(c) for c in clean]
        number: dict[str, int] = {}
        parts = np.array([number.setdefault(w, len(number)) for ws in found for w in ws], np.int64)
        ids, size = self.merge([w.encode() for w in number]) if number else (np.empty(0, np.int32), np.zeros(0, np.int64))
        each = size[parts]
        self.ids = np.concatenate([self.ids, ids[_stretches((np.cumsum(size) - size)[parts], each)]])
        ends = np.concatenate([[0], np.cumsum(each)])[np.cumsum([len(ws) for ws in found])]
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks)), strict=True))
        self.begin = np.concatenate([self.begin, self.begin[-1] + ends])

    def _chunks(self, text: str) -> list[str]:
        if self.split is None or "<|" not in text:
            return text.split() if not _ODD_SPACE.search(text) else [c for c in self.breaks.split(text) if c]
        chunks = []
        for part in self.split.split(text):
            chunks += [part] if part in self.specials else [c for c in self.breaks.split(part) if c]
        return chunks

    def encode(self, batch: list[str | None]) -> pa.Array:
        """A list column with the ids of each text; null counts as empty."""
        if len(self.known) > _KEPT:
            self._forget()
        chunks = [self._chunks(t) if t else [] for t in batch]
        new = {c for cs in chunks for c in cs if c not in self.known}
        if new:
            self._learn(sorted(new))
        known = self.known
        parts = np.fromiter((known[c] for cs in chunks for c in cs), np.int64, sum(map(len, chunks)))
        each = np.diff(self.begin)[parts]
        ids = self.ids[_stretches(self.begin[parts], each)]
        bounds = np.concatenate([[0], np.cumsum(each)])[np.cumsum([0, *map(len, chunks)])]
        return lists(np.diff(bounds), pa.array(ids, pa.int32()))

    def decode(self, batch: pa.Array) -> list[str]:
        """The tokens of each list of ids, joined by spaces, as for vocabularies without a decoder of their own."""
        tokens = self.tokens
        return [" ".join([tokens[i] for i in ids]) if ids is not None else "" for ids in (x.tolist() if x is not None else None for x in _arrays(batch))]


def _arrays(batch: pa.Array) -> Iterator[np.ndarray | None]:
    flat, at = batch.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *batch.value_lengths().fill_null(0).to_pylist()])
    for i in range(len(batch)):
        yield flat[at[i]:at[i + 1]]


_LOADED: dict[int, WordPairs] = {}


def _loaded(tokenizer_json: str) -> WordPairs:
    """The vocabulary of this worker process, with the words it has met so far."""
    key = hash(tokenizer_json)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordPairs(tokenizer_json)
    return _LOADED[key]


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``; a null or empty text has none.

    With ``decoded``, that column holds the text that the ids stand for, made in the
    same pass, so that a task needs one Python process instead of the two that a
    call of ``decode`` on the result takes. The file is read on the driver and sent
    to the tasks once. Columns already named like the new ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file of a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value)
        for batch in pieces(batches, text):
            made = pairs.encode(batch.column(text).to_pylist())
            batch = batch.append_column(ids, made)
            yield batch.append_column(decoded, pa.array(pairs.decode(made), pa.string())) if decoded else batch

    rest = docs.drop(*{ids, decoded or ids} - {text})
    schema = rest.withColumn(ids, F.lit(None).cast("array<int>"))
    return rest.mapInArrow(run, (schema.withColumn(decoded, F.lit(None).cast("string")) if decoded else schema).schema)


def decode(tokens: DataFrame, tokenizer_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``tokens`` with the text that ``ids`` stand for in ``decoded``; null ids give an empty text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = tokens.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _loaded(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                yield part.append_column(decoded, pa.array(pairs.decode(part.column(ids)), pa.string()))

    rest = tokens.drop(decoded)
    return rest.mapInArrow(run, rest.withColumn(decoded, F.lit(None).cast("string")).schema)


def word_tokenizer_file(folder: str | None = None) -> str:
    """The word-level pair vocabulary in ``folder`` (TOKENIZER_DIR if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and hashes of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, word_tokenizer_file(), decoded="decoded").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
