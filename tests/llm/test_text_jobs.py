"""Text-preparation jobs against plain-Python versions, on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from semtab.llm import blocknames, bpe, decontaminate, linededup, linkrank, nearjoin, ppm, quality, sharding, suffixdedup

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BLANK = " \t\n\v\f\r"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _texts() -> list[tuple[int | None, str | None, str]]:
    """Id, text and a clashing column: copies, near copies, shared lines and passages, empty, null and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéñ文") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = say(120), say(100)
    rows = [say(rng.randint(1, 200)) for _ in range(30)]
    rows += [base, base, base.replace(" ", "  ", 3), base.upper()]
    for _ in range(12):
        near = base.split(" ")
        near[rng.randrange(len(near))] = "changed"
        rows.append(" ".join(near))
    rows += [f"{say(9)}\n  Shared LINE \n{say(5)} {passage} {say(6)}" for _ in range(12)]
    rows += [None, "", "", "   \n\n ", "one", "!!!", "a\nb\n\na", say(9000), "x" * 1500, "İΣ Ǆ it's <|endoftext|> 12\x1c3 don'T"]
    return [(i if i != 7 else None, t, "extra") for i, t in enumerate(rows)] + [(3, rows[3], "extra")]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts") / "documents.parquet")
    spark.createDataFrame(_texts(), "doc_id bigint, text string, size string").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def _same(got, want) -> None:
    got, want = Counter(map(tuple, got)), Counter(want)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_common_lines_go_and_come_back(docs):
    key = lambda line: line.strip(BLANK).translate(LOW)

    def cleaned(rows, counted):
        often = Counter(k for _, t, _ in counted for k in {key(x) for x in (t or "").split("\n")})
        for i, t, _ in rows:
            lines = (t or "").split("\n")
            kept = [x for x in lines if not key(x) or often[key(x)] < 10]
            yield i, "\n".join(kept), len(lines), len(lines) - len(kept)

    rows = _texts()
    index = linededup.build_index(docs, shards=3)
    get = lambda i: linededup.drop_common_lines(docs, i, part_lines=20).select("doc_id", "text", "n_lines", "n_dropped").collect()
    _same(get(index), cleaned(rows, rows))
    assert sum(r["n_dropped"] for r in get(index)) >= 12
    some = docs.where("doc_id in (46, 47, 48)")
    less = linededup.delete_documents(index, some)
    _same(get(less), cleaned(rows, [r for r in rows if r[0] not in (46, 47, 48)]))
    _same(get(linededup.add_documents(less, some)), cleaned(rows, rows))


def test_benchmark_passages(spark, docs):
    rows = _texts()
    items = [(1, " ".join(rows[50][1].split()[20:45])), (2, "one"), (3, None), (4, "..."), (10, rows[30][1][:200].upper())]
    bench = spark.createDataFrame(items, "item_id int, text string")
    words = lambda t: WORDS.findall((t or "").translate(LOW))
    phrases = defaultdict(set)
    for i, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            phrases[tuple(w[k:k + 10])].add(str(i))
    want = []
    for i, t, _ in rows:
        w, hit, found = words(t), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in phrases:
                    hit.update(range(k, k + n))
                    found |= phrases[tuple(w[k:k + n])]
        want.append((i, len(w), len(hit), ",".join(sorted(found))))
    get = lambda: decontaminate.find_passages(docs, bench).select("doc_id", "n_words", "n_hit", F.array_join(F.array_sort("items"), ",")).collect()
    _same(get(), want)
    cut = decontaminate.find_passages(docs, bench, cut=True)
    assert decontaminate.find_passages(cut, bench).agg(F.sum("n_hit")).first()[0] == 0
    whole, decontaminate.BLOCK = decontaminate.BLOCK, 60  # several blocks of items
    try:
        _same(get(), want)
    finally:
        decontaminate.BLOCK = whole


def test_exact_copies(docs):
    groups = defaultdict(list)
    plain = lambda t: (t or "").translate(str.maketrans("", "", BLANK))
    for i, t, _ in _texts():
        groups[plain(t)].append((-len(t or ""), i is None, i))
    want = [(i, min(groups[plain(t)])[2], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for i, t, _ in _texts()]
    got = blocknames.group_copies(docs)
    _same(got.select("doc_id", "keep_id", "group_size", "text_sha256").collect(), want)
    assert got.where("kept").count() == len(groups)


def test_blocks_of_rows_from_late_partitions():
    row = 1500 << 33  # a row number of partition 1500
    batch = pa.RecordBatch.from_pydict({"row": [row, row + 1], "text": ["a b", "ab"], "doc": [1, 2]})
    got = pa.Table.from_batches(blocknames._blocks(iter([batch]))).to_pylist()
    assert [(r["row"], r["at"], r["same_row"], r["same_at"], r["block"]) for r in got] == [(row, 0, row, 0, b"ab"), (row + 1, 0, row, 0, None)]


def test_near_copies(docs):
    sets = []
    for i, t, _ in _texts():
        w = WORDS.findall((t or "").translate(LOW))
        sets.append((i, frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else None))
    different = {s for _, s in sets if s}
    near = {s: {o for o in different if o != s and len(s & o) >= 0.8 * len(s | o)} for s in different}
    want = [(i, len(near[s]) if s else 0) for i, s in sets]
    got = nearjoin.near_copies(docs)
    _same(got.select("doc_id", "n_links").collect(), want)
    blocks, nearjoin.BLOCK_MEMBERS, nearjoin.BLOCK_BYTES = (nearjoin.BLOCK_MEMBERS, nearjoin.BLOCK_BYTES), 4, 3000
    try:  # large groups are compared block by block
        _same(nearjoin.near_copies(docs).select("doc_id", "n_links").collect(), want)
    finally:
        nearjoin.BLOCK_MEMBERS, nearjoin.BLOCK_BYTES = blocks
    group = got.where("class_id = 30").select("doc_id", "kept").collect()
    # All but the upper-cased copy, whose accented letters differ.
    assert len(group) == 15 and sum(r["kept"] for r in group) == 1


def _repeated(data: list[tuple[int | None, bytes]], length: int) -> list[bytes]:
    """For each text a byte string with 1 where a string of ``length`` bytes that starts elsewhere too covers it."""
    often = Counter(b[k:k + length] for _, b in data for k in range(len(b) - length + 1))
    marks = []
    for _, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - length + 1):
            if often[b[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        marks.append(bytes(gone))
    return marks


def test_repeated_strings(docs):
    data = [(i, (t or "").encode()) for i, t, _ in _texts()]
    want = []
    for (i, b), gone, near in zip(data, _repeated(data, 400), _repeated(data, 200), strict=True):
        words = {m.start() for m in re.finditer(rb"[^ \t\n\v\f\r]+", b)}
        long = [m.span() for m in re.finditer(b"\1+", near) if len(words & set(range(*m.span()))) > 50]
        want.append((i, len(b), sum(gone), len(re.findall(b"\1+", gone)), tuple(long), bytes(c for c, g in zip(b, gone, strict=True) if not g)))
    assert sum(len(w[4]) > 0 for w in want) > 20
    for crowd in (suffixdedup.CROWD, 2):
        got = suffixdedup.remove_repeats(docs, crowd=crowd).collect()
        _same([(r["doc_id"], r["n_bytes"], sum(x["end"] - x["start"] for x in r["removed"]), len(r["removed"]),
                tuple(tuple(x) for x in r["passages"]), bytes(r["kept_bytes"])) for r in got], want)


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    file = bpe.word_tokenizer_file()
    theirs = tokenizers.Tokenizer.from_file(file)
    got = bpe.decode(bpe.encode(docs, file), file).select("doc_id", "ids", "decoded").collect()
    want = []
    for i, t, _ in _texts():
        ids = theirs.encode(t or "", add_special_tokens=False).ids
        want.append((i, tuple(ids), theirs.decode(ids, skip_special_tokens=False)))
    _same([(r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in got], want)
    at_once = bpe.encode(docs, file, decoded="decoded").select("doc_id", "ids", "decoded").collect()
    _same([(r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in at_once], want)


def test_shards_are_even_and_gapless(docs):
    got = sharding.shard_documents(docs, shards=3, tolerance=0.01).collect()
    assert len(got) == len(_texts())
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    longest = max(r["size"] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * longest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_scores_form_a_distribution(spark, docs, tmp_path):
    got = {r["doc_id"]: r for r in ppm.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    assert got[next(i for i, t, _ in _texts() if t == "")]["score"] < 0
    # The chances of different texts, the empty one too, add up to at most one.
    path = str(tmp_path / "bytes.parquet")
    spark.createDataFrame([(0, "abracadabra"), (200, "a"), (201, ""), (202, "")] + [(i, "a" + chr(i)) for i in range(1, 128)], "doc_id int, text string").write.parquet(path)
    rows = {r["doc_id"]: r["score"] for r in ppm.score_texts(spark.read.parquet(path), F.col("doc_id").isin(0, 202)).collect()}
    total = sum(10 ** x for i, x in rows.items() if not 65 <= i <= 90 and i != 202)
    assert rows[201] == pytest.approx(math.log10(0.25))  # one of two texts to learn from is empty; half the chance is left for other first bytes
    assert 0.25 < total <= 1.0 + 1e-9 and rows[ord("b")] > rows[ord("z")]
    # After one byte of context, the chances of all bytes and the end add up to at most one.
    data = np.frombuffer(b"abracadabra", np.uint8)
    data, at = ppm._ended(data, np.array([0, len(data)]))
    seen = ppm._runs(data, at)
    short = ppm.Short(*np.unique((seen & np.uint64(0xFFFFFF)).astype(np.int64), return_counts=True))
    after = np.uint64(ord("a") << 8) | np.arange(256, dtype=np.uint64)
    run = np.unique(np.r_[seen, after])
    chances = 10 ** ppm._costs(run, np.isin(run, seen).astype(float), short)[np.isin(run, after)]
    assert len(chances) == 256 and 0.5 < chances.sum() <= 1.0 + 1e-9


def test_quality_on_labels_that_training_did_not_see(spark, tiny):
    docs = spark.read.parquet(os.path.join(tiny, "..", "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tiny, "..", "sf0.01", "labels.parquet"))
    judged = quality.judge(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").select("kind", "quality", "toxic").collect()
    clean = [r["kind"] == "clean" for r in judged if r["quality"] == 1 and r["toxic"] == 0]
    junk = [r["kind"] != "clean" for r in judged if r["quality"] == 0]
    assert sum(clean) >= 0.97 * len(clean) and sum(junk) >= 0.85 * len(junk)


def test_toxic_texts_are_found_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.judge(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1 and quality = 1"), "doc_id")
    found = {(r["lang"], r["toxic"]): r["found"] for r in judged.groupBy("lang", "toxic").agg(F.avg((F.col("kind") == "toxic").cast("int")).alias("found")).collect()}
    for lang in ("de", "en", "es", "fr"):
        assert found[lang, 1] >= 0.45 and found[lang, 0] <= 0.03, (lang, found)


def test_url_verdicts(spark):
    rows = [(1, "https://Shop.example.com/en/1?x", '<a href="http://bad.net/">'), (2, "http://www.example.com/en/", None), (3, "http://a.bad.net/es/1#t", ""),
            (4, None, None), (5, "no host", ""), (6, "http://friend.org/x", "<a href='http://a.bad.net/es/1'>"), (7, "http://quiet.org", "")]
    got = {r["page_id"]: r for r in linkrank.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert (got[1]["host"], got[1]["path"], got[1]["rule"], got[1]["verdict"]) == ("shop.example.com", "/en/1", "example.com/en/", "block")
    assert (got[2]["rule"], got[2]["verdict"]) == ("www.example.com/en/", "allow") and got[3]["rule"] == "net/es/"
    assert [(got[i]["host"], got[i]["rule"], got[i]["verdict"]) for i in (4, 5)] == [("", None, "allow")] * 2
    assert got[6]["verdict"] == "block" and got[7]["verdict"] == "allow"


def test_some_blocked_pages_do_not_block_their_host(spark):
    rows = [(0, "http://shop.net/es/1", ""), *[(i, f"http://shop.net/en/{i}", "") for i in range(1, 4)], (4, "http://other.org/", "")]
    got = {r["page_id"]: r["verdict"] for r in linkrank.judge_urls(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow"}


def test_ranks_reach_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(14)], "src string, dst string, weight double")
    got = {r["host"]: r["mass"] for r in linkrank.pagerank(links, spark.createDataFrame([("h0", 1.0)], "host string, mass double")).collect()}
    assert got == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(15)})


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none.parquet")
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(path)
    none = spark.read.parquet(path)
    bench = none.withColumnRenamed("doc_id", "item_id")
    file = bpe.word_tokenizer_file()
    for made in (linededup.drop_common_lines(none, linededup.build_index(none)), decontaminate.find_passages(none, bench), blocknames.group_copies(none),
                 nearjoin.near_copies(none), suffixdedup.remove_repeats(none), bpe.decode(bpe.encode(none, file), file), sharding.shard_documents(none),
                 ppm.score_texts(none, F.lit(True)), quality.judge(none),
                 linkrank.judge_urls(spark.createDataFrame([], "page_id int, url string, html string"))):
        assert made.collect() == []


def test_texts_far_from_any_wanted_id_are_not_moved(spark):
    docs = spark.range(20_000).select("id", F.lit("some text").alias("text"))
    near = quality._near_ids(docs, spark.createDataFrame([(i,) for i in range(0, 20_000, 1000)], "id bigint"))
    got = {r["id"] for r in near.select("id").collect()}
    assert got >= set(range(0, 20_000, 1000)) and len(got) < 40


def test_likely_words_hold_every_mark_of_toxic_texts(spark):
    # Invented texts: "zog" and "vex" stand for insults, the other words are shared by all texts.
    rows = [(i, f"zog vex word{i % 3} plain" if i % 10 == 0 else f"word{i % 3} plain", 0) for i in range(200)]
    docs = spark.createDataFrame(rows, "id bigint, text string, language bigint")
    said = docs.select("id", F.when(F.col("id") % 10 == 0, quality.TOXIC).otherwise(quality.CLEAN).alias("said"))
    words = quality.likely_words(docs, said)
    assert len(words) == 2
    votes = docs.join(said, "id").select("said", F.when(F.col("said") == quality.TOXIC, F.array(F.lit(0), F.lit(1))).otherwise(F.array().cast("array<int>")).alias("found"))
    assert quality.mark_uses(votes, 2).tolist() == [7, 7]
