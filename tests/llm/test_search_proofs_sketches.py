"""Word search, Merkle proofs and fingerprints against plain-Python versions, on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from semtab.llm import manifest, search, sketches

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _texts(n: int = 300) -> list[str | None]:
    """Texts with rare and frequent words, copies, an empty, a null, a wordless and a very long one."""
    rng = random.Random(5)
    say = lambda k: " ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(k))
    made = [say(rng.randint(1, 80)) for _ in range(n)]
    return [*made, made[0], made[0], "", None, "-- !", say(20_000), "İstanbul ÉÉ 文字 w1", "W1 w1-W1"]


def _expected(docs, items, top):
    counts = {i: Counter(TERMS.findall((t or "").translate(LOW))) for i, t in docs}
    size = {i: sum(c.values()) for i, c in counts.items()}
    some, every = sum(n > 0 for n in size.values()), sum(size.values())
    df = Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = []
        for i, c in counts.items():
            norm = 25 + (75 * size[i] * some) // max(1, every)
            scores.append((-sum(n * math.floor(1000 * math.log((2 * some + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm))
                                for t, n in Counter(TERMS.findall((text or "").translate(LOW))).items() if t in c), i))
        yield from ((item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top]) if s < 0)


@pytest.mark.parametrize(("shard", "stretch", "short"), [(1 << 16, 512, 1 / 32), (40, 7, 1 / 4), (40, 7, 0)])
def test_search_finds_the_best_documents(spark, monkeypatch, shard, stretch, short):
    for name, value in (("SHARD_DOCS", shard), ("STRETCH", stretch), ("SHORT", short), ("BLOCK_QUERIES", 3)):
        monkeypatch.setattr(search, name, value)
    docs = [(7 * i % 401, t) for i, t in enumerate(_texts())]
    items = [(1, docs[5][1]), (2, "w1 w2 w2 W3"), (2, "w400"), (4, None), (5, "unseen words"), (None, docs[9][1]), (7, "w1 " * 50)]
    index = search.build_index(spark.createDataFrame(docs, "doc_id int, text string").withColumn("score", F.lit(1)))
    found = search.search(index, spark.createDataFrame(items, "item_id int, text string"), top=4)
    assert Counter(map(tuple, found.collect())) == Counter(_expected(docs, items, 4))


def test_search_in_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert search.search(search.build_index(none), items).count() == 0
    some = search.build_index(spark.createDataFrame([(1, "word")], "doc_id int, text string"))
    assert search.search(some, items.limit(0)).count() == 0


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _roots(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


def test_proofs_lead_to_the_root_and_changes_do_not(spark):
    sizes = {None: 1, "": 17, "b": 300, "é": 16, "z": 2}
    rows = [(i, g, f"text {i}") for g, n in sizes.items() for i in range(n)] + [(None, "b", None), (3, "b", "text 3")]
    df = spark.createDataFrame(rows, "n int, source string, path string").withColumns(
        {"digest": manifest.row_digest([F.col("n"), F.col("path")]), "low": F.lit("kept")})
    got = manifest.prove(df, "source", ["n"], "digest").withColumns(
        {"root": manifest.fold(F.col("digest"), F.col("path")), "other": manifest.fold(F.lit("0" * 64), F.col("path"))}).collect()
    leaf = lambda r: _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    subs = {g: _roots([leaf(r) for r in sorted((r for r in rows if r[1] == g), key=order)]) for g in sizes}
    root = _roots([subs[g] for g in sorted(subs, key=lambda g: (g is not None, (g or "").encode()))])
    assert len(got) == len(rows) and {r["table_root"] for r in got} == {root} == {r["root"] for r in got}
    assert all(r["group_root"] == subs[r["source"]] and r["other"] != root and r["low"] == "kept" for r in got)
    assert manifest.prove(df.limit(0), "source", ["n"], "digest").count() == 0
    one = manifest.prove(df.where("source = 'z' and n = 0"), "source", ["n"], "digest").first()
    assert one["path"] == [] and one["table_root"] == one["group_root"] == one["digest"]


def _shingles(text: str | None) -> set:
    words = TERMS.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_what_texts_share(spark):
    rng = random.Random(2)
    say = lambda k: [f"w{rng.randrange(10 ** 6)}" for _ in range(k)]
    base = say(3000)
    pairs = [(base, base[:1500] + say(1500)), (base[:700], base), (base[:90], base[:90]), (base[:60], say(60)), (base[:3], base[:3]), (base[:50], base[:40]), ([], base[:4]), ([], [])]
    df = spark.createDataFrame([(i, " ".join(a), " ".join(b).upper()) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    a, b = sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))
    rows = df.select("i", "a", "b", a.alias("x"), b.alias("y")).select(
        "*", sketches.resemblance(F.col("x"), F.col("y")).alias("near"), sketches.containment(F.col("x"), F.col("y")).alias("within"),
        sketches.distinct_shingles(F.col("x")).alias("n")).collect()
    for r in rows:
        one, two = _shingles(r["a"]), _shingles(r["b"])
        small = len(one) < 128 and len(two) < 128  # fingerprints that hold everything are exact
        assert r["near"] == pytest.approx(len(one & two) / len(one | two) if one | two else 1, abs=1e-9 if small else 0.12), r["i"]
        assert r["within"] == pytest.approx(len(one & two) / len(one) if one else 1, abs=1e-9 if small else 0.25), r["i"]
        assert r["n"] == pytest.approx(len(one), rel=1e-9 if len(one) < 128 else 0.3), r["i"]
        assert r["x"] == sorted(set(r["x"])) and len(r["x"]) == min(128, len(one))


def test_fingerprints_of_parts_merge(spark):
    texts = _texts()
    df = spark.createDataFrame([(i % 3 if i % 3 else None, t) for i, t in enumerate(texts)] + [(9, None)], "part int, text string")
    merged = sketches.merge(df.select("part", sketches.sketch(F.col("text")).alias("sketch")), ["part"])
    got = {r["part"]: r["sketch"] for r in merged.collect()}
    every = df.select("part", F.explode(sketches.sketch(F.col("text"), size=10 ** 6)).alias("h")).distinct().collect()
    assert got == {p: sorted(r["h"] for r in every if r["part"] == p)[:128] for p in (None, 1, 2, 9)}
    assert len({r["s"] for r in df.where("part = 9").select(sketches.as_text(sketches.sketch(F.col("text"))).alias("s")).collect()}) == 1
