"""Link-graph judgement of hosts: trust and distrust spread over links between hosts.

Path rules settle the pages they fit. For all other pages their host decides:
personalised PageRank from the hosts of allowed pages follows links forwards
(who is linked from trusted hosts earns trust), and from the hosts of blocked
pages backwards (who links to blocked hosts earns distrust). Distrust counts only where it
outweighs what the unblocked pages of the same hosts spread, and the background:
what a host would get if distrust started from all hosts alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from semtab.llm.stored import discard, stored
from semtab.session import materialize, read_table

#: Verdict, host (and its subdomains), start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Share of a host's rank that its links pass on.
DAMPING = 0.85
#: Hosts or links of a graph that one task handles.
PART_ROWS = 1_000_000


def host_of(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith(f".{on}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(on + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """Weighted links ``src``, ``dst`` between hosts.

    A page links to the hosts of its absolute links. A subdomain and the domain
    it belongs to vouch for each other, with the weight of one link a page.
    """
    found = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)(?:href|src)\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    links = (pages.where(F.contains(F.col(html), F.lit("//")))
             .select(F.col(host).alias("src"), F.explode(found).alias("link"))
             .select("src", host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link"))
                                    .otherwise(F.col("link"))).alias("dst")).groupBy("src", "dst").count())
    parent = F.regexp_extract(host, r"^[^.]+\.([^.]+\..+)$", 1)
    family = pages.groupBy(F.col(host).alias("src"), parent.alias("dst")).count()
    back = family.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "count")
    return (links.union(family).union(back).where("src != '' and dst != '' and src != dst")
            .groupBy("src", "dst").agg(F.sum("count").cast("double").alias("weight")))


def pagerank(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-4, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank from ``seeds``: ``host`` and a rank for each other column, which holds the mass at the start.

    Rounds go on until four of them change the ranks by less than ``tolerance`` in
    sum and reach no further host. Ranks are stored every four rounds, in as many
    files as the graph needs, and those of earlier rounds are removed.
    """
    kinds = [c for c in seeds.columns if c != "host"]
    out = links.groupBy("src").agg(F.sum("weight").alias("out"))
    shares = stored(links.join(out, "src").select("src", "dst", (damping * F.col("weight") / F.col("out")).alias("share")), "link-shares")
    parts = -(-max(shares.count(), seeds.count(), 1) // PART_ROWS)
    start = stored(seeds.select("host", *[((1 - damping) * F.col(k)).alias(k) for k in kinds]).coalesce(parts), "rank-start")
    ranks, old, before = start, None, None
    while True:
        for _ in range(4):
            moved = shares.join(ranks, shares["src"] == ranks["host"]).select(F.col("dst").alias("host"), *[(F.col(k) * F.col("share")).alias(k) for k in kinds])
            ranks = start.union(moved).groupBy("host").agg(*[F.sum(k).alias(k) for k in kinds]).coalesce(parts)
        ranks = stored(ranks, "ranks")  # keeps plans short
        if old is not None:
            discard(old)
        old = ranks
        # Ranks only grow from round to round, so the growth of their sum is the summed change.
        now = ranks.agg(F.count(F.lit(1)), F.sum(sum(F.col(k) for k in kinds))).first()
        if before and now[0] == before[0] and (now[1] or 0) - (before[1] or 0) < tolerance:
            discard(shares, start)
            return ranks
        before = now


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.5,
               url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    Distrust starts from blocked pages. A host is blocked if distrust makes up more
    than ``threshold`` of all that reaches it (trust, distrust, and what the other
    pages of hosts with blocked ones spread the same way), and is more than the
    background from other hosts; a host that none reaches is allowed. A null url,
    or one without ``://``, has an empty host and path, fits no rule and is
    allowed. Columns already named like the new ones are replaced.
    """
    new = {"host": host_of(F.col(url)), "path": path_of(F.col(url))}
    named = pages.withColumns(new).withColumn("__rule", best_rule(F.col("host"), F.col("path"), rules))
    counts = materialize(named.groupBy("host").agg(
        F.count_if(F.col("__rule.verdict") == "allow").alias("allow"),
        F.count_if(F.col("__rule.verdict") == "block").alias("block"), F.count(F.lit(1)).alias("pages")).where("host != ''"))
    all_ = counts.agg(F.sum("allow"), F.sum("block")).first()
    links = materialize(host_links(named.select("host", F.col(html).alias("html"))))
    hosts = materialize(counts.select("host").union(links.select("src")).union(links.select("dst")).distinct().join(counts, "host", "left").na.fill(0))
    n = hosts.count()
    # Both directions are followed at once: a host stands in the graph once for each.
    ahead, back = (lambda c: F.concat(F.lit(">"), c)), (lambda c: F.concat(F.lit("<"), c))
    both = links.select(ahead("src").alias("src"), ahead("dst").alias("dst"), "weight").union(links.select(back("dst"), back("src"), "weight"))
    zero, blocked = F.lit(0.0), F.lit(float(all_[1] or 1))
    seeds = hosts.where("allow > 0").select(ahead("host").alias("host"), (F.col("allow") / F.lit(float(all_[0] or 1))).alias("trust"),
                                            zero.alias("distrust"), zero.alias("spared"), zero.alias("level")).union(
        hosts.select(back("host"), zero, F.col("block") / blocked, F.when(F.col("block") > 0, (F.col("pages") - F.col("block")) / blocked).otherwise(0.0),
                     F.lit(1.0 / max(n, 1))))
    ranks = pagerank(both, seeds).groupBy(F.expr("substring(host, 2)").alias("host")).agg(*[F.sum(k).alias(k) for k in ("trust", "distrust", "spared", "level")])
    others = F.col("level") - (1 - DAMPING) / max(n, 1)  # without the host's own start
    bad = ranks.where((F.col("distrust") > threshold * (F.col("trust") + F.col("distrust") + F.col("spared"))) & (F.col("distrust") > others)) \
        .select("host", F.lit("block").alias("__host"))
    keep = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return (named.join(materialize(bad), "host", "left")
            .select(*[F.col(f"`{c}`") for c in keep], "host", "path", F.col("__rule.rule").alias("rule"),
                    F.coalesce("__rule.verdict", "__host", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its host, path, the path rule that fits and the verdict."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
