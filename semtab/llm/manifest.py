"""Merkle manifest of a table: one digest that vouches for every row, and proofs for single rows.

Rows are the leaves of a tree for each group of the table, in a given order.
Every ``FAN`` neighbouring nodes are hashed into a node of the next level until
one is left, the group's root; the group roots, in group order, form one more
tree whose root stands for the whole table.

Nodes are labelled with the interval of leaf ranks that they cover. Containment of
intervals then says which nodes lie above which: each level's families are joined
with the families of the level above, whose intervals start in the same bucket, and
what a parent's interval holds besides a node's own are that node's siblings.
No join has a hot key, since a family has at most ``FAN`` members at any level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semtab.session import materialize

#: Neighbouring nodes that are hashed together.
FAN = 16
_PATH = "array<struct<left:string,right:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row as lower-case hex: each value as its UTF-8 length, a colon and its text; ``-`` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``low``, their rank from 0 in their group, and ``leaves``, the group's number of rows.

    Nulls come first, as a group and in the order; text is ordered bytewise. Rows
    are range-partitioned, so that a group of any size spreads over many tasks;
    only one row for each group and task is counted in a window.
    """
    keys = [F.col(f"`{c}`") for c in (group, *order)]
    at = F.monotonically_increasing_id()
    rows = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", at))
    parts = rows.groupBy(F.col(f"`{group}`").alias("__group"), F.shiftright("at", 33).alias("__part")).agg(
        F.min("at").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    whole = Window.partitionBy("__group")
    before = F.sum("__rows").over(whole.orderBy("__part")) - F.col("__rows")
    parts = parts.withColumns({"__before": before, "leaves": F.sum("__rows").over(whole)})
    same = F.col(f"`{group}`").eqNullSafe(F.col("__group")) & (F.shiftright("at", 33) == F.col("__part"))
    return (rows.join(parts, same).withColumn("low", F.col("at") - F.col("__first") + F.col("__before"))
            .drop("at", "__group", "__part", "__first", "__rows", "__before"))


def _families(nodes: DataFrame, span: int) -> DataFrame:
    """Up to ``FAN`` neighbouring nodes each as one row: the node above them, covering ``low`` to ``high``, and its ``members``."""
    return (nodes.groupBy("group", "leaves", F.expr(f"low div {span}").alias("bucket"))
            .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest", "row"))).alias("members"))
            .select("group", "leaves", F.get("members.low", F.lit(0)).alias("low"), F.element_at("members.high", -1).alias("high"),
                    F.sha2(F.array_join("members.digest", ""), 256).alias("digest"), "members"))


def _beside(members: Column, low: Column, high: Column) -> Column:
    """A step of a proof: digests in a parent's interval to the left and to the right of one node's interval."""
    digests = lambda keep: F.array_join(F.transform(F.filter(members, keep), lambda m: m["digest"]), "")
    return F.struct(digests(lambda m: m["high"] <= low).alias("left"), digests(lambda m: m["low"] >= high).alias("right"))


def _tree(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Roots of all groups (``group``, ``digest``) and the families of each level.

    ``leaves``: ``group``, ``low``, ``leaves``, ``digest`` and ``row``, anything to carry along.
    """
    nodes = leaves.withColumn("high", F.col("low") + 1)
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    roots, levels, span = nodes.where("leaves = 1").select("group", "digest"), [], 1
    while span < most:
        span *= FAN
        levels.append(materialize(_families(nodes.where(F.col("leaves") > span // FAN), span)))
        nodes = levels[-1].withColumn("row", F.lit(None))
        roots = roots.union(nodes.where(F.col("leaves") <= span).select("group", "digest"))
    return roots, levels


def _attach(leaves: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``row``, ``path`` and the columns of ``above`` for every leaf.

    ``above`` has one row for each group: ``group``, the ``path`` that goes on from
    the group's root, and columns to pass down.
    """
    passed = [c for c in above.columns if c not in ("group", "path")]
    same_group = lambda one, other: one["group"].eqNullSafe(other["group"])
    alone = leaves.where("leaves = 1")
    done = alone.join(above, same_group(alone, above)).select("row", "path", *passed)
    parents = None
    for level in reversed(range(len(levels))):
        family, span = levels[level], FAN ** (level + 1)
        top = family.where(F.col("leaves") <= span)
        known = top.join(above, same_group(top, above)).select(top["group"], "low", "high", "members", "path", *passed)
        if parents is not None:
            child, up = family.where(F.col("leaves") > span).alias("child"), parents.alias("up")
            within = (F.col("child.group").eqNullSafe(F.col("up.group"))
                      & (F.expr(f"child.low div {span * FAN}") == F.expr(f"up.low div {span * FAN}"))
                      & (F.col("up.low") <= F.col("child.low")) & (F.col("child.high") <= F.col("up.high")))
            step = _beside(F.col("up.members"), F.col("child.low"), F.col("child.high"))
            known = known.union(child.join(up, within).select(
                "child.group", "child.low", "child.high", "child.members", F.concat(F.array(step), "up.path"), *[f"up.{c}" for c in passed]))
        parents = known
    if parents is None:
        return done
    each = parents.select("members", "path", *passed, F.explode("members").alias("leaf"))
    step = _beside(F.col("members"), F.col("leaf.low"), F.col("leaf.high"))
    return done.union(each.select("leaf.row", F.concat(F.array(step), "path"), *passed))


def prove(rows: DataFrame, group: str, order: Sequence[str], digest: str) -> DataFrame:
    """``rows`` with ``group_root``, ``table_root`` and ``path``, the proof that links a row's digest to both.

    ``path`` has a step for each level from the row up to the table's root: the
    digests beside the node, joined, left and right of it. ``fold`` works a root out
    from it. Groups may be null, rows may repeat (each is a leaf of its own; ties in
    ``order`` are broken by the digest), and an empty table gives no rows. Columns
    that already have one of the new names are replaced.
    """
    new = ("group_root", "table_root", "path")
    kept = [c for c in rows.columns if c.lower() not in new]
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    lone = rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{digest}`").alias("digest"), row.alias("row"),
                       F.struct(*[F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order)]).alias("place"))
    leaves = materialize(ranked(lone, "group", ["place", "digest"]).drop("place"))
    roots, levels = _tree(leaves)

    every = roots.select(F.lit(0).alias("group"), "digest", F.struct("group", F.col("digest").alias("root")).alias("row"))
    upper = materialize(ranked(every.withColumn("place", F.col("row.group")), "group", ["place"]).drop("place"))
    top, upper_levels = _tree(upper)
    above = top.select("group", F.array().cast(_PATH).alias("path"), F.col("digest").alias("table_root"))
    groups = _attach(upper, upper_levels, above).select(
        "row.group", "path", F.col("row.root").alias("group_root"), "table_root")
    return _attach(leaves, levels, groups).select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)], "group_root", "table_root", "path")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its proof; the row is intact if it is the table's root."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def beside(path: Column) -> Column:
    """All digests of a proof end to end: level by level upwards, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
