"""Two-table merge with null-safe keys, column mapping and size checks.

``merge`` joins a primary and a secondary table on one or more keys. The
secondary key is renamed to the primary key's name; a null key matches a
null key; other columns present on both sides get ``_base1`` / ``_base2``
suffixes. Everything is checked on the schema before a plan is built: key
type families, rename clashes and suffix clashes fail early.

Null-safe equality stays an equi-join in Spark (the join keys become
``coalesce(k, default), isnull(k)``), so Catalyst keeps its hash and
sort-merge strategies and AQE may split a hot key — null included — across
tasks. Size questions (``merge_size``, ``join_size``) count rows per key on
each side first and join the counts, so a hot key costs one row, never the
product of its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semtab.operators.rows import number_rows, with_row_index
from semtab.schema import key_family

JOIN_KINDS = {"inner": "inner", "left": "left", "right": "right", "outer": "full",
              "full": "full", "cross": "cross"}


class MergeError(ValueError):
    """A merge request that cannot be run as given."""


@dataclass(frozen=True)
class MergePlan:
    """Resolved names of a merge: keys, renamed and suffixed columns."""

    left_keys: list[str]
    right_keys: list[str]
    left_out: dict[str, str]
    right_out: dict[str, str]


def _float_key(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def resolve(left: DataFrame, right: DataFrame, on: str | Sequence[str] | None,
            how: str = "inner", mapping: Mapping[str, str] | None = None,
            suffixes: tuple[str, str] = ("_base1", "_base2")) -> MergePlan:
    """Check a merge request against both schemas and name every output column.

    ``mapping`` maps secondary column names to primary ones; a primary key
    without a mapping is looked up by the same name on the secondary side.
    """
    if how not in JOIN_KINDS:
        raise MergeError(f"unknown join kind {how!r}")
    mapping = dict(mapping or {})
    keys = [] if on is None else ([on] if isinstance(on, str) else list(on))
    keys = [k for k in keys if k]
    cross = how == "cross" or not keys
    if len(set(left.columns)) != len(left.columns) or len(set(right.columns)) != len(right.columns):
        raise MergeError("duplicate column names")
    inverse = {}
    for sec, prim in mapping.items():
        inverse.setdefault(prim, sec)
    lk, rk = [], []
    if not cross:
        for k in keys:
            r = inverse.get(k, k)
            if k not in left.columns:
                raise MergeError(f"primary key {k!r} missing")
            if r not in right.columns:
                raise MergeError(f"secondary key {r!r} missing")
            lf, rf = key_family(left.schema[k].dataType), key_family(right.schema[r].dataType)
            if lf != rf:
                raise MergeError(f"key {k!r}: {lf} cannot be compared with {rf}")
            if r != k and k in right.columns:
                raise MergeError(f"renaming {r!r} to {k!r} clashes with an existing column")
            lk.append(k)
            rk.append(r)
    right_names = {c: (lk[rk.index(c)] if c in rk else c) for c in right.columns}
    shared = {c for c in left.columns if c not in lk} & {
        right_names[c] for c in right.columns if c not in rk}
    left_out = {c: (c if c in lk else (c + suffixes[0] if c in shared else c)) for c in left.columns}
    right_out = {c: right_names[c] + suffixes[1] if right_names[c] in shared else right_names[c]
                 for c in right.columns if c not in rk}
    names = [left_out[c] for c in left.columns] + list(right_out.values())
    for c in shared:
        for s in (c + suffixes[0], c + suffixes[1]):
            if s in left.columns or s in right.columns:
                raise MergeError(f"suffixed name {s!r} already exists")
    if len(set(names)) != len(names):
        raise MergeError("output column names clash")
    return MergePlan(lk, rk, left_out, right_out)


def _null_safe(a: Sequence[str], b: Sequence[str]) -> Column:
    cond = None
    for x, y in zip(a, b):
        c = F.col(x).eqNullSafe(F.col(y))
        cond = c if cond is None else cond & c
    return cond


def _outer_join(lsel: DataFrame, rsel: DataFrame, lk: list[str], rk: list[str], hot_rows: int, kind: str) -> DataFrame:
    """Full or one-sided outer join that splits hot keys over many tasks.

    Adaptive execution does not split a side that may be filled with nulls:
    both sides of a full join, one of a one-sided join. Keys with more than
    ``hot_rows`` rows on a side (found from per-key counts, so their number
    is at most the row count over ``hot_rows``) are taken apart: keys present
    on both sides are joined as an inner join salted across tasks (the larger
    side's rows get a salt, the smaller side's rows are copied once per salt,
    so every pair still meets once); keys present on one side only pass
    through unmatched, or are left out where the join asks for a partner.
    Other keys take the plain outer join.
    """
    plain = _null_safe(lk, rk)
    found = hot_keys(lsel, rsel, lk, rk, hot_rows)
    rows = found.collect()  # at most (rows of both sides) / hot_rows rows
    if not rows:
        return lsel.join(rsel, plain, kind)
    hot = F.broadcast(lsel.sparkSession.createDataFrame(rows, found.schema))
    hk = [c for c in found.columns if c.startswith("__h")]
    lf = lsel.join(hot, _null_safe(lk, hk), "left").drop(*hk)
    rf = rsel.join(hot, _null_safe(rk, hk), "left").drop(*hk)
    extra = ["__a", "__b", "__s"]
    is_hot = F.col("__s").isNotNull()
    cold = lf.where(~is_hot).drop(*extra).join(rf.where(~is_hot).drop(*extra), plain, kind)
    both = is_hot & (F.col("__a") > 0) & (F.col("__b") > 0)
    pairs = salted_join(lf.where(both).drop(*extra), rf.where(both).drop(*extra), lk, rk, hot)
    out = cold.unionByName(pairs)
    if kind != "right":
        out = out.unionByName(lf.where(is_hot & (F.col("__b") == 0)).drop(*extra), allowMissingColumns=True)
    if kind != "left":
        out = out.unionByName(rf.where(is_hot & (F.col("__a") == 0)).drop(*extra), allowMissingColumns=True)
    return out


def _stream_static_join(lsel: DataFrame, rsel: DataFrame, lk: list[str], rk: list[str],
                        hot_rows: int) -> DataFrame:
    """Inner join of a stream with a static table, salting the static side's hot keys.

    Micro-batches run without adaptive execution, so a key with many static
    rows would meet its stream rows on one task. Static keys over
    ``hot_rows`` rows (found from per-key counts) get their static rows
    copied once per salt; each stream row of such a key takes one salt at
    random, so every pair still meets exactly once.
    """
    stream_left = lsel.isStreaming
    static, sk = (rsel, rk) if stream_left else (lsel, lk)
    counts = key_counts(static, sk, "__n").where(F.col("__n") > hot_rows).collect()
    plain = _null_safe(lk, rk)
    if not counts:
        return lsel.join(rsel, plain, "inner")
    spark = static.sparkSession
    fields = [T.StructField(f"__h{i}", static.schema[k].dataType) for i, k in enumerate(sk)]
    fields.append(T.StructField("__s", T.IntegerType()))
    rows = [tuple(r[f"__k{i}"] for i in range(len(sk))) + (-(-r["__n"] // hot_rows),)
            for r in counts]
    # one row per hot key: at most (static rows) / hot_rows rows
    hot_df = F.broadcast(spark.createDataFrame(rows, T.StructType(fields)))
    hk = [f"__h{i}" for i in range(len(sk))]

    def tag(df: DataFrame, keys: list[str], copies: bool) -> DataFrame:
        j = df.join(hot_df, _null_safe(keys, hk), "left").drop(*hk)
        salt = (F.when(F.col("__s").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("__s") - 1))
                if copies else
                F.array(F.when(F.col("__s").isNull(), F.lit(0))
                        .otherwise(F.floor(F.rand(29) * F.col("__s")).cast("int"))))
        return j.select(*df.columns, F.explode(salt).alias("__salt_" + ("c" if copies else "r")))

    lt = tag(lsel, lk, not stream_left)
    rt = tag(rsel, rk, stream_left)
    salt_l = "__salt_" + ("r" if stream_left else "c")
    salt_r = "__salt_" + ("c" if stream_left else "r")
    return lt.join(rt, plain & (F.col(salt_l) == F.col(salt_r)), "inner").drop(salt_l, salt_r)


def hot_keys(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
             hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows on either side, with both counts and a salt count.

    Built from per-key counts; the result has at most (rows of both sides) /
    ``hot_rows`` rows. Columns: ``__h0..``, ``__a``, ``__b``, ``__s``.
    """
    a = key_counts(left, left_keys, "__a")
    b = key_counts(right, right_keys, "__b").select(
        *[F.col(f"__k{i}").alias(f"__m{i}") for i in range(len(right_keys))], "__b")
    n = len(left_keys)
    j = a.join(b, _null_safe([f"__k{i}" for i in range(n)], [f"__m{i}" for i in range(n)]), "full")
    big = F.greatest(F.coalesce("__a", F.lit(0)), F.coalesce("__b", F.lit(0)))
    return j.where(big > hot_rows).select(
        *[F.coalesce(F.col(f"__k{i}"), F.col(f"__m{i}")).alias(f"__h{i}") for i in range(n)],
        F.coalesce("__a", F.lit(0)).alias("__a"), F.coalesce("__b", F.lit(0)).alias("__b"),
        F.ceil(big / F.lit(hot_rows)).cast("int").alias("__s"))


def salted_join(lsel: DataFrame, rsel: DataFrame, lk: list[str], rk: list[str], hot: DataFrame,
                how: str = "inner") -> DataFrame:
    """Inner join where the keys listed in ``hot`` are spread over ``__s`` salts.

    For each hot key the side with more rows takes one salt per row at
    random and the other side's rows are copied once per salt, so every pair
    meets exactly once; other keys keep salt 0. Works for batch and streaming
    inputs, as long as ``hot`` stays the same for the life of a stream.
    """
    hk = [c for c in hot.columns if c.startswith("__h")]
    table = F.broadcast(hot)

    def tag(df: DataFrame, keys: list[str], mine: str, other: str, name: str) -> DataFrame:
        j = df.join(table, _null_safe(keys, hk), "left")
        hot_here = F.col("__s").isNotNull()
        salted = hot_here & (F.col(mine) >= F.col(other)) if mine == "__a" else hot_here & (F.col(mine) > F.col(other))
        salt = (F.when(~hot_here, F.array(F.lit(0)))
                .when(salted, F.array(F.floor(F.rand(31) * F.col("__s")).cast("int")))
                .otherwise(F.sequence(F.lit(0), F.col("__s") - 1)))
        return j.select(*df.columns, F.explode(salt).alias(name))

    lt = tag(lsel, lk, "__a", "__b", "__salt_l")
    rt = tag(rsel, rk, "__b", "__a", "__salt_r")
    return lt.join(rt, _null_safe(lk, rk) & (F.col("__salt_l") == F.col("__salt_r")), how) \
        .drop("__salt_l", "__salt_r")


def merge(left: DataFrame, right: DataFrame, on: str | Sequence[str] | None,
          how: str = "inner", mapping: Mapping[str, str] | None = None,
          suffixes: tuple[str, str] = ("_base1", "_base2"), hot_rows: int = 5_000_000) -> DataFrame:
    """Merge ``left`` (primary) with ``right`` (secondary).

    Output columns: the keys, the other primary columns, then the other
    secondary columns, in table order. For a right merge the key comes from
    the secondary row; for an outer merge from the primary row when present.
    ``how='cross'`` or an empty key gives every pair of rows. Hot keys are
    split across tasks by adaptive execution (inner), or by salting keys with
    more than ``hot_rows`` rows (left, right, full outer, and the static
    side of a stream-static inner merge).
    """
    plan = resolve(left, right, on, how, mapping, suffixes)
    l_alias = {c: f"__l{i}" for i, c in enumerate(left.columns)}
    r_alias = {c: f"__r{i}" for i, c in enumerate(right.columns)}
    # NaN keys are missing keys: they match like null
    lsel = left.select(*[(_float_key(left, c) if c in plan.left_keys else F.col(c)).alias(l_alias[c])
                         for c in left.columns])
    rsel = right.select(*[(_float_key(right, c) if c in plan.right_keys else F.col(c)).alias(r_alias[c])
                          for c in right.columns])
    kind = JOIN_KINDS[how]
    if not plan.left_keys:
        joined = lsel.crossJoin(rsel)
        cols = ([F.col(l_alias[c]).alias(plan.left_out[c]) for c in left.columns]
                + [F.col(r_alias[c]).alias(n) for c, n in plan.right_out.items()])
        return _carry_meta(joined.select(*cols), left, right, plan)
    cond = None
    for lk, rk in zip(plan.left_keys, plan.right_keys):
        c = F.col(l_alias[lk]).eqNullSafe(F.col(r_alias[rk]))
        cond = c if cond is None else cond & c
    lk_a, rk_a = [l_alias[k] for k in plan.left_keys], [r_alias[k] for k in plan.right_keys]
    if kind in ("full", "left", "right") and not (lsel.isStreaming or rsel.isStreaming):
        joined = _outer_join(lsel, rsel, lk_a, rk_a, hot_rows, kind)
    elif kind == "inner" and lsel.isStreaming != rsel.isStreaming:
        joined = _stream_static_join(lsel, rsel, lk_a, rk_a, hot_rows)
    else:
        joined = lsel.join(rsel, cond, kind)
    cols = []
    for c in left.columns:
        if c in plan.left_keys:
            rk = plan.right_keys[plan.left_keys.index(c)]
            lcol, rcol = F.col(l_alias[c]), F.col(r_alias[rk])
            if kind == "right":
                key = rcol
            elif kind == "full":
                # matched pairs have equal keys; an unmatched secondary row brings its own
                key = F.coalesce(lcol, rcol)
            else:
                key = lcol
            cols.append(key.alias(c))
    cols += [F.col(l_alias[c]).alias(plan.left_out[c]) for c in left.columns if c not in plan.left_keys]
    cols += [F.col(r_alias[c]).alias(n) for c, n in plan.right_out.items()]
    return _carry_meta(joined.select(*cols), left, right, plan)


def ordered_merge(left: DataFrame, right: DataFrame, on: str | Sequence[str] | None, how: str = "inner",
                  mapping: Mapping[str, str] | None = None, suffixes: tuple[str, str] = ("_base1", "_base2")) -> DataFrame:
    """``merge`` with its rows numbered in table order: ``row_no`` from 1, then the merged columns.

    Inner, left and cross merges follow the primary rows' stored order, right
    merges the secondary rows'; among partners of one row, the other table's
    order decides. An outer merge is ordered by its keys first. Both tables must
    read their files directly, so that rows have a stored place.
    """
    names = [*resolve(left, right, on, how, mapping, suffixes).left_keys]
    merged = merge(with_row_index(left, "__left_place"), with_row_index(right, "__right_place"), on, how, mapping, suffixes)
    order = ["__right_place", "__left_place"] if how == "right" else ["__left_place", "__right_place"]
    return number_rows(merged, names + order if JOIN_KINDS[how] == "full" else order).drop("__left_place", "__right_place")


def _carry_meta(df: DataFrame, left: DataFrame, right: DataFrame, plan: MergePlan) -> DataFrame:
    """Re-attach semantic types: primary types win, suffixed columns keep theirs."""
    meta = {}
    for c in left.columns:
        if left.schema[c].metadata:
            meta[plan.left_out[c]] = left.schema[c].metadata
    for c, n in plan.right_out.items():
        if right.schema[c].metadata and n not in meta:
            meta[n] = right.schema[c].metadata
    for c, m in meta.items():
        if c in df.columns:
            df = df.withMetadata(c, m)
    return df


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key value, null included, NaN as null."""
    return (df.select(*[_float_key(df, k).alias(f"__k{i}") for i, k in enumerate(keys)])
            .groupBy(*[f"__k{i}" for i in range(len(keys))])
            .agg(F.count(F.lit(1)).alias(name)))


def join_size(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
              right_keys: Sequence[str]) -> DataFrame:
    """Exact sizes of the inner, left, right and outer merges, in one row.

    Both sides are reduced to one row per key before they meet, so the work
    is bounded by the number of distinct keys, whatever the key skew.
    """
    if len(left_keys) != len(right_keys):
        raise MergeError("key lists differ in length")
    a = key_counts(left, left_keys, "__a")
    b = key_counts(right, right_keys, "__b")
    b = b.select(*[F.col(f"__k{i}").alias(f"__m{i}") for i in range(len(right_keys))], "__b")
    cond = None
    for i in range(len(left_keys)):
        c = F.col(f"__k{i}").eqNullSafe(F.col(f"__m{i}"))
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full")
    inner = F.coalesce(F.sum(F.col("__a") * F.col("__b")), F.lit(0))
    only_a = F.coalesce(F.sum(F.when(F.col("__b").isNull(), F.col("__a"))), F.lit(0))
    only_b = F.coalesce(F.sum(F.when(F.col("__a").isNull(), F.col("__b"))), F.lit(0))
    sums = j.agg(inner.alias("i"), only_a.alias("a"), only_b.alias("b"))
    return sums.select(F.col("i").cast("bigint").alias("inner_rows"),
                       (F.col("i") + F.col("a")).cast("bigint").alias("left_rows"),
                       (F.col("i") + F.col("b")).cast("bigint").alias("right_rows"),
                       (F.col("i") + F.col("a") + F.col("b")).cast("bigint").alias("outer_rows"))


def merge_size(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Exact row counts of the four keyed merges, without building them."""
    plan = resolve(left, right, on, "inner", mapping)
    return join_size(left, right, plan.left_keys, plan.right_keys)


def merge_check(left: DataFrame, right: DataFrame, left_indexed: DataFrame,
                right_indexed: DataFrame, key: str, right_key: str | None = None,
                sample: int = 10000, index: str = "row_index") -> DataFrame:
    """Check a merge before running it: distinct keys and size estimates.

    ``n = min(sample, rows of each side)``. The distinct values among the first
    ``n`` non-null keys of each side (by row position) are intersected;
    ``common`` is their number. Estimates: inner ``common * rows_left /
    max(1, n)``, left ``rows_left``, right ``rows_right``, outer
    ``rows_left + rows_right - common``, cross the product. The first ``n``
    keys are a distributed take-ordered of ``n`` rows per side.
    """
    right_key = right_key or key
    resolve(left, right, key, "inner", {right_key: key} if right_key != key else None)
    stats_l = left.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct(_float_key(left, key)).alias("uniq")).first()
    stats_r = right.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(_float_key(right, right_key)).alias("uniq")).first()
    n = min(sample, stats_l.rows, stats_r.rows)

    both_integral = all(isinstance(d.schema[c].dataType, T.IntegralType)
                        for d, c in ((left, key), (right, right_key)))
    as_type = "bigint" if both_integral else (
        "double" if key_family(left.schema[key].dataType) == "number" else "string")

    def first_keys(ix: DataFrame, k: str) -> DataFrame:
        kc = _float_key(ix, k)
        return (ix.where(kc.isNotNull()).orderBy(index).limit(n)
                .select(kc.cast(as_type).alias("k")).distinct())

    common = first_keys(left_indexed, key).intersect(first_keys(right_indexed, right_key)).count() if n else 0
    rows_l, rows_r = stats_l.rows, stats_r.rows
    est = {
        "inner": int(common * rows_l / max(1, n)),
        "left": rows_l,
        "right": rows_r,
        "outer": rows_l + rows_r - common,
        "cross": rows_l * rows_r,
    }
    data = [(k, stats_l.uniq, stats_r.uniq, n, common, v, common > 0) for k, v in est.items()]
    return left.sparkSession.createDataFrame(
        data, "join_kind string, primary_unique bigint, secondary_unique bigint, sample_n bigint, "
              "common_in_sample bigint, estimated_rows bigint, common_keys_found boolean")


def common_columns(left: DataFrame, right: DataFrame, mapping: Mapping[str, str] | None = None) -> list[str]:
    """Names on both sides, and primary names that a mapping gives to an existing secondary column, sorted."""
    mapped = {to for of, to in (mapping or {}).items() if of in right.columns and to in left.columns}
    return sorted((set(left.columns) & set(right.columns)) | mapped)


def check_mapping(left_types: Mapping[str, str], right_types: Mapping[str, str],
                  mapping: Mapping[str, str]) -> list[str]:
    """Problems of a column mapping (secondary name -> primary name); empty when fine.

    Both columns must exist and their semantic types must be compatible: equal,
    or String with Nominal.
    """
    from semtab.schema import types_compatible

    problems = []
    for sec, prim in mapping.items():
        if not sec or not prim:
            problems.append("empty column name")
        elif prim not in left_types:
            problems.append(f"primary column {prim!r} missing")
        elif sec not in right_types:
            problems.append(f"secondary column {sec!r} missing")
        elif not types_compatible(left_types[prim], right_types[sec]):
            problems.append(f"{sec!r} ({right_types[sec]}) cannot map to {prim!r} ({left_types[prim]})")
    return problems


def merge_preview(left_indexed: DataFrame, right_indexed: DataFrame, on: str | Sequence[str] | None,
                  how: str = "inner", mapping: Mapping[str, str] | None = None, rows: int = 100,
                  shown: int = 10, index: str = "row_index") -> DataFrame:
    """Merge of the first ``rows`` rows of each side, first ``shown`` rows as text.

    Sides carry a row index (``rows.with_row_index`` or
    ``rows.head_by_position``); merged rows are ordered by the primary
    position, then the secondary one, and numbered from 1.
    """
    from pyspark.sql import Window

    from semtab.functions import display_text

    li = left_indexed.where(F.col(index) < rows).withColumnRenamed(index, "__lpos")
    ri = right_indexed.where(F.col(index) < rows).withColumnRenamed(index, "__rpos")
    merged = merge(li, ri, on, how, mapping)
    keep = [c for c in merged.columns if c not in ("__lpos", "__rpos")]
    top = merged.orderBy("__lpos", "__rpos").limit(shown)
    order = Window.orderBy(F.col("__lpos").asc_nulls_last(), F.col("__rpos").asc_nulls_last())
    return top.select(F.row_number().over(order).cast("int").alias("row_no"),
                      *[display_text(F.col(c), merged.schema[c].dataType).alias(c) for c in keep])
