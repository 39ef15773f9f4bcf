"""Semantic type inference, conversion checks and typed casts.

Rules:

* a numeric or boolean column is Numeric, a timestamp or date column is Date;
* a text column is Nominal when it has at most 10 distinct non-null values
  and they are less than a tenth of all rows; otherwise String.

Each function builds one aggregation over all columns, so a table is read
once per question, not once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semtab.functions import (
    DATE_FORMATS,
    is_number,
    nan_to_null,
    parse_date,
    parse_number,
    strip_blanks,
)
from semtab.schema import (
    DATE,
    NOMINAL,
    NOMINAL_DOMAIN_CAP,
    NOMINAL_MAX_DISTINCT,
    NOMINAL_MAX_RATIO,
    NUMERIC,
    STRING,
    storage_sem_type,
    with_sem_types,
)


def comparable(df: DataFrame, name: str):
    """Column as compared for distinct counts: NaN counts as null."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(c)
    return c


def infer_types(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: sem_type, exact n_unique and n_total.

    All distinct counts are computed in one aggregation job.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n_total")]
    aggs += [F.count_distinct(comparable(df, c)).alias(f"__u{i}") for i, c in enumerate(cols)]
    counts = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                 F.lit(storage_sem_type(df.schema[c].dataType)).cast("string").alias("stored"),
                 F.col(f"__u{i}").alias("n_unique"))
        for i, c in enumerate(cols)]))
    long = counts.select(F.col("__n_total").alias("n_total"), rows.alias("r"))
    n_u, n_t = F.col("r.n_unique"), F.col("n_total")
    nominal = (n_u <= NOMINAL_MAX_DISTINCT) & (n_t > 0) & (n_u / n_t < NOMINAL_MAX_RATIO)
    sem = F.coalesce(F.col("r.stored"), F.when(nominal, F.lit(NOMINAL)).otherwise(F.lit(STRING)))
    out = long.select(F.col("r.position").alias("position"), F.col("r.column_name").alias("column_name"),
                      sem.alias("sem_type"), n_u.alias("n_unique"), n_t.alias("n_total"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def few_values(value: Column) -> Column:
    """An aggregate: false only if a column surely has more than ``NOMINAL_MAX_DISTINCT`` different values.

    Every value sets one of 64 bits, so there are at least as many values as bits.
    The buffer is a single number, whatever the column holds.
    """
    bits = F.bit_or(F.when(value.isNotNull(), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(value), F.lit(64)).cast("int"))))
    return F.coalesce(F.bit_count(bits), F.lit(0)) <= NOMINAL_MAX_DISTINCT


def semantic_types(df: DataFrame) -> dict[str, str]:
    """Inferred semantic type per column, on the driver (one entry per column).

    As ``infer_types`` gives them, but values are only counted in columns that may
    have few of them; stored numbers and dates need no look at the rows at all.
    """
    types = {f.name: storage_sem_type(f.dataType) for f in df.schema.fields}
    text = [c for c, t in types.items() if t is None]
    if text:
        seen = df.agg(F.count(F.lit(1)), *[few_values(F.col(c)) for c in text]).first()
        few = [c for c, may in zip(text, seen[1:], strict=True) if may]
        counts = df.agg(*[F.size(F.collect_set(c)) for c in few]).first() if few and seen[0] else []
        nominal = {c for c, n in zip(few, counts, strict=False) if n <= NOMINAL_MAX_DISTINCT and n / seen[0] < NOMINAL_MAX_RATIO}
        types |= {c: NOMINAL if c in nominal else STRING for c in text}
    return types


def typed(df: DataFrame) -> DataFrame:
    """``df`` with inferred semantic types recorded in its schema metadata."""
    return with_sem_types(df, semantic_types(df))


def nominal_domain(df: DataFrame, columns: Sequence[str], cap: int = NOMINAL_DOMAIN_CAP,
                   table_name: str | None = None) -> DataFrame:
    """Value lists of the given columns, sorted by code point.

    A column with more than ``cap`` values is reported over the cap with an
    empty list; a column without values gets ``['_']``. Values are counted
    first so that only lists within the cap are ever collected.
    """
    if not columns:
        raise ValueError("no columns")
    values = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv"))
        .select("kv.column_name", "kv.value").where(F.col("value").isNotNull()).distinct())
    sizes = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"))
    small = values.join(sizes.where(F.col("n_values") <= cap), "column_name")
    lists = small.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("domain"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = (names.join(sizes, "column_name", "left").join(lists, "column_name", "left")
           .select("column_name",
                   F.when(F.coalesce(F.col("n_values"), F.lit(0)) == 0, F.array(F.lit("_")))
                   .when(F.col("n_values") > cap, F.array().cast("array<string>"))
                   .otherwise(F.col("domain")).alias("domain"),
                   F.coalesce(F.col("n_values"), F.lit(0)).cast("bigint").alias("n_values"),
                   (F.coalesce(F.col("n_values"), F.lit(0)) > cap).alias("over_cap")))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_check(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Can each text column become Numeric? Counts values that cannot.

    A value passes after commas become points and outer blanks go, if it is a
    plain number or an infinity.
    """
    columns = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs.append(F.count(v).alias(f"__c{i}"))
        aggs.append(F.count_if(v.isNotNull() & ~is_number(v, decimal_comma=True)).alias(f"__b{i}"))
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("n_checked"),
                 F.col(f"__b{i}").alias("n_invalid")) for i, c in enumerate(columns)]))
    return (one.select(rows.alias("r"))
            .select("r.column_name", "r.n_checked", "r.n_invalid",
                    (F.col("r.n_invalid") == 0).alias("valid")))


def date_check(df: DataFrame, columns: Sequence[str] | None = None,
               formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Can each text column become Date, and by which format?

    The first format that parses every non-null (trimmed) value wins. If none
    does, ``n_invalid`` counts the failures of the first format with fewest.
    """
    columns = list(columns) if columns is not None else string_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        for j, fmt in enumerate(formats):
            aggs.append(F.count_if(v.isNotNull() & parse_date(v, fmt).isNull()).alias(f"__f{i}_{j}"))
    one = df.agg(*aggs)
    out = []
    for i, c in enumerate(columns):
        fails = [F.col(f"__f{i}_{j}") for j in range(len(formats))]
        first_ok = F.lit(None).cast("string")
        for j in reversed(range(len(formats))):
            first_ok = F.when(fails[j] == 0, F.lit(formats[j])).otherwise(first_ok)
        fewest = F.least(*fails) if len(fails) > 1 else fails[0]
        out.append(F.struct(F.lit(c).alias("column_name"), first_ok.isNotNull().alias("valid"),
                            first_ok.alias("format"),
                            F.when(first_ok.isNotNull(), F.lit(0).cast("bigint"))
                            .otherwise(fewest).alias("n_invalid")))
    return one.select(F.explode(F.array(*out)).alias("r")).select("r.*")


def apply_types(df: DataFrame, choices: Mapping[str, tuple[str, str | None] | str]) -> DataFrame:
    """Convert columns to their chosen semantic types.

    ``choices`` maps a column to a type, or to ``(type, date_format)``.
    Numeric text is trimmed, commas become points and a plain number (or an
    infinity) becomes a double; anything else becomes null. Date text parses
    by its format to a timestamp, null when it does not parse. String and
    Nominal columns keep their values. The semantic type is recorded in the
    column metadata.
    """
    exprs = []
    for f in df.schema.fields:
        choice = choices.get(f.name)
        if choice is None:
            exprs.append(F.col(f.name))
            continue
        sem, fmt = (choice, None) if isinstance(choice, str) else choice
        c = F.col(f.name)
        if sem == NUMERIC and isinstance(f.dataType, T.StringType):
            c = parse_number(c, decimal_comma=True, allow_inf=True)
        elif sem == NUMERIC and isinstance(f.dataType, T.BooleanType):
            c = c.cast("double")
        elif sem == DATE and isinstance(f.dataType, T.StringType):
            c = parse_date(c, fmt or DATE_FORMATS[0])
        elif sem == DATE and isinstance(f.dataType, T.TimestampType):
            c = c.cast("timestamp_ntz")
        exprs.append(c.alias(f.name, metadata={**f.metadata, "sem_type": sem}))
    return df.select(*exprs)


def first_values(indexed: DataFrame, columns: Sequence[str], k: int = 5,
                 index: str = "row_index") -> DataFrame:
    """First ``k`` non-null values of each column by row position.

    The per-column top-k runs as a window with a rank limit, which Spark
    applies map-side before the shuffle.
    """
    stacked = indexed.select(index, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select(index, "kv.*").where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(index)
    return stacked.withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= k).drop("__k")


def valid_types(df: DataFrame, indexed: DataFrame, index: str = "row_index",
                formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Semantic types each column may be converted to.

    Numeric → Numeric, String, Nominal. Date → Date, String. Nominal →
    Nominal, String, and Numeric when every value is a number. String →
    String; Nominal when distinct values are under a tenth of the rows; Date
    when its first five values by position all parse with one format.
    ``indexed`` is ``df`` with a row index.
    """
    info = infer_types(df).collect()
    text_cols = [r.column_name for r in info if r.sem_type in (STRING, NOMINAL)]
    nominal_cols = [r.column_name for r in info if r.sem_type == NOMINAL]
    string_cols = [r.column_name for r in info if r.sem_type == STRING]

    numeric_ok: dict[str, bool] = {}
    if nominal_cols:
        row = df.agg(*[F.count_if(F.col(c).isNotNull() & ~is_number(F.col(c))).alias(c)
                       for c in nominal_cols]).first()
        numeric_ok = {c: row[c] == 0 for c in nominal_cols}
    date_ok: dict[str, bool] = {c: True for c in string_cols}
    if string_cols and text_cols:
        firsts = first_values(indexed, string_cols, 5, index)
        per_fmt = [F.bool_and(parse_date(F.col("value"), fmt).isNotNull()).alias(f"__d{j}")
                   for j, fmt in enumerate(formats)]
        for r in firsts.groupBy("column_name").agg(*per_fmt).collect():
            date_ok[r.column_name] = any(r[f"__d{j}"] for j in range(len(formats)))

    rows = []
    for r in info:
        c, sem = r.column_name, r.sem_type
        if sem == NUMERIC:
            allowed = [NUMERIC, STRING, NOMINAL]
        elif sem == DATE:
            allowed = [DATE, STRING]
        elif sem == NOMINAL:
            allowed = [NOMINAL, STRING] + ([NUMERIC] if numeric_ok.get(c, True) else [])
        else:
            allowed = [STRING]
            if r.n_total and r.n_unique / r.n_total < NOMINAL_MAX_RATIO:
                allowed.append(NOMINAL)
            if date_ok.get(c, True):
                allowed.append(DATE)
        rows += [(c, sem, a) for a in allowed]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, current_type string, allowed_type string")


def data_quality(df: DataFrame, columns: Sequence[str] | None = None,
                 null_tokens: Sequence[str] | None = None) -> DataFrame:
    """Per text column: nulls, blanks, null tokens, untrimmed values, numbers, dates."""
    from semtab.functions import QUALITY_NULL_TOKENS

    tokens = list(null_tokens or QUALITY_NULL_TOKENS)
    columns = list(columns) if columns is not None else string_columns(df)
    out = []
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        v = F.col(c)
        t = strip_blanks(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"__n{i}"),
            F.count_if(v.isNotNull() & (t == "")).alias(f"__b{i}"),
            F.count_if(v.isin(tokens)).alias(f"__t{i}"),
            F.count_if(v.isNotNull() & (v != t)).alias(f"__u{i}"),
            F.count_if(v.isNotNull() & is_number(v, decimal_comma=True)).alias(f"__x{i}"),
            F.count_if(v.isNotNull() & (parse_date(v, "yyyy-MM-dd").isNotNull()
                                        | parse_date(v, "dd/MM/yyyy").isNotNull())).alias(f"__d{i}"),
        ]
        out.append(F.struct(F.lit(c).alias("column_name"), F.col("__rows").alias("n_rows"),
                            F.col(f"__n{i}").alias("n_null"), F.col(f"__b{i}").alias("n_blank"),
                            F.col(f"__t{i}").alias("n_null_token"), F.col(f"__u{i}").alias("n_untrimmed"),
                            F.col(f"__x{i}").alias("n_number"), F.col(f"__d{i}").alias("n_date")))
    return df.agg(*aggs).select(F.explode(F.array(*out)).alias("r")).select("r.*")


def approx_distinct(df: DataFrame, table_name: str | None = None, rsd: float = 0.01,
                    exact_below: int = 100) -> DataFrame:
    """Approximate distinct counts of every column, exact for small ones.

    All columns are stacked into one (column, value) long form and a
    HyperLogLog++ sketch (relative error ``rsd``) is kept per column: one
    narrow sketch per group aggregates far faster than one wide row holding
    every column's sketch. Values are compared in a text form that is
    one-to-one with the value (NaN as null, -0.0 as 0.0). Columns whose
    estimate is under ``exact_below`` get an exact count in a second pass;
    their values are few, so that pass is cheap.
    """
    cols = df.columns

    def text(c: str):
        v = comparable(df, c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        return v.cast("string")

    items = [F.struct(F.lit(i).alias("i"), text(c).alias("v")) for i, c in enumerate(cols)]
    long = df.select(F.explode(F.array(*items)).alias("kv")).select("kv.i", "kv.v")
    approx = {cols[r.i]: r.n for r in long.groupBy("i").agg(
        F.approx_count_distinct("v", rsd).alias("n")).collect()}
    n_total = df.count()
    small = [c for c in cols if approx.get(c, 0) < exact_below]
    if small:
        ex = df.agg(*[F.count_distinct(comparable(df, c)).alias(c) for c in small]).first()
        for c in small:
            approx[c] = ex[c]
    rows = [(c, int(approx.get(c, 0)), int(n_total)) for c in cols]
    out = df.sparkSession.createDataFrame(
        rows, "column_name string, approx_unique bigint, n_total bigint")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def validate_conversion(df: DataFrame, requests: Mapping[str, str],
                        formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """Check requested type changes in one aggregation.

    Rows: column_name, requested_type, valid, n_invalid. A missing column is
    invalid; String and Nominal are always valid; Numeric needs every value
    to be a number once commas become points (a numeric column already is);
    Date needs one format to parse every value of a text column (a date
    column already is). Between stored numbers and stored dates a change is
    refused, with all values counted as invalid.
    """
    aggs, plan = [], []
    for i, (c, t) in enumerate(requests.items()):
        if c not in df.columns:
            plan.append((c, t, "missing", None))
            continue
        dtype = df.schema[c].dataType
        v = F.col(c)
        if t == NUMERIC and isinstance(dtype, T.StringType):
            aggs.append(F.count_if(v.isNotNull() & ~is_number(v, decimal_comma=True)).alias(f"__v{i}"))
            plan.append((c, t, "count", f"__v{i}"))
        elif t == DATE and isinstance(dtype, T.StringType):
            fails = [F.count_if(v.isNotNull() & parse_date(v, f).isNull()) for f in formats]
            aggs.append((F.least(*fails) if len(fails) > 1 else fails[0]).alias(f"__v{i}"))
            plan.append((c, t, "count", f"__v{i}"))
        elif {t, storage_sem_type(dtype)} == {DATE, NUMERIC}:
            filled = ~F.isnan(v) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(True)
            aggs.append(F.count_if(v.isNotNull() & filled).alias(f"__v{i}"))
            plan.append((c, t, "refused", f"__v{i}"))
        else:
            plan.append((c, t, "valid", None))
    row = df.agg(*aggs).first() if aggs else None
    out = []
    for c, t, how, name in plan:
        if how == "count":
            bad = int(row[name])
            out.append((c, t, bad == 0, bad))
        else:
            out.append((c, t, how == "valid", int(row[name]) if how == "refused" else 0 if how == "valid" else None))
    return df.sparkSession.createDataFrame(
        out, "column_name string, requested_type string, valid boolean, n_invalid bigint")
