"""CSV and ARFF folders: write a DataFrame out and read it back with its types.

Both sinks write a folder of part files in parallel. An ARFF folder has its
header as the first part file (``part-00000``) and data lines in the rest,
so concatenating the parts in name order gives one valid ARFF file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from semtab.functions import parse_date
from semtab.functions.dates import supported_format
from semtab.schema import DATE, NOMINAL, NOMINAL_DOMAIN_CAP, NUMERIC, STRING
from semtab.sources.arff_lines import DEFAULT_DATE_FORMAT, check_records

# Timestamp text in CSV files: microseconds kept.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Date format written for ARFF DATE attributes: microseconds kept.
ARFF_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _csv_options(header: bool = True) -> dict[str, str]:
    return {"header": str(header).lower(), "sep": ",", "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "timestampFormat": CSV_TIMESTAMP_FORMAT,
            "nullValue": "", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder: header line, comma, "-quoting with doubled quotes, nulls empty."""
    df.write.mode(mode).options(**_csv_options()).option("quoteAll", "false").csv(path)


def csv_line(columns: Sequence[str]) -> Column:
    """The columns of a row as one line of CSV, written as ``write_csv`` writes it."""
    return F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), _csv_options())


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with the given column types.

    Quoted cells may span lines, so records are read whole.
    """
    opts = _csv_options()
    opts.pop("lineSep")
    return spark.read.schema(schema).options(**opts).option("multiLine", "true") \
        .option("mode", "FAILFAST").csv(path)


@dataclass
class ArffAttribute:
    """One ARFF attribute: name, type token, value list, date format."""

    name: str
    arff_type: str  # NUMERIC, STRING, DATE or NOMINAL
    domain: list[str] = field(default_factory=list)
    date_format: str | None = None


def arff_attributes(df: DataFrame, types: dict[str, str], domains: dict[str, list[str]] | None = None,
                    over_cap: Sequence[str] = (), cap: int | None = NOMINAL_DOMAIN_CAP) -> list[ArffAttribute]:
    """Attributes from semantic types; Nominal columns with more than ``cap`` values are written as STRING.

    Without ``domains``, the value lists come from the columns. ``cap=None``
    declares every value, however many there are.
    """
    if domains is None:
        nominal = [c for c in df.columns if types.get(c) == NOMINAL]
        domains, over_cap = column_domains(df, nominal, cap)
    out = []
    for c in df.columns:
        sem = types.get(c, STRING)
        if sem == NUMERIC:
            out.append(ArffAttribute(c, "NUMERIC"))
        elif sem == DATE:
            out.append(ArffAttribute(c, "DATE", date_format=ARFF_DATE_FORMAT))
        elif sem == NOMINAL and c not in over_cap and (cap is None or len(domains.get(c, [])) <= cap):
            out.append(ArffAttribute(c, "NOMINAL", list(domains.get(c) or ["_"])))
        else:
            out.append(ArffAttribute(c, "STRING"))
    return out


def column_domains(df: DataFrame, columns: Sequence[str], cap: int | None) -> tuple[dict[str, list[str]], list[str]]:
    """Sorted different values of each column, and the columns with more than ``cap`` of them."""
    domains, over = {}, []
    for c in columns:
        values = df.select(F.col(f"`{c}`").cast("string").alias("v")).where("v is not null").distinct()
        found = [r.v for r in (values if cap is None else values.limit(cap + 1)).collect()]
        if cap is not None and len(found) > cap:
            over.append(c)
        else:
            domains[c] = sorted(found)
    return domains, over


def _quote(text: str) -> str:
    esc = text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") \
        .replace("\r", "\\r").replace("\t", "\\t")
    return f"'{esc}'"


def header_lines(relation: str, attributes: Sequence[ArffAttribute]) -> list[str]:
    """The ARFF header as text lines, ending with @data."""
    lines = [f"@relation {_quote(relation)}", ""]
    for a in attributes:
        if a.arff_type == "NOMINAL":
            spec = "{" + ",".join(_quote(v) for v in a.domain) + "}"
        elif a.arff_type == "DATE":
            spec = f"DATE {_quote(a.date_format or DEFAULT_DATE_FORMAT)}"
        else:
            spec = a.arff_type
        lines.append(f"@attribute {_quote(a.name)} {spec}")
    lines += ["", "@data"]
    return lines


def quoted(c: Column) -> Column:
    """Text as an ARFF token in single quotes, with backslash escapes."""
    esc = c
    for a, b in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        esc = F.replace(esc, F.lit(a), F.lit(b))
    return F.concat(F.lit("'"), esc, F.lit("'"))


def encode_cell(c: Column, dtype: T.DataType, attr: ArffAttribute) -> Column:
    """One cell as ARFF text; null (and NaN) as ``?``."""
    if attr.arff_type == "NUMERIC":
        if isinstance(dtype, T.StringType):
            from semtab.functions import parse_number
            x = parse_number(c, decimal_comma=True, allow_inf=True)
        elif isinstance(dtype, T.BooleanType):
            x = c.cast("int")
        else:
            x = c
        if isinstance(dtype, (T.DoubleType, T.FloatType, T.StringType)):
            x = F.when(~F.isnan(x), x)
        text = x.cast("string")
    elif attr.arff_type == "DATE":
        if isinstance(dtype, T.StringType):
            ts = parse_date(c, attr.date_format or DEFAULT_DATE_FORMAT) \
                if supported_format(attr.date_format or "") else c.try_cast("timestamp_ntz")
        else:
            ts = c
        fmt = ARFF_DATE_FORMAT if not isinstance(dtype, T.StringType) else (attr.date_format or ARFF_DATE_FORMAT)
        text = quoted(F.date_format(ts, fmt))
    else:
        text = quoted(c.cast("string"))
    return F.coalesce(text, F.lit("?"))


def write_arff(df: DataFrame, path: str, relation: str,
               attributes: Sequence[ArffAttribute]) -> None:
    """Write an ARFF folder: header part first, then data lines in parallel.

    The header is a one-row DataFrame placed before the data in a union, so it
    lands in the first part file; data partitions follow unchanged.
    """
    spark = df.sparkSession
    by_name = {a.name: a for a in attributes}
    line = F.concat_ws(",", *[encode_cell(F.col(f.name), f.dataType, by_name[f.name])
                              for f in df.schema.fields])
    header = spark.createDataFrame([("\n".join(header_lines(relation, attributes)),)], "value string")
    header.coalesce(1).unionByName(df.select(line.alias("value"))).write.text(path)


def read_arff_header(spark: SparkSession, path: str) -> tuple[str, list[ArffAttribute]]:
    """Relation and attributes from the header of an ARFF folder or file.

    Only header-shaped lines (``@relation``, ``@attribute``, ``@data``) of the
    first file are brought to the driver: their number is bounded by the
    number of attributes, whatever the size of the data.
    """
    from semtab.sources.arff_lines import parse_header

    text = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("f"))
    first = text.agg(F.min("f")).first()[0]
    head = (text.where((F.col("f") == first) & F.col("value").rlike(r"(?i)^\s*@(relation|attribute|data)"))
            .select("value").collect())
    lines = []
    for r in head:
        if r.value.strip().lower().startswith("@data"):
            break
        lines.append(r.value)
    rows = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)],
                                 "file_id bigint, line_no bigint, text string")
    relations, attributes = parse_header(rows)
    rel = relations.first()
    kinds = {NUMERIC: "NUMERIC", DATE: "DATE", NOMINAL: "NOMINAL"}
    attrs = [ArffAttribute(a.attribute, kinds.get(a.declared_type, "STRING"), list(a.domain or []),
                           a.date_format)
             for a in attributes.orderBy("position").collect()]
    return (rel.relation if rel else ""), attrs


def read_arff(spark: SparkSession, path: str, schema: T.StructType | None = None,
              with_quarantine: bool = False):
    """Read an ARFF folder or file; values cast to ``schema`` when given.

    Without a schema, Numeric attributes become doubles, Date attributes
    timestamps and the rest text. The declared types (and value lists of
    Nominal attributes) are recorded in the schema metadata. Records that
    break the declaration are left out (returned apart when
    ``with_quarantine``).
    """
    relation, attrs = read_arff_header(spark, path)
    kinds = {"NUMERIC": NUMERIC, "DATE": DATE, "NOMINAL": NOMINAL, "STRING": STRING}
    # The header ends at the first @data line of the first file; later lines are records, whatever they start with.
    text = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("f"), F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"))
    first = text.agg(F.min("f")).first()[0]
    end = text.where((F.col("f") == first) & F.col("value").rlike(r"(?i)^\s*@data\s*$")).agg(F.min("at").alias("at")).first()["at"]
    if end is None:
        text = text.limit(0)
    else:
        in_head = (F.col("f") == first) & (F.col("at") <= F.struct(*[F.lit(x).cast("bigint") for x in end]))
        text = text.where(~in_head)
    data = text.where(~F.col("value").rlike(r"^\s*%") & (F.trim(F.col("value")) != ""))
    checked = check_records(data.select(F.col("value").alias("text")), declared=[(kinds[a.arff_type], a.domain, a.date_format) for a in attrs])
    good = checked.where(F.col("reason").isNull())
    cols = []
    for i, a in enumerate(attrs):
        v = F.col("values")[i]
        if a.arff_type == "NUMERIC":
            out = v.try_cast("double")
        elif a.arff_type == "DATE":
            fmt = a.date_format or DEFAULT_DATE_FORMAT
            out = parse_date(v, fmt) if supported_format(fmt) else \
                F.try_to_timestamp(v, F.lit(fmt)).cast("timestamp_ntz")
        else:
            out = v
        if schema is not None and a.name in schema.fieldNames():
            out = out.cast(schema[a.name].dataType)
        cols.append(out.alias(a.name))
    from semtab.schema import with_sem_types

    result = with_sem_types(good.select(*cols), {a.name: kinds[a.arff_type] for a in attrs},
                            {a.name: a.domain for a in attrs if a.arff_type == "NOMINAL"})
    if with_quarantine:
        return result, checked.where(F.col("reason").isNotNull()).select("text", "reason")
    return result


def _sample_lines(spark: SparkSession, path: str, chars: int = 8192) -> list[str]:
    """The first lines of the first file under ``path``, up to ``chars`` characters.

    A bounded read: only the leading lines of one file reach the driver.
    """
    text = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("f"))
    first = text.agg(F.min("f")).first()[0]
    if first is None:
        return []
    rows = text.where(F.col("f") == first).select("value").limit(chars + 1).collect()
    out, used = [], 0
    for r in rows:
        used += len(r.value) + 1
        if used > chars + 1:
            break
        out.append(r.value)
    return out


def detect_dialect(spark: SparkSession, path: str, sep: str | None = None,
                   header: bool | None = None) -> tuple[str, bool, bool]:
    """Delimiter, header flag and whether quoted cells span lines, for a CSV path.

    The user's choices win; otherwise the rules of the line loader are run on
    the first 8,192 characters of the first file. Whether cells span lines is
    read from the whole data.
    """
    import datetime as dt

    from semtab.sources.csv_lines import dialects

    lines = _sample_lines(spark, path)
    files = spark.createDataFrame([(1, "sample.csv", dt.datetime(2000, 1, 1), sep, header)],
                                  "file_id bigint, file_name string, uploaded_at timestamp, "
                                  "sep_choice string, header_choice boolean")
    rows = spark.createDataFrame([(1, i + 1, t.rstrip("\r").lstrip("﻿") if i == 0 else t.rstrip("\r"))
                                  for i, t in enumerate(lines)], "file_id bigint, line_no bigint, text string")
    d = dialects(files, rows).first()
    # A record goes on in the next line exactly after a line with an odd number of quotes; all lines are looked at.
    quotes = F.char_length("value") - F.char_length(F.replace(F.col("value"), F.lit('"'), F.lit("")))
    multiline = bool(spark.read.text(path).where(quotes % 2 == 1).limit(1).count())
    return (d.delimiter if d else ","), (d.has_header if d else True), multiline


def load_csv(spark: SparkSession, path: str, sep: str | None = None, header: bool | None = None,
             null_tokens: Sequence[str] | None = None) -> DataFrame:
    """Load CSV files as a typed table.

    The dialect comes from the user or the file's start (``detect_dialect``).
    Cells are read as text, null tokens become null, and each column gets the
    physical type a CSV reader infers without date parsing (bigint, double,
    boolean or text), checked in one aggregation over all columns. Headerless
    files get the names ``Coluna_0 ... Coluna_{n-1}``. Records that span
    lines are read whole only when some line leaves a quote open, so ordinary
    files stay splittable. Semantic types are recorded in the schema.
    """
    from semtab.functions import CSV_NULL_TOKENS, is_boolean_text, is_integer_text, is_number, null_if_token
    from semtab.operators.typing import typed

    delim, has_header, multiline = detect_dialect(spark, path, sep, header)
    reader = (spark.read.option("sep", delim).option("header", str(has_header).lower())
              .option("quote", '"').option("escape", '"').option("multiLine", str(multiline).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "PERMISSIVE").option("nullValue", ""))
    if multiline:
        # the whole-record reader guesses the line end from the first line;
        # fix it to LF and drop a CR left at the end of a line below
        reader = reader.option("lineSep", "\n")
    raw = reader.csv(path)
    names = [c.rstrip("\r").lstrip("\ufeff") for c in raw.columns] if has_header \
        else [f"Coluna_{i}" for i in range(len(raw.columns))]
    last = raw.columns[-1] if raw.columns else None
    raw = raw.select(*[(F.regexp_replace(F.col(f"`{c}`"), "\r$", "") if c == last else F.col(f"`{c}`")).alias(n)
                       for c, n in zip(raw.columns, names)])
    tokens = list(null_tokens or CSV_NULL_TOKENS)
    cells = raw.select(*[null_if_token(F.col(f"`{c}`"), tokens).alias(c) for c in raw.columns])
    checks = []
    for i, c in enumerate(cells.columns):
        v = F.col(f"`{c}`")
        checks += [F.count(v).alias(f"n{i}"),
                   F.count_if(v.isNotNull() & ~is_integer_text(v)).alias(f"i{i}"),
                   F.count_if(v.isNotNull() & ~is_number(v)).alias(f"d{i}"),
                   F.count_if(v.isNotNull() & ~is_boolean_text(v)).alias(f"b{i}")]
    stats = cells.agg(*checks).first()
    out = []
    for i, c in enumerate(cells.columns):
        v = F.col(f"`{c}`")
        if stats[f"n{i}"] == 0 or stats[f"d{i}"] == 0 and stats[f"i{i}"] > 0:
            out.append(F.trim(v).try_cast("double").alias(c))
        elif stats[f"i{i}"] == 0:
            out.append(F.trim(v).try_cast("bigint").alias(c))
        elif stats[f"b{i}"] == 0:
            out.append((F.lower(v) == "true").alias(c))
        else:
            out.append(v.alias(c))
    return typed(cells.select(*out))


def load(spark: SparkSession, path: str, sep: str | None = None, header: bool | None = None) -> DataFrame:
    """Load by extension: ``.csv`` or ``.arff`` in any case; other files are refused."""
    name = path.lower().rstrip("/")
    if name.endswith(".csv"):
        return load_csv(spark, path, sep, header)
    if name.endswith(".arff"):
        return read_arff(spark, path)
    raise ValueError(f"neither .csv nor .arff: {path}")


def save(df: DataFrame, path: str, relation: str | None = None,
         attributes: Sequence[ArffAttribute] | None = None, cap: int | None = NOMINAL_DOMAIN_CAP) -> str:
    """Save by extension: ``.csv`` writes CSV, anything else ARFF. Returns the format.

    ``cap`` is the most values that a Nominal column may declare before it becomes STRING (None: no limit).
    """
    if path.lower().rstrip("/").endswith(".csv"):
        write_csv(df, path)
        return "csv"
    if attributes is None:
        from semtab.operators.typing import semantic_types

        attributes = arff_attributes(df, semantic_types(df), cap=cap)
    write_arff(df, path, relation or "dataset", attributes)
    return "arff"
