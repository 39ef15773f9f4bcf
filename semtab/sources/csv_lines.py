"""CSV files stored as text lines in a table, loaded as one long cell table.

Input: a catalogue of uploaded files (``file_id``, ``file_name``, the user's
delimiter and header choices) and their lines (``file_id``, ``line_no``,
``text``). Output: one row per cell of every data record of every CSV file.

How a file is rebuilt, as Spark jobs:

1. Lines are deduplicated on (file, line number); a trailing CR and a leading
   byte-order mark are dropped.
2. The dialect comes from the user's choice or from the file's first 8,192
   characters (a per-file top-k, taken map-side before the shuffle).
3. Each line gets its quoting transition (does it end inside a quoted cell,
   starting outside or inside one) from regular expressions; a two-level scan
   (``semtab.sources.scan``) turns the transitions into each line's state and
   record number without putting a whole file on one task.
4. Single-line records are used as they are; only lines of multi-line records
   are grouped. A record left open at the end of its file is quarantined
   without being assembled.
5. Records are cut into cells with a quote-aware pattern, unquoted, matched
   to the header and null tokens become null. Records with more cells than
   columns are quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from semtab.functions import CSV_NULL_TOKENS, is_boolean_text, is_integer_text, is_number, null_if_token
from semtab.operators.typing import few_values
from semtab.schema import NOMINAL, NOMINAL_MAX_DISTINCT, NOMINAL_MAX_RATIO, NUMERIC, STRING
from semtab.session import materialize
from semtab.sources.scan import two_state_scan

# Delimiters tried when the user gave none, in tie-breaking order.
CANDIDATE_DELIMITERS = [",", "\t", ";", "|", ":"]
# Every delimiter a file may use: the candidates plus a space (user choice only).
ALL_DELIMITERS = CANDIDATE_DELIMITERS + [" "]
# Names of delimiters a user may pick in words.
DELIMITER_WORDS = {"tab": "\t", "espaço": " "}
SAMPLE_CHARS = 8192


def _lit_class(d: str) -> str:
    return "\\" + d if d in "\\]^-[" else d


def _lit(d: str) -> str:
    return "\\" + d if d in "\\|.^$*+?()[]{}" else d


def _patterns(d: str) -> dict[str, str]:
    """Quote-aware patterns for one delimiter (double-quote quoting, "" inside)."""
    D, C = _lit(d), _lit_class(d)
    body = r'[^"]*+(?:""[^"]*+)*+'
    field = rf'(?:"{body}"[^{C}]*|[^"{C}][^{C}]*|)'
    return {
        # starting outside quotes, the line ends inside an open quoted cell
        "open_from_out": rf'^(?:{field}{D})*"{body}$',
        # starting inside a quoted cell, the line ends inside one
        "open_from_in": rf'^{body}(?:$|"[^{C}]*(?:{D}{field})*{D}"{body}$)',
        # one cell of a complete record, with its leading delimiter; the
        # record gets a delimiter in front so no match is ever empty
        "cell": rf'(?s){D}("{body}"[^{C}]*|[^{C}]*)',
    }


def resolve_delimiter(choice: Column) -> Column:
    """The user's delimiter choice as a character; words map to TAB and space."""
    out = choice
    for word, ch in DELIMITER_WORDS.items():
        out = F.when(choice == word, F.lit(ch)).otherwise(out)
    return out


def _by_delim(delim: Column, make) -> Column:
    """Apply a per-delimiter expression chosen by the row's delimiter."""
    out = None
    for d in ALL_DELIMITERS:
        e = make(d)
        out = F.when(delim == d, e) if out is None else out.when(delim == d, e)
    return out


def split_cells(text: Column, delim: Column) -> Column:
    """Cells of a complete record, still quoted, as an array of text.

    Only records with a quote need the pattern; the others are cut at every delimiter.
    """
    plain = F.split(text, F.when(delim == "|", F.lit(_lit("|"))).otherwise(delim), -1)
    quoted = _by_delim(delim, lambda d: F.regexp_extract_all(
        F.concat(F.lit(d), text), F.lit(_patterns(d)["cell"]), 1))
    return F.when(delim.isin(ALL_DELIMITERS) & ~F.contains(text, F.lit('"')), plain).otherwise(quoted)


def unquote(cell: Column) -> Column:
    """A quoted cell loses its quotes and "" becomes "; text after the closing quote is kept."""
    inner = F.regexp_extract(cell, r'(?s)^"([^"]*+(?:""[^"]*+)*+)"', 1)
    tail = F.regexp_extract(cell, r'(?s)^"[^"]*+(?:""[^"]*+)*+"(.*)$', 1)
    return F.when(cell.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)) \
        .otherwise(cell)


def _ends(col: str) -> Column:
    return F.lower(F.col("file_name")).endswith(col)


def file_lines_of(files: DataFrame, lines: DataFrame, extension: str) -> DataFrame:
    """Lines of the files with ``extension`` (any case), deduplicated and cleaned.

    A line delivered twice (same file and line number) counts once; a
    trailing CR is dropped, and a byte-order mark at the start of a file's
    first line.
    """
    # Lines of other files are left out before anything is shuffled.
    lines = lines.join(files.where(_ends(extension)).select("file_id"), "file_id", "left_semi")
    uniq = lines.dropDuplicates(["file_id", "line_no"])
    # Few files hold a mark, so their first lines are a small table.
    marked = F.max(F.startswith("text", F.lit("\ufeff")))
    first = lines.groupBy("file_id").agg(F.min("line_no").alias("__first"), marked.alias("__marked")).where("__marked").drop("__marked")
    text = F.regexp_replace(F.col("text"), "\r$", "")
    text = F.when(F.col("line_no") == F.col("__first"), F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return uniq.join(first, "file_id", "left").select("file_id", "line_no", text.alias("text"))


def _sample(lines: DataFrame) -> DataFrame:
    """The complete lines within the first 8,192 characters of each file.

    Characters are first summed per block of line numbers, which shrinks before
    the shuffle. Only blocks that begin inside the sample go on, each with what
    stands before it, so no window sees more than one block, however long the file is.
    """
    block = F.floor(F.col("line_no") / SAMPLE_CHARS)
    sizes = lines.groupBy("file_id", block.alias("__block")).agg(
        F.sum(F.char_length("text") + 1).alias("__chars"), F.count(F.lit(1)).alias("__lines"), F.max("line_no").alias("__end_line"))
    blocks = Window.partitionBy("file_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before, lines_before = (F.coalesce(F.sum(c).over(blocks), F.lit(0)) for c in ("__chars", "__lines"))
    last = F.max("__end_line").over(Window.partitionBy("file_id"))
    starts = sizes.select("file_id", "__block", before.alias("__before"), lines_before.alias("__lines_before"),
                          last.alias("__last")).where(F.col("__before") <= SAMPLE_CHARS)
    w = Window.partitionBy("file_id", "__block").orderBy("line_no")
    top = (lines.withColumn("__block", block).join(starts, ["file_id", "__block"])
           .select("*", (F.col("__lines_before") + F.row_number().over(w)).alias("__r"),
                   (F.col("__before") + F.sum(F.char_length("text") + 1).over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("__end")))
    # a line is complete when its newline is inside the sample, or it ends the file
    keep = (F.col("__end") <= SAMPLE_CHARS) | ((F.col("__end") - 1 <= SAMPLE_CHARS) & (F.col("line_no") == F.col("__last")))
    return top.where(keep).select("file_id", "line_no", "text", F.col("__r").alias("rank"))


def dialects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Delimiter and header flag of every CSV file.

    Delimiter: the user's choice, else the candidate that occurs outside
    double quotes the same non-zero number of times on the most sample lines
    (ties by candidate order), else a comma. Header: the user's choice, else
    false when some body column of the sample is numeric and every numeric
    body column's first cell is a number too; true otherwise.
    """
    csv_files = files.where(_ends(".csv"))
    sample = materialize(_sample(lines))
    unq = F.when(F.contains("text", F.lit('"')), F.regexp_replace("text", r'"[^"]*"', "")).otherwise(F.col("text"))
    cand = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(d).alias("d"))
                              for i, d in enumerate(CANDIDATE_DELIMITERS)]))
    counts = (sample.select("file_id", unq.alias("u")).select("file_id", "u", cand.alias("c"))
              .select("file_id", F.col("c.i").alias("i"),
                      (F.char_length("u") - F.char_length(F.replace(F.col("u"), F.col("c.d"), F.lit("")))).alias("k"))
              .where(F.col("k") > 0))
    score = (counts.groupBy("file_id", "i", "k").agg(F.count(F.lit(1)).alias("lines"))
             .groupBy("file_id", "i").agg(F.max("lines").alias("best")))
    pick = score.groupBy("file_id").agg(F.min(F.struct((-F.col("best")).alias("s"), F.col("i").alias("i"))).alias("p"))
    sniff = F.element_at(F.array(*[F.lit(d) for d in CANDIDATE_DELIMITERS]), F.col("p.i") + 1)
    delim = (csv_files.select("file_id", "sep_choice", "header_choice")
             .join(pick, "file_id", "left")
             .select("file_id", "header_choice",
                     F.coalesce(resolve_delimiter(F.col("sep_choice")), sniff, F.lit(",")).alias("delimiter")))

    # A header chosen by the user needs no look at the cells.
    cells = (sample.join(delim.where("header_choice is null").select("file_id", "delimiter"), "file_id")
             .select("file_id", "rank", F.posexplode(split_cells(F.col("text"), F.col("delimiter"))).alias("pos", "cell"))
             .select("file_id", "rank", "pos", unquote(F.col("cell")).alias("cell"))
             .select("file_id", "rank", "pos", "cell", is_number(F.col("cell")).alias("num")))
    non_empty = (F.col("cell") != "") & ~F.col("cell").isin(CSV_NULL_TOKENS)
    body, num = F.col("rank") > 1, F.col("num")
    per_col = cells.groupBy("file_id", "pos").agg(
        F.count_if(body & non_empty).alias("filled"),
        F.count_if(body & non_empty & ~num).alias("not_num"),
        F.max(F.when(~body, num)).alias("first_num"))
    numeric_col = (F.col("filled") > 0) & (F.col("not_num") == 0)
    votes = per_col.groupBy("file_id").agg(
        F.count_if(numeric_col).alias("numeric_cols"),
        F.count_if(numeric_col & F.coalesce(F.col("first_num"), F.lit(False))).alias("numeric_first"))
    sniffed = ~((F.col("numeric_cols") > 0) & (F.col("numeric_cols") == F.col("numeric_first")))
    return (delim.join(votes, "file_id", "left")
            .select("file_id", "delimiter",
                    F.coalesce(F.col("header_choice"), sniffed, F.lit(True)).alias("has_header")))


def column_names(cells: Column) -> Column:
    """Names from header cells: a repeated name gets .1, .2, ... (skipping names that the header holds), an empty one ``Unnamed: i``."""
    filled = F.transform(cells, lambda c, i: F.when(c == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(c))

    def name(c: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(filled, 1, i), lambda x: x == c))
        numbers = F.transform(F.sequence(F.lit(1), F.size(filled) * 2), lambda k: F.concat(c, F.lit("."), k.cast("string")))
        free = F.filter(numbers, lambda x: ~F.array_contains(filled, x))
        return F.when(earlier == 0, c).otherwise(F.get(free, earlier - 1))

    return F.when(F.size(F.array_distinct(filled)) == F.size(filled), filled).otherwise(F.transform(filled, name))


def _transitions(lines: DataFrame) -> DataFrame:
    """Each line's quoting transition: open at its end, from outside / inside."""
    text, delim = F.col("text"), F.col("delimiter")
    has_quote = F.instr(text, '"') > 0
    f0 = F.when(~has_quote, F.lit(0)).otherwise(
        _by_delim(delim, lambda d: text.rlike(_patterns(d)["open_from_out"]).cast("int")))
    f1 = F.when(~has_quote, F.lit(1)).otherwise(
        _by_delim(delim, lambda d: text.rlike(_patterns(d)["open_from_in"]).cast("int")))
    return lines.select("*", f0.alias("f0"), f1.alias("f1"),
                        (text != "").alias("starts"), F.lit(False).alias("starts_1"))


@dataclass
class CsvLoad:
    """Result of loading CSV files from lines."""

    cells: DataFrame        # file_id, record_no, column_name, value
    columns: DataFrame      # file_id, position, column_name
    records: DataFrame      # file_id, record_no, line_no, values (loaded records)
    quarantine: DataFrame   # file_id, line_no, record_no, reason
    problems: DataFrame     # file_id, problem
    dialect: DataFrame      # file_id, delimiter, has_header


def load_csv_lines(files: DataFrame, lines: DataFrame) -> CsvLoad:
    """Load every CSV file of the catalogue from its stored lines."""
    clean = materialize(file_lines_of(files, lines, ".csv"))
    dialect = materialize(dialects(files, clean))
    with_d = clean.join(dialect, "file_id")
    scanned = materialize(
        two_state_scan(_transitions(with_d), "file_id", "line_no", "f0", "f1", counted="starts"))
    # blank lines outside quotes carry no record
    kept = scanned.where((F.col("state_before") == 1) | (F.col("text") != ""))
    open_tail = (F.col("running") == F.col("part_total")) & (F.col("part_end_state") == 1)
    single = (F.col("state_before") == 0) & (F.col("state_after") == 0)
    one_line = kept.where(single & ~open_tail).select(
        "file_id", F.col("running").alias("rec_id"), "line_no", F.col("text").alias("record"),
        "delimiter", "has_header")
    multi = (kept.where(~single & ~open_tail)
             .groupBy("file_id", F.col("running").alias("rec_id"))
             .agg(F.min("line_no").alias("line_no"),
                  F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"),
                  F.first("delimiter").alias("delimiter"), F.first("has_header").alias("has_header"))
             .select("file_id", "rec_id", "line_no",
                     F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("record"),
                     "delimiter", "has_header"))
    unclosed = (kept.where(open_tail).groupBy("file_id", F.col("running").alias("rec_id"))
                .agg(F.min("line_no").alias("line_no"), F.first("has_header").alias("has_header")))
    records = one_line.unionByName(multi)
    records = records.select(
        "file_id", "rec_id", "line_no", "has_header",
        F.transform(split_cells(F.col("record"), F.col("delimiter")), unquote).alias("cells"))

    # Only first records are cut into cells here; all others are cut once, when they are stored with their columns.
    first = records.where(F.col("rec_id") == 1)
    layout = materialize(first.select(
        "file_id",
        F.when(F.col("has_header"), column_names(F.col("cells")))
        .otherwise(F.transform(F.col("cells"), lambda c, i: F.concat(F.lit("Coluna_"), i.cast("string"))))
        .alias("names")))
    data = records.where(~(F.col("has_header") & (F.col("rec_id") == 1)))
    data = data.join(layout, "file_id").withColumn(
        "record_no", (F.col("rec_id") - F.when(F.col("has_header"), 1).otherwise(0)).cast("bigint"))
    # Missing values are found once for each cell, however many steps read the records.
    data = materialize(data.withColumn("values", F.transform("cells", lambda c: null_if_token(c, CSV_NULL_TOKENS))).drop("cells"))
    too_many = F.size("values") > F.size("names")
    loaded = data.where(~too_many)
    quarantine = data.where(too_many).select(
        "file_id", "line_no", "record_no", F.lit("more cells than columns").alias("reason"))
    quarantine = quarantine.unionByName(unclosed.select(
        "file_id", "line_no",
        (F.col("rec_id") - F.when(F.col("has_header"), 1).otherwise(0)).cast("bigint").alias("record_no"),
        F.lit("unclosed quote").alias("reason")))
    cells = loaded.select("file_id", "record_no", "values", F.posexplode("names").alias("pos", "column_name")) \
        .select("file_id", "record_no", "column_name", F.get("values", F.col("pos")).alias("value"))
    columns = layout.select("file_id", F.posexplode("names").alias("position", "column_name")) \
        .select("file_id", (F.col("position") + 1).cast("int").alias("position"), "column_name")
    known = clean.select("file_id").distinct()
    problems = (files.where(_ends(".csv")).select("file_id").join(known, "file_id", "left_anti")
                .select("file_id", F.lit("no lines").alias("problem"))
                .unionByName(known.join(layout.select("file_id"), "file_id", "left_anti")
                             .select("file_id", F.lit("no records").alias("problem"))))
    missing = F.size("names") - F.size("values")
    values = F.when(missing > 0, F.concat("values", F.array_repeat(F.lit(None).cast("string"), missing))).otherwise(F.col("values"))
    return CsvLoad(cells, columns, loaded.select("file_id", "record_no", "line_no", values.alias("values")),
                   quarantine, problems, dialect)


def physical_types(cells: DataFrame) -> DataFrame:
    """Physical type per (file, column) as a CSV reader without date parsing infers it.

    bigint when every non-null cell is an integer that fits 64 bits; double
    when every one is a number; boolean when every one is a true/false
    spelling; string otherwise; double for a column without values.
    """
    v = F.col("value")
    agg = cells.groupBy("file_id", "column_name").agg(
        F.count(v).alias("n"),
        F.count_if(v.isNotNull() & ~is_integer_text(v)).alias("not_int"),
        F.count_if(v.isNotNull() & ~is_number(v)).alias("not_num"),
        F.count_if(v.isNotNull() & ~is_boolean_text(v)).alias("not_bool"))
    t = (F.when(F.col("n") == 0, F.lit("double"))
         .when(F.col("not_int") == 0, F.lit("bigint"))
         .when(F.col("not_num") == 0, F.lit("double"))
         .when(F.col("not_bool") == 0, F.lit("boolean"))
         .otherwise(F.lit("string")))
    return agg.select("file_id", "column_name", t.alias("physical_type"))


def column_types(cells: DataFrame, records: DataFrame) -> DataFrame:
    """Semantic type per (file, column): Numeric for numeric or boolean cells,
    else Nominal by the distinct-value rule over the file's loaded rows, else String.

    ``n_total`` counts the file's rows. Values are only gathered for text columns
    that may have few different ones; the others never leave their tasks.
    """
    keys, v = ["file_id", "column_name"], F.col("value")
    per_col = cells.groupBy(*keys).agg(
        F.count_if(v.isNotNull() & ~is_number(v)).alias("not_num"),
        F.count_if(v.isNotNull() & ~is_boolean_text(v)).alias("not_bool"),
        few_values(v).alias("few"))
    numeric = (F.col("not_num") == 0) | (F.col("not_bool") == 0)
    per_col = materialize(per_col.select(*keys, numeric.alias("numeric"), "few"))
    unique = cells.join(per_col.where("few and not numeric"), keys).groupBy(*keys).agg(F.size(F.collect_set("value")).alias("n_unique"))
    rows = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_total"))
    nominal = (F.col("n_unique") <= NOMINAL_MAX_DISTINCT) & (F.col("n_unique") / F.col("n_total") < NOMINAL_MAX_RATIO)
    sem = F.when(F.col("numeric"), F.lit(NUMERIC)).when(nominal, F.lit(NOMINAL)).otherwise(F.lit(STRING))
    return per_col.join(unique, keys, "left").join(rows, "file_id").select(*keys, sem.alias("sem_type"), "n_total")
