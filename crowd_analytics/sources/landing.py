"""Parse raw export files that arrive as lines in the ``landing_lines`` table.

Each row is one physical line: (file_name, line_no, line). Three exports are
plain comma-separated text with five fields per line (visits, profiles,
friendships); customer exports are quoted CSV whose quoted values may span
lines. All parsing is column expressions on the lines themselves; the only
per-file state is the file's header line, taken with a per-file aggregate,
and, for quoted CSV, the quote parity before each line, taken with a
chunked running sum so one very large file still spreads over many tasks.

Rules shared by the five-field readers:

* a trailing carriage return is removed;
* blank lines and lines equal to the file's first line after trimming
  (the header, possibly repeated mid-file) are skipped;
* a record is the line split on every comma, each field trimmed of white
  space; a record with other than five fields is dropped (and quarantined);
* whole numbers, dates (yyyy-MM-dd) and times (yyyy-MM-dd HH:mm:ss) that do
  not parse become null (and the line is quarantined as 'bad_value', but
  still loaded).
"""

from __future__ import annotations

import csv
from functools import reduce
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowd_analytics.functions.columns import parse_whole, strip_ws
from crowd_analytics.functions.scan import running_agg

FIELDS = 5
LINE_CHUNK = 100_000


def parse_date(c: Column) -> Column:
    """'yyyy-MM-dd' to DATE, else null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def parse_time(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ, else null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  c.try_cast("timestamp_ntz"))


def parse_int(c: Column) -> Column:
    """Whole number that fits an INT, else null."""
    return parse_whole(c).try_cast("int")


@dataclass(frozen=True)
class Export:
    """A five-field export: file prefix, and per field its name, parser and whether it must parse."""
    prefix: str
    columns: tuple  # (name, parser, whether a value that does not parse makes the line bad)


def _text(c: Column) -> Column:
    return c


ACCESS = Export("access_logs/", (
    ("access_id", parse_whole, True),
    ("by_who", parse_whole, True),
    ("what_page", parse_whole, True),
    ("access_type", _text, False),
    ("access_time", parse_time, True),
))

PROFILE = Export("profiles/", (
    ("person_id", parse_whole, True),
    ("name", _text, False),
    ("nationality", _text, False),
    ("country_code", parse_int, True),
    ("hobby", _text, False),
))

FRIEND = Export("friends/", (
    ("friend_rel", parse_whole, True),
    ("person_id", parse_whole, True),
    ("my_friend", parse_whole, True),
    ("friendship_date", parse_date, True),
    ("description", _text, False),
))

EXPORTS = (ACCESS, PROFILE, FRIEND)


def _with_prefix(lines: DataFrame, prefixes) -> DataFrame:
    cond = None
    for p in prefixes:
        c = F.col("file_name").startswith(p)
        cond = c if cond is None else cond | c
    return lines.filter(cond)


def _content_lines(lines: DataFrame) -> DataFrame:
    """Lines of the files with CR removed, minus blank and header lines; adds ``fields``."""
    clean = lines.withColumn("_text", F.regexp_replace("line", "\r$", ""))
    # a file may arrive in pieces, so only its line 1 is a header
    headers = clean.filter("line_no = 1").select("file_name", strip_ws(F.col("_text")).alias("_header"))
    text = strip_ws(F.col("_text"))
    body = (clean.join(headers, "file_name", "left")
            .filter((text != "") & ~text.eqNullSafe(F.col("_header"))))
    fields = F.transform(F.split(F.col("_text"), ",", -1), lambda f: strip_ws(f))
    return body.withColumn("fields", fields).drop("_header")


def _typed(export: Export) -> list[Column]:
    return [parser(F.col("fields")[i]).alias(name)
            for i, (name, parser, _) in enumerate(export.columns)]


def _bad_value(export: Export) -> Column:
    bad = F.lit(False)
    for i, (_, parser, checked) in enumerate(export.columns):
        if checked:
            bad = bad | parser(F.col("fields")[i]).isNull()
    return bad


def read_export(lines: DataFrame, export: Export) -> DataFrame:
    """Typed rows of one five-field export kind: file_name, line_no, then its columns."""
    body = _content_lines(_with_prefix(lines, [export.prefix]))
    return (body.filter(F.size("fields") == FIELDS)
            .select("file_name", "line_no", *_typed(export)))


def read_access_exports(lines: DataFrame) -> DataFrame:
    return read_export(lines, ACCESS)


def read_profile_exports(lines: DataFrame) -> DataFrame:
    return read_export(lines, PROFILE)


def read_friend_exports(lines: DataFrame) -> DataFrame:
    return read_export(lines, FRIEND)


def quarantine(lines: DataFrame, exports=EXPORTS) -> DataFrame:
    """Lines of five-field exports that cannot become a valid row, with the reason.

    'field_count' when the line does not split into five fields; otherwise
    'bad_value' when a number, date or time field does not parse. ``line`` is
    the original text, carriage return included.
    """
    body = _content_lines(_with_prefix(lines, [e.prefix for e in exports]))
    reason = F.when(F.size("fields") != FIELDS, F.lit("field_count"))
    for e in exports:
        reason = reason.when(F.col("file_name").startswith(e.prefix) & _bad_value(e), F.lit("bad_value"))
    return (body.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


# --- quoted CSV whose values may span lines ----------------------------------------------

CUSTOMER_PREFIX = "customers/"
CUSTOMER_COLUMNS = ["CustID", "Name", "Age", "Address", "Salary"]
CUSTOMER_TYPES = {"CustID": "bigint", "Age": "int", "Salary": "double"}


def csv_records(lines: DataFrame, prefix: str) -> DataFrame:
    """Join physical lines into CSV records: file_name, record_no, record text.

    A line starts a new record exactly when the number of double quotes in the
    earlier lines of its file is even. ``record_no`` is the line number of the
    record's first line.
    """
    clean = (_with_prefix(lines, [prefix])
             .withColumn("_text", F.regexp_replace("line", "\r$", ""))
             .withColumn("_quotes", F.length("_text") - F.length(F.regexp_replace("_text", '"', ""))))
    parity = running_agg(clean, ["file_name"], ["line_no"], F.floor(F.col("line_no") / LINE_CHUNK),
                         "_quotes", "_before", kind="sum", inclusive=False)
    starts = parity.withColumn("_start", F.when(F.col("_before") % 2 == 0, F.col("line_no")))
    numbered = running_agg(starts, ["file_name"], ["line_no"], F.floor(F.col("line_no") / LINE_CHUNK),
                           "_start", "record_no", kind="max", inclusive=True)
    return (numbered.groupBy("file_name", "record_no")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "_text"))),
                                          lambda s: s["_text"]), "\n").alias("record")))


def read_quoted_csv(lines: DataFrame, prefix: str, header: list[str], types: dict[str, str]) -> DataFrame:
    """Data records of quoted CSV files as typed columns named by ``header``.

    The first record of each file is its header and is skipped. Values in
    ``types`` are cast (unparsable values become null); the rest stay text.
    """
    records = csv_records(lines, prefix)
    # a file's first record starts at its first line (no quote can be open before it)
    first = (_with_prefix(lines, [prefix]).groupBy("file_name")
             .agg(F.min("line_no").alias("_first")))
    data = (records.join(first, "file_name", "inner")
            .filter(F.col("record_no") != F.col("_first"))
            .filter(strip_ws(F.col("record")) != ""))
    schema = ", ".join(f"`{h}` string" for h in header)
    parsed = data.select("file_name", "record_no",
                         F.from_csv("record", schema, {"escape": '"', "mode": "PERMISSIVE"}).alias("r"))
    cols = []
    for h in header:
        c = F.col("r")[h]
        if h in types:
            c = strip_ws(c).try_cast(types[h])
        cols.append(c.alias(h))
    return parsed.select("file_name", "record_no", *cols)


def csv_headers(lines: DataFrame, prefix: str) -> DataFrame:
    """file_name, header: the first line of every file of a kind."""
    first = _with_prefix(lines, [prefix]).filter("line_no = 1")
    return first.select("file_name", F.regexp_replace("line", "\r$", "").alias("header"))


def read_named_csv(lines: DataFrame, prefix: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    """file_name, record_no and ``columns`` of quoted CSV exports, matched by the names in each file's header.

    Files may quote their column names or order them differently. A column that a file lacks is null.
    """
    headers = csv_headers(lines, prefix)
    kinds = sorted(r.header for r in headers.select("header").distinct().collect())
    names = {text: [name.strip() for name in next(csv.reader([text]), [])] for text in kinds}
    parts = [read_quoted_csv(lines.join(headers.filter(F.col("header") == text), "file_name", "left_semi"),
                             prefix, names[text], types) for text in kinds]
    if not parts:
        parts = [read_quoted_csv(lines, prefix, columns, types)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_customer_csv(lines: DataFrame, with_source: bool = False) -> DataFrame:
    """Customer records from the quoted CSV exports, columns named by each file's header."""
    df = read_named_csv(lines, CUSTOMER_PREFIX, CUSTOMER_COLUMNS, CUSTOMER_TYPES)
    return df if with_source else df.drop("file_name", "record_no")


PURCHASE_PREFIX = "purchases/"
PURCHASE_COLUMNS = ["TransID", "CustID", "TransTotal", "TransNumItems", "TransDesc"]


def read_purchase_csv(lines: DataFrame) -> DataFrame:
    """Purchase records from the quoted CSV exports as text: file_name, record_no, then the columns in one order."""
    return (read_named_csv(lines, PURCHASE_PREFIX, PURCHASE_COLUMNS, {})
            .select("file_name", "record_no", *PURCHASE_COLUMNS))


# --- headerless points -------------------------------------------------------------------


def read_points(lines: DataFrame, prefix: str) -> DataFrame:
    """file_name, line_no, x and y of every line that is two plain decimal numbers with a comma between them."""
    fields = F.transform(F.split("line", ",", -1), lambda f: strip_ws(f))
    number = r"^-?[0-9]+(\.[0-9]+)?$"
    valid = (F.size("fields") == 2) & F.forall("fields", lambda f: f.rlike(number))
    return (_with_prefix(lines, [prefix]).withColumn("fields", fields).filter(valid)
            .select("file_name", "line_no", F.get("fields", F.lit(0)).try_cast("double").alias("x"), F.get("fields", F.lit(1)).try_cast("double").alias("y")))
