"""Delimited text in and out.

* ``read_delimited`` reads positional, unquoted text (tab- or comma-separated
  exports, headerless point files) with a declared schema: it removes a
  trailing carriage return, skips blank and header lines, trims every field,
  drops lines with the wrong number of fields and turns unparsable values into
  nulls. It counts fields itself, so the rows kept never depend on which
  columns a caller selects (a CSV reader in DROPMALFORMED mode does not
  guarantee that once columns are pruned).
* ``read_csv`` reads quoted CSV with a header, with a declared or inferred schema.
* ``write_delimited`` writes part files in any of the dialects, nulls as empty
  unquoted fields, empty strings quoted, spaces kept.
* ``write_lines`` writes one formatted line per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowd_analytics.functions.columns import strip_ws
from crowd_analytics.sources.landing import parse_date, parse_int, parse_time, parse_whole


def _parser(dtype: T.DataType):
    if isinstance(dtype, T.LongType):
        return parse_whole
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return lambda c: parse_int(c).try_cast(dtype.simpleString())
    if isinstance(dtype, T.DateType):
        return parse_date
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return lambda c: parse_time(c).try_cast(dtype.simpleString())
    if isinstance(dtype, T.StringType):
        return lambda c: c
    return lambda c: c.try_cast(dtype.simpleString())


def parse_fields(lines: DataFrame, schema: T.StructType, sep: str = ",",
                 header_text: str | None = None, text_col: str = "value") -> DataFrame:
    """Typed rows from a column of text lines, by the rules in the module docstring."""
    text = F.regexp_replace(F.col(text_col), "\r$", "")
    kept = lines.withColumn("_text", text).filter(strip_ws(F.col("_text")) != "")
    if header_text is not None:
        kept = kept.filter(strip_ws(F.col("_text")) != F.lit(header_text.strip()))
    pattern = "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
    fields = F.transform(F.split(F.col("_text"), pattern, -1), lambda f: strip_ws(f))
    n = len(schema.fields)
    kept = kept.withColumn("_f", fields).filter(F.size("_f") == n)
    cols: list[Column] = [_parser(f.dataType)(F.col("_f")[i]).alias(f.name)
                          for i, f in enumerate(schema.fields)]
    return kept.select(*cols)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   sep: str = ",") -> DataFrame:
    """Read positional delimited text files with a declared schema.

    With ``header``, the first line of the input names the columns; that line
    and every later line equal to it (files concatenated or re-exported with
    their header) are skipped.
    """
    raw = spark.read.text(path)
    header_text = None
    if header:
        first = raw.first()
        header_text = None if first is None else first.value.rstrip("\r")
    return parse_fields(raw, schema, sep, header_text)


# The CSV parser hands back this text for an unquoted empty field, which then
# reads as null; a quoted empty field ("") reads as empty text. Any text that
# never occurs as a whole field would do.
NULL_MARK = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True,
             multiline: bool = False, sep: str = ",") -> DataFrame:
    """Read quoted CSV; with no schema the column types are inferred from the data.

    An unquoted empty field reads as null and a quoted empty field ("") as
    empty text, matching what ``write_delimited`` writes.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("multiLine", multiline).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", NULL_MARK).option("emptyValue", ""))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "error") -> None:
    """Write ``df`` as delimited part files.

    Values holding the separator, quotes or line breaks are quoted; nulls are
    written as empty unquoted fields and empty strings as ``""``, so the two
    stay distinct when read back with ``read_csv``.
    """
    (df.write.mode(mode).option("sep", sep).option("header", header)
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_lines(df: DataFrame, path: str, template: str, columns: list[str], mode: str = "error") -> None:
    """Write one line per row, ``template`` filled (printf style) from ``columns``."""
    df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value")) \
        .write.mode(mode).text(path)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV with a header, taking column names from it and inferring their types."""
    return read_csv(spark, path, schema=None, header=True, multiline=multiline)
