"""Delimited-text exports bound by column position.

The files carry one header row whose names differ from the column names, so fields are bound by
position and then cast to the raw types.  A bare ``NULL`` is a missing value and a quoted one is text; quoted texts
may hold line breaks.  Spark's own reader tells neither apart, so lines are read as text, which splits large
files, and cut into fields by built-in functions.  Malformed lines fail the read instead of being skipped, and spaces inside
fields are kept, because blank cells are a rule of the load and not of the reader.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.plans.storage import materialize
from tallybook.schema import RAW, TABLE_NAMES, Tables
from tallybook.text_format import NULL_MARKER

ARRIVAL = "batch_ts"
LINE_END = "\r\n"

# Ending of a folder's name whose files are written compressed.
COMPRESSED = ".gz"

# A field after its comma: in quotes, with inner quotes doubled, or without any quote.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def _cut_inside_text(lines: DataFrame) -> Column:
    """Whether a line holds an odd number of quotes, so that a text goes on in the next one or ends here."""
    return (F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))) % 2


def _records(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Every record of the files as ``value, modified``, without headers, and the number of fields of the header."""
    read = spark.read.option("lineSep", LINE_END).text(path)
    lines = read.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )
    header = read.first()
    if header is None:
        return lines.select("value", "modified"), 0
    lines = lines.filter((F.col("block") > 0) | (F.col("value") != header.value))
    odd = _cut_inside_text(lines)
    if not lines.filter(odd == 1).isEmpty():
        lines = _rejoined(lines.withColumn("odd", odd))
    return lines.filter("value <> ''").select("value", "modified"), len(next(csv.reader([header.value])))


def _rejoined(lines: DataFrame) -> DataFrame:
    """Put records together again whose texts hold line ends.

    A line begins a record if an even number of quotes comes before it in its file.  They are counted within
    each block of a file, and then over its blocks, so that no task reads a whole file.
    """
    lines = materialize(lines.withColumn("at", F.monotonically_increasing_id()), "text-lines")
    in_block = Window.partitionBy("file", "block").orderBy("at")
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    opened = blocks.select("file", "block", F.coalesce(F.sum("odd").over(earlier_blocks), F.lit(0)).alias("opened"))
    quotes = F.col("opened") + F.sum("odd").over(in_block) - F.col("odd")
    marked = lines.join(opened, ["file", "block"]).withColumn("begins", F.when(quotes % 2 == 0, F.col("at")))
    marked = marked.withColumn("record", F.last("begins", ignorenulls=True).over(in_block))
    last = marked.groupBy("file", "block").agg(F.max_by("begins", F.struct(F.col("begins").isNotNull(), "at")).alias("last"))
    carried = last.select("file", "block", F.last("last", ignorenulls=True).over(earlier_blocks).alias("carried"))
    whole = marked.join(carried, ["file", "block"]).groupBy("file", F.coalesce("record", "carried").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    return whole.agg(F.array_join(F.transform(parts, lambda part: part["value"]), LINE_END).alias("value"), F.max("modified").alias("modified"))


def _fields(count: int) -> Column:
    """The record's fields as texts; a record of another form is an error."""
    found = F.regexp_extract_all(F.concat(F.lit(","), F.col("value")), F.lit(_FIELD), 1)
    sound = (F.size(found) == count) & (F.array_join(found, ",") == F.col("value"))
    fields = F.when(sound, found).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), F.col("value"))))

    def text(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), inner).when(field != NULL_MARKER, field)

    return F.transform(fields, text)


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Text columns by position, and ``modified``; the last column may be missing from the files."""
    records, given = _records(spark, path)
    count = len(columns) - 1 if given == len(columns) - 1 and columns[-1] == ARRIVAL else len(columns)
    cut = records.select(_fields(count).alias("fields"), "modified")
    return cut.select(*[F.col("fields")[k].alias(c) for k, c in enumerate(columns[:count])], "modified")


def read_delimited_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one export file (or folder of part files) and cast fields to the raw types.

    Where a feed's files lack the last column, the time of arrival, their rows arrived when
    the file was written.
    """
    spec = RAW[name]
    text = _read(spark, path, list(spec.column_names))
    if ARRIVAL in spec.column_names and ARRIVAL not in text.columns:
        text = text.withColumnRenamed("modified", ARRIVAL)
    return text.select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])


def read_delimited_exports(spark: SparkSession, folder: str) -> Tables:
    """All five exports from ``<folder>/<table>.csv``."""
    return Tables(**{n: read_delimited_table(spark, os.path.join(folder, f"{n}.csv"), n) for n in TABLE_NAMES})


def _cell(column: T.StructField) -> Column:
    """A value in the export's text form; instants carry their offset so that they read back exactly."""
    value = F.col(f"`{column.name}`")
    if isinstance(column.dataType, T.TimestampType):
        value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    plain = F.when((text == "") | (text == NULL_MARKER) | text.rlike('[",\r\n]'), quoted).otherwise(text)
    return F.coalesce(plain, F.lit(NULL_MARKER))


def write_delimited_export(df: DataFrame, path: str) -> None:
    """Write a table in the export's text form: header, CRLF, doubled quotes, bare NULL for missing values.

    Every part file begins with the header; the rows keep their order over the part files.  The files are
    compressed with gzip if the path ends in ``.gz``, which saves most of the space but means that a file is read in one piece.
    """
    form = {"lineSep": LINE_END, "compression": "gzip" if path.endswith(COMPRESSED) else "none"}
    header = ",".join(df.columns)
    line = F.concat_ws(",", *map(_cell, df.schema.fields))
    # The lower 33 bits of the id count a task's rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + LINE_END), line)).otherwise(line).alias("value"))
    lines.write.mode("errorifexists").options(**form).text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.range(1).select(F.lit(header)).coalesce(1).write.mode("append").options(**form).text(path)


def read_delimited_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A report written by ``write_delimited_export``, all columns as text."""
    return _read(spark, path, columns).select(*columns)
