"""What the columns of the raw exports hold, before anything is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions import is_blank
from tallybook.schema import Tables


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Numbers in plain decimal form and times in UTC with six decimals."""
    if isinstance(kind, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(value, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def profile_column(table: DataFrame, table_name: str, column: T.StructField) -> DataFrame:
    """One row on a column: gaps, different values, range, and the most frequent value (of several, the smallest).

    The values are counted first, so a value that fills the column reaches the next step as one row a task.
    """
    counts = table.groupBy(F.col(column.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    blank = is_blank(value) if isinstance(column.dataType, T.StringType) else F.lit(False)
    top = F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), "value")))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")
    found = counts.agg(
        total(n).alias("rows"),
        total(F.when(value.isNull(), n)).alias("null_rows"),
        total(F.when(blank, n)).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        top.alias("top"),
    )
    return found.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column.name).alias("column_name"),
        "rows", "null_rows", "blank_rows", "distinct_values",
        _as_text(F.col("low"), column.dataType).alias("min_value"),
        _as_text(F.col("high"), column.dataType).alias("max_value"),
        _as_text(F.col("top.value"), column.dataType).alias("top_value"),
        F.coalesce(-F.col("top.less"), F.lit(0)).cast("bigint").alias("top_rows"),
    )


def profile_exports(raw: Tables) -> DataFrame:
    """One row for each column of the five exports; each is a scan of that column alone."""
    columns = [profile_column(df, name, column) for name, df in raw.items() for column in df.schema.fields]
    return reduce(DataFrame.union, columns)
