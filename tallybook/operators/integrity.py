"""Bulk integrity checks over the raw exports.

Spark's Parquet tables enforce neither keys nor NOT NULL, so the declared rules are
checked as jobs that return their violations; clean data gives no rows.  Each check
aggregates before it shuffles: null counts are one global aggregate per table, key and
reference checks count per key value with map-side partial aggregation, so a key held
by a third of all rows travels as one partial count per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions import is_blank, long_date, month_day_year, plain_price
from tallybook.schema import FOREIGN_KEYS, RAW, TABLE_NAMES, Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_text(df: DataFrame, cols: list[str]) -> Column:
    return F.concat_ws("|", *[df[c].cast("string") for c in cols])


def check_not_null(raw: Tables) -> DataFrame:
    """Null count of every required column with at least one null, over all raw rows."""
    frames = []
    for name in TABLE_NAMES:
        spec = RAW[name]
        counts = raw.get(name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
        long = counts.unpivot([], spec.required, "column_name", "null_count")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_count"))
    return _union(frames).filter(F.col("null_count") > 0)


def check_primary_keys(raw: Tables) -> DataFrame:
    """Key values held by two or more raw rows, with the rows and distinct arrivals holding them."""
    frames = []
    for name in TABLE_NAMES:
        spec = RAW[name]
        df = raw.get(name)
        keyed = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key]))
        versions = F.count_distinct("batch_ts") if spec.versioned else F.lit(1).cast("bigint")
        groups = keyed.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("copies"), versions.alias("versions"))
        frames.append(
            groups.filter(F.col("copies") > 1).select(
                F.lit(name).alias("table_name"),
                _key_text(groups, list(spec.key)).alias("key_text"),
                "copies",
                "versions",
            )
        )
    return _union(frames)


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-null child values with no parent row, with how many child rows hold each.

    The child side is counted per value before the anti join, so a hot value is one row.
    """
    counted = child.filter(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_col).alias(child_col)).filter(F.col(child_col).isNotNull())
    return counted.join(parents, child_col, "left_anti")


def check_foreign_keys(raw: Tables) -> DataFrame:
    """Child key values without a parent row, for each declared reference; codes compare exactly."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        orphans = orphan_keys(raw.get(child), col, raw.get(parent), pcol)
        frames.append(
            orphans.select(
                F.lit(f"{child}.{col}").alias("edge"),
                F.col(col).cast("string").alias("key_text"),
                "child_rows",
            )
        )
    return _union(frames)


def _problem_counts(df: DataFrame, table: str, problems: list[tuple[str, str, Column]]) -> DataFrame:
    counts = df.agg(*[F.count_if(cond).alias(f"{col}:{problem}") for col, problem, cond in problems])
    long = counts.unpivot([], counts.columns, "_check", "rows")
    return long.select(
        F.lit(table).alias("table_name"),
        F.split_part(F.col("_check"), F.lit(":"), F.lit(1)).alias("column_name"),
        F.split_part(F.col("_check"), F.lit(":"), F.lit(2)).alias("problem"),
        "rows",
    )


def check_column_types(raw: Tables) -> DataFrame:
    """Raw values too long for their column, or that do not convert to the declared date or money type."""
    frames = []
    for name in ("buyer", "vendor", "product"):
        problems = []
        for col, limit in RAW[name].text_limits.items():
            too_long = F.length(F.col(col)) > F.lit(limit)
            if name == "buyer" and col == "mid_initial":
                too_long = too_long & ~is_blank(col, marker=True)
            problems.append((col, "too_long", too_long))
        if name == "product":
            problems.append(("stocking_date", "bad_date", F.col("stocking_date").isNotNull() & long_date("stocking_date").isNull()))
            problems.append(("price", "bad_number", F.col("price").isNotNull() & plain_price("price").isNull()))
        frames.append(_problem_counts(raw.get(name), name, problems))
    frames.append(
        _problem_counts(
            raw.invoice,
            "invoice",
            [("inv_date", "bad_date", F.col("inv_date").isNotNull() & month_day_year("inv_date").isNull())],
        )
    )
    return _union(frames).filter(F.col("rows") > 0)
