"""Blank cells: empty and space-only texts, and the ``NULL`` marker, become real nulls."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions import blank_to_null, is_blank

# Tables whose text cells are cleaned, with the column that identifies a row.
CLEANED_TABLES = {"buyer": "cus_id", "product": "prod_code"}


@dataclass(frozen=True)
class Cleaned:
    """Cleaned copy of a table and the log of changed cells."""

    table: DataFrame
    changes: DataFrame


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def clean_blank_cells(df: DataFrame, table_name: str, key: str, columns: list[str] | None = None) -> Cleaned:
    """Null out blank text cells (of ``columns``, default all text columns); log each change."""
    texts = columns if columns is not None else _text_columns(df)
    cleaned = df.withColumns({c: blank_to_null(c, marker=True) for c in texts})
    cells = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value")) for c in texts])).alias("cell"),
    )
    changes = cells.filter(is_blank(F.col("cell.old_value"), marker=True)).select(
        F.lit(table_name).alias("table_name"), "row_key", "cell.column_name", "cell.old_value"
    )
    return Cleaned(cleaned, changes)


def blank_cells_to_null(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean the customer and product exports; return the cleaned tables and the change log."""
    results = {name: clean_blank_cells(tables[name], name, key) for name, key in CLEANED_TABLES.items()}
    changes = reduce(lambda a, b: a.unionByName(b), [r.changes for r in results.values()])
    return {n: r.table for n, r in results.items()}, changes
