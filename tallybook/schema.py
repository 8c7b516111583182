"""Table specifications of the five-table sales model.

Each spec names the typed columns, the declared maximum text lengths, the required
columns and the key.  The five DataFrames travel together as a ``Tables`` bundle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLE_NAMES = ("buyer", "vendor", "product", "invoice", "inv_line")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    versioned: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c in self.column_names if c not in self.optional]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(3, 2)

# Raw export layouts: dates and list prices are still text, batch_ts marks the arrival.
RAW = {
    "buyer": TableSpec(
        "buyer",
        (
            ("cus_id", T.LongType()),
            ("last_name", T.StringType()),
            ("first_name", T.StringType()),
            ("mid_initial", T.StringType()),
            ("area_code", T.StringType()),
            ("phone_num", T.StringType()),
            ("balance", MONEY),
        ),
        key=("cus_id",),
        # Declared column widths of the customer table, in characters.
        text_limits={"last_name": 100, "first_name": 100, "mid_initial": 1, "area_code": 3, "phone_num": 8},
        optional=("mid_initial",),
    ),
    "vendor": TableSpec(
        "vendor",
        (
            ("vend_id", T.LongType()),
            ("vend_name", T.StringType()),
            ("contact", T.StringType()),
            ("area_code", T.StringType()),
            ("phone_num", T.StringType()),
            ("state", T.StringType()),
            ("prev_order", T.StringType()),
        ),
        key=("vend_id",),
        # Declared column widths of the vendor table, in characters.
        text_limits={"vend_name": 100, "contact": 50, "area_code": 3, "phone_num": 8, "state": 2, "prev_order": 1},
    ),
    "product": TableSpec(
        "product",
        (
            ("prod_code", T.StringType()),
            ("descript", T.StringType()),
            ("stocking_date", T.StringType()),
            ("onhand_units", T.IntegerType()),
            ("min_units", T.IntegerType()),
            ("price", T.StringType()),
            ("discount_rate", RATE),
            ("vend_id", T.LongType()),
        ),
        key=("prod_code",),
        # Declared column widths of the product table, in characters.
        text_limits={"prod_code": 8, "descript": 150},
        optional=("vend_id",),
    ),
    "invoice": TableSpec(
        "invoice",
        (
            ("inv_number", T.LongType()),
            ("cus_id", T.LongType()),
            ("inv_date", T.StringType()),
            ("batch_ts", T.TimestampType()),
        ),
        key=("inv_number",),
        versioned=True,
    ),
    "inv_line": TableSpec(
        "inv_line",
        (
            ("inv_number", T.LongType()),
            ("line_number", T.IntegerType()),
            ("prod_code", T.StringType()),
            ("num_units", T.IntegerType()),
            ("unit_price", MONEY),
            ("batch_ts", T.TimestampType()),
        ),
        key=("inv_number", "line_number"),
        versioned=True,
    ),
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("invoice", "cus_id", "buyer", "cus_id"),
    ("inv_line", "inv_number", "invoice", "inv_number"),
    ("inv_line", "prod_code", "product", "prod_code"),
    ("product", "vend_id", "vendor", "vend_id"),
)


@dataclass(frozen=True)
class Tables:
    """The five tables of the model, raw or published."""

    buyer: DataFrame
    vendor: DataFrame
    product: DataFrame
    invoice: DataFrame
    inv_line: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(n, self.get(n)) for n in TABLE_NAMES]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        return replace(self, **{name: df})
