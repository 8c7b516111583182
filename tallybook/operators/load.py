"""Load jobs: raw export rows to typed, checked tables plus a quarantine.

Each loader labels every candidate row with the first rejection reason that applies,
in the order missing, too_long, bad_date, bad_number, unknown_parent, and splits the
labelled rows into accepted rows and quarantine rows.  Parents are loaded before their
children and a child is judged against the *accepted* parents only.

Invoice headers and lines arrive in batches.  Per key, the current version is the row of
the latest ``batch_ts``; copies within one arrival are identical, so any one of them
stands for it.  Earlier versions and copies are superseded.  A rejected current version
removes the key: no earlier version replaces it.

Everything here is lazy.  The latest-version pick is a ``row_number`` window whose
``rank = 1`` filter Spark turns into a per-partition group limit below the shuffle, and
the parent checks are left joins against the (unique) accepted parent keys, which AQE
broadcasts at run time when the parent side turns out small and otherwise runs as a
sort-merge join with skewed partitions split.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions import blank_to_null, long_date, month_day_year, plain_price
from tallybook.plans.storage import materialize
from tallybook.schema import RAW, Tables

_REASON = "_reason"


@dataclass(frozen=True)
class Loaded:
    """Labelled candidates of one load; accepted rows and quarantine rows derive from them.

    ``stored()`` writes the labelled rows once, so that the accepted table and the
    quarantine are two filters over one written table instead of two loads.
    """

    table: str
    labelled: DataFrame
    columns: tuple[Column, ...]
    key_text: Column
    batch: Column | None = None

    @property
    def accepted(self) -> DataFrame:
        return self.labelled.filter(F.col(_REASON).isNull()).select(*self.columns)

    @property
    def rejected(self) -> DataFrame:
        batch = self.batch if self.batch is not None else F.lit(None).cast("timestamp")
        return self.labelled.filter(F.col(_REASON).isNotNull()).select(
            F.lit(self.table).alias("table_name"),
            self.key_text.alias("key_text"),
            F.col(_REASON).alias("reason"),
            batch.alias("batch_ts"),
        )

    def stored(self) -> "Loaded":
        return replace(self, labelled=materialize(self.labelled, f"labelled-{self.table}", compression="zstd"))


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def _first_reason(**checks: Column) -> Column:
    """The first reason whose check holds, in declaration order, else null."""
    out = F.lit(None).cast("string")
    for reason, cond in reversed(list(checks.items())):
        out = F.when(cond, F.lit(reason)).otherwise(out)
    return out


def _too_long(spec_name: str) -> Column:
    return _any([F.length(F.col(c)) > F.lit(n) for c, n in RAW[spec_name].text_limits.items()])


def latest_versions(raw: DataFrame, key: list[str], order: str = "batch_ts") -> DataFrame:
    """One row per key: the row of the latest arrival (copies within it are identical).

    The remaining columns break ties, so the pick is the same in every task attempt
    even if an arrival ever held two different rows for one key.
    """
    others = [F.col(c).asc_nulls_first() for c in sorted(raw.columns) if c not in key and c != order]
    w = Window.partitionBy(*key).orderBy(F.col(order).desc(), *others)
    return raw.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop("_version_rank")


def _parent_flag(child: DataFrame, parent_keys: DataFrame, child_col: str, parent_col: str, flag: str) -> DataFrame:
    keys = parent_keys.select(F.col(parent_col).alias(child_col), F.lit(True).alias(flag))
    return child.join(keys, on=child_col, how="left")


def load_buyers(raw: DataFrame) -> Loaded:
    """Customers: blank or ``NULL`` initials become null; missing or over-long values reject the row."""
    cols = RAW["buyer"].column_names
    df = raw.withColumn("mid_initial", blank_to_null("mid_initial", marker=True))
    required = [c for c in cols if c != "mid_initial"]
    labelled = df.withColumn(
        _REASON,
        _first_reason(
            missing=_any([F.col(c).isNull() for c in required]),
            too_long=_too_long("buyer"),
        ),
    )
    return Loaded("buyer", labelled, tuple(F.col(c) for c in cols), F.col("cus_id").cast("string"))


def load_vendors(raw: DataFrame) -> Loaded:
    """Vendors: blank texts count as missing; nothing is trimmed or re-cased."""
    cols = RAW["vendor"].column_names
    texts = [c for c in cols if c != "vend_id"]
    labelled = raw.withColumn(
        _REASON,
        _first_reason(
            missing=_any([F.col("vend_id").isNull()] + [blank_to_null(c).isNull() for c in texts]),
            too_long=_too_long("vendor"),
        ),
    )
    return Loaded("vendor", labelled, tuple(F.col(c) for c in cols), F.col("vend_id").cast("string"))


def load_products(raw: DataFrame, vendors: DataFrame) -> Loaded:
    """Products: parse the long stocking date and the dollar price; check lengths and the vendor."""
    cols = RAW["product"].column_names
    typed = raw.withColumns(
        {"_stocked": long_date("stocking_date"), "_price": plain_price("price")}
    )
    flagged = _parent_flag(typed, vendors, "vend_id", "vend_id", "_vendor_ok")
    labelled = flagged.withColumn(
        _REASON,
        _first_reason(
            missing=_any([F.col(c).isNull() for c in RAW["product"].required]),
            too_long=_too_long("product"),
            bad_date=F.col("_stocked").isNull(),
            bad_number=F.col("_price").isNull(),
            unknown_parent=F.col("vend_id").isNotNull() & F.col("_vendor_ok").isNull(),
        ),
    )
    renamed = {"stocking_date": "_stocked", "price": "_price"}
    out = tuple(F.col(renamed[c]).alias(c) if c in renamed else F.col(c) for c in cols)
    return Loaded("product", labelled, out, F.col("prod_code"))


def load_invoices(raw: DataFrame, buyers: DataFrame) -> Loaded:
    """Invoice headers: latest version per invoice, strict ``M/d/yyyy`` date, known buyer."""
    current = latest_versions(raw, ["inv_number"]).withColumn("_date", month_day_year("inv_date"))
    flagged = _parent_flag(current, buyers, "cus_id", "cus_id", "_buyer_ok")
    labelled = flagged.withColumn(
        _REASON,
        _first_reason(
            missing=_any([F.col(c).isNull() for c in ("inv_number", "cus_id", "inv_date")]),
            bad_date=F.col("_date").isNull(),
            unknown_parent=F.col("_buyer_ok").isNull(),
        ),
    )
    out = (F.col("inv_number"), F.col("cus_id"), F.col("_date").alias("inv_date"), F.col("batch_ts"))
    return Loaded("invoice", labelled, out, F.col("inv_number").cast("string"), F.col("batch_ts"))


def load_invoice_lines(raw: DataFrame, invoices: DataFrame, products: DataFrame) -> Loaded:
    """Invoice lines: latest version per (invoice, line); values present; invoice and product accepted.

    Product codes compare exactly, so a code in other case or with spaces is unknown.
    """
    cols = RAW["inv_line"].column_names
    # Divided by invoice once, the lines need no further shuffle for their versions and for their invoices.
    current = latest_versions(raw.repartition("inv_number"), ["inv_number", "line_number"])
    flagged = _parent_flag(current, invoices, "inv_number", "inv_number", "_invoice_ok")
    flagged = _parent_flag(flagged, products, "prod_code", "prod_code", "_product_ok")
    labelled = flagged.withColumn(
        _REASON,
        _first_reason(
            missing=_any([F.col(c).isNull() for c in ("prod_code", "num_units", "unit_price")]),
            unknown_parent=F.col("_invoice_ok").isNull() | F.col("_product_ok").isNull(),
        ),
    )
    key_text = F.concat_ws("|", F.col("inv_number").cast("string"), F.col("line_number").cast("string"))
    return Loaded("inv_line", labelled, tuple(F.col(c) for c in cols), key_text, F.col("batch_ts"))


@dataclass(frozen=True)
class LoadedExports:
    """All five loads: the published bundle and one quarantine per table."""

    tables: Tables
    rejected: dict[str, DataFrame]

    def quarantine(self) -> DataFrame:
        out = None
        for df in self.rejected.values():
            out = df if out is None else out.unionByName(df)
        return out


def load_exports(raw: Tables) -> LoadedExports:
    """Run the five loads in dependency order: vendors before products, parents before children."""
    buyers = load_buyers(raw.buyer)
    vendors = load_vendors(raw.vendor)
    products = load_products(raw.product, vendors.accepted)
    invoices = load_invoices(raw.invoice, buyers.accepted)
    lines = load_invoice_lines(raw.inv_line, invoices.accepted, products.accepted)
    tables = Tables(
        buyer=buyers.accepted,
        vendor=vendors.accepted,
        product=products.accepted,
        invoice=invoices.accepted,
        inv_line=lines.accepted,
    )
    rejected = {
        "buyer": buyers.rejected,
        "vendor": vendors.rejected,
        "product": products.rejected,
        "invoice": invoices.rejected,
        "inv_line": lines.rejected,
    }
    return LoadedExports(tables, rejected)
