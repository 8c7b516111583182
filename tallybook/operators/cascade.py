"""Cascading deletes over the published tables.

Deleted keys travel down the declared references: a buyer takes its invoices, an
invoice its lines, a vendor its products, a product its lines.  A line goes if either
parent goes; nothing travels upward, so an invoice left without lines stays.  Each edge
is an anti join against the *deleted* keys, so rows whose reference is null (products
without vendor) are never touched, and a condition that evaluates to null deletes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.schema import Tables


def _doomed(df: DataFrame, condition: Column | None) -> DataFrame:
    if condition is None:
        return df.limit(0)
    return df.filter(F.coalesce(condition, F.lit(False)))


def cascade_delete(t: Tables, buyer_condition: Column | None = None, vendor_condition: Column | None = None) -> Tables:
    """The tables without the matching buyers and vendors and everything depending on them."""
    gone_buyers = _doomed(t.buyer, buyer_condition).select("cus_id")
    gone_vendors = _doomed(t.vendor, vendor_condition).select("vend_id")
    buyers = t.buyer.join(gone_buyers, "cus_id", "left_anti")
    vendors = t.vendor.join(gone_vendors, "vend_id", "left_anti")
    gone_invoices = t.invoice.join(gone_buyers, "cus_id", "left_semi").select("inv_number")
    gone_products = t.product.join(gone_vendors, "vend_id", "left_semi").select("prod_code")
    invoices = t.invoice.join(gone_invoices, "inv_number", "left_anti")
    products = t.product.join(gone_products, "prod_code", "left_anti")
    lines = t.inv_line.join(gone_invoices, "inv_number", "left_anti").join(gone_products, "prod_code", "left_anti")
    return Tables(
        buyer=buyers,
        vendor=vendors,
        product=products,
        invoice=invoices,
        inv_line=lines.select(*t.inv_line.columns),
    )


def cascade_counts(before: Tables, after: Tables) -> DataFrame:
    """Rows kept and deleted per table."""
    rows = None
    for name, df in before.items():
        kept = after.get(name).agg(F.count(F.lit(1)).alias("kept"))
        total = df.agg(F.count(F.lit(1)).alias("total"))
        part = kept.select(F.lit(name).alias("table_name"), "kept").join(
            total.select(F.lit(name).alias("table_name"), "total"), "table_name"
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows.select("table_name", "kept", (F.col("total") - F.col("kept")).alias("deleted"))
