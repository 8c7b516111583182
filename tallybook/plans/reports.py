"""The seventeen business reports over the published tables.

Reports are pure, lazy functions from a ``Tables`` bundle of published tables (each key
once, every reference valid) to a DataFrame.  They never collect, cache or change
session settings; a run of many reports keeps what they have in common (``shared_steps``).
Money stays decimal until the last projection; a line's amount is ``num_units * unit_price``,
exact.

Plans aggregate the line table by invoice before joining it to the invoice headers,
so the widest shuffle carries one row per invoice, not per line.  A report sorts only
where its output is defined as ordered, and then as its last step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import amount, folded, matches_text, mean_to_cent, money_text, spelled_date
from tallybook.schema import Tables

# Report parameters used by the nightly run.
DEFAULT_DESCRIPTION = "Hex key set, 9-pc., metric"
DEFAULT_MIN_UNITS = 7
DEFAULT_YEAR = 2002


@dataclass(frozen=True)
class SharedSteps(Tables):
    """Published tables with the steps that several reports have in common."""

    amounts: DataFrame
    totals: DataFrame
    purchases: DataFrame


@contextmanager
def shared_steps(t: Tables) -> Iterator[SharedSteps]:
    """The tables for a run of many reports, which then sum up invoices and buyers once and sort purchases once.

    These steps stay on the executors' disks until the run ends, and are computed only if a report asks for them.
    """
    amounts = buyer_invoice_amounts(t).persist(StorageLevel.DISK_ONLY)
    totals = _per_buyer(amounts).persist(StorageLevel.DISK_ONLY)
    purchases = _ordered_purchases(t).persist(StorageLevel.DISK_ONLY)
    try:
        yield SharedSteps(**dict(t.items()), amounts=amounts, totals=totals, purchases=purchases)
    finally:
        for step in (purchases, totals, amounts):
            step.unpersist()


def invoice_amounts(t: Tables) -> DataFrame:
    """Per invoice with lines: line count, units and exact total (``decimal(31,2)``)."""
    if isinstance(t, SharedSteps):
        return t.amounts.select("inv_number", "lines", "units", "invoice_total")
    return t.inv_line.groupBy("inv_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("num_units").alias("units"),
        F.sum(amount()).alias("invoice_total"),
    )


def buyer_invoice_amounts(t: Tables) -> DataFrame:
    """Per invoice with lines, with its buyer and date."""
    if isinstance(t, SharedSteps):
        return t.amounts
    return invoice_amounts(t).join(t.invoice.select("inv_number", "cus_id", "inv_date"), "inv_number")


def _purchase_lines(t: Tables) -> DataFrame:
    lines = t.inv_line.select("inv_number", "prod_code", "num_units", "unit_price")
    lines = lines.join(t.invoice.select("inv_number", "cus_id", "inv_date"), "inv_number")
    return lines.join(t.product.select("prod_code", "descript"), "prod_code")


def _ordered_purchases(t: Tables) -> DataFrame:
    """Every purchase line by buyer, invoice, description."""
    if isinstance(t, SharedSteps):
        return t.purchases
    return _purchase_lines(t).orderBy("cus_id", "inv_number", folded("descript")).drop("prod_code")


def purchase_listing(t: Tables) -> DataFrame:
    """Every purchase line with its spelled-out invoice date, by buyer, invoice, description."""
    return _ordered_purchases(t).select(
        "cus_id",
        "inv_number",
        spelled_date("inv_date").alias("invoice_date"),
        "descript",
        "num_units",
        money_text("unit_price").alias("unit_price"),
    )


def purchase_subtotals(t: Tables) -> DataFrame:
    """Every purchase line with its subtotal, by buyer, invoice, description."""
    return _ordered_purchases(t).select(
        "cus_id",
        "inv_number",
        "descript",
        "num_units",
        money_text("unit_price").alias("unit_price"),
        money_text(amount()).alias("subtotal"),
    )


def customer_totals(t: Tables) -> DataFrame:
    """Per buyer with lines: invoices with lines, lines, units and exact total."""
    return t.totals if isinstance(t, SharedSteps) else _per_buyer(buyer_invoice_amounts(t))


def _per_buyer(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("cus_id").agg(
        F.count(F.lit(1)).alias("num_invoices"),
        F.sum("lines").alias("num_purchases"),
        F.sum("units").alias("total_units"),
        F.sum("invoice_total").cast("decimal(31,2)").alias("total_purchases"),
    )


def customer_purchase_summary(t: Tables) -> DataFrame:
    """Each purchasing buyer's stored balance next to the total of everything bought."""
    totals = customer_totals(t).select("cus_id", "total_purchases")
    return (
        totals.join(t.buyer.select("cus_id", "balance"), "cus_id")
        .orderBy("cus_id")
        .select("cus_id", money_text("balance").alias("balance"), money_text("total_purchases").alias("total_purchases"))
    )


def invoice_totals(t: Tables) -> DataFrame:
    """Total amount of every invoice that has lines."""
    return (
        invoice_amounts(t)
        .orderBy("inv_number")
        .select("inv_number", money_text("invoice_total").alias("invoice_total"))
    )


def customer_invoice_totals(t: Tables) -> DataFrame:
    """Each buyer's invoices with their totals, no subtotal rows."""
    return (
        buyer_invoice_amounts(t)
        .orderBy("cus_id", "inv_number")
        .select("cus_id", "inv_number", money_text("invoice_total").alias("invoice_total"))
    )


def active_customers(t: Tables) -> DataFrame:
    """Buyers with at least one invoice in the period (the invoice table given), once each."""
    return (
        t.buyer.join(t.invoice.select("cus_id"), "cus_id", "left_semi")
        .orderBy("cus_id")
        .select("cus_id", "first_name", "last_name", "balance")
    )


def inactive_customers(t: Tables) -> DataFrame:
    """Buyers with no invoice in the period."""
    return (
        t.buyer.join(t.invoice.select("cus_id"), "cus_id", "left_anti")
        .orderBy("cus_id")
        .select("cus_id", "first_name", "last_name")
    )


def _balance_stats(buyers: DataFrame) -> DataFrame:
    return buyers.agg(
        F.sum("balance").alias("total_balance"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        mean_to_cent(F.sum("balance"), F.count("balance")).alias("avg_balance"),
    )


def balance_summary(t: Tables) -> DataFrame:
    """Total, smallest, largest and mean-to-the-cent balance over all buyers."""
    return _balance_stats(t.buyer)


def customer_purchase_stats(t: Tables) -> DataFrame:
    """Per purchasing buyer: total amount, number of lines and mean amount per line."""
    return customer_totals(t).select(
        "cus_id",
        F.col("total_purchases").alias("total_purchases_amt"),
        F.col("num_purchases"),
        mean_to_cent(F.col("total_purchases"), F.col("num_purchases")).alias("avg_purchase_amt"),
    )


def customer_invoice_counts(t: Tables) -> DataFrame:
    """Per purchasing buyer: invoices that have lines, and the total bought."""
    return customer_totals(t).select("cus_id", "num_invoices", "total_purchases")


def inactive_balance_summary(t: Tables) -> DataFrame:
    """Balance statistics of the buyers without invoices; one all-null row if there are none."""
    return _balance_stats(t.buyer.join(t.invoice.select("cus_id"), "cus_id", "left_anti"))


def _matching_products(t: Tables, description: str) -> DataFrame:
    return t.product.filter(matches_text("descript", description))


def customers_without_product(t: Tables, description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """All buyers except those who ever bought a product with the description, idle buyers included."""
    hits = t.inv_line.select("inv_number", "prod_code").join(
        _matching_products(t, description).select("prod_code"), "prod_code", "left_semi"
    )
    buyers_hit = hits.join(t.invoice.select("inv_number", "cus_id"), "inv_number").select("cus_id")
    return t.buyer.join(buyers_hit, "cus_id", "left_anti").select(
        "cus_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "balance",
    )


def product_buyer_summary(t: Tables, description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """For buyers of the product: its lines and units against all of their lines, in one pass."""
    hit_codes = _matching_products(t, description).select("prod_code", F.lit(True).alias("_hit"))
    lines = t.inv_line.select("inv_number", "prod_code", "num_units").join(hit_codes, "prod_code", "left")
    per_invoice = lines.groupBy("inv_number").agg(
        F.count_if(F.col("_hit").isNotNull()).alias("hit_lines"),
        F.sum(F.when(F.col("_hit").isNotNull(), F.col("num_units"))).alias("hit_units"),
        F.count(F.lit(1)).alias("lines"),
    )
    per_buyer = (
        per_invoice.join(t.invoice.select("inv_number", "cus_id"), "inv_number")
        .groupBy("cus_id")
        .agg(
            F.sum("hit_lines").alias("product_purchases"),
            F.sum("hit_units").cast("bigint").alias("product_units"),
            F.sum("lines").alias("num_purchases"),
        )
        .filter(F.col("product_purchases") > 0)
    )
    return per_buyer.join(t.buyer.select("cus_id", "first_name", "last_name"), "cus_id").select(
        "cus_id", "first_name", "last_name", "product_purchases", "product_units", "num_purchases"
    )


def high_volume_customers(t: Tables, min_units: int = DEFAULT_MIN_UNITS) -> DataFrame:
    """Buyers whose units over all their lines reach the threshold (returns count negative)."""
    totals = customer_totals(t).filter(F.col("total_units") >= F.lit(min_units))
    return totals.join(t.buyer.select("cus_id", "first_name", "last_name"), "cus_id").select(
        "cus_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        F.col("total_units").cast("bigint").alias("total_units"),
    )


def products_without_vendor(t: Tables) -> DataFrame:
    """Products no vendor supplies."""
    return t.product.filter(F.col("vend_id").isNull()).select("prod_code", "descript", "stocking_date")


def product_vendor_lookup(t: Tables, description: str = DEFAULT_DESCRIPTION) -> DataFrame:
    """Vendor and previous-order flag of each product with the description; no vendor, no row."""
    return (
        _matching_products(t, description)
        .select("prod_code", "descript", "vend_id")
        .join(t.vendor.select("vend_id", "vend_name", "prev_order"), "vend_id")
        .select("prod_code", "descript", "vend_id", "vend_name", "prev_order")
    )


def products_stocked_before(t: Tables, year: int = DEFAULT_YEAR) -> DataFrame:
    """Products stocked before 1 January of the year, oldest first.

    The bound is a date literal, not ``year(d) < n``, so it reaches the Parquet scan.
    """
    bound = F.lit(dt.date(year, 1, 1))
    return (
        t.product.filter(F.col("stocking_date") < bound)
        .orderBy("stocking_date")
        .select("prod_code", "descript", "stocking_date", "onhand_units", "vend_id")
    )


# The reports of the nightly run, in run order, with their parameters.
NIGHTLY_REPORTS = (
    ("purchase_listing", purchase_listing, {}),
    ("purchase_subtotals", purchase_subtotals, {}),
    ("customer_purchase_summary", customer_purchase_summary, {}),
    ("invoice_totals", invoice_totals, {}),
    ("customer_invoice_totals", customer_invoice_totals, {}),
    ("active_customers", active_customers, {}),
    ("inactive_customers", inactive_customers, {}),
    ("balance_summary", balance_summary, {}),
    ("customer_purchase_stats", customer_purchase_stats, {}),
    ("customer_invoice_counts", customer_invoice_counts, {}),
    ("inactive_balance_summary", inactive_balance_summary, {}),
    ("customers_without_product", customers_without_product, {"description": DEFAULT_DESCRIPTION}),
    ("product_buyer_summary", product_buyer_summary, {"description": DEFAULT_DESCRIPTION}),
    ("high_volume_customers", high_volume_customers, {"min_units": DEFAULT_MIN_UNITS}),
    ("products_without_vendor", products_without_vendor, {}),
    ("product_vendor_lookup", product_vendor_lookup, {"description": DEFAULT_DESCRIPTION}),
    ("products_stocked_before", products_stocked_before, {"year": DEFAULT_YEAR}),
)


def with_parameters(without: str, bought: str, supplied: str, min_units: int, year: int) -> tuple:
    """The same reports for other questions.

    ``without``, ``bought`` and ``supplied`` describe the products that ``customers_without_product``,
    ``product_buyer_summary`` and ``product_vendor_lookup`` ask about.
    """
    asked = {
        "customers_without_product": {"description": without},
        "product_buyer_summary": {"description": bought},
        "product_vendor_lookup": {"description": supplied},
        "high_volume_customers": {"min_units": min_units},
        "products_stocked_before": {"year": year},
    }
    return tuple((name, job, asked.get(name, {})) for name, job, _ in NIGHTLY_REPORTS)


def in_period(t: Tables, first: dt.date, last: dt.date) -> Tables:
    """The tables with only the invoices dated from ``first`` to ``last``, and their lines."""
    invoices = t.invoice.filter(F.col("inv_date").between(F.lit(first), F.lit(last)))
    lines = t.inv_line.join(invoices.select("inv_number"), "inv_number", "left_semi")
    return t.with_table("invoice", invoices).with_table("inv_line", lines.select(t.inv_line.columns))
