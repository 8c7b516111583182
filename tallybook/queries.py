"""Runnable jobs: each takes a session and the folder of raw exports and returns a DataFrame.

A job reads the raw exports, applies the load rules lazily and runs one report or
analysis on the result, so the whole chain is one Catalyst plan: columns a report does
not use are never read and filters reach the Parquet scans.  Jobs that write (publishing,
the nightly run, merges and streams) put their output under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import accounts, approx, basket, cascade, cleaning, feeds, forecast, history, integrity, load, matching
from tallybook.operators import profile, retention, returns
from tallybook.operators.load import load_exports
from tallybook.plans import publish, reports, sales, storage
from tallybook.schema import Tables
from tallybook.sources import read_raw_exports, read_raw_table
from tallybook.streaming import jobs, merge, upserts


def published(spark: SparkSession, source_dir: str) -> Tables:
    """The published tables computed lazily from the raw exports in ``source_dir``."""
    return load_exports(read_raw_exports(spark, source_dir)).tables


def _publish_load(spark: SparkSession, loaded: load.Loaded) -> DataFrame:
    """Write the table and the quarantine of one load; the table read back."""
    return publish.publish_load(spark, loaded, storage.output_root(spark), f"load_{loaded.table}", storage.run_name(spark))


def load_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed customer table: blank initials to null, rows with missing or over-long values rejected."""
    return _publish_load(spark, load.load_buyers(_raw(spark, source_dir).buyer))


def load_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed vendor table: rows with missing or over-long values rejected."""
    return _publish_load(spark, load.load_vendors(_raw(spark, source_dir).vendor))


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product table with parsed stocking dates and prices and a valid vendor."""
    return _publish_load(spark, load.load_products(_raw(spark, source_dir).product, published(spark, source_dir).vendor))


def load_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest accepted version of each invoice header, with its parsed date."""
    return _publish_load(spark, load.load_invoices(_raw(spark, source_dir).invoice, published(spark, source_dir).buyer))


def load_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest accepted version of each invoice line, with a known invoice and product."""
    t = published(spark, source_dir)
    return _publish_load(spark, load.load_invoice_lines(_raw(spark, source_dir).inv_line, t.invoice, t.product))


def purchase_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase line with its spelled-out invoice date, by buyer, invoice, description."""
    return reports.purchase_listing(published(spark, source_dir))


def purchase_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase line with its subtotal, by buyer, invoice, description."""
    return reports.purchase_subtotals(published(spark, source_dir))


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchasing buyer's stored balance next to the total of everything bought."""
    return reports.customer_purchase_summary(published(spark, source_dir))


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total amount of every invoice that has lines."""
    return reports.invoice_totals(published(spark, source_dir))


def customer_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's invoices with their totals, no subtotal rows."""
    return reports.customer_invoice_totals(published(spark, source_dir))


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with at least one invoice in the period (the invoice table given), once each."""
    return reports.active_customers(published(spark, source_dir))


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with no invoice in the period."""
    return reports.inactive_customers(published(spark, source_dir))


def balance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, smallest, largest and mean-to-the-cent balance over all buyers."""
    return reports.balance_summary(published(spark, source_dir))


def customer_purchase_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchasing buyer: total amount, number of lines and mean amount per line."""
    return reports.customer_purchase_stats(published(spark, source_dir))


def customer_invoice_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per purchasing buyer: invoices that have lines, and the total bought."""
    return reports.customer_invoice_counts(published(spark, source_dir))


def inactive_balance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance statistics of the buyers without invoices; one all-null row if there are none."""
    return reports.inactive_balance_summary(published(spark, source_dir))


def customers_without_product(spark: SparkSession, source_dir: str, description: str = reports.DEFAULT_DESCRIPTION) -> DataFrame:
    """All buyers except those who ever bought a product with the description, idle buyers included."""
    return reports.customers_without_product(published(spark, source_dir), description)


def product_buyer_summary(spark: SparkSession, source_dir: str, description: str = reports.DEFAULT_DESCRIPTION) -> DataFrame:
    """For buyers of the product: its lines and units against all of their lines, in one pass."""
    return reports.product_buyer_summary(published(spark, source_dir), description)


def high_volume_customers(spark: SparkSession, source_dir: str, min_units: int = reports.DEFAULT_MIN_UNITS) -> DataFrame:
    """Buyers whose units over all their lines reach the threshold (returns count negative)."""
    return reports.high_volume_customers(published(spark, source_dir), min_units)


def products_without_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products no vendor supplies."""
    return reports.products_without_vendor(published(spark, source_dir))


def product_vendor_lookup(spark: SparkSession, source_dir: str, description: str = reports.DEFAULT_DESCRIPTION) -> DataFrame:
    """Vendor and previous-order flag of each product with the description; no vendor, no row."""
    return reports.product_vendor_lookup(published(spark, source_dir), description)


def products_stocked_before(spark: SparkSession, source_dir: str, year: int = reports.DEFAULT_YEAR) -> DataFrame:
    """Products stocked before 1 January of the year, oldest first."""
    return reports.products_stocked_before(published(spark, source_dir), year)


def _raw(spark: SparkSession, source_dir: str) -> Tables:
    return read_raw_exports(spark, source_dir)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of required columns over all raw rows."""
    return integrity.check_not_null(_raw(spark, source_dir))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one raw row."""
    return integrity.check_primary_keys(_raw(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw child key values without a parent row."""
    return integrity.check_foreign_keys(_raw(spark, source_dir))


def check_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values too long for their column or not convertible to their type."""
    return integrity.check_column_types(_raw(spark, source_dir))


def blank_cells_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write cleaned copies of the customer and product exports; the cells that became null."""
    raw = _raw(spark, source_dir)
    cleaned, changes = cleaning.blank_cells_to_null({"buyer": raw.buyer, "product": raw.product})
    publish.write_run(spark, cleaned, storage.output_root(spark), "cleaned")
    return changes


def rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and current versions rejected by the loads, per table and reason."""
    quarantine = load_exports(_raw(spark, source_dir)).quarantine()
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def invoice_correction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices that arrived in more than one version and what changed."""
    return feeds.invoice_correction_history(_raw(spark, source_dir).invoice)


def duplicate_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact re-deliveries per arrival day in the invoice and line feeds."""
    raw = _raw(spark, source_dir)
    return feeds.duplicate_deliveries(raw.invoice, raw.inv_line)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of days between sale date and first arrival of accepted invoices."""
    raw = _raw(spark, source_dir)
    return feeds.late_arrivals(raw.invoice, load_exports(raw).tables.invoice)


def description_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product descriptions written in several case or accent forms."""
    return matching.description_variants(_raw(spark, source_dir).product)


def customer_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published buyers sharing a full name, as duplicate-account candidates."""
    return matching.customer_name_collisions(published(spark, source_dir).buyer)


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice date with lines: invoices, lines, units and amount."""
    return sales.daily_sales(published(spark, source_dir))


def monthly_customer_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer and calendar month of the invoice date: invoices, lines and amount."""
    return sales.monthly_customer_sales(published(spark, source_dir))


def product_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product with lines: lines, units, revenue, distinct invoices and distinct buyers."""
    return sales.product_sales_summary(published(spark, source_dir))


def vendor_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor with sold products: products sold, units and revenue."""
    return sales.vendor_sales_summary(published(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by revenue, ranks up to ``k``, ties at the cut included."""
    return sales.top_products_by_revenue(published(spark, source_dir))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers ranked by purchase amount, ranks up to ``k``, ties at the cut included."""
    return sales.top_customers_by_revenue(published(spark, source_dir))


def off_list_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sold product: lines below, at and above list price, and the exact price gap."""
    return sales.off_list_sales(published(spark, source_dir))


def customer_purchase_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per buyer with invoices: first and last invoice date, invoices and distinct days."""
    return sales.customer_purchase_span(published(spark, source_dir))


def invoice_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many invoices have exactly n lines, n = 0 for invoices without lines."""
    return sales.invoice_size_histogram(published(spark, source_dir))


def reorder_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products below their reorder level, with the vendor to order from (null if none)."""
    return sales.reorder_candidates(published(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on no published line."""
    return sales.unsold_products(published(spark, source_dir))


def stock_value_by_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock on hand at list price per vendor; products without vendor form one group."""
    return sales.stock_value_by_vendor(published(spark, source_dir))


def sales_by_buyer_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per telephone area code of buyers with lines: buyers and amount."""
    return sales.sales_by_buyer_area(published(spark, source_dir))


def customer_activity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every invoice year and every buyer: active or not that year, and the invoice count."""
    return sales.customer_activity_by_year(published(spark, source_dir))


def restock_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose units sold in the last ``days`` days exceed their stock on hand."""
    return sales.restock_needs(published(spark, source_dir))


# Namespace that the writing jobs publish into.
NAMESPACE = "sales"


def publish_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, check and publish the five exports as a new committed run; read-back counts."""
    return publish.publish_tables(spark, _raw(spark, source_dir), storage.output_root(spark), NAMESPACE)


def stage_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot of one row per sold line with its invoice and product columns."""
    return publish.store_purchase_snapshot(spark, published(spark, source_dir), storage.output_root(spark), NAMESPACE)


def nightly_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish, write the seventeen reports to their folders, and count their rows."""
    return publish.nightly_report_run(spark, _raw(spark, source_dir), storage.output_root(spark), NAMESPACE, storage.run_name(spark))


def cascade_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete buyers with a negative balance and vendors without previous order, with dependants.

    The surviving tables are written as a new committed run of their own namespace;
    the counts are read back from them.
    """
    before = published(spark, source_dir)
    after = cascade.cascade_delete(before, F.col("balance") < 0, F.col("prev_order") == "N")
    root, namespace = storage.output_root(spark), NAMESPACE + "_after_delete"
    run = publish.write_run(spark, dict(after.items()), root, namespace)
    return cascade.cascade_counts(before, publish.read_published(spark, root, namespace, run))


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per product with lines."""
    return approx.approx_distinct_buyers(published(spark, source_dir))


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers with lines per invoice date."""
    return approx.approx_daily_buyers(published(spark, source_dir))


def approx_invoice_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of the invoice totals, one row per requested quantile."""
    return approx.approx_invoice_total_quantiles(published(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts."""
    return approx.approx_top_products(published(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product set contained in at least ``min_share`` of the baskets."""
    return basket.frequent_itemsets(published(spark, source_dir))


def frequent_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs a < b in at least ``min_share`` of baskets, with support and both confidences."""
    return basket.frequent_product_pairs(published(spark, source_dir))


def co_purchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sold product with the smallest product code of its co-purchase cluster."""
    return basket.co_purchase_components(published(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of next month's units for every sold product (non-negative)."""
    return forecast.demand_forecast(published(spark, source_dir))


def merge_line_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the arriving line batches to the merged line table; the merged table.

    Runs under one run name (see ``storage.RUN_SETTING``) continue each other.
    """
    t = published(spark, source_dir)
    namespace = f"{NAMESPACE}_line_merge/{storage.run_name(spark)}"
    return merge.merge_line_batches(spark, _raw(spark, source_dir).inv_line, t.invoice, t.product, storage.output_root(spark), namespace)


def stream_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the feed files that arrived since the last call; daily sales up to then.

    Next to the exports of customers, vendors and products, ``source_dir`` holds the folders
    ``invoice_feed`` and ``inv_line_feed``, into which each delivery is put as Parquet files.
    """
    buyers = load.load_buyers(read_raw_table(spark, source_dir, "buyer")).accepted
    vendors = load.load_vendors(read_raw_table(spark, source_dir, "vendor")).accepted
    products = load.load_products(read_raw_table(spark, source_dir, "product"), vendors).accepted
    invoices, lines = (os.path.join(source_dir, f"{name}_feed") for name in ("invoice", "inv_line"))
    folders = jobs.StreamFolders(os.path.join(storage.output_root(spark), "streams"))
    jobs.update_sales(spark, invoices, lines, buyers, products, folders)
    return upserts.daily_sales(spark, folders.sales)


def vendor_reorder_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor (products without vendor as one group): what restocking to the reorder level costs."""
    return sales.vendor_reorder_value(published(spark, source_dir))


def customer_balance_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers with a non-zero balance, with days since their last invoice and an age band."""
    return sales.customer_balance_aging(published(spark, source_dir))


def return_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every returned line with the buyer's latest earlier purchase of the product."""
    return returns.return_matches(published(spark, source_dir))


def sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales as known when the month closed, and as known today."""
    return history.sales_restatement(_raw(spark, source_dir))


def changes_since_export(
    spark: SparkSession,
    source_dir: str,
    earlier: dt.datetime = dt.datetime(2003, 6, 1, tzinfo=dt.timezone.utc),
    later: dt.datetime = dt.datetime(2003, 7, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Write the purchases that were added, changed or removed between two exports; the written rows."""
    changes = history.changes_between(_raw(spark, source_dir), earlier, later)
    root, namespace = storage.output_root(spark), f"{NAMESPACE}_changes"
    return storage.read_table(spark, root, namespace, publish.write_run(spark, {"changes": changes}, root, namespace), "changes")


def merge_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge accounts of one name, write the new tables and the list of moved accounts; one row per account left."""
    before = published(spark, source_dir)
    root, namespace = storage.output_root(spark), f"{NAMESPACE}_merged_accounts"
    moved = storage.materialize(accounts.account_map(before.buyer), "moved-accounts")
    merged = accounts.merge_accounts(before, moved)
    run = publish.write_run(spark, {"buyer": merged.buyer, "invoice": merged.invoice, "account_map": moved}, root, namespace)
    buyer, invoice, moved = (storage.read_table(spark, root, namespace, run, name) for name in ("buyer", "invoice", "account_map"))
    return accounts.merged_counts(merged.with_table("buyer", buyer).with_table("invoice", invoice), moved)


def misspelt_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer names that are one or two letters apart."""
    return accounts.misspelt_accounts(published(spark, source_dir).buyer)


def invoice_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice as one document with its customer, its lines in order and its total."""
    return sales.invoice_documents(published(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers who are still buying, by month of first invoice and months since then."""
    return sales.cohort_retention(published(spark, source_dir))


def implausible_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with at least ten times the units that are usual for their product."""
    return sales.implausible_units(published(spark, source_dir))


def period_report_run(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = dt.date(2002, 1, 1),
    last: dt.date = dt.date(2002, 12, 31),
    without: str = reports.DEFAULT_DESCRIPTION,
    bought: str = reports.DEFAULT_DESCRIPTION,
    supplied: str = reports.DEFAULT_DESCRIPTION,
    min_units: int = 50,
    year: int = 2000,
) -> DataFrame:
    """Write the seventeen reports for an invoicing period and questions of the caller's choice; row counts."""
    asked = reports.with_parameters(without, bought, supplied, min_units, year)
    root, run = storage.output_root(spark), storage.run_name(spark)
    return publish.period_report_run(spark, _raw(spark, source_dir), root, f"{NAMESPACE}_period", run, first, last, asked)


def profile_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, different values, range and most frequent value of every raw column."""
    return profile.profile_exports(_raw(spark, source_dir))


def repeat_purchase_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of each buyer to purchase again in the next 90 days."""
    return retention.repeat_purchase_forecast(published(spark, source_dir).invoice)
