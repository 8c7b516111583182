"""Sales analyses over the published tables.

Like the reports, these are lazy functions of a ``Tables`` bundle.  Lines are reduced
per invoice (or per product) before any join to a wider table, distinct counts are
taken after such a reduction where it makes them plain counts, and only bounded sets
(ten ranks, a handful of years) are ever turned into literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions import amount
from tallybook.operators.ranking import top_by_value
from tallybook.plans.reports import buyer_invoice_amounts, customer_totals
from tallybook.schema import Tables


def daily_sales(t: Tables) -> DataFrame:
    """Per invoice date with lines: invoices, lines, units and amount."""
    return buyer_invoice_amounts(t).groupBy("inv_date").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("invoice_total").cast("decimal(31,2)").alias("amount"),
    )


def monthly_customer_sales(t: Tables) -> DataFrame:
    """Per buyer and calendar month of the invoice date: invoices, lines and amount."""
    return (
        buyer_invoice_amounts(t)
        .groupBy("cus_id", F.trunc("inv_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("lines").alias("lines"),
            F.sum("invoice_total").cast("decimal(31,2)").alias("amount"),
        )
    )


def product_invoice_lines(t: Tables) -> DataFrame:
    """Lines reduced to one row per (product, invoice), with the invoice's buyer."""
    per_pair = t.inv_line.groupBy("prod_code", "inv_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("num_units").alias("units"),
        F.sum(amount()).alias("amount"),
    )
    return per_pair.join(t.invoice.select("inv_number", "cus_id"), "inv_number")


def product_sales_summary(t: Tables) -> DataFrame:
    """Per product with lines: lines, units, revenue, distinct invoices and distinct buyers.

    Lines are first reduced per (product, invoice), so the distinct invoice count is a
    plain count and the distinct buyer count works on far fewer rows; both stages are
    hash aggregates with map-side combine, so a product holding a large share of all
    lines is spread over many tasks.
    """
    return product_invoice_lines(t).groupBy("prod_code").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(31,2)").alias("amount"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("cus_id").alias("buyers"),
    )


def product_totals(t: Tables) -> DataFrame:
    """Per product with lines: lines, units and revenue."""
    return t.inv_line.groupBy("prod_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("num_units").cast("bigint").alias("units"),
        F.sum(amount()).cast("decimal(31,2)").alias("amount"),
    )


def vendor_sales_summary(t: Tables) -> DataFrame:
    """Per vendor with sold products: products sold, units and revenue."""
    per_product = product_totals(t).join(t.product.select("prod_code", "vend_id").filter(F.col("vend_id").isNotNull()), "prod_code")
    per_vendor = per_product.groupBy("vend_id").agg(
        F.count(F.lit(1)).alias("products_sold"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(31,2)").alias("amount"),
    )
    return per_vendor.join(t.vendor.select("vend_id", "vend_name"), "vend_id").select(
        "vend_id", "vend_name", "products_sold", "units", "amount"
    )


def top_products_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """Products ranked by revenue, ranks up to ``k``, ties at the cut included."""
    ranked = top_by_value(product_totals(t).select("prod_code", "amount"), "amount", k, "revenue_rank")
    return ranked.join(t.product.select("prod_code", "descript"), "prod_code").select(
        "prod_code", "descript", "amount", "revenue_rank"
    )


def top_customers_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """Buyers ranked by purchase amount, ranks up to ``k``, ties at the cut included."""
    totals = customer_totals(t).select("cus_id", F.col("total_purchases").alias("amount"))
    ranked = top_by_value(totals, "amount", k, "revenue_rank")
    return ranked.join(t.buyer.select("cus_id", "first_name", "last_name"), "cus_id").select(
        "cus_id", "first_name", "last_name", "amount", "revenue_rank"
    )


def off_list_sales(t: Tables) -> DataFrame:
    """Per sold product: lines below, at and above list price, and the exact price gap."""
    # One row per product and charged price before the join, so a best-seller's lines never meet in it.
    charged = t.inv_line.groupBy("prod_code", "unit_price").agg(F.count(F.lit(1)).alias("lines"), F.sum("num_units").alias("units"))
    charged = charged.join(t.product.select("prod_code", F.col("price").alias("list_price")), "prod_code")
    counted = lambda cond: F.sum(F.when(cond, F.col("lines")).otherwise(0))
    per_product = charged.groupBy("prod_code").agg(
        F.first("list_price").alias("price"),
        counted(F.col("unit_price") < F.col("list_price")).alias("lines_below"),
        counted(F.col("unit_price") == F.col("list_price")).alias("lines_at"),
        counted(F.col("unit_price") > F.col("list_price")).alias("lines_above"),
        F.sum((F.col("list_price") - F.col("unit_price")) * F.col("units")).cast("decimal(32,2)").alias("price_gap"),
    )
    return per_product.select("prod_code", "price", "lines_below", "lines_at", "lines_above", "price_gap")


def customer_purchase_span(t: Tables) -> DataFrame:
    """Per buyer with invoices: first and last invoice date, invoices and distinct days."""
    return t.invoice.groupBy("cus_id").agg(
        F.min("inv_date").alias("first_date"),
        F.max("inv_date").alias("last_date"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("inv_date").alias("days"),
    )


def invoice_size_histogram(t: Tables) -> DataFrame:
    """How many invoices have exactly n lines, n = 0 for invoices without lines."""
    per_invoice = t.inv_line.groupBy("inv_number").agg(F.count(F.lit(1)).alias("n"))
    sized = t.invoice.select("inv_number").join(per_invoice, "inv_number", "left")
    return sized.groupBy(F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("lines_per_invoice")).agg(
        F.count(F.lit(1)).alias("invoices")
    )


def reorder_candidates(t: Tables) -> DataFrame:
    """Products below their reorder level, with the vendor to order from (null if none)."""
    short = t.product.filter(F.col("onhand_units") < F.col("min_units"))
    return short.join(t.vendor.select("vend_id", "vend_name"), "vend_id", "left").select(
        "prod_code",
        "descript",
        "onhand_units",
        "min_units",
        (F.col("min_units") - F.col("onhand_units")).alias("shortfall"),
        "vend_id",
        "vend_name",
    )


def unsold_products(t: Tables) -> DataFrame:
    """Products on no published line."""
    return t.product.join(t.inv_line.select("prod_code"), "prod_code", "left_anti").select(
        "prod_code", "descript", "stocking_date", "onhand_units"
    )


def stock_value_by_vendor(t: Tables) -> DataFrame:
    """Stock on hand at list price per vendor; products without vendor form one group."""
    return t.product.groupBy("vend_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("onhand_units").cast("bigint").alias("units_on_hand"),
        F.sum(F.col("onhand_units") * F.col("price")).cast("decimal(21,2)").alias("stock_value"),
    )


def sales_by_buyer_area(t: Tables) -> DataFrame:
    """Per telephone area code of buyers with lines: buyers and amount."""
    totals = customer_totals(t).select("cus_id", "total_purchases")
    return (
        totals.join(t.buyer.select("cus_id", "area_code"), "cus_id")
        .groupBy("area_code")
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("total_purchases").cast("decimal(31,2)").alias("amount"))
    )


def customer_activity_by_year(t: Tables) -> DataFrame:
    """For every invoice year and every buyer: active or not that year, and the invoice count.

    The set of invoice years is bounded by the calendar, so it is computed once as a
    scalar subquery and exploded per buyer; per-year counts join on (buyer, year).
    """
    years = t.invoice.select(F.sort_array(F.collect_set(F.year("inv_date"))).alias("years")).scalar()
    grid = t.buyer.select("cus_id", F.explode(years).alias("year"))
    counts = t.invoice.groupBy("cus_id", F.year("inv_date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    joined = grid.join(counts, ["cus_id", "year"], "left")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        "cus_id",
        F.col("n").isNotNull().alias("active"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("invoices"),
    )


def restock_needs(t: Tables, days: int = 90) -> DataFrame:
    """Products whose units sold in the last ``days`` days exceed their stock on hand.

    The window ends at the latest published invoice date, taken as a scalar subquery.
    """
    latest = t.invoice.select(F.max("inv_date")).scalar()
    recent_invoices = t.invoice.filter(
        (F.col("inv_date") > F.date_sub(latest, days)) & (F.col("inv_date") <= latest)
    ).select("inv_number")
    recent = (
        t.inv_line.select("inv_number", "prod_code", "num_units")
        .join(recent_invoices, "inv_number", "left_semi")
        .groupBy("prod_code")
        .agg(F.sum("num_units").cast("bigint").alias("recent_units"))
    )
    return (
        t.product.select("prod_code", "onhand_units", "min_units")
        .join(recent, "prod_code")
        .filter(F.col("recent_units") > F.col("onhand_units"))
        .select("prod_code", "onhand_units", "min_units", "recent_units")
    )


def vendor_reorder_value(t: Tables) -> DataFrame:
    """Per vendor (products without vendor as one group): what restocking to the reorder level costs.

    Over products with ``onhand_units < min_units``: how many, the units short and the
    value of those units at list price.
    """
    short = t.product.filter(F.col("onhand_units") < F.col("min_units")).withColumn(
        "_short", F.col("min_units") - F.col("onhand_units")
    )
    return short.groupBy("vend_id").agg(
        F.count(F.lit(1)).alias("products_short"),
        F.sum("_short").cast("bigint").alias("units_short"),
        F.sum(F.col("_short") * F.col("price")).cast("decimal(21,2)").alias("reorder_value"),
    )


# Age bands of customer balances, by days since the last invoice: (name, lowest day, highest day).
AGE_BANDS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-365", 91, 365), ("over-365", 366, None))


def customer_balance_aging(t: Tables) -> DataFrame:
    """Buyers with a non-zero balance, with days since their last invoice and an age band.

    Days are counted to the latest published invoice date; buyers who never had an
    invoice are in the band ``never``.
    """
    latest = t.invoice.select(F.max("inv_date")).scalar()
    last = t.invoice.groupBy("cus_id").agg(F.max("inv_date").alias("last_invoice_date"))
    owing = t.buyer.filter(F.col("balance") != 0).select("cus_id", "balance")
    joined = owing.join(last, "cus_id", "left").withColumn("days", F.datediff(latest, F.col("last_invoice_date")))
    band = F.lit("never")
    for name, low, high in reversed(AGE_BANDS):
        cond = F.col("days") >= low if high is None else F.col("days").between(low, high)
        band = F.when(cond, F.lit(name)).otherwise(band)
    return joined.select("cus_id", "balance", "last_invoice_date", F.col("days").cast("int").alias("days_since_invoice"), band.alias("age_band"))


def invoice_documents(t: Tables) -> DataFrame:
    """Every invoice as one document: date, customer, its lines in order and their exact total.

    An invoice without lines has an empty list and the total 0.00.
    """
    entry = ["line_number", "prod_code", "descript", "num_units", "unit_price"]
    lines = t.inv_line.join(t.product.select("prod_code", "descript"), "prod_code")
    bodies = lines.groupBy("inv_number").agg(
        F.sort_array(F.collect_list(F.struct(*entry, amount().alias("amount")))).alias("lines"),
        F.sum(amount()).alias("invoice_total"),
    )
    buyers = t.buyer.select("cus_id", F.concat("first_name", F.lit(" "), "last_name").alias("customer_name"))
    # Customers first: a join by customer would otherwise shuffle the finished lists of lines.
    documents = t.invoice.join(buyers, "cus_id").join(bodies, "inv_number", "left")
    empty = F.array().cast(bodies.schema["lines"].dataType)
    return documents.select(
        "inv_number", "inv_date", "cus_id", "customer_name",
        F.coalesce("lines", empty).alias("lines"),
        F.coalesce("invoice_total", F.lit(0).cast("decimal(31,2)")).alias("invoice_total"),
    )


def cohort_retention(t: Tables) -> DataFrame:
    """Buyers who are still buying, by month of their first invoice and months since then."""
    months = t.invoice.select("cus_id", F.trunc("inv_date", "month").alias("month")).distinct()
    first = months.groupBy("cus_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    active = months.join(first, "cus_id").groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    return active.join(sizes, "cohort").select("cohort", "months_since", "active_buyers", "cohort_buyers")


def implausible_units(t: Tables, times: int = 10) -> DataFrame:
    """Lines with at least ``times`` the units that are usual for their product, returns included.

    Usual is the median of units without their sign (of two middle ones, the smaller), taken from counts
    per number of units, so that a product with very many lines is only as large as its different numbers.
    """
    sized = t.inv_line.withColumn("size", F.abs(F.col("num_units").cast("bigint")))
    counts = sized.groupBy("prod_code", "size").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("prod_code")
    up_to = F.sum("n").over(product.orderBy("size"))
    middle = counts.select("prod_code", "size", (2 * up_to >= F.sum("n").over(product)).alias("reached")).filter("reached")
    usual = middle.groupBy("prod_code").agg(F.min("size").alias("usual_units")).filter("usual_units > 0")
    found = sized.join(usual, "prod_code").filter(F.col("size") >= times * F.col("usual_units"))
    return found.select("inv_number", "line_number", "prod_code", "num_units", "usual_units")
