"""Fast estimates with stated error bounds.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``); they merge map-side,
so a product or day holding a large share of lines costs no more than any other, and they
stay small where there are few buyers.  Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
whose rank error is at most ``n / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.plans.reports import invoice_amounts
from tallybook.schema import Tables

# Logarithm of the buckets of a distinct-count sketch: a relative standard deviation of under
# 1%, so estimates stay well inside a 5% error band.
SKETCH_BITS = 14

# Quantile summary accuracy: rank error at most n / 10000, far inside 1% of n.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def _buyer_lines(t: Tables) -> DataFrame:
    # No de-duplication first: the sketches ignore repeats, and a distinct would add a shuffle.
    return t.inv_line.select("inv_number", "prod_code").join(t.invoice.select("inv_number", "cus_id"), "inv_number")


def _distinct_buyers() -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg("cus_id", SKETCH_BITS)).alias("buyers_est")


def approx_distinct_buyers(t: Tables) -> DataFrame:
    """Estimated distinct buyers per product with lines."""
    return _buyer_lines(t).groupBy("prod_code").agg(_distinct_buyers())


def approx_daily_buyers(t: Tables) -> DataFrame:
    """Estimated distinct buyers with lines per invoice date."""
    invoices = t.invoice.select("inv_number", "cus_id", "inv_date").join(t.inv_line.select("inv_number"), "inv_number", "left_semi")
    return invoices.groupBy("inv_date").agg(_distinct_buyers())


def approx_invoice_total_quantiles(t: Tables, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Approximate quantiles of the invoice totals, one row per requested quantile."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = invoice_amounts(t).agg(F.percentile_approx("invoice_total", qs, QUANTILE_ACCURACY).alias("v"))
    pairs = summary.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("v").alias("invoice_total"))).alias("p"))
    return pairs.select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.invoice_total").cast("decimal(31,2)").alias("invoice_total"),
    )


def approx_top_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Per-product line counts are a hash aggregate with map-side combine, which shuffles
    one partial count per product per task; the counts are therefore exact, which is
    inside any stated error, and no product above the share can be missed.
    """
    per_product = t.inv_line.groupBy("prod_code").agg(F.count(F.lit(1)).alias("lines_est"))
    total = t.inv_line.select(F.count(F.lit(1))).scalar()
    return per_product.filter(F.col("lines_est") >= F.lit(share) * total).select("prod_code", "lines_est")
