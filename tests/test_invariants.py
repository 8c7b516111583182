"""Laws that tie the reports together, on the small test tables."""

from decimal import Decimal

from tallybook import queries as Q
from tests.conftest import data_dir


def _money(text: str) -> Decimal:
    return Decimal(text[1:])


def test_grand_totals_agree(spark):
    source = data_dir("sf0.001")
    t = Q.published(spark, source)
    from tallybook.plans import reports as R
    from tallybook.plans import sales as S

    totals = {
        "subtotals": sum(_money(r.subtotal) for r in R.purchase_subtotals(t).collect()),
        "customer_summary": sum(_money(r.total_purchases) for r in R.customer_purchase_summary(t).collect()),
        "invoice_totals": sum(_money(r.invoice_total) for r in R.invoice_totals(t).collect()),
        "customer_invoice_totals": sum(_money(r.invoice_total) for r in R.customer_invoice_totals(t).collect()),
        "purchase_stats": sum(r.total_purchases_amt for r in R.customer_purchase_stats(t).collect()),
        "invoice_counts": sum(r.total_purchases for r in R.customer_invoice_counts(t).collect()),
        "daily_sales": sum(r.amount for r in S.daily_sales(t).collect()),
    }
    assert len(set(totals.values())) == 1, totals
    assert sum(r.invoices for r in S.invoice_size_histogram(t).collect()) == t.invoice.count()


def test_rejections_add_up_to_publish_counts(spark):
    source = data_dir("odd")
    per_reason = {}
    for r in Q.rejection_summary(spark, source).collect():
        per_reason[r.table_name] = per_reason.get(r.table_name, 0) + r.rows
    published = {r.table_name: r.rejected for r in Q.publish_tables(spark, source).collect()}
    assert {k: v for k, v in published.items() if v} == per_reason
