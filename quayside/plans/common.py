"""Building blocks shared by several reports.

Each is a partial aggregate that collapses a fact table to one row per
header key (invoice, order, or invoice and day) before it meets other
tables.  Spark runs the partial step in every task, so these joins move one
row per key rather than one per line, whatever the skew of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions import line_amount
from quayside.sources import Tables


def invoice_line_totals(t: Tables) -> DataFrame:
    """Per invoice with lines: exact line total (quantity × price) and line count."""
    return (t.invoice_lines.groupBy("invoice_id")
            .agg(F.sum(line_amount("quantity", "unit_price")).alias("invoice_total"),
                 F.count(F.lit(1)).alias("line_count")))


def picked_order_totals(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    """Sum of picked quantity times price per picked order that has lines.

    ``orders`` optionally restricts the work to the order ids it holds, so the
    order lines of irrelevant orders are dropped before they are shuffled.
    """
    picked = t.sales_orders.where(F.col("picking_completed_when").isNotNull()).select("order_id")
    if orders is not None:
        picked = picked.join(orders, "order_id", "left_semi")
    return (t.order_lines.select("order_id", "picked_quantity", "unit_price")
            .join(picked, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.sum(line_amount("picked_quantity", "unit_price")).alias("picked_total")))


def invoice_line_sums(t: Tables, by_description: bool = False) -> DataFrame:
    """Per invoice (and description): price sum and count, quantity sum, line count."""
    keys = ["invoice_id", "description"] if by_description else ["invoice_id"]
    return (t.invoice_lines.groupBy(*keys)
            .agg(F.sum("unit_price").alias("price_sum"),
                 F.count("unit_price").alias("price_count"),
                 F.sum("quantity").alias("quantity_sum"),
                 F.count(F.lit(1)).alias("lines")))


def ledger_by_invoice_day(t: Tables) -> DataFrame:
    """Ledger rows carrying an invoice, counted and summed per invoice and day."""
    return (t.customer_transactions.where(F.col("invoice_id").isNotNull())
            .groupBy("invoice_id", "transaction_date")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("transaction_amount").alias("amount_sum")))


def paired_lines_and_ledger(t: Tables, by_description: bool = False) -> DataFrame:
    """Invoice-line sums beside the ledger rows of the same invoice.

    A pair is an invoice line and a ledger row with the same invoice id; a
    ledger row counts once per line of its invoice and repeated ledger rows
    pair again.  Instead of joining line by line, both sides are collapsed
    first and pair sums are rebuilt exactly as products of counts and sums:
    over the pairs of a group, the price sum is ``price_sum × entries``, the
    amount sum ``amount_sum × lines`` and the quantity ``quantity_sum × entries``.
    """
    return invoice_line_sums(t, by_description).join(ledger_by_invoice_day(t), "invoice_id")


def invoice_amounts(t: Tables) -> DataFrame:
    """Per invoice: exact line value, line count and the invoice's header columns."""
    per_invoice = (t.invoice_lines.groupBy("invoice_id")
                   .agg(F.sum(line_amount("quantity", "unit_price")).alias("amount"),
                        F.count(F.lit(1)).alias("lines")))
    return per_invoice.join(
        t.invoices.select("invoice_id", "invoice_date", "customer_id", "bill_to_customer_id",
                          "salesperson_person_id", "is_credit_note"),
        "invoice_id")
