"""Customer accounts: monthly statements, invoices against the ledger, and what linked accounts owe together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.money import AMOUNT_TOTAL, MONEY_TOTAL
from quayside.operators import distinct_entries
from quayside.operators.components import components
from quayside.session import written
from quayside.sources import Source, Tables, as_tables


def _entries(t: Tables, *columns: str) -> DataFrame:
    """Each ledger entry once, with the named columns."""
    return distinct_entries(t.customer_transactions.select("customer_transaction_id", *columns), "customer_transactions")


def customer_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Every customer's statement per month, from its first entry to the last month of the whole ledger.

    Entries are first summed by customer and month, so that a customer's balance is carried
    over one row a month at most.  Each of these rows then fills the quiet months after it.
    """
    t = as_tables(spark, source)
    amount, month = F.col("transaction_amount"), F.trunc("transaction_date", "month")
    active = _entries(t, "customer_id", "transaction_date", "transaction_amount").groupBy("customer_id", month.alias("active_month")).agg(
        F.sum(F.greatest(amount, F.lit(0))).cast(MONEY_TOTAL).alias("charged"),
        F.sum(F.least(amount, F.lit(0))).cast(MONEY_TOTAL).alias("credited"), F.count("*").alias("entries"))
    own = Window.partitionBy("customer_id").orderBy("active_month")
    last = t.customer_transactions.agg(F.max(month)).scalar()
    until = F.coalesce(F.add_months(F.lead("active_month").over(own), -1), last)
    months = active.select("*", F.sum(F.col("charged") + F.col("credited")).over(own).cast(MONEY_TOTAL).alias("closing_balance"),
                           until.alias("until")).withColumn(
        "month", F.explode(F.sequence("active_month", "until", F.expr("interval 1 month"))))
    busy = F.col("month") == F.col("active_month")
    charges, credits = (F.when(busy, F.col(c)).otherwise(0).cast(MONEY_TOTAL) for c in ("charged", "credited"))
    return months.join(t.customers.select("customer_id", "customer_name"), "customer_id", "left").select(
        "customer_id", "customer_name", "month", (F.col("closing_balance") - charges - credits).cast(MONEY_TOTAL).alias("opening_balance"),
        charges.alias("charges"), credits.alias("credits"), "closing_balance", F.when(busy, F.col("entries")).otherwise(0).alias("entry_count"))


CUSTOMER_STATEMENTS_SQL = """
WITH entries AS (SELECT DISTINCT customer_transaction_id, customer_id, transaction_date AS day, transaction_amount AS amount
                 FROM customer_transactions),
months AS (SELECT customer_id, unnest(generate_series(date_trunc('month', min(day)),
                  (SELECT date_trunc('month', max(day)) FROM entries), INTERVAL 1 MONTH))::DATE AS month FROM entries GROUP BY 1)
SELECT m.customer_id, any_value(c.customer_name), m.month,
       coalesce(sum(amount) FILTER (day < month), 0)::DECIMAL(28,2),
       coalesce(sum(amount) FILTER (day >= month AND amount > 0), 0)::DECIMAL(28,2),
       coalesce(sum(amount) FILTER (day >= month AND amount < 0), 0)::DECIMAL(28,2),
       sum(amount)::DECIMAL(28,2), count(*) FILTER (day >= month)
FROM months m JOIN entries e ON e.customer_id = m.customer_id AND e.day < m.month + INTERVAL 1 MONTH
LEFT JOIN customers c ON c.customer_id = m.customer_id GROUP BY m.customer_id, m.month
"""


def invoice_ledger_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Every invoice id of the invoices or the ledger, with both amounts and the first thing that is wrong.

    Lines and ledger entries are summed per invoice before the sides meet.
    """
    t = as_tables(spark, source)
    lines = t.invoice_lines.groupBy("invoice_id").agg(F.sum("extended_price").alias("line_sum"))
    amount = F.coalesce("line_sum", F.lit(0))
    invoices = t.invoices.select("invoice_id", F.col("customer_id").alias("invoiced"), "is_credit_note").join(lines, "invoice_id", "left").select(
        "invoice_id", "invoiced", F.when(F.col("is_credit_note"), -amount).otherwise(amount).cast(MONEY_TOTAL).alias("invoice_amount"))
    entries = _entries(t, "invoice_id", "customer_id", "transaction_amount").where("invoice_id is not null").groupBy("invoice_id").agg(
        F.sum("transaction_amount").cast(MONEY_TOTAL).alias("ledger_amount"), F.count("*").alias("entries"),
        F.min("customer_id").alias("least"), F.max("customer_id").alias("most"))
    outcome = (F.when(F.col("invoice_amount").isNull(), "missing_invoice").when(F.col("entries").isNull(), "missing_entry")
               .when((F.col("least") != F.col("invoiced")) | (F.col("most") != F.col("invoiced")), "wrong_customer")
               .when(F.col("invoice_amount") != F.col("ledger_amount"), "amount_differs").otherwise("matched"))
    return invoices.join(entries, "invoice_id", "full").select(
        "invoice_id", "invoice_amount", "ledger_amount", F.coalesce("entries", F.lit(0)).alias("entry_count"), outcome.alias("outcome"))


INVOICE_LEDGER_RECONCILIATION_SQL = """
WITH entries AS (SELECT DISTINCT customer_transaction_id, invoice_id, customer_id, transaction_amount AS amount
                 FROM customer_transactions WHERE invoice_id IS NOT NULL),
ids AS (SELECT invoice_id FROM invoices UNION SELECT invoice_id FROM entries),
both_sides AS (
    SELECT invoice_id, i.customer_id, i.invoice_id IS NULL AS missing,
           CASE WHEN i.invoice_id IS NOT NULL THEN CASE WHEN i.is_credit_note THEN -1 ELSE 1 END * coalesce(
               (SELECT sum(extended_price) FROM invoice_lines l WHERE l.invoice_id = ids.invoice_id), 0) END AS invoiced,
           (SELECT sum(amount) FROM entries e WHERE e.invoice_id = ids.invoice_id) AS booked,
           (SELECT count(*) FROM entries e WHERE e.invoice_id = ids.invoice_id) AS number
    FROM ids LEFT JOIN invoices i USING (invoice_id))
SELECT invoice_id, invoiced::DECIMAL(28,2), booked::DECIMAL(28,2), number,
       CASE WHEN missing THEN 'missing_invoice' WHEN number = 0 THEN 'missing_entry'
            WHEN EXISTS (SELECT 1 FROM entries e WHERE e.invoice_id = b.invoice_id AND e.customer_id != b.customer_id) THEN 'wrong_customer'
            WHEN invoiced != booked THEN 'amount_differs' ELSE 'matched' END
FROM both_sides b
"""


def linked_account_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Every customer account with the group it is linked to through billing, and what both owe.

    Links are followed by joins until no group grows any more, however long or circular
    they are.  An unknown billing account ties accounts together but is not one itself.
    """
    t = as_tables(spark, source)
    accounts = t.customers.select("customer_id", "bill_to_customer_id")
    roots = components(accounts.select(F.col("customer_id").alias("a"), F.col("bill_to_customer_id").alias("b")))
    balances = _entries(t, "customer_id", "transaction_amount").groupBy("customer_id").agg(F.sum("transaction_amount").alias("balance"))
    rows = written(accounts.join(roots.select(F.col("a").alias("customer_id"), F.col("b").alias("root")), "customer_id", "left")
                   .join(balances, "customer_id", "left")
                   .select("customer_id", F.coalesce("root", "customer_id").alias("root"),
                           F.coalesce("balance", F.lit(0)).cast(MONEY_TOTAL).alias("account_balance")))
    groups = rows.groupBy("root").agg(F.min("customer_id").alias("group_id"), F.count("*").alias("group_accounts"),
                                      F.sum("account_balance").cast(AMOUNT_TOTAL).alias("group_balance"))
    return rows.join(groups, "root").select("customer_id", "group_id", "group_accounts", "account_balance", "group_balance")


LINKED_ACCOUNT_EXPOSURE_SQL = """
WITH RECURSIVE links AS (SELECT customer_id AS a, bill_to_customer_id AS b FROM customers
                         UNION SELECT bill_to_customer_id, customer_id FROM customers),
reached AS (SELECT customer_id AS a, customer_id AS b FROM customers
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
balances AS (SELECT c.customer_id, coalesce(sum(transaction_amount), 0)::DECIMAL(28,2) AS balance FROM customers c
             LEFT JOIN (SELECT DISTINCT * FROM customer_transactions) USING (customer_id) GROUP BY 1)
SELECT r.a, min(g.customer_id), count(*), any_value(o.balance), sum(g.balance)::DECIMAL(38,2)
FROM reached r JOIN balances g ON g.customer_id = r.b JOIN balances o ON o.customer_id = r.a GROUP BY r.a
"""
