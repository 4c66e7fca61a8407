"""Customer ledger analytics.

The ledger is delivered at least once: about one row in two hundred arrives
twice, identical in every column.  Reports that describe the ledger as
delivered (``customer_transaction_stats``, ``customers_over_total``,
``transaction_page``) count every row; reports about the business
(``customer_balances``) count each entry once.  De-duplication is an
aggregate with a partial step in every task, so even a huge group of copies
collapses before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import ratio
from quayside.functions.money import MONEY_TOTAL
from quayside.operators import distinct_entries, page
from quayside.sources import Source, as_tables


def customer_transaction_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Per customer: row count, invoiced count, exact sum, mean, extremes and first/last dates."""
    ct = as_tables(spark, source).customer_transactions
    amount = F.col("transaction_amount")
    return (ct.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.count("invoice_id").alias("invoiced_count"),
                 F.sum(amount).cast(MONEY_TOTAL).alias("total_amount"),
                 F.min(amount).alias("min_amount"),
                 F.max(amount).alias("max_amount"),
                 F.min("transaction_date").alias("first_date"),
                 F.max("transaction_date").alias("last_date"))
            .select("customer_id", "transaction_count", "invoiced_count", "total_amount",
                    ratio(F.col("total_amount"), F.col("transaction_count")).alias("avg_amount"),
                    "min_amount", "max_amount", "first_date", "last_date"))


CUSTOMER_TRANSACTION_STATS_SQL = """
SELECT customer_id, count(*) AS transaction_count, count(invoice_id) AS invoiced_count,
       sum(transaction_amount) AS total_amount,
       sum(transaction_amount)::DOUBLE / count(*) AS avg_amount,
       min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM customer_transactions GROUP BY customer_id
"""


def customers_over_total(spark: SparkSession, source: Source,
                         total_over: float = 100000) -> DataFrame:
    """Customers whose summed ledger amounts (all rows) are strictly above ``total_over``."""
    ct = as_tables(spark, source).customer_transactions
    return (ct.groupBy("customer_id")
            .agg(F.sum("transaction_amount").cast(MONEY_TOTAL).alias("total_amount"))
            .where(F.col("total_amount") > F.lit(total_over)))


CUSTOMERS_OVER_TOTAL_SQL = """
SELECT customer_id, sum(transaction_amount) AS total_amount FROM customer_transactions
GROUP BY customer_id HAVING sum(transaction_amount) > 100000
"""


def customer_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Each customer's balance over distinct ledger entries, with entry and open-invoice counts.

    Entries are de-duplicated by id (partial aggregate, shuffle by id), then
    summed per customer (partial aggregate, a small shuffle by customer).
    """
    ct = as_tables(spark, source).customer_transactions
    entries = distinct_entries(
        ct.select("customer_transaction_id", "customer_id", "invoice_id", "is_finalized",
                  "transaction_amount", "transaction_date"),
        "customer_transactions")
    open_invoice = F.col("invoice_id").isNotNull() & ~F.col("is_finalized")
    return (entries.groupBy("customer_id")
            .agg(F.sum("transaction_amount").cast(MONEY_TOTAL).alias("balance"),
                 F.count(F.lit(1)).alias("entry_count"),
                 F.count(F.when(open_invoice, F.lit(1))).alias("open_invoice_count"),
                 F.max("transaction_date").alias("last_transaction_date")))


CUSTOMER_BALANCES_SQL = """
SELECT customer_id, sum(transaction_amount) AS balance, count(*) AS entry_count,
       count(CASE WHEN invoice_id IS NOT NULL AND NOT is_finalized THEN 1 END) AS open_invoice_count,
       max(transaction_date) AS last_transaction_date
FROM (SELECT DISTINCT * FROM customer_transactions)
GROUP BY customer_id
"""


def transaction_page(spark: SparkSession, source: Source, offset: int = 1000,
                     limit: int = 100) -> DataFrame:
    """One page of the ledger, newest first, ties by entry id; repeated rows stay adjacent."""
    ct = as_tables(spark, source).customer_transactions
    return page(ct.select("customer_transaction_id", "customer_id", "transaction_date",
                          "transaction_amount"),
                [F.col("transaction_date").desc(), F.col("customer_transaction_id")],
                offset, limit)


TRANSACTION_PAGE_SQL = """
SELECT customer_transaction_id, customer_id, transaction_date, transaction_amount
FROM customer_transactions
ORDER BY transaction_date DESC, customer_transaction_id
OFFSET 1000 LIMIT 100
"""


def customer_transaction_order_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Per customer, the row count of joining its ledger rows with its orders by customer alone.

    The many-to-many join is never formed: both sides are counted per customer
    (partial aggregates) and the counts multiplied.
    """
    t = as_tables(spark, source)
    entries = t.customer_transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("e"))
    orders = t.sales_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("o"))
    return (entries.join(orders, "customer_id")
            .select("customer_id", (F.col("e") * F.col("o")).alias("pair_count")))


CUSTOMER_TRANSACTION_ORDER_PAIRS_SQL = """
SELECT t.customer_id, count(*) AS pair_count
FROM customer_transactions t JOIN sales_orders o ON o.customer_id = t.customer_id
GROUP BY t.customer_id
"""


def customer_credit_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Customers whose ledger balance (each entry once) exceeds their credit limit.

    Customers without a credit limit are not limited and never appear.
    ``excess`` is the balance above the limit.
    """
    t = as_tables(spark, source)
    balances = customer_balances(spark, t).select("customer_id", "balance")
    limits = (t.customers.where(F.col("credit_limit").isNotNull())
              .select("customer_id", "customer_name", "credit_limit"))
    return (limits.join(balances, "customer_id")
            .where(F.col("balance") > F.col("credit_limit"))
            .select("customer_id", "customer_name", "credit_limit", "balance",
                    (F.col("balance") - F.col("credit_limit")).cast(MONEY_TOTAL).alias("excess")))


CUSTOMER_CREDIT_EXPOSURE_SQL = """
WITH b AS (SELECT customer_id, sum(transaction_amount) AS balance
           FROM (SELECT DISTINCT * FROM customer_transactions) GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, c.credit_limit, b.balance,
       (b.balance - c.credit_limit)::DECIMAL(28,2) AS excess
FROM customers c JOIN b ON b.customer_id = c.customer_id
WHERE c.credit_limit IS NOT NULL AND b.balance > c.credit_limit
"""


AGE_BUCKETS = (("current_amount", 0, 30), ("days_31_60", 31, 60), ("days_61_90", 61, 90),
               ("over_90", 91, None))


def open_invoice_ageing(spark: SparkSession, source: Source,
                        as_of: str = "2016-05-31") -> DataFrame:
    """Outstanding balance of each customer's open invoice entries, by age on ``as_of``.

    An entry was open on ``as_of`` if it is dated on or before that day and was
    finalised later or not yet.  It counts with its outstanding balance, or, if
    it has been settled since, with its whole amount, as the ledger keeps no
    balances of past days.  Credit notes are no open invoices.  Amounts go into
    buckets by days since the transaction date: 0–30, 31–60, 61–90 and over 90.
    Customers with no open entry give no row.
    """
    ct = as_tables(spark, source).customer_transactions
    day = dt.date.fromisoformat(as_of)
    entries = distinct_entries(
        ct.where((F.col("transaction_type") == "Customer Invoice") & (F.col("transaction_date") <= day)
                 & (~F.col("is_finalized") | (F.col("finalization_date") > day)))
        .select("customer_transaction_id", "customer_id", "transaction_date",
                F.when(F.col("is_finalized"), F.col("transaction_amount"))
                .otherwise(F.col("outstanding_balance")).alias("outstanding_balance")),
        "customer_transactions")
    age = F.datediff(F.lit(day), F.col("transaction_date"))
    buckets = []
    for name, low, high in AGE_BUCKETS:
        inside = age >= low if high is None else age.between(low, high)
        buckets.append(F.coalesce(F.sum(F.when(inside, F.col("outstanding_balance"))),
                                  F.lit(0)).cast(MONEY_TOTAL).alias(name))
    return (entries.groupBy("customer_id")
            .agg(*buckets, F.count(F.lit(1)).alias("open_count")))


OPEN_INVOICE_AGEING_SQL = """
SELECT customer_id,
       coalesce(sum(CASE WHEN age BETWEEN 0 AND 30 THEN outstanding_balance END), 0)::DECIMAL(28,2) AS current_amount,
       coalesce(sum(CASE WHEN age BETWEEN 31 AND 60 THEN outstanding_balance END), 0)::DECIMAL(28,2) AS days_31_60,
       coalesce(sum(CASE WHEN age BETWEEN 61 AND 90 THEN outstanding_balance END), 0)::DECIMAL(28,2) AS days_61_90,
       coalesce(sum(CASE WHEN age >= 91 THEN outstanding_balance END), 0)::DECIMAL(28,2) AS over_90,
       count(*) AS open_count
FROM (SELECT DISTINCT customer_transaction_id, customer_id,
             CASE WHEN is_finalized THEN transaction_amount ELSE outstanding_balance END AS outstanding_balance,
             (DATE '2016-05-31' - transaction_date) AS age
      FROM customer_transactions
      WHERE transaction_type = 'Customer Invoice' AND transaction_date <= DATE '2016-05-31'
        AND (NOT is_finalized OR finalization_date > DATE '2016-05-31'))
GROUP BY customer_id
"""
