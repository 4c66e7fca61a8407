"""What customers still owe on each charge, and how long they took to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.money import MONEY_TOTAL
from quayside.operators import distinct_entries
from quayside.operators.running import running
from quayside.sources import Source, as_tables


def payment_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Each charge with what the customer's credits pay of it, oldest charge first.

    All negative ledger entries of a customer (payments and credit notes) pay its
    positive ones in order of date and id.  A charge is settled on the first day by
    whose end the credits so far reach all charges up to it, but not before its own day.

    Charges and credits are each added up over time.  Put side by side by those totals,
    every charge is settled by the first credit whose total is not below its own.  Both
    steps run in blocks, so one customer's ledger is spread over many tasks.
    """
    ledger = as_tables(spark, source).customer_transactions
    amount = F.col("transaction_amount")
    entries = distinct_entries(ledger.select("customer_transaction_id", "customer_id", "transaction_date", "transaction_amount"),
                               "customer_transactions").where(amount != 0).select(
        "*", F.when(amount > 0, amount).alias("charge"), F.when(amount < 0, -amount).alias("credit"))
    added = running(entries, ["customer_id"], ["transaction_date", "customer_transaction_id"],
                    totals={"charged": "charge", "credited": "credit"})
    is_charge = F.col("charge").isNotNull()
    side_by_side = added.select(
        "customer_id", "customer_transaction_id", "transaction_date", "charge",
        F.when(is_charge, F.col("charged")).otherwise(F.col("credited")).cast(MONEY_TOTAL).alias("reached"),
        (-F.when(is_charge, F.col("charged")).otherwise(F.col("credited"))).cast(MONEY_TOTAL).alias("place"),
        is_charge.cast("int").alias("kind"), F.when(~is_charge, F.col("transaction_date")).alias("credit_date"))
    matched = running(side_by_side, ["customer_id"], ["place", "kind", "customer_transaction_id"],
                      latest={"paid_date": "credit_date"}).where("kind = 1")
    credits = entries.where("credit is not null").groupBy("customer_id").agg(F.sum("credit").alias("credits"))
    left = F.coalesce("credits", F.lit(0)) - (F.col("reached") - F.col("charge"))
    paid = F.greatest(F.lit(0), F.least("charge", left)).cast(MONEY_TOTAL)
    settled = F.when(F.col("open_amount") <= 0, F.greatest("transaction_date", "paid_date"))
    return (matched.join(credits, "customer_id", "left")
            .withColumn("paid_amount", paid)
            .withColumn("open_amount", (F.col("charge") - F.col("paid_amount")).cast(MONEY_TOTAL))
            .withColumn("settled_date", settled)
            .select("customer_transaction_id", "customer_id", "transaction_date", F.col("charge").alias("charge_amount"),
                    "paid_amount", "open_amount", "settled_date",
                    F.date_diff("settled_date", "transaction_date").alias("days_to_settle")))


PAYMENT_ALLOCATION_SQL = """
WITH entries AS (SELECT DISTINCT customer_transaction_id AS id, customer_id, transaction_date AS day, transaction_amount AS amount
                 FROM customer_transactions),
charges AS (SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY day, id) AS upto FROM entries WHERE amount > 0),
days AS (SELECT DISTINCT customer_id, day, sum(-amount) OVER (PARTITION BY customer_id ORDER BY day) AS upto
         FROM entries WHERE amount < 0),
credits AS (SELECT customer_id, sum(-amount) AS total FROM entries WHERE amount < 0 GROUP BY 1),
paid AS (SELECT c.*, greatest(0, least(c.amount, coalesce(total, 0) - (c.upto - c.amount)))::DECIMAL(28,2) AS paid,
                (SELECT min(d.day) FROM days d WHERE d.customer_id = c.customer_id AND d.upto >= c.upto) AS reached
         FROM charges c LEFT JOIN credits USING (customer_id))
SELECT id, customer_id, day, amount, paid, (amount - paid)::DECIMAL(28,2),
       CASE WHEN paid = amount THEN greatest(day, reached) END,
       CASE WHEN paid = amount THEN greatest(day, reached) - day END::INTEGER
FROM paid
"""
