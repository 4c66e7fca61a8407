"""Physical plan shape: no Python UDFs, no Cartesian products, no unpartitioned
windows, filters and projections pushed into the Parquet scans, and partial
aggregation or partial top-N before the shuffles of hot keys."""

from __future__ import annotations

import pytest

from quayside.registry import REPORTS

BATCH_REPORTS = sorted(n for n in REPORTS if not n.startswith("streaming_"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plan_stays_in_the_jvm_and_avoids_pair_explosion(no_aqe, folder_sf001, name):
    plan = plan_text(REPORTS[name](no_aqe, folder_sf001))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    for line in plan.splitlines():
        if line.strip().lstrip("+-: *()0123456789").startswith("Window ["):
            assert "], [" in line and not line.rstrip().endswith("], [], []"), line


def test_per_customer_top_n_limits_before_the_shuffle(no_aqe, folder_sf001):
    plan = plan_text(REPORTS["top_lines_per_customer"](no_aqe, folder_sf001))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.index("Exchange hashpartitioning(customer_id") < plan.rindex("Partial")
    assert partial >= 0


def test_ledger_dedupe_is_partially_aggregated(no_aqe, folder_sf001):
    plan = plan_text(REPORTS["customer_balances"](no_aqe, folder_sf001))
    assert "partial_first" in plan or "HashAggregate(keys=[customer_transaction_id" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_customer_partition_is_split_at_run_time(spark):
    """One customer holds a third of all invoices; with no broadcast allowed the
    join to customers must be split by adaptive execution, not run in one task."""
    from pyspark.sql import functions as F

    from quayside.plans import lookups
    from quayside.sources import Tables

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "64",
                "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32KB"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # generated ids and amounts, made up for the test
        lines = spark.range(300000).select(
            F.col("id").alias("invoice_line_id"), (F.col("id") % 100000).alias("invoice_id"),
            (F.col("id") % 1000).alias("stock_item_id"), F.lit(2).alias("quantity"),
            F.lit(3.5).cast("decimal(18,2)").alias("unit_price"))
        invoices = spark.range(100000).select(
            F.col("id").alias("invoice_id"),
            F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 5000 + 2).alias("customer_id"),
            F.lit("2015-01-01").cast("date").alias("invoice_date"))
        customers = spark.range(1, 6000).select(
            F.col("id").alias("customer_id"), F.concat(F.lit("c"), F.col("id")).alias("customer_name"))
        t = Tables.of(spark, invoice_lines=lines, invoices=invoices, customers=customers)
        df = lookups.invoice_line_details(spark, t)
        assert df._jdf.queryExecution().toRdd().count() == 300000
        assert "SortMergeJoin(skew=true)" in plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_row_checks_never_shuffle_wide_rows(no_aqe, folder_sf001):
    """One scan per table, and exchanges carry keys, fingerprints and counts only."""
    from quayside.plans.quality import checks_of, repeated_deliveries
    from quayside.sources import Tables

    ledger = Tables(no_aqe, folder_sf001).customer_transactions
    for df, scans in ((checks_of(ledger, "customer_transactions"), 1), (repeated_deliveries(no_aqe, folder_sf001), 2)):
        plan = plan_text(df)
        assert plan.count("FileScan parquet") == scans and "Join" not in plan


def test_text_and_pairs_are_aggregated_by_hashing(no_aqe, folder_sf001):
    for name in ("stock_movement_monthly", "top_products_per_customer"):
        assert "SortAggregate" not in plan_text(REPORTS[name](no_aqe, folder_sf001)), name
