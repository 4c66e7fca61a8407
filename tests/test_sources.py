"""The table catalog and the command line."""

from __future__ import annotations

import os

import pytest

from quayside.__main__ import main
from quayside.registry import REPORTS
from quayside.sources import SCHEMAS, Tables


def test_folder_tables_use_declared_schemas(spark, folder_tiny):
    t = Tables(spark, folder_tiny)
    for name, schema in SCHEMAS.items():
        got = [(f.name, f.dataType) for f in t.table(name).schema.fields]
        assert got == [(f.name, f.dataType) for f in schema.fields], name
    assert t.table("customers") is t.customers


def test_frames_are_conformed_and_missing_columns_are_null(spark):
    df = spark.createDataFrame([(1, "7")], "customer_id int, credit_limit string")
    t = Tables.of(spark, customers=df)
    row = t.customers.first()
    assert t.customers.schema["customer_id"].dataType.simpleString() == "bigint"
    assert t.customers.schema["credit_limit"].dataType.simpleString() == "decimal(18,2)"
    assert row.customer_id == 1 and row.customer_name is None


def test_unknown_or_unset_tables_fail_clearly(spark):
    t = Tables.of(spark)
    with pytest.raises(KeyError):
        t.table("orders_archive")
    with pytest.raises(KeyError):
        t.table("customers")


def test_command_line_lists_and_runs(spark, folder_tiny, tmp_path, capsys):
    main(["list"])
    listed = capsys.readouterr().out
    assert all(name in listed for name in REPORTS)
    out = os.path.join(tmp_path, "country_codes")
    main(["run", "country_codes", folder_tiny, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_declared_schemas_match_the_stored_files(spark, folder_tiny, folder_odd):
    for folder in (folder_tiny, folder_odd):
        for name, schema in SCHEMAS.items():
            stored = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema
            assert ([(f.name, f.dataType.simpleString()) for f in stored.fields]
                    == [(f.name, f.dataType.simpleString()) for f in schema.fields]), name


def test_command_line_explains_a_plan(spark, folder_tiny, capsys):
    main(["run", "customer_balances", folder_tiny, "--explain"])
    assert "Physical Plan" in capsys.readouterr().out


def test_reports_read_frames_in_hand_like_folders(spark, folder_tiny):
    from tests.conftest import rows_of, same_rows

    frames = {name: spark.read.parquet(os.path.join(folder_tiny, f"{name}.parquet"))
              for name in SCHEMAS}
    in_hand = Tables.of(spark, **frames)
    for name, report in REPORTS.items():
        if name.startswith("streaming_"):
            continue
        same_rows(rows_of(report(spark, in_hand)), rows_of(report(spark, folder_tiny)))


def test_partitioned_tables_keep_schema_and_prune(spark, folder_sf001, tmp_path):
    from quayside.plans import lookups

    folder = str(tmp_path)
    Tables(spark, folder_sf001).sales_orders.write.partitionBy("order_date").parquet(
        os.path.join(folder, "sales_orders.parquet"))
    t = Tables(spark, folder)
    assert t.sales_orders.schema.names == SCHEMAS["sales_orders"].names
    got = lookups.orders_in_date_range(spark, t)
    assert sorted(map(tuple, got.collect())) == sorted(
        map(tuple, lookups.orders_in_date_range(spark, folder_sf001).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan


def test_every_report_writes_to_parquet(spark, folder_tiny, tmp_path):
    out = os.path.join(tmp_path, "all")
    main(["run-all", folder_tiny, out])
    assert sorted(os.listdir(out)) == sorted(REPORTS)
    for name in ("monthly_purchase_pivot", "table_checks", "streaming_stock_on_hand"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0
