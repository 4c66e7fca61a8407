"""Names of all reports, for the command line and for tests.

``REPORTS`` maps each report name to its function of ``(spark, source)``;
``ORACLE_SQL`` maps the reports that can be stated in plain SQL to a DuckDB
statement over views named after the tables.  ``ORDERED`` lists the reports
whose full row order is part of the result.
"""

from __future__ import annotations

from quayside.plans import accounts, baskets, direct_reports, forecast, history, ledger, lookups, mart, quality, sales, settlement, sketches, tracing
from quayside.plans import reorders, warehouse
from quayside.plans import reshape_reports as rsh
from quayside.streaming import ledger as stream
from quayside.streaming import orders as order_stream

REPORTS = {
    # pivot, unpivot and per-customer top-N reports
    "monthly_purchase_pivot": rsh.monthly_purchase_pivot,
    "purchase_order_method_pivot": rsh.purchase_order_method_pivot,
    "customer_addresses": rsh.customer_addresses,
    "all_customer_addresses": rsh.all_customer_addresses,
    "country_codes": rsh.country_codes,
    "stock_item_attributes": rsh.stock_item_attributes,
    "top_lines_per_customer": rsh.top_lines_per_customer,
    "top_products_per_customer": rsh.top_products_per_customer,
    "reshape_reports_batch": rsh.reshape_reports_batch,
    # lookups and filters
    "item_name_equals": lookups.item_name_equals,
    "delivery_method_in_list": lookups.delivery_method_in_list,
    "customer_name_contains": lookups.customer_name_contains,
    "orders_in_date_range": lookups.orders_in_date_range,
    "unpicked_orders": lookups.unpicked_orders,
    "order_calendar_labels": lookups.order_calendar_labels,
    "order_line_amounts": lookups.order_line_amounts,
    "customers_without_invoices": lookups.customers_without_invoices,
    "customers_without_invoice_in_month": lookups.customers_without_invoice_in_month,
    "top_items_per_supplier": lookups.top_items_per_supplier,
    "invoice_salesperson_lookup": lookups.invoice_salesperson_lookup,
    "invoice_line_details": lookups.invoice_line_details,
    "supplier_purchase_order_counts": lookups.supplier_purchase_order_counts,
    "largest_invoice_lines": lookups.largest_invoice_lines,
    "overdue_purchase_orders": lookups.overdue_purchase_orders,
    # questions answered straight from invoices and items
    "latest_invoice_sales": direct_reports.latest_invoice_sales,
    "slow_selling_items": direct_reports.slow_selling_items,
    "top_item_delivery_cities": direct_reports.top_item_delivery_cities,
    "lowest_price_items": direct_reports.lowest_price_items,
    "customer_retention": direct_reports.customer_retention,
    "supplier_delivery_performance": direct_reports.supplier_delivery_performance,
    # invoice and order analytics
    "invoice_totals": sales.invoice_totals,
    "invoice_picked_totals": sales.invoice_picked_totals,
    "invoice_amount_rollup": sales.invoice_amount_rollup,
    "sales_by_country_month": sales.sales_by_country_month,
    "salesperson_monthly_sales": sales.salesperson_monthly_sales,
    "monthly_pick_rate": sales.monthly_pick_rate,
    "invoice_order_mismatches": sales.invoice_order_mismatches,
    "bill_to_account_sales": sales.bill_to_account_sales,
    "item_margin_by_month": sales.item_margin_by_month,
    "uninvoiced_picked_orders": sales.uninvoiced_picked_orders,
    "invoices_of_unpicked_orders": sales.invoices_of_unpicked_orders,
    # ledger
    "customer_transaction_stats": ledger.customer_transaction_stats,
    "customers_over_total": ledger.customers_over_total,
    "customer_balances": ledger.customer_balances,
    "transaction_page": ledger.transaction_page,
    "customer_transaction_order_pairs": ledger.customer_transaction_order_pairs,
    "customer_credit_exposure": ledger.customer_credit_exposure,
    "open_invoice_ageing": ledger.open_invoice_ageing,
    # warehouse
    "stock_on_hand": warehouse.stock_on_hand,
    "late_stock_movements": warehouse.late_stock_movements,
    "distinct_customer_items": warehouse.distinct_customer_items,
    "approx_distinct_buyers_per_item": warehouse.approx_distinct_buyers_per_item,
    "stock_movement_monthly": warehouse.stock_movement_monthly,
    # over time, together and at every level
    "payment_allocation": settlement.payment_allocation,
    "items_bought_together": baskets.items_bought_together,
    "sales_mart_load": mart.sales_mart_load,
    "item_demand_forecast": forecast.item_demand_forecast,
    "customer_order_chance": reorders.customer_order_chance,
    "price_changes_since_last_purchase": history.price_changes_since_last_purchase,
    "negative_stock_periods": history.negative_stock_periods,
    "customer_statements": accounts.customer_statements,
    "invoice_ledger_reconciliation": accounts.invoice_ledger_reconciliation,
    "linked_account_exposure": accounts.linked_account_exposure,
    "stock_batch_tracing": tracing.stock_batch_tracing,
    "order_value_percentiles": sketches.order_value_percentiles,
    "distinct_buyers_by_dimensions": sketches.distinct_buyers_by_dimensions,
    # data quality
    "table_checks": quality.table_checks,
    "repeated_deliveries": quality.repeated_deliveries,
    "link_checks": quality.link_checks,
    # streaming
    "streaming_monthly_totals": stream.streaming_monthly_totals,
    "streaming_stock_on_hand": stream.streaming_stock_on_hand,
    "streaming_uninvoiced_orders": order_stream.streaming_uninvoiced_orders,
}

ORACLE_SQL = {
    "purchase_order_method_pivot": rsh.PURCHASE_ORDER_METHOD_PIVOT_SQL,
    "all_customer_addresses": rsh.ALL_CUSTOMER_ADDRESSES_SQL,
    "stock_item_attributes": rsh.STOCK_ITEM_ATTRIBUTES_SQL,
    "top_products_per_customer": rsh.TOP_PRODUCTS_PER_CUSTOMER_SQL,
    "item_name_equals": lookups.ITEM_NAME_EQUALS_SQL,
    "delivery_method_in_list": lookups.DELIVERY_METHOD_IN_LIST_SQL,
    "customer_name_contains": lookups.CUSTOMER_NAME_CONTAINS_SQL,
    "orders_in_date_range": lookups.ORDERS_IN_DATE_RANGE_SQL,
    "unpicked_orders": lookups.UNPICKED_ORDERS_SQL,
    "order_calendar_labels": lookups.ORDER_CALENDAR_LABELS_SQL,
    "order_line_amounts": lookups.ORDER_LINE_AMOUNTS_SQL,
    "customers_without_invoices": lookups.CUSTOMERS_WITHOUT_INVOICES_SQL,
    "customers_without_invoice_in_month": lookups.CUSTOMERS_WITHOUT_INVOICE_IN_MONTH_SQL,
    "top_items_per_supplier": lookups.TOP_ITEMS_PER_SUPPLIER_SQL,
    "invoice_salesperson_lookup": lookups.INVOICE_SALESPERSON_LOOKUP_SQL,
    "invoice_line_details": lookups.INVOICE_LINE_DETAILS_SQL,
    "supplier_purchase_order_counts": lookups.SUPPLIER_PURCHASE_ORDER_COUNTS_SQL,
    "largest_invoice_lines": lookups.LARGEST_INVOICE_LINES_SQL,
    "invoice_totals": sales.INVOICE_TOTALS_SQL,
    "invoice_amount_rollup": sales.INVOICE_AMOUNT_ROLLUP_SQL,
    "sales_by_country_month": sales.SALES_BY_COUNTRY_MONTH_SQL,
    "salesperson_monthly_sales": sales.SALESPERSON_MONTHLY_SALES_SQL,
    "monthly_pick_rate": sales.MONTHLY_PICK_RATE_SQL,
    "invoice_order_mismatches": sales.INVOICE_ORDER_MISMATCHES_SQL,
    "customer_transaction_stats": ledger.CUSTOMER_TRANSACTION_STATS_SQL,
    "customers_over_total": ledger.CUSTOMERS_OVER_TOTAL_SQL,
    "customer_balances": ledger.CUSTOMER_BALANCES_SQL,
    "transaction_page": ledger.TRANSACTION_PAGE_SQL,
    "customer_transaction_order_pairs": ledger.CUSTOMER_TRANSACTION_ORDER_PAIRS_SQL,
    "overdue_purchase_orders": lookups.OVERDUE_PURCHASE_ORDERS_SQL,
    "bill_to_account_sales": sales.BILL_TO_ACCOUNT_SALES_SQL,
    "customer_credit_exposure": ledger.CUSTOMER_CREDIT_EXPOSURE_SQL,
    "item_margin_by_month": sales.ITEM_MARGIN_BY_MONTH_SQL,
    "uninvoiced_picked_orders": sales.UNINVOICED_PICKED_ORDERS_SQL,
    "invoices_of_unpicked_orders": sales.INVOICES_OF_UNPICKED_ORDERS_SQL,
    "open_invoice_ageing": ledger.OPEN_INVOICE_AGEING_SQL,
    "stock_on_hand": warehouse.STOCK_ON_HAND_SQL,
    "late_stock_movements": warehouse.LATE_STOCK_MOVEMENTS_SQL,
    "distinct_customer_items": warehouse.DISTINCT_CUSTOMER_ITEMS_SQL,
    "stock_movement_monthly": warehouse.STOCK_MOVEMENT_MONTHLY_SQL,
    "payment_allocation": settlement.PAYMENT_ALLOCATION_SQL,
    "items_bought_together": baskets.ITEMS_BOUGHT_TOGETHER_SQL,
    "sales_mart_load": mart.SALES_MART_LOAD_SQL,
    "price_changes_since_last_purchase": history.PRICE_CHANGES_SINCE_LAST_PURCHASE_SQL,
    "negative_stock_periods": history.NEGATIVE_STOCK_PERIODS_SQL,
    "customer_statements": accounts.CUSTOMER_STATEMENTS_SQL,
    "invoice_ledger_reconciliation": accounts.INVOICE_LEDGER_RECONCILIATION_SQL,
    "linked_account_exposure": accounts.LINKED_ACCOUNT_EXPOSURE_SQL,
    "stock_batch_tracing": tracing.STOCK_BATCH_TRACING_SQL,
    "repeated_deliveries": quality.REPEATED_DELIVERIES_SQL,
    "link_checks": quality.LINK_CHECKS_SQL,
    "streaming_monthly_totals": stream.STREAMING_MONTHLY_TOTALS_SQL,
    "streaming_stock_on_hand": stream.STREAMING_STOCK_ON_HAND_SQL,
    "streaming_uninvoiced_orders": order_stream.STREAMING_UNINVOICED_ORDERS_SQL,
}

ORDERED = {
    
    
    
    
    "invoice_amount_rollup", "largest_invoice_lines", "transaction_page",
}
