"""Declared schemas of the wholesale tables.

Tables are always read with these schemas rather than inferred ones, so a
column stored with another type fails at read time instead of changing the
meaning of a report, and a missing column reads as NULL, which
``table_checks`` reports for required columns.  ``REQUIRED`` lists, per table, the columns that must
never be NULL; ``table_checks`` reports any NULLs found in them.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 3)
TEXT = T.StringType()
DATE = T.DateType()
WHEN = T.TimestampNTZType()
FLAG = T.BooleanType()
INT = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "cities": _schema(
        ("city_id", ID), ("city_name", TEXT), ("state_province_name", TEXT),
        ("country_id", ID), ("country_name", TEXT), ("iso_alpha3_code", TEXT),
        ("iso_numeric_code", INT), ("latest_recorded_population", ID),
    ),
    "people": _schema(
        ("person_id", ID), ("full_name", TEXT), ("preferred_name", TEXT),
        ("is_employee", FLAG), ("is_salesperson", FLAG), ("email_address", TEXT),
        ("phone_number", TEXT),
    ),
    "suppliers": _schema(
        ("supplier_id", ID), ("supplier_name", TEXT), ("supplier_category", TEXT),
        ("primary_contact_person_id", ID), ("delivery_city_id", ID),
        ("phone_number", TEXT), ("payment_days", INT),
    ),
    "stock_items": _schema(
        ("stock_item_id", ID), ("stock_item_name", TEXT), ("supplier_id", ID),
        ("brand", TEXT), ("size", TEXT), ("unit_price", MONEY),
        ("recommended_retail_price", MONEY), ("typical_weight_per_unit", T.DoubleType()),
        ("is_chiller_stock", FLAG), ("tags", T.ArrayType(TEXT, True)),
        ("marketing_comments", TEXT),
    ),
    "customers": _schema(
        ("customer_id", ID), ("customer_name", TEXT), ("bill_to_customer_id", ID),
        ("customer_category", TEXT), ("primary_contact_person_id", ID),
        ("delivery_city_id", ID), ("credit_limit", MONEY), ("account_opened_date", DATE),
        ("phone_number", TEXT), ("delivery_address_line1", TEXT),
        ("delivery_address_line2", TEXT), ("postal_address_line1", TEXT),
        ("postal_address_line2", TEXT),
    ),
    "sales_orders": _schema(
        ("order_id", ID), ("customer_id", ID), ("salesperson_person_id", ID),
        ("picked_by_person_id", ID), ("contact_person_id", ID), ("order_date", DATE),
        ("expected_delivery_date", DATE), ("customer_purchase_order_number", TEXT),
        ("is_undersupply_backordered", FLAG), ("picking_completed_when", WHEN),
        ("comments", TEXT), ("last_edited_when", WHEN),
    ),
    "order_lines": _schema(
        ("order_line_id", ID), ("order_id", ID), ("stock_item_id", ID),
        ("description", TEXT), ("quantity", INT), ("unit_price", MONEY),
        ("tax_rate", RATE), ("picked_quantity", INT), ("picking_completed_when", WHEN),
        ("last_edited_when", WHEN),
    ),
    "invoices": _schema(
        ("invoice_id", ID), ("customer_id", ID), ("bill_to_customer_id", ID),
        ("order_id", ID), ("contact_person_id", ID), ("salesperson_person_id", ID),
        ("packed_by_person_id", ID), ("invoice_date", DATE), ("is_credit_note", FLAG),
        ("delivery_instructions", TEXT), ("confirmed_delivery_time", WHEN),
        ("last_edited_when", WHEN),
    ),
    "invoice_lines": _schema(
        ("invoice_line_id", ID), ("invoice_id", ID), ("stock_item_id", ID),
        ("description", TEXT), ("quantity", INT), ("unit_price", MONEY),
        ("tax_rate", RATE), ("tax_amount", MONEY), ("line_profit", MONEY),
        ("extended_price", MONEY), ("last_edited_when", WHEN),
    ),
    "customer_transactions": _schema(
        ("customer_transaction_id", ID), ("customer_id", ID), ("transaction_type", TEXT),
        ("invoice_id", ID), ("payment_method", TEXT), ("transaction_date", DATE),
        ("amount_excluding_tax", MONEY), ("tax_amount", MONEY),
        ("transaction_amount", MONEY), ("outstanding_balance", MONEY),
        ("finalization_date", DATE), ("is_finalized", FLAG), ("last_edited_when", WHEN),
    ),
    "stock_item_transactions": _schema(
        ("stock_item_transaction_id", ID), ("stock_item_id", ID), ("transaction_type", TEXT),
        ("customer_id", ID), ("invoice_id", ID), ("supplier_id", ID),
        ("purchase_order_id", ID), ("transaction_occurred_when", WHEN),
        ("quantity", RATE), ("last_edited_when", WHEN),
    ),
    "purchase_orders": _schema(
        ("purchase_order_id", ID), ("supplier_id", ID), ("order_date", DATE),
        ("delivery_method_id", ID), ("delivery_method_name", TEXT),
        ("contact_person_id", ID), ("expected_delivery_date", DATE),
        ("supplier_reference", TEXT), ("is_order_finalized", FLAG), ("comments", TEXT),
        ("last_edited_when", WHEN),
    ),
    "purchase_deliveries": _schema(
        ("purchase_delivery_id", ID), ("purchase_order_id", ID), ("delivered_date", DATE),
        ("delivery_note_number", TEXT),
    ),
}

# Columns that must never hold NULL, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "cities": ("city_id", "city_name", "country_id", "country_name", "state_province_name"),
    "people": ("full_name", "is_employee", "is_salesperson", "person_id", "preferred_name"),
    "suppliers": ("delivery_city_id", "payment_days", "phone_number",
                  "primary_contact_person_id", "supplier_category", "supplier_id",
                  "supplier_name"),
    "stock_items": ("is_chiller_stock", "stock_item_id", "stock_item_name", "supplier_id",
                    "tags", "typical_weight_per_unit", "unit_price"),
    "customers": ("account_opened_date", "bill_to_customer_id", "customer_category",
                  "customer_id", "customer_name", "delivery_address_line1",
                  "delivery_city_id", "phone_number", "postal_address_line1",
                  "primary_contact_person_id"),
    "sales_orders": ("contact_person_id", "customer_id", "expected_delivery_date",
                     "is_undersupply_backordered", "last_edited_when", "order_date",
                     "order_id", "salesperson_person_id"),
    "order_lines": ("description", "last_edited_when", "order_id", "order_line_id",
                    "picked_quantity", "quantity", "stock_item_id", "tax_rate"),
    "invoices": ("bill_to_customer_id", "contact_person_id", "customer_id", "invoice_date",
                 "invoice_id", "is_credit_note", "last_edited_when", "order_id",
                 "packed_by_person_id", "salesperson_person_id"),
    "invoice_lines": ("description", "extended_price", "invoice_id", "invoice_line_id",
                      "last_edited_when", "line_profit", "quantity", "stock_item_id",
                      "tax_amount", "tax_rate"),
    "customer_transactions": ("amount_excluding_tax", "customer_id",
                              "customer_transaction_id", "is_finalized", "last_edited_when",
                              "outstanding_balance", "tax_amount", "transaction_amount",
                              "transaction_date", "transaction_type"),
    "stock_item_transactions": ("last_edited_when", "quantity", "stock_item_id",
                                "stock_item_transaction_id", "transaction_occurred_when",
                                "transaction_type"),
    "purchase_orders": ("contact_person_id", "delivery_method_id", "delivery_method_name",
                        "is_order_finalized", "last_edited_when", "order_date",
                        "purchase_order_id", "supplier_id", "supplier_reference"),
}

# The ledger and the stock movements are delivered at least once: rows that
# share these identifiers are identical copies of one entry.
ENTRY_KEYS: dict[str, str] = {
    "customer_transactions": "customer_transaction_id",
    "stock_item_transactions": "stock_item_transaction_id",
}

#: The tables of the trading system itself, which ``table_checks`` covers.  Goods receipts
#: (``purchase_deliveries``) come from the warehouse and are read by one report only.
TABLE_NAMES: tuple[str, ...] = tuple(REQUIRED)


def key_column(table: str) -> str:
    """The identifying first column of a table."""
    return SCHEMAS[table].fields[0].name

# Links between tables as (table, column, parent table, parent key).  They are
# not enforced: a reference may find no row, which ``link_checks`` reports.
LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("customers", "bill_to_customer_id", "customers", "customer_id"),
    ("customers", "primary_contact_person_id", "people", "person_id"),
    ("customers", "delivery_city_id", "cities", "city_id"),
    ("suppliers", "primary_contact_person_id", "people", "person_id"),
    ("suppliers", "delivery_city_id", "cities", "city_id"),
    ("stock_items", "supplier_id", "suppliers", "supplier_id"),
    ("sales_orders", "customer_id", "customers", "customer_id"),
    ("sales_orders", "salesperson_person_id", "people", "person_id"),
    ("sales_orders", "picked_by_person_id", "people", "person_id"),
    ("sales_orders", "contact_person_id", "people", "person_id"),
    ("order_lines", "order_id", "sales_orders", "order_id"),
    ("order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("invoices", "customer_id", "customers", "customer_id"),
    ("invoices", "bill_to_customer_id", "customers", "customer_id"),
    ("invoices", "order_id", "sales_orders", "order_id"),
    ("invoices", "contact_person_id", "people", "person_id"),
    ("invoices", "salesperson_person_id", "people", "person_id"),
    ("invoices", "packed_by_person_id", "people", "person_id"),
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoice_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("customer_transactions", "customer_id", "customers", "customer_id"),
    ("customer_transactions", "invoice_id", "invoices", "invoice_id"),
    ("stock_item_transactions", "stock_item_id", "stock_items", "stock_item_id"),
    ("stock_item_transactions", "customer_id", "customers", "customer_id"),
    ("stock_item_transactions", "invoice_id", "invoices", "invoice_id"),
    ("stock_item_transactions", "supplier_id", "suppliers", "supplier_id"),
    ("stock_item_transactions", "purchase_order_id", "purchase_orders", "purchase_order_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "contact_person_id", "people", "person_id"),
)
