"""Schemas of the bronze, silver, gold and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

# The nine positional columns of a headerless bronze order CSV.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("sales_order_number", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("order_date_raw", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("tax_amount", MONEY),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
BRONZE_TEXT_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in BRONZE_SCHEMA.fields]
)

ORDER_KEY = ["sales_order_number", "line_number"]

SILVER_COLUMNS = [
    "sales_order_number",
    "line_number",
    "customer_name",
    "customer_email",
    "product_name",
    "quantity",
    "unit_price",
    "tax_amount",
    "order_date",
    "gross_amount",
    "etl_loaded_at",
]

FACT_COLUMNS = [
    "sales_order_number",
    "line_number",
    "customer_key",
    "product_key",
    "date_key",
    "order_date",
    "quantity",
    "unit_price",
    "tax_amount",
    "sales_amount",
    "tax_amount_line",
    "total_amount",
    "etl_loaded_at",
]

DIM_DATE_COLUMNS = [
    "date_key",
    "date",
    "day",
    "month",
    "month_name",
    "quarter",
    "year",
    "day_of_week",
    "week_of_year",
    "is_weekend",
]

# Warehouse column types: (name, Spark type, max characters for text or None).
WAREHOUSE_DIM_CUSTOMER = [
    ("customer_key", "bigint", None),
    ("customer_name", "string", 200),
    ("customer_email", "string", 200),
]
WAREHOUSE_DIM_PRODUCT = [("product_key", "bigint", None), ("product_name", "string", 200)]
WAREHOUSE_DIM_DATE = [
    ("date_key", "int", None),
    ("date", "date", None),
    ("day", "int", None),
    ("month", "int", None),
    ("month_name", "string", 50),
    ("quarter", "int", None),
    ("year", "int", None),
    ("day_of_week", "string", 10),
    ("week_of_year", "int", None),
    ("is_weekend", "boolean", None),
]
WAREHOUSE_FACT_SALES = [
    ("sales_order_number", "string", 50),
    ("line_number", "int", None),
    ("customer_key", "bigint", None),
    ("product_key", "bigint", None),
    ("date_key", "int", None),
    ("order_date", "date", None),
    ("quantity", "int", None),
    ("unit_price", "decimal(18,4)", None),
    ("tax_amount", "decimal(18,4)", None),
    ("sales_amount", "decimal(18,4)", None),
    ("tax_amount_line", "decimal(18,4)", None),
    ("total_amount", "decimal(18,4)", None),
    ("etl_loaded_at", "timestamp", None),
]
