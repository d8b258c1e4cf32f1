"""Table standardization: raw rows -> clean, typed rows.

Each operator is one ``select`` over its input, so it is a narrow
transformation: no shuffle, fully pipelined, and column pruning reaches the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.functions import sqltext as S
from ledgerclean.functions import text as T
from ledgerclean.schemas import MONEY


def clean_customers(raw: DataFrame) -> DataFrame:
    """Clean document, names, email, phone, address, city, dates and status."""
    return raw.select(
        F.col("customer_id"),
        T.digits_only("document").alias("document"),
        T.normalize_name("first_name").alias("first_name"),
        T.normalize_name("last_name").alias("last_name"),
        T.clean_email("email").alias("email"),
        T.digits_only("phone").alias("phone"),
        T.clean_text("address").alias("address"),
        T.clean_text("city").alias("city"),
        T.parse_date("birth_date").alias("birth_date"),
        T.parse_date("signup_date").alias("signup_date"),
        T.normalize_status("status").alias("status"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean code, name and category (case kept); price untouched."""
    return raw.select(
        F.col("product_id"),
        T.clean_text("code").alias("code"),
        T.clean_text("name").alias("name"),
        T.clean_text("category").alias("category"),
        F.col("price"),
        T.normalize_status("status").alias("status"),
    )


def clean_invoices(raw: DataFrame) -> DataFrame:
    """Clean number, issue date and status; customer and amounts copied."""
    return raw.select(
        F.col("invoice_id"),
        T.clean_text("invoice_number").alias("invoice_number"),
        F.col("customer_id"),
        T.parse_date("issue_date").alias("issue_date"),
        T.normalize_invoice_status("status").alias("status"),
        F.col("subtotal"), F.col("tax"), F.col("total"),
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Carry lines into the clean schema.

    The discount is an amount.  An input with no discount column gets 0.00
    on every row, while an explicit NULL discount stays NULL.
    """
    discount = (F.col("discount") if "discount" in raw.columns
                else F.lit(0).cast(MONEY))
    return raw.select(
        "line_id", "invoice_id", "product_id", "quantity", "unit_price",
        discount.alias("discount"), "line_total",
    )


# Reference SQL (DuckDB, raw tables as views) of what each operator returns.

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id,
       {S.digits_only('document')} AS document,
       {S.normalize_name('first_name')} AS first_name,
       {S.normalize_name('last_name')} AS last_name,
       {S.clean_email('email')} AS email,
       {S.digits_only('phone')} AS phone,
       {S.clean_text('address')} AS address,
       {S.clean_text('city')} AS city,
       {S.parse_date('birth_date')} AS birth_date,
       {S.parse_date('signup_date')} AS signup_date,
       {S.normalize_status('status')} AS status
FROM raw_customers
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, {S.clean_text('code')} AS code, {S.clean_text('name')} AS name,
       {S.clean_text('category')} AS category, price,
       {S.normalize_status('status')} AS status
FROM raw_products
"""

CLEAN_INVOICES_SQL = f"""
SELECT invoice_id, {S.clean_text('invoice_number')} AS invoice_number, customer_id,
       {S.parse_date('issue_date')} AS issue_date,
       {S.normalize_invoice_status('status')} AS status, subtotal, tax, total
FROM raw_invoices
"""

CLEAN_LINES_SQL = """
SELECT line_id, invoice_id, product_id, quantity, unit_price, discount, line_total
FROM raw_invoice_lines
"""
