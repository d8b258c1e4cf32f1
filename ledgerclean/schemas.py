"""Declared schemas of the source, target and batch tables.

Nothing is inferred: readers check these column names and types and fail
on a missing or differently typed column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()), ("document", StringType()),
    ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("phone", StringType()), ("address", StringType()),
    ("city", StringType()), ("birth_date", StringType()),
    ("signup_date", StringType()), ("status", StringType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", LongType()), ("code", StringType()), ("name", StringType()),
    ("category", StringType()), ("price", MONEY), ("status", StringType()),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

RAW_INVOICES = _schema(
    ("invoice_id", LongType()), ("invoice_number", StringType()),
    ("customer_id", LongType()), ("issue_date", StringType()),
    ("status", StringType()), ("subtotal", MONEY), ("tax", MONEY),
    ("total", MONEY), ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

RAW_LINES = _schema(
    ("line_id", LongType()), ("invoice_id", LongType()),
    ("product_id", LongType()), ("quantity", IntegerType()),
    ("unit_price", MONEY), ("discount", MONEY), ("line_total", MONEY),
    ("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

BATCH_PAYLOADS = _schema(
    ("batch_id", LongType()), ("file_name", StringType()),
    ("received_at", TimestampNTZType()), ("full_refresh", BooleanType()),
    ("payload", StringType()),
)

MASTER_CUSTOMERS = _schema(
    ("customer_sk", LongType()), ("source_customer_id", LongType()),
    ("document", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("email", StringType()),
    ("phone", StringType()), ("address", StringType()), ("city", StringType()),
    ("birth_date", DateType()), ("signup_date", DateType()),
    ("status", StringType()), ("member_ids", ArrayType(LongType())),
    ("loaded_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

MASTER_PRODUCTS = _schema(
    ("product_sk", LongType()), ("source_product_id", LongType()),
    ("code", StringType()), ("name", StringType()),
    ("category", StringType()), ("price", DecimalType(12, 2)),
    ("status", StringType()), ("member_ids", ArrayType(LongType())),
    ("loaded_at", TimestampNTZType()), ("updated_at", TimestampNTZType()),
)

SOURCE_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_invoices": RAW_INVOICES,
    "raw_invoice_lines": RAW_LINES,
}

TARGET_TABLES = {
    "master_customers": MASTER_CUSTOMERS,
    "master_products": MASTER_PRODUCTS,
}

# What earlier load runs left behind.
HISTORY_TABLES = {
    "load_history": _schema(
        ("load_id", LongType()), ("run_id", LongType()), ("step", StringType()),
        ("read", LongType()), ("inserted", LongType()), ("updated", LongType()),
        ("rejected", LongType()), ("duration_ms", LongType()), ("logged_at", TimestampNTZType())),
    "stored_issues": _schema(
        ("issue_id", LongType()), ("entity", StringType()), ("source_id", LongType()),
        ("field", StringType()), ("rule", StringType()), ("detail", StringType()),
        ("original_value", StringType()), ("first_run_id", LongType()),
        ("last_run_id", LongType())),
    "reconciliation_history": _schema(
        ("check_id", LongType()), ("run_id", LongType()), ("check", StringType()),
        ("expected", DecimalType(18, 2)), ("actual", DecimalType(18, 2)),
        ("passed", BooleanType()), ("checked_at", TimestampNTZType())),
}

ALL_TABLES = {**SOURCE_TABLES, **TARGET_TABLES, **HISTORY_TABLES, "batch_payloads": BATCH_PAYLOADS}

# Key column of each table.
KEYS = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_invoices": "invoice_id",
    "raw_invoice_lines": "line_id",
    "batch_payloads": "batch_id",
    "master_customers": "customer_sk",
    "master_products": "product_sk",
}

# The ten text fields of a raw customer, in table order.
CUSTOMER_TEXT = ["document", "first_name", "last_name", "email", "phone",
                 "address", "city", "birth_date", "signup_date", "status"]
PRODUCT_FIELDS = ["code", "name", "category", "price", "status"]
INVOICE_FIELDS = ["invoice_number", "customer_id", "issue_date", "status",
                  "subtotal", "tax", "total"]
LINE_FIELDS = ["invoice_id", "product_id", "quantity", "unit_price",
               "discount", "line_total"]

# JSON batch layout: array name -> (record key -> our column), in record order.
BATCH_ARRAYS = {
    "clientes": {
        "idClienteOrigen": "customer_id", "documento": "document",
        "nombre": "first_name", "apellido": "last_name", "correo": "email",
        "telefono": "phone", "direccion": "address", "ciudad": "city",
        "fechaNacimiento": "birth_date", "fechaRegistro": "signup_date",
        "estado": "status",
    },
    "productos": {
        "idProductoOrigen": "product_id", "codigo": "code", "nombre": "name",
        "categoria": "category", "precio": "price", "estado": "status",
    },
    "facturas": {
        "idFacturaOrigen": "invoice_id", "numeroFactura": "invoice_number",
        "idClienteOrigen": "customer_id", "fechaEmision": "issue_date",
        "estado": "status", "subtotal": "subtotal", "iva": "tax",
        "total": "total",
    },
    "detalles": {
        "idDetalleOrigen": "line_id", "idFacturaOrigen": "invoice_id",
        "idProductoOrigen": "product_id", "cantidad": "quantity",
        "precioUnitario": "unit_price", "descuento": "discount",
        "totalLinea": "line_total",
    },
}
