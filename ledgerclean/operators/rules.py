"""Validation rules: report issues, never drop or change a row.

Each rule set makes one pass over its input: every rule is a ``when``
giving an issue struct or NULL, the structs are gathered with
``array_compact(array(...))`` and exploded.  Output rows are
``(entity, source_id, field, rule, detail, original_value)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.functions import sqltext as S
from ledgerclean.functions import text as T
from ledgerclean.operators.resolve import CUSTOMER_CTES_SQL, PRODUCT_CTES_SQL

ISSUE_COLUMNS = ["entity", "source_id", "field", "rule", "detail", "original_value"]
PHONE_DIGITS = (7, 15)
MIN_DOCUMENT_DIGITS = 5
MAX_AGE_DAYS = 43_800
TOLERANCE = "0.01"


def _issue(cond: Column, entity: str, source_id: Column, field: str, rule: str,
           detail: Column | None, original: Column) -> Column:
    return F.when(cond, F.struct(
        F.lit(entity).alias("entity"),
        source_id.cast("long").alias("source_id"),
        F.lit(field).alias("field"),
        F.lit(rule).alias("rule"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
        original.cast("string").alias("original_value"),
    ))


def _explode(df: DataFrame, issues: list[Column]) -> DataFrame:
    # Few rows have an issue; only for those is the array built.
    return (df.where(F.coalesce(*issues).isNotNull())
            .select(F.explode(F.array_compact(F.array(*issues))).alias("i"))
            .select(*[F.col(f"i.{c}").alias(c) for c in ISSUE_COLUMNS]))


def validate_customer_contacts(raw_customers: DataFrame) -> DataFrame:
    """Missing or malformed email, phone and document; one issue per field."""
    cid = F.col("customer_id")
    email, phone, doc = F.col("email"), F.col("phone"), F.col("document")
    phone_digits = T.digit_count(phone)
    doc_digits = T.digit_count(doc)
    lo, hi = PHONE_DIGITS
    issues = [
        _issue(T.is_blank(email), "customer", cid, "email", "missing", None, email),
        _issue(~T.is_blank(email) & ~T.is_email(T.repaired_email(email)),
               "customer", cid, "email", "bad_format", None, email),
        _issue(T.is_blank(phone), "customer", cid, "phone", "missing", None, phone),
        _issue(~T.is_blank(phone) & ~phone_digits.between(lo, hi),
               "customer", cid, "phone", "digit_count", phone_digits, phone),
        _issue(T.is_blank(doc), "customer", cid, "document", "missing", None, doc),
        _issue(~T.is_blank(doc) & (doc_digits < MIN_DOCUMENT_DIGITS),
               "customer", cid, "document", "digit_count", doc_digits, doc),
    ]
    return _explode(raw_customers, issues)


def validate_products(raw_products: DataFrame) -> DataFrame:
    """Missing code; missing, non-numeric, negative or zero price."""
    pid = F.col("product_id")
    code, price = F.col("code"), F.col("price")
    price_text = T.decimal_text(price)
    numeric = price.try_cast("decimal(38,10)") if dict(raw_products.dtypes)["price"] == "string" else price
    issues = [
        _issue(T.is_blank(code), "product", pid, "code", "missing", None, code),
        _issue(price.isNull(), "product", pid, "price", "missing", None, price_text),
        _issue(price.isNotNull() & numeric.isNull(), "product", pid, "price",
               "not_numeric", None, price_text),
        _issue(numeric < 0, "product", pid, "price", "negative", None, price_text),
        _issue(numeric == 0, "product", pid, "price", "zero", None, price_text),
    ]
    return _explode(raw_products, issues)


def _iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def check_customer_dates(golden_customers: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Future or too-old birth dates, future signups, signups before birth."""
    today = F.lit(as_of) if as_of else F.current_date()
    sid = F.col("survivor_id")
    birth, signup = F.col("birth_date"), F.col("signup_date")
    issues = [
        _issue(birth > today, "customer", sid, "birth_date", "future", None, _iso(birth)),
        _issue(birth < F.date_sub(today, MAX_AGE_DAYS), "customer", sid, "birth_date",
               "too_old", None, _iso(birth)),
        _issue(signup > today, "customer", sid, "signup_date", "future", None, _iso(signup)),
        _issue(signup < birth, "customer", sid, "signup_date", "before_birth", None,
               _iso(signup)),
    ]
    return _explode(golden_customers, issues)


def check_invoice_amounts(invoices: DataFrame) -> DataFrame:
    """Totals off subtotal + tax by more than a cent; negative amounts."""
    iid = F.col("invoice_id")
    sub, tax, total = F.col("subtotal"), F.col("tax"), F.col("total")
    expected = sub + tax
    issues = [
        _issue(F.abs(expected - total) > F.lit(TOLERANCE).cast("decimal(3,2)"),
               "invoice", iid, "total", "mismatch", T.decimal_text(expected),
               T.decimal_text(total)),
        _issue(sub < 0, "invoice", iid, "subtotal", "negative", None, T.decimal_text(sub)),
        _issue(tax < 0, "invoice", iid, "tax", "negative", None, T.decimal_text(tax)),
    ]
    return _explode(invoices, issues)


def check_line_amounts(lines: DataFrame) -> DataFrame:
    """Non-positive quantity, negative price, totals off by more than a cent."""
    lid = F.col("line_id")
    qty, price, total = F.col("quantity"), F.col("unit_price"), F.col("line_total")
    expected = qty.cast("decimal(10,0)") * price - F.coalesce(F.col("discount"), F.lit(0))
    issues = [
        _issue(qty <= 0, "line", lid, "quantity", "not_positive", None, qty),
        _issue(price < 0, "line", lid, "unit_price", "negative", None, T.decimal_text(price)),
        _issue(F.abs(expected - total) > F.lit(TOLERANCE).cast("decimal(3,2)"),
               "line", lid, "line_total", "mismatch", T.decimal_text(expected),
               T.decimal_text(total)),
    ]
    return _explode(lines, issues)


def quality_issues(raw_customers: DataFrame, raw_products: DataFrame,
                   golden_customers: DataFrame, invoices: DataFrame,
                   lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every issue of a run in one long table."""
    return (validate_customer_contacts(raw_customers)
            .unionByName(validate_products(raw_products))
            .unionByName(check_customer_dates(golden_customers, as_of))
            .unionByName(check_invoice_amounts(invoices))
            .unionByName(check_line_amounts(lines)))


def issue_summary(issues: DataFrame) -> DataFrame:
    """Issue counts per entity, field and rule, with how many distinct
    records carry each -- the first thing to read after a run."""
    return (issues.groupBy("entity", "field", "rule")
            .agg(F.count(F.lit(1)).alias("issues"),
                 F.countDistinct("source_id").alias("records")))


# Reference SQL (DuckDB, raw tables as views) of the rule outputs.

def _issue_sql(cond: str, entity: str, sid: str, field: str, rule: str, detail: str,
               original: str, source: str) -> str:
    return (f"SELECT '{entity}' AS entity, {sid}::BIGINT AS source_id, '{field}' AS field, "
            f"'{rule}' AS rule, ({detail})::VARCHAR AS detail, "
            f"({original})::VARCHAR AS original_value FROM {source} WHERE {cond}")


VALIDATE_CUSTOMER_CONTACTS_SQL = " UNION ALL ".join([
    _issue_sql(S.is_blank("email"), "customer", "customer_id", "email", "missing", "NULL",
               "email", "raw_customers"),
    _issue_sql(f"NOT {S.is_blank('email')} AND NOT {S.email_ok(S.repaired_email('email'))}",
               "customer", "customer_id", "email", "bad_format", "NULL", "email",
               "raw_customers"),
    _issue_sql(S.is_blank("phone"), "customer", "customer_id", "phone", "missing", "NULL",
               "phone", "raw_customers"),
    _issue_sql(f"NOT {S.is_blank('phone')} AND {S.digit_count('phone')} NOT BETWEEN "
               f"{PHONE_DIGITS[0]} AND {PHONE_DIGITS[1]}", "customer", "customer_id",
               "phone", "digit_count", S.digit_count("phone"), "phone", "raw_customers"),
    _issue_sql(S.is_blank("document"), "customer", "customer_id", "document", "missing",
               "NULL", "document", "raw_customers"),
    _issue_sql(f"NOT {S.is_blank('document')} AND {S.digit_count('document')} < "
               f"{MIN_DOCUMENT_DIGITS}", "customer", "customer_id", "document",
               "digit_count", S.digit_count("document"), "document", "raw_customers"),
])

VALIDATE_PRODUCTS_SQL = " UNION ALL ".join([
    _issue_sql(S.is_blank("code"), "product", "product_id", "code", "missing", "NULL",
               "code", "raw_products"),
    _issue_sql("price IS NULL", "product", "product_id", "price", "missing", "NULL",
               "price", "raw_products"),
    _issue_sql("price < 0", "product", "product_id", "price", "negative", "NULL",
               "price", "raw_products"),
    _issue_sql("price = 0", "product", "product_id", "price", "zero", "NULL",
               "price", "raw_products"),
])

CHECK_INVOICE_AMOUNTS_SQL = f"""
WITH RECURSIVE {CUSTOMER_CTES_SQL}
{" UNION ALL ".join([
    _issue_sql("abs(subtotal + tax - total) > 0.01", "invoice", "invoice_id", "total",
               "mismatch", "subtotal + tax", "total", "remapped_invoices"),
    _issue_sql("subtotal < 0", "invoice", "invoice_id", "subtotal", "negative", "NULL",
               "subtotal", "remapped_invoices"),
    _issue_sql("tax < 0", "invoice", "invoice_id", "tax", "negative", "NULL", "tax",
               "remapped_invoices")])}
"""

CHECK_LINE_AMOUNTS_SQL = f"""
WITH {PRODUCT_CTES_SQL}
{" UNION ALL ".join([
    _issue_sql("quantity <= 0", "line", "line_id", "quantity", "not_positive", "NULL",
               "quantity", "remapped_lines"),
    _issue_sql("unit_price < 0", "line", "line_id", "unit_price", "negative", "NULL",
               "unit_price", "remapped_lines"),
    _issue_sql("abs(quantity * unit_price - coalesce(discount, 0) - line_total) > 0.01",
               "line", "line_id", "line_total", "mismatch",
               "quantity * unit_price - coalesce(discount, 0)", "line_total",
               "remapped_lines")])}
"""

_DATE_RULES = " UNION ALL ".join([
    _issue_sql("birth_date > current_date", "customer", "survivor_id", "birth_date",
               "future", "NULL", "strftime(birth_date, '%Y-%m-%d')", "golden"),
    _issue_sql(f"birth_date < current_date - {MAX_AGE_DAYS}", "customer", "survivor_id",
               "birth_date", "too_old", "NULL", "strftime(birth_date, '%Y-%m-%d')", "golden"),
    _issue_sql("signup_date > current_date", "customer", "survivor_id", "signup_date",
               "future", "NULL", "strftime(signup_date, '%Y-%m-%d')", "golden"),
    _issue_sql("signup_date < birth_date", "customer", "survivor_id", "signup_date",
               "before_birth", "NULL", "strftime(signup_date, '%Y-%m-%d')", "golden")])

CHECK_CUSTOMER_DATES_SQL = f"WITH RECURSIVE {CUSTOMER_CTES_SQL} {_DATE_RULES}"

QUALITY_ISSUES_SQL = (
    f"WITH RECURSIVE {CUSTOMER_CTES_SQL}, {PRODUCT_CTES_SQL} "
    f"{VALIDATE_CUSTOMER_CONTACTS_SQL} UNION ALL {VALIDATE_PRODUCTS_SQL} UNION ALL "
    f"{_DATE_RULES} UNION ALL "
    + " UNION ALL ".join([
        _issue_sql("abs(subtotal + tax - total) > 0.01", "invoice", "invoice_id", "total",
                   "mismatch", "subtotal + tax", "total", "remapped_invoices"),
        _issue_sql("subtotal < 0", "invoice", "invoice_id", "subtotal", "negative", "NULL",
                   "subtotal", "remapped_invoices"),
        _issue_sql("tax < 0", "invoice", "invoice_id", "tax", "negative", "NULL", "tax",
                   "remapped_invoices"),
        _issue_sql("quantity <= 0", "line", "line_id", "quantity", "not_positive", "NULL",
                   "quantity", "remapped_lines"),
        _issue_sql("unit_price < 0", "line", "line_id", "unit_price", "negative", "NULL",
                   "unit_price", "remapped_lines"),
        _issue_sql("abs(quantity * unit_price - coalesce(discount, 0) - line_total) > 0.01",
                   "line", "line_id", "line_total", "mismatch",
                   "quantity * unit_price - coalesce(discount, 0)", "line_total",
                   "remapped_lines")]))

ISSUE_SUMMARY_SQL = f"""
SELECT entity, field, rule, count(*)::BIGINT AS issues,
       count(DISTINCT source_id)::BIGINT AS records
FROM ({QUALITY_ISSUES_SQL}) GROUP BY entity, field, rule
"""
