"""Gates and reconciliation checks.

A gate is a DataFrame of ``(check, expected, actual, passed)`` rows built
from one-row aggregates and anti-joins; only these few rows ever reach the
Spark driver.  ``require`` turns failed rows into an exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"


def cent() -> Column:
    """The one-cent tolerance as an exact decimal."""
    return F.lit("0.01").cast("decimal(3,2)")


class GateFailed(RuntimeError):
    """A gate or reconciliation check did not pass."""

    def __init__(self, failed: list[dict]):
        self.failed = failed
        names = ", ".join(str(r.get("check")) for r in failed)
        super().__init__(f"failed checks: {names}")


def require(checks: DataFrame) -> None:
    """Raise ``GateFailed`` when any check row has ``passed`` false."""
    failed = [r.asDict() for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise GateFailed(failed)


def scalars(spark, parts: list[DataFrame]) -> DataFrame:
    """One row holding the single value of each one-row, one-column part,
    named after the part's column (scalar subqueries, no cross join)."""
    return spark.range(1).select(*[p.scalar().alias(p.columns[0]) for p in parts])


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """One-row count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def money_sum(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One-row sum of a money column: NULL counts as 0, empty gives 0.00."""
    return df.agg(F.coalesce(F.sum(F.coalesce(F.col(column), F.lit(0))), F.lit(0))
                  .cast(MONEY_SUM).alias(alias))


def _check(name: str, expected: DataFrame, actual: DataFrame, passed: Column,
           kind: str) -> DataFrame:
    both = scalars(expected.sparkSession, [expected, actual])
    return both.select(F.lit(name).alias("check"),
                       F.col("expected").cast(kind).alias("expected"),
                       F.col("actual").cast(kind).alias("actual"),
                       passed.alias("passed"))


def _equal() -> Column:
    return F.col("expected") == F.col("actual")


def _within_cent() -> Column:
    return F.abs(F.col("expected") - F.col("actual")) <= cent()


def count_rows_check(name: str, expected: DataFrame, actual: DataFrame,
                     kind: str = "bigint") -> DataFrame:
    return _check(name, row_count(expected, "expected"), row_count(actual, "actual"),
                  _equal(), kind)


def total_check(name: str, expected: DataFrame, actual: DataFrame,
                column: str = "total") -> DataFrame:
    return _check(name, money_sum(expected, column, "expected"),
                  money_sum(actual, column, "actual"), _within_cent(), MONEY_SUM)


def orphans(rows: DataFrame, fk: str, parents: DataFrame, key: str) -> DataFrame:
    """Rows whose ``fk`` is NULL or matches no ``key`` of ``parents``."""
    keys = parents.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
    return rows.join(keys, rows[fk] == keys["__k"], "left_anti")


def zero_check(name: str, bad_rows: DataFrame, kind: str = "bigint") -> DataFrame:
    expected = bad_rows.sparkSession.range(1).select(F.lit(0).alias("expected"))
    return _check(name, expected, row_count(bad_rows, "actual"), _equal(), kind)


def row_conservation_gate(raw_customers: DataFrame, raw_invoices: DataFrame,
                          raw_lines: DataFrame, invoices: DataFrame,
                          lines: DataFrame, min_customers: int = 1000) -> DataFrame:
    """Enough customers arrived; every invoice and line was kept."""
    spark = raw_customers.sparkSession
    minimum = spark.range(1).select(F.lit(min_customers).cast("long").alias("expected"))
    return (_check("min_customers", minimum, row_count(raw_customers, "actual"),
                   F.col("actual") >= F.col("expected"), "bigint")
            .unionByName(count_rows_check("invoices_kept", raw_invoices, invoices))
            .unionByName(count_rows_check("lines_kept", raw_lines, lines)))


def amount_conservation_gate(raw_invoices: DataFrame, invoices: DataFrame) -> DataFrame:
    """The invoiced total is unchanged by the transform, within one cent."""
    return total_check("invoiced_total", raw_invoices, invoices)


def orphan_gate(invoices: DataFrame, lines: DataFrame, golden_customers: DataFrame,
                golden_products: DataFrame) -> DataFrame:
    """No invoice without a master customer, no line without invoice or product."""
    return (zero_check("invoices_without_customer",
                       orphans(invoices, "customer_id", golden_customers, "survivor_id"))
            .unionByName(zero_check("lines_without_invoice",
                                    orphans(lines, "invoice_id", invoices, "invoice_id")))
            .unionByName(zero_check("lines_without_product",
                                    orphans(lines, "product_id", golden_products,
                                            "survivor_id"))))


def duplicate_key_check(master_customers: DataFrame) -> DataFrame:
    """Documents and emails held by more than one target customer."""
    def dupes(column: str) -> DataFrame:
        return (master_customers.where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("value"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(column).alias("kind"), "value", "occurrences"))
    return dupes("document").unionByName(dupes("email"))


# Reference SQL (DuckDB, tables as views).

DUPLICATE_KEY_CHECK_SQL = """
SELECT 'document' AS kind, document AS value, count(*)::BIGINT AS occurrences
FROM master_customers WHERE document IS NOT NULL GROUP BY document HAVING count(*) > 1
UNION ALL
SELECT 'email', email, count(*)::BIGINT FROM master_customers
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""
