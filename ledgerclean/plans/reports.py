"""Reports over the source and target tables.

Every report is a DataFrame.  One-row summaries are scalar subqueries over
one-row aggregates; top-k previews use ``orderBy().limit()`` (planned as a
``TakeOrderedAndProject``, never a full sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclean.functions import sqltext as S
from ledgerclean.functions import text as T
from ledgerclean.operators.checks import MONEY_SUM, cent, money_sum, orphans, row_count, scalars
from ledgerclean.operators.resolve import (
    CUSTOMER_CTES_SQL, GOLDEN_CUSTOMERS_SQL, GOLDEN_PRODUCTS_SQL, PRODUCT_CTES_SQL,
    REMAP_INVOICE_CUSTOMERS_SQL, REMAP_LINE_PRODUCTS_SQL,
)
from ledgerclean.session import cut_lineage

PREVIEW_DEFAULT, PREVIEW_MIN, PREVIEW_MAX = 100, 10, 500
RECENT_ENTRIES = 10


def _one_row(*parts: DataFrame) -> DataFrame:
    return scalars(parts[0].sparkSession, list(parts))


def sales_totals(raw_invoices: DataFrame) -> DataFrame:
    """Invoice count and sums of subtotal, tax and total, all statuses."""
    zero = F.lit(0).cast(MONEY_SUM)
    return raw_invoices.agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.coalesce(F.sum("subtotal").cast(MONEY_SUM), zero).alias("subtotal_sum"),
        F.coalesce(F.sum("tax").cast(MONEY_SUM), zero).alias("tax_sum"),
        F.coalesce(F.sum("total").cast(MONEY_SUM), zero).alias("total_sum"),
    )


def reconcile_invoice_lines(raw_invoices: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Invoices whose subtotal is more than a cent away from the sum of their lines.

    An invoice without lines has a sum of 0.00.  Lines are summed before the
    join, so an invoice with very many lines stays one row of it.
    """
    sums = raw_lines.groupBy("invoice_id").agg(
        F.sum("line_total").alias("sum"), F.count(F.lit(1)).alias("n"))
    total = F.coalesce("sum", F.lit(0)).cast(MONEY_SUM)
    return (raw_invoices.join(sums, "invoice_id", "left")
            .select("invoice_id", "subtotal", total.alias("lines_total"),
                    (F.col("subtotal") - total).cast(MONEY_SUM).alias("difference"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("line_count"))
            .where(F.abs("difference") > cent()))


def sales_by_arrival(raw_invoices: DataFrame) -> DataFrame:
    """Invoiced totals by month of issue and month of arrival.

    ``total_so_far`` is what was known of the issue month after that arrival
    month.  Invoices without a readable issue date form a group of their own.
    """
    months = raw_invoices.select(
        F.trunc(T.parse_date("issue_date"), "month").alias("issue_month"),
        F.trunc("created_at", "month").alias("arrived_month"), "total")
    sums = months.groupBy("issue_month", "arrived_month").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("invoiced_total"))
    so_far = Window.partitionBy("issue_month").orderBy("arrived_month")  # one row per month pair
    return sums.withColumn("total_so_far", F.sum("invoiced_total").over(so_far).cast(MONEY_SUM))


def source_summary(customers: DataFrame, products: DataFrame, invoices: DataFrame,
                   lines: DataFrame, error_log: DataFrame) -> DataFrame:
    """Four table counts, the invoiced total and failed batch loads."""
    return _one_row(row_count(customers, "customers"), row_count(products, "products"),
                    row_count(invoices, "invoices"), row_count(lines, "lines"),
                    money_sum(invoices, "total", "invoiced_total"),
                    row_count(error_log, "ingest_errors"))


def invoices_with_customer(raw_invoices: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw invoices with the customer's raw contact details (inner join)."""
    cust = raw_customers.select(
        "customer_id", "document",
        T.full_name("first_name", "last_name").alias("customer_name"), "email", "phone")
    return (raw_invoices.join(cust, "customer_id", "inner")
            .select("invoice_id", "invoice_number", "issue_date",
                    F.col("status").alias("invoice_status"), "subtotal", "tax", "total",
                    "customer_id", "document", "customer_name", "email", "phone"))


def customer_invoice_history(raw_invoices: DataFrame, raw_customers: DataFrame,
                             customer_ids: list[int]) -> DataFrame:
    """``invoices_with_customer`` for some customer ids, by invoice id."""
    wanted = sorted(set(int(i) for i in customer_ids))
    return (invoices_with_customer(raw_invoices.where(F.col("customer_id").isin(wanted)),
                                   raw_customers.where(F.col("customer_id").isin(wanted)))
            .orderBy("invoice_id"))


def referential_integrity(customers: DataFrame, products: DataFrame,
                          invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Orphan counts in the raw tables; a NULL reference counts as missing."""
    return _one_row(
        row_count(orphans(invoices, "customer_id", customers, "customer_id"),
                  "invoices_without_customer"),
        row_count(orphans(lines, "invoice_id", invoices, "invoice_id"),
                  "lines_without_invoice"),
        row_count(orphans(lines, "product_id", products, "product_id"),
                  "lines_without_product"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def target_summary(customers: DataFrame, products: DataFrame, invoices: DataFrame,
                   lines: DataFrame, lineage: DataFrame, consolidations: DataFrame,
                   issues: DataFrame) -> DataFrame:
    """Target counts, loaded total, lineage rows, groups and issues."""
    return _one_row(row_count(customers, "customers"), row_count(products, "products"),
                    row_count(invoices, "invoices"), row_count(lines, "lines"),
                    money_sum(invoices, "total", "invoiced_total"),
                    row_count(lineage, "lineage_rows"),
                    row_count(consolidations, "consolidated_groups"),
                    row_count(issues, "quality_issues"))


def before_after_comparison(source: DataFrame, target: DataFrame) -> DataFrame:
    """Source and target metrics side by side, with the difference."""
    metrics = ["customers", "products", "invoices", "lines", "invoiced_total"]

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(m).cast(MONEY_SUM).alias(m) for m in metrics]).unpivot(
            [], metrics, "metric", name)
    return (long(source, "source_value").join(long(target, "target_value"), "metric")
            .select("metric", "source_value", "target_value",
                    (F.col("target_value") - F.col("source_value")).cast(MONEY_SUM)
                    .alias("difference")))


def clamp_preview(n: int | None) -> int:
    n = PREVIEW_DEFAULT if n is None else int(n)
    return max(PREVIEW_MIN, min(PREVIEW_MAX, n))


def table_preview(tables: dict[str, DataFrame], n: int | None = None) -> DataFrame:
    """The first ``n`` rows by first-column id of each table."""
    n = clamp_preview(n)
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        top = df.select(F.col(key).cast("long").alias("row_id")).orderBy("row_id").limit(n)
        ranked = top.withColumn(
            "position", F.row_number().over(Window.orderBy("row_id")).cast("int"))
        parts.append(ranked.select(F.lit(name).alias("table_name"), "row_id", "position"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def recent_audit_entries(run_log: DataFrame, error_log: DataFrame,
                         k: int = RECENT_ENTRIES) -> DataFrame:
    """The ``k`` most recent ingest runs and ingest errors."""
    def latest(df: DataFrame, name: str) -> DataFrame:
        top = df.select("batch_id", "file_name").orderBy(F.desc("batch_id")).limit(k)
        return top.select(
            F.lit(name).alias("log"), "batch_id", "file_name",
            F.row_number().over(Window.orderBy(F.desc("batch_id"))).cast("int")
            .alias("position"))
    return latest(run_log, "runs").unionByName(latest(error_log, "errors"))


def recent_reconciliations(history: DataFrame, k: int = RECENT_ENTRIES) -> DataFrame:
    """The ``k`` most recent stored reconciliation checks, newest first."""
    latest = Window.orderBy(F.desc("check_id"))
    return (history.orderBy(F.desc("check_id")).limit(k)
            .select(F.row_number().over(latest).cast("int").alias("position"), "check_id", "run_id",
                    "check", "expected", "actual", "passed", "checked_at"))


def issue_trend(issues: DataFrame, history: DataFrame) -> DataFrame:
    """Open, new and gone issues of every entity and rule in every load run.

    An issue adds one to its rule in the first run that reports it and takes
    one away in the first run after its last; open issues are the running
    sum.  So an issue counts twice, however many runs it stays open.
    """
    runs = history.groupBy("run_id").agg(F.max("logged_at").alias("logged_at"))
    # One row per run id in either table; runs without history report nothing.
    ids = (issues.select(F.explode(F.array("first_run_id", "last_run_id")).alias("id")).distinct()
           .join(runs.select(F.col("run_id").alias("logged")), F.col("id") == F.col("logged"), "full")
           .select(F.coalesce("id", "logged").alias("id"), "logged"))
    ahead = Window.orderBy("id")
    nearest = cut_lineage(ids.select(
        "id", F.first("logged", True).over(ahead.rowsBetween(0, Window.unboundedFollowing)).alias("run"),
        F.first("logged", True).over(ahead.rowsBetween(1, Window.unboundedFollowing)).alias("later")))
    spans = (issues.groupBy("entity", "rule", "first_run_id", "last_run_id").count()
             .join(nearest.select(F.col("id").alias("first_run_id"), F.col("run").alias("opens")),
                   "first_run_id")
             .join(nearest.select(F.col("id").alias("last_run_id"), F.col("later").alias("closes")),
                   "last_run_id")
             .where(~F.col("opens").eqNullSafe(F.col("closes"))))
    changes = (spans.select("entity", "rule", F.inline(F.array(
        F.struct(F.col("opens").alias("run_id"), F.col("count").alias("new"), F.lit(0).alias("gone")),
        F.struct(F.col("closes").alias("run_id"), F.lit(0).alias("new"), F.col("count").alias("gone")))))
        .groupBy("run_id", "entity", "rule").agg(F.sum("new").alias("new"), F.sum("gone").alias("gone")))
    rules = issues.agg(F.collect_set(F.struct("entity", "rule")).alias("rules")).scalar()
    so_far = Window.partitionBy("entity", "rule").orderBy("run_id")
    new, gone = (F.coalesce(name, F.lit(0)) for name in ("new", "gone"))
    return (runs.select("run_id", "logged_at", F.inline(rules))
            .join(changes, ["run_id", "entity", "rule"], "left")
            .select("run_id", "logged_at", "entity", "rule",
                    F.sum(new - gone).over(so_far).alias("open_issues"),
                    new.alias("new_issues"), gone.alias("gone_issues")))


def sales_mart(lines: DataFrame, invoices: DataFrame, golden_customers: DataFrame,
               golden_products: DataFrame) -> DataFrame:
    """Every remapped line with its invoice, master customer and master product."""
    bills = invoices.select("invoice_id", "invoice_number", "issue_date",
                            F.col("status").alias("invoice_status"), "customer_id")
    customers = golden_customers.select(F.col("survivor_id").alias("customer_id"),
                                        F.col("city").alias("customer_city"))
    products = golden_products.select(F.col("survivor_id").alias("product_id"),
                                      F.col("code").alias("product_code"), "category")
    return (lines.join(bills.join(customers, "customer_id", "left"), "invoice_id", "left")
            .join(products, "product_id", "left")
            .select("line_id", "invoice_id", "invoice_number", "issue_date", "invoice_status",
                    "customer_id", "customer_city", "product_id", "product_code", "category",
                    "quantity", "discount", "line_total"))


def transform_summary(golden_customers: DataFrame, golden_products: DataFrame,
                      invoices: DataFrame, lines: DataFrame, issues: DataFrame) -> DataFrame:
    """Row counts of the five transform outputs."""
    return table_row_counts({"golden_customers": golden_customers,
                             "golden_products": golden_products,
                             "invoices": invoices, "lines": lines,
                             "issues": issues}).select(
        F.col("table_name").alias("output"), "row_count")


def master_customer_sales(golden_customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice count and invoiced total per master customer.

    Invoices are aggregated per customer first (map-side partial
    aggregation absorbs a hot customer), then joined to the masters.
    """
    per_customer = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum(F.coalesce("total", F.lit(0))).alias("invoiced_total"))
    return (golden_customers.select("survivor_id", F.size("member_ids").alias("member_count"))
            .join(per_customer, F.col("survivor_id") == F.col("customer_id"), "left")
            .select("survivor_id", F.col("member_count").cast("int"),
                    F.coalesce("invoice_count", F.lit(0)).cast("long").alias("invoice_count"),
                    F.coalesce(F.col("invoiced_total").cast(MONEY_SUM),
                               F.lit(0).cast(MONEY_SUM)).alias("invoiced_total")))


def master_product_sales(golden_products: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines, quantities and net amounts per master product."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("net_amount"))
    return (golden_products.select("survivor_id", "code")
            .join(per_product, F.col("survivor_id") == F.col("product_id"), "left")
            .select("survivor_id", "code",
                    F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                    F.coalesce("quantity", F.lit(0)).cast("long").alias("quantity"),
                    F.coalesce(F.col("net_amount").cast(MONEY_SUM),
                               F.lit(0).cast(MONEY_SUM)).alias("net_amount")))


def survivor_drift(master_customers: DataFrame, golden_customers: DataFrame,
                   customer_xwalk: DataFrame) -> DataFrame:
    """Stored masters whose source id is no longer a cluster survivor."""
    survivors = golden_customers.select(F.col("survivor_id").alias("source_customer_id"))
    drifted = master_customers.select("customer_sk", "source_customer_id").join(
        survivors, "source_customer_id", "left_anti")
    xw = customer_xwalk.select(F.col("source_id").alias("source_customer_id"),
                               F.col("survivor_id").alias("current_survivor_id"))
    return drifted.join(xw, "source_customer_id", "left").select(
        "customer_sk", "source_customer_id", "current_survivor_id")


# Reference SQL (DuckDB, tables as views) of what the reports return.

SALES_TOTALS_SQL = """
SELECT count(*)::BIGINT AS invoice_count,
       coalesce(sum(subtotal), 0)::DECIMAL(38,2) AS subtotal_sum,
       coalesce(sum(tax), 0)::DECIMAL(38,2) AS tax_sum,
       coalesce(sum(total), 0)::DECIMAL(38,2) AS total_sum
FROM raw_invoices
"""

RECONCILE_INVOICE_LINES_SQL = """
WITH sums AS (SELECT invoice_id, sum(line_total) AS total, count(*) AS n
              FROM raw_invoice_lines GROUP BY invoice_id)
SELECT invoice_id, subtotal, coalesce(s.total, 0)::DECIMAL(38,2) AS lines_total,
       (subtotal - coalesce(s.total, 0))::DECIMAL(38,2) AS difference,
       coalesce(n, 0)::BIGINT AS line_count
FROM raw_invoices LEFT JOIN sums s USING (invoice_id)
WHERE abs(subtotal - coalesce(s.total, 0)) > 0.01
"""

SALES_BY_ARRIVAL_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', {S.parse_date('issue_date')})::DATE AS issue_month,
           date_trunc('month', created_at)::DATE AS arrived_month, total
    FROM raw_invoices)
SELECT issue_month, arrived_month, count(*)::BIGINT AS invoice_count,
       coalesce(sum(total), 0)::DECIMAL(38,2) AS invoiced_total,
       (SELECT coalesce(sum(total), 0) FROM months e
        WHERE e.issue_month IS NOT DISTINCT FROM m.issue_month
          AND (e.arrived_month IS NULL OR e.arrived_month <= m.arrived_month))::DECIMAL(38,2) AS total_so_far
FROM months m GROUP BY issue_month, arrived_month
"""

INVOICES_WITH_CUSTOMER_SQL = f"""
SELECT i.invoice_id, i.invoice_number, i.issue_date, i.status AS invoice_status,
       i.subtotal, i.tax, i.total, i.customer_id, c.document,
       {S.full_name('c.first_name', 'c.last_name')} AS customer_name, c.email, c.phone
FROM raw_invoices i JOIN raw_customers c USING (customer_id)
"""

CUSTOMER_INVOICE_HISTORY_SQL = (f"SELECT * FROM ({INVOICES_WITH_CUSTOMER_SQL}) "
                                "WHERE customer_id IN (1, 2, 3) ORDER BY invoice_id")

REFERENTIAL_INTEGRITY_SQL = """
SELECT
  (SELECT count(*) FROM raw_invoices i WHERE i.customer_id IS NULL OR NOT EXISTS
     (SELECT 1 FROM raw_customers c WHERE c.customer_id = i.customer_id))::BIGINT
     AS invoices_without_customer,
  (SELECT count(*) FROM raw_invoice_lines l WHERE l.invoice_id IS NULL OR NOT EXISTS
     (SELECT 1 FROM raw_invoices i WHERE i.invoice_id = l.invoice_id))::BIGINT
     AS lines_without_invoice,
  (SELECT count(*) FROM raw_invoice_lines l WHERE l.product_id IS NULL OR NOT EXISTS
     (SELECT 1 FROM raw_products p WHERE p.product_id = l.product_id))::BIGINT
     AS lines_without_product
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'master_customers' AS table_name, count(*)::BIGINT AS row_count FROM master_customers
UNION ALL SELECT 'master_products', count(*)::BIGINT FROM master_products
"""

EXTRACT_SOURCE_TABLES_SQL = """
SELECT 'raw_customers' AS table_name, count(*)::BIGINT AS row_count FROM raw_customers
UNION ALL SELECT 'raw_products', count(*)::BIGINT FROM raw_products
UNION ALL SELECT 'raw_invoices', count(*)::BIGINT FROM raw_invoices
UNION ALL SELECT 'raw_invoice_lines', count(*)::BIGINT FROM raw_invoice_lines
"""

TABLE_PREVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {key}::BIGINT AS row_id, "
    f"row_number() OVER (ORDER BY {key})::INT AS position FROM {name} "
    f"QUALIFY position <= {PREVIEW_DEFAULT}"
    for name, key in [("raw_customers", "customer_id"), ("raw_products", "product_id"),
                      ("raw_invoices", "invoice_id"), ("raw_invoice_lines", "line_id"),
                      ("master_customers", "customer_sk"),
                      ("master_products", "product_sk")])

MASTER_CUSTOMER_SALES_SQL = f"""
WITH RECURSIVE {CUSTOMER_CTES_SQL},
per_customer AS (SELECT customer_id, count(*) AS n, sum(coalesce(total, 0)) AS s
                 FROM remapped_invoices GROUP BY customer_id)
SELECT g.survivor_id, len(g.member_ids)::INT AS member_count,
       coalesce(p.n, 0)::BIGINT AS invoice_count,
       coalesce(p.s, 0)::DECIMAL(38,2) AS invoiced_total
FROM golden g LEFT JOIN per_customer p ON p.customer_id = g.survivor_id
"""

MASTER_PRODUCT_SALES_SQL = f"""
WITH {PRODUCT_CTES_SQL},
per_product AS (SELECT product_id, count(*) AS n, sum(quantity) AS q, sum(line_total) AS s
                FROM remapped_lines GROUP BY product_id)
SELECT g.survivor_id, g.code, coalesce(p.n, 0)::BIGINT AS line_count,
       coalesce(p.q, 0)::BIGINT AS quantity, coalesce(p.s, 0)::DECIMAL(38,2) AS net_amount
FROM golden_products g LEFT JOIN per_product p ON p.product_id = g.survivor_id
"""

SURVIVOR_DRIFT_SQL = f"""
WITH RECURSIVE {CUSTOMER_CTES_SQL}
SELECT m.customer_sk, m.source_customer_id, x.survivor_id AS current_survivor_id
FROM master_customers m LEFT JOIN customer_xwalk x ON x.source_id = m.source_customer_id
WHERE m.source_customer_id NOT IN (SELECT survivor_id FROM golden)
"""

RECENT_RECONCILIATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY check_id DESC) AS INTEGER) AS position, check_id, run_id,
       "check", expected, actual, passed, checked_at
FROM reconciliation_history ORDER BY check_id DESC LIMIT 10
"""

ISSUE_TREND_SQL = """
WITH runs AS (
  SELECT run_id, max(logged_at) AS logged_at, lag(run_id) OVER (ORDER BY run_id) AS before
  FROM load_history GROUP BY run_id),
pairs AS (SELECT DISTINCT entity, rule FROM stored_issues),
judged AS (
  SELECT r.run_id, i.entity, i.rule,
         r.run_id BETWEEN i.first_run_id AND i.last_run_id AS is_open,
         coalesce(r.before BETWEEN i.first_run_id AND i.last_run_id, false) AS was_open
  FROM runs r, stored_issues i)
SELECT r.run_id, r.logged_at, p.entity, p.rule,
       count(*) FILTER (is_open) AS open_issues,
       count(*) FILTER (is_open AND NOT was_open) AS new_issues,
       count(*) FILTER (was_open AND NOT is_open) AS gone_issues
FROM runs r CROSS JOIN pairs p JOIN judged j
  ON j.run_id = r.run_id AND j.entity = p.entity AND j.rule = p.rule
GROUP BY r.run_id, r.logged_at, p.entity, p.rule
"""

SALES_MART_SQL = f"""
WITH lines AS ({REMAP_LINE_PRODUCTS_SQL}), invoices AS ({REMAP_INVOICE_CUSTOMERS_SQL}),
     customers AS ({GOLDEN_CUSTOMERS_SQL}), products AS ({GOLDEN_PRODUCTS_SQL})
SELECT l.line_id, l.invoice_id, i.invoice_number, i.issue_date, i.status AS invoice_status,
       i.customer_id, c.city AS customer_city, l.product_id, p.code AS product_code, p.category,
       l.quantity, l.discount, l.line_total
FROM lines l LEFT JOIN invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN customers c ON c.survivor_id = i.customer_id
LEFT JOIN products p ON p.survivor_id = l.product_id
"""
