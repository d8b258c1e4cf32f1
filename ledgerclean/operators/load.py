"""Loading into the target: constraints, surrogate keys, upserts, audit.

All decisions are set-based:

* Constraints become a ``reason`` column computed in rule order; unique
  values are checked against the stored target and against the golden rows
  of this run that passed the earlier rules (the smallest id wins).
* Surrogate keys keep stored keys and number new rows after the stored
  maximum, in source-id order, with a range-partitioned sort
  (never a single-task global window).
* An upsert is a full outer join with presence flags, so a NULL in the new
  record overwrites the stored value, and an unmatched stored row is kept.
* Foreign keys resolve only against parents accepted in this run, so
  rejections cascade.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.operators.checks import (
    MONEY_SUM, cent, money_sum, orphans, row_count, scalars,
)
from ledgerclean.operators.positions import global_positions
from ledgerclean.session import written

CUSTOMER_LIMITS = {"document": 50, "phone": 50, "first_name": 200, "last_name": 200,
                   "email": 200, "address": 300, "city": 100}
PRODUCT_LIMITS = {"code": 50, "name": 200, "category": 100}
INVOICE_NUMBER_LIMIT = 50
STATUSES = ["ACTIVO", "INACTIVO"]
# Exclusive upper bounds of decimal(12,2) and decimal(14,2) target columns.
PRICE_LIMIT = 10_000_000_000
AMOUNT_LIMIT = 1_000_000_000_000

CUSTOMER_COLUMNS = ["document", "first_name", "last_name", "email", "phone", "address",
                    "city", "birth_date", "signup_date", "status"]
PRODUCT_COLUMNS = ["code", "name", "category", "price", "status"]


# Target column <- golden column, for customers and products.
CUSTOMER_TARGET_MAP = {"source_customer_id": "survivor_id", "document": "document",
                       "first_name": "first_name", "last_name": "last_name",
                       "email": "email", "phone": "phone", "address": "address",
                       "city": "city", "birth_date": "birth_date",
                       "signup_date": "signup_date", "status": "status",
                       "member_ids": "member_ids"}
PRODUCT_TARGET_MAP = {"source_product_id": "survivor_id", "code": "code", "name": "name",
                      "category": "category", "price": "price", "status": "status",
                      "member_ids": "member_ids"}


def map_columns(df: DataFrame, mapping: dict[str, str | Column],
                member_ids_as_json: bool = False) -> DataFrame:
    """Project ``df`` onto target columns (``target <- source``).

    The survivor id becomes the row's source id.  For sinks without array
    types (a JDBC table), ``member_ids_as_json`` writes the member list as
    JSON text such as ``[3,1]``.
    """
    cols = []
    for target, source in mapping.items():
        col = F.col(source) if isinstance(source, str) else source
        if target == "member_ids" and member_ids_as_json:
            col = F.to_json(col)
        cols.append(col.alias(target))
    return df.select(*cols)


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    out = None
    for name, cond in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def _too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for column, limit in limits.items():
        cond = cond | F.coalesce(F.length(column) > limit, F.lit(False))
    return cond


def _left_by_value(rows: DataFrame, holders: DataFrame, column: str) -> DataFrame:
    """Left join on ``column``; rows without a value stay out of the shuffle's one hot key."""
    valued = rows.where(F.col(column).isNotNull())
    empty = rows.where(F.col(column).isNull())
    for field in holders.schema:
        empty = empty.withColumn(field.name, F.lit(None).cast(field.dataType))
    return valued.join(holders, F.col(column) == F.col("__v"), "left").unionByName(empty)


def _taken(rows: DataFrame, stored: DataFrame, column: str, stored_id: str,
           eligible: Column, flag: str) -> DataFrame:
    """Flag eligible rows whose value another record holds: a stored row with
    another source id, or an eligible row of this run with a smaller id.

    Only values with several holders are joined back.  Other rows may be
    flagged or not.
    """
    nobody = F.lit(None).cast("long")
    held = (stored.select(F.col(column).alias("__v"), F.col(stored_id).alias("__old"), nobody.alias("__new"))
            .unionByName(rows.where(eligible).select(
                F.col(column).alias("__v"), nobody.alias("__old"), F.col("survivor_id").alias("__new"))))
    holders = held.where(F.col("__v").isNotNull()).groupBy("__v").agg(
        F.min("__old").alias("__lo"), F.max("__old").alias("__hi"), F.min("__new").alias("__first"),
        F.max("__new").alias("__last"))
    holders = written(holders.where(F.least("__lo", "__first") != F.greatest("__hi", "__last")).drop("__last"))
    own = F.col("survivor_id")
    taken = (F.col("__lo") != own) | (F.col("__hi") != own) | (own > F.col("__first"))
    return (_left_by_value(rows, holders, column)
            .withColumn(flag, F.coalesce(taken, F.lit(False)))
            .drop("__v", "__lo", "__hi", "__first"))


def customer_decisions(golden: DataFrame, stored: DataFrame) -> DataFrame:
    """Golden customers with ``reason`` (NULL when the target accepts them).

    Whole records are joined only with the reasons found.
    """
    bad_status = F.coalesce(~F.col("status").isin(STATUSES), F.lit(True))
    rows = golden.select("survivor_id", "document", "email", _too_long(CUSTOMER_LIMITS).alias("__too_long"),
                         bad_status.alias("__bad_status"))
    first_ok = ~F.col("__too_long") & ~F.col("__bad_status")
    rows = _taken(rows, stored, "document", "source_customer_id", first_ok, "__doc_taken")
    rows = _taken(rows, stored, "email", "source_customer_id",
                  first_ok & ~F.col("__doc_taken"), "__email_taken")
    reason = _first_reason([("too_long", F.col("__too_long")),
                            ("bad_status", F.col("__bad_status")),
                            ("document_taken", F.col("__doc_taken")),
                            ("email_taken", F.col("__email_taken"))])
    reasons = written(rows.select("survivor_id", reason.alias("reason")).where(F.col("reason").isNotNull()))
    return golden.join(reasons, "survivor_id", "left").select(*golden.columns, "reason")


def product_decisions(golden: DataFrame, stored: DataFrame) -> DataFrame:
    """Golden products with ``reason`` (NULL when the target accepts them)."""
    bad_price = F.coalesce((F.col("price") < 0) | (F.col("price") >= PRICE_LIMIT),
                           F.lit(False))
    bad_status = F.coalesce(~F.col("status").isin(STATUSES), F.lit(True))
    rows = (golden.withColumn("__missing", F.col("code").isNull())
            .withColumn("__too_long", _too_long(PRODUCT_LIMITS))
            .withColumn("__bad_price", bad_price)
            .withColumn("__bad_status", bad_status))
    first_ok = ~(F.col("__missing") | F.col("__too_long") | F.col("__bad_price")
                 | F.col("__bad_status"))
    rows = _taken(rows, stored, "code", "source_product_id", first_ok, "__code_taken")
    reason = _first_reason([("missing_code", F.col("__missing")),
                            ("too_long", F.col("__too_long")),
                            ("bad_price", F.col("__bad_price")),
                            ("bad_status", F.col("__bad_status")),
                            ("code_taken", F.col("__code_taken"))])
    return rows.withColumn("reason", reason).drop(
        "__missing", "__too_long", "__bad_price", "__bad_status", "__code_taken")


def enforce_constraints(customer_dec: DataFrame, product_dec: DataFrame) -> DataFrame:
    """``(entity, survivor_id, accepted, reason)`` for customers and products."""
    def part(df: DataFrame, entity: str) -> DataFrame:
        return df.select(F.lit(entity).alias("entity"), "survivor_id",
                         F.col("reason").isNull().alias("accepted"), "reason")
    return part(customer_dec, "customer").unionByName(part(product_dec, "product"))


def assign_surrogate_keys(accepted: DataFrame, stored: DataFrame, stored_id: str,
                          sk: str) -> DataFrame:
    """``(survivor_id, sk, is_new)``: stored keys kept, new ones minted.

    New keys follow the stored maximum in survivor-id order, so the same
    input always gets the same keys.
    """
    stored_keys = stored.select(F.col(stored_id).alias("survivor_id"), F.col(sk).alias("__old"))
    keyed = accepted.select("survivor_id").join(stored_keys, "survivor_id", "left")
    old = keyed.where(F.col("__old").isNotNull()).select(
        "survivor_id", F.col("__old").alias(sk), F.lit(False).alias("is_new"))
    fresh = global_positions(keyed.where(F.col("__old").isNull()).select("survivor_id"),
                             [F.col("survivor_id")], "__pos")
    top = stored.agg(F.coalesce(F.max(sk), F.lit(0)).cast("long")).scalar()
    new = fresh.select("survivor_id", (top + F.col("__pos")).alias(sk),
                       F.lit(True).alias("is_new"))
    return old.unionByName(new)


def upsert_masters(accepted: DataFrame, keys: DataFrame, stored: DataFrame,
                   stored_id: str, sk: str, columns: list[str],
                   run_ts: Column, casts: dict[str, str] | None = None) -> DataFrame:
    """The target master table after the run, with an ``action`` column.

    ``updated``: accepted and stored (all business columns overwritten,
    NULLs included, key and load time kept).  ``inserted``: accepted, not
    stored.  ``kept``: stored and not accepted now.
    """
    casts = casts or {}
    new = (accepted.join(keys, "survivor_id")
           .select(F.col("survivor_id").alias(stored_id), F.col(sk).alias("__new_sk"),
                   *[F.col(c).cast(casts[c]).alias(f"__n_{c}") if c in casts
                     else F.col(c).alias(f"__n_{c}") for c in columns],
                   F.col("member_ids").alias("__n_member_ids"),
                   F.lit(True).alias("__in_new")))
    old = stored.withColumn("__in_old", F.lit(True))
    both = old.join(new, stored_id, "full_outer")
    in_new = F.coalesce(F.col("__in_new"), F.lit(False))
    in_old = F.coalesce(F.col("__in_old"), F.lit(False))
    action = (F.when(in_new & in_old, F.lit("updated"))
              .when(in_new, F.lit("inserted")).otherwise(F.lit("kept")))
    out_cols = [F.coalesce(F.col(sk), F.col("__new_sk")).alias(sk), F.col(stored_id)]
    for c in [*columns, "member_ids"]:
        out_cols.append(F.when(in_new, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c))
    out_cols += [
        F.when(in_old, F.col("loaded_at")).otherwise(run_ts).alias("loaded_at"),
        F.when(in_new, run_ts).otherwise(F.col("updated_at")).alias("updated_at"),
        action.alias("action"),
    ]
    return both.select(*out_cols)


def resolve_foreign_keys(invoices: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """``(invoice_id, customer_id, customer_sk, resolved)`` against this run's
    accepted masters only."""
    keys = customer_keys.select(F.col("survivor_id").alias("customer_id"), "customer_sk")
    return (invoices.select("invoice_id", "customer_id").join(keys, "customer_id", "left")
            .select("invoice_id", "customer_id", "customer_sk",
                    F.col("customer_sk").isNotNull().alias("resolved")))


@dataclass
class Split:
    """Rows the target accepts, and rejected rows with their reason."""
    accepted: DataFrame
    rejected: DataFrame


def _amount_bad(columns: list[str], limit: int) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce((F.col(c) < 0) | (F.col(c) >= limit), F.lit(True))
    return cond


def invoice_decisions(invoices: DataFrame, customer_keys: DataFrame,
                      stored_invoices: DataFrame | None = None) -> DataFrame:
    """Remapped invoices with ``customer_sk`` and ``reason`` in rule order."""
    keys = customer_keys.select(F.col("survivor_id").alias("customer_id"), "customer_sk")
    early = [("parent_rejected", F.col("customer_sk").isNull()),
             ("missing_number", F.col("invoice_number").isNull()),
             ("too_long", F.length("invoice_number") > INVOICE_NUMBER_LIMIT),
             ("bad_amount", _amount_bad(["subtotal", "tax", "total"], AMOUNT_LIMIT))]
    def judged(some: DataFrame) -> DataFrame:
        return some.join(keys, "customer_id", "left").withColumn("__early", _first_reason(early))

    # Few numbers repeat, and only those can be taken by another invoice of this run.
    repeated = written(invoices.where(F.col("invoice_number").isNotNull()).groupBy("invoice_number")
                       .agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).drop("__n"))
    firsts = written(judged(invoices.join(repeated, "invoice_number", "left_semi"))
                     .where(F.col("__early").isNull()).groupBy(F.col("invoice_number").alias("__v"))
                     .agg(F.min("invoice_id").alias("__first")))
    rows = judged(invoices)
    rows = rows.join(firsts, rows["invoice_number"] == firsts["__v"], "left")
    taken = F.coalesce(F.col("invoice_id") > F.col("__first"), F.lit(False))
    if stored_invoices is not None:
        held = (stored_invoices.select(F.col("invoice_number").alias("__sv"),
                                       F.col("invoice_id").alias("__sid")))
        holders = held.groupBy("__sv").agg(F.min("__sid").alias("__slo"),
                                           F.max("__sid").alias("__shi"))
        rows = rows.join(holders, rows["invoice_number"] == holders["__sv"], "left")
        taken = taken | F.coalesce(~((F.col("__slo") == F.col("invoice_id"))
                                     & (F.col("__shi") == F.col("invoice_id"))), F.lit(False))
    reason = F.coalesce(F.col("__early"), F.when(taken, F.lit("number_taken")))
    return rows.withColumn("reason", reason).select(
        *invoices.columns, "customer_sk", "reason")


INVOICE_TARGET = ["invoice_id", "invoice_number", "customer_id", "customer_sk",
                  "issue_date", "status", "subtotal", "tax", "total"]
LINE_TARGET = ["line_id", "invoice_id", "product_id", "quantity", "unit_price",
               "discount", "line_total"]


def split_invoices(decided: DataFrame) -> Split:
    accepted = decided.where(F.col("reason").isNull()).select(
        "invoice_id", "invoice_number", "customer_id", "customer_sk", "issue_date", "status",
        *[F.col(c).cast("decimal(14,2)").alias(c) for c in ["subtotal", "tax", "total"]])
    return Split(accepted, decided.where(F.col("reason").isNotNull()))


def line_decisions(lines: DataFrame, accepted_invoices: DataFrame,
                   product_keys: DataFrame) -> DataFrame:
    """Remapped lines with the surrogate keys of their invoice's customer and
    of their product, and ``reason`` (rejections cascade)."""
    # Two ids per invoice: hashing them saves sorting the lines, the largest table.
    inv = accepted_invoices.select(F.col("invoice_id").alias("__inv"), "customer_sk").hint("shuffle_hash")
    prod = product_keys.select(F.col("survivor_id").alias("__prod"), "product_sk")
    rows = (lines.join(inv, lines["invoice_id"] == inv["__inv"], "left")
            .join(prod, F.col("product_id") == prod["__prod"], "left"))
    bad_qty = F.coalesce(F.col("quantity") <= 0, F.lit(True))
    bad = (bad_qty | _amount_bad(["unit_price", "discount"], PRICE_LIMIT)
           | _amount_bad(["line_total"], AMOUNT_LIMIT))
    reason = _first_reason([
        ("parent_rejected", F.col("__inv").isNull() | F.col("__prod").isNull()),
        ("bad_amount", bad)])
    return rows.withColumn("reason", reason).select(
        *lines.columns, "customer_sk", "product_sk", "reason")


def split_lines(decided: DataFrame) -> Split:
    accepted = decided.where(F.col("reason").isNull()).select(
        "line_id", "invoice_id", "customer_sk", "product_id", "product_sk", "quantity",
        F.col("unit_price").cast("decimal(12,2)").alias("unit_price"),
        F.col("discount").cast("decimal(12,2)").alias("discount"),
        F.col("line_total").cast("decimal(14,2)").alias("line_total"))
    return Split(accepted, decided.where(F.col("reason").isNotNull()).drop("customer_sk"))


def _record_json(df: DataFrame, columns: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false"})


def quarantine_rejects(customer_dec: DataFrame, product_dec: DataFrame,
                       rejected_invoices: DataFrame, rejected_lines: DataFrame) -> DataFrame:
    """Every rejected record with table, identifier, reason and JSON."""
    def part(df: DataFrame, table: str, source_id: str, identifier: Column,
             columns: list[str]) -> DataFrame:
        return df.where(F.col("reason").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(source_id).alias("source_id"),
            F.coalesce(identifier, F.col(source_id).cast("string")).alias("identifier"),
            "reason", _record_json(df, columns).alias("record_json"))
    cust_cols = ["survivor_id", *CUSTOMER_COLUMNS, "member_ids"]
    prod_cols = ["survivor_id", *PRODUCT_COLUMNS, "member_ids"]
    line_id = F.concat_ws("/", F.col("invoice_id").cast("string"),
                          F.col("product_id").cast("string"))
    line_ident = F.when(F.col("invoice_id").isNotNull() & F.col("product_id").isNotNull(),
                        line_id)
    return (part(customer_dec, "customers", "survivor_id", F.col("document"), cust_cols)
            .unionByName(part(product_dec, "products", "survivor_id", F.col("code"), prod_cols))
            .unionByName(part(rejected_invoices, "invoices", "invoice_id",
                              F.col("invoice_number"),
                              [c for c in rejected_invoices.columns if c != "reason"]))
            .unionByName(part(rejected_lines, "lines", "line_id", line_ident,
                              [c for c in rejected_lines.columns if c != "reason"])))


def customer_lineage(customer_xwalk: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """One row per member of an accepted master."""
    return (customer_xwalk.join(customer_keys.select("survivor_id", "customer_sk"),
                                "survivor_id")
            .select(F.col("source_id").alias("customer_id"), "survivor_id", "customer_sk",
                    (F.col("source_id") == F.col("survivor_id")).alias("is_survivor")))


def consolidation_audit(accepted_golden: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Accepted masters that absorbed two or more source rows."""
    cols = ["survivor_id", *CUSTOMER_COLUMNS, "member_ids"]
    return (accepted_golden.where(F.size("member_ids") >= 2)
            .join(customer_keys.select("survivor_id", "customer_sk"), "survivor_id")
            .select("survivor_id", "customer_sk", "member_ids",
                    F.size("member_ids").cast("int").alias("member_count"),
                    _record_json(accepted_golden, cols).alias("master_json")))


def upsert_by_key(stored: DataFrame | None, new: DataFrame, keys: list[str],
                  unique_keys: bool = False) -> DataFrame:
    """Rows of ``new`` replace stored rows with the same key; others are kept.

    Keys compare NULL-safely (grouping treats NULLs as equal), and within
    each side the last value per key is taken deterministically.  With no
    stored table and keys known to be unique, ``new`` is returned as is.
    """
    if stored is None and unique_keys:
        return new
    tagged = new.withColumn("__rank", F.lit(1))
    if stored is not None:
        tagged = stored.select(*new.columns).withColumn("__rank", F.lit(0)).unionByName(tagged)
    values = [c for c in new.columns if c not in keys]
    order = F.struct(F.col("__rank"), *[F.col(c) for c in values])
    picked = tagged.groupBy(*keys).agg(F.max(order).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values]).select(
        *new.columns)


# What is measured of each target table, by a scan or while it is written.
ACTIONS = {"inserted": "count_if(action = 'inserted')", "updated": "count_if(action = 'updated')"}
TARGET_MEASURES = {
    "customers": {"rows": "count(1)", **ACTIONS},
    "products": {"rows": "count(1)", **ACTIONS},
    "invoices": {"rows": "count(1)", "total": f"cast(coalesce(sum(total), 0) as {MONEY_SUM})"},
    "lines": {"rows": "count(1)"},
    "customer_lineage": {"rows": "count(1)"},
}


def target_measures(name: str) -> list[Column]:
    """The aggregates of TARGET_MEASURES for one table, named."""
    return [F.expr(value).alias(key) for key, value in TARGET_MEASURES[name].items()]


def load_statistics(measured: dict[str, DataFrame], customer_dec: DataFrame, product_dec: DataFrame,
                    invoice_dec: DataFrame, line_dec: DataFrame,
                    golden_customers: DataFrame, issues: DataFrame,
                    stored_invoices: DataFrame | None = None,
                    stored_lines: DataFrame | None = None) -> DataFrame:
    """Per step: read, inserted, updated and rejected rows.

    ``measured`` holds one row of ``target_measures`` for each target table.
    """
    def masters(acts: DataFrame, dec: DataFrame, step: str) -> DataFrame:
        reads = dec.agg(F.count(F.lit(1)).alias("read"),
                        F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        both = scalars(dec.sparkSession, [reads.select("read"), reads.select("rejected"),
                                          acts.select("inserted"), acts.select("updated")])
        return both.select(F.lit(step).alias("step"), "read", "inserted", "updated",
                           "rejected")

    def children(dec: DataFrame, stored: DataFrame | None, key: str, step: str) -> DataFrame:
        rows = dec
        if stored is not None:
            rows = rows.join(stored.select(key).withColumn("__was", F.lit(True)), key, "left")
        else:
            rows = rows.withColumn("__was", F.lit(None).cast("boolean"))
        ok = F.col("reason").isNull()
        was = F.coalesce(F.col("__was"), F.lit(False))
        return rows.agg(F.count(F.lit(1)).alias("read"),
                        F.count_if(ok & ~was).alias("inserted"),
                        F.count_if(ok & was).alias("updated"),
                        F.count_if(~ok).alias("rejected")).select(
            F.lit(step).alias("step"), "read", "inserted", "updated", "rejected")

    members = golden_customers.select(F.size("member_ids").alias("n"), "survivor_id")
    rejected_masters = customer_dec.where(F.col("reason").isNotNull()).select("survivor_id")
    lineage_stats = scalars(golden_customers.sparkSession, [
        members.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("read")),
        measured["customer_lineage"].select(F.col("rows").alias("updated")),
        members.join(rejected_masters, "survivor_id")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rejected")),
    ]).select(F.lit("lineage").alias("step"), "read", F.lit(0).alias("inserted"),
              "updated", "rejected")
    issue_stats = issues.agg(F.count(F.lit(1)).alias("read")).select(
        F.lit("issues").alias("step"), "read", F.lit(0).alias("inserted"),
        F.col("read").alias("updated"), F.lit(0).alias("rejected"))
    parts = [masters(measured["customers"], customer_dec, "customers"),
             masters(measured["products"], product_dec, "products"),
             children(invoice_dec, stored_invoices, "invoice_id", "invoices"),
             children(line_dec, stored_lines, "line_id", "lines"),
             lineage_stats, issue_stats]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("step", *[F.col(c).cast("long").alias(c)
                                for c in ["read", "inserted", "updated", "rejected"]])


def reconcile_target(golden_customers: DataFrame, golden_products: DataFrame,
                     invoices: DataFrame, lines: DataFrame,
                     customer_target: DataFrame, product_target: DataFrame,
                     loaded_invoices: DataFrame, loaded_lines: DataFrame,
                     measured: dict[str, DataFrame]) -> DataFrame:
    """Eight checks of the whole target against the transform result.

    ``measured`` holds one row of ``target_measures`` for each target table.
    """
    def found(name: str, measure: str = "rows") -> DataFrame:
        return measured[name].select(F.col(measure).alias("actual"))

    def check(name: str, expected: DataFrame, actual: DataFrame, within_cent: bool = False
              ) -> DataFrame:
        both = scalars(expected.sparkSession, [expected, actual]).select(
            F.col("expected").cast(MONEY_SUM).alias("expected"),
            F.col("actual").cast(MONEY_SUM).alias("actual"))
        passed = (F.abs(F.col("expected") - F.col("actual")) <= cent() if within_cent
                  else F.col("expected") == F.col("actual"))
        return both.select(F.lit(name).alias("check"), "expected", "actual",
                           passed.alias("passed"))

    spark = golden_customers.sparkSession
    zero = spark.range(1).select(F.lit(0).alias("expected"))
    return (check("customers", row_count(golden_customers, "expected"),
                  found("customers"))
            .unionByName(check("products", row_count(golden_products, "expected"),
                               found("products")))
            .unionByName(check("invoices", row_count(invoices, "expected"),
                               found("invoices")))
            .unionByName(check("lines", row_count(lines, "expected"),
                               found("lines")))
            .unionByName(check("invoiced_total", money_sum(invoices, "total", "expected"),
                               found("invoices", "total"), True))
            .unionByName(check("orphan_invoices", zero, row_count(
                orphans(loaded_invoices, "customer_sk", customer_target, "customer_sk"),
                "actual")))
            .unionByName(check("orphan_lines_invoice", zero, row_count(
                orphans(loaded_lines, "invoice_id", loaded_invoices, "invoice_id"), "actual")))
            .unionByName(check("orphan_lines_product", zero, row_count(
                orphans(loaded_lines, "product_id", product_target, "source_product_id"),
                "actual"))))


LOAD_ERROR_STEPS = ["customers", "products", "invoices", "lines", "lineage"]


def load_error_gate(statistics: DataFrame) -> DataFrame:
    """One row: rejected business and lineage rows; passes when zero."""
    return (statistics.where(F.col("step").isin(LOAD_ERROR_STEPS))
            .agg(F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"))
            .select(F.lit("load_errors").alias("check"), "rejected",
                    (F.col("rejected") == 0).alias("passed")))
