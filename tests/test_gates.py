"""Ingest gates, review scores, load results and whole migrations, against
answers worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerclean.operators import checks, ingest, profile
from ledgerclean.operators.load import resolve_foreign_keys
from ledgerclean.plans import reports, sales
from ledgerclean.plans.batches import RAW_NAMES, entity_tables
from ledgerclean.plans.load import StoredTarget, plan_load
from ledgerclean.plans.migrate import migrate, run_migration, succeeded
from ledgerclean.plans.transform import transform_dataset
from ledgerclean.schemas import BATCH_PAYLOADS, MASTER_CUSTOMERS, MASTER_PRODUCTS
from ledgerclean.sources.saved import source_fingerprint
from ledgerclean.sources.store import SnapshotStore
from test_operators import _customers, garden_shop

STAMP = dt.datetime(2025, 2, 2)


def rows(df):
    return {tuple(r) for r in df.collect()}


def payloads(spark, *files):
    """Batch files from (full_refresh, payload) pairs, numbered from 1."""
    return spark.createDataFrame(
        [(number, f"{number}.json", STAMP, full, text if isinstance(text, str) else json.dumps(text))
         for number, (full, text) in enumerate(files, 1)], BATCH_PAYLOADS)


def invoice(invoice_id, customer_id, number="N", tax=0, total=1):
    return {"idFacturaOrigen": invoice_id, "numeroFactura": number, "idClienteOrigen": customer_id,
            "fechaEmision": "2023-04-03", "subtotal": total - tax, "iva": tax, "total": total}


def line(line_id, invoice_id, product_id, quantity=1, price=1):
    return {"idDetalleOrigen": line_id, "idFacturaOrigen": invoice_id, "idProductoOrigen": product_id,
            "cantidad": quantity, "precioUnitario": price, "totalLinea": quantity * price}


def no_masters(spark):
    return [spark.createDataFrame([], schema) for schema in (MASTER_CUSTOMERS, MASTER_PRODUCTS)]


def repaired(raw):
    """The garden shop without its negative tax and its line without quantity."""
    fixed = F.col("invoice_id") == 71
    money = {"tax": "1.50", "total": "11.50"}
    return replace(
        raw,
        invoices=raw.invoices.withColumns({
            name: F.when(fixed, F.lit(Decimal(value))).otherwise(F.col(name)).cast("decimal(18,2)")
            for name, value in money.items()}),
        lines=raw.lines.withColumn("quantity", F.greatest("quantity", F.lit(1))))


def test_ingest_gates(spark):
    files = payloads(
        spark,
        (False, {"clientes": [{"idClienteOrigen": 1}, {"idClienteOrigen": "1"}],
                 "productos": [{"idProductoOrigen": 3}],
                 "facturas": [invoice(7, 1, None, total=-1)],
                 "detalles": [line(9, 7, 6, quantity=0), line(10, 404, 505)]}),
        (True, {"clientes": [{"idClienteOrigen": 1}], "facturas": [invoice(8, 11)]}),
        (False, '{"clientes": ['))
    recs = ingest.split_batches(files)
    counts = {(r["batch_id"], r["check"]): (r["violations"], r["passed"])
              for r in ingest.ingest_constraint_check(recs).collect()}
    assert counts == {
        (1, "repeated_key"): (2, False), (1, "required_null"): (1, False),
        (1, "negative_amount"): (1, False), (1, "quantity_not_positive"): (1, False),
        **{(2, check): (0, True) for check in ingest.CONSTRAINT_CHECKS}}
    assert rows(ingest.ingest_volume_gate(recs, min_customers=1)) == {
        (1, False, 2, 1, True), (2, True, 1, 0, False)}
    # Product 6 is stored.  Customer 11 is too, but a full refresh replaces it.
    assert rows(ingest.ingest_fk_gate(recs, entity_tables(garden_shop(spark)))) == {
        (1, 0, 1, 1, False), (2, 1, 0, 0, False)}


def test_duplicate_scores_and_indicators(spark):
    raw = _customers(spark, [
        (1, "1712345678", "Ana", "Ruiz", "ana@x.test", "0991234567"),
        (2, "171234567-8", "ANA", "RUIS"),
        (3, None, "Ana", "Ruiz", "ANA@x.test", "0991-234-567"),
        (4, None, "Otto", "Brand", None, "0991234567")])
    scored = profile.score_duplicate_pairs(profile.duplicate_candidate_pairs(raw))
    assert rows(scored.select("customer_id_a", "customer_id_b", "similarity", "score", "class")) == {
        (1, 2, 4, 120, profile.CLASS_EXACT), (1, 3, 4, 110, profile.CLASS_PROBABLE),
        (1, 4, 0, 40, profile.CLASS_MANUAL), (3, 4, 0, 40, profile.CLASS_MANUAL)}
    errors = spark.range(3)
    found = profile.quality_indicators(raw, profile.flagged_customers(raw), errors).first()
    assert tuple(found) == (4, 4, 2, 4, 3)


def test_pre_load_gates_notice_losses(spark):
    raw = garden_shop(spark)
    fewer = raw.invoices.where("invoice_id != 72")

    def results(df):
        return {r["check"]: (int(r["expected"]), int(r["actual"]), r["passed"]) for r in df.collect()}

    assert results(checks.row_conservation_gate(
        raw.customers, raw.invoices, raw.lines, fewer, raw.lines, min_customers=3)) == {
        "min_customers": (3, 3, True), "invoices_kept": (3, 2, False), "lines_kept": (3, 3, True)}
    cent, two_cents = (raw.invoices.withColumn(
        "total", F.col("total") + F.when(F.col("invoice_id") == 70, Decimal(gap)).otherwise(0))
        for gap in ("0.01", "0.02"))
    assert checks.amount_conservation_gate(raw.invoices, cent).first()["passed"]
    assert not checks.amount_conservation_gate(raw.invoices, two_cents).first()["passed"]
    masters = [spark.createDataFrame([(i,) for i in ids], "survivor_id long") for ids in ([11, 14], [5, 6])]
    assert results(checks.orphan_gate(fewer, raw.lines, *masters)) == {
        "invoices_without_customer": (0, 1, False), "lines_without_invoice": (0, 1, False),
        "lines_without_product": (0, 1, False)}


def test_load_results_of_the_garden_shop(spark):
    result = transform_dataset(garden_shop(spark), as_of=dt.date(2024, 1, 1))
    plan = plan_load(result, StoredTarget(*no_masters(spark)), materialize=True)
    assert rows(plan.statistics) == {
        ("customers", 2, 2, 0, 0), ("products", 2, 2, 0, 0), ("invoices", 3, 2, 0, 1),
        ("lines", 3, 2, 0, 1), ("lineage", 3, 0, 3, 0), ("issues", 5, 0, 5, 0)}
    assert rows(plan.load_error_gate()) == {("load_errors", 2, False)}
    money = {r["check"]: (r["expected"], r["actual"]) for r in plan.reconciliation.collect() if not r["passed"]}
    assert money == {"invoices": (3, 2), "lines": (3, 2),
                     "invoiced_total": (Decimal("71.29"), Decimal("62.79"))}
    assert rows(resolve_foreign_keys(result.invoices, plan.customer_keys)) == {
        (70, 11, 1, True), (71, 19, 2, True), (72, 11, 1, True)}
    merged = plan.consolidations.first()
    assert (merged.survivor_id, merged.member_ids, merged.member_count) == (11, [11, 14], 2)
    assert json.loads(merged.master_json)["email"] == "greta@garden.example"
    summary = reports.target_summary(plan.customers, plan.products, plan.loaded_invoices, plan.loaded_lines,
                                     plan.lineage, plan.consolidations, plan.issues)
    assert tuple(summary.first()) == (2, 2, 2, 2, Decimal("62.79"), 3, 1, 5)


def test_products_update_insert_and_keep(spark):
    customers, _ = no_masters(spark)
    products = spark.createDataFrame(
        [(40, 5, "RAKE-7", "Old name", "Old", Decimal("1.00"), "INACTIVO", [5], STAMP, STAMP),
         (41, 99, "HOSE-2", "Hose", None, None, "ACTIVO", [99], STAMP, STAMP)], MASTER_PRODUCTS)
    plan = plan_load(transform_dataset(garden_shop(spark)), StoredTarget(customers, products))
    assert rows(plan.products.select("product_sk", "source_product_id", "name", "price", "action")) == {
        (40, 5, "Rake", Decimal("18.20"), "updated"), (41, 99, "Hose", None, "kept"),
        (42, 8, "Seeds", Decimal("0.00"), "inserted")}


@pytest.mark.parametrize("stray, failed", [
    (None, set()), ("customer_id", {"invoices_without_customer"}), ("product_id", {"lines_without_product"})])
def test_migration_passes_unless_rows_lack_parents(spark, tmp_path, stray, failed):
    raw = repaired(garden_shop(spark))
    if stray == "customer_id":
        raw = replace(raw, invoices=raw.invoices.withColumn(stray, F.lit(999).cast("long")))
    if stray == "product_id":
        raw = replace(raw, lines=raw.lines.withColumn(stray, F.lit(999).cast("long")))
    store = SnapshotStore(spark, str(tmp_path))
    found = migrate(store, raw, *no_masters(spark), min_customers=3)
    assert {r["check"] for r in found.collect() if not r["passed"]} == failed
    assert succeeded(found) == (not failed) and store.version() == (0 if failed else 1)


def test_stopped_migration_resumes_unless_its_source_changed(spark, tmp_path):
    raw = repaired(garden_shop(spark))
    masters = no_masters(spark)
    whole = run_migration(SnapshotStore(spark, f"{tmp_path}/whole"), raw, *masters, min_customers=3)
    # Too few customers stop this run between transform and load.
    store = SnapshotStore(spark, f"{tmp_path}/stopped")
    stopped = run_migration(store, raw, *masters, min_customers=99)
    assert stopped.load is None and store.version() == 0 and not stopped.transform.reused
    resumed = run_migration(store, raw, *masters, min_customers=3)
    assert resumed.transform.reused and set(resumed.checks) == set(whole.checks)
    assert rows(resumed.load.lines) == rows(whole.load.lines)
    changed = replace(raw, customers=raw.customers.withColumn("city", F.lit("Elsewhere")))
    today, earlier = dt.date(2025, 3, 4), dt.date(2020, 1, 1)
    prints = [source_fingerprint(*source) for source in [(raw, today), (changed, today), (raw, earlier)]]
    assert len(set(prints)) == 3 and source_fingerprint(raw, today) == prints[0]


def test_live_migration_loads_what_a_batch_repairs(spark, tmp_path):
    raw = garden_shop(spark)
    for entity, df in entity_tables(raw).items():
        df.write.parquet(f"{tmp_path}/{RAW_NAMES[entity]}.parquet")
    for name, df in zip(["master_customers", "master_products"], no_masters(spark)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    payloads(spark, (False, {
        "productos": [{"idProductoOrigen": 8, "codigo": "SEED-1", "precio": 5}],
        "facturas": [invoice(71, 19, "G/71", tax=1.5, total=11.5)],
        "detalles": [line(710, 71, 8, quantity=2, price=5)]})).write.parquet(f"{tmp_path}/batch_payloads.parquet")
    found = sales.live_batch_migration(spark, str(tmp_path), min_customers=3, workspace=f"{tmp_path}/store")
    assert succeeded(found)
    target = SnapshotStore(spark, f"{tmp_path}/store")
    assert rows(target.read("lines").select("line_id", "quantity")) == {(700, 2), (710, 2), (720, 1)}
