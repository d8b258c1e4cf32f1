"""Loading: decisions against a row-by-row brute force, keys, reruns."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from conftest import data_dir
from ledgerclean.plans import sales
from ledgerclean.sources.store import SnapshotStore

CUSTOMER_LIMITS = {"document": 50, "phone": 50, "first_name": 200, "last_name": 200,
                   "email": 200, "address": 300, "city": 100}
PRODUCT_LIMITS = {"code": 50, "name": 200, "category": 100}


def _too_long(row, limits):
    return any(row[c] is not None and len(row[c]) > n for c, n in limits.items())


def _taken(rows, stored, column, stored_id, eligible):
    holders = {}
    for s in stored:
        if s[column] is not None:
            holders.setdefault(s[column], set()).add(s[stored_id])
    first = {}
    for r in rows:
        if eligible(r) and r[column] is not None:
            first[r[column]] = min(first.get(r[column], r["survivor_id"]), r["survivor_id"])
    out = {}
    for r in rows:
        v = r[column]
        by_store = v is not None and bool(holders.get(v, set()) - {r["survivor_id"]})
        by_run = v is not None and v in first and first[v] < r["survivor_id"]
        out[r["survivor_id"]] = by_store or by_run
    return out


def brute_force_decisions(golden_c, golden_p, masters_c, masters_p):
    reasons = {}
    early = {}
    for r in golden_c:
        if _too_long(r, CUSTOMER_LIMITS):
            early[r["survivor_id"]] = "too_long"
        elif r["status"] not in ("ACTIVO", "INACTIVO"):
            early[r["survivor_id"]] = "bad_status"
    doc = _taken(golden_c, masters_c, "document", "source_customer_id",
                 lambda r: r["survivor_id"] not in early)
    email = _taken(golden_c, masters_c, "email", "source_customer_id",
                   lambda r: r["survivor_id"] not in early and not doc[r["survivor_id"]])
    for r in golden_c:
        sid = r["survivor_id"]
        reasons[("customer", sid)] = (early.get(sid) or ("document_taken" if doc[sid] else None)
                                      or ("email_taken" if email[sid] else None))
    early = {}
    for r in golden_p:
        sid = r["survivor_id"]
        if r["code"] is None:
            early[sid] = "missing_code"
        elif _too_long(r, PRODUCT_LIMITS):
            early[sid] = "too_long"
        elif r["price"] is not None and (r["price"] < 0 or r["price"] >= Decimal(10) ** 10):
            early[sid] = "bad_price"
        elif r["status"] not in ("ACTIVO", "INACTIVO"):
            early[sid] = "bad_status"
    code = _taken(golden_p, masters_p, "code", "source_product_id",
                  lambda r: r["survivor_id"] not in early)
    for r in golden_p:
        sid = r["survivor_id"]
        reasons[("product", sid)] = early.get(sid) or ("code_taken" if code[sid] else None)
    return reasons


def brute_force_children(invoices, lines, accepted_customers, accepted_products):
    inv_reason = {}
    for r in invoices:
        amounts = [r["subtotal"], r["tax"], r["total"]]
        if r["customer_id"] not in accepted_customers:
            inv_reason[r["invoice_id"]] = "parent_rejected"
        elif r["invoice_number"] is None:
            inv_reason[r["invoice_id"]] = "missing_number"
        elif len(r["invoice_number"]) > 50:
            inv_reason[r["invoice_id"]] = "too_long"
        elif any(a is None or a < 0 or a >= Decimal(10) ** 12 for a in amounts):
            inv_reason[r["invoice_id"]] = "bad_amount"
        else:
            inv_reason[r["invoice_id"]] = None
    first = {}
    for r in invoices:
        if inv_reason[r["invoice_id"]] is None:
            n = r["invoice_number"]
            first[n] = min(first.get(n, r["invoice_id"]), r["invoice_id"])
    for r in invoices:
        if inv_reason[r["invoice_id"]] is None and first[r["invoice_number"]] < r["invoice_id"]:
            inv_reason[r["invoice_id"]] = "number_taken"
    accepted_invoices = {i for i, why in inv_reason.items() if why is None}
    line_reason = {}
    for r in lines:
        if r["invoice_id"] not in accepted_invoices or r["product_id"] not in accepted_products:
            why = "parent_rejected"
        elif (r["quantity"] is None or r["quantity"] <= 0
              or any(r[c] is None or r[c] < 0 for c in ("unit_price", "discount", "line_total"))
              or any(r[c] >= Decimal(10) ** 10 for c in ("unit_price", "discount"))
              or r["line_total"] >= Decimal(10) ** 12):
            why = "bad_amount"
        else:
            why = None
        line_reason[r["line_id"]] = why
    return inv_reason, line_reason


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def plan(spark, folder):
    return sales._plan(spark, folder)


def test_constraints_match_brute_force(spark, folder, plan):
    golden_c = _rows(sales.golden_customers(spark, folder))
    golden_p = _rows(sales.golden_products(spark, folder))
    masters = sales._masters(spark, folder)
    expected = brute_force_decisions(golden_c, golden_p, _rows(masters.customers),
                                   _rows(masters.products))
    got = {(r.entity, r.survivor_id): r.reason for r in plan.constraints().collect()}
    assert got == expected


def test_children_cascade_like_brute_force(spark, folder, plan):
    accepted = {(r.entity, r.survivor_id) for r in plan.constraints().collect() if r.accepted}
    acc_c = {sid for e, sid in accepted if e == "customer"}
    acc_p = {sid for e, sid in accepted if e == "product"}
    invoices = _rows(sales.remap_invoice_customers(spark, folder))
    lines = _rows(sales.remap_line_products(spark, folder))
    inv_reason, line_reason = brute_force_children(invoices, lines, acc_c, acc_p)
    assert {r.invoice_id for r in plan.invoices.collect()} == \
        {i for i, why in inv_reason.items() if why is None}
    assert {r.line_id for r in plan.lines.collect()} == \
        {i for i, why in line_reason.items() if why is None}
    quarantined = {(r.table_name, r.source_id): r.reason for r in plan.rejects.collect()}
    for i, why in inv_reason.items():
        if why:
            assert quarantined[("invoices", i)] == why
    for i, why in line_reason.items():
        if why:
            assert quarantined[("lines", i)] == why


def test_surrogate_keys_keep_stored_and_mint_unique(spark, folder, plan):
    masters = _rows(sales._masters(spark, folder).customers)
    stored = {m["source_customer_id"]: m["customer_sk"] for m in masters}
    keys = _rows(plan.customer_keys)
    for k in keys:
        if k["survivor_id"] in stored:
            assert not k["is_new"] and k["customer_sk"] == stored[k["survivor_id"]]
        else:
            assert k["is_new"]
    new = [k["customer_sk"] for k in keys if k["is_new"]]
    assert len(set(new)) == len(new)
    assert not set(new) & set(stored.values())
    again = {k["survivor_id"]: k["customer_sk"] for k in _rows(sales._plan(spark, folder).customer_keys)}
    assert again == {k["survivor_id"]: k["customer_sk"] for k in keys}


def test_upsert_keeps_every_stored_master(spark, folder, plan):
    masters = _rows(sales._masters(spark, folder).customers)
    target = {r["source_customer_id"]: r for r in _rows(plan.customers)}
    accepted = {r.survivor_id for r in plan.constraints().collect()
                if r.entity == "customer" and r.accepted}
    assert set(target) == accepted | {m["source_customer_id"] for m in masters}
    for m in masters:
        row = target[m["source_customer_id"]]
        if m["source_customer_id"] in accepted:
            assert row["action"] == "updated" and row["customer_sk"] == m["customer_sk"]
        else:
            assert row["action"] == "kept" and row["document"] == m["document"]
    assert all(r["action"] == "inserted" for sid, r in target.items()
               if sid in accepted and sid not in {m["source_customer_id"] for m in masters})


def test_reruns_insert_nothing(spark):
    folder = data_dir("sf0.01")
    workspace = tempfile.mkdtemp(prefix="ledgerclean-load-")
    first, second = ({r.table_name: r.row_count
                      for r in sales.load_dataset(spark, folder, workspace=workspace).collect()}
                     for _ in range(2))
    assert first == second
    store = SnapshotStore(spark, workspace)
    assert store.version() == 2
    stats = store.read_log("load_statistics")
    assert stats.where("run_id = 2 and inserted > 0").count() == 0
    assert stats.where("duration_ms is null or logged_at is null").count() == 0
    assert store.read_log("rejects").groupBy("run_id").count().count() == 2
    assert {"customer_sk", "product_sk"} <= set(store.read("lines").columns)


def test_jobs_write_what_they_return(spark):
    folder = data_dir("sf0.001")
    jobs = {"upsert_customers": "customers", "upsert_products": "products",
            "upsert_invoices": "invoices", "upsert_lines": "lines",
            "customer_lineage": "customer_lineage", "consolidation_audit": "consolidations",
            "upsert_quality_issues": "issues", "raw_incremental_merge": "raw_customers",
            "raw_full_refresh": "raw_customers", "quarantine_rejects": "rejects",
            "ingest_run_log": "ingest_run_log", "ingest_error_log": "ingest_error_log"}
    for job, table in jobs.items():
        workspace = tempfile.mkdtemp(prefix="ledgerclean-job-")
        rows = getattr(sales, job)(spark, folder, workspace=workspace).count()
        store = SnapshotStore(spark, workspace)
        found = store.read(table)
        found = store.read_log(table) if found is None else found
        assert found.count() == rows, job


def test_saved_results_load_without_the_raw_tables(spark, tmp_path):
    import shutil
    folder = data_dir("sf0.001")
    first = {tuple(r) for r in sales.reload_saved_result(spark, folder, workspace=f"{tmp_path}/run").collect()}
    for name in ["master_customers", "master_products"]:
        shutil.copy(f"{folder}/{name}.parquet", tmp_path)
    again = sales.reload_saved_result(spark, str(tmp_path), workspace=f"{tmp_path}/run")
    assert {tuple(r) for r in again.collect()} == first
