"""Batch ingest against a brute-force, file-by-file model.

The brute-force model below applies the JSON files one at a time with plain Python
dictionaries, exactly as the rules describe; the Spark jobs decide all
files at once and must agree on every outcome and on the merged tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb
import pytest

from conftest import data_dir
from ledgerclean.operators import ingest
from ledgerclean.plans import sales

ARRAYS = {"clientes": ("customer", "idClienteOrigen"),
          "productos": ("product", "idProductoOrigen"),
          "facturas": ("invoice", "idFacturaOrigen"),
          "detalles": ("line", "idDetalleOrigen")}
TABLES = {"customer": ("raw_customers", "customer_id"),
          "product": ("raw_products", "product_id"),
          "invoice": ("raw_invoices", "invoice_id"),
          "line": ("raw_invoice_lines", "line_id")}
CUSTOMER_KEYS = ["documento", "nombre", "apellido", "correo", "telefono", "direccion",
                 "ciudad", "fechaNacimiento", "fechaRegistro", "estado"]
CUSTOMER_COLS = ["document", "first_name", "last_name", "email", "phone", "address",
                 "city", "birth_date", "signup_date", "status"]


def _no_constant(token):
    raise ValueError(token)


def parse(payload):
    if payload is None:
        return None
    try:
        return json.loads(payload, parse_constant=_no_constant, parse_float=Decimal)
    except ValueError:
        return None


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        n = int(v)
        return n if -2**63 <= n < 2**63 else None
    return None


def as_money(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(v) if isinstance(v, (int, Decimal)) else Decimal(str(v).strip())
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def records(doc, array):
    if not isinstance(doc, dict) or not isinstance(doc.get(array), list):
        return []
    return [r if isinstance(r, dict) else {} for r in doc[array]]


def check_batch(doc, full_refresh, state, min_customers):
    """First failing check of one file against the current ``state``."""
    recs = {a: records(doc, a) for a in ARRAYS}
    ids = {}
    for array, (entity, key) in ARRAYS.items():
        ids[entity] = [as_int(r.get(key)) for r in recs[array]]
    required = {"facturas": ["numeroFactura", "idClienteOrigen", "subtotal", "iva", "total"],
                "detalles": ["idFacturaOrigen", "idProductoOrigen", "cantidad",
                             "precioUnitario", "totalLinea"]}
    for array, (entity, key) in ARRAYS.items():
        seen = [i for i in ids[entity] if i is not None]
        if any(i is None for i in ids[entity]) or len(seen) != len(set(seen)):
            return "constraint"
        for r in recs[array]:
            for k in required.get(array, []):
                conv = as_int if k in ("idClienteOrigen", "idFacturaOrigen",
                                       "idProductoOrigen", "cantidad") else (
                    as_money if k in ("subtotal", "iva", "total", "precioUnitario",
                                      "totalLinea") else (lambda x: x))
                if r.get(k) is None or conv(r.get(k)) is None:
                    return "constraint"
    if full_refresh and len(recs["clientes"]) < min_customers:
        return "too_few_customers"
    if len(recs["productos"]) < 1:
        return "no_products"
    checks = [("orphan_customer", "facturas", "idClienteOrigen", "customer"),
              ("orphan_invoice", "detalles", "idFacturaOrigen", "invoice"),
              ("orphan_product", "detalles", "idProductoOrigen", "product")]
    for code, array, key, parent in checks:
        inside = set(ids[parent])
        for r in recs[array]:
            ref = as_int(r.get(key))
            if ref in inside:
                continue
            if full_refresh or ref not in state[parent]:
                return code
    money = {"productos": ["precio"], "facturas": ["subtotal", "iva", "total"],
             "detalles": ["precioUnitario", "descuento", "totalLinea"]}
    for array, keys in money.items():
        for r in recs[array]:
            for k in keys:
                m = as_money(r.get(k))
                if m is not None and m < 0:
                    return "bad_amount"
    for r in recs["detalles"]:
        q = as_int(r.get("cantidad"))
        if q is not None and q <= 0:
            return "bad_amount"
    return None


def brute_force_apply(folder, min_customers=1000, order=("batch_id",), only_full_refresh=False):
    con = duckdb.connect()
    state, touched = {}, set()
    for entity, (table, key) in TABLES.items():
        rows = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')").fetchall()
        cols = [d[0] for d in con.description]
        state[entity] = {r[cols.index(key)]: dict(zip(cols, r)) for r in rows}
    batches = con.execute(
        f"SELECT batch_id, received_at, full_refresh, payload FROM "
        f"read_parquet('{folder}/batch_payloads.parquet') "
        f"ORDER BY {', '.join(order)}").fetchall()
    outcomes = {}
    for batch_id, _, full_refresh, payload in batches:
        if only_full_refresh and not full_refresh:
            continue
        doc = parse(payload)
        if not isinstance(doc, (dict, list)):
            outcomes[batch_id] = ("invalid", None)
            continue
        code = check_batch(doc, bool(full_refresh), state, min_customers)
        if code:
            outcomes[batch_id] = ("failed", code)
            continue
        outcomes[batch_id] = ("loaded", None)
        if full_refresh:
            state = {e: {} for e in state}
            touched = set()
        for r in records(doc, "clientes"):
            cid = as_int(r.get("idClienteOrigen"))
            state["customer"][cid] = {c: r.get(k) for c, k in zip(CUSTOMER_COLS, CUSTOMER_KEYS)}
            touched.add(cid)
        for array, (entity, key) in ARRAYS.items():
            if entity != "customer":
                for r in records(doc, array):
                    state[entity][as_int(r.get(key))] = r
    customers = {cid: tuple(row.get(c) for c in CUSTOMER_COLS) + (cid in touched,)
                 for cid, row in state["customer"].items()}
    return outcomes, customers, {e: set(v) for e, v in state.items()}


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_json_validity_matches_strict_parser(spark, folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT batch_id, payload FROM "
                       f"read_parquet('{folder}/batch_payloads.parquet')").fetchall()
    expected = {b: isinstance(parse(p), (dict, list)) for b, p in rows}
    got = {r.batch_id: r.is_valid for r in sales.json_validity_check(spark, folder).collect()}
    assert got == expected


def test_batch_outcomes_match_file_by_file_model(spark, folder):
    expected, _, _ = brute_force_apply(folder)
    got = {r.batch_id: (r.state, r.error_code)
           for r in sales.apply_source_batches(spark, folder).collect()}
    assert got == expected


def test_merged_customers_match_model(spark, folder):
    _, expected, _ = brute_force_apply(folder)
    got = {r.customer_id: tuple(r)[1:] for r in sales.raw_incremental_merge(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("min_customers", [1, 1000])
def test_customer_versions_match_files(spark, folder, min_customers):
    outcomes, current, _ = brute_force_apply(folder, min_customers)
    con = duckdb.connect()
    files = con.execute(f"SELECT batch_id, full_refresh, payload FROM "
                        f"read_parquet('{folder}/batch_payloads.parquet') ORDER BY batch_id").fetchall()
    stored = con.execute(f"SELECT customer_id, {', '.join(CUSTOMER_COLS)} FROM "
                         f"read_parquet('{folder}/raw_customers.parquet')").fetchall()
    versions = {row[0]: [[None, *row[1:], None]] for row in stored}
    for batch_id, full_refresh, payload in files:
        if outcomes[batch_id][0] != "loaded":
            continue
        sent = {as_int(r.get("idClienteOrigen")): [r.get(k) for k in CUSTOMER_KEYS]
                for r in records(parse(payload), "clientes")}
        for customer_id in (versions if full_refresh else sent):
            if customer_id in versions and versions[customer_id][-1][-1] is None:
                versions[customer_id][-1][-1] = batch_id
        for customer_id, values in sent.items():
            versions.setdefault(customer_id, []).append([batch_id, *values, None])
    expected = {(customer_id, number, *version) for customer_id, history in versions.items()
                for number, version in enumerate(history, 1)}
    got = [tuple(r) for r in sales.customer_versions(spark, folder, min_customers).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert {row[0]: row[3:-1] for row in got if row[-1] is None} == {
        customer_id: row[:-1] for customer_id, row in current.items()}


def test_full_refresh_only_matches_model(spark, folder):
    _, expected, _ = brute_force_apply(folder, only_full_refresh=True)
    got = {r.customer_id: tuple(r)[1:] for r in sales.raw_full_refresh(spark, folder).collect()}
    assert got == {k: v[:-1] for k, v in expected.items()}


def test_stream_applies_in_arrival_order(spark, folder):
    expected, _, _ = brute_force_apply(folder, order=("received_at", "batch_id"))
    got = {r.batch_id: (r.state, r.error_code)
           for r in sales.stream_batch_ingest(spark, folder).collect()}
    assert got == expected


def test_low_minimum_lets_full_refresh_load(spark, folder):
    expected, customers, _ = brute_force_apply(folder, min_customers=1)
    recs = ingest.split_batches(sales._payloads(spark, folder))
    tables = sales.entity_tables(sales.raw_tables(spark, folder))
    decided = ingest.decide_batches(recs, tables, min_customers=1)
    got = {r.batch_id: (r.state, r.error_code) for r in decided.outcomes.collect()}
    assert got == expected
    merged = ingest.merge_batches(decided, tables)["customer"]
    got_c = {r.customer_id: tuple(r[c] for c in CUSTOMER_COLS) + (r.touched,)
             for r in merged.collect()}
    assert got_c == customers


RECORD_LAYOUT = {
    "ingest_customer_records": ("clientes", [("idClienteOrigen", as_int)]
                                + [(k, None) for k in CUSTOMER_KEYS]),
    "ingest_product_records": ("productos", [("idProductoOrigen", as_int), ("codigo", None),
                                             ("nombre", None), ("categoria", None),
                                             ("precio", as_money), ("estado", None)]),
    "ingest_invoice_records": ("facturas", [("idFacturaOrigen", as_int),
                                            ("numeroFactura", None),
                                            ("idClienteOrigen", as_int),
                                            ("fechaEmision", None), ("estado", None),
                                            ("subtotal", as_money), ("iva", as_money),
                                            ("total", as_money)]),
    "ingest_line_records": ("detalles", [("idDetalleOrigen", as_int),
                                         ("idFacturaOrigen", as_int),
                                         ("idProductoOrigen", as_int), ("cantidad", as_int),
                                         ("precioUnitario", as_money),
                                         ("descuento", lambda v: Decimal("0.00") if v is None
                                          else as_money(v)),
                                         ("totalLinea", as_money)]),
}


@pytest.mark.parametrize("query", sorted(RECORD_LAYOUT))
def test_records_match_model(spark, folder, query):
    array, layout = RECORD_LAYOUT[query]
    con = duckdb.connect()
    rows = con.execute(f"SELECT batch_id, payload FROM "
                       f"read_parquet('{folder}/batch_payloads.parquet')").fetchall()
    expected = {}
    for batch_id, payload in rows:
        doc = parse(payload)
        for index, rec in enumerate(records(doc, array)):
            expected[(batch_id, index)] = tuple(
                (conv(rec.get(k)) if conv else rec.get(k)) for k, conv in layout)
    got = {(r[0], r[1]): tuple(r[2:]) for r in getattr(sales, query)(spark, folder).collect()}
    assert got == expected


def test_restart_applies_no_file_twice(spark, folder):
    import tempfile

    from ledgerclean.sources.store import SnapshotStore
    workspace = tempfile.mkdtemp(prefix="ledgerclean-restart-")
    first = sorted(tuple(r) for r in
                   sales.apply_source_batches(spark, folder, workspace=workspace).collect())
    again = sorted(tuple(r) for r in
                   sales.apply_source_batches(spark, folder, workspace=workspace).collect())
    assert first == again
    store = SnapshotStore(spark, workspace)
    assert store.read_log("batch_outcomes").count() == len(first)
    runs = store.read_log("ingest_run_log").count()
    assert runs == sum(1 for r in first if r[1] == "loaded")


def _payload(customers=(), products=(), invoices=(), lines=()):
    return json.dumps({
        "clientes": [{"idClienteOrigen": c, "documento": f"D{c}", "nombre": "N"} for c in customers],
        "productos": [{"idProductoOrigen": p, "codigo": f"P{p}", "precio": 1} for p in products],
        "facturas": [{"idFacturaOrigen": i, "numeroFactura": f"F{i}", "idClienteOrigen": c,
                      "subtotal": 1, "iva": 0, "total": amount}
                     for i, c, amount in invoices],
        "detalles": [{"idDetalleOrigen": d, "idFacturaOrigen": i, "idProductoOrigen": p,
                      "cantidad": 1, "precioUnitario": 1, "totalLinea": 1}
                     for d, i, p in lines],
    })


def _write_batches(folder, files):
    """Put the small raw tables and a batch table of made-up ``files`` into ``folder``."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    tiny = data_dir("sf0.001")
    con = duckdb.connect()
    for name in ["raw_customers", "raw_products", "raw_invoices", "raw_invoice_lines"]:
        con.execute(f"COPY (SELECT * FROM read_parquet('{tiny}/{name}.parquet')) "
                    f"TO '{folder}/{name}.parquet' (FORMAT parquet)")
    pq.write_table(pa.table({
        "batch_id": [b for b, _, _ in files], "file_name": [f"f{b}.json" for b, _, _ in files],
        "received_at": [dt.datetime(2026, 1, 1) + dt.timedelta(hours=b) for b, _, _ in files],
        "full_refresh": [fr for _, fr, _ in files], "payload": [p for _, _, p in files]}),
        f"{folder}/batch_payloads.parquet")


@pytest.mark.parametrize("first_loads", [True, False])
def test_a_chain_of_files_stands_or_falls_with_its_first(spark, tmp_path, first_loads):
    """Each made-up file needs a customer that only the file before it brings."""
    known = 9000 if first_loads else 8999
    files = [(1, False, _payload(customers=[9000, 9001], products=[1], invoices=[(8001, known, 1)]))]
    files += [(b, False, _payload(customers=[9000 + b], products=[1], invoices=[(8000 + b, 8999 + b, 1)]))
              for b in range(2, 13)]
    _write_batches(tmp_path, files)
    expected, _, _ = brute_force_apply(str(tmp_path), min_customers=1)
    assert {state for state, _ in expected.values()} == {"loaded" if first_loads else "failed"}
    recs = ingest.split_batches(sales._payloads(spark, str(tmp_path)))
    decided = ingest.decide_batches(recs, sales.entity_tables(sales.raw_tables(spark, str(tmp_path))), 1)
    assert {r.batch_id: (r.state, r.error_code) for r in decided.outcomes.collect()} == expected


def test_dependent_files_settle_like_the_model(spark, tmp_path):
    """Made-up files whose references chain across files, with a failed
    provider, a full refresh in the middle and one hot customer id."""
    files = [
        (1, False, _payload(customers=[9001], products=[1])),
        (2, False, _payload(products=[1], invoices=[(8001, 9001, 1)])),       # uses file 1
        (3, False, _payload(customers=[9002], products=[1],
                            invoices=[(8002, 9002, -5)])),                   # bad amount
        (4, False, _payload(products=[1], invoices=[(8003, 9002, 1)])),       # 3 failed
        (5, False, _payload(customers=[9003], products=[7001])),
        (6, False, _payload(products=[1], invoices=[(8004, 9003, 1)],
                            lines=[(7001, 8004, 7001)])),                    # uses 5
        (7, False, _payload(products=[1], lines=[(7002, 8004, 7001)])),       # uses 6 and 5
        (8, True, _payload(customers=[9100 + i for i in range(3)], products=[7100])),
        (9, False, _payload(products=[7100], invoices=[(8005, 9001, 1)])),    # wiped by 8
        (10, False, _payload(products=[7100], invoices=[(8006, 9100, 1)])),   # from 8
    ]
    files += [(11 + k, False, _payload(products=[7100], invoices=[(8100 + k, 9101, 1)]))
              for k in range(20)]                                             # hot id 9101
    _write_batches(tmp_path, files)
    folder = str(tmp_path)
    expected, customers, _ = brute_force_apply(folder, min_customers=1)
    assert expected[2] == ("loaded", None) and expected[4] == ("failed", "orphan_customer")
    assert expected[7] == ("loaded", None) and expected[9] == ("failed", "orphan_customer")
    recs = ingest.split_batches(sales._payloads(spark, folder))
    tables = sales.entity_tables(sales.raw_tables(spark, folder))
    decided = ingest.decide_batches(recs, tables, min_customers=1)
    got = {r.batch_id: (r.state, r.error_code) for r in decided.outcomes.collect()}
    assert got == expected
    merged = ingest.merge_batches(decided, tables)["customer"]
    got_c = {r.customer_id: tuple(r[c] for c in CUSTOMER_COLS) + (r.touched,)
             for r in merged.collect()}
    assert got_c == customers


def test_long_numbers_and_deep_values_keep_their_records(spark):
    """Made-up files whose unknown keys hold extreme values."""
    record = '"clientes": [{"idClienteOrigen": 5, "nombre": "Eva"}, {"idClienteOrigen": "5\\n"}]'
    payloads = [f'{{"n": {"7" * 5_000}, {record}}}', f'{{"d": {"[" * 1_500}{"]" * 1_500}, {record}}}']
    files = spark.createDataFrame(list(enumerate(payloads)), "batch_id long, payload string")
    found = ingest.customer_records(ingest.batch_facts(files)).collect()
    assert {(r.batch_id, r.record_index, r.customer_id) for r in found} == {
        (0, 0, 5), (0, 1, None), (1, 0, 5), (1, 1, None)}


def test_streaming_reads_files_and_folders_alike(spark, tmp_path):
    tiny = data_dir("sf0.001")
    for name in ["raw_customers", "raw_products", "raw_invoices", "raw_invoice_lines", "batch_payloads"]:
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    one_file, folder = ({tuple(r) for r in sales.stream_batch_ingest(spark, path, min_customers=1).collect()}
                        for path in (tiny, str(tmp_path)))
    assert one_file == folder and len(folder) > 0
