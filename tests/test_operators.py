"""Operators on small tables built here: clusters, ranks, golden records,
positions, and a ten-row end-to-end migration.

All names, documents, emails and phones below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerclean.operators import components, positions, resolve, rules, standardize
from ledgerclean.operators.positions import global_positions
from ledgerclean.plans.migrate import migrate
from ledgerclean.plans.transform import RawTables, transform_dataset
from ledgerclean.schemas import (
    MASTER_CUSTOMERS, MASTER_PRODUCTS, RAW_CUSTOMERS, RAW_INVOICES, RAW_LINES, RAW_PRODUCTS,
)
from ledgerclean.sources.store import SnapshotStore


def union_find(n_vertices, edges):
    parent = list(range(n_vertices))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n_vertices):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@settings(max_examples=6, deadline=None)
@given(st.integers(2, 40).flatmap(lambda n: st.tuples(
    st.just(n), st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1)),
                         max_size=60))))
def test_components_match_union_find(spark, graph):
    n, edges = graph
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edf = spark.createDataFrame(edges or [(0, 0)], "src long, dst long")
    got = {r.id: r.component for r in
           components.connected_components(vertices, edf).collect()}
    assert got == union_find(n, edges)


def test_long_chain_and_hub(spark):
    n = 400
    chain = [(i, i + 1) for i in range(0, 200)]          # one long path
    hub = [(300, j) for j in range(201, 400) if j != 300]  # one vertex shared by many
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edf = spark.createDataFrame(chain + hub, "src long, dst long")
    got = {r.id: r.component for r in components.connected_components(vertices, edf).collect()}
    assert got == union_find(n, chain + hub)


def test_rank_in_groups_matches_window(spark):
    rng = random.Random(7)
    ids = [rng.getrandbits(64) - (1 << 63) for _ in range(3000)]  # any distance apart
    rows = [(1 if at % 3 == 0 else rng.randint(2, 900), i, rng.randint(0, 10)) for at, i in enumerate(ids)]
    df = spark.createDataFrame(rows, "g long, id long, score int")
    got = positions.rank_in_groups(df, ["g"], "id", "r", tier_col="score", num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.desc("score"), "id")
    want = df.withColumn("r", F.row_number().over(w))
    assert sorted(map(tuple, got.select("g", "id", "r").collect())) == \
        sorted(map(tuple, want.select("g", "id", "r").collect()))
    spread = positions._in_order(df, ["g", F.desc("score"), "id"], 7).where("g = 1")
    assert spread.select("__pid").distinct().count() >= 2  # the hot group is in no single task


def test_crosswalk_changes_lead_from_old_to_new(spark):
    old = {("customer", 1): 1, ("customer", 2): 1, ("customer", 3): 3, ("product", 1): 1}
    new = {("customer", 1): 2, ("customer", 2): 2, ("customer", 4): 4, ("product", 1): 1}
    tables = [spark.createDataFrame([(*key, value) for key, value in side.items()],
                                    "entity string, source_id long, survivor_id long") for side in (old, new)]
    found = {tuple(row) for row in resolve.crosswalk_changes(*tables).collect()}
    assert found == {("customer", 1, 1, 2), ("customer", 2, 1, 2), ("customer", 3, 3, None),
                     ("customer", 4, None, 4)}


def test_global_positions_are_gapless(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(500)], "s int, id long")
    out = positions.global_positions(df, [F.desc("s"), F.asc("id")], "p", num_partitions=7)
    rows = sorted(out.collect(), key=lambda r: r.p)
    assert [r.p for r in rows] == list(range(1, 501))
    assert [(r.s, r.id) for r in rows] == sorted(((s, i) for s, i in
                                                  ((r.s, r.id) for r in rows)),
                                                 key=lambda t: (-t[0], t[1]))


def test_running_max_before(spark):
    rows = [(i, i if i % 7 == 0 else None) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, v long")
    out = {r.seq: r.m for r in positions.running_max_before(df, "seq", "v", "m",
                                                            bucket_width=8).collect()}
    best = None
    for seq, v in rows:
        assert out[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)


def _customers(spark, rows):
    full = [r + (None,) * (11 - len(r)) + (dt.datetime(2024, 1, 1), None) for r in rows]
    return spark.createDataFrame(full, RAW_CUSTOMERS)


def test_placeholder_phone_merges_everyone_holding_it(spark):
    rows = [(i, f"10000{i:05d}", None, None, f"p{i}@mail.test", "0988888888")
            for i in range(1, 60)]
    rows += [(100, "999", None, None, None, "0988-888-888")]
    clean = standardize.clean_customers(_customers(spark, rows))
    clusters = {r.customer_id: r.cluster_id for r in resolve.cluster_customers(clean).collect()}
    assert set(clusters.values()) == {1}


def test_survivorship_prefers_presence_not_validity(spark):
    rows = [(1, "1712345678", "ana", "ruiz", "ana@x.test", "093-12", None, "Quito"),
            (2, "1712345678", "ANA", "RUIZ", None, "0991234567", "Av 1", None,
             "1990-01-01", "2020-01-01", "inactivo")]
    clean = standardize.clean_customers(_customers(spark, rows))
    clusters = resolve.cluster_customers(clean)
    golden = resolve.golden_customers(clean, clusters).first()
    # Customer 2 fills nine fields (status included) and customer 1 seven.
    assert golden.survivor_id == 2 and golden.member_ids == [2, 1]
    assert golden.email == "ana@x.test" and golden.city == "Quito"
    assert golden.phone == "0991234567" and golden.status == "INACTIVO"


def garden_shop(spark):
    """Made-up tables of a garden shop: one customer and one tool entered
    twice, a negative tax, and a line without any quantity."""
    customers = _customers(spark, [
        (11, "0604-778-812", "Greta", "Holm", "greta@garden.example", "0977 001 122", "Mill Lane 4",
         "Ibarra", "1971-08-19", "2021-06-30", "si"),
        (14, None, "G.", "Holm", "GRETA@garden.example", "0977001122"),
        (19, "1802003004", "Otto", "Brand", "otto@garden.example", "0966554433", "Hill 9",
         "Tena", "1868-02-11", "2022-10-10", "0"),
    ])
    stamp = dt.datetime(2023, 3, 3)
    products = spark.createDataFrame(
        [(5, "rake-7", "Rake", "Tools", "18.20", "si", stamp, None),
         (6, " RAKE-7", "Rake (old)", None, "17.00", "no", stamp, None),
         (8, "SEED-1", "Seeds", "Plants", "0.00", "si", stamp, None)],
        "product_id long, code string, name string, category string, price string, "
        "status string, created_at timestamp_ntz, updated_at timestamp_ntz",
    ).withColumn("price", F.col("price").cast("decimal(18,2)")).select(*RAW_PRODUCTS.names)
    money = "decimal(18,2)"
    invoices = spark.createDataFrame(
        [(70, "G/70", 14, "2023-04-02", "Pagada", 36.4, 5.46, 41.86, stamp, None),
         (71, "G/71", 19, "3/4/2023", None, 10.0, -1.5, 8.5, stamp, None),
         (72, "G/72", 11, "2023-04-04", "pagada", 18.2, 2.73, 20.93, stamp, None)],
        "invoice_id long, invoice_number string, customer_id long, issue_date string, "
        "status string, subtotal double, tax double, total double, created_at timestamp_ntz, "
        "updated_at timestamp_ntz",
    ).withColumns({name: F.col(name).cast(money) for name in ["subtotal", "tax", "total"]})
    lines = spark.createDataFrame(
        [(700, 70, 6, 2, 18.2, 0.0, 36.4, stamp, None), (710, 71, 8, 0, 5.0, 0.0, 0.0, stamp, None),
         (720, 72, 5, 1, 18.2, 0.0, 18.2, stamp, None)],
        "line_id long, invoice_id long, product_id long, quantity int, unit_price double, "
        "discount double, line_total double, created_at timestamp_ntz, updated_at timestamp_ntz",
    ).withColumns({name: F.col(name).cast(money) for name in ["unit_price", "discount", "line_total"]})
    assert invoices.dtypes == [(f.name, f.dataType.simpleString()) for f in RAW_INVOICES]
    assert lines.dtypes == [(f.name, f.dataType.simpleString()) for f in RAW_LINES]
    return RawTables(customers, products, invoices, lines)


def test_garden_shop_end_to_end(spark):
    raw = garden_shop(spark)
    out = transform_dataset(raw, as_of=dt.date(2024, 1, 1))
    assert {(r.survivor_id, tuple(r.member_ids)) for r in out.golden_customers.collect()} == {
        (11, (11, 14)), (19, (19,))}
    assert {(r.survivor_id, r.name) for r in out.golden_products.collect()} == {
        (5, "Rake"), (8, "Seeds")}
    assert {r.invoice_id: r.customer_id for r in out.invoices.collect()} == {70: 11, 71: 19, 72: 11}
    assert {r.line_id: r.product_id for r in out.lines.collect()} == {700: 5, 710: 8, 720: 5}
    found = {(r.entity, r.source_id, r.field) for r in out.issues.collect()}
    assert found == {("customer", 14, "document"), ("customer", 19, "birth_date"),
                     ("product", 8, "price"), ("invoice", 71, "tax"), ("line", 710, "quantity")}


def test_failed_gates_stop_the_migration(spark, tmp_path):
    raw = garden_shop(spark)
    masters = [spark.createDataFrame([], schema) for schema in (MASTER_CUSTOMERS, MASTER_PRODUCTS)]
    store = SnapshotStore(spark, str(tmp_path / "target"))
    stopped = migrate(store, raw, *masters, min_customers=4).collect()
    assert [r.check for r in stopped if not r.passed] == ["min_customers"]
    assert {r.stage for r in stopped} == {"gate"} and store.version() == 0
    loaded = migrate(store, raw, *masters, min_customers=3).collect()
    assert all(r.passed for r in loaded if r.stage == "gate") and store.version() == 1
    # The invoice with a negative tax is refused, and its line with it.
    assert {r.invoice_id for r in store.read("invoices").collect()} == {70, 72}
    assert {r.line_id for r in store.read("lines").collect()} == {700, 720}
    assert {r.check for r in loaded if not r.passed} == {"invoices", "lines", "invoiced_total", "load_errors"}


def test_text_prices_are_not_numeric(spark):
    rows = spark.createDataFrame([(1, "A-1", "cheap"), (2, "A-2", "3.5"), (3, "A-3", "-1")],
                                 "product_id long, code string, price string")
    assert {(r.source_id, r.rule) for r in rules.validate_products(rows).collect()} == {
        (1, "not_numeric"), (3, "negative")}


def test_positions_are_gapless(spark):
    rows = spark.range(400_000).select(
        F.xxhash64("id").alias("a"), "id", (F.col("id") % 7).cast("int").alias("score"))
    placed = global_positions(rows, [F.desc("score"), F.asc("a"), F.asc("id")], "position", 16)
    assert placed.agg(F.count_distinct("position"), F.min("position"), F.max("position"),
                      F.count_distinct("a", "score")).first() == (400_000, 1, 400_000, 400_000)


def test_map_columns_to_target_layout(spark):
    from ledgerclean.operators.load import CUSTOMER_TARGET_MAP, map_columns
    golden = spark.createDataFrame(
        [(3, "17", "Ana", "Ruiz", None, None, None, None, None, None, "ACTIVO", [3, 1])],
        "survivor_id long, document string, first_name string, last_name string, "
        "email string, phone string, address string, city string, birth_date date, "
        "signup_date date, status string, member_ids array<long>")
    out = map_columns(golden, CUSTOMER_TARGET_MAP, member_ids_as_json=True).first()
    assert out.source_customer_id == 3 and out.member_ids == "[3,1]"
    assert list(map_columns(golden, CUSTOMER_TARGET_MAP).columns) == list(CUSTOMER_TARGET_MAP)


def test_issue_upsert_matches_null_detail_and_keeps_fixed_issues(spark):
    from ledgerclean.operators.load import upsert_by_key
    schema = ("entity string, source_id long, field string, rule string, detail string, "
              "original_value string")
    stored = spark.createDataFrame(
        [("customer", 1, "email", "missing", None, None),
         ("customer", 2, "phone", "digit_count", "5", "093-12")], schema)
    new = spark.createDataFrame(
        [("customer", 1, "email", "missing", None, "x"),
         ("line", 9, "line_total", "mismatch", "150.00", "500.00")], schema)
    keys = ["entity", "source_id", "field", "rule", "detail"]
    out = {tuple(r[:5]): r.original_value for r in upsert_by_key(stored, new, keys).collect()}
    assert out == {("customer", 1, "email", "missing", None): "x",
                   ("customer", 2, "phone", "digit_count", "5"): "093-12",
                   ("line", 9, "line_total", "mismatch", "150.00"): "500.00"}


def test_quarantine_identifiers(spark):
    import json as _json

    from ledgerclean.operators.load import quarantine_rejects
    cust = spark.createDataFrame(
        [(5, None, "Ana", None, None, None, None, None, None, None, "ACTIVO", [5], "too_long"),
         (6, "17", "Luis", None, None, None, None, None, None, None, "ACTIVO", [6], None)],
        "survivor_id long, document string, first_name string, last_name string, "
        "email string, phone string, address string, city string, birth_date date, "
        "signup_date date, status string, member_ids array<long>, reason string")
    prod = spark.createDataFrame(
        [(7, None, None, None, None, "ACTIVO", [7], "missing_code")],
        "survivor_id long, code string, name string, category string, "
        "price decimal(18,2), status string, member_ids array<long>, reason string")
    inv = spark.createDataFrame([(8, None, "missing_number")],
                                "invoice_id long, invoice_number string, reason string")
    lines = spark.createDataFrame([(9, 8, 7, "parent_rejected")],
                                  "line_id long, invoice_id long, product_id long, reason string")
    rows = {(r.table_name, r.source_id): r for r in
            quarantine_rejects(cust, prod, inv, lines).collect()}
    assert set(rows) == {("customers", 5), ("products", 7), ("invoices", 8), ("lines", 9)}
    assert rows[("customers", 5)].identifier == "5"
    assert rows[("products", 7)].identifier == "7"
    assert rows[("invoices", 8)].identifier == "8"
    assert rows[("lines", 9)].identifier == "8/7"
    record = _json.loads(rows[("customers", 5)].record_json)
    assert record["document"] is None and "email" in record
