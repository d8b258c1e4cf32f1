"""Upkeep of the stored masters: the change log and realignment.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerclean.operators.masters import master_changes
from ledgerclean.plans.load import realign_masters, stored_target
from ledgerclean.schemas import MASTER_CUSTOMERS, MASTER_PRODUCTS
from ledgerclean.sources.store import SnapshotStore

STAMP = dt.datetime(2025, 5, 5)


def product(sk, source_id, code, price="1.00", name=None):
    return (sk, source_id, code, name, None, Decimal(price), "ACTIVO", [source_id], STAMP, STAMP)


def customer(sk, source_id, document=None):
    return (sk, source_id, document, "Ines", "Vega", *[None] * 6, "ACTIVO", [source_id], STAMP, STAMP)


def test_changes_hold_every_overwritten_value(spark):
    stored = spark.createDataFrame(
        [product(1, 10, "A", name="Café"), product(2, 20, "B"), product(3, 30, "C", "2.5")],
        MASTER_PRODUCTS)
    after = spark.createDataFrame(
        [(*product(1, 10, "A", "0.5", "Cafe"), "updated"), (*product(2, 20, "b", name="New"), "updated"),
         (*product(3, 30, "D"), "kept"), (*product(4, 40, "E"), "inserted")],
        "product_sk long, source_product_id long, code string, name string, category string, "
        "price decimal(12,2), status string, member_ids array<long>, loaded_at timestamp_ntz, "
        "updated_at timestamp_ntz, action string")
    found = master_changes("product", after, stored, "product_sk", "source_product_id",
                           ["code", "name", "category", "price", "status"])
    assert {tuple(r) for r in found.collect()} == {
        ("product", 1, 10, "name", "Café", "Cafe"), ("product", 1, 10, "price", "1.00", "0.50"),
        ("product", 2, 20, "code", "B", "b"), ("product", 2, 20, "name", None, "New")}


def test_realignment_retires_merged_masters_everywhere(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    customers = spark.createDataFrame(
        [customer(1, 10, "d1"), customer(2, 11, "d2"), customer(3, 12), customer(4, 99)], MASTER_CUSTOMERS)
    products = spark.createDataFrame([product(7, 70, "A"), product(8, 71, "B")], MASTER_PRODUCTS)
    store.commit({
        "customers": customers, "products": products,
        "invoices": spark.createDataFrame([(100, 1), (101, 3)], "invoice_id long, customer_sk long"),
        "lines": spark.createDataFrame([(500, 1, 8), (501, 3, 7)],
                                       "line_id long, customer_sk long, product_sk long")})

    def realign(customer_pairs, product_pairs):
        rows = realign_masters(store, stored_target(store, customers, products), *[
            spark.createDataFrame(pairs, "source_id long, survivor_id long")
            for pairs in (customer_pairs, product_pairs)])
        return {tuple(r) for r in rows.collect()}

    def stored(name, *columns):
        return {tuple(r) for r in store.read(name).select(*columns).collect()}

    # Customers 10 and 11 are one person; product 72 now survives 70 and 71.
    pairs = [(10, 11), (11, 11), (12, 12)], [(70, 72), (71, 72), (72, 72)]
    assert realign(*pairs) == {
        ("customer", 1, 10, 11, 2), ("customer", 2, 11, 11, 2), ("customer", 3, 12, 12, 3),
        ("customer", 4, 99, 99, 4), ("product", 7, 70, 72, 7), ("product", 8, 71, 72, 7)}
    assert stored("customers", "customer_sk", "source_customer_id", "document") == {
        (2, 11, "d2"), (3, 12, None), (4, 99, None)}
    assert stored("products", "product_sk", "source_product_id", "code") == {(7, 72, "A")}
    assert stored("invoices", "invoice_id", "customer_sk") == {(100, 2), (101, 3)}
    assert stored("lines", "line_id", "customer_sk", "product_sk") == {(500, 2, 7), (501, 3, 7)}

    # The same clusters again move nothing.
    assert all(old == new and sk == kept for _, sk, old, new, kept in realign(*pairs))

    # Later customer 12 turns out to be that person too: key 1 now leads to 3.
    realign([(10, 12), (11, 12), (12, 12)], pairs[1])
    assert stored("retired_keys", "entity", "master_sk", "kept_sk") == {
        ("customer", 1, 3), ("customer", 2, 3), ("product", 8, 7)}
    assert stored("invoices", "invoice_id", "customer_sk") == {(100, 3), (101, 3)}
