"""The transform job: clean, cluster, merge, remap and validate.

``transform_dataset`` turns the four raw tables into five outputs: golden
customers and products, remapped invoices and lines, and quality issues.
Cleaned customers and golden records are written once under the shared
folder (``session.written``), because every later step re-reads them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerclean.operators import resolve, rules, standardize
from ledgerclean.session import together, written


@dataclass
class RawTables:
    """The four raw source tables."""
    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    lines: DataFrame


@dataclass
class Resolution:
    """Intermediate results of entity resolution, kept for reuse."""
    clean_customers: DataFrame
    clean_products: DataFrame
    clean_invoices: DataFrame
    clean_lines: DataFrame
    customer_clusters: DataFrame
    product_clusters: DataFrame
    golden_customers_keyed: DataFrame
    golden_products_keyed: DataFrame
    customer_xwalk: DataFrame
    product_xwalk: DataFrame

    @property
    def golden_customers(self) -> DataFrame:
        return self.golden_customers_keyed.drop("cluster_id")

    @property
    def golden_products(self) -> DataFrame:
        return self.golden_products_keyed.drop("cluster_id")


@dataclass
class TransformResult:
    """The five transform outputs."""
    golden_customers: DataFrame
    golden_products: DataFrame
    invoices: DataFrame
    lines: DataFrame
    issues: DataFrame


def resolve_entities(raw: RawTables, materialize: bool = True) -> Resolution:
    """Clean the four tables, cluster duplicates and build golden records."""
    cc = standardize.clean_customers(raw.customers)
    if materialize:
        cc = written(cc)
    cp = standardize.clean_products(raw.products)
    ci = standardize.clean_invoices(raw.invoices)
    cl = standardize.clean_lines(raw.lines)
    # Clustering writes its edges, so the cluster table
    # is a cheap join to recompute; golden customers feed every later step
    # and are materialized once.  Products are a small dimension.
    cust_clusters = resolve.cluster_customers(cc)
    prod_clusters = resolve.cluster_products(cp)
    gc = resolve.golden_customers(cc, cust_clusters, keep_cluster_id=True)
    gp = resolve.golden_products(cp, prod_clusters, keep_cluster_id=True)
    if materialize:
        gc = written(gc)
    cx = resolve.crosswalk(cust_clusters, gc, "customer_id")
    px = resolve.crosswalk(prod_clusters, gp, "product_id")
    return Resolution(cc, cp, ci, cl, cust_clusters, prod_clusters, gc, gp, cx, px)


# Ids that moved are few and written first: as long as they fit in memory, the
# large tables are not shuffled.

def remapped_invoices(res: Resolution) -> DataFrame:
    return resolve.remap_invoice_customers(res.clean_invoices,
                                           written(resolve.moved_ids(res.customer_xwalk)))


def remapped_lines(res: Resolution) -> DataFrame:
    return resolve.remap_line_products(res.clean_lines, written(resolve.moved_ids(res.product_xwalk)))


def transform_dataset(raw: RawTables, as_of: dt.date | None = None,
                      res: Resolution | None = None, folder: str | None = None) -> TransformResult:
    """Clean, cluster, merge, remap and validate the raw tables.

    With ``folder``, the remapped invoices and lines are written there, for
    callers that read them again after the issues are found.
    """
    res = res or resolve_entities(raw)
    def remapped(name: str, remap: Callable[[Resolution], DataFrame]) -> DataFrame:
        rows = remap(res)
        return written(rows, f"{folder}/{name}") if folder else rows

    invoices, lines = together(raw.customers.sparkSession,
                               lambda: remapped("invoices", remapped_invoices),
                               lambda: remapped("lines", remapped_lines))
    issues = rules.quality_issues(raw.customers, raw.products, res.golden_customers,
                                  invoices, lines, as_of=as_of)
    return TransformResult(res.golden_customers, res.golden_products, invoices,
                           lines, issues)
