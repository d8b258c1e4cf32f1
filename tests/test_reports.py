"""Summary reports agree with the tables and queries they summarize."""

from __future__ import annotations

import duckdb

from conftest import data_dir
from ledgerclean.plans import sales


def _count(folder, table):
    return duckdb.execute(f"SELECT count(*) FROM read_parquet('{folder}/{table}.parquet')"
                          ).fetchall()[0][0]


def test_source_summary_and_comparison(spark):
    folder = data_dir("sf0.001")
    src = sales.source_summary(spark, folder).first()
    assert src.customers == _count(folder, "raw_customers")
    assert src.lines == _count(folder, "raw_invoice_lines")
    assert src.ingest_errors == sales.ingest_error_log(spark, folder).count()
    rows = {r.metric: r for r in sales.before_after_comparison(spark, folder).collect()}
    assert set(rows) == {"customers", "products", "invoices", "lines", "invoiced_total"}
    for r in rows.values():
        assert r.difference == r.target_value - r.source_value
    assert rows["customers"].source_value == src.customers


def test_transform_summary_counts_outputs(spark):
    folder = data_dir("sf0.001")
    got = {r.output: r.row_count for r in sales.transform_summary(spark, folder).collect()}
    assert got["golden_customers"] == sales.golden_customers(spark, folder).count()
    assert got["invoices"] == _count(folder, "raw_invoices")
    assert got["lines"] == _count(folder, "raw_invoice_lines")
    assert got["issues"] == sales.quality_issues(spark, folder).count()


def test_recent_audit_entries_are_the_latest(spark):
    folder = data_dir("sf0.01")
    runs = sorted((r.batch_id for r in sales.ingest_run_log(spark, folder).collect()),
                  reverse=True)[:10]
    got = [r.batch_id for r in sorted(sales.recent_audit_entries(spark, folder).collect(),
                                      key=lambda r: (r.log, r.position)) if r.log == "runs"]
    assert got == runs
