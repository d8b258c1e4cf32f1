"""Each query with a reference SQL statement returns exactly what it states."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import data_dir
from ledgerclean.operators import checks, profile, resolve, rules, standardize
from ledgerclean.plans import reports, sales

CASES = {
    "clean_customers": standardize.CLEAN_CUSTOMERS_SQL,
    "clean_products": standardize.CLEAN_PRODUCTS_SQL,
    "clean_invoices": standardize.CLEAN_INVOICES_SQL,
    "clean_lines": standardize.CLEAN_LINES_SQL,
    "match_keys": resolve.MATCH_KEYS_SQL,
    "cluster_customers": resolve.CLUSTER_CUSTOMERS_SQL,
    "rank_survivors": resolve.RANK_SURVIVORS_SQL,
    "golden_customers": resolve.GOLDEN_CUSTOMERS_SQL,
    "remap_invoice_customers": resolve.REMAP_INVOICE_CUSTOMERS_SQL,
    "cluster_products": resolve.CLUSTER_PRODUCTS_SQL,
    "cluster_size_profile": resolve.CLUSTER_SIZE_PROFILE_SQL,
    "golden_products": resolve.GOLDEN_PRODUCTS_SQL,
    "remap_line_products": resolve.REMAP_LINE_PRODUCTS_SQL,
    "survivor_crosswalk": resolve.SURVIVOR_CROSSWALK_SQL,
    "validate_customer_contacts": rules.VALIDATE_CUSTOMER_CONTACTS_SQL,
    "validate_products": rules.VALIDATE_PRODUCTS_SQL,
    "check_invoice_amounts": rules.CHECK_INVOICE_AMOUNTS_SQL,
    "check_line_amounts": rules.CHECK_LINE_AMOUNTS_SQL,
    "check_customer_dates": rules.CHECK_CUSTOMER_DATES_SQL,
    "quality_issues": rules.QUALITY_ISSUES_SQL,
    "issue_summary": rules.ISSUE_SUMMARY_SQL,
    "duplicate_key_check": checks.DUPLICATE_KEY_CHECK_SQL,
    "raw_quality_flags": profile.RAW_QUALITY_FLAGS_SQL,
    "review_keys": profile.REVIEW_KEYS_SQL,
    "duplicate_candidate_pairs": profile.DUPLICATE_CANDIDATE_PAIRS_SQL,
    "sales_totals": reports.SALES_TOTALS_SQL,
    "reconcile_invoice_lines": reports.RECONCILE_INVOICE_LINES_SQL,
    "sales_by_arrival": reports.SALES_BY_ARRIVAL_SQL,
    "invoices_with_customer": reports.INVOICES_WITH_CUSTOMER_SQL,
    "referential_integrity": reports.REFERENTIAL_INTEGRITY_SQL,
    "table_row_counts": reports.TABLE_ROW_COUNTS_SQL,
    "extract_source_tables": reports.EXTRACT_SOURCE_TABLES_SQL,
    "table_preview": reports.TABLE_PREVIEW_SQL,
    "master_customer_sales": reports.MASTER_CUSTOMER_SALES_SQL,
    "master_product_sales": reports.MASTER_PRODUCT_SALES_SQL,
    "survivor_drift": reports.SURVIVOR_DRIFT_SQL,
    "issue_trend": reports.ISSUE_TREND_SQL,
    "recent_reconciliations": reports.RECENT_RECONCILIATIONS_SQL,
    "sales_mart": reports.SALES_MART_SQL,
    "missed_duplicates": resolve.MISSED_DUPLICATES_SQL,
    "realign_stored_masters": resolve.REALIGN_STORED_MASTERS_SQL,
}
ORDERED = {
    "flagged_customers": profile.FLAGGED_CUSTOMERS_SQL,
    "customer_invoice_history": reports.CUSTOMER_INVOICE_HISTORY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same_rows(getattr(sales, name)(spark, d), CASES[name], d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_query_matches_sql(spark, name, folder):
    d = data_dir(folder)
    assert_same_rows(getattr(sales, name)(spark, d), ORDERED[name], d, ordered=True)
