"""Ready-to-run jobs over a folder of sales tables.

Each public function takes ``(spark, data_dir)``: ``data_dir`` holds the
Parquet tables ``raw_customers``, ``raw_products``, ``raw_invoices``,
``raw_invoice_lines``, ``batch_payloads``, ``master_customers`` and
``master_products``.  Each returns a DataFrame; jobs that must persist
tables write them into a fresh workspace folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).

Parameters with a business meaning (``as_of``, ``min_customers``, preview
size, customer ids) are keyword arguments with the documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclean.operators import checks, ingest, profile, resolve, rules, standardize
from ledgerclean.operators import load as load_ops
from ledgerclean.plans import reports
from ledgerclean.plans.batches import (
    RAW_NAMES, all_outcomes, apply_batches, apply_json_lines, entity_tables, merged_raw,
)
from ledgerclean.plans.load import (
    LoadPlan, StoredTarget, base_version, committed_counts, input_key, overwritten_values, plan_load,
    realign_masters, stored_target, upserted_products,
)
from ledgerclean.plans.load import load_dataset as run_load
from ledgerclean.plans.migrate import migrate, run_migration
from ledgerclean.plans.transform import (
    RawTables, Resolution, remapped_invoices, remapped_lines, resolve_entities,
    transform_dataset as run_transform,
)
from ledgerclean.session import new_workspace, together, written
from ledgerclean.sources.json_lines import read_json_lines
from ledgerclean.sources.saved import load_saved, save_transform
from ledgerclean.sources.store import SnapshotStore
from ledgerclean.sources.tables import read_table
from ledgerclean.streaming.batches import read_payload_stream, start_ingest

DEFAULT_MIN_CUSTOMERS = 1000


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """The four raw tables, read with their declared schemas."""
    return RawTables(read_table(spark, data_dir, "raw_customers"),
                     read_table(spark, data_dir, "raw_products"),
                     read_table(spark, data_dir, "raw_invoices"),
                     read_table(spark, data_dir, "raw_invoice_lines"))


def _resolution(spark: SparkSession, data_dir: str) -> tuple[RawTables, Resolution]:
    raw = raw_tables(spark, data_dir)
    return raw, resolve_entities(raw)


def _commit(spark: SparkSession, workspace: str | None, tables: dict[str, DataFrame] | None = None,
            logs: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write a job's tables and log rows into its store; return what was written."""
    store = SnapshotStore(spark, workspace or new_workspace(spark, "target"))
    return store.commit(tables, logs)


# --- standardization -------------------------------------------------------

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.clean_customers(read_table(spark, data_dir, "raw_customers"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.clean_products(read_table(spark, data_dir, "raw_products"))


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.clean_invoices(read_table(spark, data_dir, "raw_invoices"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize.clean_lines(read_table(spark, data_dir, "raw_invoice_lines"))


# --- entity resolution -----------------------------------------------------

def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve.match_keys(clean_customers(spark, data_dir))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve.cluster_customers(clean_customers(spark, data_dir))


def cluster_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate clusters by size, with the key most of their members share."""
    clean = clean_customers(spark, data_dir)
    return resolve.cluster_size_profile(resolve.match_keys(clean),
                                        resolve.cluster_customers(clean))


def cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve.cluster_products(clean_products(spark, data_dir))


def rank_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_customers(spark, data_dir)
    return resolve.rank_survivors(clean, resolve.cluster_customers(clean)).select(
        "customer_id", "cluster_id", "score", "survivor_rank")


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolution(spark, data_dir)[1].golden_customers


def golden_products(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_products(spark, data_dir)
    return resolve.golden_products(clean, resolve.cluster_products(clean))


def missed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Golden customers of the same name and birth date, for review."""
    return resolve.missed_duplicates(golden_customers(spark, data_dir))


def survivor_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _resolution(spark, data_dir)[1]
    return resolve.survivor_crosswalk(res.customer_xwalk, res.product_xwalk)


def remap_invoice_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return remapped_invoices(_resolution(spark, data_dir)[1])


def remap_line_products(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_products(spark, data_dir)
    clusters = resolve.cluster_products(clean)
    golden = resolve.golden_products(clean, clusters, keep_cluster_id=True)
    xwalk = resolve.crosswalk(clusters, golden, "product_id")
    lines = standardize.clean_lines(read_table(spark, data_dir, "raw_invoice_lines"))
    return resolve.remap_line_products(lines, xwalk)


def master_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: invoices and invoiced total per master customer."""
    res = _resolution(spark, data_dir)[1]
    return reports.master_customer_sales(res.golden_customers, remapped_invoices(res))


def master_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_products(spark, data_dir)
    clusters = resolve.cluster_products(clean)
    golden = resolve.golden_products(clean, clusters, keep_cluster_id=True)
    xwalk = resolve.crosswalk(clusters, golden, "product_id")
    lines = standardize.clean_lines(read_table(spark, data_dir, "raw_invoice_lines"))
    return reports.master_product_sales(golden.drop("cluster_id"),
                                        resolve.remap_line_products(lines, xwalk))


def survivor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _resolution(spark, data_dir)[1]
    return reports.survivor_drift(read_table(spark, data_dir, "master_customers"),
                                  res.golden_customers, res.customer_xwalk)


# --- validation ------------------------------------------------------------

def validate_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate_customer_contacts(read_table(spark, data_dir, "raw_customers"))


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate_products(read_table(spark, data_dir, "raw_products"))


def check_customer_dates(spark: SparkSession, data_dir: str,
                         as_of: dt.date | None = None) -> DataFrame:
    return rules.check_customer_dates(golden_customers(spark, data_dir), as_of)


def check_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.check_invoice_amounts(remap_invoice_customers(spark, data_dir))


def check_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.check_line_amounts(remap_line_products(spark, data_dir))


def quality_issues(spark: SparkSession, data_dir: str,
                   as_of: dt.date | None = None) -> DataFrame:
    raw, res = _resolution(spark, data_dir)
    return run_transform(raw, as_of=as_of, res=res).issues


def issue_summary(spark: SparkSession, data_dir: str,
                  as_of: dt.date | None = None) -> DataFrame:
    """Quality issues counted per entity, field and rule."""
    return rules.issue_summary(quality_issues(spark, data_dir, as_of))


def transform_dataset(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                      workspace: str | None = None) -> DataFrame:
    """Write all five outputs of the transform; return each one's row count."""
    raw, res = _resolution(spark, data_dir)
    return save_transform(raw, workspace or new_workspace(spark, "transform"), as_of, res)


def transform_summary(spark: SparkSession, data_dir: str,
                      as_of: dt.date | None = None) -> DataFrame:
    raw, res = _resolution(spark, data_dir)
    out = run_transform(raw, as_of=as_of, res=res)
    return reports.transform_summary(out.golden_customers, out.golden_products,
                                     out.invoices, out.lines, out.issues)


# --- gates -----------------------------------------------------------------

def row_conservation_gate(spark: SparkSession, data_dir: str,
                          min_customers: int = DEFAULT_MIN_CUSTOMERS) -> DataFrame:
    raw, res = _resolution(spark, data_dir)
    return checks.row_conservation_gate(raw.customers, raw.invoices, raw.lines,
                                        remapped_invoices(res), remapped_lines(res),
                                        min_customers)


def amount_conservation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, res = _resolution(spark, data_dir)
    return checks.amount_conservation_gate(raw.invoices, remapped_invoices(res))


def orphan_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, res = _resolution(spark, data_dir)
    return checks.orphan_gate(remapped_invoices(res), remapped_lines(res),
                              res.golden_customers, res.golden_products)


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_key_check(read_table(spark, data_dir, "master_customers"))


# --- profiling -------------------------------------------------------------

def raw_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.raw_quality_flags(read_table(spark, data_dir, "raw_customers"))


def flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.flagged_customers(read_table(spark, data_dir, "raw_customers"))


def review_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_keys(read_table(spark, data_dir, "raw_customers"))


def _candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_candidate_pairs(read_table(spark, data_dir, "raw_customers"))


def duplicate_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidate_pairs(spark, data_dir).drop("sound_a", "sound_b")


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.name_similarity(_candidate_pairs(spark, data_dir)).select(
        "customer_id_a", "customer_id_b", "similarity")


def score_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.score_duplicate_pairs(_candidate_pairs(spark, data_dir))


def duplicate_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_review_queue(score_duplicate_pairs(spark, data_dir))


# --- source reports --------------------------------------------------------

def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_totals(read_table(spark, data_dir, "raw_invoices"))


def reconcile_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_invoice_lines(read_table(spark, data_dir, "raw_invoices"),
                                           read_table(spark, data_dir, "raw_invoice_lines"))


def sales_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_arrival(read_table(spark, data_dir, "raw_invoices"))


def invoices_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoices_with_customer(read_table(spark, data_dir, "raw_invoices"),
                                          read_table(spark, data_dir, "raw_customers"))


def customer_invoice_history(spark: SparkSession, data_dir: str,
                             customer_ids: list[int] | None = None) -> DataFrame:
    """Invoice history of some customers (by default the first three)."""
    ids = [1, 2, 3] if customer_ids is None else customer_ids
    return reports.customer_invoice_history(read_table(spark, data_dir, "raw_invoices"),
                                            read_table(spark, data_dir, "raw_customers"),
                                            ids)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return reports.referential_integrity(raw.customers, raw.products, raw.invoices,
                                         raw.lines)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_row_counts({
        "master_customers": read_table(spark, data_dir, "master_customers"),
        "master_products": read_table(spark, data_dir, "master_products")})


def quality_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_customers = read_table(spark, data_dir, "raw_customers")
    return profile.quality_indicators(
        raw_customers, profile.flagged_customers(raw_customers),
        ingest.ingest_error_log(_decided(spark, data_dir).outcomes))


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return reports.source_summary(raw.customers, raw.products, raw.invoices, raw.lines,
                                  ingest.ingest_error_log(_decided(spark, data_dir).outcomes))


# --- ingest ----------------------------------------------------------------

def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "batch_payloads")


def _records(spark: SparkSession, data_dir: str) -> ingest.BatchRecords:
    return ingest.split_batches(_payloads(spark, data_dir), materialize=True)


def _decided(spark: SparkSession, data_dir: str,
             min_customers: int = DEFAULT_MIN_CUSTOMERS,
             only_full_refresh: bool = False) -> ingest.BatchOutcomes:
    recs = _records(spark, data_dir)
    tables = entity_tables(raw_tables(spark, data_dir))
    return ingest.decide_batches(recs, tables, min_customers,
                                 only_full_refresh=only_full_refresh)


def json_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.json_validity_check(_payloads(spark, data_dir))


def ingest_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.customer_records(ingest.batch_facts(_payloads(spark, data_dir)))


def ingest_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.product_records(ingest.batch_facts(_payloads(spark, data_dir)))


def ingest_invoice_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.invoice_records(ingest.batch_facts(_payloads(spark, data_dir)))


def ingest_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.line_records(ingest.batch_facts(_payloads(spark, data_dir)))


def ingest_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_constraint_check(_records(spark, data_dir))


def ingest_volume_gate(spark: SparkSession, data_dir: str,
                       min_customers: int = DEFAULT_MIN_CUSTOMERS) -> DataFrame:
    return ingest.ingest_volume_gate(_records(spark, data_dir), min_customers)


def ingest_fk_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_fk_gate(_records(spark, data_dir),
                                 entity_tables(raw_tables(spark, data_dir)))


def ingest_run_log(spark: SparkSession, data_dir: str,
                   workspace: str | None = None) -> DataFrame:
    log = ingest.ingest_run_log(_decided(spark, data_dir).outcomes)
    return _commit(spark, workspace, logs={"ingest_run_log": log})["ingest_run_log"]


def ingest_error_log(spark: SparkSession, data_dir: str,
                     workspace: str | None = None) -> DataFrame:
    log = ingest.ingest_error_log(_decided(spark, data_dir).outcomes)
    return _commit(spark, workspace, logs={"ingest_error_log": log})["ingest_error_log"]


def recent_audit_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = _decided(spark, data_dir).outcomes
    return reports.recent_audit_entries(ingest.ingest_run_log(outcomes),
                                        ingest.ingest_error_log(outcomes))


def _merged(spark: SparkSession, data_dir: str, decided: ingest.BatchOutcomes,
            workspace: str | None) -> DataFrame:
    """Publish the four merged raw tables together; return the customers."""
    merged = ingest.merge_batches(decided, entity_tables(raw_tables(spark, data_dir)))
    return _commit(spark, workspace, {RAW_NAMES[entity]: table for entity, table in merged.items()}
                   )[RAW_NAMES["customer"]]


def raw_incremental_merge(spark: SparkSession, data_dir: str,
                          min_customers: int = DEFAULT_MIN_CUSTOMERS,
                          workspace: str | None = None) -> DataFrame:
    merged = _merged(spark, data_dir, _decided(spark, data_dir, min_customers), workspace)
    return merged.select("customer_id", *ingest.RECORD_COLUMNS["customer"], "touched")


def raw_full_refresh(spark: SparkSession, data_dir: str,
                     min_customers: int = DEFAULT_MIN_CUSTOMERS,
                     workspace: str | None = None) -> DataFrame:
    decided = _decided(spark, data_dir, min_customers, only_full_refresh=True)
    merged = _merged(spark, data_dir, decided, workspace)
    return merged.select("customer_id", *ingest.RECORD_COLUMNS["customer"])


def customer_versions(spark: SparkSession, data_dir: str,
                      min_customers: int = DEFAULT_MIN_CUSTOMERS) -> DataFrame:
    """Every version of every raw customer, to recover overwritten values."""
    return ingest.customer_versions(_decided(spark, data_dir, min_customers),
                                    read_table(spark, data_dir, "raw_customers"))


def apply_source_batches(spark: SparkSession, data_dir: str,
                         min_customers: int = DEFAULT_MIN_CUSTOMERS,
                         workspace: str | None = None) -> DataFrame:
    """Apply every batch file to the raw tables in a snapshot store and
    return each file's outcome."""
    store = SnapshotStore(spark, workspace or new_workspace(spark, "raw"))
    apply_batches(store, _payloads(spark, data_dir), raw_tables(spark, data_dir),
                  min_customers)
    return ingest.apply_source_batches(all_outcomes(store))


def apply_json_lines_batches(spark: SparkSession, data_dir: str, files: DataFrame, folder: str,
                             min_customers: int = DEFAULT_MIN_CUSTOMERS,
                             workspace: str | None = None) -> DataFrame:
    """Apply the batches ``files``, whose records lie as JSON Lines in ``folder``.

    Batches may be of any size.  Outcomes and tables are those of
    ``apply_source_batches``.
    """
    store = SnapshotStore(spark, workspace or new_workspace(spark, "raw"))
    apply_json_lines(store, files, read_json_lines(spark, folder), raw_tables(spark, data_dir), min_customers)
    return ingest.apply_source_batches(all_outcomes(store))


def crosswalk_changes(spark: SparkSession, data_dir: str,
                      min_customers: int = DEFAULT_MIN_CUSTOMERS,
                      workspace: str | None = None) -> DataFrame:
    """Customers and products that the batch files move to another master."""
    store = SnapshotStore(spark, workspace or new_workspace(spark, "raw"))
    initial = raw_tables(spark, data_dir)
    apply_batches(store, _payloads(spark, data_dir), initial, min_customers)
    before, after = [resolve.survivor_crosswalk(res.customer_xwalk, res.product_xwalk)
                     for res in map(resolve_entities, (initial, merged_raw(store, initial)))]
    return resolve.crosswalk_changes(before, after)


def stream_batch_ingest(spark: SparkSession, data_dir: str,
                        min_customers: int = DEFAULT_MIN_CUSTOMERS,
                        workspace: str | None = None) -> DataFrame:
    """Ingest the payload files as a stream, in arrival order, into a store."""
    root = workspace or new_workspace(spark, "stream")
    store = SnapshotStore(spark, f"{root}/store")
    query = start_ingest(read_payload_stream(spark, data_dir), store,
                         raw_tables(spark, data_dir), f"{root}/stream-checkpoint",
                         min_customers)
    query.awaitTermination()
    return all_outcomes(store).select("batch_id", "state", "error_code")


def extract_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return reports.table_row_counts({"raw_customers": raw.customers,
                                     "raw_products": raw.products,
                                     "raw_invoices": raw.invoices,
                                     "raw_invoice_lines": raw.lines})


def recent_reconciliations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_reconciliations(read_table(spark, data_dir, "reconciliation_history"))


def issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.issue_trend(read_table(spark, data_dir, "stored_issues"),
                               read_table(spark, data_dir, "load_history"))


def sales_mart(spark: SparkSession, data_dir: str, workspace: str | None = None) -> DataFrame:
    """Publish the sales table, replacing the earlier one as a whole."""
    res = _resolution(spark, data_dir)[1]
    mart = reports.sales_mart(remapped_lines(res), remapped_invoices(res), res.golden_customers,
                              res.golden_products)
    return _commit(spark, workspace, {"sales_mart": mart})["sales_mart"]


# --- load ------------------------------------------------------------------

def _masters(spark: SparkSession, data_dir: str) -> StoredTarget:
    return StoredTarget(read_table(spark, data_dir, "master_customers"),
                        read_table(spark, data_dir, "master_products"))


def _stored(spark: SparkSession, data_dir: str, workspace: str | None) -> StoredTarget:
    """The target in ``workspace``, or else the given masters."""
    masters = _masters(spark, data_dir)
    return stored_target(SnapshotStore(spark, workspace), masters.customers,
                         masters.products) if workspace else masters


def _plan(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
          full: bool = False, workspace: str | None = None) -> LoadPlan:
    """The load plan against the target in ``workspace``, or else the given
    masters.  ``full`` materializes the invoice and line decisions too, for
    results that need the whole chain."""
    raw, res = _resolution(spark, data_dir)
    result = run_transform(raw, as_of, res, new_workspace(spark, "transform") if full else None)
    stored, judged = _stored(spark, data_dir, workspace), _masters(spark, data_dir)
    if workspace:
        store = SnapshotStore(spark, workspace)
        judged = stored_target(store, judged.customers, judged.products,
                               base_version(store, input_key(result)))
    return plan_load(result, stored, customer_xwalk=res.customer_xwalk,
                     materialize=full, judged=judged)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).constraints()


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).customer_keys


MASTER_TIMES = ["loaded_at", "updated_at"]


def upsert_customers(spark: SparkSession, data_dir: str,
                     workspace: str | None = None) -> DataFrame:
    plan = _plan(spark, data_dir, workspace=workspace)
    return _commit(spark, workspace, {"customers": plan.customers})["customers"].drop(*MASTER_TIMES)


def upsert_products(spark: SparkSession, data_dir: str,
                    workspace: str | None = None) -> DataFrame:
    """Only products and their masters are read."""
    stored = read_table(spark, data_dir, "master_products")
    if workspace:
        stored = SnapshotStore(spark, workspace).read_or("products", stored)
    decided = load_ops.product_decisions(golden_products(spark, data_dir), stored)
    products = upserted_products(decided, stored)[1]
    return _commit(spark, workspace, {"products": products})["products"].drop(*MASTER_TIMES)


def master_change_log(spark: SparkSession, data_dir: str,
                      workspace: str | None = None) -> DataFrame:
    """Log every stored master value that a load overwrites."""
    plan = _plan(spark, data_dir, workspace=workspace)
    changes = overwritten_values(plan.customers, plan.products, _stored(spark, data_dir, workspace))
    return _commit(spark, workspace, logs={"master_changes": changes})["master_changes"]


def realign_stored_masters(spark: SparkSession, data_dir: str,
                           workspace: str | None = None) -> DataFrame:
    """Move the stored masters to their present survivors, before a load."""
    res = _resolution(spark, data_dir)[1]
    return realign_masters(SnapshotStore(spark, workspace or new_workspace(spark, "target")),
                           _stored(spark, data_dir, workspace), res.customer_xwalk, res.product_xwalk)


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, res = _resolution(spark, data_dir)
    plan = plan_load(run_transform(raw, res=res), _masters(spark, data_dir),
                     customer_xwalk=res.customer_xwalk)
    return load_ops.resolve_foreign_keys(remapped_invoices(res), plan.customer_keys)


def _children(spark: SparkSession, data_dir: str, name: str, workspace: str | None) -> DataFrame:
    """Write one child table and quarantine its rejected rows; return this run's rows."""
    plan = _plan(spark, data_dir, full=True, workspace=workspace)
    _commit(spark, workspace, {name: plan.tables()[name]},
            {"rejects": plan.rejects.where(F.col("table_name") == name)})
    return getattr(plan, name)


def upsert_invoices(spark: SparkSession, data_dir: str,
                    workspace: str | None = None) -> DataFrame:
    return _children(spark, data_dir, "invoices", workspace)


def upsert_lines(spark: SparkSession, data_dir: str,
                 workspace: str | None = None) -> DataFrame:
    return _children(spark, data_dir, "lines", workspace).select(*load_ops.LINE_TARGET)


def quarantine_rejects(spark: SparkSession, data_dir: str,
                       workspace: str | None = None) -> DataFrame:
    plan = _plan(spark, data_dir, full=True, workspace=workspace)
    return _commit(spark, workspace, logs={"rejects": plan.rejects})["rejects"]


def customer_lineage(spark: SparkSession, data_dir: str,
                     workspace: str | None = None) -> DataFrame:
    plan = _plan(spark, data_dir, workspace=workspace)
    return _commit(spark, workspace, {"customer_lineage": plan.lineage})["customer_lineage"]


def consolidation_audit(spark: SparkSession, data_dir: str,
                        workspace: str | None = None) -> DataFrame:
    plan = _plan(spark, data_dir, workspace=workspace)
    return _commit(spark, workspace, {"consolidations": plan.consolidations})["consolidations"]


def upsert_quality_issues(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                          workspace: str | None = None) -> DataFrame:
    plan = _plan(spark, data_dir, as_of, workspace=workspace)
    return _commit(spark, workspace, {"issues": plan.issues})["issues"]


def _load(spark: SparkSession, data_dir: str, as_of: dt.date | None,
          workspace: str | None) -> tuple[SnapshotStore, LoadPlan]:
    """Transform and load everything into the store in ``workspace``."""
    store = SnapshotStore(spark, workspace or new_workspace(spark, "target"))
    raw, res = _resolution(spark, data_dir)
    masters = _masters(spark, data_dir)
    result = run_transform(raw, as_of, res, new_workspace(spark, "transform"))
    result.issues = written(result.issues)
    return store, run_load(store, result, masters.customers, masters.products, res.customer_xwalk)


def load_statistics(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                    workspace: str | None = None) -> DataFrame:
    return _load(spark, data_dir, as_of, workspace)[1].statistics


def reconcile_target(spark: SparkSession, data_dir: str,
                     workspace: str | None = None) -> DataFrame:
    return _load(spark, data_dir, None, workspace)[1].reconciliation


def load_error_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir, full=True).load_error_gate()


def target_summary(spark: SparkSession, data_dir: str,
                   as_of: dt.date | None = None) -> DataFrame:
    plan = _plan(spark, data_dir, as_of, full=True)
    return reports.target_summary(plan.customers, plan.products, plan.loaded_invoices,
                                  plan.loaded_lines, plan.lineage, plan.consolidations,
                                  plan.issues)


def before_after_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.before_after_comparison(*together(
        spark, lambda: source_summary(spark, data_dir), lambda: target_summary(spark, data_dir)))


def table_preview(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    names = ["raw_customers", "raw_products", "raw_invoices", "raw_invoice_lines",
             "master_customers", "master_products"]
    return reports.table_preview({name: read_table(spark, data_dir, name) for name in names}, n)


def load_dataset(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
                 workspace: str | None = None) -> DataFrame:
    """Load the transform into a snapshot store; return the table counts."""
    return committed_counts(*_load(spark, data_dir, as_of, workspace))


def migrate_dataset(spark: SparkSession, data_dir: str,
                    min_customers: int = DEFAULT_MIN_CUSTOMERS,
                    as_of: dt.date | None = None, workspace: str | None = None) -> DataFrame:
    """Run the whole migration into a snapshot store; one row per check."""
    store = SnapshotStore(spark, workspace or new_workspace(spark, "target"))
    masters = _masters(spark, data_dir)
    return migrate(store, raw_tables(spark, data_dir), masters.customers,
                   masters.products, min_customers, as_of)


def resume_migration(spark: SparkSession, data_dir: str,
                     min_customers: int = DEFAULT_MIN_CUSTOMERS,
                     as_of: dt.date | None = None, workspace: str | None = None) -> DataFrame:
    """Run the migration, going on from the transform that a stopped run left in ``workspace``.

    One row per written table, with ``reused`` true where the stopped run had
    written it.  The eight target tables are missing if a gate stopped the load.
    """
    store = SnapshotStore(spark, workspace or new_workspace(spark, "target"))
    masters = _masters(spark, data_dir)
    run = run_migration(store, raw_tables(spark, data_dir), masters.customers, masters.products,
                        min_customers, as_of)
    done = run.transform.row_counts.select(
        F.lit("transform").alias("stage"), F.col("output").alias("table_name"), "row_count",
        F.lit(run.transform.reused).alias("reused"))
    if run.load is None:
        return done
    return done.unionByName(committed_counts(store, run.load).select(
        F.lit("load").alias("stage"), "table_name", "row_count", F.lit(False).alias("reused")))


def live_batch_migration(spark: SparkSession, data_dir: str,
                         min_customers: int = DEFAULT_MIN_CUSTOMERS,
                         as_of: dt.date | None = None,
                         workspace: str | None = None) -> DataFrame:
    """Merge the batch files into the raw tables, then migrate everything."""
    store = SnapshotStore(spark, workspace or new_workspace(spark, "live"))
    initial = raw_tables(spark, data_dir)
    apply_batches(store, _payloads(spark, data_dir), initial, min_customers)
    masters = _masters(spark, data_dir)
    return migrate(store, merged_raw(store, initial), masters.customers,
                   masters.products, min_customers, as_of)


def reload_saved_result(spark: SparkSession, data_dir: str,
                        as_of: dt.date | None = None,
                        workspace: str | None = None) -> DataFrame:
    """Load the transform result saved in ``workspace``; transform only if
    there is no complete one."""
    root = workspace or new_workspace(spark, "saved")
    result = load_saved(spark, f"{root}/result")
    if result is None:
        transform_dataset(spark, data_dir, as_of, f"{root}/result")
        result = load_saved(spark, f"{root}/result")
    store = SnapshotStore(spark, f"{root}/target")
    masters = _masters(spark, data_dir)
    plan = run_load(store, result, masters.customers, masters.products)
    return committed_counts(store, plan)
