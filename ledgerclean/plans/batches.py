"""The batch-application job: JSON files -> the four raw source tables.

``apply_batches`` decides every pending file (``operators.ingest``), merges
the loaded ones into the current raw tables and commits, in one store
version, the four new table snapshots plus the run log, the error log and
the outcome ledger.  Files already in the ledger are never applied again,
so a restart after a stop applies no file twice and skips none; a file
stopped before the commit is simply decided again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.operators import ingest
from ledgerclean.plans.transform import RawTables
from ledgerclean.sources.store import SnapshotStore

RAW_NAMES = {"customer": "raw_customers", "product": "raw_products",
             "invoice": "raw_invoices", "line": "raw_invoice_lines"}
OUTCOME_COLUMNS = ["batch_id", "seq", "file_name", "state", "error_code",
                   "customers_read", "products_read", "invoices_read", "lines_read"]


def entity_tables(raw: RawTables) -> dict[str, DataFrame]:
    return {"customer": raw.customers, "product": raw.products,
            "invoice": raw.invoices, "line": raw.lines}


def current_tables(store: SnapshotStore, initial: RawTables) -> dict[str, DataFrame]:
    """The committed raw tables, or ``initial`` before the first commit."""
    start = entity_tables(initial)
    return {e: store.read_or(RAW_NAMES[e], df) for e, df in start.items()}


def _pending(store: SnapshotStore, files: DataFrame) -> DataFrame:
    done = store.read_log("batch_outcomes")
    return files if done is None else files.join(done.select("batch_id"), "batch_id", "left_anti")


def _apply(store: SnapshotStore, recs: ingest.BatchRecords, initial: RawTables, min_customers: int,
           seq: Column | None, run_ts: Column | None) -> DataFrame:
    tables = current_tables(store, initial)
    decided = ingest.decide_batches(recs, tables, min_customers, seq=seq)
    merged = ingest.merge_batches(decided, tables, run_ts)
    new_tables = {RAW_NAMES[e]: df.drop("touched") for e, df in merged.items()}
    outcomes = decided.outcomes
    store.commit(tables=new_tables, logs={
        "batch_outcomes": outcomes.select(*OUTCOME_COLUMNS),
        "ingest_run_log": ingest.ingest_run_log(outcomes),
        "ingest_error_log": ingest.ingest_error_log(outcomes),
    })
    return outcomes.select(*OUTCOME_COLUMNS)


def apply_batches(store: SnapshotStore, payloads: DataFrame, initial: RawTables,
                  min_customers: int = ingest.DEFAULT_MIN_CUSTOMERS,
                  seq: Column | None = None, run_ts: Column | None = None) -> DataFrame:
    """Apply every file not yet in the ledger; return this call's outcomes."""
    recs = ingest.split_batches(_pending(store, payloads), materialize=True)
    return _apply(store, recs, initial, min_customers, seq, run_ts)


def apply_json_lines(store: SnapshotStore, files: DataFrame, lines: DataFrame, initial: RawTables,
                     min_customers: int = ingest.DEFAULT_MIN_CUSTOMERS,
                     seq: Column | None = None, run_ts: Column | None = None) -> DataFrame:
    """``apply_batches`` for files that came as JSON Lines.

    ``files`` names the batches (``batch_id``, ``file_name``, ``received_at``,
    ``full_refresh``); their records come from ``lines`` (``batch_id``, ``value``).
    """
    recs = ingest.split_json_lines(_pending(store, files), lines)
    return _apply(store, recs, initial, min_customers, seq, run_ts)


def merged_raw(store: SnapshotStore, initial: RawTables) -> RawTables:
    """The committed raw tables as a ``RawTables``."""
    t = current_tables(store, initial)
    return RawTables(t["customer"], t["product"], t["invoice"], t["line"])


def all_outcomes(store: SnapshotStore) -> DataFrame | None:
    """Every committed outcome, in ledger order."""
    return store.read_log("batch_outcomes")


def payload_order(received: str = "received_at", batch: str = "batch_id") -> list[Column]:
    """Arrival order: received time, ties broken by batch id."""
    return [F.col(received).asc(), F.col(batch).asc()]
