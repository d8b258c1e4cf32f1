"""The whole migration: extract, transform, gates, load, reconcile.

``migrate`` returns one ``(stage, check, passed)`` row per check.  When a
pre-load gate fails nothing is written and only the gate rows appear;
otherwise the load commits, and the reconciliation and load-error rows
follow.  The run succeeds exactly when every row passed; ``main`` turns
that into the process exit status.

The transform result is saved in the target folder before anything is loaded.
A run that stopped later goes on from there if its source has not changed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerclean.operators import checks
from ledgerclean.plans.load import LoadPlan, load_dataset
from ledgerclean.plans.transform import RawTables, TransformResult
from ledgerclean.sources.saved import SavedTransform, resumable_transform
from ledgerclean.sources.store import SnapshotStore

RESULT_SCHEMA = StructType([StructField("stage", StringType(), False),
                            StructField("check", StringType(), False),
                            StructField("passed", BooleanType(), False)])


@dataclass
class Migration:
    """One run: its check rows, the transform, and the load unless a gate stopped it."""
    checks: list[tuple[str, str, bool]]
    transform: SavedTransform
    load: LoadPlan | None = None


def pre_load_gates(raw: RawTables, result: TransformResult, min_customers: int) -> DataFrame:
    """The three pre-load gates as ``(check, passed)`` rows."""
    invoices, lines = result.invoices, result.lines
    parts = [checks.row_conservation_gate(raw.customers, raw.invoices, raw.lines,
                                          invoices, lines, min_customers),
             checks.amount_conservation_gate(raw.invoices, invoices),
             checks.orphan_gate(invoices, lines, result.golden_customers,
                                result.golden_products)]
    out = parts[0].select("check", "passed")
    for part in parts[1:]:
        out = out.unionByName(part.select("check", "passed"))
    return out


def run_migration(store: SnapshotStore, raw: RawTables, customers: DataFrame, products: DataFrame,
                  min_customers: int = 1000, as_of: dt.date | None = None) -> Migration:
    """Run the migration into ``store``, from the saved transform if it still fits ``raw``."""
    saved = resumable_transform(raw, f"{store.root}/_transforms", as_of)
    run = Migration([("gate", r["check"], bool(r["passed"]))
                     for r in pre_load_gates(raw, saved.result, min_customers).collect()], saved)
    if all(passed for _, _, passed in run.checks):
        run.load = load_dataset(store, saved.result, customers, products, saved.customer_xwalk)
        run.checks += [(stage, r["check"], bool(r["passed"])) for stage, found in
                       [("reconcile", run.load.reconciliation), ("load", run.load.load_error_gate())]
                       for r in found.collect()]
    return run


def migrate(store: SnapshotStore, raw: RawTables, customers: DataFrame,
            products: DataFrame, min_customers: int = 1000,
            as_of: dt.date | None = None) -> DataFrame:
    """Run the migration into ``store``; return the check rows."""
    run = run_migration(store, raw, customers, products, min_customers, as_of)
    return store.spark.createDataFrame(run.checks, RESULT_SCHEMA)


def succeeded(rows: DataFrame) -> bool:
    """True when every check row passed."""
    return rows.where(~F.col("passed")).limit(1).count() == 0


def main(argv: list[str] | None = None) -> int:
    """``python -m ledgerclean.plans.migrate SOURCE_DIR TARGET_DIR``."""
    from ledgerclean.session import build_session
    from ledgerclean.sources.tables import read_table

    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("source_dir", help="folder with the raw and master tables")
    parser.add_argument("target_dir", help="folder of the target snapshot store")
    parser.add_argument("--min-customers", type=int, default=1000)
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    args = parser.parse_args(argv)
    spark = build_session()
    raw = RawTables(*(read_table(spark, args.source_dir, n) for n in
                      ["raw_customers", "raw_products", "raw_invoices", "raw_invoice_lines"]))
    rows = migrate(SnapshotStore(spark, args.target_dir), raw,
                   read_table(spark, args.source_dir, "master_customers"),
                   read_table(spark, args.source_dir, "master_products"),
                   args.min_customers, args.as_of)
    rows.show(truncate=False)
    return 0 if succeeded(rows) else 1


if __name__ == "__main__":
    sys.exit(main())
