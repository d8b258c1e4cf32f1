"""The load job: upsert a transform result into the target, idempotently.

``plan_load`` is pure: it derives every target, quarantine, lineage and
audit table from a transform result and the stored target.  ``load_dataset``
materializes the decisions once (written under the shared folder),
commits all tables through a ``SnapshotStore`` in one version, and returns
the plan.  Parents are decided before children (customers and products,
then invoices, then lines).  A rerun on the same input inserts nothing: it
judges unique values against the target that the first run on that input saw,
so a value freed by that run's updates is not given away.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerclean.operators import load as L
from ledgerclean.operators import masters as M
from ledgerclean.plans.transform import TransformResult
from ledgerclean.session import cut_lineage, together, written
from ledgerclean.sources.store import SnapshotStore

# Target tables whose load step has another name.
STEPS = {"customer_lineage": "lineage"}
ISSUE_KEY = ["entity", "source_id", "field", "rule", "detail"]


@dataclass
class StoredTarget:
    """The target as it stands before a load."""
    customers: DataFrame
    products: DataFrame
    invoices: DataFrame | None = None
    lines: DataFrame | None = None
    lineage: DataFrame | None = None
    consolidations: DataFrame | None = None
    issues: DataFrame | None = None


@dataclass
class LoadPlan:
    """Every table a load decides or writes."""
    customer_decisions: DataFrame
    product_decisions: DataFrame
    customer_keys: DataFrame
    product_keys: DataFrame
    customers: DataFrame
    products: DataFrame
    invoice_decisions: DataFrame
    line_decisions: DataFrame
    invoices: DataFrame
    lines: DataFrame
    loaded_invoices: DataFrame
    loaded_lines: DataFrame
    rejects: DataFrame
    lineage: DataFrame
    consolidations: DataFrame
    issues: DataFrame
    statistics: DataFrame
    reconciliation: DataFrame

    def constraints(self) -> DataFrame:
        return L.enforce_constraints(self.customer_decisions, self.product_decisions)

    def load_error_gate(self) -> DataFrame:
        return L.load_error_gate(self.statistics)

    def tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "invoices": self.loaded_invoices, "lines": self.loaded_lines,
                "customer_lineage": self.lineage, "consolidations": self.consolidations,
                "issues": self.issues}


def member_crosswalk(golden_customers: DataFrame) -> DataFrame:
    """``(source_id, survivor_id)`` from golden member lists."""
    return golden_customers.select(F.explode("member_ids").alias("source_id"), "survivor_id")


def upserted_products(decided: DataFrame, stored: DataFrame, run_ts: Column | None = None,
                      materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Surrogate keys of the accepted products, and the product table after the run."""
    run_ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    accepted = decided.where(F.col("reason").isNull()).drop("reason")
    keys = L.assign_surrogate_keys(accepted, stored, "source_product_id", "product_sk")
    keys = written(keys) if materialize else keys
    return keys, L.upsert_masters(accepted, keys, stored, "source_product_id", "product_sk",
                                  L.PRODUCT_COLUMNS, run_ts, casts={"price": "decimal(12,2)"})


def plan_load(result: TransformResult, stored: StoredTarget, run_ts: Column | None = None,
              customer_xwalk: DataFrame | None = None, materialize: bool = False,
              judged: StoredTarget | None = None) -> LoadPlan:
    """Decide and build every target table for one load.

    ``judged`` holds the masters against which unique values are checked, if
    they are not the stored ones.
    """
    judged = judged or stored
    run_ts = run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz")
    keep = written if materialize else lambda df: df

    def decided_customers() -> tuple[DataFrame, DataFrame, DataFrame]:
        decided = keep(L.customer_decisions(result.golden_customers, judged.customers))
        accepted = decided.where(F.col("reason").isNull()).drop("reason")
        return decided, accepted, keep(L.assign_surrogate_keys(
            accepted, stored.customers, "source_customer_id", "customer_sk"))

    def decided_products() -> tuple[DataFrame, DataFrame, DataFrame]:
        decided = keep(L.product_decisions(result.golden_products, judged.products))
        return decided, *upserted_products(decided, stored.products, run_ts, materialize)

    (cdec, acc_c, ckeys), (pdec, pkeys, products) = together(
        result.invoices.sparkSession, decided_customers, decided_products)
    customers = L.upsert_masters(acc_c, ckeys, stored.customers, "source_customer_id",
                                 "customer_sk", L.CUSTOMER_COLUMNS, run_ts)
    idec = keep(L.invoice_decisions(result.invoices, ckeys, stored.invoices))
    inv = L.split_invoices(idec)
    ldec = keep(L.line_decisions(result.lines, inv.accepted, pkeys))
    lin = L.split_lines(ldec)
    loaded_invoices = L.upsert_by_key(stored.invoices, inv.accepted, ["invoice_id"], True)
    loaded_lines = L.upsert_by_key(stored.lines, lin.accepted, ["line_id"], True)
    rejects = L.quarantine_rejects(cdec, pdec, inv.rejected, lin.rejected)
    xwalk = customer_xwalk if customer_xwalk is not None else member_crosswalk(
        result.golden_customers)
    lineage = L.upsert_by_key(stored.lineage, L.customer_lineage(xwalk, ckeys),
                              ["customer_id"], True)
    consolidations = L.upsert_by_key(stored.consolidations,
                                     L.consolidation_audit(acc_c, ckeys), ["survivor_id"], True)
    issues = L.upsert_by_key(stored.issues, result.issues, ISSUE_KEY)
    target = {"customers": customers, "products": products, "invoices": loaded_invoices,
              "lines": loaded_lines, "customer_lineage": lineage}
    measured = {name: df.agg(*L.target_measures(name)) for name, df in target.items()}
    stats = L.load_statistics(measured, cdec, pdec, idec, ldec, result.golden_customers, result.issues,
                              stored.invoices, stored.lines)
    recon = L.reconcile_target(result.golden_customers, result.golden_products,
                               result.invoices, result.lines, customers, products,
                               loaded_invoices, loaded_lines, measured)
    return LoadPlan(cdec, pdec, ckeys, pkeys, customers, products, idec, ldec,
                    inv.accepted, lin.accepted, loaded_invoices, loaded_lines, rejects,
                    lineage, consolidations, issues, stats, recon)


def input_key(result: TransformResult) -> str:
    """A fingerprint of the golden records, equal for equal input."""
    parts = [df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))).first()
             for df in (result.golden_customers, result.golden_products)]
    return "/".join(str(value) for part in parts for value in part)


def base_version(store: SnapshotStore, key: str) -> int:
    """The version that the first of the latest loads of the same input saw."""
    loads = store.read_log("load_inputs")
    last = loads.orderBy(F.desc("run_id")).first() if loads is not None else None
    return last["base_version"] if last and last["input_key"] == key else store.version()


def stored_target(store: SnapshotStore, customers: DataFrame, products: DataFrame,
                  version: int | None = None) -> StoredTarget:
    """The committed target of ``store``, or the given masters before a first load."""
    def masters(name: str, fallback: DataFrame) -> DataFrame:
        df = store.read(name, version)
        return fallback if df is None else df.drop("action").select(*fallback.columns)
    return StoredTarget(masters("customers", customers), masters("products", products),
                        store.read("invoices"), store.read("lines"),
                        store.read("customer_lineage"), store.read("consolidations"),
                        store.read("issues"))


def overwritten_values(customers: DataFrame, products: DataFrame,
                       stored: StoredTarget) -> DataFrame:
    """Every stored master value that the upserted ``customers`` and ``products`` change."""
    return M.master_changes(
        "customer", customers, stored.customers, "customer_sk", "source_customer_id",
        L.CUSTOMER_COLUMNS).unionByName(M.master_changes(
            "product", products, stored.products, "product_sk", "source_product_id",
            L.PRODUCT_COLUMNS))


def realign_masters(store: SnapshotStore, stored: StoredTarget, customer_xwalk: DataFrame,
                    product_xwalk: DataFrame) -> DataFrame:
    """Move every stored master to its present survivor and retire masters
    that turned out to be the same customer or product.

    All tables that hold a retired key get the kept one.  ``retired_keys``
    names the present replacement of every key ever retired.
    """
    entities = [("customer", "customers", customer_xwalk), ("product", "products", product_xwalk)]
    tables = {name: df for name, df in [
        ("customers", stored.customers), ("products", stored.products), ("invoices", stored.invoices),
        ("lines", stored.lines), ("customer_lineage", stored.lineage),
        ("consolidations", stored.consolidations)] if df is not None}
    retired_before = store.read("retired_keys")
    moved, retired = [], []
    for entity, name, xwalk in entities:
        sk, source_id = f"{entity}_sk", f"source_{entity}_id"
        moves = cut_lineage(M.realignment(entity, tables[name], xwalk, sk, source_id))
        gone = moves.where("master_sk != kept_sk").select("entity", "master_sk", "kept_sk")
        tables[name] = M.realigned_masters(tables[name], moves, sk, source_id)
        for other, df in tables.items():
            if other != name and sk in df.columns:
                tables[other] = M.repointed(df, gone, sk)
        if retired_before is not None:
            retired.append(M.repointed(retired_before.where(F.col("entity") == entity), gone, "kept_sk"))
        retired.append(gone)
        moved.append(moves)
    tables["retired_keys"] = reduce(DataFrame.unionByName, retired)
    # The next load judges unique values against the realigned masters.
    inputs = store.spark.createDataFrame([("realigned", store.version())],
                                         "input_key string, base_version long")
    store.commit(tables, {"load_inputs": inputs})
    return moved[0].unionByName(moved[1])


def load_dataset(store: SnapshotStore, result: TransformResult, customers: DataFrame,
                 products: DataFrame, customer_xwalk: DataFrame | None = None,
                 run_ts: Column | None = None) -> LoadPlan:
    """Load ``result`` into the target kept in ``store`` and commit it.

    ``customers`` and ``products`` are the masters to start from when the
    store has no committed target yet.  Each target table is written into
    the next store version and read back; rows and sums are measured while they are
    written, for the statistics and the reconciliation; the version is published last, so a
    stopped load leaves the previous target in place.  The tables of ``result``
    are read several times and should be written ones.
    """
    stored = stored_target(store, customers, products)
    key = input_key(result)
    base = base_version(store, key)
    plan = plan_load(result, stored, run_ts, customer_xwalk, materialize=True,
                     judged=stored_target(store, customers, products, base))
    tables, measured, took = {}, {}, {}

    def stage(name: str, df: DataFrame) -> None:
        start = time.monotonic()
        if name in L.TARGET_MEASURES:
            seen = Observation()
            tables[name] = store.stage(name, df, observation=seen, measures=L.target_measures(name))
            measured[name] = store.spark.range(1).select(
                *[F.lit(value).alias(key) for key, value in seen.get.items()])
        else:
            tables[name] = store.stage(name, df)
        took[STEPS.get(name, name)] = int(1000 * (time.monotonic() - start))

    log = partial(store.stage, log=True)
    rejects, *_ = together(store.spark, partial(log, "rejects", plan.rejects),
                           *[partial(stage, name, df) for name, df in plan.tables().items()])
    inputs = store.spark.createDataFrame([(key, base)], "input_key string, base_version long")
    changes = overwritten_values(tables["customers"], tables["products"], stored)
    durations = F.create_map(*[F.lit(part) for step in took.items() for part in step])
    statistics = L.load_statistics(
        measured, plan.customer_decisions, plan.product_decisions, plan.invoice_decisions,
        plan.line_decisions, result.golden_customers, result.issues, stored.invoices, stored.lines)
    checks = L.reconcile_target(
        result.golden_customers, result.golden_products, result.invoices, result.lines,
        tables["customers"], tables["products"], tables["invoices"], tables["lines"], measured)
    stats, recon, *_ = together(
        store.spark, partial(log, "load_statistics", statistics.withColumn(
            "duration_ms", F.element_at(durations, F.col("step")).cast("long"))),
        partial(log, "check_results", checks),
        partial(log, "master_changes", changes), partial(log, "load_inputs", inputs))
    store.publish(list(tables), ["rejects", "master_changes", "load_inputs", "load_statistics",
                                  "check_results"])
    return LoadPlan(plan.customer_decisions, plan.product_decisions, plan.customer_keys,
                    plan.product_keys, tables["customers"], tables["products"],
                    plan.invoice_decisions, plan.line_decisions, plan.invoices, plan.lines,
                    tables["invoices"], tables["lines"], rejects,
                    tables["customer_lineage"], tables["consolidations"],
                    tables["issues"], stats.drop("duration_ms"), recon)


def committed_counts(store: SnapshotStore, plan: LoadPlan) -> DataFrame:
    """``(table_name, row_count)`` of the committed target tables, and the
    rejections of this load."""
    spark = store.spark
    parts = []
    for name in ["customers", "products", "invoices", "lines", "rejects",
                 "customer_lineage", "consolidations", "issues"]:
        df = plan.rejects if name == "rejects" else store.read(name)
        part = (df.agg(F.count(F.lit(1)).alias("row_count")) if df is not None
                else spark.range(1).select(F.lit(0).cast("long").alias("row_count")))
        parts.append(part.select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
