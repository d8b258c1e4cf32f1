"""Plan shapes and skew: what must stay true when the data is large.

The rows below are made up for the tests: one placeholder phone is held by
a third of all customers, and chains of copies link the rest.
"""

from __future__ import annotations

import datetime as dt
from threading import Barrier

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerclean.functions import text
from ledgerclean.operators import load, profile, resolve, rules, standardize
from ledgerclean.plans import sales, transform
from ledgerclean.schemas import RAW_CUSTOMERS
from ledgerclean.sources.store import SnapshotStore


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_candidate_pairs_use_an_equi_join(spark):
    plan = physical_plan(sales.duplicate_candidate_pairs(spark, data_dir("sf0.01")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_resolution_runs_without_python(spark):
    d = data_dir("sf0.01")
    for name in ["golden_customers", "master_customer_sales", "quality_issues",
                 "duplicate_review_queue", "rank_survivors"]:
        plan = physical_plan(getattr(sales, name)(spark, d))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_parquet_scans_read_only_needed_columns(spark):
    plan = physical_plan(sales.invoices_with_customer(spark, data_dir("sf0.01")))
    assert "ReadSchema" in plan
    assert "created_at" not in plan and "address" not in plan


def test_lines_are_remapped_without_a_shuffle(spark):
    """The few products that moved are sent to the lines, not the lines to them."""
    res = transform.resolve_entities(sales.raw_tables(spark, data_dir("sf0.01")))
    plan = physical_plan(transform.remapped_lines(res))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lines_are_not_sorted_to_find_their_invoice(spark):
    lines = spark.createDataFrame([(1, 7, 3, 2, 5, 0, 10), (2, 8, 3, 2, 5, 0, 10), (3, None, 3, 2, 5, 0, 10)],
                                  "line_id long, invoice_id long, product_id long, quantity int,"
                                  " unit_price long, discount long, line_total long")
    invoices = spark.createDataFrame([(7, 70)], "invoice_id long, customer_sk long")
    products = spark.createDataFrame([(3, 30)], "survivor_id long, product_sk long")
    decided = load.line_decisions(lines, invoices, products)
    assert "ShuffledHashJoin [invoice_id" in physical_plan(decided)
    assert {(r.line_id, r.customer_sk, r.product_sk, r.reason) for r in decided.collect()} == {
        (1, 70, 30, None), (2, None, 30, "parent_rejected"), (3, None, 30, "parent_rejected")}


def test_records_are_not_sorted_to_find_their_cluster(spark):
    clean = standardize.clean_customers(hot_customers(spark, 30))
    golden = resolve.golden_customers(clean, resolve.cluster_customers(clean))
    assert "ShuffledHashJoin [customer_id" in physical_plan(golden)


def test_rows_without_an_issue_are_dropped_first(spark):
    """The array of issues is built only for rows that have one."""
    lines = spark.createDataFrame([(1, 2, 5, 0, 10), (2, 0, 5, 0, 0), (3, 2, 5, 0, 11)],
                                  "line_id long, quantity int, unit_price int, discount int, line_total int")
    money = {name: F.col(name).cast("decimal(18,2)") for name in ["unit_price", "discount", "line_total"]}
    issues = rules.check_line_amounts(lines.withColumns(money))
    assert "Filter isnotnull(coalesce(CASE" in physical_plan(issues)
    assert {(r.source_id, r.rule) for r in issues.collect()} == {(2, "not_positive"), (3, "mismatch")}


def test_only_texts_with_white_space_to_collapse_are_rewritten(spark):
    """Every white-space character is still found, alone, in a run and at the ends."""
    rows = [(f"{c}{a}{c}é{c}{c}b{c}", f"{a} é b") for c in text.WS_CHARS for a in "aü"]
    cleaned = spark.createDataFrame([*rows, ("a b", "a b"), (" ", None)], "raw string, expected string").select(
        text.clean_text("raw").alias("found"), "expected")
    assert "CASE WHEN (Contains(" in physical_plan(cleaned)
    assert cleaned.where(~F.col("found").eqNullSafe(F.col("expected"))).count() == 0


def test_target_tables_are_written_at_the_same_time(spark, monkeypatch):
    both, stage = Barrier(2, timeout=120), SnapshotStore.stage

    def waiting(self, name, *args, **kwargs):
        if name in ("customers", "lines"):
            both.wait()
        return stage(self, name, *args, **kwargs)

    monkeypatch.setattr(SnapshotStore, "stage", waiting)
    counts = {r.table_name: r.row_count for r in sales.load_dataset(spark, data_dir("sf0.001")).collect()}
    assert counts["customers"] > 0 and counts["lines"] > 0


def test_source_and_target_are_summarized_at_the_same_time(spark, monkeypatch):
    both = Barrier(2, timeout=120)
    for name in ["source_summary", "target_summary"]:
        def waiting(*args, summary=getattr(sales, name)):
            both.wait()
            return summary(*args)
        monkeypatch.setattr(sales, name, waiting)
    assert sales.before_after_comparison(spark, data_dir("sf0.001")).count() == 5


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        outs = []
        for n in ["3", "11"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outs.append(sorted(tuple(r) for r in sales.master_customer_sales(spark, d).collect()))
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def hot_customers(spark, n=300):
    rows = []
    for i in range(1, n + 1):
        phone = "0988888888" if i % 3 == 0 else f"09{i:08d}"
        doc = f"17{(i // 2):08d}"            # pairs share a document
        email = f"c{(i + 1) // 2}@mail.test" if i % 5 else None  # and overlapping emails
        rows.append((i, doc, "ana", "ruiz", email, phone) + (None,) * 5
                    + (dt.datetime(2024, 1, 1), None))
    return spark.createDataFrame(rows, RAW_CUSTOMERS)


def test_hot_key_cluster_and_ranks(spark):
    raw = hot_customers(spark)
    clean = standardize.clean_customers(raw)
    clusters = resolve.cluster_customers(clean)
    sizes = sorted((r["count"] for r in clusters.groupBy("cluster_id").count().collect()),
                   reverse=True)
    assert sizes[0] >= 100           # everyone with the placeholder, and their chains
    ranks = resolve.rank_survivors(clean, clusters)
    per_cluster = ranks.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("survivor_rank").alias("top"),
        F.countDistinct("survivor_rank").alias("distinct"))
    assert per_cluster.where((F.col("n") != F.col("top")) |
                             (F.col("n") != F.col("distinct"))).count() == 0
    golden = resolve.golden_customers(clean, clusters)
    assert golden.count() == len(sizes)
    assert sum(len(r.member_ids) for r in golden.collect()) == 300


def test_hot_key_pairs_are_all_there(spark):
    raw = hot_customers(spark)
    pairs = profile.duplicate_candidate_pairs(raw)
    hot = pairs.where("match_phone").count()
    assert hot == 100 * 99 // 2


def test_pairs_are_not_shuffled_once_made(spark):
    """Made-up customers and their copies share several keys, and still make one pair."""
    raw = hot_customers(spark, 30)
    pairs = profile.duplicate_candidate_pairs(raw.unionByName(
        raw.withColumn("customer_id", F.col("customer_id") + 30)))
    assert pairs.count() == pairs.select("customer_id_a", "customer_id_b").distinct().count()
    assert pairs.where("match_document and match_email and match_phone").count() >= 24
    steps = physical_plan(pairs)
    assert steps.index("Join") < steps.index("Exchange")


def test_common_keys_are_paired_in_blocks(spark):
    raw = hot_customers(spark)
    whole = {tuple(row) for row in profile.duplicate_candidate_pairs(raw).collect()}
    assert {tuple(row) for row in profile.duplicate_candidate_pairs(raw, block_size=7).collect()} == whole


def test_likely_pairs_are_counted_without_being_made(spark):
    """Made-up customers that agree in every combination of keys and sounds."""
    names = ["Robert", "Rupert", "Robart", "Rubin", "", "Ana", "Ane", "Anton", None, "Bobert"]
    rows = [(at, [None, "171", "172"][at % 3 if at % 5 else 0], names[at * 7 % 10], None,
             [None, "a@x.test", "b@x.test"][at // 3 % 3], [None, "0991234567", "0997654321"][at // 9 % 3])
            for at in range(240)]
    raw = spark.createDataFrame(
        rows, "customer_id long, document string, first_name string, last_name string, email string, phone string")
    scored = profile.score_duplicate_pairs(profile.duplicate_candidate_pairs(raw))
    likely = scored.where(F.col("class") != profile.CLASS_MANUAL).count()
    counted = profile.likely_pair_count(raw)
    assert likely > 1000 and counted.first()[0] == likely
    assert "Join" not in physical_plan(counted)
