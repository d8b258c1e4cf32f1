"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from ledgerclean.llm.near_duplicates import duplicate_classes
from ledgerclean.llm.quality import quality_metrics


def test_stages_take_effect_in_order(spark, documents, tiny_dir):
    docs = {"": documents}
    for name, stage in corpus_pipeline.STAGES:
        docs[name] = stage(spark, [*docs.values()][-1], tiny_dir).persist()
    for name in [*docs][:-1]:
        assert docs[name].columns == documents.columns
    kept = {row.doc_id for row in quality_metrics(documents).where("kept").collect()}
    assert {row.doc_id for row in docs["quality_rules"].collect()} == kept
    assert docs["line_dedup"].count() == len(kept)
    assert docs["line_dedup"].where("n_chars != length(text)").count() == 0
    unique = docs["near_duplicate_removal"]
    assert duplicate_classes(unique).where("n_links > 0").count() == 0
    assert unique.count() == duplicate_classes(docs["line_dedup"]).select("class_id").distinct().count()
    mixed = {row.doc_id for row in docs["source_mixing"].collect()}
    assert {row.doc_id for row in docs["batch_packing"].collect()} == mixed


def test_stages_accept_no_documents(spark, documents, tiny_dir):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tiny_dir)
    assert docs.count() == 0


def test_run_returns_the_last_stage(spark, tiny_dir):
    assert corpus_pipeline.run(spark, tiny_dir).columns[-2:] == ["batch_id", "slot"]
