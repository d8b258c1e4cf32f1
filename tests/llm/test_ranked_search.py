"""Ranked search against scoring every document."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from ledgerclean.llm import ranked_search

from tests.llm.conftest import SCHEMA, prose


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return [term.translate(lower) for term in
                re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    documents = [(row[0], Counter(terms(row[1]))) for row in rows]
    filled = sum(1 for _, held in documents if held)
    length = sum(sum(held.values()) for _, held in documents)
    holders = Counter(term for _, held in documents for term in held)
    result = []
    for item, text in dict.fromkeys(items):
        scored = []
        for doc_id, held in documents:
            damper = 25 + 75 * sum(held.values()) * filled // length if held else 0
            score = sum(floor(1000 * log((2 * filled + 2) / (2 * holders[term] + 1)))
                        * (10**9 * held[term] // (1000 * held[term] + 8 * damper))
                        for term in terms(text) if term in held)
            if score:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda one: (one[0], one[1], one[2] or 0))
        result += [(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:10], 1)]
    return sorted(result, key=lambda row: row[:2])


def ranked(spark, documents, items):
    found = ranked_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    return sorted((tuple(row) for row in found.collect()), key=lambda row: row[:2])


def test_odd_documents(spark, odd_rows, odd_documents, no_documents):
    items = [(1, prose(1, 30)), (2, "WORD word é"), (3, None), (4, ""), (5, "nowhere-to-be-found 77"),
             (6, prose(7, 500)), (1, prose(1, 30)), (7, "x" * 50_000)]
    assert ranked(spark, odd_documents, items) == brute_force(odd_rows, items)
    assert ranked(spark, no_documents, items) == []
    assert ranked(spark, odd_documents, [(1, None)]) == []


@pytest.mark.parametrize("query_bytes", [1 << 20, 2000])
def test_many_documents_and_ties(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "TREE_CELLS", 200_000)
    rows = [(key, prose(key % 700, 20 + key % 90), "en", "site", 0) for key in range(2000)]
    items = [(key, prose(key, 25)) for key in range(0, 900, 20)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert ranked(spark, documents, items) == brute_force(rows, items)


def test_given_benchmark(spark, documents, tiny_dir):
    items = [tuple(row) for row in spark.read.parquet(f"{tiny_dir}/benchmark.parquet").select("item_id", "text").collect()]
    rows = [(row["doc_id"], row["text"]) for row in documents.collect()]
    assert ranked(spark, documents, items) == brute_force(rows, items)
