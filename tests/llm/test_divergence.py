"""Vocabulary of sources, against a term-by-term computation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from ledgerclean.llm import divergence

from tests.llm.conftest import SCHEMA, prose


def brute_force(rows: list[tuple], top: int = 200) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    used, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [term.translate(lower) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    result = set()
    for lang, documents in holders.items():
        kept = [term for term, count in documents.items() if count >= 3]
        groups = {source: used[key, source] for key, source in used if key == lang}
        groups[None] = sum(groups.values(), Counter())

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 1) // (total + len(kept)) for term in kept}

        p = {source: shares(counts) for source, counts in groups.items()}
        for source in groups.keys() - {None}:
            pair = [(-sum((p[source][term] - q) ** 2 // q for term, q in p[other].items()), other.encode(), other)
                    for other in groups.keys() - {None, source}]
            term = [(-((p[source][term] - q) ** 2 // q), term.encode(), term) for term, q in p[None].items()
                    if groups[source][term] and p[source][term] > q]
            for part, items in (("pair", pair), ("term", sorted(term)[:top])):
                result |= {(lang, source, part, item, -value, rank)
                           for rank, (value, _, item) in enumerate(sorted(items), 1)}
    return result


def collected(result) -> list[tuple]:
    return [tuple(row) for row in result.select("lang", "source", "part", "item", "value", "rank").collect()]


def test_odd_documents(spark, odd_rows, odd_documents, no_documents):
    rows = collected(divergence.source_divergence(odd_documents))
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force(odd_rows)
    assert collected(divergence.source_divergence(no_documents)) == []


def test_many_sources(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TREE_ELEMENTS", 500)
    rows = [(key, prose(key % 40, 60) + " Été ÉTÉ", "en" if key % 5 else None,
             f"site{key % 13 if key % 3 else 0}", 0) for key in range(300)]
    rows += [(300, "rare", "xx", "a", 0), (301, "", "xx", "b", 0), (302, "123 _", "en", "no-terms", 0)]
    assert set(collected(divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)))) == brute_force(rows)


def test_given_documents(documents):
    rows = [(row["doc_id"], row["text"], row["lang"], row["source"]) for row in documents.collect()]
    assert set(collected(divergence.source_divergence(documents))) == brute_force(rows)
