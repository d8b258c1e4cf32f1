"""Boilerplate removal against exact site counts."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from ledgerclean.llm.lines import remove_boilerplate
from .conftest import SCHEMA, prose


def cleaned(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites, pages = defaultdict(set), defaultdict(set)
    for doc_id, text, source in rows:
        if source is not None:
            for line in (text or "").split("\n"):
                sites[line].add(source)
                pages[line].add((doc_id, text))
    # Documents that share an id and a line are told apart by a hash in the library.
    first = {line: min(held, key=lambda page: (page[0] is not None, page[0] or 0)) for line, held in pages.items()}
    found = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not line.strip(" \t\v\f\r") or len(sites[line]) < min_sites
                or first[line] == (doc_id, text)]
        found.append((doc_id, text and "\n".join(kept), len(lines) - len(kept)))
    return found


def check(table, min_sites):
    found = remove_boilerplate(table, min_sites).select("doc_id", "text", "n_removed_lines").collect()
    rows = [tuple(row) for row in table.select("doc_id", "text", "source").collect()]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, cleaned(rows, min_sites)))
    return sum(row.n_removed_lines for row in found)


def test_lines_are_removed_by_their_exact_spread(documents, odd_documents):
    assert check(documents, 4) > 0
    check(documents, 9)
    check(odd_documents, 2)


def test_sites_count_and_not_occurrences(spark):
    often, wide = "one site says this often", "five sites say this"
    rows = [(at, f"{prose(at, 30)}\n{wide if at < 5 else often}", "en",
             f"site{at}" if at < 5 else "site0", None) for at in range(200)]
    found = remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all((wide in row.text, often in row.text) == (row.doc_id == 0, row.doc_id >= 5) for row in found)


def test_pages_lose_a_long_licence_and_a_copied_article_stays_once(spark):
    licence, article = prose(500, 600), f"{prose(501, 60)}\n{prose(502, 60)}"
    rows = [(at, f"{prose(at, 60)}\n{licence}", "en", f"site{at}", None) for at in range(8)]
    rows += [(at, f"{article}\nread on site {at}", "en", f"site{at}", None) for at in range(10, 18)]
    found = {row.doc_id: row.text for row in remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {at: prose(at, 60) if at < 10 else f"read on site {at}" for at, *_ in rows}
    assert found == expected | {0: rows[0][1], 10: rows[8][1]}


def test_columns_and_empty_tables(odd_documents, no_documents):
    clashing = odd_documents.withColumn("text_key", F.lit(1)).withColumn("n_removed_lines", F.lit("x"))
    assert remove_boilerplate(clashing).columns == clashing.columns
    assert remove_boilerplate(no_documents).count() == 0
