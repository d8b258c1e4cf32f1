"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerclean.llm import near_duplicates
from ledgerclean.llm.near_duplicates import drop_near_duplicates, duplicate_classes, prefix_length
from .conftest import SCHEMA, prose


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset([tuple(words)] if 0 < len(words) < 5 else zip(*[words[at:] for at in range(5)]))


def all_pairs(rows: list[tuple]) -> list[tuple]:
    """(doc_id, class_id, n_links) of every row, from every pair."""
    sets = [shingles(text) for _, text in rows]
    links = [[other for other in range(len(rows)) if other != at
              and (sets[at] == sets[other]
                   or 5 * len(sets[at] & sets[other]) >= 4 * len(sets[at] | sets[other]))]
             for at in range(len(rows))]
    labels = [*range(len(rows))]
    for start in range(len(rows)):
        if labels[start] == start:
            pending = [start]
            while pending:
                at = pending.pop()
                for other in links[at]:
                    if labels[other] > start:
                        labels[other] = start
                        pending.append(other)
    first = {}
    for at, label in enumerate(labels):
        if rows[at][0] is not None:
            first[label] = min(first.get(label, rows[at][0]), rows[at][0])
    return [(rows[at][0], first.get(labels[at]), len(links[at])) for at in range(len(rows))]


def check(table):
    found = duplicate_classes(table).select("doc_id", "class_id", "n_links").collect()
    rows = [tuple(row) for row in table.select("doc_id", "text").collect()]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, all_pairs(rows)))


def test_classes_match_all_pairs(documents):
    check(documents)


def test_odd_documents(odd_documents, no_documents):
    check(odd_documents.where("doc_id is not null"))
    assert duplicate_classes(odd_documents).count() == odd_documents.count()
    assert duplicate_classes(no_documents).count() == 0


def copies(count: int) -> list[tuple]:
    """Made-up near copies of one text: each has a few words changed."""
    draw, words = random.Random(3), prose(1, 300).split()
    rows = []
    for doc_id in range(count):
        changed = words.copy()
        for _ in range(draw.randint(0, 6)):
            changed[draw.randrange(len(words))] = f"w{draw.randrange(10 ** 6)}"
        rows.append((doc_id, " ".join(changed), "en", "site", None))
    return rows


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 30)
    check(spark.createDataFrame(copies(150), SCHEMA))


def test_one_document_of_each_class_stays(spark, odd_rows):
    rows = spark.createDataFrame(odd_rows + [(1000 + row[0], *row[1:]) for row in copies(40)], SCHEMA)
    clashing = rows.withColumn("text_key", F.lit("x")).withColumn("kept_id", F.lit("y"))
    kept = drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    # The null texts and those without words are one class, and its first row has a null id.
    wanted = {row.class_id for row in duplicate_classes(rows).collect()} | {None}
    assert {row.doc_id for row in kept.collect()} == wanted
    assert duplicate_classes(kept).where("n_links > 0").count() == 0


def test_prefixes_reach_the_recall():
    length = prefix_length(0.8, 0.999)
    assert 1 - (1 - 0.8 ** length) ** near_duplicates.TRIES >= 0.999
    assert 1 - (1 - 0.8 ** (length + 1)) ** near_duplicates.TRIES < 0.999
