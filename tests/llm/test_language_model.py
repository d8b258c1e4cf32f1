"""Scores against a model computed word by word, and on held-out text."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerclean.llm import language_model
from ledgerclean.llm.language_model import ADDED, STRENGTH, score_texts


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


def scored(rows: list[tuple]) -> Counter:
    training = [tokens(text) for _, text, held_out in rows if not held_out]
    words = Counter(word for text in training for word in text)
    pairs = Counter(pair for text in training for pair in zip(["", *text], text))
    total = sum(words.values())

    def chance(word: str) -> float:
        return (words[word] + ADDED) / (total + ADDED * (len(words) + 1))

    found = Counter()
    for doc_id, text, held_out in rows:
        text = tokens(text)
        base = sum(math.log10(chance(word)) for word in text)
        score = sum(math.log10((pairs[before, word] + STRENGTH * chance(word)) / (words[before] + STRENGTH))
                    for before, word in zip(["", *text], text))
        found[doc_id, held_out, len(text), sum(word in words for word in text), total,
              f"{base:.4f}", f"{score:.4f}"] += 1
    return found


@pytest.mark.parametrize("block", [1 << 12, 8 << 20])
def test_scores_match_a_plain_model(documents, odd_documents, block, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block)
    for table in (documents, odd_documents):
        chosen = table.select("doc_id", "text", F.coalesce(F.col("doc_id") % 5 == 0, F.lit(True)).alias("held_out"))
        found = Counter((*row[:5], f"{row.base_score:.4f}", f"{row.score:.4f}")
                        for row in score_texts(chosen).collect())
        assert found == scored([tuple(row) for row in chosen.collect()])


def test_model_beats_word_frequencies_on_held_out_text(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = documents.select("doc_id", "text", (F.col("doc_id") % 10 == 0).alias("held_out"))
    base, score = score_texts(held_out).where("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    assert score > base


def test_no_documents(no_documents):
    assert score_texts(no_documents.withColumn("held_out", F.lit(False))).count() == 0
