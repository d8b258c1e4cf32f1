"""Quality rules against a plain count, word by word."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerclean.llm.quality import keep_good_text, quality_metrics
from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {at + step for at, window in enumerate(windows) if often[window] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def check(documents):
    found = Counter(tuple(row) for row in quality_metrics(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed").collect())
    assert found == Counter((doc_id, *counted(text))
                            for doc_id, text in documents.select("doc_id", "text").collect())


def test_counts_match_a_plain_count(documents, odd_documents):
    check(documents)
    check(odd_documents)


def test_bands_reject_repetitive_and_encoded_text(spark):
    draw = random.Random(4)
    # Made up for the test: the same paragraph with a changing number, and encoded noise.
    repetitive = "".join(f"entry {n} of the log says that all is well with it today\n" for n in range(300))
    noise = " ".join(base64.b64encode(draw.randbytes(60)).decode() for _ in range(100))
    rows = spark.createDataFrame([(1, prose(4, 900)), (2, repetitive), (3, noise)], "doc_id long, text string")
    assert {row.doc_id: row.kept for row in quality_metrics(rows).collect()} == {1: True, 2: False, 3: False}


def test_random_letters_and_hex_dumps_are_rejected(spark):
    draw = random.Random(5)
    # Made up for the test: words and dumps without any order.
    words = [" ".join("".join(draw.choices("abcdefghiklmnoprstuvw", weights=range(21, 0, -1), k=6))
                      for _ in range(count)) for count in (400, 900, 8000)]
    dumps = [" ".join(draw.randbytes(4).hex() for _ in range(count)) for count in (300, 900, 6000)]
    rows = spark.createDataFrame(list(enumerate(words + dumps)), "doc_id long, text string")
    assert quality_metrics(rows).where("kept").count() == 0


def test_encoded_stretch_in_a_long_text_is_found(spark):
    draw = random.Random(6)
    # Made up for the test: prose, alone and followed by encoded noise.
    clean = prose(6, 4000)[:24_000]
    noise = "\n".join(base64.b64encode(draw.randbytes(57)).decode() for _ in range(250))
    # One character more than a chunk must not count as a bad chunk.
    rows = spark.createDataFrame([(1, clean), (2, f"{clean}\n{noise}"), (3, clean[:4097])],
                                 "doc_id long, text string")
    assert {row.doc_id: row.kept for row in quality_metrics(rows).collect()} == {1: True, 2: False, 3: True}


def test_kept_rows_keep_all_columns(odd_documents, no_documents):
    clashing = odd_documents.withColumn("kept", F.lit(False)).withColumn("n_words", F.lit("x"))
    kept = keep_good_text(clashing)
    assert kept.schema == clashing.schema
    wanted = quality_metrics(odd_documents).where("kept").select("doc_id")
    assert sorted(map(str, kept.select("doc_id").collect())) == sorted(map(str, wanted.collect()))
    assert quality_metrics(no_documents).count() == keep_good_text(no_documents).count() == 0
