"""Language identification by its accuracy on documents held out from training."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from ledgerclean.llm import languages
from ledgerclean.llm.languages import identify_languages, learn_languages, letter_vector, profiles
from .conftest import prose


def test_held_out_documents_get_their_language(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    found = identify_languages(documents.where(held_out), learn_languages(documents.where(~held_out)))
    right = found.join(documents, "doc_id").where("lang_pred = lang").count()
    assert right > 0.97 * found.count()


def test_odd_documents(odd_documents, no_documents):
    prototypes = learn_languages(odd_documents)
    assert set(prototypes) == {"en", "fr"}
    found = identify_languages(odd_documents.withColumn("score", F.lit("x")), prototypes).collect()
    assert len(found) == odd_documents.count()
    for row in found:
        assert 0 <= row.score <= 1 and row.lang_pred in ("en", "fr", "und")
        assert (row.lang_pred == "und") == (row.doc_id in (3, 4, 5) or row.doc_id is None and row.score == 0)
    assert learn_languages(no_documents) == {}
    assert {row.lang_pred for row in identify_languages(odd_documents, {}).collect()} == {"und"}
    assert identify_languages(no_documents, prototypes).count() == 0


def test_long_texts_are_profiled_in_parts(monkeypatch):
    texts = [prose(1, 500), "", prose(2, 20), "a", prose(3, 300)]
    whole = profiles(texts)
    monkeypatch.setattr("ledgerclean.llm.languages.PART", 100)
    assert (profiles(texts) == whole).all()


def brute_force(text: str) -> np.ndarray:
    letters = "".join(sign if sign.isalpha() else " " for sign in text.lower()).split()
    line = " " + " ".join(letters) + " " if letters else ""
    total = np.zeros(languages.DIMENSIONS)
    for at in range(len(line) - 2):
        one, two, three = (letter_vector(ord(sign)).astype(float) for sign in line[at:at + 3])
        total += np.roll(one, 2) * np.roll(two, 1) * three
    return total


def test_profiles_are_sums_over_letter_sequences(monkeypatch):
    texts = ["Ab\u00bdc d1e", "\u00bd \u00b2 12 _", "", "\u4e00\u4e8c\u4e09 \u4e00", "aaaa", prose(4, 60)]
    expected = np.array([brute_force(text) for text in texts])
    assert (profiles(texts) == expected).all()
    groups = np.array([1, 0, 1, 0, 1, 0])
    monkeypatch.setattr(languages, "TABLE", 1)
    assert (profiles(texts) == expected).all()
    assert (profiles(texts, groups) == [expected[groups == group].sum(axis=0) for group in (0, 1)]).all()


def test_numerals_alone_have_no_language(spark):
    learned = learn_languages(spark.createDataFrame([("uno dos", "es")], "text string, lang string"))
    texts = spark.createDataFrame([(1, "\u00bd \u00b2 \u00bd"), (2, "12"), (3, "\u00bd dos")], "doc_id long, text string")
    assert {row.doc_id: row.lang_pred for row in identify_languages(texts, learned).collect()} == {
        1: "und", 2: "und", 3: "es"}


def test_many_short_texts_in_a_large_alphabet_need_little_memory():
    """Made-up texts of random Chinese characters."""
    draw = random.Random(1)
    texts = ["".join(chr(0x4E00 + draw.randrange(8000)) for _ in range(50)) for _ in range(7000)]
    tracemalloc.start()
    found = profiles(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[77] == brute_force(texts[77])).all() and peak < 500 << 20
