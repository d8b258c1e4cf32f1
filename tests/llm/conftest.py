"""Documents for the operators' tests: a made-up table with odd rows, and the given one."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up sentences of random words."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 9))) for _ in range(400)]
    text = draw.choices(vocabulary, k=words)
    return " ".join(word + ("." if place % 11 == 10 else "") for place, word in enumerate(text))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, repeated rows and ids."""
    texts = {
        1: prose(1, 120), 2: prose(1, 120), 3: None, 4: "", 5: " \n\t\n ", 6: "word",
        7: prose(7, 60_000), 8: "é ü x \U0001f600 mixed\x1cspaces\x85here", 9: "a b c d",
        10: "\n".join(["same line here"] * 40), 11: prose(11, 80) + "\n" + prose(12, 90),
        12: "x" * 50_000,
    }
    rows = [(key, text, "en" if key % 2 else "fr", f"site{key % 3}", len(text or ""))
            for key, text in texts.items()]
    rows += [rows[0], rows[0], (11, prose(99, 70), "en", "site1", None),
             (None, prose(5, 70), None, None, None), (None, None, None, None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents(spark, tiny_dir):
    return spark.read.parquet(f"{tiny_dir}/documents.parquet")
