"""Column rules on literal inputs, including odd Unicode."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ledgerclean.functions import text as T
from ledgerclean.functions.json import integer_from_text, json_root_kind, money_from_text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("raw, expected", [
    ("\t north   gate\u00a0road ", "north gate road"), ("\u2003wide\u2003", "wide"),
    ("\n\r", None), (None, None), ("MiXed", "MiXed"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, T.clean_text, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("HELGA ingrid", "Helga Ingrid"), ("PEDRO DE LA TORRE", "Pedro de la Torre"),
    ("los olmos", "Los Olmos"), ("\u00a0tim\u2003burr", "Tim Burr"),
    ("d'ARC", "D'arc"), ("smith-jones", "Smith-jones"), ("ÉMILE", "Émile"), (None, None),
])
def test_normalize_name(spark, raw, expected):
    assert one(spark, T.normalize_name, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("(02) 600.41", "0260041"), ("n° 7", "7"), ("٣٤", "٣٤"), ("--", None), (None, None),
])
def test_digits_only(spark, raw, expected):
    assert one(spark, T.digits_only, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    (" Info@Shop.Example", "info@shop.example"), ("sales at shop.example", None),
    ("in fo@shop.example", "info@shop.example"), ("one@two@three.example", None),
    ("   ", None), (None, None),
])
def test_clean_email(spark, raw, expected):
    assert one(spark, T.clean_email, raw) == expected


def test_email_shape_has_no_white_space(spark):
    made = [f"a{space}b@c.example" for space in T.WS_CHARS] + ["ab@c.example"]
    rows = spark.createDataFrame([(text,) for text in made], "v string").where(T.is_email("v"))
    assert [row.v for row in rows.collect()] == ["ab@c.example"]


def test_checking_an_email_costs_little_more_than_a_plain_pattern(spark):
    texts = spark.range(300_000).select(F.format_string("customer.number%d@mail.shop.example", "id").alias("v"))
    texts = texts.repartition(4).cache()

    def seconds(check):
        took = []
        for _ in range(4):
            start = time.perf_counter()
            assert texts.where(check).count() == 300_000
            took.append(time.perf_counter() - start)
        return min(took)

    try:
        texts.count()
        assert seconds(T.clean_email("v").isNotNull()) < 4 * seconds(F.col("v").rlike("^[^@]+@[^@]+[.][^@]+$"))
    finally:
        texts.unpersist()


@pytest.mark.parametrize("normalize, words, expected", [
    (T.normalize_status, ["Activo", " a", "TRUE", "Si", "whatever", None], "ACTIVO"),
    (T.normalize_status, ["INACTIVO ", "i", "False", "NO", "0"], "INACTIVO"),
    (T.normalize_invoice_status, ["PAGADA", "pagada "], "PAGADA"),
    (T.normalize_invoice_status, ["whatever", None, ""], "EMITIDA"),
])
def test_statuses(spark, normalize, words, expected):
    assert {one(spark, normalize, word) for word in words} == {expected}


@pytest.mark.parametrize("raw, expected", [
    ("2019-11-30", dt.date(2019, 11, 30)), ("30/11/2019", dt.date(2019, 11, 30)),
    ("2019/1/9", dt.date(2019, 1, 9)), ("\t2019-1-09 ", dt.date(2019, 1, 9)),
    ("29/02/2023", None), ("29/02/2024", dt.date(2024, 2, 29)), ("soon", None),
    ("30/11/19", None), ("2019-11-30T08:00", None), ("2019-13-01", None), (None, None),
])
def test_parse_date(spark, raw, expected):
    assert one(spark, T.parse_date, raw) == expected


def _soundex(name: str) -> str:
    """Plain American Soundex, written out for the test."""
    import unicodedata
    letters = "".join(c for c in unicodedata.normalize("NFD", name.lower())
                      if not unicodedata.combining(c))
    letters = "".join(c for c in letters if "a" <= c <= "z")
    if not letters:
        return ""
    codes = {**dict.fromkeys("bfpv", "1"), **dict.fromkeys("cgjkqsxz", "2"),
             **dict.fromkeys("dt", "3"), "l": "4", **dict.fromkeys("mn", "5"), "r": "6"}
    out, last = letters[0].upper(), codes.get(letters[0], "")
    for c in letters[1:]:
        code = codes.get(c, "")
        if code and code != last:
            out += code
        if c not in "hw":
            last = code
    return (out + "000")[:4]


@pytest.mark.parametrize("name", ["Robert", "Rupert", "Tymczak", "Pfister", "Ashcraft",
                                  "José Ñúñez", "María de los Ángeles", "O'Brien-Smith",
                                  "", "1234", "Ångström Æsir"])
def test_soundex_matches_plain_algorithm(spark, name):
    assert one(spark, T.soundex_code, name) == _soundex(name)


@pytest.mark.parametrize("text, kind", [
    ('{"a": 1}', "object"), ("  [1, 2]\n", "array"), ('{"a": 1} x', None),
    ('{"a": 1, "a": 2}', "object"), ("1", None), ('"s"', None), ("", None), (None, None),
    ("[" * 20_000 + "]" * 20_000, "array"), ("[" * 20_000 + "]" * 19_999, None),
    ('{"n": ' + "7" * 5_000 + "}", "object"),
    ('{}, "x": {}', None), ('{}, {}', None), ('{}], "v": [{}', None), ('{}, "end": 1', None), ("{'a': 1}", None),
    ("{}{}", None), ('{"a": "\\ud800"}', "object"), ('{"a": 1,}', None), ("[1 2]", None), ("\t\r\n{}", "object"),
    ('{"a": NaN}', None), ('{"a": 01}', None), ('{"a": [1, 2}', None), ("﻿{}", None),
])
def test_json_root_kind(spark, text, kind):
    assert one(spark, json_root_kind, text) == kind


@pytest.mark.parametrize("text, expected", [
    ("12", 12), ("-7", -7), ("12\n", None), ("12.0", None), ("1e3", None), (" 12", None), ("true", None),
    ("99999999999999999999", None), (None, None),
])
def test_integer_from_text(spark, text, expected):
    assert one(spark, integer_from_text, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("12.345", "12.35"), ("-12.345", "-12.35"), ("1.5", "1.50"), ("abc", None),
    ("1E2", "100.00"), (None, None),
])
def test_money_from_text(spark, text, expected):
    out = one(spark, money_from_text, text)
    assert (str(out) if out is not None else None) == expected
