"""Mixing: target shares, repeatable draws and whole rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerclean.llm.mixing import mix_sources, poisson_quantile
from .conftest import SCHEMA, prose


def test_quantiles_invert_the_distribution():
    for mean in (0.0, 0.3, 4.0, 900.0):
        draws = np.linspace(0, 0.999999, 1001)
        counts = poisson_quantile(draws, np.full(len(draws), mean))
        terms = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else float(k == 0)
                 for k in range(int(mean + 40 * mean ** 0.5) + 60)]
        sums = np.cumsum(terms)
        assert (counts == np.minimum(np.searchsorted(sums, draws, side="right"), len(sums) - 1)).all()


def test_sources_reach_their_weights(spark):
    rows = [(at, prose(at, 40), "en", "large" if at % 10 else "small", None) for at in range(6000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(documents, {"large": 1, "small": 3})
    sizes = {row.source: row.size for row in mixed.groupBy("source").agg(
        F.sum(F.length("text")).alias("size")).collect()}
    whole = documents.agg(F.sum(F.length("text"))).first()[0]
    assert abs(sizes["small"] / sum(sizes.values()) - 0.75) < 0.03
    assert abs(sum(sizes.values()) / whole - 1) < 0.05

    counts = Counter(row.doc_id for row in mixed.collect())
    again = mix_sources(documents.repartition(7), {"large": 1, "small": 3})
    assert Counter(row.doc_id for row in again.collect()) == counts
    order = [row.doc_id for row in mixed.collect()]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.1


def test_odd_documents(odd_documents, no_documents):
    clashing = odd_documents.withColumn("rate", F.lit("x")).withColumn("order", F.lit("y"))
    mixed = mix_sources(clashing, exponent=1.0)
    assert mixed.columns == [*clashing.columns, "copy"]
    texts = {row.text for row in odd_documents.collect()}
    assert {row.text for row in mixed.collect()} <= texts
    assert mix_sources(odd_documents, {"nowhere": 1}).count() == 0
    assert mix_sources(no_documents).count() == 0
