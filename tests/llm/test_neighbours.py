"""Nearest vectors along curves, against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerclean.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows: list[tuple], step: int) -> dict[int, list[tuple[float, int]]]:
    kept = {key: np.array(vector, np.float32).astype(float) for key, vector, *_ in rows
            if key is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)}
    return {query: sorted((float(np.sqrt(((kept[query] - other) ** 2).sum())), key)
                          for key, other in kept.items() if key != query)[:10]
            for query in kept if query % step == 0}


def found(result) -> dict[int, list[tuple[float, int]]]:
    lists: dict[int, list] = {}
    for row in sorted(result.collect(), key=lambda row: (row["query_id"], row["rank"])):
        lists.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
        assert row["rank"] == len(lists[row["query_id"]])
    return lists


def test_hilbert_positions_walk_through_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = neighbours.hilbert_positions(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_small_tables_are_searched_whole(spark):
    draw = np.random.default_rng(5)
    rows = [(key, draw.standard_normal(8).round(1).tolist(), 0) for key in range(400)]
    rows += [(key, [1.0] * 8, 0) for key in range(400, 460)]  # copies, among them queries
    rows += [rows[7], (500, None, 0), (501, [], 0), (502, [0.0] * 8, 0), (503, [None] + [1.0] * 7, 0),
             (504, [float("nan")] * 8, 0), (505, [float("inf")] * 8, 0), (None, [1.0] * 8, 0), (506, [1.0], 0)]
    result = found(neighbours.nearest_vectors(
        spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0))
    expected = brute_force([row for row in rows if row[0] != 506], 20)
    assert result.keys() == expected.keys()
    for query, nearest in expected.items():
        assert [key for _, key in result[query]] == [key for _, key in nearest]
        assert np.allclose([score for score, _ in result[query]], [score for score, _ in nearest], rtol=1e-12)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_recall_over_many_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    draw = np.random.default_rng(6)
    centres = draw.standard_normal((60, 16))
    vectors = centres[draw.integers(0, 60, 6000)] + spread * draw.standard_normal((6000, 16))
    vectors[2000:3500] = vectors[2000]  # a quarter of all rows are copies
    rows = [(key, vector, 0) for key, vector in enumerate(vectors.astype(np.float32).tolist())]
    result = found(neighbours.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0))
    expected = brute_force(rows, 50)
    assert result.keys() == expected.keys()
    hits = sum(len({key for _, key in result[query]} & {key for _, key in nearest})
               for query, nearest in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_vectors(empty, F.col("vec_id") % 2 == 0).collect() == []
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1)], SCHEMA)
    assert neighbours.nearest_vectors(alone, F.col("vec_id") % 2 == 0).collect() == []
    pair = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [1.0, 3.0], 1)], SCHEMA)
    assert [tuple(row) for row in neighbours.nearest_vectors(pair, F.col("vec_id") % 2 == 0).collect()] == [(0, 1, 1, 1.0)]
