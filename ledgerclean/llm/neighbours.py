"""Nearest vectors by Euclidean distance, found along shifted space-filling curves.

Every vector is projected onto a few random directions, and its cell there gets
a position on a Hilbert curve.  Several curves with other directions and shifts
order the table in different ways; each ordering is cut into blocks of about
BLOCK_ROWS neighbouring vectors.  A query is compared exactly with the blocks
around its own position on every curve, and the best of all curves are merged.

How many blocks to each side a query visits is measured, not guessed: for a
sample of queries all true neighbours are found by brute force, and the reach
becomes the smallest one that finds the wanted share of them.  Vectors with
clear structure need few blocks.  Vectors spread evenly in many dimensions have
no useful ordering, and the reach then grows to most of the table.

Copies of one vector cost little: only the smallest ids among them can be an
answer, and queries with equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 10
CURVES = 3
AXES = 7             # projected dimensions of a curve
BITS = 9             # cells along an axis, as a power of two; AXES * BITS fit a long
BLOCK_ROWS = 8192
MAX_BLOCKS = 4096    # of one curve; beyond, blocks are dealt over several tasks
SAMPLE_ROWS = 40_000
SAMPLE_QUERIES = 256
RECALL = 0.97
SALTS = 8
PLACED = "curve int, block int, part int, high long, low long, vec_id long, embedding array<double>"


class Curves(NamedTuple):
    """What places a vector on every curve."""
    directions: np.ndarray
    start: np.ndarray
    scale: np.ndarray
    cuts: list[np.ndarray]
    parts: int


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on a Hilbert curve of each row of grid cells (Skilling's transform)."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for place in range(len(axes)):
            high = (axes[place] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axes[place]) & below)
            axes[0] = axes[0] ^ np.where(high, below, swapped)
            if place:
                axes[place] = axes[place] ^ swapped
    for place in range(1, len(axes)):
        axes[place] = axes[place] ^ axes[place - 1]
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    position = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | (axis ^ turned) >> bit & 1
    return position


def positions(curves: Curves, vectors: np.ndarray) -> np.ndarray:
    """The position of each vector on every curve, one column per curve."""
    cells = np.floor((vectors @ curves.directions - curves.start) * curves.scale)
    cells = np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64)
    return np.stack([hilbert_positions(cells[:, at:at + AXES], BITS)
                     for at in range(0, CURVES * AXES, AXES)], axis=1)


def block_spans(curves: Curves, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last block of each vector's position on every curve.

    They differ only where one position fills more than a block.
    """
    found = positions(curves, vectors)
    return tuple(np.stack([np.searchsorted(cuts, found[:, curve], side=side)
                           for curve, cuts in enumerate(curves.cuts)], axis=1)
                 for side in ("left", "right"))


def fit_curves(sample: np.ndarray, rows: int) -> Curves:
    """Random directions and shifts, and blocks of about equal size by the sample's positions."""
    draw = np.random.Generator(np.random.PCG64(1))
    directions = draw.standard_normal((sample.shape[1], CURVES * AXES))
    projected = sample @ directions
    centre, width = projected.mean(axis=0), projected.std(axis=0)
    width = np.where(width > 0, width, 1)
    # The middle of the data falls into another part of the grid on every curve.
    scale = (1 << BITS) / (8 * width)
    start = centre - (3 + 2 * draw.random(CURVES * AXES)) * width
    blocks = min(MAX_BLOCKS, -(-rows // BLOCK_ROWS))
    curves = Curves(directions, start, scale, [], -(-rows // (blocks * BLOCK_ROWS)))
    placed = np.sort(positions(curves, sample), axis=0)
    at = np.arange(1, blocks) * len(sample) // blocks
    return curves._replace(cuts=[placed[at, curve] for curve in range(CURVES)])


def nearest_rows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest rows of each query: query, row and exact distance; smaller ids win ties."""
    squares = (rows ** 2).sum(axis=1)
    count = min(count, len(rows))
    found = []
    for first in range(0, len(queries), 256):
        part = queries[first:first + 256]
        rough = squares - 2 * part @ rows.T
        slack = 1e-12 * ((part ** 2).sum(axis=1) + squares.max())
        limit = np.partition(rough, count - 1, axis=1)[:, count - 1] + slack
        query, row = np.nonzero(rough <= limit[:, None])
        distance = np.concatenate([
            np.sqrt(((part[query[at:at + 65536]] - rows[row[at:at + 65536]]) ** 2).sum(axis=1))
            for at in range(0, len(query), 65536)])
        order = np.lexsort((ids[row], distance, query))
        query, row, distance = query[order], row[order], distance[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((query[rank < count] + first, row[rank < count], distance[rank < count]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(vectors: np.ndarray) -> pa.Array:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def usable_vectors(vectors: DataFrame, queries: Column) -> DataFrame:
    """``vec_id``, ``asks``, ``embedding`` and its hash of the rows that take part."""
    limit = F.lit(float("inf"))
    return (vectors
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(queries, F.lit(False)).alias("asks"),
                    F.col("embedding").cast("array<double>").alias("embedding"))
            .where("vec_id IS NOT NULL")
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
                   & F.exists("embedding", lambda x: x != 0))
            .withColumn("high", F.xxhash64("embedding"))
            .withColumn("low", F.xxhash64(F.lit(1), "embedding")))


def measured_reach(rows: DataFrame, sample: list, curves: Curves, count: int, recall: float) -> int:
    """The smallest reach that finds the wanted share of the sampled queries' true neighbours."""
    asked = np.array([row["embedding"] for row in sample])
    own = np.array([row["vec_id"] for row in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("vec_id").to_numpy()
                query, row, distance = nearest_rows(asked, _matrix(batch.column("embedding")), ids, count + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), pa.array(ids[row]), pa.array(distance),
                     batch.column("embedding").take(pa.array(row))],
                    ["query", "vec_id", "distance", "embedding"])

    best = Window.partitionBy("query").orderBy("distance", "vec_id")
    true = (rows.select("vec_id", "embedding")
            .mapInArrow(compare, "query int, vec_id long, distance double, embedding array<double>")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count + 1).collect())
    true = [row for row in true if row["vec_id"] != own[row["query"]]]
    if not true:
        return 0
    first, last = block_spans(curves, asked)
    at = [row["query"] for row in true]
    low, high = block_spans(curves, np.array([row["embedding"] for row in true]))
    away = np.maximum(np.maximum(high - last[at], first[at] - low), 0).min(axis=1)
    return int(np.sort(away)[int(np.ceil(recall * len(away))) - 1])


def placed_rows(rows: DataFrame, curves: Curves, count: int) -> DataFrame:
    """Every vector in its block of every curve.

    Of equal vectors in a batch only those with the smallest ids go on.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ids, high, low = (batch.column(name).to_numpy() for name in ("vec_id", "high", "low"))
            order = np.lexsort((ids, low, high))
            same = (np.diff(high[order]) == 0) & (np.diff(low[order]) == 0)
            begins = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
            order = np.sort(order[np.arange(len(order)) - begins <= count])
            vectors, ids = _matrix(batch.column("embedding"))[order], ids[order]
            first, last = block_spans(curves, vectors)
            spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            block = first + spread[:, None] % (last - first + 1)
            part = spread // MAX_BLOCKS % curves.parts
            for curve in range(CURVES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), curve), pa.int32()), pa.array(block[:, curve], pa.int32()),
                     pa.array(part, pa.int32()), pa.nulls(len(ids), pa.int64()), pa.nulls(len(ids), pa.int64()),
                     pa.array(ids), _lists(vectors)],
                    ["curve", "block", "part", "high", "low", "vec_id", "embedding"])

    return rows.select("vec_id", "high", "low", "embedding").mapInArrow(place, PLACED)


def placed_queries(queries: DataFrame, curves: Curves, reach: int) -> DataFrame:
    """Every query in all blocks that it visits."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            first, last = block_spans(curves, _matrix(batch.column("embedding")))
            for curve in range(CURVES):
                low = np.maximum(first[:, curve] - reach, 0)
                high = np.minimum(last[:, curve] + reach, len(curves.cuts[curve]))
                for block in range(int(low.min()), int(high.max()) + 1):
                    visits = batch.filter(pa.array((low <= block) & (block <= high)))
                    for part in range(curves.parts if visits.num_rows else 0):
                        size = visits.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(size, value), pa.int32()) for value in (curve, block, part)]
                            + [visits.column("high"), visits.column("low"), pa.nulls(size, pa.int64()),
                               visits.column("embedding")],
                            ["curve", "block", "part", "high", "low", "vec_id", "embedding"])

    return queries.select("high", "low", "embedding").mapInArrow(place, PLACED)


def compared_blocks(placed: DataFrame, count: int) -> DataFrame:
    """The nearest vectors of each query in every block it visits.

    Blocks arrive one after the other, each with its vectors first.  Only those
    are held in memory; queries pass by in batches.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, rows, ids = None, [], None, None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = np.stack([batch.column(name).to_numpy() for name in ("curve", "block", "part")], axis=1)
            asks = batch.column("vec_id").is_null().to_numpy(zero_copy_only=False)
            changes = np.any(np.diff(keys, axis=0), axis=1) | (np.diff(asks.astype(int)) != 0)
            edges = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
            for start, stop in zip(edges[:-1], edges[1:]):
                run, key = batch.slice(start, stop - start), tuple(keys[start])
                if key != current:
                    current, held, rows = key, [], None
                if not asks[start]:
                    held.append((run.column("vec_id").to_numpy(), _matrix(run.column("embedding"))))
                    continue
                if rows is None and held:
                    ids, rows = (np.concatenate(column) for column in zip(*held))
                    ids, once = np.unique(ids, return_index=True)
                    rows, held = rows[once], []
                if rows is not None:
                    query, row, distance = nearest_rows(_matrix(run.column("embedding")), rows, ids, count)
                    asked = run.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays(
                        [asked.column("high"), asked.column("low"), pa.array(ids[row]), pa.array(distance)],
                        ["high", "low", "vec_id", "score"])

    return (placed.repartition("curve", "block", "part")
            .sortWithinPartitions("curve", "block", "part", F.col("vec_id").isNull())
            .mapInArrow(compare, "high long, low long, vec_id long, score double"))


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = NEAREST,
                    recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest other vectors found for every row that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id.  About ``recall`` of all true
    neighbours are found.  Rows without an id and vectors that are null, empty,
    zero or hold a null or non-finite component take no part, nor do those of
    another length than most.  Repeated rows of one id count once.  An empty
    table gives no rows.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    session = vectors.sparkSession
    usable = usable_vectors(vectors, queries)
    most = (usable.groupBy(F.size("embedding").alias("length"))
            .agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking"))
            .orderBy(F.desc("rows"), "length").first())
    if most is None or not most["asking"]:
        return session.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == most["length"])

    sample = (usable.where(F.rand(1) <= SAMPLE_ROWS / most["rows"]).limit(2 * SAMPLE_ROWS)
              .select("embedding").toArrow().column("embedding").combine_chunks())
    asking = usable.where("asks")
    probes = asking.where(F.rand(2) <= 4 * SAMPLE_QUERIES / most["asking"]).limit(SAMPLE_QUERIES).collect()
    curves = fit_curves(_matrix(sample), most["rows"])
    reach = measured_reach(usable, probes, curves, count, recall) if probes else len(curves.cuts[0])

    # A query may meet itself, so it needs one neighbour more.
    distinct = asking.groupBy("high", "low").agg(F.any_value("embedding").alias("embedding"))
    found = compared_blocks(placed_rows(usable, curves, count).unionByName(
        placed_queries(distinct, curves, reach)), count + 1)
    best = Window.partitionBy("high", "low").orderBy("score", "vec_id")
    answers = (found.groupBy("high", "low", "vec_id").agg(F.min("score").alias("score"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
               .groupBy("high", "low").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found")))
    # Many queries may share one vector, so each answer is laid out for several tasks.
    members = asking.groupBy("vec_id").agg(F.min(F.struct("high", "low")).alias("key")).select(
        F.col("vec_id").alias("query_id"), "key.*", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).alias("salt"))
    answers = answers.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    others = F.slice(F.filter("found", lambda row: row["vec_id"] != F.col("query_id")), 1, count)
    return (members.join(answers, ["high", "low", "salt"])
            .select("query_id", F.posexplode(others).alias("place", "row"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "row.vec_id", "row.score"))
