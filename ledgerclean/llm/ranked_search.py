"""Ranked search: the best documents for each text of a query table, exactly.

A document is a sparse vector with one saturated frequency per term, a query a
vector of term weights, and the score is their inner product.  Every task packs
its documents into ball trees: halves of halves, each with its centre and
radius.  No document of a ball can score more than its centre does plus the
query's length times the radius.  A search takes the most promising leaf first
and leaves out every subtree whose bound, rounded up, is below the worst of the
results that the task has found so far.  Scores at the leaves are exact integers.

Only terms of the queries matter, so documents are reduced to those first.
Queries are handled in blocks of bounded size, each with a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclean.llm.tables import written
from ledgerclean.llm.texts import slices, split_words, term_column

RESULTS = 10
QUERY_BYTES = 256 << 10  # text of a block of queries
TREE_CELLS = 8 << 20     # documents times terms of a ball tree
LEAF_ROWS = 32
NO_ID = np.iinfo(np.int64).max
FOUND = "place int, doc_id long, score long"


class Tree(NamedTuple):
    """A ball tree over rows in ``order``; level ``l`` cuts them into ``2**l`` parts of about equal size."""
    order: np.ndarray
    edges: list[np.ndarray]
    centres: list[np.ndarray]
    radii: list[np.ndarray]


def ball_tree(points: np.ndarray) -> Tree:
    """Halve the points again and again, each time between two that lie far apart."""
    order, edges, centres, radii = np.arange(len(points)), [np.array([0, len(points)])], [], []
    while True:
        cuts, middle, radius = edges[-1], [], []
        halves = [0]
        splits = np.diff(cuts).max() > LEAF_ROWS
        for start, stop in zip(cuts[:-1], cuts[1:]):
            part = points[order[start:stop]]
            middle.append(part.mean(axis=0))
            away = ((part - middle[-1]) ** 2).sum(axis=1)
            radius.append(np.sqrt(away.max()))
            if splits:
                one = part[away.argmax()]
                other = part[((part - one) ** 2).sum(axis=1).argmax()]
                order[start:stop] = order[start:stop][np.argsort(part @ (other - one), kind="stable")]
                halves += [(start + stop) // 2, stop]
        centres.append(np.array(middle))
        radii.append(np.array(radius))
        if not splits:
            return Tree(order, edges, centres, radii)
        edges.append(np.array(halves))


class Best:
    """The best documents found so far for each query; smaller ids win ties."""

    def __init__(self, queries: int, count: int):
        self.scores = np.zeros((queries, count), np.int64)
        self.ids = np.full((queries, count), NO_ID)

    def worst(self) -> np.ndarray:
        """The score a document must reach; 1 while there is room."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer every query of ``queries`` the documents ``ids`` with one row of ``scores``."""
        better = (scores >= self.worst()[queries, None]).any(axis=1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], axis=1)
        ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))], axis=1)
        first = np.lexsort((ids, -scores), axis=1)[:, :self.ids.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, first, axis=1)
        self.ids[queries] = np.take_along_axis(ids, first, axis=1)


def search(vectors: np.ndarray, ids: np.ndarray, repeats: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Offer ``best`` all documents that can belong to it.

    Document vectors hold whole numbers, and ``repeats`` counts each query's
    terms.  Weights go into the balls, so that frequent terms hardly widen them.
    """
    tree = ball_tree(vectors * weights)
    vectors, ids = vectors[tree.order], ids[tree.order]
    length = np.sqrt((repeats ** 2).sum(axis=1))
    reachable = np.full((len(repeats), 1), np.inf)
    for level, (centres, radii) in enumerate(zip(tree.centres, tree.radii)):
        if level:
            reachable = np.repeat(reachable, 2, axis=1)
        # A pruned subtree is not looked at again; rounding only ever lifts a bound.
        asked = np.flatnonzero((reachable >= best.worst()[:, None]).any(axis=1))
        bound = (repeats[asked] @ centres.T + length[asked, None] * radii) * (1 + 1e-9) + 1e-3
        reachable[asked] = np.minimum(reachable[asked], bound)

    edges, asks = tree.edges[-1], repeats * weights
    exact = np.float64 if asks.sum(axis=1).max() * vectors.max() < 2 ** 53 else np.int64

    def visit(leaf: int, queries: np.ndarray) -> None:
        rows = slice(edges[leaf], edges[leaf + 1])
        used = np.flatnonzero(vectors[rows].any(axis=0))
        scores = asks[np.ix_(queries, used)].astype(exact) @ vectors[rows][:, used].T.astype(exact)
        best.add(queries, scores.astype(np.int64), ids[rows])

    nearest = reachable.argmax(axis=1)
    for leaf in np.unique(nearest):
        visit(leaf, np.flatnonzero(nearest == leaf))
    reachable[np.arange(len(nearest)), nearest] = -1
    for leaf in np.argsort(-reachable.max(axis=0)):
        queries = np.flatnonzero(reachable[:, leaf] >= best.worst())
        if len(queries):
            visit(leaf, queries)


def reduced_documents(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and places in ``vocabulary`` with their counts."""
    known = pa.array(vocabulary, pa.string())

    def reduce_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = split_words(term_column(batch.column("text"), digits=True))
            encoded = words.dictionary_encode()
            place = pc.fill_null(pc.index_in(encoded.dictionary, known), -1).to_numpy()[encoded.indices.to_numpy()]
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[place >= 0]
            held, times = np.unique(row * len(known) + place[place >= 0], return_counts=True)
            row, place = np.divmod(held, max(1, len(known)))
            ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(ends, pa.array(place, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                ["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        reduce_texts, "doc_id long, n long, terms array<int>, times array<long>")


def _ranked_block(documents: DataFrame, texts: list[str], count: int) -> DataFrame:
    """``place`` in ``texts``, ``doc_id`` and ``score`` of each task's best documents."""
    words, offsets = split_words(term_column(pa.array(texts, pa.string()), digits=True))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_pylist()
    repeats = np.zeros((len(texts), len(vocabulary)))
    np.add.at(repeats, (np.repeat(np.arange(len(texts)), np.diff(offsets)), encoded.indices.to_numpy()), 1)

    reduced = written(reduced_documents(documents, vocabulary), "reduced-documents")
    filled, length = reduced.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = {row["term"]: row["count"] for row in
               reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([int(1000 * log((2 * filled + 2) / (2 * holders.get(term, 0) + 1)))
                        for term in range(len(vocabulary))], float)
    rows = max(LEAF_ROWS, TREE_CELLS // max(1, len(vocabulary)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(texts), count)
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = pc.fill_null(part.column("doc_id"), NO_ID).to_numpy()
                # m = 25 + 75 * n * N div L, in whole numbers of any size
                dampers = np.array([25 + 75 * n * filled // length for n in part.column("n").to_pylist()], np.int64)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part.column("terms")).to_numpy())
                times = part.column("times").flatten().to_numpy()
                vectors = np.zeros((len(part), len(vocabulary)))
                vectors[row, part.column("terms").flatten().to_numpy()] = (
                    1_000_000_000 * times // (1000 * times + 8 * dampers[row]))
                search(vectors, ids, repeats, weights, best)
        place, at = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place, pa.int32()),
             pa.array(best.ids[place, at], mask=best.ids[place, at] == NO_ID), pa.array(best.scores[place, at])],
            ["place", "doc_id", "score"])

    return reduced.where(F.size("terms") > 0).mapInArrow(find, FOUND)


def rank_documents(documents: DataFrame, queries: DataFrame, count: int = RESULTS) -> DataFrame:
    """The ``count`` best documents for each row of ``queries``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``.  Terms are runs of letters, digits and characters beyond ASCII,
    with A-Z in lower case.  A term weighs ``1000 * ln((2N + 2) / (2df + 1))``,
    rounded down, for ``df`` of ``N`` documents with terms; its frequency is
    dampened by the document's length.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, a positive
    whole number; ties go to the smaller ``doc_id``, and documents without an id
    come last.  Null texts have no terms.  Repeated documents rank one by one,
    repeated queries once; queries that share an id but not a text are ranked
    each for itself.  Empty tables give no rows.
    """
    asked = queries.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // QUERY_BYTES) + 1
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = []
    for block in range(blocks):
        items = dealt.where(F.col("block") == block).collect()
        if items:
            names = documents.sparkSession.createDataFrame(
                [(place, item["item_id"]) for place, item in enumerate(items)],
                f"place int, item_id {asked.schema['item_id'].dataType.simpleString()}")
            ranked.append(_ranked_block(documents, [item["text"] for item in items], count)
                          .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                          .join(names, "place").select("item_id", "rank", "doc_id", "score"))
    if not ranked:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where(F.lit(False))
    return reduce(DataFrame.unionByName, ranked)
