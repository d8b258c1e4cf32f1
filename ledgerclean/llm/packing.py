"""Packing of documents into padded batches with little padding.

Documents longer than the context are cut into pieces.  Every piece is padded
to the upper bound of its length bucket.  Dynamic programming over the global
length histogram picks the bounds that need the least padding in total, and
batches of at most ``budget`` padded tokens form inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerclean.llm.tables import written
from ledgerclean.llm.token_counts import count_tokens

CONTEXT = 2048
BUCKETS = 16
BUDGET = 65536
SHARD_ROWS = 20000


def choose_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the padding.

    ``lengths`` ascend and are distinct.  The padding of a bucket is the sum
    over its rows of its bound less their length.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(length) for length in lengths]
    rows = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.int64)])
    # best[j]: least padding of the first j lengths; one more bucket each round.
    best = np.concatenate([[0], lengths * rows[1:] - tokens[1:]])
    choices = []
    for _ in range(buckets - 1):
        choice, following = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            padding = (best[:j] + lengths[j - 1] * (rows[j] - rows[:j])
                       - (tokens[j] - tokens[:j]))
            choice[j] = np.argmin(padding)
            following[j] = padding[choice[j]]
        best = following
        choices.append(choice)
    bounds, end = [], n
    for choice in [*reversed(choices), np.zeros(n + 1, np.int64)]:
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(choice[end])
    return bounds[::-1]


def pack_documents(documents: DataFrame, vocabulary: bytes | None = None,
                   context: int = CONTEXT, buckets: int = BUCKETS,
                   budget: int = BUDGET) -> DataFrame:
    """Assign every token of every document to a batch.

    One row per piece: ``doc_id``, the tokens it covers (``start_token`` to
    ``end_token``, end exclusive), ``n_tokens``, ``bucket_length`` (the length
    it is padded to), ``batch_id`` and its ``slot`` in the batch.  Texts
    without tokens have nothing to pack and give no row.  Repeated documents
    are packed as often as they occur.
    """
    if budget < context:
        raise ValueError("the token budget must hold at least one full context")
    counted = count_tokens(documents, vocabulary)
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(context).cast("long")))
    pieces = written(
        counted.where("n_tokens > 0")
        .select("doc_id", "n_tokens", start.alias("start_token"))
        .withColumn("end_token", F.least("n_tokens", F.col("start_token") + context))
        .select("doc_id", "start_token", "end_token",
                (F.col("end_token") - F.col("start_token")).alias("n_tokens"),
                F.monotonically_increasing_id().alias("piece_id")), "pieces")

    # At most one row per length up to the context.
    histogram = sorted(tuple(row) for row in pieces.groupBy("n_tokens").count().collect())
    if not histogram:
        histogram = [(context, 0)]
    lengths, counts = (np.array(column, np.int64) for column in zip(*histogram))
    bounds = choose_bounds(lengths, counts, buckets)
    rows = np.add.reduceat(counts, np.searchsorted(lengths, [0, *bounds[:-1]], side="right"))

    # A bucket can hold a large part of all rows: it is dealt out to shards of
    # about SHARD_ROWS rows, and batches form inside each shard.
    number = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("n_tokens")))
    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(int(value)) for value in values]), number + 1)

    shards = [-(-int(count) // SHARD_ROWS) or 1 for count in rows]
    dealt = pieces.select(
        "*", of_bucket(bounds).alias("bucket_length"),
        F.pmod(F.xxhash64("piece_id"), of_bucket(shards)).alias("shard"))
    order = Window.partitionBy("bucket_length", "shard").orderBy("piece_id")
    place, room = F.row_number().over(order) - 1, F.floor(F.lit(budget) / F.col("bucket_length"))
    return (dealt.withColumn("place", place)
            .select("doc_id", "start_token", "end_token", "n_tokens", "bucket_length",
                    F.concat_ws("-", "bucket_length", "shard", F.floor(F.col("place") / room))
                    .alias("batch_id"),
                    (F.col("place") % room).alias("slot")))
