"""Near-duplicate documents: an n-gram Jaccard join through MinHash bands.

A text is the set of its five-word shingles; two texts are linked if their
sets have a Jaccard similarity of at least the threshold.  Texts meet if all
MinHash values of one band agree.  All bands have one length, the longest with
which a pair at the threshold meets in some band with the target probability.

Texts that meet are verified exactly.  Equal sets are joined first and count
as one, so copies cost nothing further.  No pairs are ever written out: sets
whose texts meet, directly or through others, come together in blocks of
bounded size, and each block pair counts its links in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.llm.tables import discard, in_small_batches, spare_name, written
from ledgerclean.llm.texts import hash_words, mix, slices, word_codes
from ledgerclean.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
TRIES = 32
LONGEST_PREFIX = 16
BLOCK_SETS = 1000
BLOCK_BYTES = 8 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)


def prefix_length(threshold: float, recall: float, tries: int = TRIES) -> int:
    """The longest prefix with which a pair at the threshold meets often enough."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold ** length) ** tries < recall:
        length -= 1
    return length


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has one shingle of all its words; one
    without words has none.
    """
    codes, dictionary, offsets = word_codes(column)
    words = hash_words(dictionary)[codes] if len(codes) else np.zeros(0, np.uint64)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for place in range(SHINGLE_WORDS):
        shingles = shingles * STEP + words[place:place + count]
    shingles = mix(shingles)
    sets = []
    for start, stop in zip(offsets[:-1], offsets[1:]):
        if 0 < stop - start < SHINGLE_WORDS:
            sets.append(np.array([xxhash.xxh3_64_intdigest(words[start:stop].tobytes())], np.uint64))
        else:
            sets.append(np.unique(shingles[start:max(start, stop - SHINGLE_WORDS + 1)]))
    return sets


def prefix_keys(sets: list[np.ndarray], length: int, tries: int = TRIES) -> np.ndarray:
    """For each set, the hash of its signature's prefix in every trie."""
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(one) for one in sets])[:-1]])
    low, high = (values & np.uint64(0xFFFFFFFF)).astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    factors = np.random.Generator(np.random.PCG64(1)).integers(
        0, 1 << 32, (tries, LONGEST_PREFIX, 2), np.uint32) | np.uint32(1)
    hashed, other = np.empty_like(low), np.empty_like(low)
    keys = np.empty((len(sets), tries), np.uint64)
    for trie in range(tries):
        key = np.full(len(sets), trie, np.uint64)
        for first, second in factors[trie, :length]:
            np.multiply(low, first, out=hashed)
            np.multiply(high, second, out=other)
            np.add(hashed, other, out=hashed)
            key = mix(key * STEP + np.minimum.reduceat(hashed, starts))
        keys[:, trie] = key
    return keys


def _set_id(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def signatures(documents: DataFrame, threshold: float, recall: float) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), ``set_id`` and ``keys`` of each document."""
    length = prefix_length(threshold, recall)
    chosen = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = (f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, text_key long, "
              "set_id long, keys array<long>")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            filled = [at for at, one in enumerate(sets) if len(one)]
            keys: list = [[]] * len(sets)
            if filled:
                for at, row in zip(filled, prefix_keys([sets[at] for at in filled], length).view(np.int64)):
                    keys[at] = row
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array(map(_set_id, sets), pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "set_id", "keys"])

    return chosen.mapInArrow(sign, schema)


def meeting_sets(sets: DataFrame) -> DataFrame:
    """``set_id`` and ``component`` of all sets that share a prefix with another set."""
    rows = sets.select("set_id", F.explode("keys").alias("key"))
    shared = written(rows.groupBy("key").agg(F.min("set_id").alias("first"), F.count("*").alias("n"))
                     .where("n > 1").select("key", "first"), "prefixes")
    edges = written(rows.join(shared, "key").where("set_id != first")
                    .select("set_id", "first").distinct(), "meetings")
    vertices = edges.select("set_id").union(edges.select("first")).distinct()
    return connected_components(vertices, edges, "set_id", "set_id", "first")


def set_contents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_id`` and ``shingles`` of the documents named by ``doc_id`` in ``wanted``."""
    chosen = documents.select("doc_id", "text").join(
        wanted.select(F.col("doc_id").alias("wanted_id")).distinct(),
        F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_id, sets), pa.int64()),
                 pa.array([one.tobytes() for one in sets], pa.binary())], ["set_id", "shingles"])

    return chosen.mapInArrow(contents, "set_id long, shingles binary")


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets have at least the threshold's similarity, as a matrix without its diagonal."""
    sizes = np.array([len(one) for one in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held = counts[index] > 1  # other shingles are in no intersection
    _, column = np.unique(index[held], return_inverse=True)
    owner = owner[held]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[part], column[part] - first] = 1
        common += present @ present.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _labels(linked: np.ndarray) -> np.ndarray:
    """The first member of each member's connected component."""
    labels = np.arange(len(linked))
    while True:
        near = np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked))
        lower = np.minimum(labels, near)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Compare all sets of each component exactly.

    ``members`` has ``component``, ``set_id``, ``copies`` and ``shingles``.
    Returns, for each set and block pair, ``set_id``, ``links`` (the copies of
    similar sets) and ``other``, a set in the same class.  Components of more
    than BLOCK_SETS sets or BLOCK_BYTES are cut into blocks, which are compared
    two by two in tasks of their own; smaller ones share tasks.
    """
    sizes = written(members.groupBy("component").agg(
        F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.octet_length("shingles")) / BLOCK_BYTES).alias("size")),
        "component-sizes")
    tasks = int(sizes.agg(F.sum("size")).first()[0] or 0) + 1
    blocks = F.ceil("size")
    dealt = (members.join(sizes, "component")
             .withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks)))
                         .otherwise(F.xxhash64("component", "low", "high")))
             .select("task", "component", "low", "high", "block", "set_id", "copies", "shingles"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (_, low, high), group in rows.groupby(["component", "low", "high"], sort=False):
            ids, copies = group["set_id"].to_numpy(), group["copies"].to_numpy()
            linked = similar([np.frombuffer(one, np.uint64) for one in group["shingles"]], threshold)
            if low < high:  # pairs inside a block are counted where it meets itself
                block = group["block"].to_numpy()
                linked &= block[:, None] != block
            found.append(pd.DataFrame({"set_id": ids, "links": linked @ copies,
                                       "other": ids[_labels(linked)]}))
        return pd.concat(found)

    return dealt.groupBy("task").applyInPandas(compare, "set_id long, links long, other long")


def duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD,
                      recall: float = RECALL) -> DataFrame:
    """The near-duplicate class of every document.

    One row per document: ``doc_id``, ``text_key``, ``class_id`` (the smallest
    ``doc_id`` of the class), ``class_key`` (that document's ``text_key``) and
    ``n_links``, the number of other documents with a similarity of at least
    ``threshold``, copies included.  A class holds all documents joined by
    links, directly or through others.  Texts without words, null among them,
    equal each other.  Repeated rows count as copies.
    """
    documents = in_small_batches(documents)
    signed = written(signatures(documents, threshold, recall), "signatures")
    sets = written(signed.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("copies"),
        F.any_value("keys").alias("keys")), "shingle-sets")
    met = written(meeting_sets(sets).join(
        sets.select("set_id", "copies", F.col("first.doc_id").alias("doc_id")), "set_id"), "components")
    members = written(
        set_contents(documents, met).dropDuplicates(["set_id"])
        .join(met.drop("doc_id"), "set_id"), "members")
    links = written(verified_links(members, threshold), "links")
    classes = connected_components(sets, links.where("set_id != other"), "set_id", "set_id", "other", "class")
    linked = (sets.select("set_id", "first", "copies")
              .join(classes, "set_id")
              .join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id", "left"))
    linked = written(linked, "linked-sets")
    discard(members, links, met)
    heads = linked.groupBy("class").agg(F.min("first").alias("head"))
    named = written(linked.join(heads, "class").select(
        "set_id", "head", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    discard(sets, linked)
    return (signed.select("doc_id", "text_key", "set_id").join(named, "set_id")
            .select("doc_id", "text_key", F.col("head.doc_id").alias("class_id"),
                    F.col("head.text_key").alias("class_key"), "n_links"))


def drop_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``, with all its columns.

    A null ``doc_id`` comes first.  Of all texts without words, null among them,
    one stays, and of repeated rows too.  An empty table stays empty.
    """
    keys = [spare_name(documents, name) for name in ("kept_id", "kept_unnamed", "kept_text")]
    name = F.coalesce(F.col("doc_id"), F.lit(0).cast(documents.schema["doc_id"].dataType))
    unnamed = F.col("doc_id").isNull()
    kept = written(
        duplicate_classes(documents, threshold)
        .where(F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key")))
        .select(*[value.alias(key) for key, value in zip(keys, (name, unnamed, F.col("text_key")))])
        .distinct(), "kept")
    # The join and the removal of repeated rows share their keys, so texts are shuffled once.
    return (documents.withColumns(dict(zip(keys, (name, unnamed, F.xxhash64("text")))))
            .join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys))
