"""Fingerprints of documents: hash trees over sections, paragraphs and short passages.

A leaf is the hash of a passage of about 32 characters.  A paragraph (a line), a
section (up to a blank line) and the text are hashes of their parts' hashes.
Equal roots mean equal texts; where roots differ, only differing branches need a
closer look, which locates edits.

Passages end where the last three characters have a certain hash.  So an edit
moves only the cuts next to it, in any script and with or without punctuation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.llm.texts import mix, slices, strings

PASSAGE = 32   # characters of a leaf on average
LONGEST = 128  # repetitive text may have no cut of its own


class Node(NamedTuple):
    """A branch of a hash tree: its digest, its length in code points, its parts."""

    digest: str
    size: int
    parts: tuple[Node, ...] = ()


def _leaf(text: str) -> Node:
    return Node(xxhash.xxh3_64_hexdigest(text), len(text))


def _branch(parts: tuple[Node, ...]) -> Node:
    return Node(xxhash.xxh3_128_hexdigest("".join([part.digest for part in parts])),
                sum([part.size for part in parts]), parts)


def passage_ends(text: str) -> list[int]:
    """Where the passages of a text end; a line feed always ends one."""
    signs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(signs) == 0:
        return []
    breaks = signs == 10
    last, before = np.zeros_like(signs), np.zeros_like(signs)
    last[1:] = np.where(breaks[:-1], 0, signs[:-1])  # other paragraphs have no say
    before[2:] = np.where(breaks[1:-1] | breaks[:-2], 0, signs[:-2])
    cut = (mix(signs + (last << np.uint64(21)) + (before << np.uint64(42))) % np.uint64(PASSAGE) == 0) | breaks
    cut[-1] = True
    ends = np.flatnonzero(cut) + 1
    starts = np.concatenate([[0], ends[:-1]])
    if (ends - starts).max() <= LONGEST:
        return ends.tolist()
    return [place for start, end in zip(starts.tolist(), ends.tolist())
            for place in (*range(start + LONGEST, end, LONGEST), end)]


def hash_tree(text: str) -> Node:
    """The tree of a text; every text has three levels below its root."""
    sections, paragraphs, leaves, start = [], [], [], 0
    for end in passage_ends(text):
        leaves.append(_leaf(text[start:end]))
        start = end
        if text[end - 1] == "\n" or end == len(text):
            paragraphs.append(_branch(tuple(leaves)))
            leaves = []
            if text[max(0, end - 2):end] == "\n\n" or end == len(text):
                sections.append(_branch(tuple(paragraphs)))
                paragraphs = []
    return _branch(tuple(sections))


def fingerprint(tree: Node) -> str:
    """The tree as text: the root, then the leaves of each paragraph (8 digits a leaf)."""
    return f"{tree.digest}:" + ";".join([
        ",".join(["".join([leaf.digest[:8] for leaf in paragraph.parts]) for paragraph in section.parts])
        for section in tree.parts])


def likeness(first: str, second: str) -> float:
    """The share of passages that two fingerprints have in common, from 0 to 1.

    Paragraphs in both are not opened.  Two empty texts are alike.
    """
    roots, trees = zip(*(one.split(":") for one in (first, second)))
    if roots[0] == roots[1]:
        return 1.0
    ours, theirs = (Counter(tree.replace(";", ",").split(",")) for tree in trees)
    same = ours & theirs
    shared = sum([len(paragraph) // 8 * times for paragraph, times in same.items()])

    def leaves(paragraphs: Counter) -> Counter:
        return Counter([paragraph[at:at + 8] for paragraph in paragraphs.elements()
                        for at in range(0, len(paragraph), 8)])

    left = leaves(ours - same), leaves(theirs - same)
    total = 2 * shared + left[0].total() + left[1].total()
    return 2 * (shared + (left[0] & left[1]).total()) / total


def edit_start(first: Node, second: Node) -> int | None:
    """Where the first differing branch of ``first`` starts; null for equal texts."""
    if first.digest == second.digest:
        return None
    at = 0
    while True:
        for ours, theirs in zip(first.parts, second.parts):
            if ours.digest != theirs.digest:
                first, second = ours, theirs
                break
            at += ours.size
        else:
            return at


def _compare(doc_id: int, text: str, tree: Node, following: str, next_tree: Node) -> tuple:
    half = len(text) // 2
    edited = text[:len(text) - half] + following[:half]
    edited_tree = hash_tree(edited)
    own, other = fingerprint(tree), fingerprint(edited_tree)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), own, other,
            likeness(own, other), likeness(own, fingerprint(next_tree)), edit_start(tree, edited_tree))


COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
    ("near_edited", pa.float64()), ("near_next", pa.float64()), ("edit_start", pa.int64())])


def with_next_document(documents: DataFrame) -> DataFrame:
    """Deal documents out so that each meets the next one by ``doc_id``.

    Partitions hold ranges of ids, in order.  The first document of the next
    range follows at the end of each, marked ``closing``; the last range is
    closed by the first document of all.  Texts are shuffled once.  Null ids
    come first; rows with equal ids are ordered by their text.
    """
    session = documents.sparkSession
    partitions = int(session.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("position"))
    shares = [step / partitions for step in range(1, partitions)]
    splits = np.unique(keyed.approxQuantile("position", shares, 0.1 / partitions)) if shares else []

    @F.pandas_udf("long")
    def range_of(positions: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splits, positions.to_numpy(), side="right"))

    # One row per partition: the first document of each range.
    firsts = sorted(tuple(row) for row in keyed.select("position", range_of("position").alias("range"))
                    .groupBy("range").agg(F.min("position")).collect())
    closes = {first: firsts[at - 1][0] for at, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<long>")
    def places(positions: pd.Series) -> pd.Series:
        """Twice the range; one more for the range that the document closes."""
        own = np.searchsorted(splits, positions.to_numpy(), side="right") * 2
        return pd.Series([[place, closes[position] * 2 + 1] if position in closes else [place]
                          for place, position in zip(own.tolist(), positions.tolist())])

    return (keyed.withColumn("place", F.explode(places("position")))
            .repartitionById(partitions, F.shiftright("place", 1).cast("int"))
            .sortWithinPartitions("place", "position", "text")
            .select("doc_id", "text", (F.col("place") % 2 == 1).alias("closing")))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and compare it with an edited text and the next document.

    The edited text replaces the last half of the text (rounded down) by as
    many characters, or all there are, from the start of the next document by
    ``doc_id``; the first document follows the last.  ``near_edited`` and
    ``near_next`` say how many passages the two fingerprints share, and
    ``edit_start`` is where the first differing branch begins.  A null text
    counts as empty.  Other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, over = None, False
        for batch in slices(batches):
            rows = []
            for doc_id, text, closing in zip(batch.column("doc_id").to_pylist(),
                                             strings(batch.column("text")),
                                             batch.column("closing").to_pylist()):
                if over:  # further rows with the closing document's id
                    break
                tree = hash_tree(text)
                if held:
                    rows.append(_compare(*held, text, tree))
                held, over = (doc_id, text, tree), closing
            yield pa.RecordBatch.from_pylist([dict(zip(COMPARED.names, row)) for row in rows], COMPARED)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double, edit_start long")
    return with_next_document(documents).mapInArrow(compare, schema)
