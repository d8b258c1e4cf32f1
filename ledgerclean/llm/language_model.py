"""Language-model scores from a weighted backoff automaton.

The model gives each word's probability after the word before it.  Its states
are the words seen in training; an arc carries the smoothed log-probability of
a word pair that occurred.  For any other pair, the state's failure arc leads
to the root at a cost, and the root has an arc for every word.  One pass over a
text follows the arcs and adds up their weights.

Counts cover the whole corpus and no task holds them all.  Texts are coded
into blocks of a few megabytes.  Each block asks for the counts of its own
words and pairs and gets back exactly the part of the automaton it can visit.
Questions are grouped by hash range, so a frequent word is one entry per block
and cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.llm.tables import written
from ledgerclean.llm.texts import hash_words, mix, slices, word_codes

BLOCK_BYTES = 4 << 20
RANGE_BLOCKS = 4  # blocks' worth of keys that are counted together
ADDED = 0.1      # added to every word count
STRENGTH = 200.0  # how many observations the root's opinion weighs in every state
STEP = np.uint64(0x9E3779B97F4A7C15)
END = b""        # ends every text and begins the next; no word is empty


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes())


def _unpacked(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), kind)


def code_texts(documents: DataFrame) -> DataFrame:
    """Blocks of texts as numbers into each block's list of word hashes.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``.  The last word of
    a block's list is the end of a text.
    """
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"block long, doc_ids array<{doc_type}>, held_out array<boolean>, "
              "sizes array<long>, codes binary, words binary")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, max_bytes=BLOCK_BYTES)):
            codes, dictionary, offsets = word_codes(pc.ascii_lower(pc.fill_null(batch.column("text"), "")))
            codes = np.insert(codes, offsets[1:], len(dictionary)).astype(np.uint32)
            words = hash_words(pa.concat_arrays([dictionary.cast(pa.binary()), pa.array([END])]))
            yield pa.RecordBatch.from_pylist([{
                "block": first + number, "doc_ids": batch.column("doc_id").to_pylist(),
                "held_out": batch.column("held_out").to_pylist(),
                "sizes": (np.diff(offsets) + 1).tolist(),
                "codes": _packed(codes), "words": _packed(words)}],
                schema=pa.schema([
                    ("block", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("doc_id").type)),
                    ("held_out", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                    ("codes", pa.binary()), ("words", pa.binary())]))

    return documents.select("doc_id", "text", "held_out").mapInArrow(code, schema)


def _pairs(codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's state (the word before it), and the pairs as distinct keys and places in them."""
    states = np.concatenate([[len(words) - 1], codes[:-1]])
    keys, places = np.unique(mix(words[states] * STEP + words[codes]), return_inverse=True)
    return states, keys, places


def ask(blocks: DataFrame, ranges: int) -> DataFrame:
    """The keys each block needs, with its own training counts, cut by hash range."""
    schema = "kind int, range int, block long, keys binary, counts binary"
    limits = [(place << 64) // ranges for place in range(1, ranges)]

    def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, words = _unpacked(row["codes"], np.uint32), _unpacked(row["words"], np.uint64)
                trained = np.repeat(~np.array(row["held_out"], bool), row["sizes"])
                _, pairs, places = _pairs(codes, words)
                order = np.argsort(words)
                asked = [(words[order], np.bincount(codes[trained], minlength=len(words))[order]),
                         (pairs, np.bincount(places[trained], minlength=len(pairs)))]
                for kind, (keys, counts) in enumerate(asked, 1):
                    cuts = [0, *np.searchsorted(keys, np.array(limits, np.uint64)), len(keys)]
                    yield pa.RecordBatch.from_pylist([
                        {"kind": kind, "range": at, "block": row["block"], "keys": keys[a:b].tobytes(),
                         "counts": _packed(counts[a:b])}
                        for at, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b],
                        schema=pa.schema([("kind", pa.int32()), ("range", pa.int32()), ("block", pa.int64()),
                                          ("keys", pa.binary()), ("counts", pa.binary())]))

    return blocks.select("block", "held_out", "sizes", "codes", "words").mapInArrow(questions, schema)


def answer(questions: DataFrame) -> DataFrame:
    """Corpus-wide counts for each question; ``known`` counts a range's trained keys once."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(raw, np.uint64) for raw in rows["keys"]]
        counts = np.concatenate([_unpacked(raw, np.int64) for raw in rows["counts"]])
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, places, counts)
        parts = np.split(totals[places], np.cumsum([len(part) for part in keys])[:-1])
        known = [int((totals > 0).sum()), *[0] * (len(rows) - 1)]
        return pd.DataFrame({"kind": rows["kind"], "range": rows["range"], "block": rows["block"],
                             "totals": [*map(_packed, parts)], "known": known})

    return questions.groupBy("kind", "range").applyInPandas(
        count, "kind int, range int, block long, totals binary, known long")


def traverse(states: list[int], arcs: list[float], failures: list[float],
             root: list[float], codes: list[int]) -> Iterator[float]:
    """The weight of each step of the automaton; an arc of 1 does not exist."""
    for state, arc, word in zip(states, arcs, codes):
        yield arc if arc <= 0 else failures[state] + root[word]


def score_texts(documents: DataFrame, strength: float = STRENGTH) -> DataFrame:
    """Score every text with a model learned from those not ``held_out``.

    ``documents`` has ``doc_id``, ``text`` and ``held_out``; other columns are
    ignored.  Words are runs without white space, with A to Z in lower case,
    and every text ends with one more token.  Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word frequency
    alone) and ``score`` (by the whole model).  A null text is empty and a
    null ``held_out`` means held out.  Repeated rows count as often as they
    occur.
    """
    chosen = documents.select("doc_id", "text", F.coalesce("held_out", F.lit(True)).alias("held_out"))
    blocks = written(code_texts(chosen), "coded-texts")
    answers = written(answer(ask(blocks, -(-blocks.count() // RANGE_BLOCKS) or 1)), "counts")
    vocabulary = answers.where("kind = 1").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]
    trained = (blocks.select(F.explode(F.arrays_zip("held_out", "sizes")).alias("text"))
               .where("not text.held_out").agg(F.coalesce(F.sum("text.sizes"), F.lit(0))).first()[0])

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        codes, words = _unpacked(row["codes"], np.uint32), _unpacked(row["words"], np.uint64)
        states, _, places = _pairs(codes, words)
        counts = counts.sort_values(["kind", "range"])
        word_counts = np.empty(len(words), np.int64)
        word_counts[np.argsort(words)], pair_counts = (
            np.concatenate([_unpacked(raw, np.int64) for raw in counts["totals"][counts["kind"] == kind]])
            for kind in (1, 2))
        chance = (word_counts + ADDED) / (trained + ADDED * (vocabulary + 1))
        root, failures = np.log10(chance), np.log10(strength / (word_counts + strength))
        seen = pair_counts[places]
        arcs = np.where(seen > 0, np.log10((seen + strength * chance[codes])
                                           / (word_counts[states] + strength)), 1.0)
        steps = np.fromiter(traverse(states.tolist(), arcs.tolist(), failures.tolist(),
                                     root.tolist(), codes.tolist()), float, len(codes))
        sizes = np.asarray(row["sizes"])
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame({
            "doc_id": row["doc_ids"], "held_out": row["held_out"], "n_tokens": sizes,
            "n_known": np.add.reduceat((word_counts[codes] > 0).astype(np.int64), starts),
            "train_tokens": trained, "base_score": np.add.reduceat(root[codes], starts),
            "score": np.add.reduceat(steps, starts)})

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, f"doc_id {doc_type}, held_out boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double")
