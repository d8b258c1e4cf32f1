"""Quality rules: word counts, repetition, and compression bands.

Repetitive text compresses far better than prose, and random or encoded text
far worse.  How well prose compresses depends on its length, so each length
band has its own limits.  Random letters and hex digits are few enough to pack
as well as prose, but only through their frequencies; in prose, order helps too.
A document is judged twice: as a whole, and in fixed chunks, which finds a
repetitive or encoded stretch inside a long document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgerclean.llm.tables import in_small_batches
from ledgerclean.llm.texts import slices, strings, word_codes

# Bytes up to which a band reaches; the lowest share of its size that accepted
# text keeps when compressed by zstandard at level 3; the highest share, for text
# mostly in ASCII and for other scripts; and the highest share of the size that
# byte frequencies alone allow.  The upper limits lie just above what clean text
# in over 30 languages and 12 scripts needs.  In shorter text than 2.4 KB, order
# does not show.
BANDS = (
    (256, 0.35, 1.20, 1.20, np.inf),
    (512, 0.25, 1.00, 1.05, np.inf),
    (1024, 0.25, 0.85, 0.95, np.inf),
    (2432, 0.20, 0.74, 0.82, np.inf),
    (3072, 0.20, 0.65, 0.74, 1.02),
    (8192, 0.20, 0.64, 0.71, 1.01),
    (16384, 0.15, 0.54, 0.60, 0.95),
    (np.inf, 0.10, 0.50, 0.55, 0.90),
)
CHUNK_BYTES = 4096
MAX_BAD_CHUNKS = 0.1
MIN_WORDS = 50
MAX_REPEATED = 0.5
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, whole_ratio double, "
           "n_chunks long, n_bad_chunks long, kept boolean")


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words that lie in a three-word window found twice or more."""
    if len(codes) < 4:
        return 0
    if distinct >= 1 << 21:  # three codes would not fit into 63 bits
        _, pairs = np.unique(codes[:-1] * distinct + codes[1:], return_inverse=True)
        windows = pairs[:-1] * distinct + codes[2:]
    else:
        windows = (codes[:-2] * distinct + codes[1:-1]) * distinct + codes[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(codes), bool)
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for shift in range(3):
        covered[found + shift] = True
    return int(covered.sum())


def outside_band(raw: bytes, packed: int) -> bool:
    """Whether text that compresses to ``packed`` bytes does so too well or too badly."""
    size = len(raw)
    low, ascii_high, other_high, unordered = next(limits for reach, *limits in BANDS if size <= reach)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    high = ascii_high if 2 * counts[:128].sum() >= size else other_high
    if not low * size <= packed <= high * size:
        return True
    counts = counts[counts > 0]
    return unordered < np.inf and bool(packed > unordered * (counts * np.log2(size / counts)).sum() / 8)


def chunks_of(raw: bytes) -> list[bytes]:
    """Chunks of equal size; the last one reaches back, since short ones tell little."""
    starts = range(0, len(raw), CHUNK_BYTES)
    last = max(0, len(raw) - CHUNK_BYTES)
    return [raw[min(start, last):min(start, last) + CHUNK_BYTES] for start in starts]


def _measure(text: str, codes: np.ndarray, distinct: int,
             packer: zstandard.ZstdCompressor) -> tuple:
    raw = text.encode("utf-8", "replace")
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeated = repeated_words(codes, distinct)
    failed = len(codes) < MIN_WORDS or repeated > MAX_REPEATED * len(codes)
    packed = len(packer.compress(raw))
    outside = bool(raw) and outside_band(raw, packed)
    chunks = chunks_of(raw)
    if len(chunks) > 1:
        bad = sum(outside_band(chunk, len(packer.compress(chunk))) for chunk in chunks)
    else:
        bad = int(outside)
    kept = not failed and not outside and bad <= MAX_BAD_CHUNKS * len(chunks)
    return (len(codes), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, packed / max(1, len(raw)),
            len(chunks), bad, kept)


def _measures(batch: pa.RecordBatch, packer: zstandard.ZstdCompressor) -> list[tuple]:
    column = batch.column("text")
    codes, dictionary, offsets = word_codes(column)
    return [_measure(text, codes[start:stop], len(dictionary), packer)
            for text, start, stop in zip(strings(column), offsets[:-1], offsets[1:])]


def quality_metrics(documents: DataFrame) -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns ``doc_id`` and the columns of ``METRICS``.  A null text counts as
    empty and is not kept.  Repeated rows give repeated results; other columns
    are ignored.
    """
    chosen = documents.select("doc_id", "text")
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, {METRICS}"
    names = [field.split()[0] for field in METRICS.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            columns = zip(*_measures(batch, packer))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *names])

    return in_small_batches(chosen).mapInArrow(measure, schema)


def keep_good_text(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    Null and empty texts fail them; repeated rows are treated alike.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches):
            yield batch.filter(pa.array([row[-1] for row in _measures(batch, packer)]))

    return in_small_batches(documents).mapInArrow(keep, documents.schema)
