"""Helpers for text columns in Arrow batches.

A word is a run of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def strings(column: pa.Array) -> list[str]:
    """The texts of a column; null is the empty text."""
    try:
        return [text or "" for text in column.to_pylist()]
    except UnicodeDecodeError:
        return [(raw or b"").decode("utf-8", "replace")
                for raw in column.cast(pa.binary()).to_pylist()]


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column in order, and each row's offsets into them."""
    lists = pc.ascii_split_whitespace(pc.fill_null(column, ""))
    words, offsets = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    filled = pc.greater(pc.binary_length(words), 0)
    if not pc.all(filled, min_count=0).as_py():
        before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
        words, offsets = words.filter(filled), before[offsets]
    return words, offsets


def term_column(column: pa.Array, digits: bool) -> pa.Array:
    """The texts with A-Z in lower case and a space for every character that ends a term.

    Terms are made of ASCII letters, all characters beyond ASCII and, if asked
    for, ASCII digits.
    """
    column = pc.fill_null(column.cast(pa.string()), "")
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return column
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    kept = bytes(code if code > 127 or chr(code).isalpha() or digits and chr(code).isdigit() else 32
                 for code in range(256))
    table = kept.lower()
    text = bytes(memoryview(data)[ends[0]:ends[-1]]).translate(table)
    return pa.StringArray.from_buffers(len(column), pa.py_buffer(ends - ends[0]), pa.py_buffer(text))


def word_codes(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words as positions in an array of distinct words, that array, and row offsets."""
    words, offsets = split_words(column)
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, offsets


def hash_words(dictionary: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each word."""
    raw = dictionary.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
