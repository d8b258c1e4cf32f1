"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Rotating a vector marks
its place, so the vector of a three-letter sequence is the product of its
letters' rotated vectors.  The sum over all sequences of a text is its
profile; the sum over all texts of a language is the language's prototype.  A
text gets the language whose prototype has the highest cosine with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.llm.texts import slices, strings

DIMENSIONS = 1024
PART = 1 << 20  # letters profiled at once
TABLE = 1 << 23  # texts times distinct sequences that are counted in a table
UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")


def letter_vector(code_point: int) -> np.ndarray:
    """The random vector of a letter, the same on every machine."""
    signs = np.random.Generator(np.random.PCG64(code_point)).integers(0, 2, DIMENSIONS)
    return (signs * 2 - 1).astype(np.int8)


def _words(text: str) -> list[str]:
    """Runs of letters; other numerals, such as fractions, part them."""
    return [piece for word in WORDS.findall(text.lower())
            for piece in ([word] if word.isalpha() else
                          "".join(sign if sign.isalpha() else " " for sign in word).split())]


def _parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of (row, letters), with words parted by one space, of about PART letters."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        words = _words(text)
        letters = " ".join(["", *words, ""]) if words else ""
        for start in range(0, max(0, len(letters) - 2), PART):
            part = letters[start:start + PART + 2]  # a sequence may start at each of PART letters
            if parts and size + len(part) > PART:
                yield rows, parts
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, parts


def _numbered(codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes, all below ``limit``, and each code's place among them."""
    if limit > 1 << 22:  # large alphabets: sort instead of keeping a table
        return np.unique(codes, return_inverse=True)
    distinct = np.flatnonzero(np.bincount(codes, minlength=limit))
    place = np.zeros(limit, np.int64)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[codes]


def profiles(texts: list[str], groups: np.ndarray | None = None) -> np.ndarray:
    """One profile per text, or per group where ``groups`` numbers each text's group."""
    groups = np.arange(len(texts)) if groups is None else groups
    result = np.zeros((groups.max(initial=-1) + 1, DIMENSIONS), np.float32)
    for rows, parts in _parts(texts):
        points = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        alphabet = np.flatnonzero(np.bincount(points))
        place = np.zeros(alphabet[-1] + 1, np.int64)
        place[alphabet] = np.arange(len(alphabet))
        codes, size = place[points], len(alphabet)
        part = np.repeat(np.arange(len(parts)), [len(text) for text in parts])
        inside = part[:-2] == part[2:]
        grams = ((codes[:-2] * size + codes[1:-1]) * size + codes[2:])[inside]
        present, group = np.unique(groups[np.asarray(rows)], return_inverse=True)
        group = group[part[:-2][inside]]

        letters = np.stack([letter_vector(int(point)) for point in alphabet])
        placed = [np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters]

        def vectors(sequences: np.ndarray) -> np.ndarray:
            return (placed[0][sequences // size // size] * placed[1][sequences // size % size]
                    * placed[2][sequences % size]).astype(np.float32)

        distinct, index = _numbered(grams, size ** 3)
        if len(present) * len(distinct) <= TABLE and len(distinct) <= TABLE // DIMENSIONS * 4:
            counts = np.bincount(group * len(distinct) + index, minlength=len(present) * len(distinct))
            result[present] += counts.reshape(len(present), -1).astype(np.float32) @ vectors(distinct)
            continue
        # Short texts and large alphabets hardly repeat a sequence: add them up one by one.
        for first in range(0, len(grams), 8192):
            owner = group[first:first + 8192]
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            np.add.at(result, present[owner[starts]],
                      np.add.reduceat(vectors(grams[first:first + 8192]), starts, axis=0))
    return result


def learn_languages(documents: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of every language, from the ``text`` of rows with a ``lang``.

    The result has one short vector per language, whatever the corpus size.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, max_bytes=PART):
            coded = batch.column("lang").dictionary_encode()
            found = profiles(strings(batch.column("text")), coded.indices.to_numpy().astype(np.int64))
            for language, profile in zip(coded.dictionary.to_pylist(), found):
                sums[language] = sums.get(language, 0) + profile.astype(np.float64)
        for language, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()),
                 pa.array(total)], ["lang", "dimension", "value"])

    sums = (documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .select("lang", "text")
            .mapInArrow(learn, "lang string, dimension int, value double")
            .groupBy("lang", "dimension").agg(F.sum("value").alias("value")))
    prototypes: dict[str, np.ndarray] = {}
    for language, dimension, value in sums.collect():
        prototypes.setdefault(language, np.zeros(DIMENSIONS))[dimension] = value
    return {language: prototypes[language] for language in sorted(prototypes)
            if prototypes[language].any()}


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine with that language's prototype.

    Texts that are null or have no letter get ``und`` and 0, and so does every
    text if no language was learned.  Of languages that fit equally well, the
    first by name wins.  Cosines below 0 count as 0.
    """
    chosen = documents.select("doc_id", "text")
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    names = [*prototypes]
    matrix = np.array([prototypes[name] / np.linalg.norm(prototypes[name]) for name in names],
                      np.float32).reshape(len(names), DIMENSIONS)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_bytes=PART):
            found = profiles(strings(batch.column("text")))
            sizes = np.linalg.norm(found, axis=1)
            known = (sizes > 0) & bool(names)
            best, score = np.zeros(len(found), int), np.zeros(len(found))
            if known.any():
                cosines = found[known] @ matrix.T / sizes[known, None]
                best[known] = cosines.argmax(axis=1)
                score[known] = cosines.max(axis=1).clip(0, 1)
            labels = [names[at] if sure else UNKNOWN for at, sure in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(labels, pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return chosen.mapInArrow(identify, schema)
