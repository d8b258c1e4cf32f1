"""Token counts of documents and exact totals for every context limit."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclean.llm.tables import written
from ledgerclean.llm.texts import slices, strings

# How the byte-pair vocabularies split text before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BLOCK = 1024


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary of byte-pair ranks; by default one from ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(documents: DataFrame, vocabulary: bytes | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens``, the encoded length of each whole text.

    A null or empty text has no tokens.  Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    vocabulary = vocabulary or read_vocabulary()
    chosen = documents.select("doc_id", "text")
    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, n_tokens long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(vocabulary).encode_ordinary
        for batch in slices(batches):
            lengths = [len(encode(text)) for text in strings(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return chosen.mapInArrow(count, schema)


def context_totals(lengths: DataFrame) -> DataFrame:
    """Totals for every context limit, from the histogram of ``n_tokens``.

    One row per length that occurs.  It answers all limits L above the next
    shorter length, up to and including its own: ``documents_at_least``
    documents fill the limit, and truncating every document to L tokens leaves
    ``tokens_shorter + L * documents_at_least`` tokens; ``truncated_tokens``
    is that sum for L equal to the length.  ``quantile`` is the share of
    documents that are no longer.  An empty table gives no rows.

    Suffix sums run within blocks of lengths and over the blocks' sums, so no
    task meets all lengths.
    """
    histogram = written(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
                        .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "length-histogram")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding,
                                                        Window.unboundedFollowing)
    blocks = (histogram.groupBy("block")
              .agg(F.sum("n_documents").alias("documents"),
                   F.sum(F.col("n_documents") * F.col("n_tokens")).alias("tokens"))
              .select("block",
                      F.coalesce(F.sum("documents").over(later), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"),
                      F.sum("documents").over(every).alias("total_documents"),
                      F.sum("tokens").over(every).alias("total_tokens")))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    at_least = F.col("later_documents") + F.sum("n_documents").over(inside)
    tokens_at_least = (F.col("later_tokens")
                       + F.sum(F.col("n_documents") * F.col("n_tokens")).over(inside))
    return (histogram.join(blocks, "block")
            .select("n_tokens", "n_documents", "total_documents", "total_tokens",
                    at_least.alias("documents_at_least"),
                    (F.col("total_tokens") - tokens_at_least).alias("tokens_shorter"))
            .withColumn("truncated_tokens",
                        F.col("tokens_shorter") + F.col("n_tokens") * F.col("documents_at_least"))
            .withColumn("quantile", 1 - (F.col("documents_at_least") - F.col("n_documents"))
                        / F.col("total_documents")))
