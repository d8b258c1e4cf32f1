"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents the
stage before it kept.  ``run`` writes every stage's result to the shared
storage, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclean.llm import lines, mixing, near_duplicates, packing, quality
from ledgerclean.llm.tables import discard, written


def _measured(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``documents`` with the given columns and a true ``n_chars``."""
    return documents.select([
        F.length("text").cast(documents.schema[name].dataType).alias(name) if name == "n_chars"
        else F.col(name) for name in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents, null texts among them."""
    return quality.keep_good_text(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that many sources share; null texts stay null."""
    return _measured(lines.remove_boilerplate(docs), docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one without words."""
    return near_duplicates.drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources gain weight."""
    return mixing.mix_sources(docs).select(docs.columns)


def batch_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign all tokens to padded batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicate_removal", near_duplicate_removal),
    ("source_mixing", source_mixing),
    ("batch_packing", batch_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs, last = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
        if last is not None:
            discard(last)
        last = docs
    return docs
