"""One job per operator, as a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet table ``documents`` with ``doc_id``, ``text``,
``lang`` and ``source``; ``nearest_vectors`` reads ``embeddings`` with ``vec_id``
and ``embedding``, and ``ranked_benchmark_documents`` also ``benchmark`` with
``item_id`` and ``text``.  Every job works on the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclean.llm import (divergence, fingerprints, language_model, languages, lines, mixing,
                             near_duplicates, neighbours, packing, personal_data, quality,
                             ranked_search, token_counts)

BASE_KINDS = ("email", "ip", "card", "phone")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(folds: int) -> Column:
    """A fixed part of all documents, from 0 to ``folds - 1``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of documents in length buckets with the least padding."""
    return packing.pack_documents(_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class and number of similar documents of every document."""
    return near_duplicates.duplicate_classes(_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    found = personal_data.find_personal_data(_documents(spark, data_dir))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))))

    base = F.filter("spans", lambda span: span["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document; a tenth of them is held out from training."""
    return language_model.score_texts(
        _documents(spark, data_dir).select("doc_id", "text", (_fold(10) == 0).alias("held_out")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight."""
    return mixing.mix_sources(_documents(spark, data_dir))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return lines.remove_boilerplate(_documents(spark, data_dir))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token totals, quantiles and truncated totals for every context limit."""
    return token_counts.context_totals(token_counts.count_tokens(_documents(spark, data_dir)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash trees of every document and of an edited text, and how alike they are."""
    return fingerprints.fingerprint_documents(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out from training."""
    documents = _documents(spark, data_dir)
    prototypes = languages.learn_languages(documents.where(_fold(5) != 0))
    return languages.identify_languages(documents, prototypes).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, repetition and compression of every document, and whether it is kept."""
    return quality.quality_metrics(_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms."""
    return divergence.source_divergence(_documents(spark, data_dir))


def ranked_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(
        _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
