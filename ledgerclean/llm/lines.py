"""Removal of boilerplate lines that recur on many sites.

What makes a line boilerplate is not how often it occurs but on how many
sites.  A HyperLogLog sketch per line counts them approximately in one
aggregation; only lines whose estimate reaches the threshold are counted
exactly.  A line that one site repeats a million times costs one sketch.

An article that was copied to many sites looks like boilerplate too.  So each
such line stays on one page, the one with the smallest ``doc_id``: a copied
article survives there as a whole, and all other pages lose it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerclean.llm.tables import spare_name, written

MIN_SITES = 5
SKETCH_BITS = 10  # 1,024 registers: a standard error of 3.3 %
MARGIN = 0.1      # three standard errors


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _page() -> Column:
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def widespread_lines(documents: DataFrame, min_sites: int) -> DataFrame:
    """``line_hash`` and first page of the lines found on about ``min_sites`` sources or more.

    Lines without a visible character are left out.  Documents with a null
    source do not count as a site.
    """
    return (documents
            .where(F.col("source").isNotNull())
            .select("source", F.struct("doc_id", _page().alias("page")).alias("first"),
                    F.explode(F.array_distinct(_lines(F.col("text")))).alias("line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .groupBy(F.xxhash64("line").alias("line_hash"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("source").cast("string"), SKETCH_BITS)).alias("sites"),
                 F.min("first").alias("first"))
            .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1)
            .select("line_hash", F.col("first.page").alias("first_page")))


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """All documents, without the lines that ``min_sites`` sources share.

    Each such line stays in the document with the smallest ``doc_id`` (null
    first) among those with a source.  Keeps every row and column, changes
    ``text`` and adds ``n_removed_lines``, in place of a column of that name if
    there is one.  A document of nothing but such lines becomes empty; null
    texts stay null.  Repeated rows are treated alike.
    """
    key, marked = spare_name(documents, "text_key"), spare_name(documents, "marked_lines")
    widespread = written(widespread_lines(documents, min_sites), "widespread")
    holders = written(
        documents
        .select(_page().alias("page"), F.col("source").cast("string").alias("source"),
                F.explode(F.array_distinct(F.transform(_lines(F.col("text")), lambda line: F.xxhash64(line))))
                .alias("line_hash"))
        .join(widespread, "line_hash"), "holders")
    boilerplate = (holders.where(F.col("source").isNotNull()).select("line_hash", "source").distinct()
                   .groupBy("line_hash").count().where(F.col("count") >= min_sites).select("line_hash"))
    marks = written(holders.where(F.col("page") != F.col("first_page"))
                    .join(written(boilerplate, "boilerplate"), "line_hash", "left_semi")
                    .groupBy(F.col("page").alias(key)).agg(F.collect_set("line_hash").alias(marked)), "marks")

    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col(marked), F.xxhash64(line)))
    changes = F.col(marked).isNotNull()
    columns = [F.when(changes, F.array_join(kept, "\n")).otherwise(F.col("text")).alias(name) if name == "text"
               else F.col(name) for name in documents.columns if name != "n_removed_lines"]
    removed = F.when(changes, F.size(lines) - F.size(kept)).otherwise(0)
    # The marks grow with the documents, so they are never broadcast.
    return (documents.withColumn(key, _page()).join(marks.hint("merge"), key, "left")
            .select(*columns, removed.cast("long").alias("n_removed_lines")))
