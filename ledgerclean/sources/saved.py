"""Saving and reloading a transform result.

A stopped migration can restart at the load stage: the five transform
outputs are written as Parquet under one folder, with their row counts last,
and ``load_saved`` reads them back, ready for ``plans.load.load_dataset``.  A
result without row counts was not written to its end and is not loaded.

``resumable_transform`` names each saved result by a fingerprint of its input,
so a rerun finds the result that still fits and transforms anew otherwise.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclean.plans.transform import (
    RawTables, Resolution, TransformResult, resolve_entities, transform_dataset,
)
from ledgerclean.session import together, written

OUTPUTS = ["golden_customers", "golden_products", "invoices", "lines", "issues"]


def save_transform(raw: RawTables, folder: str, as_of: dt.date | None = None,
                   res: Resolution | None = None) -> DataFrame:
    """Transform ``raw`` and write the five outputs under ``folder``, each in
    its own subfolder; return ``(output, row_count)``."""
    spark, folder = raw.customers.sparkSession, folder.rstrip("/")
    result = transform_dataset(raw, as_of, res, folder)
    together(spark, *[partial(written, getattr(result, name), f"{folder}/{name}")
                      for name in ["golden_customers", "golden_products", "issues"]])
    counts = [(name, spark.read.parquet(f"{folder}/{name}").count()) for name in OUTPUTS]
    spark.createDataFrame(counts, "output string, row_count long").coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/row_counts")
    return spark.read.parquet(f"{folder}/row_counts")


def _read_if_written(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_saved(spark: SparkSession, folder: str) -> TransformResult | None:
    """Read a saved transform result back; None if there is no complete one."""
    if _read_if_written(spark, f"{folder.rstrip('/')}/row_counts") is None:
        return None
    parts = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in OUTPUTS}
    return TransformResult(**parts)


@dataclass
class SavedTransform:
    """A transform result read from its files."""
    result: TransformResult
    customer_xwalk: DataFrame
    row_counts: DataFrame
    reused: bool


def source_fingerprint(raw: RawTables, as_of: dt.date) -> str:
    """Equal for equal rows, in any order, and the same date.

    Each table is read once and summed up without a shuffle of its rows.
    Hashes are summed in halves, which fit a long for two billion rows.
    """
    parts = [as_of.isoformat()]
    for table in (raw.customers, raw.products, raw.invoices, raw.lines):
        # Hashes skip NULLs, so the places of NULLs are hashed too.
        values = [*map(F.col, table.columns), *[F.col(name).isNull() for name in table.columns]]
        hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
        sums = [F.sum(half) for h in hashes
                for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]
        parts += [table.schema.simpleString(), *map(str, table.agg(F.count(F.lit(1)), *sums).first())]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def resumable_transform(raw: RawTables, folder: str, as_of: dt.date | None = None) -> SavedTransform:
    """The transform of ``raw``, from ``folder`` if an earlier run saved it there.

    A new result is written completely before ``folder/saved`` names it.
    Results of other input stay where they are.
    """
    spark, folder = raw.customers.sparkSession, folder.rstrip("/")
    as_of = as_of or spark.range(1).select(F.current_date()).first()[0]
    key = source_fingerprint(raw, as_of)
    saved = _read_if_written(spark, f"{folder}/saved")
    found = saved.where(F.col("input_key") == key).select("name").first() if saved is not None else None
    name = found["name"] if found else uuid.uuid4().hex
    if not found:
        res = resolve_entities(raw)
        res.customer_xwalk = written(res.customer_xwalk, f"{folder}/{name}/customer_xwalk")
        save_transform(raw, f"{folder}/{name}", as_of, res)
        spark.createDataFrame([(key, name)], "input_key string, name string").coalesce(1).write.mode(
            "append").parquet(f"{folder}/saved")
    return SavedTransform(load_saved(spark, f"{folder}/{name}"),
                          spark.read.parquet(f"{folder}/{name}/customer_xwalk"),
                          spark.read.parquet(f"{folder}/{name}/row_counts"), bool(found))
