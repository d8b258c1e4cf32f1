"""Upkeep of the stored masters: what a load changes, and survivor drift.

New raw rows can change which member of a cluster survives, or join clusters
whose masters are both stored already.  ``realignment`` then says where every
stored master belongs, ``realigned_masters`` applies that to a master table,
and ``repointed`` to the tables that refer to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.session import cut_lineage


def master_changes(entity: str, target: DataFrame, stored: DataFrame, sk: str,
                   source_id: str, fields: list[str]) -> DataFrame:
    """One row per stored field that an upsert overwrote with another value.

    ``target`` is the table after the upsert, with its ``action`` column.
    NULL differs from every value but not from NULL.
    """
    after = target.where(F.col("action") == "updated").select(
        F.col(sk).alias("master_sk"), F.col(source_id).alias("source_id"),
        F.struct(*fields).alias("new"))
    before = stored.select(F.col(sk).alias("master_sk"), F.struct(*fields).alias("old"))
    values = F.array(*[F.struct(F.lit(field).alias("field"),
                                F.col(f"old.{field}").cast("string").alias("old_value"),
                                F.col(f"new.{field}").cast("string").alias("new_value"))
                       for field in fields])
    return (after.join(before, "master_sk")
            .select(F.lit(entity).alias("entity"), "master_sk", "source_id", F.inline(values))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def realignment(entity: str, stored: DataFrame, xwalk: DataFrame, sk: str,
                source_id: str) -> DataFrame:
    """Where each stored master belongs now.

    ``xwalk`` maps every source id to its survivor.  Of the stored masters of
    one survivor, the one that has the survivor's id is kept, or else all
    compete; the smallest surrogate key wins.  ``new_source_id`` is the
    survivor and ``kept_sk`` the key of the kept master.  A master whose source
    id is in no cluster stays as it is.
    """
    placed = (stored.select(F.col(sk).alias("master_sk"), F.col(source_id).alias("source_id"))
              .join(xwalk, "source_id", "left")
              .select("master_sk", F.col("source_id").alias("old_source_id"), "survivor_id",
                      F.coalesce("survivor_id", "source_id").alias("new_source_id")))
    # Written before the join, so that adaptive execution can split a hot survivor.
    heads = cut_lineage(
        placed.where(F.col("survivor_id").isNotNull()).groupBy("new_source_id")
        .agg(F.min(F.struct(F.col("old_source_id") != F.col("survivor_id"), "master_sk"))["master_sk"]
             .alias("head_sk")))
    kept = F.when(F.col("survivor_id").isNotNull(), F.col("head_sk")).otherwise(F.col("master_sk"))
    return (placed.join(heads, "new_source_id", "left")
            .select(F.lit(entity).alias("entity"), "master_sk", "old_source_id", "new_source_id",
                    kept.alias("kept_sk")))


def realigned_masters(stored: DataFrame, moves: DataFrame, sk: str, source_id: str) -> DataFrame:
    """The kept masters under their new source ids; all other values stay."""
    kept = moves.where("master_sk = kept_sk").select(F.col("master_sk").alias(sk), "new_source_id")
    return stored.join(kept, sk).select(*[
        F.col("new_source_id").alias(name) if name == source_id else F.col(name)
        for name in stored.columns])


def repointed(rows: DataFrame, retired: DataFrame, sk: str) -> DataFrame:
    """``rows`` with retired keys in the column ``sk`` replaced by the kept ones.

    ``retired`` has ``master_sk`` and ``kept_sk`` of the masters that went.
    """
    keys = retired.select(F.col("master_sk").alias("__retired"), F.col("kept_sk").alias("__kept"))
    return rows.join(keys, F.col(sk) == F.col("__retired"), "left").select(*[
        F.coalesce("__kept", sk).alias(name) if name == sk else F.col(name) for name in rows.columns])
