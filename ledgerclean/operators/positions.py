"""Skew-proof ordinal positions.

A window ``row_number().over(partitionBy(g).orderBy(...))`` sorts a whole
group inside one task, so a hot group (say, one cluster holding a third of
all rows) lands on one executor.  These helpers give the same numbers while
bounding the rows any single task must hold:

* ``global_positions`` numbers all rows by arbitrary sort columns using a
  range-partitioned sort plus per-partition offsets, the DataFrame form of
  ``zipWithIndex``.
* ``rank_in_groups`` does the same per group.  A hot group spans many range
  partitions, and each one's offset comes from a table with one row per group
  and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerclean.session import cut_lineage

DEFAULT_BUCKET_WIDTH = 1 << 20


def _in_order(df: DataFrame, order_cols: list, num_partitions: int | None) -> DataFrame:
    """Add the range partition (``__pid``) and the 0-based place in it (``__local``).

    The sort keys must give a total order.  A range shuffle spreads even a
    hot prefix over many tasks.  The ordered rows are written once: a second
    range shuffle could draw other borders, and positions would repeat or skip.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__mono", F.monotonically_increasing_id()))
    return cut_lineage(ordered.withColumn(
        "__local", F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33)).drop("__mono"))


def rank_in_groups(df: DataFrame, group_cols: list[str], id_col: str,
                   out_col: str, tier_col: str | None = None,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position within ``group_cols`` ordered by
    ``tier_col`` descending, then ``id_col`` ascending.

    ``id_col`` must be unique within a group; its values may lie any distance
    apart.  No task holds more of a group than one range partition.
    """
    tiers = [F.col(tier_col).desc()] if tier_col else []
    ordered = _in_order(df, [*map(F.col, group_cols), *tiers, F.col(id_col)], num_partitions)
    parts = ordered.groupBy(*group_cols, "__pid").agg(
        F.min("__local").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = (Window.partitionBy(*group_cols).orderBy("__pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select(*group_cols, "__pid", (
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first") + 1).alias("__shift"))
    return (ordered.join(shifts, [*group_cols, "__pid"])
            .withColumn(out_col, (F.col("__local") + F.col("__shift")).cast("int"))
            .drop("__pid", "__local", "__shift"))


def global_positions(df: DataFrame, order_cols: list, out_col: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row in ``order_cols`` order.

    The sort keys must give a total order.  Only one row per partition
    reaches the offset window.  The rows come back in ``order_cols`` order.
    """
    ordered = _in_order(df, order_cols, num_partitions)
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    return (ordered.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
            .withColumn(out_col, F.col("__offset") + F.col("__local") + 1)
            .drop("__pid", "__local", "__offset"))


def running_max_before(df: DataFrame, seq_col: str, value_col: str, out_col: str,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH,
                       group_cols: list[str] | None = None) -> DataFrame:
    """Add ``out_col``: the largest non-NULL ``value_col`` among rows of the
    same group with a smaller ``seq_col`` (an as-of lookup).

    ``seq_col`` must be unique within a group.  Rows are cut into
    fixed-width ``seq`` ranges: a window inside each (group, range) -- at
    most ``bucket_width`` rows -- gives the local part, and a window over
    one summary row per (group, range) gives the part from earlier ranges,
    so even a group holding a third of all rows is spread over many tasks.
    """
    groups = list(group_cols or [])
    keyed = df.withColumn("__b", F.floor(F.col(seq_col) / F.lit(bucket_width)))
    local = Window.partitionBy(*groups, "__b").orderBy(seq_col).rowsBetween(
        Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("__local", F.max(value_col).over(local))
    per_bucket = keyed.groupBy(*groups, "__b").agg(F.max(value_col).alias("__bmax"))
    earlier = (Window.partitionBy(*groups) if groups else Window.partitionBy())
    earlier = earlier.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__before", F.max("__bmax").over(earlier))
    keys = [*groups, "__b"]
    return (keyed.join(per_bucket.select(*keys, "__before"), keys)
            .withColumn(out_col, F.greatest("__local", "__before"))
            .drop("__b", "__local", "__before"))
