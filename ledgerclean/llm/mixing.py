"""Mixing of sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the text divided
by its present share.  Each document is repeated as often as a Poisson
distribution with that mean says.  The distribution is inverted at a number
hashed from the document and a seed, so a rerun draws the same copies, on any
number of machines and without coordination.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerclean.llm.tables import spare_name, written

EXPONENT = 0.5


def poisson_quantile(draws: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The smallest counts whose cumulative Poisson probability exceeds the draws."""
    counts = np.zeros(len(draws), np.int32)
    with np.errstate(divide="ignore"):
        log_means = np.log(means)
    log_term, total = -means, np.exp(-means)
    longest = means.max(initial=0) + 40 * np.sqrt(means.max(initial=0)) + 60
    step = 0
    while (below := draws >= total).any() and step < longest:
        step += 1
        counts += below
        log_term = log_term + log_means - np.log(step)
        total = total + np.exp(log_term)
    return counts


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                     exponent: float = EXPONENT) -> DataFrame:
    """Each source's mean repetition ``rate``; the total amount of text stays the same.

    ``weights`` gives the shares to reach, in any unit; sources it does not
    name get none.  Without it, each source is weighted by its amount of text
    to the power ``exponent``: 1 leaves the sources as they are and 0 makes
    them equal.  A null source is a source of its own.
    """
    sizes = (documents.groupBy("source")
             .agg(F.sum(F.length(F.coalesce("text", F.lit("")))).cast("double").alias("size")))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        named = documents.sparkSession.createDataFrame(
            [(name, float(weight)) for name, weight in weights.items()],
            "name string, weight double")
        weighted = (sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left")
                    .select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    weighted = weighted.where("size > 0")
    size, weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    return weighted.select("source", F.coalesce(
        F.try_divide(F.col("weight") * F.lit(size), F.col("size") * F.lit(weight)), F.lit(0.0))
        .alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None,
                exponent: float = EXPONENT, seed: int = 0) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights, in random order.

    Returns the columns of ``documents`` and ``copy``, which numbers a
    document's copies from 1, in place of a column of that name if there is
    one.  Equal rows are repeated equally often.  Sources without any text
    are left out.
    """
    inputs = documents.drop("copy")
    rate, order, source = (spare_name(inputs, name) for name in ("rate", "order", "rated_source"))
    rates = written(repetition_rates(inputs, weights, exponent), "rates").toDF(source, rate)

    @F.pandas_udf("int")
    def times(draws: pd.Series, means: pd.Series) -> pd.Series:
        return pd.Series(poisson_quantile(draws.to_numpy(), means.to_numpy()))

    identity = [F.lit(seed), F.col("doc_id"), F.col("text")]
    draw = F.shiftrightunsigned(F.xxhash64(*identity), 11) / F.lit(float(1 << 53))
    return (inputs.join(rates, F.col("source").eqNullSafe(F.col(source)))
            .withColumn(rate, times(draw, F.col(rate)))
            .where(F.col(rate) > 0)
            .select(*inputs.columns, F.explode(F.sequence(F.lit(1), F.col(rate))).alias("copy"))
            .withColumn(order, F.xxhash64(*identity, F.col("copy")))
            .repartition(order).sortWithinPartitions(order).drop(order))
