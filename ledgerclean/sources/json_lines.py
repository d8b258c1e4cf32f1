"""Batch files in JSON Lines: one record per line, so that a batch may be of any size.

Spark splits such files at line ends and reads one file in several tasks, which
a single JSON document does not allow.  A batch lies in a folder of its own,
``batch_id=<id>``, in as many files as it likes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line under ``folder`` as ``batch_id`` and ``value``."""
    return spark.read.schema("value string, batch_id long").text(folder).select("batch_id", "value")
