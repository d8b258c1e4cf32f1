"""Intermediate tables and column names shared by the operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from ledgerclean.session import new_workspace

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

BATCH_BYTES = 4 << 20


def in_small_batches(documents: DataFrame) -> DataFrame:
    """``documents``, handed to Python functions in batches of about BATCH_BYTES.

    Spark's own limit is a number of rows, and ten thousand long texts can fill
    an executor.  The setting holds for the whole session.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder of the shared storage and read it back.

    Later steps neither recompute it nor depend on the executors that made it,
    and the planner knows its size.
    """
    path = f"{new_workspace(df.sparkSession, name)}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``written`` that no later step reads."""
    for table in tables:
        session = table.sparkSession
        folder = session._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        folder.getFileSystem(session._jsc.hadoopConfiguration()).delete(folder, True)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
