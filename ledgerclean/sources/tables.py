"""Declared-schema readers for the source, target and batch tables.

Tables are Parquet folders or files named after the table under one root.
Reading checks every declared column's presence and type and fails on a
mismatch; nothing is inferred, and only declared columns are selected so
column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerclean.schemas import ALL_TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def open_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name.parquet`` under ``root``, or else ``name``."""
    path = f"{root.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{path}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.read.parquet(path)


def check_schema(df: DataFrame, declared: StructType, name: str) -> DataFrame:
    """Select the declared columns, failing on a missing or retyped column."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        if actual[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {actual[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}")
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema."""
    declared = schema or ALL_TABLES[name]
    return check_schema(open_table(spark, root, name), declared, name)


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: StructType,
                    key: str, lower: int, upper: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Partitioned JDBC read of one source table with declared columns.

    The key range is split into ``partitions`` parallel range queries; no
    ordering is requested, since downstream operators do not depend on it.
    """
    columns = ", ".join(f.name for f in schema.fields)
    query = f"(SELECT {columns} FROM {table}) src"
    df = spark.read.jdbc(url, query, column=key, lowerBound=lower,
                         upperBound=upper, numPartitions=partitions,
                         properties=properties or {})
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return check_schema(
        renamed.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]),
        schema, table)


def write_jdbc_staging(df: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None,
                       batch_size: int = 500, partitions: int | None = None) -> None:
    """Write a target table to a JDBC staging table, replacing its rows.

    Array columns (member ids) become JSON text, since most databases have
    no array type a JDBC driver maps.  Rows are sent in batches of
    ``batch_size`` per statement from ``partitions`` parallel connections;
    the database then merges the staging table into the live one with a
    single set-based statement, so a failed load never leaves half a table.
    """
    cols = [F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array"
            else F.col(f.name) for f in df.schema.fields]
    out = df.select(*cols)
    if partitions:
        out = out.repartition(partitions)
    opts = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    out.write.mode("overwrite").jdbc(url, table, properties=opts)
