"""Versioned Parquet snapshots with all-or-nothing commits.

Parquet folders cannot be updated in place, and overwriting a folder that
the same job is reading fails.  A ``SnapshotStore`` therefore writes each
commit into new folders ``<root>/<table>/v=<n>`` and only then appends one
row to ``<root>/_commits``, naming the version and the tables it wrote.
Readers see only committed versions:

* a *table* reads from the newest committed version that wrote it;
* a *log* is the union of every committed version that appended to it; each
  of its rows carries ``run_id``, the version, and ``logged_at``.

A job stopped before its commit row leaves folders nobody reads; the next
attempt reuses the same version number and overwrites them, so a restart
reaches the same end state and never applies a step twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

COMMIT_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("tables", ArrayType(StringType()), False),
    StructField("logs", ArrayType(StringType()), False),
    StructField("committed_at", TimestampNTZType(), False),
])


class SnapshotStore:
    """Tables and append-only logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known: list[dict] | None = None

    def refresh(self) -> None:
        """Forget cached commit rows (another writer may have committed)."""
        self._known = None

    def _commits(self) -> list[dict]:
        if self._known is not None:
            return self._known
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            rows = []
        self._known = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return self._known

    def version(self) -> int:
        """The newest committed version, 0 when nothing is committed."""
        commits = self._commits()
        return commits[-1]["version"] if commits else 0

    def has(self, name: str) -> bool:
        return any(name in c["tables"] or name in c["logs"] for c in self._commits())

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """The newest committed snapshot of a table, or None.

        With ``version``, the newest one that this version could see.
        """
        versions = [c["version"] for c in self._commits() if name in c["tables"]
                    and (version is None or c["version"] <= version)]
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}/v={max(versions)}")

    def read_log(self, name: str) -> DataFrame | None:
        """All committed appends of a log, or None."""
        versions = [c["version"] for c in self._commits() if name in c["logs"]]
        if not versions:
            return None
        paths = [f"{self.root}/{name}/v={v}" for v in versions]
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("v")

    def stage(self, name: str, df: DataFrame, log: bool = False,
              observation: Observation | None = None, measures: list[Column] | None = None) -> DataFrame:
        """Write ``df`` into the next, not yet published version and read it
        back, so later steps of the same job build on what was written.

        ``observation`` gets the aggregates ``measures`` of the rows as they
        are written, without another scan.
        """
        version = self.version() + 1
        path = f"{self.root}/{name}/v={version}"
        rows = df if not log else df.withColumns({
            "run_id": F.lit(version).cast("long"),
            "logged_at": F.current_timestamp().cast("timestamp_ntz")})
        if observation is not None:
            rows = rows.observe(observation, *measures)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).select(*df.columns)

    def publish(self, tables: list[str], logs: list[str]) -> int:
        """Publish the staged tables and logs as the next version."""
        version = self.version() + 1
        row = [(version, sorted(tables), sorted(logs),
                dt.datetime.now(dt.UTC).replace(tzinfo=None))]
        (self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.root}/_commits"))
        self._known = None
        return version

    def commit(self, tables: dict[str, DataFrame] | None = None,
               logs: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """Write every table and log into a new version, publish it, and
        return what was written."""
        tables, logs = tables or {}, logs or {}
        written = {name: self.stage(name, df) for name, df in tables.items()}
        written |= {name: self.stage(name, df, log=True) for name, df in logs.items()}
        self.publish(list(tables), list(logs))
        return written

    def read_or(self, name: str, fallback: DataFrame) -> DataFrame:
        """The committed table, or ``fallback`` when it was never written."""
        df = self.read(name)
        return fallback if df is None else df.select(*fallback.columns)
