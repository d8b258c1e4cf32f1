"""Continuous ingest of batch files with Structured Streaming.

New payload rows (one per received file) are read as a stream.  Each
micro-batch is applied with ``plans.batches.apply_batches`` in arrival
order -- received time, ties broken by batch id -- against the raw tables
kept in a ``SnapshotStore``.  The store's outcome ledger makes the sink
idempotent: when a micro-batch is replayed after a failure, files it
already committed are skipped, so every file is applied exactly once.
The stream's own checkpoint records which input files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerclean.operators.ingest import DEFAULT_MIN_CUSTOMERS
from ledgerclean.operators.positions import global_positions
from ledgerclean.plans.batches import apply_batches, payload_order
from ledgerclean.plans.transform import RawTables
from ledgerclean.schemas import BATCH_PAYLOADS
from ledgerclean.session import cut_lineage
from ledgerclean.sources.store import SnapshotStore


def read_payload_stream(spark: SparkSession, folder: str,
                        files_per_trigger: int | None = None) -> DataFrame:
    """A stream of payload rows from files and folders ``batch_payloads*.parquet``."""
    reader = spark.readStream.schema(BATCH_PAYLOADS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/batch_payloads*.parquet")


def start_ingest(stream: DataFrame, store: SnapshotStore, initial: RawTables,
                 checkpoint: str, min_customers: int = DEFAULT_MIN_CUSTOMERS,
                 available_now: bool = True):
    """Start the streaming ingest; returns the ``StreamingQuery``."""
    def apply_in_arrival_order(batch: DataFrame, epoch_id: int) -> None:
        ranked = cut_lineage(global_positions(batch, payload_order(), "arrival"))
        apply_batches(store, ranked, initial, min_customers, seq=F.col("arrival"))

    writer = (stream.writeStream.foreachBatch(apply_in_arrival_order)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
