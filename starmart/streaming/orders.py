"""Structured Streaming of the raw order export into the order store.

Export files land in a folder; a file-source stream reads them in arrival order and
every micro-batch is merged into the store with `foreachBatch`. The stream's checkpoint
records which files were consumed, and the store's merge is idempotent, so a restart
neither loses nor double counts rows, even when it replays the last micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import ORDER_EXPORT_RAW
from starmart.streaming.order_store import OrderStore


def order_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream of raw export rows, read with the declared schema."""
    return (
        spark.readStream.schema(ORDER_EXPORT_RAW)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )


def run_order_stream(
    spark: SparkSession,
    landing_dir: str,
    store: OrderStore,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Consumes the landing folder into `store`. With `available_now`, processes what has
    landed and stops; otherwise returns the running query."""

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        store.merge(batch)

    writer = (
        order_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
