"""Applying customer attribute batches to the Type 2 history as they stream in.

Every row that arrives is kept. A batch date is applied on top of the history of the dates
before it, and the log says which history that was and how many distinct rows the date had.
If more rows of an applied date arrive, in this run or a later one, that date and those
after it are applied again, so it never matters how a batch is split over files or runs.
A date that is logged with the same rows and the same history before it is not repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import dimensions
from starmart.schemas import CUSTOMER_BATCHES, DIM_CUSTOMER_SCD2
from starmart.sources.warehouse import Warehouse

LOG = "batch_date date, rows long, before string, history string"


@dataclass
class CustomerHistoryStream:
    wh: Warehouse

    def _received(self) -> DataFrame:
        if not self.wh.exists("received"):
            return self.wh.spark.createDataFrame([], CUSTOMER_BATCHES)
        return self.wh.read("received", CUSTOMER_BATCHES).distinct()

    def _applied(self) -> dict[tuple, str]:
        """History by (date, rows, history before it); one entry per applied batch date."""
        if not self.wh.exists("applied_batches"):
            return {}
        return {(r.batch_date, r.rows, r.before): r.history for r in self.wh.read("applied_batches").collect()}

    def receive(self, rows: DataFrame) -> None:
        """Keeps arriving rows, then applies every date older than the newest one."""
        rows.select(*CUSTOMER_BATCHES.fieldNames()).write.mode("append").parquet(self.wh.path("received"))
        self._advance(newest=False)

    def apply(self, batch: DataFrame, as_of: dt.date) -> None:
        """Receives one complete batch and applies it."""
        self.receive(batch.withColumn("batch_date", F.lit(as_of)))
        self._advance()

    def history(self) -> DataFrame:
        """The history with everything received so far applied."""
        path = self._advance()
        if not path:
            return dimensions.empty_history(self.wh.spark)
        return self.wh.spark.read.schema(DIM_CUSTOMER_SCD2).parquet(path)

    def _advance(self, newest: bool = True) -> str:
        """Applies what is not applied yet, in order of date; returns where the history is."""
        received, applied, path = self._received(), self._applied(), ""
        dates = received.groupBy("batch_date").count().orderBy("batch_date").collect()
        for date, rows in dates if newest else dates[:-1]:
            before, path = path, applied.get((date, rows, path))
            if path is None:
                known = self.wh.spark.read.schema(DIM_CUSTOMER_SCD2).parquet(before) if before else dimensions.empty_history(self.wh.spark)
                path = self.wh.path(f"history/as_of={date.isoformat()}/run={uuid.uuid4().hex[:12]}")
                batch = received.where(F.col("batch_date") == F.lit(date)).drop("batch_date")
                dimensions.scd2_apply(known, batch, date).write.parquet(path)
                self.wh.spark.createDataFrame([(date, rows, before, path)], LOG).write.mode("append").parquet(self.wh.path("applied_batches"))
        return path


def run_customer_stream(spark, landing_dir: str, stream: CustomerHistoryStream, checkpoint_dir: str, files_per_trigger: int = 1):
    """Consumes landed batch files and returns the history with all of them applied."""

    def receive(batch: DataFrame, epoch_id: int) -> None:
        stream.receive(batch)

    query = (
        spark.readStream.schema(CUSTOMER_BATCHES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
        .writeStream.foreachBatch(receive)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.history()
