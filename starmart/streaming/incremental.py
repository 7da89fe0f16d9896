"""Merging export files into the fact table in resumable runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.streaming.order_store import OrderStore


def export_quarter(exported_at: str = "exported_at") -> Column:
    """Groups delivered files into runs by the calendar quarter of their export time."""
    c = F.col(exported_at)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def export_year(exported_at: str = "exported_at") -> Column:
    """Groups delivered files into runs by the calendar year of their export time."""
    return F.year(F.col(exported_at)).cast("string")


def merge_export_files(store: OrderStore, raw: DataFrame, run_of: Column | None = None) -> int:
    """Merges every export file not yet in the store's log, in export order, one run at
    a time, recording each run's files after its merge. A stop between runs (or inside
    one) resumes at the first unrecorded file; merging a file twice changes nothing.
    Returns the number of runs merged."""
    run_of = export_quarter() if run_of is None else run_of
    files = raw.groupBy("source_file").agg(F.max("exported_at").alias("exported_at"))
    pending = files.join(store.merged_files().select("source_file"), "source_file", "left_anti").withColumn(
        "run", run_of
    )
    runs = pending.groupBy("run").agg(F.min(F.struct("exported_at", "source_file")).alias("first")).orderBy("first")
    done = 0
    for row in runs.select("run").collect():
        run_files = pending.where(F.col("run") == row["run"])
        store.merge(raw.join(run_files.select("source_file"), "source_file", "left_semi"))
        store.record(run_files, row["run"])
        done += 1
    return done
