"""A keyed store that keeps staged order lines current as export files arrive.

Staging keeps, per trimmed order id, the row that is smallest in the staging
preference order. `min` is associative, commutative and idempotent, so merging files
in any grouping, in any order, or twice gives the same winners; that is what makes a
rerun after a failure safe.

Tables of the warehouse that holds the store:

* order_rows   - rows that were preferred when they arrived, by bucket of their id; the one
                 with the latest merge number is preferred now;
* order_lines  - fact lines of the preferred rows, by month;
* quality      - one row of staging quality counts;
* daily        - lines and net revenue per order day;
* merged_files - log of merged export files.

A merge moves every row once, next to the rows known for its id, and writes only rows that
became preferred. Earlier lines are written again only in months where one is replaced. All
tables are published by one commit, so a run that stops half way is ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import facts, staging
from starmart.plans.load import month_key
from starmart.schemas import FACT_COLUMNS, FACT_SALES
from starmart.sources.warehouse import Warehouse

#: Counts of staged rows with a fault; a row keeps its faults as the bits of a number, in this order.
FAULTS = {
    "missing_order_id": "order_id IS NULL",
    "missing_customer_key": "customer_key IS NULL",
    "invalid_net_amount": "net_amount IS NULL OR net_amount < 0",
}
QUALITY_COUNTS = ["total_rows", *FAULTS]

#: Versions of a table that merges add to before one writes it whole, so that readers open few folders.
MOST_VERSIONS = 16


def _month(day: str) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("bigint")


@dataclass
class OrderStore:
    wh: Warehouse
    customers: DataFrame
    products: DataFrame
    buckets: int = 32
    cost_ratio: str = "0.45"

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def _committed(self) -> Warehouse:
        """The warehouse as the last finished merge left it."""
        if self.wh.exists("manifest"):
            raise ValueError(f"{self.wh.root} holds an order store of an earlier layout; merge its export files into a new folder")
        return Warehouse(self.spark, self.wh.root)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("stage_key"), F.lit(self.buckets)).cast("bigint")

    # The merge --------------------------------------------------------------------

    def merge(self, raw: DataFrame) -> None:
        """Merges raw export rows into the store."""
        wh = self._committed()
        number = len(wh.runs) + 1
        typed = staging.typed_orders(raw)
        touched = [r[0] for r in typed.select(self._bucket()).distinct().collect()]
        if not touched:
            return
        known = wh.tables.get("order_rows")
        whole = known is not None and len(known["live"]) >= MOST_VERSIONS
        self._add_rows(wh, typed, number, None if whole else touched)
        rows = wh.read("arrived_rows").where(F.col("merge") == number)
        months = rows.select(_month("w.p_date"), _month("replaced.day")).distinct().collect()
        if months:
            self._count(wh, rows)
            self._add_lines(wh, rows, [old for _, old in months if old is not None], whole)
            self._sum_days(wh, {m for pair in months for m in pair if m is not None})
        wh.commit(f"merge {number}")

    def _add_rows(self, wh: Warehouse, typed: DataFrame, number: int, touched: list | None) -> None:
        """Adds the rows that are preferred to all known ones of their id, with what they replace. Reads
        only the buckets `touched`; None: all, and writes all preferred rows."""
        faults = sum(F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(FAULTS.values()))
        # Of two equal rows the known one is smaller, so rows that arrive again change nothing.
        place = lambda row, merge: F.struct(row.alias("w"), merge.alias("merge"), F.col("faults"))
        typed = typed.withColumn("faults", faults)
        pool = typed.select("stage_key", self._bucket().alias("bucket"), place(staging.preference(typed), F.lit(number)).alias("best"), F.lit(None).cast("struct<merge:int,day:date,faults:int>").alias("replaced"))
        if "order_rows" in wh.tables:
            old = wh.read("order_rows")
            old = old if touched is None else old.where(F.col("bucket").isin(touched))
            last = F.struct("merge", F.col("w.p_date").alias("day"), "faults")
            pool = pool.unionByName(old.select("stage_key", "bucket", place(F.col("w"), F.col("merge")).alias("best"), last.alias("replaced")))
        # Grouped by bucket first, rows come out in the order in which buckets are written: one sort serves both.
        best = pool.groupBy("bucket", "stage_key").agg(F.min("best").alias("best"), F.max("replaced").alias("replaced"))
        best = best.select("stage_key", "best.*", "replaced", "bucket")
        best = best if touched is None else best.where(F.col("merge") == number)
        wh.replace(best, "arrived_rows", "bucket")
        wh.combine([*(["order_rows"] if "order_rows" in wh.tables and touched is not None else []), "arrived_rows"], "order_rows")

    def _count(self, wh: Warehouse, rows: DataFrame) -> None:
        """Counts new preferred rows in, and those they replace out."""
        change = lambda i: F.sum(F.getbit("faults", F.lit(i)).cast("bigint") - F.coalesce(F.getbit("replaced.faults", F.lit(i)), F.lit(0)))
        counts = rows.agg(F.count_if(F.col("replaced").isNull()).alias("total_rows"), *(change(i).alias(c) for i, c in enumerate(FAULTS)))
        if "quality" in wh.tables:
            counts = counts.unionByName(wh.read("quality")).agg(*(F.sum(c).alias(c) for c in QUALITY_COUNTS))
        wh.replace(counts, "quality")

    def _add_lines(self, wh: Warehouse, rows: DataFrame, months: list, whole: bool) -> None:
        """Adds the lines of new preferred rows, and takes lines of replaced rows out of their `months`."""
        accepted, _ = facts.split_resolved(facts.resolve_orders(rows.select("stage_key", *staging.staged_fields()), self.customers, self.products), [])
        lines = facts.fact_lines(accepted, self.cost_ratio, extra=["stage_key"]).withColumn("month_key", month_key())
        if "order_lines" in wh.tables and (months or whole):
            current = wh.read("order_lines")
            months = [r[0] for r in current.select("month_key").distinct().collect()] if whole else sorted(set(months))
            gone = rows.where(F.col("replaced").isNotNull()).select("stage_key")
            lines = current.where(F.col("month_key").isin(months)).join(gone, "stage_key", "left_anti").unionByName(lines)
        wh.replace_parts(lines, "order_lines", "month_key", months)

    def _sum_days(self, wh: Warehouse, months: set) -> None:
        """Sums up the days of these months again."""
        lines = wh.read("order_lines").where(F.col("month_key").isin(sorted(months)))
        days = lines.groupBy("date_key").agg(F.count("*").alias("lines"), F.sum("net_amount").alias("net_revenue"))
        days = days.select(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("order_date"), "lines", F.col("net_revenue").cast("decimal(38,2)"))
        if "daily" in wh.tables:
            days = wh.read("daily").where(~_month("order_date").isin(sorted(months))).unionByName(days)
        wh.replace(days, "daily")

    # Results ----------------------------------------------------------------------

    def lines(self) -> DataFrame:
        """Fact lines produced from the merged export, in fact column order."""
        wh = self._committed()
        return wh.read("order_lines", FACT_SALES) if "order_lines" in wh.tables else self.spark.createDataFrame([], FACT_SALES)

    def fact_over(self, base: DataFrame) -> DataFrame:
        """`base` fact rows whose order id the export does not produce, plus the export's
        lines: the fact after an upsert by order id."""
        produced = self.lines()
        kept = base.select(*FACT_COLUMNS).join(produced.select("order_id").distinct(), "order_id", "left_anti")
        return kept.unionByName(produced)

    def daily_revenue(self) -> DataFrame:
        wh = self._committed()
        return wh.read("daily") if "daily" in wh.tables else self.spark.createDataFrame([], "order_date date, lines bigint, net_revenue decimal(38,2)")

    def quality(self) -> DataFrame:
        wh = self._committed()
        return wh.read("quality") if "quality" in wh.tables else self.spark.createDataFrame([(0, 0, 0, 0)], ", ".join(f"{c} bigint" for c in QUALITY_COUNTS))

    # File log ---------------------------------------------------------------------

    def merged_files(self) -> DataFrame:
        if not self.wh.exists("merged_files"):
            return self.spark.createDataFrame([], "source_file string, exported_at timestamp, run string")
        return self.wh.read("merged_files")

    def record(self, files: DataFrame, run: str) -> None:
        files.select("source_file", "exported_at", F.lit(run).alias("run")).write.mode("append").parquet(
            self.wh.path("merged_files")
        )
