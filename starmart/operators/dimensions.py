"""Type 2 (versioned) customer dimension.

A customer's history only depends on its own sequence of batch rows, so the whole
history is one distributed fold: group the batch rows by customer key, sort each
group by batch date and fold it with Spark's `aggregate` higher-order function. A
group holds at most one row per batch, so its size is bounded by the number of
batches, never by the data. Surrogate keys are dense numbers in (batch date,
customer key) order, assigned by a range-partitioned sort.

`scd2_apply` applies one batch to an existing history, for incremental loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import number_rows
from starmart.schemas import DIM_CUSTOMER_SCD2

OPEN_END = dt.date(9999, 12, 31)
KEY = "customer_key"
ATTRIBUTES = ["customer_name", "industry", "segment", "region_key"]
TRACKED = ["segment", "region_key"]
HISTORY_COLUMNS = [
    "customer_sk",
    "customer_key",
    "customer_name",
    "industry",
    "segment",
    "region_key",
    "valid_from",
    "valid_to",
    "is_current",
]


def prepare_batches(rows: DataFrame, date_col: str = "as_of") -> tuple[DataFrame, DataFrame]:
    """(clean, conflicts): verbatim repeats within a batch count once; a key whose rows
    still differ within a batch is set aside for that batch."""
    distinct = rows.select(date_col, KEY, *ATTRIBUTES).distinct()
    per_key = distinct.groupBy(date_col, KEY).agg(F.count(F.lit(1)).alias("_rows"))
    conflicts = per_key.where(F.col("_rows") > 1).select(date_col, KEY)
    clean = distinct.join(conflicts, [date_col, KEY], "left_anti")
    return clean, conflicts


def _changed(current_seg, current_reg, seg, reg, null_safe: bool):
    if null_safe:
        return ~current_seg.eqNullSafe(seg) | ~current_reg.eqNullSafe(reg)
    return F.coalesce(current_seg != seg, F.lit(False)) | F.coalesce(current_reg != reg, F.lit(False))


def fold_history(events: DataFrame, null_safe: bool = False, first_sk: int = 0) -> DataFrame:
    """The full Type 2 history from batch rows (as_of, customer_key, attributes...).

    For each key, in as-of order: a row opens a version when the key has no current
    version or its segment or region differs from the current version's (a comparison
    with NULL is no change unless `null_safe`). Opening closes the previous version on
    the same day. Name or industry changes alone do nothing.
    """
    clean, _ = prepare_batches(events)
    row = F.struct(F.col("as_of"), *[F.col(c) for c in ATTRIBUTES])
    grouped = clean.groupBy(KEY).agg(F.array_sort(F.collect_list(row)).alias("events"))
    element = "struct<as_of:date,customer_name:string,industry:string,segment:string,region_key:bigint>"
    if null_safe:
        change = "NOT (acc.seg <=> e.segment) OR NOT (acc.reg <=> e.region_key)"
    else:
        change = "coalesce(acc.seg != e.segment, false) OR coalesce(acc.reg != e.region_key, false)"
    fold = f"""aggregate(
        events,
        named_struct('seg', CAST(NULL AS STRING), 'reg', CAST(NULL AS BIGINT), 'has', false,
                     'opens', CAST(array() AS array<{element}>)),
        (acc, e) -> CASE WHEN NOT acc.has OR {change}
                         THEN named_struct('seg', e.segment, 'reg', e.region_key, 'has', true,
                                           'opens', concat(acc.opens, array(e)))
                         ELSE acc END,
        acc -> acc.opens)"""
    opened = grouped.select(KEY, F.expr(fold).alias("opens"))
    versions = opened.select(KEY, "opens", F.posexplode("opens").alias("pos", "v")).select(
        KEY,
        *[F.col(f"v.{c}").alias(c) for c in ATTRIBUTES],
        F.col("v.as_of").alias("valid_from"),
        F.coalesce(F.try_element_at("opens", F.col("pos") + 2).getField("as_of"), F.lit(OPEN_END)).alias("valid_to"),
        (F.col("pos") == F.size("opens") - 1).alias("is_current"),
    )
    numbered = number_rows(versions, ["valid_from", KEY], start=first_sk, name="customer_sk")
    return numbered.select(*HISTORY_COLUMNS)


def scd2_apply(history: DataFrame, batch: DataFrame, as_of: dt.date | None = None, null_safe: bool = False) -> DataFrame:
    """Applies one batch (customer_key plus attributes) as of a day, today by default, to a history.

    Current versions whose tracked attributes changed are closed on `as_of`; every batch
    key left without a current version opens one, numbered from the previous maximum
    surrogate key in customer-key order. Replaying a batch changes nothing.
    """
    as_of = as_of or dt.date.today()
    rows = batch.select(F.lit(as_of).alias("as_of"), KEY, *ATTRIBUTES)
    clean, _ = prepare_batches(rows)
    current = history.where(F.col("is_current")).select(
        KEY, F.col("segment").alias("_cur_seg"), F.col("region_key").alias("_cur_reg")
    )
    compared = clean.join(current, KEY)
    changed = compared.where(
        _changed(F.col("_cur_seg"), F.col("_cur_reg"), F.col("segment"), F.col("region_key"), null_safe)
    ).select(KEY, F.lit(True).alias("_changed"))
    flagged = history.join(changed, KEY, "left")
    closing = F.col("is_current") & F.col("_changed").isNotNull()
    kept = flagged.select(
        "customer_sk",
        KEY,
        *[c for c in ATTRIBUTES],
        "valid_from",
        F.when(closing, F.lit(as_of)).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    still_current = current.join(changed, KEY, "left_anti").select(KEY)
    openers = clean.join(still_current, KEY, "left_anti")
    base = history.select(F.coalesce(F.max("customer_sk"), F.lit(0)).cast("bigint")).scalar()
    new_versions = number_rows(openers, [KEY], start=base, name="customer_sk").select(
        "customer_sk",
        KEY,
        *ATTRIBUTES,
        F.lit(as_of).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return kept.select(*HISTORY_COLUMNS).unionByName(new_versions.select(*HISTORY_COLUMNS))


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], DIM_CUSTOMER_SCD2)


def current_violations(history: DataFrame) -> DataFrame:
    """Keys with more than one current version (must be empty)."""
    return history.where("is_current").groupBy(KEY).count().where(F.col("count") > 1)


def version_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The dimension as it stood on `day`: the version with valid_from ≤ day < valid_to."""
    d = F.lit(day)
    return history.where((F.col("valid_from") <= d) & (d < F.col("valid_to"))).select(
        KEY, "customer_sk", *ATTRIBUTES
    )


def point_in_time_join(facts: DataFrame, history: DataFrame, date_col: str, cols: list[str]) -> DataFrame:
    """Each fact row with the attributes of the version in force on its date (NULL and
    `matched` false when none). An equi-join on the key with a range residual."""
    versions = history.select(
        F.col(KEY).alias("_v_key"), "valid_from", "valid_to", *[F.col(c).alias(f"_v_{c}") for c in cols]
    )
    cond = (
        (F.col(KEY) == F.col("_v_key"))
        & (F.col("valid_from") <= F.col(date_col))
        & (F.col(date_col) < F.col("valid_to"))
    )
    joined = facts.join(versions, cond, "left")
    return joined.select(
        *facts.columns,
        *[F.col(f"_v_{c}").alias(c) for c in cols],
        F.col("_v_key").isNotNull().alias("matched"),
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Customers whose segment changed at each batch: a version closed on a day followed
    by the same customer's version opening that day with another segment (NULL-safe)."""
    closed = history.where(~F.col("is_current")).select(
        KEY, F.col("valid_to").alias("batch_date"), F.col("segment").alias("from_segment")
    )
    opened = history.select(KEY, F.col("valid_from").alias("batch_date"), F.col("segment").alias("to_segment"))
    moves = closed.join(opened, [KEY, "batch_date"]).where(~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("batch_date", "from_segment", "to_segment").agg(
        F.count_distinct(KEY).cast("bigint").alias("customers")
    )


def scd2_close_changed(history: DataFrame, batch: DataFrame, as_of: dt.date, null_safe: bool = False) -> DataFrame:
    """The history with current versions whose tracked attributes changed in `batch`
    closed on `as_of`; nothing is opened."""
    current = history.where(F.col("is_current")).select(
        KEY, F.col("segment").alias("_cur_seg"), F.col("region_key").alias("_cur_reg")
    )
    changed = (
        batch.select(KEY, "segment", "region_key")
        .join(current, KEY)
        .where(_changed(F.col("_cur_seg"), F.col("_cur_reg"), F.col("segment"), F.col("region_key"), null_safe))
        .select(KEY, F.lit(True).alias("_changed"))
        .distinct()
    )
    closing = F.col("is_current") & F.col("_changed").isNotNull()
    return history.join(changed, KEY, "left").select(
        *[
            F.when(closing, F.lit(as_of)).otherwise(F.col("valid_to")).alias("valid_to") if c == "valid_to"
            else F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current") if c == "is_current"
            else F.col(c)
            for c in HISTORY_COLUMNS
        ]
    )


def scd2_new_versions(history: DataFrame, batch: DataFrame, as_of: dt.date) -> DataFrame:
    """New current versions for every batch key without a current version, numbered from
    the history's largest surrogate key in customer-key order."""
    current = history.where(F.col("is_current")).select(KEY)
    openers = batch.select(KEY, *ATTRIBUTES).join(current, KEY, "left_anti")
    base = history.select(F.coalesce(F.max("customer_sk"), F.lit(0)).cast("bigint")).scalar()
    return number_rows(openers, [KEY], start=base, name="customer_sk").select(
        "customer_sk",
        KEY,
        *ATTRIBUTES,
        F.lit(as_of).alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
