"""Ranks and consecutive numbers over sets too large for one task.

An unpartitioned window moves every row into a single task. These helpers sort with a
range-partitioned exchange instead, number rows inside each sorted partition, and add
the running count of earlier partitions, a table with one row per partition. The sorted
data is checkpointed first so that every consumer sees the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.warehouse import ensure_checkpointing


def _sorted_with_partition(df: DataFrame, order: list[Column]) -> DataFrame:
    ensure_checkpointing(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    return ordered.checkpoint()


def _partition_offsets(tagged: DataFrame, weight: Column, group_cols: list[str]) -> DataFrame:
    """Rows of (group, partition) with the total weight of earlier partitions of the group."""
    totals = tagged.groupBy(*group_cols, "_part").agg(F.sum(weight).alias("_w"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*group_cols, "_part", F.coalesce(F.sum("_w").over(earlier), F.lit(0)).alias("_offset"))


def number_rows(
    df: DataFrame, order_cols: list[str], start: Column | int = 0, name: str = "row_number"
) -> DataFrame:
    """Numbers rows start+1, start+2, ... in `order_cols` order (ties: any fixed order)."""
    tagged = _sorted_with_partition(df, [F.col(c).asc_nulls_first() for c in order_cols])
    offsets = _partition_offsets(tagged, F.lit(1), [])
    within = Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.withColumn("_pos", F.row_number().over(within))
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def rank_desc(
    df: DataFrame, value: str, partition_cols: list[str] = (), name: str = "rank", null_as=0
) -> DataFrame:
    """Adds 1 + the number of rows in the same partition with a strictly larger value.

    Ties share a rank and leave gaps (SQL RANK). NULL values rank as `null_as`.
    """
    partition_cols = list(partition_cols)
    score = F.coalesce(F.col(value), F.lit(null_as))
    values = df.select(*partition_cols, score.alias("_score")).groupBy(*partition_cols, "_score").agg(
        F.count(F.lit(1)).alias("_n")
    )
    order = [F.col(c).asc_nulls_first() for c in partition_cols] + [F.col("_score").desc()]
    tagged = _sorted_with_partition(values, order)
    offsets = _partition_offsets(tagged, F.col("_n"), partition_cols)
    within = (
        Window.partitionBy("_part", *partition_cols)
        .orderBy(F.col("_score").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = offsets.toDF(*[f"_o_{c}" for c in partition_cols], "_o_part", "_offset")
    same_group = F.col("_part") == F.col("_o_part")
    for c in partition_cols:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    ranks = (
        tagged.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(earlier, same_group)
        .select(
            *[F.col(c).alias(f"_r_{c}") for c in partition_cols],
            F.col("_score").alias("_r_score"),
            (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name),
        )
    )
    keyed = df.withColumn("_score", score)
    conds = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in partition_cols] + [F.col("_score") == F.col("_r_score")]
    joined = keyed.join(ranks, conds, "left")
    return joined.select(*df.columns, name)
