"""Profiles of tables before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Standard error of the distinct counts.
DISTINCT_ERROR = 0.01


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank texts, distinct values and range.

    A text is blank if it holds nothing but spaces, tabs and line ends. Distinct values are
    estimated; all else is exact. The table is read once, and each task hands on one row.
    """
    columns = [F.col(f"`{f.name}`") for f in df.schema.fields]
    texts = [isinstance(f.dataType, StringType) for f in df.schema.fields]
    figures = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[
            F.struct(
                F.count_if(c.isNull()).alias("null_count"),
                (F.count_if(c.rlike(r"\A[ \t\r\n]*\z")) if text else F.lit(0)).cast("bigint").alias("blank_count"),
                F.approx_count_distinct(c, DISTINCT_ERROR).cast("double").alias("distinct_values"),
                F.min(c).cast("string").alias("min_value"),
                F.max(c).cast("string").alias("max_value"),
            ).alias(f"figures_{i}")
            for i, (c, text) in enumerate(zip(columns, texts))
        ],
    )
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), "row_count", F.col(f"figures_{i}").alias("figures"))
            for i, name in enumerate(df.columns)
        ]
    )
    return figures.select(F.inline(rows)).select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "figures.*")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, by name, one below the other."""
    profiles = [profile_columns(df, name) for name, df in tables.items()]
    out = profiles[0]
    for more in profiles[1:]:
        out = out.unionByName(more)
    return out
