"""Small helpers of the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.warehouse import workspace_root

#: ASCII white space; words are the runs of other characters between it.
SPACES = " \t\n\x0b\x0c\r"
WORD = "[^\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once to a new folder under `spark.checkpoint.dir` and reads it back, so
    that later steps neither compute it again nor depend on executors that may be lost."""
    spark = df.sparkSession
    path = os.path.join(workspace_root(spark), "starmart", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that `df` does not use."""
    taken = {c.lower() for c in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_listed(df: DataFrame, keys: list[Column], listed: DataFrame) -> DataFrame:
    """Rows of `df` whose `keys` equal a row of `listed` (column by column, null matching
    null), whatever other columns `df` has."""
    names = [free_name(df, f"key{i}") for i in range(len(keys))]
    right = listed.toDF(*names)
    condition = F.lit(True)
    for key, name in zip(keys, names):
        condition = condition & key.eqNullSafe(right[name])
    return df.join(right, condition, "left_semi")
