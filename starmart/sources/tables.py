"""Reading the source extracts with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One extract under `source_dir`, read as Parquet with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(source_dir, name))
