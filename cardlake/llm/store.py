"""Intermediate tables, kept below the shared checkpoint folder.

A stored table cuts the lineage: when an executor is lost, later stages read
the table again instead of recomputing what led to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlake.plans.workspace import new_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder as Parquet and return the table read back."""
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
