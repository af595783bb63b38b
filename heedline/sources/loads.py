"""Stored tables that are written load by load.

Each load writes its rows to a new folder and, once they are complete, adds one
row to the table's list of loads.  Readers take only the loads on that list, so
what a stopped run left behind counts for nothing, and the next run does its
work again.  Results read earlier stay readable, as no load replaces files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators.sizing import broadcast_if_bounded


def _rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, load STRING").parquet(f"{path}/rows")


def add_load(rows: DataFrame, path: str, *summary: Column, partition_by: tuple[str, ...] = ()) -> None:
    """Store ``rows`` as one load and list it, with aggregates of its stored rows as ``summary``."""
    load = uuid.uuid4().hex
    folder = f"{path}/rows/load={load}"
    rows.write.partitionBy(*partition_by).option("compression", "zstd").parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    (stored.agg(F.lit(load).alias("load"), F.count("*").alias("n_rows"), *summary)
     .coalesce(1).write.mode("append").parquet(f"{path}/loads"))


def finished_loads(spark: SparkSession, path: str) -> DataFrame | None:
    """The list of loads (load, n_rows and their summaries), or None before the first has finished."""
    try:
        return spark.read.parquet(f"{path}/loads")
    except AnalysisException:  # no load has finished yet
        return None


def read_loads(spark: SparkSession, path: str, schema: str, current: DataFrame | None = None) -> DataFrame:
    """The rows of all finished loads, or of those that ``current`` names by ``load`` and any other columns."""
    current = finished_loads(spark, path).select("load") if current is None else current
    return _rows(spark, path, schema).join(broadcast_if_bounded(current), current.columns, "left_semi").drop("load")
