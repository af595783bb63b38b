"""Stored tables that belong together and are replaced together.

Each build writes its tables to a new folder and, once all are complete, adds one
row to the list of builds.  Readers take the latest one on that list: they never
see a half-written build or a mix of two, a stopped run is simply run again, and
results read from an earlier build stay readable.  Folders of replaced builds stay
until a maintenance job removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Build:
    """A new build of the tables under ``path``; ``source`` says what it is made from."""

    def __init__(self, spark: SparkSession, path: str, source: str = ""):
        self.spark, self.path, self.source = spark, path, source
        self.name = uuid.uuid4().hex
        self.folder = f"{path}/{self.name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store one table of the build and read it back, so that later tables are made from it."""
        rows.write.option("compression", "zstd").parquet(f"{self.folder}/{table}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{table}")

    def finish(self) -> str:
        """Put the build on the list: from now on readers get it.  Returns its folder."""
        row = self.spark.range(1).select(F.lit(self.name).alias("build"), F.lit(self.source).alias("source"),
                                         F.current_timestamp().alias("finished_at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/finished")
        return self.folder


def latest_build(spark: SparkSession, path: str, source: str | None = None) -> str | None:
    """The folder of the latest finished build, if need be of the latest one made from ``source``; None without any."""
    try:
        builds = spark.read.schema("build STRING, source STRING, finished_at TIMESTAMP").parquet(f"{path}/finished")
    except AnalysisException:  # no build has finished yet
        return None
    if source is not None:
        builds = builds.where(F.col("source") == source)
    last = builds.orderBy(F.desc("finished_at"), "build").first()
    return f"{path}/{last['build']}" if last else None


def built_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table of the latest finished build under ``path``."""
    folder = latest_build(spark, path)
    if folder is None:
        raise ValueError(f"no build has finished under {path}")
    return spark.read.parquet(f"{folder}/{table}")
