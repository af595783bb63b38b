"""Streaming readers of the input tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from heedline.session import ensure_utc
from heedline.sources import schemas
from heedline.sources.tables import table_path


def _local_file(path: str) -> bool:
    u = urlparse(path)
    return u.scheme in ("", "file") and os.path.isfile(u.path)


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files in arrival (file) order with its declared schema.

    A table stored as a single file is streamed by watching its folder with
    a file-name filter.
    """
    ensure_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _local_file(path):
        parent, base = os.path.split(urlparse(path).path)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)
