"""Table readers.

A source root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of files, optionally partitioned).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.session import ensure_utc
from heedline.sources import schemas

DEFAULT_AS_OF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema, optionally only some columns.

    Days, hours and text timestamps of the pipeline are UTC, so the session
    time zone is pinned to UTC on first read.
    """
    ensure_utc(spark)
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def as_utc(ts: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a timestamp argument to an aware UTC datetime."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if isinstance(ts, dt.date) and not isinstance(ts, dt.datetime):
        ts = dt.datetime(ts.year, ts.month, ts.day)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def ts_lit(ts: dt.datetime | dt.date | str):
    """A UTC timestamp literal (constant-folded into scan filters)."""
    return F.lit(as_utc(ts)).cast("timestamp")


def window_filter(df: DataFrame, start, end=None, column: str = "datehour") -> DataFrame:
    """Rows with ``start <= column < end``, without an upper bound if ``end`` is None.

    The bounds are literals, so the predicate reaches the Parquet scan as a
    pushed filter; when the data is stored partitioned by a ``day`` column the
    same bounds also prune whole partitions.
    """
    start = as_utc(start)
    bounds = [F.col(column) >= ts_lit(start)]
    if "day" in df.columns:
        bounds.append(F.col("day") >= F.lit(start.date()))
    if end is not None:
        end = as_utc(end)
        bounds.append(F.col(column) < ts_lit(end))
        if "day" in df.columns:
            bounds.append(F.col("day") <= F.lit((end - dt.timedelta(microseconds=1)).date()))
    return df.where(reduce(Column.__and__, bounds))


def scan_pageviews(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
    """Hourly views of the last ``days`` whole days before ``as_of``.

    The current day (on or after ``as_of``) is excluded; rows are returned
    unchanged, repeats and NULLs included.
    """
    ensure_utc(spark)
    as_of = as_utc(as_of)
    df = spark.read.schema(schemas.PAGEVIEWS).parquet(table_path(root, "pageviews_hourly"))
    out = window_filter(df, as_of - dt.timedelta(days=days), as_of)
    return out.select("wiki", "title", "views", "datehour")


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A lookup table kept as CSV with a header row, read with the table's declared schema.

    The CSV reader turns empty fields into NULL; the namespace lookup treats
    both as "no name", so nothing is lost.
    """
    return spark.read.option("header", True).schema(schemas.TABLES[name]).csv(path)
