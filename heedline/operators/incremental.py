"""Incremental loads of the pageview fact.

The fact is stored load by load, each partitioned by ``day``.  A load looks up
the newest hour of the finished loads, takes raw rows from one hour before it
(late rows in the overlap are re-read), and stores only key groups strictly
newer than that hour.  A load that was stopped halfway isn't counted, so a rerun
neither repeats a key nor leaves a gap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.sources.loads import add_load, finished_loads, read_loads
from heedline.sources.tables import as_utc, ts_lit, window_filter

STORED_FACT_SCHEMA = ("pageview_id STRING, page_type STRING, wiki STRING, title STRING, datehour TIMESTAMP, "
                      "views BIGINT, day DATE")
STORED_FACT_COLUMNS = ["pageview_id", "page_type", "wiki", "title", "datehour", "views"]


def incremental_slice(raw: DataFrame, target_max_hour, as_of, overlap_hours: int = 1,
                      first_load_days: int = 1, before=None) -> DataFrame:
    """Raw rows a run must reprocess: from the stored newest hour minus the overlap, up to ``before`` if given.

    A first load (``target_max_hour`` None) starts ``first_load_days`` before ``as_of``.
    """
    if target_max_hour is None:
        start = as_utc(as_of) - dt.timedelta(days=first_load_days)
    else:
        start = as_utc(target_max_hour) - dt.timedelta(hours=overlap_hours)
    return window_filter(raw, start, before)


def summed_fact(fact: DataFrame) -> DataFrame:
    """Fact rows summed per (pageview_id, page_type) as stored."""
    return (fact.groupBy("pageview_id", "page_type", "wiki", "title", "datehour")
            .agg(F.sum("views").alias("views")).select(*STORED_FACT_COLUMNS))


def stored_max_hour(spark: SparkSession, path: str):
    """Newest datehour of the stored fact, or None when nothing is stored; only the list of loads is read."""
    loads = finished_loads(spark, path)
    return None if loads is None else loads.agg(F.max("newest_hour")).first()[0]


def upsert_fact(spark: SparkSession, path: str, fresh_summed: DataFrame) -> None:
    """Store the fresh groups that are strictly newer than the stored newest hour."""
    newest = stored_max_hour(spark, path)
    new = fresh_summed if newest is None else fresh_summed.where(F.col("datehour") > ts_lit(newest))
    add_load(new.withColumn("day", F.to_date("datehour")), path, F.max("datehour").alias("newest_hour"),
             partition_by=("day",))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_loads(spark, path, STORED_FACT_SCHEMA).select(*STORED_FACT_COLUMNS)
