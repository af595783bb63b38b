"""Distributed ordered scans: prefix counts and running maxima over a global order.

A global ordering must not be funnelled through one task.  These helpers
range-partition the data on the ordering key (each range holds about an
equal share of rows), tag every row with its range, and checkpoint that so
the tagging is fixed.  Running values are then computed per range with an
ordinary window (one range per window partition), and the running value of
all earlier ranges is added from a table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()


def dense_keys(df: DataFrame, order_cols: list[str], out: str) -> DataFrame:
    """The distinct combinations of ``order_cols``, numbered 1..n in ascending order (NULL first) in ``out``."""
    n = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.select(*order_cols).distinct().repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
               .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    # The id counts up within each range from a first id of its own, which rises from range to range.
    ranges = ordered.groupBy(F.shiftright("_at", 33).alias("_pid")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (ordered.join(F.broadcast(offsets), F.shiftright("_at", 33) == F.col("_pid"))
            .select((F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(out), *order_cols))


def average_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based rank of ``value`` in ascending order, ties sharing their average rank.

    Rows with a NULL value get a NULL rank.  The input is checkpointed first:
    values are matched back to their ranks by equality, so both sides must
    come from one evaluation (a recomputed floating-point mean may differ in
    its last bits).
    """
    df = df.checkpoint()
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    part = _ranges(counts, ["_v"])
    before_in_range = F.coalesce(F.sum("_n").over(
        Window.partitionBy("_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    local = part.withColumn("_before", before_in_range)
    offsets = (part.groupBy("_pid").agg(F.sum("_n").alias("_tot"))
               .withColumn("_off", F.coalesce(F.sum("_tot").over(
                   Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select("_pid", "_off"))
    ranks = (local.join(F.broadcast(offsets), "_pid")
             .select("_v", (F.col("_off") + F.col("_before") + (F.col("_n") + 1) / 2.0).alias(out)))
    return df.join(ranks, df[value] == ranks["_v"], "left").drop("_v")


def previous_running_max(df: DataFrame, order_cols: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in ``order_cols`` order.

    NULL for the first row.  The order must be total (no ties).
    """
    part = _ranges(df, order_cols)
    local = part.withColumn(out, F.max(value).over(
        Window.partitionBy("_pid").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)))
    tops = (part.groupBy("_pid").agg(F.max(value).alias("_top"))
            .withColumn("_off", F.max("_top").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
            .select("_pid", "_off"))
    joined = local.join(F.broadcast(tops), "_pid")
    return joined.withColumn(out, F.greatest(F.col(out), F.col("_off"))).drop("_pid", "_off")


def previous_max_in_file_order(df: DataFrame, value: str, out: str, max_broadcast_runs: int = 1_000_000) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows earlier in file order (``_file``, then ``_row``).

    No row is shuffled.  Each task already reads contiguous runs of rows of
    a file in order, so the running maximum inside a run is computed on the
    scan itself (Arrow batches, pandas ``cummax``).  One summary row per run
    (its maximum) then gets the maximum of all earlier runs by the
    range-partitioned scan above, and those run prefixes (a table with one
    row per file split, broadcast when its checked size allows) are combined
    with each row's in-run value.  Reading a split is deterministic, so the
    two passes over the scan agree.
    """
    vtype = df.schema[value].dataType
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField("_local", vtype), T.StructField("_run_file", T.StringType()),
        T.StructField("_run_start", T.LongType())])

    def runs(batches):
        carry_file, carry_row, carry_start, carry_max = None, None, None, None
        for b in batches:
            if b.empty:
                continue
            files, rows = b["_file"], b["_row"].astype("int64")
            new_run = (files != files.shift(1)) | (rows != rows.shift(1) + 1)
            first_continues = (carry_file is not None and files.iloc[0] == carry_file
                               and int(rows.iloc[0]) == carry_row + 1)
            new_run.iloc[0] = not first_continues
            run_id = new_run.cumsum()
            start = rows.where(new_run).ffill()
            if first_continues:
                start = start.fillna(carry_start)
            local = b[value].groupby(run_id).cummax().groupby(run_id).shift(1)
            if first_continues:
                head = run_id == run_id.iloc[0]
                local = local.where(~head | (local > carry_max), carry_max) if carry_max is not None else local
            o = b.copy()
            o["_local"] = local
            o["_run_file"] = files
            o["_run_start"] = start.astype("int64")
            last = run_id == run_id.iloc[-1]
            tail_max = b[value][last].max()
            if first_continues and run_id.iloc[-1] == run_id.iloc[0] and carry_max is not None:
                tail_max = max(tail_max, carry_max)
            carry_file, carry_row = files.iloc[-1], int(rows.iloc[-1])
            carry_start, carry_max = int(o["_run_start"].iloc[-1]), tail_max
            yield o

    tagged = df.mapInPandas(runs, schema)
    summary = tagged.groupBy("_run_file", "_run_start").agg(F.max(value).alias("_run_max"))
    prefix = previous_running_max(summary, ["_run_file", "_run_start"], "_run_max", "_before") \
        .select("_run_file", "_run_start", "_before")
    n = prefix.limit(max_broadcast_runs + 1).count()
    if n <= max_broadcast_runs:
        prefix = F.broadcast(prefix)
    joined = tagged.join(prefix, ["_run_file", "_run_start"], "left")
    return (joined.withColumn(out, F.greatest(F.col("_local"), F.col("_before")))
            .drop("_local", "_run_file", "_run_start", "_before"))
