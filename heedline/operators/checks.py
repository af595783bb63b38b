"""Data tests.  Each check returns its violating rows, so an empty result passes.

The conservation checks compare global sums computed in one aggregation
each; they never join row sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.functions.columns import base_wiki

RESOLUTION_TOLERANCE = 1e-4
SHARE_TOLERANCE = 0.01


def _one_row(*frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates side by side (each has exactly one row)."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def total_views(df: DataFrame, column: str = "views", alias: str = "views") -> DataFrame:
    return df.agg(F.sum(column).cast("bigint").alias(alias))


def check_conserved(before: DataFrame, after: DataFrame, before_name: str, after_name: str,
                    before_col: str = "views", after_col: str = "views") -> DataFrame:
    """One row with both totals and their difference (after − before) when they differ."""
    both = _one_row(total_views(before, before_col, before_name), total_views(after, after_col, after_name))
    diff = F.col(after_name) - F.col(before_name)
    return (both.withColumn("difference", diff)
            .where(~F.col(before_name).eqNullSafe(F.col(after_name))))


def classification_conservation(clean: DataFrame, classified: DataFrame) -> DataFrame:
    """Classification keeps total views: a code matching two rules fails it."""
    out = check_conserved(clean, classified, "clean_views", "classified_views")
    return out.select("clean_views", "classified_views", "difference")


def resolution_conservation(fact: DataFrame, enriched: DataFrame,
                            tolerance: float = RESOLUTION_TOLERANCE) -> DataFrame:
    """Resolution keeps total views, summed over the enriched rows, within a relative tolerance of the fact's total."""
    both = _one_row(total_views(fact, "views", "fact_views"), total_views(enriched, "views", "enriched_views"))
    rel = F.try_divide(F.abs(F.col("enriched_views") - F.col("fact_views")).cast("double"),
                       F.col("fact_views").cast("double"))
    return (both.withColumn("relative_error", rel).where(F.col("relative_error") > F.lit(tolerance))
            .select("fact_views", "enriched_views", "relative_error"))


def rollup_conservation(enriched: DataFrame, base: DataFrame) -> DataFrame:
    """Roll-up and bucketing keep the total views of the enriched rows exactly."""
    both = _one_row(total_views(enriched, "views", "enriched_views"), total_views(base, "daily_views", "base_views"))
    return (both.withColumn("difference", F.col("base_views") - F.col("enriched_views"))
            .where(~F.col("base_views").eqNullSafe(F.col("enriched_views")))
            .select("enriched_views", "base_views", "difference"))


def share_sums(cross: DataFrame, tolerance: float = SHARE_TOLERANCE) -> DataFrame:
    """(date, language, medium) groups whose attention shares do not sum to 1."""
    sums = cross.groupBy("date_id", "language_name", "is_mobile").agg(F.sum("attention_share").alias("share_total"))
    return sums.where(F.abs(F.col("share_total") - F.lit(1.0)) > F.lit(tolerance))


def structural_matched(base: DataFrame) -> DataFrame:
    """Base rows flagged structural but not matched to an entity."""
    return base.where(F.col("is_structural_entity") & ~F.coalesce(F.col("is_matched"), F.lit(False)))


# -- declared column tests ----------------------------------------------------------------

def check_not_null(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """NULL counts per column, one aggregation pass for all columns."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in cols])).alias("s"))
    return stacked.select(F.lit("not_null").alias("test"), F.lit(table).alias("table_name"), "s.column_name",
                          F.lit(None).cast("string").alias("value"), F.col("s.rows").cast("bigint").alias("rows")) \
        .where(F.col("rows") > 0)


def check_unique(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Repeated non-NULL values (or combinations) of ``cols``."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    dup = df.where(present).groupBy(*cols).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    value = F.to_json(F.struct(*cols)) if len(cols) > 1 else F.col(cols[0]).cast("string")
    test = "unique" if len(cols) == 1 else "unique_combination"
    return dup.select(F.lit(test).alias("test"), F.lit(table).alias("table_name"),
                      F.lit(",".join(cols)).alias("column_name"), value.alias("value"), "rows")


def check_accepted_values(df: DataFrame, table: str, col: str, values: list) -> DataFrame:
    """Non-NULL values outside ``values``."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return bad.groupBy(F.col(col).cast("string").alias("value")).agg(F.count("*").alias("rows")) \
        .select(F.lit("accepted_values").alias("test"), F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"), "value", "rows")


def count_violations(tables: dict[str, DataFrame], tests: dict[str, list[tuple[str, str, Column]]]) -> DataFrame:
    """Run declared tests, one aggregation for each table, and report every test, passed or not.

    ``tests`` lists for each table (column, test, condition) triples made by ``not_null``
    and ``accepted``; a row violates the test if its condition holds.  Repeated rows count each time.
    """
    results = []
    for table, declared in tests.items():
        counts = tables[table].agg(*(F.count_if(broken).alias(f"v{i}") for i, (_, _, broken) in enumerate(declared)))
        results.append(counts.select(F.inline(F.array(*(F.struct(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test_name"),
            F.col(f"v{i}").alias("violations")) for i, (column, test, _) in enumerate(declared))))))
    return reduce(DataFrame.unionAll, results).withColumn("passed", F.col("violations") == 0)


def not_null(*columns: str) -> list[tuple[str, str, Column]]:
    """The tests that these columns have no NULL."""
    return [(column, "not_null", F.col(column).isNull()) for column in columns]


def accepted(column: str, values: list) -> list[tuple[str, str, Column]]:
    """The test that a column's values, apart from NULL, are all among ``values``."""
    return [(column, "accepted_values", F.col(column).isNotNull() & ~F.col(column).isin(values))]


def check_freshness(pv: DataFrame, checked_at, warn_after: float = 24, error_after: float = 48) -> DataFrame:
    """Age in hours of the newest hour, graded 'pass', 'warn' or 'error'."""
    from heedline.sources.tables import ts_lit
    newest = pv.agg(F.max("datehour").alias("max_datehour"))
    age = (F.unix_micros(ts_lit(checked_at)) - F.unix_micros("max_datehour")) / F.lit(3_600_000_000.0)
    return newest.withColumn("age_hours", age).withColumn(
        "status", F.when(F.col("age_hours") > error_after, "error")
        .when(F.col("age_hours") > warn_after, "warn").otherwise("pass"))


def run_suite(spark: SparkSession, tests: dict) -> DataFrame:
    """Run named checks (callables returning DataFrames); a failing or erroring test never stops the rest.

    Only one count per test reaches the driver.  A test that raises is
    reported with NULL violations and ``passed`` false.
    """
    rows = []
    for name, make in tests.items():
        try:
            n = make().count()
        except Exception:  # a broken test is reported, not fatal
            n = None
        rows.append((name, n, n == 0))
    return spark.createDataFrame(rows, "test_name STRING, violations BIGINT, passed BOOLEAN")
