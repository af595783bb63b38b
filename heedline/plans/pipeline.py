"""The attention pipeline over one source root, composed lazily.

:class:`AttentionPipeline` wires the operators into the chain

    raw hourly views → clean → classify → canonical → fact ─┐
    entities → items → bridge, closure → structural → dim ──┼→ enriched / daily → base
                                                            └→ growth → trends, cross-language, unmatched

Entity preparation (the class-graph walk in particular) is the one
iterative step.  Its results are written once per snapshot to the shared
store and read back, so every query and every scheduled job reuses the same
prepared tables instead of walking the graph again.  Stored tables go with the
version of the source files that they were made from, and each is written to a new
folder, so results obtained earlier stay readable.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedline.operators import entities as ent
from heedline.operators import graph, pageviews, resolve, rollup, series
from heedline.session import ensure_utc, store_dir
from heedline.sources.builds import Build, latest_build
from heedline.sources.tables import DEFAULT_AS_OF, as_utc, read_table, scan_pageviews, table_path

DEFAULT_LOADED_AT = DEFAULT_AS_OF
ENTITY_TABLES = ("entities", "structural_roots")
SNAPSHOT_TABLES = ("bridge", "class_levels", "structural", "dimension", "entity_labels")
PAGE_TABLES = ("pageviews_hourly", "wiki_languages", "wiki_namespaces", "project_rules")

# Prepared entity tables per (application, source root, load time) in this
# process: only folder paths are kept, never data.
_PREPARED: dict[tuple, dict[str, str]] = {}
# Stored daily roll-ups and bases per (application, source root, load time, window), likewise.
_STORED: dict[tuple, str] = {}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> None:
    """Replace a stored Parquet table (or, with ``dynamic``, only the partitions written)."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def source_versions(spark: SparkSession, root: str, tables: tuple[str, ...]) -> dict[str, int]:
    """For each table a number that changes when its files are added, removed or written again; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, name) for name in tables]).select("path", "length", "modificationTime"))
    hashed = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    of = lambda name: F.sum(F.when(F.contains(F.col("path"), F.lit(f"/{name}.parquet")), hashed)).alias(name)
    return {name: int(version or 0) for name, version in files.agg(*map(of, tables)).first().asDict().items()}


def entity_snapshot_dir(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Where the prepared entity tables of a source root are built: under ``out``, or else in the shared store."""
    return f"{out or warehouse_dir(spark, root)}/entity_snapshot"


def warehouse_dir(spark: SparkSession, root: str) -> str:
    """The folder in the shared store where scheduled jobs keep and replace their tables for a source root."""
    return store_dir(spark, root, "jobs", "warehouse")


def _snapshot_source(versions: dict[str, int], loaded_at) -> str:
    """What a build is made from; the first part tells builds with stored labels from those that lack them."""
    return "-".join(["labels", *(str(versions[name]) for name in ENTITY_TABLES), f"{as_utc(loaded_at):%Y%m%d%H%M%S}"])


def prepare_entity_tables(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT,
                          out: str | None = None) -> dict[str, str]:
    """Build and store the sitelink bridge, structural set, class levels and entity dimension.

    The new tables replace those prepared before as a whole.  Returns the stored
    folders by name.  The snapshot is read with only the columns each step needs.
    """
    ensure_utc(spark)
    source = _snapshot_source(source_versions(spark, root, ENTITY_TABLES), loaded_at)
    build = Build(spark, entity_snapshot_dir(spark, root, out), source)
    entities = ent.read_entities(spark, root, ent.ITEM_COLUMNS)
    roots = read_table(spark, root, "structural_roots", ["numeric_id"])
    edges = graph.subclass_edges(entities.select("numeric_id", "type", "subclass_of"))
    levels = build.write("class_levels", graph.class_levels(spark, edges, roots))
    structural = build.write("structural", graph.structural_entities(
        entities.select("numeric_id", "type", "instance_of", "subclass_of"), levels.select("numeric_id")))
    build.write("bridge", ent.sitelink_bridge(entities.select("numeric_id", "type", "sitelinks")))
    dimension = build.write("dimension", ent.entity_dimension(ent.entity_items(entities, loaded_at), structural))
    build.write("entity_labels", ent.entity_labels(dimension))
    return _snapshot_paths(build.finish())


def _snapshot_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder}/{name}" for name in SNAPSHOT_TABLES}


def entity_tables(spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT, out: str | None = None,
                  versions: dict[str, int] | None = None) -> dict[str, str]:
    """The folders of the prepared entity tables, which are made first unless there are some of the same source files."""
    source = _snapshot_source(versions or source_versions(spark, root, ENTITY_TABLES), loaded_at)
    folder = latest_build(spark, entity_snapshot_dir(spark, root, out), source)
    return _snapshot_paths(folder) if folder else prepare_entity_tables(spark, root, loaded_at, out)


class AttentionPipeline:
    """Lazy composition of the attention pipeline over the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, loaded_at=DEFAULT_LOADED_AT):
        ensure_utc(spark)
        self.spark = spark
        self.root = root
        self.loaded_at = as_utc(loaded_at)

    @cached_property
    def versions(self) -> dict[str, int]:
        """The state of all source files when this pipeline first asked for it."""
        return source_versions(self.spark, self.root, (*ENTITY_TABLES, *PAGE_TABLES))

    def version(self) -> int:
        return sum(self.versions.values())

    # inputs -------------------------------------------------------------
    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    def raw_window(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return scan_pageviews(self.spark, self.root, as_of, days)

    @property
    def languages(self) -> DataFrame:
        return self.table("wiki_languages")

    @property
    def rules(self) -> DataFrame:
        return self.table("project_rules")

    @property
    def namespaces(self) -> DataFrame:
        return self.table("wiki_namespaces")

    def entities(self, columns: list[str] | None = None) -> DataFrame:
        return ent.read_entities(self.spark, self.root, columns)

    # page side ----------------------------------------------------------
    def clean(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return pageviews.clean_pageviews(self.raw_window(as_of, days))

    def classified(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return pageviews.classify_pageviews(self.clean(as_of, days), self.rules, self.namespaces)

    def canonical(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return pageviews.canonicalize_titles(self.classified(as_of, days))

    def fact(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return pageviews.pageview_fact(self.canonical(as_of, days))

    # entity side --------------------------------------------------------
    def _entity_key(self) -> tuple:
        return (self.spark.sparkContext.applicationId, self.root.rstrip("/"), self.loaded_at.isoformat(),
                *(self.versions[name] for name in ENTITY_TABLES))

    def prepared(self) -> dict[str, str]:
        key = self._entity_key()
        if key not in _PREPARED:
            _PREPARED[key] = entity_tables(self.spark, self.root, self.loaded_at, versions=self.versions)
        return _PREPARED[key]

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.prepared()[name])

    def bridge(self) -> DataFrame:
        """The sitelink bridge, stored on its own unless the entity tables are prepared: it needs no class graph."""
        key = self._entity_key()
        if key in _PREPARED:
            return self.stored("bridge")
        if key not in _STORED:
            path = store_dir(self.spark, self.root, "sitelink_bridge", uuid.uuid4().hex)
            write_table(ent.sitelink_bridge(self.entities(["numeric_id", "type", "sitelinks"])), path)
            _STORED[key] = path
        return self.spark.read.parquet(_STORED[key])

    def structural(self) -> DataFrame:
        return self.stored("structural")

    def dimension(self) -> DataFrame:
        return self.stored("dimension")

    def entity_side(self) -> DataFrame:
        """The bridge pre-joined with labels, type labels and flags."""
        return ent.entity_side(self.stored("bridge"), self.stored("entity_labels"))

    def links_and_labels(self) -> tuple[DataFrame, DataFrame]:
        """The page links and the entities' labels apart, as the daily roll-up takes them."""
        return ent.page_links(self.stored("bridge")), self.stored("entity_labels")

    # joined and rolled up -----------------------------------------------
    def enriched(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return resolve.enrich_pageviews(self.fact(as_of, days), self.languages, self.entity_side())

    def daily(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return resolve.daily_attention(self.fact(as_of, days), self.languages, *self.links_and_labels())

    def hourly(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        return resolve.hourly_attention(self.fact(as_of, days), self.languages, self.entity_side())

    def stored_daily(self, as_of=DEFAULT_AS_OF, days: int = 10) -> DataFrame:
        """The daily roll-up written to the store once per session and read back.

        It is far smaller than the hourly fact and feeds the base, the
        threshold sweep and several reports, so it is materialised once.
        """
        return self._daily_with_totals(as_of, days).select("date_id", *resolve.GROUP_COLUMNS, "daily_views")

    def _daily_with_totals(self, as_of, days: int, threshold: int | None = None) -> DataFrame:
        """The stored roll-up with each key's total of the day, for which its rows lie together only while it is made.

        For a base with ``threshold`` a smaller one will do, in which rare unmatched pages are summed already.
        """
        tag = f"{as_utc(as_of):%Y%m%d%H}-{days}"
        key = (self.spark.sparkContext.applicationId, self.root.rstrip("/"), self.loaded_at.isoformat(), "daily", tag,
               self.version())
        if threshold is not None and key not in _STORED:
            tag, key = f"{tag}-{threshold}", (*key, threshold)
        if key not in _STORED:
            if threshold is not None and not self.raw_window(as_of, days).where(F.contains("wiki", F.lit(":"))).isEmpty():
                threshold = None
            daily = resolve.daily_attention(self.fact(as_of, days), self.languages, *self.links_and_labels(), threshold)
            path = store_dir(self.spark, self.root, "daily_attention", tag, uuid.uuid4().hex)
            write_table(rollup.key_day_total(daily), path)
            _STORED[key] = path
        return self.spark.read.parquet(_STORED[key])

    def base(self, as_of=DEFAULT_AS_OF, days: int = 10, threshold: int = rollup.DEFAULT_THRESHOLD) -> DataFrame:
        return rollup.bucket_long_tail(self._daily_with_totals(as_of, days, threshold), threshold)

    def stored_base(self, as_of=DEFAULT_AS_OF, days: int = 10,
                    threshold: int = rollup.DEFAULT_THRESHOLD) -> DataFrame:
        """The base written to the store and read back (the marts read it from storage)."""
        tag = f"{as_utc(as_of):%Y%m%d%H}-{days}-{threshold}"
        key = (self.spark.sparkContext.applicationId, self.root.rstrip("/"), self.loaded_at.isoformat(), tag,
               self.version())
        if key not in _STORED:
            path = store_dir(self.spark, self.root, "attention_base", tag, uuid.uuid4().hex)
            write_table(self.base(as_of, days, threshold), path)
            _STORED[key] = path
        return self.spark.read.parquet(_STORED[key]).select(*rollup.BASE_COLUMNS)

    def growth(self, base: DataFrame) -> DataFrame:
        return series.attention_growth(base)

