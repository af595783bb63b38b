"""Declared schemas of every input table.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns it is not asked for.
"""

from pyspark.sql import types as T

_ID_LIST = T.ArrayType(T.StructType([T.StructField("numeric_id", T.LongType())]))
SITELINK = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("encoded", T.StringType()),
])

PAGEVIEWS = T.StructType([
    T.StructField("wiki", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("datehour", T.TimestampType()),
])

ENTITY_LABEL_COLUMNS = ["en_label", "en_wiki", "fr_label", "fr_wiki", "ja_label", "ja_wiki",
                        "de_label", "de_wiki", "es_label", "es_wiki"]

ENTITIES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("numeric_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("instance_of", _ID_LIST),
    T.StructField("subclass_of", _ID_LIST),
    T.StructField("sitelinks", T.ArrayType(SITELINK)),
    *[T.StructField(c, T.StringType()) for c in ENTITY_LABEL_COLUMNS],
])

QUERY_JOBS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("creation_time", T.TimestampType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("user_email", T.StringType()),
    T.StructField("error_result", T.StructType([
        T.StructField("reason", T.StringType()),
        T.StructField("message", T.StringType()),
    ])),
    T.StructField("total_bytes_billed", T.LongType()),
    T.StructField("query", T.StringType()),
])

CONTAINER_LOGS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("log_stream", T.StringType()),
    T.StructField("message", T.StringType()),
])

COST_SAMPLES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("service", T.StringType()),
    T.StructField("estimated_usd", T.DoubleType()),
])

WIKI_LANGUAGES = T.StructType([
    T.StructField("wiki_code", T.StringType()),
    T.StructField("language_name", T.StringType()),
    T.StructField("is_mobile", T.BooleanType()),
])

WIKI_NAMESPACES = T.StructType([
    T.StructField("namespace_id", T.LongType()),
    T.StructField("canonical_namespace", T.StringType()),
    T.StructField("namespace_name", T.StringType()),
    T.StructField("wiki_code", T.StringType()),
    T.StructField("language_name", T.StringType()),
])

PROJECT_RULES = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("description", T.StringType()),
])

STRUCTURAL_ROOTS = T.StructType([
    T.StructField("numeric_id", T.LongType()),
    T.StructField("label", T.StringType()),
])

SITE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("api", T.StringType()),
    T.StructField("wiki_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TABLES = {
    "pageviews_hourly": PAGEVIEWS,
    "entities": ENTITIES,
    "query_jobs": QUERY_JOBS,
    "container_logs": CONTAINER_LOGS,
    "cost_samples": COST_SAMPLES,
    "wiki_languages": WIKI_LANGUAGES,
    "wiki_namespaces": WIKI_NAMESPACES,
    "project_rules": PROJECT_RULES,
    "structural_roots": STRUCTURAL_ROOTS,
    "site_payloads": SITE_PAYLOADS,
}
