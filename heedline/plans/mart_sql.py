"""Reference SQL (DuckDB dialect) for the published marts, the reports on reach, causes and hierarchy, and later audits."""

from heedline.plans import oracle_sql as sql

_FULL = sql._with(sql._PAGE_CHAIN, sql._ENTITY_CHAIN, sql._ATTENTION_CHAIN)
_MONTH = _FULL.replace("TIMESTAMPTZ '2026-04-21 00:00:00+00'", "TIMESTAMPTZ '2026-04-01 00:00:00+00'")

_MARTS = {"attention_base": sql.ATTENTION_BASE, "attention_growth": sql.ATTENTION_GROWTH, "trend_signals": sql.TREND_SIGNALS,
          "semantic_trends": sql.SEMANTIC_TRENDS, "cross_language_propagation": sql.CROSS_LANGUAGE_PROPAGATION,
          "unmatched_attention": sql.UNMATCHED_ATTENTION, "pageview_fact": sql.PAGEVIEW_FACT,
          "enriched_pageviews": sql.ENRICHED_PAGEVIEWS, "entity_dimension": sql.ENTITY_DIMENSION}
_DAY_AND_VIEWS = {"pageview_fact": "CAST(datehour AS DATE), views", "enriched_pageviews": "CAST(datehour AS DATE), views",
                  "entity_dimension": "CAST(NULL AS DATE), NULL"}

PUBLISHED_MARTS = "\nUNION ALL\n".join(
    f"SELECT '{name}', count(*), min(day), max(day), CAST(sum(v) AS BIGINT) FROM "
    f"(SELECT {_DAY_AND_VIEWS.get(name, 'date_id, daily_views')} FROM ({query})) t(day, v)" for name, query in _MARTS.items())

_NOT_NULL = {
    "attention_base": "date_id analysis_key language_name is_mobile page_type is_matched is_structural_entity daily_views",
    "attention_growth": "analysis_key daily_views", "trend_signals": "analysis_key daily_views",
    "unmatched_attention": "analysis_key daily_views", "cross_language_propagation": "analysis_key daily_views",
    "pageview_fact": "wiki title views datehour page_type pageview_id",
    "enriched_pageviews": "pageview_id wiki title views page_type is_matched entity_label entity_type_label"}
_PAGE_TYPES = ("'article', 'namespace', 'wikiquote', 'wiktionary', 'mediawiki', 'wikisource', 'wikibooks', 'wikiversity', "
               "'wikivoyage', 'wikinews', 'donation', 'commons', 'wikispecies', 'portal'")
_ACCEPTED = [("pageview_fact", "page_type", _PAGE_TYPES), ("enriched_pageviews", "page_type", _PAGE_TYPES),
             ("enriched_pageviews", "is_matched", "true, false")]

MART_COLUMN_TESTS = "WITH " + ", ".join(f"mart_{name} AS MATERIALIZED ({_MARTS[name]})" for name in _NOT_NULL) + ", tests AS (" + \
    "\nUNION ALL\n".join(
        [f"SELECT '{name}' t, '{column}' c, 'not_null' k, count(*) n FROM mart_{name} WHERE {column} IS NULL"
         for name, columns in _NOT_NULL.items() for column in columns.split()]
        + [f"SELECT '{name}', '{column}', 'accepted_values', count(*) FROM mart_{name} WHERE {column} NOT IN ({values})"
           for name, column, values in _ACCEPTED]) + ") SELECT t, c, k, n, n = 0 FROM tests"

BI_MODEL_EXPORT = _FULL + r"""
, things AS (
    SELECT *, row_number() OVER (ORDER BY analysis_key NULLS FIRST, entity_label NULLS FIRST, entity_type_label NULLS FIRST,
                                          is_matched NULLS FIRST, is_structural_entity NULLS FIRST) AS entity_key
    FROM (SELECT DISTINCT analysis_key, entity_label, entity_type_label, is_matched, is_structural_entity FROM base)
), tongues AS (
    SELECT *, row_number() OVER (ORDER BY language_name NULLS FIRST) AS language_key FROM (SELECT DISTINCT language_name FROM base)
)
SELECT date_id, entity_key, language_key, is_mobile, page_type, daily_views
FROM base JOIN tongues ON base.language_name IS NOT DISTINCT FROM tongues.language_name
JOIN things ON base.analysis_key = things.analysis_key AND base.entity_label IS NOT DISTINCT FROM things.entity_label
    AND base.entity_type_label IS NOT DISTINCT FROM things.entity_type_label AND base.is_matched = things.is_matched
    AND base.is_structural_entity = things.is_structural_entity"""

CLASS_ATTENTION_ROLLUP = _FULL.replace("WITH RECURSIVE ", """WITH RECURSIVE above(type_id, class_id) AS (
    SELECT p.numeric_id, p.numeric_id FROM (SELECT unnest(instance_of) AS p FROM entities WHERE type = 'item')
    WHERE p.numeric_id IS NOT NULL
    UNION
    SELECT a.type_id, e.p.numeric_id FROM above a
    JOIN (SELECT numeric_id, unnest(subclass_of) AS p FROM entities WHERE type = 'item') e ON e.numeric_id = a.class_id
    WHERE e.p.numeric_id IS NOT NULL
), """, 1) + r"""
, viewed AS (
    SELECT CAST(substr(analysis_key, 3) AS BIGINT) AS numeric_id, coalesce(sum(daily_views), 0) AS views
    FROM daily WHERE analysis_key LIKE 'E:%' GROUP BY 1
), members AS (SELECT DISTINCT i.child, a.class_id FROM inst_edges i JOIN above a ON a.type_id = i.parent)
SELECT m.class_id, any_value(d.entity_label), count(*), CAST(sum(v.views) AS BIGINT)
FROM members m JOIN viewed v ON v.numeric_id = m.child LEFT JOIN dim d ON d.numeric_id = m.class_id GROUP BY m.class_id"""

UNMATCHED_CAUSES = _FULL + r"""
, pages AS (
    SELECT wiki, title, page_type, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
           regexp_replace(replace(title, '_', ' '), '^\s+|\s+$', '', 'g') AS name
    FROM enriched WHERE NOT is_matched GROUP BY ALL
), spelled AS (
    SELECT numeric_id, unnest([en_label, fr_label, de_label, es_label, ja_label] || coalesce([s.title for s in sitelinks], [])) AS name
    FROM items WHERE numeric_id IS NOT NULL
), names AS (
    SELECT regexp_replace(replace(name, '_', ' '), '^\s+|\s+$', '', 'g') AS name, list(DISTINCT numeric_id ORDER BY numeric_id) AS ids
    FROM spelled GROUP BY 1
)
SELECT wiki, title, page_type, views,
       CASE WHEN page_type <> 'article' THEN 'non_article' WHEN ids IS NOT NULL THEN 'unlinked_entity' ELSE 'no_entity' END,
       CASE WHEN page_type = 'article' AND ids IS NOT NULL THEN ids ELSE [] END
FROM pages LEFT JOIN names ON names.name = pages.name AND pages.name <> ''"""

LANGUAGE_SIMILARITY = _FULL + r"""
, per AS (
    SELECT language_name, analysis_key, CAST(sum(daily_views) AS DOUBLE) AS v FROM daily
    WHERE analysis_key LIKE 'E:%' AND NOT is_structural_entity AND daily_views > 0 GROUP BY ALL
), norms AS (SELECT language_name, sum(v * v) AS n FROM per GROUP BY 1)
SELECT a.language_name, b.language_name, count(*), sum(a.v * b.v) / sqrt(any_value(x.n) * any_value(y.n))
FROM per a JOIN per b ON a.analysis_key = b.analysis_key AND a.language_name < b.language_name
JOIN norms x ON x.language_name = a.language_name JOIN norms y ON y.language_name = b.language_name GROUP BY 1, 2"""

ENTITY_LANGUAGE_MATRIX = _FULL + r"""
, per AS (
    SELECT date_id, analysis_key, entity_label, is_structural_entity, language_name, CAST(sum(daily_views) AS BIGINT) AS views
    FROM daily WHERE analysis_key LIKE 'E:%' AND daily_views > 0 GROUP BY ALL
), ranks AS (
    SELECT language_name, CAST(row_number() OVER (ORDER BY sum(views) DESC, language_name) AS INTEGER) AS r FROM per GROUP BY 1
)
SELECT date_id, analysis_key, entity_label, is_structural_entity, CAST(sum(views) AS BIGINT),
       list({'language_rank': r, 'language_name': language_name, 'views': views} ORDER BY r)
FROM per JOIN ranks USING (language_name) GROUP BY ALL"""

ATTENTION_HALF_LIFE = _MONTH + r"""
, days AS (SELECT CAST(unnest(range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY)) AS DATE) AS date_id),
things AS (
    SELECT analysis_key, any_value(entity_label) AS entity_label FROM daily
    WHERE analysis_key LIKE 'E:%' AND NOT is_structural_entity GROUP BY 1 HAVING sum(daily_views) > 0
), filled AS (
    SELECT analysis_key, entity_label, date_id, coalesce(sum(daily_views), 0) AS v
    FROM (SELECT * FROM things, days) LEFT JOIN (SELECT analysis_key, date_id, daily_views FROM daily) USING (analysis_key, date_id)
    GROUP BY ALL
), peaks AS (
    SELECT analysis_key, max(v) AS peak, min(date_id) FILTER (v = top) AS peak_day, sum(v) AS total
    FROM (SELECT *, max(v) OVER (PARTITION BY analysis_key) AS top FROM filled) GROUP BY 1
)
SELECT analysis_key, any_value(entity_label), CAST(any_value(total) AS BIGINT), CAST(any_value(peak) AS BIGINT), any_value(peak_day),
       CAST(any_value(peak_day) - max(date_id) FILTER (date_id < peak_day AND 2 * v <= peak) AS INTEGER),
       CAST(min(date_id) FILTER (date_id > peak_day AND 2 * v <= peak) - any_value(peak_day) AS INTEGER)
FROM filled JOIN peaks USING (analysis_key) GROUP BY analysis_key"""

RUN_DURATION_TREND = sql._ATTRIBUTED + r"""
, per AS (
    SELECT CAST(creation_time AS DATE) AS day, asset, CAST(sum(duration_seconds) AS BIGINT) AS d
    FROM attributed WHERE duration_seconds IS NOT NULL GROUP BY ALL
), trend AS (
    SELECT a.day, a.asset, a.d, CAST(median(b.d) AS DOUBLE) AS m
    FROM per a LEFT JOIN per b ON a.asset = b.asset AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL
)
SELECT day, asset, d, m, d / nullif(m, 0) FROM trend"""

LANGUAGE_LEAD_LAG = _MONTH + r"""
, per AS (
    SELECT analysis_key, language_name, datehour, sum(views) AS v FROM enriched
    WHERE analysis_key LIKE 'E:%' AND NOT is_structural_entity GROUP BY ALL HAVING sum(views) > 0
), peaks AS (
    SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY analysis_key, language_name ORDER BY v DESC, datehour) = 1
)
SELECT a.language_name, b.language_name, count(*), count(*) FILTER (a.datehour < b.datehour),
       count(*) FILTER (a.datehour > b.datehour), count(*) FILTER (a.datehour = b.datehour),
       CAST(median(epoch(b.datehour) - epoch(a.datehour)) AS DOUBLE) / 3600
FROM peaks a JOIN peaks b ON a.analysis_key = b.analysis_key AND a.language_name < b.language_name GROUP BY 1, 2"""

ATTENTION_CHANGE_DRIVERS = _FULL.replace("TIMESTAMPTZ '2026-04-21 00:00:00+00'", "TIMESTAMPTZ '2026-04-17 00:00:00+00'") + r"""
, weeks AS (
    SELECT language_name, is_matched, analysis_key, coalesce(sum(daily_views) FILTER (date_id < DATE '2026-04-24'), 0) AS b,
           coalesce(sum(daily_views) FILTER (date_id >= DATE '2026-04-24'), 0) AS a
    FROM daily GROUP BY ALL
), whole AS (SELECT language_name, sum(b) AS total FROM weeks GROUP BY 1)
SELECT language_name, is_matched,
       CASE WHEN b = 0 THEN 'new' WHEN a = 0 THEN 'gone' WHEN a = b THEN 'unchanged' WHEN a > b THEN 'up' ELSE 'down' END AS driver,
       count(*), CAST(sum(b) AS BIGINT), CAST(sum(a) AS BIGINT), CAST(sum(a) - sum(b) AS DOUBLE) / nullif(any_value(total), 0)
FROM weeks JOIN whole USING (language_name) WHERE a <> 0 OR b <> 0 GROUP BY ALL"""

SOURCE_GAPS = "WITH" + sql._PAGE_CHAIN + r"""
, arrived AS (
    SELECT wiki, date_trunc('hour', datehour) AS h, coalesce(sum(views), 0) AS v FROM raw WHERE wiki <> '' GROUP BY ALL
), usual AS (SELECT wiki, hour(h) AS hod, sum(v) / count(*) AS v FROM arrived GROUP BY ALL),
missing AS (
    SELECT wiki, h, h - to_hours(row_number() OVER (PARTITION BY wiki ORDER BY h)) AS run
    FROM (SELECT DISTINCT wiki FROM arrived),
         (SELECT unnest(range(TIMESTAMPTZ '2026-04-21 00:00:00+00', TIMESTAMPTZ '2026-05-01 00:00:00+00', INTERVAL 1 HOUR)) AS h)
    WHERE (wiki, h) NOT IN (SELECT (wiki, h) FROM arrived)
)
SELECT m.wiki, min(h) AT TIME ZONE 'UTC', CAST(count(*) AS INTEGER), CAST(coalesce(sum(u.v), 0) AS DOUBLE)
FROM missing m LEFT JOIN usual u ON u.wiki = m.wiki AND u.hod = hour(h) GROUP BY m.wiki, run"""

RUN_LOG_RECONCILIATION = sql._ATTRIBUTED + r"""
, lines AS (
    SELECT DISTINCT * FROM container_logs
    WHERE log_stream LIKE 'runner/attention/%' AND regexp_matches(message, '^\d+ of \d+ (OK|ERROR) ')
      AND contains(message, ' model attention.')
), logged AS (
    SELECT CAST(ts AS DATE) AS day,
           left(split_part(substr(message, strpos(message, ' model attention.') + 17), ' ', 1), 255) AS asset,
           count(*) FILTER (split_part(message, ' ', 4) = 'OK') AS ok, count(*) FILTER (split_part(message, ' ', 4) = 'ERROR') AS bad
    FROM lines GROUP BY ALL
), jobs AS (
    SELECT CAST(creation_time AS DATE) AS day, asset, count(*) FILTER (status = 'SUCCESS') AS ok,
           count(*) FILTER (status = 'FAILURE') AS bad
    FROM attributed WHERE node_type = 'model' GROUP BY ALL
)
SELECT day, asset, coalesce(l.ok, 0), coalesce(l.bad, 0), coalesce(j.ok, 0), coalesce(j.bad, 0),
       coalesce(l.ok, 0) = coalesce(j.ok, 0) AND coalesce(l.bad, 0) = coalesce(j.bad, 0)
FROM logged l FULL JOIN jobs j USING (day, asset)"""

# The titles that a page may get with one version of the namespace table; no row if its prefix is no namespace.
_TITLES = r"""(
    SELECT p.wiki, p.title, list(DISTINCT CASE WHEN coalesce(n.canonical_namespace, '') = '' THEN p.title
        ELSE n.canonical_namespace || ':' || regexp_replace(substr(p.title, strpos(p.title, ':') + 1), '^\s+|\s+$', '', 'g') END) AS names
    FROM pages p JOIN {table} n ON n.wiki_code = split_part(p.wiki, '.', 1) AND n.namespace_name <> ''
     AND strpos(p.title, ':') > 0 AND lower(n.namespace_name) = lower(regexp_replace(split_part(p.title, ':', 1), '^\s+|\s+$', '', 'g'))
    GROUP BY ALL
)"""
LOOKUP_REFRESH_IMPACT = f"""WITH{sql._PAGE_CHAIN}
, new_languages AS ({sql.LANGUAGE_DIMENSION}), new_namespaces AS ({sql.NAMESPACE_DIMENSION}),
pages AS (SELECT wiki, title, coalesce(sum(views), 0) AS views FROM clean GROUP BY ALL),
now AS {_TITLES.format(table="wiki_namespaces")}, soon AS {_TITLES.format(table="new_namespaces")},
changes AS (
    SELECT DISTINCT p.*, 'language' AS change FROM pages p
    LEFT JOIN wiki_languages a ON a.wiki_code = p.wiki LEFT JOIN new_languages b ON b.wiki_code = p.wiki
    WHERE coalesce(a.language_name, 'other') <> coalesce(b.language_name, 'other')
       OR coalesce(a.is_mobile, false) <> coalesce(b.is_mobile, false)
    UNION ALL
    SELECT pages.*, CASE WHEN now.names IS NULL OR soon.names IS NULL THEN 'namespace' ELSE 'title' END
    FROM now FULL JOIN soon USING (wiki, title) JOIN pages USING (wiki, title)
    WHERE list_sort(now.names) IS DISTINCT FROM list_sort(soon.names)
)
SELECT wiki, change, count(*), CAST(sum(views) AS BIGINT) FROM changes GROUP BY ALL"""

MART_SQL: dict[str, str] = {
    "published_marts": PUBLISHED_MARTS, "mart_column_tests": MART_COLUMN_TESTS, "bi_model_export": BI_MODEL_EXPORT,
    "class_attention_rollup": CLASS_ATTENTION_ROLLUP, "unmatched_causes": UNMATCHED_CAUSES,
    "language_similarity": LANGUAGE_SIMILARITY, "entity_language_matrix": ENTITY_LANGUAGE_MATRIX,
    "attention_half_life": ATTENTION_HALF_LIFE, "run_duration_trend": RUN_DURATION_TREND,
    "language_lead_lag": LANGUAGE_LEAD_LAG, "attention_change_drivers": ATTENTION_CHANGE_DRIVERS, "source_gaps": SOURCE_GAPS,
    "run_log_reconciliation": RUN_LOG_RECONCILIATION, "lookup_refresh_impact": LOOKUP_REFRESH_IMPACT,
    "attention_live": sql._over(sql.ATTENTION_BASE, "true"),
}
