"""Cleaning, classification and canonicalisation of hourly pageviews.

clean → classify (project rules, then namespace override) → canonical titles
→ fact with a text id.  All steps are narrow transformations of each row plus
one broadcast hash join against the namespace lookup, so the hourly table is
scanned once and never shuffled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedline.functions.columns import after_first_colon, base_wiki, strip_ws, title_prefix
from heedline.operators.sizing import broadcast_if_bounded

# Titles ending in these script extensions (any case) are not page requests.
SCRIPT_SUFFIX_REGEX = r"\.(php|php3|php4|php5|phtml|cgi)\z"
DEFAULT_PAGE_TYPE = "article"
NAMESPACE_PAGE_TYPE = "namespace"
# Up to this many rules are inlined in the scan; more are joined with the distinct wiki codes.
INLINE_RULES = 1_000


def is_page_request():
    """Predicate for rows that are page requests."""
    wiki, title = F.col("wiki"), F.col("title")
    return (wiki.isNotNull() & (wiki != "") & title.isNotNull() & (title != "-")
            & ~F.lower(title).rlike(SCRIPT_SUFFIX_REGEX))


def clean_pageviews(pv: DataFrame) -> DataFrame:
    """Drop rows with no wiki, a NULL or '-' title, or a script-file title.

    The end of the title is its true end (``\\z``): a trailing space or newline
    keeps the row.  Views may be NULL and are kept; repeats are kept.
    """
    return pv.where(is_page_request())


def with_rule_types(pv: DataFrame, rules: DataFrame, longest_first: bool = False) -> DataFrame:
    """Add ``_types``: the page types of every rule whose LIKE pattern matches the wiki.

    A small rule table is inlined as literal LIKE patterns, which Catalyst turns
    into prefix and suffix tests.  A larger one is matched with the distinct
    wiki codes, which are few, and the outcome is joined back by code.
    """
    rules = rules.select("pattern", "page_type").where(F.col("pattern").isNotNull())
    rows = rules.limit(INLINE_RULES + 1).collect()
    if len(rows) > INLINE_RULES:
        codes = pv.select(F.col("wiki").alias("_code")).distinct()
        hit = F.struct((-F.length("pattern")).alias("order"), "page_type")
        types = (codes.join(broadcast_if_bounded(rules), F.expr("_code LIKE pattern")).groupBy("_code")
                 .agg(F.sort_array(F.collect_list(hit)).alias("_hits")).select("_code", F.col("_hits.page_type").alias("_types")))
        return pv.join(broadcast_if_bounded(types), F.col("wiki") == F.col("_code"), "left").drop("_code")
    if longest_first:
        rows = sorted(rows, key=lambda r: -len(r["pattern"]))
    hits = [F.when(F.col("wiki").like(r["pattern"]), F.lit(r["page_type"])) for r in rows]
    types = F.filter(F.array(*hits), lambda x: x.isNotNull()) if hits else F.array().cast("array<string>")
    return pv.withColumn("_types", types)


def classify_projects(pv: DataFrame, rules: DataFrame, policy: str = "every") -> DataFrame:
    """Add ``page_type`` from the project rules.

    With ``policy="every"`` every matching rule yields one row (a code
    matching two rules is duplicated, as the conservation test reports);
    ``policy="longest"`` keeps only the rule with the longest pattern (ties:
    the first listed).  No match gives ``article``.
    """
    if policy not in ("every", "longest"):
        raise ValueError("policy must be 'every' or 'longest'")
    typed = with_rule_types(pv, rules, longest_first=policy == "longest")
    if policy == "longest":
        typed = typed.withColumn("_types", F.slice("_types", 1, 1))
    return (typed
              .withColumn("page_type", F.explode(F.when(F.size("_types") > 0, F.col("_types"))
                                                   .otherwise(F.array(F.lit(DEFAULT_PAGE_TYPE)))))
              .drop("_types"))


def namespace_lookup(namespaces: DataFrame) -> DataFrame:
    """Join keys of the namespace lookup: (wiki code, lower-cased local name)."""
    return (namespaces.where(F.col("namespace_name") != "")
            .select(F.col("wiki_code").alias("_ns_wiki"),
                    F.lower("namespace_name").alias("_ns_key"),
                    F.col("canonical_namespace").alias("_ns_canonical"),
                    F.lit(True).alias("_ns_hit")))


def classify_namespaces(pv: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Add ``title_prefix`` and ``canonical_namespace``; a namespace hit sets page_type 'namespace'.

    The lookup (fixed size, checked) is broadcast, so the hot ``en`` code
    causes no skew.
    """
    ns = broadcast_if_bounded(namespace_lookup(namespaces))
    with_prefix = pv.withColumn("title_prefix", title_prefix("title"))
    joined = with_prefix.join(
        ns,
        (base_wiki("wiki") == F.col("_ns_wiki")) & (F.lower("title_prefix") == F.col("_ns_key")),
        "left")
    hit = F.col("_ns_hit").isNotNull()
    return joined.select(
        "wiki", "title", "views", "datehour", "title_prefix",
        F.when(hit, F.col("_ns_canonical")).alias("canonical_namespace"),
        F.when(hit, F.lit(NAMESPACE_PAGE_TYPE)).otherwise(F.col("page_type")).alias("page_type"),
    )


def classify_pageviews(clean: DataFrame, rules: DataFrame, namespaces: DataFrame,
                       policy: str = "every") -> DataFrame:
    """Project type, title prefix and namespace override for each cleaned row."""
    return classify_namespaces(classify_projects(clean, rules, policy), namespaces)


def title_in_namespace(canonical, title="title"):
    """The title with its local namespace name replaced by the canonical one."""
    return F.concat(canonical, F.lit(":"), strip_ws(after_first_colon(title)))


def canonicalize_titles(classified: DataFrame) -> DataFrame:
    """Spell namespace titles with the canonical namespace name.

    ``fichier: A:B.jpg`` on ``fr.m`` becomes ``File:A:B.jpg``; other rows keep
    their title.
    """
    canon = F.col("canonical_namespace")
    rewrite = (F.col("page_type") == NAMESPACE_PAGE_TYPE) & canon.isNotNull() & (canon != "")
    title = F.when(rewrite, title_in_namespace(canon)).otherwise(F.col("title"))
    return classified.select("wiki", title.alias("title"), "views", "datehour", "page_type")


def pageview_id(wiki="wiki", title="title", ts="datehour"):
    """``wiki|title|YYYY-MM-DD hh:mm:ss+00`` (UTC session)."""
    return F.concat(F.col(wiki), F.lit("|"), F.col(title), F.lit("|"),
                    F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))


def pageview_fact(canonical: DataFrame) -> DataFrame:
    """Add the (non-unique) text id ``pageview_id``; no row is merged or dropped."""
    return canonical.select("wiki", "title", "views", "datehour", "page_type",
                            pageview_id().alias("pageview_id"))


def build_fact(pv: DataFrame, rules: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Raw window rows to fact rows: clean, classify, canonicalise, id."""
    return pageview_fact(canonicalize_titles(classify_pageviews(clean_pageviews(pv), rules, namespaces)))
