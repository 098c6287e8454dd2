"""URL blocklists that follow redirects and canonical links, using only Spark expressions and joins.

URLs connected by redirects or canonical links serve the same content, so blocking one must block
the rest. Alias groups are the connected components of the graph formed by those edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.llm import url_parts
from tablemill.llm.components import connected_components
from tablemill.llm.groups import with_group_aggregates
from tablemill.storage.workspace import materialize

RULE_SCHEMA = "action string, host string, path string"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases' rules.

    ``rules`` has an ``action`` (allow or block), a ``host`` and a ``path``, and may be of any size.
    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, and allow wins ties. A URL with no matching rule is blocked if
    any alias is; an explicitly allowed URL is never blocked. Aliases come from canonical links and
    meta refresh tags, from ``redirects`` (two URL columns, such as a crawler log), and from
    stripping fragments and tracking parameters. Aliases need not appear in ``pages``.

    Returns one row per input row, including duplicates: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``url``, ``alias_group`` (the smallest alias) and ``blocked_by`` (the blocking
    rule). A null URL has an empty host and path and no aliases, and is allowed. Null or empty HTML
    adds no aliases, and long HTML is searched in full. Rules without a host or a valid action are
    ignored, and a null rule path matches every path. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    url = column(url_col)
    alias_urls = url_parts.extract_alias_urls(url, column(html_col))
    page_links_df = pages.select(
        column(id_col).alias("page_id"), url.alias("url"), alias_urls.alias("to")
    )
    page_links_df = materialize(page_links_df)
    edges_df = page_links_df.select("url", F.explode("to").alias("to"))
    if redirects is not None:
        edges_df = edges_df.union(redirects)

    endpoints_df = edges_df.select(F.explode(F.array("url", "to")))
    urls_df = page_links_df.select("url").union(endpoints_df).dropna()
    normalized_df = urls_df.withColumn("to", url_parts.strip_tracking(F.col("url")))
    aliases_df = connected_components(edges_df.union(normalized_df)).withColumnRenamed(
        "node", "url"
    )

    url_rules_df = _with_matching_rule(urls_df.distinct(), rules).join(
        aliases_df, "url", "left"
    )
    alias_groups_df = materialize(
        url_rules_df.withColumn("alias_group", F.coalesce("component", "url"))
    )
    group_block = F.min(F.when(~F.col("allowed"), F.col("rule"))).alias("group_block")
    rule_lookup_df = with_group_aggregates(
        alias_groups_df.drop("component"), "alias_group", ["url"], group_block
    )

    page_rules_df = with_group_aggregates(
        page_links_df.drop("to"), "url", ["page_id"], lookup=rule_lookup_df
    )
    blocked_by = F.expr(
        "CASE WHEN rule IS NULL THEN group_block WHEN NOT allowed THEN rule END"
    )
    return page_rules_df.select(
        "page_id",
        url_parts.extract_host(F.col("url")).alias("host"),
        url_parts.extract_path(F.col("url")).alias("path"),
        "rule",
        F.when(blocked_by.isNull(), "allow").otherwise("block").alias("verdict"),
        "url",
        "alias_group",
        blocked_by.alias("blocked_by"),
    )


def _with_matching_rule(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its best ``rule`` and ``allowed`` flag, both null if unmatched."""
    scope = F.struct(
        url_parts.lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    valid_rules_df = rules.filter("action IN ('allow', 'block') AND host != ''")
    valid_rules_df = valid_rules_df.select(
        scope.alias("scope"), (F.col("action") == "allow").alias("allowed")
    )
    actions_df = valid_rules_df.groupBy("scope").agg(F.max("allowed").alias("allowed"))
    candidates_df = with_group_aggregates(
        _explode_candidate_scopes(urls_df, valid_rules_df),
        "scope",
        ["url"],
        lookup=actions_df,
    )

    rule = F.concat("scope.domain", "scope.prefix")
    precedence = F.struct(F.length(rule).alias("length"), "allowed", rule.alias("rule"))
    best_match_df = (
        candidates_df.filter("allowed IS NOT NULL")
        .groupBy("url")
        .agg(F.max(precedence).alias("best"))
    )
    return urls_df.join(best_match_df, "url", "left").select(
        "url", "best.rule", "best.allowed"
    )


def _explode_candidate_scopes(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``url`` into every ``scope`` (domain, path prefix) that could match a rule.

    Prefixes are generated only at the lengths used by the domain's rules. This avoids comparing a
    URL with every rule, and bounds its row count by its length, however many rules its host has.
    """
    (max_labels,) = rules.agg(F.max(F.size(F.split("scope.domain", r"\.")))).first()
    domains = url_parts.domain_suffixes(F.col("host"), max_labels or 1)
    hosts_df = urls_df.withColumn("host", url_parts.extract_host(F.col("url")))
    candidates_df = hosts_df.select("url", F.explode(domains).alias("domain"))
    prefix_lengths_df = rules.groupBy("scope.domain").agg(
        F.collect_set(F.length("scope.prefix")).alias("cuts")
    )
    joined_df = with_group_aggregates(
        candidates_df, "domain", ["url"], lookup=prefix_lengths_df
    )

    paths_df = joined_df.withColumn("path", url_parts.extract_path(F.col("url")))
    prefixes_df = paths_df.withColumn("cut", F.explode("cuts")).filter(
        "cut <= length(path)"
    )
    return prefixes_df.selectExpr(
        "url", "struct(domain, left(path, cut) AS prefix) AS scope"
    )
