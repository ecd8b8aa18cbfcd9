"""Allow or block pages by URL rules and propagate blocks to their aliases, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downdraft.llm.components import connected_components
from downdraft.llm.corpus import TempColumnScope
from downdraft.llm.expressions import lower_ascii
from downdraft.llm.hot_keys import (
    explode_salts,
    salt,
    collect_salts,
    with_group_summary,
)
from downdraft.llm.urls import (
    extract_aliases,
    normalise_url,
    resolve_url,
    url_host,
    url_path,
)
from downdraft.plans.joins import LookupTable
from downdraft.plans.staging import stage

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, action string"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate each page (``page_id``, ``url``, ``html``) against ``rules`` (``host``, ``path``, ``action``).

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence, with ties resolved in favour of ``allow``. A null path matches every path, a
    rule without a host matches nothing, and an action other than ``allow`` or ``block`` raises ``ValueError``.

    URLs are aliases if they have the same normalised form, or are connected in either direction by
    canonical links, meta refresh redirects or ``redirects`` (``source``, ``target``). A page with no
    matching rule is blocked if any alias is blocked, whether or not that alias was crawled. An explicit
    allow is never overridden.

    Adds ``host``, ``path``, ``rule`` (host and path of the directly matching rule, or null), ``verdict``,
    ``alias_class`` (the minimum normalised URL among the aliases) and ``blocked_alias`` (the minimum alias
    blocked by a rule). A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and
    is allowed. Pages with the same URL get the same verdict. Input columns are preserved unless they
    share a name with an added column.
    """
    links = pages.select(
        F.col("url").alias("source"),
        F.explode(extract_aliases(F.col("html"))).alias("target"),
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = stage(
        links.withColumn("target", resolve_url(F.col("source"), F.col("target")))
    )
    components = connected_components(
        links.select(
            *(normalise_url(F.col(name)).alias(name) for name in links.columns)
        )
    )

    page_salt = salt(pages.sparkSession, "page_id")
    linked_urls = links.select(
        F.explode(F.array("source", "target")).alias("url"), F.lit(None).alias("salt")
    )
    urls = _match_direct_rules(
        pages.select("url", page_salt.alias("salt")).unionByName(linked_urls), rules
    )
    with_alias_class = urls.join(
        components.withColumnRenamed("node", "address"), "address", "left"
    )
    with_alias_class = with_alias_class.withColumn(
        "alias_class", F.coalesce("component", "address", "url")
    )
    blocked_alias = F.min(F.when(F.col("action") == BLOCK, F.col("url"))).alias(
        "blocked_alias"
    )
    evaluated_urls = with_group_summary(
        with_alias_class, "alias_class", blocked_alias, spread_by="url"
    )

    scope, url = TempColumnScope(pages), F.col("url")
    matched = scope.look_up(
        explode_salts(evaluated_urls), url=url, salt=scope.add(page_salt)
    )
    return scope.result(
        host=url_host(url),
        path=url_path(url),
        rule=matched.rule,
        verdict=F.coalesce(
            matched.action,
            F.when(matched.blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW),
        ),
        alias_class=matched.alias_class,
        blocked_alias=matched.blocked_alias,
    )


def _match_direct_rules(url_occurrences: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per URL with its ``address``, page ``salts``, and best-matching ``rule`` and ``action``.

    If normalisation changes the host or path, the normalised URL is included too, so that a port or
    trailing dot cannot bypass a block rule.
    """
    url, address = F.col("url"), F.col("address")
    distinct_urls = (
        url_occurrences.filter(url.contains("://")).groupBy("url").agg(collect_salts())
    )
    distinct_urls = stage(
        distinct_urls.select(
            "*", normalise_url(url).alias("address"), *_host_and_path(url)
        )
    )
    normalised_urls = distinct_urls.filter(
        (url_host(address) != F.col("host")) | (url_path(address) != F.col("path"))
    )
    normalised_urls = normalised_urls.select(
        address.alias("url"), "address", *_host_and_path(address)
    )
    urls = distinct_urls.unionByName(normalised_urls, allowMissingColumns=True)

    rule_lookup, max_labels = _build_rule_lookup(rules)
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = rule_lookup.attach(
        urls.select("url", "path", F.explode(domains).alias("domain"))
    )
    rule = F.concat("domain", "prefix")
    precedence = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    ).alias("fit")
    matches = candidates.filter(F.col("path").startswith(F.col("prefix"))).select(
        "url", precedence
    )

    combined = urls.select("url", "address", "salts").unionByName(
        matches, allowMissingColumns=True
    )
    best_matches = combined.groupBy("url").agg(
        *(F.max(name).alias(name) for name in ("address", "salts", "fit"))
    )
    return stage(
        best_matches.select("url", "address", "salts", "fit.rule", "fit.action")
    )


def _host_and_path(url: Column) -> tuple[Column, Column]:
    return url_host(url).alias("host"), url_path(url).alias("path")


def _build_rule_lookup(rules: DataFrame) -> tuple[LookupTable, int]:
    """Return the rule lookup table (broadcast only if small) and the maximum number of labels in a rule's host."""
    domain = lower_ascii(F.col("host")).alias("domain")
    prefix = F.coalesce("path", F.lit("")).alias("prefix")
    lookup = LookupTable.build(
        rules.filter(F.col("host") != "").select(domain, prefix, "action"), "domain"
    )
    is_invalid = ~F.coalesce(F.col("action").isin(ALLOW, BLOCK), F.lit(False))
    n_invalid, max_labels = lookup.table.agg(
        F.count_if(is_invalid), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules have an action other than {ALLOW} or {BLOCK}"
        )
    return lookup, max_labels or 1
