"""Allow or block pages by URL, following aliases so that a blocked page can't reappear under another URL.

Rules apply directly to the URLs they match. Redirects and canonical links group URLs into connected components of
aliases. A URL with no matching rule is blocked if a rule blocks some URL in its component and no rule allows any.
Only built-in expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.frames import with_lookup, written_steps
from viewledger.llm.urls import (
    normalise_url,
    ascii_lower,
    extract_aliases,
    extract_host,
    extract_path,
    resolve_url,
)
from viewledger.operators.graphs import connected_components
from viewledger.sources.scratch import keep


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate `pages` (`url`, `html`) against any number of `rules` (`host`, `path`, `verdict`: allow or block).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, and
    allow beats block on ties. Aliases come from the pages' canonical links and meta refresh tags, and from a crawler's
    `redirects` (`source`, `target`). Rules also apply to aliases that aren't in `pages`.

    Adds `host`, `path`, `rule` (the matching rule's host and path, or null), `verdict` and `alias_rule`: for a URL
    with no matching rule, the rule inherited from its alias component, if any. The default verdict is allow.

    A URL that is null or lacks `://` has an empty host and path, matches no rule and has no aliases. Null html declares
    no aliases. A null rule path is treated as empty; rules without a host or a known verdict are ignored. Duplicate
    URLs get the same result. Existing columns with the output names are replaced. Without rules everything is allowed.
    Empty input returns no rows.
    """
    url = F.col("url")
    links = pages.select(
        url.alias("source"), F.explode(extract_aliases(F.col("html"))).alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    source = F.col("source")
    target = resolve_url(F.col("source"), F.col("target"))
    with written_steps(pages.sparkSession) as scratch:
        links = scratch.keep(
            links.select(
                normalise_url(source).alias("source"),
                normalise_url(target).alias("target"),
            )
        )
        aliases = connected_components(links.dropna()).withColumnRenamed(
            "node", "address"
        )
        addresses = pages.select(normalise_url(url).alias("address")).union(
            aliases.select("address")
        )
        rule_matches = scratch.keep(_select_matching_rules(addresses, rules))
        inherited = aliases.join(
            scratch.keep(_resolve_inherited_rules(aliases, rule_matches)), "component"
        )
        decisions = keep(rule_matches.join(inherited, "address", "full"))

    def build_fields(decision: Column) -> Column:
        is_allowed = F.coalesce(
            decision.own.allows, decision.inherited.allows, F.lit(True)
        )
        return F.struct(
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            decision.own.rule.alias("rule"),
            F.when(is_allowed, "allow").otherwise("block").alias("verdict"),
            F.when(decision.own.isNull(), decision.inherited.rule).alias("alias_rule"),
        )

    return with_lookup(
        pages,
        normalise_url(url),
        decisions.select("address", F.struct("own", "inherited")),
        build_fields,
    )


def _select_matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched address with its winning rule as `own`. Hosts are joined to rules on every domain suffix."""
    prefix = F.coalesce("path", F.lit(""))
    rules = rules.filter(
        F.col("verdict").isin("allow", "block") & (F.col("host") != "")
    ).select(
        ascii_lower(F.col("host")).alias("domain"),
        prefix.alias("prefix"),
        (F.col("verdict") == "allow").alias("allows"),
    )
    # A suffix with more labels than any rule can't match, which bounds the explode even for malicious hostnames.
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host, path = (
        F.regexp_extract("address", "^([^/?]*)([^?]*)", group) for group in (1, 2)
    )
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index(host, ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    rule = F.concat("domain", "prefix")
    return (
        addresses.select(
            "address", path.alias("path"), F.explode(domains).alias("domain")
        )
        .join(rules, "domain")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("address")
        .agg(
            F.max(
                F.struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
            ).alias("own")
        )
    )


def _resolve_inherited_rules(aliases: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return the `inherited` rule for each alias component with a matching rule. Allow rules take precedence."""
    inherited_rule = F.max(F.struct("own.allows", "own.rule")).alias("inherited")
    return (
        aliases.join(rule_matches, "address").groupBy("component").agg(inherited_rule)
    )
