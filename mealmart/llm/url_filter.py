"""Redirect-aware URL filtering with allow and block rules, using only Spark SQL functions.

A blocked site is often reachable through aliases. Redirects and canonical links group URLs into
connected components, and a page with no matching rule inherits its component's verdict. An explicit
allow takes precedence: linked URLs never override it, and it wins when a component has both actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    lower,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from mealmart.llm.components import connected_components, with_component
from mealmart.llm.expressions import ascii_lower, nested_literal, coalesce_empty
from mealmart.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    extract_path,
    resolve_url,
)
from mealmart.operators.skew import skew_join
from mealmart.session import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``classify_urls`` from a short list of (action, host, path)."""
    rows = [dict(zip(("action", "host", "path"), rule, strict=True)) for rule in rules]
    rule_array = nested_literal(
        rows, "array<struct<action string, host string, path string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rule_array))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    action = lower("action")
    return materialize(
        rules.filter(action.isin(ALLOW, BLOCK) & (col("host") != ""))
        .groupBy(
            ascii_lower(col("host")).alias("suffix"),
            coalesce_empty("path").alias("prefix"),
        )
        .agg(F.min(action).alias("action"))
    )


def _host_suffixes(host: Column, max_labels: int) -> Column:
    def extract_suffix(n_labels: Column) -> Column:
        return call_function("substring_index", host, lit("."), -n_labels)

    return array_distinct(transform(sequence(lit(1), lit(max_labels)), extract_suffix))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the top-priority ``rule`` and ``action`` per distinct matched ``host`` and ``path``.

    Each URL looks up the rule path lengths for every suffix of its host, then joins on its own path
    prefixes of those lengths. This avoids join fan-out on hosts with many rules.
    """
    rules = _deduplicate_rules(rules)
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    prefix_lengths = rules.groupBy("suffix").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    suffixes = urls.select(
        "host", "path", explode(_host_suffixes(col("host"), max_labels)).alias("suffix")
    )
    prefixes = (
        skew_join(
            suffixes,
            prefix_lengths,
            "suffix",
            spread_by=["host", "path"],
            merge_copies=True,
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("path"))
        .select("host", "path", "suffix", left("path", "length").alias("prefix"))
    )
    rule = concat("suffix", "prefix")
    priority = length(rule), col("action") == ALLOW, length("suffix")
    return (
        skew_join(prefixes, rules, ["suffix", "prefix"], spread_by=["host", "path"])
        .groupBy("host", "path")
        .agg(F.max(struct(*priority, rule.alias("rule"), "action")).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )


def _url_part_columns(url: Column) -> list[Column]:
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "address": normalize_url(url),
    }
    return [part.alias(name) for name, part in parts.items()]


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Classify pages (``page_id``, ``url``, ``html``) by rules (``action``, ``host``, ``path``).

    A rule matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
    wins; ties go to allow, then to the longer host. Rules without a host or a known action are
    ignored, and a null path matches every path. ``redirects`` adds a crawler's ``source`` and
    ``target`` pairs to the links in the HTML; redirect chains may pass through any URL.

    Returns one row per input page with ``page_id``, ``host``, ``path``, the matched ``rule`` or
    null, the ``verdict``, and the ``inherited_rule`` applied when no rule matches directly. With
    neither rule, as for a null or malformed URL, the verdict is ``default``.
    """
    url = col("url")
    aliases = extract_alias_urls(url, col("html")).alias("aliases")
    parsed_pages = materialize(
        pages.select("page_id", "url", *_url_part_columns(url), aliases)
    )
    links = parsed_pages.select(url.alias("source"), explode("aliases").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select("source", resolve_url(col("source"), col("target")))
        )
    components = connected_components(
        links.select(*[normalize_url(col(name)).alias(name) for name in links.columns])
    )

    linked_urls = links.select(explode(array("source", "target")).alias("url"))
    urls = parsed_pages.select("host", "path", "address").union(
        linked_urls.select(*_url_part_columns(url))
    )
    urls = materialize(urls.dropna().distinct())
    matches = match_rules(urls, rules)
    component_urls = with_component(
        urls, "address", components, "component", spread_by="host"
    )
    url_rules = materialize(
        skew_join(
            component_urls,
            matches,
            ["host", "path"],
            "left",
            spread_by=["address"],
            sample_from=urls,
        )
    )

    # "allow" sorts before "block", so taking the minimum gives it precedence.
    component_rules = url_rules.filter(col("action").isNotNull()).groupBy("component")
    component_rules = component_rules.agg(
        F.min(struct("action", "rule")).alias("shared")
    )
    url_decisions = skew_join(
        url_rules, component_rules, "component", "left", spread_by=["address"]
    )
    classified = skew_join(
        parsed_pages,
        url_decisions,
        ["host", "path", "address"],
        "left",
        spread_by=["page_id"],
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("action", "shared.action", lit(default)).alias("verdict"),
        when(col("rule").isNull(), col("shared.rule")).alias("inherited_rule"),
    )
