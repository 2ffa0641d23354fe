"""Allow or block pages using URL rules, and propagate blocks to URL aliases.

Redirects and canonical links identify two URLs as the same resource. A block propagates through the
connected components of the alias graph, but never overrides an allow rule. The logic uses only Spark
expressions and the rules are a DataFrame, so the blocklist can be any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatecast.functions.general import evaluate_once
from gatecast.llm.arrays import ascii_lower, empty, bind_once
from gatecast.llm.components import connected_components
from gatecast.llm.rows import attach, text_or_empty
from gatecast.operators.joins import Lookup, lookup_join
from gatecast.session import checkpoint_rows

RULE_SCHEMA = "verdict string, host string, path string"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = "^(utm_[a-z]+|gclid|fbclid)=|^$"
# Capture the target URLs of <link rel="canonical"> and <meta http-equiv="refresh">.
_ALIAS_TARGET_PATTERNS = (
    r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]+)""",
    r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)""",
)


def filter_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Classify each page's ``url`` using ``rules`` (verdict, host, path) and ``aliases`` (source, target).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties resolved to allow. A page with no matching rule is blocked if alias
    edges, in either direction, connect it to any URL blocked by a rule, crawled or not; otherwise it is
    allowed. Adds ``host``, ``path``, ``rule`` (host and path, or null), ``verdict`` and ``blocked_by``.
    For a page blocked through an alias, ``blocked_by`` is the smallest blocked URL in its component.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. Duplicate
    pages, rules and edges do not affect the verdicts. A null rule path is treated as empty. Rules with no
    host or a verdict other than allow or block are ignored, as are edges where either endpoint has no host.
    """
    url = text_or_empty("url")
    edges = aliases.select(
        evaluate_once(
            F.array(
                normalize_url(text_or_empty("source")),
                normalize_url(text_or_empty("target")),
            )
        )
    )
    components = checkpoint_rows(
        connected_components(edges.toDF("ends").selectExpr("ends[0]", "ends[1]"))
    )
    rule_lookup = Lookup.of(
        _match_best_rules(
            pages.select(url.alias("url")).union(components.select("node")), rules
        )
    )

    blocked_nodes = components.join(
        rule_lookup.rows.where("verdict = 'block'").selectExpr("url AS node"), "node"
    )
    block_sources = blocked_nodes.groupBy("component").agg(
        F.min("node").alias("source")
    )
    blocked_alias_lookup = Lookup.of(
        lookup_join(components, block_sources, ["component"], "inner").select(
            "node", "source"
        )
    )

    def build_rule_columns(match: Column) -> dict[str, Column]:
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": match["rule"],
            "verdict": match["verdict"],
        }

    def build_alias_columns(match: Column) -> dict[str, Column]:
        return {
            "verdict": F.coalesce(
                "verdict", F.when(match.isNull(), "allow").otherwise("block")
            ),
            "blocked_by": F.when(
                F.isnull("rule"), F.substr(match["source"], F.lit(len("://") + 1))
            ),
        }

    return attach(
        attach(pages, url, rule_lookup, build_rule_columns),
        normalize_url(url),
        blocked_alias_lookup,
        build_alias_columns,
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Extract (``source``, ``target``) edges for the canonical link and refresh redirect in each page's ``html``.

    Relative targets are resolved against the page's ``url``. Null or empty HTML produces no rows.
    """
    targets = F.array(
        *[
            F.regexp_extract(text_or_empty("html"), pattern, 1)
            for pattern in _ALIAS_TARGET_PATTERNS
        ]
    )
    links_df = pages.select(
        text_or_empty("url").alias("source"), F.explode(targets).alias("link")
    ).where("link <> ''")
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    return links_df.select(
        "source", _resolve_url(F.col("source"), link).alias("target")
    )


def extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, fragment and tracking parameters from a URL. Return null if it has no host."""
    parameters = F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.array_join(
        F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING_PARAMETER)),
        "&",
    )
    path = F.concat_ws(
        "?",
        F.regexp_replace(extract_path(url), r"\A\z", "/"),
        F.nullif(query, F.lit("")),
    )
    return F.concat(F.lit("://"), F.nullif(extract_host(url), F.lit("")), path)


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url`` with its best ``rule`` and ``verdict`` for each distinct URL that matches a rule."""
    valid_rules = rules.select(
        "verdict",
        ascii_lower(text_or_empty("host")).alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    valid_rules = valid_rules.where(
        "verdict IN ('allow', 'block') AND domain <> ''"
    ).distinct()

    def build_domain_suffixes(labels: Column) -> Column:
        return F.transform(
            labels,
            lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
        )

    rule_lookup = Lookup.of(valid_rules)
    # Suffixes with more labels than any rule cannot match, so truncate to bound the work on very long hosts.
    max_labels = (
        rule_lookup.rows.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    labels = F.split(
        F.substring_index(extract_host(F.col("url")), ".", -max_labels), r"\."
    )
    candidates = urls.distinct().select(
        "url", F.explode(bind_once(labels, build_domain_suffixes)).alias("domain")
    )
    matches = rule_lookup.attach(candidates, ["domain"], "inner").where(
        extract_path(F.col("url")).startswith(F.col("prefix"))
    )

    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` to an absolute URL against ``base_url``."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent_segments = F.slice(
            segments, 1, F.greatest(F.size(segments) - 1, F.lit(1))
        )
        dot_segment_cases = F.when(segment == "..", parent_segments).when(
            segment == ".", segments
        )
        return dot_segment_cases.otherwise(F.array_append(segments, segment))

    origin = F.regexp_extract(base_url, r"(?s)\A.*?://[^/?#]*", 0)
    base_dir = F.regexp_replace(extract_path(base_url), r"/[^/]*\z", "")
    merged_path = F.concat(base_dir, F.lit("/"), F.regexp_extract(link, "[^?#]*", 0))
    segments = F.split(F.regexp_replace(merged_path, r"(/\.\.?)\z", "$1/"), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, empty("array<string>"), apply_segment), "/"
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(F.substring_index(base_url, "//", 1), link)
        )
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, extract_path(base_url), link))
        .when(link.startswith("#"), base_url)
        .otherwise(F.concat(origin, resolved_path, F.regexp_extract(link, "[?#].*", 0)))
    )
