"""Alias-aware URL filtering: blocks propagate through redirects and canonical links.

Uses only built-in Spark functions. Rules and links are DataFrames and may be of any size.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from boxmart.functions.columns import alias_columns, pipe_column
from boxmart.llm.components import connected_components
from boxmart.llm.rows import salted_join
from boxmart.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_ALIAS_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|(link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*|meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*))"""
)
_TAG_TARGET = r"""(?i)[\s;,](?:href|url)\s*=\s*["']?\s*([^"'\s]*)"""
# Tracking query parameters identify the traffic source rather than the page.
_TRACKING = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid)="


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from a small set of (verdict, host, path prefix) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``blocked_alias``.

    A rule (``verdict``, ``host``, ``path``) matches by path prefix on its host and all subdomains. The longest match
    wins, with ties going to allow. A page with no matching rule is blocked if a chain of aliases connects it to a
    blocked address, crawled or not; ``blocked_alias`` is the lexicographically smallest such address. An explicitly
    allowed address neither inherits nor propagates a block. Aliases come from canonical links and meta refresh tags
    in ``html``, and from crawler ``redirects`` (``url``, ``target``); scheme and fragment are ignored. Every address
    is also an alias of its canonical form, so a default port or a ``..`` segment cannot bypass a block.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Null or empty HTML
    has no links, and HTML is scanned in full regardless of length. Null ids and duplicate rows are preserved. A rule
    without a host matches nothing; one without a path matches every path. Other columns are ignored, and empty input
    produces empty output.
    """
    targets = _extract_alias_links(col("html"))
    parsed_pages = materialise(
        pages.select(
            "page_id",
            *alias_columns(node=_extract_address(col("url")), targets=targets),
        ),
        "pages",
    )

    links = parsed_pages.select("node", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select(_extract_address(col("url")), "target"))
    explicit_edges = _build_alias_edges(
        links, _resolve_link(col("target"), col("node"))
    )
    implicit_edges = _build_alias_edges(
        _get_all_addresses(parsed_pages, explicit_edges),
        _canonicalize_address(col("node")),
    )
    edges = materialise(explicit_edges.union(implicit_edges).distinct(), "aliases")

    rule_matches = materialise(
        _match_longest_rules(_get_all_addresses(parsed_pages, edges).distinct(), rules),
        "ruled",
    )
    node_status = rule_matches.join(
        _find_blocked_aliases(edges, rule_matches), "node", "full"
    )
    blocked_alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "verdict", when(blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return salted_join(
        parsed_pages.drop("targets"),
        node_status,
        "node",
        spread_by="page_id",
        how="left",
    ).select(
        "page_id",
        *alias_columns(
            host=_extract_host(col("node")), path=_extract_path(col("node"))
        ),
        "rule",
        *alias_columns(verdict=verdict, blocked_alias=blocked_alias),
    )


def _build_alias_edges(nodes: DataFrame, alias: Column) -> DataFrame:
    """Build an edge from each ``node`` to its alias, dropping self-loops and addresses without a host."""
    # A generator evaluates the alias once; a plain projection would be inlined into each filter predicate.
    edges = nodes.select(col("node").alias("a"), explode(array(alias)).alias("b"))
    return edges.filter(
        (col("a") != col("b"))
        & (_extract_host(col("a")) != "")
        & (_extract_host(col("b")) != "")
    )


def _get_all_addresses(pages: DataFrame, edges: DataFrame) -> DataFrame:
    return pages.select("node").union(edges.select(explode(array("a", "b"))))


def _extract_alias_links(html: Column) -> Column:
    tags = array_remove(regexp_extract_all(html, lit(_ALIAS_TAG)), "")
    return transform(
        tags,
        lambda tag: regexp_replace(regexp_extract(tag, _TAG_TARGET, 1), "&amp;", "&"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_address(url: Column) -> Column:
    """Return a URL's lowercased host followed by its path and query as one string."""
    host, path, query = (
        regexp_extract(url, _HOST_PATH_QUERY, group) for group in (1, 2, 3)
    )
    return concat_ws("", _lower_ascii(host), path, query)


def _extract_host(address: Column) -> Column:
    return regexp_extract(address, r"^[^/?]*", 0)


def _extract_path(address: Column) -> Column:
    return regexp_extract(address, r"^[^/?]*([^?]*)", 1)


def _canonicalize_address(address: Column) -> Column:
    """Strip userinfo, default port, trailing host dot, dot segments and tracking parameters; default path to ``/``."""
    host = regexp_replace(
        _extract_host(address), r"(?s)^.*@|\.?(?::(?:80|443)?)?\z", ""
    )
    path = _extract_path(address)
    canonical_path = (
        when(path == "", "/")
        .when(path.contains("/."), _remove_dot_segments(path))
        .otherwise(path)
    )
    parameters = split(regexp_extract(address, r"(?s)\?(.*)", 1), "&")
    query = concat_ws(
        "&", F.filter(parameters, lambda parameter: ~parameter.rlike(_TRACKING))
    )
    return concat(host, canonical_path, regexp_replace(query, r"(?s)^(?=.)", "?"))


def _resolve_link(target: Column, base: Column) -> Column:
    """Resolve a link against the ``base`` address. Return null for empty, fragment-only and non-HTTP(S) links."""
    path, query = (
        regexp_extract(target, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    base_dir = coalesce(regexp_substr(_extract_path(base), lit(r"(?s)^.*/")), lit("/"))
    full_path = (
        when(path.startswith("/"), path)
        .when(path == "", _extract_path(base))
        .otherwise(concat(base_dir, path))
    )
    return (
        when(target.rlike(r"(?i)^https?://"), _extract_address(target))
        .when(target.startswith("//"), _extract_address(concat(lit(":"), target)))
        .when(
            ~target.rlike(r"^(?:#|$|[A-Za-z][\w+.-]*:)"),
            concat(_extract_host(base), _remove_dot_segments(full_path), query),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in a path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    return concat_ws(
        "/", aggregate(segments, array().cast("array<string>"), apply_segment)
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``node``, longest matching ``rule`` and ``verdict`` for each address that matches a rule.

    Each address is joined on its domain suffixes to get the prefix lengths of their rules, then joined again on its
    path truncated to those lengths. This avoids a cross join between a host's pages and its rules.
    """
    domain = _lower_ascii(col("host"))
    prefix = coalesce("path", lit(""))
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (domain != ""))
    valid_rules = valid_rules.select(
        *alias_columns(domain=domain, prefix=prefix, allows=col("verdict") == ALLOW)
    )
    prefix_lengths = valid_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    verdicts = valid_rules.groupBy(array("domain", "prefix").alias("parts")).agg(
        F.max("allows").alias("allows")
    )
    # A domain suffix with more labels than any rule cannot match.
    max_labels = valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def get_domain_suffixes(host: Column) -> Column:
        return array_distinct(
            array(
                *(
                    substring_index(host, ".", -num_labels)
                    for num_labels in range(1, max_labels + 1)
                )
            )
        )

    by_domain = addresses.select(
        "node",
        explode(pipe_column(_extract_host(col("node")), get_domain_suffixes)).alias(
            "domain"
        ),
    )
    by_length = salted_join(
        by_domain, prefix_lengths, "domain", spread_by="node"
    ).withColumn("length", explode("lengths"))
    candidates = by_length.select(
        "node",
        array("domain", left(_extract_path(col("node")), "length")).alias("parts"),
    )
    rule = concat_ws("", "parts")
    best_match = F.max(struct(length(rule), "allows", rule.alias("rule")))
    matches_by_node = salted_join(
        candidates, verdicts, "parts", spread_by="node"
    ).groupBy("node")
    return matches_by_node.agg(
        *alias_columns(
            rule=best_match["rule"],
            verdict=when(best_match["allows"], ALLOW).otherwise(BLOCK),
        )
    )


def _find_blocked_aliases(edges: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each ``node`` whose connected component has a blocked address, with the smallest as ``blocked_alias``."""
    allowed = rule_matches.filter(col("verdict") == ALLOW).select("node")
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = salted_join(
            edges,
            allowed.toDF(endpoint),
            endpoint,
            spread_by=other_endpoint,
            how="left_anti",
        )
    components = connected_components(edges)
    members = components.union(components.select("root", "root").distinct())
    blocked = members.join(rule_matches.filter(col("verdict") == BLOCK), "node")
    blocked_components = blocked.groupBy("root").agg(
        F.min("node").alias("blocked_alias")
    )
    return salted_join(members, blocked_components, "root", spread_by="node").drop(
        "root"
    )
