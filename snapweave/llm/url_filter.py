"""Allow or block pages by URL, including the aliases of blocked pages.

Redirects and canonical links mark two URLs as the same page. A block propagates to every URL in
the same connected component of this alias graph. An explicit allow rule takes precedence over a
propagated block.
"""

from __future__ import annotations

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.llm.documents import join_annotations, ascii_lower
from snapweave.operators.combine import union_all
from snapweave.operators.network.components import connected_components
from snapweave.operators.network.links import symmetrize_links, canonicalize_links
from snapweave.operators.skew import lookup_join
from snapweave.scratch import discard, materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ORIGIN_AND_REST = r"(?s)^(.*?://[^/?#]*)([^#]*)"

# Comments and scripts are matched too, without capturing, so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_ATTRIBUTE = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
)
_REFRESH = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the fragment and lowercase the scheme and host. Return null if there is no ``://``."""
    origin, rest = (F.regexp_extract(url, _ORIGIN_AND_REST, group) for group in (1, 2))
    return F.when(url.contains("://"), F.concat(ascii_lower(origin), rest))


def _parse_tag_target(url: str, tag: str) -> str | None:
    """Return the target of a canonical link or meta refresh tag, resolved against ``url``."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(tag)
    }
    target = None
    if "canonical" in attributes.get("rel", "").lower().split():
        target = html.unescape(attributes.get("href", ""))
    elif attributes.get("http-equiv", "").lower() == "refresh":
        match = _REFRESH.match(html.unescape(attributes.get("content", "")))
        target = match and match[1]
    try:
        return urljoin(url, target.strip()) if target else None
    except ValueError:
        return None


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each canonical link and meta refresh in the pages' ``html``."""

    def parse_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_tag_target, urls.to_pylist(), tags.to_pylist()), pa.string()
        )

    tags = F.regexp_extract_all("html", F.lit(_HEAD_TAG), 1)
    target = F.arrow_udf(parse_targets, "string")("url", F.make_valid_utf8("tag"))
    return (
        pages.where(F.col("url").isNotNull())
        .select(
            F.make_valid_utf8("url").alias("url"), F.explode_outer(tags).alias("tag")
        )
        .where(F.col("tag").rlike("(?i)canonical|refresh"))
        .select("url", target.alias("target"))
        .where(F.col("target").isNotNull())
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``node`` with its longest matching ``rule`` and that rule's ``verdict``.

    Each URL is joined on its host and parent domains, up to the largest label count of any rule.
    """
    action = F.col("action")
    invalid_action_error = F.raise_error(
        F.lit(f"a rule's action must be {ALLOW} or {BLOCK}")
    )
    normalized_rules = materialize(
        rules.where(F.col("host") != "")
        .select(
            ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            F.when(action.isin(ALLOW, BLOCK), action)
            .otherwise(invalid_action_error)
            .alias("verdict"),
        )
        .distinct(),
        labels=F.max(F.size(F.split("domain", r"\."))),
    )
    depths = range(1, (normalized_rules.figures["labels"] or 1) + 1)
    host_suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in depths))
    )
    node = F.col("node")
    lookups = urls.select(
        node, url_host(node).alias("host"), url_path(node).alias("path")
    )
    lookups = lookups.select(node, "path", F.explode(host_suffixes).alias("domain"))
    matches_prefix = F.col("path").startswith(F.col("prefix"))
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        lookup_join(lookups, normalized_rules.rows, ["domain"], where=matches_prefix)
        .groupBy("node")
        .agg(F.max(priority).alias("best"))
        .select("node", "best.rule", "best.verdict")
    )


def _find_blocked_aliases(edges: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each ``node`` that matches no rule but belongs to a blocked component.

    ``blocked_by`` is the smallest URL in the component that a rule blocks directly.
    """
    components = connected_components(
        symmetrize_links(edges).select("node").distinct(), edges
    )
    members = materialize(components.join(rule_matches, "node", "left"))
    any_allowed = F.bool_or(F.col("verdict") == ALLOW)
    blocked_components = (
        members.rows.where(F.col("rule").isNotNull())
        .groupBy("component_id")
        .agg(F.min("node").alias("blocked_by"), any_allowed.alias("allowed"))
        .where(~F.col("allowed"))
    )
    unmatched = members.rows.where(F.col("rule").isNull())
    return lookup_join(
        unmatched, blocked_components, ["component_id"], sized_by=members
    ).select("node", F.lit(BLOCK).alias("verdict"), "blocked_by")


def classify_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by`` columns for each ``url``.

    ``rules`` has ``host``, ``path`` and ``action`` (allow or block). A rule matches URLs on its
    host or any subdomain whose path starts with the rule's path; a null path matches all paths.
    The longest matching rule applies, and allow wins ties.

    ``aliases`` has ``url`` and ``target``, e.g. from ``extract_aliases`` or a crawler's redirect
    log. Neither URL has to appear in ``pages``. A URL that matches no rule is blocked if a rule
    blocks one of its aliases (reported in ``blocked_by``) and no rule allows any of them. Otherwise
    it is allowed, as are null URLs and URLs without a host. Duplicate URLs get the same verdict.
    All pages are returned with their other columns. Any of the three inputs may be empty.
    """
    url = F.col("url")
    alias_pairs = aliases.select(
        _normalize_url(url).alias("node"),
        _normalize_url(F.col("target")).alias("other"),
    )
    edges = materialize(canonicalize_links(alias_pairs))
    all_urls = union_all(
        [pages.select(_normalize_url(url).alias("node")), symmetrize_links(edges.rows)]
    )
    rule_matches = materialize(_match_rules(all_urls.select("node").distinct(), rules))
    decisions = materialize(
        union_all(
            [rule_matches.rows, _find_blocked_aliases(edges.rows, rule_matches.rows)]
        )
    )
    discard(edges, rule_matches)
    classified = join_annotations(
        pages, _normalize_url(url), decisions.rows.withColumnRenamed("node", "key")
    )
    verdict = F.coalesce("verdict", F.lit(ALLOW))
    return classified.withColumns(
        {"host": url_host(url), "path": url_path(url), "verdict": verdict}
    )
