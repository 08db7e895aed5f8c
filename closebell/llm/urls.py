"""Apply URL allow/block rules and propagate blocks to URL aliases, using only DataFrame functions.

Aliases are the connected components of a URL graph. Its edges are recorded redirects, meta refresh
and canonical links in pages, and conventional server redirects, such as dropping `www.`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.corpus import or_empty
from closebell.operators.components import connected_components
from closebell.operators.lookup import lookup
from closebell.session import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"

# URL components stripped during normalization because, by convention, they do not change the target page.
_MIRROR_PREFIX = r"^(?:www|m|amp)\.(?=[^.]+\.)"
_DEFAULT_PORT = r":(?:80|443)\z"
_DIRECTORY_INDEX = r"/(?:index\.(?:html?|php))?\z"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)=[^&]*&?"

_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"
_CANONICAL_LINK = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?\s*([^\s"'<>]+)"""
_REFRESH_LINK = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^\s"'<>]+)"""


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    action: str
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    """Create a small rules DataFrame for `apply_url_rules`. Prefer reading large rule sets from a table."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<action:string,host:string,path:string>>"))
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return F.translate(F.regexp_extract(url, _URL_PARTS, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, mirror prefix, default port, directory index, tracking parameters and fragment."""
    host = F.regexp_replace(url_host(url), f"{_MIRROR_PREFIX}|{_DEFAULT_PORT}", "")
    query = F.regexp_replace(
        F.regexp_extract(url, _URL_PARTS, 3), _TRACKING_PARAMETER, ""
    )
    path = F.regexp_replace(url_path(url), _DIRECTORY_INDEX, "")
    return F.when(
        host != "",
        F.concat(F.lit("://"), host, path, F.regexp_replace(query, r"[?&]\z", "")),
    )


def resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link to an absolute URL against `base_url`. Only leading dot segments are resolved."""
    origin = F.regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    dot_prefix = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    segments = F.split(url_path(base_url), "/")
    depth = F.greatest(
        F.size(segments) - 1 - F.regexp_count(dot_prefix, F.lit(r"\.\./")), F.lit(1)
    )
    path = F.concat(
        F.array_join(F.slice(segments, 1, depth), "/"),
        F.lit("/"),
        F.substr(link, F.length(dot_prefix) + 1),
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when((origin == "") | link.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), None)
        .when(link.startswith("//"), F.concat(F.substring_index(origin, "//", 1), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, url_path(base_url), link))
        .otherwise(F.concat(origin, path))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict` and `blocked_by` per row of `pages` (`page_id`, `url`, `html`).

    The longest match in `rules` (`action`, `host`, `path`) applies, and allow takes precedence on a tie.
    An unmatched URL is blocked if a rule blocks one of its aliases and no rule explicitly allows another;
    otherwise it is allowed. `blocked_by` is the first blocked alias in sort order. Aliases need not appear
    in `pages`. `redirects` (`url`, `target`) adds edges recorded by a crawler.

    A URL that is null or lacks `://` has an empty host and path, no rule and no aliases. Null HTML has no
    links. Rules and redirects containing nulls are ignored, as are extra columns. Duplicate rows are preserved.
    """
    url = F.col("url")
    filled_pages = pages.select("page_id", or_empty("url"), or_empty("html"))
    parsed = materialize(
        filled_pages.select(
            "page_id",
            "url",
            _extract_redirect_links(F.col("html"), url).alias("targets"),
        )
    )
    links = parsed.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.unionByName(
            redirects.select("url", resolve_link(F.col("target"), url).alias("target"))
        )
    links = links.filter((url_host(url) != "") & (url_host(F.col("target")) != ""))

    urls = (
        parsed.select("url")
        .union(links.select(F.explode(F.array("url", "target"))))
        .distinct()
    )
    urls = materialize(urls.filter(url_host(url) != ""))
    normalization_links = urls.select("url", normalize_url(url).alias("target"))
    roots = connected_components(
        links.unionByName(normalization_links)
    ).withColumnRenamed("node", "url")
    url_rules = urls.join(_match_longest_rules(urls, rules), "url", "left").join(
        roots, "url", "left"
    )
    url_rules = materialize(url_rules.withColumn("root", F.coalesce("root", "url")))

    by_root = url_rules.filter("action IS NOT NULL").groupBy("root")
    components = by_root.agg(
        F.min("url").alias("blocked_by"),
        F.bool_or(F.col("action") == ALLOW).alias("allowed"),
    )
    verdicts = lookup(
        url_rules, materialize(components.filter("NOT allowed")), ["root"], "url"
    ).selectExpr(
        "url",
        "rule",
        f"coalesce(action, if(blocked_by IS NULL, NULL, '{BLOCK}')) AS action",
        "if(rule IS NULL, blocked_by, NULL) AS blocked_by",
    )
    return lookup(
        parsed.drop("targets"),
        materialize(verdicts.filter("action IS NOT NULL")),
        ["url"],
        "page_id",
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.coalesce("action", F.lit(ALLOW)).alias("verdict"),
        "blocked_by",
    )


def _extract_redirect_links(html: Column, url: Column) -> Column:
    """Extract the targets of a page's first canonical link and first meta refresh, ignoring comments and scripts."""
    markup = F.regexp_replace(html, _INERT_MARKUP, "")
    raw_links = F.array(
        *(
            F.regexp_extract(markup, pattern, 1)
            for pattern in (_CANONICAL_LINK, _REFRESH_LINK)
        )
    )
    targets = F.transform(
        raw_links,
        lambda link: resolve_link(F.replace(link, F.lit("&amp;"), F.lit("&")), url),
    )
    return F.when(
        html.rlike(r"<(?i:link\b[^<>]*canonical|meta\b[^<>]*refresh)"),
        F.array_compact(targets),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `action` per matched URL, using host suffixes as the join key."""
    valid_rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK)
        & (F.col("host") != "")
        & F.col("path").isNotNull()
    )
    host_rules = valid_rules.select(
        F.translate("host", _UPPER, _LOWER).alias("suffix"), "path", "action"
    )
    max_depth = (
        host_rules.select(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 1
    )
    suffixes = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    hosts = urls.withColumn("host", url_host(F.col("url"))).select(
        "url", F.explode(suffixes).alias("suffix")
    )
    matches = lookup(hosts, host_rules, ["suffix"], "url", "inner").filter(
        url_path(F.col("url")).startswith(F.col("path"))
    )
    best_match = f"max(struct(length(suffix || path), action = '{ALLOW}', suffix || path AS rule, action)) AS best"
    return (
        matches.groupBy("url")
        .agg(F.expr(best_match))
        .select("url", "best.rule", "best.action")
    )
