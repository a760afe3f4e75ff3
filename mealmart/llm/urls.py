"""Column expressions to parse and resolve URLs and extract them from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from mealmart.llm.expressions import ascii_lower, evaluate_once, coalesce_empty

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_COMMENT_OR_SCRIPT_PATTERN = r"<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINK_OR_META_PATTERN = rf"(?is){_COMMENT_OR_SCRIPT_PATTERN}|(<(?:link|meta)\s[^<>]*>)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Like the host, it is empty for null or no ``://``."""
    return regexp_extract(coalesce_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Return a canonical form shared by equivalent URLs, or null if there is no host.

    Strips the scheme, default ports, ``www.``, tracking parameters and the fragment.
    """
    host = regexp_replace(extract_host(url), r"^www\.|:(80|443)$", "")
    path = regexp_replace(extract_path(url), "^$", "/")
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    return when(
        host != "", concat(host, path, lit("?"), array_join(filtered_params, "&"))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = concat(acc, array(segment))
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    origin, path, query_and_fragment = (
        regexp_extract(url, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    resolved_url = concat(
        origin, array_join(resolved_segments, "/"), query_and_fragment
    )
    return when(path.contains("/."), resolved_url).otherwise(url)


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL."""

    def prepend_base(prefix_pattern: str) -> Column:
        return concat(regexp_extract(base, prefix_pattern, 0), reference)

    origin_pattern = "^[^/?#]*//[^/?#]*"
    base_dir = regexp_replace(extract_path(base), "/[^/]*$", "")
    absolute_url = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base("^[^:]*:"))
        .when(reference.startswith("/"), prepend_base(origin_pattern))
        .when(reference.startswith("?"), prepend_base("^[^?#]*"))
        .when(reference.startswith("#") | (reference == ""), prepend_base("^[^#]*"))
        .otherwise(
            concat(
                regexp_extract(base, origin_pattern, 0), base_dir, lit("/"), reference
            )
        )
    )
    return evaluate_once(absolute_url, _remove_dot_segments)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )
    return replace(btrim(raw_value, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Extract the target URLs of a page's canonical links and meta refresh tags.

    Tags inside comments and scripts are ignored. Null HTML yields an empty array.
    """

    def extract_target(tag: Column) -> Column:
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?(.*)""", 1
        )
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        return when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = regexp_extract_all(coalesce_empty(html), lit(_LINK_OR_META_PATTERN), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    references = F.filter(
        transform(candidate_tags, extract_target), lambda reference: reference != ""
    )
    return transform(
        array_distinct(references), lambda reference: resolve_url(url, reference)
    )
