"""Column expressions for parsing, normalising and resolving URLs, and for extracting URL aliases from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewledger.llm.frames import let

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w+|fbclid|gclid)(?:=|$)"
# Comments and scripts are matched but not captured, so tags inside them are skipped.
_LINK_OR_META = r"""(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`. Empty if null or without `://`."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to `?` or `#`. Empty if null or without `://`."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def normalise_url(url: Column) -> Column:
    """Reduce a URL to host, path and query, dropping scheme, fragment and tracking parameters. Null without a host."""
    params = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(
            params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
        ),
        "&",
    )
    return F.concat(
        F.nullif(extract_host(url), F.lit("")), extract_path(url), F.lit("?"), query
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against `base` to an absolute URL, per RFC 3986."""

    def extract_base_prefix(pattern: str) -> Column:
        return F.regexp_extract(base, pattern, 0)

    origin = extract_base_prefix("^[^:]*://[^/?#]*")
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(extract_path(base), "(?s)^.*/", 0), F.lit("")),
        F.lit("/"),
    )
    prefix = (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), extract_base_prefix("^[^:]*:"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), extract_base_prefix("^[^?#]*"))
        .when(
            reference.startswith("#") | (reference == ""), extract_base_prefix("^[^#]*")
        )
        .otherwise(F.concat(origin, base_dir))
    )
    return let(F.concat(prefix, reference), _remove_dot_segments)


def _remove_dot_segments(url: Column) -> Column:
    """Resolve `.` and `..` segments. Splits only at `..`, so a deep path costs one step per `..`, not per segment."""

    def append_to_parent(acc: Column, part: Column) -> Column:
        return F.concat(F.regexp_extract(acc, "(?s)^(.*)/", 1), part)

    origin, path, suffix = (
        F.regexp_extract(url, "(?s)^([^:]*://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    cleaned_path = F.regexp_replace(
        F.regexp_replace(path, r"(/\.\.?)$", "$1/"), r"/\.(?=/)", ""
    )
    resolved_path = F.aggregate(
        F.split(cleaned_path, r"/\.\.(?=/)"), F.lit(""), append_to_parent
    )
    return F.when(
        path.contains("/."), F.concat(origin, resolved_path, suffix)
    ).otherwise(url)


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects. Null if `html` is null."""

    def get_attribute(tag: Column, name: str) -> Column:
        quoted = F.regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
        )
        return F.regexp_replace(quoted, r"""^["']\s*|["']$""", "")

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike("(?i)^link") & get_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.rlike("(?i)^meta") & get_attribute(tag, "http-equiv").rlike(
            r"(?i)^refresh\s*$"
        )
        refresh_url = F.regexp_extract(
            get_attribute(tag, "content"),
            r"""(?i)^[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
            1,
        )
        raw_target = F.when(is_canonical, get_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META), 1), lambda tag: tag != ""
    )
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")
