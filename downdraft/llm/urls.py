"""Column expressions for parsing URLs and extracting the aliases declared in a page's HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from downdraft.llm.expressions import lower_ascii

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAMETER = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)|^$"

# Also match comments and scripts so that tags inside them are skipped.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_IS_CANONICAL = r"""(?is)^link\b.*\srel\s*=\s*["']?\s*canonical\b"""
_IS_REFRESH = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]*)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]*)"""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _part(url, 2)


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group_index), F.lit(""))


def normalise_url(url: Column) -> Column:
    """Normalise a URL so that equivalent URLs compare equal. Return null if it has no host.

    Ignores the scheme, credentials, default ports, the host's trailing dot, tracking parameters and the
    fragment. Any other difference may identify another page, so it requires a declared link to be an alias.
    """
    host = F.regexp_replace(url_host(url), r"^.*@|\.?(?::(?:80|443)?)?\z", "")
    parameters = F.filter(
        F.split(F.substr(_part(url, 3), F.lit(2)), "&"),
        lambda p: ~p.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(parameters, "&"), F.lit(""))
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.lit("https://"), F.nullif(host, F.lit("")), F.concat_ws("?", path, query)
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    link_path = F.regexp_extract(link, r"^[^?#]*", 0)
    base_dir = F.concat(F.regexp_extract(url_path(base), r"(?s)^(.*)/", 1), F.lit("/"))
    path = F.when(link.startswith("/"), link_path).when(link_path == "", url_path(base))
    path = _remove_dot_segments(path.otherwise(F.concat(base_dir, link_path)))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.substring_index(base, "//", 1), link))
        .when(link.startswith("#") | (link == ""), base)
        .otherwise(F.concat(origin, path, F.substr(link, F.length(link_path) + 1)))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.array_size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )


def extract_aliases(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(tag.rlike(_IS_CANONICAL), F.regexp_extract(tag, _HREF, 1))
        raw_target = canonical.when(
            tag.rlike(_IS_REFRESH), F.regexp_extract(tag, _REFRESH_TARGET, 1)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.filter(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINK_OR_META_TAG), 1), extract_target
        ),
        lambda t: t != "",
    )
