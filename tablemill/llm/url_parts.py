"""Column expressions for parsing URLs and extracting a page's alias URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import let

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_URL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^\s"']+)"""
_REFRESH_URL_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^\s"']+)"""

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|msclkid)=[^&]*&?"


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host, or an empty string if the URL has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, keeping those with at most ``max_labels`` labels."""
    num_labels = F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(max_labels))
    return F.transform(
        F.sequence(F.lit(1), num_labels),
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def strip_tracking(url: Column) -> Column:
    """Remove the URL's fragment and tracking parameters, which do not affect the content served."""
    without_fragment = F.substring_index(url, "#", 1)
    query = F.regexp_replace(
        F.regexp_extract(without_fragment, r"(?s)\?.*", 0), _TRACKING_PARAM_PATTERN, ""
    )
    return F.concat(
        F.substring_index(without_fragment, "?", 1),
        F.regexp_replace(query, r"[?&]\z", ""),
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Return the targets of a page's canonical links and meta refresh tags as absolute URLs."""
    tags = F.regexp_extract_all(
        F.coalesce(html, F.lit("")), F.lit(_LINK_OR_META_PATTERN), 1
    )

    def extract_target(tag: Column) -> Column:
        matches = (
            F.regexp_extract(tag, pattern, 1)
            for pattern in (_CANONICAL_URL_PATTERN, _REFRESH_URL_PATTERN)
        )
        return F.replace(F.concat(*matches), F.lit("&amp;"), F.lit("&"))

    references = F.array_remove(F.transform(tags, extract_target), "")
    resolved = F.transform(references, lambda reference: _resolve_url(url, reference))
    return F.filter(resolved, lambda address: address.contains("://"))


def _resolve_url(base_url: Column, reference: Column) -> Column:
    """Resolve a URL reference against ``base_url``."""
    scheme = F.regexp_extract(base_url, r"^[^/?#]*:", 0)
    origin = F.regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    return (
        F.when(reference.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(
            reference.startswith("?"),
            F.concat(origin, extract_path(base_url), reference),
        )
        .when(reference.startswith("#"), base_url)
        .otherwise(
            F.concat(
                origin,
                let(F.concat(base_dir, F.lit("/"), reference), _remove_dot_segments),
            )
        )
    )


def _remove_dot_segments(address: Column) -> Column:
    """Resolve the ``.`` and ``..`` path segments of a root-relative URL."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_extract(path, r"(?s)^(.*)/", 1)
        child = F.concat(path, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", path).otherwise(child)
        )

    segments = F.split(F.regexp_extract(address, "^/([^?#]*)", 1), "/")
    query_and_fragment = F.regexp_extract(address, "(?s)[?#].*", 0)
    return F.concat(F.aggregate(segments, F.lit(""), apply_segment), query_and_fragment)
