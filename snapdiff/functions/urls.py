"""URL expressions: job keys, canonical links and link resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.text import _c, empty_to_null

# The board's posting id: 'jb-' and exactly 12 lower-case hex digits.
JOB_REF_PATTERN = r"^jb-[0-9a-f]{12}\z"


def job_ref_of_url(url) -> Column:
    """Path segment right after '/jobs/', ignoring query and fragment."""
    return empty_to_null(F.regexp_extract(_c(url), r"^[^?#]*?/jobs/([^/?#]+)", 1))


def valid_job_ref(c) -> Column:
    """True when the value is a well-formed posting id."""
    return _c(c).rlike(JOB_REF_PATTERN)


def canonical_url(url) -> Column:
    """'https', lower-case host, path without trailing '/', no query or fragment.

    A URL that cannot be parsed, or has no host, gives NULL.
    """
    u = _c(url)
    host = F.try_parse_url(u, F.lit("HOST"))
    path = F.coalesce(F.try_parse_url(u, F.lit("PATH")), F.lit(""))
    path = F.regexp_replace(path, "/+$", "")
    ok = host.isNotNull() & (host != F.lit(""))
    return F.when(ok, F.concat(F.lit("https://"), F.lower(host), path))


def resolve_href(href, page_url) -> Column:
    """Resolve a root-relative href against the page's scheme and host."""
    h = _c(href)
    page = _c(page_url)
    scheme = F.try_parse_url(page, F.lit("PROTOCOL"))
    host = F.try_parse_url(page, F.lit("HOST"))
    # host[:port] of the page, without any user information
    authority = F.regexp_replace(F.try_parse_url(page, F.lit("AUTHORITY")), "^.*@", "")
    root_relative = h.startswith("/") & ~h.startswith("//")
    protocol_relative = h.startswith("//")
    return (F.when(root_relative & host.isNotNull(),
                   F.concat(scheme, F.lit("://"), authority, h))
            .when(protocol_relative & scheme.isNotNull(), F.concat(scheme, F.lit(":"), h))
            .otherwise(h))
