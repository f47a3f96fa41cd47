"""Text and date column expressions shared by the jobs.

Everything here builds Catalyst expressions, so it runs inside
whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: the Unicode white-space set that
# Python's str.isspace() accepts (ASCII controls, NBSP, the U+2000 block,
# line/paragraph separators, ideographic space).
WHITESPACE_CLASS = (
    "[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Legal forms dropped from the end of a company name key, in the order
# they are tried (at most one is removed).
LEGAL_FORMS = [" inc.", " inc", " gmbh", " ltd", " sas", " s.l.", " b.v.", " ag"]

DAY_MICROS = 86_400_000_000


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters outside ASCII '\s' (same set as above).
UNICODE_SPACES = ("\x1c\x1d\x1e\x1f\x85\xa0\u1680"
                  + "".join(chr(c) for c in range(0x2000, 0x200B))
                  + "\u2028\u2029\u202f\u205f\u3000")


def spaces_to_single(c) -> Column:
    """Each white-space run becomes one space.

    Non-ASCII spaces are first mapped to ' ' with ``translate`` (a
    per-character table lookup), so the regular expression only needs
    the fast ASCII class; the result equals replacing runs of
    WHITESPACE_CLASS.
    """
    mapped = F.translate(_c(c), UNICODE_SPACES, " " * len(UNICODE_SPACES))
    return F.regexp_replace(mapped, r"\s+", " ")


def squash_ws(c) -> Column:
    """Each white-space run becomes one space and the ends are trimmed."""
    return F.trim(spaces_to_single(c))


def empty_to_null(c) -> Column:
    """'' becomes NULL.  ``nullif`` evaluates its argument once, which
    matters when the argument is a chain of regular expressions."""
    return F.nullif(_c(c), F.lit(""))


def clean_display_text(c) -> Column:
    """Normalise text as displayed on a card: spaces squashed, '&amp;' decoded.

    Case is kept; an empty result is NULL.
    """
    return empty_to_null(F.replace(squash_ws(c), F.lit("&amp;"), F.lit("&")))


def lower_key(c) -> Column:
    """Case-insensitive grouping key (Unicode-aware lower case)."""
    return F.lower(_c(c))


def name_key(c) -> Column:
    """Company name key: spaces squashed, lower case, one legal form removed.

    After the legal form, trailing commas and spaces are removed too, so
    'Acme, Inc.' and 'ACME' share a key.
    """
    base = F.lower(squash_ws(c))
    key = base
    # The first matching legal form wins: build the chain from the last
    # candidate backwards so that earlier entries take precedence.
    for suffix in reversed(LEGAL_FORMS):
        key = F.when(base.endswith(suffix),
                     base.substr(F.lit(1), F.length(base) - F.lit(len(suffix)))
                     ).otherwise(key)
    return F.regexp_replace(key, "[, ]+$", "")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_c(ts)) / F.lit(DAY_MICROS)).cast("int"))


def week_start(d) -> Column:
    """Monday on or before a date."""
    d = _c(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (instants)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(3_600_000_000.0)


def minutes_between(later, earlier) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (instants)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(60_000_000.0)


def hour_start(ts) -> Column:
    """Start of the UTC hour containing an instant."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
