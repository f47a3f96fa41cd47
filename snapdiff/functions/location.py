"""Displayed location parsing: work mode, places and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.text import _c


def work_mode(location) -> Column:
    """'remote' or 'hybrid' when the location starts so (any case), else 'onsite'."""
    low = F.lower(_c(location))
    return (F.when(low.startswith("remote"), F.lit("remote"))
            .when(low.startswith("hybrid"), F.lit("hybrid"))
            .otherwise(F.lit("onsite")))


def places(location) -> Column:
    """Parts of a ';'-separated location, trimmed, empty parts dropped."""
    parts = F.transform(F.split(_c(location), ";"), lambda p: F.trim(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def _place_country(place: Column) -> Column:
    rest = F.regexp_replace(place, r"^(?:Hybrid|Remote) - ", "")
    return F.when(rest.contains(","),
                  F.trim(F.element_at(F.split(rest, ","), -1)))


def countries(location) -> Column:
    """Distinct countries named by the places, sorted; empty if none.

    A place names a country when, after a leading 'Hybrid - ' or
    'Remote - ', it contains a comma: the country is the text after the
    last comma.
    """
    named = F.transform(places(location), _place_country)
    return F.array_sort(F.array_distinct(F.filter(named, lambda c: c.isNotNull())))
