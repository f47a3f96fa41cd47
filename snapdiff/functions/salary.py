"""Salary text parsing into currency, amount range and pay period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdiff.functions.text import _c

# Currency symbols and the ISO codes they stand for.
SYMBOL_CURRENCY = {"$": "USD", "€": "EUR", "£": "GBP"}
# Three-letter codes accepted before the amounts.
CURRENCY_CODES = ["USD", "EUR", "GBP", "CAD", "INR", "CHF"]

_AMOUNT = r"(\d+(?:,\d+)*)([Kk])?"
_SYM = "([$€£])?"
SALARY_PATTERN = (
    rf"^(?:({'|'.join(CURRENCY_CODES)}) )?{_SYM}{_AMOUNT}"
    rf"(?: *[-–] *{_SYM}{_AMOUNT})?( per hour)?$"
)


def _symbol_currency(sym: Column) -> Column:
    out = F.lit(None).cast("string")
    for s, code in SYMBOL_CURRENCY.items():
        out = F.when(sym == F.lit(s), F.lit(code)).otherwise(out)
    return out


def _amount(digits: Column, k: Column) -> Column:
    value = F.regexp_replace(digits, ",", "").cast("double")
    return F.when(k != F.lit(""), value * F.lit(1000.0)).otherwise(value)


def parse_salary(text) -> Column:
    """Struct(parsed, currency, min_amount, max_amount, period) of a salary text.

    Texts that do not fit the form (e.g. 'Competitive') give parsed=false
    and NULL fields.
    """
    t = F.trim(_c(text))
    ok = t.rlike(SALARY_PATTERN)

    def g(i):
        return F.regexp_extract(t, SALARY_PATTERN, i)

    code, sym1, d1, k1, sym2, d2, k2, hour = (g(i) for i in range(1, 9))
    currency = F.coalesce(
        F.when(code != F.lit(""), code), _symbol_currency(sym1), _symbol_currency(sym2))
    lo = _amount(d1, k1)
    hi = F.when(d2 != F.lit(""), _amount(d2, k2)).otherwise(lo)
    period = F.when(hour != F.lit(""), F.lit("hour")).otherwise(F.lit("year"))
    return F.struct(
        F.coalesce(ok, F.lit(False)).alias("parsed"),
        F.when(ok, currency).alias("currency"),
        F.when(ok, lo).alias("min_amount"),
        F.when(ok, hi).alias("max_amount"),
        F.when(ok, period).alias("period"),
    )
