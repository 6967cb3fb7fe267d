"""Lenient text-to-value conversions for raw listing text.

Raw listing columns are free text.  Each rule here turns text into a typed
value or NULL, never an error, whatever the session's ANSI setting.  They are
plain Column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, with white space around it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The same without an exponent: the text an integer column accepts.
PLAIN_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# A calendar date written yyyy-MM-dd, with white space around it.
DATE_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})\s*$"
# The unit suffix that measures carry in the raw data.
INCH_SUFFIX = " in"
CM_PER_INCH = 2.54
# Texts that a flag column reads as true.
TRUE_TEXTS = ["True", "true"]
# Texts a flag column understands at all (anything else is unreadable).
FLAG_TEXTS = ["True", "true", "False", "false"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Text that reads as a decimal number, as a double; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Integer part of a plain decimal number ('2018.9' gives 2018).

    Exponents, other text and values outside the int range give NULL.  The
    fraction is cut off on the text, so no rounding through a double happens.
    """
    c = _col(c)
    sign = F.regexp_extract(c, r"^\s*([+-]?)", 1)
    digits = F.regexp_extract(c, r"^\s*[+-]?(\d*)", 1)
    whole = F.concat(sign, F.lit("0"), digits)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), whole.try_cast("int"))


def parse_measure(c: Column | str, suffix: str = INCH_SUFFIX,
                  factor: float = CM_PER_INCH) -> Column:
    """Remove every ``suffix``, read the rest as a number and scale it."""
    stripped = F.replace(_col(c), F.lit(suffix), F.lit(""))
    return lenient_double(stripped) * F.lit(factor)


def parse_flag(c: Column | str, true_texts: list[str] | None = None) -> Column:
    """True only for the listed texts; anything else, NULL included, is false."""
    return F.coalesce(_col(c).isin(true_texts or TRUE_TEXTS), F.lit(False))


def flag_readable(c: Column | str) -> Column:
    """Whether non-NULL flag text is one the flag rule understands."""
    return _col(c).isin(FLAG_TEXTS)


def impute_weighted(target: Column | str, weights: dict[str, float]) -> Column:
    """Fill a NULL ``target`` with a weighted sum when every input is present.

    With any input missing the weighted sum is NULL, so the value stays NULL.
    """
    total = None
    for name, weight in weights.items():
        term = F.lit(float(weight)) * F.col(name)
        total = term if total is None else total + term
    return F.coalesce(_col(target), total)


def invert_rate(c: Column | str, numerator: float = 100.0) -> Column:
    """``numerator / c``; zero or NULL gives NULL."""
    return F.try_divide(F.lit(float(numerator)), _col(c))


def calendar_date(c: Column | str) -> Column:
    """Text read as a yyyy-MM-dd calendar date; other text or invalid dates NULL."""
    text = F.regexp_extract(_col(c), DATE_PATTERN, 1)
    return F.when(text != "", text.try_cast("date"))


def listing_year(c: Column | str = "listed_date") -> Column:
    """Calendar year of a listing date held as text."""
    return F.year(calendar_date(c))


def month_label(c: Column | str = "listed_date") -> Column:
    """``yyyy-MM`` period key of a listing date held as text."""
    return F.date_format(calendar_date(c), "yyyy-MM")
