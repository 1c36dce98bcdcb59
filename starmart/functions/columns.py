"""Column expressions for cleaning staged text and deriving warehouse values.

Every function takes and returns a ``Column`` so the work stays inside
Catalyst and whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed or unsigned run of decimal digits, as accepted for integer ids.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An ISO calendar date written yyyy-mm-dd.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Remove every carriage return, as files written with CRLF leave them."""
    return F.replace(col_of(c), F.lit("\r"), F.lit(""))


def trim_spaces(c: Column | str) -> Column:
    """Remove surrounding spaces; carriage returns are left in place."""
    return F.trim(col_of(c))


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, so a blank field reads as a missing value."""
    return F.nullif(col_of(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Carriage returns and surrounding spaces removed; empty gives NULL."""
    return empty_to_null(F.trim(strip_cr(c)))


def is_integer_text(c: Column | str) -> Column:
    """True when trimmed text is an integer that fits an ``int``."""
    t = F.trim(col_of(c))
    return t.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull()


def to_int(c: Column | str) -> Column:
    """Integer value of trimmed text, NULL when the text is not an integer."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def to_date(c: Column | str) -> Column:
    """Date of ISO ``yyyy-MM-dd`` text after trimming; NULL when empty or invalid.

    Use ``is_bad_date`` to tell an invalid date from an empty one.
    """
    t = F.trim(strip_cr(c))
    return F.when(t.rlike(ISO_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def is_bad_date(c: Column | str) -> Column:
    """True when the text is non-empty but not a valid ISO date."""
    t = F.trim(strip_cr(c))
    return (F.length(t) > 0) & to_date(c).isNull()


def year_of(c: Column | str) -> Column:
    return F.year(col_of(c)).cast("smallint")


def percent_text(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator`` rounded half up to 2 decimals plus ``%``.

    Both sides should be exact decimals or integers, so the rounding sees the
    true ratio (kept to at least 14 decimals) rather than a binary
    approximation.
    """
    ratio = F.try_divide(numerator, denominator) * F.lit(100)
    return F.concat(F.round(ratio, 2).cast("decimal(38,2)").cast("string"), F.lit("%"))


def hex_color(c: Column | str) -> Column:
    """``#RRGGBB`` in upper case when the text holds six hex digits, else NULL."""
    t = col_of(c)
    digits = F.regexp_extract(t, r"^#?([0-9A-Fa-f]{6})$", 1)
    return F.when(F.length(digits) == 6, F.concat(F.lit("#"), F.upper(digits)))


def minutes_decimal(seconds: Column) -> Column:
    """Whole seconds as minutes in ``decimal(10,2)``, halves away from zero."""
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60), 2).cast("decimal(10,2)")
