"""Column builders that turn raw CSV text into typed values.

Every function takes and returns a ``Column`` and is built only from
built-in Spark expressions, so staging stays inside whole-stage codegen and
never raises on a bad value: anything that does not parse becomes NULL.

Each rule comes in two layers: ``*_from_clean`` functions expect text that
:func:`clean_text` already trimmed, and the plain functions compose the two
for one-off use. Staging computes the cleaned text once per column in its
own projection and types it in the next, because Spark does not share a
common subexpression between the branches of a ``CASE WHEN``, and repeating
the trim regex inside each branch made the generated code both slow and
larger than the JVM's method size limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z rather than $, which in Java also matches before a final
# line break.

# The Unicode space separators (category Zs): space, no-break space, ogham
# space mark, en quad through hair space (U+2000-U+200A), narrow no-break
# space, medium mathematical space and ideographic space. Tabs and line
# breaks are not in the category and are never trimmed.
SPACE_SEPARATORS = ("\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                    "\u2007\u2008\u2009\u200a\u202f\u205f\u3000")

# A decimal numeral with optional sign, fraction and exponent.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Plain integers that fit the target type without the slower decimal route.
PLAIN_INT = r"^[+-]?[0-9]{1,9}\z"
PLAIN_BIGINT = r"^[+-]?[0-9]{1,18}\z"
# Exponents of four or more digits, leading zeros aside, overflow any target type; they are nulled
# before the decimal cast, which would otherwise raise on them.
HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{3,}"
# Special floating-point words accepted by the double rule (any case).
FLOAT_WORDS = r"^(?i)[+-]?(nan|inf|infinity)\z"

# Three-letter month abbreviations, January first.
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

# 'd-MON-yy H:m:s' with one- or two-digit day and time fields.
DMY = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
# 'M/d/yyyy H:m:s' with one- or two-digit month, day and time fields.
MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Damage text: a number with an optional upper-case K, M or B multiplier.
DAMAGE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)([KMB]?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim outer Unicode space separators; an empty result becomes NULL.

    Case and inner spacing are kept, and tabs are not trimmed.
    """
    trimmed = F.btrim(_col(c).cast("string"), F.lit(SPACE_SEPARATORS))
    return F.nullif(trimmed, F.lit(""))


# --- numbers ---------------------------------------------------------------------------

def integral_from_clean(s: Column, target: str) -> Column:
    """Cleaned text to ``target`` (``int`` or ``bigint``), rounding half away from zero."""
    plain = PLAIN_INT if target == "int" else PLAIN_BIGINT
    ok = s.rlike(NUMERAL) & ~s.rlike(HUGE_EXPONENT)
    return (F.when(s.rlike(plain), s.try_cast(target))
            .when(ok, F.round(s.try_cast("decimal(38,18)"), 0).try_cast(target)))


def double_from_clean(s: Column) -> Column:
    """Cleaned text to a double: decimal or exponent numerals, ``nan`` and ``inf``."""
    return F.when(s.rlike(NUMERAL) | s.rlike(FLOAT_WORDS), s.try_cast("double"))


def try_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, rounding half away from zero; NULL otherwise.

    Accepts a sign, a fraction and an exponent (``'2.5'`` is 3, ``'1e3'`` is
    1000). Grouped digits, words and out-of-range values give NULL.
    """
    return integral_from_clean(clean_text(c), "int")


def try_bigint(c: Column | str) -> Column:
    """Text to a 64-bit integer by the same rule as :func:`try_int`, exactly."""
    return integral_from_clean(clean_text(c), "bigint")


def try_double(c: Column | str) -> Column:
    """Text to a double: decimal or exponent numerals, ``nan`` and ``inf``.

    Java-only spellings that Spark's cast would accept (``'1d'``, ``'0x1p3'``)
    give NULL.
    """
    return double_from_clean(clean_text(c))


def pad_hhmm(c: Column | str) -> Column:
    """Clean text, then left-pad with zeros to four characters (or cut to four)."""
    return F.lpad(clean_text(c), 4, "0")


# --- timestamps ------------------------------------------------------------------------

def _month_number(mon: Column) -> Column:
    months = F.array(*[F.lit(m) for m in MONTHS])
    return F.array_position(months, F.upper(mon)).cast("int")


def wall_clock(year: Column, month: Column, day: Column, hour: Column,
               minute: Column, second: Column) -> Column:
    """A ``timestamp_ntz`` from calendar fields, or NULL if they name no real time.

    Fields are validated first, so the timestamp is only built from a real
    date and time and never raises (second 60, hour 24 and 30 February are
    all NULL rather than rolled over).
    """
    month_ok = month.between(1, 12) & year.between(1, 9999)
    first_of_month = F.make_date(year, month, F.lit(1))
    day_ok = day.between(1, F.dayofmonth(F.last_day(first_of_month)))
    time_ok = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    valid = F.when(month_ok, day_ok & time_ok).otherwise(F.lit(False))
    return F.when(valid, F.make_timestamp_ntz(year, month, day, hour, minute,
                                              second.cast("decimal(16,6)")))


def dmy_fields(s: Column) -> Column:
    """The six text fields of cleaned ``'d-MON-yy H:m:s'`` text, else NULL."""
    return F.when(s.rlike(DMY), F.split(s, "[-: ]"))


def mdy_fields(s: Column) -> Column:
    """The six text fields of cleaned ``'M/d/yyyy H:m:s'`` text, else NULL."""
    return F.when(s.rlike(MDY), F.split(s, "[/: ]"))


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def dmy_from_fields(parts: Column, century_from: Column | str | None = None) -> Column:
    """Wall-clock time from :func:`dmy_fields`; ``yy`` 69-99 is 19yy, else 20yy.

    With ``century_from`` (a ``yyyyMM`` integer), a non-NULL value supplies
    the century instead of the fixed pivot.
    """
    yy = _field(parts, 3).try_cast("int")
    pivot_year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    if century_from is None:
        year = pivot_year
    else:
        ym = _col(century_from)
        year = F.when(ym.isNotNull(), (ym / 10000).cast("int") * 100 + yy).otherwise(pivot_year)
    return wall_clock(year, _month_number(_field(parts, 2)), _field(parts, 1).try_cast("int"),
                      _field(parts, 4).try_cast("int"), _field(parts, 5).try_cast("int"),
                      _field(parts, 6).try_cast("int"))


def mdy_from_fields(parts: Column) -> Column:
    """Wall-clock time from :func:`mdy_fields`."""
    return wall_clock(_field(parts, 3).try_cast("int"), _field(parts, 1).try_cast("int"),
                      _field(parts, 2).try_cast("int"), _field(parts, 4).try_cast("int"),
                      _field(parts, 5).try_cast("int"), _field(parts, 6).try_cast("int"))


def parse_dmy_timestamp(c: Column | str, century_from: Column | str | None = None) -> Column:
    """Parse ``'28-APR-50 14:45:00'`` as a wall-clock ``timestamp_ntz``.

    Fields may have one or two digits and the month any case. A two-digit
    year ``yy`` is 19yy for 69-99 and 20yy otherwise, unless ``century_from``
    gives the century. Impossible dates, hour 24, second 60, four-digit
    years and extra text give NULL.
    """
    return dmy_from_fields(dmy_fields(clean_text(c)), century_from)


def parse_mdy_timestamp(c: Column | str) -> Column:
    """Parse ``'02/20/1951 15:00:00'`` (one- or two-digit fields, four-digit year)."""
    return mdy_from_fields(mdy_fields(clean_text(c)))


# --- money -----------------------------------------------------------------------------

def damage_amount(c: Column | str) -> Column:
    """Damage text such as ``'25K'``, ``'2.5M'`` or ``'0'`` as ``decimal(18,4)``.

    The multiplier letter must be upper case; anything else gives NULL.
    """
    s = _col(c)
    number = F.regexp_extract(s, DAMAGE, 1).try_cast("decimal(30,10)")
    unit = F.regexp_extract(s, DAMAGE, 3)
    scale = (F.when(unit == "K", F.lit(1000))
             .when(unit == "M", F.lit(1000000))
             .when(unit == "B", F.lit(1000000000))
             .otherwise(F.lit(1))).cast("decimal(10,0)")
    return F.when(s.rlike(DAMAGE), (number * scale).try_cast("decimal(18,4)"))
