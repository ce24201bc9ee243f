"""Locale-formatted measure text: decimal comma, optional thousands dot.

Publisher numbers look like ``-0,42`` or ``8.216,36``; a missing value is
``.``, ``-`` or empty, and some cells hold junk.  Parsing never raises: text
that is not a plain number becomes NULL whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import WHITE_SPACE, trim_space

# An optional sign, digits and at most one dot, with at least one digit.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A line of such characters alone: what casts to a number there also fits the pattern above.
NUMBER_CHARACTERS = r"^[0-9.;+-]*+\z"
MISSING_MARKERS = ("", ".", "-")
# Decimal type wide enough to hold any published measure exactly.
EXACT_TYPE = "decimal(38,16)"


def decimal_comma(raw: Column, thousands_mark: Column) -> Column:
    """Delete thousands dots when the feed uses them, then turn commas into dots."""
    no_thousands = F.when(thousands_mark == F.lit("."), F.replace(raw, F.lit("."), F.lit(""))).otherwise(raw)
    return F.replace(no_thousands, F.lit(","), F.lit("."))


def number_text(raw: Column, thousands_mark: Column) -> Column:
    """The cell without white space around it, with a decimal dot and no thousands marks."""
    return decimal_comma(F.btrim(raw, F.lit(WHITE_SPACE)), thousands_mark)


def parse_number(text: Column, to: str = "double") -> Column:
    """A :func:`number_text` as a number of type ``to``; anything else is NULL."""
    return F.when(F.regexp_like(text, F.lit(NUMBER_PATTERN)), text.try_cast(to))


def parse_numbers(cells: Column, thousands_mark: Column, to: str = "double") -> Column:
    """All cells of a line (one or more fields, so none holds a ``;``), each parsed as by :func:`cast_measure`.

    Decimal marks are rewritten in the whole line at once.  Only in a line with other characters than those of numbers
    does each cell need its own check.
    """
    line = decimal_comma(F.array_join(cells, ";", ""), thousands_mark)

    def parse(parts: Column) -> Column:
        def plain(text: Column) -> Column:
            return F.when(~text.isin(*MISSING_MARKERS), text.try_cast(to))

        def checked(text: Column) -> Column:
            return parse_number(F.btrim(text, F.lit(WHITE_SPACE)), to)

        fields = F.split(parts, ";", -1)
        return F.when(F.regexp_like(parts, F.lit(NUMBER_CHARACTERS)), F.transform(fields, plain)).otherwise(F.transform(fields, checked))

    # As the only element of an array, the line is rewritten once for all its uses.
    return F.get(F.transform(F.array(line), parse), F.lit(0))


def is_number(raw: Column, thousands_mark: Column) -> Column:
    """True when the cell parses as a number under :func:`cast_measure`."""
    return F.coalesce(F.regexp_like(number_text(raw, thousands_mark), F.lit(NUMBER_PATTERN)), F.lit(False))


def cast_measure(raw: Column, thousands_mark: Column, to: str = "double") -> Column:
    """Parse measure text into a number of type ``to``; anything else is NULL."""
    return parse_number(number_text(raw, thousands_mark), to)


def exact_measure(raw: Column, thousands_mark: Column) -> Column:
    """The decimal written in the cell, as an exact DECIMAL (NULL if not a number)."""
    return cast_measure(raw, thousands_mark, EXACT_TYPE)


def round_half_away(value: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, keeping the input type."""
    return F.round(value, scale)


def is_bad_cell(raw: Column, thousands_mark: Column) -> Column:
    """Text that is neither a number nor a missing-value marker."""
    text = trim_space(raw)
    return raw.isNotNull() & ~text.isin(*MISSING_MARKERS) & ~is_number(raw, thousands_mark)
