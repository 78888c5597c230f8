"""Column expressions for export cells: cleaning, numbers and times.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage code generation on the JVM.  The rules follow what a
tabular reader with default settings does to a cell of text:

* surrounding white space is stripped and inner runs become one space;
* a fixed set of missing-value tokens becomes null (case-sensitive);
* in a numeric-looking value the thousands mark is removed and the decimal
  mark becomes ``.`` -- so with the defaults ``12,34`` reads as ``1234``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a tabular reader treats as a missing value by default, matched
# exactly and case-sensitively after trimming.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# White space for trimming and collapsing: ASCII white space plus no-break space.
_WS_CHARS = " \t\n\r\f\u000b\u00a0"
# A run that must become one space: two or more white space characters, or a
# single one that is not a plain space.
_WS_RUN = "[\\s\\u00A0]{2,}|[\\t\\n\\r\\f\\u000B\\u00A0]"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), then an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Day-first date and time: d/m/yyyy H:M:S with one or two digits per field
# except the four-digit year.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    Catalyst inlines column expressions into filters it pushes down (through
    projections, aggregations and shuffles), and filters get no common
    subexpression elimination.  Binding the input through a one-element
    ``transform`` keeps an expression that uses its input several times from
    re-evaluating it (for example the cleaning regex) once per use.
    """
    return F.transform(F.array(value), body)[0]


def clean_text(col: Column) -> Column:
    """Trim, collapse inner white space, and null the missing-value tokens.

    Trimming is a plain character trim (no regex); one regex pass collapses
    inner runs.
    """
    collapsed = F.regexp_replace(F.btrim(col, F.lit(_WS_CHARS)), _WS_RUN, " ")
    return let(collapsed, lambda c: F.when(~c.isin(MISSING_TOKENS), c))


def unify_number_marks(col: Column, thousands: str = ",", decimal: str = ".") -> Column:
    """Drop thousands marks and write the decimal mark as ``.``.

    Only texts made solely of digits, ``-`` and the two marks are rewritten;
    anything else (``erro``, ``1d``) passes through for the number check.
    """
    if len(thousands) != 1 or len(decimal) != 1 or thousands == decimal:
        raise ValueError("thousands and decimal must be two different single characters")
    numeric_like = f"^[0-9{re.escape('-')}{re.escape(thousands)}{re.escape(decimal)}]+$"
    # translate() maps the decimal mark to '.' and deletes the thousands mark.
    return let(col, lambda c: F.when(c.rlike(numeric_like), F.translate(c, decimal + thousands, ".")).otherwise(c))


def clean_value(col: Column, thousands: str = ",", decimal: str = ".") -> Column:
    """Clean a value cell: text cleaning, then number-mark unification."""
    return unify_number_marks(clean_text(col), thousands, decimal)


def is_number(col: Column) -> Column:
    """True when the text is a decimal number; null for null text."""
    return col.rlike(NUMBER_PATTERN)


def to_number(col: Column) -> Column:
    """The double value of a decimal-number text, else null."""
    return F.when(is_number(col), col.try_cast("double"))


def parse_day_first(col: Column) -> Column:
    """Parse ``d/m/yyyy H:M:S`` wall-clock text to TIMESTAMP_NTZ, else null.

    The text is checked against the pattern, split into its six fields and
    assembled with ``try_make_timestamp_ntz``, so the session time zone never
    shifts the result and impossible dates (31 April, 24:00:00) give null
    instead of an error.  Seconds must be below 60 because the constructor
    would roll 60 over into the next minute.
    """


    def assemble(text: Column) -> Column:
        def build(parts: Column) -> Column:
            def part(i: int) -> Column:
                return F.get(parts, i).try_cast("int")

            return F.when(
                part(5) < 60, F.try_make_timestamp_ntz(part(2), part(1), part(0), part(3), part(4), part(5))
            )

        return F.when(text.rlike(DAY_FIRST_PATTERN), let(F.split(text, "[/ :]"), build))

    return let(col, assemble)


def nan_to_null(col: Column) -> Column:
    """Rain stored as NaN means no rain was matched: treat it as null."""
    return F.when(~F.isnan(col), col)


def to_float32(col: Column) -> Column:
    """Round a double to the nearest 32-bit float, written back as a double."""
    return col.cast("float").cast("double")
