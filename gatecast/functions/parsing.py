"""Parse typed values from raw string fields. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in the source files.
MISSING_MARKERS = ("", "NaN", "nan", "NA", "N/A", "NULL", "null")

# Allow at most 308 digits before the decimal point so the value cannot overflow a double.
_DECIMAL = r"\A *[+-]?(?:[0-9]{1,308}+(?:\.[0-9]*+)?|\.[0-9]++) *\z"
_INTEGRAL_DECIMAL = r"\A *[+-]?(?:[0-9]++(?:\.0*+)?|\.0++) *\z"
_YEAR = r"(?!0000)[0-9]{4}"
_MONTH_FIRST_DATE = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) (?:0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"
_ISO_TIME = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_MARKERS)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_text(text: Column) -> Column:
    """Return the string unchanged, or null if it is a missing-value marker."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_double(text: Column) -> Column:
    """Parse a plain decimal such as ``-4.00``. Exponents and thousands separators are not accepted."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer from a whole-number decimal such as ``0835`` or ``835.0``."""
    return F.when(
        text.rlike(_INTEGRAL_DECIMAL), text.try_cast("double").try_cast("int")
    )


def parse_flag(text: Column) -> Column:
    """Parse a plain decimal as a boolean, where any nonzero value is true."""
    return F.when(text.rlike(_DECIMAL), text.rlike("[1-9]"))


def parse_flight_date(text: Column) -> Column:
    """The date of a month-first time such as ``3/1/2025 12:00:00 AM``."""
    year_first = F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
    return F.when(text.rlike(_MONTH_FIRST_DATE), year_first.try_cast("date"))


def parse_observation_time(text: Column) -> Column:
    """Parse an ISO timestamp such as ``2025-03-01T08:53:00`` without time zone conversion."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


# Parsers for flight file fields, keyed by the target column's SQL type.
PARSERS = {
    "string": parse_text,
    "double": parse_double,
    "int": parse_int,
    "boolean": parse_flag,
    "date": parse_flight_date,
}
