"""Strict parsers for text fields. Malformed values become null instead of raising an error.

Spark's built-in casts are too lenient for dirty feeds: they accept ``NaN``, ``1.5d``, hexadecimal
floats and partial dates. Each parser therefore validates the format before casting.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.parameters import DATE_PATTERN

DECIMAL_PATTERN = r" *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+"
_INTEGER_PATTERN = " *+[+-]?+[0-9]++ *+"
_DATE_TIME_PATTERN = DATE_PATTERN + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_CSV_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double. Sign, point, exponent and padding are optional."""
    number = F.when(matches_pattern(text, DECIMAL_PATTERN), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def to_whole_number(text: Column) -> Column:
    """Parse ASCII digits, with optional sign and padding, as a 64-bit integer."""
    return F.when(matches_pattern(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def to_epoch_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format as days since the Unix epoch."""
    return F.when(
        matches_pattern(text, DATE_PATTERN), F.unix_date(text.try_cast("date"))
    )


def to_epoch_seconds(text: Column) -> Column:
    """Parse a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format as epoch seconds.

    The timestamp is interpreted as UTC regardless of the session time zone.
    """
    since_epoch = text.try_cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return F.when(matches_pattern(text, _DATE_TIME_PATTERN), since_epoch.cast("bigint"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that non-ASCII letters are never mapped to ASCII ones."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving quotes; see ``csv_value``."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
    return F.nullif(value, F.lit(""))
