"""Strict parsing of strings into numbers, dates and timestamps. Invalid input becomes null.

Spark's casts are lenient: they accept `2024` as a date and `1d` as a number. Each parser therefore
validates the format before casting. None depends on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*|\.\d+)"
NUMBER_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?\d+)?"

_FLOAT_PATTERN = NUMBER_PATTERN + "|NaN|[+-]?Infinity"
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_PADDING_PATTERN = r"\p{IsWhite_Space}*"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"
_YEAR_FIRST_PATTERN = (
    rf"\A{_PADDING_PATTERN}({_DATE_PATTERN}(?: {_TIME_PATTERN})?){_PADDING_PATTERN}\z"
)
_DAY_FIRST_PATTERN = (
    rf"\A{_PADDING_PATTERN}(\d\d)-(\d\d)-({_YEAR_PATTERN}){_PADDING_PATTERN}\z"
)

_PATTERNS_BY_TYPE = {
    BooleanType: "(?i:true|false)",
    IntegerType: INTEGER_PATTERN,
    LongType: INTEGER_PATTERN,
    DecimalType: DECIMAL_PATTERN,
    DoubleType: NUMBER_PATTERN,
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?",
}


def has_shape(text: Column, shape: str) -> Column:
    """Check whether the text fully matches the regex `shape`, ignoring surrounding spaces."""
    return text.rlike(rf"\A *(?:{shape}) *\z")


def parse(text: Column, data_type: DataType, shape: str | None = None) -> Column:
    """Parse text as `data_type`, ignoring surrounding spaces. `shape` overrides the default regex.

    Dates are `yyyy-MM-dd`; timestamps may add `HH:mm:ss` after a space or a `T`. Decimals are
    rounded half away from zero. Invalid dates and out-of-range numbers return null.
    """
    is_well_formed = has_shape(text, shape or _PATTERNS_BY_TYPE[type(data_type)])
    return F.when(is_well_formed, text.try_cast(data_type.simpleString()))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a file field like `parse`, but pass strings through and allow NaN or infinite doubles."""
    if isinstance(data_type, StringType):
        return text
    return parse(
        text, data_type, _FLOAT_PATTERN if isinstance(data_type, DoubleType) else None
    )


def parse_mixed_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss`, `yyyy-MM-dd` or `dd-MM-yyyy`, ignoring surrounding whitespace.

    The most common format needs no normalization, and checking it first halves the cost.
    """
    normalized = (
        F.when(text.rlike(_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_DAY_FIRST_PATTERN),
            F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1"),
        )
        .when(
            text.rlike(_YEAR_FIRST_PATTERN),
            F.regexp_extract(text, _YEAR_FIRST_PATTERN, 1),
        )
    )
    return normalized.try_cast("timestamp_ntz")


def is_day_first_date(text: Column) -> Column:
    """Check whether the text is a valid `dd-MM-yyyy` date, ignoring surrounding whitespace."""
    return text.rlike(_DAY_FIRST_PATTERN) & parse_mixed_timestamp(text).isNotNull()
