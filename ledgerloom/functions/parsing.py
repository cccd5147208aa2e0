"""Parse raw strings into typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    nullif,
    replace,
    substr,
    substring,
    trim,
    when,
)

# Plain decimal numbers: an optional sign, ASCII digits and at most one decimal point. Amounts must be below
# 10^15, where a double still represents every integer exactly.
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_AMOUNT = r"^[+-]?(?:0*[0-9]{1,15}(?:\.[0-9]*)?|\.[0-9]+)\z"
_WHOLE_AMOUNT = r"^[+-]?(?:0*[0-9]{1,15}(?:\.0*)?|\.0+)\z"
_ID_DIGITS = r"^[0-9]{1,18}\z"
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    """Cast only strings matching ``pattern``, since a plain cast also accepts ``1e3``, ``NaN``, ``2024-1``, etc."""
    return when(text.rlike(pattern), text.try_cast(data_type))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def parse_amount(text: Column | str) -> Column:
    """Parse an amount as a double: ``' 2.5 '`` becomes 2.5; ``'3,50'``, ``'NaN'`` and ``'$12'`` become null."""
    return _cast_matching(trim(text), _AMOUNT, "double")


def parse_whole_amount(text: Column | str) -> Column:
    """Parse an integer amount: ``'2'`` and ``'2.0'`` become 2; ``'1.5'`` becomes null."""
    return _cast_matching(trim(text), _WHOLE_AMOUNT, "double").cast("bigint")


def parse_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_matching(trim(text), _ISO_DATE, "date")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a valid calendar date in ``yyyyMMdd`` format."""
    return parse_date(
        concat_ws(
            "-", substring(text, 1, 4), substring(text, 5, 2), substr(text, lit(7))
        )
    )


def parse_prefixed_id(text: Column | str, prefix_length: int = 4) -> Column:
    """Parse the numeric id after a fixed-length prefix: ``'TXN_0042'`` becomes 42."""
    return _cast_matching(substr(text, lit(prefix_length + 1)), _ID_DIGITS, "bigint")


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage as a decimal fraction: ``'12.5%'`` becomes 0.1250. Ties round away from zero."""
    percent = _cast_matching(trim(replace(text, lit("%"))), _DECIMAL, "decimal(9,2)")
    return (percent * expr("0.01BD")).cast("decimal(9,4)")
