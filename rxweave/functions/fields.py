"""Split text lines into fields and parse them into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from rxweave.functions.names import trim_blanks

# Loosely delimited files separate fields with one or more spaces, one comma or one tab.
LOOSE_SEPARATOR = " +|,|\t"


def csv_options(separator: str) -> dict[str, str]:
    """Return CSV options for a lossless text round trip: doubled quotes and no trimming."""
    return {
        "sep": separator,
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def split_loose_fields(line: Column | str, last_index: int) -> Column:
    """Split a loosely delimited line into fields 0 to `last_index`, plus the unsplit remainder.

    Quotes are treated as literal characters.
    """
    return split(trim_blanks(line), LOOSE_SEPARATOR, last_index + 2)


def split_quoted_fields(line: Column, separator: str) -> Column:
    """Split a line, preserving quotes. Return null unless each field is quote-free or fully quoted.

    Spark's CSV parser would accept malformed quoting, and is many times slower than a plain
    split, which is sufficient for lines without quotes.
    """
    field_pattern = f'("(?:[^"]++|"")*+"|[^"{separator}]*+){separator}'
    terminated_line = concat(line, lit(separator))
    return when(~line.contains('"'), split(line, separator)).when(
        terminated_line.rlike(rf"^(?:{field_pattern})*+\z"),
        regexp_extract_all(terminated_line, lit(field_pattern)),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def get_unquoted_field(fields: str, index: int | str) -> Column:
    """Unquote one field from `split_quoted_fields`; `index` is a position or a column holding one."""
    return unquote(get(fields, index))


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row by blocking predicate pushdown into it."""
    return explode_outer(array(value))


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double; otherwise return null."""
    return _cast_if_matches(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def parse_signed_integer(text: Column) -> Column:
    return _cast_if_matches(text, "-?[0-9]+", "bigint")


def identifier(text: Column) -> Column:
    """Parse an ID of up to 18 digits, which always fits in a 64-bit integer."""
    return _cast_if_matches(text, "[0-9]{1,18}", "bigint")


def small_count(text: Column) -> Column:
    """Parse a count of up to 9 digits, which always fits in a 32-bit integer."""
    return _cast_if_matches(text, "[0-9]{1,9}", "int")


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return expr(f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END")


def valid_dose_or_null(column: str) -> Column:
    """Return the dose if it is finite and positive, otherwise null."""
    return when(col(column) > 0, finite_or_null(column))
