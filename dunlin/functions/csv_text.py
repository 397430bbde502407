"""Parse CSV lines stored in a string column.

`from_csv` requires the same column order for all rows and silently repairs malformed quotes. Each delivery has its
own header, and malformed lines must be reported, so these expressions follow RFC 4180 strictly.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlin.functions.numbers import INTEGER_PATTERN, parse_number
from dunlin.functions.times import parse_full_time

BYTE_ORDER_MARK = chr(0xFEFF)

# Tokens that the source systems use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
RAW_NULL_TOKENS = (*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS))

FIELD_CLASSES = ("missing", "integers", "decimals", "times", "texts")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
VALID_LINE_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_raw_fields` field and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Return the text, or null if it is one of `NULL_TOKENS`."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_field(field: Column, null_tokens: Sequence[str] = RAW_NULL_TOKENS) -> Column:
    """Unquote a `split_raw_fields` field, or return null if its raw text is one of `null_tokens`."""
    return F.when(~field.isin(*null_tokens), unquote(field))


def classify_field(value: Column) -> Column:
    """Return the first of `FIELD_CLASSES` that matches a field's value."""
    return (
        F.when(value.isNull(), "missing")
        .when(value.rlike(INTEGER_PATTERN), "integers")
        .when(parse_number(value).isNotNull(), "decimals")
        .when(parse_full_time(value).isNotNull(), "times")
        .otherwise("texts")
    )


def infer_column_type(without_values: str) -> Column:
    """Infer the type that fits all of a column's values from the count columns named after `FIELD_CLASSES`."""
    integer_count, decimal_count, time_count, text_count = map(F.col, FIELD_CLASSES[1:])
    non_null_count = integer_count + decimal_count + time_count + text_count
    return (
        F.when(non_null_count == 0, without_values)
        .when(integer_count == non_null_count, "bigint")
        .when(integer_count + decimal_count == non_null_count, "double")
        .when(time_count == non_null_count, "timestamp_ntz")
        .otherwise("string")
    )
