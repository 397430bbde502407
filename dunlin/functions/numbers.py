"""Column expressions for flags, rates and numeric data cleaning."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# An action counts as a success when its target probability exceeds this threshold.
SUCCESS_THRESHOLD = 0.5


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def flag_in(value: Column, accepted_values: Sequence) -> Column:
    """Return 1 if the value is in `accepted_values`, otherwise 0."""
    return flag(value.isin(*accepted_values))


def flag_equals(value: Column, expected: object) -> Column:
    """Return 1 if the value equals `expected`, otherwise 0."""
    return flag(value == expected)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse text as a finite decimal number, returning null if it is invalid.

    A plain cast is too permissive: it parses `12d` as 12 and accepts `NaN` and hexadecimal numbers.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def coerce_number(text: Column, default: float = 0.0) -> Column:
    """Parse text as a finite decimal number, returning `default` if it is invalid or null."""
    return F.coalesce(parse_number(text), F.lit(default))


def threshold_label(target: Column, threshold: float = SUCCESS_THRESHOLD) -> Column:
    """Return 1 if the target is strictly above the threshold, otherwise 0 (including for null and NaN)."""
    return flag((target > threshold) & ~F.isnan(target))


def is_probability(number: Column) -> Column:
    """Check whether the number is in [0, 1]. Return false for NaN and null."""
    return F.coalesce(number.between(0.0, 1.0), F.lit(False))


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount) to compress a long-tailed distribution, or null if amount <= -1."""
    return F.log1p(amount)


def safe_rate(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def clip(number: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp to [low, high]. Return null for null and NaN, which `least` and `greatest` alone would map to a bound."""
    return F.when(
        ~F.isnan(number) & number.isNotNull(),
        F.least(F.greatest(number, F.lit(low)), F.lit(high)),
    )


def row_total(columns: Sequence[Column | str]) -> Column:
    """Sum the columns row-wise, treating null as 0."""
    return reduce(add, map(zero_if_null, columns))


def count_positive(columns: Sequence[Column]) -> Column:
    """Count the columns that are greater than 0 in each row."""
    return reduce(add, (flag(column > 0) for column in columns)).cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic 64-bit hash of the seed and key columns, so retried tasks produce the same value."""
    return F.xxhash64(F.xxhash64(F.lit(seed), *key_cols))


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Map `seeded_hash` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, *key_cols), 11) / float(1 << 53)
