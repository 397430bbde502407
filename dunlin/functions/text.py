"""Keyword search and report labels."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlin.codes import ALL_LABEL, NULL_LABEL

WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}]"
SEPARATOR = r"[^\p{L}\p{M}\p{Nd}]"


def has_word(text: Column, word: str) -> Column:
    """Check whether the text contains `word`, ignoring ASCII case, with no adjacent letter, mark or digit.

    The substring search runs first because it rules out most texts at half the cost. The leading separator is
    matched explicitly because Java's lookbehind sees only half of a UTF-16 surrogate pair.
    """
    word_pattern = f"(?i:{re.escape(word)})"
    return text.rlike(word_pattern) & text.rlike(
        f"(?:^|{SEPARATOR}){word_pattern}(?!{WORD_CHARACTER})"
    )


def label_null(name: str) -> Column:
    """Replace nulls in a categorical column with `NULL_LABEL`."""
    return F.coalesce(name, F.lit(NULL_LABEL)).alias(name)


def label_rollup_total(name: str) -> Column:
    """Fill a grouping column with `ALL_LABEL` in rollup or cube total rows. Apply `label_null` before grouping."""
    return F.coalesce(name, F.lit(ALL_LABEL)).alias(name)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only. `upper` would also map letters such as the dotless i to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
