"""Prepare text corpora for language-model training: filtering, deduplication, mixing, formatting and packing.

Each module provides DataFrame transformations; `queries` applies them to a directory of tables. Throughout,
a *word* is a sequence of characters other than ASCII whitespace, and null text is treated as an empty string.
"""

from dunlin.session import register_pickle_by_value

register_pickle_by_value(__name__)
