"""Synthetic documents and pure-Python reference implementations of the operators."""

import random
import re
from fractions import Fraction
from itertools import combinations

from dunlin.llm.tables import BROADCAST_ROWS_SETTING
from dunlin.session import create_small_dataframe
from tests.support import LARGE_DATA_CONF

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "kept",
    "size",
    "key",
    "score",
    "signature",
    "at",
    "copies",
    "start",
    "licenses",
    "stratum",
    "a.b",
)

# These settings disable broadcasts and treat a key with only a few rows as a hot key.
NO_BROADCAST_CONF = LARGE_DATA_CONF | {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.shuffle.partitions": "3",
}

SYLLABLES = (
    "an",
    "ber",
    "co",
    "dun",
    "el",
    "fi",
    "gar",
    "ho",
    "is",
    "ju",
    "ka",
    "lé",
    "mo",
    "nü",
    "or",
    "pa",
    "ri",
)


def generate_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed, num_words):
    """Generate sentences and lines of synthetic words."""
    rng = random.Random(f"prose {seed}")
    parts = []
    is_sentence_start = True
    for word in generate_words(seed, num_words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def generate_low_quality_text(seed, num_words):
    words = generate_words(seed, num_words)
    variants = (
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:3] * (num_words // 3)),
    )
    return variants[seed % len(variants)]


def replace_words(words, *positions, mark="changed"):
    return [
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    rows_with_defaults = [(*row, "en", "web")[:4] for row in rows]
    rows_with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_small_dataframe(
        spark, rows_with_lengths, DOCUMENT_COLUMNS
    ).repartition(partitions)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\x0c\r", "en", "a"),
    (4, "word", None, "a"),
    (5, generate_prose(5, 90_000), "en", "b"),
    (6, "x" * 20_000, "en", None),
    (7, generate_prose(7, 120), "en", "b"),
    (7, generate_prose(7, 120), "en", "b"),
    (8, "first version", "en", "a"),
    (8, "second version", "en", "a"),
    (-(2**63), generate_prose(7, 120), "en", "a"),
    (2**63 - 1, "Ünï cöde \U0001f600 \x00 <|endoftext|> İ ß ΟΔΟΣ é", "el", "é"),
    (None, generate_prose(9, 120), "en", "a"),
]

# The edge-case texts after dropping null ids and deduplicating by doc_id.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return [word.encode().lower() for word in split_words(text)]


def shingle_set(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_classes(texts, width=5):
    """Map each document to the smallest id in its duplicate cluster by comparing all pairs."""
    shingles_by_id = {
        doc_id: shingle_set(text, width) for doc_id, text in texts.items()
    }
    return find_connected_components(
        shingles_by_id,
        (
            pair
            for pair in combinations(shingles_by_id, 2)
            if jaccard(*map(shingles_by_id.get, pair)) >= Fraction(4, 5)
        ),
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, column, key="doc_id"):
    rows = collect_rows(df)
    values_by_id = {row[key]: row[column] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
