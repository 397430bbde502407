"""Rule-based licence detection using only Spark's built-in functions, with no shuffle.

Each text is split into sentences, and those containing a legal keyword are normalised. A sentence that grants several
licences is expanded into one sentence per licence, and every sentence is mapped to the id of the pattern it matches.
Rules then match sequences of ids in priority order and consume their matches, so the three-clause BSD text is never
also reported as the two-clause licence.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.tables import select_id_and_text

UNKNOWN = "unknown"
DENIAL = "denial"

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)

# Only sentences containing a keyword are scanned. Keywords have no whitespace, as it could be a line break in the text.
# Every grant wording, and every other sentence that a rule depends on, must contain a keyword.
KEYWORDS = (
    "licen",
    "right",
    "redistribut",
    "permission",
    "warrant",
    "domain",
    "commons",
    "under",
    "governed",
    "covered",
    "subject",
    "endorse",
)

SENTENCE_END_PATTERN = "|".join(
    [
        r"[.!?](?<!\b(?i:v|ver|inc|ltd|co|corp|e\.g|i\.e)\.)[\"')\]]*\s",
        r"\n[ \t\r*#/;>%-]*\n",
        r"\n(?=[ \t*#/;>%-]*(?:SPDX|Copyright|Licensed|Released)\b)",
        r"\s(?=All\s+[Rr]ights)",
    ]
)


@dataclass(frozen=True)
class LicenseRule:
    """A rule that reports `license` when `sentences` appear consecutively, ignoring non-legal sentences in between."""

    license: str
    category: str
    sentences: tuple[str, ...]


# All patterns below match normalised sentences: lower-case letters and digits, with anything else collapsed to a space.
GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|shared|modify it|this file to you) "
    r"(?:\w+ ){0,3}?under|(?:governed|covered) by|subject to|spdx license identifier) "
    r"(?:the terms (?:and conditions )?of )?(?:either (?:of )?|both )?(?:the |an? )?"
)
VERSION_PATTERN = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | ?v ?| )"
GPL_PATTERN = r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"
LGPL_PATTERN = r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
CC_BY_PATTERN = r"(?:cc|creative commons) (?:by|attribution)"
NC = " (?:nc|non ?commercial)"
ND = r" (?:nd|no ?deriv\w+(?: works)?)"
SA = " (?:sa|share ?alike)"

# Maps each Creative Commons licence to (conditions pattern, category).
CREATIVE_COMMONS = {
    "CC-BY-NC-ND": (NC + ND, "restricted"),
    "CC-BY-NC-SA": (NC + SA, "restricted"),
    "CC-BY-NC": (NC, "restricted"),
    "CC-BY-ND": (ND, "restricted"),
    "CC-BY-SA": (SA, "copyleft"),
    "CC-BY": ("", "permissive"),
}

# Licences that a single sentence can grant by name, with more specific names first.
NAMED_LICENSES = {
    "AGPL-3.0": (
        rf"(?:gnu )?(?:affero general public license|agpl){VERSION_PATTERN}3",
        "copyleft",
    ),
    "LGPL-3.0": (f"{LGPL_PATTERN}{VERSION_PATTERN}3", "copyleft"),
    "LGPL-2.1": (f"{LGPL_PATTERN}{VERSION_PATTERN}2 1", "copyleft"),
    "LGPL": (LGPL_PATTERN, "copyleft"),
    "GPL-3.0": (f"{GPL_PATTERN}{VERSION_PATTERN}3", "copyleft"),
    "GPL-2.0": (f"{GPL_PATTERN}{VERSION_PATTERN}2", "copyleft"),
    "GPL": (GPL_PATTERN, "copyleft"),
    "GFDL": ("(?:gnu free documentation license|gfdl)", "copyleft"),
    "MPL-2.0": (f"(?:mozilla public license|mpl){VERSION_PATTERN}2", "copyleft"),
    "EPL-2.0": (f"(?:eclipse public license|epl){VERSION_PATTERN}2", "copyleft"),
    "Apache-2.0": (f"apache(?: software)?{VERSION_PATTERN}2", "permissive"),
    "BSD-3-Clause": (
        "(?:bsd 3 clause|(?:3 clause|three clause|new|modified) bsd)",
        "permissive",
    ),
    "BSD-2-Clause": (
        "(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd)",
        "permissive",
    ),
    "MIT": ("(?:mit|expat)", "permissive"),
    "ISC": ("isc", "permissive"),
    "Unlicense": ("unlicense", "public_domain"),
    "CC0-1.0": ("(?:cc0|creative commons (?:zero|cc0))", "public_domain"),
} | {
    name + suffix: (CC_BY_PATTERN + conditions + version, category)
    for name, (conditions, category) in CREATIVE_COMMONS.items()
    for suffix, version in (
        ("-4.0", f"{VERSION_PATTERN}4"),
        ("-3.0", f"{VERSION_PATTERN}3"),
        ("", ""),
    )
}

# Matches a licence name that follows a grant, or follows the previous name with only list filler words in between.
LIST_FILLER_PATTERN = r"(?:\d|only|later|licenses?|international|or|and|the|an?|under|terms of|at your option)"
LICENSE_NAME_PATTERN = "|".join(pattern for pattern, _ in NAMED_LICENSES.values())
LISTED_LICENSE_PATTERN = rf"(?:\b{GRANT_PATTERN}|\G(?!^)(?: {LIST_FILLER_PATTERN}){{0,8}} )({LICENSE_NAME_PATTERN})\b"

# Patterns keyed by sentence id; the first match is used. Most are taken from the licences' standard wording.
SENTENCE_PATTERNS = {
    DENIAL: rf"\b(?:not|never|no longer|cannot|\w+n t) (?:be |been )?{GRANT_PATTERN}",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice (?:.{0,40} )?shall be included in all copies",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "unlicense-dedication": "this is free and unencumbered software released into the public domain",
    **{
        f"grant-{name}": rf"\b{GRANT_PATTERN}{pattern}\b"
        for name, (pattern, _) in NAMED_LICENSES.items()
    },
    "public-domain": "(?:released|placed|dedicated|(?:work|file|software|text) is) (?:in|into|to) the public domain",
    "rights-reserved": "all rights reserved",
    "no-warranty": "provided (?:.{0,60} )?as is|without any warranty|on an as is basis",
    "see-license": "(?:obtain|received) a copy of the|see the (?:.{0,40} )?license",
    "copyright": r"^copyright (?:c )?\d{4}",
}

BSD_SENTENCE_IDS = ("bsd-permission", "bsd-source", "bsd-binary")
GRANTING_RULES = (
    LicenseRule("BSD-3-Clause", "permissive", (*BSD_SENTENCE_IDS, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", BSD_SENTENCE_IDS),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-notice")),
    LicenseRule("ISC", "permissive", ("isc-permission",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense-dedication",)),
    *(
        LicenseRule(name, category, (f"grant-{name}",))
        for name, (_, category) in NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", ("public-domain",)),
)

# "All rights reserved" is treated as boilerplate when it appears between a copyright line and a grant.
RULES = (
    *(
        LicenseRule(
            rule.license,
            rule.category,
            ("copyright", "rights-reserved", *rule.sentences),
        )
        for rule in GRANTING_RULES
    ),
    *GRANTING_RULES,
    LicenseRule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect the licences stated anywhere in the texts of `docs` (doc_id, text).

    Returns doc_id, `sentence_ids` in text order, the sorted `licenses` (SPDX names where a version is stated), and
    `category`: the most restrictive of `LICENSE_CATEGORIES` among them, "unknown" if the text mentions a licence that
    no rule matches, and "none" otherwise. Negated grants are ignored. A sentence that lists several licences, such as
    "MIT OR GPL-3.0", matches all of them, so the category is conservative when they are alternatives.

    Returns one row per input row, including duplicates and null ids. A null or empty text has no licence. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs).withColumn("lowered", F.lower("text"))
    sentences = F.when(
        _has_legal_keyword(F.col("lowered")), F.split("text", SENTENCE_END_PATTERN)
    ).otherwise(F.array().cast("array<string>"))
    normalised = F.transform(
        F.filter(
            F.transform(sentences, lambda sentence: F.lower(sentence)),
            _has_legal_keyword,
        ),
        _normalise_sentence,
    )
    statements = F.flatten(F.transform(normalised, _split_license_grants))
    sentence_ids = F.array_compact(
        F.transform(
            statements, lambda sentence: _identify_sentence(sentence, sentence_patterns)
        )
    )
    scanned = texts.select("doc_id", sentence_ids.alias("sentence_ids"))

    matched = scanned.withColumn("matched", _match_rules(F.col("sentence_ids"), rules))
    strictest_category = F.get(
        F.lit(list(LICENSE_CATEGORIES)), F.array_max("matched.strictness")
    )
    mentions_license = (
        F.size(F.array_except("sentence_ids", F.lit(["copyright", DENIAL]))) > 0
    )
    return matched.select(
        "doc_id",
        "sentence_ids",
        F.array_sort(F.array_distinct("matched.license")).alias("licenses"),
        F.coalesce(
            strictest_category, F.when(mentions_license, UNKNOWN).otherwise("none")
        ).alias("category"),
    )


def _has_legal_keyword(lowered: Column) -> Column:
    return reduce(or_, (lowered.contains(keyword) for keyword in KEYWORDS))


def _normalise_sentence(lowered: Column) -> Column:
    return F.replace(
        F.trim(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _split_license_grants(sentence: Column) -> Column:
    """Expand a multi-licence grant into one sentence per licence. Other sentences are kept unchanged."""
    names = F.regexp_extract_all(sentence, F.lit(LISTED_LICENSE_PATTERN), 1)
    grants = F.transform(names, lambda name: F.concat(F.lit("licensed under "), name))
    return F.when(
        (F.size(names) > 1) & ~sentence.rlike(SENTENCE_PATTERNS[DENIAL]), grants
    ).otherwise(F.array(sentence))


def _identify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the id of the first matching pattern, else `UNKNOWN` if the sentence mentions licensing, else null."""
    matches = (
        F.when(sentence.rlike(pattern), sentence_id)
        for sentence_id, pattern in sentence_patterns.items()
    )
    return F.coalesce(*matches, F.when(sentence.rlike("licens|redistribut"), UNKNOWN))


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules as an array of structs. Ids consumed by one rule are unavailable to later rules."""
    rule_structs = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(LICENSE_CATEGORIES.index(rule.category)).alias("strictness"),
                F.lit(
                    "".join(f"<{sentence_id}>" for sentence_id in rule.sentences)
                ).alias("sequence"),
            )
            for rule in rules
        )
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = F.replace(state["rest"], rule["sequence"], F.lit("|"))
        next_state = F.struct(
            remaining.alias("rest"),
            F.concat(state["matched"], F.array(rule)).alias("matched"),
        )
        return F.when(state["rest"].contains(rule["sequence"]), next_state).otherwise(
            state
        )

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    no_matches = F.slice(rule_structs, 1, 0)
    final_state = F.aggregate(
        rule_structs,
        F.struct(sequence.alias("rest"), no_matches.alias("matched")),
        apply_rule,
    )
    return F.when(F.size(sentence_ids) > 0, final_state["matched"]).otherwise(
        no_matches
    )
