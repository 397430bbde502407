from collections import Counter

from dunlin.llm.licenses import NAMED_LICENSES, scan_licenses
from dunlin.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_prose,
    collect_rows,
)
from tests.support import get_physical_plan

# These synthetic notices are built from standard license wording; the copyright holders are fictional.
BSD_PREAMBLE = """/*
 * Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
BSD_NO_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without specific prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in the Software without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or any later version."""

CASES = [
    (
        BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_NO_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (MIT.partition("#\n")[0], [], "unknown"),
    (GNU.format("", 3), ["GPL-3.0"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1"], "copyleft"),
    (GNU.format("Affero ", 3), ["AGPL-3.0"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "LICENCED  UNDER THE APACHE LICENCE,\r\nVERSION 2.0",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: GPL-2.0-only",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "// SPDX-License-Identifier: (MIT OR Apache-2.0)",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: GPL-2.0-or-later AND BSD-3-Clause",
        ["BSD-3-Clause", "GPL-2.0"],
        "copyleft",
    ),
    (
        "Dual-licensed under either the MIT License or, at your option, the GPL v3.",
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    (
        "Released under ISC, Apache 2.0 and CC BY-NC 4.0.",
        ["Apache-2.0", "CC-BY-NC-4.0", "ISC"],
        "restricted",
    ),
    (
        "Licensed under the ISC License by people who studied at MIT.",
        ["ISC"],
        "permissive",
    ),
    ("This file is not licensed under the MIT License or the GPL.", [], "none"),
    ("This file is covered by the GNU GPL v3.", ["GPL-3.0"], "copyleft"),
    ("Use is subject to CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("This code is governed\nby the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("This file is not covered by the GPL.", [], "none"),
    ("The subject is covered by the next lecture.", [], "none"),
    (
        BSD_PREAMBLE
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_NO_ENDORSEMENT_CLAUSE.replace("permission", "leave"),
        ["BSD-3-Clause"],
        "permissive",
    ),
    ("All rights reserved.", ["All-Rights-Reserved"], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "none"),
    ("Licensed under the Example Community Terms.", [], "unknown"),
    ("They studied at MIT, right under the commons.", [], "none"),
    (
        f"{generate_prose(1, 40_000)}\nReleased under the MIT License.\n{generate_prose(2, 50)}",
        ["MIT"],
        "permissive",
    ),
]


def test_detects_license_notices(spark):
    docs = create_documents_df(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)]
    )
    rows = sorted(collect_rows(scan_licenses(docs)), key=lambda row: row["doc_id"])
    assert [(row["licenses"], row["category"]) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[1]["sentence_ids"] == [
        "copyright",
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
    ]


def test_keyword_prefilter_does_not_drop_licenses(spark, monkeypatch):
    grant_phrases = (
        "Released under",
        "Governed by",
        "Covered by",
        "Subject to",
        "SPDX-License-Identifier:",
    )
    texts = [text for text, *_ in CASES] + [
        f"{phrase} {name}." for phrase in grant_phrases for name in NAMED_LICENSES
    ]
    docs = create_documents_df(spark, enumerate(texts))
    licenses_with_prefilter = collect_by_id(scan_licenses(docs), "licenses")
    monkeypatch.setattr("dunlin.llm.licenses.KEYWORDS", ("",))
    assert licenses_with_prefilter == collect_by_id(scan_licenses(docs), "licenses")


def test_scan_plan_has_no_python_udf_or_shuffle(spark, medium_dir):
    licenses_df = document_licenses(spark, medium_dir)
    assert not any(
        node in get_physical_plan(licenses_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    detected_licenses = {
        name for row in collect_rows(licenses_df) for name in row["licenses"]
    }
    assert detected_licenses == {
        "MIT",
        "Apache-2.0",
        "GPL-3.0",
        "CC-BY-NC-4.0",
        "All-Rights-Reserved",
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = Counter(
        (row["doc_id"], row["category"], *row["licenses"])
        for row in collect_rows(scan_licenses(odd_docs))
    )
    assert actual == Counter((doc_id, "none") for doc_id, *_ in EDGE_CASE_ROWS)
    assert collect_rows(scan_licenses(no_docs)) == []
