"""License detection tests. The notices quote standard license text with fictional copyright holders."""

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_input_columns_preserved,
    collect_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from vanebook.llm.license_rules import RULES, SENTENCE_PATTERNS
from vanebook.llm.licenses import scan_licenses

BSD_CLAUSES = [
    "Copyright (c) 2001 Someone. All rights reserved.\n\n * Redistribution and use in source and binary\n * forms, "
    "with or without modification, are permitted provided that the following conditions are met:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.",
    " * 3. All advertising materials mentioning features of this software must display a note.",
    " * 4. The name of Someone may not be used to endorse or promote products derived from this software.",
]
GNU_NOTICE_TEMPLATE = (
    "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by\n"
    "the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
CASES = {
    "Released under the MIT License.": ["MIT"],
    "menu | home\nLICENCED### under%%% the Apache Licence,\nVersion 2.0.": [
        "Apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    GNU_NOTICE_TEMPLATE.format("", "2"): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    GNU_NOTICE_TEMPLATE.format("Affero ", "3"): ["AGPL-3.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Library ", "2"): ["LGPL-2.0-or-later"],
    "Released under the GPL.": ["GPL"],
    "Distributed under the GNU Lesser General Public License.": ["LGPL"],
    "Licensed under the GNU Affero GPL.": ["AGPL"],
    "Licensed under the GPLv3.": ["GPL-3.0-only"],
    "Text is available under the GNU Free Documentation License.": ["GFDL"],
    "The data is made available under the Open Database License.": ["ODbL-1.0"],
    "These are made available under the terms of the Eclipse Public License v1.0 which is enclosed.": [
        "EPL-1.0"
    ],
    "# SPDX-License-Identifier: EPL-2.0 OR ISC OR Zlib": ["EPL-2.0", "ISC", "Zlib"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Licensed under the Artistic License 2.0 or the MPL 1.1.": [
        "Artistic-2.0",
        "MPL-1.1",
    ],
    "License: Unlicense": ["Unlicense"],
    "The photo is licensed under CC BY-SA 2.0.": ["CC-BY-SA-2.0"],
    "Licensed under CC BY 4.0 or Apache 2.0.": ["Apache-2.0", "CC-BY-4.0"],
    "Licensed under CC BY or GPL 3.0.": ["CC-BY", "GPL-3.0-only"],
    "Released under the GNU General Public License (GPL) version 2 or later, see the GPL.": [
        "GPL-2.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Shared under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main;": ["Apache-2.0", "MIT"],
    "Name: thing\nLicense: MIT\nSize: 3": ["MIT"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "\n".join(BSD_CLAUSES): ["BSD-4-Clause"],
    "\n".join([*BSD_CLAUSES[:3], BSD_CLAUSES[4]]): ["BSD-3-Clause"],
    "\n".join(BSD_CLAUSES[:3]): ["BSD-2-Clause"],
    "\n".join([BSD_CLAUSES[0], BSD_CLAUSES[2], BSD_CLAUSES[1]]): ["Unknown"],
    "Distributed under the Frobnicate Community License.": ["Unknown"],
    "All rights reserved.": ["All-Rights-Reserved"],
    "This is not licensed under the Apache License, Version 2.0.": [],
    "The MIT License is shorter than the GPL v3, she said.": [],
    f"{generate_text(1, 80_000)}.\nReleased under the MIT License.": ["MIT"],
}


def test_detects_licenses_from_ordered_sentences(spark):
    rows = scan_licenses(create_documents_df(spark, list(enumerate(CASES)))).collect()
    assert {row.text[-300:]: row.licenses for row in rows} == {
        text[-300:]: expected for text, expected in CASES.items()
    }


def test_reports_most_restrictive_license_and_matched_sentences(spark):
    text = "Licensed under CC BY-NC 4.0. Some prose. The code is released under the MIT License. All rights reserved."
    row = scan_licenses(create_documents_df(spark, [(1, text)])).first()
    assert (row.license, row.license_category) == ("CC-BY-NC-4.0", "non_commercial")
    assert row.license_sentences == [
        "cc_by_nc_notice",
        "cc_version_4",
        "mit_notice",
        "all_rights_reserved",
    ]


def test_texts_without_notice_have_no_license(spark):
    scanned_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)).selectExpr(
            "*", "1 AS license"
        )
    )
    assert_input_columns_preserved(scanned_df)
    licenses_df = scanned_df.selectExpr("license", "license_category", "size(licenses)")
    assert collect_multiset(licenses_df) == {(None, "none", 0): len(EDGE_CASE_ROWS)}


def test_rules_reference_only_known_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences.split()} <= {
        *SENTENCE_PATTERNS,
        "unknown_grant",
    }
