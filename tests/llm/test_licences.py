"""Tests for licence detection based on matched sentences and their order."""

from __future__ import annotations

from marginbook.llm import queries
from marginbook.llm.licence_rules import CATALOGUE, CATEGORIES
from marginbook.llm.licences import scan_licences
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    read_sample_documents,
)
from tests.support import assert_rows_equal

# Synthetic notices based on the wording of public licences.
BSD_GRANT = """ * Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = """ * 3. Neither the name of Example Ltd. nor those of its contributors may be used
 *    to endorse or promote products derived from this software.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a
# copy of this software. The above copyright notice and this permission notice
# shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS".
"""
GPL_HEADER = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or any later version."""

CASES = {
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME: ["BSD-3-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ["All-Rights-Reserved"],
    MIT: ["MIT"],
    GPL_HEADER: ["GPL-2.0"],
    GPL_HEADER.replace("General", "Lesser General").replace("2 of", "2.1 of"): [
        "LGPL-2.1"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
    "Licenced under the GPLv3.": ["GPL-3.0"],
    "Available under Creative Commons Attribution-NonCommercial-ShareAlike 4.0": [
        "CC-BY-NC-SA-4.0"
    ],
    "Licensed under CC BY 4.0": ["CC-BY-4.0"],
    "License: BSD-3-Clause": ["BSD-3-Clause"],
    "A harbour at dusk. CC BY-SA 3.0": ["CC-BY-SA-3.0"],
    "This file is not licensed under the MIT License.": [],
    "She studied at MIT and holds a driving licence.": [],
    f"{random_text(1, 30_000)}\nReleased under the MIT License.\n{random_text(2, 50)}": [
        "MIT"
    ],
}


def test_detects_licence_in_each_notice(spark):
    result_df = scan_licences(make_documents_df(spark, enumerate(CASES))).select(
        "doc_id", "licenses"
    )
    assert_rows_equal(result_df, list(enumerate(CASES.values())))


def test_detects_standalone_short_names(spark):
    cases = {
        licence: [licence]
        for licence in CATALOGUE.categories
        if licence != "Public-Domain"
    }
    cases |= {
        "MIT": [],
        "ISC": [],
        "GPLv3": ["GPL-3.0"],
        "## The GNU LGPL, version 2.1\n\nRead on": ["LGPL-2.1"],
        "A harbour at dusk. (3-clause BSD)": ["BSD-3-Clause"],
        "_Simplified BSD_": ["BSD-2-Clause"],
        "Mit uns. Reply to the Apache pilot. Submit the disc.": [],
    }
    result_df = scan_licences(make_documents_df(spark, enumerate(cases)))
    expected = [(doc_id, licences, 0) for doc_id, licences in enumerate(cases.values())]
    assert_rows_equal(result_df.select("doc_id", "licenses", "n_unknown"), expected)


def test_reports_most_restrictive_licence_and_unknown_sentences(spark):
    text = (
        f"{MIT}\nAsk us about other licences. Pictures are licensed under CC BY-NC 4.0."
    )
    sentences = [
        "mit_grant",
        "mit_notice",
        "no_warranty",
        "unknown",
        "under_CC-BY-NC-4.0",
    ]
    expected = (1, ["MIT", "CC-BY-NC-4.0"], "CC-BY-NC-4.0", "restricted", sentences, 1)
    assert_rows_equal(scan_licences(make_documents_df(spark, [(1, text)])), [expected])


def test_rules_use_known_sentences_and_categories():
    for rule in CATALOGUE.rules:
        assert (
            set(rule.sentences.replace("?", "").split()) <= CATALOGUE.sentences.keys()
        )
        assert CATALOGUE.categories[rule.licence] in CATEGORIES


def test_edge_case_rows_and_empty_input_yield_no_licences(odd_docs, no_docs):
    assert_rows_equal(
        scan_licences(odd_docs),
        [(i, [], None, None, [], 0) for i, _ in edge_case_rows()],
    )
    assert scan_licences(no_docs).isEmpty()


def test_detects_notices_in_sample_corpus(spark, corpus_folder):
    notices = {
        "GNU General Public License, version 3.": "GPL-3.0",
        "under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "under the MIT License.": "MIT",
        "Apache License, Version 2.0.": "Apache-2.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = [
        (doc_id, [licence for notice, licence in notices.items() if notice in text])
        for doc_id, text in read_sample_documents(corpus_folder)
    ]
    assert sum(bool(licences) for _, licences in expected) > 10
    result_df = queries.stated_licences(spark, corpus_folder)
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
