"""Licences of a small made-up file tree."""

import pytest

from gridwork.llm.licenses import scan_licenses

MIT, APACHE = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."


def test_own_licence_then_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", f"text\n{MIT}"), (2, "a/b/c/x.txt", "no word of it"), (3, "a/b/LICENSE.md", APACHE), (4, "a/b/y.txt", ""),
        (5, "a/z.txt", None), (6, "ab/z.txt", "text"), (7, "a/b/c/d.txt", f"# {MIT.upper()}\r\nmore"), (8, None, APACHE), (9, None, "none"),
        (10, "top.txt", "a driver's license is needed to drive a car on roads"), (11, "a/b/c/x.txt", "again"), (11, "a/b/c/x.txt", "again"),
    ]
    files = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, path string, text string, license int")
    got = sorted((r.doc_id, r.license, r.found_in) for r in scan_licenses(files).collect())
    assert got == [
        (1, "MIT", "a/LICENSE"), (2, "Apache-2.0", "a/b"), (3, "Apache-2.0", "a/b/LICENSE.md"), (4, "Apache-2.0", "a/b"), (5, "MIT", "a"),
        (6, None, None), (7, "MIT", "a/b/c/d.txt"), (8, "Apache-2.0", ""), (9, None, None), (10, None, None), (11, "Apache-2.0", "a/b"),
        (11, "Apache-2.0", "a/b")]


def test_a_licence_file_at_the_top_covers_all(spark):
    files = spark.createDataFrame([(1, "COPYING", MIT), (2, "x/y/z.txt", "")], "doc_id long, path string, text string")
    assert {r.doc_id: r.license for r in scan_licenses(files).collect()} == {1: "MIT", 2: "MIT"}
    assert scan_licenses(files.limit(0)).count() == 0


@pytest.fixture(scope="module")
def recognised(spark):
    texts = {
        "All rights reserved.": "Proprietary", "Copyright (c) 2020 Acme Inc. All rights reserved.": "Proprietary",
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "                                 Apache License\n                           Version 2.0, January 2004": "Apache-2.0",
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007": "GPL-3.0",
        "MIT License\n\nCopyright (c) 2020 Acme\n\nPermission is hereby granted, free of charge": "MIT",
        "Copyright (c) 2020, Acme. All rights reserved.\n\nRedistribution and use in source and binary forms, with or without": "BSD-3-Clause",
        "This program is distributed under the GNU Affero General Public License version 3.": "AGPL-3.0",
        "The committee will license taxis from next year on.": None, "Her poetic licence was much admired in the papers.": None,
        "Drivers must carry a valid license and proof of insurance.": None, "The song entered the public domain after seventy years.": None,
        "short " * 50_000 + "license": None,
    }
    files = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "doc_id long, path string, text string")
    found = {r.doc_id: r.license for r in scan_licenses(files).collect()}
    return [(t, found[i], want) for i, (t, want) in enumerate(texts.items())]


def test_notices_titles_and_tags_are_recognised_and_ordinary_sentences_are_not(recognised):
    assert [(t[:60], got) for t, got, want in recognised if got != want] == []
