"""Tests for license matching and inheritance on synthetic repositories."""

from __future__ import annotations

import math

import pytest

from gridloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from gridloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
APACHE_HEADER = """/*
 * Copyright 2020 Made-up Inc. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
int main() { return 0; }
"""


def license_file(name):
    return f"Copyright (c) 2020 Made-up Inc.\n\n{TEMPLATES[name][-1]}"


def test_distinguishes_each_template_from_similar_licenses(table):
    notices = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    notices += [(name, f"# SPDX-License-Identifier: {name}") for name in TEMPLATES]
    rows = [
        (n, "r", f"{n}.py", f"f()\n\n{text}\n\ng()")
        for n, (_, text) in enumerate(notices)
    ]
    result = sorted(scan_licenses(table(rows, FILES_SCHEMA)).collect())
    assert [row.license for row in result] == [name for name, _ in notices]


def test_file_inherits_nearest_license_unless_it_declares_its_own(table, either_plan):
    cases = {
        "LICENSE": (license_file("MIT"), "license_file", "MIT", "LICENSE"),
        "a/b/c/deep.py": ("code", "inherited", "MIT", "LICENSE"),
        "lib/COPYING.txt": (
            license_file("GPL-3.0"),
            "license_file",
            "GPL-3.0",
            "lib/COPYING.txt",
        ),
        "lib/LICENSE": (license_file("ISC"), "license_file", "ISC", "lib/LICENSE"),
        "./lib//x/y.c": (None, "inherited", "GPL-3.0", "lib/COPYING.txt"),
        "lib/own.c": (APACHE_HEADER, "header", "Apache-2.0", "lib/own.c"),
        "library/license.py": ("check the license key", "inherited", "MIT", "LICENSE"),
        "odd/LICENCE": ("Ask first.", "license_file", UNRECOGNISED, "odd/LICENCE"),
        "odd/file": ("", "inherited", UNRECOGNISED, "odd/LICENCE"),
        "late.txt": (
            "Prose.\n" * 30_000 + "All rights reserved.",
            "header",
            ALL_RIGHTS_RESERVED,
            "late.txt",
        ),
    }
    rows = [(0, "one", path, text) for path, (text, *_) in cases.items()]
    result = scan_licenses(
        table([*rows, (0, "other", "lib/z.c", "code")], FILES_SCHEMA)
    )
    expected = [(path, *fields) for path, (_, *fields) in cases.items()]
    expected.append(("lib/z.c", None, None, None))
    assert_rows(result.select("path", "origin", "license", "license_path"), expected)


def test_similarity_is_the_cosine_of_tf_idf_vectors(table):
    files = table([(0, "r", "f", "Rights, rights x")], FILES_SCHEMA)
    (row,) = scan_licenses(files, {"A": ["rights kept"]}, min_similarity=0.1).collect()
    # There are two templates, counting the SPDX tag. Of the file's terms, only "rights" is in one.
    known_idf = math.log(3 / 2) + 1
    unseen_idf = math.log(3) + 1
    cosine = (
        2 * known_idf / math.sqrt(3) / math.sqrt(4 * known_idf**2 + 3 * unseen_idf**2)
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_returns_one_result_per_edge_case_row(table):
    rows = [(n, "r", "same/path", text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    rows += [(None, "r", "LICENSE", license_file("MIT"))] * 2
    null_key_rows = [(1, None, "f", "x"), (1, "r", None, "x"), (None, None, None, None)]
    result = scan_licenses(
        with_conflicting_columns(table(rows + null_key_rows, FILES_SCHEMA))
    )
    expected = [(*row[:3], "MIT") for row in rows] + [
        (*row[:3], None) for row in null_key_rows
    ]
    assert_rows(result.select("doc_id", "repo", "path", "license"), expected)
    assert scan_licenses(table([], FILES_SCHEMA)).collect() == []
