"""Test license detection and inheritance. All files and copyright holders are fictional."""

import math
import textwrap

import pytest

from tallyline.llm.license_templates import PROPRIETARY, LICENSE_TEXTS
from tallyline.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def files(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id bigint, path string, text string", rows)
    )


def make_license_header(text):
    comment = textwrap.indent(textwrap.fill(text, 60), " * ")
    return f"/* Copyright 2019 Ana Okoro. All rights reserved.\n *\n{comment}\n */\nint main() {{}}"


def test_identifies_license_notices_at_any_position(spark):
    cases = [
        *((make_license_header(text), name) for name, text in LICENSE_TEXTS.items()),
        (f"{generate_text(1, 50_000)}\nReleased under the MIT Licence.", "MIT"),
        (
            f"{generate_text(2)} Licensed under CC BY-NC-SA 4.0. {generate_text(3)}",
            "CC-BY-NC-SA-4.0",
        ),
        ("# SPDX-License-Identifier: LGPL-2.1\nimport os", "LGPL-2.1"),
        (
            "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2.",
            "GPL-2.0",
        ),
        ("Licensed under the Okoro Family License.", None),
        ("Her driving license lay under the table at MIT.", None),
        (generate_text(4), None),
    ]
    rows = [(doc_id, f"{doc_id}/a.c", text) for doc_id, (text, _) in enumerate(cases)]
    result = scan_licenses(files(spark, rows)).select("doc_id", "license")
    assert_rows(result, [(doc_id, name) for doc_id, (_, name) in enumerate(cases)])


def test_similarity_equals_tf_idf_cosine(spark):
    rows = [(1, "a", "free license now"), (2, "b", "free lunch"), (3, "c", "nothing")]
    result = scan_licenses(
        files(spark, rows), templates=[("F", "free license")], min_similarity=0.1
    )
    idf_unseen, idf_one_doc, idf_two_docs = (
        1 + math.log(4 / (1 + doc_freq)) for doc_freq in range(3)
    )
    template_norm_sq = idf_two_docs**2 + 2 * idf_one_doc**2
    cosine = math.sqrt(template_norm_sq / (template_norm_sq + 2 * idf_unseen**2))
    assert collect_by_id(result)[1]["similarity"] == pytest.approx(cosine, abs=1e-6)


def test_files_inherit_from_nearest_folder_with_license_file(spark, at_any_scale):
    cases = {
        "app/LICENSE": (LICENSE_TEXTS["MIT"], "MIT", "license_file", None),
        "/app//./src/deep/a.py": ("pass", "MIT", "inherited", "app"),
        "app/src/license.py": ("pass", "MIT", "inherited", "app"),
        "app/src/own.c": (
            make_license_header(LICENSE_TEXTS["GPL-3.0"]),
            "GPL-3.0",
            "notice",
            None,
        ),
        "app/lib/COPYING.txt": (LICENSE_TEXTS["ISC"], "ISC", "license_file", None),
        "app/lib/LICENSE-APACHE": (
            LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "license_file",
            None,
        ),
        "app/lib/b.py": (None, "Apache-2.0 AND ISC", "inherited", "app/lib"),
        "app/closed/Licence.md": (
            "Ask our lawyers.",
            UNRECOGNISED,
            "license_file",
            None,
        ),
        "app/closed/c.py": ("pass", UNRECOGNISED, "inherited", "app/closed"),
        "apple/d.py": ("pass", None, None, None),
        **{
            f"app/many/{index}.py": ("pass", "MIT", "inherited", "app")
            for index in range(40)
        },
    }
    result = scan_licenses(
        files(spark, [(0, path, case[0]) for path, case in cases.items()])
    )
    assert_rows(
        result.select("path", "license", "origin", "licensed_by"),
        [(path, *case[1:]) for path, case in cases.items()],
    )


def test_edge_case_rows_inherit_root_license(spark):
    rows = [(doc_id, "a/b", text) for doc_id, text in EDGE_CASE_ROWS]
    rows += [(1, "LICENSE", "All rights reserved."), (2, None, "text"), (3, "", "text")]
    result = scan_licenses(files(spark, rows)).select("doc_id", "license")
    assert_rows(
        result, [(doc_id, None if doc_id == 2 else PROPRIETARY) for doc_id, *_ in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
