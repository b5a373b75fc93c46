"""Test licence detection on a synthetic file tree."""

import math
from collections import Counter
from itertools import pairwise
from textwrap import wrap

import pytest

from basketbook.llm.licence_templates import TEMPLATES
from basketbook.llm.licences import scan_licences
from tests.llm.support import LARGE_SCALE_SETTINGS, generate_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows, settings

FILE_SCHEMA = "doc_id long, path string, text string"
NOTICES = dict(reversed(TEMPLATES))


def test_files_use_own_notice_or_inherit_from_nearest_licence_file(spark):
    header = "\n".join(
        f"# {line}" for line in wrap(" ".join(NOTICES["GPL-2.0"].split()), 60)
    )
    cases = [
        (
            "app/LICENSE",
            f"Copyright (c) 2020 Some Firm\n\n{NOTICES['MIT']}",
            "MIT",
            "app/LICENSE",
        ),
        ("app/a/b/main.py", "print()", "MIT", "app/LICENSE"),
        ("app/a/b/main.py", "print()", "MIT", "app/LICENSE"),
        ("app/a/LICENSE.md", "see elsewhere", "MIT", "app/LICENSE"),
        ("app/a/gpl.py", f"{header}\nprint()", "GPL-2.0", "app/a/gpl.py"),
        ("app/v/COPYING", NOTICES["BSD-3-Clause"], "BSD-3-Clause", "app/v/COPYING"),
        ("app/v/x/é.c", None, "BSD-3-Clause", "app/v/COPYING"),
        ("app/vv/y.c", "", "MIT", "app/LICENSE"),
        ("tie/LICENSE-MIT", NOTICES["MIT"], "MIT", "tie/LICENSE-MIT"),
        ("tie/LICENSE-ISC", NOTICES["ISC"], "ISC", "tie/LICENSE-ISC"),
        ("tie/z", "a driving licence is needed", "ISC", "tie/LICENSE-ISC"),
        (
            "apple/license.py",
            "// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "apple/license.py",
        ),
        ("apple/other.py", "print()", None, None),
        (
            "book",
            f"{generate_text(0, 100_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "book",
        ),
        (None, "Licenced under the APACHE LICENSE, version 2.0", "Apache-2.0", None),
        (None, None, None, None),
    ]
    files_df = spark.createDataFrame(
        [(None, path, text) for path, text, *_ in cases], FILE_SCHEMA
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = scan_licences(with_extra_columns(files_df, "row", "licence", "notice"))
        actual = collect_rows(actual.select("path", "licence", "licence_path", "basis"))
    assert_same_rows(
        actual,
        [
            (
                path,
                licence,
                licence_path,
                licence and ("own" if licence_path == path else "inherited"),
            )
            for path, _, licence, licence_path in cases
        ],
    )


def test_detects_common_licence_notice_variants(spark):
    cc_template = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    copyright_notice = "Copyright (c) 2020 Some Firm\nAll rights reserved.\n\n"
    # Simulate a long licence text that mentions another licence further down.
    gpl_text = f"""GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n{generate_text(1, 3_000)}
        13. Use with the GNU Affero General Public License."""
    cases = [
        ("a", cc_template.format("Attribution"), "CC-BY-4.0"),
        ("b", cc_template.format("Attribution-NonCommercial"), "CC-BY-NC-4.0"),
        (
            "c",
            cc_template.format("Attribution-NonCommercial-NoDerivatives"),
            "CC-BY-NC-ND-4.0",
        ),
        ("d", "Text is available under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("e", "Released under the GPL v3.", "GPL-3.0"),
        (
            "f",
            f"{generate_text(2, 200)}. Licensed under the Apache License, Version 2.0.",
            "Apache-2.0",
        ),
        ("g", "He lost his driving licence. Licensed under the Acme License.", None),
        ("h", copyright_notice, "LicenseRef-Proprietary"),
        (
            "i/LICENSE",
            copyright_notice + NOTICES["BSD-3-Clause"].replace("holder", "firm"),
            "BSD-3-Clause",
        ),
        ("j/COPYING", gpl_text, "GPL-3.0"),
        (
            "k/COPYING",
            "GNU Free Documentation License\n Version 1.3, 3 November 2008",
            "GFDL-1.3",
        ),
        (
            "l/COPYING",
            "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991",
            "LGPL-2.0",
        ),
        (
            "m",
            "// Distributed under the Boost Software License, Version 1.0.",
            "BSL-1.0",
        ),
        ("n", "Licensed under the Mozilla Public License Version 1.1", "MPL-1.1"),
    ]
    files_df = spark.createDataFrame(
        [(None, path, text) for path, text, _ in cases], FILE_SCHEMA
    )
    actual = collect_rows(scan_licences(files_df).select("path", "licence"))
    assert_same_rows(actual, [(path, licence) for path, _, licence in cases])


def test_cosine_matches_tfidf_reference_and_root_licence_is_inherited(spark):
    templates = [(name, generate_text(name, 40)) for name in "ABC"]
    text = templates[1][1][:200] + " " + generate_text("more", 10)

    def count_terms(content):
        return Counter([*content.split(), *pairwise(content.split())])

    def compute_tfidf(content):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, count in count_terms(content).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tfidf(text).get(t, 0)
        for t, weight in compute_tfidf(templates[1][1]).items()
    )
    files_df = spark.createDataFrame(
        [(1, "LICENSE", text), (2, "a/b", "")], FILE_SCHEMA
    )
    licences_df = scan_licences(files_df, templates).select("licence", "cosine")
    assert collect_rows(licences_df) == [("B", pytest.approx(cosine))] * 2


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(spark.createDataFrame([], FILE_SCHEMA)).isEmpty()
