"""Test license detection and inheritance. All files and copyright holders are fictional."""

import math
import textwrap
from collections import Counter

import pytest

from closebell.llm.license_templates import ALL_RIGHTS_RESERVED, default_templates
from closebell.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.builders import values
from tests.llm.texts import generate_text, table

MIT = "Released under the MIT License."
GPL = "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n" + generate_text(1, 900)


def files(spark, rows):
    return table(spark, "doc_id long, path string, text string", rows)


def test_detects_notices_anywhere_in_text(spark):
    cases = [
        (
            f"{generate_text(2, 200_000)}\nThis essay is licenced under CC BY-NC-SA 4.0.",
            "CC-BY-NC-SA-4.0",
        ),
        (f"Copyright 2020 Some Body. All rights reserved.\n{MIT}", "MIT"),
        ("Copyright 2020 Some Body. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("// SPDX-License-Identifier: LGPL-2.1\nint main() {}", "LGPL-2.1"),
        ("You need a driving license and the permission of the owner.", None),
        ("Licensed under the Frobnicator Shareware License", None),
        *((text, None) for text in (None, "", generate_text(3, 50))),
    ]
    for license_id, text in default_templates(spark).collect():
        comment = textwrap.fill(
            " ".join(text.split()), 110, initial_indent="# ", subsequent_indent="# "
        )
        cases.append(
            (
                f"# Copyright 2020 Some Body\n{comment}\nimport os\n{generate_text(4, 80)}",
                license_id,
            )
        )
    scanned_df = scan_licenses(
        files(spark, [(doc_id, "a.py", text) for doc_id, (text, _) in enumerate(cases)])
    )
    assert values(scanned_df, "doc_id", "license") == [
        (doc_id, case[1]) for doc_id, case in enumerate(cases)
    ]


def test_detects_license_in_line_wrapped_notice(spark):
    notice = "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"
    wrapped_notices = [
        textwrap.fill(notice, width, break_long_words=False)
        for width in (12, 20, 30, 46, 60)
    ]
    texts = [
        *wrapped_notices,
        *(
            f"{generate_text(6, 300)}\n{textwrap.indent(text, '# ')}\n{generate_text(7, 300)}"
            for text in wrapped_notices
        ),
    ]
    scanned_df = scan_licenses(
        files(spark, [(doc_id, "a.txt", text) for doc_id, text in enumerate(texts)])
    )
    assert values(scanned_df, "doc_id", "license") == [
        (doc_id, "CC-BY-NC-4.0") for doc_id in range(len(texts))
    ]


def test_detects_license_from_name_alone(spark):
    cases = [
        ("Released under the GPLv3", "GPL-3.0"),
        (
            f"{generate_text(8, 300)}\nAvailable under CC BY-SA 4.0\n{generate_text(9, 300)}",
            "CC-BY-SA-4.0",
        ),
        ("Available under CC\nBY-SA 4.0", "CC-BY-SA-4.0"),
        ("Offered under Apache 2.0", "Apache-2.0"),
        ("Creative Commons Attribution-ShareAlike 4.0 International", "CC-BY-SA-4.0"),
        *(
            (text, None)
            for text in (
                "import org.apache.spark",
                "The Apache server is down.",
                "the MIT campus",
            )
        ),
    ]
    scanned_df = scan_licenses(
        files(
            spark, [(doc_id, "a.txt", text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    assert values(scanned_df, "doc_id", "license") == [
        (doc_id, case[1]) for doc_id, case in enumerate(cases)
    ]


def test_title_takes_precedence_over_licenses_named_in_body(spark):
    body = f"{generate_text(5, 300)}.\nOne part is\nlicensed under the GNU Lesser General Public License, version 2.1"
    cases = [
        (f"Mozilla Public License Version 2.0 (the Terms)\n=====\n{body}", "MPL-2.0"),
        (f"   Apache License\n   Version 2.0\n\n{body}", "Apache-2.0"),
        (f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{body}", "CC0-1.0"),
        (f"Copyright 2020 Some Body\n{body}", "LGPL-2.1"),
    ]
    scanned_df = scan_licenses(
        files(
            spark, [(doc_id, "LICENSE", text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    assert values(scanned_df, "doc_id", "license") == [
        (doc_id, case[1]) for doc_id, case in enumerate(cases)
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_inherits_license_from_nearest_licensed_ancestor(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    cases = [
        ("app/LICENSE.md", MIT, "MIT", "license_file", "app/LICENSE.md"),
        (
            "app/LICENSE-extra",
            "See above.",
            UNRECOGNIZED,
            "license_file",
            "app/LICENSE-extra",
        ),
        ("/app//src/./deep/a.py", None, "MIT", "inherited", "app/LICENSE.md"),
        ("app/src/license.py", "", "MIT", "inherited", "app/LICENSE.md"),
        ("app/lib/COPYING", GPL, "GPL-2.0", "license_file", "app/lib/COPYING"),
        ("app/lib/x/b.c", "int b;", "GPL-2.0", "inherited", "app/lib/COPYING"),
        ("app/lib/own.c", MIT, "MIT", "header", "app/lib/own.c"),
        ("app/library/c.c", "", "MIT", "inherited", "app/LICENSE.md"),
        (
            "app/odd/licence.txt",
            None,
            UNRECOGNIZED,
            "license_file",
            "app/odd/licence.txt",
        ),
        ("app/odd/d.c", "", UNRECOGNIZED, "inherited", "app/odd/licence.txt"),
        (None, MIT, "MIT", "header", None),
        *(
            (path, "plain", None, None, None)
            for path in ("apple/e.c", "top.c", "", None)
        ),
    ]
    rows = [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    expected = [(doc_id, *case[2:]) for doc_id, case in enumerate(cases)]
    actual = values(
        scan_licenses(files(spark, rows * 2)),
        "doc_id",
        "license",
        "origin",
        "declared_in",
    )
    assert actual == sorted(expected * 2)


def test_cosine_similarity_matches_tf_idf_reference(spark):
    templates = {
        "one": "free to use and to share",
        "two": "free for nobody",
        "same": "free to use and to share",
    }
    notice = "you are free to use it and to share to use"

    def count_terms(text: str) -> Counter:
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text: str) -> dict:
        doc_frequencies = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {
            term: 1 + math.log(len(templates) / count)
            for term, count in doc_frequencies.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected_cosine = sum(
        weight * compute_tf_idf(notice).get(term, 0)
        for term, weight in compute_tf_idf(templates["one"]).items()
    )
    templates_df = table(
        spark,
        "license string, text string",
        [*templates.items(), (None, "x"), ("x", None)],
    )
    scanned_df = scan_licenses(
        files(spark, [(None, "LICENSE", notice), (1, "a/b.c", "")]), templates_df
    )
    assert (
        values(scanned_df, "license", "cosine")
        == [("one", pytest.approx(expected_cosine, abs=1e-6))] * 2
    )


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
