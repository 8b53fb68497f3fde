"""Licence scans of texts that are made up for the tests, altered licences included."""

import random

import pytest

from moderato.llm.license_templates import TEMPLATES, LicenseTemplate
from moderato.llm.licenses import _LicenseScanner, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)
BSD_GRANT = next(
    template.text for template in TEMPLATES if template.name == "endorse or promote"
)
ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by Example Works. 4. Neither"""

# (text, expected license IDs in order of appearance)
CASES = [
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    ("# LICENCED under the\n# mit licence", ["MIT"]),
    ("Distributed under the MIT License", ["MIT"]),
    ("Distributed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Content is available under CC BY-SA 4.0 unless otherwise noted.",
        ["CC-BY-SA-4.0"],
    ),
    (
        "All rights reserved. Licensed under CC BY-NC 4.0.",
        ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0"],
    ),
    ("Released under the ISC License. " * 150, ["ISC"] * 150),
    (
        "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright",
        ["LGPL-3.0-only"],
    ),
    (
        "Mozilla Public License Version 2.0\n======\n\n1. Definitions\n------",
        ["MPL-2.0"],
    ),
    (BSD_GRANT.replace("3. Neither", ADVERTISING_CLAUSE), ["BSD-4-Clause"]),
    ("We discussed the GNU General Public License, version 3, over lunch.", []),
    ("This is not licensed under the MIT License.", []),
    ("Licensed under the GNU General Public License, version 4.", []),
    ("Licensed under CC BY-NC 3.0.", []),
    (
        "Some rights reserved. My fishing license is under the seat, near the MIT campus.",
        [],
    ),
    (MIT_GRANT.replace("is hereby granted", "is hereby not granted"), []),
    (MIT_GRANT[len(MIT_GRANT) // 2 :], []),
    *((text, []) for text in EDGE_CASE_TEXTS),
]


def test_detects_each_template_with_correct_span_and_license_id(spark):
    rng = random.Random(1)
    texts = [
        f"😀 {generate_prose(rng, 40)}\n{template.text}\n{generate_prose(rng, 40)}"
        for template in TEMPLATES
    ]
    texts[0] = f"{generate_prose(rng, 50_000)} {texts[0]}"
    for n, row in collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts))
    ).items():
        [finding] = row["findings"]
        assert row["licenses"] == [finding["license_id"]] == [TEMPLATES[n].license_id]
        assert texts[n][finding["start"] : finding["end"]] == TEMPLATES[n].text.rstrip(
            "."
        )
        assert finding["saving"] > 0.7 and not finding["differences"]


def test_rejects_wording_that_changes_the_meaning(spark):
    results = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, [text for text, _ in CASES]))
    )
    for n, (text, expected) in enumerate(CASES):
        assert [
            finding["license_id"] for finding in results[n]["findings"]
        ] == expected, text


def test_reports_minor_wording_differences(spark):
    altered = (
        MIT_GRANT.replace("any person", "any natural person")
        .replace("merge, ", "")
        .replace("files", "notes")
    )
    [finding] = collect_by_doc_id(scan_licenses(make_documents_df(spark, [altered])))[
        0
    ]["findings"]
    assert (finding["license_id"], finding["differences"]) == (
        "MIT",
        ["-> natural", "files -> notes", "merge ->"],
    )


def test_spark_scan_matches_local_scanner_for_single_word_substitutions(spark):
    template_words = [template.text.split() for template in TEMPLATES]
    texts = [
        " ".join([*words[:n], "offered", *words[n + 1 :]])
        for words in template_words
        for n in range(len(words))
    ]
    scanner = _LicenseScanner(TEMPLATES, 0.4, 0.2)
    results = collect_by_doc_id(scan_licenses(make_documents_df(spark, texts)))
    for n, text in enumerate(texts):
        assert results[n]["licenses"] == sorted(
            {finding.license_id for finding in scanner.scan(text)}
        ), text


def test_detects_custom_templates_by_text_alone(spark):
    templates = [
        LicenseTemplate(
            "House",
            "Staff may share these pages within the house and nowhere else.",
            "within the house",
        )
    ]
    docs = make_documents_df(
        spark, ["Note: staff may share these pages within the house and nowhere else!"]
    )
    assert collect_by_doc_id(scan_licenses(docs, templates))[0]["licenses"] == ["House"]
