"""Tests for patience alignment against a brute-force reference, and for license detection on synthetic documents."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, random_text, read_table_rows
from tillscore.llm.license_templates import LicenseTemplate, standard_templates
from tillscore.llm.licenses import patience_alignment, scan_licenses
from tillscore.llm.queries import document_licenses

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}
MIT_TEXT = standard_templates()[0].text


@given(st.permutations("abcdefg"))
def test_unique_words_align_as_longest_common_subsequence(text):
    lcs_length = max(
        size
        for size in range(8)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_alignment(text, "abcdefg")) == lcs_length


@given(st.text("abcd", max_size=25), st.text("abcd", max_size=25))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))
    assert len(patience_alignment(text, text)) == len(text)


def test_aligns_words_unique_only_within_a_gap():
    assert patience_alignment("-a-X-a-", "+a+X+a+") == [(1, 1), (3, 3), (5, 5)]


def test_detects_notices_in_sample_data(spark, data_dir):
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    actual = {
        row.doc_id: {match.license for match in row.matches}
        for row in document_licenses(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: {NOTICES[notice] for notice in NOTICES if notice in text}
        for doc_id, text in texts.items()
    }


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    rows = [
        (n, f"{random_text(n, 30)}\n{template.text.upper()}\n{random_text(-n, 30)}")
        for n, template in enumerate(templates)
    ]
    actual = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "license", "coverage", "size(matches)"
    )
    assert_same_rows(
        actual, [(n, template.license, 1.0, 1) for n, template in enumerate(templates)]
    )


def test_edited_repeated_and_scattered_texts(spark):
    reworded = MIT_TEXT.replace("any person", "whichever \U0001f381 good soul").replace(
        "\n", "\n * "
    )
    texts = [
        f"{random_text(0, 200_000)} {reworded}",
        f"{MIT_TEXT} {MIT_TEXT} All rights reserved.",
        f" {random_text(1, 5)} ".join(MIT_TEXT.split()),
        " ".join(reversed(MIT_TEXT.split())),
        "Released under the BSD License, mit Dank.",
    ]
    edited_row, repeated_row, *unmatched_rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert edited_row.license == "MIT" and 0.95 < edited_row.coverage < 1
    assert (
        texts[0][edited_row.matches[0].start : edited_row.matches[0].end]
        == reworded[:-1]
    )
    assert [(match.license[:3], match.coverage) for match in repeated_row.matches] == [
        ("MIT", 1),
        ("MIT", 1),
        ("Lic", 1),
    ]
    assert [row.license for row in unmatched_rows] == [None] * 3


def test_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "one two"), (3, "ONE, two"), (3, "ONE, two")]
    tied_templates = [
        LicenseTemplate("first", "one two", "one"),
        LicenseTemplate("second", "one two", "two"),
    ]
    expected = [
        (1, None, 0.0),
        (2, None, 0.0),
        (None, "first", 1.0),
        (3, "first", 1.0),
        (3, "first", 1.0),
    ]
    assert_same_rows(
        scan_licenses(make_documents_df(spark, rows), tied_templates).drop("matches"),
        expected,
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="marks"):
        scan_licenses(
            make_documents_df(spark, rows), [LicenseTemplate("x", "one two", "three")]
        )


def test_detects_license_despite_spelling_changes(spark):
    # These misspellings are synthetic.
    edits = [
        ("MIT", "sublicense", "sub license"),
        ("MIT", "sublicense", "sub-license"),
        ("MIT", "sublicense", "sublicence"),
        ("ISC", "fee", "charge"),
        ("BSD-2-Clause", "Redistributions", "Redistribution"),
        ("BSD-3-Clause", "Redistributions", "Redistribution"),
        ("Unlicense", "unencumbered", "unincumbered"),
        ("MPL-2.0", "Mozilla", "Mozila"),
        ("LGPL-2.1", "GNU ", ""),
    ]
    texts = {
        template.license: template.text for template in reversed(standard_templates())
    }
    rows = [
        (n, texts[name].replace(old, new)) for n, (name, old, new) in enumerate(edits)
    ]
    actual = scan_licenses(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "license", "coverage > 0.9 AND coverage < 1"
    )
    assert_same_rows(actual, [(n, name, True) for n, (name, _, _) in enumerate(edits)])


@pytest.mark.parametrize("min_coverage", [0.3, 0.7, 0.8, 1.0])
def test_coverage_threshold_applies_regardless_of_which_words_are_missing(
    spark, min_coverage
):
    words = random_text(0, 10).split()
    subsequences = [
        subseq for size in range(11) for subseq in combinations(words, size)
    ]
    docs = make_documents_df(
        spark, [(n, " ".join(subseq)) for n, subseq in enumerate(subsequences)]
    )
    actual = scan_licenses(
        docs, [LicenseTemplate("x", " ".join(words), "")], min_coverage
    ).select("doc_id", "coverage")
    coverages = [len(subseq) / 10 for subseq in subsequences]
    assert_same_rows(
        actual,
        [
            (n, coverage if coverage >= min_coverage else 0.0)
            for n, coverage in enumerate(coverages)
        ],
    )


def test_allows_insertions_anywhere_within_twice_the_template_length(spark):
    words = random_text(0, 20).split()
    rows = [
        (
            n,
            " ".join(
                [
                    random_text(1, 30),
                    *words[:n],
                    random_text(2, 20),
                    *words[n:],
                    random_text(3, 30),
                ]
            ),
        )
        for n in range(20)
    ]
    actual = scan_licenses(
        make_documents_df(spark, rows), [LicenseTemplate("x", " ".join(words), "")]
    )
    assert_same_rows(actual.selectExpr("license", "size(matches)"), [("x", 1)] * 20)


def test_unknown_license_version_does_not_match(spark):
    texts = [
        "Licensed under the Apache License, Version 1.0.",
        "under the GNU General Public License, version 1",
    ]
    assert [
        row.license
        for row in scan_licenses(make_documents_df(spark, enumerate(texts))).collect()
    ] == [None, None]


def test_full_license_matches_entirely_and_is_distinguished_from_excerpt(spark):
    grant = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""
    full_text = f"""{grant}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
    OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""
    header = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0"""
    cases = [
        (full_text, "ISC", "text"),
        (grant, "ISC", "excerpt"),
        (header, "MPL-2.0", "header"),
    ]
    rows = [
        (n, f"{text}. {random_text(n, 30)}") for n, (text, _, _) in enumerate(cases)
    ]
    actual = (
        scan_licenses(make_documents_df(spark, rows))
        .selectExpr("inline(matches)")
        .drop("aligned_words")
    )
    assert_same_rows(
        actual, [(name, 1.0, 0, len(text), form) for text, name, form in cases]
    )


def test_every_excerpt_is_substring_of_full_template():
    templates = standard_templates()
    full_templates = [
        template for template in templates if template.form in ("text", "header")
    ]
    excerpts = {
        template.license: template.text
        for template in templates
        if template.form == "excerpt"
    }
    assert {template.license for template in full_templates} == {
        *excerpts,
        "CC0-1.0",
    } and len(excerpts) == 12
    for name, text in excerpts.items():
        assert any(
            template.license == name and template.text.partition(text)[2]
            for template in full_templates
        )


def test_detects_long_licenses_without_appendix_header(spark):
    texts = {
        template.license: template.text
        for template in standard_templates()
        if template.form == "text"
    }
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"]
    terms = [
        texts[name].partition("END OF TERMS")[0].replace("sublicense", "sub-license")
        for name in names
    ]
    actual = (
        scan_licenses(make_documents_df(spark, enumerate(terms)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(match.license, match.form) for match in row.matches] for row in actual
    ] == [[(n, "text")] for n in names]
    assert all(
        row.matches[0].end - row.matches[0].start > 0.98 * len(terms[row.doc_id])
        for row in actual
    )


def test_truncated_license_does_not_suppress_adjacent_matches(spark):
    texts = {
        template.license: template.text
        for template in standard_templates()
        if template.form == "text"
    }
    parts = [
        texts["Apache-2.0"].partition("END OF TERMS")[0],
        texts["MIT"],
        texts["BSD-3-Clause"],
        texts["ISC"],
    ]
    (row,) = scan_licenses(make_documents_df(spark, [(1, "\n".join(parts))])).collect()
    assert [match.license for match in row.matches] == [
        "Apache-2.0",
        "BSD-3-Clause",
        "MIT",
        "ISC",
    ]
