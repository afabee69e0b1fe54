import textwrap

import pytest

from boxmart.llm.license_texts import TEMPLATES
from boxmart.llm.licenses import LicenseScanConfig, scan_licenses
from tests.llm.texts import frame, to_sorted_tuples, prose, with_conflicting_columns

MIT = TEMPLATES[0][1]


def run_license_scan(spark, *texts):
    return sorted(scan_licenses(frame(spark, enumerate(texts))).collect())


def test_detects_every_template_in_prose_regardless_of_formatting(spark):
    def format_as_comment(text):
        return textwrap.fill(
            text.upper(), 40, initial_indent=" * ", subsequent_indent=" * "
        )

    cases = [
        (name, formatter(text))
        for name, text in TEMPLATES
        for formatter in (str, format_as_comment)
    ]
    texts = [
        f"{prose(n, n % 3 * 40)} {text} {prose(n + 500, n % 5 * 20)}"
        for n, (_, text) in enumerate(cases)
    ]
    for row, (name, _) in zip(run_license_scan(spark, *texts), cases, strict=True):
        assert [
            (match.license, match.differences, match.confirmed)
            for match in row.findings
        ] == [(name, [], True)]


@pytest.mark.parametrize("width, indent", [(80, 16), (72, 12), (440, 400)])
def test_detects_every_template_regardless_of_indentation(spark, width, indent):
    wrapper = textwrap.TextWrapper(
        width, initial_indent=" " * indent, subsequent_indent=" " * indent
    )
    texts = [
        f"{prose(n, 300)}\n{wrapper.fill(text)}\n{prose(n + 500, 300)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    for row, (name, _) in zip(run_license_scan(spark, *texts), TEMPLATES, strict=True):
        assert [
            (match.license, match.differences, match.confirmed)
            for match in row.findings
        ] == [(name, [], True)]


def test_single_keyword_at_either_end_matches_full_template_with_insertions(spark):
    # The license text is synthetic.
    for template in (
        f"Permission {prose(1, 50)} | {prose(2, 49)}",
        f"{prose(1, 50)} | {prose(2, 49)} permission",
    ):
        docs = frame(
            spark,
            [
                (
                    1,
                    f"{prose(3, 300)} {template.replace('|', 'added ' * 20)} {prose(4, 300)}",
                )
            ],
        )
        (row,) = scan_licenses(
            docs, LicenseScanConfig(templates=(("Made-Up", template),))
        ).collect()
        assert [match.differences for match in row.findings] == [
            ["+" + " ".join(["added"] * 20)]
        ]


def test_wording_differences_are_reported_and_material_ones_prevent_confirmation(spark):
    # The licenses are altered on purpose.
    harmless, negated, other_version = run_license_scan(
        spark,
        MIT.replace("any person", "anybody"),
        MIT.replace("hereby granted", "hereby not granted"),
        "Offered under the GNU General Public License, version 9.",
    )
    assert (harmless.licenses, harmless.findings[0].differences) == (
        ["MIT"],
        ["-any person", "+anybody"],
    )
    assert (negated.licenses, negated.findings[0].differences) == ([], ["+not"])
    assert other_version.licenses == [] and len(other_version.findings) == 1


def test_unknown_license_is_not_confirmed_as_known_license_with_similar_notice(spark):
    tags = [
        f"// SPDX-License-Identifier: {name}"
        for name in ("EPL-2.0", "MIT-0", "BSD-3-Clause-Clear")
    ]
    rows = run_license_scan(
        spark, "Released under the Artistic License, Version 2.0.", *tags
    )
    assert [(row.licenses, len(row.findings)) for row in rows] == [([], 1)] * 4


def test_detects_all_notices_in_long_text_with_correct_offsets(spark):
    notices = "All rights reserved. Licensed under CC BY-NC 4.0. " * 100
    text = f"😀 {notices}{prose(1, 100_000)} Released under the MIT Licence."
    (row,) = run_license_scan(spark, text)
    assert row.licenses == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    matched_texts = [text[match.start : match.end] for match in row.findings]
    assert matched_texts == ["All rights reserved", "under CC BY-NC 4.0"] * 100 + [
        "under the MIT Licence"
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "A fishing license needs no permission."),
        (None, MIT),
        (4, MIT),
        (4, MIT),
    ]
    actual = (
        scan_licenses(with_conflicting_columns(frame(spark, rows)))
        .select("doc_id", "licenses")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, ["MIT"] if text == MIT else []) for n, text in rows
    )
    assert run_license_scan(spark) == []
