"""Tests that LSH banding finds every license notice that a brute-force template scan finds."""

from __future__ import annotations

import random
import re
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest

from millgain.llm.license_templates import (
    LICENSE_PASSAGES,
    LicenseTemplate,
    standard_templates,
)
from millgain.llm.licenses import LicenseScanner, collision_probability, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    random_text,
    collect_sorted,
    with_conflicting_columns,
    words,
)


@cache
def shingles_in(text: str, width: int) -> list[tuple[str, ...]]:
    normalized = re.sub(r"\b(?:version|v)\W+(?=\d)", "", text.lower())
    tokens = [
        word.removesuffix(".0")
        for word in re.findall(r"(?:\w|(?<=\d)\.(?=\d))+", normalized)
    ]
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def exhaustive(
    text: str, templates: tuple[LicenseTemplate, ...] = tuple(standard_templates())
) -> list[tuple[str, float]]:
    """Match every template at every word offset, resolving overlaps in favor of the best-ranked match."""
    candidates = []
    for template_index, template in enumerate(templates):
        width, window_factor = (
            (2, 1) if template.text == template.essential else (3, 1.25)
        )
        template_shingles, text_shingles = shingles_in(
            template.text, width
        ), shingles_in(text, width)
        for start in (
            position
            for position, shingle in enumerate(text_shingles)
            if shingle in template_shingles
        ):
            matched = {
                shingle
                for offset, shingle in enumerate(text_shingles[start:])
                if offset < window_factor * len(template_shingles)
            } & set(template_shingles)
            if len(matched) >= 0.8 * len(
                set(template_shingles)
            ) - 1e-9 and matched >= set(shingles_in(template.essential, width)):
                span = range(
                    start,
                    max(text_shingles.index(shingle, start) for shingle in matched)
                    + width,
                )
                rank = (
                    len(set(template_shingles) - matched) - len(matched),
                    len(span),
                    template_index,
                    start,
                )
                candidates.append(
                    (
                        rank,
                        span,
                        (template.license, len(matched) / len(set(template_shingles))),
                    )
                )
    matches_by_span = {}
    for _, span, match in sorted(candidates):
        if not any(set(span) & set(other) for other in matches_by_span):
            matches_by_span[span] = match
    return [matches_by_span[span] for span in sorted(matches_by_span, key=min)]


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner()


def detect_licenses(scanner: LicenseScanner, text: str) -> list[str]:
    return [match["license"] for match in scanner.scan(pa.array([text]))[0].as_py()]


def test_finds_every_template_and_span_at_any_offset(scanner):
    rng = random.Random(1)
    cases = [
        (template, f"😀 {random_text(rng, n_prefix_words)}\n")
        for template in standard_templates()
        for n_prefix_words in range(5)
    ]
    texts = [
        f"{prefix}{template.text.upper()}. {random_text(rng, 3)}"
        for template, prefix in cases
    ]
    for (template, prefix), matches in zip(
        cases, scanner.scan(pa.array(texts)).to_pylist(), strict=True
    ):
        span = {
            "start": len(prefix),
            "end": len(prefix) + len(template.text.rstrip(".:")),
        }
        assert matches == [{"license": template.license, "containment": 1.0, **span}]


def test_matches_brute_force_on_corrupted_notices(scanner):
    # Corrupt the notices deliberately, some of them enough that they no longer match.
    rng, texts = random.Random(2), []
    for template in standard_templates() + list(LICENSE_PASSAGES) * 5:
        corrupted_words = [
            word if rng.random() > 0.06 else "blot" for word in template.text.split()
        ]
        texts.append(
            " ".join(words(rng, rng.randint(0, 40)) + corrupted_words + words(rng, 9))
        )
    results = scanner.scan(pa.array(texts)).to_pylist()
    assert [
        [(match["license"], match["containment"]) for match in matches]
        for matches in results
    ] == [*map(exhaustive, texts)]
    assert (
        sum(not matches for matches in results) > 20
        and sum(matches[0]["containment"] < 1 for matches in results if matches) > 20
    )


def test_containment_is_exact_and_local():
    tokens = [f"w{i}" for i in range(12)]
    custom_scanner = LicenseScanner([LicenseTemplate("own", " ".join(tokens))])
    assert (
        custom_scanner.scan(pa.array([" ".join(tokens[:10])]))[0][0][
            "containment"
        ].as_py()
        == 0.8
    )
    assert detect_licenses(custom_scanner, " ".join(tokens[:9])) == []
    assert (
        detect_licenses(
            custom_scanner, " ".join(tokens[:7] + ["far"] * 30 + tokens[5:])
        )
        == []
    )


def test_lsh_bands_meet_target_collision_probability(scanner):
    assert all(
        collision_probability(table.least_similarity, table.n_bands) >= 0.9999
        for table in scanner.tables
    )


def test_distinguishes_similar_licenses(scanner):
    text = "Licensed under CC BY-NC 4.0. Logo: CC-BY 4.0. GNU General Public License version 2. All rights reserved."
    assert detect_licenses(scanner, text) == [
        "CC-BY-NC-4.0",
        "CC-BY-4.0",
        "GPL-2.0",
        "All-Rights-Reserved",
    ]
    assert (
        detect_licenses(
            scanner,
            "She studied at MIT, has a public driving license, and all seats were reserved.",
        )
        == []
    )
    assert detect_licenses(
        LicenseScanner(
            [LicenseTemplate("one", "a b c"), LicenseTemplate("two", "a b c")]
        ),
        "a b c",
    ) == ["one"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Creative Commons Attribution-NonCommercial-ShareAlike 2.5",
            ["CC-BY-NC-SA-2.5"],
        ),
        ("Creative Commons Attribution-Share Alike 2.1 Japan", ["CC-BY-SA"]),
        ("GNU Lesser General Public License version 2", ["LGPL-2.0"]),
        ("GNU Lesser General Public Licence v2.1. 3 files differ.", ["LGPL-2.1"]),
        ("GNU Free Documentation License\n  Version 1.2, November 2002", ["GFDL-1.2"]),
        ("GNU General Public License, version 4", ["GPL"]),
        ("MIT License", ["MIT"]),
        ("Licensed under GPLv3, or the GNU GPL v. 2", ["GPL-3.0", "GPL-2.0"]),
        (LICENSE_PASSAGES[2].text.replace("2.0", "1.1"), ["Apache-1.1"]),
        (
            "// SPDX-License-Identifier: MIT OR Apache-2.0\nand more",
            ["MIT", "Apache-2.0"],
        ),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        (
            "spdx-license-identifier: (gpl-2.0-only WITH Linux-syscall-note) AND Vim.",
            ["GPL-2.0", "Vim"],
        ),
        ("SPDX-License-Identifier:\nApache 2 serves it, mit 0 Grad, cc by mail", []),
    ],
)
def test_parses_exact_license_names_and_versions(scanner, text, expected):
    assert detect_licenses(scanner, text) == expected


# Full-text license files shipped with Debian, mapped to their license identifiers.
EXPECTED_LICENSE_BY_FILE = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_full_license_text_matches_only_its_own_version(spark):
    paths = {
        identifier: Path("/usr/share/common-licenses", name)
        for name, identifier in EXPECTED_LICENSE_BY_FILE.items()
    }
    rows = [
        (0, path.read_text(), identifier)
        for identifier, path in paths.items()
        if path.exists()
    ]
    if not rows:
        pytest.skip("this system keeps no license texts")
    for expected, detected in collect_sorted(
        scan_licenses(documents(spark, rows, ", own string")), "own", "licenses"
    ):
        assert [
            name for name in detected if name.split("-")[0] == expected.split("-")[0]
        ] == [expected]


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    notice = "Released under the MIT License."
    licensed_rows = [
        (None, f"{random_text(random.Random(3), 150_000)} {notice}"),
        (20, notice * 2_000),
        (20, notice * 2_000),
    ]
    result = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows]),
            "matches",
            "licenses",
        )
    )
    expected = (
        [(doc_id, [], 0) for doc_id in range(len(EDGE_CASE_TEXTS))]
        + [(None, ["MIT"], 1)]
        + [(20, ["MIT"], 2_000)] * 2
    )
    assert collect_sorted(
        result.selectExpr("doc_id", "licenses", "size(matches)")
    ) == sort_null_safe(expected)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
