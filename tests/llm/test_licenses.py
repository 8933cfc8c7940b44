"""Tests for license detection, including banded alignment against a full dynamic programming (DP) table."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mealgrid.llm import licenses
from mealgrid.llm.license_templates import (
    MIT_GRANT,
    MIT_TERMS,
    LicenseTemplate,
    build_standard_templates,
)
from mealgrid.llm.licenses import (
    GAP,
    MATCH,
    MISMATCH,
    TemplateIndex,
    align_in_band,
    scan_licenses,
    winnow,
)
from mealgrid.llm.queries import license_findings
from tests.checks import collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, prose, with_extra_columns

INDEX = TemplateIndex.build(build_standard_templates(), 0.7)
WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=20)


def matches(text):
    return INDEX.matches(pa.array([text])).to_pylist()[0]


@given(WORDS)
def test_winnow_selects_minimum_of_every_window(hashes):
    positions = winnow(np.array(hashes), 4)
    for start in range(max(1, len(hashes) - 3)):
        assert min(hashes[start : start + 4]) in [
            hashes[pos] for pos in positions if start <= pos < start + 4
        ]


@given(WORDS, WORDS)
def test_score_within_band_matches_full_dp_table(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal = scores[i, j] + (MATCH if template[i] == words[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    alignments = align_in_band(
        np.array(template),
        np.array(words),
        np.array([0]),
        np.array([[0, len(words)]]),
        20,
    )
    assert alignments[0, 0] == scores.max()


def test_every_template_matches_its_own_license():
    for license, text in build_standard_templates():
        actual = matches(f"{prose(1, 30)}\n{text}\n{prose(2, 30)}")
        assert [(match["license"], match["coverage"]) for match in actual] == [
            (license, 1.0)
        ]


def test_reports_coverage_and_span_for_edited_and_reflowed_text():
    body = replace_random_words(MIT_GRANT + MIT_TERMS, 3, 12).replace(
        "conditions:", "conditions: and five more words here"
    )
    prefix = f"日本語 😀 {prose(1, 40)}\n"
    body = body.replace(", ", ",\n * ").rstrip(".")
    (match,) = matches(f"{prefix}{body}. {prose(2, 40)}")
    assert match["license"] == "MIT" and 0.9 < match["coverage"] < 0.95
    assert (match["start"], match["end"]) == (len(prefix), len(prefix + body))


@pytest.mark.parametrize(
    "text", ["under the BSD License", "all rights are reserved", MIT_GRANT[:150]]
)
def test_near_misses_are_not_reported(text):
    assert matches(text) == []


@pytest.mark.parametrize(
    ("notice", "license"),
    [
        ("under the terms of the MIT License", "MIT"),
        ("under GPLv3", "GPL-3.0"),
        ("under the GNU GPLv2", "GPL-2.0"),
        ("under an ISC license", "ISC"),
        ("under the permissive open-source\n * MIT License", "MIT"),
        (
            "under the terms and conditions of the Apache License, Version 2.0",
            "Apache-2.0",
        ),
        (
            "under the terms of the GNU Lesser General Public License, version 3",
            "LGPL-3.0",
        ),
        ("under the terms of CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ],
)
def test_detects_notice_with_varied_lead_in(notice, license):
    # These notices are synthetic test data.
    prefix = "日本語 is distributed "
    expected = {
        "license": license,
        "coverage": 1.0,
        "start": len(prefix),
        "end": len(prefix + notice),
    }
    assert (
        matches(f"{prefix}{notice}. {prose(2, 30)}")
        == matches(prefix + notice)
        == [expected]
    )


def test_notice_requires_exact_license_name_in_same_clause_and_document():
    # These near misses are synthetic test data.
    texts = [
        "under the terms of the GNU General Public License, version 4",
        "under the Lesser GPLv3",
        "under a license other than the MIT License",
        "under the hood, GPLv3 is long",
        "under the terms of the",
        "MIT License",
        "under MIT",
        "License under",
    ]
    assert INDEX.matches(pa.array(texts)).to_pylist() == [[]] * len(texts)


@pytest.mark.parametrize(
    ("text", "stated"),
    [
        ("// SPDX-License-Identifier: MIT OR GPL-3.0", ["MIT", "GPL-3.0"]),
        (
            "SPDX-License-Identifier: (GPL-2.0-or-later AND BSD-3-Clause)\nCopyright MIT",
            ["GPL-2.0", "BSD-3-Clause"],
        ),
        ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
        ("SPDX-License-Identifier: MIT-CMU", []),
        ("SPDX-License-Identifier: Unlicense", ["Unlicense"]),
        (
            'License: MIT, "license": "ISC", license = "Apache-2.0"',
            ["MIT", "ISC", "Apache-2.0"],
        ),
        ("They lost their license. MIT took them anyway.", []),
        ("under the MIT License or the Apache License 2.0", ["MIT", "Apache-2.0"]),
        ("under the old MIT License, and so under the MIT License", ["MIT", "MIT"]),
        ("This is not licensed under the MIT License", []),
        ("It may not be\n * distributed under GPLv3", []),
        ("It is not only under the MIT License", ["MIT"]),
        ("whether or not\nLicensed under the MIT License", ["MIT"]),
        (
            "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright",
            ["LGPL-3.0"],
        ),
    ],
)
def test_handles_tags_lists_titles_and_negations(text, stated):
    # These license statements are synthetic test data.
    assert [match["license"] for match in matches(text)] == stated


def align_unbanded(template, text):
    """Return the best alignment's score, coverage and span using full DP. ``text`` must have no punctuation."""
    template_words = []
    required = set()
    wildcards = {}
    in_required_span = False
    for token in re.findall(r"<\.\.\.>|<\|>|\{\{|\}\}|\w+", template.lower()):
        if token in ("{{", "}}"):
            in_required_span = token == "{{"
        elif token[0] == "<":
            wildcards[len(template_words) - 1] = token
        else:
            required |= (
                {len(template_words)} if in_required_span or wildcards else set()
            )
            template_words.append(token)

    def extend(cell, score_delta, num_matched=0):
        return cell[0] + score_delta, cell[1] + num_matched, cell[2]

    unreachable, best = (-(10**9), 0, 0), (0, 0, 0, 0)
    skip_scores = dict.fromkeys(licenses.LINKING_WORDS.split(), 0) | dict.fromkeys(
        licenses.MODIFIER_WORDS.split(), unreachable[0]
    )
    prev_cells = [unreachable] * (len(text.split()) + 1)
    text_words = text.split()
    for row, template_word in enumerate(
        template_words if "<|>" not in template else []
    ):
        cells = [unreachable]
        can_start = row <= min(required, default=row)
        can_end = row >= max(required, default=0)
        mismatch, gap = (
            (unreachable[0], unreachable[0]) if row in required else (MISMATCH, GAP)
        )
        for col, word in enumerate(text_words):
            predecessor = (
                (0, 0, col)
                if can_start and prev_cells[col][0] <= 0
                else prev_cells[col]
            )
            diagonal = (
                extend(predecessor, MATCH, 1)
                if word == template_word
                else extend(predecessor, mismatch)
            )
            skip_score = (
                skip_scores.get(word, GAP)
                if row in wildcards
                else unreachable[0] if {row, row + 1} <= required else GAP
            )
            cells.append(
                max(
                    diagonal,
                    extend(prev_cells[col + 1], gap),
                    extend(cells[-1], skip_score),
                )
            )
            best = (*cells[-1], col) if can_end and cells[-1] > best[:3] else best
        prev_cells = cells
    score, num_matched, first_index, last_index = best
    start = len(" ".join([*text_words[:first_index], ""]))
    return (
        score,
        num_matched / len(template_words),
        start,
        len(" ".join(text_words[: last_index + 1])),
    )


@pytest.mark.parametrize("seed", range(40))
def test_best_match_agrees_with_brute_force_alignment(seed):
    rng = random.Random(seed)
    templates = build_standard_templates()
    source_template = rng.choice(
        [
            text
            for _, text in templates
            if ("<...>" in text if seed % 2 else "<" not in text)
        ]
    )
    words = re.findall(
        r"\w+",
        source_template.lower().replace(
            "<...>", rng.choice(["", "the terms of the", "a fine", "no"])
        ),
    )
    edited_text = replace_random_words(
        " ".join(words),
        seed,
        rng.randint(0, len(words) * 2 // 5) if seed % 4 < 3 else 0,
    )
    text = f"{prose(seed, 5)} {edited_text} {prose(-seed, 5)}"

    alignments = [
        (license, *align_unbanded(template, text)) for license, template in templates
    ]
    candidates = [
        alignment
        for alignment in alignments
        if alignment[1] > 0 and alignment[2] >= 0.7
    ]
    best = sorted(candidates, key=lambda alignment: (-alignment[1], -alignment[2]))[:1]
    expected = [
        (license, pytest.approx(coverage), *span)
        for license, _, coverage, *span in best
    ]
    assert [tuple(match.values()) for match in matches(text)] == expected


def test_sample_corpus_findings_match_known_notices(spark, sample_dir):
    notices = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
    }
    phrases = {
        f"under {'' if name[0] == 'C' else 'the '}{name}.": license
        for name, license in notices.items()
    }
    phrases["All rights reserved."] = "LicenseRef-All-Rights-Reserved"
    expected = {
        (doc_id, license)
        for doc_id, text in collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        )
        for license in [
            phrases[phrase] for phrase in phrases if phrase in " ".join(text.split())
        ]
        or [None]
    }
    assert (
        set(
            collect_sorted_rows(
                license_findings(spark, sample_dir), "doc_id", "license"
            )
        )
        == expected
    )


def test_scan_licenses_handles_edge_cases(spark):
    long_text = prose(1, 300_000)
    texts = [
        None,
        "",
        "keep it",
        "secret",
        "Keep it secret, keep it secret",
        f"{long_text} keep it secret",
    ]
    docs_df = with_extra_columns(documents(spark, texts).coalesce(1), "licenses")
    templates = [
        LicenseTemplate("First", "keep it secret"),
        LicenseTemplate("Second", "KEEP IT SECRET"),
    ]
    span_starts = [[], [], [], [], [0, 16], [len(long_text) + 1]]
    expected = [
        (doc_id, [("First", 1.0, start, start + 14) for start in starts])
        for doc_id, starts in enumerate(span_starts)
    ]
    assert collect_sorted_rows(
        scan_licenses(docs_df.union(docs_df), templates), "doc_id", "licenses"
    ) == sorted(expected * 2)
    assert scan_licenses(docs_df.limit(0)).collect() == []
