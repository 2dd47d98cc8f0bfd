"""Tests for license scanning: templates at varying offsets, near matches and edge cases."""

import pytest

from fieldgauge.llm import queries
from fieldgauge.llm.license_templates import TEMPLATES
from fieldgauge.llm.licenses import TemplateIndex, scan_licenses
from fieldgauge.plans.warehouse import read_table
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_and_check_passthrough,
    replace_words,
    prose,
    shingles,
    with_conflicting_columns,
)

TEMPLATE_INDEX = TemplateIndex()


def test_banding_meets_target_recall_for_least_similar_window():
    for group in TEMPLATE_INDEX.groups:
        assert group.banding.collision_probability(group.least_similarity) >= 0.9999


def test_each_template_is_uniquely_identified_at_any_offset():
    for name, template_text in TEMPLATES:
        for offset in range(0, 70, 3):
            text = f"{prose(1, offset)} {template_text.upper()}\n{prose(2, offset % 7)}"
            (match,) = TEMPLATE_INDEX.scan(text.encode())
            assert (match.license, match.containment, match.first_word) == (
                name,
                1.0,
                offset,
            )


def test_edited_notices_match_brute_force_containment():
    templates = [
        (f"made-up-{size}", prose(size, size)) for size in (12, 30, 55, 120, 400)
    ]
    index, outcomes = TemplateIndex(templates), set()
    for name, template_text in templates:
        for seed in range(60):
            n_edits = seed * len(template_text.split()) // 500
            text = f"{prose('a', seed * 7)} {replace_words(template_text, seed, n_edits)} {prose('b', 500)}"
            containment = len(shingles(template_text, 3) & shingles(text, 3)) / len(
                shingles(template_text, 3)
            )
            matches = [
                (match.license, match.containment)
                for match in index.scan(text.encode())
            ]
            assert matches == [(name, containment)] * (containment >= 0.8)
            outcomes.add(containment >= 0.8)
    assert outcomes == {True, False}


def test_edge_case_rows(frame):
    expected = {
        None: [],
        "": [],
        "rights reserved": [],
        "©“All rights\nreserved”, or the MIT-License": [
            "LicenseRef-All-Rights-Reserved",
            "MIT",
        ],
        prose(3, 200_000) + " CC BY-SA 4.0": ["CC-BY-SA-4.0"],
    }
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, [(None, text) for text in expected] * 2)
    )
    rows = collect_and_check_passthrough(scan_licenses(docs))
    assert [row.licenses for row in rows] == list(expected.values()) * 2
    assert scan_licenses(frame(TEXT_SCHEMA, [])).collect() == []


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        TemplateIndex([("MIT", "MIT")])


def test_finds_corpus_notices_without_false_positives(spark, data_dir):
    license_markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    documents = read_table(spark, data_dir, "documents")
    rows = (
        queries.find_license_notices(spark, data_dir)
        .join(documents, "doc_id")
        .collect()
    )
    assert any(row.licenses for row in rows)
    for row in rows:
        assert row.licenses == [
            name for name, marker in license_markers.items() if marker in row.text
        ]
