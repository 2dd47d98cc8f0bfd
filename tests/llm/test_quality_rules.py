"""Tests for quality rules: per-document statistics and per-host boilerplate removal."""

from fieldgauge.llm.quality_rules import (
    STATISTICS,
    apply_base_rules,
    apply_quality_rules,
    remove_frequent_lines,
)
from tests.llm.corpus import (
    collect_and_check_passthrough,
    prose,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def test_statistics_for_edge_case_texts(frame):
    unique_words_text = " ".join(f"w{i:02}" for i in range(50))
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        " \n \n\t\x0b": (0, 0, 0, 0, 0, True),
        "é 😀 <a>|\x1c": (2, 8, 3, 0, 0, True),
        "a b c\na b c\na b c \nd": (10, 10, 0, 1, 9, True),
        "a b c A b c": (6, 6, 0, 0, 0, True),
        unique_words_text: (50, 150, 0, 0, 0, False),
        "ab " * 300_000: (300_000, 600_000, 0, 0, 300_000, True),
    }
    rows = apply_base_rules(frame("text string", expected)).collect()
    assert {
        row.text: tuple(row[name] for name in (*STATISTICS, "base_failed"))
        for row in rows
    } == expected


def test_removes_host_boilerplate_and_rejects_texts_with_too_little_left(frame):
    menu = prose("menu", 60)
    rows = [
        (
            doc_id,
            host,
            f"Page {doc_id % 10}  of 9\n{prose(doc_id, 70)}\n\n{menu.upper()}",
        )
        for host, doc_ids in (
            ("a", range(6)),
            (None, range(10, 16)),
            ("few", range(20, 25)),
        )
        for doc_id in doc_ids
    ]
    rows += [(30, "a", f"{menu}\n{prose(30, 20)}"), (30, "a", prose(31, 60)), rows[0]]
    rows += [(doc_id, "a", prose("copy", 60)) for doc_id in range(40, 50)] + [
        (None, None, None)
    ]
    result_rows = collect_and_check_passthrough(
        apply_quality_rules(with_conflicting_columns(frame(DOCUMENT_SCHEMA, rows)))
    )
    assert len(result_rows) == len(rows)
    for row in result_rows:
        actual = (row.clean_text, row.n_removed_lines, row.n_removed_words, row.kept)
        if row.text is None:
            assert actual == (None, 0, 0, False)
        elif row.doc_id < 20:
            assert actual == (prose(row.doc_id, 70) + "\n", 2, 64, True)
        elif row.text.startswith(menu):
            assert actual == (prose(30, 20), 1, 60, False) and not row.base_failed
        else:
            assert actual == (row.text, 0, 0, True)


def test_keeps_lines_within_max_share_of_large_host(frame):
    rows = [
        (doc_id, "a", f"{prose(doc_id, 3)}\nall\n{'some' * (doc_id < 10)}")
        for doc_id in range(100)
    ]
    cleaned = remove_frequent_lines(
        frame(DOCUMENT_SCHEMA, rows), max_share=0.1
    ).collect()
    assert all(row.clean_text == row.text.replace("\nall", "") for row in cleaned)


def test_empty_table(frame):
    assert apply_quality_rules(frame(DOCUMENT_SCHEMA, [])).collect() == []
