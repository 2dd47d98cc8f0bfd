"""Tests for strict JSON parsing. The malformed lines are synthetic test data."""

from collections import Counter
from datetime import datetime

import pytest

from fieldgauge.operators.packed_fields import profile_attributes, profile_json_fields
from fieldgauge.operators.people import parse_json_people
from fieldgauge.sources.json_lines import MALFORMED_COLUMN, read_json_lines
from tests.support import collect_sorted_rows, collect_row_counts

MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "7",
    '""',
    '"text"',
    '[{"name":"listed"}]',
    '{"name":"cut',
    '{"name":"open"',
    '{"name":"a"} junk',
    '{"name":"a"}{"name":"b"}',
    '{"name":"a"},{"name":"b"}',
    '{"name":"a"}}',
    '{"name":"a"}]',
    '{"name":"a"},"x":{}',
    '1,"object":{"name":"a"}',
    'null,"object":{"name":"a"}',
    '{"name":"a",}',
    "{'name':'a'}",
    '{name:"a"}',
    '{"name":"a","age":NaN}',
    '{"name":"a","age":007}',
    '{"name":"tab\there"}',
    '{"name":"a","deep":{"x":[1,}}',
    '{"name":"bad \\x escape"}',
]

EXPECTED_NAMES_BY_LINE = {
    '{"name":"plain"}': "plain",
    ' { "name" : " padded " } ': " padded ",
    '{"name":"\\u00df \\"q\\" \\\\ }"}': 'ß "q" \\ }',
    '{"name":"first","name":"last"}': "last",
    '{"name":"gone","name":null}': None,
    '{"name":"retyped","x":"s","x":1}': "retyped",
    '{"name":"nested","y":1,"y":{"k":1}}': "nested",
    '{"na\\u006de":"escaped key"}': "escaped key",
    '{"name":12}': "12",
    '{"name":{ "b" : 1, "a" : [true, null] }}': '{"b":1,"a":[true,null]}',
    '{"Name":"other case"}': None,
    '{"contact":{"name":"inner","Name":"twin"}}': None,
    '{"_corrupt_record":1,"malformed_line":2,"error":3}': None,
    '{"a`b.c":1,"OBJECT<":{},"${x}":[],"":[{}],"名":null,"1e5":0}': None,
    "{}": None,
}


def write_lines(folder, lines):
    (folder / "lines.json").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(folder)


@pytest.mark.parametrize("only", [None, ["name"]])
def test_read_captures_malformed_lines_in_separate_column(spark, tmp_path, only):
    records_df = read_json_lines(
        spark,
        write_lines(tmp_path, [*EXPECTED_NAMES_BY_LINE, *MALFORMED_LINES]),
        text_fields=["name"],
        only=only,
    )
    assert (records_df.columns == ["name", MALFORMED_COLUMN]) == bool(only)
    assert collect_row_counts(records_df.select("name", MALFORMED_COLUMN)) == Counter(
        [
            *[(name, None) for name in EXPECTED_NAMES_BY_LINE.values()],
            *[(None, line) for line in MALFORMED_LINES],
        ]
    )


def test_read_infers_schema_for_all_fields(spark, tmp_path):
    lines = [
        '{"a":1,"tags":["x"]}',
        '{"a":1.5,"A":true,"in":{"n":1}}',
        '{"mixed":1}',
        '{"mixed":"x"}',
    ]
    assert read_json_lines(spark, write_lines(tmp_path, lines)).dtypes == [
        ("A", "boolean"),
        ("a_2", "double"),
        ("in", "struct<n:bigint>"),
        ("mixed", "string"),
        ("tags", "array<string>"),
        (MALFORMED_COLUMN, "string"),
    ]


def test_read_returns_one_column_for_duplicate_key(spark, tmp_path):
    records_df = read_json_lines(
        spark, write_lines(tmp_path, ['{"a":1,"a":"x","in":{"n":1,"n":2}}'])
    )
    assert collect_sorted_rows(records_df) == [("x", (2,), None)]


@pytest.mark.parametrize(
    "first, last, expected",
    [
        ('"s"', "1", 1),
        ("1", '{"k":1}', (1,)),
        ('{"k":1}', "1", 1),
        ('["s"]', "[1]", [1]),
    ],
)
def test_duplicate_key_keeps_last_value_regardless_of_type(
    spark, tmp_path, first, last, expected
):
    line = f'{{"name":"a","x":{first},"x":{last},"z":true}}'
    records_df = read_json_lines(spark, write_lines(tmp_path, [line]))
    assert collect_sorted_rows(records_df) == [("a", expected, True, None)]


@pytest.mark.parametrize("lines", [[], ["oops"]])
def test_read_handles_files_without_json_objects(spark, tmp_path, lines):
    assert collect_sorted_rows(
        read_json_lines(spark, write_lines(tmp_path, lines))
    ) == [(line,) for line in lines]


def test_profile_json_fields(frame):
    valid_lines = [
        '{"a":"48","b":null,"":1}',
        '{"a":48,"b":"","A":{"z":1,"z":2}}',
        '{"a":[1],"a":false,"b":1e999}',
        '{"a":"true","b":"{"}',
        "{}",
    ]
    assert collect_sorted_rows(
        profile_json_fields(
            frame("line string", [*valid_lines, *MALFORMED_LINES, None]), "line"
        )
    ) == [
        ("", 5, 1, 1, "number"),
        ("A", 5, 1, 1, "object"),
        ("a", 5, 4, 4, "boolean,number,string"),
        ("b", 5, 4, 3, "null,number,string"),
    ]


def test_people_ages_must_be_json_integers(frame):
    expected_ages = {"33": 33, "-0": 0, "-2147483648": -(2**31), "2147483648": None}
    expected_ages |= dict.fromkeys(['"33"', "33.0", "1e2", "true", "null", "[1]"])
    template = '{{"name":"n","age":{},"timestamp":"2025-01-02 03:04:05"}}'
    lines_df = frame(
        "written string, line string",
        [(raw_age, template.format(raw_age)) for raw_age in expected_ages],
    )
    parsed_df = parse_json_people(lines_df).select(
        "written", "age", "updated_at", "is_record"
    )
    assert collect_row_counts(parsed_df) == Counter(
        (*item, datetime(2025, 1, 2, 3, 4, 5), True) for item in expected_ages.items()
    )


def test_profile_attributes(frame):
    attrs = ["a:1;a:2;a:1;b", "a:;b::x;:9;;", "A:1:2; a:1", "", None]
    assert collect_sorted_rows(
        profile_attributes(frame("attrs string", attrs), "attrs")
    ) == [
        (" a", 5, 1, 1, 1, 0.2),
        ("A", 5, 1, 1, 1, 0.2),
        ("a", 5, 2, 1, 2, 0.2),
        ("b", 5, 2, 0, 0, 0.0),
    ]
