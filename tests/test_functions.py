"""Tests for column expressions and registered SQL functions."""

import itertools
import math
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col

from fieldgauge.functions.measures import (
    checked_int,
    format_exact_saturation,
    format_rounded_saturation,
)
from fieldgauge.functions.text import (
    lower_case,
    split_words,
    parse_strict_timestamp,
    upper_case,
)
from fieldgauge.functions.user_functions import AGGREGATES, register_functions
from fieldgauge.operators import by_sql
from fieldgauge.operators.metadata import get_column_metadata
from fieldgauge.operators.people import summarize_scores
from fieldgauge.plans.people import FINITE_COUNT, TRIMMED_MEAN
from fieldgauge.session import temporary_settings
from tests.support import build_metastore, collect_sorted_rows, collect_row_counts


def split_dropping_trailing(text, pattern):
    if text is None:
        return []
    tokens = re.split(pattern, text)
    while text and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def generate_all_strings(alphabet, max_length):
    lengths = range(max_length + 1)
    return [
        None,
        *(
            "".join(chars)
            for n in lengths
            for chars in itertools.product(alphabet, repeat=n)
        ),
    ]


@pytest.fixture(scope="module")
def sql(spark):
    register_functions(spark)
    return lambda statement: [tuple(row) for row in spark.sql(statement).collect()]


@pytest.mark.parametrize("delimiter", [",", "|", " ", "\\"])
def test_split_words_on_all_short_strings(frame, delimiter):
    texts = generate_all_strings(f"a{delimiter}\n", 4)
    actual = dict(
        frame("t string", texts).select("t", split_words(col("t"), delimiter)).collect()
    )
    assert actual == {
        text: split_dropping_trailing(text, re.escape(delimiter)) for text in texts
    }


def test_split_pairs_on_all_short_strings(frame):
    texts = generate_all_strings("a:;", 5)
    expected = Counter(
        (index, *(split_dropping_trailing(pair, ":") + [None, None])[:2])
        for index, text in enumerate(texts)
        for pair in split_dropping_trailing(text, ";")
    )
    df = frame("`row no` int, attrs string", list(enumerate(texts)))
    pairs_df = by_sql.explode_pairs(df, "row no", "attrs")
    assert pairs_df.columns == ["row no", "col1", "col2"]
    assert collect_row_counts(pairs_df) == expected


@pytest.mark.parametrize(
    "arguments", ["", "'a', 'b'", "array('a')", "map(1, 2)", "struct(1)"]
)
def test_split_pairs_requires_one_primitive_argument(sql, arguments):
    with pytest.raises(PySparkException):
        sql(f"SELECT * FROM split_pairs({arguments})")


def test_split_pairs_accepts_primitive_types(sql):
    assert sql("SELECT * FROM split_pairs(12)") == [("12", None)]
    assert sql("SELECT * FROM split_pairs('[1]')") == [("[1]", None)]
    assert sql("SELECT * FROM split_pairs(NULL)") == []


@pytest.mark.parametrize("separator", ["[, ]+", ",", ", "])
def test_line_to_words_on_all_short_strings(frame, separator):
    texts = generate_all_strings("a, ", 5)
    expected = Counter(
        (index, word)
        for index, text in enumerate(texts)
        for word in split_dropping_trailing(text, separator)
    )
    df = frame("id int, line string", list(enumerate(texts)))
    assert (
        collect_row_counts(by_sql.explode_words(df, "id", "line", separator))
        == expected
    )


def test_line_to_words_with_null_separator_returns_no_rows(frame):
    assert by_sql.explode_words(
        frame("id int, t string", [(1, "a b")]), "id", "t", None
    ).isEmpty()


def test_upper_name(frame):
    names_df = frame("name string", ["straße", "ıi", " a ", "", None])
    assert dict(by_sql.uppercase_names(names_df).collect()) == {
        "straße": "STRASSE",
        "ıi": "II",
        " a ": " A ",
        "": "",
        None: "",
    }


def test_add_suffix(frame):
    scores_df = frame(
        "name string, age int, score double",
        [("a ", 1, 2.0), ("", None, None), (None, 3, 4.0)],
    )
    assert collect_sorted_rows(by_sql.append_name_suffix(scores_df, "'s")) == [
        ("'s", None, None),
        ("a 's", 1, 2.0),
        ("null's", 3, 4.0),
    ]


def test_aggregates_called_from_sql(sql):
    inline_table = "VALUES ('a', 100.0D), ('a', 98.0D), ('a', NULL), (NULL, 1.0D) AS t(name, score)"
    statement = f"SELECT name, row_count(name), mean_score(score) FROM {inline_table} GROUP BY 1 ORDER BY 1"
    assert sql(statement) == [(None, 1, 1.0), ("a", 3, 99.0)]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT row_count(id), mean_score(id) FROM range(0)",
        "SELECT row_count(id) OVER earlier, mean_score(id) OVER earlier FROM range(1) "
        "WINDOW earlier AS (ORDER BY id ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)",
    ],
)
def test_aggregates_on_empty_input(sql, statement):
    ((count, mean),) = sql(statement)
    assert count == 0
    assert math.isnan(mean)


def test_aggregates_per_name(frame):
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", None),
        ("", None),
        (None, 5.0),
        ("n", math.nan),
        ("n", 1.0),
    ]
    scores_df = frame("name string, score double", rows)
    assert dict(by_sql.count_rows_per_name(scores_df).collect()) == {
        "a": 3,
        "": 1,
        None: 1,
        "n": 2,
    }
    means = dict(by_sql.mean_score_per_name(scores_df).collect())
    assert means == pytest.approx(
        {"a": 1.5, "": math.nan, None: 5.0, "n": math.nan}, nan_ok=True
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_counts_raise_on_int32_overflow(spark, sql, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        max_int_df = spark.range(2**31 - 1, 2**31).select(checked_int(col("id")))
        assert collect_sorted_rows(max_int_df) == [(2**31 - 1,)]
        with pytest.raises(PySparkException, match="32-bit"):
            spark.range(2**31, 2**31 + 1).select(checked_int(col("id"))).collect()
        replace(AGGREGATES["row_count"], update=f"n += {2**30};").register(
            spark, "heavy_count"
        )
        with pytest.raises(Exception, match="32-bit"):
            sql("SELECT heavy_count(id) FROM range(2)")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_custom_aggregate_merges_partial_results(frame, parts):
    scores_by_name = {
        "outliers": [1e300, 1.0, 2.0, -1e300, None, math.nan, math.inf],
        "ties": [5.0, 5.0, 5.0, 9.0, 9.0, 1.0],
        None: [1.0, 2.0],
    }
    rows = [
        (name, score) for name, scores in scores_by_name.items() for score in scores
    ]
    scores_df = frame("name string, score double", rows).repartition(parts)
    aggregates = {"finite_count": FINITE_COUNT, "trimmed_mean": TRIMMED_MEAN}
    actual = collect_sorted_rows(
        by_sql.apply_aggregates(scores_df, aggregates, "score", ["name"])
    )
    assert actual[1:] == [("outliers", 4, 1.5), ("ties", 6, 6.0)]
    assert actual[0][:2] == (None, 2) and math.isnan(actual[0][2])


def test_invalid_aggregate_is_rejected_at_registration(spark):
    with pytest.raises(ValueError, match="misspelt"):
        replace(FINITE_COUNT, update="misspelt += 1;").register(spark, "faulty")
    with pytest.raises(ValueError, match="one of the types"):
        replace(FINITE_COUNT, state="n array<int>").register(spark, "faulty")


def test_case_conversion_is_locale_independent(spark, frame):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    people_df = frame("name string, score_id bigint, score double", [("weiß", 1, 1.0)])
    metastore = build_metastore(
        spark,
        dbs=[(1, "db")],
        tbls=[(1, 1, 1, "weiß")],
        table_params=[(1, "comment", None)],
        sds=[(1, 1)],
        columns_v2=[(1, "ÍD_I", None, "int", 0)],
    )
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert by_sql.uppercase_names(people_df).first().name_upper == "WEISS"
        assert summarize_scores(people_df, people_df).first().name_upper == "WEISS"
        assert (
            get_column_metadata(metastore, fold=upper_case).first().table_name
            == "WEISS"
        )
        assert (
            get_column_metadata(metastore, fold=lower_case).first().column_name
            == "íd_i"
        )
    finally:
        locale.setDefault(original_locale)


def test_saturation_formats(frame):
    expected = {
        (0, 0): ("100.00%", "100.00%"),
        (3, 3): ("100.00%", "100.0%"),
        (0, 3): ("0.0%", "0.0%"),
        (2, 3): ("66.66666666666666%", "66.67%"),
        (1, 8): ("12.5%", "12.5%"),
        (1, 800): ("0.125%", "0.13%"),
        (1, 200_000): ("5.0E-4%", "0.0%"),
        (10**12 - 1, 10**12): ("99.9999999999%", "100.0%"),
    }
    count_columns = col("filled"), col("total")
    formatted_df = frame("filled bigint, total bigint", list(expected)).select(
        *count_columns,
        format_exact_saturation(*count_columns),
        format_rounded_saturation(*count_columns),
    )
    assert {row[:2]: row[2:] for row in formatted_df.collect()} == expected


def test_parse_strict_timestamp(frame):
    expected = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-02-29 00:00:00": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 23:59:60": None,
        "2025-01-01T00:00:00": None,
        "2025-1-1 0:0:0": None,
        "2025-01-01 00:00:00\n": None,
        "0000-01-01 00:00:00": None,
    }
    parsed_df = frame("t string", list(expected)).select(
        "t", parse_strict_timestamp(col("t"))
    )
    assert dict(parsed_df.collect()) == expected


def test_find_null_rows_prevents_sql_injection(frame, capsys):
    # Synthetic column names and values that attempt SQL injection.
    payload = "x' OR '1'='1"
    df = frame(
        "id int, `a``b` int, `s.t` string",
        [(1, None, payload), (2, None, "x"), (3, 1, payload)],
    )
    null_rows_df = by_sql.find_null_rows(
        df, "a`b", ("s.t", payload), ["id"], preview_rows=5
    )
    assert collect_sorted_rows(null_rows_df) == [(1,)]
    assert "|1  |" in capsys.readouterr().out
    with pytest.raises(AnalysisException):
        by_sql.find_null_rows(df, "id` IS NOT NULL OR `id", ("s.t", "x"), ["id"])
