"""Transformations written as SQL over a named view, calling the library's functions by name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fieldgauge.functions.aggregates import Aggregate
from fieldgauge.functions.names import quote
from fieldgauge.functions.user_functions import register_functions
from fieldgauge.sources.sql import run_sql


def _run_function_query(
    function: str, statement: str, source: DataFrame, **parameters
) -> DataFrame:
    register_functions(source.sparkSession, function)
    return run_sql(
        source.sparkSession, statement, views={"source": source}, **parameters
    )


def uppercase_names(people: DataFrame) -> DataFrame:
    """Return each row's ``name`` and ``name_upper``."""
    statement = "SELECT name, upper_name(name) AS name_upper FROM IDENTIFIER(:source)"
    return _run_function_query("upper_name", statement, people)


def append_name_suffix(scores: DataFrame, suffix: str) -> DataFrame:
    """Return each row's ``name`` followed by the suffix, with its ``age`` and ``score``."""
    statement = (
        "SELECT add_suffix(name, :suffix) AS name, age, score FROM IDENTIFIER(:source)"
    )
    return _run_function_query(
        "add_suffix", statement, scores, values={"suffix": suffix}
    )


def count_rows_per_name(rows: DataFrame) -> DataFrame:
    """Return ``str_count``, the number of rows, per ``name``."""
    statement = "SELECT name, row_count(name) AS str_count FROM IDENTIFIER(:source) GROUP BY name"
    return _run_function_query("row_count", statement, rows)


def mean_score_per_name(scores: DataFrame) -> DataFrame:
    """Return ``avg_score``, the mean of the non-null scores, per ``name``."""
    statement = "SELECT name, mean_score(score) AS avg_score FROM IDENTIFIER(:source) GROUP BY name"
    return _run_function_query("mean_score", statement, scores)


def apply_aggregates(
    table: DataFrame,
    aggregates: Mapping[str, Aggregate],
    column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Register a caller's aggregates, and return ``by`` and each one's result for a column."""
    for name, aggregate in aggregates.items():
        aggregate.register(table.sparkSession, name)
    calls = [f"{quote(name)}({quote(column)}) AS {quote(name)}" for name in aggregates]
    selected = ", ".join([*map(quote, by), *calls])
    statement = f"SELECT {selected} FROM IDENTIFIER(:source) GROUP BY ALL"
    return run_sql(table.sparkSession, statement, views={"source": table})


def explode_pairs(table: DataFrame, key: str, packed: str) -> DataFrame:
    """Return the ``key`` column with ``col1`` and ``col2`` for each pair packed into a column."""
    statement = """
        SELECT id AS IDENTIFIER(:key), pairs.col1, pairs.col2
        FROM (SELECT IDENTIFIER(:key) AS id, IDENTIFIER(:packed) AS text FROM IDENTIFIER(:source)),
             LATERAL split_pairs(text) AS pairs
    """
    return _run_function_query(
        "split_pairs", statement, table, names={"key": key, "packed": packed}
    )


def explode_words(
    table: DataFrame, key: str, text: str, separator: str | None
) -> DataFrame:
    """Return the ``key`` column with each ``line_to_word`` between matches of a regex."""
    statement = """
        SELECT id AS IDENTIFIER(:key), words.line_to_word
        FROM (SELECT IDENTIFIER(:key) AS id, IDENTIFIER(:text) AS line FROM IDENTIFIER(:source)),
             LATERAL line_to_words(line, :separator) AS words
    """
    names = {"key": key, "text": text}
    return _run_function_query(
        "line_to_words", statement, table, names=names, values={"separator": separator}
    )


def find_null_rows(
    table: DataFrame,
    checked: str,
    where: tuple[str, object],
    shown: Sequence[str],
    preview_rows: int = 0,
) -> DataFrame:
    """Return the rows behind a report line: ``checked`` is null and a column equals a value."""
    shown_names = {f"shown_{index}": name for index, name in enumerate(shown)}
    statement = f"""
        SELECT {", ".join(f"IDENTIFIER(:{key})" for key in shown_names)}
        FROM IDENTIFIER(:source)
        WHERE IDENTIFIER(:checked) IS NULL AND IDENTIFIER(:filtered) = :wanted
    """
    return run_sql(
        table.sparkSession,
        statement,
        views={"source": table},
        names={"checked": checked, "filtered": where[0], **shown_names},
        values={"wanted": where[1]},
        preview_rows=preview_rows,
    )
