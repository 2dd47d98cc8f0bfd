"""Splitting and classifying text."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    collate,
    lit,
    lower,
    regexp_replace,
    rtrim,
    split,
    trim,
    upper,
    when,
)

from fieldgauge.functions.names import name_array


def split_words(text: Column, delimiter: str = ",") -> Column:
    """Split at a delimiter character, dropping trailing empty pieces and keeping the others.

    Empty text is one empty word; null text and text of delimiters only have no words.
    """
    if len(delimiter) != 1:
        raise ValueError(f"the delimiter must be one character, not {delimiter!r}")
    pattern = re.escape(delimiter)
    body = rtrim(text, lit(delimiter))
    return (
        when(~text.endswith(delimiter), split(text, pattern))
        .when(body != "", split(body, pattern))
        .otherwise(array())
    )


def upper_case(text: Column | str) -> Column:
    """Return full Unicode upper case. Unlike plain ``upper``, it ignores the JVM's locale."""
    return upper(collate(text, "UNICODE")).cast("string")


def lower_case(text: Column | str) -> Column:
    """Return full Unicode lower case. Unlike plain ``lower``, it ignores the JVM's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def has_text(value: Column) -> Column:
    """Tell whether a value holds any character other than the ASCII space; never null."""
    return coalesce(trim(value) != "", lit(False))


def is_one_of(value: Column, choices: Sequence[str]) -> Column:
    """Tell whether text is exactly one of the choices, whatever source it is read from.

    The first test is pushed down to a JDBC source, which may ignore case or trailing spaces. The
    second cannot be pushed down, and settles it.
    """
    return value.isin(list(choices)) & array_contains(name_array(choices), value)


def to_format_pattern(value: Column) -> Column:
    """Reduce text to its format: each ASCII digit to '9', each run of ASCII letters to 'a'."""
    return regexp_replace(regexp_replace(value, "[A-Za-z]+", "a"), "[0-8]", "9")


def is_integer_string(value: Column) -> Column:
    """Tell whether text is an optional sign and ASCII digits, with nothing around them."""
    return value.rlike(r"\A[+-]?[0-9]++\z")


def parse_strict_int(value: Column, integer_type: str = "int") -> Column:
    """Read an integer that fits the type; unlike a cast, padding and fractions give null."""
    return when(is_integer_string(value), value.try_cast(integer_type))


def parse_strict_timestamp(value: Column) -> Column:
    """Read a real time written exactly as yyyy-MM-dd HH:mm:ss; anything else gives null."""
    well_formed = value.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, value.try_cast("timestamp_ntz"))
