"""Parse lines of delimited text into typed records."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split, struct
from pyspark.sql.types import IntegralType, StructField, StructType

from fieldgauge.frames import evaluate_once
from fieldgauge.functions.names import quote, top_level_column
from fieldgauge.functions.text import parse_strict_int


@dataclass(frozen=True)
class LineFormat:
    """Delimited text format whose leading fields map to the columns of ``schema``.

    Fields are separated by a single delimiter, with no quoting or trimming, and extra fields are
    ignored. A line is malformed if a field is missing or cannot be cast to its column's type.
    Integers may contain only an optional sign and ASCII digits.
    """

    schema: StructType
    delimiter: str = " "

    def fields(self, line: Column) -> Column:
        """Split a line into string fields, leaving any extra trailing fields unsplit."""
        return split(line, re.escape(self.delimiter), len(self.schema) + 1)

    def good_records(self, lines_df: DataFrame, column: str = "line") -> DataFrame:
        """Return the valid lines with the parsed schema columns appended."""
        valid_df = self._parsed(lines_df, column).filter(self._is_good())
        return valid_df.select(*map(quote, lines_df.columns), "_record.*")

    def bad_lines(self, lines_df: DataFrame, column: str = "line") -> DataFrame:
        """Return the malformed lines unchanged."""
        return self._parsed(lines_df, column).filter(~self._is_good()).drop("_record")

    def _parsed(self, lines_df: DataFrame, column: str) -> DataFrame:
        def cast_field(position: int, field: StructField) -> Column:
            raw_value = get("_record", position)
            if isinstance(field.dataType, IntegralType):
                return parse_strict_int(raw_value, field.dataType.simpleString()).alias(
                    field.name
                )
            return raw_value.try_cast(field.dataType).alias(field.name)

        record = struct(*[cast_field(*item) for item in enumerate(self.schema)])
        split_df = lines_df.withColumn("_record", self.fields(top_level_column(column)))
        return split_df.withColumn("_record", evaluate_once(record))

    def _is_good(self) -> Column:
        return reduce(
            and_, [col("_record")[name].isNotNull() for name in self.schema.names]
        )
