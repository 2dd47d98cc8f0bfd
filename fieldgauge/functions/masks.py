"""Bitmasks that record which columns of a row are null, one bit per column.

Shuffling masks instead of full rows takes only a few bytes per row, even for wide tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    col,
    concat,
    expr,
    get,
    inline,
    posexplode,
)

from fieldgauge.frames import chunks
from fieldgauge.functions.names import constant, name_array, quote


@dataclass(frozen=True)
class NullMask:
    """A null bitmask layout that packs ``columns`` into integer words of ``bits`` bits each."""

    columns: Sequence[str]
    bits: int = 62

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("at least one column is needed")

    @property
    def words(self) -> list[str]:
        """The names of the columns that hold the mask."""
        return [
            f"nulls_{index}" for index in range(len(chunks(self.columns, self.bits)))
        ]

    def encode(self) -> list[Column]:
        """Return the expressions that compute a row's null mask, one per word."""
        return [
            expr(
                " | ".join(
                    f"if({quote(name)} IS NULL, {1 << bit}L, 0L)"
                    for bit, name in enumerate(names)
                )
            ).alias(word)
            for word, names in zip(self.words, chunks(self.columns, self.bits))
        ]

    def decode(
        self, masks_df: DataFrame, columns: Sequence[str], *passthrough: str
    ) -> DataFrame:
        """Decode masks into the given columns, each of which is null where its bit is set."""
        offsets = {
            name: divmod(index, self.bits) for index, name in enumerate(self.columns)
        }
        words = self.words
        column_exprs = [
            f"nullif(bit_get({words[offsets[name][0]]}, {offsets[name][1]}), 1) AS {quote(name)}"
            for name in columns
        ]
        return masks_df.selectExpr(*passthrough, *column_exprs)

    def null_names(self) -> Column:
        """Return the names of the columns whose bit is set, in layout order."""

        def get_null_columns(word: str, names: Sequence[str]) -> Column:
            return F.filter(name_array(names), lambda _, bit: bit_get(word, bit) == 1)

        return concat(
            *map(get_null_columns, self.words, chunks(self.columns, self.bits))
        )

    def per_column(
        self,
        masks_df: DataFrame,
        words: Column,
        metrics: Mapping[str, str],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate masks to one row per combination of ``by`` and ``column_name``.

        ``words`` is an array with one element per mask word. Each metric is a SQL aggregate over
        that element, ``word``, and a column's bit index ``{0}``. Aggregating one word at a time
        keeps the expression small enough for code generation, regardless of the column count.
        """
        bits = range(min(self.bits, len(self.columns)))
        agg_exprs = [
            expr(f"array({', '.join(sql.format(bit) for bit in bits)})").alias(name)
            for name, sql in metrics.items()
        ]
        layout = constant(chunks(self.columns, self.bits), "array<array<string>>")
        names = get(layout, "word_no").alias("column_name")
        return (
            masks_df.select("*", posexplode(words).alias("word_no", "word"))
            .groupBy(*by, "word_no")
            .agg(*agg_exprs)
            .select(*by, inline(arrays_zip(names, *metrics)))
            .filter(col("column_name").isNotNull())
        )
