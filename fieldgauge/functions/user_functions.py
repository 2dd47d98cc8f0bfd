"""User-defined scalar, aggregate and table functions for Spark SQL.

===================================  =============================================================
``upper_name(name)``                 uppercases the name; '' for null
``add_suffix(name, suffix)``         appends the suffix; a null name is treated as 'null'
``row_count(value)``                 aggregate: 32-bit row count, including nulls; 0 if empty
``mean_score(score)``                aggregate: mean of the non-null scores; NaN if there are none
``split_pairs(text)``                table: (col1, col2) for each pair in 'key:value;key:value'
``line_to_words(text, separator)``   table: (line_to_word) for each token between separators
===================================  =============================================================

The scalar and table functions are written in SQL, so Spark inlines them without Python workers.
The aggregates also run in the JVM and perform partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fieldgauge.functions.aggregates import Aggregate

# Each table function is a single explode directly over its parameters. Otherwise, Spark plans
# a lateral call as a join between the table and its own distinct argument values.
_SQL_FUNCTIONS = {
    "upper_name": """
        (name STRING) RETURNS STRING
        RETURN coalesce(collate(upper(collate(name, 'UNICODE')), 'UTF8_BINARY'), '')
    """,
    "add_suffix": """
        (name STRING, suffix STRING) RETURNS STRING
        RETURN concat(coalesce(name, 'null'), suffix)
    """,
    # A STRING parameter would silently cast arrays, maps and structs to strings. VARIANT accepts
    # all primitive types and rejects maps and structs, so the body only has to reject arrays.
    "split_pairs": """
        (packed VARIANT) RETURNS TABLE (col1 STRING, col2 STRING)
        RETURN
          SELECT get(fields, 0), get(fields, 1)
          FROM (
            SELECT CASE WHEN NOT endswith(piece, ':') THEN split(piece, ':', 3)
                        WHEN trim(TRAILING ':' FROM piece) <> ''
                        THEN split(trim(TRAILING ':' FROM piece), ':', 3) END AS fields
            FROM explode(
              CASE WHEN startswith(schema_of_variant(packed), 'ARRAY')
                   THEN raise_error('split_pairs takes one argument of a simple type')
                   WHEN NOT endswith(packed::STRING, ';') THEN split(packed::STRING, ';')
                   WHEN trim(TRAILING ';' FROM packed::STRING) <> ''
                   THEN split(trim(TRAILING ';' FROM packed::STRING), ';') END) AS pieces(piece))
    """,
    "line_to_words": """
        (text STRING, separator STRING) RETURNS TABLE (line_to_word STRING)
        RETURN
          SELECT explode(transform(array(split(text, separator)), pieces ->
            CASE WHEN size(pieces) = 1 OR element_at(pieces, -1) <> '' THEN pieces
                 ELSE slice(pieces, 1, array_max(transform(pieces, (p, i) -> if(p = '', 0, i + 1))))
            END)[0])
    """,
}

AGGREGATES = {
    "row_count": Aggregate(
        arguments="value string",
        state="n bigint",
        returns="int",
        start="n = 0;",
        update="n += 1;",
        merge="n += other_n;",
        finish="""
            if (n == (int) n) return (int) n;
            throw new ArithmeticException("count does not fit a 32-bit integer: " + n);
        """,
        skips_nulls=False,
    ),
    "mean_score": Aggregate(
        arguments="score double",
        state="total double, n bigint",
        returns="double",
        start="total = 0; n = 0;",
        update="total += score; n += 1;",
        merge="total += other_total; n += other_n;",
        finish="return n == 0 ? Double.NaN : total / n;",
    ),
}


def register_functions(spark: SparkSession, *names: str) -> None:
    """Register the named SQL functions in this session, or all of them if no names are given."""
    for name in names or (*_SQL_FUNCTIONS, *AGGREGATES):
        if name in AGGREGATES:
            AGGREGATES[name].register(spark, name)
        else:
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {_SQL_FUNCTIONS[name]}"
            )
