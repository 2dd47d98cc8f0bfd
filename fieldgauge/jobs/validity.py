"""Validate tables against user-defined rules, distinguishing invalid values from missing ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from fieldgauge.frames import prepend_literal_columns, union_all
from fieldgauge.functions.names import generate_unique_column_name
from fieldgauge.parallelism import run_concurrently
from fieldgauge.sources.tables import ManagedTable
from fieldgauge.workspace import ScratchSpace

REPORT_TABLE = "validity_report"
VIOLATIONS_TABLE_SUFFIX = "_offenders"


class InvalidRuleError(ValueError):
    """Raised when a rule cannot be evaluated as written."""


@dataclass(frozen=True)
class ValidationRule:
    """A SQL condition that every row of a table should satisfy. A null result counts as unknown."""

    table: str
    name: str
    condition: str


def publish_validity_report(
    tables: Mapping[str, DataFrame], rules: Sequence[ValidationRule], target: str
) -> DataFrame:
    """Overwrite ``validity_report`` in the ``target`` database and return it, one row per rule.

    Rows that violate a rule overwrite ``<table>_offenders``, with the violated rules' names in a
    trailing ``broken_rules`` column. Before any table is written, all rules are analysed and their
    results counted in a single pass over only the columns they reference.
    """
    conditions_by_table = _compile_rule_conditions(tables, rules)
    spark = tables[rules[0].table].sparkSession

    def write_violations(table_name: str) -> None:
        rule_names = [
            when(~condition, rule_name)
            for rule_name, condition in conditions_by_table[table_name].items()
        ]
        violated_rules = array_compact(array(rule_names))
        violations_df = tables[table_name].filter(size(violated_rules) > 0)
        violations_df = violations_df.withColumn(
            generate_unique_column_name(violations_df, "broken_rules"), violated_rules
        )
        ManagedTable(spark, target, table_name + VIOLATIONS_TABLE_SUFFIX).replace(
            violations_df
        )

    def build_table_report(table_name: str) -> DataFrame:
        return prepend_literal_columns(
            _count_rule_results(tables[table_name], conditions_by_table[table_name]),
            table_name=table_name,
        )

    with ScratchSpace(spark, "validity") as scratch:
        report_df = scratch.store(
            union_all(map(build_table_report, conditions_by_table))
        )
        run_concurrently(
            spark,
            *[
                partial(write_violations, table_name)
                for table_name in conditions_by_table
            ],
        )
        return ManagedTable(spark, target, REPORT_TABLE).replace(report_df)


def _compile_rule_conditions(
    tables: Mapping[str, DataFrame], rules: Sequence[ValidationRule]
) -> dict[str, dict[str, Column]]:
    """Validate each rule as a Spark filter and return the conditions by table and rule name."""
    if not rules:
        raise InvalidRuleError("there are no rules")
    conditions_by_table = {}
    for rule in rules:
        error_context = f"rule {rule.name} on {rule.table}"
        if rule.table not in tables:
            raise InvalidRuleError(f"{error_context}: there is no such table")
        if rule.name in conditions_by_table.setdefault(rule.table, {}):
            raise InvalidRuleError(f"{error_context}: the name is used twice")
        try:
            tables[rule.table].filter(rule.condition)
        except AnalysisException as error:
            raise InvalidRuleError(f"{error_context}: {error.getMessage()}") from None
        conditions_by_table[rule.table][rule.name] = expr(rule.condition)
    return conditions_by_table


def _count_rule_results(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    outcomes = [
        struct(
            lit(rule_name).alias("rule_name"),
            count("*").alias("total_num"),
            count_if(condition.isNull()).alias("unknown_num"),
            count_if(condition).alias("pass_num"),
            count_if(~condition).alias("fail_num"),
        )
        for rule_name, condition in conditions.items()
    ]
    counts_df = df.agg(array(outcomes).alias("outcomes")).select(inline("outcomes"))
    return counts_df.withColumn(
        "pass_rate", expr("try_divide(pass_num, pass_num + fail_num)")
    )
