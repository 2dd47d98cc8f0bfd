"""Infer undeclared functional dependencies and foreign key candidates from column values."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    StringType,
    VariantType,
)

from fieldgauge.frames import create_local_dataframe, union_all
from fieldgauge.functions.measures import sum_or_zero
from fieldgauge.functions.names import get_columns_by_type, name_array, top_level_column
from fieldgauge.operators.values import unpivot_columns
from fieldgauge.parallelism import get_shuffle_partitions
from fieldgauge.session import temporary_settings
from fieldgauge.workspace import ScratchSpace, materialize

# Approximate maximum number of cell pairs per task, small enough to aggregate in memory.
TASK_PAIRS = 2**20

# Above this many rows per task, a value's partial aggregates are cheaper to shuffle than its rows.
COMMON_ROWS_PER_TASK = 4

# Value frequency classes ("kinds"): in one distinct row, in several, or in too many to co-locate.
_UNIQUE, _SHARED, _COMMON = range(3)

_DETERMINANT_COLUMNS = ("determinant", "kind", "high", "low")
_DEPENDENT_COLUMNS = ("dependent", "other_kind", "other_high", "other_low")
_DIGEST_BYTES = 16
_MEASURES = ("both_num", "group_num", "violation_num", "fillable_num")


def dependencies(table: DataFrame) -> DataFrame:
    """Measure the functional dependency ``determinant`` -> ``dependent`` per ordered column pair.

    * ``both_num``: the rows where neither is null, and ``group_num``: their distinct determinants.
    * ``violation_num``: the minimum number of those rows to remove for the dependency to hold.
    * ``fillable_num``: the null dependents whose determinant maps to exactly one non-null value.

    The table is scanned once, and values are compared by 128-bit fingerprints. Distinct rows that
    share a value are shuffled to one task, which pairs their cells. Unique values skip this
    shuffle, as do common values, which are merged from the partial aggregates of all tasks. The
    cost is quadratic in the number of columns, so select the relevant ones of a wide table first.
    """
    spark, names = table.sparkSession, table.columns
    compact = table.select(
        [_hash_if_long(table, name).alias(f"c{i}") for i, name in enumerate(names)]
    )
    distinct_rows = compact.groupBy(compact.columns).count()
    rows_with_id = distinct_rows.withColumn("row", monotonically_increasing_id())
    with ScratchSpace(spark, "dependencies") as scratch:
        rows, row_count = scratch.store_counting(rows_with_id, lit(True))
        cell_count = row_count * len(names)
        # Scale the partition count of the cell-level and row-level shuffles with table size too.
        num_partitions = max(
            get_shuffle_partitions(spark), math.ceil(cell_count / TASK_PAIRS)
        )
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            subtotals = scratch.keep(_compute_subtotals(rows, cell_count, scratch))
    column_pairs = create_local_dataframe(
        spark, permutations(range(len(names)), 2), "determinant int, dependent int"
    )
    return (
        subtotals.unionByName(column_pairs, allowMissingColumns=True)
        .groupBy("determinant", "dependent")
        .agg(*[sum_or_zero(measure).alias(measure) for measure in _MEASURES])
        .withColumns(
            {role: get(name_array(names), role) for role in column_pairs.columns}
        )
    )


def find_value_overlaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find string and integer columns that share values with a column of another table.

    A ``coverage`` of 1 against a ``target_unique`` column suggests a foreign key. Each table is
    scanned once and tables are never joined: every distinct value is mapped to the set of columns
    that contain it, and identical sets are aggregated before being exploded into pairs.
    """
    value_types = {"string": StringType, "bigint": IntegralType}
    table_names, column_names, unpivoted = [], [], []
    for table_name, table in tables.items():
        columns = get_columns_by_type(table, *value_types.values())
        position = col("position") + len(column_names)
        unpivoted.append(
            unpivot_columns(table, columns, value_types).withColumn(
                "position", position
            )
        )
        table_names += [table_name] * len(columns)
        column_names += columns
    occurrence = struct("position", (col("count") == 1).alias("once"))
    value_counts = union_all(unpivoted).groupBy("position", *value_types).count()
    columns_by_value = value_counts.groupBy(*value_types).agg(
        sort_array(collect_list(occurrence)).alias("holders")
    )
    column_sets = materialize(
        columns_by_value.groupBy("holders").count(), "holder_sets"
    )
    exploded = column_sets.select("*", inline("holders"))
    profiles = exploded.groupBy("position").agg(
        get(name_array(table_names), "position").alias("table_name"),
        get(name_array(column_names), "position").alias("column_name"),
        F.sum("count").alias("distinct_num"),
        bool_and("once").alias("is_unique"),
    )
    targets = profiles.toDF(
        "target",
        "target_table",
        "target_column",
        "target_distinct_num",
        "target_unique",
    )
    return (
        exploded.withColumn("target", explode("holders.position"))
        .groupBy("position", "target")
        .agg(F.sum("count").alias("shared_num"))
        .join(profiles, "position")
        .join(targets, "target")
        .filter("table_name <> target_table")
        .selectExpr(
            *("table_name", "column_name", "target_table", "target_column"),
            *("distinct_num", "target_distinct_num", "shared_num"),
            "shared_num / distinct_num AS coverage",
            "target_unique",
        )
    )


def _hash_if_long(table: DataFrame, name: str) -> Column:
    """Hash long values and keep short ones, which compress better than a hash."""
    value = top_level_column(name)
    data_type = table.schema[name].dataType
    is_scalar = isinstance(data_type, AtomicType) and not isinstance(
        data_type, VariantType
    )
    if is_scalar and not isinstance(data_type, (StringType, BinaryType)):
        return value
    # Hash functions skip nulls inside nested values, so serialize those values as JSON first.
    serialized = (value if is_scalar else to_json(array(value))).cast("binary")
    digest = substring(unhex(sha2(serialized, 256)), 1, _DIGEST_BYTES)
    return when(
        value.isNotNull(),
        when(length(serialized) < _DIGEST_BYTES, serialized).otherwise(digest),
    )


def _compute_subtotals(
    rows: DataFrame, cell_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Compute subtotals per frequency class from distinct rows with a ``row`` ID and ``count``."""
    columns = rows.drop("row", "count").columns
    num_tasks = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(cell_count * len(columns) / TASK_PAIRS),
    )
    # Cap each shared value at one task's share of the cells to limit skew.
    max_shared_rows = min(COMMON_ROWS_PER_TASK * num_tasks, cell_count // num_tasks)
    rows = _classify_values_by_frequency(rows, columns, max_shared_rows, scratch)
    # Sort similar rows together to improve shuffle compression.
    rows = scratch.store(rows.sortWithinPartitions("kinds"))
    determinants = rows.select("*", _explode_cells(columns, *_DETERMINANT_COLUMNS))
    kind = col("kind")
    other_kind = col("other_kind")

    def explode_dependents(cells: DataFrame) -> DataFrame:
        return cells.select("*", _explode_cells(columns, *_DEPENDENT_COLUMNS)).filter(
            "dependent <> determinant"
        )

    # Fingerprints do not compress, so drop them before the shuffle and recompute them after it.
    partition_id = (
        pmod(xxhash64(*_DETERMINANT_COLUMNS), num_tasks).cast("int").alias("task")
    )
    shared_cells = (
        determinants.filter(kind == _SHARED)
        .select(partition_id, col("determinant").alias("dealt_by"), *rows.columns)
        .repartitionById(num_tasks, "task")
        .select("*", _explode_cells(columns, *_DETERMINANT_COLUMNS))
        .filter("determinant = dealt_by")
    )
    # For common determinants, skip pairs already counted in the reverse direction: those whose
    # dependent is shared, or is common and in an earlier column.
    is_dependent_first = col("dependent") < col("determinant")
    is_counted_in_reverse = (other_kind == _SHARED) | (
        (other_kind == _COMMON) & is_dependent_first
    )
    common_pairs = explode_dependents(determinants.filter(kind == _COMMON)).filter(
        other_kind.isNull() | ~is_counted_in_reverse
    )
    repeated_subtotals = _compute_measures(
        _aggregate_per_value(explode_dependents(shared_cells), "task").union(
            _aggregate_per_value(common_pairs)
        )
    )

    unique_subtotals = (
        explode_dependents(determinants.filter(kind == _UNIQUE))
        .filter(other_kind.isNotNull())
        .groupBy("determinant", "dependent")
        .agg(F.sum("count").alias("both_num"), count("*").alias("group_num"))
    )
    return repeated_subtotals.unionByName(unique_subtotals, allowMissingColumns=True)


def _classify_values_by_frequency(
    rows: DataFrame, columns: list[str], max_shared_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each cell's frequency class as ``kinds`` (null for nulls) and null out unique values.

    A value is common if it occurs in more than ``max_shared_rows`` rows. A 64-bit hash is enough
    here: collisions only overestimate frequency, and the full fingerprint resolves them later.
    """
    hashes = array([when(col(name).isNotNull(), xxhash64(name)) for name in columns])
    cells = rows.select(
        "row", posexplode(hashes.cast("array<long>")).alias("position", "hash")
    )
    cells = cells.filter("hash IS NOT NULL")
    value_key = ["position", "hash"]
    value_counts = cells.groupBy(value_key).agg(
        count("*").alias("rows"), F.min("row").alias("row")
    )
    value_counts = scratch.store(
        value_counts.filter(f"rows = 1 OR rows > {max_shared_rows}")
    )
    # Materialize the common values so Spark knows their size and broadcasts them only if small.
    common_cells = cells.join(
        scratch.store(value_counts.filter("rows > 1").select(value_key)),
        value_key,
        "semi",
    )
    unique_cells = value_counts.filter("rows = 1").select(
        "row", "position", lit(_UNIQUE).alias("kind")
    )
    classified_cells = unique_cells.union(
        common_cells.select("row", "position", lit(_COMMON))
    )
    kind_aggs = [
        F.max(when(col("position") == i, col("kind"))) for i in range(len(columns))
    ]
    kinds_by_row = classified_cells.groupBy("row").agg(array(kind_aggs).alias("marks"))
    kinds = [
        when(col(name).isNotNull(), coalesce(col("marks")[position], lit(_SHARED)))
        for position, name in enumerate(columns)
    ]
    return rows.join(kinds_by_row, "row", "left").select(
        "count",
        array(kinds).cast("array<tinyint>").alias("kinds"),
        *[
            when(kind != _UNIQUE, col(name)).alias(name)
            for name, kind in zip(columns, kinds)
        ],
    )


def _explode_cells(columns: list[str], *names: str) -> Column:
    """Explode a row into each cell's position, kind and fingerprint halves, preserving nulls."""

    def build_cell_struct(position: int, value: Column) -> Column:
        halves = xxhash64(value), xxhash64(lit(1), value)
        fingerprint = (when(value.isNotNull(), half) for half in halves)
        parts = lit(position), col("kinds")[position], *fingerprint
        return struct(*(part.alias(name) for part, name in zip(parts, names)))

    cells = array(
        [
            build_cell_struct(position, col(name))
            for position, name in enumerate(columns)
        ]
    )
    cell_schema = "{}:int, {}:tinyint, {}:long, {}:long".format(*names)
    return inline(cells.cast(f"array<struct<{cell_schema}>>"))


def _aggregate_per_value(pairs: DataFrame, *partition_keys: str) -> DataFrame:
    """Aggregate cell pairs per determinant value and dependent column.

    ``rows`` counts non-null dependents, ``majority`` the most frequent one, and ``gaps`` nulls.
    A pair whose dependent value is common is also counted in the reverse direction.
    """
    other_kind = col("other_kind")
    is_dependent_null = other_kind.isNull()
    row_count = F.sum("count")
    # Unique dependents all fall into one group, in which each distinct row is a different value.
    majority_count = when(other_kind == _UNIQUE, F.max("count")).when(
        ~is_dependent_null, row_count
    )
    pair_counts = pairs.groupBy(
        *partition_keys, *_DETERMINANT_COLUMNS, *_DEPENDENT_COLUMNS
    ).agg(
        when(~is_dependent_null, row_count).alias("rows"),
        majority_count.alias("majority"),
        when(is_dependent_null, row_count).alias("gaps"),
    )
    directions = when(other_kind == _COMMON, lit([False, True])).otherwise(lit([False]))
    directed_columns = {
        name: when(col("opposite"), col(other)).otherwise(col(name))
        for name, other in [
            *zip(_DETERMINANT_COLUMNS, _DEPENDENT_COLUMNS),
            ("dependent", "determinant"),
        ]
    }
    return (
        pair_counts.withColumn("opposite", explode(directions))
        .withColumns(directed_columns)
        .groupBy(*partition_keys, *_DETERMINANT_COLUMNS, "dependent")
        .agg(
            F.sum("rows").alias("rows"),
            F.max("majority").alias("majority"),
            F.sum("gaps").alias("gaps"),
        )
        .drop(*partition_keys)
    )


def _compute_measures(partial_counts: DataFrame) -> DataFrame:
    """Compute dependency measures from per-value counts.

    The input has one row per dependent for a shared value, and several for a common value. For
    each column pair, the output has one row for all shared values and one per common value.
    """
    is_common = col("kind") == _COMMON
    row_count = col("rows")
    majority_count = col("majority")
    null_count = col("gaps")
    group_count = when(is_common, least(count(row_count), lit(1))).otherwise(
        count(row_count)
    )
    consistent_count = when(is_common, F.max(majority_count)).otherwise(
        F.sum(majority_count)
    )
    fillable_count = when(
        ~is_common, F.sum(when(row_count == majority_count, null_count))
    )
    fillable_count = fillable_count.when(
        F.sum(row_count) == consistent_count, F.sum(null_count)
    )
    return (
        partial_counts.withColumns(
            {half: when(is_common, col(half)) for half in ("high", "low")}
        )
        .groupBy(*_DETERMINANT_COLUMNS, "dependent")
        .agg(
            F.sum(row_count).alias("both_num"),
            group_count.alias("group_num"),
            (F.sum(row_count) - consistent_count).alias("violation_num"),
            fillable_count.alias("fillable_num"),
        )
        .select("determinant", "dependent", *_MEASURES)
    )
