"""Find near-duplicate column lists, which indicate redundant copies of a table.

Lists are compared by the Jaccard similarity of their lower-cased column names.
The search is exact and avoids an all-pairs comparison:

1. Identical name sets are deduplicated into one *shape*, so copies of a table are processed once.
2. With names sorted by ascending frequency, two similar shapes must have overlapping prefixes
   (prefix filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
   2008). A shape is indexed by its rarest names only, so names like ``id`` yield no candidates.
3. Candidate pairs that share a blocking key and can still meet the threshold are verified in full.

No row collects more than one list's names, so row size is bounded by table width.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from fieldgauge.frames import evaluate_once, join_skewed_aggregate
from fieldgauge.functions.text import lower_case
from fieldgauge.operators.graphs import connected_components
from fieldgauge.parallelism import get_shuffle_partitions
from fieldgauge.workspace import ScratchSpace, materialize, materialize_and_count

MIN_NAMES = 5
MIN_SIMILARITY = Fraction(4, 5)

# A narrow shape may contain only common names, so it is indexed by pairs of names, which are
# far more selective. A wide shape would have too many pairs and is indexed by single names.
NARROW_WIDTH = 40

# Large groups are salted into tiles of about this many members so they can run in parallel.
TILE_SIZE = 500

# During clustering, shapes under a key above this size are first compared only with its leader.
HOT_KEY_THRESHOLD = 100


def find_similar_lists(
    columns: DataFrame, threshold: Fraction = MIN_SIMILARITY, min_names: int = MIN_NAMES
) -> DataFrame:
    """Return all column list pairs, ``cd_id_a`` < ``cd_id_b``, with similarity >= ``threshold``.

    The output is quadratic in the number of copies of a list, so it is generated in tiles across
    the cluster. :func:`cluster_column_lists` reports the same redundancy in linear space.
    """
    shapes, members = _deduplicate_name_sets(columns, min_names)
    postings = materialize(_build_postings(shapes, threshold, min_names), "postings")
    candidates = _generate_candidate_pairs(postings, postings, threshold).filter(
        "shape_a < shape_b"
    )
    self_pairs = shapes.filter("copies > 1").select("shape", "shape")
    matches = _verify_candidates(
        candidates.select("shape_a", "shape_b").union(self_pairs), shapes, threshold
    )

    members = members.select(
        "cd_id", "shape", _assign_tile("cd_id", "copies").alias("tile")
    )
    for side in "ab":
        matches = matches.withColumn(f"tile_{side}", _explode_tiles(f"copies_{side}"))
    pairs = _repartition_by_keys(matches, "shape_a", "shape_b", "tile_a", "tile_b")
    for side in "ab":
        pairs = pairs.join(
            _suffix_columns(members, side), [f"shape_{side}", f"tile_{side}"]
        )
    return pairs.filter("shape_a <> shape_b OR cd_id_a < cd_id_b").select(
        least("cd_id_a", "cd_id_b").alias("cd_id_a"),
        greatest("cd_id_a", "cd_id_b").alias("cd_id_b"),
        "similarity",
    )


def cluster_column_lists(
    columns: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_names: int = MIN_NAMES,
    crowd_size: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Cluster similar column lists into families, returning cd_id, family_id and family_size.

    A family is a connected component of the similarity graph, so not every edge is needed. Under
    a hot key (more than ``crowd_size`` shapes), each shape is compared with one leader, which
    connects near duplicates in linear time. Only shapes still outside the leader's family are then
    compared with the other families under that key, which keeps the result exact.
    """
    shapes, members = _deduplicate_name_sets(columns, min_names)
    is_hot_key = col("key_size") > crowd_size
    postings, hot_posting_count = materialize_and_count(
        _build_postings(shapes, threshold, min_names), "postings", is_hot_key
    )

    def build_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(candidates, shapes, threshold).select(
            "shape_a", "shape_b"
        )

    cold_postings = postings.filter(~is_hot_key)
    hot_postings = postings.filter(is_hot_key)
    cold_candidates = _generate_candidate_pairs(
        cold_postings, cold_postings, threshold
    ).filter("shape_a < shape_b")
    components = connected_components(
        build_edges(
            cold_candidates.select("shape_a", "shape_b").union(
                hot_postings.select("leader", "shape")
            )
        )
    )
    if hot_posting_count:
        labeled_postings = _with_family(hot_postings, components, "shape", "family")
        unmatched_postings = _with_family(
            labeled_postings, components, "leader", "leading"
        ).filter("family <> leading")
        remaining_candidates = _generate_candidate_pairs(
            unmatched_postings, labeled_postings, threshold
        ).filter("family_a <> family_b")
        components = connected_components(
            components.union(
                build_edges(remaining_candidates.select("shape_a", "shape_b"))
            )
        )

    labeled_shapes = _with_family(shapes, components, "shape", "family_id")
    family_sizes = labeled_shapes.groupBy("family_id").agg(
        F.sum("copies").alias("family_size")
    )
    labeled_members = _with_family(members, components, "shape", "family_id")
    return join_skewed_aggregate(labeled_members, family_sizes, "family_id").select(
        "cd_id", "family_id", "family_size"
    )


def _deduplicate_name_sets(
    columns: DataFrame, min_names: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct name sets, keyed by smallest cd_id, and the cd_id-to-shape mapping."""
    names = sort_array(collect_set(lower_case("column_name"))).alias("names")
    column_lists = (
        columns.groupBy("cd_id").agg(names).filter(F.size("names") >= min_names)
    )
    with ScratchSpace(columns.sparkSession, "shapes") as scratch:
        column_lists = scratch.store(
            column_lists.withColumn("digest", unhex(sha2(to_json("names"), 256)))
        )
        grouped = column_lists.groupBy("digest", "names")
        shapes = grouped.agg(F.min("cd_id").alias("shape"), count("*").alias("copies"))
        shapes = scratch.keep(shapes)
        members = column_lists.join(shapes, "digest").select("cd_id", "shape", "copies")
        return shapes.drop("digest"), scratch.keep(members)


def _build_postings(
    shapes: DataFrame, threshold: Fraction, min_names: int
) -> DataFrame:
    """Build an inverted index from blocking keys to shapes, with each key's size and leader.

    ``reach`` is an upper bound on the overlap with a shape whose first shared names form the key.
    """
    if not 1 < min_names * threshold <= min_names:
        raise ValueError("similar lists must share at least two names")
    tokens = shapes.select("shape", explode("names").alias("name"))
    tokens = tokens.select("shape", xxhash64("name").alias("token"))
    ranked = (
        join_skewed_aggregate(tokens, tokens.groupBy("token").count(), "token")
        .groupBy("shape")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("by_rarity"))
        .withColumn("size", F.size("by_rarity"))
    )
    size, last_index = col("size"), col("last")
    # At most this many of a shape's names can be missing from a similar shape.
    max_missing = floor(size * (1 - threshold).numerator / threshold.denominator).cast(
        "int"
    )
    use_single_key = (size > NARROW_WIDTH) & (last_index <= max_missing)
    use_pair_key = (size <= int(NARROW_WIDTH / threshold)) & (last_index > 0)
    first_indices = sequence(
        when(use_pair_key, 0).otherwise(last_index),
        when(use_single_key, last_index).otherwise(last_index - 1),
    )
    postings = (
        ranked.withColumn("last", explode(sequence(lit(0), max_missing + 1)))
        .filter(use_single_key | use_pair_key)
        .withColumn("first", explode(first_indices))
        .filter("by_rarity[first].count > 1")
        .selectExpr(
            "xxhash64(by_rarity[first].token, by_rarity[last].token) AS key",
            "shape",
            "size",
            "size - last + if(first < last, 1, 0) AS reach",
        )
    )
    key_stats = postings.groupBy("key").agg(
        count("*").alias("key_size"),
        min_by("shape", xxhash64("key", "shape")).alias("leader"),
    )
    return join_skewed_aggregate(postings, key_stats.filter("key_size > 1"), "key")


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join postings on key and tile, keeping pairs whose overlap bound meets the threshold."""
    left = _repartition_by_keys(
        left.withColumn("tile", _explode_tiles("key_size")), "key", "tile"
    )
    right = _repartition_by_keys(
        right.withColumn("tile", _assign_tile("shape", "key_size")), "key", "tile"
    )
    joined = _suffix_columns(left, "a").join(
        _suffix_columns(right, "b"), expr("key_a = key_b AND tile_a = tile_b")
    )
    total_size = col("size_a") + col("size_b")
    return joined.filter(
        _meets_threshold(least("reach_a", "reach_b"), total_size, threshold)
    )


def _verify_candidates(
    candidates: DataFrame, shapes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct (shape_a, shape_b) pairs whose exact similarity meets the threshold."""
    overlap = col("shared")
    total_size = col("sizes")
    return (
        candidates.distinct()
        .join(_suffix_columns(shapes, "a"), "shape_a")
        .join(_suffix_columns(shapes, "b"), "shape_b")
        .withColumn(
            "shared", evaluate_once(F.size(array_intersect("names_a", "names_b")))
        )
        .withColumn("sizes", F.size("names_a") + F.size("names_b"))
        .filter(_meets_threshold(overlap, total_size, threshold))
        .withColumn("similarity", overlap / (total_size - overlap))
        .select("shape_a", "shape_b", "copies_a", "copies_b", "similarity")
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _with_family(
    rows: DataFrame, components: DataFrame, shape_col: str, family_col: str
) -> DataFrame:
    joined = rows.join(components.toDF(shape_col, family_col), shape_col, "left")
    return joined.withColumn(family_col, coalesce(family_col, shape_col))


def _suffix_columns(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(*[f"{name}_{suffix}" for name in rows.columns])


def _tile_count(group_size_col: str) -> Column:
    return ceil(col(group_size_col) / TILE_SIZE)


def _assign_tile(member_col: str, group_size_col: str) -> Column:
    return pmod(xxhash64(member_col), _tile_count(group_size_col))


def _explode_tiles(group_size_col: str) -> Column:
    return explode(sequence(lit(0), _tile_count(group_size_col) - 1))


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
