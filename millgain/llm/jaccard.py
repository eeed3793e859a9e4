"""Exact Jaccard similarity self-join on word shingles, using the sketches from ``parity_sketches``.

1. Size banding: sets of similar size are assigned to bands that share a sketch width. Sketch cells
   are 64 bits wide, so they match only where their shingles match.
2. Overlap filter: a set whose matches can differ from it by ``d`` shingles emits its ``d + k`` fullest
   cells, and is pruned if fewer than ``k`` of them are shared. This removes most sets, including those
   that only have a passage in common.
3. Candidate generation: the remaining sets are joined on their ``d + 1`` rarest cells, which keeps common
   passages out of the join.
4. Verification: candidate pairs are filtered by the Hamming distance of finer sketches (one bit per
   cell), then verified on their shingles, which are 64-bit hashes.

Identical sets are deduplicated first. Clustering does not enumerate pairs, and skips comparisons between
sets that are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millgain.llm.parity_sketches import (
    CELL_SCHEMA,
    PAIR_SCHEMA,
    PROFILE_TYPE,
    JaccardSimilarity,
)
from millgain.llm.support.components import (
    LINK_SCHEMA,
    connected_components,
    min_per_component,
)
from millgain.llm.support.frames import (
    ROW_KEY,
    join_by_row_key,
    row_key,
    scratch_tables,
)
from millgain.llm.support.texts import block_udf
from millgain.llm.support.tiles import (
    NON_CORE_PARTNERS_EXPR,
    ALL_PARTS_EXPR,
    with_core_aware_parts,
    compare_tiles,
    merge_overlapping_buckets,
    with_parts,
)
from millgain.operators.joins import (
    MaterializedFrame,
    join_summary,
    materialize_with_stats,
    salted_join,
)
from millgain.session import temporary_conf
from millgain.sources.workspace import materialize

SET_KEY = ["digest", "check"]

# Approximate number of shingles per tile part. Each set counts as at least MIN_WEIGHT shingles.
PART_SHINGLES = 2**18
MIN_WEIGHT = 2**9

# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Candidates(NamedTuple):
    """The output of candidate generation, before any pairwise comparison.

    Attributes:
        profiles: One row per document, with the digest of its shingle set.
        classes: One ``node`` per distinct set, with its ``first`` document.
        sets: The ``shingles`` of the nodes that may have a match.
        members: The ``group`` and ``part`` assignments of those nodes. Every matching pair shares a group.
    """

    profiles: DataFrame
    classes: DataFrame
    sets: DataFrame
    members: DataFrame


def _filter_by_shared_cells(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep the classes of identical sets that share enough sketch cells with other sets."""
    cells = profiles.select("digest", F.explode("cells").alias("cell"))
    digest_bounds = cells.groupBy("cell").agg(
        F.min("digest").alias("digest"), F.max("digest").alias("other")
    )
    unshared_counts = (
        digest_bounds.where("digest = other")
        .groupBy("other")
        .agg(F.count("*").alias("n_unshared"))
    )
    return classes.join(
        unshared_counts,
        F.expr("digest = other AND n_unshared >= n_decisive"),
        "left_anti",
    )


def _build_candidate_groups(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``(group, node)`` rows such that every pair of matching sets shares a group."""
    sketches = sets.select("node", "shingles").mapInArrow(
        similarity.all_cells, CELL_SCHEMA
    )
    cells = sketches.select("node", "band", "n_spare", F.explode("cells").alias("cell"))
    cell_counts = cells.groupBy("cell").agg(
        F.count("*").alias("n_rows"), F.min("node").alias("pivot")
    )
    shared_cells = join_summary(
        cells,
        cell_counts.where("n_rows > 1").withColumn("n_sets", F.col("n_rows")),
        ["cell"],
    )
    frequency_window = Window.partitionBy("node", "band").orderBy(
        F.desc("n_sets"), "cell"
    )
    ranked_cells = shared_cells.repartition("node").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return merge_overlapping_buckets(ranked_cells.where("rank > n_spare"))


@contextmanager
def _materialize_candidates(
    documents: DataFrame, similarity: JaccardSimilarity
) -> Iterator[Candidates]:
    """Yield the candidates, backed by scratch tables that are dropped when the context exits."""
    profile = block_udf(similarity.profile, PROFILE_TYPE)("text").alias("profile")
    shingles = block_udf(lambda block: similarity.sets(block).to_binary(), "binary")(
        "text"
    ).alias("shingles")
    spark = documents.sparkSession
    with temporary_conf(spark, SHUFFLE_CLEANUP_CONF), scratch_tables(
        spark, "jaccard"
    ) as store:
        profiled = documents.select("doc_id", *row_key(documents), profile)
        profiles = store(
            profiled.selectExpr(
                "doc_id", *ROW_KEY, "profile.*", "monotonically_increasing_id() AS node"
            )
        )
        classes = store(
            profiles.where("n_shingles > 0")
            .groupBy(*SET_KEY, "n_shingles", "n_decisive")
            .agg(
                F.min("node").alias("node"),
                F.min(F.struct(*ROW_KEY, "doc_id")).alias("first"),
                F.count("*").alias("n_rows"),
            )
        )
        keys = [f"first.{name}" for name in ROW_KEY]
        candidates = materialize_with_stats(
            _filter_by_shared_cells(profiles, classes).select(
                "node", "n_shingles", *keys
            )
        )
        texts = join_by_row_key(
            documents.select("doc_id", "text"), candidates.for_join, "inner"
        )
        sets = store(
            texts.dropDuplicates(["node"]).select("node", "n_shingles", shingles)
        )

        weights = sets.select(
            "node", F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
        )
        weighted_members = materialize(
            _build_candidate_groups(sets, similarity).join(weights, "node")
        )
        members = materialize(
            with_parts(weighted_members, F.col("weight"), PART_SHINGLES)
        )
        yield Candidates(profiles, classes, sets.drop("n_shingles"), members)


def _find_components(
    members: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the connected components of the matches within candidate groups, as ``(node, root)``.

    Every part of a group is first compared with part 0, which connects a large cluster of
    near-duplicates in linear time. Only the sets left outside their group's largest component
    then need to be compared with all the others.
    """

    def find_edges(members_df: DataFrame, partners_expr: str) -> DataFrame:
        member_sets = sets.join(materialize_with_stats(members_df).for_join, "node")
        return compare_tiles(
            member_sets, F.expr(partners_expr), similarity.connect, LINK_SCHEMA
        )

    first_pass_partners = (
        "IF(part = 0 AND n_parts > 1, sequence(1, n_parts - 1), array(0))"
    )
    components = connected_components(
        find_edges(members.withColumn("root", F.col("node")), first_pass_partners)
    )

    large_group_members = members.where("n_parts > 2 AND part > 0")
    if large_group_members.isEmpty():
        return components
    with_roots = large_group_members.join(components, "node", "left")
    remaining = materialize(
        with_roots.selectExpr("group", "node", "weight", "coalesce(root, node) AS root")
    )
    partitioned = with_core_aware_parts(
        remaining, F.col("root"), F.col("weight"), PART_SHINGLES
    )
    return connected_components(
        find_edges(partitioned, NON_CORE_PARTNERS_EXPR).unionByName(components)
    )


def _label_rows(candidates: Candidates, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's key, set size and the ``first`` document of its component (null for singletons)."""
    profiles, classes, sets, members = candidates
    labels = min_per_component(
        _find_components(members, sets, similarity), classes, "first"
    )
    duplicate_classes = classes.join(labels, "node", "left").where(
        "n_rows > 1 OR overall IS NOT NULL"
    )
    summary = duplicate_classes.selectExpr(
        *SET_KEY, "n_rows", "coalesce(overall, first) AS first"
    )
    rows = profiles.select("doc_id", *ROW_KEY, *SET_KEY, "n_shingles", "node")
    return join_summary(rows, summary, SET_KEY, "left")


def similar_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Null or blank texts have no
    shingles and match nothing. Rows with the same id are each compared by their own text. Rows with a
    null id are matched normally; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives empty output. Task memory grows with the longest text.
    """
    with _materialize_candidates(documents, similarity) as candidates:
        labelled = _label_rows(candidates, similarity)
        component_id = F.coalesce("first.doc_id", "doc_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def similar_pairs(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs ``(left_id, right_id, similarity)`` and class membership ``(doc_id, class_id)``.

    Documents with identical shingle sets form a class, identified by its smallest id. Each matching pair
    of classes appears once, with the smaller id on the left. A cluster of near-duplicates has
    quadratically many pairs, which is why ``similar_groups`` avoids enumerating them. Nulls, blank texts
    and duplicate ids are handled as in ``similar_groups``.
    """
    with _materialize_candidates(documents, similarity) as (
        profiles,
        classes,
        sets,
        members,
    ):
        matches = compare_tiles(
            members.join(sets, "node"),
            F.expr(ALL_PARTS_EXPR),
            similarity.pair,
            PAIR_SCHEMA,
        )
        edges = materialize(
            matches.selectExpr(
                "sort_array(array(node, partner)) AS link", "similarity"
            ).distinct()
        )
        endpoints = edges.withColumn("node", F.explode("link"))
        degrees = endpoints.groupBy("node").agg(F.count("*").alias("n_rows"))
        by_edge = salted_join(
            endpoints, classes.select("node", "first"), ["node"], degrees
        ).groupBy("link", "similarity")
        pairs = by_edge.agg(
            F.min("first")["doc_id"].alias("left_id"),
            F.max("first")["doc_id"].alias("right_id"),
        )

        duplicate_classes = classes.where("n_rows > 1").select(
            *SET_KEY, "n_rows", "first"
        )
        labelled = join_summary(
            profiles.select("doc_id", *SET_KEY, "node"),
            duplicate_classes,
            SET_KEY,
            "left",
        )
        membership = labelled.select(
            "doc_id", F.coalesce("first.doc_id", "doc_id").alias("class_id")
        )
        return materialize(
            pairs.select("left_id", "right_id", "similarity")
        ), materialize(membership)


def _find_edited_documents(
    documents: DataFrame, unedited: DataFrame
) -> MaterializedFrame:
    """Return the original ``ROW_KEY`` and current text hash (``now``) of each document whose text changed.

    Only non-null ids with exactly one distinct text in each input are considered.
    """
    versions = [
        df.where("doc_id IS NOT NULL").select(
            *row_key(df), F.lit(df is documents).alias("is_now")
        )
        for df in (documents, unedited)
    ]
    hash_aggs = [
        F.expr(
            f"if(min({hash_expr}) = max({hash_expr}), min({hash_expr}), NULL) AS {name}"
        )
        for name, hash_expr in (
            ("before", "if(is_now, NULL, key_text)"),
            ("now", "if(is_now, key_text, NULL)"),
        )
    ]
    changed = (
        versions[0]
        .union(versions[1])
        .groupBy("key_id")
        .agg(*hash_aggs)
        .where("before <> now")
    )
    return materialize_with_stats(changed.withColumnRenamed("before", "key_text"))


def drop_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    unedited: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``similar_groups``.

    The row with the smallest id is kept. Null ids sort last, ties are broken by text hash, and the choice
    among rows with the same id and text is arbitrary. Rows without words match nothing and are all kept.

    An upstream step, such as line deduplication, may have removed the text that two duplicates shared.
    To handle this, pass the original documents as ``unedited``. Both versions of each document are then
    matched, and it is kept only if it ranks first in the components of both. The original version is
    ignored for ids that are null or map to multiple texts.
    """
    texts = documents.select("doc_id", "text")
    if unedited is not None:
        edits = _find_edited_documents(texts, unedited).for_join
        texts = texts.union(
            join_by_row_key(unedited.select("doc_id", "text"), edits, "left_semi")
        )
    with _materialize_candidates(texts, similarity) as candidates:
        clustered = _label_rows(candidates, similarity).where("first IS NOT NULL")
        if unedited is None:
            clustered = clustered.withColumn("now", F.lit(None).cast("long"))
        else:
            clustered = clustered.join(edits.drop("key_text"), "key_id", "left")
        key_stats = clustered.groupBy(
            "key_id", F.coalesce("now", "key_text").alias("present")
        ).agg(
            F.expr(
                "bool_and(key_id = first.key_id AND (key_text = first.key_text OR now IS NOT NULL)) AS is_first"
            ),
            F.expr("count_if(now IS NULL OR now = key_text) AS n_rows"),
        )
        duplicate_keys = key_stats.where("n_rows > 1 OR NOT is_first").selectExpr(
            "key_id", "present AS key_text", "is_first"
        )
        duplicates = materialize_with_stats(
            duplicate_keys, any_first="bool_or(is_first)"
        )
    unique_rows = join_by_row_key(documents, duplicates.for_join, "left_anti")
    if not duplicates.figures["any_first"]:
        return unique_rows
    exact_duplicates = join_by_row_key(
        documents, duplicates.for_join.where("is_first"), "left_semi"
    )
    deduplicated = exact_duplicates.select(
        *row_key(exact_duplicates), F.struct("*").alias("row")
    ).dropDuplicates(ROW_KEY)
    return unique_rows.union(deduplicated.select("row.*"))
