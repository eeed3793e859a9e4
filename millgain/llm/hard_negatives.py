"""Mine hard negatives for contrastive training using a secondary sort.

A hard negative has a different label from its anchor and scores slightly below one of the anchor's
positives. Scored pairs are packed into byte keys that sort by anchor, descending score and id. A single
shuffle partitions the keys by anchor and sorts them, and each task then streams over them: a positive
opens a score window, and subsequent negatives fill the open windows. Those windows are the only state
kept per anchor.

Anchors are scored against the rows in tiles of bounded size. A pair outside its tile's top k cannot be in
the global top k, so each tile emits only its top positives and, once those have determined the windows,
the top negatives of each window. This gives the same result from only a few keys per anchor and tile.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.llm.support.arrays import RaggedArray, record_batch
from millgain.operators.joins import materialize_with_stats
from millgain.sources.shipping import ship_library
from millgain.sources.workspace import materialize

PAIR_SCHEMA = "anchor_id long, score long, vec_id long"
TRIPLE_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# Approximate number of vector components per side of a tile, and of scores computed at a time.
BLOCK_COMPONENTS = 2**22
SCORES_PER_STRIP = 2**20
TASKS_PER_CORE = 64

# Approximate maximum number of keys per sort task.
KEYS_PER_TASK = 2**20

LEAST, GREATEST = -(2**63), 2**63 - 1

# Below this squared norm, every partial sum of a dot product is an integer that a double represents exactly.
EXACT_DOUBLE_LIMIT = 2.0**52

# Key layout: anchor, descending score, is-negative flag, id. Positives sort first on ties, because
# the window for a score of 0 includes 0 itself.
SORT_KEY = struct.Struct(">QQ?Q")
ANCHOR_BYTES = 8


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: up to ``n_positives`` per anchor, and up to ``n_negatives`` per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score. Each vector
    component ``x`` is quantized to ``floor(scale * x)``, so that scores are integers and ties are exact.
    """

    n_positives: int = 5
    n_negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale) < 1:
            raise ValueError("n_positives, n_negatives and scale must be at least 1")
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError("the percents must rise, and lie from 0 to 100")

    def window(self, score: int | np.ndarray) -> tuple:
        """Return the inclusive score bounds for a positive's negatives, without overflowing int64."""
        hundreds, remainder = divmod(score, 100)
        low = hundreds * self.low_percent - remainder * self.low_percent // -100
        return low, hundreds * self.high_percent + remainder * self.high_percent // 100


def pack(anchor_id: int, score: int, vec_id: int, is_negative: bool) -> bytes:
    """Encode a pair as a byte key that sorts in the order ``stream_triples`` expects."""
    return SORT_KEY.pack(
        anchor_id - LEAST, GREATEST - score, is_negative, vec_id - LEAST
    )


@dataclass(slots=True)
class _OpenWindow:
    positive_id: int
    score: int
    low: int
    high: int
    n_filled: int = 0


def stream_triples(keys: Iterable[bytes], mining: MiningConfig) -> Iterator[tuple]:
    """Yield ``TRIPLE_SCHEMA`` rows from sorted keys, which may cover all pairs or only the top-ranked ones."""
    current_anchor, windows = None, []
    for key in keys:
        anchor, inverted_score, is_negative, unsigned_id = SORT_KEY.unpack(key)
        score = GREATEST - inverted_score
        vec_id = unsigned_id + LEAST
        if anchor != current_anchor:
            current_anchor, windows = anchor, []
        if is_negative:
            for window in windows:
                if (
                    window.n_filled < mining.n_negatives
                    and window.low <= score <= window.high
                ):
                    window.n_filled += 1
                    yield anchor + LEAST, window.positive_id, window.n_filled, vec_id, window.score, score
        elif len(windows) < mining.n_positives:
            windows.append(_OpenWindow(vec_id, score, *mining.window(score)))


class _VectorBlock:
    """One side of a tile, sorted by id, with its vectors quantized to integer values."""

    def __init__(self, rows: pa.Table, labels: pa.Array, scale: int) -> None:
        self.rows = rows.sort_by("vec_id")
        self.ids = self.rows["vec_id"].to_numpy()
        self.labels = pc.index_in(self.rows["label"], labels).fill_null(-1).to_numpy()
        components = RaggedArray.of_lists(
            self.rows["embedding"].combine_chunks()
        ).values.astype(np.float64)
        with np.errstate(over="ignore"):
            self.vectors = np.nan_to_num(np.floor(scale * components)).reshape(
                len(rows), -1
            )
            self.is_huge = np.square(self.vectors).sum(axis=1) >= EXACT_DOUBLE_LIMIT


def _arbitrary_precision_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    to_python_int = np.frompyfunc(int, 1, 1)
    return np.clip(
        to_python_int(left) @ to_python_int(right).T, LEAST, GREATEST
    ).astype(np.int64)


def _compute_scores(
    anchors: _VectorBlock, strip: slice, rows: _VectorBlock
) -> np.ndarray:
    """Compute exact dot products in float64, falling back to arbitrary precision for large-norm vectors."""
    vectors = anchors.vectors[strip]
    is_huge = anchors.is_huge[strip]
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (vectors @ rows.vectors.T).astype(np.int64)
    if is_huge.any():
        scores[is_huge] = _arbitrary_precision_products(vectors[is_huge], rows.vectors)
    if rows.is_huge.any():
        scores[:, rows.is_huge] = _arbitrary_precision_products(
            vectors, rows.vectors[rows.is_huge]
        )
    return scores


def _rank_cells(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the ``(anchor, row)`` indices of ``wanted`` cells as columns, sorted by anchor, descending score and id."""
    anchor_idx, row_idx = np.nonzero(wanted)
    return np.array([anchor_idx, row_idx])[
        :, np.lexsort((~scores[anchor_idx, row_idx], anchor_idx))
    ]


def _top_k_mask(anchors: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` cells per anchor, given anchor indices in ``_rank_cells`` order."""
    return np.arange(len(anchors)) - np.searchsorted(anchors, anchors) < k


def _select_top_positives(
    scores: np.ndarray,
    anchors: _VectorBlock,
    strip: slice,
    rows: _VectorBlock,
    mining: MiningConfig,
) -> np.ndarray:
    is_positive = (anchors.labels[strip, None] == rows.labels) & (
        anchors.ids[strip, None] != rows.ids
    )
    kth = -min(mining.n_positives, len(rows.ids))
    cutoff_scores = np.partition(np.where(is_positive, scores, LEAST), kth, axis=1)[
        :, [kth]
    ]
    cells = _rank_cells(scores, is_positive & (scores >= cutoff_scores))
    return cells[:, _top_k_mask(cells[0], mining.n_positives)]


def _select_top_negatives(
    scores: np.ndarray,
    anchors: _VectorBlock,
    strip: slice,
    rows: _VectorBlock,
    mining: MiningConfig,
) -> np.ndarray:
    positives = RaggedArray.of_lists(
        anchors.rows["positive_scores"][strip].combine_chunks()
    )
    offsets = np.minimum(
        np.arange(positives.lengths.max())[:, None], positives.lengths - 1
    )
    lower_bounds, upper_bounds = mining.window(
        positives.values[positives.starts + offsets]
    )
    in_range = (scores >= lower_bounds.min(axis=0)[:, None]) & (
        scores <= upper_bounds.max(axis=0)[:, None]
    )
    cells = _rank_cells(scores, in_range & (anchors.labels[strip, None] != rows.labels))
    anchor_idx = cells[0]
    score = scores[*cells]
    is_selected = np.zeros(cells.shape[1], bool)
    for low, high in zip(lower_bounds, upper_bounds, strict=True):
        in_window_idx = np.flatnonzero(
            (score >= low[anchor_idx]) & (score <= high[anchor_idx])
        )
        is_selected[
            in_window_idx[_top_k_mask(anchor_idx[in_window_idx], mining.n_negatives)]
        ] = True
    return cells[:, is_selected]


@dataclass(frozen=True)
class _TileGrid:
    """A tiled cross join of anchors and ``rows``, both hashed into blocks by id to avoid label or vector skew."""

    rows: DataFrame
    n_anchor_blocks: int
    n_row_blocks: int
    mining: MiningConfig

    def leading_pairs(
        self, anchors: DataFrame, select_pairs: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Score each tile and return the pairs chosen by ``select_pairs`` as ``PAIR_SCHEMA`` rows."""
        mining = self.mining

        def score_tile(anchor_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            batches = [
                record_batch(
                    **dict.fromkeys(
                        ("anchor_id", "score", "vec_id"), np.zeros(0, np.int64)
                    )
                )
            ]
            if len(anchor_rows) and len(candidate_rows):
                labels = anchor_rows["label"].unique()
                left = _VectorBlock(anchor_rows, labels, mining.scale)
                right = _VectorBlock(candidate_rows, labels, mining.scale)
                strip_rows = math.ceil(SCORES_PER_STRIP / len(candidate_rows))
                for start in range(0, len(anchor_rows), strip_rows):
                    strip = slice(start, start + strip_rows)
                    scores = _compute_scores(left, strip, right)
                    anchor_idx, row_idx = select_pairs(
                        scores, left, strip, right, mining
                    )
                    anchor_ids = left.ids[start + anchor_idx]
                    batches.append(
                        record_batch(
                            anchor_id=anchor_ids,
                            score=scores[anchor_idx, row_idx],
                            vec_id=right.ids[row_idx],
                        )
                    )
            return pa.Table.from_batches(batches)

        block_counts = {
            "anchor_block": self.n_anchor_blocks,
            "row_block": self.n_row_blocks,
        }
        tile_keys = [*block_counts, "dimension"]
        sides = []
        for side, block_col, other_block_col in (
            (anchors, "anchor_block", "row_block"),
            (self.rows, "row_block", "anchor_block"),
        ):
            replicated = side.selectExpr(
                "*",
                f"int(pmod(xxhash64(vec_id), {block_counts[block_col]})) AS {block_col}",
                f"explode(sequence(0, {block_counts[other_block_col] - 1})) AS {other_block_col}",
                "size(embedding) AS dimension",
            )
            # Spark prunes the columns shared by both sides of a cogroup unless each side re-aliases them.
            sides.append(
                replicated.toDF(*replicated.columns)
                .repartition(self.n_tasks, *tile_keys)
                .groupBy(*tile_keys)
            )
        return sides[0].cogroup(sides[1]).applyInArrow(score_tile, PAIR_SCHEMA)

    @property
    def n_tasks(self) -> int:
        """Explicit partition count. Tiles are small but compute-heavy, so Spark should not coalesce them by size."""
        n_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return min(self.n_anchor_blocks * self.n_row_blocks, TASKS_PER_CORE * n_cores)


def _get_valid_unique_rows(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    rows = embeddings.where(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    ).select(
        F.col("vec_id").cast("long"),
        F.struct("label", "embedding", is_anchor.alias("is_anchor")).alias("row"),
    )
    return (
        rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Build training triples for the ``(vec_id, label, embedding)`` rows selected by ``is_anchor``.

    Rows are ranked by their score against the anchor, with ties going to the smaller id. The positives are
    the top-ranked other rows with the anchor's label. Each is paired with the top-ranked rows of other
    labels in its score window, with ``rank`` starting at 1. A positive with an empty window produces no
    rows, which is always the case if its score is negative.

    Rows with a null id, label or vector, or a null or non-finite component, are excluded. Rows are
    deduplicated by id, keeping the maximum by label and then vector. Vectors of different dimensions are
    not compared. Scores are exact and clamped to the int64 range. Other columns are used only by
    ``is_anchor``, and empty input gives empty output.
    """
    spark = embeddings.sparkSession
    ship_library(spark)
    rows = materialize_with_stats(
        _get_valid_unique_rows(embeddings, is_anchor),
        n_anchors="count_if(is_anchor)",
        anchor_size="sum(if(is_anchor, size(embedding) + 1, 0))",
        total_size="sum(size(embedding) + 1)",
    )
    n_anchors = rows.figures["n_anchors"]
    n_cores = spark.sparkContext.defaultParallelism
    if not n_anchors:
        return spark.createDataFrame([], TRIPLE_SCHEMA)
    n_anchor_blocks = math.ceil(rows.figures["anchor_size"] / BLOCK_COMPONENTS)
    n_row_blocks = math.ceil(
        max(rows.figures["total_size"] / BLOCK_COMPONENTS, n_cores / n_anchor_blocks)
    )
    grid = _TileGrid(rows.frame, n_anchor_blocks, n_row_blocks, mining)
    anchors = rows.frame.where("is_anchor")

    rank = F.row_number().over(
        Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_positives = grid.leading_pairs(anchors, _select_top_positives).withColumn(
        "place", rank
    )
    positives = materialize(
        ranked_positives.where(F.col("place") <= mining.n_positives).drop("place")
    )
    positive_scores = positives.groupBy(F.expr("anchor_id AS vec_id")).agg(
        F.collect_list("score").alias("positive_scores")
    )
    negatives = grid.leading_pairs(
        materialize(anchors.join(positive_scores, "vec_id")), _select_top_negatives
    )

    pairs = positives.withColumn("is_negative", F.lit(False)).union(
        negatives.withColumn("is_negative", F.lit(True))
    )
    max_keys = n_anchors * mining.n_positives * (1 + mining.n_negatives * n_row_blocks)
    sorted_rdd = pairs.rdd.map(
        lambda pair: (pack(*pair), None)
    ).repartitionAndSortWithinPartitions(
        max(n_cores, math.ceil(max_keys / KEYS_PER_TASK)),
        lambda key: zlib.crc32(key[:ANCHOR_BYTES]),
    )
    triples = sorted_rdd.keys().mapPartitions(lambda keys: stream_triples(keys, mining))
    return spark.createDataFrame(triples, TRIPLE_SCHEMA)
