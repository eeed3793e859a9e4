"""N-best SentencePiece encoding and decoding of whole documents.

A text's lattice splits into independent spans at boundaries that no piece can cross, mostly between
words. The forward Viterbi pass finds each span's best path and its margin over the second best.
A document's N best paths can differ from the best one only in the N - 1 spans with the smallest
margins, so the backward A* search covers only those spans, regardless of text length.

Unigram model scores are used unchanged. A BPE model has ranks instead of probabilities, so its pieces
are scored by Zipf's law. Per-piece scores alone cannot reproduce its merges, however, and a network
trained on its ids needs exactly those ids. A piece that deviates from the BPE segmentation therefore
incurs a per-byte penalty equal to the cost of the rarest piece. The best path then matches the model's
own output, and the next best paths are those that deviate from it least.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millgain.llm.lattice import (
    UNREACHABLE_SCORE,
    NO_EDGE,
    UNKNOWN,
    DetourPenalty,
    Lattice,
    PieceTrie,
    is_continuation_byte,
)
from millgain.llm.support.arrays import RaggedArray, concat_ranges, struct_array
from millgain.llm.support.frames import with_struct_fields
from millgain.llm.support.texts import Spans, block_udf, to_python_strings
from millgain.llm.support.word_cache import WordCache

SPACE_MARK = "▁"
PRIVATE_USE_START = 0xF0000

SCORE_SCALE = 2**16
UNKNOWN_PENALTY = 10.0
NO_SECOND_PATH = 2**31 - 1

# Appending this to a model's protobuf clears its character map and disables the dummy prefix and
# whitespace trimming, so that already normalized text passes through unchanged.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

EDIT_ARROW_TYPE = pa.struct(
    {"position": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
ALTERNATIVES_ARROW_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_ARROW_TYPE)})
)
ENCODING_TYPE = (
    "struct<ids: array<int>, score: double, round_trip: boolean, alternatives: "
    "array<struct<score: double, edits: array<struct<position: int, length: int, ids: array<int>>>>>>"
)


class _Vocabulary:
    """A model's lookup tables for lattice search, with space markers replaced by plain spaces."""

    def __init__(self, model: SentencePieceProcessor, follow_merges: bool) -> None:
        ids = list(range(len(model)))
        is_byte = np.array(model.is_byte(ids))
        is_control = np.array(model.is_control(ids))
        normal_ids = np.flatnonzero(
            ~(is_byte | is_control | model.is_unknown(ids) | model.is_unused(ids))
        )
        self.unknown_id = model.unk_id()
        self.byte_ids = np.flatnonzero(is_byte).astype(np.int32)

        piece_bytes = [
            piece.replace(SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        self.trie = PieceTrie(
            {piece_bytes[piece_id]: piece_id for piece_id in normal_ids}
        )
        self.crossable = np.tile(is_continuation_byte(np.arange(256)), 256)
        self.crossable[
            [
                a << 8 | b
                for piece_id in normal_ids
                for a, b in pairwise(piece_bytes[piece_id])
            ]
        ] = True
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        for piece_id in np.flatnonzero(is_control):
            piece_bytes[piece_id] = b""
        piece_bytes[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.spellings = RaggedArray.of_rows(piece_bytes, np.uint8)

        log_probabilities = np.array(model.get_score(ids))[normal_ids]
        self.detours = None
        if not _is_unigram(model):
            inverse_ranks = 1 / np.arange(1, len(normal_ids) + 1)
            log_probabilities = np.log(inverse_ranks / inverse_ranks.sum())
            if follow_merges:
                self._merger = SentencePieceProcessor(
                    model_proto=model.serialized_model_proto()
                    + IDENTITY_NORMALIZER_SPEC
                )
                self.detours = DetourPenalty(
                    round(-log_probabilities.min() * SCORE_SCALE), self._merged_widths
                )
        unknown_score = round((log_probabilities.min() - UNKNOWN_PENALTY) * SCORE_SCALE)
        self.scores = np.array(
            [unknown_score] * len(ids) + [unknown_score, 0, UNREACHABLE_SCORE]
        )
        self.scores[normal_ids] = np.round(log_probabilities * SCORE_SCALE)
        self.scores[
            self.byte_ids[is_continuation_byte(np.arange(len(self.byte_ids)))]
        ] = 0

    def lattice(self, texts: RaggedArray) -> Lattice:
        return Lattice(texts, self.trie, self.scores, self.detours)

    def _merged_widths(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Return the width of the BPE piece ending at each node, if any. Unknown characters incur no detour penalty."""
        widths = np.zeros(len(data), np.int64)
        in_vocab = np.ones(len(data), bool)
        nodes, width_indices = np.nonzero(edges < NO_EDGE)
        (
            widths[nodes],
            in_vocab[concat_ranges(nodes - width_indices, width_indices + 1)],
        ) = (width_indices + 1, False)
        runs = Spans.of_runs(RaggedArray.of_lengths(data, [len(data)]), in_vocab)
        if texts := to_python_strings(
            RaggedArray.of_lengths(data[in_vocab], runs.ends - runs.starts).to_binary()
        ):
            bpe_widths = self.spellings.lengths[
                RaggedArray.of_rows(
                    self._merger.encode(texts, num_threads=1), np.int32
                ).values
            ]
            widths[np.flatnonzero(in_vocab)[np.cumsum(bpe_widths) - 1]] = bpe_widths
        return widths

    def ids_of(
        self, lattice: Lattice, nodes: np.ndarray, widths: np.ndarray
    ) -> RaggedArray:
        """Return the ids of each edge, using byte fallback for unknown characters if the model supports it."""
        pieces = lattice.edges[nodes, widths - 1]
        lengths = np.where((pieces == UNKNOWN) & (len(self.byte_ids) > 0), widths, 1)
        ids = np.repeat(pieces, lengths)
        unknown = np.flatnonzero(pieces == UNKNOWN)
        unknown_bytes = lattice.data[
            concat_ranges(nodes[unknown] - widths[unknown] + 1, widths[unknown])
        ]
        ids[ids == UNKNOWN] = (
            self.byte_ids[unknown_bytes] if len(self.byte_ids) else self.unknown_id
        )
        return RaggedArray.of_lengths(ids, lengths)

    def best_paths(self, spans: RaggedArray) -> RaggedArray:
        """Return one row per span: the margin of its best path, followed by that path's ids."""
        lattice = self.lattice(spans)
        nodes = lattice.best_path_nodes()
        span_offsets = np.append(np.searchsorted(nodes, lattice.origins), len(nodes))
        ids = self.ids_of(lattice, nodes, lattice.last_width[nodes]).joined(
            span_offsets
        )
        margins = np.minimum(lattice.margins(), NO_SECOND_PATH)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.starts, margins), ids.lengths + 1
        )


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Probe for unigram-only N-best encoding, since SentencePiece does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _select_lowest_margin_spans(margins: RaggedArray, n: int) -> RaggedArray:
    """Return the indices of each text's ``n`` lowest-margin spans that have a second path, in text order."""
    counts = np.minimum(
        margins.holding(margins.values < NO_SECOND_PATH).sums(np.int64), n
    )
    keys = margins.holding(
        margins.values.astype(np.int64) << 32 | np.arange(len(margins.values))
    )
    for row in np.flatnonzero(counts):
        keys[row].partition(counts[row] - 1)
    return RaggedArray.of_lengths(
        np.sort(keys.values[concat_ranges(keys.starts, counts)] & 0xFFFFFFFF), counts
    )


@dataclass(frozen=True)
class PieceModel:
    """Wraps a SentencePiece model, using its pieces, scores, merges and normalization.

    If ``follow_merges`` is false, a BPE model's paths are ranked by Zipf's law alone.
    """

    proto: bytes = field(repr=False)
    follow_merges: bool = True

    @classmethod
    def from_file(cls, path: str | Path) -> PieceModel:
        return cls(Path(path).read_bytes())

    def __reduce__(self) -> tuple:
        return type(self), (self.proto, self.follow_merges)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _vocabulary(self) -> _Vocabulary:
        return _Vocabulary(self._library, self.follow_merges)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._vocabulary.best_paths)

    def _normalized(self, text: str) -> str:
        """Apply the model's normalization, keeping literal space markers distinct from real spaces."""
        if SPACE_MARK not in text:
            return self._library.normalize(text).replace(SPACE_MARK, " ")
        placeholder = next(
            chr(code) for code in count(PRIVATE_USE_START) if chr(code) not in text
        )
        return self._normalized(text.replace(SPACE_MARK, placeholder)).replace(
            placeholder, SPACE_MARK
        )

    def _runners_up(
        self, spans: Spans, margins: RaggedArray, best_paths: RaggedArray, n: int
    ) -> list[list[tuple]]:
        """Return each text's ``n`` next-best paths as ``(score loss, edits)`` relative to its best path."""
        selected_spans = _select_lowest_margin_spans(margins, n)
        lattice = self._vocabulary.lattice(spans.contents(selected_spans.values))

        def compute_edits(row: int, path: list[list[tuple[int, int]]]) -> list[tuple]:
            edits = []
            base_offset = best_paths.offsets.item(spans.offsets[row])
            for span, edges in zip(selected_spans[row].tolist(), path, strict=True):
                ids = [lattice.edges.item(node, width - 1) for node, width in edges]
                if UNKNOWN in ids:
                    ids = self._vocabulary.ids_of(
                        lattice, *np.transpose(edges)
                    ).values.tolist()
                if ids != (best_ids := best_paths[span].tolist()):
                    edits.append(
                        (
                            best_paths.offsets.item(span) - base_offset,
                            len(best_ids),
                            ids,
                        )
                    )
            return edits

        def find_alternatives(row: int, start: int, end: int) -> list[tuple]:
            paths = (
                (loss, compute_edits(row, path))
                for loss, path in lattice.paths(start, end - 1)
            )
            return list(
                islice(
                    ((loss, edits) for loss, edits in paths if edits),
                    n if end > start else 0,
                )
            )

        return [
            find_alternatives(row, *bounds)
            for row, bounds in enumerate(pairwise(selected_spans.offsets.tolist()))
        ]

    def encode(self, texts: pa.Array, n_best: int) -> pa.Array:
        """Encode a block of texts into the fields documented in ``encode_pieces``."""
        originals = to_python_strings(texts)
        data = RaggedArray.of_bytes(
            pa.array([self._normalized(text) for text in originals], pa.string())
        )
        is_boundary = np.zeros(len(data.values), bool)
        is_boundary[1:] = ~self._vocabulary.crossable.take(
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        )
        spans = Spans.of_cuts(data, is_boundary)

        cached, indices = self._cache.look_up(spans)
        margins = RaggedArray(cached.values[cached.starts][indices], spans.offsets)
        best_paths = RaggedArray.of_lengths(
            np.delete(cached.values, cached.starts), cached.lengths - 1
        ).take(indices)
        ids = best_paths.joined(spans.offsets)
        scores = ids.holding(self._vocabulary.scores.take(ids.values)).sums()
        alternatives = [
            [((score - loss) / SCORE_SCALE, edits) for loss, edits in paths]
            for score, paths in zip(
                scores.tolist(),
                self._runners_up(spans, margins, best_paths, n_best - 1),
                strict=True,
            )
        ]
        return struct_array(
            ids=ids.to_lists(),
            score=scores / SCORE_SCALE,
            round_trip=np.array(
                [
                    decoded == text
                    for decoded, text in zip(self.decode(ids), originals, strict=True)
                ]
            ),
            alternatives=pa.array(alternatives, ALTERNATIVES_ARROW_TYPE),
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        piece_bytes = self._vocabulary.spellings
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < len(piece_bytes)),
            ids.values,
            self._vocabulary.unknown_id,
        )
        text_bytes = piece_bytes.take(valid_ids.astype(np.int64)).joined(ids.offsets)
        dummy_prefix = self._normalized("a").removesuffix("a")
        return [
            text.removeprefix(dummy_prefix)
            for text in to_python_strings(text_bytes.to_binary())
        ]


def encode_pieces(
    documents: DataFrame, model: PieceModel, n_best: int = 4
) -> DataFrame:
    """Add the top ``n_best`` segmentations of each full text, or all of them if there are fewer.

    ``ids`` is the best segmentation and ``score`` its log-probability. ``round_trip`` indicates whether it
    decodes to the exact input text, which normalization may prevent. ``alternatives`` lists the next best
    in rank order, each as a score and a few edits to ``ids``; use ``segmentation`` to reconstruct one.

    Null text is treated as empty and has no ids or alternatives. Tie-breaking depends only on the text,
    so document ids and duplicate rows need no special handling. Other columns are preserved unless an
    output column has the same name. Empty input gives empty output. Task memory scales with the longest text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        documents,
        block_udf(
            lambda texts: broadcast_model.value.encode(texts, n_best), ENCODING_TYPE
        )("text"),
    )


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at the zero-based ``rank``, or null if there is none."""
    if rank == 0:
        return F.col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["position"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["position"]), edit["ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["edits"]), F.col("ids"), apply_edit
    )


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, ids: Column | str = "ids"
) -> DataFrame:
    """Decode ``ids`` to text and add it as the ``decoded`` column.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown
    piece, and invalid UTF-8 bytes to replacement characters.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.decode(RaggedArray.of_lists(id_lists)), pa.string()
        )

    return encoded_df.withColumn("decoded", block_udf(decode, "string")(ids))
