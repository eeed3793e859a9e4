"""Tests that N-best segmentations match brute-force enumeration and decode to the original text."""

from __future__ import annotations

import math
import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millgain.llm import lattice
from millgain.llm.pieces import PieceModel, decode_pieces, encode_pieces, segmentation
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_sorted,
    with_conflicting_columns,
)


def field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(scores: dict[str, float]) -> PieceModel:
    """Build a unigram model by serializing the given piece scores as a protobuf."""
    unknown_field = field(1, field(1, b"<unk>") + b"\x18\x02")
    entries = [
        field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    piece_fields = [field(1, entry) for entry in entries]
    return PieceModel(
        unknown_field
        + b"".join(piece_fields)
        + field(2, b"\x18\x01")
        + field(3, field(1, b"identity"))
    )


def enumerate_segmentations(encoding: dict) -> list[tuple[float, list[int]]]:
    paths = [(encoding["score"], encoding["ids"])]
    for alternative in encoding["alternatives"]:
        ids = list(encoding["ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["position"] : edit["position"] + edit["length"]] = edit["ids"]
        paths.append((alternative["score"], ids))
    return paths


@pytest.fixture(scope="module")
def model(tokenizers_dir) -> PieceModel:
    return PieceModel.from_file(tokenizers_dir / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.proto)


def test_matches_sentencepiece_on_unigram_model():
    rng = random.Random(1)
    pieces = [
        "▁",
        "a",
        "b",
        "é",
        "▁a",
        "▁b",
        "ab",
        "ba",
        "aa",
        "bé",
        "▁ab",
        "aba",
        "a▁b",
        "éab",
    ]
    unigram_model = build_unigram_model({piece: -rng.uniform(1, 9) for piece in pieces})
    reference = SentencePieceProcessor(model_proto=unigram_model.proto)
    texts = ["a" + "".join(rng.choices("aabbé ", k=size)) for size in range(60)]
    for text, encoding in zip(
        texts, unigram_model.encode(pa.array(texts), 7).to_pylist(), strict=True
    ):
        expected = [
            sum(reference.get_score(ids))
            for ids in reference.nbest_encode(text, nbest_size=7)
        ]
        paths = enumerate_segmentations(encoding)
        assert [score for score, _ in paths] == pytest.approx(expected, abs=1e-3)
        assert [sum(reference.get_score(ids)) for _, ids in paths] == pytest.approx(
            expected, abs=1e-3
        )
    assert unigram_model.encode(pa.array(["a語b"]), 1)[0][
        "ids"
    ].as_py() == reference.encode("a語b")


@pytest.mark.parametrize("follow_merges", [False, True])
def test_matches_brute_force_with_zipf_scores(model, library, follow_merges):
    pieces = library.id_to_piece(list(range(259, len(library))))
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    scores = {
        piece.replace("▁", " "): -math.log(rank * harmonic_sum)
        for rank, piece in enumerate(pieces, start=1)
    }
    off_path_penalty = min(scores.values()) * follow_merges

    @cache
    def enumerate_scores(text: str, bpe_edges: frozenset) -> list[float]:
        prefixes = [
            text[:size] for size in range(1, len(text) + 1) if text[:size] in scores
        ]
        prefix_scores = {
            prefix: scores[prefix]
            + off_path_penalty
            * len(prefix.encode())
            * ((prefix, text) not in bpe_edges)
            for prefix in prefixes
        }
        suffix_scores = {
            prefix: enumerate_scores(text[len(prefix) :], bpe_edges)
            for prefix in prefixes
        }
        return (
            [
                prefix_scores[prefix] + suffix_score
                for prefix in prefixes
                for suffix_score in suffix_scores[prefix]
            ]
            if text
            else [0.0]
        )

    texts = [
        "7",
        "a",
        "the mill",
        "unbelievable",
        "to be, or not",
        "   wörld",
        "aaaaaaaaaa",
        "a a a a a a",
    ]
    encodings = (
        PieceModel(model.proto, follow_merges).encode(pa.array(texts), 9).to_pylist()
    )
    for text, encoding in zip(texts, encodings, strict=True):
        bpe_pieces = [
            piece.replace("▁", " ") for piece in library.encode(text, out_type=str)
        ]
        bpe_edges = frozenset(
            (piece, "".join(bpe_pieces[i:])) for i, piece in enumerate(bpe_pieces)
        )
        expected = sorted(enumerate_scores(f" {text}", bpe_edges), reverse=True)[:9]
        assert [
            score for score, _ in enumerate_segmentations(encoding)
        ] == pytest.approx(expected, abs=1e-3)


# SentencePiece treats a literal whitespace marker (U+2581) as a space, so it does not round-trip.
NON_MARKER_CHARACTERS = st.characters(codec="utf-8", exclude_characters="▁")


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(st.text(NON_MARKER_CHARACTERS) | st.text(" \n=thea語🜁"), min_size=1)
)
def test_best_bpe_path_matches_sentencepiece_encoding(model, library, texts):
    assert model.encode(pa.array(texts), 2).field("ids").to_pylist() == library.encode(
        texts
    )


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\n\rthe語🜁"), min_size=1, max_size=5))
def test_paths_are_distinct_and_decode_to_original_text(model, library, texts):
    for text, encoding in zip(
        texts, model.encode(pa.array(texts), 5).to_pylist(), strict=True
    ):
        paths = [tuple(ids) for _, ids in enumerate_segmentations(encoding)]
        assert encoding["round_trip"] and len(set(paths)) == len(paths)
        assert {library.decode(list(ids)) if ids else "" for ids in paths} == {text}
        assert model.encode(pa.array([text]), 5).to_pylist() == [encoding]


@pytest.mark.parametrize("follow_merges", [False, True])
def test_vectorized_and_scalar_scoring_match_on_long_spans(
    model, monkeypatch, follow_merges
):
    rng, encodings = random.Random(4), []
    alphabets = ["=", "=-", "thea", "ae語🜁é", " \n"]
    texts = pa.array(
        [
            "".join(rng.choices(alphabet, k=size))
            for alphabet in alphabets
            for size in (1, 40, 700)
        ]
    )
    monkeypatch.setattr(lattice, "LOOP_BYTES", 37)
    for scalar_threshold in (0, 3, math.inf):
        monkeypatch.setattr(lattice, "FEW_TEXTS", scalar_threshold)
        encodings.append(
            PieceModel(model.proto, follow_merges).encode(texts, 5).to_pylist()
        )
    assert encodings[0] == encodings[1] == encodings[2]


def test_edge_cases_round_trip(spark, model):
    long_texts = [random_text(random.Random(2), 150_000), "a" * 20_000]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        (None, "no id"),
        (7, "again"),
        (7, "again"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "ids", "score"),
        model,
        n_best=3,
    )
    best_df = decode_pieces(encoded_df, model).withColumnRenamed("decoded", "best")
    result = decode_pieces(
        best_df.withColumn("third", segmentation(2)), model, "third"
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert (row.best, row.round_trip, row.result) == (row.text or "", True, "mine")
        assert (
            row.decoded == (row.text if len(row.alternatives) == 2 else "")
            and row.third != row.ids
        )


def test_out_of_vocabulary_ids_decode_as_unknown(spark, model):
    df = spark.createDataFrame([([1, None, 99_999, 2],), (None,)], "ids array<int>")
    assert collect_sorted(decode_pieces(df, model), "decoded") == [("",), ("⁇  ⁇ ",)]


def test_empty_input(spark, model):
    assert encode_pieces(documents(spark, []), model).collect() == []
