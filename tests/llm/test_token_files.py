"""Test that token files round-trip the tokenizer's IDs using an optimal length-limited Huffman code."""

from __future__ import annotations

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from millgain.llm import token_files
from millgain.llm.huffman import HuffmanCode, limited_code_lengths
from millgain.llm.support import word_cache
from millgain.llm.support.arrays import RaggedArray
from millgain.llm.token_files import TextEncoder, read_token_files, write_token_files
from millgain.session import temporary_conf
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 \u3000'.,!aZ7éя語😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=20,
)


@pytest.fixture(scope="module")
def encoder(tokenizers_dir) -> TextEncoder:
    return TextEncoder.from_file(tokenizers_dir / "byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="module")
def expected_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=300, deadline=None)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_reference_tokenizer(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_cache_overflow_does_not_change_encoding(encoder, expected_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 6)
    monkeypatch.setattr(word_cache, "POOL_SIZE", 900)
    small_cache_encoder = TextEncoder(encoder.definition, 2)
    rng = random.Random(1)
    for size in (50, 80, 900, 50, 50, 70, 60, 80):
        text = random_text(rng, size, ("ba", "ke", "mi"))
        assert small_cache_encoder.encode(
            pa.array([text])
        ).values.tolist() == expected_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizers_dir):
    word_bpe_encoder = TextEncoder.from_file(
        tokenizers_dir / "word_bpe_49k.json", end_id=0
    )
    text = "It's  TWO words,\nor 12."
    expected = (
        Tokenizer.from_str(word_bpe_encoder.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert word_bpe_encoder.encode(pa.array([text])).values.tolist() == [*expected, 0]


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    lengths = limited_code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    assert (
        lengths[1:] @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    bits, positions = HuffmanCode(np.array([2, 1, 3, 0, 3])).encode(
        RaggedArray.of_rows([[1, 0, 2, 4], [0]], int)
    )
    assert [f"{byte:08b}" for byte in bits.values] == [
        "01011011",
        "10000000",
        "10000000",
    ]
    assert positions.tolist() == [0, 1, 3, 6, 16]


def test_blocks_decode_independently_at_max_code_length():
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), 24))
    ids = np.random.default_rng(2).integers(0, 40, 1_000)
    bits, positions = code.encode(RaggedArray.of_lengths(ids, [1_000]))
    decoded = code.decode(bits.values, positions[[700, 13]], np.array([300, 5]))
    assert code.lengths.max() == 24 and decoded.values.tolist() == [
        *ids[700:],
        *ids[13:18],
    ]
    with pytest.raises(ValueError):
        limited_code_lengths(np.ones(9), 3)


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, encoder, expected_ids
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 150_000),
        *(random_text(rng, size) for size in range(200)),
    ]
    rows = [(-5, "first"), (-5, "first"), *enumerate(texts), (None, "last")]
    df = with_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "ids", "bits", "shard", "tie"
    )
    with temporary_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(df, str(tmp_path), encoder, block_tokens=64)

    ids = [expected_ids(text) for _, text in rows]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, ids), initial=0),
        ids,
        strict=False,
    )
    assert len(manifest.shard_tokens) > 1
    assert list(
        map(tuple, read_token_files(spark, str(tmp_path)).orderBy("start").collect())
    ) == list(expected)
    stored = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "shards").glob("*.parquet")))
    )
    assert stored["doc_id"].to_pylist() == [doc_id for doc_id, _ in rows]

    all_tokens = [token for doc_tokens in ids for token in doc_tokens]
    for start, stop in [
        (0, 1),
        (100, 100),
        (70, 333),
        (len(all_tokens) - 40_000, len(all_tokens) + 9),
    ]:
        range_rows = (
            read_token_files(spark, str(tmp_path), start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for row in range_rows for token in row.ids] == all_tokens[
            start:stop
        ]


def test_shards_are_balanced_despite_long_texts_and_duplicate_rows(
    spark, tmp_path, encoder
):
    rng = random.Random(5)
    rows = [
        (doc_id, random_text(rng, 200 if doc_id < 200 else 8))
        for doc_id in range(3_000)
    ]
    df = documents(spark, rows + [rows[-1]] * 3_000)
    sizes = write_token_files(
        df, str(tmp_path), encoder, shard_bytes=16_000
    ).shard_tokens
    shards = map(pq.read_table, (tmp_path / "shards").glob("*.parquet"))
    assert max(sizes) < 1.5 * np.mean(sizes)
    assert (
        max(sum(map(len, shard["bits"].to_pylist())) for shard in shards) < 1.5 * 16_000
    )


def test_each_document_is_encoded_once(spark, tmp_path, encoder, monkeypatch):
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingCode(HuffmanCode):
        def encode(self, ids):
            n_encoded.add(len(ids))
            return HuffmanCode.encode(self, ids)

    monkeypatch.setattr(token_files, "HuffmanCode", CountingCode)
    write_token_files(
        documents(spark, [(doc_id, "some words") for doc_id in range(300)]),
        str(tmp_path),
        encoder,
    )
    assert n_encoded.value == 300


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_write_handles_empty_input_and_rejects_overwrite(
    spark, tmp_path, encoder, rows
):
    write_token_files(documents(spark, rows), str(tmp_path), encoder)
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, [(9, "other")]), str(tmp_path), encoder)
    assert list(map(tuple, read_token_files(spark, str(tmp_path)).collect())) == [
        (1, 0, [2])
    ] * len(rows)
