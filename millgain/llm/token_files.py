"""Write a corpus as Huffman-coded token IDs and read back arbitrary token ranges.

A token folder contains:

``shards/``
    Documents sorted by ascending ``doc_id``, within and across files. Each row has the encoded ``bits``
    and ``checkpoints``, the bit offset of each token block, so that blocks can be decoded
    independently. ``offset`` is the document's token offset within its ``shard``. Parquet serves only
    as a container, providing commits that tolerate executor loss on any file system.
``manifest.json``
    The code length of each token ID (enough to rebuild a canonical Huffman code), the block size, and
    the token count per shard. It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from millgain.llm.huffman import HuffmanCode, limited_code_lengths
from millgain.llm.support.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    record_batch,
)
from millgain.llm.support.frames import scratch_tables
from millgain.llm.support.texts import (
    SPACE,
    Spans,
    block_udf,
    iter_blocks,
    is_white_space,
    to_python_strings,
)
from millgain.llm.support.word_cache import WordCache
from millgain.sources.folder import Folder
from millgain.sources.shipping import ship_library

MANIFEST_FILE = "manifest.json"
ENCODED_COLUMNS = (
    "doc_id long, n_tokens long, checkpoints array<long>, bits binary, shard int"
)
SHARD_SCHEMA = f"{ENCODED_COLUMNS}, offset long"
DECODE_BYTES = 2**20

# Document sort key. It is unique per row, so a shard boundary can fall between duplicate rows.
ORDER_KEY = np.dtype(
    [("has_no_id", bool), ("doc_id", np.int64), ("tie", np.int64), ("serial", np.int64)]
)
SAMPLES_PER_SHARD = 256


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits."""
    alphanumeric = _byte_mask(string.ascii_letters + string.digits)
    punctuation = _byte_mask(string.punctuation)
    before_white_space = np.outer(
        alphanumeric | punctuation, is_white_space(np.arange(256))
    )
    return (before_white_space | np.outer(alphanumeric, punctuation)).ravel()


SAFE_SPLIT_TABLE = _build_safe_split_table()

# Possible leading bytes of a UTF-8 whitespace character.
WHITE_SPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Latin and Cyrillic letters with an optional leading space, which the pre-tokenizer never splits.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
LAST_PLAIN_LETTER = "я"


@dataclass(frozen=True)
class TextEncoder:
    """Encodes text with a ``tokenizers`` definition, adding no special tokens except a trailing ``end_id``.

    The token IDs match the library's output for the full text. Byte-level BPE never merges across
    words, so for those tokenizers each word is encoded once and cached, and plain words are passed
    directly to the BPE model.
    """

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> TextEncoder:
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_into_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and self._tokenizer.normalizer is None
        )
        return (
            is_plain and pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def n_ids(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values()) + 1

    @cached_property
    def _byte_level_spelling(self) -> list[str]:
        return [
            normalizers.ByteLevel().normalize_str(chr(code))
            for code in range(ord(LAST_PLAIN_LETTER) + 1)
        ]

    def _has_added_token(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            found |= np.asarray(
                pc.match_substring(texts, token.content).fill_null(False)
            )
        return found

    def _encode_words(self, spans: RaggedArray) -> RaggedArray:
        words = spans.to_binary().view(pa.string())
        translation_table = self._byte_level_spelling
        is_plain = np.asarray(
            pc.match_substring_regex(words, PLAIN_WORD)
        ) & ~self._has_added_token(words)
        bpe_tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_word(word: str, skip_pre_tokenizer: bool) -> list[int]:
            if skip_pre_tokenizer:
                return [
                    token.id
                    for token in bpe_tokenize(word.translate(translation_table))
                ]
            return encode(word, add_special_tokens=False).ids

        return RaggedArray.of_rows(
            list(
                map(
                    encode_word,
                    to_python_strings(words),
                    is_plain & self._splits_into_words,
                )
            ),
            np.int32,
        )

    def _words(self, texts: pa.Array) -> Spans:
        text_bytes = RaggedArray.of_bytes(texts)
        split_mask = np.zeros(len(text_bytes.values), bool)
        if self._splits_into_words:
            left_bytes = text_bytes.values[:-1]
            right_bytes = text_bytes.values[1:]
            split_mask[1:] = SAFE_SPLIT_TABLE.take(
                left_bytes.astype(np.uint16) << 8 | right_bytes
            )
            space_indices = np.flatnonzero((left_bytes == SPACE) & ~split_mask[:-1])
            split_mask[space_indices] = ~WHITE_SPACE_LEAD_BYTE_MASK[
                right_bytes[space_indices]
            ]
            for row in np.flatnonzero(self._has_added_token(texts)):
                text_bytes.holding(split_mask)[row][:] = False
        return Spans.of_cuts(text_bytes, split_mask)

    def encode(self, texts: pa.Array) -> RaggedArray:
        words = self._words(texts)
        cached_ids, cache_indices = self._cache.look_up(words)
        ids = cached_ids.take(cache_indices).joined(words.offsets)
        return RaggedArray.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read and decode the shards."""

    code_lengths: list[int]
    block_tokens: int
    shard_tokens: list[int]


def _count_token_frequencies(
    tokens: DataFrame, id_type: np.dtype, n_ids: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(n_ids, np.int64)
        for block in iter_blocks(batches, "ids"):
            partial_counts += np.bincount(
                RaggedArray.of_bytes(block["ids"], id_type).values, minlength=n_ids
            )
        yield record_batch(
            id=np.flatnonzero(partial_counts), n=partial_counts[partial_counts > 0]
        )

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["sum(n)"].to_numpy()
    return counts


def _order_keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    key_columns = (
        rows["doc_id"].is_null(),
        rows["doc_id"].fill_null(0),
        rows["tie"],
        rows["serial"],
    )
    return np.rec.fromarrays([np.asarray(column) for column in key_columns], ORDER_KEY)


def _estimate_shard_boundaries(
    tokens: DataFrame, n_tokens: int, n_shards: int
) -> np.ndarray:
    """Estimate the starting ``ORDER_KEY`` of each shard after the first, without reading token IDs.

    Documents are sampled in proportion to their length, so shards have roughly equal token counts.
    """
    stride = max(n_tokens // (n_shards * SAMPLES_PER_SHARD), 1)
    sort_key = F.struct(
        F.isnull("doc_id").alias("has_no_id"), "doc_id", "tie", "serial"
    )
    n_samples = F.expr(
        f"int((n_tokens + pmod(xxhash64(serial), {stride})) DIV {stride})"
    )
    sample = tokens.select(F.explode(F.array_repeat(sort_key, n_samples)).alias("key"))
    partitioned = sample.repartitionByRange(n_shards, "key").withColumn(
        "shard", F.spark_partition_id()
    )
    min_keys = (
        partitioned.groupBy("shard").agg(F.min("key").alias("key")).select("key.*")
    )
    return np.sort(_order_keys(min_keys.toArrow()))[1:]


def _encode_tokens(
    tokens: DataFrame,
    id_type: np.dtype,
    code: HuffmanCode,
    block_tokens: int,
    boundaries: np.ndarray,
) -> DataFrame:
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, "ids"):
            ids = RaggedArray.of_bytes(block["ids"], id_type)
            bits, bit_offsets = code.encode(ids)
            n_blocks = -(-ids.lengths // block_tokens)
            row_indices = np.repeat(np.arange(len(ids)), n_blocks)
            checkpoints = (
                bit_offsets[
                    ids.starts[row_indices] + block_tokens * concat_ranges(0, n_blocks)
                ]
                - 8 * bits.starts[row_indices]
            )
            yield record_batch(
                doc_id=block["doc_id"],
                n_tokens=ids.lengths,
                checkpoints=RaggedArray.of_lengths(checkpoints, n_blocks).to_lists(),
                bits=bits.to_binary(),
                shard=np.searchsorted(
                    boundaries, _order_keys(block), side="right"
                ).astype(np.int32),
                tie=block["tie"],
                serial=block["serial"],
            )

    return tokens.mapInArrow(compress, f"{ENCODED_COLUMNS}, tie long, serial long")


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    for batch in batches:
        offsets = next_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        next_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    max_code_bits: int = 18,
    block_tokens: int = 250,
    shard_bytes: int = 64 * 2**20,
) -> Manifest:
    """Tokenize and write all documents, using one Huffman code built from their token frequencies.

    The folder must not already contain token files. Each text is tokenized and encoded once, and only its
    compressed form is shuffled. There is one shard per shuffle partition, or more if shards would exceed
    roughly ``shard_bytes``. Task memory scales with the shard size and the longest text.

    Null or empty texts produce only the end token. Duplicate rows are preserved. Null ``doc_id`` values sort
    last, and ties are broken by text hash. Other columns are ignored. Empty input produces files with no tokens.
    """
    spark = documents.sparkSession
    id_type = np.min_scalar_type(encoder.n_ids - 1)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenize(texts: pa.Array) -> pa.Array:
        ids = broadcast_encoder.value.encode(texts)
        return ids.holding(ids.values.astype(id_type)).to_binary()

    with scratch_tables(spark, "tokens") as store:
        tokenized = documents.select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("tie"),
            F.monotonically_increasing_id().alias("serial"),
            block_udf(tokenize, "binary")("text").alias("ids"),
        )
        tokens = store(
            tokenized.selectExpr(
                "*", f"octet_length(ids) DIV {id_type.itemsize} AS n_tokens"
            )
        )
        counts = _count_token_frequencies(tokens, id_type, encoder.n_ids)
        code = HuffmanCode(limited_code_lengths(counts, max_code_bits))
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(
            math.ceil(counts @ code.lengths / (8 * shard_bytes)), n_partitions
        )
        boundaries = _estimate_shard_boundaries(tokens, int(counts.sum()), n_shards)
        partitioned = _encode_tokens(
            tokens, id_type, code, block_tokens, boundaries
        ).repartitionById(len(boundaries) + 1, "shard")
        shards = partitioned.sortWithinPartitions(
            F.asc_nulls_last("doc_id"), "tie", "serial"
        ).drop("tie", "serial")
        shards.mapInArrow(_with_offsets, SHARD_SCHEMA).write.parquet(
            f"{folder}/shards", compression="none"
        )

    shard_sizes = dict(
        _read_shards(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    shard_tokens = [
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)
    ]
    manifest = Manifest(code.lengths.tolist(), block_tokens, shard_tokens)
    Folder(spark, folder).write_new_json(MANIFEST_FILE, asdict(manifest))
    return manifest


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the tokens at positions ``[start, stop)`` as ``(doc_id, start, ids)`` rows; all tokens by default.

    A row's ``start`` is the global position of its first token. Only blocks overlapping the range are decoded.
    """
    manifest = Manifest(**Folder(spark, folder).read_json(MANIFEST_FILE))
    code = HuffmanCode(np.array(manifest.code_lengths, np.int64))
    block_size = manifest.block_tokens
    shard_starts = lengths_to_offsets(manifest.shard_tokens)
    stop = shard_starts[-1] if stop is None else max(start, stop)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_blocks(batches, "bits", DECODE_BYTES):
            bits = RaggedArray.of_bytes(rows["bits"])
            checkpoints = RaggedArray.of_lists(rows["checkpoints"])
            n_tokens = rows["n_tokens"].to_numpy()
            doc_starts = (
                shard_starts[rows["shard"].to_numpy()] + rows["offset"].to_numpy()
            )
            begin, end = (
                np.clip(bound - doc_starts, 0, n_tokens) for bound in (start, stop)
            )

            n_blocks = np.where(
                end > begin, -(-end // block_size) - begin // block_size, 0
            )
            row_indices = np.repeat(np.arange(len(rows)), n_blocks)
            block_indices = concat_ranges(begin // block_size, n_blocks)
            bit_offsets = (
                8 * bits.starts[row_indices]
                + checkpoints.values[checkpoints.starts[row_indices] + block_indices]
            )
            decoded = code.decode(
                bits.values,
                bit_offsets,
                np.minimum(
                    block_size, n_tokens[row_indices] - block_size * block_indices
                ),
            )
            token_indices = concat_ranges(
                decoded.joined(lengths_to_offsets(n_blocks)).starts
                + begin % block_size,
                end - begin,
            )
            ids = RaggedArray.of_lengths(decoded.values[token_indices], end - begin)
            yield record_batch(
                doc_id=rows["doc_id"], start=doc_starts + begin, ids=ids.to_lists()
            ).filter(end > begin)

    ship_library(spark)
    first_shard, last_shard = (
        np.searchsorted(shard_starts, [start, stop - 1], side="right") - 1
    )
    shards = _read_shards(spark, folder).where(
        F.col("shard").between(int(first_shard), int(last_shard))
    )
    return shards.mapInArrow(decompress, "doc_id long, start long, ids array<int>")
