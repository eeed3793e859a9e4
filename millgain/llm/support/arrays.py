"""Ragged arrays backed by flat NumPy buffers, and vectorized hash functions over them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> RaggedArray:
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(
            list_array.flatten().to_numpy(zero_copy_only=False), lengths
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """Build from an Arrow string or binary array, viewing its bytes as ``dtype``. Nulls become empty rows."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean mask."""
        return RaggedArray.of_lengths(
            self.values[mask], self.holding(mask).sums(np.int64)
        )

    def joined(self, group_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between consecutive ``group_offsets`` into one row per group."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def sums(self, dtype: type | None = None) -> np.ndarray:
        totals = np.zeros(
            (len(self), *self.values.shape[1:]), dtype or self.values.dtype
        )
        non_empty = np.flatnonzero(self.lengths)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), to_arrow(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to an Arrow array. Spark has no unsigned types, so uint64 hashes are reinterpreted as longs."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def record_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch({name: to_arrow(values) for name, values in columns.items()})


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return record_batch(**fields).to_struct_array()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = starts * values.itemsize, (ends - starts) * values.itemsize
    heads = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tails = (
        uint64_view[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += RaggedArray.of_lengths(
        mix64(tails + mix64(offsets)), n_tail_chunks
    ).sums()
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the sliding window of ``width`` values at each position, zero-padded at the end."""
    hashes = values.astype(np.uint64)
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += values[offset:]
    return mix64(hashes)
