"""Hashed bag-of-subwords features and gradient-based training of a text classifier."""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millgain.llm.support.arrays import GOLDEN_GAMMA, RaggedArray, concat_ranges
from millgain.llm.support.texts import (
    SPACE,
    Spans,
    block_slices,
    to_python_strings,
    to_word_stream,
)

BUCKET_BITS = 20
N_BUCKETS = 2**BUCKET_BITS
SHORTEST_GRAM, LONGEST_GRAM = 3, 6

# Bucket 0 is reserved for "no subword at this position" and never has an embedding.
NO_SUBWORD = 0

# Positions within a word are stored as uint8. NO_TYPO is a sentinel position that no subword covers.
LAST_PLACE, NO_TYPO = 200, 255

# Standard decay rates for Adam's first and second moments (beta1 and beta2).
MOMENTUM, SCALE_MOMENTUM = 0.9, 0.999


def hash_subwords(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the hash buckets of each text: first for whole words, then for each character n-gram length."""
    stream = to_word_stream(to_python_strings(texts), "LMN", lead=1)
    in_word = stream.values != SPACE
    word_hashes = Spans.of_runs(stream, in_word).hashes()
    yield word_hashes.holding(
        (word_hashes.values >> (64 - BUCKET_BITS)).astype(np.uint32)
    )

    multiplier = np.uint32(GOLDEN_GAMMA >> 32)
    hashes = stream.values * multiplier
    within_word = np.ones(len(in_word), bool)
    for length in range(2, LONGEST_GRAM + 1):
        hashes ^= hashes >> 15
        hashes[: 1 - length] += stream.values[length - 1 :]
        hashes *= multiplier
        if length >= SHORTEST_GRAM:
            yield stream.holding((hashes >> (32 - BUCKET_BITS)) * within_word)
        within_word &= np.roll(in_word, 1 - length)


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


class _NGrams(NamedTuple):
    """Subwords of one length for a slice of the vocabulary, with their start positions within each word."""

    words: slice
    buckets: RaggedArray
    places: np.ndarray
    length: int

    def surviving(self, values: np.ndarray, typos: np.ndarray | None) -> np.ndarray:
        """Zero the values of subwords that cover a typo. Offsets to earlier typos wrap around in uint8."""
        if typos is None:
            return values
        return values * (
            np.repeat(typos[self.words], self.buckets.lengths) - self.places
            >= self.length
        )


def _count_words(texts: pa.ChunkedArray) -> tuple[pa.Array, RaggedArray, np.ndarray]:
    """Return the vocabulary, the distinct word IDs of each text, and their term frequencies."""
    word_to_id: dict[str, int] = {}
    ids, counts, lengths = array("i"), array("i"), []
    for block in block_slices(texts):
        stream = to_word_stream(to_python_strings(texts[block]), "LMN", lead=0)
        decoded = stream.values.tobytes().decode("utf-32-le")
        for start, end in pairwise(stream.offsets.tolist()):
            word_counts = Counter(decoded[start:end].split())
            ids.extend(
                [word_to_id.setdefault(word, len(word_to_id)) for word in word_counts]
            )
            counts.extend(word_counts.values())
            lengths.append(len(word_counts))
    return (
        pa.array(list(word_to_id), pa.string()),
        RaggedArray.of_lengths(np.asarray(ids), lengths),
        np.asarray(counts),
    )


class SubwordBags:
    """A text-by-bucket count matrix, stored as two sparse factors: text-by-word and word-by-subword.

    Each distinct word is expanded into subwords once, so the factors are far smaller than their product.
    """

    def __init__(self, texts: pa.ChunkedArray) -> None:
        vocabulary, self.words, self.counts = _count_words(texts)
        self.n_letters = pc.utf8_length(vocabulary).to_numpy()
        self._grams = []
        for block in block_slices(vocabulary):
            lengths = [NO_TYPO, *range(SHORTEST_GRAM, LONGEST_GRAM + 1)]
            for length, buckets in zip(
                lengths, hash_subwords(vocabulary[block]), strict=True
            ):
                is_subword = buckets.values != NO_SUBWORD
                positions = np.minimum(
                    concat_ranges(0, buckets.lengths), LAST_PLACE
                ).astype(np.uint8)
                self._grams.append(
                    _NGrams(
                        block, buckets.where(is_subword), positions[is_subword], length
                    )
                )
        self.n_subwords = np.maximum(self.by_text(np.ones(N_BUCKETS, np.int32)), 1)

    def by_text(self, table: np.ndarray, typos: np.ndarray | None = None) -> np.ndarray:
        """Look up each subword's bucket in ``table`` and sum the values per text."""
        word_sums = np.zeros(len(self.n_letters), table.dtype)
        for ngrams in self._grams:
            values = ngrams.surviving(table.take(ngrams.buckets.values), typos)
            word_sums[ngrams.words] += ngrams.buckets.holding(values).sums()
        return self.words.holding(
            np.multiply(word_sums[self.words.values], self.counts, dtype=table.dtype)
        ).sums()

    def by_bucket(
        self, weights: np.ndarray, counts: np.ndarray, typos: np.ndarray | None = None
    ) -> np.ndarray:
        """Accumulate per-text ``weights`` into subword buckets, using ``counts`` as the term frequencies."""
        word_sums = np.zeros(len(self.n_letters), weights.dtype)
        bucket_sums = np.zeros(N_BUCKETS, weights.dtype)
        weighted_counts = np.multiply(
            np.repeat(weights, self.words.lengths), counts, dtype=weights.dtype
        )
        np.add.at(word_sums, self.words.values, weighted_counts)
        for ngrams in self._grams:
            subword_weights = np.repeat(word_sums[ngrams.words], ngrams.buckets.lengths)
            np.add.at(
                bucket_sums,
                ngrams.buckets.values,
                ngrams.surviving(subword_weights, typos),
            )
        return bucket_sums

    def random_typos(self, rate: float, rng: np.random.Generator) -> np.ndarray:
        """Sample an interior typo position per word with probability ``rate``. The leading space is position 0."""
        positions = np.minimum(
            2 + rng.random(len(self.n_letters)) * (self.n_letters - 2), LAST_PLACE
        )
        return np.where(rng.random(len(positions)) < rate, positions, NO_TYPO).astype(
            np.uint8
        )


def prior_variances(
    bags: SubwordBags, labels: np.ndarray, exponent: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and the prior variances of their embeddings, scaled to a maximum of 1.

    The variance grows smoothly with the G statistic and the magnitude of the log ratio of the class rates.
    Term frequencies are log-scaled to limit the influence of a single repetitive text.
    """
    log_counts = np.log2(1 + bags.counts, dtype=np.float32)
    counts = np.array(
        [bags.by_bucket(np.float32(labels == label), log_counts) for label in (0, 1)]
    )
    buckets = np.flatnonzero(counts.any(axis=0))
    counts, totals = counts[:, buckets], np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    expected = counts.sum(axis=0) * totals / totals.sum()
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    clean_rate, toxic_rate = counts / totals + 1 / totals.max()
    variances = (
        np.abs(g_statistic) * np.log(toxic_rate / clean_rate) ** 2 + 1e-6
    ) ** exponent
    return buckets, variances / variances.max(initial=0)


@dataclass(frozen=True)
class Objective:
    """Cross-entropy loss on ``labels``, with sample weights ``importance`` and L2 regularization.

    The parameters are the embeddings of ``buckets`` and the softmax weights and bias. The penalty is
    ``decay / 2`` times the squared weights and embeddings, with the embedding terms divided by ``variances``.
    """

    bags: SubwordBags
    labels: np.ndarray
    importance: np.ndarray
    buckets: np.ndarray
    variances: np.ndarray
    decay: float

    def gradients(
        self, params: Sequence[np.ndarray], typos: np.ndarray | None = None
    ) -> list[np.ndarray]:
        embeddings, weights, bias = params
        contrast = np.array([-1, 1], embeddings.dtype)
        bucket_scores = np.zeros(N_BUCKETS, embeddings.dtype)
        bucket_scores[self.buckets] = embeddings @ (weights @ contrast)
        log_odds = self.bags.by_text(bucket_scores, typos) / self.bags.n_subwords
        errors = self.importance * (
            softmax(bias + np.outer(log_odds, [0, 1]))[:, 1] - self.labels
        )
        text_grads = (errors / self.bags.n_subwords).astype(embeddings.dtype)
        bucket_grads = self.bags.by_bucket(text_grads, self.bags.counts, typos)[
            self.buckets
        ]
        return [
            np.outer(bucket_grads, weights @ contrast)
            + (self.decay / self.variances)[:, None] * embeddings,
            np.outer(bucket_grads @ embeddings, contrast) + self.decay * weights,
            errors.sum() * contrast,
        ]

    def descend(
        self,
        params: Sequence[np.ndarray],
        learning_rates: np.ndarray,
        typos: Iterator[np.ndarray],
    ) -> None:
        """Run one in-place Adam update per learning rate. Embedding updates are scaled by their prior variance."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        lr_scales = [self.variances[:, None], 1, 1]
        for step, lr in enumerate(learning_rates.tolist(), start=1):
            grads = self.gradients(params, next(typos))
            step_size = lr * (1 - SCALE_MOMENTUM**step) ** 0.5 / (1 - MOMENTUM**step)
            for param, grad, m, v, scale in zip(
                params, grads, first_moments, second_moments, lr_scales, strict=True
            ):
                m += (1 - MOMENTUM) * (grad - m)
                v += (1 - SCALE_MOMENTUM) * (grad**2 - v)
                param -= step_size * scale * m / (np.sqrt(v) + 1e-13)
