"""Detect license notices anywhere in a text using MinHash LSH and an exact containment check.

Each text's three-word shingles are scanned in sliding windows with 50% overlap, so every run of
``stride + 1`` shingles falls entirely within some window. Each template is indexed by all its runs of
that length. Templates that share a MinHash band with a window become candidates, and are verified by
computing their containment: the fraction of the template's shingles present in the surrounding text.

If a notice meets the containment threshold, so does at least one of its runs. This gives a lower bound
on the Jaccard similarity of that run and its window. The number of bands is derived from this bound and
the target retrieval probability.

A threshold alone cannot distinguish license versions that differ by one word, so a template can mark
shingles as essential. Names can be as short as two words, so they use two-word shingles, all required.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.llm.license_templates import SPDX_TAG, LicenseTemplate, standard_templates
from millgain.llm.support.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    window_hashes,
)
from millgain.llm.support.texts import (
    SPACE,
    Spans,
    block_udf,
    fold_case,
    to_python_strings,
)

SHINGLE_WORDS, NAME_SHINGLE_WORDS = 3, 2
ROWS_PER_BAND = 2

# Templates with one or two shingles use narrow windows, as their similarity to a wide window is too low.
NARROW_STRIDE, WIDE_STRIDE = 1, 4

# Maximum length of a notice relative to its template, to allow for inserted names and dates.
MAX_SPAN_RATIO = 1.25

# Approximate number of slots per indexed key in the bitmap that prefilters each band's lookups.
PREFILTER_POSITIONS = 64

# Captures one identifier of an SPDX expression, without its -only, -or-later or + suffix, and the next operator.
SPDX_TERM = re.compile(
    r"[ \t:(]*(?P<name>\w[\w.-]*?)(?:-only|-or-later|\+)?(?![\w-]|\.\w)"
    r"(?:[ \t]+WITH[ \t]+[\w.-]+)?(?P<more>[ \t)]+(?:OR|AND)\b)?",
    re.IGNORECASE,
)

MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "containment": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)


class Match(NamedTuple):
    """A verified template match spanning word positions ``first`` to ``last``, inclusive."""

    template: int
    n_found: int
    first: int
    last: int


def collision_probability(similarity: float, n_bands: int) -> float:
    """Return the probability that two sets with this Jaccard similarity collide in at least one band."""
    return 1 - (1 - similarity**ROWS_PER_BAND) ** n_bands


def bands_needed(similarity: float, probability: float) -> int:
    """Return the minimum number of bands for sets with this similarity to collide with the given probability."""
    if similarity == 1:
        return 1
    return math.ceil(
        math.log1p(-probability) / math.log1p(-(similarity**ROWS_PER_BAND))
    )


def _hash_words(*words: str) -> np.ndarray:
    folded = fold_case(list(words), "L")
    return span_hashes(folded.values, folded.starts, folded.offsets[1:])


def tokenize_words(texts: list[str]) -> tuple[Spans, RaggedArray]:
    """Split texts into alphanumeric words and return their spans and case-insensitive hashes.

    Versions are normalized to a single token: ``version 2.0``, ``v. 2`` and the suffix of ``GPLv2`` have the
    same hash, which differs from that of ``2.1``. The British spelling "licence" is normalized to "license".
    """
    folded = fold_case(texts, "LMN")
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    chars = folded.values
    is_digit = code_points - ord("0") < 10
    before_digit = np.setdiff1d(np.flatnonzero(is_digit), folded.offsets) - 1
    chars[before_digit[chars[before_digit] == ord("v")]] = SPACE
    version_dots = before_digit[
        (code_points[before_digit] == ord(".")) & is_digit[before_digit - 1]
    ]
    chars[np.setdiff1d(version_dots, folded.offsets)] = ord(".")
    words = Spans.of_runs(folded, chars != SPACE)

    ends_in_zero = (chars[words.ends - 1] == ord("0")) & (
        chars[words.ends - 2] == ord(".")
    )
    hashes = RaggedArray(
        span_hashes(chars, words.starts, words.ends - 2 * ends_in_zero), words.offsets
    )
    british_hash, american_hash, *prefix_hashes = _hash_words(
        "licence", "license", "version", "ver", "v"
    )
    hashes.values[hashes.values == british_hash] = american_hash
    prefix_idx = np.flatnonzero(is_digit[words.starts[1:]])
    prefix_idx = prefix_idx[
        np.isin(hashes.values[prefix_idx], prefix_hashes)
        & ~np.isin(prefix_idx + 1, words.offsets)
    ]
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[prefix_idx], words.starts[prefix_idx + 1] = (
        False,
        words.starts[prefix_idx],
    )
    token_hashes = hashes.where(keep_mask)
    return (
        Spans(
            chars, words.starts[keep_mask], words.ends[keep_mask], token_hashes.offsets
        ),
        token_hashes,
    )


def hash_shingles(word_hashes: RaggedArray, width: int) -> RaggedArray:
    """Compute each text's shingle hashes, in order, from its word hashes."""
    counts = np.maximum(word_hashes.lengths - width + 1, 0)
    return RaggedArray.of_lengths(
        window_hashes(word_hashes.values, width)[
            concat_ranges(word_hashes.starts, counts)
        ],
        counts,
    )


def _band_keys(
    shingle_sets: np.ndarray, n_bands: int, with_next: bool
) -> Iterator[np.ndarray]:
    """Yield each band's LSH keys: one per column, or one per union of adjacent columns if ``with_next`` is set."""
    values = (shingle_sets >> 32).astype(np.uint32)
    multipliers = mix64(np.arange(1, 1 + n_bands * ROWS_PER_BAND)).astype(np.uint32) | 1
    for band in multipliers.reshape(n_bands, ROWS_PER_BAND):
        keys = np.zeros(values.shape[1] - with_next, np.uint32)
        for multiplier in band:
            min_hashes = (values * multiplier).min(axis=0)
            keys += (
                np.minimum(min_hashes[:-1], min_hashes[1:]) if with_next else min_hashes
            )
            keys *= multiplier
        yield keys


class BandTable:
    """An LSH index of template shingle runs, queried with windows of ``2 * stride`` shingles."""

    def __init__(
        self,
        templates: dict[int, np.ndarray],
        stride: int,
        containment: float,
        probability: float,
    ) -> None:
        self.stride = stride
        runs = []
        template_ids = []
        similarities = []
        for template_id, shingles in templates.items():
            run_length = min(len(shingles), stride + 1)
            max_missing = (
                len(shingles) - _min_required_shingles(len(shingles), containment)
            ) // (len(shingles) // run_length)
            for run in np.lib.stride_tricks.sliding_window_view(shingles, run_length):
                similarities.append(
                    max(len(set(run)) - max_missing, 1) / (2 * stride + max_missing)
                )
                runs.append(np.resize(run, stride + 1))
                template_ids.append(template_id)
        self.least_similarity = min(similarities)
        self.n_bands = bands_needed(self.least_similarity, probability)

        keys = np.array(
            list(_band_keys(np.transpose(runs), self.n_bands, with_next=False))
        )
        self.keys = np.sort(keys)
        self.owners = np.array(template_ids, np.int32)[np.argsort(keys)]
        self.shift = 32 - (PREFILTER_POSITIONS * len(runs)).bit_length()
        self.sieves = np.zeros((self.n_bands, 2**32 >> self.shift), bool)
        np.put_along_axis(self.sieves, keys >> self.shift, True, axis=1)

    def retrieve(self, shingles: RaggedArray) -> Iterator[np.ndarray]:
        """Yield an array per band with one ``(template id, window start)`` column for each collision."""
        n_steps = np.where(
            shingles.lengths > 0, -(-shingles.lengths // self.stride) + 1, 0
        )
        if not n_steps.any():
            return
        window_starts = np.repeat(
            shingles.starts, n_steps
        ) + self.stride * concat_ranges(0, n_steps)
        last_in_text = np.repeat(shingles.offsets[1:] - 1, n_steps)
        half_windows = shingles.values[
            np.minimum(window_starts + np.arange(self.stride)[:, None], last_in_text)
        ]
        for band, keys in enumerate(
            _band_keys(half_windows, self.n_bands, with_next=True)
        ):
            windows = np.flatnonzero(self.sieves[band].take(keys >> self.shift))
            windows = windows[window_starts[windows] <= last_in_text[windows]]
            low, high = (
                np.searchsorted(self.keys[band], keys[windows], side)
                for side in ("left", "right")
            )
            yield np.array(
                [
                    self.owners[band, concat_ranges(low, high - low)],
                    np.repeat(window_starts[windows], high - low),
                ]
            )


def _min_required_shingles(n_shingles: int, containment: float) -> int:
    return math.ceil(round(n_shingles * containment, 9))


class TemplatePattern:
    """A compiled template: the shingles and thresholds used to verify candidate matches."""

    def __init__(
        self, template_id: int, template: LicenseTemplate, containment: float
    ) -> None:
        self.number = template_id
        self.width = NAME_SHINGLE_WORDS if template.is_name else SHINGLE_WORDS
        words, hashes = tokenize_words([template.text, template.essential])
        shingles = hash_shingles(hashes, self.width)
        self.shingles = np.unique(shingles[0])
        self.essential = set(shingles[1].tolist())
        if not len(self.shingles) or not self.essential <= set(self.shingles.tolist()):
            raise ValueError(
                f"a template of {template.license} is too short, or lacks its own essential words"
            )
        self.n_required = _min_required_shingles(
            len(self.shingles), 1 if template.is_name else containment
        )
        self.reach = math.ceil(
            len(shingles[0]) * (1 if template.is_name else MAX_SPAN_RATIO)
        )
        self.indexed = shingles[0]
        if template.is_name:
            # Names must match in full, so indexing one run is enough. The run at the longest alphabetic word is selective.
            lengths = (words.ends - words.starts) * (
                words.values[words.ends - 1] > ord("9")
            )
            run_start = min(
                lengths[: words.offsets[1]].argmax(), max(len(shingles[0]) - 2, 0)
            )
            self.indexed = shingles[0][run_start : run_start + 2]

    def verify(self, shingles: np.ndarray, offset: int) -> Iterator[Match]:
        """For each start position that matches, yield the shortest span with the most distinct template shingles.

        ``offset`` is the position of ``shingles`` within the text.
        """
        positions = np.flatnonzero(
            self.shingles[np.searchsorted(self.shingles[:-1], shingles)] == shingles
        )
        if len(positions) < self.n_required:
            return
        for index, end in enumerate(
            np.searchsorted(positions, positions + self.reach).tolist()
        ):
            if end - index >= self.n_required:
                found, first_indices = np.unique(
                    shingles[positions[index:end]], return_index=True
                )
                if len(found) >= self.n_required and self.essential.issubset(
                    found.tolist()
                ):
                    last = positions[index + first_indices.max()] + self.width - 1
                    yield Match(
                        self.number,
                        len(found),
                        offset + positions[index],
                        offset + last,
                    )


class LicenseScanner:
    """Finds text spans that contain at least a ``containment`` fraction of a template's distinct shingles.

    A notice that differs from its template only by word substitutions is retrieved with at least the given
    ``probability``, and each intact run increases the chance. Case, punctuation and line breaks are ignored.
    Name templates need at least two words, and other templates at least three. The SPDX tag is matched
    like a name, and produces one match per identifier in the expression that follows it.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] | None = None,
        containment: float = 0.8,
        probability: float = 0.9999,
    ) -> None:
        if not 0 < containment <= 1 or not 0 < probability < 1:
            raise ValueError("containment and probability must be shares")
        base_templates = standard_templates() if templates is None else templates
        self.templates = [
            *base_templates,
            LicenseTemplate(SPDX_TAG, SPDX_TAG, SPDX_TAG),
        ]
        self.patterns = [
            TemplatePattern(index, template, containment)
            for index, template in enumerate(self.templates)
        ]
        self._spellings = {
            template.license.lower(): template.license for template in base_templates
        }
        by_shape: dict[tuple[int, int], dict[int, np.ndarray]] = defaultdict(dict)
        for pattern in self.patterns:
            stride = (
                NARROW_STRIDE
                if len(pattern.indexed) <= 2 * NARROW_STRIDE
                else WIDE_STRIDE
            )
            by_shape[pattern.width, stride][pattern.number] = pattern.indexed
        self.widths = [width for width, _ in by_shape]
        self.tables = [
            BandTable(group, stride, containment, probability)
            for (_, stride), group in by_shape.items()
        ]

    def _regions(
        self, table: BandTable, shingles: RaggedArray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Pad and merge colliding windows into candidate regions: ``(text index, template id, start, end)``."""
        hits = np.hstack([np.zeros((2, 0), np.int64), *table.retrieve(shingles)])
        template_ids, window_starts = np.divmod(
            np.unique(hits[0] << 32 | hits[1]), 2**32
        )
        max_spans = np.array([pattern.reach for pattern in self.patterns])[template_ids]
        text_idx = np.searchsorted(shingles.offsets, window_starts, side="right") - 1
        starts = np.maximum(window_starts - max_spans, shingles.offsets[text_idx])
        ends = np.minimum(
            window_starts + 2 * table.stride + max_spans, shingles.offsets[text_idx + 1]
        )
        is_start = np.ones(len(window_starts), bool)
        is_start[1:] = (template_ids[1:] != template_ids[:-1]) | (
            starts[1:] >= ends[:-1]
        )
        columns = (
            text_idx[is_start],
            template_ids[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
        )
        return zip(*(column.tolist() for column in columns), strict=True)

    def _best_readings(self, matches: list[Match]) -> list[Match]:
        """Resolve overlapping matches by keeping the highest score: shingles found minus shingles missing."""

        def sort_key(match: Match) -> tuple:
            return (
                len(self.patterns[match.template].shingles) - 2 * match.n_found,
                match.last - match.first,
                match,
            )

        covered: set[int] = set()
        selected = []
        for match in sorted(matches, key=sort_key):
            if covered.isdisjoint(positions := range(match.first, match.last + 1)):
                covered.update(positions)
                selected.append(match)
        return sorted(selected, key=lambda match: match.first)

    def _expression(self, text: str, start: int) -> Iterator[tuple]:
        """Yield a match per identifier in the SPDX expression at ``start``. Unknown identifiers are kept verbatim."""
        while term := SPDX_TERM.match(text, start):
            yield self._spellings.get(
                term["name"].lower(), term["name"]
            ), 1.0, *term.span("name")
            if not term["more"]:
                return
            start = term.end()

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of license matches for each text."""
        decoded = to_python_strings(texts)
        (words, hashes), text_offsets = tokenize_words(decoded), lengths_to_offsets(
            [len(text) for text in decoded]
        )
        matches_by_text: dict[int, list[Match]] = defaultdict(list)
        for width, table in zip(self.widths, self.tables, strict=True):
            shingles = hash_shingles(hashes, width)
            for text_idx, template_id, start, end in self._regions(table, shingles):
                matches_by_text[text_idx] += self.patterns[template_id].verify(
                    shingles.values[start:end], start - shingles.starts[text_idx]
                )

        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, matches in matches_by_text.items():
            text_results = results[text_idx]
            for template_id, n_found, first, last in self._best_readings(matches):
                start = (
                    words.starts[words.offsets[text_idx] + first]
                    - text_offsets[text_idx]
                )
                end = (
                    words.ends[words.offsets[text_idx] + last] - text_offsets[text_idx]
                )
                if (name := self.templates[template_id].license) == SPDX_TAG:
                    text_results += self._expression(decoded[text_idx], end)
                elif not text_results or start >= text_results[-1][-1]:
                    text_results.append(
                        (
                            name,
                            n_found / len(self.patterns[template_id].shingles),
                            start,
                            end,
                        )
                    )
        return pa.array(results, pa.list_(MATCH_ARROW_TYPE))


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Scan each full text and add ``matches`` (the notices found) and ``licenses`` (sorted, distinct identifiers).

    Each match has the ``license``, the ``containment`` of its template, and zero-based ``start`` and ``end``
    character offsets. Ties between overlapping matches go to the earlier template. A notice without a known
    version is reported as its family, such as ``GPL``. The family is omitted from ``licenses`` if a specific
    version of it also matched.

    Null texts, empty texts and texts without notices get empty lists. Only ``text`` is read, so null ids and
    duplicate rows need no special handling. Other columns are preserved unless they share a name with an
    output column. Empty input produces empty output. Task memory scales with the longest text.
    """
    broadcast_scanner = documents.sparkSession.sparkContext.broadcast(
        scanner or LicenseScanner()
    )
    scanned = documents.withColumn(
        "matches",
        block_udf(lambda texts: broadcast_scanner.value.scan(texts), MATCHES_TYPE)(
            "text"
        ),
    )
    families = F.transform(
        "matches.license", lambda name: F.regexp_extract(name, r"^(.+?)-\d+[.-]", 1)
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_except("matches.license", families))
    )
