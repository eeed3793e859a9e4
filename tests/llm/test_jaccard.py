"""Test that the sketch join finds the same connected components as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from millgain.llm import jaccard
from millgain.llm.jaccard import drop_near_duplicates, similar_groups, similar_pairs
from millgain.llm.parity_sketches import JaccardSimilarity, bit_sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_null_safe,
    random_text,
    collect_sorted,
    split_words,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def brute_force_clusters(
    texts: list[str | None], similarity: JaccardSimilarity
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    roots, threshold = list(range(len(texts))), Fraction(str(similarity.threshold))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            roots[i] != roots[j]
            and left & right
            and len(left & right) >= threshold * len(left | right)
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return sort_null_safe(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
        for doc_id in range(len(texts))
    )


def edited(rng: random.Random, base_words: list[str], n_edits: int) -> list[str]:
    edited_words = list(base_words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited_words) + 1)
        edited_words[pos : pos + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return edited_words


def generate_near_duplicate_texts(rng: random.Random) -> list[str]:
    """Generate chains of edited copies, with sizes on both sides of the band boundaries. Some share a passage."""
    texts, shared_passage = [], words(rng, 30)
    for size in (1, 3, 6, 11, 18, 34, 35, 66, 68, 100, 130, 260, 520):
        current = words(rng, size) + shared_passage * (size % 4 == 0)
        for _ in range(16):
            current = edited(rng, current, rng.randint(0, 1 + size // 25))
            texts += [
                " ".join(current),
                " ".join(current[: len(current) * 9 // 10]).upper(),
            ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(3, 0.9), JaccardSimilarity(), JaccardSimilarity(1, 0.4)],
)
def test_matches_brute_force(spark, similarity):
    texts = generate_near_duplicate_texts(random.Random(3)) + EDGE_CASE_TEXTS * 2
    assert collect_sorted(
        similar_groups(documents(spark, enumerate(texts)), similarity)
    ) == brute_force_clusters(texts, similarity)


def test_returns_each_similar_pair_of_equivalence_classes_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PART_SHINGLES", 6 * jaccard.MIN_WEIGHT)
    texts = generate_near_duplicate_texts(random.Random(7)) + EDGE_CASE_TEXTS
    shingle_sets = [shingles(text, 5) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(sorted(set(class_ids)), 2)
        if 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j])
        > 0
    ]
    pairs, membership = similar_pairs(documents(spark, enumerate(texts)))
    assert collect_sorted(pairs) == sort_null_safe(expected) and collect_sorted(
        membership
    ) == sort_null_safe(enumerate(class_ids))


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(300)]
    rows = [
        (0, tokens[:100]),
        (1, tokens[:90]),
        (2, tokens[200:300]),
        (3, tokens[200:289]),
    ]
    result = similar_groups(
        documents(spark, [(doc_id, " ".join(text)) for doc_id, text in rows]),
        JaccardSimilarity(1, 0.9),
    )
    assert collect_sorted(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_hamming_distance_never_exceeds_the_symmetric_difference():
    shingle_sets = JaccardSimilarity().sets(
        pa.array(generate_near_duplicate_texts(random.Random(5))[:80])
    )
    sketches = bit_sketches(shingle_sets, 8)
    for i, j in combinations(range(len(shingle_sets)), 2):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            np.setxor1d(shingle_sets[i], shingle_sets[j])
        )


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(1, 0.9), JaccardSimilarity(1, 0.8), JaccardSimilarity(1, 0.5)],
)
def test_sets_at_threshold_share_enough_candidate_cells(similarity):
    for size in range(10, 2_600, 10):
        tokens = [f"{size}w{i}" for i in range(size)]
        texts = " ".join(tokens), " ".join(tokens[: round(size * similarity.threshold)])
        for left, right in permutations(
            similarity.profile(pa.array(texts)).to_pylist()
        ):
            assert len(set(left["cells"]) - set(right["cells"])) < left["n_decisive"]


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    rng = random.Random(6)
    text_a, text_b, text_c, long_text = (
        random_text(rng, size) for size in (40, 40, 40, 150_000)
    )
    expected_rows = [
        (1, text_a),
        (1, text_b),
        (None, text_c),
        (4, None),
        (4, None),
        (5, ""),
        (6, long_text),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_b),
        (None, text_c),
        (7, f"first {long_text}"),
    ]
    df = with_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows),
        "first",
        "is_first",
        "component_id",
        "profile",
    )
    result = drop_near_duplicates(df)
    assert result.columns == df.columns
    assert collect_sorted(result, "doc_id", "text") == sort_null_safe(expected_rows)
    expected_groups = (
        [(1, 1)] * 3
        + [(2, 1), (None, 1), (4, 4), (4, 4), (5, 5), (6, 6), (7, 6)]
        + [(None, None)] * 2
    )
    assert collect_sorted(
        similar_groups(df), "doc_id", "component_id"
    ) == sort_null_safe(expected_groups)


def test_also_deduplicates_on_unedited_text(spark):
    rng = random.Random(8)
    text_a, text_b, text_c, text_d = (random_text(rng, 60) for _ in range(4))
    unedited_rows = [
        (1, text_a),
        (2, f"{text_a} more"),
        (3, text_b),
        (4, text_c),
        (5, text_c),
        (6, text_a),
        (6, text_d),
        (None, text_a),
    ]
    expected_rows = [
        (1, "left over"),
        (3, f"{text_b} more"),
        (5, text_c),
        (6, text_d),
        (None, "other words"),
        (7, None),
    ]
    edited_df = documents(
        spark, [*expected_rows, (2, "more"), expected_rows[0], expected_rows[1]]
    )
    assert collect_sorted(
        drop_near_duplicates(edited_df, unedited=documents(spark, unedited_rows))
    ) == sort_null_safe(expected_rows)


def test_handles_empty_input(spark):
    assert similar_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
