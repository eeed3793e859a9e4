"""Tests that quality measures match a brute-force reference and that rule order affects cost but not results."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from millgain.llm import quality
from millgain.llm.quality import (
    STANDARD_RULES,
    Step,
    apply_cascade,
    order_rules,
    plan_cascade,
    add_text_measures,
)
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


def brute_force_quality_stats(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def build_steps(*rules) -> list[Step]:
    return [Step(rule, 1.0, 0.0) for rule in rules]


def test_measures_match_brute_force(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "a ", "b\n", "#😀\t", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "la " * 100_000,
        random_text(rng, 100_000),
    ]
    result = add_text_measures(documents(spark, enumerate(texts))).drop("text")
    assert collect_sorted(result) == sort_null_safe(
        (doc_id, *brute_force_quality_stats(text)) for doc_id, text in enumerate(texts)
    )


def test_low_quality_texts_fail_expected_rule_in_any_order(spark):
    rng = random.Random(10)
    text_by_failed_rule = {
        None: random_text(rng, 10),
        "too_short": random_text(rng, 9),
        "repetitive": random_text(rng, 30) + " again and again and again" * 3,
        "odd_word_length": " ".join(word * 5 for word in words(rng, 30)),
        "symbol_heavy": "### ".join(words(rng, 30)),
        "repeated_lines": "\nmenu\n".join(random_text(rng, 8) for _ in range(9)),
        "shouting": random_text(rng, 30).upper(),
        "few_real_words": " 12 ".join(words(rng, 30)),
    }
    df = documents(spark, enumerate(text_by_failed_rule.values()))
    expected = sort_null_safe(
        (doc_id, rule_name is None, rule_name)
        for doc_id, rule_name in enumerate(text_by_failed_rule)
    )
    for cascade in (
        plan_cascade(df),
        build_steps(*STANDARD_RULES),
        build_steps(*reversed(STANDARD_RULES)),
    ):
        for output_measures in ((), quality.MEASURES):
            assert (
                collect_sorted(
                    apply_cascade(df, cascade, output_measures),
                    "doc_id",
                    "kept",
                    "failed_rule",
                )
                == expected
            )


def is_good(text: str | None) -> bool:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
        brute_force_quality_stats(text)
    )
    return (
        n_words >= 10
        and n_repeat_words <= n_words / 5
        and 2 <= word_chars / n_words <= 15
        and n_symbols <= n_words / 4
        and (
            n_dup_lines < 2
            or n_dup_lines / sum(bool(split_words(line)) for line in text.split("\n"))
            <= 0.3
        )
        and sum(character.isupper() for character in text) / len(text) <= 0.4
        and sum(not any(map(str.isalpha, word)) for word in split_words(text)) / n_words
        <= 0.4
    )


def test_filter_matches_brute_force_and_planning_sample_is_deterministic(spark):
    rng = random.Random(12)
    texts = list(EDGE_CASE_TEXTS)
    for noise in ("12", "A" * 9, "a##", "\nmenu\n", "x" * 30, "la la la", "a") * 40:
        noise_rate = rng.random()
        texts.append(
            " ".join(
                noise if rng.random() < noise_rate else word for word in words(rng, 20)
            )
        )
    df = documents(spark, enumerate(texts))
    assert 50 < sum(map(is_good, texts)) < 200
    result = apply_cascade(df, build_steps(*STANDARD_RULES))
    assert collect_sorted(result, "doc_id", "kept") == sort_null_safe(
        enumerate(map(is_good, texts))
    )
    assert (
        len(
            {
                plan_cascade(df, [quality.repetitive], sample_rows=100)[0].selectivity
                for _ in range(3)
            }
        )
        == 1
    )


def test_cascade_short_circuits_after_first_failed_rule(spark):
    def raise_if_evaluated(text):
        return F.raise_error(text.content).isNull()

    result = apply_cascade(
        documents(spark, [(1, "short")]),
        build_steps(quality.too_short, raise_if_evaluated),
    )
    assert collect_sorted(result, "failed_rule") == [("too_short",)]


def test_orders_rules_by_marginal_rejection_rate_per_unit_cost():
    costs = {"slow": 10.0, "cheap": 1.0, "shadowed": 1.1, "idle": 0.1}
    outcomes = {
        frozenset({"cheap", "shadowed", "slow"}): 0.3,
        frozenset({"slow"}): 0.2,
        frozenset(): 0.5,
    }
    ordered = [(step.rule, step.selectivity) for step in order_rules(costs, outcomes)]
    assert ordered == [("cheap", 0.3), ("slow", 0.2), ("idle", 0), ("shadowed", 0)]


def test_planner_orders_equally_selective_rules_by_measured_cost(spark):
    def starts_with_la(text):
        return text.content.startswith("la")

    df = documents(spark, [(doc_id, "la " * 5_000) for doc_id in range(20)])
    first, second = plan_cascade(df, [quality.repetitive, starts_with_la])
    assert (first.rule, first.selectivity, second.selectivity) == (starts_with_la, 1, 0)


def test_distinguishes_rule_costs_far_below_job_overhead(spark):
    def make_hash_rule(n_copies):
        return lambda text: F.sha2(F.repeat(text.content, n_copies), 512) != ""

    light_rule, medium_rule, heavy_rule = map(make_hash_rule, (1, 40, 800))
    df = documents(spark, [(doc_id, "la " * 100) for doc_id in range(10)])
    costs = {
        step.rule: step.cost
        for step in plan_cascade(df, [heavy_rule, medium_rule, light_rule])
    }
    assert 0 < costs[light_rule] < costs[medium_rule] < costs[heavy_rule]


def test_handles_edge_cases_and_conflicting_columns(spark):
    valid_text = random_text(random.Random(11), 100_000)
    df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, valid_text),
            (20, valid_text),
            (20, valid_text),
        ],
    )
    result = apply_cascade(
        with_conflicting_columns(df, "kept", "failed"), build_steps(*STANDARD_RULES)
    )
    assert collect_sorted(result.where("kept"), "doc_id", "failed") == [
        (20, "mine"),
        (20, "mine"),
        (None, "mine"),
    ]


def test_empty_input(spark):
    df = documents(spark, [])
    assert apply_cascade(df, plan_cascade(df)).collect() == []
