"""A short-circuit cascade of quality rules, built only from DataFrame functions.

Each rule's cost and selectivity are measured on a sample. Rules are then ordered greedily by
rejections per second, counting only the documents that pass the earlier rules. The ordered rules are
combined into one ``CASE`` expression, which stops at a document's first failure. The sample affects
evaluation order and speed, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.llm.support.frames import (
    has_word,
    split_words,
    with_struct_fields,
    word_count,
)
from millgain.operators.joins import materialize_with_stats

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

N_TIMING_RUNS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or in a loop."""
    return F.transform(F.array(value), body)[0]


def _count_matches(text: Column, pattern: str) -> Column:
    """Count regex matches. Splitting is cheaper than ``regexp_count``, which extracts each match."""
    return (F.size(F.split(text, pattern)) - 1).cast("long")


def _count_duplicates(items: Column) -> Column:
    return _let(items, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "long"
    )


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), has_word)


def word_chars(text: Column) -> Column:
    """Count the code points that are not ASCII whitespace."""
    return F.length(text) - _count_matches(text, r"\s")


def symbol_count(text: Column) -> Column:
    """Count the characters that are typical of markup and tables."""
    return _count_matches(text, SYMBOL_PATTERN)


def duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _count_duplicates(_lines_with_words(text))


def repeated_words(text: Column) -> Column:
    """Count the words covered by any 5-gram that occurs more than once in the text.

    A hash check rules out duplicates in most texts. For the rest, the n-grams themselves are sorted
    so that duplicates are adjacent, which avoids work quadratic in the text length.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), start - F.get(starts, index - 1))

        return F.aggregate(
            F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
        )

    def count_repeated_words(words: Column) -> Column:
        def get_ngram(start: Column) -> list[Column]:
            return [words[start + offset] for offset in range(REPEAT_WINDOW)]

        def build_entry(start: Column) -> Column:
            return F.struct(
                F.concat_ws(" ", *get_ngram(start)).alias("window"),
                start.alias("start"),
            )

        starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
        hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
        exact_count = _let(
            _let(F.sort_array(F.transform(starts, build_entry)), find_duplicate_starts),
            count_covered_words,
        )
        return (
            F.when(F.size(words) <= REPEAT_WINDOW, 0)
            .when(_count_duplicates(hashes) == 0, 0)
            .otherwise(exact_count)
        )

    return _let(split_words(text), count_repeated_words).cast("long")


MEASURES = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Text:
    """Gives a rule access to a row's ``content``, which is never null, and to the ``MEASURES`` by name.

    Measures in ``reported`` are already computed for every row, so they are read from their columns at no
    extra cost. Other measures are computed only for the rows that reach the rule.
    """

    reported: Collection[str] = ()

    @property
    def content(self) -> Column:
        return F.coalesce(F.col("text"), F.lit(""))

    def __getitem__(self, name: str) -> Column:
        return F.col(name) if name in self.reported else MEASURES[name](self.content)


# A rule is a predicate that is true for texts to reject. The function name is used as the rule name.
Rule = Callable[[Text], Column]


def too_short(text: Text) -> Column:
    """Reject texts with fewer than 10 words."""
    return ~text.content.rlike(r"^(?:\s*+\S++){10}")


def repetitive(text: Text) -> Column:
    """Reject texts in which duplicate n-grams cover over 20% of the words."""
    return _let(text["n_repeat_words"], lambda n: (n > 0) & (5 * n > text["n_words"]))


def odd_word_length(text: Text) -> Column:
    """Reject texts with a mean word length below 2 or above 15 characters."""
    return _let(
        F.try_divide(text["word_chars"], text["n_words"]),
        lambda mean: ~mean.between(2, 15),
    )


def symbol_heavy(text: Text) -> Column:
    """Reject texts with more than one markup symbol per four words."""
    return _let(text["n_symbols"], lambda n: (n > 0) & (4 * n > text["n_words"]))


def repeated_lines(text: Text) -> Column:
    """Reject texts with two or more duplicate lines that make up over 30% of the non-blank lines."""
    return _let(
        text["n_dup_lines"],
        lambda n: (n > 1) & (10 * n > 3 * F.size(_lines_with_words(text.content))),
    )


def shouting(text: Text) -> Column:
    """Reject texts in which over 40% of the characters are uppercase letters."""
    return 5 * _count_matches(text.content, r"\p{Lu}") > 2 * F.length(
        text.content
    ).cast("long")


def few_real_words(text: Text) -> Column:
    """Reject texts in which over 40% of the words contain no letters."""
    n_non_alpha_words = _count_matches(
        F.concat(F.lit(" "), text.content), r"\s[^\s\p{L}]++(?!\S)"
    )
    return _let(n_non_alpha_words, lambda n: (n > 0) & (5 * n > 2 * text["n_words"]))


STANDARD_RULES = (
    too_short,
    repetitive,
    odd_word_length,
    symbol_heavy,
    repeated_lines,
    shouting,
    few_real_words,
)


@dataclass(frozen=True)
class Step:
    """A rule with its cost in seconds per document and the fraction of documents it is the first to reject."""

    rule: Rule
    cost: float
    selectivity: float


def add_text_measures(
    documents: DataFrame, names: Collection[str] = tuple(MEASURES)
) -> DataFrame:
    """Add the named ``MEASURES`` (all by default) as columns. Every measure is 0 for null text."""
    return documents.withColumns({name: Text()[name] for name in names})


def _seconds(verdict: Column) -> Column:
    """Return the minimum time to evaluate ``verdict`` on a row over several runs, in seconds and never 0.

    Timing happens inside the task, immediately around the evaluation, because job startup time varies by
    more than a cheap rule takes on the whole sample. Taking the minimum excludes JVM pauses.
    """
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    runs = F.transform(
        F.sequence(F.lit(1), F.lit(N_TIMING_RUNS)),
        lambda _: F.array(clock, verdict.cast("long"), clock),
    )
    return (
        F.greatest(
            F.array_min(F.transform(runs, lambda run: run[2] - run[0])), F.lit(1)
        )
        / 1e9
    )


def order_rules(
    costs: dict[Rule, float], outcomes: dict[frozenset[Rule], float]
) -> list[Step]:
    """Order rules greedily by rejection rate per unit cost.

    ``outcomes`` maps each set of rules to the fraction of documents that fail exactly those rules.
    """
    steps, remaining = [], list(costs)
    while remaining:
        selectivities = {
            rule: sum(rate for failed, rate in outcomes.items() if rule in failed)
            for rule in remaining
        }
        best_rule = max(
            remaining,
            key=lambda rule: (selectivities[rule] / costs[rule], -costs[rule]),
        )
        steps.append(Step(best_rule, costs[best_rule], selectivities[best_rule]))
        remaining.remove(best_rule)
        outcomes = {
            failed: rate for failed, rate in outcomes.items() if best_rule not in failed
        }
    return steps


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    reported: Collection[str] = (),
    sample_rows: int = 1_000,
) -> list[Step]:
    """Estimate each rule's cost and selectivity on about ``sample_rows`` documents, and order the rules.

    If the sample is empty, the rules keep their original order.
    """
    texts = documents.select("text")
    fraction = min(1.0, sample_rows / max(texts.count(), 1))
    sample = materialize_with_stats(
        add_text_measures(texts.sample(fraction=fraction, seed=0), reported)
    )
    predicates = [rule(Text(reported)) for rule in rules]
    n_rows = sample.n_rows
    if not n_rows:
        return [Step(rule, 0.0, 0.0) for rule in rules]

    by_outcome = sample.frame.select(
        F.array(*(predicate.eqNullSafe(True) for predicate in predicates)).alias(
            "failed"
        ),
        F.array(*map(_seconds, predicates)).alias("seconds"),
    ).groupBy("failed")
    stats_df = by_outcome.agg(
        F.count("*"), *(F.sum(F.col("seconds")[index]) for index in range(len(rules)))
    )
    outcomes, costs = {}, dict.fromkeys(rules, 0.0)
    for failed, count, *seconds in stats_df.collect():
        outcomes[frozenset(compress(rules, failed))] = count / n_rows
        for rule, total_seconds in zip(rules, seconds, strict=True):
            costs[rule] += total_seconds / n_rows
    return order_rules(costs, outcomes)


def apply_cascade(
    documents: DataFrame, cascade: Sequence[Step], reported: Collection[str] = ()
) -> DataFrame:
    """Add the ``reported`` measures, ``kept``, and ``failed_rule`` (the first rule that rejects the text).

    Results depend only on each row's full text, so null ids and duplicate rows need no special handling.
    Null text is treated as empty, and a rule that evaluates to null does not reject the row. Other columns
    are preserved unless an output column has the same name. Empty input gives empty output. Task memory
    scales with the longest text.
    """
    first_failure = F.when(F.lit(False), F.lit(None).cast("string"))
    for step in cascade:
        first_failure = first_failure.when(
            step.rule(Text(reported)), step.rule.__name__
        )
    verdict = _let(
        first_failure,
        lambda name: F.struct(name.isNull().alias("kept"), name.alias("failed_rule")),
    )
    return with_struct_fields(add_text_measures(documents, reported), verdict)
