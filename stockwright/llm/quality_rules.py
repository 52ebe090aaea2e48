"""Filter low-quality documents with a short-circuiting cascade of rules.

Each rule's cost and rejection rate are measured on a sample, and the rules are ordered by
rejections per second. The order affects the cost and the reported rule, never which rows are kept.
The rules use only built-in expressions and do not shuffle the documents.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stockwright.llm.expressions import WORD_PATTERN, index_range, let, extract_words
from stockwright.llm.frames import (
    bounded_sample,
    unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from stockwright.storage.workspace import staged

SAMPLE_ROWS = 500

_REPEAT_WINDOW = 5
_TIMER_RESOLUTION = 0.005


@dataclass(frozen=True)
class QualityLimits:
    """Document quality thresholds. All but the first two are maximum percentages.

    Attributes:
        min_words: Minimum word count.
        mean_word_length: Minimum and maximum mean word length, in characters.
        repeat_words: Words covered by duplicate 5-grams, relative to the word count.
        stutter: Words equal to the preceding word, relative to the word count.
        symbols: Characters from ``#*$%&|<>``, relative to the word count.
        duplicate_line_chars: Characters in repeats of earlier lines, relative to the text length.
        capitals: Uppercase letters, relative to the number of characters in words.
        words_without_letters: Words containing no letters, relative to the word count.
    """

    min_words: int = 10
    mean_word_length: tuple[int, int] = (2, 20)
    repeat_words: int = 20
    stutter: int = 30
    symbols: int = 10
    duplicate_line_chars: int = 30
    capitals: int = 35
    words_without_letters: int = 50


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    name: str
    seconds: float
    rejection_rate: float


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings)).cast("bigint")


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in ``windows``."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    indexed_ngrams = transform(
        windows, lambda words, i: struct(words.alias("words"), i.alias("start"))
    )
    starts = let(sort_array(indexed_ngrams), find_duplicate_starts)
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return count metrics by name for a non-null ``text`` column and its ``words`` array."""
    windows = transform(
        index_range(0, size(words) - (_REPEAT_WINDOW - 1)),
        lambda i: concat_ws(
            " ", *[words[i + offset] for offset in range(_REPEAT_WINDOW)]
        ),
    )
    counts = {
        "n_words": size(words),
        "word_chars": _total_length(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            _lines_with_words(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        "n_repeat_words": let(windows, _count_repeated_words),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def base_rules(
    metrics: Mapping[str, Column], limits: QualityLimits
) -> dict[str, Column]:
    """Return the rejection rules that apply to any kind of text: too short or too repetitive."""
    n_words = metrics["n_words"]
    return {
        "too_short": n_words < limits.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > limits.repeat_words * n_words,
    }


def _prose_rules(
    text: Column, words: Column, metrics: Mapping[str, Column], limits: QualityLimits
) -> dict[str, Column]:
    def exceeds_percent(count: Column, percent: int, total: Column) -> Column:
        return 100 * count.cast("bigint") > percent * total.cast("bigint")

    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    min_length, max_length = limits.mean_word_length
    duplicate_chars = let(
        _lines_with_words(text),
        lambda lines: _total_length(lines) - _total_length(array_distinct(lines)),
    )
    n_uppercase = regexp_count(text, lit(r"\p{Lu}"))
    n_non_alpha_words = size(F.filter(words, lambda word: ~word.rlike(r"\p{L}")))
    n_consecutive_repeats = size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    )
    return {
        "stutter": exceeds_percent(n_consecutive_repeats, limits.stutter, n_words),
        "symbols": exceeds_percent(metrics["n_symbols"], limits.symbols, n_words),
        "word_length": ~word_chars.between(min_length * n_words, max_length * n_words),
        "duplicate_lines": exceeds_percent(
            duplicate_chars, limits.duplicate_line_chars, length(text)
        ),
        "capitals": exceeds_percent(n_uppercase, limits.capitals, word_chars),
        "few_letters": exceeds_percent(
            n_non_alpha_words, limits.words_without_letters, n_words
        ),
    }


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Time ``condition`` on the sample, taking the best of two runs since the first compiles it."""
    durations = []
    for _ in range(2):
        start_time = time.perf_counter()
        sample.select(condition).write.format("noop").mode("append").save()
        durations.append(time.perf_counter() - start_time)
    return min(durations)


def order_rules(
    rule_seconds: Mapping[str, float], outcome_counts: Mapping[frozenset[str], int]
) -> list[RuleEstimate]:
    """Greedily order rules by rejections per second, given row counts per set of failed rules.

    A rule's rejections count only rows that pass the earlier rules, so if two rules reject the
    same rows, the more expensive one runs later.
    """
    remaining, order = dict(rule_seconds), []
    while remaining:
        rejections = {
            name: sum(
                count for failed, count in outcome_counts.items() if name in failed
            )
            for name in remaining
        }
        best_rule = max(
            remaining,
            key=lambda name: (rejections[name] / remaining[name], -remaining[name]),
        )
        rate = rejections[best_rule] / max(sum(outcome_counts.values()), 1)
        order.append(RuleEstimate(best_rule, remaining.pop(best_rule), rate))
        outcome_counts = {
            failed: count
            for failed, count in outcome_counts.items()
            if best_rule not in failed
        }
    return order


def estimate_rules(
    sample: DataFrame, rules: Mapping[str, Column]
) -> list[RuleEstimate]:
    """Profile each rule on ``sample`` and return the estimates in the best evaluation order."""
    sample = staged(sample, "rule-sample")
    overhead = _time_condition(sample, col("text").isNull())
    rule_seconds = {
        name: max(_time_condition(sample, rule) - overhead, _TIMER_RESOLUTION)
        for name, rule in rules.items()
    }
    failed_rules = array_compact(
        array(*[when(rule, name) for name, rule in rules.items()])
    )
    outcome_counts = (
        sample.select(failed_rules.alias("fired")).groupBy("fired").count().collect()
    )
    return order_rules(
        rule_seconds, {frozenset(names): count for names, count in outcome_counts}
    )


def first_rejection(
    rules: Mapping[str, Column], order: Sequence[RuleEstimate]
) -> Column:
    """Return the name of the first failed rule in ``order``, without evaluating later rules."""
    return coalesce(*[when(rules[estimate.name], estimate.name) for estimate in order])


def _apply_rule_cascade(
    docs: DataFrame,
    limits: QualityLimits,
    sample_rows: int,
    with_measures: bool,
    result: str,
) -> DataFrame:
    """Add a column, named by ``result``, with the first rule that rejects each document."""
    text = text_or_empty()
    words_col = unused_column_name(docs, "split_words")
    words = col(words_col)
    metrics = text_metrics(text, words)

    def add_rule_inputs(df: DataFrame) -> DataFrame:
        df = df.withColumn(words_col, extract_words(text))
        return df.withColumns(metrics) if with_measures else df

    rule_metrics = {name: col(name) for name in metrics} if with_measures else metrics
    rules = base_rules(rule_metrics, limits) | _prose_rules(
        text, words, rule_metrics, limits
    )
    sample = bounded_sample(
        docs.select("doc_id", "text"), sample_rows, ["doc_id", "text"]
    )
    rejection = first_rejection(rules, estimate_rules(add_rule_inputs(sample), rules))
    return with_struct_fields(
        add_rule_inputs(docs), struct(rejection.alias(result))
    ).drop(words_col)


def check_quality(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the ``text_metrics`` columns, ``kept`` and ``rejected_by`` (the first failed rule).

    ``sample_rows`` caps the size of the sample used to order the rules.

    Each row is checked independently on its full text, so null ids and duplicate rows are
    preserved. A null or empty text has no words and is too short. Values equal to a limit pass.
    """
    checked_df = _apply_rule_cascade(
        docs, limits, sample_rows, with_measures=True, result="rejected_by"
    )
    return checked_df.withColumn("kept", col("rejected_by").isNull())


def drop_low_quality(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass ``check_quality``, computing a metric only if its rule is reached."""
    rejection_col = unused_column_name(docs, "rejected_by")
    checked_df = _apply_rule_cascade(
        docs, limits, sample_rows, with_measures=False, result=rejection_col
    )
    return checked_df.filter(col(rejection_col).isNull()).drop(rejection_col)
