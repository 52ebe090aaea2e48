"""Score toxicity with a weighted lexicon, matched by a single Aho-Corasick automaton.

Texts and terms get the same normalization, so homoglyphs, leetspeak and invisible characters cannot
evade matching. Matches inside an exception phrase are ignored. The remaining match weights are
summed, scaled per hundred words and converted to a score with the logistic function.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    left,
    lit,
    transform,
    when,
    xxhash64,
)

from stockwright.llm import text_arrays as arrays
from stockwright.llm.expressions import extract_words
from stockwright.llm.frames import bounded_sample, settled, text_or_empty

# Common English insults that seed the lexicon. A trailing * matches any suffix.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot",
    "idiots",
    "imbecile*",
    "kill yourself",
    "loser",
    "losers",
    "moron",
    "morons",
    "pathetic",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
# Benign phrases that contain an insult and would otherwise be false positives.
SEED_EXCEPTIONS = (
    "clown fish",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collect*",
)
# Calibrated so that one seed term in a 100-word text scores 0.5.
SEED_WEIGHT = 8.0

# Cyrillic, Greek and other confusable characters for each Latin letter. "1" can represent either
# "i" or "l", so both letters normalize to "i".
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "lLіІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_STEM_LENGTHS = (5, 6, 7, 8)
_FITTING_STEPS = 400
_SPARSITY, _SHRINKAGE = 0.3, 0.002


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, stems and phrases used for toxicity scoring.

    Attributes:
        weights: Log odds added by one match of each term per hundred words, including padding.
        exceptions: Phrases inside which term matches are ignored.
        bias: Log odds of a text with no matches.
        padding_words: Smoothing added to every word count, so one match can't dominate a short text.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, SEED_WEIGHT)
    )
    exceptions: Sequence[str] = SEED_EXCEPTIONS
    bias: float = -4.0
    padding_words: int = 100

    def per_match(self, n_words: np.ndarray) -> np.ndarray:
        """Return the length normalization factor for one match, given each text's word count."""
        return 100 / np.maximum(n_words + self.padding_words, 1)


def _normalize_character(character: str) -> int:
    """Return the lowercase Latin code point, a space for a separator, or 0 if invisible."""
    if unicodedata.category(character) in ("Cf", "Mn"):
        return 0
    if not character.isalnum() and character not in LEET_SUBSTITUTIONS:
        return arrays.SPACE
    lowered = _HOMOGLYPH_TO_LATIN.get(character) or character.lower()[0]
    return ord(_HOMOGLYPH_TO_LATIN.get(lowered, lowered))


def _decode_leetspeak(code_points: np.ndarray) -> None:
    """Decode leetspeak in place for digits next to a letter and symbols before a letter.

    For example, ``1d10t`` and ``tra$h`` become words, ``2024`` is unchanged, and ``idiot!`` loses
    its exclamation mark.
    """
    positions = np.flatnonzero((code_points > arrays.SPACE) & (code_points < ord("a")))
    run_starts = arrays.run_starts(positions - np.arange(len(positions)))
    lengths = np.diff(run_starts, append=len(positions))
    after_letter = np.repeat(
        code_points[positions[run_starts] - 1] != arrays.SPACE, lengths
    )
    before_letter = np.repeat(
        code_points[positions[run_starts] + lengths] != arrays.SPACE, lengths
    )
    candidates = code_points[positions]
    is_digit = (candidates >= ord("0")) & (candidates <= ord("9"))
    is_single_char = np.repeat(lengths == 1, lengths)
    is_letter = np.where(
        is_digit,
        after_letter | before_letter,
        before_letter & (after_letter | is_single_char),
    )
    letters = arrays.map_characters(
        candidates, lambda c: ord(LEET_SUBSTITUTIONS.get(c, c)), np.uint32
    )
    code_points[positions] = np.select(
        [is_letter, is_digit], [letters, candidates], arrays.SPACE
    )


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to words with a single space before, between and after them."""
    code_points, offsets = arrays.code_points(texts, "NFKC")
    code_points = arrays.map_characters(code_points, _normalize_character, np.uint32)
    offsets = offsets - np.searchsorted(np.flatnonzero(code_points == 0), offsets)
    code_points = code_points[code_points != 0]
    _decode_leetspeak(code_points)
    code_points, offsets = arrays.collapse_spaces(code_points, offsets)
    joined = code_points.tobytes().decode("utf-32-le")
    return [joined[start:stop] for start, stop in zip(offsets, offsets[1:])]


def _term_patterns(terms: Sequence[str]) -> list[str]:
    """Return the pattern that matches each term in normalized text."""
    return [
        text[:-1] if term.endswith("*") else text
        for term, text in zip(terms, normalize_texts(terms))
    ]


class _Matcher:
    """Aho-Corasick matcher that identifies terms by their index in the lexicon."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        # The automaton needs at least one pattern. A newline never occurs in normalized text.
        entries = [(None, "\n"), *enumerate(_term_patterns(list(lexicon.weights)))]
        entries += [(None, pattern) for pattern in _term_patterns(lexicon.exceptions)]
        for term_id, pattern in entries:
            if pattern.strip(" "):
                self.automaton.add_word(pattern, (term_id, len(pattern)))
        self.automaton.make_automaton()

    def _terms_in(self, text: str) -> list[int]:
        matches = [
            (end - size, -end, term_id)
            for end, (term_id, size) in self.automaton.iter(text)
        ]
        exception_end, term_ids = -1, []
        for _, negative_end, term_id in sorted(matches, key=lambda match: match[:2]):
            if term_id is None:
                exception_end = max(exception_end, -negative_end)
            elif -negative_end > exception_end:
                term_ids.append(term_id)
        return term_ids

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and length normalization factor of each match."""
        normalized = normalize_texts(texts.to_pylist())
        matches = [self._terms_in(text) for text in normalized]
        text_indices, _ = arrays.expand_runs(np.array([len(ids) for ids in matches]))
        term_ids = np.array([term_id for ids in matches for term_id in ids], np.int64)
        n_words = np.array([text.count(" ") - 1 for text in normalized])
        return text_indices, term_ids, self.lexicon.per_match(n_words)[text_indices]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _score_texts(matcher: _Matcher, texts: pa.Array) -> pa.Array:
    text_indices, term_ids, values = matcher.match(texts)
    weights = np.array(list(matcher.lexicon.weights.values()), float)
    weighted_sums = np.bincount(text_indices, weights[term_ids] * values, len(texts))
    return pa.array(_logistic(matcher.lexicon.bias + weighted_sums))


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 for each row's full text.

    Rows are scored independently, so null ids and duplicate rows are preserved. Null or empty text
    gets the low baseline score of a text with no matches. Overlapping terms are all counted.
    """
    score_batch = partial(_score_texts, _Matcher(lexicon))
    return docs.withColumn(
        "score", arrays.apply_text_udf(score_batch, "double", text_or_empty())
    )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` distinct texts, each with an ``example`` id and ``toxic`` label."""
    labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(bounded_sample(labels, max_docs, ["doc_id"]))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return settled(texts.withColumn("example", xxhash64("text")), "toxicity-sample")


def _select_discriminative_terms(
    sample: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Return the top words and stems whose smoothed precision is well above the base toxic rate."""

    def word_and_stems(word: Column) -> Column:
        stems = [
            when(F.length(word) >= length, concat(left(word, lit(length)), lit("*")))
            for length in _STEM_LENGTHS
        ]
        return array(word, *stems)

    normalized = arrays.apply_text_udf(
        lambda texts: pa.array(normalize_texts(texts.to_pylist())),
        "string",
        sample.text,
    )
    words = array_distinct(extract_words(col("folded")))
    term = explode(array_distinct(flatten(transform(words, word_and_stems)))).alias(
        "term"
    )
    counts = (
        sample.select("toxic", normalized.alias("folded"))
        .select("toxic", term)
        .dropna()
    )
    counts = counts.groupBy("term").agg(
        count_if("toxic").alias("toxic"), count("*").alias("n")
    )
    precision = (col("toxic") + toxic_rate) / (col("n") + 1)
    candidates = counts.filter(
        (col("toxic") >= 2) & (precision > (1 + 2 * toxic_rate) / 3)
    )
    top_terms = candidates.orderBy((col("toxic") * precision).desc(), "term").limit(
        max_terms
    )
    return [row.term for row in top_terms.select("term").collect()]


def _fit_weights(features: pa.Table, prior: np.ndarray, bias: float) -> np.ndarray:
    """Fit non-negative logistic regression weights with AdaGrad, regularized towards ``prior``.

    The L1 penalty keeps words that only co-occur with an insult at zero weight.
    """
    _, example_ids = np.unique(features["example"].to_numpy(), return_inverse=True)
    labels, term_ids, values = (
        features[name].to_numpy() for name in ("toxic", "term", "amount")
    )
    weights = prior.copy()
    squared_gradient_sum = np.full(len(prior), 1e-9)
    for _ in range(_FITTING_STEPS):
        errors = (
            _logistic(bias + np.bincount(example_ids, weights[term_ids] * values))[
                example_ids
            ]
            - labels
        )
        gradient = np.bincount(term_ids, errors * values, len(prior)) + _SHRINKAGE * (
            weights - prior
        )
        gradient += _SPARSITY * (prior == 0)
        squared_gradient_sum += gradient**2
        weights = np.maximum(weights - 2 * gradient / np.sqrt(squared_gradient_sum), 0)
    return weights


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_docs: int = 20_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend and reweight the ``seed`` lexicon using ``labels`` (``doc_id``, ``toxic``).

    Trains on at most ``max_docs`` labelled documents and adds at most ``max_terms`` terms. Label
    rows containing nulls are ignored, and conflicting labels resolve to toxic. Identical texts are
    deduplicated, and if several texts share an id, the lexicographically smallest is used. Returns
    ``seed`` unchanged unless the sample contains both classes.
    """
    sample = _sample_training_texts(docs, labels, max_docs)
    toxic_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return seed
    seed_patterns = set(_term_patterns(list(seed.weights)))
    candidates = _select_discriminative_terms(sample, toxic_rate, max_terms)
    new_terms = [
        term
        for term, pattern in zip(candidates, _term_patterns(candidates))
        if pattern not in seed_patterns
    ]
    prior = {**seed.weights, **dict.fromkeys(new_terms, 0.0)}
    matcher = _Matcher(replace(seed, weights=prior))

    def extract_features(batch: pa.RecordBatch) -> list:
        text_indices, term_ids, values = matcher.match(batch["text"])
        return [
            batch["example"].take(text_indices),
            batch["toxic"].take(text_indices),
            term_ids,
            values,
        ]

    schema = "example bigint, toxic boolean, term int, amount double"
    matches = arrays.map_slices(sample, extract_features, schema)
    features = matches.groupBy("example", "toxic", "term").agg(
        F.sum("amount").alias("amount")
    )
    features = features.toArrow().sort_by(
        [("example", "ascending"), ("term", "ascending")]
    )
    weights = _fit_weights(
        features, np.array(list(prior.values()), float), seed.bias
    ).round(2)
    return replace(
        seed, weights={term: w for term, w in zip(prior, weights.tolist()) if w > 0}
    )
