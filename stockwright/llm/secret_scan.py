"""Find and redact secrets, with built-in expressions only.

Three patterns catch the usual shapes. Any other long token is a secret if a character Markov model
of random strings explains it clearly better than one of ordinary identifiers. The two models are
counted from labelled samples, and travel as one small table of log-likelihood ratios.
"""

from __future__ import annotations

import json
import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    base64,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    position,
    regexp_extract,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from stockwright.llm.expressions import (
    index_range,
    let,
    matches,
    replace_spans,
    prefix_scan,
)
from stockwright.llm.frames import bounded_sample, text_or_empty, with_struct_fields

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Words that identifiers in source code are commonly made of.
IDENTIFIER_WORDS = """
    abstract access account adapter add address api application array async attribute auth balance
    base batch binary block buffer build button byte cache callback change channel check class
    client column command component config connection content context controller count create
    current customer data database date default delete description display document download
    element enabled error event exception execute export factory field file filter find format
    function get global group handler header helper http id image index info init input instance
    interface invalid item java json key layout length library list listener load local lock log
    manager map max message method min model module name network new next node null number object
    offset option order output package page parameter parse path payment point process product
    project property provider proxy public query queue read remove request resource response result
    row schema search security server service session set size source start state status storage
    stream string system table task test text thread time timeout type update url user util
    validate value version view window with worker write xml zone
""".split()

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = "[0-9a-f]{16,}"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_SMOOTHING = 8


@dataclass(frozen=True)
class SecretModel:
    """Tells random strings from ordinary identifiers.

    Attributes:
        log_ratios: For each two characters of the alphabet, how much likelier the second follows
            the first in a random string than in an identifier, as a natural logarithm.
        min_length: The shortest token that is judged.
        threshold: The mean log ratio per step above which a token is a secret.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    threshold: float = 0.5

    def score(self, token: Column) -> Column:
        """The mean log-likelihood ratio of the steps between the characters of ``token``."""
        table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        total = aggregate(
            _bigram_indexes(token), lit(0.0), lambda total, step: total + table[step]
        )
        return total / greatest(F.length(token) - 1, lit(1))


def _bigram_indexes(token: Column) -> Column:
    """The number of each pair of neighbouring characters that are both in the alphabet."""

    def pairs(codes: Column) -> Column:
        def step(code: Column, i: Column) -> Column:
            before = get(codes, i - 1)
            return when((before >= 0) & (code >= 0), before * len(_ALPHABET) + code)

        return F.filter(transform(codes, step), lambda number: number.isNotNull())

    characters = split(token, "")
    return let(transform(characters, lambda c: position(c, lit(_ALPHABET)) - 1), pairs)


def _log_probabilities(counts: Counter[int]) -> list[float]:
    """A first-order Markov model, smoothed towards the frequencies of the single characters."""
    size = len(_ALPHABET)
    leaving, arriving = Counter(), Counter()
    for step, count in counts.items():
        leaving[step // size] += count
        arriving[step % size] += count
    prior = [(arriving[code] + 1) / (counts.total() + size) for code in range(size)]
    return [
        math.log(counts[step] + _SMOOTHING * prior[step % size])
        - math.log(leaving[step // size] + _SMOOTHING)
        for step in range(size * size)
    ]


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Count both models from rows of a ``sample`` string and its label ``is_random``.

    Rows with a null are ignored. Without any row the models are equal, and no token is flagged.
    """
    steps = samples.select(
        "is_random", explode(_bigram_indexes(col("sample"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, step, count in (
        steps.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][step] = count
    random = _log_probabilities(counts[True])
    ordinary = _log_probabilities(counts[False])
    return SecretModel(
        tuple(round(ours - theirs, 3) for ours, theirs in zip(random, ordinary))
    )


def bootstrap_samples(
    docs: DataFrame, max_docs: int = 500, per_doc: int = 8
) -> DataFrame:
    """Labelled samples for a corpus that comes without any.

    Identifiers are put together, in the usual spellings, from the words of at most ``max_docs``
    documents, and as many again from ``IDENTIFIER_WORDS``. Random strings are hashes in the usual
    encodings.
    """
    texts = bounded_sample(
        docs.select(text_or_empty().alias("text")), max_docs, ["text"]
    )
    common = docs.sparkSession.range(1).select(
        lit(" ".join(IDENTIFIER_WORDS)).alias("text")
    )
    sources = texts.withColumn("draws", lit(per_doc)).union(
        common.withColumn("draws", lit(per_doc * max_docs))
    )

    def drawn(words: Column, seed: Column) -> Column:
        picks = [pmod(F.hash(seed, lit(n)), F.size(words)) for n in range(4)]
        parts = array(*[words[pick] for pick in picks])
        return struct(parts.alias("parts"), seed.alias("seed"))

    words = col("words")
    seeds = transform(index_range(0, col("draws")), lambda n: xxhash64("text_hash", n))
    draws = (
        sources.withColumn("words", matches(col("text"), "[A-Za-z][a-z]{1,15}"))
        .withColumn("text_hash", xxhash64("text"))
        .filter(F.size(words) > 0)
        .select(inline(transform(seeds, lambda seed: drawn(words, seed))))
    )
    spaced = lower(concat_ws(" ", "parts"))
    number = pmod("seed", lit(300)).cast("string")
    identifiers = [
        *[translate(spaced, " ", mark) for mark in ("", "_", "-", "/")],
        *[translate(upper(spaced), " ", mark) for mark in ("", "_")],
        *[translate(initcap(spaced), " ", mark) for mark in ("", "-")],
        concat_ws("_", col("parts")[0], number),
    ]
    digest = sha2(col("seed").cast("string"), 256)
    encoded = base64(unhex(digest))
    plain = translate(encoded, "+/=", "")
    hexadecimal = substring(digest, 1, 32)
    random = [hexadecimal, upper(hexadecimal), encoded, translate(encoded, "+/", "-_")]
    random += [lower(plain), upper(plain)]
    labelled = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, samples in ((False, identifiers), (True, random))
        for sample in samples
    ]
    return draws.select(inline(array(*labelled)))


def _match_spans(
    text: Column, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """The secrets among the matches of ``pattern``, each as its start and end packed in a number.

    ``secret_length`` says how many characters at the end of a match are the secret, or is null.
    Most texts have no secret, and are spared the search for its place.
    """

    def placed(found: Column, lengths: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(found))
        strides = zip_with(
            gaps, found, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            prefix_scan(strides, operator.add),
            lengths,
            lambda end, length: shiftleft((end - length).cast("bigint"), 32) + end,
        )
        any_secret = exists(lengths, lambda length: length.isNotNull())
        secrets = F.filter(spans, lambda span: span.isNotNull())
        return when(any_secret, secrets).otherwise(array())

    return let(
        matches(text, pattern),
        lambda found: let(
            transform(found, secret_length), lambda sizes: placed(found, sizes)
        ),
    )


def secret_spans(
    text: Column, model: SecretModel, whole_assignments: bool = False
) -> Column:
    """The ``kind``, ``start`` and ``end`` of the secrets in a never-null ``text``."""

    def assigned(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(length >= _MIN_ASSIGNED_LENGTH, length)

    def assignment(match: Column) -> Column:
        return when(assigned(match).isNotNull(), F.length(match))

    def reported(known: Column) -> Column:
        if not whole_assignments:
            return known
        widened = array(
            _match_spans(text, _ASSIGNMENT_PATTERN, assignment), known[1], known[2]
        )
        return when(F.size(known[0]) > 0, widened).otherwise(known)

    def random(token: Column) -> Column:
        return when(model.score(token) > model.threshold, F.length(token))

    def described(spans: Column, rank: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                shiftright(span, 32).cast("int").alias("start"),
                rank.alias("rank"),
                span.bitwiseAND(0xFFFFFFFF).cast("int").alias("end"),
            ),
        )

    by_pattern = array(
        _match_spans(text, _ASSIGNMENT_PATTERN, assigned),
        _match_spans(text, _ACCESS_KEY_PATTERN, lambda match: F.length(match)),
        _match_spans(text, _HEX_PATTERN, lambda match: F.length(match)),
    )
    by_model = _match_spans(
        text, f"[A-Za-z0-9+/_-]{{{model.min_length},}}={{0,2}}", random
    )
    by_kind = let(
        by_pattern,
        lambda known: concat(
            reported(known), array(array_except(by_model, flatten(known)))
        ),
    )
    kinds = array(*map(lit, [*PATTERN_KINDS, RANDOM_KIND]))
    return transform(
        sort_array(flatten(transform(by_kind, described))),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def find_secrets(
    docs: DataFrame, model: SecretModel, whole_assignments: bool = False
) -> DataFrame:
    """Add ``secrets``: the spans of the whole text, in code points, by start and then by kind.

    ``assign`` is a value of 12 or more characters that is given to a password, secret, token or API
    key. ``access`` is an access key id and ``hex`` a run of 16 or more lower-case hexadecimal
    digits. ``random`` is what the model adds. Spans of different kinds may overlap. With
    ``whole_assignments``, an ``assign`` span starts at the name that the value is given to.

    Every row is scanned on its own, so null ids and repeated rows stay as they are. A null or empty
    text has no spans.
    """
    spans = secret_spans(text_or_empty(), model, whole_assignments)
    return with_struct_fields(docs, struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of ``find_secrets`` in ``text``; overlapping ones share one placeholder.

    A text without secrets, null included, stays as it is.
    """

    def redacted(spans: Column) -> Column:
        replaced = replace_spans(split(text_or_empty(), ""), spans, placeholder)
        return when(F.size(spans) > 0, replaced).otherwise(col("text"))

    return docs.withColumn("text", let(secret_spans(text_or_empty(), model), redacted))
