"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1. An n-gram vector is the elementwise product of its
letter vectors, each rotated by its position (binding). A text vector is the sum of its n-gram
vectors (bundling), and a language prototype is the sum of its text vectors. Each text is assigned
the language whose prototype has the highest cosine similarity.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockwright.llm import text_arrays as arrays
from stockwright.llm.frames import text_or_empty, with_struct_fields

UNDETERMINED = "und"

_NGRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class EncodingConfig:
    """Settings for encoding texts as vectors.

    Attributes:
        dimensions: Vector length, a multiple of 64. More dimensions reduce noise.
        gram_letters: Characters per n-gram; the separator between two words counts as one.
        seed: Seed for the letter vectors.
    """

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if self.dimensions <= 0 or self.dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one +1/-1 vector per code point, derived by hashing so that any script works."""
        letter_hashes = arrays.mix64(
            code_points.astype(np.uint64) + np.uint64(self.seed << 32)
        )
        block_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        bits = np.unpackbits(
            arrays.mix64(letter_hashes[:, None] + block_indices).view(np.uint8), axis=1
        )
        return 2 * bits.astype(np.int8) - 1


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """One unit-norm prototype vector per language, in the order of ``languages``."""

    encoding: EncodingConfig
    languages: tuple[str, ...]
    prototypes: np.ndarray


def _normalize_character(character: str) -> int:
    is_letter_or_mark = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_letter_or_mark else arrays.SPACE


def _sum_ngram_vectors(
    encoding: EncodingConfig, texts: pa.Array, group_ids: np.ndarray
) -> np.ndarray:
    """Sum each text's n-gram vectors into the output row given by ``group_ids``.

    An n-gram is weighted by ``1 + floor(log2(count))`` within its text, so that a repeated word
    does not dominate the vector. Texts without letters contribute nothing.
    """
    width = encoding.gram_letters
    code_points, offsets = arrays.code_points(texts.to_pylist(), "NFC")
    has_letter = np.maximum.reduceat(
        arrays.map_characters(code_points, str.isalpha, bool), offsets[:-1]
    )
    code_points = arrays.map_characters(code_points, _normalize_character, np.uint32)
    code_points, offsets = arrays.collapse_spaces(code_points, offsets)
    letters = pa.array(code_points).dictionary_encode()
    vectors = encoding.letter_vectors(letters.dictionary.to_numpy())
    rotated = [
        np.roll(vectors, width - 1 - position, axis=1) for position in range(width)
    ]
    hashes = arrays.mix64(letters.dictionary.to_numpy().astype(np.uint64))
    letters = letters.indices.to_numpy()

    text_ids, starts = arrays.window_positions(offsets, width)
    ngrams = pa.array(
        arrays.window_hashes(hashes[letters], width)[starts]
    ).dictionary_encode()
    ngram_ids = ngrams.indices.to_numpy().astype(np.int64)
    ngram_offsets = np.empty(len(ngrams.dictionary), np.int64)
    ngram_offsets[ngram_ids] = starts
    occurrences = np.sort(ngram_ids * len(texts) + text_ids)
    run_starts = arrays.run_starts(occurrences)
    ngram_ids, text_ids = np.divmod(occurrences[run_starts], len(texts))
    tf_weights = (
        np.frexp(np.diff(run_starts, append=len(occurrences)))[1] * has_letter[text_ids]
    )

    sums = np.zeros((group_ids.max() + 1, encoding.dimensions))
    for start in range(0, len(ngram_offsets), _NGRAM_BATCH_SIZE):
        batch = ngram_offsets[start : start + _NGRAM_BATCH_SIZE]
        ngram_vectors = rotated[0][letters[batch]]
        for position in range(1, width):
            ngram_vectors *= rotated[position][letters[batch + position]]
        chunk = slice(*np.searchsorted(ngram_ids, [start, start + len(batch)]))
        rows, row_idx = np.unique(group_ids[text_ids[chunk]], return_inverse=True)
        weights = np.bincount(
            row_idx * len(batch) + ngram_ids[chunk] - start,
            tf_weights[chunk],
            len(rows) * len(batch),
        )
        sums[rows] += weights.reshape(-1, len(batch)).astype(
            np.float32
        ) @ ngram_vectors.astype(np.float32)
    return sums


def _language_sums(
    encoding: EncodingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for chunk in arrays.iter_slices(batch["text"]):
            languages = batch["lang"][chunk].dictionary_encode()
            vectors = _sum_ngram_vectors(
                encoding, batch["text"][chunk], languages.indices.to_numpy()
            )
            for language, vector in zip(languages.dictionary.to_pylist(), vectors):
                sums[language] = sums.get(language, 0) + vector.astype(np.int64)
    for language, total in sums.items():
        columns = [[language] * len(total), np.arange(len(total)), total]
        yield pa.record_batch(columns, ["lang", "dimension", "total"])


def fit_profiles(
    labelled_docs: DataFrame,
    encoding: EncodingConfig = EncodingConfig(),
    max_languages: int = 1000,
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full ``text`` of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    The sums are integers, so the result is independent of partitioning. To bound the size of the
    profiles, more than ``max_languages`` distinct labels raise ``ValueError``.
    """
    texts = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).dropna()
    schema = "lang string, dimension bigint, total bigint"
    sums = texts.mapInArrow(partial(_language_sums, encoding), schema)
    sums = sums.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    max_rows = max_languages * encoding.dimensions
    sums = sums.limit(max_rows + 1).toArrow()
    if len(sums) > max_rows:
        raise ValueError(f"lang has more than {max_languages} distinct values")
    sums = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    totals = sums["total"].to_numpy().reshape(-1, encoding.dimensions).astype(float)
    norms = np.linalg.norm(totals, axis=1)
    nonzero_idx = np.flatnonzero(norms)
    languages = sums["lang"].take(nonzero_idx * encoding.dimensions).to_pylist()
    return LanguageProfiles(
        encoding, tuple(languages), totals[nonzero_idx] / norms[nonzero_idx, None]
    )


def _predict_languages(profiles: LanguageProfiles, texts: pa.Array) -> pa.Array:
    vectors = _sum_ngram_vectors(profiles.encoding, texts, np.arange(len(texts)))
    norms = np.linalg.norm(vectors, axis=1)
    valid_idx = np.flatnonzero(norms * len(profiles.languages))
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if len(valid_idx):
        similarities = (
            vectors[valid_idx] @ profiles.prototypes.T / norms[valid_idx, None]
        )
        languages[valid_idx] = np.array(profiles.languages, object)[
            similarities.round(9).argmax(axis=1)
        ]
        scores[valid_idx] = similarities.max(axis=1).clip(0, 1).round(9)
    columns = [pa.array(languages, pa.string()), pa.array(scores)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

    Each row is classified independently on its full text, so null ids and duplicate rows are
    preserved. The result is ``und`` with a score of 0 if the text is null or has no letters, or if
    ``profiles`` has no languages. Ties go to the first language by name.
    """
    predict = partial(_predict_languages, profiles)
    result_type = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        docs, arrays.apply_text_udf(predict, result_type, text_or_empty())
    )
