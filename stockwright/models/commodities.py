"""Classify materials into commodities from the words in their descriptions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    signum,
    struct,
    substring,
    when,
)

from stockwright.algorithms.lookups import first_rows, lookup_join
from stockwright.functions.text import distinct_words
from stockwright.layouts import ITEM_LIST
from stockwright.operators.profiles import join_purchasing_list
from stockwright.operators.summaries import first_row_per_material

# Pseudocount of uninformative observations added to each word.
_SMOOTHING = 2

# Vote weights are integers up to this scale, so their sums do not depend on row order.
_VOTE_SCALE = 1_000_000

# Added to each description's total vote weight, so weak evidence yields low confidence.
_PRIOR_VOTE_WEIGHT = _VOTE_SCALE // 20


@dataclass(frozen=True)
class CommodityModel:
    """A trained weighted-vote commodity classifier.

    Attributes:
        votes: The predicted ``commodity`` and vote ``weight`` for each ``word``.
        fallback: The most frequent commodity, used for descriptions with no known words.
        fallback_share: The fraction of training examples with the fallback commodity.
    """

    votes: DataFrame
    fallback: str | None
    fallback_share: float | None


def label_materials(master: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``words``, ``known_commodity`` and ``split`` for each material with a description.

    Codes ending in 0 or 5 are held out as ``test``; those without a commodity are ``unlabeled``.
    """
    descriptions = first_row_per_material(
        master.select("material", "row_seq", "description")
    )
    split = (
        when(col("commodity_name").isNull(), "unlabeled")
        .when(substring("material", -1, 1).isin("0", "5"), "test")
        .otherwise("train")
    )
    return join_purchasing_list(descriptions.dropna(), items, ITEM_LIST).select(
        "material",
        split.alias("split"),
        col("commodity_name").alias("known_commodity"),
        distinct_words(col("description")).alias("words"),
    )


def train_commodity_model(examples: DataFrame) -> CommodityModel:
    """Train a model where each word votes for the commodity whose probability it raises most.

    The vote weight is the squared gain, so one discriminative noun outweighs several color or size
    words, even when a single commodity dominates the catalog.
    """
    class_counts = examples.groupBy("known_commodity").agg(
        count("*").alias("n_labelled")
    )
    class_size = col("n_labelled")
    majority_class = min_by("known_commodity", struct(-class_size, "known_commodity"))
    fallback, n_fallback, n_examples = class_counts.agg(
        majority_class, F.max(class_size), F.sum(class_size)
    ).first()

    occurrences = examples.select("known_commodity", explode("words").alias("word"))
    counts = occurrences.groupBy("word", "known_commodity").count()
    word_totals = counts.groupBy("word").agg(F.sum("count").alias("n_uses"))
    expected = col("n_uses") * class_size / lit(n_examples)
    gain = (col("count") - expected) / (col("n_uses") + _SMOOTHING)
    weighted = lookup_join(
        lookup_join(counts, word_totals, "word"), class_counts, "known_commodity"
    ).select(
        "word",
        col("known_commodity").alias("commodity"),
        ceil(signum(gain) * gain**2 * _VOTE_SCALE).alias("weight"),
    )
    sort_key = struct(-col("weight"), "commodity")
    votes = first_rows(weighted.filter(col("weight") > 0), "word", sort_key)
    return CommodityModel(
        votes, fallback, n_fallback / n_examples if n_examples else None
    )


def predict_commodities(materials: DataFrame, model: CommodityModel) -> DataFrame:
    """Add ``predicted_commodity`` and ``confidence``, its smoothed share of the vote weight."""
    material_words = materials.select("material", explode("words").alias("word"))
    predictions = (
        lookup_join(material_words, model.votes, "word", "inner")
        .groupBy("material", "commodity")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("material")
        .agg(
            min_by("commodity", struct(-col("weight"), "commodity")).alias("winner"),
            (F.max("weight") / (F.sum("weight") + _PRIOR_VOTE_WEIGHT)).alias("share"),
        )
    )
    return materials.join(predictions, "material", "left").select(
        *materials.drop("words").columns,
        coalesce("winner", lit(model.fallback)).alias("predicted_commodity"),
        coalesce("share", lit(model.fallback_share)).alias("confidence"),
    )
