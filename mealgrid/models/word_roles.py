"""Classify words as dish names, prices or other content using only their text.

Role probabilities come from a text's training counts, smoothed towards a prior over all texts of the same
shape. An unseen ``735`` is therefore classified like other numbers, and ``735kcal`` like other calorie values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    regexp_replace,
    struct,
)

from mealgrid.operators.layout import join_words_to_boxes
from mealgrid.operators.skew import lookup_join
from mealgrid.sources.storage import materialize

ROLES = ("name", "price", "other")


def word_shape(text: Column | str) -> Column:
    """Replace each run of digits, Latin letters or other letters with ``0``, ``a`` or ``x`` respectively."""
    shape = regexp_replace(text, r"\p{Nd}+", "0")
    shape = regexp_replace(shape, "[A-Za-z]+", "a")
    return regexp_replace(shape, r"[\p{L}\p{M}&&[^a]]+", "x")


def count_roles(words: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count how often each ``text`` occurs in a ``name`` box, a ``price`` box or neither (``other``)."""
    role = coalesce("field", lit("other"))
    labelled_words = join_words_to_boxes(
        words, boxes.filter(col("field").isin(*ROLES)), "left"
    )
    return labelled_words.groupBy("text").agg(
        *(count_if(role == name).alias(name) for name in ROLES)
    )


def predict_roles(words: DataFrame, role_counts: DataFrame) -> DataFrame:
    """Add the ``predicted_role`` of each word's ``text``, normalising by role frequency to balance the classes."""
    role_counts = materialize(role_counts)
    role_totals = role_counts.agg(*(F.sum(role).alias(role) for role in ROLES)).first()
    smoothed_shape_total = sum(F.sum(role) for role in ROLES) + len(ROLES)
    shape_priors = role_counts.groupBy(word_shape("text").alias("shape")).agg(
        *(
            ((F.sum(role) + 1) / smoothed_shape_total).alias(f"{role}_prior")
            for role in ROLES
        )
    )

    def score_role(role: str) -> Column:
        smoothed_count = coalesce(role, lit(0)) + coalesce(
            f"{role}_prior", lit(1 / len(ROLES))
        )
        score = smoothed_count / role_totals[role] if role_totals[role] else lit(0.0)
        return struct(score.alias("score"), lit(role).alias("role"))

    texts = words.select("text").distinct().withColumn("shape", word_shape("text"))
    features = texts.join(role_counts, "text", "left").join(
        shape_priors, "shape", "left"
    )
    best_role = greatest(*map(score_role, ROLES))["role"]
    return lookup_join(
        words, features.select("text", best_role.alias("predicted_role")), ["text"]
    )
