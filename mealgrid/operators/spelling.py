"""Cluster the spelling variants of names without pairwise comparisons."""

import sys
import unicodedata
from collections.abc import Iterable
from hashlib import blake2b
from string import whitespace

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    length,
    min_by,
    monotonically_increasing_id,
    pandas_udf,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from mealgrid.operators.components import label_components
from mealgrid.operators.skew import add_group_aggregates
from mealgrid.sources.storage import materialize

# Pickle the helpers below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In shorter names, a one-character difference is more likely to be a different dish than a typo.
MIN_TYPO_LENGTH = 6

WHITESPACE_REMOVAL_TABLE = str.maketrans("", "", whitespace)


def fold(name: str) -> str:
    """Apply Unicode NFKC normalization, convert to lowercase and remove whitespace."""
    return (
        unicodedata.normalize("NFKC", name).lower().translate(WHITESPACE_REMOVAL_TABLE)
    )


def edit_keys(name: str) -> list[bytes]:
    """Return a blocking key for each split of ``name`` into a prefix, at most one wildcard character, and a suffix.

    Two names share a key if and only if their edit distance is at most one. Prefixes and suffixes are
    hashed incrementally, so this runs in linear time even for long free-text notes.
    """
    prefixes = _rolling_digests(name)
    suffixes = _rolling_digests(reversed(name))[::-1]
    return [
        prefix + suffix
        for skip in (0, 1)
        for prefix, suffix in zip(prefixes, suffixes[skip:], strict=False)
    ]


def cluster_spellings(names: DataFrame) -> DataFrame:
    """Add ``cluster_name`` and ``cluster_size`` to a DataFrame of distinct ``name`` values and their ``uses``.

    Names are linked if their normalized forms are equal, or are long enough and one edit apart. Each
    connected component of this graph is a cluster, named after its most frequently used member.
    """
    normalized = materialize(names.withColumn("form", _normalize_names_udf("name")))
    forms = materialize(
        normalized.select("form")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )

    # All forms that share a key are linked, so a star graph suffices. The alphabet size bounds the forms per key.
    long_forms = forms.where(length("form") >= MIN_TYPO_LENGTH)
    keyed = long_forms.select(
        "node", explode_outer(_edit_keys_udf("form")).alias("key")
    )
    edges = keyed.select(
        col("node").alias("a"), F.min("node").over(Window.partitionBy("key")).alias("b")
    )

    members = normalized.join(label_components(forms, "node", edges), "form")
    members = materialize(members.select("name", "uses", "component"))
    canonical_name = min_by("name", struct(-col("uses"), "name"))
    clusters = add_group_aggregates(
        members, ["component"], cluster_name=canonical_name, cluster_size=count("*")
    )
    return clusters.drop("component")


def _rolling_digests(characters: Iterable[str]) -> list[bytes]:
    hasher = blake2b(digest_size=12)
    digests = [hasher.digest()]
    for character in characters:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


@pandas_udf(StringType())
def _normalize_names_udf(names: pd.Series) -> pd.Series:
    return names.map(fold)


@pandas_udf(ArrayType(BinaryType()))
def _edit_keys_udf(forms: pd.Series) -> pd.Series:
    return forms.map(edit_keys)
