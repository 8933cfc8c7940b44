"""URL parsing as column expressions that accept any string."""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    translate,
    when,
)

from mealgrid.operators.skew import broadcast_if_small

# Default public suffixes when no list is given: every TLD, these two, and these second-level labels under any ccTLD.
COMMON_SUFFIXES = ("blogspot.com", "github.io")
COUNTRY_SUFFIX = r"\.(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}\z"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def last_labels(labels: Column, count: Column | int) -> Column:
    """Join the last ``count`` labels of a host with dots, or all of them if it has fewer."""
    count = least(lit(count), size(labels))
    return array_join(F.slice(labels, -count, count), ".")


def domain_and_suffix(
    host: Column, suffixes: Collection[str] = COMMON_SUFFIXES
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix, ignoring userinfo and port.

    An IP address is treated as its own domain, with an empty suffix.
    """
    labels = _split_host_labels(host)
    suffix_length = when(
        concat(lit("."), last_labels(labels, 2)).rlike(COUNTRY_SUFFIX), 2
    ).otherwise(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_listed = (size(labels) >= count) & last_labels(labels, count).isin(*suffixes)
        suffix_length = when(is_listed, count).otherwise(suffix_length)
    return _split_domain_and_suffix(host, suffix_length)


def read_suffix_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file in Public Suffix List format into a DataFrame with a ``suffix`` column."""
    first_tokens = spark.read.text(str(path)).select(
        regexp_substr("value", lit(r"\S+")).alias("suffix")
    )
    return first_tokens.filter(~col("suffix").startswith("//"))


def add_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Add the ``domain`` and ``suffix`` of each distinct ``host``, using a lookup table of ``suffix`` if given.

    As in the Public Suffix List, the longest match wins, the wildcard ``*.ck`` matches every name under ``ck``,
    ``!www.ck`` is an exception to that wildcard, and a top-level domain is always a suffix.
    """
    host = col("host")
    labels = _split_host_labels(col("host"))
    entry = lower("suffix")
    if suffixes is None:
        return hosts.withColumns(
            dict(zip(("domain", "suffix"), domain_and_suffix(host), strict=True))
        )

    name = regexp_replace(entry, r"\A(\*\.|!)", "")
    delta = when(entry.startswith("*."), 1).when(entry.startswith("!"), -1).otherwise(0)
    rule = struct(
        (delta < 0).alias("is_exception"),
        (size(_split_host_labels(name)) + delta).alias("length"),
    ).alias("rule")
    rules = suffixes.filter(entry.contains(".")).select(name.alias("name"), rule)
    depth = rules.agg(F.max(size(_split_host_labels(col("name"))))).first()[0] or 1

    names = hosts.select(
        "host",
        explode(array(*(last_labels(labels, n + 1) for n in range(depth)))).alias(
            "name"
        ),
    )
    matches = (
        names.join(broadcast_if_small(rules), "name")
        .groupBy("host")
        .agg(F.max("rule").length.alias("_length"))
    )
    parts = _split_domain_and_suffix(host, coalesce("_length", lit(1)))
    return (
        hosts.join(matches, "host", "left")
        .withColumns({"domain": parts[0], "suffix": parts[1]})
        .drop("_length")
    )


def _split_host_labels(host: Column) -> Column:
    return split(regexp_replace(host, r"^.*@|\.?(:\d*)?$", ""), r"\.")


def _split_domain_and_suffix(
    host: Column, suffix_length: Column
) -> tuple[Column, Column]:
    labels = _split_host_labels(host)
    hostname = array_join(labels, ".")
    is_ip_address = hostname.rlike(r"^(\[.*\]|[\d.]+)$")
    domain = when(is_ip_address, hostname).otherwise(
        last_labels(labels, suffix_length + 1)
    )
    return domain, when(is_ip_address, "").otherwise(last_labels(labels, suffix_length))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
