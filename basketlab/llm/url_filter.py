"""Allow or block URLs by host and path, using Bloom filter cascades for rule lookups."""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.llm.bloom_cascade import BloomCascade, LevelTooLargeError
from basketlab.llm.corpus import unique_column_name
from basketlab.plans.staging import materialize

# A cascade level with this many keys takes 5 MB.
MAX_KEYS_PER_LEVEL = 4_000_000

# Matches the userinfo before a domain, and the trailing dot and port after it.
USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# A key is a type prefix + host + path. Among equal-length rules, the prefix that sorts last wins.
_ALLOW, _BLOCK, _DOMAIN = "a", "b", "d"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    max_keys_per_level: int = MAX_KEYS_PER_LEVEL,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. A row of ``rules`` (``host``, ``path``, ``verdict``
    ``allow`` or ``block``) matches URLs on its host or any subdomain that start with its path. The
    longest matching ``rule`` (host plus path) determines the verdict, and ``block`` wins ties. If
    no rule matches, a page is blocked when it is on a ``host`` in ``blocked_domains`` or one of its
    subdomains. The blocklist ignores userinfo, port and a trailing dot in the host; rules do not.

    The URLs are never joined or shuffled, but are read twice: once to build a cascade over all
    candidate lookup keys, and once to probe it. ``pages`` must therefore be deterministic. Lists
    too large for one cascade are hash-partitioned and probed one partition at a time.

    A null URL, or one without ``://``, gets an empty host and path and is allowed. The number of
    lookup keys does not grow with URL length. List entries with no host or an unknown verdict are
    ignored, a null path matches all paths, and duplicate entries count once. Duplicate pages are
    preserved, empty lists allow everything, and empty input produces an empty result.
    """
    entries = materialize(_build_rule_entries(rules, blocked_domains))
    rule_keys = entries.select(F.concat("mark", "host", "path").alias("key"))
    key_shapes = entries.select(
        "mark", F.size(F.split("host", r"\.")), F.length("path")
    ).distinct()
    lookup_keys = _candidate_lookup_keys(sorted(key_shapes.collect()))

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    matches_col = unique_column_name(pages, "listed_keys")
    parsed = pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            matches_col: F.array().cast("array<string>"),
        }
    )
    cascades = _build_bloom_cascades(
        rule_keys,
        parsed.select(F.explode(lookup_keys).alias("key")),
        max_keys_per_level,
    )

    def probe_partition(df: DataFrame, partition: int) -> DataFrame:
        matched_keys = F.filter(
            lookup_keys,
            lambda key: _in_hash_partition(key, partition, len(cascades))
            & cascades[partition].contains(key),
        )
        # Materialize between partitions so that a task's plan holds only one cascade at a time.
        return (materialize(df) if partition else df).withColumn(
            matches_col, F.concat(matches_col, matched_keys)
        )

    matching_rules = F.filter(matches_col, lambda key: ~key.startswith(_DOMAIN))
    longest_match = F.array_max(
        F.transform(
            matching_rules, lambda key: F.struct(F.length(key), key.alias("key"))
        )
    )
    is_blocked = F.coalesce(
        longest_match["key"].startswith(_BLOCK), F.size(matches_col) > 0
    )
    verdict_cols = {
        "rule": F.substr(longest_match["key"], F.lit(2)),
        "verdict": F.when(is_blocked, "block").otherwise("allow"),
    }
    return (
        reduce(probe_partition, range(len(cascades)), parsed)
        .withColumns(verdict_cols)
        .drop(matches_col)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_rule_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    type_prefix = F.when(F.col("verdict") == "allow", _ALLOW).when(
        F.col("verdict") == "block", _BLOCK
    )
    return (
        rules.select(type_prefix, "host", F.coalesce("path", F.lit("")))
        .union(blocked_domains.select(F.lit(_DOMAIN), "host", F.lit("")))
        .toDF("mark", "host", "path")
        .filter(F.col("mark").isNotNull() & (F.col("host") != ""))
        .withColumn("host", _lower_ascii(F.col("host")))
    )


def _candidate_lookup_keys(key_shapes: list[tuple[str, int, int]]) -> Column:
    """Build a page's lookup keys, one per (type prefix, host label count, path length) shape."""

    def build_key(type_prefix: str, num_labels: int, path_length: int) -> Column:
        host = (
            F.regexp_replace("host", USERINFO_AND_PORT_PATTERN, "")
            if type_prefix == _DOMAIN
            else F.col("host")
        )
        path = F.left("path", F.lit(path_length))
        return F.concat(
            F.lit(type_prefix), F.substring_index(host, ".", -num_labels), path
        )

    return F.array(*[build_key(*shape) for shape in key_shapes]).cast("array<string>")


def _in_hash_partition(key: Column, partition: int, num_partitions: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_partitions)) == partition


def _build_bloom_cascades(
    rule_keys: DataFrame, candidate_keys: DataFrame, max_keys: int
) -> list[BloomCascade]:
    num_partitions = 1
    while True:
        predicates = [
            _in_hash_partition(F.col("key"), partition, num_partitions)
            for partition in range(num_partitions)
        ]
        try:
            return [
                BloomCascade.build(
                    rule_keys.filter(predicate),
                    candidate_keys.filter(predicate),
                    max_keys,
                )
                for predicate in predicates
            ]
        except LevelTooLargeError as error:
            num_partitions *= math.ceil(1.1 * error.keys / max_keys)
