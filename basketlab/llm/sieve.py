"""A Bloom filter on document ids, applied before a join to avoid shuffling unmatched texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.plans.sieve import MAX_BLOOM_FILTER_KEYS, build_bloom_filter

MAX_SIEVE_IDS = MAX_BLOOM_FILTER_KEYS


def build_id_prefilter(doc_ids: DataFrame, num_ids: int) -> Column:
    """Build a ``doc_id`` predicate matching the ``num_ids`` given ids, with few false positives."""
    return build_bloom_filter(doc_ids, [F.col("doc_id").try_cast("long")], num_ids)
