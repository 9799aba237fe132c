"""Default settings shared by the built-in corpus queries and the pipeline."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.corpus import read_table
from basketlab.llm.mixing import MixConfig, SourceMix, round_robin_weights

logger = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.basketlab.pseudonyms.secret"
_PUBLIC_FALLBACK_KEY = "public key for trial runs"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Tracking, adult, gambling, pharmacy and spam sites, blocked under each of the parent domains.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
PARENT_DOMAINS = ("example.com", "example.net", "example.org")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in :data:`PSEUDONYM_KEY_CONF`, falling back to a public key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        logger.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of documents labeled as high quality."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark passages as text completion items with a null ``answer``."""
    return read_table(spark, data_dir, "benchmark").select(
        "item_id",
        F.col("text").alias("question"),
        F.lit(None).cast("string").alias("answer"),
    )


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build the default mix: 150% of the words, round-robin weights 3, 1, 2, up to two epochs."""
    return SourceMix(documents, round_robin_weights(SOURCE_WEIGHTS), MIX_CONFIG)


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return :data:`URL_RULES` as a DataFrame."""
    return _build_literal_df(spark, URL_RULES).toDF("verdict", "host", "path")


def build_blocked_domains(spark: SparkSession) -> DataFrame:
    """Return the blocklisted hosts as a DataFrame."""
    hosts = [
        (f"{site}.{parent}",) for site in BLOCKED_SITES for parent in PARENT_DOMAINS
    ]
    return _build_literal_df(spark, hosts).toDF("host")


def _build_literal_df(
    spark: SparkSession, rows: Iterable[tuple[str, ...]]
) -> DataFrame:
    """Build a DataFrame from literals, since ``createDataFrame`` would start Python workers."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))
