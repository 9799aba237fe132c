"""Build training sets of labelled user-product pairs and split them for validation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.draws import DEFAULT_SEED
from basketlab.functions.numeric import finite_or_null, zero_if_null
from basketlab.operators.baskets import select_basket_lines
from basketlab.operators.orders import TRAIN, get_users_in_eval_sets
from basketlab.operators.purchases import join_lines_with_users
from basketlab.plans.exact_draw import among_drawn
from basketlab.plans.joins import can_broadcast, join_summary
from basketlab.plans.staging import materialize
from basketlab.schemas import LABEL, PAIR_KEYS, require_columns
from basketlab.sources.feature_store import rename_legacy_columns

TRAINING_SPLIT = "train"
VALIDATION_SPLIT = "validation"

_MAX_LIST_LENGTH = 4096


def next_purchases(train_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs in the train orders."""
    train_orders = orders.filter(F.col("eval_set") == TRAIN)
    return (
        join_lines_with_users(select_basket_lines(train_lines), train_orders)
        .select(PAIR_KEYS)
        .distinct()
    )


def label_history(
    history: DataFrame, orders: DataFrame, train_lines: DataFrame
) -> DataFrame:
    """Add the label: 1 if the product is in one of the user's train orders, 0 if it is not.

    The label is null for users without a train order, since their next purchases are unknown.
    """
    train_users = get_users_in_eval_sets(orders, TRAIN).withColumn("miss", F.lit(0))
    flagged_history = _flag_purchased_pairs(
        history, materialize(next_purchases(train_lines, orders))
    )
    return join_summary(flagged_history, train_users, "user_id", "left").select(
        *history.columns, F.coalesce("hit", "miss").alias(LABEL)
    )


def join_pair_features(
    history: DataFrame,
    user_features: DataFrame,
    product_features: DataFrame | None = None,
) -> DataFrame:
    """Left join user features and, if given, product features onto the history."""
    pairs = rename_legacy_columns(history).join(user_features, "user_id", "left")
    if product_features is not None:
        pairs = pairs.join(materialize(product_features), "product_id", "left")
    return pairs.select(*PAIR_KEYS, *pairs.drop(*PAIR_KEYS).columns)


def build_full_training_set(
    history: DataFrame, user_features: DataFrame, product_rates: DataFrame
) -> DataFrame:
    """Return labelled pairs with history, user and product features. Missing features stay null."""
    return _move_label_last(
        join_pair_features(_filter_labelled(history), user_features, product_rates)
    )


def build_holdout_training_set(
    history: DataFrame, user_features: DataFrame
) -> DataFrame:
    """Return labelled pairs with history and user features. Missing features are filled with 0."""
    return _move_label_last(
        join_pair_features(_filter_labelled(history), user_features)
    ).fillna(0)


def count_training_keys(pairs: DataFrame) -> DataFrame:
    """Return exact counts of distinct users, products and pairs, given one row per pair."""
    return pairs.agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count("*").alias("pair_count"),
    )


def train_validation_split(
    pairs: DataFrame, validation_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, assigning exactly ``validation_fraction`` of pairs (rounded up) to validation.

    Sampling is uniform over pairs, neither stratified nor grouped by user.
    """
    pairs = materialize(pairs)
    sample_size = math.ceil(Fraction(str(validation_fraction)) * pairs.count())
    is_validation = among_drawn(pairs, PAIR_KEYS, sample_size, "validation split", seed)
    return pairs.withColumn(
        "split", F.when(is_validation, VALIDATION_SPLIT).otherwise(TRAINING_SPLIT)
    )


def align_features(features: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the pair keys and the named features in order, imputing missing values with 0."""
    features = rename_legacy_columns(features)
    return features.select(*PAIR_KEYS, *imputed_feature_columns(features, names))


def imputed_feature_columns(features: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the named features as doubles, imputing 0 where absent, null or non-finite."""
    existing_columns = features.columns
    values = [
        F.col(name) if name in existing_columns else F.lit(None) for name in names
    ]
    return [
        zero_if_null(finite_or_null(value.cast("double"))).alias(name)
        for name, value in zip(names, values)
    ]


def _flag_purchased_pairs(history: DataFrame, purchased: DataFrame) -> DataFrame:
    """Add ``hit``: 1 for pairs in the materialized ``purchased`` table, null otherwise.

    If ``purchased`` is too large to broadcast, it is joined as one array per user, unless an array
    would exceed ``_MAX_LIST_LENGTH``. Joining on ``user_id`` alone keeps the history partitioned
    by user, as the upstream and downstream steps require.
    """
    by_user = purchased.groupBy("user_id")
    users_over_limit = by_user.count().filter(F.col("count") > _MAX_LIST_LENGTH)
    if can_broadcast(purchased) or not users_over_limit.isEmpty():
        return history.join(purchased.withColumn("hit", F.lit(1)), PAIR_KEYS, "left")
    product_lists = by_user.agg(F.collect_list("product_id").alias("_next_products"))
    hit = F.when(F.array_contains("_next_products", F.col("product_id")), 1)
    return history.join(product_lists, "user_id", "left").select(
        *history.columns, hit.alias("hit")
    )


def _filter_labelled(history: DataFrame) -> DataFrame:
    require_columns(history, [*PAIR_KEYS, LABEL], "the history to train on")
    return history.filter(F.col(LABEL).isNotNull())


def _move_label_last(pairs: DataFrame) -> DataFrame:
    return pairs.select(*pairs.drop(LABEL).columns, LABEL)
