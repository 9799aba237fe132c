"""Feature distribution shift between a model's training pairs and its scoring pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import sum_or_zero
from basketlab.modeling.training_sets import imputed_feature_columns
from basketlab.plans.concurrent import map_concurrently
from basketlab.plans.joins import union_all
from basketlab.plans.ordered import with_running_totals
from basketlab.plans.staging import materialize
from basketlab.schemas import LABEL, PAIR_KEYS


def compute_feature_shift(
    training: DataFrame, users: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare each feature's distribution in ``training`` with the users-by-catalog cross join.

    ``users``, ``history`` and ``catalog`` hold the features of users, purchased pairs and all
    products, and should be materialized. Missing values count as 0. ``outside_share`` is the
    fraction of scoring pairs outside the training range, and ``distance`` is the exact
    Kolmogorov-Smirnov statistic. Metrics that depend on an empty dataset are null.

    The cross join is never built. Instead, user values are weighted by the product count, product
    values by the user count, and all pairs without history collapse into a single weighted zero.
    """
    features = training.drop(*PAIR_KEYS, LABEL).columns
    purchased = history.join(users, "user_id", "left_semi").join(
        catalog, "product_id", "left_semi"
    )
    training_rows, user_count, product_count, purchased_count = map_concurrently(
        training.sparkSession,
        lambda df: df.count(),
        [training, users, catalog, purchased],
    )
    scoring_rows = user_count * product_count

    def unpivot(
        df: DataFrame, names: Sequence[str], training_weight: int, scoring_weight: int
    ) -> DataFrame:
        structs = [
            F.struct(F.lit(name), *imputed_feature_columns(df, [name]))
            for name in names
        ]
        entries = F.array(
            *[
                struct.cast("struct<feature: string, value: double>")
                for struct in structs
            ]
        )
        weights = [
            F.lit(weight).cast("long") for weight in (training_weight, scoring_weight)
        ]
        return df.select(F.inline(entries), *weights).toDF(
            "feature", "value", "seen", "scored"
        )

    def get_feature_names(df: DataFrame) -> list[str]:
        return [name for name in features if name in df.columns]

    placeholder_df = training.sparkSession.range(1).select()
    weighted_dfs = [
        unpivot(training, features, 1, 0),
        unpivot(users, get_feature_names(users), 0, product_count),
        unpivot(catalog, get_feature_names(catalog), 0, user_count),
        unpivot(purchased, get_feature_names(history), 0, 1),
        unpivot(
            placeholder_df,
            get_feature_names(history),
            0,
            scoring_rows - purchased_count,
        ),
        unpivot(placeholder_df, features, 0, 0),
    ]
    sums = [
        F.sum(name).alias(name + suffix)
        for name in ("seen", "scored")
        for suffix in ("", "_so_far")
    ]
    value_counts = materialize(
        union_all(weighted_dfs).groupBy("feature", "value").agg(*sums)
    )
    cumulative_counts = with_running_totals(
        value_counts, ["feature"], ["value"], ["seen_so_far", "scored_so_far"]
    )

    def divide_by_training_rows(total: Column | str) -> Column:
        return F.try_divide(total, F.lit(training_rows))

    def divide_by_scoring_rows(total: Column | str) -> Column:
        return F.try_divide(total, F.lit(scoring_rows))

    cumulative_training = F.col("seen_so_far")
    is_out_of_range = (cumulative_training == 0) | (
        cumulative_training - F.col("seen") == training_rows
    )
    outside_share = divide_by_scoring_rows(
        sum_or_zero(F.when(is_out_of_range, F.col("scored")))
    )
    return cumulative_counts.groupBy("feature").agg(
        F.sum("seen").alias("training_rows"),
        F.sum("scored").alias("scoring_rows"),
        divide_by_training_rows(F.sum(F.col("value") * F.col("seen"))).alias(
            "training_mean"
        ),
        divide_by_scoring_rows(F.sum(F.col("value") * F.col("scored"))).alias(
            "scoring_mean"
        ),
        F.when(F.lit(training_rows > 0), outside_share).alias("outside_share"),
        F.max(
            F.abs(
                divide_by_training_rows("seen_so_far")
                - divide_by_scoring_rows("scored_so_far")
            )
        ).alias("distance"),
    )
