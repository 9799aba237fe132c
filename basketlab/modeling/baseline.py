"""A rule-based reorder predictor that needs no training, used as a baseline and a fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import ratio_or_zero, zero_if_null
from basketlab.operators.features import LAST_ORDER_NUMBER_COL


class RecencyBaseline:
    """Predicts a reorder if the product was last bought in the later half of the user's orders."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a binary ``prediction`` and, as ``probability``, the last purchase's recency."""
        last_order_number = zero_if_null(LAST_ORDER_NUMBER_COL).cast("long")
        next_order_number = F.col("user_total_orders").cast("long") + 1
        return df.withColumns(
            {
                "probability": ratio_or_zero(last_order_number, next_order_number),
                "prediction": F.when(
                    2 * last_order_number > next_order_number, 1
                ).otherwise(0),
            }
        )

    def split_points(self, feature: str) -> list[float]:
        """Return no split thresholds, since the rule does not use any product features."""
        return []
