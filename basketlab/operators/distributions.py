"""Histograms and kernel density estimates as DataFrames, ready for any charting tool."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.functions.numeric import zero_if_null
from basketlab.plans.staging import materialize

NEGLIGIBLE_DENSITY = 1e-12


@dataclass(frozen=True)
class Distribution:
    """The frequency distribution of a numeric column. The source data is scanned only once."""

    frequencies: DataFrame
    size: int
    lowest: float
    highest: float
    mean: float

    @classmethod
    def of(
        cls, df: DataFrame, column: Column, weight: Column | int = 1
    ) -> Distribution:
        """Build the distribution of the non-null values of ``column``, weighted by ``weight``."""
        values = (
            df.select(column.cast("double"), F.lit(weight)).toDF("value", "n").dropna()
        )
        frequencies = materialize(
            values.groupBy("value").agg(F.sum("n").alias("count"))
        )
        size, min_value, max_value, total = frequencies.agg(
            F.sum("count"),
            F.min("value"),
            F.max("value"),
            F.sum(F.col("value") * F.col("count")),
        ).first()
        if size is None:
            return cls(frequencies, 0, 0.0, 0.0, 0.0)
        return cls(frequencies, size, min_value, max_value, total / size)

    def histogram(self, bins: int) -> DataFrame:
        """Return equal-width bins from the minimum to the maximum value, including empty bins.

        The last bin includes its upper edge. If all values are equal, the range is widened by 0.5
        on each side.
        """
        margin = 0.5 if self.lowest == self.highest else 0.0
        start = self.lowest - margin
        span = (self.highest + margin) - (self.lowest - margin)
        bin_index = F.least(
            F.floor((F.col("value") - start) * bins / span), F.lit(bins - 1)
        )
        bin_counts = self.frequencies.groupBy(bin_index.alias("id")).agg(
            F.sum("count").alias("n")
        )
        all_bins = self.frequencies.sparkSession.range(
            bins if self.size else 0, numPartitions=1
        )
        return all_bins.join(bin_counts, "id", "left").select(
            F.col("id").cast("int").alias("bin"),
            (start + F.col("id") * span / bins).alias("bin_start"),
            (start + (F.col("id") + 1) * span / bins).alias("bin_end"),
            zero_if_null("n").alias("count"),
            F.lit(self.mean).alias("mean"),
        )

    def density(self, bins: int, num_points: int) -> DataFrame:
        """Return a Gaussian kernel density estimate, scaled to overlay the histogram.

        The bandwidth follows Scott's rule. The result is empty unless there are at least two
        distinct values.
        """
        span = self.highest - self.lowest
        value = F.col("value")
        bandwidth = self._deviation() * self.size ** (-1 / 5) if span else 1.0
        x = self.lowest + F.col("point") * span / (num_points - 1)
        kernel = F.exp(-0.5 * F.pow((x - value) / bandwidth, 2)) / math.sqrt(
            2 * math.pi
        )
        height = span / bins / bandwidth * F.sum(F.col("count") * kernel)
        return (
            self.frequencies.filter(F.lit(span > 0))
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
            .groupBy("point")
            .agg(
                F.when(height < NEGLIGIBLE_DENSITY, 0.0)
                .otherwise(height)
                .alias("height")
            )
            .select("point", x.alias("x"), "height")
        )

    def _deviation(self) -> float:
        sum_of_squares = F.sum(F.col("count") * F.pow(F.col("value") - self.mean, 2))
        return math.sqrt(
            self.frequencies.agg(sum_of_squares).first()[0] / (self.size - 1)
        )
