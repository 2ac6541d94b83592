"""How far the features of live flows have moved from those a detector was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numeric import is_finite
from flowlens.functions.stats import running_totals

DECIMALS = 6


def _value_counts(df: DataFrame, features: list[str], side: str) -> DataFrame:
    """A row for each finite cell, counted for one side."""
    cells = df.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot([], features, "feature", "value")
    counted = cells.where(is_finite(F.col("value"))).withColumn("value", F.round("value", DECIMALS))
    return counted.select("feature", "value", *[F.lit(int(side == s)).cast("long").alias(s) for s in ("live", "training")])


def feature_drift(live: DataFrame, training: DataFrame, features: list[str]) -> DataFrame:
    """Exact medians of both sides and the two-sample Kolmogorov-Smirnov distance, a row for each feature.

    Null, NaN and infinite cells are left out. The distance is the greatest difference
    between the shares of values up to any number: 0 for equal distributions, 1 when one
    side ends before the other starts. Medians and distance are null without values.
    Equal values are counted before anything is put in order, and running totals over
    ranges of values give shares and medians alike, so no task holds a whole feature.
    """
    both = _value_counts(live, features, "live").unionByName(_value_counts(training, features, "training"))
    counts = both.groupBy("feature", "value").agg(F.sum("live").alias("live"), F.sum("training").alias("training"))
    upto = running_totals(counts, "feature", "value", ["live", "training"])
    totals = upto.groupBy(F.col("feature").alias("_feature")).agg(F.max("live").alias("n_live"), F.max("training").alias("n_training"))
    joined = upto.join(F.broadcast(totals), F.col("feature") == F.col("_feature"))

    def median(side: str):
        total = F.col(f"n_{side}")
        at = lambda rank: F.min(F.when((total > 0) & (F.col(side) >= rank), F.col("value")))
        return ((at(F.floor((total + 1) / 2)) + at(F.floor(total / 2) + 1)) / 2).alias(f"{side}_median")

    apart = F.abs(F.try_divide(F.col("live"), F.col("n_live")) - F.try_divide(F.col("training"), F.col("n_training")))
    found = joined.groupBy("feature").agg(F.max("n_live").alias("live_values"), F.max("n_training").alias("training_values"),
                                          median("live"), median("training"), F.max(apart).alias("distance"))
    every = live.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    none = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return every.join(found, "feature", "left").select("feature", none("live_values"), none("training_values"), "live_median", "training_median", "distance")
