"""Which features of submitted flows lie outside nearly all benign training traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numeric import is_finite
from flowlens.functions.stats import running_totals

RARE_PERCENT = 1


def _cells(df: DataFrame, keep: list[str], features: list[str]) -> DataFrame:
    """A row for each finite cell; minus zero counts as zero."""
    wide = df.select(*keep, *[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in features])
    return wide.unpivot(keep, features, "feature", "value").where(is_finite(F.col("value")))


def unusual_features(samples: DataFrame, benign: DataFrame, key: str, features: list[str]) -> DataFrame:
    """Features of ``samples`` for which under ``RARE_PERCENT`` % of the benign values are as low, or as high.

    A row for each sample and such feature: the value, the side on which it lies, the share
    of benign values at or beyond it, and the exact benign median. Null, NaN and infinite
    cells are left out; a feature without benign values never stands out. Both tables' values
    are counted and put in order together, over ranges of values, so no task holds a whole
    feature, and only the samples that stand out are joined to their shares.
    """
    cells = _cells(samples, [key], features)
    count = lambda df, n: df.select("feature", "value", F.lit(n).cast("long").alias("upto"))
    values = count(_cells(benign, [], features), 1).unionByName(count(cells, 0)).groupBy("feature", "value").agg(F.sum("upto").alias("upto"))
    ranked = running_totals(values.withColumn("equal", F.col("upto")), "feature", "value", ["upto"]).checkpoint()
    totals = ranked.groupBy("feature").agg(F.max("upto").alias("n")).where("n > 0")
    known = ranked.join(F.broadcast(totals), "feature")
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("value")))
    medians = known.groupBy("feature").agg(((at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2).alias("benign_median"))
    above = F.col("n") - F.col("upto") + F.col("equal")
    fewer = F.least(F.col("upto"), above)
    rare = known.where(fewer * 100 < F.col("n") * RARE_PERCENT).select(
        "feature", "value", F.when(F.col("upto") < above, "low").otherwise("high").alias("side"), (fewer / F.col("n")).alias("share"))
    return cells.join(rare, ["feature", "value"]).join(F.broadcast(medians), "feature").select(
        key, "feature", "value", "side", "share", "benign_median")
