"""Feature screening and selection over wide training tables.

Each screen reads every column in one pass: distinct counts through one long
grouped aggregate, duplicate columns through per-column hash fingerprints
confirmed by null-safe equality, correlations through one MLlib aggregate over
an assembled vector.  Only per-column statistics and the k x k correlation
matrix reach the Spark driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.stats import exact_medians

ID_COL, LABEL_COL = "row_id", "label"


def feature_names(table: DataFrame, exclude=(ID_COL, LABEL_COL)) -> list[str]:
    return [c for c in table.columns if c not in exclude]


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def constant_columns(table: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Per feature, in table order: distinct non-null, non-NaN values and whether constant."""
    features = features or feature_names(table)
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v"))
                      for i, c in enumerate(features)])
    long = table.select(F.explode(cells).alias("e")).select("e.i", "e.v") \
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    counts = {r["i"]: r["n"] for r in long.select("i", "v").distinct().groupBy("i")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(c, int(counts.get(i, 0)), counts.get(i, 0) <= 1) for i, c in enumerate(features)]
    return table.sparkSession.createDataFrame(rows, "column_name string, distinct_values bigint, constant boolean")


def constant_features(table: DataFrame, features: list[str]) -> set[str]:
    """The features that :func:`constant_columns` marks constant, from their extremes and so without counting values."""
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in features]
    extremes = table.agg(*[F.min(v) for v in values], *[F.max(v) for v in values]).first()
    return {c for c, low, high in zip(features, extremes, extremes[len(features):]) if low == high}


def duplicate_columns(table: DataFrame, features: list[str] | None = None, id_col: str = ID_COL) -> DataFrame:
    """Features equal on every row to an earlier feature, with the earliest such feature."""
    features = features or feature_names(table)

    def norm(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(x == 0.0, F.lit(0.0)).otherwise(x)

    prints = table.agg(*[F.bit_xor(F.xxhash64(F.col(id_col), norm(c), F.col(c).isNull())).alias(f"h{i}")
                         for i, c in enumerate(features)]).first()
    by_print: dict[int, list[int]] = {}
    for i in range(len(features)):
        by_print.setdefault(prints[f"h{i}"], []).append(i)
    pairs = [(a, b) for group in by_print.values() if len(group) > 1 for a in group for b in group if a < b]
    confirmed: dict[int, int] = {}
    if pairs:
        checks = table.agg(*[F.bool_and(norm(features[a]).eqNullSafe(norm(features[b]))).alias(f"p{k}")
                             for k, (a, b) in enumerate(pairs)]).first()
        for k, (a, b) in enumerate(pairs):
            if checks[f"p{k}"] and b not in confirmed:
                confirmed[b] = a
            elif checks[f"p{k}"]:
                confirmed[b] = min(confirmed[b], a)
    rows = [(features[b], features[a]) for b, a in sorted(confirmed.items())]
    return table.sparkSession.createDataFrame(rows, "column_name string, duplicate_of string")


def median_filled(table: DataFrame, features: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Replace null, NaN and infinite cells with the column's exact median over finite values (0 if none)."""
    finite = table.select(*[F.when(_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                            for c in features])
    medians = {c: (0.0 if m is None else m) for c, m in exact_medians(finite, features).items()}
    filled = table.select(*[F.when(_finite(F.col(c).cast("double")), F.col(c).cast("double"))
                            .otherwise(F.lit(medians[c])).alias(c) if c in medians else F.col(c)
                            for c in table.columns])
    return filled, medians


def correlated_pairs(table: DataFrame, threshold: float = 0.95, features: list[str] | None = None) -> DataFrame:
    """Pairs of non-constant features with |Pearson r| >= threshold after median filling.

    The correlation matrix comes from one MLlib aggregate over an assembled
    vector; only the k x k matrix reaches the Spark driver.
    """
    features = features or feature_names(table)
    const = constant_features(table, features)
    feats = [c for c in features if c not in const]
    return correlated_filled(median_filled(table, feats)[0], feats, threshold)


def correlated_filled(filled: DataFrame, feats: list[str], threshold: float) -> DataFrame:
    """:func:`correlated_pairs` of features without missing cells."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = filled.sparkSession
    schema = "feature_a string, feature_b string, r double"
    if len(feats) < 2:
        return spark.createDataFrame([], schema)
    spread = filled.agg(*[F.stddev_pop(c).alias(c) for c in feats]).first()
    varying = [c for c in feats if spread[c]]
    if len(varying) < 2:
        return spark.createDataFrame([], schema)
    vectors = VectorAssembler(inputCols=varying, outputCol="_v").transform(filled.select(*varying)).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").first()[0].toArray()
    out = []
    for a in range(len(varying)):
        for b in range(a + 1, len(varying)):
            r = float(matrix[a][b])
            if math.isfinite(r) and abs(r) >= threshold:
                out.append((varying[a], varying[b], max(-1.0, min(1.0, r))))
    return spark.createDataFrame(out, schema)


@dataclass
class Preprocessor:
    """Columns kept and medians learned on training rows; applied to any rows."""

    columns: list[str]
    kept: dict[str, bool]
    reason: dict[str, str | None]
    medians: dict[str, float | None] = field(default_factory=dict)

    @property
    def kept_columns(self) -> list[str]:
        return [c for c in self.columns if self.kept[c]]

    def transform(self, df: DataFrame, keep=(ID_COL, LABEL_COL)) -> DataFrame:
        """Kept features with missing cells (null, NaN, infinite) or absent columns as medians."""
        cols = [F.col(c) for c in keep if c in df.columns]
        for c in self.kept_columns:
            m = F.lit(float(self.medians[c]))
            if c in df.columns:
                x = F.col(c).cast("double")
                cols.append(F.when(_finite(x), x).otherwise(m).alias(c))
            else:
                cols.append(m.alias(c))
        return df.select(*cols)

    def report(self, spark) -> DataFrame:
        rows = [(c, self.kept[c], self.reason[c], self.medians.get(c) if self.kept[c] else None) for c in self.columns]
        return spark.createDataFrame(rows, "column_name string, kept boolean, reason string, median double")

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "kept": self.kept, "reason": self.reason, "medians": self.medians})

    @classmethod
    def from_json(cls, text: str) -> Preprocessor:
        d = json.loads(text)
        return cls(d["columns"], d["kept"], d["reason"], d["medians"])


class NoFeatureKept(ValueError):
    """Every candidate feature was empty or constant on the training rows."""


def fit_preprocessor(train: DataFrame, features: list[str] | None = None) -> Preprocessor:
    """Learn empty and constant columns and exact medians from training rows only."""
    features = features or feature_names(train)
    valid = {c: F.when(_finite(F.col(c).cast("double")), F.col(c).cast("double")) for c in features}
    stats = train.agg(*[F.count(v).alias(f"n{i}") for i, v in enumerate(valid.values())],
                      *[F.min(v).alias(f"lo{i}") for i, v in enumerate(valid.values())],
                      *[F.max(v).alias(f"hi{i}") for i, v in enumerate(valid.values())]).first()
    kept, reason = {}, {}
    for i, c in enumerate(features):
        n = stats[f"n{i}"]
        if n == 0:
            kept[c], reason[c] = False, "empty"
        elif n >= 2 and stats[f"lo{i}"] == stats[f"hi{i}"]:
            kept[c], reason[c] = False, "constant"
        else:
            kept[c], reason[c] = True, None
    keep = [c for c in features if kept[c]]
    if not keep:
        raise NoFeatureKept("no feature survives preprocessing")
    medians = exact_medians(train.select(*[valid[c].alias(c) for c in keep]), keep)
    return Preprocessor(features, kept, reason, {c: medians[c] for c in keep})


def anova_select(table: DataFrame, k: int = 15, features: list[str] | None = None,
                 label_col: str = LABEL_COL) -> DataFrame:
    """One-way ANOVA F statistic between the two classes per feature; the top ``k`` are selected."""
    features = features or feature_names(table)
    aggs = []
    for i, c in enumerate(features):
        x = F.when(_finite(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    groups = table.groupBy(label_col).agg(*aggs).collect()
    scores = []
    for i, c in enumerate(features):
        parts = [(g[f"n{i}"], g[f"m{i}"], g[f"v{i}"]) for g in groups if g[f"n{i}"]]
        f_value = None
        if len(parts) == 2:
            m = sum(n for n, _, _ in parts)
            grand = sum(n * mu for n, mu, _ in parts) / m
            ssb = sum(n * (mu - grand) ** 2 for n, mu, _ in parts)
            ssw = sum(n * v for n, _, v in parts)
            if ssw > 0 and m > 2:
                f_value = (ssb / 1.0) / (ssw / (m - 2))
        scores.append((c, f_value))
    ranked = sorted([(i, c, f) for i, (c, f) in enumerate(scores) if f is not None], key=lambda t: (-t[2], t[0]))
    rank = {c: r + 1 for r, (_, c, _) in enumerate(ranked)}
    rows = [(c, f, rank.get(c), rank.get(c) is not None and rank[c] <= k) for c, f in scores]
    return table.sparkSession.createDataFrame(rows, "feature string, f_value double, rank int, selected boolean")


def minmax_scale(table: DataFrame, features: list[str] | None = None, keep=(ID_COL, LABEL_COL)) -> DataFrame:
    """Each finite cell as (x - min) / (max - min) with min and max over finite cells; 0 when equal."""
    features = features or feature_names(table)
    valid = {c: F.when(_finite(F.col(c).cast("double")), F.col(c).cast("double")) for c in features}
    row = table.agg(*[F.min(v).alias(f"lo{i}") for i, v in enumerate(valid.values())],
                    *[F.max(v).alias(f"hi{i}") for i, v in enumerate(valid.values())]).first()
    cols = [F.col(c) for c in table.columns if c in keep]
    out = {}
    for i, c in enumerate(features):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            out[c] = F.lit(None).cast("double")
        elif hi == lo:
            out[c] = F.when(valid[c].isNotNull(), F.lit(0.0))
        else:
            out[c] = (valid[c] - F.lit(lo)) / F.lit(hi - lo)
    return table.select(*[F.col(c) if c in keep else out[c].alias(c) for c in table.columns if c in keep or c in out]) \
        if cols or out else table


def top_features(ranking: DataFrame, k: int = 20) -> list[str]:
    """Feature names of ranks 1..k in rank order."""
    return [r["feature"] for r in ranking.where(F.col("rank") <= k).orderBy("rank").collect()]


def finite_float(x) -> float | None:
    return float(x) if x is not None and math.isfinite(x) else None
