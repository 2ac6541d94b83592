"""Classifiers, evaluation and model bundles with MLlib.

Fits run as MLlib jobs over cached, preprocessed training rows that are dealt out
evenly, since every fit passes over them many times; scoring is a
``PipelineModel.transform`` over whole tables.  Metrics come from one
conditional-count aggregate per scored set, never from collected predictions.
"""

from __future__ import annotations

import json
import statistics
import time
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.stats import deal_out
from flowlens.operators.selection import Preprocessor, fit_preprocessor, top_features
from flowlens.operators.split import stratified_folds

SEED = 42
MODELS = ["logistic_regression", "decision_tree", "random_forest"]
FEATURE_SETS = ["all", "top20"]
CONFIGS = [(fs, m) for fs in FEATURE_SETS for m in MODELS]
TREE_MAX_DEPTH = 30
FOREST_MAX_DEPTH = 16
MAX_BINS = 128
PARALLEL_FITS = 3
METRIC_SCHEMA = ("feature_set string, model string, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, "
                 "precision double, recall double, f1 double, fpr double, fnr double, fit_seconds double, "
                 "predict_seconds double, ms_per_flow double")


def estimator(model: str, features: list[str], n_train: int, seed: int = SEED, label_col: str = "label") -> Pipeline:
    """An MLlib pipeline: assemble, then the named classifier (logistic regression standardises first)."""
    stages = [VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")]
    if model == "logistic_regression":
        stages.append(StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True, withStd=True))
        stages.append(LogisticRegression(featuresCol="_scaled", labelCol=label_col, maxIter=1000,
                                         regParam=1.0 / max(1, n_train), elasticNetParam=0.0,
                                         standardization=False, probabilityCol="probability"))
    elif model == "decision_tree":
        stages.append(DecisionTreeClassifier(featuresCol="_features", labelCol=label_col, impurity="gini",
                                             maxDepth=TREE_MAX_DEPTH, maxBins=MAX_BINS, minInstancesPerNode=1,
                                             seed=seed))
    elif model == "random_forest":
        stages.append(RandomForestClassifier(featuresCol="_features", labelCol=label_col, impurity="gini",
                                             numTrees=100, featureSubsetStrategy="sqrt", maxDepth=FOREST_MAX_DEPTH,
                                             maxBins=MAX_BINS, cacheNodeIds=True, seed=seed))
    else:
        raise ValueError(f"unknown model {model}")
    return Pipeline(stages=stages)


def fit(model: str, train: DataFrame, features: list[str], seed: int = SEED) -> tuple[PipelineModel, float]:
    n = train.count()
    start = time.perf_counter()
    fitted = estimator(model, features, n, seed).fit(train)
    return fitted, time.perf_counter() - start


def score(fitted: PipelineModel, df: DataFrame) -> DataFrame:
    """Add probability_attack (class 1) and an integer prediction (1 above 0.5)."""
    out = fitted.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    return (out.withColumn("probability_attack", p)
               .withColumn("prediction", (F.col("probability_attack") > 0.5).cast("int"))
               .drop("_features", "_scaled", "rawPrediction"))


def _safe(num: float, den: float) -> float:
    return num / den if den else 0.0


def confusion_metrics(scored: DataFrame, label_col: str = "label") -> dict:
    row = scored.agg(F.count_if((F.col(label_col) == 0) & (F.col("prediction") == 0)).alias("tn"),
                     F.count_if((F.col(label_col) == 0) & (F.col("prediction") == 1)).alias("fp"),
                     F.count_if((F.col(label_col) == 1) & (F.col("prediction") == 0)).alias("fn"),
                     F.count_if((F.col(label_col) == 1) & (F.col("prediction") == 1)).alias("tp")).first()
    return metrics_from_counts(row["tn"], row["fp"], row["fn"], row["tp"])


def metrics_from_counts(tn: int, fp: int, fn: int, tp: int) -> dict:
    total = tn + fp + fn + tp
    precision, recall = _safe(tp, tp + fp), _safe(tp, tp + fn)
    return {"tn": tn, "fp": fp, "fn": fn, "tp": tp, "accuracy": _safe(tp + tn, total), "precision": precision,
            "recall": recall, "f1": _safe(2 * precision * recall, precision + recall),
            "fpr": _safe(fp, fp + tn), "fnr": _safe(fn, fn + tp)}


def metric_row(feature_set: str, model: str, m: dict, fit_s: float, predict_s: float) -> tuple:
    total = m["tn"] + m["fp"] + m["fn"] + m["tp"]
    return (feature_set, model, m["tn"], m["fp"], m["fn"], m["tp"], m["accuracy"], m["precision"], m["recall"],
            m["f1"], m["fpr"], m["fnr"], fit_s, predict_s, _safe(1000.0 * predict_s, total))


def rank_features(train: DataFrame, features: list[str], seed: int = SEED, forest: PipelineModel | None = None) -> DataFrame:
    """Impurity importance from a 100-tree forest, ranked, with cumulative importance.

    ``forest`` is the random forest of these rows, features and seed where it is fitted already.
    """
    fitted = forest or fit("random_forest", train, features, seed)[0]
    importances = fitted.stages[-1].featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-importances[i], i))
    rows, running = [], 0.0
    for rank, i in enumerate(order, start=1):
        running += float(importances[i])
        rows.append((features[i], float(importances[i]), rank, running))
    return train.sparkSession.createDataFrame(rows, "feature string, importance double, rank int, cumulative double")


def select_features(ranking: DataFrame, k: int = 20, threshold: float = 0.01) -> DataFrame:
    return ranking.select("feature", "rank", "importance", (F.col("rank") <= k).alias("in_top20"),
                          (F.col("importance") >= threshold).alias("above_threshold"))


@dataclass
class Comparison:
    """Test metrics of the six configurations, their scored test rows and fitted models."""

    metrics: DataFrame
    scored: dict
    models: dict


def compare_models(train: DataFrame, test: DataFrame, feature_sets: dict[str, list[str]],
                   seed: int = SEED, fits: dict[tuple, tuple[PipelineModel, float]] | None = None) -> Comparison:
    """Fit every (feature set, model) pair on train rows and evaluate once on test rows.

    ``fits`` holds the models, with their fit times, that are fitted on these rows already.
    """
    spark = train.sparkSession
    train = train.cache()
    test = test.cache()
    rows, scored, models = [], {}, {}
    for fs in FEATURE_SETS:
        for model in MODELS:
            fitted, fit_s = (fits or {}).get((fs, model)) or fit(model, train, feature_sets[fs], seed)
            start = time.perf_counter()
            s = score(fitted, test)
            m = confusion_metrics(s)
            predict_s = time.perf_counter() - start
            rows.append(metric_row(fs, model, m, fit_s, predict_s))
            scored[(fs, model)] = s
            models[(fs, model)] = fitted
    return Comparison(spark.createDataFrame(rows, METRIC_SCHEMA), scored, models)


def select_best_model(metrics: DataFrame) -> DataFrame:
    """Best configuration overall (f1, recall, then fastest), by f1 alone and by recall alone."""
    rows = metrics.collect()
    order = {c: i for i, c in enumerate(CONFIGS)}
    rows.sort(key=lambda r: order[(r["feature_set"], r["model"])])

    def pick(key):
        return min(rows, key=lambda r: (key(r), order[(r["feature_set"], r["model"])]))

    chosen = [("overall", pick(lambda r: (-r["f1"], -r["recall"], r["predict_seconds"]))),
              ("f1", pick(lambda r: (-r["f1"],))), ("recall", pick(lambda r: (-r["recall"],)))]
    out = [(c, r["feature_set"], r["model"], r["f1"], r["recall"]) for c, r in chosen]
    return metrics.sparkSession.createDataFrame(out, "criterion string, feature_set string, model string, "
                                                     "f1 double, recall double")


def cross_validate(train_raw: DataFrame, features: list[str], k: int = 5, seed: int = SEED) -> DataFrame:
    """Five-fold CV of the six configurations, refitting preprocessing and ranking inside each fold."""
    spark = train_raw.sparkSession
    folds = deal_out(stratified_folds(train_raw, k, seed)).checkpoint(eager=True)
    scores: dict[tuple, list[float]] = {c: [] for c in CONFIGS}
    for f in range(k):
        fit_rows = folds.where(F.col("fold") != f).drop("fold")
        held = folds.where(F.col("fold") == f).drop("fold")
        pre = fit_preprocessor(fit_rows, features)
        fit_p = pre.transform(fit_rows).cache()
        held_p = pre.transform(held).cache()
        kept = pre.kept_columns
        forest, _ = fit("random_forest", fit_p, kept, seed)
        top = top_features(rank_features(fit_p, kept, seed, forest), 20)
        sets = {"all": kept, "top20": top}

        def held_out_f1(config: tuple[str, str]) -> float:
            fs, model = config
            fitted = forest if config == ("all", "random_forest") else fit(model, fit_p, sets[fs], seed)[0]
            return confusion_metrics(score(fitted, held_p))["f1"]

        with ThreadPool(PARALLEL_FITS) as pool:
            for config, f1 in zip(CONFIGS, pool.map(inheritable_thread_target(spark)(held_out_f1), CONFIGS, 1)):
                scores[config].append(f1)
        fit_p.unpersist()
        held_p.unpersist()
    means = {c: statistics.fmean(v) for c, v in scores.items()}
    best = max(CONFIGS, key=lambda c: (means[c], -CONFIGS.index(c)))
    rows = [(fs, m, k, means[(fs, m)], statistics.pstdev(scores[(fs, m)]), (fs, m) == best) for fs, m in CONFIGS]
    return spark.createDataFrame(rows, "feature_set string, model string, folds int, mean_f1 double, "
                                       "std_f1 double, selected boolean")


def compare_runs(reference: tuple[str, float, float], new: tuple[str, float, float],
                 spark: SparkSession) -> DataFrame:
    """F1 and recall change between two runs' best models, graded."""
    f1_change, recall_change = new[1] - reference[1], new[2] - reference[2]
    if abs(f1_change) < 0.01:
        status = "similar"
    elif f1_change < 0 and abs(f1_change) < 0.05:
        status = "moderate drop"
    elif f1_change > 0:
        status = "improved"
    else:
        status = "significant drop"
    return spark.createDataFrame([(reference[0], new[0], f1_change, recall_change, status)],
                                 "reference_model string, new_model string, f1_change double, "
                                 "recall_change double, status string")


def roc_auc(scored: DataFrame, label_col: str = "label") -> float | None:
    """Exact area under the ROC curve (ties count one half); None when a class is absent."""
    classes = {r[0] for r in scored.select(label_col).distinct().collect()}
    if classes != {0, 1}:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability_attack", labelCol=label_col,
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(scored.withColumn(label_col, F.col(label_col).cast("double"))))


@dataclass
class Bundle:
    """A fitted classifier with its feature order, preprocessing and metrics."""

    model: PipelineModel
    name: str
    feature_set: str
    feature_order: list[str]
    preprocessor: Preprocessor
    f1: float
    recall: float

    def save(self, path: str) -> None:
        """Write the model and its metadata under ``path``; an existing bundle there is an error."""
        spark = SparkSession.getActiveSession()
        self.model.write().save(f"{path}/model")
        meta = json.dumps({"model": self.name, "feature_set": self.feature_set, "feature_order": self.feature_order,
                           "preprocessor": self.preprocessor.to_json(), "f1": self.f1, "recall": self.recall})
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("errorifexists").text(f"{path}/metadata")

    @classmethod
    def load(cls, path: str, require_features: list[str] | None = None) -> Bundle:
        """Load a saved bundle; with ``require_features`` the feature order must match exactly."""
        spark = SparkSession.getActiveSession()
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        if require_features is not None and meta["feature_order"] != list(require_features):
            raise ValueError("model feature order does not match the expected features")
        return cls(PipelineModel.load(f"{path}/model"), meta["model"], meta["feature_set"], meta["feature_order"],
                   Preprocessor.from_json(meta["preprocessor"]), meta["f1"], meta["recall"])

    def metadata(self, spark: SparkSession) -> DataFrame:
        medians = {c: float(self.preprocessor.medians[c]) for c in self.feature_order
                   if self.preprocessor.medians.get(c) is not None}
        return spark.createDataFrame([(self.name, self.feature_set, self.feature_order, medians, self.f1, self.recall)],
                                     "model string, feature_set string, feature_order array<string>, "
                                     "medians map<string,double>, f1 double, recall double")

    def score(self, df: DataFrame) -> DataFrame:
        """Preprocess with the training medians, then score."""
        keep = [c for c in df.columns if c not in self.feature_order]
        return score(self.model, self.preprocessor.transform(df, keep=keep))
