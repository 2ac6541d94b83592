"""Training jobs over the prepared training table: screening, splits, fits and protocols."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.stats import deal_out, positions, seeded_key
from flowlens.functions.text import strip_ws
from flowlens.operators import clean, models, selection, split
from flowlens.operators.models import CONFIGS, SEED, Bundle, Comparison
from flowlens.session import scratch_path
from flowlens.sources.tables import read_table

# Best model of the earlier training run that new runs are compared with: name, F1, recall.
EARLIER_RUN_BEST = ("random_forest/top20", 0.999800, 0.999700)


def _training(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_flows")


def _features(table: DataFrame) -> list[str]:
    return selection.feature_names(table)


@dataclass
class PreparedSplit:
    """Train and test rows after preprocessing fitted on the train side."""

    train: DataFrame
    test: DataFrame
    train_raw: DataFrame
    test_raw: DataFrame
    preprocessor: selection.Preprocessor


def split_and_prepare(table: DataFrame, seed: int = SEED) -> PreparedSplit:
    sides = deal_out(split.stratified_split(table, 0.2, seed)).checkpoint(eager=True)
    train_raw = sides.where(F.col("side") == "train").drop("side")
    test_raw = sides.where(F.col("side") == "test").drop("side")
    pre = selection.fit_preprocessor(train_raw, _features(table))
    return PreparedSplit(pre.transform(train_raw), pre.transform(test_raw), train_raw, test_raw, pre)


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return selection.constant_columns(_training(spark, root))


def duplicate_columns(spark: SparkSession, root: str) -> DataFrame:
    return selection.duplicate_columns(_training(spark, root))


def correlated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return selection.correlated_pairs(_training(spark, root), 0.95)


def fit_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    return selection.fit_preprocessor(_training(spark, root)).report(spark)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return split.stratified_split(_training(spark, root)).select("row_id", "label", "side")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    return split.stratified_folds(_training(spark, root)).select("row_id", "label", "fold")


def anova_select(spark: SparkSession, root: str) -> DataFrame:
    return selection.anova_select(_training(spark, root), 15)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    return selection.minmax_scale(_training(spark, root))


def rank_features(spark: SparkSession, root: str) -> DataFrame:
    prepared = split_and_prepare(_training(spark, root))
    return models.rank_features(prepared.train, prepared.preprocessor.kept_columns)


def select_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which features to train on; writes the list of the top 20 and the training table with each feature set.

    The sets are the candidates (every feature that preprocessing keeps), the top 20, and those above the threshold.
    """
    table = _training(spark, root)
    chosen = models.select_features(rank_features(spark, root)).orderBy("rank")
    out = out or scratch_path(spark, "selected-features")
    rows = chosen.collect()
    chosen.where("in_top20").select("feature").coalesce(1).write.mode("errorifexists").text(f"{out}/top20")
    sets = {"candidate": rows, "top20": [r for r in rows if r["in_top20"]], "above_threshold": [r for r in rows if r["above_threshold"]]}
    for name, members in sets.items():
        table.select("row_id", *[r["feature"] for r in members], "label").write.mode("errorifexists").parquet(f"{out}/training_{name}")
    return chosen


def _test_predictions(spark: SparkSession, root: str, model: str) -> DataFrame:
    prepared = split_and_prepare(_training(spark, root))
    fitted, _ = models.fit(model, prepared.train, prepared.preprocessor.kept_columns)
    return models.score(fitted, prepared.test).select("row_id", "label", "prediction", "probability_attack")


def train_logistic(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "logistic_regression")


def train_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "decision_tree")


def train_random_forest(spark: SparkSession, root: str) -> DataFrame:
    return _test_predictions(spark, root, "random_forest")


def binary_metrics(spark: SparkSession, root: str, model: str = "decision_tree") -> DataFrame:
    """Metrics of one model (default the deployed decision tree) on the test rows, with timings."""
    prepared = split_and_prepare(_training(spark, root))
    train = prepared.train.cache()
    fitted, fit_s = models.fit(model, train, prepared.preprocessor.kept_columns)
    start = time.perf_counter()
    m = models.confusion_metrics(models.score(fitted, prepared.test))
    row = models.metric_row("all", model, m, fit_s, time.perf_counter() - start)
    return spark.createDataFrame([row], models.METRIC_SCHEMA)


def compare_prepared(prepared: PreparedSplit, seed: int = SEED) -> tuple[Comparison, DataFrame]:
    kept = prepared.preprocessor.kept_columns
    forest = models.fit("random_forest", prepared.train.cache(), kept, seed)
    ranking = models.rank_features(prepared.train, kept, seed, forest[0])
    top = selection.top_features(ranking, 20)
    return models.compare_models(prepared.train, prepared.test, {"all": kept, "top20": top}, seed, {("all", "random_forest"): forest}), ranking


def compare_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Test metrics of three models on two feature sets, also written as CSV."""
    comparison, _ = compare_prepared(split_and_prepare(_training(spark, root)))
    comparison.metrics.write.mode("errorifexists").option("header", True).csv(out or scratch_path(spark, "model-comparison"))
    return comparison.metrics


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    return models.select_best_model(compare_models(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    comparison, _ = compare_prepared(split_and_prepare(_training(spark, root)))
    rows = [(fs, m, models.roc_auc(comparison.scored[(fs, m)])) for fs, m in CONFIGS]
    return spark.createDataFrame(rows, "feature_set string, model string, auc double")


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    best = select_best_model(spark, root).where(F.col("criterion") == "overall").first()
    new = (f"{best['model']}/{best['feature_set']}", best["f1"], best["recall"])
    return models.compare_runs(EARLIER_RUN_BEST, new, spark)


def cross_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cross-validation metrics on the training rows, also written as CSV."""
    table = _training(spark, root)
    sides = split.stratified_split(table).checkpoint(eager=True)
    train_raw = sides.where(F.col("side") == "train").drop("side")
    metrics = models.cross_validate(train_raw, _features(table)).checkpoint(eager=True)
    metrics.write.mode("errorifexists").option("header", True).csv(out or scratch_path(spark, "cross-validation"))
    return metrics


def selection_report(table: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(per-feature report, correlated pairs) over all rows: constant, duplicate, then importance."""
    spark = table.sparkSession
    feats = _features(table)
    table = deal_out(table).cache()
    const = selection.constant_features(table, feats)
    dup = {r["column_name"] for r in selection.duplicate_columns(table, feats).collect()}
    dropped = {c: ("constant" if c in const else "duplicate") for c in feats if c in const or c in dup}
    rest = [c for c in feats if c not in dropped]
    filled, _ = selection.median_filled(table, [c for c in feats if c not in const])
    filled = filled.cache()
    ranking = {r["feature"]: r for r in models.rank_features(filled, rest, seed).collect()}
    rows = [(c, dropped.get(c), None if c in dropped else ranking[c]["importance"],
             None if c in dropped else ranking[c]["rank"], None if c in dropped else ranking[c]["rank"] <= 20)
            for c in feats]
    report = spark.createDataFrame(rows, "column_name string, dropped string, importance double, rank int, "
                                         "in_top20 boolean")
    pairs = selection.correlated_filled(filled, [c for c in feats if c not in const], 0.95)
    filled.unpersist()
    table.unpersist()
    return report, pairs


def feature_selection_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The selection job: screens and ranking over all rows; writes the importance table and top-20 list."""
    report, pairs = selection_report(_training(spark, root))
    out = out or scratch_path(spark, "feature-selection")
    report.write.mode("errorifexists").option("header", True).csv(f"{out}/importance")
    report.where("in_top20").orderBy("rank").select("column_name").write.mode("errorifexists").text(f"{out}/top20")
    pairs.write.mode("errorifexists").option("header", True).csv(f"{out}/correlated_pairs")
    return report


@dataclass
class ProtocolResult:
    """Six test-metric rows with the selected configuration, and the saved bundle's folder."""

    metrics: DataFrame
    bundle_path: str
    bundle: Bundle


def _with_selected(metrics: DataFrame, chosen: tuple[str, str]) -> DataFrame:
    return metrics.withColumn("selected", (F.col("feature_set") == chosen[0]) & (F.col("model") == chosen[1]))


def _save(spark: SparkSession, comparison: Comparison, chosen: tuple[str, str], prepared: PreparedSplit,
          ranking: DataFrame, out: str) -> Bundle:
    metrics = {(r["feature_set"], r["model"]): r for r in comparison.metrics.collect()}
    features = prepared.preprocessor.kept_columns if chosen[0] == "all" else selection.top_features(ranking, 20)
    row = metrics[chosen]
    bundle = Bundle(comparison.models[chosen], chosen[1], chosen[0], features, prepared.preprocessor,
                    row["f1"], row["recall"])
    bundle.save(f"{out}/bundle")
    comparison.metrics.write.mode("errorifexists").option("header", True).csv(f"{out}/comparison")
    ranking.write.mode("errorifexists").option("header", True).csv(f"{out}/importance")
    return bundle


def run_dedup_protocol(table: DataFrame, out: str, seed: int = SEED) -> ProtocolResult:
    """Validate, deduplicate, split, select on train rows, compare, pick the winner on test rows."""
    spark = table.sparkSession
    clean.require_valid(clean.validate_training_table(table))
    deduped = clean.deduplicate_rows(table).checkpoint(eager=True)
    prepared = split_and_prepare(deduped, seed)
    comparison, ranking = compare_prepared(prepared, seed)
    best = models.select_best_model(comparison.metrics).where(F.col("criterion") == "overall").first()
    chosen = (best["feature_set"], best["model"])
    bundle = _save(spark, comparison, chosen, prepared, ranking, out)
    clean.dedup_counts(table, deduped).write.mode("errorifexists").option("header", True).csv(f"{out}/dedup_counts")
    return ProtocolResult(_with_selected(comparison.metrics, chosen), f"{out}/bundle", bundle)


def train_detector_dedup(spark: SparkSession, root: str) -> DataFrame:
    return run_dedup_protocol(_training(spark, root), scratch_path(spark, "train-dedup")).metrics


def run_baseline_protocol(table: DataFrame, out: str, seed: int = SEED) -> ProtocolResult:
    """No deduplication; ranking and medians over all rows; split; compare; pick on test rows."""
    spark = table.sparkSession
    report, _ = selection_report(table, seed)
    top = [r["column_name"] for r in report.where("in_top20").orderBy("rank").collect()]
    pre = selection.fit_preprocessor(table, _features(table))
    sides = deal_out(split.stratified_split(table, 0.2, seed)).checkpoint(eager=True)
    train_raw = sides.where(F.col("side") == "train").drop("side")
    test_raw = sides.where(F.col("side") == "test").drop("side")
    prepared = PreparedSplit(pre.transform(train_raw), pre.transform(test_raw), train_raw, test_raw, pre)
    top = [c for c in top if c in pre.kept_columns]
    comparison = models.compare_models(prepared.train, prepared.test, {"all": pre.kept_columns, "top20": top}, seed)
    ranking = report.where(F.col("rank").isNotNull()).select(F.col("column_name").alias("feature"), "importance", "rank")
    best = models.select_best_model(comparison.metrics).where(F.col("criterion") == "overall").first()
    chosen = (best["feature_set"], best["model"])
    bundle = _save(spark, comparison, chosen, prepared, ranking, out)
    models.select_best_model(comparison.metrics).write.mode("errorifexists").option("header", True).csv(f"{out}/best")
    return ProtocolResult(_with_selected(comparison.metrics, chosen), f"{out}/bundle", bundle)


def train_detector_baseline(spark: SparkSession, root: str) -> DataFrame:
    return run_baseline_protocol(_training(spark, root), scratch_path(spark, "train-baseline")).metrics


def run_cv_protocol(table: DataFrame, out: str, seed: int = SEED) -> ProtocolResult:
    """Validate, deduplicate, split; choose by cross-validation on train rows; refit all six; test once."""
    spark = table.sparkSession
    clean.require_valid(clean.validate_training_table(table))
    deduped = clean.deduplicate_rows(table).checkpoint(eager=True)
    prepared = split_and_prepare(deduped, seed)
    cv = models.cross_validate(prepared.train_raw, _features(table), 5, seed).cache()
    pick = cv.where("selected").first()
    chosen = (pick["feature_set"], pick["model"])
    comparison, ranking = compare_prepared(prepared, seed)
    bundle = _save(spark, comparison, chosen, prepared, ranking, out)
    cv.write.mode("errorifexists").option("header", True).csv(f"{out}/cross_validation")
    check_saved_bundle(spark, f"{out}/bundle", table)
    return ProtocolResult(_with_selected(comparison.metrics, chosen), f"{out}/bundle", bundle)


def check_saved_bundle(spark: SparkSession, path: str, table: DataFrame) -> None:
    """Reload a bundle and score rows holding NaN and infinities; probabilities must sum to 1."""
    bundle = Bundle.load(path)
    specials = [float("nan"), float("inf"), float("-inf")]
    cols = [F.lit(specials[i]).cast("double").alias(c) if i < len(specials) else F.col(c)
            for i, c in enumerate(_features(table))]
    probe = table.limit(3).select("row_id", "label", *cols)
    scored = bundle.score(probe).withColumn("_p", vector_to_array("probability"))
    bad = scored.where(F.abs(F.col("_p")[0] + F.col("_p")[1] - 1.0) > 1e-9).count()
    if bad:
        raise ValueError("saved bundle gives probabilities that do not sum to 1")


def train_detector_cv(spark: SparkSession, root: str) -> DataFrame:
    return run_cv_protocol(_training(spark, root), scratch_path(spark, "train-cv")).metrics


def model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Metadata of the cross-validated bundle, read back after saving."""
    result = run_cv_protocol(_training(spark, root), scratch_path(spark, "train-cv"))
    return Bundle.load(result.bundle_path).metadata(spark)


def attack_type_table(records: DataFrame) -> DataFrame:
    """Numeric features of labelled flow rows with the trimmed, lower-cased attack type and a row id."""
    labelled = clean.coerce_numeric(clean.drop_identifiers(records.where(F.col("label").isNotNull())),
                                    keep=("label",))
    kept, _ = clean.drop_empty_columns(labelled, keep=("label",))
    feats = [c for c in kept.columns if c != "label"]
    return kept.select(F.xxhash64(*feats, "label").alias("row_id"), *feats,
                       F.lower(strip_ws(F.col("label"))).alias("attack_type"))


def train_attack_types_table(records: DataFrame, seed: int = SEED, max_iter: int = 10) -> DataFrame:
    """Per attack type: test support, precision, recall and F1 of a one-vs-rest boosted-tree model."""
    from pyspark.ml.classification import GBTClassifier, OneVsRest
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    table = attack_type_table(records)
    indexer = StringIndexer(inputCol="attack_type", outputCol="label", stringOrderType="alphabetAsc").fit(table)
    indexed = indexer.transform(table).withColumn("label", F.col("label").cast("int"))
    prepared = split_and_prepare(indexed.drop("attack_type"), seed)
    feats = prepared.preprocessor.kept_columns
    assembler = VectorAssembler(inputCols=feats, outputCol="_features")
    gbt = GBTClassifier(featuresCol="_features", maxIter=max_iter, maxDepth=4, seed=seed)
    ovr = OneVsRest(classifier=gbt, featuresCol="_features", labelCol="label", parallelism=8)
    train = assembler.transform(prepared.train).withColumn("label", F.col("label").cast("double")).cache()
    fitted = ovr.fit(train)
    scored = fitted.transform(assembler.transform(prepared.test))
    names = indexer.labels
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n")).collect()
    rows = []
    for k, name in enumerate(names):
        tp = sum(r["n"] for r in counts if r["label"] == k and r["prediction"] == k)
        fn = sum(r["n"] for r in counts if r["label"] == k and r["prediction"] != k)
        fp = sum(r["n"] for r in counts if r["label"] != k and r["prediction"] == k)
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((name, tp + fn, precision, recall, f1))
    return records.sparkSession.createDataFrame(
        rows, "attack_type string, support bigint, precision double, recall double, f1 double")


def train_attack_types(spark: SparkSession, root: str) -> DataFrame:
    """Multi-class detector naming the attack type, trained on the labelled flow records."""
    return train_attack_types_table(read_table(spark, root, "flow_records"))


def unseen_attacks(records: DataFrame, seed: int = SEED) -> DataFrame:
    """How many rows of each attack type a detector catches that was trained without that type.

    Rows equal in type and features count once; those without a label are left out. A
    fifth of the benign rows is set aside for all rounds and shows the false alarms. In
    each round medians, kept columns and the decision tree come from the other types
    and the other benign rows alone. A round without rows of both classes to learn
    from has no detector, and catches nothing.
    """
    typed = clean.coerce_numeric(clean.drop_identifiers(records), keep=("label",))
    features = [c for c in typed.columns if c != "label"]
    rows = typed.select(F.upper(strip_ws(F.col("label"))).alias("attack_type"), *features).where("attack_type != ''").distinct()
    placed = deal_out(positions(rows, seeded_key(seed, *features), ["attack_type"], out="place")).checkpoint()
    sizes = {r["attack_type"]: r["count"] for r in placed.groupBy("attack_type").count().collect()}
    held_out = sizes.pop("BENIGN", 0) // 5
    is_benign = F.col("attack_type") == "BENIGN"
    labelled = placed.select("attack_type", (is_benign & (F.col("place") < held_out)).alias("aside"), (~is_benign).cast("int").alias("label"), *features)
    found = []
    for attack_type, attack_rows in sorted(sizes.items()):
        is_tested = F.col("aside") | (F.col("attack_type") == attack_type)
        train, detected, alarms = labelled.where(~is_tested), 0, 0
        if train.select("label").distinct().count() == 2:
            prepared = selection.fit_preprocessor(train, features)
            fitted, _ = models.fit("decision_tree", prepared.transform(train), prepared.kept_columns, seed)
            scored = models.score(fitted, prepared.transform(labelled.where(is_tested)))
            caught = F.col("prediction") == 1
            detected, alarms = scored.agg(F.count_if(caught & (F.col("label") == 1)), F.count_if(caught & (F.col("label") == 0))).first()
        found.append((attack_type, attack_rows, detected, detected / attack_rows, held_out, alarms, alarms / held_out if held_out else 0.0))
    return records.sparkSession.createDataFrame(
        found, "attack_type string, attack_rows bigint, detected bigint, recall double, benign_rows bigint, false_alarms bigint, fpr double")


def score_unseen_attacks(spark: SparkSession, root: str) -> DataFrame:
    """Each attack type scored by a detector that never saw it."""
    return unseen_attacks(read_table(spark, root, "flow_records"))
