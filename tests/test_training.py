"""Training jobs on a small slice of the training table: the laws their results obey and the files they write."""

import pytest
from pyspark.sql import functions as F

from flowlens.functions.stats import deal_out
from flowlens.operators import models, selection
from flowlens.plans import dataset, training
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    """The smallest tables, so every model trains in seconds."""
    return data_dir("sf0.001")


def test_comparison_is_consistent_and_written(spark, root, tmp_path):
    metrics = training.compare_models(spark, root, str(tmp_path / "comparison")).collect()
    assert {(r.feature_set, r.model) for r in metrics} == set(training.CONFIGS)
    assert len({r.tn + r.fp + r.fn + r.tp for r in metrics}) == 1
    for r in metrics:
        assert r.accuracy == pytest.approx((r.tn + r.tp) / (r.tn + r.fp + r.fn + r.tp))
    written = spark.read.option("header", True).csv(str(tmp_path / "comparison"))
    assert written.count() == 6 and written.columns == list(metrics[0].asDict())


def test_selected_features_are_written(spark, root, tmp_path):
    chosen = training.select_features(spark, root, str(tmp_path / "selected")).collect()
    listed = [r.value for r in spark.read.text(str(tmp_path / "selected/top20")).collect()]
    assert listed == [r.feature for r in chosen if r.in_top20] and len(listed) == 20
    assert spark.read.parquet(str(tmp_path / "selected/training_top20")).columns == ["row_id", *listed, "label"]
    assert spark.read.parquet(str(tmp_path / "selected/training_candidate")).columns == ["row_id", *[r.feature for r in chosen], "label"]


def test_prepared_table_is_written(spark, root, tmp_path):
    table = dataset.prepare_dataset(spark, root, str(tmp_path / "prepared"))
    written = spark.read.option("header", True).csv(str(tmp_path / "prepared/table"))
    counts = spark.read.option("header", True).csv(str(tmp_path / "prepared/counts")).first()
    assert written.count() == table.count() == int(counts.benign_rows) + int(counts.attack_rows)
    assert written.columns == table.columns


@pytest.mark.parametrize("protocol, deduplicated", [("train_detector_baseline", False), ("train_detector_dedup", True), ("train_detector_cv", True)])
def test_protocols_test_a_fifth_and_select_one(spark, root, protocol, deduplicated):
    metrics = getattr(training, protocol)(spark, root).collect()
    rows = dataset.deduplicate_rows(spark, root).count() if deduplicated else spark.read.parquet(f"{root}/training_flows.parquet").count()
    assert len(metrics) == 6 and sum(r.selected for r in metrics) == 1
    assert all(abs(r.tn + r.fp + r.fn + r.tp - 0.2 * rows) <= 2 for r in metrics)


def test_roc_auc_of_a_tree_beats_chance(spark, root):
    areas = training.roc_auc(spark, root).collect()
    assert len(areas) == 6 and all(0.5 < r.auc <= 1 for r in areas)


def test_failed_checks_fail_the_job(spark, root, tmp_path):
    table = spark.read.parquet(f"{root}/training_flows.parquet")
    table.withColumn("label", F.lit(0)).write.parquet(str(tmp_path / "training_flows.parquet"))
    with pytest.raises(ValueError):
        dataset.validate_training_table(spark, str(tmp_path))


def test_comparison_fits_each_forest_once(spark, root, monkeypatch):
    fitted, fit = [], models.fit
    monkeypatch.setattr(models, "fit", lambda model, train, features, *rest: fitted.append((model, len(features))) or fit(model, train, features, *rest))
    prepared = training.split_and_prepare(spark.read.parquet(f"{root}/training_flows.parquet"))
    comparison, ranking = training.compare_prepared(prepared)
    assert len(fitted) == len(set(fitted)) == 6 == comparison.metrics.count()
    assert ranking.count() == len(prepared.preprocessor.kept_columns)


def test_rows_are_dealt_out_evenly(spark):
    uneven = spark.range(40_000).repartitionByRange(3, F.when(F.col("id") < 39_000, 0).otherwise(F.col("id")))
    parts = deal_out(uneven).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 4 and max(r["count"] for r in parts) < 10_500


def test_selection_report_finds_medians_once(spark, root, monkeypatch):
    table, found, find = spark.read.parquet(f"{root}/training_flows.parquet"), [], selection.exact_medians
    monkeypatch.setattr(selection, "exact_medians", lambda df, columns: found.append(columns) or find(df, columns))
    _, pairs = training.selection_report(table)
    assert len(found) == 1
    names = [{(r.feature_a, r.feature_b) for r in p.collect()} for p in (pairs, selection.correlated_pairs(table))]
    assert names[0] == names[1] != set()


def test_constant_features_match_the_counted_ones(spark):
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame([(0.0, nan, inf, None, 1.0, nan), (-0.0, 2.0, 1.0, None, 2.0, nan), (None, 2.0, inf, None, nan, None)],
                                  "zero double, two double, infinite double, empty double, varied double, unknown double")
    counted = selection.constant_columns(table, table.columns).where("constant").collect()
    assert selection.constant_features(table, table.columns) == {r.column_name for r in counted} == {"zero", "two", "empty", "unknown"}
