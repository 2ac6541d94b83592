"""Screening, splits and model invariants against numpy restatements."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators import models, selection, split
from flowlens.plans import training
from tests.conftest import data_dir


def _table(scale="sf0.01"):
    return pd.read_parquet(f"{data_dir(scale)}/training_flows.parquet")


def _finite(s: pd.Series) -> pd.Series:
    return s.where(np.isfinite(s.astype(float)))


def test_constant_duplicate_and_correlated(spark):
    root = data_dir("sf0.01")
    pdf = _table()
    feats = [c for c in pdf.columns if c not in ("row_id", "label")]
    const = {r["column_name"]: r for r in training.constant_columns(spark, root).collect()}
    for c in feats:
        assert const[c]["distinct_values"] == pdf[c].dropna().nunique(), c
    dups = {r["column_name"]: r["duplicate_of"] for r in training.duplicate_columns(spark, root).collect()}
    assert dups.get("avg_fwd_segment_size") == "fwd_packet_length_mean"
    for c, d in dups.items():
        assert pdf[c].fillna(-9e99).equals(pdf[d].fillna(-9e99))
    pairs = {(r["feature_a"], r["feature_b"]): r["r"] for r in training.correlated_pairs(spark, root).collect()}
    keep = [c for c in feats if not const[c]["constant"]]
    filled = pd.DataFrame({c: _finite(pdf[c]).fillna(_finite(pdf[c]).median()
                                                      if _finite(pdf[c]).notna().any() else 0.0) for c in keep})
    expected = {}
    for i, a in enumerate(keep):
        for b in keep[i + 1:]:
            if filled[a].std() > 0 and filled[b].std() > 0:
                r = np.corrcoef(filled[a], filled[b])[0, 1]
                if abs(r) >= 0.95:
                    expected[(a, b)] = r
    assert set(pairs) == set(expected)
    for k, r in pairs.items():
        assert r == pytest.approx(expected[k], abs=1e-9)


def test_fit_preprocessor_uses_training_rows_only(spark):
    pdf = _table()
    table = spark.createDataFrame(pdf)
    pre = selection.fit_preprocessor(table)
    report = {r["column_name"]: r for r in pre.report(spark).collect()}
    assert report["active_mean"]["reason"] == "empty" and report["fwd_psh_flags"]["reason"] == "constant"
    for c in pre.kept_columns:
        assert report[c]["median"] == pytest.approx(float(_finite(pdf[c]).median()), rel=1e-12)
    changed = table.withColumn("flow_duration", F.when(F.col("row_id") % 2 == 0, F.lit(float("nan")))
                               .otherwise(F.col("flow_duration")))
    held = selection.fit_preprocessor(table.where(F.col("row_id") % 2 == 1))
    held_changed = selection.fit_preprocessor(changed.where(F.col("row_id") % 2 == 1))
    assert held.medians == held_changed.medians
    applied = pre.transform(table.drop("flow_iat_mean")).toPandas()
    assert (applied["flow_iat_mean"] == pre.medians["flow_iat_mean"]).all()
    assert np.isfinite(applied[pre.kept_columns].to_numpy(dtype=float)).all()


def test_split_and_folds_are_stratified_and_stable(spark):
    pdf = _table()
    table = spark.createDataFrame(pdf)
    sides = split.stratified_split(table).toPandas()
    n = len(pdf)
    test = sides[sides.side == "test"]
    assert len(test) == int(np.ceil(0.2 * n))
    for label, part in sides.groupby("label"):
        assert abs((part.side == "test").sum() - 0.2 * len(part)) <= 1
    again = split.stratified_split(table.repartition(5)).toPandas()
    assert sides.sort_values("row_id")["side"].tolist() == again.sort_values("row_id")["side"].tolist()
    folds = split.stratified_folds(table).toPandas()
    for label, part in folds.groupby("label"):
        sizes = part["fold"].value_counts()
        assert set(sizes.index) == set(range(5)) and sizes.max() - sizes.min() <= 1


def test_anova_and_minmax(spark):
    pdf = _table()
    table = spark.createDataFrame(pdf)
    got = {r["feature"]: r for r in selection.anova_select(table, 15).collect()}
    for c in ["flow_duration", "total_fwd_packets", "min_packet_length"]:
        x = _finite(pdf[c])
        ok = x.notna()
        groups = [x[ok & (pdf.label == g)] for g in (0, 1)]
        m = ok.sum()
        grand = x[ok].mean()
        ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        assert got[c]["f_value"] == pytest.approx(ssb / (ssw / (m - 2)), rel=1e-9)
    assert sum(1 for r in got.values() if r["selected"]) == 15
    scaled = selection.minmax_scale(table).toPandas()
    for c in ["flow_duration", "fwd_psh_flags"]:
        x = _finite(pdf[c])
        lo, hi = x.min(), x.max()
        exp = (x - lo) / (hi - lo) if hi > lo else x * 0.0
        got_c = scaled.set_index("row_id").loc[pdf.row_id, c].to_numpy()
        assert np.allclose(got_c, exp.to_numpy(), equal_nan=True)


def test_metrics_formulas_and_best_model(spark):
    m = models.metrics_from_counts(5061, 3, 3, 3557)
    assert m["accuracy"] == pytest.approx(0.999304, abs=1e-6)
    assert m["precision"] == pytest.approx(0.999157, abs=1e-6) and m["f1"] == pytest.approx(0.999157, abs=1e-6)
    assert models.metrics_from_counts(0, 0, 0, 0)["f1"] == 0.0
    rows = []
    for fs, model in models.CONFIGS:
        f1 = 0.9991573 if (fs, model) == ("top20", "decision_tree") else 0.9991571
        rows.append((fs, model, 1, 1, 1, 1, 0.5, 0.5, 0.99, f1, 0.0, 0.0, 1.0, 0.5, 0.1))
    best = {r["criterion"]: r for r in models.select_best_model(spark.createDataFrame(rows, models.METRIC_SCHEMA))
            .collect()}
    assert (best["overall"]["feature_set"], best["overall"]["model"]) == ("top20", "decision_tree")
    assert (best["recall"]["feature_set"], best["recall"]["model"]) == ("all", "logistic_regression")


def test_rank_and_scores_are_consistent(spark):
    root = data_dir("sf0.01")
    ranking = training.rank_features(spark, root).toPandas()
    assert sorted(ranking["rank"]) == list(range(1, len(ranking) + 1))
    assert ranking["importance"].min() >= 0 and ranking["cumulative"].max() == pytest.approx(1.0)
    preds = training.train_decision_tree(spark, root).toPandas()
    assert ((preds["probability_attack"] >= 0) & (preds["probability_attack"] <= 1)).all()
    assert (preds["prediction"] == (preds["probability_attack"] > 0.5).astype(int)).all()
    again = training.train_decision_tree(spark, root).toPandas()
    assert preds.sort_values("row_id")["probability_attack"].tolist() == \
        again.sort_values("row_id")["probability_attack"].tolist()
