"""Profiling and cleaning checked against pandas restatements over the same tables."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.functions import stats
from flowlens.functions.stats import exact_medians, positions, seeded_key
from flowlens.operators import clean, profile
from flowlens.plans import dataset
from tests.conftest import data_dir

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _records(scale):
    return pd.read_parquet(f"{data_dir(scale)}/flow_records.parquet")


def _coerce(v):
    if v is None:
        return None
    t = v.strip()
    if not DECIMAL.match(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_missing_and_labels(spark, scale):
    pdf = _records(scale)
    got = {(r["source_file"], r["column_name"]): r["missing_cells"]
           for r in dataset.profile_missing(spark, data_dir(scale)).collect()}
    cols = [c for c in pdf.columns if c != "source_file"]
    miss = pdf[cols].isna() | pdf[cols].isin(profile.MISSING_TOKENS)
    exp = {}
    for f, part in miss.groupby(pdf["source_file"]):
        for c in cols:
            if part[c].sum():
                exp[(f, c)] = int(part[c].sum())
    for c in cols:
        if miss[c].sum():
            exp[(None, c)] = int(miss[c].sum())
    assert got == exp
    labels = {(r["source_file"], r["label"]): r["rows"] for r in dataset.profile_labels(spark, data_dir(scale)).collect()}
    lab = pdf.dropna(subset=["label"]).assign(t=lambda d: d["label"].str.strip())
    exp = {(f, t): int(n) for (f, t), n in lab.groupby(["source_file", "t"]).size().items()}
    exp.update({(None, t): int(n) for t, n in lab.groupby("t").size().items()})
    assert labels == exp
    corpus = dataset.profile_corpus(spark, data_dir(scale)).first()
    names = sorted({t for t in lab["t"] if "benign" not in t.lower()})
    assert corpus["attack_types"] == names and corpus["has_benign"] and corpus["has_attack"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binarize_coerce_and_medians(spark, scale):
    root = data_dir(scale)
    pdf = _records(scale)
    target = dataset.binarize_label(spark, root).toPandas()
    exp_t = pdf["label"].map(lambda v: 0 if v is not None and v.strip().upper() == "BENIGN" else 1)
    assert sorted(target["target"]) == sorted(exp_t)
    coerced = dataset.coerce_numeric(spark, root).toPandas()
    feats = [c for c in coerced.columns if c != "label"]
    exp = pdf[feats].apply(lambda s: s.map(_coerce)).astype("float64")
    for c in feats:
        assert sorted(coerced[c].dropna()) == sorted(exp[c].dropna()), c
    report = {r["column_name"]: r for r in dataset.impute_median(spark, root).collect()}
    empty = {r["column_name"] for r in dataset.drop_empty_columns(spark, root).collect() if r["dropped"]}
    assert set(report) == set(feats) - empty
    for c, r in report.items():
        vals = exp[c].dropna()
        assert r["median"] == pytest.approx(float(np.median(vals)) if len(vals) else 0.0, rel=1e-12)
        assert r["filled_cells"] == int(exp[c].isna().sum())
    approx = {r["column_name"]: r for r in dataset.impute_median_approx(spark, root).collect()}
    for c, r in approx.items():
        vals = np.sort(exp[c].dropna().to_numpy())
        if len(vals) == 0:
            assert r["median"] == 0.0
            continue
        ranks = np.nonzero(vals == r["median"])[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - len(vals) / 2)) <= max(0.001 * len(vals), 0.5)


def test_exact_median_narrowing_rounds(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.lognormal(3, 2, 4000), np.zeros(700), rng.integers(0, 5, 1300)])
    rng.shuffle(vals)
    cols = {"a": vals, "b": np.where(rng.random(len(vals)) < 0.3, np.nan, vals[::-1]),
            "c": np.full(len(vals), 7.0), "d": np.full(len(vals), np.nan)}
    pdf = pd.DataFrame(cols)
    df = spark.createDataFrame(pdf).select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in cols])
    got = exact_medians(df, list(cols))
    for c in ["a", "b", "c"]:
        assert got[c] == pytest.approx(float(np.nanmedian(pdf[c])), rel=1e-12), c
    assert got["d"] is None
    assert exact_medians(spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double"), ["x"])["x"] == 2.5


def test_exact_medians_need_six_passes_at_most(spark, monkeypatch):
    """Neighbouring doubles, all signs and sizes, odd and even counts."""
    shifts, counter = [], stats._digit_counter
    monkeypatch.setattr(stats, "_digit_counter", lambda heads, shift: shifts.append(shift) or counter(heads, shift))
    rng = np.random.default_rng(8)
    close = np.full(1001, 0.1).view(np.int64) + rng.integers(0, 50, 1001)
    sizes = rng.choice([-1.0, 1.0], 1001) * 10.0 ** rng.integers(-300, 300, 1001)
    cols = {"close": close.view(np.float64), "below": -close.view(np.float64), "sizes": sizes, "zeros": rng.choice([-0.0, 0.0, 5e-324, -5e-324], 1001)}
    for rows in (1001, 1000, 2, 1):
        pdf = pd.DataFrame(cols)[:rows]
        shifts.clear()
        assert stats.exact_medians(spark.createDataFrame(pdf), list(cols)) == {c: np.median(pdf[c]) for c in cols}
        assert len(shifts) <= 6
        if rows == 1001:
            assert shifts == [55, 44, 33, 22, 11, 0]


def test_positions_are_a_permutation_per_group(spark):
    df = spark.range(0, 3000).withColumn("g", (F.col("id") % 3).cast("int")).repartition(7)
    out = positions(df, seeded_key(42, "id"), ["g"], tie_cols=["id"]).toPandas()
    for g, part in out.groupby("g"):
        assert sorted(part["position"]) == list(range(len(part)))
    again = positions(df.repartition(3), seeded_key(42, "id"), ["g"], tie_cols=["id"]).toPandas()
    merged = out.merge(again, on=["id", "g"])
    assert (merged["position_x"] == merged["position_y"]).all()


def test_balanced_sample_caps_classes(spark):
    root = data_dir("sf0.01")
    records = spark.read.parquet(f"{root}/flow_records.parquet")
    binarized = clean.binarize_label(records)
    counts = {r["target"]: r["count"] for r in binarized.groupBy("target").count().collect()}
    sample = clean.balanced_sample(binarized, cap=300, seed=42)
    got = {r["target"]: r["count"] for r in sample.groupBy("target").count().collect()}
    assert got == {k: min(300, v) for k, v in counts.items()}
    again = clean.balanced_sample(binarized.repartition(5), cap=300, seed=42)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    other = clean.balanced_sample(binarized, cap=300, seed=7)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, sample.collect()))
    src = Counter(map(tuple, binarized.collect()))
    taken = Counter(map(tuple, sample.collect()))
    assert all(n <= src[row] for row, n in taken.items())


def test_dedup_shuffle_audit_validate(spark):
    root = data_dir("odd")
    pdf = pd.read_parquet(f"{root}/training_flows.parquet")
    feats = [c for c in pdf.columns if c != "row_id"]
    keyed = pdf.assign(_k=pdf[feats].astype(str).agg("|".join, axis=1).str.replace("-0.0", "0.0"))
    exp_ids = sorted(keyed.groupby("_k")["row_id"].min())
    got = dataset.deduplicate_rows(spark, root).toPandas()
    assert sorted(got["row_id"]) == exp_ids
    pos = dataset.shuffle_rows(spark, root).toPandas()
    assert sorted(pos["position"]) == list(range(len(pdf))) and sorted(pos["row_id"]) == sorted(pdf["row_id"])
    audit = dataset.audit_dataset(spark, root).first()
    vals = pdf[[c for c in feats if c != "label"]]
    assert audit["rows"] == len(pdf) and audit["missing_cells"] == int(vals.isna().sum().sum())
    assert audit["infinite_cells"] == int(np.isinf(vals.to_numpy(dtype=float)).sum())
    checks = dataset.validate_training_table(spark, root).collect()
    assert [r["check"] for r in checks] == ["label_present", "label_not_null", "label_binary",
                                            "min_rows_per_class", "numeric_features"]
    bad = spark.createDataFrame([(1, 0.5, 2), (2, 1.0, 0)], "row_id long, x double, label int")
    with pytest.raises(clean.ValidationError):
        clean.require_valid(clean.validate_training_table(bad))


def test_prepare_dataset_laws(spark):
    root = data_dir("sf0.01")
    prepared = dataset.prepare_records(spark.read.parquet(f"{root}/flow_records.parquet"), cap=250)
    table = prepared.table.toPandas()
    assert "similar_http" not in table.columns and "source_file" not in table.columns
    assert np.isfinite(table.drop(columns=["label"]).to_numpy(dtype=float)).all()
    counts = prepared.counts.first()
    by_class = table["label"].value_counts().to_dict()
    assert by_class == {0: counts["benign_rows"], 1: counts["attack_rows"]}
    assert max(by_class.values()) <= 250


def test_exports_that_cannot_be_read_are_reported(spark, tmp_path):
    """Two small exports and an empty one, made up for the test."""
    exports, out = tmp_path / "exports", str(tmp_path / "out")
    exports.mkdir()
    (exports / "a.csv").write_text("row_index,flow_duration, total_fwd_packets,label\n0,10,1,BENIGN\n1,30,junk,Syn\n2,inf,5,\n")
    (exports / "b.csv").write_text("label,flow_duration\n benign ,20\n")
    (exports / "broken.csv").write_bytes(b"")
    table = dataset.prepare_exports(spark, str(exports), out)
    assert sorted(map(tuple, table.select("flow_duration", "total_fwd_packets", "label").collect())) == [
        (10.0, 1.0, 0), (20.0, 3.0, 0), (20.0, 5.0, 1), (30.0, 3.0, 1)]
    read = lambda name: spark.read.option("header", True).csv(f"{out}/{name}")
    assert [(r.path.endswith("/broken.csv"), r.reason) for r in read("unreadable").collect()] == [(True, "empty file")]
    counts = read("counts").first()
    assert (counts.files, counts.rows_read, counts.infinite_cells) == ("2", "4", "1") and read("table").count() == 4
    with pytest.raises(ValueError):
        (tmp_path / "none").mkdir()
        dataset.prepare_exports(spark, str(tmp_path / "none"))
