"""Detection jobs: the flow detector, sample scoring, capture scoring, audit and risk tiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.ip import let
from flowlens.functions.numeric import finite_or_null
from flowlens.functions.stats import exact_medians, positions
from flowlens.functions.text import strip_ws
from flowlens.operators import drift, models, outliers, selection, split, traffic
from flowlens.operators.flows import flow_features, flows_with_features
from flowlens.operators.scoring import align_features as align_features_op
from flowlens.operators.scoring import align_with_medians as align_with_medians_op
from flowlens.operators.scoring import feature_verdicts, parse_payload, validate_features, verdict_columns
from flowlens.operators.windows import window_traffic_stats
from flowlens.schemas import FEATURE_COLUMNS, TRAFFIC_COLUMNS
from flowlens.session import checkpoint_root, scratch_path
from flowlens.sources.packets import normalize_packets, packet_counts, read_packets
from flowlens.sources.store import allot_ids, append_batch, batch_identity, read_audit_log, write_audit_log as write_audit_lines
from flowlens.sources.tables import read_table

DETECTOR_MODEL = "decision_tree"
_DETECTORS: dict[tuple[str, str], models.Bundle] = {}


def train_flow_detector(training: DataFrame, seed: int = models.SEED) -> models.Bundle:
    """The deployed detector: a decision tree over the 20 flow features in canonical order.

    Medians for all 20 come from the training rows (0 for a column without
    values), so packet-derived rows always score.
    """
    sides = split.stratified_split(training, 0.2, seed).checkpoint(eager=True)
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    fitted_pre = selection.fit_preprocessor(train, [c for c in FEATURE_COLUMNS if c in training.columns])
    medians = {c: float(fitted_pre.medians.get(c) or 0.0) for c in FEATURE_COLUMNS}
    pre = selection.Preprocessor(list(FEATURE_COLUMNS), {c: True for c in FEATURE_COLUMNS},
                                 {c: None for c in FEATURE_COLUMNS}, medians)
    fitted, _ = models.fit(DETECTOR_MODEL, pre.transform(train).cache(), FEATURE_COLUMNS, seed)
    m = models.confusion_metrics(models.score(fitted, pre.transform(test)))
    return models.Bundle(fitted, DETECTOR_MODEL, "flow20", list(FEATURE_COLUMNS), pre, m["f1"], m["recall"])


def detector(spark: SparkSession, root: str) -> models.Bundle:
    """The detector trained on ``root``'s training table, trained once per session and folder."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _DETECTORS:
        _DETECTORS[key] = train_flow_detector(read_table(spark, root, "training_flows"))
    return _DETECTORS[key]


def require_flow_features(bundle: models.Bundle) -> models.Bundle:
    if bundle.feature_order != FEATURE_COLUMNS:
        raise ValueError("detector feature order differs from the 20 flow features")
    return bundle


def score_features(bundle: models.Bundle, rows: DataFrame) -> DataFrame:
    """Verdict columns for rows holding the 20 feature columns."""
    scored = require_flow_features(bundle).model.transform(rows)
    return verdict_columns(scored).drop("_features", "rawPrediction", "probability")


def _submissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sample_submissions")


def align_features(spark: SparkSession, root: str) -> DataFrame:
    return align_features_op(_submissions(spark, root)).select("submission_id", "ok", "vector", "error")


def check_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Which submissions can be scored, and why the others can't."""
    return feature_verdicts(_submissions(spark, root)).select("submission_id", "accepted", "reason", "names", "vector")


def align_with_medians(spark: SparkSession, root: str) -> DataFrame:
    training = read_table(spark, root, "training_flows")
    finite = training.select(*[finite_or_null(F.col(c)).alias(c) for c in FEATURE_COLUMNS if c in training.columns])
    return align_with_medians_op(_submissions(spark, root), exact_medians(finite, finite.columns)).select("submission_id", "vector", "filled")


def score_flows(spark: SparkSession, root: str) -> DataFrame:
    """Accepted submissions scored by the detector."""
    accepted = validate_features(_submissions(spark, root)).where("ok")
    out = score_features(detector(spark, root), accepted.select("submission_id", *FEATURE_COLUMNS))
    return out.select("submission_id", "label", "prediction", "risk_level", "confidence", "prob_normal", "prob_ddos")


FLOW_TEXTS = {"source_ip": "127.0.0.1", "destination_ip": "10.0.0.1", "protocol": "TCP"}
FLOW_NUMBERS = {"source_port": "int", "destination_port": "int", "packet_count": "bigint", "flow_duration": None}


def _flow_fields(doc: Column) -> Column:
    """The flow's own fields at the top level of a payload, and ``unreadable``, which names the first that can't be read."""
    def with_readings(f: Column) -> Column:
        absent = lambda key: f[key]["kind"].isin("absent", "null")
        unreadable = [F.when(~absent(key) & f[key]["value"].isNull(), F.lit(f"unreadable {key}")) for key in FLOW_NUMBERS]
        return F.struct(F.coalesce(*unreadable).alias("unreadable"),
                        *[F.when(absent(key), F.lit(default)).otherwise(f[key]["value"]).alias(key) for key, default in FLOW_TEXTS.items()],
                        *[f[key]["value"].alias(key) for key in FLOW_NUMBERS])

    return let(F.struct(*[traffic.text_reading(doc, key).alias(key) for key in FLOW_TEXTS],
                        *[traffic.field_reading(doc, key, kind).alias(key) for key, kind in FLOW_NUMBERS.items()]), with_readings)


def analyze_submissions(submissions: DataFrame, bundle: models.Bundle) -> tuple[DataFrame, DataFrame]:
    """(sample traffic rows, rejects): validate, read optional flow fields, score."""
    checked = validate_features(submissions).withColumn("_flow", let(parse_payload(F.col("payload")), _flow_fields))
    df = checked.select("submission_id", "submitted_at", *FEATURE_COLUMNS, F.coalesce("error", "_flow.unreadable").alias("reason"), "_flow.*")
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    good = df.where(F.col("reason").isNull())
    scored = score_features(bundle, good.select("submission_id", "submitted_at", "source_ip", "destination_ip",
                                                "source_port", "destination_port", "protocol", "flow_duration",
                                                "packet_count", *FEATURE_COLUMNS))
    rows = scored.select("submission_id", "submitted_at", "source_ip", "destination_ip", "source_port",
                         "destination_port", "protocol", "flow_duration", "packet_count", "prediction",
                         "risk_level", "confidence", F.lit("sample").alias("source_type"))
    rejects = df.where(F.col("reason").isNotNull()).select("submission_id", "reason", F.col("submitted_at").alias("timestamp"))
    return rows, rejects


def analyze_samples(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The sample-analysis job: stored sample records (also appended with their alerts)."""
    rows, rejects = analyze_submissions(_submissions(spark, root), detector(spark, root))
    rows = rows.checkpoint(eager=True)
    store = store or scratch_path(spark, "sample-store")
    records = rows.select(F.col("submission_id").alias("id"), F.col("submitted_at").alias("timestamp"),
                          *[c for c in TRAFFIC_COLUMNS if c not in ("id", "timestamp")])
    batch = batch_identity(rows, ["submission_id", "submitted_at", "source_ip", "destination_ip", "prediction"])
    append_batch(records, f"{store}/traffic_records", batch)
    append_batch(traffic.new_alerts(records), f"{store}/alerts", batch)
    append_batch(rejects, f"{store}/rejects", batch)
    return rows.drop("submitted_at")


def explain_samples(spark: SparkSession, root: str) -> DataFrame:
    """What is odd about each submitted flow, compared with benign training traffic."""
    checkpoint_root(spark)
    samples = validate_features(_submissions(spark, root)).where("ok").checkpoint()
    training = read_table(spark, root, "training_flows")
    return outliers.unusual_features(samples, training.where("label = 0"), "submission_id", [c for c in FEATURE_COLUMNS if c in training.columns])


def replay_verdicts(posts: DataFrame, bundle: models.Bundle) -> DataFrame:
    """Every post that is fit for storage, with the alert it raised and the one that ``bundle`` would raise.

    ``replayed`` tells whether the post carries all features; else it has no new verdict.
    Nothing is stored.
    """
    stored = traffic.parse_records(posts).where("reason is null").select(
        "post_id", F.lower(strip_ws(F.col("destination_ip"))).alias("victim"),
        traffic.alert_rule(F.col("prediction"), F.col("risk_level")).alias("old_alert"), "body")
    checked = validate_features(stored, "body")
    fit = checked.select("post_id", "victim", "old_alert", F.col("ok").alias("replayed"), *[F.when(F.col("ok"), F.col(c)).otherwise(0.0).alias(c) for c in FEATURE_COLUMNS])
    return score_features(bundle, fit).select("post_id", F.col("victim").alias("destination_ip"), "old_alert", "replayed",
                                              F.when(F.col("replayed"), F.col("prediction") == "DDoS").alias("new_alert"))


def alert_changes(verdicts: DataFrame) -> DataFrame:
    """Per destination, how many alerts would appear or vanish with the new verdicts of :func:`replay_verdicts`."""
    old, new = F.col("replayed") & F.col("old_alert"), F.col("replayed") & F.col("new_alert")
    return verdicts.groupBy("destination_ip").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("replayed").alias("replayed"), F.count_if(old).alias("old_alerts"), F.count_if(new).alias("new_alerts"),
        F.count_if(new & ~F.col("old_alert")).alias("raised"), F.count_if(old & ~F.col("new_alert")).alias("cleared"))


def replay_detector(spark: SparkSession, root: str) -> DataFrame:
    """Where alerts would appear or vanish if a detector newly trained on ``root`` judged its posts again."""
    return alert_changes(replay_verdicts(read_table(spark, root, "record_posts"), detector(spark, root)))


def analyze_packets(packets: DataFrame, subnets: DataFrame, bundle: models.Bundle) -> DataFrame:
    """One scored monitoring row per flow: endpoints, counts, duration, features and verdict."""
    flows = flows_with_features(packets, subnets)
    scored = score_features(bundle, flows)
    return scored.withColumn("flow_duration", F.col("duration_us") / F.lit(1_000_000.0))


def capture_counts(packets_raw: DataFrame, analyzed: DataFrame) -> DataFrame:
    """One row: packets kept and rejected, flows, inbound/outbound and verdict counts."""
    verdicts = analyzed.agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("inbound") == 1.0).alias("inbound_flows"),
        F.count_if(F.col("inbound") == 0.0).alias("outbound_flows"),
        F.count_if(F.col("prediction") == "Normal").alias("normal_flows"),
        F.count_if(F.col("prediction") == "DDoS").alias("ddos_flows"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_risk_flows"),
        F.count_if(~F.col("prediction").isin("Normal", "DDoS")).alias("failed_flows"))
    return packet_counts(packets_raw).crossJoin(verdicts)


def capture_summary(spark: SparkSession, root: str) -> DataFrame:
    raw = read_packets(spark, root)
    analyzed = analyze_packets(normalize_packets(raw), read_table(spark, root, "monitored_subnets"),
                               detector(spark, root))
    return capture_counts(raw, analyzed)


def traffic_rows(analyzed: DataFrame, ingest_time, first_id: int = 1) -> DataFrame:
    """Live traffic records for scored flows; ids follow (flow end, flow id) order from ``first_id``."""
    ranked = positions(analyzed.where(F.col("prediction").isin("Normal", "DDoS")),
                       F.unix_micros(F.col("end_ts")), tie_cols=["flow_id", "segment"], out="_pos")
    return ranked.select(
        (F.col("_pos") + F.lit(first_id)).alias("id"), F.lit(ingest_time).cast("timestamp").alias("timestamp"),
        F.col("end_ts").alias("flow_end"), F.col("src_ip").alias("source_ip"), F.col("dst_ip").alias("destination_ip"),
        F.col("src_port").alias("source_port"), F.col("dst_port").alias("destination_port"), "protocol",
        "flow_duration", "packet_count", "prediction", "risk_level", "confidence",
        F.lit("live").alias("source_type"))


def detect_capture_job(packets_raw: DataFrame, subnets: DataFrame, bundle: models.Bundle, store: str,
                       ingest_time=None, audit: bool = False, batch_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Score a capture, append its traffic records and alerts, optionally audit; (records, summary).

    The capture's flows name its batch, so a repeated run replaces its own records,
    under the ids they had, and other captures stay.
    """
    analyzed = analyze_packets(normalize_packets(packets_raw), subnets, require_flow_features(bundle))
    analyzed = analyzed.checkpoint(eager=True)
    if ingest_time is None:
        ingest_time = analyzed.agg(F.max("end_ts")).first()[0]
    batch_id = batch_id or batch_identity(analyzed, ["flow_id", "segment", "end_ts", "packet_count"])
    first_id = allot_ids(analyzed.sparkSession, store, batch_id, analyzed.count())
    records = traffic_rows(analyzed, ingest_time, first_id).checkpoint(eager=True)
    append_batch(records, f"{store}/traffic_records", batch_id)
    append_batch(traffic.new_alerts(records), f"{store}/alerts", batch_id)
    write_audit_lines(analyzed, f"{store}/audit", "live", enabled=audit, batch_id=batch_id)
    return records, capture_counts(packets_raw, analyzed)


def detect_capture(spark: SparkSession, root: str) -> DataFrame:
    store = scratch_path(spark, "capture-store")
    records, _ = detect_capture_job(read_packets(spark, root), read_table(spark, root, "monitored_subnets"),
                                    detector(spark, root), store)
    return records


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Where the features of the captured flows differ from those the detector was trained on."""
    flows = flow_features(normalize_packets(read_packets(spark, root)), read_table(spark, root, "monitored_subnets"))
    return drift.feature_drift(flows, read_table(spark, root, "training_flows"), FEATURE_COLUMNS)


def write_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit lines for every scored flow of the capture, written as JSON and read back."""
    analyzed = analyze_packets(normalize_packets(read_packets(spark, root)),
                               read_table(spark, root, "monitored_subnets"), detector(spark, root))
    path = scratch_path(spark, "audit-log")
    write_audit_lines(analyzed, path, "live", enabled=True)
    return read_audit_log(spark, path).drop("date")


# Thresholds of the risk grading: destination packet rates in the flow's minute.
CRITICAL_RATE, HIGH_RATE, MEDIUM_RATE = 500.0, 100.0, 20.0
CRITICAL_CONFIDENCE = 0.9


def grade_risk(flows: DataFrame, rates: DataFrame, scored: bool) -> DataFrame:
    """Low, Medium, High or Critical per flow from the verdict confidence and destination rate."""
    joined = flows.withColumn("window_start", F.window("end_ts", "60 seconds").start) \
        .join(rates.select("window_start", "dst_ip", "packets_per_s"), ["window_start", "dst_ip"], "left")
    rate = F.coalesce(F.col("packets_per_s"), F.lit(0.0))
    if scored:
        ddos = F.col("prediction") == "DDoS"
        tier = (F.when(ddos & (F.col("confidence") >= CRITICAL_CONFIDENCE) & (rate >= HIGH_RATE), "Critical")
                 .when(ddos, "High")
                 .when(rate >= HIGH_RATE, "Medium")
                 .otherwise("Low"))
        method = F.lit("model")
    else:
        tier = (F.when(rate >= CRITICAL_RATE, "Critical").when(rate >= HIGH_RATE, "High")
                 .when(rate >= MEDIUM_RATE, "Medium").otherwise("Low"))
        method = F.lit("rules")
    return joined.withColumn("risk_tier", tier).withColumn("method", method).withColumn("packets_per_s", rate)


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    packets = normalize_packets(read_packets(spark, root))
    subnets = read_table(spark, root, "monitored_subnets")
    analyzed = analyze_packets(packets, subnets, detector(spark, root))
    graded = grade_risk(analyzed, window_traffic_stats(packets), scored=True)
    return graded.select("flow_id", "dst_ip", "window_start", "packets_per_s", "prediction", "confidence",
                         "risk_tier", "method")


def risk_tiers_rules(spark: SparkSession, root: str) -> DataFrame:
    """Risk tiers by rate thresholds alone, for when no model is available."""
    packets = normalize_packets(read_packets(spark, root))
    flows = flows_with_features(packets, read_table(spark, root, "monitored_subnets"))
    graded = grade_risk(flows, window_traffic_stats(packets), scored=False)
    return graded.select("flow_id", "dst_ip", "window_start", "packets_per_s", "risk_tier", "method")

