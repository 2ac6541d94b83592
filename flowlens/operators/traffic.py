"""Stored traffic and alert tables: ingest, alert rules, status updates and dashboard queries.

Everything here is a whole-table DataFrame query.  Posted JSON is parsed with
``parse_document`` into a VARIANT, which keeps each value's JSON type, so a
number and a numeric string can be told apart without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.ip import let
from flowlens.functions.text import strip_ws

DEFAULT_ALERT_MESSAGE = "DDoS traffic detected by ML classifier."
ALERT_STATUSES = ("NEW", "ACKNOWLEDGED", "RESOLVED")
REQUIRED_RECORD_KEYS = ("source_ip", "destination_ip", "prediction", "risk_level")
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity|nan))\s*$"
MAX_PAGE_LIMIT = 500
NON_FINITE_MARK = "\u0000"


def accept_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, in whose session JSON objects may repeat a key from now on: the last value counts."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_document(text: Column) -> Column:
    """VARIANT of a text that is one JSON value and nothing more; else null.

    The parser stops at the end of a value. So the text is parsed as the first of two
    array elements, and the second must come right behind it.
    """
    def first_of_two(pair: Column) -> Column:
        alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))
    return let(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]'))), first_of_two)


def number_of_text(text: Column) -> Column:
    """Numeric text, trimmed of white space, as a double: decimal, or nan, inf or infinity in any case, signed or not; else null."""
    bare = F.lower(strip_ws(text))
    word = F.regexp_replace(bare, "^[+-]", "")
    size = F.when(word == "nan", float("nan")).when(word.isin("inf", "infinity"), F.when(bare.startswith("-"), float("-inf")).otherwise(float("inf")))
    return F.when(text.rlike(NUMBER_TEXT), F.coalesce(size, bare.try_cast("double")))


def json_path(key: str) -> str:
    """A JSON path selecting one top-level key, quoting names with spaces or symbols."""
    return "$['" + key.replace("'", "\\'") + "']"


def json_field(doc: Column, key: str) -> Column:
    """The VARIANT value of a top-level key (SQL null when absent)."""
    return F.try_variant_get(doc, json_path(key), "variant")


def json_kind(value: Column) -> Column:
    """'absent', 'null', 'string', 'number', 'boolean', 'object' or 'array' of a VARIANT value."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit("absent"))
             .when(F.is_variant_null(value), F.lit("null"))
             .when(schema == "STRING", F.lit("string"))
             .when(schema == "BOOLEAN", F.lit("boolean"))
             .when(schema.startswith("OBJECT"), F.lit("object"))
             .when(schema.startswith("ARRAY"), F.lit("array"))
             .otherwise(F.lit("number")))


def _as_text(value: Column) -> Column:
    """The text of a value; a bare NaN or Infinity, which payloads carry as marked text, loses its mark."""
    return F.ltrim(F.try_variant_get(value, "$", "string"), F.lit(NON_FINITE_MARK))


def read_integer(value: Column, kind: Column, sql_type: str) -> Column:
    """A JSON number truncated toward zero, or text holding a signed integer; null if it doesn't fit the type."""
    num = F.try_variant_get(value, "$", "bigint")
    text = _as_text(value)
    return (F.when(kind == "number", num.try_cast(sql_type))
             .when((kind == "string") & text.rlike(INTEGER_TEXT), strip_ws(text).try_cast(sql_type))
             .cast(sql_type))


def read_number(value: Column, kind: Column) -> Column:
    """A JSON number or numeric text as double; else null."""
    return (F.when(kind == "number", F.try_variant_get(value, "$", "double"))
             .when(kind == "string", number_of_text(_as_text(value))))


OPTIONAL_READERS = (("source_port", "int"), ("destination_port", "int"), ("packet_count", "bigint"),
                    ("flow_duration", None), ("confidence", None))


def field_reading(doc: Column, key: str, sql_type: str | None) -> Column:
    """struct(kind, value) of one top-level key, the value read as integer or number."""
    def with_value(v: Column) -> Column:
        kind = json_kind(v)
        value = read_integer(v, kind, sql_type) if sql_type else read_number(v, kind)
        return F.struct(kind.alias("kind"), value.alias("value"))
    return let(json_field(doc, key), with_value)


def text_reading(doc: Column, key: str) -> Column:
    """struct(kind, value) of one top-level key, the value read as text."""
    def with_value(v: Column) -> Column:
        return F.struct(json_kind(v).alias("kind"), _as_text(v).alias("value"))
    return let(json_field(doc, key), with_value)


def _parsed_record(body: Column) -> Column:
    """One struct per post: object test, required texts, optional readings and the reject reason."""
    def with_doc(doc: Column) -> Column:
        is_obj = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
        texts = {k: text_reading(doc, k) for k in REQUIRED_RECORD_KEYS + ("protocol",)}
        numbers = {k: field_reading(doc, k, t) for k, t in OPTIONAL_READERS}
        fields = F.struct(is_obj.alias("is_obj"), *[c.alias(k) for k, c in texts.items()],
                          *[c.alias(k) for k, c in numbers.items()])

        def with_fields(f: Column) -> Column:
            missing = [F.when(f[k]["kind"].isin("absent", "null"), F.lit(f"missing {k}")) for k in REQUIRED_RECORD_KEYS]
            unreadable = [F.when(~f[k]["kind"].isin("absent", "null") & f[k]["value"].isNull(),
                                 F.lit(f"unreadable {k}")) for k, _ in OPTIONAL_READERS]
            reason = F.when(~f["is_obj"], F.lit("not a JSON object")).otherwise(F.coalesce(*missing, *unreadable))
            protocol = F.when(f["protocol"]["kind"].isin("absent", "null"), F.lit("TCP")).otherwise(f["protocol"]["value"])
            return F.struct(reason.alias("reason"), *[f[k]["value"].alias(k) for k in REQUIRED_RECORD_KEYS],
                            protocol.alias("protocol"), *[f[k]["value"].alias(k) for k, _ in OPTIONAL_READERS])

        return let(fields, with_fields)

    return let(parse_document(body), with_doc)


def parse_records(posts: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse posted monitoring records; adds typed fields and a ``reason`` (null when accepted)."""
    names = ["reason", *REQUIRED_RECORD_KEYS, "protocol", *[k for k, _ in OPTIONAL_READERS]]
    df = accept_repeated_keys(posts).withColumn("_rec", _parsed_record(F.col(body_col)))
    return df.select(*posts.columns, *[F.col(f"_rec.{n}").alias(n) for n in names])


def ingest_records(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored traffic rows, rejects) for posted monitoring records.

    Stored rows take ``received_at`` as their time and ``live`` as provenance; the
    id is the post id, which is unique and stable across retries of the job.
    """
    parsed = parse_records(posts)
    good = parsed.where(F.col("reason").isNull()).select(
        "post_id", F.col("post_id").alias("id"), F.col("received_at").alias("timestamp"),
        "source_ip", "destination_ip", "source_port", "destination_port", "protocol",
        "flow_duration", "packet_count", "prediction", "risk_level", "confidence",
        F.lit("live").alias("source_type"))
    rejects = parsed.where(F.col("reason").isNotNull()).select("post_id", "reason", F.col("received_at").alias("timestamp"))
    return good, rejects


def alert_rule(prediction: Column, risk: Column) -> Column:
    """A record raises an alert when predicted DDoS or rated HIGH, case-blind, untrimmed."""
    return F.coalesce((F.upper(prediction) == "DDOS") | (F.upper(risk) == "HIGH"), F.lit(False))


def derive_alerts(records: DataFrame, message: str | None = None) -> DataFrame:
    """One new DDoS alert per record predicted DDoS or rated HIGH, naming its record."""
    return records.where(alert_rule(F.col("prediction"), F.col("risk_level"))).select(
        F.col("id").alias("record_id"), "timestamp",
        F.lit("DDoS").alias("alert_type"), F.lit("HIGH").alias("risk_level"),
        F.lit(message or DEFAULT_ALERT_MESSAGE).alias("message"),
        "source_ip", "destination_ip", F.lit("NEW").alias("status"))


def new_alerts(records: DataFrame) -> DataFrame:
    """The alerts of :func:`derive_alerts` as stored: each takes the id of its record, which raises one at most."""
    return derive_alerts(records).select(F.col("record_id").alias("id"), "*")


def normalized_status(status: Column) -> Column:
    return F.upper(strip_ws(status))


def classify_updates(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Each distinct request with its normalized status and a reason when rejected."""
    reqs = updates.distinct().withColumn("norm_status", normalized_status(F.col("status")))
    valid = F.coalesce(F.col("norm_status").isin(*ALERT_STATUSES), F.lit(False))
    known = alerts.select(F.col("id").alias("_known_id"))
    reqs = reqs.join(known, reqs["alert_id"] == known["_known_id"], "left")
    reason = (F.when(~valid, F.lit("invalid status"))
               .when(F.col("_known_id").isNull(), F.lit("not found")))
    return reqs.withColumn("reason", reason).drop("_known_id")


def apply_alert_updates(alerts: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(current status per alert, merged alerts table, rejected requests).

    The valid request with the greatest update_seq decides; any transition is
    allowed and repeated requests count once.
    """
    reqs = classify_updates(alerts, updates)
    valid = updates.withColumn("norm_status", normalized_status(F.col("status"))).where(F.col("norm_status").isin(*ALERT_STATUSES))
    latest = (valid.groupBy("alert_id")
              .agg(F.max_by("norm_status", F.struct("update_seq", "norm_status")).alias("_new_status"),
                   F.count_distinct("update_seq").alias("updates"),
                   F.max("update_seq").alias("last_update_seq")))
    merged = alerts.join(latest, alerts["id"] == latest["alert_id"], "left")
    merged = merged.withColumn("status", F.coalesce(F.col("_new_status"), F.col("status")))
    current = merged.select("id", "status", F.coalesce(F.col("updates"), F.lit(0)).cast("long").alias("updates"),
                            "last_update_seq")
    table = merged.select(*alerts.columns)
    rejects = reqs.where(F.col("reason").isNotNull()).select("update_seq", "alert_id", "reason")
    return current, table, rejects


def clamp_limit(limit: int | None) -> int:
    """Page limit: 50 by default, clamped to 1..500."""
    if limit is None:
        return 50
    return max(1, min(MAX_PAGE_LIMIT, int(limit)))


def newest_first(df: DataFrame, limit: int | None = 50) -> DataFrame:
    """The newest ``limit`` rows by (timestamp, id) descending, with rank 1..limit."""
    n = clamp_limit(limit)
    order = [F.col("timestamp").desc(), F.col("id").desc()]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def traffic_counts(records: DataFrame) -> DataFrame:
    """One row of record counts for the dashboard, case-blind and untrimmed."""
    pred, risk = F.lower(F.col("prediction")), F.lower(F.col("risk_level"))
    return records.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(pred == "normal").alias("normal_records"),
        F.count_if(pred == "ddos").alias("ddos_records"),
        F.count_if(risk == "high").alias("high_risk_records"))


def active_alert_count(current_status: DataFrame) -> DataFrame:
    return current_status.agg(F.count_if(F.col("status").isin("NEW", "ACKNOWLEDGED")).alias("active_alerts"))


def dashboard_summary(records: DataFrame, alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Total, Normal, DDoS and HIGH record counts, and alerts still NEW or ACKNOWLEDGED."""
    current, _, _ = apply_alert_updates(alerts, updates)
    return traffic_counts(records).crossJoin(active_alert_count(current))


def prediction_breakdown(records: DataFrame) -> DataFrame:
    """DDoS and Normal record counts, omitting a class with no records."""
    pred = F.lower(F.col("prediction"))
    counts = records.agg(F.count_if(pred == "ddos").alias("DDoS"), F.count_if(pred == "normal").alias("Normal"))
    return (counts.unpivot([], ["DDoS", "Normal"], "prediction", "records")
            .where(F.col("records") > 0))


def risk_breakdown(records: DataFrame) -> DataFrame:
    """HIGH, MEDIUM and LOW counts, zero-filled; null or empty risk counts as LOW."""
    risk = F.upper(F.col("risk_level"))
    counts = records.agg(
        F.count_if(risk == "HIGH").alias("HIGH"),
        F.count_if(risk == "MEDIUM").alias("MEDIUM"),
        F.count_if((risk == "LOW") | F.col("risk_level").isNull() | (F.col("risk_level") == "")).alias("LOW"))
    return counts.unpivot([], ["HIGH", "MEDIUM", "LOW"], "risk_level", "records")


PROVENANCE_FIELDS = ("source_type", "traffic_source", "origin", "source_label")


def source_class(df: DataFrame) -> Column:
    """'live', 'sample' or 'unlabeled' from the first non-empty provenance field."""
    present = [F.when(F.col(c) != "", F.col(c)) for c in PROVENANCE_FIELDS if c in df.columns]
    text = F.lower(F.coalesce(*present)) if present else F.lit(None).cast("string")
    live = text.contains("live") | text.contains("wifi") | text.contains("wi-fi")
    sample = text.contains("sample") | text.contains("dataset") | text.contains("test") | text.contains("benchmark")
    return (F.when(F.coalesce(live, F.lit(False)), F.lit("live"))
             .when(F.coalesce(sample, F.lit(False)), F.lit("sample"))
             .otherwise(F.lit("unlabeled")))


def classify_provenance(records: DataFrame) -> DataFrame:
    return records.select("id", source_class(records).alias("source_class"))


def _term_match(term: str, columns: list[Column]) -> Column:
    if term == "":
        return F.lit(True)
    needle = term.lower()
    hits = [F.coalesce(F.lower(c).contains(F.lit(needle)), F.lit(False)) for c in columns]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def search_traffic(records: DataFrame, term: str = "", prediction: str = "ALL", risk: str = "ALL",
                   source: str = "ALL", page: int = 1, page_size: int = 10) -> DataFrame:
    """One page of matching records, newest first, with position and total_pages."""
    page, page_size = max(1, int(page)), max(1, int(page_size))
    cond = _term_match(term, [F.col("id").cast("string"), F.col("source_ip"), F.col("destination_ip"),
                              F.col("protocol")])
    if prediction != "ALL":
        cond = cond & F.coalesce(F.upper(F.col("prediction")) == F.lit(prediction), F.lit(False))
    if risk != "ALL":
        cond = cond & F.coalesce(F.upper(F.col("risk_level")) == F.lit(risk), F.lit(False))
    if source != "ALL":
        cond = cond & (source_class(records) == F.lit(source.lower()))
    matches = records.where(cond)
    order = [F.col("timestamp").desc(), F.col("id").desc()]
    offset = (page - 1) * page_size
    rows = matches.orderBy(*order).offset(offset).limit(page_size) if offset else \
        matches.orderBy(*order).limit(page_size)
    rows = rows.select((F.row_number().over(Window.orderBy(*order)) + offset).cast("long").alias("position"),
                       *records.columns)
    pages = matches.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / page_size)).cast("long")
                        .alias("total_pages"))
    return rows.crossJoin(pages).select("position", "total_pages", *records.columns)


def search_alerts(alerts: DataFrame, term: str = "", status: str = "ALL", risk: str = "ALL") -> DataFrame:
    """Alerts matching a case-blind substring and the status and risk filters."""
    cond = _term_match(term, [F.col("id").cast("string"), F.col("message"), F.col("source_ip"),
                              F.col("destination_ip")])
    if status != "ALL":
        cond = cond & F.coalesce(F.upper(F.col("status")) == F.lit(status), F.lit(False))
    if risk != "ALL":
        cond = cond & F.coalesce(F.upper(F.col("risk_level")) == F.lit(risk), F.lit(False))
    return alerts.where(cond)
