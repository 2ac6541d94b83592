"""Validating, aligning and scoring submitted feature rows.

Payloads are parsed into VARIANT values so each value keeps its JSON type.
Python-style payloads may carry bare ``NaN`` / ``Infinity`` literals, which are
not JSON; they are quoted with a marker first and then read back as numbers.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.ip import let
from flowlens.operators.traffic import NON_FINITE_MARK, accept_repeated_keys, json_field, json_kind, number_of_text, parse_document
from flowlens.schemas import FEATURES

# Everything up to the next bare literal, taking quoted strings as a whole, then the literal.
_BARE_NON_FINITE = r'\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|-(?!Infinity))*+)(-?Infinity|NaN)'
# The marker as a JSON escape inside a regex replacement (a backslash is doubled there).
_ESCAPED_MARK = "\\\\u0000"


def parse_payload(text: Column) -> Column:
    """VARIANT of a JSON text, tolerating bare NaN and Infinity literals; null when malformed."""
    quoted = F.regexp_replace(text, _BARE_NON_FINITE, '$1"' + _ESCAPED_MARK + '$2"')
    return parse_document(quoted)


def _feature_value(value: Column) -> Column:
    """struct(state, value): state is ok, missing, null or non_numeric; value a double."""
    kind = json_kind(value)
    text = F.try_variant_get(value, "$", "string")
    marked = (kind == "string") & text.startswith(NON_FINITE_MARK)
    bare = F.substring(text, 2, 16)
    number = (F.when(kind == "number", F.try_variant_get(value, "$", "double"))
               .when(marked, bare.try_cast("double"))
               .when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("double"))
               .when(kind == "string", number_of_text(text)))
    state = (F.when(kind == "absent", F.lit("missing"))
              .when(kind == "null", F.lit("null"))
              .when(number.isNull(), F.lit("non_numeric"))
              .otherwise(F.lit("ok")))
    return F.struct(state.alias("state"), number.alias("value"))


def _cells(payload: Column) -> Column:
    """struct(is_obj, f0..f19) for a payload text, each f_i a struct(state, value).

    Features are read from a nested ``features`` object when present, else from
    the top level.  Built as one expression with every intermediate bound once.
    """
    def with_doc(doc: Column) -> Column:
        is_obj = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
        nested = json_field(doc, "features")
        obj = F.when(json_kind(nested) == "object", nested).otherwise(doc)

        def with_obj(o: Column) -> Column:
            fields = [let(json_field(o, d), _feature_value).alias(f"f{i}") for i, (d, _) in enumerate(FEATURES)]
            return F.struct(is_obj.alias("is_obj"), *fields)

        return let(obj, with_obj)

    return let(parse_payload(payload), with_doc)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _checked(payload: Column) -> Column:
    """struct(error, v0..v19): the validation error (null when accepted) and the values."""
    def with_cells(s: Column) -> Column:
        missing = F.array_compact(F.array(*[F.when(s[f"f{i}"]["state"] == "missing", F.lit(d))
                                            for i, (d, _) in enumerate(FEATURES)]))
        bad = [F.when(s[f"f{i}"]["state"] == "null", F.lit(f"{d}: null"))
                .when(s[f"f{i}"]["state"] == "non_numeric", F.lit(f"{d}: not numeric"))
                .when(~_finite(s[f"f{i}"]["value"]), F.lit(f"{d}: not finite"))
               for i, (d, _) in enumerate(FEATURES)]
        error = (F.when(~s["is_obj"], F.lit("not_object"))
                  .when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ", ")))
                  .otherwise(F.coalesce(*bad)))
        return F.struct(error.alias("error"), *[s[f"f{i}"]["value"].alias(f"v{i}") for i in range(len(FEATURES))])

    return let(_cells(payload), with_cells)


def feature_verdicts(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Whether each payload can be scored and, if not, why: accepted, reason, names and vector.

    reason is not_object, missing (names lists all absent features), or null,
    not_numeric, nan or infinite for the first feature, in canonical order, that fails.
    """
    def with_cells(s: Column) -> Column:
        absent = F.array_compact(F.array(*[F.when(s[f"f{i}"]["state"] == "missing", F.lit(d)) for i, (d, _) in enumerate(FEATURES)]))
        def failing(i: int, name: str) -> Column:
            state, value = s[f"f{i}"]["state"], s[f"f{i}"]["value"]
            why = (F.when(state == "null", "null").when(state == "non_numeric", "not_numeric")
                    .when(F.isnan(value), "nan").when(F.abs(value) == float("inf"), "infinite"))
            return F.when(why.isNotNull(), F.struct(why.alias("reason"), F.array(F.lit(name)).alias("names")))
        nothing = F.array().cast("array<string>")
        verdict = (F.when(~s["is_obj"], F.struct(F.lit("not_object").alias("reason"), nothing.alias("names")))
                    .when(F.size(absent) > 0, F.struct(F.lit("missing").alias("reason"), absent.alias("names")))
                    .otherwise(F.coalesce(*[failing(i, d) for i, (d, _) in enumerate(FEATURES)],
                                          F.struct(F.lit(None).cast("string").alias("reason"), nothing.alias("names")))))
        return F.struct(verdict.alias("verdict"), F.array(*[s[f"f{i}"]["value"] for i in range(len(FEATURES))]).alias("vector"))

    df = accept_repeated_keys(payloads).withColumn("_fv", let(_cells(F.col(payload_col)), with_cells))
    reason = F.col("_fv.verdict.reason")
    return df.select(*[c for c in payloads.columns if c != payload_col], reason.isNull().alias("accepted"), reason.alias("reason"),
                     F.col("_fv.verdict.names").alias("names"), F.when(reason.isNull(), F.col("_fv.vector")).alias("vector"))


def validate_features(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``ok``, ``error`` and the 20 feature columns (canonical names) as doubles.

    All missing names are reported together; otherwise the first feature, in
    canonical order, that is null, non-numeric, NaN or infinite.
    """
    df = accept_repeated_keys(payloads).withColumn("_chk", _checked(F.col(payload_col)))
    return df.select(*payloads.columns, F.col("_chk.error").alias("error"),
                     F.col("_chk.error").isNull().alias("ok"),
                     *[F.col(f"_chk.v{i}").alias(name) for i, (_, name) in enumerate(FEATURES)])


def align_features(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """``ok``, the 20-value ``vector`` in canonical order (NaN and infinities as 0) and ``error``."""
    def with_cells(s: Column) -> Column:
        first_bad = F.coalesce(*[F.when(s[f"f{i}"]["state"] != "ok", F.lit(d)) for i, (d, _) in enumerate(FEATURES)])
        error = F.when(~s["is_obj"], F.lit("not_object")).otherwise(first_bad)
        vector = F.array(*[F.when(_finite(s[f"f{i}"]["value"]), s[f"f{i}"]["value"]).otherwise(F.lit(0.0))
                           for i in range(len(FEATURES))])
        return F.struct(error.alias("error"), F.when(error.isNull(), vector).alias("vector"))

    df = accept_repeated_keys(payloads).withColumn("_al", let(_cells(F.col(payload_col)), with_cells))
    keep = [c for c in payloads.columns if c != payload_col]
    return df.select(*keep, F.col("_al.error").isNull().alias("ok"), F.col("_al.vector").alias("vector"),
                     F.col("_al.error").alias("error"))


def align_with_medians(payloads: DataFrame, medians: dict[str, float], payload_col: str = "payload") -> DataFrame:
    """Per object payload: the 20 values with absent, null, junk, NaN and infinite ones
    replaced by the training medians, and how many were replaced."""
    def with_cells(s: Column) -> Column:
        vals, filled = [], []
        for i, (_, name) in enumerate(FEATURES):
            v = s[f"f{i}"]["value"]
            good = (s[f"f{i}"]["state"] == "ok") & _finite(v)
            vals.append(F.when(good, v).otherwise(F.lit(float(medians.get(name) or 0.0))))
            filled.append(F.when(good, F.lit(0)).otherwise(F.lit(1)))
        total = filled[0]
        for f in filled[1:]:
            total = total + f
        return F.struct(s["is_obj"].alias("is_obj"), F.array(*vals).alias("vector"), total.alias("filled"))

    df = accept_repeated_keys(payloads).withColumn("_am", let(_cells(F.col(payload_col)), with_cells))
    keep = [c for c in payloads.columns if c != payload_col]
    return df.where(F.col("_am.is_obj")).select(*keep, F.col("_am.vector").alias("vector"),
                                                F.col("_am.filled").cast("int").alias("filled"))


def verdict_columns(df: DataFrame, probability_col: str = "probability", prediction_col: str = "prediction") -> DataFrame:
    """Label, Normal/DDoS prediction, LOW/HIGH risk, confidence and both probabilities."""
    probs = vector_to_array(F.col(probability_col))
    label = F.col(prediction_col).cast("int")
    confidence = F.when(label == 0, probs[0]).when(label == 1, probs[1])
    out = (df.withColumn("prob_normal", probs[0]).withColumn("prob_ddos", probs[1])
             .withColumn("confidence", F.round(confidence, 4))
             .withColumn("label", label))
    lab = F.col("label")
    return (out.withColumn("prediction", F.when(lab == 0, "Normal").when(lab == 1, "DDoS").otherwise("Unknown"))
               .withColumn("risk_level", F.when(lab == 0, "LOW").when(lab == 1, "HIGH").otherwise("UNKNOWN")))
