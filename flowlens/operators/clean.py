"""Cleaning and sampling of labelled flow tables into training tables.

The steps are DataFrame transforms; statistics they need (class counts, column
counts, medians) come from single aggregates, and sampling and shuffling use
seeded hash keys so that results never depend on partitioning or file order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.ip import let

from flowlens.functions.numeric import DECIMAL_PATTERN, INFINITY_PATTERN, is_finite
from flowlens.functions.stats import approx_medians, exact_medians, positions, seeded_key
from flowlens.functions.text import strip_ws
from flowlens.operators.profile import FILE_COL, label_column
from flowlens.schemas import IDENTIFIER_COLUMNS

SAMPLE_CAP = 50_000
SEED = 42
DROPPED_IDENTIFIERS = [c for c in IDENTIFIER_COLUMNS if c != "protocol"] + [FILE_COL]


def binarize_label(records: DataFrame, out: str = "target") -> DataFrame:
    """Add ``out``: 0 when the trimmed, upper-cased label is BENIGN, else 1 (null included)."""
    label = label_column(records, ("label",))
    benign = F.coalesce(F.upper(strip_ws(F.col(label))) == "BENIGN", F.lit(False))
    return records.withColumn(out, F.when(benign, F.lit(0)).otherwise(F.lit(1)).cast("int"))


def original_labels(records: DataFrame) -> DataFrame:
    """The distinct original label texts, null included, with their row counts."""
    label = label_column(records, ("label",))
    return records.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def null_label_count(records: DataFrame) -> int:
    label = label_column(records, ("label",))
    return records.where(F.col(label).isNull()).count()


def drop_identifiers(records: DataFrame) -> DataFrame:
    """Remove row index, flow id, addresses, ports, timestamp and the file path, when present."""
    return records.drop(*[c for c in DROPPED_IDENTIFIERS if c in records.columns])


def feature_columns(df: DataFrame, exclude=("label", "target", "row_id")) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def coerce_numeric(df: DataFrame, keep=("label", "target")) -> DataFrame:
    """Every other column as double: plain decimal text reads as its value; anything else,
    infinities included, becomes null."""
    cols = []
    for c in df.columns:
        if c in keep:
            cols.append(F.col(c))
            continue
        cols.append(_strict_double(F.col(c)).alias(c))
    return df.select(*cols)


def _strict_double(col: Column) -> Column:
    """Trimmed plain decimal text as a finite double, else null; text and value bound once."""
    def with_text(t: Column) -> Column:
        return let(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")),
                   lambda v: F.when(is_finite(v), v))
    return let(strip_ws(col.cast("string")), with_text)


def infinite_cells(df: DataFrame, keep=("label", "target")) -> DataFrame:
    """One row: cells spelled as an infinity, or too large for a double, that coercion nulls."""
    terms = []
    for c in df.columns:
        if c in keep:
            continue
        text = strip_ws(F.col(c).cast("string"))
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        terms.append(F.count_if(text.rlike(INFINITY_PATTERN) | (F.abs(value) == F.lit(float("inf")))))
    total = sum(terms) if terms else F.lit(0)
    return df.agg(total.cast("long").alias("infinite_cells"))


def empty_columns(coerced: DataFrame, keep=("label", "target")) -> DataFrame:
    """Per numeric column: non-null cells and whether the column is dropped as empty."""
    cols = [c for c in coerced.columns if c not in keep]
    counts = coerced.agg(*[F.count(F.col(c)).alias(c) for c in cols])
    return (counts.unpivot([], cols, "column_name", "non_null_cells")
            .select("column_name", F.col("non_null_cells").cast("long"), (F.col("non_null_cells") == 0).alias("dropped")))


def drop_empty_columns(coerced: DataFrame, keep=("label", "target")) -> tuple[DataFrame, list[str]]:
    report = empty_columns(coerced, keep).where(F.col("dropped")).collect()
    dropped = [r["column_name"] for r in report]
    return coerced.drop(*dropped), dropped


@dataclass
class MedianFill:
    """Per-column medians and fill counts, and the table with gaps filled."""

    table: DataFrame
    report: DataFrame


def impute_median(df: DataFrame, keep=("label", "target"), exact: bool = True,
                  relative_error: float = 0.001) -> MedianFill:
    """Fill nulls with the column median (exact, or approximate with a rank error), 0 if none."""
    cols = [c for c in df.columns if c not in keep]
    medians = exact_medians(df, cols) if exact else approx_medians(df, cols, relative_error)
    fill = {c: (0.0 if medians[c] is None else medians[c]) for c in cols}
    filled = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first() if cols else None
    spark = df.sparkSession
    report = spark.createDataFrame([(c, float(fill[c]), int(filled[c])) for c in cols],
                                   "column_name string, median double, filled_cells bigint")
    table = df.select(*[F.coalesce(F.col(c), F.lit(fill[c])).alias(c) if c in fill else F.col(c) for c in df.columns])
    return MedianFill(table, report)


def _with_copy_index(df: DataFrame, copy_col: str = "_copy") -> DataFrame:
    """Give every row of a group of identical rows its own index, so copies are distinct."""
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    return grouped.withColumn(copy_col, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1))).drop("_m")


def balanced_sample(binarized: DataFrame, target: str = "target", cap: int = SAMPLE_CAP,
                    seed: int = SEED) -> DataFrame:
    """At most ``cap`` rows per class, uniform without replacement; smaller classes kept whole.

    Each row copy gets a seeded key.  A class over the cap is first thinned to a
    little more than ``cap`` rows by a key threshold (a filter, no shuffle), and
    the ``cap`` lowest keys are then taken by position; the threshold is raised
    and the step repeated in the rare case too few rows pass.
    """
    counts = {r[target]: r["n"] for r in binarized.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
    small = [c for c, n in counts.items() if n <= cap]
    big = {c: n for c, n in counts.items() if n > cap}
    parts = [binarized.where(F.col(target).isin(small))] if small else []
    if big:
        cols = binarized.columns
        copies = _with_copy_index(binarized.where(F.col(target).isin(list(big))))
        keyed = copies.withColumn("_u", seeded_key(seed, *cols, "_copy").cast("double") / 2.0 ** 64 + 0.5)
        slack = 1.0
        while True:
            quota = {c: min(1.0, slack * (cap + 6 * math.sqrt(cap) + 100) / n) for c, n in big.items()}
            cond = None
            for c, q in quota.items():
                term = (F.col(target) == c) & (F.col("_u") < q)
                cond = term if cond is None else cond | term
            kept = keyed.where(cond)
            got = {r[target]: r["n"] for r in kept.groupBy(target).agg(F.count(F.lit(1)).alias("n")).collect()}
            if all(got.get(c, 0) >= cap for c in big):
                break
            slack *= 2
        ranked = positions(kept, F.col("_u"), [target], tie_cols=cols + ["_copy"], out="_pos")
        parts.append(ranked.where(F.col("_pos") < cap).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shuffle_positions(table: DataFrame, id_col: str = "row_id", seed: int = SEED) -> DataFrame:
    """(id, position): a seeded uniformly random permutation of the rows."""
    return positions(table.select(id_col), seeded_key(seed, F.col(id_col)), tie_cols=[id_col]) \
        .select(id_col, "position")


def shuffle_rows(table: DataFrame, seed: int = SEED, tie_cols: list[str] | None = None) -> DataFrame:
    """All rows with a ``position`` column giving their place in a seeded random order."""
    cols = tie_cols or table.columns
    return positions(table, seeded_key(seed, *cols), tie_cols=cols)


def deduplicate_rows(table: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per group of rows equal in every column but ``id_col``: the lowest id's row.

    Grouping treats null as equal to null, NaN to NaN and 0.0 to -0.0; the kept
    row's values are returned unchanged.
    """
    others = [c for c in table.columns if c != id_col]
    kept = table.groupBy(*others).agg(F.min_by(F.struct(*table.columns), F.col(id_col)).alias("_row"))
    return kept.select("_row.*")


def dedup_counts(table: DataFrame, deduped: DataFrame) -> DataFrame:
    before = table.agg(F.count(F.lit(1)).alias("rows_before"))
    after = deduped.agg(F.count(F.lit(1)).alias("rows_after"))
    return before.crossJoin(after)


class ValidationError(ValueError):
    """A training table failed one or more checks."""


def validate_training_table(table: DataFrame, label_col: str = "label", id_col: str = "row_id",
                            min_rows_per_class: int = 5) -> DataFrame:
    """One row per check: (check, passed, detail), in a fixed order."""
    spark = table.sparkSession
    rows = []
    present = label_col in table.columns
    rows.append(("label_present", present, f"label column '{label_col}'" + ("" if present else " missing")))
    features = [f for f in table.schema.fields if f.name not in (label_col, id_col)]
    if present:
        stats = table.agg(F.count_if(F.col(label_col).isNull()).alias("nulls"),
                          F.count_if(~F.col(label_col).isin(0, 1)).alias("bad"),
                          F.count_if(F.col(label_col) == 0).alias("n0"),
                          F.count_if(F.col(label_col) == 1).alias("n1")).first()
        rows.append(("label_not_null", stats["nulls"] == 0, f"{stats['nulls']} null labels"))
        rows.append(("label_binary", stats["bad"] == 0, f"{stats['bad']} labels outside 0/1"))
        ok = stats["n0"] >= min_rows_per_class and stats["n1"] >= min_rows_per_class
        rows.append(("min_rows_per_class", ok, f"class 0: {stats['n0']}, class 1: {stats['n1']}"))
    else:
        for name in ("label_not_null", "label_binary", "min_rows_per_class"):
            rows.append((name, False, "no label column"))
    numeric_types = ("double", "float", "int", "bigint", "smallint", "tinyint", "decimal", "boolean")
    textual = [f.name for f in features if not f.dataType.simpleString().startswith(numeric_types)]
    bad_text = []
    if textual:
        counts = table.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull()).alias(c)
                             for c in textual],
                           *[F.count(F.col(c)).alias(f"_n_{c}") for c in textual]).first()
        bad_text = [c for c in textual if counts[f"_n_{c}"] > 0 and counts[c] == counts[f"_n_{c}"]]
    rows.append(("numeric_features", not bad_text,
                 "wholly non-numeric: " + ", ".join(bad_text) if bad_text else f"{len(features)} features"))
    return spark.createDataFrame(rows, "check string, passed boolean, detail string")


def require_valid(checks: DataFrame) -> None:
    """Raise :class:`ValidationError` naming every failed check."""
    failed = [r["check"] for r in checks.collect() if not r["passed"]]
    if failed:
        raise ValidationError("training table failed: " + ", ".join(failed))
