"""Profiling of labelled flow exports and training tables.

Every profile is one grouped aggregate over the table (all columns at once) and,
where a per-column view is wanted, an ``unpivot`` of that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.text import strip_ws
from flowlens.schemas import IDENTIFIER_COLUMNS

# Cell texts read as missing, as a CSV reader's default NA markers.
MISSING_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                  "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]
NUMERIC_CELL = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
LABEL_NAME_HINTS = ("label", "attack", "class")
FILE_COL = "source_file"


def is_missing(col: Column) -> Column:
    return col.isNull() | col.isin(*MISSING_TOKENS)


def label_column(df: DataFrame, hints=LABEL_NAME_HINTS) -> str | None:
    """The last column whose name contains one of ``hints``, in any case."""
    found = [c for c in df.columns if any(h in c.lower() for h in hints)]
    return found[-1] if found else None


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != FILE_COL]


def profile_files(records: DataFrame) -> DataFrame:
    """Per file: rows and how many columns hold numbers, text or nothing."""
    cols = data_columns(records)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        present = ~is_missing(F.col(c))
        aggs.append(F.count_if(present).alias(f"p{i}"))
        aggs.append(F.count_if(present & strip_ws(F.col(c)).rlike(NUMERIC_CELL)).alias(f"q{i}"))
    per_file = records.groupBy(FILE_COL).agg(*aggs)
    empty = sum((F.col(f"p{i}") == 0).cast("int") for i in range(len(cols)))
    numeric = sum(((F.col(f"p{i}") > 0) & (F.col(f"q{i}") == F.col(f"p{i}"))).cast("int") for i in range(len(cols)))
    return per_file.select(FILE_COL, "rows", numeric.cast("int").alias("numeric_columns"),
                           (F.lit(len(cols)) - numeric - empty).cast("int").alias("text_columns"),
                           empty.cast("int").alias("empty_columns"))


def profile_missing(records: DataFrame) -> DataFrame:
    """Missing cells per (file, column), non-zero only, plus per-column totals (file null)."""
    cols = data_columns(records)
    per_file = records.groupBy(FILE_COL).agg(*[F.count_if(is_missing(F.col(c))).alias(c) for c in cols])
    long = per_file.unpivot([FILE_COL], cols, "column_name", "missing_cells")
    totals = long.groupBy("column_name").agg(F.sum("missing_cells").alias("missing_cells")) \
        .select(F.lit(None).cast("string").alias(FILE_COL), "column_name", "missing_cells")
    return long.unionByName(totals).where(F.col("missing_cells") > 0) \
        .select(FILE_COL, "column_name", F.col("missing_cells").cast("long"))


def _distinct_rows(records: DataFrame, cols: list[str]) -> DataFrame:
    return records.groupBy(FILE_COL, *cols).agg(F.count(F.lit(1)).alias("_copies")) \
        .groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("_distinct"))


def profile_duplicates(records: DataFrame) -> DataFrame:
    """Rows beyond the first copy per file, over whole rows and over features plus label."""
    cols = data_columns(records)
    features = [c for c in cols if c not in IDENTIFIER_COLUMNS]
    rows = records.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("rows"))
    exact = _distinct_rows(records, cols).withColumnRenamed("_distinct", "_exact")
    feat = _distinct_rows(records, features).withColumnRenamed("_distinct", "_feat")
    return (rows.join(exact, FILE_COL).join(feat, FILE_COL)
            .select(FILE_COL, "rows", (F.col("rows") - F.col("_exact")).alias("exact_duplicate_rows"),
                    (F.col("rows") - F.col("_feat")).alias("feature_duplicate_rows")))


def profile_labels(records: DataFrame) -> DataFrame:
    """Rows per trimmed label per file, plus per-label totals (file null)."""
    label = label_column(records)
    trimmed = records.where(F.col(label).isNotNull()).select(FILE_COL, strip_ws(F.col(label)).alias("label"))
    per_file = trimmed.groupBy(FILE_COL, "label").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_file.groupBy("label").agg(F.sum("rows").alias("rows")) \
        .select(F.lit(None).cast("string").alias(FILE_COL), "label", "rows")
    return per_file.unionByName(totals).select(FILE_COL, "label", F.col("rows").cast("long"))


def profile_corpus(records: DataFrame) -> DataFrame:
    """Whether benign and attack rows exist, and the sorted attack types."""
    label = label_column(records)
    labels = (records.where(F.col(label).isNotNull()).select(strip_ws(F.col(label)).alias("label"))
              .distinct())
    benign = F.lower(F.col("label")).contains("benign")
    agg = labels.agg(F.coalesce(F.bool_or(benign), F.lit(False)).alias("has_benign"),
                     F.coalesce(F.bool_or(~benign), F.lit(False)).alias("has_attack"),
                     F.array_sort(F.collect_list(F.when(~benign, F.col("label")))).alias("attack_types"))
    return agg.select("has_benign", "has_attack", "attack_types",
                      (F.size("attack_types") > 1).alias("multiple_attack_types"))


def audit_dataset(table: DataFrame, id_col: str = "row_id", label_col: str = "label") -> DataFrame:
    """Shape, class counts and shares, and missing and infinite cell counts."""
    feats = [c for c in table.columns if c not in (id_col, label_col)]
    inf = F.lit(float("inf"))
    missing = sum(F.count_if(F.col(c).isNull() | F.isnan(F.col(c))) for c in feats) if feats else F.lit(0)
    infinite = sum(F.count_if(F.abs(F.col(c)) == inf) for c in feats) if feats else F.lit(0)
    agg = table.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col(label_col) == 0).alias("benign_rows"),
                    F.count_if(F.col(label_col) == 1).alias("attack_rows"),
                    missing.alias("missing_cells"), infinite.alias("infinite_cells"))
    return agg.select("rows", F.lit(len(feats)).cast("int").alias("feature_columns"), "benign_rows", "attack_rows",
                      F.try_divide(F.col("benign_rows").cast("double"), F.col("rows").cast("double")).alias("benign_share"),
                      F.try_divide(F.col("attack_rows").cast("double"), F.col("rows").cast("double")).alias("attack_share"),
                      F.col("missing_cells").cast("long"), F.col("infinite_cells").cast("long"))

