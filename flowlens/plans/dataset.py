"""Dataset jobs: profiling labelled flow exports and preparing training tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import clean, profile
from flowlens.operators.clean import SAMPLE_CAP, SEED
from flowlens.session import checkpoint_root, scratch_path
from flowlens.sources.flow_csv import read_flow_csv
from flowlens.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_records")


def _training(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_flows")


def profile_files(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_files(_records(spark, root))


def profile_missing(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_missing(_records(spark, root))


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_duplicates(_records(spark, root))


def profile_labels(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_labels(_records(spark, root))


def profile_corpus(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_corpus(_records(spark, root))


def audit_dataset(spark: SparkSession, root: str) -> DataFrame:
    return profile.audit_dataset(_training(spark, root))


def inspect_records(records: DataFrame) -> DataFrame:
    """One report row per file: shape, column kinds, missing cells, duplicates, labels and a preview."""
    files = profile.profile_files(records)
    dups = profile.profile_duplicates(records).drop("rows")
    missing = (profile.profile_missing(records).where(F.col("source_file").isNotNull())
               .groupBy("source_file").agg(F.sum("missing_cells").alias("missing_cells")))
    labels = (profile.profile_labels(records).where(F.col("source_file").isNotNull())
              .groupBy("source_file").agg(F.map_from_entries(F.collect_list(F.struct("label", "rows")))
                                          .alias("label_counts")))
    # One row for each of the first three indexes, however often it is repeated.
    row = F.to_json(F.struct(*[c for c in records.columns if c != "source_file"]))
    first_rows = (records.withColumn("_index", F.col("row_index").try_cast("long")).where("_index between 0 and 2")
                  .groupBy("source_file", "_index").agg(F.min(row).alias("_row")))
    preview = first_rows.groupBy("source_file").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_index", "_row"))), lambda r: r["_row"]).alias("preview"))
    corpus = profile.profile_corpus(records)
    report = (files.join(dups, "source_file", "left").join(missing, "source_file", "left")
              .join(labels, "source_file", "left").join(preview, "source_file", "left")
              .withColumn("missing_cells", F.coalesce(F.col("missing_cells"), F.lit(0)).cast("long")))
    return report.crossJoin(corpus)


def inspect_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The whole inspection report over the labelled flow exports."""
    return inspect_records(_records(spark, root))


def binarize_label(spark: SparkSession, root: str) -> DataFrame:
    return clean.binarize_label(_records(spark, root)).select("source_file", "row_index", "label", "target")


def drop_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_identifiers(_records(spark, root))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return clean.coerce_numeric(clean.drop_identifiers(_records(spark, root)))


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return clean.empty_columns(clean.coerce_numeric(clean.drop_identifiers(_records(spark, root))))


def _coerced_kept(spark: SparkSession, root: str) -> DataFrame:
    coerced = clean.coerce_numeric(clean.drop_identifiers(_records(spark, root))).checkpoint(eager=True)
    kept, _ = clean.drop_empty_columns(coerced)
    return kept


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return clean.impute_median(_coerced_kept(spark, root)).report


def impute_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return clean.impute_median(_coerced_kept(spark, root), exact=False, relative_error=0.001).report


def balanced_sample(spark: SparkSession, root: str) -> DataFrame:
    return clean.balanced_sample(clean.binarize_label(_records(spark, root)), cap=SAMPLE_CAP, seed=SEED)


def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.shuffle_positions(_training(spark, root), "row_id", SEED)


def deduplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.deduplicate_rows(_training(spark, root))


def validate_training_table(spark: SparkSession, root: str) -> DataFrame:
    """All checks of the training table; raises when one fails."""
    checks = clean.validate_training_table(_training(spark, root))
    clean.require_valid(checks)
    return checks


@dataclass
class PreparedDataset:
    """The prepared training table with its counts and label inventory."""

    table: DataFrame
    counts: DataFrame
    labels: DataFrame


def prepare_records(records: DataFrame, cap: int = SAMPLE_CAP, seed: int = SEED,
                    exact_median: bool = True) -> PreparedDataset:
    """Labelled flow rows to a balanced, numeric, gap-free, shuffled training table.

    binarize -> drop identifiers -> balanced sample -> coerce -> drop empty
    columns -> median fill -> seeded shuffle.  The sample is checkpointed once so
    every later statistic reads the same rows, and the coerced sample once more so
    the text parsing runs a single time.
    """
    spark = records.sparkSession
    binarized = clean.binarize_label(records)
    sample = clean.balanced_sample(clean.drop_identifiers(binarized), cap=cap, seed=seed).checkpoint(eager=True)
    coerced = clean.coerce_numeric(sample).checkpoint(eager=True)
    infinite = clean.infinite_cells(sample).first()["infinite_cells"]
    kept, dropped = clean.drop_empty_columns(coerced)
    fill = clean.impute_median(kept, exact=exact_median)
    filled_cells = fill.report.agg(F.coalesce(F.sum("filled_cells"), F.lit(0))).first()[0]
    features = [c for c in fill.table.columns if c not in ("label", "target")]
    shuffled = clean.shuffle_rows(fill.table.select(*features, F.col("target").alias("label")), seed=seed)
    table = shuffled.orderBy("position").drop("position")
    per_class = {r["target"]: r["n"] for r in sample.groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    stats = records.agg(F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows_read")).first()
    counts = spark.createDataFrame(
        [(stats["files"], stats["rows_read"], per_class.get(0, 0), per_class.get(1, 0), len(dropped),
          ",".join(dropped), int(infinite), int(filled_cells))],
        "files bigint, rows_read bigint, benign_rows bigint, attack_rows bigint, dropped_columns int, "
        "dropped_column_names string, infinite_cells bigint, filled_cells bigint")
    return PreparedDataset(table, counts, clean.original_labels(records))


def write_prepared(prepared: PreparedDataset, out: str) -> None:
    """The training table as CSV, with its counts and original labels beside it."""
    for name, part in (("table", prepared.table), ("counts", prepared.counts), ("labels", prepared.labels)):
        part.write.mode("errorifexists").option("header", True).csv(f"{out}/{name}")


def prepare_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The prepared training table from the table of labelled flow records, also written to ``out``."""
    prepared = prepare_records(_records(spark, root))
    write_prepared(prepared, out or scratch_path(spark, "prepared-dataset"))
    return prepared.table


def prepare_exports(spark: SparkSession, exports: str, out: str | None = None) -> DataFrame:
    """The prepared training table from a folder of CSV exports, also written to ``out``.

    Files that can't be read are left out and listed with the reason in ``out``/unreadable.
    """
    out = out or scratch_path(spark, "prepared-dataset")
    found = read_flow_csv(spark, exports)
    found.unreadable.write.mode("errorifexists").option("header", True).csv(f"{out}/unreadable")
    if not found.table.columns[1:]:
        raise ValueError(f"no readable CSV export in {exports}")
    checkpoint_root(spark)
    # The text is parsed once; every later step reads the checkpoint.
    prepared = prepare_records(found.table.checkpoint())
    write_prepared(prepared, out)
    return prepared.table
