"""Queries over the stored reports of previous iteration sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.operators import history, reports
from reeltag.operators.joins import LookupTable
from reeltag.plans.experiments import bundle_runs, collate_sweeps
from reeltag.sources.storage import resolve_output_folder
from reeltag.sources.tables import read_genres, read_table
from reeltag.sources.textfiles import scan_run_files


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extract_run_lines(read_table(spark, data_dir, "run_reports"))


def read_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored CSV reports into a typed table with one row per run and genre."""
    return reports.parse_genre_lines(
        _lines(spark, data_dir), read_genres(spark, data_dir)
    )


def collate_run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pivot each sweep for charting, with eight metrics per genre and one column per run."""
    run_reports = read_table(spark, data_dir, "run_reports")
    return collate_sweeps(
        run_reports, read_genres(spark, data_dir), resolve_output_folder(spark, output)
    )


def bundle_run_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Concatenate each run's reports into a text file under ``output/sweeps`` and read it back."""
    run_reports = read_table(spark, data_dir, "run_reports")
    root = f"{resolve_output_folder(spark, output)}/sweeps"
    # Experiment names are arbitrary, so truncate and sanitise them for use in folder names.
    slug = F.regexp_replace(F.left("experiment", F.lit(40)), r"\W", "_")
    folder = F.concat_ws("-", F.lit("sweep"), slug, F.md5("experiment"))
    bundle_runs(
        run_reports.withColumn("sweep_folder", F.concat(F.lit(f"{root}/"), folder)),
        root,
    )
    experiment_lookup = LookupTable(
        run_reports.select(folder.alias("folder"), "experiment").distinct(), ["folder"]
    )
    lines = reports.extract_run_lines(scan_run_files(spark, root)).withColumnRenamed(
        "experiment", "folder"
    )
    return experiment_lookup.join(lines, "line_no").selectExpr(
        "experiment",
        "iterations",
        "file_name AS run_file",
        "line_no AS line_pos",
        "line_text",
    )


def exact_match_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's exact-match rate by iteration count, flagging the best run."""
    return history.exact_match_progress(_lines(spark, data_dir))


def audit_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored runs whose reports are invalid or miscount correct predictions."""
    return history.audit_runs(_lines(spark, data_dir), read_genres(spark, data_dir))


def best_iterations_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each genre's lowest-error iteration count and the earliest within 5% of that error."""
    return history.best_iterations(read_run_reports(spark, data_dir))


def error_oscillation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each genre's false positives and false negatives oscillate across runs."""
    return history.oscillation(read_run_reports(spark, data_dir))


def read_detail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title's correct, missed and extra genres from the stored detailed reports."""
    return reports.parse_detail_lines(_lines(spark, data_dir))


def genre_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one genre was predicted in place of another, per stored run."""
    return history.confusions(read_detail_lines(spark, data_dir))
