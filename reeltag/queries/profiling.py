"""Queries that profile the catalogue before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltag.config import ACTORS, GENRES, VIEWS
from reeltag.operators import coverage, genre_profile, term_profile
from reeltag.operators.features import extract_view_terms
from reeltag.queries.inputs import load_run_inputs
from reeltag.sources.tables import read_catalogue, read_genres


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles per genre and flag genres frequent and meaningful enough to classify."""
    return genre_profile.compute_genre_distribution(
        read_catalogue(spark, data_dir, [GENRES])
    )


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise genre co-occurrence to identify genres that are hard to distinguish."""
    catalogue = read_catalogue(spark, data_dir, [GENRES])
    return genre_profile.overlap(catalogue, read_genres(spark, data_dir))


def actor_genre_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each actor's affinity for a single genre, the signal the actor view relies on."""
    catalogue = read_catalogue(spark, data_dir, [ACTORS, GENRES])
    return genre_profile.compute_actor_genre_affinity(
        catalogue, read_genres(spark, data_dir)
    )


def view_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled titles available for each combination of views."""
    return coverage.count_view_sets(*load_run_inputs(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles at each pipeline stage for a full run and a 50% row sample."""
    return coverage.count_stages(*load_run_inputs(spark, data_dir), percents=(100, 50))


def audit_title_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlabelled titles and flag join key mismatches caused only by case or spaces."""
    return coverage.find_unlabelled_titles(*load_run_inputs(spark, data_dir))


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count term hash collisions at widths of 16 to 22 bits to help choose the hash width."""
    terms = extract_view_terms(read_catalogue(spark, data_dir, VIEWS), VIEWS)
    return term_profile.count_hash_collisions(terms)


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per view and genre, for sizing the models."""
    return term_profile.estimate_vocabulary_sizes(*load_run_inputs(spark, data_dir))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with a frequency of at least 0.2% in a view, without counting every term."""
    terms = extract_view_terms(read_catalogue(spark, data_dir, VIEWS), VIEWS)
    return term_profile.find_frequent_terms(terms)


def approx_bag_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the term count per title in each view, for spotting outliers."""
    return term_profile.estimate_bag_size_quantiles(
        read_catalogue(spark, data_dir, VIEWS), VIEWS
    )
