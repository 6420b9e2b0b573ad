"""Label encoding, feature extraction and example assembly from the catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.config import (
    ACTORS,
    BAG_VIEWS,
    GENRES,
    KEYWORDS,
    PLOT,
    VIEWS,
    Hashing,
    RunOptions,
    normalise_views,
)
from reeltag.functions.text import tokens
from reeltag.operators import coverage, features, labels
from reeltag.operators.examples import (
    compute_plot_idf,
    tfidf_values,
    build_title_vectors,
    explode_vectors,
)
from reeltag.operators.features import Idf
from reeltag.operators.lists import accepted, parse_lines
from reeltag.plans.classify import build_vectors
from reeltag.queries.inputs import load_run_inputs
from reeltag.sources.model_store import IdfStore
from reeltag.sources.storage import resolve_output_folder, write_table
from reeltag.sources.tables import read_catalogue, read_feed, read_genres

VIEW_TITLE_KEYS = ("view_name", "title")


def _read_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_catalogue(spark, data_dir, [PLOT]).rows(PLOT)


def _read_terms(spark: SparkSession, data_dir: str, views: Sequence[str]) -> DataFrame:
    return features.extract_view_terms(read_catalogue(spark, data_dir, views), views)


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid genre rows whose genre is in the vocabulary, for use as labels."""
    catalogue = read_catalogue(spark, data_dir, [GENRES])
    genres = read_genres(spark, data_dir)
    return labels.filter_genre_rows(catalogue, genres).withColumnRenamed(
        "content", "genre"
    )


def multi_hot_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a multi-hot label vector for each labelled title, in vocabulary order."""
    return labels.multi_hot_encode(
        read_catalogue(spark, data_dir, [GENRES]), read_genres(spark, data_dir)
    )


def binary_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a binary target per labelled title and genre; unlisted genres are negative."""
    catalogue = read_catalogue(spark, data_dir, [GENRES])
    genres = read_genres(spark, data_dir)
    return labels.build_one_vs_rest_labels(
        labels.multi_hot_encode(catalogue, genres), genres
    )


def sample_view_rows(
    spark: SparkSession, data_dir: str, rate: float = 0.5
) -> DataFrame:
    """The rows of each view that a trial run at this sampling rate would use."""
    catalogue = read_catalogue(spark, data_dir, VIEWS)
    return catalogue.sampled(rate, RunOptions.sample_seed).stacked(VIEWS)


def distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles in each view, including unlabelled ones."""
    return coverage.get_view_titles(read_catalogue(spark, data_dir, VIEWS), VIEWS)


def restrict_to_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.5
) -> DataFrame:
    """Return the label vectors of titles with at least one actor credit after sampling."""
    catalogue, options = load_run_inputs(spark, data_dir, views=[ACTORS])
    sampled_titles = coverage.get_view_titles(
        catalogue.sampled(rate, options.sample_seed), options.views
    )
    return labels.multi_hot_encode(catalogue, options.genres).join(
        sampled_titles, "title", "left_semi"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, train_share: float = RunOptions.train_share
) -> DataFrame:
    """Split complete examples deterministically into training and test sets."""
    return coverage.split_examples(
        *load_run_inputs(spark, data_dir, train_share=train_share)
    )


def tokenize_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each plot with the classifier's tokenizer and count the tokens."""
    tokenized = _read_plots(spark, data_dir).select(
        "title", tokens(F.col("content")).alias("tokens")
    )
    return tokenized.withColumn("n_tokens", F.size("tokens"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each title's plot terms by hash bucket, without building a vocabulary."""
    return features.count_hashed_terms(_read_terms(spark, data_dir, [PLOT]), ["title"])


def _persist_and_load_idf(
    spark: SparkSession, data_dir: str, output: str | None
) -> Idf:
    store = IdfStore(spark, f"{resolve_output_folder(spark, output)}/idf")
    store.save(Idf.fit(_read_plots(spark, data_dir)))
    return store.load()


def fit_plot_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the IDF of each plot bucket and save it with the document count to ``output/idf``."""
    return _persist_and_load_idf(spark, data_dir, output).table()


def min_doc_freq_idf(
    spark: SparkSession, data_dir: str, min_doc_freq: int = 2
) -> DataFrame:
    """Compute the IDF, zeroing buckets below ``min_doc_freq`` as too rare to generalise from."""
    idf = Idf.fit(_read_plots(spark, data_dir)).table(min_doc_freq)
    return idf.select(
        "bucket", "df", (F.col("df") < min_doc_freq).alias("muted"), "idf"
    )


def plot_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unnormalised TF-IDF vector of each title's plots."""
    plots = _read_plots(spark, data_dir)
    return Idf.fit(plots).transform(plots).drop("unseen")


def apply_idf_to_new_plots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Weight feed plots by the catalogue's stored IDF for compatibility with existing models."""
    feed_plots = accepted(parse_lines(read_feed(spark, data_dir, [PLOT])))
    return _persist_and_load_idf(spark, data_dir, output).transform(
        feed_plots, document="line_id"
    )


def collect_term_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each title's unhashed keywords and actors with their term counts."""
    return features.build_term_bags(
        _read_terms(spark, data_dir, BAG_VIEWS), VIEW_TITLE_KEYS
    )


def hashed_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each title's keywords and actors by hash bucket."""
    return features.count_hashed_terms(
        _read_terms(spark, data_dir, BAG_VIEWS), VIEW_TITLE_KEYS
    )


def binary_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's active keyword and actor buckets, ignoring term frequency."""
    return features.build_presence_vectors(
        _read_terms(spark, data_dir, BAG_VIEWS), VIEW_TITLE_KEYS
    )


def select_views(
    spark: SparkSession, data_dir: str, views: Sequence[str] = (ACTORS, PLOT)
) -> DataFrame:
    """Return the selected views' features in one table: TF-IDF for plots, counts otherwise."""
    return features.build_view_features(
        read_catalogue(spark, data_dir, normalise_views(views)), views
    )


def legacy_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build count vectors for all views using Java's string hash, matching Spark 1.x."""
    terms = _read_terms(spark, data_dir, VIEWS)
    return features.count_hashed_terms(terms, VIEW_TITLE_KEYS, Hashing("java"))


def assemble_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each complete title's labels and three feature vectors to ``output/examples``."""
    catalogue, options = load_run_inputs(spark, data_dir)
    vectors = build_vectors(catalogue, options)
    examples = vectors.filter("is_example").select(
        "title",
        "genre_flags",
        F.col(PLOT)["bucket"].alias("plot_buckets"),
        tfidf_values(compute_plot_idf(vectors, options)).alias("plot_values"),
        F.col(KEYWORDS)["bucket"].alias("keyword_buckets"),
        F.col(KEYWORDS)["value"].cast("array<bigint>").alias("keyword_counts"),
        F.col(ACTORS)["bucket"].alias("actor_buckets"),
        F.col(ACTORS)["value"].cast("array<bigint>").alias("actor_counts"),
    )
    return write_table(examples, f"{resolve_output_folder(spark, output)}/examples")


def common_cohort_features(
    spark: SparkSession, data_dir: str, views: Sequence[str] = BAG_VIEWS
) -> DataFrame:
    """Return term counts in ``views`` for titles with all three views, so runs share a cohort."""
    catalogue, options = load_run_inputs(
        spark, data_dir, views=views, required_views=VIEWS
    )
    cohort = build_title_vectors(catalogue, options).filter("is_example")
    return explode_vectors(cohort, options.views).withColumnRenamed(
        "value", "term_count"
    )
