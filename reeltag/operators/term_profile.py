"""Per-view term statistics, for sizing models before training and interpreting them afterwards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import EPSILON, PLOT, RunOptions
from reeltag.functions.genres import index_to_genre
from reeltag.functions.hashing import hash_bucket, md5_hash
from reeltag.functions.text import tokens
from reeltag.operators.features import explode_terms, extract_view_terms
from reeltag.operators.joins import salted_join
from reeltag.operators.labels import get_genre_positions
from reeltag.runtime import union_all
from reeltag.sources.storage import checkpoint

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15

# Frequent-term sketches are pre-aggregated into this many shards to avoid a single-task merge.
SKETCH_SHARDS = 256


def count_term_occurrences(terms: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term`` per ``view_name``."""
    return terms.groupBy("view_name", "term").agg(F.count("*").alias("occurrences"))


def count_hash_collisions(
    terms: DataFrame, widths: Sequence[int] = (16, 18, 20, 22)
) -> DataFrame:
    """Count the distinct terms that share a hash bucket, per view and hash width in ``bits``."""
    hashes = count_term_occurrences(terms).withColumn("hash", md5_hash(F.col("term")))
    bucket = F.col("hash") % F.expr("shiftleft(1L, bits)")
    bucket_stats = (
        hashes.withColumn("bits", F.explode(F.lit(list(widths))))
        .groupBy("view_name", "bits", bucket)
        .agg(F.count("*").alias("load"), F.sum("occurrences").alias("occurrences"))
    )
    has_collision = (F.col("load") > 1).cast("long")
    return bucket_stats.groupBy("view_name", "bits").agg(
        F.sum("load").alias("n_terms"),
        F.count("*").alias("n_buckets"),
        F.sum(has_collision * F.col("load")).alias("n_colliding"),
        F.max("load").alias("max_load"),
        (F.sum(has_collision * F.col("occurrences")) / F.sum("occurrences")).alias(
            "colliding_share"
        ),
    )


def estimate_vocabulary_sizes(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """Estimate the number of distinct terms (``n_terms``) per view and genre.

    ``Total`` covers all titles in the view. Labels are joined before plots are tokenized, so only
    fixed-size sketches are shuffled after the join.
    """
    genres = options.genres
    labels = get_genre_positions(catalogue, genres)
    genre_indices = F.array_append(
        F.coalesce("positions", F.array().cast("array<int>")), len(genres)
    )
    # Sketch the term hashes because the HLL sketch would ignore the empty token.
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("hash", SKETCH_BITS)).alias(
        "n_terms"
    )

    def estimate_for_view(view: str) -> DataFrame:
        rows = salted_join(
            catalogue.rows(view).distinct(), labels, ["title"], "content", "left"
        )
        terms = explode_terms(
            rows.select("content", genre_indices.alias("slots")), view
        )
        hashes = terms.select(
            F.xxhash64("term").alias("hash"), F.explode("slots").alias("slot")
        )
        genre = index_to_genre(F.col("slot"), genres).alias("genre")
        sizes = hashes.groupBy("slot").agg(estimate)
        return sizes.select(F.lit(view).alias("view_name"), genre, "n_terms")

    return union_all(map(estimate_for_view, options.views))


def find_frequent_terms(terms: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find terms that make up at least ``min_support`` of their view's ``n_total`` occurrences.

    Frequent-item sketches are built in a single pass. The error in ``n_estimate`` is less than a
    quarter of the threshold. There are no false negatives, and no term below half the threshold
    is returned.
    """
    n_tracked = math.ceil(16 / min_support)
    n_reported = math.ceil(2 / min_support)
    sharded_terms = terms.withColumn("shard", F.spark_partition_id() % SKETCH_SHARDS)
    shard_sketches = sharded_terms.groupBy("view_name", "shard").agg(
        F.expr(f"approx_top_k_accumulate(term, {n_tracked})").alias("sketch"),
        F.count("*").alias("n_total"),
    )
    view_sketches = shard_sketches.groupBy("view_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
        F.sum("n_total").alias("n_total"),
    )
    top_terms = F.inline(F.expr(f"approx_top_k_estimate(sketch, {n_reported})"))
    candidates = view_sketches.select(
        "view_name", top_terms.alias("term", "n_estimate"), "n_total"
    )
    return candidates.filter(
        F.col("n_estimate") >= 0.75 * min_support * F.col("n_total")
    )


def estimate_bag_size_quantiles(
    catalogue: Catalogue,
    views: Sequence[str],
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate each view's percentiles (``pct``) of terms per title, within 0.01% rank error."""
    n_terms = F.when(
        F.col("view_name") == PLOT, F.size(tokens(F.col("content")))
    ).otherwise(1)
    sizes = (
        catalogue.stacked(views)
        .groupBy("view_name", "title")
        .agg(F.sum(n_terms).alias("size"))
    )
    view_stats = sizes.groupBy("view_name").agg(
        F.percentile_approx("size", [pct / 100 for pct in percentiles]).alias(
            "bag_size"
        ),
        F.count("*").alias("n_titles"),
        F.max("size").alias("max_size"),
    )
    quantiles = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "bag_size")
    return view_stats.select("view_name", F.inline(quantiles), "n_titles", "max_size")


def heaviest_terms(
    weights: DataFrame, catalogue: Catalogue, options: RunOptions, top_k: int = 20
) -> DataFrame:
    """Return the ``top_k`` buckets with the highest positive weight per genre and view.

    Feature hashing stores no vocabulary, so each bucket is labelled with its most frequent
    ``term`` in the view. ``n_terms`` is the number of terms that hash to the bucket.
    """
    model_window = Window.partitionBy("genre", "view_name")
    rank_window = model_window.orderBy(F.round("weight", 9).desc(), "bucket")
    ranked = weights.filter(F.col("weight") > EPSILON)
    ranked = ranked.withColumn("term_rank", F.row_number().over(rank_window))
    # At most `top_k` rows per genre and view, which bounds the size of both broadcasts.
    top_buckets = F.broadcast(checkpoint(ranked.filter(F.col("term_rank") <= top_k)))
    join_keys = ["view_name", "bucket"]
    bucket_terms = (
        count_term_occurrences(extract_view_terms(catalogue, options.views))
        .withColumn("bucket", hash_bucket(F.col("term"), options.hashing))
        .join(top_buckets, join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(
            F.min_by("term", F.struct(-F.col("occurrences"), "term")).alias("term"),
            F.count("*").cast("int").alias("n_terms"),
        )
    )
    return bucket_terms.join(top_buckets, join_keys).select(
        "genre", "view_name", "term_rank", "bucket", "weight", "term", "n_terms"
    )
