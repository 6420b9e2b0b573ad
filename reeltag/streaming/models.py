"""Streaming jobs for model inference, incremental training and IDF maintenance."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import PLOT, Hashing, RunOptions
from reeltag.functions.hashing import hash_bucket
from reeltag.functions.text import tokens
from reeltag.operators.examples import is_training_title, build_vectors_from_counts
from reeltag.operators.features import Idf
from reeltag.operators.scoring import Scorer, predict_genres
from reeltag.operators.svm import Trainer
from reeltag.sources.model_store import IdfStore, ModelStore
from reeltag.sources.storage import materialize, scratch_scope
from reeltag.sources.versioned import VersionedTable
from reeltag.streaming.feed import (
    deduplicate_lines,
    deduplicate_by_key,
    for_each_version,
    parse_valid_lines,
)
from reeltag.streaming.state import stream_changed_titles, create_seed_stream

log = logging.getLogger(__name__)

SUGGESTIONS_SCHEMA = "line_id bigint, title string, predicted_genres array<string>"

# Added to every plot, so counting this bucket after deduplication gives the number of titles.
TITLE_SENTINEL_BUCKET = -1


def suggest_genres(
    feed: DataFrame, model_dir: str, output: str, interval: str | None = None
) -> DataFrame:
    """Score each plot line independently and append ``predicted_genres`` to ``output/table``."""
    spark = feed.sparkSession
    scorer = Scorer(spark, ModelStore(spark, model_dir).load([PLOT]))
    table = VersionedTable(spark, f"{output}/table")
    # One entry per token. The dot product sums repeated tokens, so no aggregation is needed.
    vector = F.transform(
        tokens(F.col("content")),
        lambda token: F.struct(
            hash_bucket(token, scorer.options.hashing).alias("bucket"),
            F.lit(1).alias("value"),
        ),
    )

    @scratch_scope()
    def append_predictions(plots: DataFrame, version: int) -> None:
        vectors = plots.select("line_id", "title", vector.alias(PLOT))
        predictions = predict_genres(vectors, scorer)
        table.add(predictions.select("line_id", "title", "predicted_genres"), version)

    for_each_version(
        deduplicate_lines(parse_valid_lines(feed, [PLOT])),
        append_predictions,
        output,
        interval,
    )
    return table.read_or_empty(SUGGESTIONS_SCHEMA)


def maintain_idf(
    feed: DataFrame,
    catalogue: Catalogue,
    output: str,
    hashing: Hashing = Hashing(),
    interval: str | None = None,
) -> Idf:
    """Incrementally maintain the IDF of all catalogue and streamed plots in ``output/idf``.

    The streaming state is the set of distinct (title, bucket) pairs, seeded from a snapshot of the
    catalogue taken on the first run. Each micro-batch adds its new pairs to the counts.
    """
    store = IdfStore(catalogue.spark, f"{output}/idf")
    if not store.table.exists():
        store.save(Idf.fit(catalogue.rows(PLOT).limit(0), hashing), version=0)
    hashing = store.load().hashing

    def merge_frequencies(new_pairs: DataFrame, version: int) -> None:
        if store.table.version == version:
            return
        previous_idf = store.load()
        is_sentinel = F.col("bucket") == TITLE_SENTINEL_BUCKET
        increments = new_pairs.filter(~is_sentinel).select(
            "bucket", F.lit(1).alias("df")
        )
        merged = (
            previous_idf.frequencies.unionByName(increments)
            .groupBy("bucket")
            .agg(F.sum("df").alias("df"))
        )
        n_documents = previous_idf.n_documents + new_pairs.filter(is_sentinel).count()
        store.save(Idf(merged, n_documents, hashing), version)

    feed_plots = parse_valid_lines(feed, [PLOT]).select("title", "content")
    plots = create_seed_stream(catalogue.rows(PLOT), output).unionByName(feed_plots)
    buckets = F.transform(
        tokens(F.col("content")), lambda token: hash_bucket(token, hashing)
    )
    bucket = F.explode(F.array_union(buckets, F.lit([TITLE_SENTINEL_BUCKET]))).alias(
        "bucket"
    )
    pairs = deduplicate_by_key(plots.select("title", bucket), ["title", "bucket"])
    for_each_version(pairs, merge_frequencies, output, interval)
    return store.load()


def update_models(
    feed: DataFrame,
    catalogue: Catalogue,
    model_dir: str,
    output: str,
    steps_per_batch: int = 30,
    interval: str | None = None,
) -> ModelStore:
    """Incrementally train stored models on examples from the feed.

    A title is first trained on in the micro-batch that delivers its last missing view or its first
    genre, and again, in full, in every batch that adds a line to it. Its other lines may come from
    earlier batches or from ``catalogue``, the original training data. Each title counts once toward
    the training set size. Titles in the test split stay held out, and the IDF is frozen at its
    training values to keep old and new weights compatible. See `Trainer.refine` for the update.

    ``model_dir`` is not modified. Each batch publishes a new model bank to ``output/model``, which
    can be used wherever a model directory is expected. Because training is incremental, the weights
    depend on batch boundaries.
    """
    spark = catalogue.spark
    base_store, output_store = ModelStore(spark, model_dir), ModelStore(
        spark, f"{output}/model"
    )
    bank = (output_store if output_store.exists() else base_store).load()
    options = replace(bank.options, sampling=1.0)
    idf = base_store.idf.load() if PLOT in options.views else None
    if idf is not None:
        output_store.idf.save(idf, version=0)

    def refine_models(vectors: DataFrame, n_known: int) -> None:
        nonlocal bank
        with Trainer(vectors, options, idf) as trainer:
            previous_bank, bank = bank, trainer.refine(bank, steps_per_batch, n_known)
        previous_bank.release()

    @scratch_scope()
    def train_on_batch(counts: DataFrame, version: int) -> None:
        if output_store.table.version == version:
            return
        vectors = materialize(_with_previous_labels(counts, options))
        is_relabelled = F.col("earlier_flags") != F.col("genre_flags")
        batch_stats = vectors.agg(
            F.count("*"), F.count("earlier_flags"), F.count_if(is_relabelled)
        )
        n_titles, n_known, n_relabelled = batch_stats.first()
        log.info(
            "Batch %d has %d training titles, %d known before",
            version,
            n_titles,
            n_known,
        )
        if n_relabelled:
            # A late-arriving genre was trained as a negative label. An extra pass corrects this.
            refine_models(vectors.filter(is_relabelled), n_relabelled)
        if n_titles:
            refine_models(vectors, n_known)
            output_store.save(bank, version=version)

    lines = deduplicate_lines(parse_valid_lines(feed, options.needed_lists))
    seed_catalogue = catalogue.sampled(bank.options.sampling, options.sample_seed)
    for_each_version(
        stream_changed_titles(lines, seed_catalogue, options, output),
        train_on_batch,
        output,
        interval,
    )
    return output_store if output_store.exists() else base_store


def _with_previous_labels(counts: DataFrame, options: RunOptions) -> DataFrame:
    """Build a batch's training vectors, with previous labels in ``earlier_flags`` (null if new)."""
    current, previous = (
        build_vectors_from_counts(df, options).filter(is_training_title(options))
        for df in (counts, counts.filter("is_old"))
    )
    return current.join(
        previous.selectExpr("title", "genre_flags AS earlier_flags"), "title", "left"
    )
