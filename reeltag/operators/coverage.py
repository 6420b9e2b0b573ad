"""Title coverage across lists, computed without building any features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import GENRES, RunOptions, validate_sampling_rate, get_view_subsets
from reeltag.functions.hashing import uniform_hash
from reeltag.functions.text import loose_key
from reeltag.operators.examples import in_train_split
from reeltag.operators.joins import salted_join
from reeltag.sources.storage import materialize


def _is_from_list(name: str) -> Column:
    return F.col("view_name") == name


def _aggregate_by_title(
    catalogue: Catalogue, options: RunOptions, view_aggs: Sequence[Column]
) -> DataFrame:
    """Group all lists by title and compute ``has_genre``, ``is_labelled`` and ``view_aggs``."""
    is_label = _is_from_list(GENRES)
    if not options.keep_other_genres:
        is_label &= F.col("content").isin(*options.genres)
    return (
        catalogue.stacked(options.needed_lists)
        .groupBy("title")
        .agg(
            F.bool_or(_is_from_list(GENRES)).alias("has_genre"),
            F.bool_or(is_label).alias("is_labelled"),
            *view_aggs,
        )
    )


def get_view_titles(catalogue: Catalogue, views: Sequence[str]) -> DataFrame:
    """Return the distinct (``view_name``, ``title``) pairs that have a valid row."""
    return catalogue.stacked(views).select("view_name", "title").distinct()


def compute_title_presence(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """Return ``has_genre``, ``is_labelled`` and per-view row counts for each ``title``."""
    counts = [
        F.count_if(_is_from_list(view)).alias(view) for view in options.needed_views
    ]
    return _aggregate_by_title(
        catalogue.sampled(options.sampling, options.sample_seed), options, counts
    )


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def split_examples(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """Return the labelled titles that have all required views, with an ``is_train`` flag."""
    has_views = _all_of([F.col(view) > 0 for view in options.needed_views])
    examples = compute_title_presence(catalogue, options).filter(
        F.col("is_labelled") & has_views
    )
    return examples.select("title", in_train_split(options).alias("is_train"))


def count_view_sets(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """For each ``view_set``, count the labelled titles with at least, and exactly, those views."""
    views, rows = options.needed_views, []
    for name, subset in {"none": (), **get_view_subsets(views)}.items():
        has_all_views = _all_of([F.col(view) > 0 for view in subset])
        has_exact_views = _all_of(
            [(F.col(view) > 0) == (view in subset) for view in views]
        )
        rows.append(
            F.struct(
                F.lit(name).alias("view_set"),
                F.count_if(has_all_views).alias("n_at_least"),
                F.count_if(has_exact_views).alias("n_exactly"),
            )
        )
    labelled = compute_title_presence(catalogue, options).filter("is_labelled")
    return labelled.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def count_stages(
    catalogue: Catalogue, options: RunOptions, percents: Sequence[int]
) -> DataFrame:
    """Count the titles that would reach each ``stage`` of a run at each ``sampling_percent``.

    A title keeps a view at any rate above the minimum sampling hash of its rows, so one pass covers
    all rates. The stages match those that `examples.compute_dataset_stats` reports during a run.
    """
    sample_hash = uniform_hash(options.sample_seed, "title", "content")
    min_hashes = [
        F.min(F.when(_is_from_list(view), sample_hash)).alias(view)
        for view in options.needed_views
    ]
    is_labelled = F.col("is_labelled")
    is_train = F.col("trains")
    rows = []
    for percent in percents:
        validate_sampling_rate(percent / 100)
        in_sample = {view: F.col(view) < percent / 100 for view in options.needed_views}
        is_example = _all_of([is_labelled, *in_sample.values()])
        stage_conditions = {
            **in_sample,
            "labelled": (
                is_labelled
                if percent == 100
                else is_labelled & in_sample[options.views[-1]]
            ),
            "train": is_example & is_train,
            "test": is_example & ~is_train,
        }
        rows += [
            F.struct(
                F.lit(percent).alias("sampling_percent"),
                F.lit(stage).alias("stage"),
                F.count_if(condition).alias("n_titles"),
            )
            for stage, condition in stage_conditions.items()
        ]
    titles = _aggregate_by_title(catalogue, options, min_hashes).withColumn(
        "trains", in_train_split(options)
    )
    return titles.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def find_unlabelled_titles(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """Return each view's unlabelled titles, with a reason and a labelled ``near_title``, if any."""
    titles = materialize(compute_title_presence(catalogue, options))
    titles = titles.withColumn("key", loose_key(F.col("title")))
    labelled_by_key = (
        titles.filter("is_labelled")
        .groupBy("key")
        .agg(F.min("title").alias("near_title"))
    )
    unlabelled = salted_join(
        titles.filter(~F.col("is_labelled")), labelled_by_key, ["key"], "title", "left"
    )
    reason = (
        F.when(F.col("has_genre"), "other_genres").otherwise("no_genre").alias("reason")
    )
    by_view = unlabelled.unpivot(
        ["title", reason, "near_title"],
        list(options.needed_views),
        "view_name",
        "n_rows",
    )
    present = by_view.filter(F.col("n_rows") > 0)
    return present.select("view_name", "title", "n_rows", "reason", "near_title")
