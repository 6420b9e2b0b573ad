"""Build one row per title with its labels and a feature vector for each view.

The lists are unioned and grouped rather than joined. Regular titles need a single shuffle, with
each plot shuffled as one array of buckets. Skewed titles (those with a lot of text) are aggregated
by bucket first, which spreads them across tasks and caps the collected arrays at the bucket count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import BAG_VIEWS, GENRES, PLOT, RunOptions
from reeltag.functions.genres import encode_multi_hot, genre_to_index
from reeltag.functions.hashing import hash_bucket, uniform_hash
from reeltag.functions.text import tokens
from reeltag.operators.features import Idf
from reeltag.operators.joins import LookupTable
from reeltag.runtime import repartition_if_small, union_all
from reeltag.sources.storage import materialize

# Maximum text size, in bytes, for which a title's terms are collected without pre-aggregation.
ORDINARY_TITLE_BYTES = 2**20

# Rows sampled per ORDINARY_TITLE_BYTES of text to estimate a title's size. The probability of
# missing a title at four times the limit is below one in a trillion.
SAMPLES_PER_LIMIT = 16


def build_title_vectors(catalogue: Catalogue, options: RunOptions) -> DataFrame:
    """Build feature vectors for every title in the sampled catalogue, labelled or not.

    Columns: ``title``; ``genre_flags``, a multi-hot encoding of the selected genres; ``has_genre``,
    whether it has any genre at all; ``is_labelled``; ``is_example``, whether it is labelled and has
    all required views; and a sparse vector of term counts per view. Each vector is an array of
    (``bucket``, ``value``) structs sorted by bucket, empty if the title lacks the view.
    """
    sampled = catalogue.sampled(options.sampling, options.sample_seed)
    lists = {name: sampled.stacked([name]) for name in options.needed_lists}
    skewed_titles = _find_skewed_titles(union_all(lists.values()))
    rows = union_all(
        repartition_if_small(df) if name == PLOT else df for name, df in lists.items()
    )
    columns = ["title", "view_name", row_buckets(options).alias("buckets")]
    if skewed_titles.is_empty:
        return _select_vector_columns(
            _collect_and_count_buckets(rows.select(*columns), options), options
        )
    # Materialize the buckets so the text is read and hashed only once for both branches.
    hashed = materialize(
        skewed_titles.join(rows, "content", "left").select(*columns, "is_huge")
    )
    regular_titles = _collect_and_count_buckets(
        hashed.filter(F.isnull("is_huge")), options
    )
    skewed_terms = hashed.filter("is_huge").withColumn("bucket", F.explode("buckets"))
    counts = skewed_terms.groupBy("title", "view_name", "bucket").agg(
        F.count("*").alias("value")
    )
    return _select_vector_columns(regular_titles, options).unionByName(
        build_vectors_from_counts(counts, options)
    )


def build_vectors_from_counts(counts: DataFrame, options: RunOptions) -> DataFrame:
    """Like `build_title_vectors`, given one ``value`` per (``title``, ``view_name``, ``bucket``)."""
    pivoted = _pivot_by_list(counts, F.struct("bucket", "value"), options.needed_lists)
    sorted_vectors = pivoted.withColumns(
        {name: F.sort_array(name) for name in options.needed_lists}
    )
    return _select_vector_columns(sorted_vectors, options)


def _select_vector_columns(titles: DataFrame, options: RunOptions) -> DataFrame:
    genre_indices = F.col(GENRES)["bucket"]
    has_genre = F.size(genre_indices) > 0
    is_labelled = (
        has_genre
        if options.keep_other_genres
        else F.exists(genre_indices, lambda i: i >= 0)
    )
    return titles.select(
        "title",
        encode_multi_hot(genre_indices, options.genres).alias("genre_flags"),
        has_genre.alias("has_genre"),
        is_labelled.alias("is_labelled"),
        (is_labelled & F.col("in_all_lists")).alias("is_example"),
        *options.views,
    )


def _find_skewed_titles(rows: DataFrame) -> LookupTable:
    """Find titles over the text size limit, estimated from a small length-weighted row sample.

    The estimate shuffles very little data. It only selects a title's aggregation strategy; both
    strategies count all its rows and produce the same vector.
    """
    bytes_per_sample = ORDINARY_TITLE_BYTES // SAMPLES_PER_LIMIT
    row_bytes = F.octet_length("content")
    sampled = rows.filter(F.rand(seed=0) * bytes_per_sample < row_bytes)
    sizes = sampled.groupBy("title").agg(
        F.sum(F.greatest(row_bytes, F.lit(bytes_per_sample))).alias("size")
    )
    skewed_titles = sizes.filter(F.col("size") > ORDINARY_TITLE_BYTES)
    return LookupTable(
        skewed_titles.select("title", F.lit(True).alias("is_huge")), ["title"]
    )


def row_buckets(options: RunOptions) -> Column:
    """Map a list row's terms to hash buckets. A genre maps to its index, or -1 if not selected."""
    view_name = F.col("view_name")
    content = F.col("content")

    def hash_term(term: Column) -> Column:
        return hash_bucket(term, options.hashing)

    return (
        F.when(view_name == GENRES, F.array(genre_to_index(content, options.genres)))
        .when(~view_name.isin(*options.views), F.array(F.lit(0)))
        .when(view_name == PLOT, F.transform(tokens(content), hash_term))
        .otherwise(F.array(hash_term(content)))
    )


def _pivot_by_list(
    rows: DataFrame, value: Column, list_names: Sequence[str]
) -> DataFrame:
    """Collect ``value`` into one array column per list for each title, and add ``in_all_lists``."""
    list_aggs = (
        F.collect_list(F.when(F.col("view_name") == name, value)).alias(name)
        for name in list_names
    )
    # Repartition first, because map-side aggregation would not reduce the shuffle size.
    titles = rows.repartition("title").groupBy("title").agg(*list_aggs)
    return titles.withColumn("in_all_lists", F.least(*map(F.size, list_names)) > 0)


def _collect_and_count_buckets(hashed: DataFrame, options: RunOptions) -> DataFrame:
    pivoted = _pivot_by_list(hashed, F.col("buckets"), options.needed_lists)
    return pivoted.withColumns(
        {name: _count_buckets(name) for name in options.needed_lists}
    )


def _count_buckets(column_name: str) -> Column:
    """Count bucket occurrences by flattening, sorting and run-length encoding the bucket arrays.

    The two outer transforms only bind names. If ``sorted`` and ``ends`` were columns instead, a
    pushed-down filter would inline them into the lambdas and recompute them for every element.
    """
    return F.expr(f"""
        transform(array(sort_array(flatten({column_name}))), sorted ->
            transform(
                array(filter(sequence(0, size(sorted)),
                             i -> get(sorted, i) IS DISTINCT FROM get(sorted, i + 1))),
                ends -> transform(ends, (i, run) -> struct(
                    sorted[i] AS bucket, i - coalesce(get(ends, run - 1), -1L) AS value))
            )[0]
        )[0]
    """)


def tfidf_values(idf: Idf) -> Column:
    """Multiply a title's plot term counts by their IDF, returning an array in the same order.

    Each task looks up buckets in the broadcast `Idf.by_bucket` array, which avoids exploding,
    joining and shuffling the vectors.
    """
    idf_broadcast = idf.frequencies.sparkSession.sparkContext.broadcast(idf.by_bucket())

    @F.arrow_udf("array<double>")
    def apply_idf(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        values = (
            idf_broadcast.value[buckets.values.to_numpy()] * counts.values.to_numpy()
        )
        return pa.ListArray.from_arrays(buckets.offsets, values)

    return apply_idf(F.col(PLOT)["bucket"], F.col(PLOT)["value"])


def encoded_vector(view: str, options: RunOptions) -> Column:
    """Return a view's model input vector: term counts, or ones for binary-encoded bag views."""
    if options.binary_bags and view in BAG_VIEWS:
        return F.transform(
            view, lambda entry: entry.withField("value", F.lit(1).cast("long"))
        )
    return F.col(view)


def in_train_split(options: RunOptions) -> Column:
    """Return whether a row is in the training split, based only on a seeded hash of ``title``."""
    return uniform_hash(options.split_seed, "title") < options.train_share


def is_training_title(options: RunOptions) -> Column:
    return F.col("is_example") & in_train_split(options)


def is_test_title(options: RunOptions) -> Column:
    return F.col("is_example") & ~in_train_split(options)


def select_genres(
    vectors: DataFrame, options: RunOptions, genres: Sequence[str]
) -> DataFrame:
    """Restrict ``genre_flags`` to the given genres without changing which titles are examples."""
    flags = (F.col("genre_flags")[options.genres.index(genre)] for genre in genres)
    return vectors.withColumn("genre_flags", F.array(*flags))


def compute_plot_idf(
    vectors: DataFrame, options: RunOptions, n_documents: int | None = None
) -> Idf:
    """Compute the IDF over all plot vectors, counting documents unless ``n_documents`` is given."""
    if n_documents is None:
        n_documents = vectors.filter(F.size(PLOT) > 0).count()
    buckets = vectors.select(F.explode(F.col(PLOT)["bucket"]).alias("bucket"))
    frequencies = buckets.groupBy("bucket").agg(F.count("*").alias("df"))
    return Idf(frequencies, n_documents, options.hashing)


def explode_vectors(vectors: DataFrame, views: tuple[str, ...]) -> DataFrame:
    """Convert title vectors to long format: ``title``, ``view_name``, ``bucket`` and ``value``."""
    by_view = vectors.unpivot("title", list(views), "view_name", "vector")
    return by_view.select("title", "view_name", F.inline("vector"))


@dataclass(frozen=True)
class DatasetStats:
    """Summary statistics for a run's dataset.

    Attributes:
        titles: Title count per stage: each view, then ``labelled``, ``train`` and ``test``.
        training_entries: Number of non-zero entries in the training vectors, per view.
        fingerprint: Checksum of the vectors and labels, independent of row order.
    """

    titles: dict[str, int]
    training_entries: dict[str, int]
    fingerprint: int


def compute_dataset_stats(
    vectors: DataFrame, options: RunOptions, training: Column
) -> DatasetStats:
    """Compute title vector statistics in one pass. ``training`` flags the training titles.

    When sampling, ``labelled`` counts only titles with a sampled row in the last view, so the count
    shrinks with the sample even though genres themselves are not sampled.
    """
    is_train = F.col("trains")
    is_labelled = F.col("is_labelled")
    if options.sampling < 1:
        is_labelled &= F.size(options.views[-1]) > 0
    stage_conditions = {
        **{view: F.size(view) > 0 for view in options.views},
        "labelled": is_labelled,
        "train": is_train,
        "test": F.col("is_example") & ~is_train,
    }
    title_counts = [
        F.count_if(condition).alias(stage)
        for stage, condition in stage_conditions.items()
    ]
    entry_counts = [
        F.coalesce(F.sum(F.when(is_train, F.size(view))), F.lit(0)).alias(view)
        for view in options.views
    ]
    stats_df = vectors.withColumn("trains", training).agg(
        F.struct(*title_counts).alias("titles"),
        F.struct(*entry_counts).alias("entries"),
        F.bit_xor(F.xxhash64(*vectors.columns)).alias("fingerprint"),
    )
    row = stats_df.first()
    return DatasetStats(row.titles.asDict(), row.entries.asDict(), row.fingerprint or 0)
