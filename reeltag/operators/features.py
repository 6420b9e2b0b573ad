"""Hashed term counts, bags of words and TF-IDF in long format: one row per non-zero value."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import PLOT, Hashing, normalise_views
from reeltag.functions.hashing import hash_bucket
from reeltag.functions.text import tokens
from reeltag.operators.joins import salted_join
from reeltag.runtime import repartition_if_small, union_all

# Maximum hash width for broadcasting the IDF table, which has at most one two-number row per bucket.
MAX_BROADCAST_BUCKETS = 2**22


def explode_terms(df: DataFrame, view: str) -> DataFrame:
    """Explode ``content`` into one row per ``term``: a plot token, or a whole keyword or name."""
    if view != PLOT:
        return df.withColumnRenamed("content", "term")
    return (
        repartition_if_small(df)
        .withColumn("term", F.explode(tokens(F.col("content"))))
        .drop("content")
    )


def extract_view_terms(catalogue: Catalogue, views: Iterable[str]) -> DataFrame:
    """Return ``view_name``, ``title`` and ``term`` for every term occurrence in the given views."""
    selected_views = normalise_views(views)
    return union_all(
        explode_terms(catalogue.stacked([view]), view) for view in selected_views
    )


def count_hashed_terms(
    terms: DataFrame, keys: Sequence[str], hashing: Hashing = Hashing()
) -> DataFrame:
    """Compute ``term_count`` per key and ``bucket``. Counts are summed on hash collisions.

    The bucket is part of the grouping key, so a very large document is spread across many tasks.
    """
    bucket = hash_bucket(F.col("term"), hashing).alias("bucket")
    return terms.groupBy(*keys, bucket).agg(F.count("*").alias("term_count"))


def build_presence_vectors(
    terms: DataFrame, keys: Sequence[str], hashing: Hashing = Hashing()
) -> DataFrame:
    """Return each key's sorted non-empty buckets (``active_buckets``) and their count."""
    grouped = count_hashed_terms(terms, keys, hashing).groupBy(*keys)
    vectors = grouped.agg(
        F.sort_array(F.collect_list("bucket")).alias("active_buckets")
    )
    return vectors.withColumn("n_active", F.size("active_buckets"))


def build_term_bags(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's sorted distinct ``terms``, their ``term_counts`` and the total ``n_rows``.

    Duplicates are aggregated before ``collect_list``, so a task holds no more than it outputs.
    """
    counts = terms.groupBy(*keys, "term").agg(F.count("*").alias("n"))
    bags = counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("term", "n"))).alias("bag"),
        F.sum("n").alias("n_rows"),
    )
    return bags.select(
        *keys,
        F.col("bag.term").alias("terms"),
        F.col("bag.n").alias("term_counts"),
        "n_rows",
    )


@dataclass(frozen=True)
class Idf:
    """Document frequencies of plot buckets. All plots of a title form one document.

    Attributes:
        frequencies: ``bucket`` and ``df``, the number of documents that contain the bucket.
        n_documents: The number of titles with a plot.
        hashing: The configuration used to hash terms into buckets.
    """

    frequencies: DataFrame
    n_documents: int
    hashing: Hashing = Hashing()

    @classmethod
    def fit(cls, plots: DataFrame, hashing: Hashing = Hashing()) -> Idf:
        """Compute document frequencies from the valid rows of a plot list."""
        counts = count_hashed_terms(explode_terms(plots, PLOT), ["title"], hashing)
        # Referencing term_count keeps the plan identical to `transform`'s, so the shuffle is reused.
        doc_freq = F.count_if(F.col("term_count") > 0).alias("df")
        n_documents = plots.select("title").distinct().count()
        return cls(counts.groupBy("bucket").agg(doc_freq), n_documents, hashing)

    def weight(self, min_doc_freq: int = 1) -> Column:
        """Return the IDF ``ln((D + 1) / (df + 1))``, or 0 if ``df`` is below ``min_doc_freq``."""
        doc_freq = F.col("df")
        idf = F.log(F.lit(self.n_documents + 1.0) / (doc_freq + 1))
        return (
            idf
            if min_doc_freq <= 1
            else F.when(doc_freq >= min_doc_freq, idf).otherwise(0.0)
        )

    def table(self, min_doc_freq: int = 1) -> DataFrame:
        """Return ``bucket``, ``df`` and ``idf`` for every observed bucket."""
        return self.frequencies.withColumn("idf", self.weight(min_doc_freq))

    def by_bucket(self) -> np.ndarray:
        """Return a dense array of IDF values indexed by bucket, including unseen buckets."""
        observed = self.table().select("bucket", "idf").toArrow()
        weights = np.full(self.hashing.n_buckets, np.log(self.n_documents + 1.0))
        weights[observed["bucket"].to_numpy()] = observed["idf"].to_numpy()
        return weights

    def attach(self, features: DataFrame, spread_by: str | None = None) -> DataFrame:
        """Left-join the document frequency ``df`` on ``bucket``, using 0 for unseen buckets.

        If ``bucket`` may be skewed, set ``spread_by`` to a column to derive the salt from.
        """
        if spread_by is None:
            joined = features.join(self.frequencies.hint("merge"), "bucket", "left")
        elif self.hashing.n_buckets <= MAX_BROADCAST_BUCKETS:
            joined = features.join(F.broadcast(self.frequencies), "bucket", "left")
        else:
            joined = salted_join(
                features, self.frequencies, ["bucket"], spread_by, "left"
            )
        return joined.withColumn("df", F.coalesce("df", F.lit(0)))

    def transform(self, plots: DataFrame, document: str = "title") -> DataFrame:
        """Compute ``tfidf`` per document and ``bucket``, and flag ``unseen`` buckets."""
        counts = count_hashed_terms(
            explode_terms(plots, PLOT), [document], self.hashing
        )
        tfidf = F.col("term_count") * self.weight()
        return self.attach(counts, document).select(
            document, "bucket", tfidf.alias("tfidf"), (F.col("df") == 0).alias("unseen")
        )


def build_view_features(
    catalogue: Catalogue, views: Iterable[str], hashing: Hashing = Hashing()
) -> DataFrame:
    """Compute ``value`` per ``view_name``, ``title`` and ``bucket``: TF-IDF for plots, else a count."""

    def featurise_view(view: str) -> DataFrame:
        view_df = catalogue.rows(view)
        if view == PLOT:
            features = Idf.fit(view_df, hashing).transform(view_df)
            value = F.col("tfidf")
        else:
            features = count_hashed_terms(
                explode_terms(view_df, view), ["title"], hashing
            )
            value = F.col("term_count").cast("double")
        return features.select(
            F.lit(view).alias("view_name"), "title", "bucket", value.alias("value")
        )

    return union_all(map(featurise_view, normalise_views(views)))
