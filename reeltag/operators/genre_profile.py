"""Genre statistics: distribution, co-occurrence and actor affinity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.catalogue import Catalogue
from reeltag.config import ACTORS, GENRES
from reeltag.functions.genres import index_to_genre
from reeltag.operators.joins import salted_join
from reeltag.operators.labels import get_genre_positions
from reeltag.sources.storage import checkpoint

# These genres describe a format rather than content, so they are not useful training labels.
FORMAT_GENRES = ("Short", "Game-Show", "Talk-Show")


def compute_genre_distribution(
    catalogue: Catalogue,
    min_share: float = 0.001,
    exclude: Sequence[str] = FORMAT_GENRES,
) -> DataFrame:
    """Return the title count, ``share`` of labelled titles and ``kept`` flag per ``genre``."""
    genre_df = catalogue.rows(GENRES)
    n_labelled_titles = genre_df.agg(F.count_distinct("title")).scalar()
    by_genre = genre_df.groupBy(F.col("content").alias("genre"))
    shares = by_genre.agg(F.count_distinct("title").alias("n_titles"))
    shares = shares.withColumn("share", F.col("n_titles") / n_labelled_titles)
    return shares.withColumn(
        "kept", (F.col("share") >= min_share) & ~F.col("genre").isin(*exclude)
    )


def _titles_per_genre(n_genres: int) -> Column:
    """Build an aggregate that sums ``weight`` per genre over rows whose ``positions`` contain it."""
    sum_exprs = (
        f"sum(if(array_contains(positions, {index}), weight, 0))"
        for index in range(n_genres)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")


def overlap(catalogue: Catalogue, genres: Sequence[str]) -> DataFrame:
    """Compute the shared title count, Jaccard index and lift of each co-occurring genre pair.

    Titles are first aggregated by genre combination. Summing those counts per genre gives the
    rows of the co-occurrence matrix, and an extra row over all titles holds the marginal totals.
    """
    totals_index = len(genres)
    combinations = get_genre_positions(catalogue, genres).groupBy("positions")
    matrix = checkpoint(
        combinations.agg(F.count("*").alias("weight"))
        .withColumn("a", F.explode(F.array_append("positions", totals_index)))
        .groupBy("a")
        .agg(
            F.sum("weight").alias("n_a"), _titles_per_genre(len(genres)).alias("shared")
        )
    )
    marginals = (
        matrix.filter(F.col("a") == totals_index)
        .select(F.struct("n_a", "shared"))
        .scalar()
    )
    cells = matrix.select(
        "*", marginals.alias("all"), F.posexplode("shared").alias("b", "n_both")
    )
    n_a = F.col("n_a")
    n_b = F.col("all.shared")[F.col("b")]
    n_both = F.col("n_both")
    return cells.filter((F.col("a") < F.col("b")) & (n_both > 0)).select(
        index_to_genre(F.col("a"), genres).alias("genre_a"),
        index_to_genre(F.col("b"), genres).alias("genre_b"),
        n_a,
        n_b.alias("n_b"),
        n_both,
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both.cast("double") * F.col("all.n_a") / (n_a.cast("double") * n_b)).alias(
            "lift"
        ),
    )


def compute_actor_genre_affinity(
    catalogue: Catalogue, genres: Sequence[str]
) -> DataFrame:
    """Return the most frequent genre per ``actor`` and its share of their labelled titles.

    To handle skew, titles with very large casts are salted in the join, and actors with many
    credits are partially aggregated before the shuffle.
    """
    credits = catalogue.rows(ACTORS).distinct()
    labelled_credits = salted_join(
        credits, get_genre_positions(catalogue, genres), ["title"], "content"
    )
    actor_counts = (
        labelled_credits.withColumn("weight", F.lit(1))
        .groupBy(F.col("content").alias("actor"))
        .agg(
            F.count("*").alias("n_titles"),
            _titles_per_genre(len(genres)).alias("per_genre"),
        )
    )
    n_top = F.array_max("per_genre")
    top_genre_index = (F.array_position("per_genre", n_top) - 1).cast("int")
    return actor_counts.select(
        "actor",
        "n_titles",
        F.size(F.array_remove("per_genre", 0)).alias("n_genres"),
        index_to_genre(top_genre_index, genres).alias("top_genre"),
        n_top.alias("n_top"),
        (n_top / F.col("n_titles")).alias("loyalty"),
    )
