"""Error counts and rates over scored test titles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.config import EPSILON, TOTAL, VOTING_RULES, RunOptions
from reeltag.functions.genres import index_to_genre
from reeltag.operators.models import ModelBank
from reeltag.operators.scoring import predictions, score, vote_counts
from reeltag.sources.storage import checkpoint

RATE_COLUMNS = {
    "fp": "fp_rate",
    "fn": "fn_rate",
    "n_wrong": "wrong_rate",
    "n_right": "right_rate",
}

# The (prediction, label) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def _confusion_count_exprs() -> list[Column]:
    """Sum ``n_titles`` per confusion matrix cell, given the prediction ``said`` and label ``y``."""
    return [
        F.expr(f"sum(if(said = {prediction} AND y = {label}, n_titles, 0)) AS {cell}")
        for cell, (prediction, label) in CONFUSION_CELLS.items()
    ]


def _with_placeholder_row(
    scored: DataFrame, margin_cols: Sequence[str], n_genres: int
) -> DataFrame:
    """Set ``n_titles`` to 1 and append a zero-count row so that groups exist for empty input."""
    placeholder = scored.sparkSession.range(1, numPartitions=1).selectExpr(
        f"array_repeat(0, {n_genres}) AS genre_flags",
        *(f"array_repeat(0D, {n_genres}) AS {column}" for column in margin_cols),
        "0 AS n_titles",
    )
    return scored.selectExpr("genre_flags", *margin_cols, "1 AS n_titles").unionByName(
        placeholder
    )


def compute_confusion_counts(
    scored: DataFrame,
    options: RunOptions,
    view_sets: Mapping[str, Sequence[str]] | None = None,
    voting_rules: Sequence[str] = VOTING_RULES,
) -> DataFrame:
    """Compute confusion counts for several view sets and voting rules in a single pass.

    Returns one row per ``view_set``, ``voting_rule`` and ``genre`` with ``tp``, ``fp``, ``fn`` and
    ``tn``. ``Total`` rows sum over all genres. ``n_exact``, the number of titles with no errors, is
    set only on those rows.
    """
    view_sets = view_sets or {"+".join(options.views): options.views}
    group_keys = ["view_set", "voting_rule"]
    n_genres = len(options.genres)
    prediction_structs = [
        F.struct(
            F.lit(name).alias("view_set"),
            F.lit(rule).alias("voting_rule"),
            predictions(views, rule).alias("predicted"),
        )
        for name, views in view_sets.items()
        for rule in voting_rules
    ]
    exploded = (
        _with_placeholder_row(
            scored, sorted(set().union(*view_sets.values())), n_genres
        )
        .select("genre_flags", "n_titles", F.inline(F.array(*prediction_structs)))
        .withColumn("is_exact", F.col("predicted") == F.col("genre_flags"))
        .select("*", F.posexplode("genre_flags").alias("genre_pos", "y"))
        .withColumn("said", F.col("predicted")[F.col("genre_pos")])
    )
    exact_cells = F.sum(F.when(F.col("is_exact"), F.col("n_titles")).otherwise(0))
    counts = exploded.groupingSets(
        [[*group_keys, "genre_pos"], group_keys], *group_keys, "genre_pos"
    ).agg(*_confusion_count_exprs(), exact_cells.alias("exact_cells"))
    n_exact = F.when(F.isnull("genre_pos"), F.expr(f"exact_cells div {n_genres}"))
    genre = index_to_genre(F.coalesce("genre_pos", F.lit(n_genres)), options.genres)
    return counts.select(
        *group_keys, genre.alias("genre"), *CONFUSION_CELLS, n_exact.alias("n_exact")
    )


def with_error_rates(
    counts: DataFrame, n_genres: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Derive the standard error table from ``genre``, ``n``, ``fp``, ``fn`` and ``n_exact``.

    ``n`` counts predictions: one per test title, or one per title and genre on the ``Total`` row.
    Rates are relative to ``n``, not to the class size, and are null if ``n`` is 0. The total
    ``wrong_rate`` is the Hamming loss, and ``exact_rate`` is the fraction of test titles with no
    errors.
    """
    n, n_wrong = F.col("n"), F.col("fp") + F.col("fn")
    return counts.withColumns({"n_wrong": n_wrong, "n_right": n - n_wrong}).select(
        *keys,
        "genre",
        "n",
        *RATE_COLUMNS,
        *(
            F.try_divide(count_col, n).alias(rate_col)
            for count_col, rate_col in RATE_COLUMNS.items()
        ),
        "n_exact",
        F.try_divide("n_exact", n / n_genres).alias("exact_rate"),
    )


def build_error_table(
    counts: DataFrame, n_genres: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the error table from `compute_confusion_counts` output; see `with_error_rates`."""
    return with_error_rates(
        counts.withColumn("n", F.expr("tp + fp + fn + tn")), n_genres, keys
    )


def evaluate(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return the standard error table for a run, using its configured voting rule."""
    counts = compute_confusion_counts(
        scored, options, voting_rules=[options.voting_rule]
    )
    return build_error_table(counts, len(options.genres))


def select_snapshot_margins(
    options: RunOptions, snapshot_idx: int
) -> dict[str, Column]:
    """Slice one snapshot's margins per view from the margins of a `ModelBank.side_by_side` bank."""
    n_genres = len(options.genres)
    return {
        view: F.slice(view, snapshot_idx * n_genres + 1, n_genres)
        for view in options.views
    }


def evaluate_snapshots(
    scored: DataFrame, options: RunOptions, iteration_counts: Sequence[int]
) -> DataFrame:
    """Return the error table per ``iterations`` value, given concatenated snapshot margins."""
    margins, view_sets = {}, {}
    for idx, iterations in enumerate(iteration_counts):
        snapshot_cols = {
            f"{view}_{idx}": col
            for view, col in select_snapshot_margins(options, idx).items()
        }
        margins |= snapshot_cols
        view_sets[str(iterations)] = list(snapshot_cols)
    counts = compute_confusion_counts(
        scored.withColumns(margins), options, view_sets, [options.voting_rule]
    )
    counts = counts.withColumn("iterations", F.col("view_set").cast("int"))
    return build_error_table(counts, len(options.genres), ["iterations"])


def compare_model_errors(
    test_titles: DataFrame, old_bank: ModelBank, new_bank: ModelBank
) -> DataFrame:
    """Count each bank's errors and the errors fixed or introduced, per ``genre`` and in total."""
    options = new_bank.options
    views = options.views
    n_genres = len(options.genres)
    predicted = predictions(views, options.voting_rule)
    scored = score(
        test_titles.select("genre_flags", *views, F.struct(*views).alias("spare")),
        old_bank,
    )
    scored = score(
        scored.select("genre_flags", predicted.alias("old"), "spare.*"), new_bank
    )
    scored = _with_placeholder_row(
        scored.withColumn("new", predicted), ["old", "new"], n_genres
    )
    genre_names = F.lit(list(options.genres)).alias("genre")
    labels = F.col("genre_flags").alias("y")
    exploded = scored.select(
        "n_titles", F.inline(F.arrays_zip(genre_names, labels, "old", "new"))
    )
    conditions = {
        "n": "true",
        "old_fp": "old > y",
        "old_fn": "old < y",
        "new_fp": "new > y",
        "new_fn": "new < y",
        "n_fixed": "old <> y AND new = y",
        "n_broken": "old = y AND new <> y",
    }
    agg_exprs = (
        F.expr(f"sum(if({cond}, n_titles, 0)) AS {name}")
        for name, cond in conditions.items()
    )
    return exploded.rollup("genre").agg(*agg_exprs).fillna({"genre": TOTAL})


def compute_run_totals(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return a single row with ``n_test`` and the run's total ``fp``, ``fn`` and ``n_exact``."""
    total = evaluate(scored, options).filter(F.col("genre") == TOTAL)
    n_test = F.expr(f"n div {len(options.genres)}").alias("n_test")
    return total.select(n_test, "fp", "fn", "n_exact")


def with_precision_and_recall(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall``, ``f1`` and ``wrong_rate``, each null if undefined."""
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return counts.withColumns(
        {
            "precision": F.try_divide(tp, tp + fp),
            "recall": F.try_divide(tp, tp + fn),
            "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
            "wrong_rate": F.try_divide(fp + fn, tp + fp + fn + tn),
        }
    )


def compare_voting_rules(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return confusion counts, precision and recall for each ``voting_rule``."""
    return with_precision_and_recall(
        compute_confusion_counts(scored, options).drop("view_set", "n_exact")
    )


def compute_baseline_gain(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Compute each genre's ``prevalence``, ``wrong_rate`` and ``gain`` over a baseline.

    The baseline always predicts negative, so it misclassifies only the titles that have the genre
    and achieves a low error rate on rare genres. The gain is the relative error reduction over that
    baseline. It is negative if the models do worse, and null if no title has the genre.
    """
    counts = compute_confusion_counts(
        scored, options, voting_rules=[options.voting_rule]
    )
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    n_test = tp + fp + fn + tn
    n_positive = tp + fn
    n_wrong = fp + fn
    return counts.filter(F.col("genre") != TOTAL).select(
        "genre",
        n_positive.alias("n_positive"),
        n_wrong.alias("n_wrong"),
        F.try_divide(n_positive, n_test).alias("prevalence"),
        F.try_divide(n_wrong, n_test).alias("wrong_rate"),
        F.try_divide(n_positive - n_wrong, n_positive).alias("gain"),
    )


def flag_errors(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return ``is_fp`` and ``is_fn`` flags per ``title``, ``genre`` and ``voting_rule``."""
    prediction_cols = (
        predictions(options.views, rule).alias(rule) for rule in VOTING_RULES
    )
    labels = F.col("genre_flags").alias("y")
    votes = vote_counts(options.views).alias("votes")
    zipped = F.arrays_zip(
        F.lit(list(options.genres)).alias("genre"), labels, votes, *prediction_cols
    )
    unpivoted = scored.select("title", F.inline(zipped)).unpivot(
        ["title", "genre", "y", "votes"], list(VOTING_RULES), "voting_rule", "said"
    )
    return unpivoted.selectExpr(
        "title",
        "genre",
        "voting_rule",
        "y",
        "votes",
        "said > y AS is_fp",
        "said < y AS is_fn",
    )


def compute_error_distribution(scored: DataFrame, options: RunOptions) -> DataFrame:
    """Return the count and ``share`` of titles for each combination of ``n_fp`` and ``n_fn``."""
    predicted = predictions(options.views, options.voting_rule)
    diffs = scored.select(
        F.zip_with(predicted, "genre_flags", lambda p, y: p - y).alias("off")
    )
    distribution = diffs.groupBy(
        F.size(F.filter("off", lambda diff: diff > 0)).alias("n_fp"),
        F.size(F.filter("off", lambda diff: diff < 0)).alias("n_fn"),
    ).agg(F.count("*").alias("n_titles"))
    distribution = checkpoint(distribution)
    return distribution.withColumn(
        "share", F.col("n_titles") / distribution.agg(F.sum("n_titles")).scalar()
    )


def evaluate_thresholds(
    scored: DataFrame,
    options: RunOptions,
    view: str,
    threshold_tenths: range = range(-20, 21),
) -> DataFrame:
    """Compute a view's confusion counts per ``genre`` and decision threshold.

    A prediction is positive if its margin exceeds ``threshold_tenths`` / 10. Margins are first
    binned by threshold, so each title is counted once rather than once per threshold.
    """
    exploded = _with_placeholder_row(scored, [view], len(options.genres)).select(
        "genre_flags", "n_titles", F.posexplode(view).alias("genre_pos", "margin")
    )
    margin_tenths = (F.col("margin") - EPSILON) * 10
    clamped = F.least(
        F.greatest(margin_tenths, F.lit(threshold_tenths.start)),
        F.lit(threshold_tenths.stop),
    )
    histogram = exploded.groupBy(
        "genre_pos",
        F.col("genre_flags")[F.col("genre_pos")].alias("y"),
        F.ceil(clamped).alias("first_missed"),
    ).agg(F.sum("n_titles").alias("n_titles"))
    return (
        histogram.withColumn(
            "threshold_tenths", F.explode(F.lit(list(threshold_tenths)))
        )
        .withColumn(
            "said", (F.col("threshold_tenths") < F.col("first_missed")).cast("int")
        )
        .groupBy(
            index_to_genre(F.col("genre_pos"), options.genres).alias("genre"),
            "threshold_tenths",
        )
        .agg(*_confusion_count_exprs())
    )
