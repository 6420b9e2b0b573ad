"""Constants, defaults and validated options shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Any

PLOT = "plot"
KEYWORDS = "keywords"
ACTORS = "actors"
GENRES = "genres"
VIEWS = (PLOT, KEYWORDS, ACTORS)
BAG_VIEWS = (KEYWORDS, ACTORS)
EDGE_LISTS = (KEYWORDS, ACTORS, GENRES)
LISTS = (*VIEWS, GENRES)

UNANIMOUS, MAJORITY = "unanimous", "majority"
VOTING_RULES = (UNANIMOUS, MAJORITY)

# Value of the genre column in rows that aggregate over all genres.
TOTAL = "Total"

# Margins and weights within this tolerance of a threshold are treated as equal to it, so that
# floating-point summation order never changes a vote.
EPSILON = 1e-9

# The default genres to classify, in report order.
DEFAULT_GENRES = (
    "Comedy",
    "Drama",
    "Action",
    "Documentary",
    "Adult",
    "Romance",
    "Thriller",
    "Animation",
    "Family",
    "Horror",
    "Music",
    "Crime",
    "Adventure",
    "Fantasy",
    "Sci-Fi",
    "Mystery",
    "Biography",
    "History",
    "Sport",
    "Musical",
    "War",
    "Western",
    "News",
    "Reality-TV",
)

HASH_ALGORITHMS = ("md5", "java")

# At this size the weights for one genre and view take 128 MiB, still small enough to broadcast.
MAX_HASH_BITS = 24


def normalise_views(views: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct views in canonical order, raising ``ValueError`` on unknown names."""
    selected = set(views)
    if unknown := selected.difference(VIEWS):
        raise ValueError(
            f"unknown views {sorted(unknown)}; choose from {', '.join(VIEWS)}"
        )
    return tuple(view for view in VIEWS if view in selected)


def get_view_subsets(views: Iterable[str] = VIEWS) -> dict[str, tuple[str, ...]]:
    """Return every non-empty subset of views, keyed by a name such as ``plot+actors``."""
    views = normalise_views(views)
    sizes = range(1, len(views) + 1)
    return {
        "+".join(subset): subset
        for size in sizes
        for subset in combinations(views, size)
    }


def validate_sampling_rate(rate: float) -> None:
    """Reject a sampling rate outside (0, 1]."""
    if not 0 < rate <= 1:
        raise ValueError(f"the sampling rate must be in (0, 1], not {rate}")


def validate_train_share(fraction: float) -> None:
    """Reject a training share outside (0, 1)."""
    if not 0 < fraction < 1:
        raise ValueError(f"the training share must be in (0, 1), not {fraction}")


@dataclass(frozen=True)
class Hashing:
    """Feature hashing settings that map terms to ``2 ** bits`` buckets.

    ``md5`` is easy to reproduce in any tool. ``java`` is ``String.hashCode``, for compatibility
    with vectors and models built with Spark 1.x ``HashingTF``.
    """

    algorithm: str = "md5"
    bits: int = 20

    def __post_init__(self) -> None:
        if self.algorithm not in HASH_ALGORITHMS:
            raise ValueError(
                f"unknown hash {self.algorithm!r}; choose from {HASH_ALGORITHMS}"
            )
        if not 1 <= self.bits <= MAX_HASH_BITS:
            raise ValueError(
                f"hash bits must be between 1 and {MAX_HASH_BITS}, not {self.bits}"
            )

    @property
    def n_buckets(self) -> int:
        return 2**self.bits


@dataclass(frozen=True)
class RunOptions:
    """Training and evaluation options for a run.

    Attributes:
        views: Feature sources to train on. Their order is irrelevant.
        genres: Target genres, in report order.
        iterations: Number of gradient descent steps; 0 leaves all weights at zero.
        sampling: Fraction of each view's rows to sample. Genres are never sampled.
        train_share: Fraction of the examples to train on; the rest are held out.
        voting_rule: ``unanimous`` counts an error only if every view is wrong, which inflates
            multi-view accuracy. ``majority`` predicts by strict majority vote of the views.
        required_views: Views that an example must have even if they are not trained on, so that
            runs with different views use the same examples.
        keep_other_genres: Use titles whose genres are all outside ``genres`` as negative
            examples instead of dropping them.
        min_doc_freq: Minimum document frequency. Plot buckets found in fewer titles are ignored.
        binary_bags: Encode keywords and actors as binary features instead of counts.
        hashing: Feature hashing settings.
        sample_seed: Seed for row sampling.
        split_seed: Seed for the train/test split.
    """

    views: tuple[str, ...] = VIEWS
    genres: tuple[str, ...] = DEFAULT_GENRES
    iterations: int = 100
    sampling: float = 1.0
    train_share: float = 0.7
    voting_rule: str = UNANIMOUS
    required_views: tuple[str, ...] = ()
    keep_other_genres: bool = False
    min_doc_freq: int = 1
    binary_bags: bool = False
    hashing: Hashing = Hashing()
    sample_seed: int = 5
    split_seed: int = 11

    def __post_init__(self) -> None:
        object.__setattr__(self, "views", normalise_views(self.views))
        object.__setattr__(self, "required_views", normalise_views(self.required_views))
        object.__setattr__(self, "genres", tuple(self.genres))
        validate_sampling_rate(self.sampling)
        validate_train_share(self.train_share)
        if not self.views:
            raise ValueError("choose at least one view")
        if not self.genres or len(set(self.genres)) < len(self.genres):
            raise ValueError("choose at least one genre, and each only once")
        if any(genre == TOTAL or "," in genre for genre in self.genres):
            raise ValueError(
                f"reports cannot show a genre that has a comma or is named {TOTAL!r}"
            )
        if self.iterations < 0:
            raise ValueError(f"iterations must be 0 or more, not {self.iterations}")
        if self.voting_rule not in VOTING_RULES:
            raise ValueError(
                f"the voting rule must be in {VOTING_RULES}, not {self.voting_rule!r}"
            )

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> RunOptions:
        """Build options from the output of `dataclasses.asdict`."""
        return cls(**{**data, "hashing": Hashing(**data["hashing"])})

    @property
    def needed_views(self) -> tuple[str, ...]:
        """The views that a title must have to qualify as an example."""
        return normalise_views(self.views + self.required_views)

    @property
    def needed_lists(self) -> tuple[str, ...]:
        """The input lists that the run needs to read."""
        return (*self.needed_views, GENRES)


@dataclass(frozen=True)
class ReportStyle:
    """Formatting options for an error report.

    Attributes:
        csv: Write genre and total lines as comma-separated values instead of prose.
        details: Precede the summary with one line per test title.
        legacy_right: Report a genre's correct predictions as ``n - 2 * fn``, reproducing the
            miscount in legacy reports so that new and old reports can be compared line by line.
        noun: The word used for titles in the exact-match line.
    """

    csv: bool = False
    details: bool = False
    legacy_right: bool = False
    noun: str = "movies"
