"""The title metadata lists that every job takes as input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.config import GENRES, LISTS, validate_sampling_rate
from reeltag.functions.hashing import uniform_hash
from reeltag.functions.text import is_filled
from reeltag.runtime import union_all


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Drop rows where ``title`` or ``content`` is null, empty or only spaces."""
    return df.filter(is_filled(F.col("title")) & is_filled(F.col("content")))


@dataclass(frozen=True)
class Catalogue:
    """Container for some or all of the ``plot``, ``keywords``, ``actors`` and ``genres`` lists.

    Each is a DataFrame of ``title`` and ``content``: one plot, keyword, actor or genre per row.
    Rows may be duplicated or have blank fields.
    """

    lists: Mapping[str, DataFrame]

    @classmethod
    def from_rows(cls, df: DataFrame, names: Iterable[str] = LISTS) -> Catalogue:
        """Build a catalogue by splitting ``title`` and ``content`` rows on ``list_name``."""
        lists = {name: df.filter(F.col("list_name") == name) for name in names}
        return cls(lists)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.lists.values())).sparkSession

    def rows(self, name: str) -> DataFrame:
        """Return the valid rows of a list, as defined by `filter_valid_rows`."""
        return filter_valid_rows(self.lists[name].select("title", "content"))

    def stacked(self, names: Iterable[str]) -> DataFrame:
        """Union the valid rows of the given lists as ``view_name``, ``title`` and ``content``."""
        return union_all(
            self.rows(name).select(F.lit(name).alias("view_name"), "*")
            for name in names
        )

    def sampled(self, rate: float, seed: int) -> Catalogue:
        """Sample each view's rows at approximately ``rate``. Genres are not sampled.

        Sampling hashes each row's own text, so it is stable across retries and repartitioning,
        duplicate rows are kept or dropped together, and a higher rate yields a superset.
        """
        validate_sampling_rate(rate)
        if rate == 1:
            return self
        in_sample = uniform_hash(seed, "title", "content") < rate
        views = {
            name: df.filter(in_sample)
            for name, df in self.lists.items()
            if name != GENRES
        }
        return Catalogue({**self.lists, **views})
