"""Conversions between genre names, indices and multi-hot arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltag.config import TOTAL


def genre_to_index(genre: Column, genres: Sequence[str]) -> Column:
    """Return the genre's zero-based index in ``genres``, or -1 if it is not found."""
    return (F.array_position(F.lit(list(genres)), genre) - 1).cast("int")


def index_to_genre(index: Column, genres: Sequence[str]) -> Column:
    """Return the genre at ``index``. Index ``len(genres)`` maps to ``TOTAL``."""
    return F.get(F.lit([*genres, TOTAL]), index)


def encode_multi_hot(indices: Column, genres: Sequence[str]) -> Column:
    """Encode genre indices as a multi-hot 0/1 array with one element per genre."""
    all_indices = F.sequence(F.lit(0), F.lit(len(genres) - 1))
    return F.transform(all_indices, lambda i: F.array_contains(indices, i).cast("int"))


def decode_genre_mask(mask: Column, genres: Sequence[str]) -> Column:
    """Return the genres selected by a boolean mask, preserving their order."""
    names = F.zip_with(
        mask, F.lit(list(genres)), lambda selected, name: F.when(selected, name)
    )
    return F.array_compact(names)
