"""Text helpers. "Space" means U+0020 only; case and Unicode form are preserved unless noted."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_filled(text: Column) -> Column:
    """Return true unless the text is null, empty or only spaces. Never returns null."""
    return text.isNotNull() & (F.trim(text) != "")


def tokens(text: Column) -> Column:
    """Tokenize a plot: trim trailing spaces, then split on each space, keeping empty tokens."""
    return F.split(F.rtrim(text), " ")


def strip_line_end(text: Column) -> Column:
    """Strip trailing ASCII whitespace."""
    return F.rtrim(text, F.lit(string.whitespace))


def loose_key(text: Column) -> Column:
    """Build a normalised key for finding near matches: trim spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
