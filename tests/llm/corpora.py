"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

SYLLABLES = "ka lo mi ne su ta vo ri".split()
WORDS = [first + second for first in SYLLABLES for second in SYLLABLES]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept key doc row_no text_hash fingerprint size words position held_out score item_id host"
    " rule verdict part prompt language prior token_ids _salt"
).split()


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns, so every test covers name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text(903, 70_000)),
        (904, generate_text(904, 30)),
        (904, generate_text(904, 30)),
        (904, generate_text(905, 30)),
        (None, generate_text(904, 30)),
        (None, generate_text(906, 30)),
        (-(2**63), "Één ǅ 語 🙂 nul\x00 no\u00a0break"),
    ]
