"""Shared helpers for document operators: input preparation and applying keep/drop decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltag.operators.joins import LookupTable
from reeltag.runtime import repartition_if_small

# Stored bytes per core at or above which a corpus is not worth repartitioning before processing.
SMALL_INPUT_BYTES = 4 * 2**20


def null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def text_bytes() -> Column:
    """Cast the ``text`` column to UTF-8 bytes, the format that tasks expect."""
    return F.col("text").cast("binary").alias("text")


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with duplicate or null ids."""
    return F.xxhash64(null_to_empty("text")).alias("text_hash")


def unique_row_id() -> Column:
    """Generate a unique row id. It is non-deterministic until the DataFrame is materialised."""
    return F.monotonically_increasing_id().alias("row_no")


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and a non-null ``text``, repartitioning small inputs to use all cores."""
    return repartition_if_small(docs, SMALL_INPUT_BYTES).select(
        *columns, null_to_empty("text").alias("text")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that an operator marked as kept, with all columns unchanged.

    ``decisions`` has ``doc_id``, ``text_hash`` and ``kept`` for each document. Only the keys of
    dropped documents are joined, so no text is shuffled as long as those keys can be broadcast.
    If an operator keeps one of several rows with the same id and text, they are deduplicated to
    the row whose JSON representation of all columns sorts first.
    """
    join_key = F.struct("doc_id", "text_hash").alias("key")
    decisions_by_key = decisions.groupBy(join_key).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    dropped_keys = LookupTable(
        decisions_by_key.filter(~F.col("all_stay")).drop("all_stay"), ["key"]
    )
    # Nest the document columns in a struct to avoid name collisions with the helper columns.
    keyed_docs = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("doc")
    )
    kept_docs = dropped_keys.join(keyed_docs, "key", "left_anti")
    duplicate_keys = dropped_keys.table.filter("one_stays")
    if not duplicate_keys.isEmpty():
        duplicate_docs = LookupTable(duplicate_keys, ["key"]).join(
            keyed_docs, "key", "left_semi"
        )
        canonical_doc = F.min_by("doc", F.to_json("doc")).alias("doc")
        kept_docs = kept_docs.unionByName(
            duplicate_docs.groupBy("key").agg(canonical_doc)
        )
    return kept_docs.select("doc.*")
