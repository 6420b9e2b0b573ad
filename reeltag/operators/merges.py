"""Merge an incoming batch into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltag.operators.joins import salted_join


def upsert_plots(old: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert incoming plots by title, returning ``title``, ``content`` and ``status``.

    Each incoming title takes the plot of its latest record, by ``file_name`` and ``line_no``, and
    is marked ``updated`` or ``inserted``. Other titles' plots are deduplicated and marked ``kept``.
    """
    latest_plot = F.max_by("content", F.struct("file_name", "line_no")).alias("content")
    updates = delivered.groupBy("title").agg(latest_plot)
    existing_titles = (
        old.select("title").distinct().withColumn("status", F.lit("updated"))
    )
    upserted = updates.join(existing_titles, "title", "left").fillna(
        {"status": "inserted"}
    )
    existing_plots = old.select("title", "content").distinct()
    unchanged = salted_join(
        existing_plots, updates.select("title"), ["title"], "content", "left_anti"
    )
    return upserted.unionByName(unchanged.withColumn("status", F.lit("kept")))


def merge_pairs(old: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union and deduplicate the existing and incoming pairs of ``title`` and ``content``.

    ``status`` is ``kept`` if a pair is only in ``old``, ``inserted`` if it is only in
    ``delivered``, and ``confirmed`` if it is in both.
    """
    combined = old.select("title", "content", F.lit(False).alias("is_new")).unionByName(
        delivered.select("title", "content", F.lit(True).alias("is_new"))
    )
    status = (
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "confirmed")
        .otherwise("kept")
    )
    return combined.groupBy("title", "content").agg(status.alias("status"))
