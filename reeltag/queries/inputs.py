"""Helpers that load run options and input tables from a data directory."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from reeltag.catalogue import Catalogue
from reeltag.config import RunOptions
from reeltag.sources.tables import read_catalogue, read_genres


def load_run_options(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> RunOptions:
    """Return the default options with the genre vocabulary in ``data_dir`` and any overrides."""
    return RunOptions(genres=read_genres(spark, data_dir), **overrides)


def load_run_inputs(
    spark: SparkSession, data_dir: str, **overrides: Any
) -> tuple[Catalogue, RunOptions]:
    """Return a catalogue of the required lists and the options from `load_run_options`."""
    options = load_run_options(spark, data_dir, **overrides)
    return read_catalogue(spark, data_dir, options.needed_lists), options
