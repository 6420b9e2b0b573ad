"""Helpers for building small test inputs and reading outputs."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from pathlib import Path
from unittest import mock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltag import Catalogue


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_catalogue(spark: SparkSession, **lists: Iterable[tuple]) -> Catalogue:
    schema = "title string, content string"
    return Catalogue(
        {name: create_df(spark, rows, schema) for name, rows in lists.items()}
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    rows = [("dump", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return create_df(spark, rows, "file_name string, line_no bigint, line_text string")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's part files in filename order."""
    text = b"".join(
        part.read_bytes() for part in sorted(directory.glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a killed process."""


def inject_failure(target: object, name: str, fail_on_call: int, after: bool = False):
    """Return a patch that raises `Stopped` on the given call, before or after the original runs."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != fail_on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, name, wrapper)
