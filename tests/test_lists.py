from itertools import product

import pytest
from pyspark.sql import functions as F

from reeltag.config import LISTS
from reeltag.operators.lists import (
    MalformedInputError,
    accepted,
    format_lines,
    parse_lines,
)
from reeltag.plans.prepare import export_lists, load_list_lines
from reeltag.sources.tables import read_catalogue
from reeltag.sources.textfiles import read_list_files
from tests.helpers import create_df, collect_sorted

LINES_SCHEMA = "list_name string, line_text string"


@pytest.mark.parametrize("name", ["plot", "keywords", "actors"])
def test_rows_are_accepted_iff_they_round_trip(spark, name):
    fields = [
        "".join(parts) for parts in product(["", "a", ":", "::", "\t", " "], repeat=2)
    ]
    df = create_df(spark, product(fields, repeat=2), "title string, content string")
    formatted_df = format_lines(df, name).toDF(
        "title_was", "content_was", "line_text", "refusal"
    )
    for row in parse_lines(formatted_df.withColumn("list_name", F.lit(name))).collect():
        round_trips = (row.reason, row.title, row.content) == (
            None,
            row.title_was,
            row.content_was,
        )
        assert round_trips == (row.refusal is None), row


def test_every_catalogue_row_is_either_exported_or_quarantined(
    spark, odd_dir, tmp_path
):
    catalogue = read_catalogue(spark, odd_dir)
    for _ in range(2):
        export_lists(catalogue, str(tmp_path))
    for name in LISTS:
        lines_df = read_list_files(spark, {name: str(tmp_path / "lists" / name)})
        exported_df = accepted(parse_lines(lines_df)).select("title", "content")
        quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / name)).drop(
            "reason"
        )
        assert collect_sorted(
            exported_df.unionByName(quarantined_df)
        ) == collect_sorted(catalogue.lists[name])


def test_malformed_lines_are_quarantined(spark, tmp_path):
    lines_df = create_df(
        spark,
        [("plot", "T:::x:::y"), ("actors", "Doe\t\tT"), ("plot", "T:::")],
        LINES_SCHEMA,
    )
    valid_df = load_list_lines(lines_df, str(tmp_path))
    assert collect_sorted(valid_df) == [("actors", "T", "Doe"), ("plot", "T", "x")]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "lines"))
    assert collect_sorted(quarantined_df) == [("plot", "T:::", "blank_second_field")]


def test_strict_mode_raises_on_malformed_lines(spark):
    assert (
        load_list_lines(
            create_df(spark, [("genres", "T\tWar")], LINES_SCHEMA), strict=True
        ).count()
        == 1
    )
    with pytest.raises(MalformedInputError, match="no_separator"):
        load_list_lines(
            create_df(spark, [("genres", "T War")], LINES_SCHEMA), strict=True
        )
