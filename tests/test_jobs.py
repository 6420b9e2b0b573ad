"""Tests for batch job output, failure recovery and idempotency."""

import logging
from dataclasses import replace
from unittest import mock

import pytest

from reeltag import RunOptions
from reeltag.operators.gradients import PackedTitles
from reeltag.operators.lists import MalformedInputError
from reeltag.operators.reports import parse_detail_lines, extract_run_lines
from reeltag.plans import prepare
from reeltag.plans.classify import classify, classify_files, fit
from reeltag.queries import profiling
from reeltag.sources.storage import StoragePath
from reeltag.sources.tables import read_catalogue
from tests.helpers import (
    Stopped,
    create_catalogue,
    read_part_lines,
    create_lines_df,
    inject_failure,
    collect_sorted,
)

FAST_RUN_OPTIONS = RunOptions(
    views=["plot", "keywords"], genres=["Drama", "Comedy"], iterations=4
)


@pytest.fixture
def catalogue(spark, small_dir):
    return read_catalogue(spark, small_dir, FAST_RUN_OPTIONS.needed_lists)


def test_fit_logs_title_count_per_stage(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "reeltag"):
        fit(read_catalogue(spark, small_dir), RunOptions(iterations=0, sampling=0.5))
    for row in (
        profiling.stage_counts(spark, small_dir)
        .filter("sampling_percent = 50")
        .collect()
    ):
        assert f"'{row.stage}': {row.n_titles}" in caplog.text


def test_written_and_printed_reports_match(catalogue, tmp_path, capsys):
    classify(catalogue, FAST_RUN_OPTIONS, output=str(tmp_path)).report()
    report_lines = read_part_lines(tmp_path / "report")
    assert [line.split(":")[0] for line in report_lines] == [
        "Drama",
        "Comedy",
        "## Total",
        "## Total",
    ]
    assert capsys.readouterr().out.splitlines() == report_lines


def test_exported_files_and_source_tables_yield_same_error_metrics(
    spark, catalogue, tmp_path
):
    options = replace(FAST_RUN_OPTIONS, views=["keywords"])
    prepare.export_lists(catalogue, str(tmp_path))
    paths = {
        name: str(tmp_path / "lists" / name)
        for name in ("keywords", "genres", "actors")
    }
    # Inject a synthetic malformed line.
    (tmp_path / "lists" / "genres" / "stray").write_text("no tab here\n")
    run = classify_files(spark, paths, options, output=str(tmp_path))
    assert collect_sorted(run.errors) == collect_sorted(fit(catalogue, options).errors)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "lines"))
    assert collect_sorted(quarantined_df, "line_text", "reason") == [
        ("no tab here", "no_separator")
    ]
    with pytest.raises(MalformedInputError, match="no tab here"):
        classify_files(spark, paths, options, strict=True)


def test_prepare_list_writes_output_and_quarantine(spark, tmp_path):
    dump_df = create_lines_df(
        spark, ["Header\tline", "==", "T\t\t\theist\textra", "no tab"]
    )
    for _ in range(2):
        prepare.prepare_list(spark, "keywords", dump_df, str(tmp_path))
    assert read_part_lines(tmp_path / "lists" / "keywords") == ["T\theist"]
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "keywords"))
    assert collect_sorted(quarantined_df) == [("dump", 4, "no tab", "no_separator")]


def test_lines_that_do_not_round_trip_are_written_and_flagged(spark, tmp_path):
    prepare.prepare_list(
        spark,
        "plot",
        create_lines_df(spark, ["MV: T", "PL: a:::b", "-"]),
        str(tmp_path),
    )
    assert read_part_lines(tmp_path / "lists" / "plot") == ["T:::a:::b "]
    lossy_df = spark.read.parquet(str(tmp_path / "quarantine" / "plot_lossy"))
    assert collect_sorted(lossy_df) == [("dump", 1, "T:::a:::b ", "separator_in_field")]


def test_prepared_list_is_reused_only_if_dump_is_unchanged(spark, tmp_path):
    dumps = {
        "genres": create_lines_df(spark, ["T\tWar"]),
        "keywords": create_lines_df(spark, ["T\theist"]),
    }
    prepare.prepare_catalogue(spark, dumps, str(tmp_path))
    dumps["genres"] = create_lines_df(spark, ["T\tNews"])
    with mock.patch.object(
        prepare, "parse_dump", wraps=prepare.parse_dump
    ) as parse_spy:
        prepared = prepare.prepare_catalogue(spark, dumps, str(tmp_path))
    assert [call.args[1] for call in parse_spy.call_args_list] == ["genres"]
    assert collect_sorted(prepared.stacked(dumps)) == [
        ("genres", "T", "News"),
        ("keywords", "T", "heist"),
    ]


def test_merge_resumes_after_failure_and_redelivery_preserves_content(spark, tmp_path):
    old_plots = [("A", "one"), ("A", "two"), ("B", "b")]
    base = create_catalogue(spark, plot=old_plots, genres=[("A", "War")] * 2)
    dumps = {
        "plot": create_lines_df(
            spark, ["MV: A", "PL: new", "-", "MV: C", "PL: c", "-"]
        ),
        "genres": create_lines_df(spark, ["A\tWar", "C\tNews", "C\tNews"]),
    }
    with inject_failure(StoragePath, "create_json", 2), pytest.raises(Stopped):
        prepare.merge_delivery(spark, dumps, str(tmp_path), base)
    merged = prepare.merge_delivery(spark, dumps, str(tmp_path), base)
    expected_plots = [
        ("A", "new ", "updated"),
        ("B", "b", "kept"),
        ("C", "c ", "inserted"),
    ]
    assert collect_sorted(merged.lists["plot"]) == expected_plots
    assert collect_sorted(merged.lists["genres"]) == [
        ("A", "War", "confirmed"),
        ("C", "News", "inserted"),
    ]
    redelivered_dumps = {
        name: lines_df.replace("dump", "copy", "file_name")
        for name, lines_df in dumps.items()
    }
    remerged = prepare.merge_delivery(spark, redelivered_dumps, str(tmp_path), base)
    assert collect_sorted(remerged.stacked(dumps)) == collect_sorted(
        merged.stacked(dumps)
    )
