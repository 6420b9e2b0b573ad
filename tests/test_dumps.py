"""Tests for raw dump parsing and line ordering. All dump lines, valid or not, are synthetic."""

import random

import pytest

from reeltag.operators import ordered
from reeltag.operators.dumps import parse_dump
from reeltag.operators.ordered import forward_fill, strip_header
from reeltag.queries import preparation, preparation_sql
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import create_df, create_lines_df, collect_sorted

PLOT_DUMP = [
    *("CRC: 0x0  File: plot.list", "------"),
    *("MV: Alpha (2001)", "", "PL: a cop hunts", "PL: a thief", "", "BY: someone", ""),
    *("PL: second summary", "------", "MV: Beta (2002)", "PL: two friends"),
]
ALPHA_PLOT_RECORD = ("Alpha (2001)", "a cop hunts a thief second summary ")


def test_merges_summaries_and_quarantines_unclosed_record(spark):
    valid_df, rejected_df = parse_dump(create_lines_df(spark, PLOT_DUMP), "plot")
    assert collect_sorted(valid_df, "title", "content") == [ALPHA_PLOT_RECORD]
    assert collect_sorted(rejected_df, "line_no", "line_text", "reason") == [
        (12, "MV: Beta (2002)", "unclosed"),
        (13, "PL: two friends", "unclosed"),
    ]


def test_keep_unclosed_retains_unclosed_record(spark):
    valid_df, rejected_df = parse_dump(
        create_lines_df(spark, PLOT_DUMP), "plot", keep_unclosed=True
    )
    assert collect_sorted(valid_df, "title", "content") == [
        ALPHA_PLOT_RECORD,
        ("Beta (2002)", "two friends "),
    ]
    assert rejected_df.isEmpty()


def test_actor_name_is_forward_filled(spark):
    lines = [
        "\t\tLost",
        "Doe, Zoë\tAlpha  [Cop]  <1>",
        "\t\t\tBeta  (voice)",
        "",
        "\t\t\tGamma",
    ]
    valid_df, rejected_df = parse_dump(
        create_lines_df(spark, [*lines, "Roe, Sam\t", "\t\t\tAlpha"]), "actors"
    )
    assert collect_sorted(valid_df, "content", "title") == [
        ("Doe, Zoë", "Alpha"),
        ("Doe, Zoë", "Beta"),
        ("Doe, Zoë", "Gamma"),
        ("Roe, Sam", "Alpha"),
    ]
    assert collect_sorted(rejected_df, "line_no", "reason") == [(1, "no_actor")]


@pytest.mark.parametrize(
    ("name", "lines", "reasons"),
    [
        ("keywords", [b"Caf\xe9\tparis"], ["invalid_utf8"]),
        ("plot", [b"MV: T", b"PL: caf\xe9", b"PL: \xe9 "], ["invalid_utf8"] * 3),
        ("plot", [b"MV:\tT \t", b"PL:"], ["no_plot"] * 2),
        ("actors", [b"\t\tFilm (2000)  [Role]  <1>"], ["no_actor"]),
        ("actors", [b"Zo\xeb\tAlpha", b"\t\tBeta"], ["invalid_utf8"] * 2),
    ],
)
def test_malformed_lines_are_quarantined_with_original_bytes(
    spark, name, lines, reasons
):
    raw_df = create_df(spark, enumerate(lines), "line_no bigint, bytes binary")
    dump_df = raw_df.selectExpr(
        "'dump' AS file_name", "line_no", "string(bytes) AS line_text"
    )
    valid_df, rejected_df = parse_dump(dump_df, name)
    assert valid_df.isEmpty()
    actual = (
        rejected_df.orderBy("line_no")
        .selectExpr("binary(line_text)", "reason")
        .collect()
    )
    assert actual == list(zip(lines, reasons))


def test_only_the_first_marker_ends_the_header(spark):
    lines_df = create_lines_df(spark, ["a\tb", "= ", "===", "c\td", "=", "e\tf"])
    assert collect_sorted(strip_header(lines_df), "line_no") == [(4,), (5,), (6,)]


@pytest.mark.parametrize("chunk_size", [2, 7, 4096])
def test_forward_fill_matches_sequential_reference(spark, monkeypatch, chunk_size):
    monkeypatch.setattr(ordered, "CHUNK_SIZE", chunk_size)
    rng, expected = random.Random(chunk_size), []
    for file_name, density in (("dense", 0.5), ("sparse", 0.02), ("bare", 0)):
        last_value = None
        for line_no in sorted(rng.sample(range(-500, 500), 300)):
            value = f"{file_name} {line_no}" if rng.random() < density else None
            expected.append((file_name, line_no, value, last_value))
            last_value = value or last_value
    shuffled = rng.sample(expected, len(expected))
    lines_df = create_df(
        spark, shuffled, "file_name string, line_no bigint, value string"
    )
    assert collect_sorted(forward_fill(lines_df, "value", "earlier")) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (preparation.flatten_plot_dump, preparation_sql.DUMP_PLOTS),
        (preparation.convert_actor_dump, preparation_sql.DUMP_CREDITS),
    ],
    ids=["plots", "actors"],
)
def test_records_can_span_chunk_boundaries(spark, odd_dir, monkeypatch, query, sql):
    monkeypatch.setattr(ordered, "CHUNK_SIZE", 3)
    assert_same_rows(query(spark, odd_dir), run_sql(sql, odd_dir))
