"""Write test datasets with edge-case rows. All text, including the malformed lines, is synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reeltag.config import DEFAULT_GENRES
from reeltag.sources.tables import SCHEMAS, table_path

BLANKS = [None, "", "  "]
TITLES = [
    "Odd (2001)",
    "odd (2001)",
    " Odd (2001) ",
    "ÖDD",
    "ödd",
    "\t",
    " ",
    "Colon:",
    "a:::b",
]
TITLES += ["Line\nbreak", "😀 (1999)", "￮ (1999)"]
PLOTS = [
    " lead  double trail  ",
    "The the the.",
    "tab\tnbsp end ",
    "x:::y",
    ":x",
    "a😀 é é\r",
]
TERMS = ["heist", "Heist", " heist", "two words", "tab\tbed", "😀", "￮", " "]

PLOT_FILES = {
    "odd/a": [
        *("PL: before any title", "-"),
        *("MV: Odd (2001) \t\r", "", "PL: one \x0b", "PL:", "PL:xtwo"),
        *("BY: me", "PL: end\x85", "-"),
        *("-", "MV: First", "MV: Second", "PL: text", "-MV: not a title"),
        *(
            "PL: early",
            "MV: Late",
            "-",
            "MV:  ",
            "PL: text",
            "-",
            "MV: Bare",
            "PL: \t",
            "-",
        ),
        *("mv: lower", " PL: indented", "XX: other", "-"),
        *("MV:😀Emoji", "PL:  a:::b ", "-", "MV: Odd (2001)", "PL: again", "-"),
        *("MV: Unclosed", "PL: text"),
    ],
    "odd/b": [
        "PL: not part of the other file",
        "-",
        "MV: Odd (2001)",
        "PL: latest",
        "-",
    ],
    "odd/c": ["MV: Opens the file", "PL: text", "---"],
    "": ["MV: No separator at all", "PL: text"],
}
ACTOR_FILES = {
    "odd/a": [
        *("Header, Name\tLooks like data", "== ", "==\x85", "=", "\t\tBefore any name"),
        *(
            "Doe, Zoë\tOdd (2001)  [Cop]  <1>",
            "\t\t\tBeta",
            "",
            "  Spaces",
            " One space\tGamma",
        ),
        *("Only, Name", "\tDelta ", "Roe,\x85Sam\xa0\xa0Jr \tEpsilon"),
        *(" ", "\tBlank actor", "===", "\tZ"),
        *("Tab, End\t", "\x0b\x0cEta", "\rTheta", "Last, One\tIota"),
    ],
    "odd/b": [
        "\tNot the last actor of the other file",
        "Fragment, Name\tKappa",
        "\tKappa",
    ],
    "odd/c": ["Only, Header\tLambda", "===="],
}
EDGE_LINES = ["T\tDrama", "T\t\t\tShort\textra", "\tT\tDrama"]
EDGE_LINES += ["T\t", "T\t ", " \tDrama", "T", "", "\t"]
EDGE_FILES = {
    "odd/a": ["Header\tdata", "=\n", "==", *EDGE_LINES, "==", "U\tdrama "],
    "odd/b": EDGE_LINES,
}

FEED_PLOTS = ["T:::a  b ", "T::::x", "T::::::x", "T:::x:::y"]
FEED_PLOTS += ["T::x", ":::x", "T::: ", ":::", "T\tx", " "]

CSV_LINE = "Drama,1,0.100000,2,0.200000,3,0.300000,7,0.700000"
EXACT_MATCH_FORMAT = (
    "## Total: {} of {} (0{}500000) movies completely correctly classified ##"
)
DETAIL_FORMAT = (
    "{}: correctly classified: [{}] | not classified: [{}] | too much classified: [{}]"
)
COMPLETE_RUN_LINES = [CSV_LINE.replace("Drama", genre) for genre in DEFAULT_GENRES] + [
    EXACT_MATCH_FORMAT.format(5, 10, ",")
]
REPORT_FILES = {
    ("res5", "part-1"): [
        CSV_LINE.replace(",1,", ",9,"),
        EXACT_MATCH_FORMAT.format(9, 10, "."),
    ],
    ("res5", "Part-2"): [
        CSV_LINE + "\n",
        CSV_LINE + " ",
        EXACT_MATCH_FORMAT.format(0, 0, "."),
        CSV_LINE,
    ],
    ("res5", "Part-3"): [EXACT_MATCH_FORMAT.format(1, 2, ".")],
    ("res10", "a"): [
        CSV_LINE.replace(",3,", ",-003,"),
        CSV_LINE.replace("Drama", "drama"),
        CSV_LINE[:-1],
    ],
    ("res15", "a"): [
        *COMPLETE_RUN_LINES,
        "Total,24,0.100000,48,0.200000,72,0.300000,168,0.700000",
    ],
    ("res20", "a"): [
        *COMPLETE_RUN_LINES,
        "Total,24,0.100000,47,0.200000,72,0.300000,168,0.700000",
    ],
    ("res25", "a"): COMPLETE_RUN_LINES,
    ("res999999", "a"): [CSV_LINE.replace(",7,", f",{'9' * 15},")],
    ("res999999", "b"): [CSV_LINE.replace("Drama,1", "War," + "9" * 16)],
    ("res0", "a"): [
        DETAIL_FORMAT.format("A: b, c", "Drama,,Drama, War", "News,Sport,", "Odd,News"),
        DETAIL_FORMAT.format("A: b, c", "", "", ""),
        DETAIL_FORMAT.format(
            DETAIL_FORMAT.format("Nested", "", "", ""), "", "News", ""
        ),
        DETAIL_FORMAT.format("Line\nbreak", ",", "News", "Odd"),
        DETAIL_FORMAT.format("", "", "News", "Odd"),
        DETAIL_FORMAT.format("Bracket", "[", "", ""),
    ],
    **{
        (name, "a"): [CSV_LINE]
        for name in ("res05", "res", "res1000000", "res5\n", "Res5", "res5_old")
    },
}


def _make_dump_rows(
    files: dict[str, list[str]], charset: str | None = None
) -> list[tuple]:
    """Build dump rows. Line numbers start negative and have large gaps, as only order is guaranteed."""
    return [
        (name, (index - 3) ** 3 * 1000, line.encode(charset) if charset else line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_feed_rows() -> list[tuple]:
    midnight = datetime(2025, 2, 1, tzinfo=timezone.utc)
    hour = timedelta(hours=1)
    delays = [None, 0 * hour, hour, hour + timedelta(microseconds=1), -24 * hour]
    lines = [("plot", text) for text in [*FEED_PLOTS, None, ""]]
    lines += product(
        ["keywords", "actors", "genres", "Genres"], [*EDGE_LINES, "Drama\tT", None]
    )
    rows = [
        (line_id, name, text, None if delay is None else midnight - delay, midnight)
        for line_id, ((name, text), delay) in enumerate(
            product(lines, delays), start=-9
        )
    ]
    rows.append((9001, "plot", "Undated:::one", None, midnight))
    rows.append((9000, "plot", "Undated:::two", None, midnight))
    return rows + rows[::3]


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    def pair_with_titles(values: list[str | None]) -> list[tuple]:
        rows = list(product(TITLES + BLANKS, values + BLANKS))
        return rows[::2] + rows[::5]

    return {
        "movie_plots": pair_with_titles(PLOTS),
        "movie_keywords": pair_with_titles(TERMS),
        "movie_actors": pair_with_titles(TERMS),
        "movie_genres": pair_with_titles(["drama", "Drama ", "Short", "Total"])
        + list(product(TITLES[::3] + TITLES[5:] + BLANKS, ["Drama", "War", "Drama"])),
        "plot_dump": _make_dump_rows(PLOT_FILES),
        "actor_dump": _make_dump_rows(ACTOR_FILES, "latin-1"),
        "keyword_dump": _make_dump_rows(EDGE_FILES),
        "genre_dump": _make_dump_rows(EDGE_FILES),
        "list_feed": _make_feed_rows(),
        "run_reports": [
            ("odd sweep/1", folder, name, line_no, line)
            for (folder, name), lines in REPORT_FILES.items()
            for line_no, line in enumerate(lines)
        ],
    }


def write_edge_case_tables(source_dir: str, target_dir: str) -> str:
    edge_case_rows = _make_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        extra_records = [
            dict(zip(table.column_names, row)) for row in edge_case_rows.get(name, [])
        ]
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_records, table.schema)]
        )
        shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
        pq.write_table(table.take(shuffled_indices), table_path(target_dir, name))
    return target_dir


def write_empty_tables(source_dir: str, target_dir: str) -> str:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        pq.write_table(
            table if name == "genre_vocab" else table[:0], table_path(target_dir, name)
        )
    return target_dir
